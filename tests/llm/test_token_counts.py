"""Tests that precomputed prefix token counts match SentencePiece."""

from functools import cache
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from replaylake.llm.token_counts import (
    PrefixCounter,
    longest_prefix_within,
    tokens_in_prefix,
    truncate,
    with_prefix_counts,
)
from replaylake.llm.vocabularies import load_piece_model, tokenizer_file
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_conflicting_columns,
)

MODEL = "piece_bpe_32k.model"
TEXT_FRAGMENTS = [
    *"aeinst =-.1\n\t\r▁",
    "the",
    "tion",
    "    ",
    "漢",
    "𝔘",
    "inter",
    "====",
    "Б",
]


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_file(MODEL))


@cache
def counter() -> PrefixCounter:
    return PrefixCounter(load_piece_model(tokenizer_file(MODEL)))


def count_prefix_tokens_reference(text: str) -> list[int]:
    return [len(library().encode(text[:end])) for end in range(len(text) + 1)]


def test_prefix_counts_match_sentencepiece(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200,
        " " * 70 + "1",
        *(generate_text(1, 60, lang) for lang in ("de", "ru")),
    ]
    counts_df = with_prefix_counts(make_documents(spark, texts), tokenizer_file(MODEL))
    expected = [count_prefix_tokens_reference(text or "") for text in texts]
    assert collect_sorted_rows(counts_df, "doc_id", "prefix_counts", "n_tokens") == [
        (doc_id, counts, counts[-1]) for doc_id, counts in enumerate(expected)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40))
def test_prefix_counter_matches_sentencepiece_on_random_text(fragments):
    text = "".join(fragments)
    assert (
        list(accumulate(counter().steps(" " + text)))[1:]
        == count_prefix_tokens_reference(text)[1:]
    )


def test_counts_prefix_tokens_in_long_text(spark):
    text = generate_text(2, 50_000) + generate_text(3, 5000).replace(" ", "")
    counts_df = with_prefix_counts(make_documents(spark, [text]), tokenizer_file(MODEL))
    result = counts_df.select("n_tokens", *map(tokens_in_prefix, (-1, 123_457, 10**9)))
    n_tokens = len(library().encode(text))
    n_prefix_tokens = len(library().encode(text[:123_457]))
    assert collect_sorted_rows(result) == [(n_tokens, 0, n_prefix_tokens, n_tokens)]


def test_finds_longest_prefix_within_budget_with_non_monotonic_counts(spark):
    assert (
        max(count_prefix_tokens_reference("information"))
        > 1
        == count_prefix_tokens_reference("information")[-1]
    )
    docs_df = make_documents(spark, ["information theory", "", None])
    counts_df = with_prefix_counts(docs_df, tokenizer_file(MODEL))
    result = counts_df.select("doc_id", *map(longest_prefix_within, (-1, 0, 1, 9)))
    assert collect_sorted_rows(result) == [
        (0, 0, 0, 11, 18),
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        truncate(counts_df, 1), "doc_id", "text", "n_tokens"
    ) == [
        (0, "information", 1),
        (1, "", 0),
        (2, None, 0),
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, [(None, "a b"), (None, "a b")])
    )
    counts_df = with_prefix_counts(docs_df, tokenizer_file(MODEL))
    assert (
        collect_sorted_rows(counts_df, "doc_id", "n_tokens", "key")
        == [(None, 2, "mine")] * 2
    )
    assert (
        with_prefix_counts(make_documents(spark, []), tokenizer_file(MODEL)).collect()
        == []
    )
