"""Tests that tree-merged BPE encodings exactly match the tokenizer for any chunk boundaries."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from replaylake.llm import bpe
from replaylake.llm.vocabularies import load_vocabulary, tokenizer_file
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_conflicting_columns,
)

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]

UNSPLIT_TEXTS = [
    "a" * 3001,
    "ab" * 900 + "c",
    generate_text(1, 500).replace(" ", ""),
    "x" + " " * 999 + "y",
    "!" * 777 + "'ll",
    "a" + "̖" * 600 + "́",
    "<|endoftext|>" * 90,
]

TEXT_FRAGMENTS = [
    *"abe sl'!1\n",
    "the",
    "<|endoftext|>",
    "́",
    "é",
    "漢",
    "İ",
    "  ",
    "aaaaaaaaaaaaaaaa",
]


def get_reference_token_ids(name: str, text: str | None) -> list[int]:
    return load_vocabulary(tokenizer_file(name)).encode(text or "")


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encode_and_decode_match_tokenizers_library(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *UNSPLIT_TEXTS,
        " ".join(EDGE_CASE_TEXTS[1:]) * 9,
        generate_text(2, 4000),
    ]
    path = tokenizer_file(name)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    result_df = bpe.decode(
        bpe.encode(make_documents(spark, texts), path, leaf_chars=200), path
    )
    token_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    decoded_texts = tokenizer.decode_batch(token_ids, skip_special_tokens=False)
    assert collect_sorted_rows(result_df) == list(
        zip(range(len(texts)), token_ids, decoded_texts)
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=60, max_size=300),
    st.integers(1, 150),
)
def test_merged_leaves_match_full_text_encoding(name, fragments, leaf_chars):
    text = "".join(fragments)
    leaves = [
        bpe.EncodedText(leaf, np.array(get_reference_token_ids(name, leaf), np.int32))
        for leaf in bpe.split_into_leaves(text, leaf_chars)
    ]
    merged = bpe.merge_encodings(leaves, load_vocabulary(tokenizer_file(name)).encode)
    assert merged.ids.tolist() == get_reference_token_ids(name, text)


def test_merging_prose_reencodes_only_a_small_window():
    name, window_lengths = TOKENIZERS[0], []

    def encode_text(text: str) -> list[int]:
        window_lengths.append(len(text))
        return get_reference_token_ids(name, text)

    halves = bpe.split_into_leaves(generate_text(3, 2000), 10_000)
    bpe.merge_encodings(
        [
            bpe.EncodedText(h, np.array(get_reference_token_ids(name, h)))
            for h in halves
        ],
        encode_text,
    )
    assert 0 < max(window_lengths) <= 256


def test_byte_level_round_trip_preserves_long_text(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    text = generate_text(4, 60_000, "de") + EDGE_CASE_TEXTS[8]
    decoded_df = bpe.decode(bpe.encode(make_documents(spark, [text]), path), path)
    assert collect_sorted_rows(decoded_df, "decoded") == [(text,)]


def test_encode_preserves_duplicate_rows_and_null_doc_ids(spark):
    long_text = generate_text(5, 100)
    other_text = generate_text(6, 100)
    rows = [
        (1, long_text),
        (1, long_text),
        (1, other_text),
        (None, long_text),
        (None, "short"),
        (None, "short"),
    ]
    docs_df = with_conflicting_columns(make_documents_with_ids(spark, rows))
    encoded_df = bpe.encode(docs_df, tokenizer_file(TOKENIZERS[0]), leaf_chars=64)
    assert_same_rows(
        collect_sorted_rows(encoded_df),
        [(doc_id, get_reference_token_ids(TOKENIZERS[0], t)) for doc_id, t in rows],
    )


def test_decode_skips_null_and_unknown_token_ids(spark):
    rows = [(None,), ([],), ([320, None, -4, 10**6],)]
    token_ids_df = spark.createDataFrame(rows, "token_ids array<int>")
    decoded_df = bpe.decode(token_ids_df, tokenizer_file(TOKENIZERS[0]))
    assert collect_sorted_rows(decoded_df, "decoded") == [("",), ("",), ("a</w>",)]


def test_handles_empty_input(spark):
    assert (
        bpe.encode(make_documents(spark, []), tokenizer_file(TOKENIZERS[0])).collect()
        == []
    )
