"""Tests that block-based substring deduplication removes exactly the word n-grams seen in earlier documents."""

import random

import pytest

from replaylake.llm.queries import read_corpus, repeated_passage_digests
from replaylake.llm.queries_sql import REPEATED_PASSAGE_DIGESTS
from replaylake.llm.substrings import remove_repeats
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.brute_force import words_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "n_words", "n_removed", "kept_text"]


def deduplicate_substrings_reference(
    texts: list[str | None], ngram_size: int
) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        ngrams = [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        removed_indices = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(ngram_size)
        }
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        rows.append((doc_id, len(words), len(removed_indices), kept_text))
        seen.update(ngrams)
    return rows


def test_sample_corpus_matches_reference_sql(spark, small_dir):
    result = repeated_passage_digests(spark, small_dir)
    assert_matches_corpus_sql(
        result, read_corpus(spark, small_dir), REPEATED_PASSAGE_DIGESTS
    )


def test_min_repeat_length_applies_at_every_offset(spark):
    texts = list(EDGE_CASE_TEXTS)
    for offset in range(26):
        for length in (49, 50):
            shared = generate_text((offset, length), length)
            texts.append(f"{generate_text(len(texts), offset)} {shared} first")
            texts.append(f"{len(texts)}\n{shared.replace(' ', '  ')}\tsecond")
    result = collect_sorted_rows(
        remove_repeats(make_documents(spark, texts), bundle_bytes=1000), *RESULT_COLUMNS
    )
    assert result == deduplicate_substrings_reference(texts, 50)
    assert sum(row[2] for row in result) == 26 * 50


@pytest.mark.parametrize("length", [1, 2, 7, 8])
def test_overlapping_repeats_match_reference(spark, length):
    rng = random.Random(length)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(60)]
    result = remove_repeats(make_documents(spark, texts), length, bundle_bytes=150)
    assert collect_sorted_rows(
        result, *RESULT_COLUMNS
    ) == deduplicate_substrings_reference(texts, length)


def test_spans_are_maximal_for_long_and_frequent_repeats(spark):
    long_text = generate_text(1, 40_000)
    frequent_text = generate_text(2, 80)
    texts = [f"{long_text} {long_text}", f"new {long_text} end", "x " * 5000, "x " * 60]
    texts += [
        f"{generate_text(seed, seed % 30)} <{seed}> {frequent_text}"
        for seed in range(300)
    ]
    result = remove_repeats(make_documents(spark, texts), bundle_bytes=20_000)
    assert collect_sorted_rows(
        result, *RESULT_COLUMNS
    ) == deduplicate_substrings_reference(texts, 50)
    spans = [
        row[1]
        for row in collect_sorted_rows(result.filter("doc_id < 4"), "doc_id", "repeats")
    ]
    assert spans == [[], [{"start": 1, "end": 40_001}], [], [{"start": 0, "end": 60}]]


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    a, b = generate_text(3, 60), generate_text(4, 60)
    rows = [(1, a), (1, a), (2, a), (2, a), (2, b), (None, a), (None, b)]
    result = remove_repeats(
        with_conflicting_columns(make_documents_with_ids(spark, rows))
    )
    expected = [(*row, 60 * (row == (2, a)), "mine") for row in rows]
    assert_same_rows(
        collect_sorted_rows(result, "doc_id", "text", "n_removed", "key"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []
