"""Tests for the base quality counts and the per-language tokenizer fertility filters."""

import math
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from replaylake.llm import quality
from replaylake.llm.queries import fertility_vocabularies, quality_verdicts, read_corpus
from replaylake.llm.queries_sql import BASE_QUALITY_COUNTS
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_matches_corpus_sql,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def evaluate_quality(docs_df):
    return quality.with_verdicts(
        quality.with_quality_metrics(docs_df, fertility_vocabularies())
    )


def test_base_counts_on_edge_case_and_long_texts(spark):
    five_gram = "a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        f"{five_gram} x {five_gram}",
        "a a a a a a",
        five_gram,
        five_gram,
        "same\n \nsame\n \nsame \nsame\n#<b>",
        f"{five_gram} {generate_text(1, 40)} {five_gram}",
        f"{five_gram} {generate_text(1, 39)} {five_gram}",
        generate_text(2, 30_000) + " " + generate_text(2, 7),
    ]
    docs_df = make_documents(spark, texts)
    metrics_df = quality.with_quality_metrics(docs_df, fertility_vocabularies())
    assert_matches_corpus_sql(metrics_df, docs_df, BASE_QUALITY_COUNTS)
    rows = collect_sorted_rows(
        metrics_df, "doc_id", "n_repeat_words", "n_dup_lines", "base_failed"
    )
    assert [row[1:] for row in rows[len(EDGE_CASE_TEXTS) :]] == [
        (10, 0, True),
        (6, 0, True),
        (0, 0, True),
        (0, 0, True),
        (0, 2, True),
        (10, 0, False),
        (10, 0, True),
        (14, 0, False),
    ]


def test_fertility_metrics_match_sentencepiece(spark):
    text = generate_text(3, 80, "de") + "   𝔘𝔫𝔦\r\nend"
    path = fertility_vocabularies()[0]
    model = SentencePieceProcessor(model_file=path)
    token_ids = model.encode(" ".join(text.split()))
    n_matching_pairs = sum(n * (n - 1) for n in Counter(token_ids).values())
    (actual,) = (
        quality.with_quality_metrics(make_documents(spark, [text]), [path])
        .first()
        .fertility
    )
    assert tuple(actual) == pytest.approx(
        (
            len(token_ids),
            len("".join(text.split())) / len(token_ids),
            12 / len(token_ids),
            math.log2(
                (len(token_ids) * (len(token_ids) - 1) + 1) / (n_matching_pairs + 1)
            ),
        )
    )


def test_low_quality_texts_get_expected_rejection_reason(spark):
    # Synthetic, deliberately corrupted texts, keyed by expected rejection reason.
    rng = random.Random(0)
    corrupted_texts = {
        "entropy": generate_text(4, 200).replace(" ", " | "),
        "chars_per_token": " ".join(f"{rng.getrandbits(64):x}" for _ in range(200)),
        "fallback_share": " ".join(
            generate_text(i, 1) + chr(0x10400 + i) for i in range(70)
        ),
        "no_letter": " ".join(map(str, range(50))),
        "base": "too short",
    }
    clean_rows = [
        (lang, generate_text(seed, 12 + 40 * seed, lang))
        for lang in SYLLABLES
        for seed in range(8)
    ]
    rows = [(None, *row) for row in clean_rows] + [
        (reason, "en", text) for reason, text in corrupted_texts.items()
    ]
    verdicts_df = evaluate_quality(
        table(spark, rows, "expected string, lang string, text string")
    )
    assert all(
        expected == actual
        for expected, actual in collect_sorted_rows(
            verdicts_df, "expected", "rejected_for"
        )
    )


def test_low_quality_duplicates_do_not_shift_thresholds(spark):
    texts = [generate_text(seed, 200) for seed in range(5)] + [
        generate_text(9, 200).replace(" ", " | ")
    ] * 50
    assert collect_sorted_rows(
        evaluate_quality(make_documents(spark, texts)).filter("kept"), "doc_id"
    ) == [*zip(range(5))]


def test_verdicts_agree_with_sample_labels(spark, large_dir):
    verdicts_df = quality_verdicts(spark, large_dir).filter("NOT base_failed")
    labelled_df = verdicts_df.join(read_corpus(spark, large_dir, "labels"), "doc_id")
    confusion_matrix = Counter(collect_sorted_rows(labelled_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [(None, None), (None, generate_text(6, 50)), (None, generate_text(6, 50))]
    verdicts_df = evaluate_quality(
        with_conflicting_columns(table(spark, rows, "lang string, text string"))
    )
    expected = [(False, 0, "mine"), (True, 50, "mine"), (True, 50, "mine")]
    assert collect_sorted_rows(verdicts_df, "kept", "n_words", "key") == expected
    assert evaluate_quality(make_documents(spark, [])).collect() == []
