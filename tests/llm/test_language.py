"""Tests for Naive Bayes language identification, with scores checked against the formula."""

import math
from collections import Counter

import pytest

from replaylake.llm import language
from replaylake.llm.queries import predicted_languages, read_corpus
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    SYLLABLES,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 60, lang))
        for lang in SYLLABLES
        for seed in range(10)
    ]
    edge_case_rows = [(None, generate_text(0, 900, "de")), ("xx", None), ("en", "")]
    return language.train(
        with_conflicting_columns(table(spark, rows + edge_case_rows, LABELLED_SCHEMA))
    )


def test_held_out_accuracy_on_sample_corpus(spark, small_dir):
    predictions_df = predicted_languages(spark, small_dir).filter(
        "held_out AND lang_pred != 'und'"
    )
    rows = collect_sorted_rows(
        predictions_df.join(read_corpus(spark, small_dir), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert len(rows) > 150
    assert sum(label == prediction for label, prediction in rows) >= 0.97 * len(rows)


def test_classifies_short_and_long_texts_in_each_language(spark, model):
    rows = [
        (lang, generate_text("new", n, lang))
        for lang in SYLLABLES
        for n in (3, 3, 30_000)
    ]
    docs_df = with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA))
    result = collect_sorted_rows(
        language.with_language(docs_df, model), "lang", "lang_pred", "score"
    )
    assert model.languages == ("de", "en", "es", "ru") and len(result) == len(rows)
    assert all(
        label == prediction and 0.9 < score <= 1 for label, prediction, score in result
    )


def test_long_text_is_scored_without_truncation(spark, model):
    docs_df = make_documents(
        spark, [generate_text(1, 5000, "en") + " " + generate_text(2, 15_000, "es")]
    )
    assert collect_sorted_rows(language.with_language(docs_df, model), "lang_pred") == [
        ("es",)
    ]


def test_scores_match_naive_bayes_without_feature_hashing(spark):
    def extract_ngrams(text):
        padded = [f" {word} " for word in text.lower().split()]
        return [
            w[i : i + n] for w in padded for n in (1, 2) for i in range(len(w) - n + 1)
        ]

    features = language.NgramFeatures(max_order=2)
    rows = [("a", "ab abb"), ("a", "Ab"), ("b", "ba b")]
    likelihoods = {}
    for lang, prior in (("a", 2 / 3), ("b", 1 / 3)):
        counts = Counter(
            extract_ngrams(" ".join(text for label, text in rows if label == lang))
        )
        total = counts.total() + features.n_buckets
        likelihoods[lang] = prior * math.prod(
            (counts[g] + 1) / total for g in extract_ngrams("BAB")
        )
    model = language.train(table(spark, rows, LABELLED_SCHEMA), features, smoothing=1.0)
    prediction = language.with_language(make_documents(spark, ["BAB"]), model).first()
    assert prediction.lang_pred == max(likelihoods, key=likelihoods.get)
    assert prediction.score == pytest.approx(
        max(likelihoods.values()) / sum(likelihoods.values())
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = make_documents(spark, [None, "", " \n", "12 + 3 = 15 🙂", "漢"])
    result = collect_sorted_rows(
        language.with_language(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert result[:4] == [(doc_id, "und", 0.0) for doc_id in range(4)]
    assert result[4][1] in model.languages


def test_ties_are_broken_alphabetically(spark):
    model = language.train(
        table(spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    )
    predictions_df = language.with_language(make_documents(spark, ["same"]), model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("a", 0.5)]


def test_handles_empty_prediction_and_training_inputs(spark, model):
    assert language.with_language(make_documents(spark, []), model).collect() == []
    empty_model = language.train(make_documents(spark, []))
    predictions_df = language.with_language(
        make_documents(spark, ["text"]), empty_model
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]


def test_rejects_model_too_large_to_broadcast(spark):
    train_df = table(spark, [(str(i), "text") for i in range(3)], LABELLED_SCHEMA)
    with pytest.raises(ValueError, match="languages"):
        language.train(train_df, language.NgramFeatures(n_buckets=2**24))
