"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-grams are extracted from lower-cased words padded with a space at both ends. Each batch's sparse
document-feature matrix is factored into document-word and word-feature matrices, so that each
distinct word is hashed and scored once.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from replaylake.functions.sql import sum_columns
from replaylake.llm.batches import (
    Columns,
    code_points,
    map_batches,
    parent_indices,
    mix64,
    split_words,
    segment_sums,
    with_computed_columns,
)
from replaylake.llm.characters import script_table

UNDETERMINED = "und"
MAX_MODEL_BYTES = 128 * 2**20


@dataclass(frozen=True)
class NgramFeatures:
    """N-grams of one to ``max_order`` characters, hashed into ``n_buckets``."""

    max_order: int = 4
    n_buckets: int = 2**17

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash bucket of every n-gram in ``words``."""
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(words).cast(pa.string()), "", " "
        )
        codepoints, offsets = code_points(padded)
        word_indices = parent_indices(offsets)
        hashes = np.zeros(len(codepoints) + 1, np.uint64)
        rows, buckets = [], []
        for shift in range(self.max_order):
            hashes = mix64(hashes[:-1] + codepoints[shift:] + np.uint64(1))
            is_within_word = word_indices[: len(hashes)] == word_indices[shift:]
            rows.append(word_indices[shift:][is_within_word])
            buckets.append((hashes[is_within_word] % self.n_buckets).astype(np.int64))
        return np.concatenate(rows), np.concatenate(buckets)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and per-bucket log probabilities for each language."""

    features: NgramFeatures
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train(
    docs: DataFrame, features: NgramFeatures = NgramFeatures(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the n-gram counts of each full ``text``, using ``lang`` as the label.

    Rows with a null in either column are skipped, and duplicate rows count each time. Only
    aggregated counts are collected to the driver. Raises ``ValueError`` before counting n-grams if
    the model would exceed ``MAX_MODEL_BYTES``.
    """
    labelled = docs.select("lang", "text").dropna()
    max_languages = MAX_MODEL_BYTES // (4 * features.n_buckets)
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {features.n_buckets} buckets"
        )
    languages = tuple(doc_counts)

    count_ngrams = partial(_count_ngrams, features, languages)
    partial_counts = map_batches(
        labelled, count_ngrams, "language int, bucket int, n long"
    )
    totals = (
        partial_counts.groupBy("language", "bucket").agg(*sum_columns("n")).toArrow()
    )
    counts = np.full((len(languages), features.n_buckets), smoothing)
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] += totals[
        "n"
    ].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        features, languages, np.log(priors / priors.sum()), log_probabilities
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its posterior probability ``score``, using only ``text``.

    Predicts ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the first language in code point order. All rows and columns are kept.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        partial(_predict, broadcast_model),
        "lang_pred string, score double",
        "text",
    )


def _count_ngrams(
    features: NgramFeatures,
    languages: tuple[str, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    counts = defaultdict(partial(np.zeros, features.n_buckets))
    for batch in batches:
        words = split_words(batch["text"])
        word_indices, buckets = features.of(words.distinct)
        labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        word_labels = np.repeat(labels, np.diff(words.bounds))
        for label in np.unique(labels):
            word_counts = np.bincount(
                words.codes[word_labels == label], minlength=len(words.distinct)
            )
            counts[label] += np.bincount(
                buckets, word_counts[word_indices], features.n_buckets
            )
    for label, row in counts.items():
        (nonzero,) = row.nonzero()
        yield {
            "language": np.full(len(nonzero), label),
            "bucket": nonzero,
            "n": row[nonzero],
        }


def _predict(shared: Broadcast, texts: pa.Array) -> Columns:
    model: LanguageModel = shared.value
    if not model.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    words = split_words(texts)
    word_indices, buckets = model.features.of(words.distinct)
    codepoints, offsets = code_points(words.distinct)
    has_letter = segment_sums(script_table()[codepoints] > 0, offsets) > 0

    scores = np.empty((len(model.languages), len(texts)))
    for label, weights in enumerate(model.log_probabilities):
        # Ignore standalone numbers and symbols, which carry no language signal.
        word_scores = (
            np.bincount(word_indices, weights[buckets], len(words.distinct))
            * has_letter
        )
        scores[label] = model.log_priors[label] + segment_sums(
            word_scores[words.codes], words.bounds
        )
    posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
    predicted = np.array(model.languages, object)[scores.argmax(axis=0)]
    is_known = segment_sums(has_letter[words.codes], words.bounds) > 0
    return {
        "lang_pred": np.where(is_known, predicted, UNDETERMINED),
        "score": posterior * is_known,
    }
