"""Text quality filters based on tokeniser fertility.

Public vocabularies are trained on prose, so low-quality text tokenises differently: few characters
per token, frequent byte fallback, or the same few tokens repeated. Typical values depend on the
language and script. Each (language, script) group is checked against a tolerance around its own
medians, and against hard limits for its script in case the whole group is low quality.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from replaylake.functions.sql import aliased_columns
from replaylake.llm.batches import (
    Columns,
    Parts,
    to_list_array,
    code_points,
    parent_indices,
    mix64,
    split_words,
    segment_sums,
    with_computed_columns,
)
from replaylake.llm.characters import NO_LETTER, OTHER_SCRIPT, SCRIPTS, script_table
from replaylake.llm.tables import pack_and_join, save, unpack
from replaylake.llm.vocabularies import Vocabulary, load_vocabulary, with_leading_space

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

MAX_CHARS_PER_TOKEN = 8.0

# Per script: (minimum characters per token, maximum fallback share, minimum entropy).
SCRIPT_LIMITS = {
    "latin": (1.0, 0.6, 3.5),
    "greek": (0.6, 0.6, 3.0),
    "cyrillic": (0.8, 0.6, 3.5),
    "hebrew": (0.5, 0.8, 3.0),
    "arabic": (0.5, 0.8, 3.0),
    "devanagari": (0.3, 1.0, 2.0),
    "thai": (0.3, 1.0, 2.0),
    "hangul": (0.3, 1.0, 2.5),
    "han": (0.3, 1.0, 3.0),
    OTHER_SCRIPT: (0.2, 1.0, 1.0),
}

_METRICS = ("chars_per_token", "fallback_share", "entropy")
_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, script string,
    fertility array<struct<
        n_tokens: long, chars_per_token: double, fallback_share: double, entropy: double>>"""
_GROUP = "struct(lang, script)"


@dataclass(frozen=True)
class Tolerance:
    """Allowed deviation of a text's metrics from its group's medians.

    Characters per token and entropy may be lower by a fraction of the median, and the fallback
    share may be higher by an absolute amount. Short texts vary more, so each tolerance is widened
    by ``noise / sqrt(tokens)``.
    """

    chars_per_token: float = 0.35
    fallback_share: float = 0.25
    entropy: float = 0.17
    noise: float = 0.6


def with_quality_metrics(docs: DataFrame, vocabulary_paths: Sequence[str]) -> DataFrame:
    """Add or replace the metrics for :func:`with_verdicts`, computed over each full ``text``.

    - ``n_words``, ``word_chars`` and ``n_symbols``, the count of characters found in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by 5-grams that occur more than once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``script``: the most common script among the letters, or ``none``.
    - ``fertility``, per vocabulary: token count, word characters per token, byte fallback share,
      and token collision entropy in bits, which does not grow with length. Words are encoded with
      single spaces, so indentation and line endings have no effect.

    A null or empty text gets all zeros and fails. All rows and other columns are preserved.
    """
    return with_computed_columns(
        docs, partial(_compute_metrics, tuple(vocabulary_paths)), _SCHEMA, "text"
    )


def compute_group_medians(metrics: DataFrame) -> DataFrame:
    """Compute per-vocabulary ``medians`` for each (language, script) ``key``.

    Uses the metrics, rounded to two decimals, of all texts that pass the base rules. Duplicates
    count once, so a heavily duplicated text does not skew the medians. A null language is treated
    as its own group.
    """
    distinct_metrics = (
        metrics.where("NOT base_failed")
        .select(*aliased_columns(key=_GROUP), "fertility")
        .distinct()
    )
    medians = ", ".join(f"median(round(own.{name}, 2)) AS {name}" for name in _METRICS)
    return (
        distinct_metrics.selectExpr("key", "posexplode(fertility) AS (vocabulary, own)")
        .groupBy("key", "vocabulary")
        .agg(*aliased_columns(medians=f"struct(vocabulary, {medians})"))
        .groupBy("key")
        .agg(*aliased_columns(medians="sort_array(collect_list(medians))"))
    )


def with_verdicts(metrics: DataFrame, tolerance: Tolerance = Tolerance()) -> DataFrame:
    """Add or replace ``kept`` and ``rejected_for`` (the first failed rule, or null).

    Expects the output of :func:`with_quality_metrics` with a ``lang`` column. A text must be within
    tolerance for every vocabulary. Identical rows get identical verdicts, and empty input gives
    empty output.
    """
    metrics = save(metrics)
    limit_entries = ", ".join(
        f"'{script}', struct({min_chars}d AS chars_per_token, {max_fallback}d AS fallback_share,"
        f" {min_entropy}d AS entropy)"
        for script, (min_chars, max_fallback, min_entropy) in SCRIPT_LIMITS.items()
    )
    hard_limits = f"map({limit_entries})[row.script]"
    noise = f"{tolerance.noise} / sqrt(own.n_tokens)"
    violations = f"""
        zip_with(row.fertility, medians, (own, usual) -> CASE
            WHEN own.fallback_share > least({hard_limits}.fallback_share,
                usual.fallback_share + {tolerance.fallback_share} + {noise})
            THEN 'fallback_share'
            WHEN own.chars_per_token NOT BETWEEN greatest({hard_limits}.chars_per_token,
                usual.chars_per_token * (1 - {tolerance.chars_per_token} - {noise}))
                AND {MAX_CHARS_PER_TOKEN}
            THEN 'chars_per_token'
            WHEN own.entropy < greatest({hard_limits}.entropy,
                usual.entropy * (1 - {tolerance.entropy} - {noise}))
            THEN 'entropy'
        END)"""
    reason = f"""
        CASE WHEN row.base_failed THEN 'base' WHEN row.script = '{NO_LETTER}' THEN 'no_letter'
        ELSE get(array_compact({violations}), 0) END"""
    evaluated = pack_and_join(metrics, compute_group_medians(metrics), _GROUP).select(
        "row", *aliased_columns(reason=reason)
    )
    return unpack(evaluated, kept="reason IS NULL", rejected_for="reason")


def drop_rejected(
    docs: DataFrame, vocabulary_paths: Sequence[str], tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return the rows that pass :func:`with_verdicts`, unchanged, without materialising texts."""
    key = "struct(doc_id, lang, xxhash64(text) AS digest)"
    metrics = with_quality_metrics(
        docs.select(*aliased_columns(key=key), "lang", "text"), vocabulary_paths
    )
    rejected = with_verdicts(metrics.drop("text"), tolerance).where("NOT kept")
    flagged = pack_and_join(docs, rejected.select("key", "kept").distinct(), key)
    return unpack(flagged.where("kept IS NULL"))


def _compute_metrics(vocabulary_paths: tuple[str, ...], texts: pa.Array) -> Columns:
    words = split_words(texts)
    codepoints, word_offsets = code_points(words.distinct)
    n_words = np.diff(words.bounds)
    n_repeat_words = _count_repeat_words(words)

    def count_characters(mask: np.ndarray) -> np.ndarray:
        if not mask.any():
            return np.zeros(len(texts), np.int64)
        return segment_sums(segment_sums(mask, word_offsets)[words.codes], words.bounds)

    word_chars = segment_sums(np.diff(word_offsets)[words.codes], words.bounds)
    script_ids = script_table()[codepoints]
    letter_counts = [
        count_characters((script_ids == i) & (i > 0)) for i in range(len(SCRIPTS))
    ]

    chunks = words._replace(distinct=with_leading_space(words.distinct))
    fertility = [
        _fertility(load_vocabulary(path), chunks, word_chars)
        for path in vocabulary_paths
    ]
    indices_by_text = (
        np.arange(len(fertility) * len(texts)).reshape(len(fertility), -1).T.ravel()
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": count_characters(np.isin(codepoints, list(map(ord, SYMBOLS)))),
        "n_dup_lines": list(
            map(_count_dup_lines, pc.cast(texts, pa.large_binary()).to_pylist())
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
        "script": np.array(SCRIPTS, object)[np.argmax(letter_counts, axis=0)],
        "fertility": to_list_array(
            pa.concat_arrays(fertility).take(indices_by_text),
            np.arange(len(texts) + 1) * len(fertility),
        ),
    }


def _fertility(
    vocabulary: Vocabulary, chunks: Parts, word_chars: np.ndarray
) -> pa.StructArray:
    token_ids, offsets = vocabulary.encode_chunks(chunks)
    n_tokens = np.diff(offsets)
    n_fallback = segment_sums(np.isin(token_ids, vocabulary.fallback_ids), offsets)
    packed_keys, counts = np.unique(
        parent_indices(offsets) << 32 | token_ids, return_counts=True
    )
    n_collisions = np.bincount(packed_keys >> 32, counts * (counts - 1), len(n_tokens))
    entropy = np.log2((n_tokens * (n_tokens - 1) + 1) / (n_collisions + 1))
    divisor = np.maximum(n_tokens, 1)
    columns = [n_tokens, word_chars / divisor, n_fallback / divisor, entropy]
    return pa.StructArray.from_arrays(columns, ["n_tokens", *_METRICS])


def _count_dup_lines(text: bytes | None) -> int:
    lines = list(filter(bytes.strip, (text or b"").split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeat_words(words: Parts) -> np.ndarray:
    """Count words in repeated n-grams, finding candidates by hash and then comparing exactly."""
    text_idx = parent_indices(words.bounds)
    starts = np.flatnonzero(
        np.arange(len(text_idx)) + REPEAT_WINDOW <= words.bounds[text_idx + 1]
    )
    columns = [
        text_idx[starts],
        *(words.codes[starts + offset] for offset in range(REPEAT_WINDOW)),
    ]
    hashes = np.zeros(len(starts), np.uint64)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64))
    candidates = np.flatnonzero(pd.Series(hashes).duplicated(keep=False))
    ngrams = pd.DataFrame({i: column[candidates] for i, column in enumerate(columns)})
    repeat_starts = starts[candidates[ngrams.duplicated(keep=False).to_numpy(bool)]]
    is_covered = np.zeros(len(text_idx), bool)
    is_covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_covered, words.bounds)
