"""Queries that run each corpus operator on a full input table with production parameters."""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replaylake.functions.sql import aliased_columns
from replaylake.llm import (
    bpe,
    language,
    lines,
    mixing,
    neighbours,
    quality,
    simhash,
    substrings,
    templates,
    token_counts,
)
from replaylake.llm.batches import Columns, flatten_lists, with_computed_columns
from replaylake.llm.vocabularies import tokenizer_file

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_MODEL = "piece_bpe_32k.model"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
CONTEXT_TOKENS = 4096


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fertility_vocabularies() -> list[str]:
    """Return the paths of the vocabularies used for quality filtering."""
    return list(map(tokenizer_file, FERTILITY_VOCABULARIES))


def rotating_weights() -> mixing.MixConfig:
    """Return the production mix, with weights cycling through 1, 2, 3 in source name order."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return mixing.MixConfig(weight=source_idx % 3 + 1)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is a multiple of 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    extracted = templates.extract_text(read_corpus(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against its language's thresholds."""
    docs = read_corpus(spark, data_dir).select("doc_id", "lang", "text")
    metrics = quality.with_quality_metrics(docs, fertility_vocabularies()).drop("text")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.with_verdicts(metrics).selectExpr(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "rejected_for",
        "script",
        "array_min(fertility.chars_per_token) AS chars_per_token",
        "array_max(fertility.fallback_share) AS fallback_share",
        "array_min(fertility.entropy) AS entropy",
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and decoded text."""
    path = tokenizer_file(ENCODING_TOKENIZER)
    decoded = bpe.decode(bpe.encode(read_corpus(spark, data_dir), path), path)
    return with_computed_columns(
        decoded, _ids_sha256, "ids_sha256 string", "token_ids"
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and assigned shards in the production mix."""
    plan = mixing.plan_mix(read_corpus(spark, data_dir), rotating_weights())
    columns = ["doc_id", "size", "source_size", "target"]
    return (
        plan.groupBy("key", "source", "n_rows", *columns)
        .agg(
            *aliased_columns(
                taken="size * count(shard)", shards="sort_array(collect_list(shard))"
            )
        )
        .selectExpr(
            *columns,
            "taken",
            "source",
            "shards",
            "explode(sequence(1, n_rows)) AS copy",
        )
        .drop("copy")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and how many of its characters fit in the context window."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    counted = token_counts.with_prefix_counts(docs, tokenizer_file(COUNTING_MODEL))
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    prefix_length = F.when(
        over_limit, token_counts.longest_prefix_within(CONTEXT_TOKENS)
    )
    return counted.select(
        "doc_id",
        *aliased_columns(n_bytes="bigint(coalesce(octet_length(text), 0))"),
        "n_tokens",
        over_limit.alias("over_limit"),
        prefix_length.otherwise(F.size("prefix_counts") - 1).alias(
            "chars_within_limit"
        ),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return lines.remove_duplicate_lines(docs).withColumn(
        "n_removed", F.size("removed_lines")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and run it on all of them."""
    docs = read_corpus(spark, data_dir).selectExpr(
        "doc_id", "crc32(string(doc_id)) % 5 = 0 AS held_out", "lang", "text"
    )
    model = language.train(docs.filter("NOT held_out"))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in earlier documents and checksum the remaining text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return substrings.remove_repeats(docs).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def _ids_sha256(lists: pa.Array) -> Columns:
    ids, offsets = flatten_lists(lists)
    ids = ids.astype("<u4")
    return {
        "ids_sha256": [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ]
    }
