"""Corpus pipeline: filter, deduplicate, mix and tokenize raw documents into shuffled token ids.

Each stage takes the session, the previous stage's output and the input data directory. Its output
is checkpointed to shared storage, so losing an executor recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.llm import bpe, lines, mixing, quality, simhash
from replaylake.llm.queries import (
    ENCODING_TOKENIZER,
    fertility_vocabularies,
    read_corpus,
    rotating_weights,
)
from replaylake.llm.tables import save
from replaylake.llm.vocabularies import tokenizer_file

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows are kept or dropped together. As in every stage, columns outside
    ``DOCUMENT_COLUMNS`` are ignored.
    """
    return quality.drop_rejected(
        docs.select(DOCUMENT_COLUMNS), fertility_vocabularies()
    )


def cut_duplicate_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that this leaves blank.

    ``n_chars`` is recomputed for modified documents. Null and empty texts pass through unchanged.
    """
    deduped_df = lines.remove_duplicate_lines(docs.select(DOCUMENT_COLUMNS))
    is_unchanged = F.size("removed_lines") == 0
    return (
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each SimHash group.

    Texts with no words form a single group.
    """
    return simhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, then shuffle the documents.

    A null source is treated as its own source. Texts with no words are dropped.
    """
    return mixing.mix(docs.select(DOCUMENT_COLUMNS), rotating_weights()).select(
        DOCUMENT_COLUMNS
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids, with a checksum of the decoded text for downstream validation.

    Duplicate rows are encoded separately. A null text yields no tokens.
    """
    path = tokenizer_file(ENCODING_TOKENIZER)
    return bpe.decode(bpe.encode(docs, path), path).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", cut_duplicate_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``. Empty input yields an empty result."""
    docs = read_corpus(spark, data_dir)
    for _, stage in STAGES:
        docs = save(stage(spark, docs, data_dir))
    return docs
