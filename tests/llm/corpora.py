"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er an in on re ed ing ly st ou ea wh nd".split(),
    "de": "sch ung ein keit ver ach zu ä ü ö ß pf lich ge".split(),
    "es": "ción os as ado que ñ ll rr mente í ó ez ue ja".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть щи ля".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "  padded   and\ttabbed \n\n text \r\n",
    "no break spaces　are \u0085 not   ascii",
    "ÉCOLE İstanbul ΟΔΟΣ ﬁn é ́ 각",
    "漢字とかなの文章には空白がありません。🙂👩‍👩‍👧 𝔘𝔫𝔦",
    "<|startoftext|>it's<|endoftext|> we'll!'ll <s> </s> <unk> <0x41>",
    "▁ a▁ ▁b ▁▁  \x00 \x1f 12345 3.14",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """key row id line lines removed repeats fingerprint kept size shard epoch start
    digest score n_words n_tokens decoded host place copy _key _salt _shares point rank""".split()


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate reproducible random words from the syllables of ``lang``."""
    rng = random.Random(str(seed))
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0, in up to three partitions."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    rows = [
        (doc_id, text, "en", f"s{(doc_id or 0) % 3}", len(text or ""))
        for doc_id, text in records
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a checkpointed DataFrame with up to three partitions."""
    return spark.createDataFrame(rows, schema).coalesce(3).checkpoint()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus one with a dotted name."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def assert_matches_corpus_sql(
    result_df: DataFrame, docs_df: DataFrame, sql: str
) -> None:
    """Assert that the rows match ``sql`` in DuckDB with ``docs_df`` registered as ``documents``."""
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.toArrow())
        expected = conn.sql(sql)
        assert_same_rows(
            collect_sorted_rows(result_df, *expected.columns), expected.fetchall()
        )
