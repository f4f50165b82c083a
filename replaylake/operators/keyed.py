"""Keyed operations: first row per key, insert-if-absent, and deduplication of redelivered rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylake.functions.sql import aliased_columns, over, all_not_null
from replaylake.operators.sizing import repartition_by_size

# Identifies a parsed row and defines arrival order. Rows that match on these are duplicates.
ROW_ID = ["file_path", "row_num"]

# Maximum number of rows per key that a single task may sort.
MAX_GROUP_ROWS = 100_000


class KeyCounts(NamedTuple):
    """The total row count, and whether any key has more than :data:`MAX_GROUP_ROWS` rows."""

    n_rows: int
    is_hot: bool

    @classmethod
    def of(cls, total: int, largest: int) -> "KeyCounts":
        """Create an instance from the ``total`` row count and the ``largest`` per-key count."""
        return cls(total, largest > MAX_GROUP_ROWS)


def count_keys(rows: DataFrame, key: Sequence[str]) -> KeyCounts:
    """Count the rows and check for hot keys, reading only the ``key`` columns."""
    counts_df = rows.groupBy(*key).count()
    total, largest = counts_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    return KeyCounts.of(total, largest)


def has_hot_key(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any key exceeds :data:`MAX_GROUP_ROWS` rows, reading only the key columns."""
    return count_keys(rows, key).is_hot


def partition_once(
    rows: DataFrame, coarse_key: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Repartition by all given columns so that later steps within those groups need no shuffle.

    Rows are first counted by ``coarse_key``. If any key is hot, the input is returned unchanged
    and each later step shuffles by its own finer-grained key.
    """
    n_rows, is_hot = count_keys(rows, coarse_key)
    return (
        rows
        if is_hot
        else repartition_by_size(rows, [*coarse_key, *extra_columns], n_rows)
    )


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Distribute parsed rows evenly across shuffle partitions, regardless of key, without sorting.

    Adjacent rows in a recording stay together, since they often share a key. Duplicates of a row
    are only guaranteed to be colocated if they come from the same input partition.
    """
    return rows.repartition(
        "file_path", F.shiftright("row_num", 10), F.spark_partition_id()
    )


def top_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Keep the first ``n`` rows per key by ``order``. Null is treated as a regular key value.

    Spark applies the limit before and after the shuffle, so a hot key shuffles only ``n`` rows per
    input task.
    """
    ranked_df = rows.selectExpr("*", f"row_number() {over(key, order)} AS _rank")
    return ranked_df.filter(f"_rank <= {n}").drop("_rank")


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    exempt: str | None = None,
    *,
    shuffle_first: bool = False,
) -> DataFrame:
    """Keep the first row per key by ``order``, plus every row for which ``exempt`` is true.

    Exempt rows do not take part in deduplication. They share the shuffle to avoid a second scan,
    but each gets its own window partition to prevent skew. Even duplicates of an exempt row share
    a window partition only if they come from the same input partition.

    By default each input task sorts all its rows to deduplicate before the shuffle, and a Parquet
    row group of any size goes to one task. With ``shuffle_first`` only the shuffle partitions are
    sorted, but all rows of a key go to the same partition, so there must be no hot keys.
    """
    if exempt is None:
        return top_per_key(
            rows.repartition(*key) if shuffle_first else rows, key, order, 1
        )
    # Exempt duplicates tie at rank 1. The generated ID only breaks ties between non-exempt
    # duplicates, which are identical, so a retried task can safely assign different IDs.
    tagged_df = rows.selectExpr(
        "*",
        f"if({exempt}, struct({', '.join(order)}, spark_partition_id()), NULL) AS _apart",
        f"if({exempt}, NULL, monotonically_increasing_id()) AS _serial",
    )
    if shuffle_first:
        tagged_df = tagged_df.repartition(*key, "_apart")
    rank_expr = f"rank() {over([*key, '_apart'], [*order, '_serial'])} AS _rank"
    return (
        tagged_df.selectExpr("*", rank_expr)
        .filter("_rank = 1")
        .drop("_apart", "_serial", "_rank")
    )


def insert_ignore(
    batch: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    exempt: str = "false",
    *,
    shuffle_first: bool = False,
) -> DataFrame:
    """Return the rows of ``batch`` that a table with a unique index on ``key`` would accept.

    Existing rows take precedence, and within the batch the first row by ``order`` is kept. As
    with a unique index, keys that contain a null never conflict, so those rows are all kept, as
    are ``exempt`` rows. Existing keys are ranked in the same window, ahead of the batch, which
    resolves both kinds of conflict in a single shuffle. See :func:`first_per_key` for
    ``shuffle_first``.
    """
    key_not_null = all_not_null(*key)
    candidates_df = batch.selectExpr("*", "true AS _is_new").unionByName(
        existing_df.filter(key_not_null).selectExpr(*key, "false AS _is_new"),
        allowMissingColumns=True,
    )
    is_exempt = f"NOT {key_not_null} OR ({exempt})"
    deduplicated_df = first_per_key(
        candidates_df, key, ["_is_new", *order], is_exempt, shuffle_first=shuffle_first
    )
    return deduplicated_df.filter("_is_new").drop("_is_new")


def deduplicate_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Select the row ID and ``columns`` from parsed rows, and drop redelivered duplicates."""
    return rows.selectExpr(*ROW_ID, *columns).distinct()


def count_distinct_rows(
    rows: DataFrame, group: Sequence[str], **aggregates: str
) -> DataFrame:
    """Count distinct parsed rows, returning partial counts for the caller to sum.

    Returns ``file_path``, ``group`` and ``n_rows`` for every 64 consecutive row numbers. Each such
    range shares one bitmask, so adjacent rows are aggregated map-side, whereas a plain ``distinct``
    would shuffle every row. Extra ``aggregates`` must be unaffected by duplicates, like min or max.
    """
    count_expr = "bigint(bit_count(bit_or(shiftleft(1L, int(row_num & 63)))))"
    return (
        rows.groupBy(
            "file_path", *group, *aliased_columns(_word="shiftright(row_num, 6)")
        )
        .agg(*aliased_columns(n_rows=count_expr, **aggregates))
        .drop("_word")
    )
