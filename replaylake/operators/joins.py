"""Size-based join strategies and a helper for unioning multiple DataFrames."""

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from replaylake.functions.sql import identifier, aliased_columns, all_not_null
from replaylake.runtime import materialize, materialize_with_metrics

MAX_BROADCAST_BYTES = 64 * 2**20

# A join key with more rows than this is considered hot and is salted across several tasks.
MAX_ROWS_PER_KEY = 1_000_000

_ROW_OVERHEAD_BYTES = 40


def hint_shuffle_join(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with event volume is never broadcast.

    Spark estimates sizes from compressed files, and event tables compress about 20x.
    """
    return side.hint("merge")


def hint_skew_join(side: DataFrame, key: str) -> DataFrame:
    """Like :func:`hint_shuffle_join`, for a side that was just grouped by its join ``key``.

    Spark splits skewed partitions only if it shuffles both sides for the join. Wrapping the key
    in a no-op expression hides this side's existing partitioning from the planner.
    """
    return hint_shuffle_join(side.withColumn(key, F.greatest(key, key)))


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Materialize a join side and hint a broadcast join if it is small, or a shuffle join if not."""
    return measure_join_side(side)[0]


def measure_join_side(
    side: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`broadcast_if_small`, but also compute global ``aggregates`` in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        side, size=size_in_bytes(side), **aggregates
    )
    return hint_join_by_size(materialized_df, metrics["size"]), metrics


def hint_join_by_size(side: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a broadcast or shuffle join based on the side's measured size."""
    return (
        F.broadcast(side) if n_bytes <= MAX_BROADCAST_BYTES else hint_shuffle_join(side)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Inner- or left-join ``df`` to a lookup table with one row per ``key``, handling skew.

    A small lookup table is broadcast. Otherwise the keys of ``df`` are counted first. Rows with a
    hot key, which may be null, are salted by the ``spread_by`` column, and only the lookup rows
    for those keys are replicated. Spark's built-in skew handling cannot do this when the lookup
    table was just grouped by the join key.
    """
    lookup_df, metrics = materialize_with_metrics(
        lookup_df, size=size_in_bytes(lookup_df)
    )
    if metrics["size"] <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(key), how)

    key_hash = aliased_columns(_key=f"xxhash64({', '.join(key)})")
    bucket_counts = df.groupBy(*key_hash).agg(
        *aliased_columns(_shares=f"ceil(count(*) / {MAX_ROWS_PER_KEY})")
    )
    hot_keys = broadcast_if_small(bucket_counts.filter("_shares > 1"))

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = side.select("*", *key_hash).join(hot_keys, "_key", "left")
        return joined_df.selectExpr(
            *map(identifier, side.columns), f"{salt_expr} AS _salt"
        )

    salted_df = add_salt(df, f"nvl2(_shares, pmod(xxhash64({spread_by}), _shares), 0)")
    replicated_df = add_salt(
        lookup_df, "explode(sequence(0, coalesce(_shares, 1) - 1))"
    )
    return salted_df.join(hint_shuffle_join(replicated_df), [*key, "_salt"], how).drop(
        "_salt"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


class ValueSet:
    """The materialized distinct values of one column, used to filter large tables.

    The set's size is measured during materialization. A small set is broadcast to avoid shuffling
    the large table; a larger one uses a shuffle join.
    """

    def __init__(self, values_df: DataFrame):
        (self.column,) = values_df.columns
        distinct_df = values_df.toDF("_member").distinct()
        self._saved, metrics = materialize_with_metrics(
            distinct_df,
            size=size_in_bytes(distinct_df),
            low="min(_member)",
            high="max(_member)",
        )
        self._is_small = metrics["size"] <= MAX_BROADCAST_BYTES
        self._members = hint_join_by_size(self._saved, metrics["size"])
        self._range = metrics["low"], metrics["high"]
        self._n_words = MAX_BROADCAST_BYTES // (_ROW_OVERHEAD_BYTES + 16)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` by set membership without a shuffle. False positives may remain.

        The set's min/max range is pushed down to the scan. A large set is approximated by the
        largest Bloom filter that can be broadcast, so the false positive rate rises only gradually.
        """
        in_range_df = df.filter(F.col(self.column).between(*self._range))
        if self._is_small:
            return self.keep_by(in_range_df, self.column)
        if self._n_words < 1:
            return in_range_df
        word_index, mask = self._bloom_bits(
            f"try_cast({self.column} AS {self._saved.dtypes[0][1]})"
        )
        might_contain = F.expr(f"{word_index} = _word AND (~_bits & {mask}) = 0")
        return in_range_df.join(self._bloom_words, might_contain, "left_semi")

    def keep_by(self, df: DataFrame, value: str) -> DataFrame:
        """Return the rows for which the expression ``value`` is in the set.

        A large set usually matches nearly all rows, so this anti-joins on the values missing from
        the set instead. That still avoids shuffling ``df`` as long as few values are missing.
        """
        if self._is_small:
            return self._join(df, value, "left_semi")
        distinct_df = df.selectExpr(f"{value} AS {self.column}").distinct()
        missing_values = ValueSet(self.remove(distinct_df))
        return missing_values._join(df.filter(all_not_null(value)), value, "left_anti")

    def remove(self, df: DataFrame) -> DataFrame:
        """Return the rows whose column value is not in the set."""
        return self._join(df, self.column, "left_anti")

    def _join(self, df: DataFrame, value: str, how: str) -> DataFrame:
        return df.join(self._members, F.expr(f"{value} = _member"), how)

    @cached_property
    def _bloom_words(self) -> DataFrame:
        word_index, mask = self._bloom_bits("_member")
        words_df = self._saved.groupBy(*aliased_columns(_word=word_index)).agg(
            *aliased_columns(_bits=f"bit_or({mask})")
        )
        return F.broadcast(materialize(words_df))

    def _bloom_bits(self, value: str) -> tuple[str, str]:
        """Build SQL for the Bloom filter word index and three-bit mask of ``value``."""
        bits = (
            f"shiftleft(1L, int(xxhash64({value}) >>> {shift} & 63))"
            for shift in (46, 52, 58)
        )
        return f"pmod(xxhash64({value}), {self._n_words})", f"({' | '.join(bits)})"


def size_in_bytes(df: DataFrame) -> str:
    """Build a SQL aggregate that estimates the memory ``df`` would use in a hash table."""
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L"]
    for field in df.schema:
        name = identifier(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(f"coalesce(octet_length(to_json({name})), 0)")
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"
