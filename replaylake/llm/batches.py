"""Helpers for running vectorised Python on Arrow batches and viewing texts as flat arrays.

A flat array concatenates the values of all texts. Its ``offsets`` have one more entry than there
are texts: the values of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from replaylake.runtime import ship_library

BATCH_BYTES = 2 * 2**20

Columns = Mapping[str, pa.Array | np.ndarray | Sequence] | pa.RecordBatch


def prepare_workers(df: DataFrame) -> DataFrame:
    """Ship the library to the session's Python workers and limit the Arrow batch size.

    Texts expand considerably as token or hash arrays, so batches are capped in bytes.
    """
    ship_library(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def with_computed_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *input_cols: str | Column
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to ``input_cols``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate(*arrays: pa.Array) -> pa.Array:
        return _to_record_batch(func(*arrays), arrow_schema).to_struct_array()

    prepare_workers(df)
    result = F.arrow_udf(evaluate, spark_schema)(*input_cols)
    return df.withColumns({name: result[name] for name in spark_schema.names})


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches, producing any number of rows with ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return prepare_workers(df).mapInArrow(evaluate, schema)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` per group, producing rows with ``schema``. Each group must fit in memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(group: pa.Table) -> pa.Table:
        return pa.table(_to_record_batch(func(_to_single_batch(group)), arrow_schema))

    return prepare_workers(df).groupBy(*key_cols).applyInArrow(evaluate, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, for two DataFrames. Keys present on only one side yield no rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not (left_group.num_rows and right_group.num_rows):
            return arrow_schema.empty_table()
        columns = func(_to_single_batch(left_group), _to_single_batch(right_group))
        return pa.table(_to_record_batch(columns, arrow_schema))

    # Re-alias the columns, because Spark prunes the wrong ones if both sides share a source table.
    right = right.toDF(*right.columns)
    groups = prepare_workers(left).groupBy(*key_cols).cogroup(right.groupBy(*key_cols))
    return groups.applyInArrow(evaluate, schema)


class Parts(NamedTuple):
    """Dictionary-encoded text parts: ``codes`` index ``distinct``; ``bounds`` holds the offsets."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, parts: pa.Array, offsets: np.ndarray) -> "Parts":
        """Dictionary-encode a flat array of parts, so each distinct value is processed once."""
        encoded = parts.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array) -> Parts:
    """Split texts on ASCII whitespace. A null text yields no words."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    parts = lists.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    return Parts.of(
        parts.filter(is_word), lengths_to_offsets(is_word)[lists.offsets.to_numpy()]
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of all texts. Nulls are treated as empty."""
    data, _ = utf8_bytes(texts)
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return points, lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def flatten_lists(lists: pa.Array, null_item: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into values and offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).fill_null(null_item).to_numpy(), lengths_to_offsets(
        lengths
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an array with one list per text from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths``, with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each text."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _to_single_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.concat_batches(table.to_batches())


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    # Workers are reused across tasks and would otherwise hold their peak memory while others run.
    pa.default_memory_pool().release_unused()
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )
