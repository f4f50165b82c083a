"""Append-only Parquet storage for the tables that the jobs write.

Each write goes to a new directory, ``TABLE/batch=NUMBER[-LABEL]``, and is committed when Spark
writes its ``_SUCCESS`` marker. Readers therefore never see a partial write, a job can append to a
table it is reading, and no data is overwritten or deleted. Concurrent writes to the same table are
not supported.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from replaylake.functions.sql import identifier, literal, over
from replaylake.operators.conform import SchemaMismatch
from replaylake.operators.joins import ValueSet, hint_shuffle_join, union_all
from replaylake.runtime import new_scratch_path
from replaylake.sources.files import HadoopDirectory

_METADATA_FILE = "_table.json"
_BATCH_PREFIX = "batch="
_SNAPSHOT_LABEL = "snapshot"
_REJECTED_ROW_SCHEMA = (
    "struct<file_path:string,row_num:bigint,reason:string,record:string>"
)


@dataclass(frozen=True)
class Table:
    """A directory of Parquet batches that share a declared schema.

    If ``replace_on`` is set, a batch supersedes all earlier rows that match one of its rows on
    those columns. This supports upserts, and retries that replace only their own rows.

    If ``quarantine`` is set, writes need an extra ``rejection`` column. Rows where it is not null
    go to the ``outcome=quarantined`` partition and are excluded from normal reads. Valid and
    rejected rows are thus written in a single pass over the input and committed atomically.
    """

    spark: SparkSession
    folder: HadoopDirectory
    schema: StructType
    partition_by: Sequence[str]
    sort_by: Sequence[str]
    replace_on: Sequence[str]
    quarantine: bool

    def batches(self) -> list[str]:
        """Return the committed batches, oldest first, starting at the latest snapshot if any."""
        committed = self._finished_batches()
        snapshot_indices = [
            i
            for i, name in enumerate(committed)
            if _parse_batch_label(name) == _SNAPSHOT_LABEL
        ]
        return committed[max(snapshot_indices, default=0) :]

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the current table or the given batches. Later writes do not affect the result."""
        batches = self.batches() if batches is None else batches
        df = self._scan(self._parts(batches, "stored") if self.quarantine else batches)
        if self.replace_on and len(batches) > 1:
            rank_expr = f"rank() {over(self.replace_on, ['batch DESC'])} AS _age"
            df = df.selectExpr("*", rank_expr).filter("_age = 1")
        return df.selectExpr(*map(identifier, self.schema.names))

    def rivals_of(self, incoming: DataFrame, column: str) -> DataFrame:
        """Return the existing rows that may match an incoming row on the key column ``column``.

        A key conflict can be in any batch or date. Pruning the table to, for example, the incoming
        match IDs keeps a daily load from shuffling every historical key.
        """
        batches = self.batches()
        existing = self.read(batches)
        return (
            ValueSet(incoming.select(column)).narrow(existing) if batches else existing
        )

    def read_quarantine(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read quarantined rows as ``file_path``, ``row_num``, ``reason`` and ``record`` (text)."""
        batches = self.batches() if batches is None else batches
        record_json = (
            f"to_json(struct({', '.join(map(identifier, self.schema.names))}))"
        )
        return self._scan(self._parts(batches, "quarantined")).selectExpr(
            "rejection.* EXCEPT (record)",
            f"coalesce(rejection.record, {record_json}) AS record",
        )

    def write(self, df: DataFrame, label: str = "", gather: bool = True) -> str:
        """Write ``df`` as a new batch and return the batch name.

        A ``label`` makes the write idempotent: if a committed batch already has it, nothing is
        written and that batch's name is returned. ``gather`` rebalances rows by the partition
        columns, a shuffle that is unnecessary if all rows belong to one partition.
        """
        for name in self._finished_batches() if label else ():
            if _parse_batch_label(name) == label:
                return name
        return self._write(df, label, gather)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Like :meth:`write`, but read back and return the stored rows."""
        return self.read([self.write(df, label)])

    def write_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows whose ``key`` is not in the table yet."""
        existing_keys = self.rivals_of(df, key[0]).select(*key)
        self.write(df.join(hint_shuffle_join(existing_keys), list(key), "left_anti"))

    def compact(self, max_batches: int = 1) -> None:
        """Compact the table into one snapshot if it has more than ``max_batches`` batches.

        Earlier batch directories are retained but no longer read.
        """
        batches = self.batches()
        if len(batches) > max_batches:
            df = self._scan(batches) if self.quarantine else self.read(batches)
            self._write(df.hint("rebalance"), _SNAPSHOT_LABEL)

    def _started_batches(self) -> list[str]:
        return [name for name in self.folder.names() if name.startswith(_BATCH_PREFIX)]

    def _finished_batches(self) -> list[str]:
        return self.folder.names_with("_SUCCESS")

    def _write(self, df: DataFrame, label: str, gather: bool = True) -> str:
        """Write a batch, laying out rows for well-sized files and data skipping."""
        df, partition_columns = self._checked(df), list(self.partition_by)
        if self.quarantine:
            # Rejected rows are rare, so they share a single partition.
            df = df.selectExpr(
                *(
                    identifier(column)
                    for column in df.columns
                    if column not in partition_columns
                ),
                *(
                    f"nvl2(rejection, NULL, {column}) AS {column}"
                    for column in partition_columns
                ),
                "nvl2(rejection, 'quarantined', 'stored') AS outcome",
            )
            partition_columns.insert(0, "outcome")
        if self.partition_by and gather:
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *self.sort_by)

        batch_numbers = [_parse_batch_number(name) for name in self._started_batches()]
        name = f"{_BATCH_PREFIX}{max(batch_numbers, default=0) + 1:010d}" + (
            f"-{label}" if label else ""
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_columns).parquet(f"{self.folder.path}/{name}")
        return name

    def _types(self) -> dict[str, str]:
        types = {column.name: column.dataType.simpleString() for column in self.schema}
        return types | ({"rejection": _REJECTED_ROW_SCHEMA} if self.quarantine else {})

    def _checked(self, df: DataFrame) -> DataFrame:
        expected, actual = self._types(), dict(df.dtypes)
        mismatches = [
            f"{name} {dtype}"
            for name, dtype in expected.items()
            if actual.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatch(
                f"Rows for {self.folder.path} lack {', '.join(mismatches)}"
            )
        return df.selectExpr(*map(identifier, expected))

    def _parts(self, batches: Sequence[str], outcome: str) -> list[str]:
        batches_with_outcome = (
            set(self.folder.names_with(f"outcome={outcome}")) if batches else ()
        )
        return [
            f"{name}/outcome={outcome}"
            for name in batches
            if name in batches_with_outcome
        ]

    def _scan(self, subdirs: Sequence[str]) -> DataFrame:
        types = self._types() | {"batch": "string"}
        if not subdirs:
            null_columns = (
                f"CAST(NULL AS {dtype}) AS {identifier(name)}"
                for name, dtype in types.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")
        schema = ", ".join(
            f"{identifier(name)} {dtype}" for name, dtype in types.items()
        )
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*(f"{self.folder.path}/{name}" for name in subdirs))


def _parse_batch_number(batch: str) -> int:
    return int(batch.removeprefix(_BATCH_PREFIX).partition("-")[0])


def _parse_batch_label(batch: str) -> str:
    return batch.partition("-")[2]


class Warehouse:
    """A directory of tables. ``root`` defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")

    def create(
        self,
        name: str,
        schema: StructType | str,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        replace_on: Sequence[str] = (),
        quarantine: bool = False,
    ) -> Table:
        """Create a table if absent and return it. An existing table's definition must match."""
        if quarantine and replace_on:
            raise ValueError("A table whose rows are replaced cannot have a quarantine")
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        normalized_schema = StructType(
            [StructField(column.name, column.dataType) for column in parsed_schema]
        )
        definition = {
            "schema": normalized_schema.toNullable().jsonValue(),
            "partition_by": list(partition_by),
            "sort_by": list(sort_by),
            "replace_on": list(replace_on),
            "quarantine": quarantine,
        }
        table_dir = self._folder(name)
        if not table_dir.has(_METADATA_FILE):
            table_dir.write_text(_METADATA_FILE, json.dumps(definition, indent=1))
        elif json.loads(table_dir.read_text(_METADATA_FILE)) != definition:
            raise SchemaMismatch(f"{table_dir.path} exists with another definition")
        return self._table(table_dir, definition)

    def table(self, name: str) -> Table:
        """Open an existing table."""
        table_dir = self._folder(name)
        if not table_dir.has(_METADATA_FILE):
            raise LookupError(f"No table {name!r} in {self.root}")
        return self._table(table_dir, json.loads(table_dir.read_text(_METADATA_FILE)))

    def read(self, name: str) -> DataFrame:
        """Read the current rows of an existing table."""
        return self.table(name).read()

    def read_quarantine(self) -> DataFrame:
        """Return the distinct quarantined rows of all tables, tagged with ``table_name``."""
        tables = {name: self.table(name) for name in self.table_names()}
        quarantined = [
            table.read_quarantine().selectExpr(f"{literal(name)} AS table_name", "*")
            for name, table in tables.items()
            if table.quarantine
        ]
        if not quarantined:
            raise LookupError(f"No table in {self.root} has a quarantine")
        return union_all(quarantined).distinct()

    def table_names(self) -> list[str]:
        """Return all table names in sorted order."""
        root = HadoopDirectory(self.spark, self.root)
        return [name for name in root.names() if root.has(f"{name}/{_METADATA_FILE}")]

    def register_views(self, underscores: bool = True) -> None:
        """Register every table as a temporary view for ``spark.sql``.

        If ``underscores`` is false, underscores are stripped from table and column names so that
        camel-case SQL, such as ``SELECT roundNum FROM bombEvents``, works unchanged.
        """
        separator = "_" if underscores else ""
        for name in self.table_names():
            df = self.read(name)
            renamed = df.toDF(
                *(column.replace("_", separator) for column in df.columns)
            )
            renamed.createOrReplaceTempView(name.replace("_", separator))

    def _folder(self, name: str) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.root}/{name}")

    def _table(self, table_dir: HadoopDirectory, definition: dict) -> Table:
        table_kwargs = {
            **definition,
            "schema": StructType.fromJson(definition["schema"]),
        }
        return Table(self.spark, table_dir, **table_kwargs)
