"""Readers for input tables, stored in one directory as ``NAME.parquet`` files or directories."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from replaylake.dates import ALL_DATES, DateRange
from replaylake.functions.paths import LANDING_ROOT
from replaylake.naming import is_lineage, spelling
from replaylake.operators.conform import conform
from replaylake.schemas import EVENT_TABLES, INPUT_SCHEMAS, EventTable
from replaylake.sources.files import HadoopDirectory


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def read_event_inputs(
    spark: SparkSession, data_dir: str
) -> dict[EventTable, DataFrame]:
    """Read the parser output for all eight event types."""
    return {
        table: read_input(spark, data_dir, table.input_name) for table in EVENT_TABLES
    }


def read_frame(
    spark: SparkSession, data_dir: str, table: EventTable, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Read the parser output for recordings that landed on ``dates`` and validate its schema.

    If the input is partitioned as ``ds=DATE``, files in other partitions are not listed or opened.
    """
    paths = [f"{data_dir}/{table.input_name}.parquet"]
    if not dates.is_everything:
        names = HadoopDirectory(spark, paths[0]).names()
        if partition_dates := [
            name.removeprefix("ds=") for name in names if name.startswith("ds=")
        ]:
            paths = [
                f"{paths[0]}/ds={ds}"
                for ds in partition_dates
                if date.fromisoformat(ds) in dates
            ]
    return read_with_schema_check(spark, paths, table).filter(
        dates.covers("file_path", f"{LANDING_ROOT}/")
    )


def read_with_schema_check(
    spark: SparkSession, paths: Sequence[str], table: EventTable
) -> DataFrame:
    """Read parser output, failing if any file has an undeclared column.

    Reading with a fixed schema would drop such a column silently, and it would never be stored.
    """
    if not paths:
        return conform(spark.range(0).drop("id"), table.input_schema)
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    optional_columns = {spelling(column.name) for column in table.optional}
    has_optional = not optional_columns.isdisjoint(map(spelling, df.columns))
    schema = table.decoded_schema if has_optional else table.input_schema
    return conform(df.drop(*filter(is_lineage, df.columns)), schema)
