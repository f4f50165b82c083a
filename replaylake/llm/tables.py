"""Checkpoint intermediate results and join them back to the input without column name conflicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylake.functions.sql import identifier, aliased_columns
from replaylake.operators.joins import lookup_join
from replaylake.runtime import new_scratch_path, settings

# Identifies a document even with duplicate ids. Unlike doc_id alone, it is a null-safe join key.
DOCUMENT_KEY = "struct(CAST(doc_id AS BIGINT) AS doc_id, xxhash64(text) AS digest)"

_CHECKPOINT_CONF = {
    # Shuffle files upstream of a checkpoint are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM does not JIT-compile generated methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def save(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to Parquet in shared storage so that it survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    with settings(spark, _CHECKPOINT_CONF):
        # The columns are mostly hashes, so Parquet would build a dictionary only to discard it.
        df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def pack_and_join(df: DataFrame, results: DataFrame, key_expr: str) -> DataFrame:
    """Pack each row into the struct ``row`` and left join ``results`` on its ``key`` column.

    Unmatched rows get nulls. Packing avoids conflicts with the input's column names.
    """
    packed = df.select(F.struct("*").alias("row"), *aliased_columns(key=key_expr))
    return lookup_join(
        packed, results, ["key"], "left", spread_by="spark_partition_id()"
    )


def unpack(packed: DataFrame, **columns: str | Column) -> DataFrame:
    """Expand the ``row`` struct and add ``columns``, replacing any with the same name."""
    new_columns = {
        name: (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    }
    row_columns = [
        new_columns.pop(name.lower(), F.col(f"row.{identifier(name)}"))
        for name in packed.schema["row"].dataType.names
    ]
    return packed.select(*row_columns, *new_columns.values())
