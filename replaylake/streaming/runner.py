"""Helpers for reading file streams and processing all available data.

Each run processes the data that arrived since the previous run and then stops, so the same code
works on a nightly schedule or in a tight loop. Checkpoints are stored in the warehouse alongside
their tables. Every write is labeled with its micro-batch, so replaying a batch after a crash is
idempotent.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from replaylake.functions.paths import date_segment
from replaylake.runtime import materialize
from replaylake.schemas import INPUT_SCHEMAS
from replaylake.sources.files import HadoopDirectory
from replaylake.sources.warehouse import Table, Warehouse

MAX_FILES_PER_BATCH = 10_000

# Upsert tables are compacted once they exceed this many batches.
MAX_BATCHES = 32


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int | None = MAX_FILES_PER_BATCH,
    **options: str,
) -> DataFrame:
    """Stream the Parquet files that arrive at ``path`` using an explicit schema."""
    reader = spark.readStream.schema(schema).options(**options)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # By default Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream an input table in place. Spark accepts a single-file source only as a glob."""
    return read_parquet_stream(
        spark, f"{data_dir}/{{{name}.parquet}}", INPUT_SCHEMAS[name], max_files
    )


def replay_by_date(
    warehouse: Warehouse, name: str, stream: DataFrame, n_chunks: int = 3
) -> Iterator[DataFrame]:
    """Replay a stream of parsed rows in chunks of whole dates, oldest first.

    Deduplication that keeps the earliest row depends on this order. Available data is staged once,
    partitioned by date. Each iteration moves the next dates to an inbox directory and yields a
    stream over it for the caller to drain. All state is stored in the warehouse, so a later call
    resumes where this one stopped.
    """
    spark = warehouse.spark
    replay_warehouse = Warehouse(warehouse.spark, f"{warehouse.root}/_replay/{name}")
    dated_stream = stream.selectExpr("*", f"{date_segment()} AS ds")
    staging_table = replay_warehouse.create(
        "staged", dated_stream.schema, partition_by=["ds"]
    )
    process_available_batches(
        replay_warehouse, "staged", dated_stream, staging_table.write
    )

    pending_paths = defaultdict(list)
    for batch in staging_table.batches():
        for entry in HadoopDirectory(
            spark, f"{staging_table.folder.path}/{batch}"
        ).names():
            if entry.startswith("ds="):
                pending_paths[entry].append(f"staged/{batch}/{entry}")
    replay_dir = HadoopDirectory(spark, replay_warehouse.root)
    replay_dir.make("inbox")
    partitions = sorted(pending_paths)
    chunk_size = max(math.ceil(len(pending_paths) / n_chunks), 1)
    for start in range(0, max(len(partitions), 1), chunk_size):
        for partition in partitions[start : start + chunk_size]:
            for source in pending_paths[partition]:
                replay_dir.move(
                    source, f"inbox/{partition.removeprefix('ds=')}-{uuid.uuid4().hex}"
                )
        inbox_path = f"{replay_warehouse.root}/inbox"
        yield read_parquet_stream(
            spark, inbox_path, stream.schema, max_files=None, recursiveFileLookup="true"
        )


def process_available_batches(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
) -> None:
    """Call ``write_batch(batch, label)`` on each unprocessed micro-batch of the stream ``name``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also gets a new query ID, so labels stay unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch, f"{query_id}-{batch_id}")

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/_progress/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregates(
    table: Table, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame], label: str
) -> None:
    """Merge ``df`` into the aggregates in ``table`` by key. Idempotent per ``label``.

    ``aggregate`` reduces rows to one per key and must accept its own output as input. The table is
    the only state, so executors hold none between batches, regardless of key cardinality.
    """
    updates = aggregate(df)
    if table.batches():
        updates = materialize(updates)
        existing = table.rivals_of(updates, table.replace_on[0])
        matched = existing.join(updates, list(table.replace_on), "left_semi")
        updates = aggregate(updates.unionByName(matched))
    table.write(updates, label)
    table.compact(MAX_BATCHES)


def maintain_aggregate_table(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    key: list[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally aggregate a stream into the table ``name`` and return its rows.

    The first ``key`` column is used to prune existing rows, so it should be the one that best
    separates a batch's rows from older ones.
    """
    table = warehouse.create(
        name, aggregate(stream).schema, sort_by=key, replace_on=key
    )
    process_available_batches(
        warehouse,
        name,
        stream,
        lambda batch, label: upsert_aggregates(table, batch, aggregate, label),
    )
    return table.read()
