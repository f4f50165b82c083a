"""Streaming monitors for the crawl, the task log and the landing directory.

Logs can arrive days late and no row may be dropped, so a watermark could never evict state. These
streams therefore avoid the state store and upsert each micro-batch into their target tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.functions.sql import aliased_columns, sum_columns
from replaylake.plans.crawl.links import HTTP_OK, HTTP_TOO_MANY_REQUESTS
from replaylake.plans.ingest.recordings import (
    get_archives,
    get_recordings_with_archives,
    get_recordings,
)
from replaylake.sources.warehouse import Warehouse
from replaylake.streaming.runner import (
    process_available_batches,
    maintain_aggregate_table,
    stream_input,
)

WINDOW, SLIDE = "10 minutes", "5 minutes"
ALERT_MIN_ERRORS = 3
ALERT_ERROR_RATE = 0.25


def monitor_fetch_errors(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Maintain ``fetch_errors``: errors, throttling and timeouts per site and sliding window."""
    metric_exprs = {
        "n_responses": "1",
        "n_errors": f"int(status IS DISTINCT FROM {HTTP_OK})",
        "n_throttled": f"int(status <=> {HTTP_TOO_MANY_REQUESTS})",
        "n_timeouts": "int(status IS NULL)",
    }

    def aggregate_errors(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("site", "window_start")
            .agg(*sum_columns(*metric_exprs))
            .selectExpr("*", "n_errors / n_responses AS error_rate")
            .selectExpr(
                "*",
                f"n_errors >= {ALERT_MIN_ERRORS} AND error_rate >= {ALERT_ERROR_RATE} AS alarm",
            )
        )

    windowed = responses.select("*", F.window("fetched_at", WINDOW, SLIDE))
    metrics = windowed.select(
        "site", *aliased_columns(window_start="window.start", **metric_exprs)
    )
    return maintain_aggregate_table(
        warehouse, "fetch_errors", metrics, ["window_start", "site"], aggregate_errors
    )


def monitor_task_status(warehouse: Warehouse, attempts: DataFrame) -> DataFrame:
    """Maintain ``task_status``: the latest attempt of each task, regardless of arrival order."""
    task_key = ["execution_date", "dag_id", "task_id"]
    attempt_struct = "struct(attempt_id, try_number, task_state, ended_at)"

    def get_latest_attempts(df: DataFrame) -> DataFrame:
        latest_expr = f"max_by({attempt_struct}, struct(try_number, attempt_id))"
        return (
            df.groupBy(*task_key)
            .agg(
                *aliased_columns(latest=latest_expr, ever_failed="bool_or(ever_failed)")
            )
            .select("dag_id", "execution_date", "task_id", "latest.*", "ever_failed")
        )

    flagged = attempts.selectExpr("*", "task_state <=> 'failed' AS ever_failed")
    return maintain_aggregate_table(
        warehouse, "task_status", flagged, task_key, get_latest_attempts
    )


def monitor_landing_files(warehouse: Warehouse, listing: DataFrame) -> DataFrame:
    """Maintain ``ready_recordings``: one row per recording whose archive has also arrived.

    The two can arrive in either order with an unbounded delay, so files are tracked in the
    ``seen_files`` table. Each batch re-evaluates only the directories it affects.
    """
    files = get_archives(listing).union(get_recordings(listing))
    state_table = warehouse.create("seen_files", files.schema, sort_by=["folder"])
    ready_table = warehouse.create(
        "ready_recordings",
        "file_path string, ds string, match_id string, ready_at timestamp_ntz,"
        " waited_for_archive boolean",
        replace_on=["file_path"],
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        affected_files = batch.union(state_table.rivals_of(batch, "folder")).drop(
            "folder"
        )
        already_ready = ready_table.rivals_of(affected_files, "file_path")
        ready_table.write(
            _find_ready_recordings(affected_files).subtract(already_ready), label
        )
        state_table.write(batch, label)

    process_available_batches(warehouse, "ready_recordings", files, write_batch)
    return ready_table.read()


def _find_ready_recordings(listing: DataFrame) -> DataFrame:
    return get_recordings_with_archives(
        listing, packed_at="min(modified_at)"
    ).selectExpr(
        "file_path",
        "ds",
        "match_id",
        "greatest(modified_at, packed_at) AS ready_at",
        "packed_at > modified_at AS waited_for_archive",
    )


def stream_fetch_errors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Monitor errors and throttling per site as responses arrive."""
    responses = stream_input(spark, data_dir, "web_responses")
    return monitor_fetch_errors(Warehouse(spark, warehouse_dir), responses)


def stream_run_status(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track each task's current state as its attempts are logged."""
    attempts = stream_input(spark, data_dir, "task_attempts")
    return monitor_task_status(Warehouse(spark, warehouse_dir), attempts)


def stream_new_recordings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Mark each recording as ready once both it and its archive are listed."""
    listing = stream_input(spark, data_dir, "landed_files")
    return monitor_landing_files(Warehouse(spark, warehouse_dir), listing)
