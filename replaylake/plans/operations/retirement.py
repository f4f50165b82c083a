"""Metadata-only cleanup: processed files are recorded in a manifest and never deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.functions.paths import (
    LANDING_ROOT,
    date_segment,
    is_archive,
    is_recording,
)
from replaylake.functions.sql import aliased_columns
from replaylake.sources.inputs import read_inputs
from replaylake.sources.warehouse import Table, Warehouse
from replaylake.tasks import LOAD_TASK


def open_manifest(warehouse: Warehouse) -> Table:
    """Open the table of processed files, creating it if it does not exist."""
    return warehouse.create(
        "processed_files",
        "file_path string, ds string, file_kind string",
        sort_by=["file_path"],
    )


def mark_processed(warehouse: Warehouse, files: DataFrame) -> None:
    """Add the archives and recordings in ``files`` to the manifest, skipping duplicates."""
    entries = _filter_tracked_files(files.select("file_path").distinct())
    open_manifest(warehouse).write_new(entries, ["file_path"])


def get_pending_files(warehouse: Warehouse, listing: DataFrame) -> DataFrame:
    """Return the archives and recordings in ``listing`` that are not in the manifest."""
    return _filter_tracked_files(listing).join(
        open_manifest(warehouse).read(), "file_path", "left_anti"
    )


def get_file_states(listing: DataFrame, attempts: DataFrame) -> DataFrame:
    """Flag archives and recordings as processed if unmodified since their date was last loaded."""
    latest_loads = (
        attempts.filter(f"task_id = '{LOAD_TASK}' AND task_state = 'success'")
        .groupBy(*aliased_columns(ds="string(date(execution_date))"))
        .agg(*aliased_columns(loaded_at="max(ended_at)"))
    )
    # Safe to broadcast: one row per date, regardless of the size of the log.
    return (
        _filter_tracked_files(listing)
        .join(F.broadcast(latest_loads), "ds", "left")
        .selectExpr(
            "file_path",
            "ds",
            "file_kind",
            "size_bytes",
            "loaded_at",
            "coalesce(modified_at <= loaded_at, false) AS processed",
        )
    )


def _filter_tracked_files(files: DataFrame) -> DataFrame:
    is_landed_recording = (
        f"startswith(file_path, '{LANDING_ROOT}/') AND {is_recording()}"
    )
    return files.filter(f"({is_landed_recording}) OR {is_archive()}").selectExpr(
        "*",
        f"{date_segment()} AS ds",
        f"if({is_recording()}, 'recording', 'archive') AS file_kind",
    )


def retire_processed_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add loaded files to the manifest and report each tracked file as processed or pending."""
    warehouse = Warehouse(spark, warehouse_dir)
    listing, attempts = read_inputs(spark, data_dir, "landed_files", "task_attempts")
    states = get_file_states(listing, attempts)
    mark_processed(warehouse, states.filter("processed"))
    pending = get_pending_files(warehouse, listing).selectExpr(
        "file_path", "true AS is_pending"
    )
    return states.join(pending, "file_path", "left").selectExpr(
        "* EXCEPT (processed, is_pending)",
        "processed AND is_pending IS NULL AS processed",
    )
