"""Daily ingestion job: crawl each site's index page and load the eight event tables.

A date range runs as a single job rather than one job per date. Earlier dates take precedence on
conflict in both cases, so a backfill writes the same rows as daily runs, with one writer per table.

Every execution resubmits all rows from its successful runs, and the tables deduplicate on write.
Reruns are therefore idempotent, but pick up newer pages, fixed downloads and late-arriving rows.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from replaylake.dates import ALL_DATES, DateRange
from replaylake.functions.paths import (
    LANDING_ROOT,
    archive_folder,
    download_folder,
    parent_folder,
)
from replaylake.functions.sql import aliased_columns, sum_columns
from replaylake.operators.joins import hint_shuffle_join, union_all
from replaylake.plans.crawl.archives import (
    ARCHIVE_PATH,
    land,
    deduplicate_downloads,
    with_content,
)
from replaylake.plans.crawl.links import RUN_KEY, fail_on_error, get_runs, trace_links
from replaylake.plans.crawl.monitoring import summarize_run_outcomes
from replaylake.plans.ingest.decode import decode, decoding_log, recordings_inside
from replaylake.plans.ingest.load import (
    Frames,
    Loaded,
    LoadOptions,
    downsample_to_parse_rate,
    count_rows_by_recording,
    load_events,
    stage_events,
    read_frames,
)
from replaylake.plans.ingest.recordings import get_archive_folders, get_staged_rows
from replaylake.plans.ingest.tables import create_declared_tables
from replaylake.plans.operations.alerts import announce_runs
from replaylake.plans.operations.retirement import mark_processed
from replaylake.plans.operations.schedule import find_unfinished_dates
from replaylake.runtime import run_in_parallel, materialize, materialize_with_metrics
from replaylake.schemas import EVENT_TABLES, EventTable
from replaylake.sources.decoding import Decoder
from replaylake.sources.inputs import read_input
from replaylake.sources.warehouse import Table, Warehouse
from replaylake.tasks import DOWNLOAD_TASK, LOAD_TASK

_RUN_LOG_SCHEMA = """
    site string, ds date, n_listed bigint, n_match_pages bigint, n_demo_links bigint,
    n_downloads bigint, n_errors bigint, failed_step string, failed_pos int, error string,
    failed_url string"""


class IngestResult(NamedTuple):
    """Run outcomes, download links of the successful runs, and load results per table."""

    outcomes: DataFrame
    links: DataFrame
    loaded: Mapping[EventTable, Loaded]


def open_run_log(warehouse: Warehouse) -> Table:
    """Open the ``runs`` table of each run's latest outcome. A null ``failed_step`` means success."""
    return warehouse.create("runs", _RUN_LOG_SCHEMA, replace_on=RUN_KEY)


def ingest_runs(
    warehouse: Warehouse,
    runs: DataFrame,
    responses: DataFrame,
    event_source: Frames | Decoder,
    options: LoadOptions = LoadOptions(),
    dates: DateRange = ALL_DATES,
) -> IngestResult:
    """Resolve links, land archives and load events for the ``runs`` in ``dates``.

    ``event_source`` is either parsed event DataFrames or a decoder that reads the archives.
    A run with a broken link or download triggers an alert and is skipped, while the others
    continue. If landing or loading raises, the remaining runs are logged as failed at that step.
    """
    create_declared_tables(warehouse)
    trace = trace_links(runs, responses, few_runs=not dates.is_everything)
    trace = materialize(fail_on_error(trace) if options.strict else trace)
    outcomes = materialize(summarize_run_outcomes(runs, trace))
    successful_runs = outcomes.filter("n_errors = 0")
    links = trace.filter("demo_url IS NOT NULL").join(
        successful_runs, RUN_KEY, "left_semi"
    )
    downloads = materialize(deduplicate_downloads(links))

    @contextmanager
    def report_on_failure(task: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            error_message = f"{type(error).__name__}: {error}".splitlines()[0]
            failed_outcomes = outcomes.fillna(
                {"failed_step": task, "error": error_message}
            )
            open_run_log(warehouse).write(failed_outcomes)
            announce_runs(warehouse, failed_outcomes, trace)
            raise

    def stage_and_load() -> Mapping[EventTable, Loaded]:
        if callable(event_source):
            staging_context = _stage_decoded_events(
                warehouse, downloads, responses, event_source, options
            )
        else:
            staging_context = _stage_parsed_events(
                warehouse, downloads, event_source, options
            )
        with staging_context as (staged_frames, recordings):
            idempotent_options = replace(options, skip_loaded=True)
            return load_events(
                warehouse,
                staged_frames,
                idempotent_options,
                dates,
                recordings=recordings,
            )

    with report_on_failure(DOWNLOAD_TASK):
        land(warehouse, downloads, responses)
    with report_on_failure(LOAD_TASK):
        send_alerts = partial(announce_runs, warehouse, outcomes, trace)
        load_results, _ = run_in_parallel(
            warehouse.spark, [stage_and_load, send_alerts]
        )
    open_run_log(warehouse).write(outcomes)
    return IngestResult(
        outcomes,
        links.select(*RUN_KEY, *aliased_columns(archive_path=ARCHIVE_PATH)),
        load_results,
    )


def daily_match_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: DateRange = ALL_DATES,
    options: LoadOptions = LoadOptions(),
    decoder: Decoder | None = None,
) -> DataFrame:
    """Crawl, land and load one date, a date range or all dates, and return counts per date.

    Events are read from the ``raw_KIND`` inputs, or from the archives if a ``decoder`` is given.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    responses = read_input(spark, data_dir, "web_responses")
    event_source = decoder or read_frames(spark, data_dir, EVENT_TABLES, dates)
    runs = get_runs(responses, dates)
    outcomes, links, _ = ingest_runs(
        warehouse, runs, responses, event_source, options, dates
    )
    dfs_by_metric = {
        "n_runs": outcomes,
        "n_failed_runs": outcomes.filter("n_errors > 0"),
        "n_archives": links.select("ds", "archive_path").distinct(),
        **_read_stored_events(warehouse, dates),
    }
    daily_counts = _count_rows_by_key(dfs_by_metric, ds="string(ds)").filter(
        "n_runs > 0"
    )
    return daily_counts.selectExpr("date(ds) AS ds", *dfs_by_metric)


def catch_up_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: DateRange = ALL_DATES,
    options: LoadOptions = LoadOptions(),
    decoder: Decoder | None = None,
) -> DataFrame:
    """Backfill the runs that neither the task log nor the warehouse marks as finished.

    Returns a summary of each run, with counts of the rows stored from its archive folders.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    unfinished_runs = find_unfinished_dates(
        read_input(spark, data_dir, "task_attempts")
    )
    finished_runs = open_run_log(warehouse).read().filter("failed_step IS NULL")
    pending_runs, date_bounds = materialize_with_metrics(
        unfinished_runs.filter(dates.covers())
        .join(finished_runs, RUN_KEY, "left_anti")
        .select(*RUN_KEY, "reason"),
        first_date="coalesce(min(ds), current_date())",
        last_date="coalesce(max(ds), current_date())",
    )
    dates = DateRange(**date_bounds)
    responses = read_input(spark, data_dir, "web_responses")
    event_source = decoder or read_frames(spark, data_dir, EVENT_TABLES, dates)
    outcomes, links, _ = ingest_runs(
        warehouse, pending_runs.select(RUN_KEY), responses, event_source, options, dates
    )

    stored_events = _read_stored_events(warehouse, dates)
    folder_counts = _count_rows_by_key(
        stored_events, folder=f"concat('{LANDING_ROOT}/', ds, '/', match_id)"
    )
    run_counts = (
        links.groupBy(*RUN_KEY, *aliased_columns(folder=archive_folder("archive_path")))
        .agg(*aliased_columns(n_archives="count(DISTINCT archive_path)"))
        .join(hint_shuffle_join(folder_counts), "folder", "left")
        .groupBy(*RUN_KEY)
        .agg(*sum_columns("n_archives", *stored_events))
    )
    run_statuses = pending_runs.join(outcomes.select(*RUN_KEY, "failed_step"), RUN_KEY)
    return run_statuses.join(run_counts, RUN_KEY, "left").fillna(0)


@contextmanager
def _stage_parsed_events(
    warehouse: Warehouse, downloads: DataFrame, frames: Frames, options: LoadOptions
) -> Iterator[tuple[Frames, DataFrame | None]]:
    """Yield the parsed rows and recordings of ``downloads``; mark their files processed on success."""
    archives = downloads.selectExpr("archive_path AS file_path")
    folders = get_archive_folders(archives)
    staged_frames = {
        table: get_staged_rows(df, folders) for table, df in frames.items()
    }
    downsampled_frames = downsample_to_parse_rate(frames, options.parse_rate)
    recordings = (
        get_staged_rows(count_rows_by_recording(downsampled_frames), folders)
        if frames
        else None
    )
    yield downsample_to_parse_rate(staged_frames, options.parse_rate), recordings
    processed_files = (
        archives
        if recordings is None
        else archives.union(recordings.select("file_path"))
    )
    mark_processed(warehouse, processed_files)


@contextmanager
def _stage_decoded_events(
    warehouse: Warehouse,
    downloads: DataFrame,
    responses: DataFrame,
    decoder: Decoder,
    options: LoadOptions,
) -> Iterator[tuple[Frames, DataFrame | None]]:
    """Like :func:`_stage_parsed_events`, but decode the events from the archives.

    A download stays pending until all of its recordings decode successfully.
    """
    decoded_archives = warehouse.create(
        "decoded_archives", "archive_path string, fetch_id bigint"
    )
    already_decoded = decoded_archives.rivals_of(downloads, "archive_path")
    pending = downloads.join(already_decoded, already_decoded.columns, "left_anti")
    pending = materialize(
        pending.selectExpr("*", f"{download_folder('ds', 'demo_url')} AS folder")
    )
    archive_contents = with_content(pending, responses).withColumnRenamed(
        "content", "archive"
    )
    frames, decode_statuses = decode(recordings_inside(archive_contents), decoder)
    decoding_log(warehouse).write(decode_statuses)

    yield stage_events(
        frames, pending.selectExpr("archive_path AS file_path"), options
    ), None
    failed_folders = decode_statuses.filter("error IS NOT NULL").selectExpr(
        f"{parent_folder()} AS folder"
    )
    fully_decoded = pending.join(failed_folders, "folder", "left_anti")
    recordings = decode_statuses.filter("error IS NULL").select("file_path")
    mark_processed(warehouse, recordings.union(fully_decoded.select("archive_path")))
    decoded_archives.write(fully_decoded)


def _read_stored_events(warehouse: Warehouse, dates: DateRange) -> dict[str, DataFrame]:
    read_tasks = (partial(warehouse.read, table.name) for table in EVENT_TABLES)
    return {
        f"n_{table.name}": df.filter(dates.covers())
        for table, df in zip(EVENT_TABLES, run_in_parallel(warehouse.spark, read_tasks))
    }


def _count_rows_by_key(dfs_by_metric: Mapping[str, DataFrame], **key: str) -> DataFrame:
    """Count rows per ``key``, returning one count column for each input DataFrame."""
    labelled_df = union_all(
        df.select(*aliased_columns(**key, item=f"'{name}'"))
        for name, df in dfs_by_metric.items()
    )
    count_exprs = {name: f"count_if(item = '{name}')" for name in dfs_by_metric}
    return labelled_df.groupBy(*key).agg(*aliased_columns(**count_exprs))
