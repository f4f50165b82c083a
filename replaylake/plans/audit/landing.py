"""Landing folder audits for missing, unloadable and duplicate files."""

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.paths import (
    archive_folder,
    date_segment,
    is_archive,
    is_recording,
    last_folder,
    last_segment,
    parent_folder,
)
from replaylake.functions.sql import aliased_columns
from replaylake.operators.joins import (
    ValueSet,
    lookup_join,
    hint_shuffle_join,
    union_all,
)
from replaylake.operators.keyed import ROW_ID
from replaylake.plans.crawl.archives import deduplicate_downloads
from replaylake.plans.crawl.links import get_runs, trace_links
from replaylake.plans.ingest.recordings import get_archives, get_recordings
from replaylake.runtime import materialize
from replaylake.sources.inputs import read_input, read_inputs


def count_landing_states(listing: DataFrame, rounds: DataFrame) -> DataFrame:
    """Count listed files by date and state. A recording with any rounds counts as parsed."""
    files = listing.selectExpr(
        "*",
        f"{is_archive()} AS is_archive",
        f"{is_recording()} AS is_recording",
        f"if({is_archive()}, {archive_folder()}, {parent_folder()}) AS folder",
    )
    folders = files.groupBy("folder").agg(
        *aliased_columns(paired="bool_or(is_archive) AND bool_or(is_recording)")
    )
    parsed_files = (
        rounds.select("file_path").distinct().selectExpr("*", "true AS parsed")
    )
    state_expr = """
        CASE WHEN is_archive THEN if(paired, 'archive', 'empty_archive')
             WHEN NOT is_recording THEN 'other'
             WHEN NOT paired THEN 'orphan'
             ELSE if(parsed, 'parsed', 'unreadable') END"""
    return (
        lookup_join(files, folders, ["folder"], spread_by="file_path")
        .join(parsed_files, "file_path", "left")
        .groupBy(*aliased_columns(ds=date_segment(), file_state=state_expr))
        .agg(
            *aliased_columns(
                n_files="count(*)",
                total_bytes="sum(size_bytes)",
                last_modified="max(modified_at)",
            )
        )
    )


def reconcile_deliveries(
    downloads: DataFrame, listing: DataFrame, rounds: DataFrame
) -> DataFrame:
    """Reconcile downloads, landed files and parser output for each match folder.

    ``delivery_state`` identifies the first pipeline stage that failed. A folder that is missing
    only its download record is ``untraced``: no link in the fetched pages leads to it.
    """
    folders_by_stage = {
        "n_downloaded": downloads.selectExpr(archive_folder("archive_path")),
        "n_landed": get_archives(listing).select("folder"),
        "n_recordings": get_recordings(listing).select("folder"),
        "n_parsed": rounds.select("file_path").distinct().selectExpr(parent_folder()),
    }
    state_expr = """
        CASE WHEN n_landed = 0 THEN if(n_downloaded > 0, 'not_landed', 'no_archive')
             WHEN n_recordings = 0 THEN 'not_unpacked'
             WHEN n_parsed < n_recordings THEN 'not_parsed'
             WHEN n_downloaded = 0 THEN 'untraced'
             ELSE 'complete' END"""
    return (
        union_all(
            folders.toDF("match_folder").selectExpr("*", f"'{stage}' AS witness")
            for stage, folders in folders_by_stage.items()
        )
        .groupBy("match_folder")
        .agg(
            *aliased_columns(
                **{
                    stage: f"count_if(witness = '{stage}')"
                    for stage in folders_by_stage
                }
            )
        )
        .selectExpr("*", f"{state_expr} AS delivery_state")
    )


def compare_recording_copies(events: DataFrame) -> DataFrame:
    """Compare each later copy of a recording with the earliest, row by row, for any event table.

    Copies have the same match folder and file name. They are detected from paths alone, so only
    rows from duplicated recordings are shuffled.
    """
    files = events.select("file_path").distinct()
    files = files.selectExpr(
        "*", f"concat({last_folder()}, '/', {last_segment()}) AS recording"
    )
    originals = (
        files.groupBy("recording")
        .agg(*aliased_columns(original_path="min(file_path)", n_copies="count(*)"))
        .filter("n_copies > 1")
    )
    duplicate_files = lookup_join(
        files, originals, ["recording"], spread_by="file_path"
    )
    duplicate_files = materialize(duplicate_files.select("file_path", "original_path"))
    candidate_events = ValueSet(duplicate_files.select("file_path")).narrow(events)
    row_contents = candidate_events.distinct().selectExpr(
        *ROW_ID, "struct(* EXCEPT (file_path, row_num)) AS content"
    )
    rows_to_compare = materialize(
        lookup_join(row_contents, duplicate_files, ["file_path"], spread_by="row_num")
    )
    original_rows = rows_to_compare.filter("file_path = original_path").selectExpr(
        "original_path", "row_num", "content AS original"
    )
    original_counts = original_rows.groupBy("original_path").agg(
        *aliased_columns(n_original_rows="count(*)")
    )
    return (
        rows_to_compare.filter("file_path != original_path")
        .join(hint_shuffle_join(original_rows), ["original_path", "row_num"], "left")
        .groupBy("file_path", "original_path")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                n_paired="count(original)",
                n_changed="count_if(content != original)",
            )
        )
        .join(original_counts, "original_path")
        .selectExpr(
            "file_path",
            "original_path",
            "n_rows",
            "n_original_rows",
            "n_rows - n_paired AS n_added",
            "n_original_rows - n_paired AS n_lost",
            "n_changed",
        )
        .selectExpr("*", "n_added + n_lost + n_changed = 0 AS is_identical")
    )


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all landed files by state, such as parsed, unreadable or orphaned."""
    return count_landing_states(
        *read_inputs(spark, data_dir, "landed_files", "raw_rounds")
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each match's first failed stage, if any, from download to parsing."""
    responses, listing, rounds = read_inputs(
        spark, data_dir, "web_responses", "landed_files", "raw_rounds"
    )
    downloads = deduplicate_downloads(trace_links(get_runs(responses), responses))
    return reconcile_deliveries(downloads, listing, rounds)


def relanded_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recordings that landed more than once and check whether their damage events differ."""
    return compare_recording_copies(read_input(spark, data_dir, "raw_damages"))
