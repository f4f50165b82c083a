"""Select the recordings to load and derive lineage columns from their file paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.functions.paths import (
    archive_folder,
    date_segment,
    is_archive,
    is_recording,
    last_folder,
    parent_folder,
)
from replaylake.functions.sql import aliased_columns
from replaylake.operators.joins import ValueSet, lookup_join
from replaylake.operators.ordered import with_row_number
from replaylake.sources.inputs import read_input


def stamp(rows: DataFrame) -> DataFrame:
    """Add or overwrite the lineage columns ``ds`` and ``match_id``, derived from ``file_path``."""
    return rows.withColumns(
        {"ds": F.expr(date_segment()), "match_id": F.expr(last_folder())}
    )


def get_archives(listing: DataFrame) -> DataFrame:
    """Return the archives in a file listing, each with the ``folder`` that holds its recordings."""
    return listing.filter(is_archive()).selectExpr("*", f"{archive_folder()} AS folder")


def get_recordings(listing: DataFrame) -> DataFrame:
    """Return the recordings in a file listing, each with its parent ``folder``."""
    return listing.filter(is_recording()).selectExpr(
        "*", f"{parent_folder()} AS folder"
    )


def get_archive_folders(listing: DataFrame) -> ValueSet:
    """Return the set of archive folders to load recordings from."""
    return ValueSet(get_archives(listing).select("folder"))


def get_staged_rows(df: DataFrame, folders: ValueSet) -> DataFrame:
    """Filter to rows from recordings directly inside ``folders`` and add lineage columns."""
    return stamp(folders.keep_by(df.filter(is_recording()), parent_folder()))


def get_recordings_with_archives(listing: DataFrame, **agg_exprs: str) -> DataFrame:
    """Return recordings that have an archive, with lineage and per-folder archive aggregates."""
    archives = (
        get_archives(listing).groupBy("folder").agg(*aliased_columns(**agg_exprs))
    )
    return stamp(
        lookup_join(
            get_recordings(listing), archives, ["folder"], spread_by="file_path"
        )
    )


def build_load_queue(listing: DataFrame) -> DataFrame:
    """Return recordings that have an archive, numbered in load order within each date."""
    recordings = get_recordings_with_archives(
        listing, archive_path="min(file_path)"
    ).select("file_path", "ds", "match_id", "archive_path", "size_bytes")
    return with_row_number(recordings, ["ds"], ["file_path"], "load_order")


def recordings_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the loadable recordings from the file listing, with their date and match ID."""
    return build_load_queue(read_input(spark, data_dir, "landed_files"))
