"""Land and extract downloaded archives.

Binary content is stored in tables keyed by path to avoid the small files problem: individual files
would exhaust file system metadata long before disk space. Downloads are deduplicated on their
metadata columns first, and content is read only for the remaining rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.dates import ALL_DATES, DateRange
from replaylake.functions.paths import ARCHIVE_SUFFIX, download_folder
from replaylake.functions.sql import aliased_columns
from replaylake.operators.joins import broadcast_if_small, measure_join_side
from replaylake.plans.crawl.links import HTTP_OK, RUN_KEY, get_runs, trace_links
from replaylake.runtime import run_in_parallel, materialize, materialize_partitioned
from replaylake.sources.inputs import read_input
from replaylake.sources.warehouse import Table, Warehouse
from replaylake.sources.zip_archives import zip_members
from replaylake.tasks import DOWNLOAD_TASK

ARCHIVE_PATH = f"concat({download_folder('ds', 'demo_url')}, '{ARCHIVE_SUFFIX}')"

_CONTENT_METADATA_EXPRS = (
    "bigint(length(content)) AS size_bytes",
    "sha2(content, 256) AS sha256",
)


def deduplicate_downloads(trace: DataFrame) -> DataFrame:
    """Keep the last successful download per archive path, ordered by site and page position."""
    return (
        trace.filter(f"status = {HTTP_OK}")
        .groupBy(*aliased_columns(archive_path=ARCHIVE_PATH), "ds")
        .agg(
            *aliased_columns(
                winner="max(struct(site, pos, demo_url, fetch_id))", n_writes="count(*)"
            )
        )
        .select("archive_path", "ds", "winner.demo_url", "n_writes", "winner.fetch_id")
    )


def with_content(downloads: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each download's ``content``, without a shuffle if ``downloads`` can be broadcast.

    The ``fetch_id`` range filter is pushed down to the scan to skip response bodies of other dates.
    """
    join_side, id_range = measure_join_side(
        downloads, low="min(fetch_id)", high="max(fetch_id)"
    )
    responses_in_range = responses.filter(
        F.col("fetch_id").between(id_range["low"], id_range["high"])
    )
    contents = responses_in_range.selectExpr(
        "fetch_id", "coalesce(archive_bytes, X'') AS content"
    )
    return contents.join(join_side, "fetch_id")


def land(warehouse: Warehouse, downloads: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert the downloads and their content into ``archives``, and return that table.

    Expects the output of :func:`deduplicate_downloads`. Downloads already landed are skipped.
    """
    table = warehouse.create(
        "archives",
        "archive_path string, ds date, demo_url string, n_writes bigint, fetch_id bigint,"
        " size_bytes bigint, sha256 string, content binary",
        replace_on=["archive_path"],
    )
    changed = downloads.join(table.read(), downloads.columns, "left_anti")
    table.write(
        with_content(changed, responses).selectExpr("*", *_CONTENT_METADATA_EXPRS)
    )
    return table.read()


def report_failed_downloads(warehouse: Warehouse, trace: DataFrame) -> None:
    """Log each failed download in ``failed_downloads``, once per link and response."""
    failed = trace.filter(f"failed_step = '{DOWNLOAD_TASK}'").select(
        *RUN_KEY, "pos", "demo_url", "fetch_id", "status", "error"
    )
    table = warehouse.create("failed_downloads", failed.schema)
    table.write(failed.subtract(table.read()))


def extract_archives(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Extract the latest download for each date and URL, and return the archive members.

    ``archive_members`` lists the members of each download, and ``unreadable_archives`` the corrupt
    archives. ``unpacked_files`` stores the content, keyed by path. If two downloads extract to the
    same path, the newer overwrites the older. Downloads already in ``archive_members`` are skipped.
    """
    metadata_ddl = "fetch_id long, member_name string, file_path string, size_bytes long, sha256 string"
    members = warehouse.create("archive_members", f"{metadata_ddl}, readable boolean")
    files = warehouse.create(
        "unpacked_files", f"{metadata_ddl}, content binary", replace_on=["file_path"]
    )
    downloads = responses.filter(f"status = {HTTP_OK} AND archive_bytes IS NOT NULL")
    latest = materialize(
        downloads.groupBy("ds", "url").agg(*aliased_columns(fetch_id="max(fetch_id)"))
    )
    unprocessed = latest.join(members.read(), "fetch_id", "left_anti")
    archives = with_content(unprocessed, responses).selectExpr(
        "fetch_id", f"{download_folder('ds', 'url')} AS folder", "content AS archive"
    )
    extracted = materialize_partitioned(
        zip_members(archives, "archive").selectExpr(
            "*",
            "nvl2(content, concat(folder, '/', member_name), NULL) AS file_path",
            *_CONTENT_METADATA_EXPRS,
            "content IS NOT NULL AS readable",
        )
    )
    corrupt_archives = latest.join(
        extracted.filter("NOT readable"), "fetch_id", "left_semi"
    )
    unreadable_table = warehouse.create("unreadable_archives", corrupt_archives.schema)
    run_in_parallel(
        warehouse.spark,
        [
            lambda: files.write(
                _keep_latest_per_path(extracted.filter("readable"), files)
            ),
            lambda: unreadable_table.write_new(corrupt_archives, ["fetch_id"]),
        ],
    )
    members.write(extracted)
    return members.read().join(latest, "fetch_id", "left_semi")


def _keep_latest_per_path(extracted: DataFrame, files: Table) -> DataFrame:
    """Drop members superseded by a newer version at the same path.

    Path conflicts are rare, so they can be broadcast to avoid shuffling file content.
    """
    version_key = ["file_path", "fetch_id"]
    versions = extracted.select(version_key).union(
        files.rivals_of(extracted, "file_path").select(version_key)
    )
    conflicts = (
        versions.groupBy("file_path")
        .agg(*aliased_columns(winner="max(fetch_id)", n_claims="count(*)"))
        .filter("n_claims > 1")
    )
    joined = extracted.join(broadcast_if_small(conflicts), "file_path", "left")
    return joined.filter("coalesce(winner = fetch_id, true)")


def land_archives(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: DateRange = ALL_DATES,
) -> DataFrame:
    """Land every downloaded archive under its date, and log the downloads that failed."""
    warehouse = Warehouse(spark, warehouse_dir)
    responses = read_input(spark, data_dir, "web_responses")
    trace = materialize(
        trace_links(get_runs(responses, dates), responses, not dates.is_everything)
    )
    landed, _ = run_in_parallel(
        spark,
        [
            lambda: land(warehouse, deduplicate_downloads(trace), responses),
            lambda: report_failed_downloads(warehouse, trace),
        ],
    )
    return landed.drop("fetch_id", "content")


def unpack_archives(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: DateRange = ALL_DATES,
) -> DataFrame:
    """Extract every downloaded archive into a folder named after it, and log the corrupt ones."""
    responses = read_input(spark, data_dir, "web_responses").filter(dates.covers())
    return extract_archives(Warehouse(spark, warehouse_dir), responses)
