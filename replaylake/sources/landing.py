"""Read the files in a landing directory as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.paths import LANDING_ROOT
from replaylake.sources.files import HadoopDirectory


def read_landing_files(
    spark: SparkSession, landing_dir: str, pattern: str = "*"
) -> DataFrame:
    """Recursively read the files under ``landing_dir`` whose names match the glob ``pattern``.

    ``landing_dir`` has one subdirectory per date. ``file_path`` is normalized to
    ``/landing/DS/...`` regardless of the mount point. The other columns are ``size_bytes``,
    ``modified_at`` (UTC) and ``content``. Spark skips empty files and names that start with
    ``.`` or ``_``.
    """
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup="true", pathGlobFilter=pattern)
        .load(landing_dir)
    )
    root = HadoopDirectory(spark, landing_dir).qualified_path()
    return files.selectExpr(
        f"concat('{LANDING_ROOT}', substr(path, {len(root) + 1})) AS file_path",
        "length AS size_bytes",
        "timestampadd(MILLISECOND, unix_millis(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
        " AS modified_at",
        "content",
    )


def list_landing_files(
    spark: SparkSession, landing_dir: str, pattern: str = "*"
) -> DataFrame:
    """List a landing directory with the ``landed_files`` schema, without reading file contents."""
    return read_landing_files(spark, landing_dir, pattern).drop("content")
