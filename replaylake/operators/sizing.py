"""Partition sizing based on the estimated in-memory size of rows.

Spark sizes tasks by compressed bytes and caps shuffles at the session's partition count. Event
rows are many times larger in memory, so task size would otherwise grow with the table.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Target in-memory size, in bytes, of the rows that one task sorts or aggregates.
TASK_BYTES = 64 * 2**20

_ROW_BYTES = 32
_BYTES_PER_VALUE = 8
_BYTES_PER_STRING = 32

# Compressed sizes that expand to a few hundred MB. Small files are still combined into one task.
_MAX_BYTES_BY_CONF = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.files.openCostInBytes": 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 * 2**20,
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def estimate_task_count(df: DataFrame, n_rows: int) -> int:
    """Estimate how many tasks of :data:`TASK_BYTES` hold ``n_rows`` with the schema of ``df``."""
    column_sizes = (
        _BYTES_PER_STRING if dtype == "string" else _BYTES_PER_VALUE
        for _, dtype in df.dtypes
    )
    return math.ceil(n_rows * (_ROW_BYTES + sum(column_sizes)) / TASK_BYTES)


def repartition_by_size(df: DataFrame, key: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``key``, with a partition count based on the estimated size of ``n_rows``."""
    n_tasks = estimate_task_count(df, n_rows)
    if n_tasks <= 1:
        return df.repartition(*key)
    return df.repartition(
        max(n_tasks, df.sparkSession.sparkContext.defaultParallelism), *key
    )


def get_task_size_settings(spark: SparkSession, n_tasks: int) -> dict[str, str]:
    """Return Spark settings for jobs that sort their input and shuffle it into up to ``n_tasks``.

    Existing session values are kept if they already produce smaller tasks.
    """
    settings = {
        name: min(max_bytes, _parse_byte_size(spark.conf.get(name)))
        for name, max_bytes in _MAX_BYTES_BY_CONF.items()
    }
    settings[_SHUFFLE_PARTITIONS_KEY] = max(
        n_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    )
    return {name: str(value) for name, value in settings.items()}


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
