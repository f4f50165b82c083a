"""Spark session setup, shared scratch storage and concurrent job execution."""

import shutil
import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any, TypeVar

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from replaylake.functions.sql import aliased_columns

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

MAX_PARALLEL_JOBS = 10

_LOCK = threading.Lock()
_REPLACED_SETTINGS: dict[tuple[SparkSession, str], list[str]] = defaultdict(list)


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("replaylake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(overrides or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. If threads overlap, the last to exit restores them."""
    with _LOCK:
        for key, value in values.items():
            _REPLACED_SETTINGS[spark, key].append(spark.conf.get(key))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _LOCK:
            for key in values:
                spark.conf.set(key, _REPLACED_SETTINGS[spark, key].pop())


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once, unless already submitted as an archive."""
    with _LOCK:
        _add_package_to_context(spark.sparkContext)


@cache
def _add_package_to_context(context: SparkContext) -> None:
    package = Path(__file__).parent
    if package.is_dir():
        archive = Path(SparkFiles.getRootDirectory(), uuid.uuid4().hex, package.name)
        context.addPyFile(
            shutil.make_archive(str(archive), "zip", package.parent, package.name)
        )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Where the setting is absent a local session gets a temporary folder. On a cluster such a
    folder would be lost with its machine, so there the setting is required.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="replaylake-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/replaylake-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute global ``aggregates`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *aliased_columns(**aggregates))
    )
    return materialized_df, observation.get


def materialize_partitioned(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Materialize ``df`` as Parquet, partitioned by ``partition_columns`` if any are given.

    Unlike a checkpoint, this gives readers partition pruning and column pruning.
    """
    path = new_scratch_path(df.sparkSession, "staging")
    df.write.partitionBy(*partition_columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
