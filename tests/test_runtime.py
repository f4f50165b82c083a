"""Test checkpointing to the shared directory, parallel job execution and config overrides."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from replaylake.runtime import (
    run_in_parallel,
    materialize_with_metrics,
    new_scratch_path,
    settings,
    get_shared_dir,
)
from tests.compare import collect_sorted_rows


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_scratch_path(spark, "test")).parent == checkpoint_dir
    existing_files = set(checkpoint_dir.glob("*/rdd-*/part-*"))
    spark.range(5).write.parquet(str(tmp_path / "source"))

    source_df = spark.read.parquet(str(tmp_path / "source"))
    materialized_df, metrics = materialize_with_metrics(source_df, total="sum(id)")
    for file in tmp_path.glob("source/*.parquet"):
        file.unlink()
    assert metrics == {"total": 10}
    assert set(checkpoint_dir.glob("*/rdd-*/part-*")) - existing_files
    assert collect_sorted_rows(materialized_df) == [(number,) for number in range(5)]


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_parallel_job_failure_is_raised_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_settings_are_restored_only_after_last_overlapping_context_exits(spark):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    original_value = spark.conf.get(config_key)
    observed_values = []
    contexts = [settings(spark, {config_key: "123"}) for _ in range(2)]
    for context in contexts:
        context.__enter__()
    for context in contexts:
        context.__exit__(None, None, None)
        observed_values.append(spark.conf.get(config_key))
    assert observed_values == ["123", original_value]
