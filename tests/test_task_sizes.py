"""Task count scales with input size, keeping task size bounded and results unchanged."""

import re

import pytest

from replaylake.jobs import JOBS
from replaylake.operators import keyed, sizing
from replaylake.sources.warehouse import Table
from tests.builders import write_inputs
from tests.compare import (
    assert_matches_sql,
    executed_plans,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.stated_results import EXPECTED_SQL_BY_JOB


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 4096)


def make_events(n_rows, player_col):
    """Generate events for three players per tick, plus a duplicate row and a null-tick row."""
    rows = [
        {"row_num": i, "tick": i // 3 * 40, player_col: str(i % 3)}
        for i in range(n_rows - 2)
    ]
    return [*rows, rows[0], {"row_num": n_rows, player_col: "0"}]


def get_shuffle_partition_counts(plan, column):
    """Return the partition count of each shuffle whose key includes ``column``."""
    return [
        int(n)
        for n in re.findall(rf"hashpartitioning\([^)]*{column}#[^)]*, (\d+)\)", plan)
    ]


@pytest.mark.parametrize("max_group_rows", [10, keyed.MAX_GROUP_ROWS])
@pytest.mark.parametrize("name", ["key_loss_audit", "key_conflict_report"])
def test_aggregation_partitions_scale_with_keys(
    spark, tmp_path, monkeypatch, name, max_group_rows
):
    monkeypatch.setattr(keyed, "MAX_GROUP_ROWS", max_group_rows)
    partition_counts = []
    for n_rows in (200, 800):
        kills = make_events(n_rows, "victim_steam_id")
        data_dir = write_inputs(tmp_path / str(n_rows), raw_kills=kills)
        result = JOBS[name](spark, data_dir)
        partition_counts.append(
            get_shuffle_partition_counts(get_physical_plan(result), "key_tick")[0]
        )
        assert_matches_sql(result, data_dir, EXPECTED_SQL_BY_JOB[name])
    assert partition_counts[1] > 3 * partition_counts[0]


def measure_ranking_partition_counts(spark, base_dir, name, n_rows):
    """Load ``n_rows`` frames, verify the result and return the ranking shuffle partition counts."""
    data_dir = write_inputs(
        base_dir / str(n_rows),
        landed_files=[{"file_path": "/landing/2022-01-05/m1.rar"}],
        raw_player_frames=make_events(n_rows, "steam_id"),
    )
    with executed_plans(spark, details=True) as plans:
        result = JOBS[name](spark, data_dir)
    assert_matches_sql(result, data_dir, EXPECTED_SQL_BY_JOB[name])
    return {
        column: get_shuffle_partition_counts("".join(plans), column)
        for column in ("tick", "tick_bucket")
    }


def test_ranking_partitions_scale_with_frames(spark, tmp_path, monkeypatch):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    split_sizes = []
    original_write = Table.write
    original_split_size = spark.conf.get(split_size_key)

    def spy_write(*args, **kwargs):
        split_sizes.append(spark.conf.get(split_size_key))
        return original_write(*args, **kwargs)

    monkeypatch.setattr(Table, "write", spy_write)
    small_counts, large_counts = (
        measure_ranking_partition_counts(spark, tmp_path, "load_player_frames", n)
        for n in (60, 240)
    )
    assert min(large_counts["tick"]) > 3 * max(small_counts["tick"])
    assert split_sizes == [str(8 * 2**20)] * 2
    assert spark.conf.get(split_size_key) == original_split_size


def test_task_sizing_preserves_stricter_session_settings(spark):
    session_settings = {
        "spark.sql.files.maxPartitionBytes": "64KB",
        "spark.sql.shuffle.partitions": "900",
    }
    session = spark.newSession()
    for key, value in session_settings.items():
        session.conf.set(key, value)
    task_settings = sizing.get_task_size_settings(session, 100)
    assert [task_settings[key] for key in session_settings] == ["65536", "900"]


def test_wide_load_downsampling_and_ranking_partitions_scale_with_frames(
    spark, tmp_path
):
    small_counts, large_counts = (
        measure_ranking_partition_counts(spark, tmp_path, "load_player_frames_wide", n)
        for n in (60, 240)
    )
    for column in ("tick_bucket", "tick"):
        assert min(large_counts[column]) > 3 * max(small_counts[column])


@pytest.mark.parametrize("is_hot", [False, True])
@pytest.mark.parametrize("name", ["load_player_frames_wide", "load_player_frames"])
def test_frame_scan_stage_does_not_sort(spark, tmp_path, monkeypatch, name, is_hot):
    plans, original_write = [], Table.write

    def spy_write(table, df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "write", spy_write)
    monkeypatch.setattr(keyed, "MAX_GROUP_ROWS", 59 if is_hot else 60)
    measure_ranking_partition_counts(spark, tmp_path, name, 60)
    (plan,) = plans
    *_, post_shuffle_stage, scan_stage = plan.split("Exchange hashpartitioning")
    assert "FileScan" in scan_stage and "Sort" not in scan_stage
    assert bool(re.search("WindowGroupLimit.*Partial", post_shuffle_stage)) == is_hot


@pytest.mark.parametrize("max_group_rows", [10, keyed.MAX_GROUP_ROWS])
def test_wide_load_deduplicates_frames_regardless_of_match_size(
    spark, warehouse, tmp_path, monkeypatch, max_group_rows
):
    monkeypatch.setattr(keyed, "MAX_GROUP_ROWS", max_group_rows)
    name = "load_player_frames_wide"
    frames = make_events(60, "steam_id")
    data_dir = write_inputs(
        tmp_path,
        landed_files=[{"file_path": "/landing/2022-01-05/m1.rar"}],
        raw_player_frames=[*frames, frames[-1]],
    )
    for n_loads in (1, 2):
        result = JOBS[name](spark, data_dir, warehouse.root)
        assert assert_matches_sql(result, data_dir, EXPECTED_SQL_BY_JOB[name]) > 0
        quarantined_df = warehouse.table("player_frames_wide").read_quarantine()
        assert (
            collect_sorted_rows(quarantined_df, "row_num", "reason")
            == [(60, "not_null(tick)")] * 2 * n_loads
        )


@pytest.mark.parametrize("name", ["event_timeline", "player_movement"])
def test_sort_partitions_scale_with_rounds(spark, tmp_path, name):
    def assign_rounds(rows, **values):
        return [{**row, "round_num": row["row_num"] // 12, **values} for row in rows]

    partition_counts = []
    stationary_state = {"is_alive": True, "x": 1.0, "y": 2.0, "z": 3.0}
    for n_rows in (200, 800):
        data_dir = write_inputs(
            tmp_path / str(n_rows),
            raw_kills=assign_rounds(make_events(n_rows, "victim_steam_id")),
            raw_player_frames=assign_rounds(
                make_events(n_rows // 4, "steam_id"), **stationary_state
            ),
        )
        result = JOBS[name](spark, data_dir)
        partition_counts += get_shuffle_partition_counts(
            get_physical_plan(result), "round_num"
        )
        assert assert_matches_sql(result, data_dir, EXPECTED_SQL_BY_JOB[name]) > 0
    small_count, large_count = partition_counts
    assert large_count > 3 * small_count
