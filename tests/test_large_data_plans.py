"""Test that the fallback plans for skewed groups and large join inputs return the same rows."""

import pytest

from replaylake.jobs import JOBS
from replaylake.operators import joins, keyed
from tests.compare import assert_matches_sql, get_physical_plan
from tests.stated_results import EXPECTED_SQL_BY_JOB

SINGLE_SHUFFLE_JOBS = ["event_timeline", "player_movement", "place_visits"]
OTHER_JOBS = ["man_advantage", "firing_bursts", "weapon_accuracy", "kill_context"]


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_JOBS + OTHER_JOBS)
def test_skewed_group_is_not_shuffled_to_one_partition(
    spark, rough_dir, monkeypatch, name
):
    monkeypatch.setattr(keyed, "MAX_GROUP_ROWS", 10)
    result_df = JOBS[name](spark, rough_dir)
    assert "REPARTITION_BY_COL" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, rough_dir, EXPECTED_SQL_BY_JOB[name])


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_JOBS)
def test_small_groups_use_single_shuffle_with_column_pruning(spark, small_dir, name):
    plan = get_physical_plan(JOBS[name](spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "view_x" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "load_kills",
        "catch_up_load",
        "recordings_to_load",
        "refetch_queue",
        "landing_audit",
        "relanded_recordings",
        "team_spacing",
        "roster_groups",
    ],
)
def test_job_matches_reference_sql_above_broadcast_and_skew_thresholds(
    spark, rough_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 2)
    monkeypatch.setattr(keyed, "MAX_GROUP_ROWS", 2)
    assert_matches_sql(
        JOBS[name](spark, rough_dir), rough_dir, EXPECTED_SQL_BY_JOB[name]
    )
