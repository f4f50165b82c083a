"""Tests that block-partitioned window operations match a single pass over each group."""

import itertools
import math
import random
import statistics
from collections import Counter

import pytest

from replaylake.operators import keyed
from replaylake.operators.ordered import (
    collapse_runs,
    with_lookback_values,
    middle_values,
    with_row_number,
    rank_values,
    deduplicate_with_running_values,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows

SCHEMA = "player string, tick int, value int"


@pytest.fixture(scope="module")
def groups():
    """Return a dense group, a sparse group and a single-row group, each sorted by tick."""
    rng = random.Random(5)
    return [
        [
            (player, tick, rng.choice([None, 1, 2]))
            for tick in sorted(rng.sample(range(-400, 400), size))
        ]
        for player, size in (("hot", 300), ("cold", 9), ("alone", 1))
    ]


@pytest.fixture(scope="module")
def rows(spark, groups):
    return make_df(spark, SCHEMA, itertools.chain(*groups)).repartition(3)


def get_last_non_null(rows):
    return next((value for _, _, value in reversed(rows) if value is not None), None)


@pytest.mark.parametrize("max_group_rows", [10, 1000])
def test_running_values_carry_across_blocks(
    spark, rows, groups, monkeypatch, max_group_rows
):
    monkeypatch.setattr(keyed, "MAX_GROUP_ROWS", max_group_rows)
    teams_df = make_df(
        spark, "player string, team string", [("hot", "A"), ("cold", "B")]
    )
    result = deduplicate_with_running_values(
        rows.union(rows),
        ["player"],
        ["tick"],
        "floor(tick / 7)",
        {"sum": "tick"},
        "before",
        teams_df,
    )
    expected = []
    for team, group in zip("AB", groups):
        ticks = [tick for _, tick, _ in group]
        running_values = zip(group, itertools.accumulate(ticks), [None, *ticks])
        expected += [
            (*row, team, total, prev_tick) for row, total, prev_tick in running_values
        ]
    assert_same_rows(collect_sorted_rows(result), expected)


def test_rows_are_numbered_across_range_partitions(spark, groups):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = make_df(session, SCHEMA, itertools.chain(*groups))
    expected = [
        (*row, row_num) for group in groups for row_num, row in enumerate(group, 1)
    ]
    assert_same_rows(
        collect_sorted_rows(with_row_number(df, ["player"], ["tick"], "place")),
        expected,
    )


def test_lookback_respects_window_bounds(rows, groups):
    expected = [
        (
            *row,
            get_last_non_null([other for other in group if 0 < row[1] - other[1] <= 3]),
        )
        for group in groups
        for row in group
    ]
    assert_same_rows(
        collect_sorted_rows(
            with_lookback_values(rows, ["player"], ["tick"], 3, {"seen": "value"})
        ),
        expected,
    )


def test_runs_are_merged_across_blocks(rows, groups):
    expected = []
    for player, tick, value in itertools.chain(*groups):
        if value is None:
            continue
        if (
            expected
            and expected[-1][:2] == [player, value]
            and tick - expected[-1][3] <= 5
        ):
            expected[-1][3:] = tick, expected[-1][4] + 1
        else:
            expected.append([player, value, tick, tick, 1])
    df = rows.filter("value IS NOT NULL").selectExpr("*", "1L AS n_rows")
    result = collapse_runs(df, ["player"], "floor(tick / 7)", same=["value"], max_gap=5)
    assert_same_rows(collect_sorted_rows(result), expected)


def test_collapse_runs_avoids_skew_for_single_group(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(6000).selectExpr(
        "string(id DIV 6000) AS player",
        "id AS tick",
        "id DIV 3 % 2 AS value",
        "1L AS n_rows",
    )
    runs_df = collapse_runs(df, ["player"], "floor(tick / 100)", same=["value"])
    actual = collect_sorted_rows(
        runs_df.selectExpr("first_tick", "n_rows", "spark_partition_id()")
    )
    assert sorted(row[:2] for row in actual) == [
        (tick, 3) for tick in range(0, 6000, 3)
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 3
    )


def test_medians_and_ranks_are_exact(spark):
    rng = random.Random(6)
    samples = {
        "one": [3.0],
        "far apart": [-1e300, 1e300],
        "all equal": [0.0] * 50,
        "infinite": [1.0, math.inf, math.inf],
        "odd": [rng.uniform(-900, 900) for _ in range(301)],
        "even": [float(rng.randrange(500, 520)) for _ in range(300)],
    }
    pairs = [(name, x) for name, values in samples.items() for x in values]
    df = make_df(spark, "name string, x double", pairs)
    assert collect_sorted_rows(middle_values(df, ["name"], "x")) == sorted(
        (
            name,
            len(values),
            statistics.median_low(values),
            statistics.median_high(values),
        )
        for name, values in samples.items()
    )
    assert collect_sorted_rows(rank_values(df, ["name"], "x")) == sorted(
        (name, x, sum(other <= x for other in samples[name]), len(samples[name]))
        for name, x in set(pairs)
    )
