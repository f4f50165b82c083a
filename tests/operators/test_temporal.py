"""Tests for temporal joins against a brute-force search of all pairs."""

import math
import random
from collections import Counter

import pytest

from replaylake.operators.temporal import asof_join, interval_join, with_next_tick
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("forward", "inclusive", "within"),
    [(False, False, 2**32), (True, True, 0), (False, True, 250), (True, False, 250)],
)
def test_asof_join_finds_the_closest_row(spark, forward, inclusive, within):
    rng = random.Random(7)
    times = [*(250.0 * step for step in range(-40, 40)), math.nan, math.inf, None]
    left, right = (
        [
            (rng.choice(["a", "b", None]), rng.choice(times), row_id)
            for row_id in range(200)
        ]
        for _ in range(2)
    )

    def find_closest_id(key, time):
        gaps = [
            (right_time - time if forward else time - right_time, row_id)
            for right_key, right_time, row_id in right
            if None not in (key, time, right_time) and key == right_key
        ]
        candidates = [
            (gap, row_id)
            for gap, row_id in gaps
            if 0 <= gap <= within and (inclusive or gap > 0)
        ]
        return min(candidates)[1] if candidates else None

    result = asof_join(
        make_df(spark, "key string, time double, id int", left),
        make_df(spark, "key string, time double, partner int", right),
        ["key"],
        "time",
        within,
        forward=forward,
        inclusive=inclusive,
    )
    expected = [(row_id, find_closest_id(key, time)) for key, time, row_id in left]
    assert collect_sorted_rows(result, "id", "matched.partner") == expected


def test_finds_next_tick_at_any_distance_without_hot_key_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    events = [("hot", -5), ("hot", 2048), ("hot", 300_000), ("hot", None), (None, 9)]
    rows = [("hot", tick) for tick in range(-64, 320_000, 64)]
    rows += [("hot", None), (None, 9), ("x", 0)]
    input_dfs = (
        make_df(session, "key string, tick int", data) for data in (rows, events)
    )
    actual = collect_sorted_rows(
        with_next_tick(*input_dfs, ["key"]).selectExpr("*", "spark_partition_id()")
    )

    def find_next_tick(key, tick):
        can_match = key == "hot" and tick is not None
        return min(
            (t for t in (-5, 2048, 300_000) if can_match and t >= tick), default=None
        )

    assert_same_rows(
        [row[:3] for row in actual], [(*row, find_next_tick(*row)) for row in rows]
    )
    assert max(Counter(row[3] for row in actual).values()) <= len(rows) / 3


def test_interval_join_selects_highest_ranked_match(spark):
    rng = random.Random(8)
    int_min, int_max = -(2**31), 2**31 - 1
    spans = [
        ("open", 5, None),
        ("all", int_min, int_max),
        ("all", None, 3),
        (None, 0, 9),
    ]
    for _ in range(60):
        start = rng.randrange(-300, 300)
        spans.append(("many", start, start + rng.choice([-1, 0, 1, 7, 8, 64])))
    intervals = [(*span, rank) for rank, span in enumerate(spans)]
    ticks = [int_min, *range(-310, 380), int_max]
    points = [(key, tick) for key in ("open", "all", "many", "none") for tick in ticks]

    expected = {}
    for key, start, end, rank in intervals:
        for tick in ticks if None not in (key, start) else ():
            if start <= tick and (end is None or tick <= end):
                expected[key, tick] = rank
    result = interval_join(
        make_df(spark, "key string, tick int", [*points, ("all", None), (None, 1)]),
        make_df(spark, "key string, since int, until int, id int", intervals),
        ["key"],
        "since",
        "until",
        rank="id",
    )
    assert_same_rows(
        collect_sorted_rows(result),
        [(*point, rank) for point, rank in expected.items()],
    )
