"""Tests that approximate results stay within their documented error bounds."""

import math
from datetime import timedelta

from replaylake.game_sql import DS, MATCH_ID
from replaylake.operators.bloom import BloomFilter
from replaylake.plans.models import estimates
from tests.compare import query, collect_sorted_rows


def test_daily_and_weekly_active_players_within_error_bound(spark, rough_dir):
    daily_rows = query(
        rough_dir,
        f"""SELECT map_name, {DS}::DATE, count(*), list(DISTINCT player_steam_id)
            FROM raw_weapon_fires WHERE map_name IS NOT NULL AND player_steam_id IS NOT NULL
            GROUP BY ALL ORDER BY ALL""",
    )
    result = collect_sorted_rows(estimates.approx_active_players(spark, rough_dir))
    assert [row[:3] for row in result] == [row[:3] for row in daily_rows]
    for map_name, day, _, *approx_counts in result:
        for estimate, window in zip(
            approx_counts, (timedelta(1), timedelta(7)), strict=True
        ):
            id_lists = [
                ids
                for row_map, ds, _, ids in daily_rows
                if row_map == map_name and day - window < ds <= day
            ]
            exact = len(set().union(*id_lists))
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_speed_quantile_rank_error_within_half_percent(spark, rough_dir):
    groups = query(
        rough_dir,
        """SELECT active_weapon, side, list_sort(list(sqrt(velocity_x ** 2 + velocity_y ** 2)))
           FROM raw_player_frames WHERE is_alive AND active_weapon != '' AND side IS NOT NULL
           AND isfinite(velocity_x) AND isfinite(velocity_y) GROUP BY ALL ORDER BY ALL""",
    )
    result = collect_sorted_rows(estimates.approx_speed_quantiles(spark, rough_dir))
    for row, (*group_key, speeds) in zip(result, groups, strict=True):
        n = len(speeds)
        assert row[:3] == (*group_key, n)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            low = math.floor((quantile - 0.005) * n) - 1
            high = math.ceil((quantile + 0.005) * n)
            assert (
                speeds[max(low, 0)] - 1e-9
                <= estimate
                <= speeds[min(high, n - 1)] + 1e-9
            )


def assert_heavy_hitters(result, exact_counts):
    total = sum(exact_counts.values())
    approx_counts = {row[:3]: row[3] for row in result}
    assert {row[4] for row in result} == {total}
    assert {
        cell for cell, n in exact_counts.items() if n >= 0.002 * total
    } <= approx_counts.keys()
    for cell, estimate in approx_counts.items():
        assert abs(estimate - exact_counts[cell]) <= 0.001 * total <= exact_counts[cell]


def test_frequent_positions_on_dirty_data(spark, rough_dir):
    cell_rows = query(
        rough_dir,
        """SELECT map_name, floor(x / 256), floor(y / 256), count(*) FROM raw_player_frames
           WHERE is_alive AND map_name IS NOT NULL AND isfinite(x) AND isfinite(y) GROUP BY ALL""",
    )
    exact_counts = {row[:3]: row[3] for row in cell_rows}
    assert_heavy_hitters(
        collect_sorted_rows(estimates.frequent_positions(spark, rough_dir)),
        exact_counts,
    )


def test_frequent_positions_when_cardinality_exceeds_sketch_capacity(spark):
    cell_expr = "if(id % 500 < 100, -1 - id % 500, id)"
    frames = spark.range(300_000, numPartitions=5).selectExpr(
        "true AS is_alive", "'a,b' AS map_name", f"256d * {cell_expr} AS x", "0d AS y"
    )
    exact_counts = {("a,b", i, 0): 1 for i in range(300_000) if i % 500 >= 100}
    exact_counts |= {("a,b", -1 - i, 0): 600 for i in range(100)}
    assert_heavy_hitters(
        collect_sorted_rows(estimates.find_frequent_cells(frames)), exact_counts
    )


def test_stored_key_filter_has_no_false_negatives(spark, rough_dir):
    keys = query(
        rough_dir,
        f"""SELECT {MATCH_ID}, map_name, tick, player_steam_id, count(*) FILTER (NOT odd) AS n,
                   bool_or(odd)
            FROM (SELECT *, day({DS}::DATE) % 2 = 1 AS odd FROM raw_weapon_fires)
            WHERE map_name IS NOT NULL AND tick IS NOT NULL AND player_steam_id IS NOT NULL
            GROUP BY ALL HAVING n > 0 ORDER BY ALL""",
    )
    result = collect_sorted_rows(estimates.stored_key_filter(spark, rough_dir))
    assert [row[:5] for row in result] == [key[:5] for key in keys]
    assert all(row[5] for row, key in zip(result, keys) if key[5])
    false_positive_flags = [row[5] for row, key in zip(result, keys) if not key[5]]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags)


def test_bloom_filter_size_and_false_positive_rate_are_bounded(spark):
    bloom_filter = BloomFilter.of(spark.range(50_000), ["id"])
    assert (
        bloom_filter.blocks.count() * 8 * len(bloom_filter.blocks.columns) <= 3 * 50_000
    )
    candidates_df = bloom_filter.screen(spark.range(100_000), "maybe").filter("maybe")
    assert candidates_df.filter("id < 50000").count() == 50_000
    assert candidates_df.count() <= 50_500
