"""Approximate queries that use mergeable sketches to avoid shuffling every row."""

import math

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.paths import is_odd_day, path_date
from replaylake.functions.sql import all_finite, aliased_columns, all_not_null
from replaylake.game import grid_cell
from replaylake.operators.bloom import BloomFilter
from replaylake.plans.ingest.recordings import stamp
from replaylake.sources.inputs import read_input
from replaylake.sources.warehouse import Warehouse

# 2 ** 14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
WEEK_DAYS = 7

# Maximum rank error of an approximate quantile, as a fraction of the row count.
QUANTILE_ERROR = 0.001

_MERGE_GROUPS = 256


def build_daily_player_sketches(shots: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of player IDs and count shots, per map and date."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(player_steam_id), {SKETCH_BITS})"
    return (
        shots.filter(all_not_null("map_name", "player_steam_id"))
        .groupBy("map_name", *aliased_columns(ds=path_date()))
        .agg(*aliased_columns(n_rows="count(*)", sketch=sketch_expr))
    )


def estimate_active_players(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active players per map using only the daily sketches."""
    same_day_filter = "FILTER (WHERE age = 0)"
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {WEEK_DAYS - 1})) AS age")
        .groupBy("map_name", *aliased_columns(ds="date_add(ds, age)"))
        .agg(
            *aliased_columns(
                n_rows=f"sum(n_rows) {same_day_filter}",
                players_day=f"max(hll_sketch_estimate(sketch)) {same_day_filter}",
                players_7d="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .filter(all_not_null("n_rows"))
    )


def estimate_speed_quantiles(frames: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 ground speed of living players, per active weapon and side."""
    speed_expr = "sqrt(velocity_x * velocity_x + velocity_y * velocity_y)"
    quantiles_expr = f"percentile_approx({speed_expr}, array(0.5, 0.9, 0.99), {round(1 / QUANTILE_ERROR)})"
    return (
        frames.filter(f"is_alive AND active_weapon != '' AND {all_not_null('side')}")
        .filter(all_finite("velocity_x", "velocity_y"))
        .groupBy("active_weapon", "side")
        .agg(*aliased_columns(n_frames="count(*)", q=quantiles_expr))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def find_frequent_cells(frames: DataFrame, support: float = 0.002) -> DataFrame:
    """Find the heavy-hitter grid cells in the frames of living players.

    Returns every cell with at least a ``support`` fraction of those frames, and none with less
    than half of that. Each task builds a fixed-size frequent-items sketch with a frequency error
    below ``support / 8``. The sketches are merged in two stages, so no task receives them all.
    """
    capacity = math.ceil(24 / support)
    top_k = math.ceil(2 / support)
    cell_key_expr = f"concat_ws(',', {grid_cell('x')}, {grid_cell('y')}, map_name)"
    merged = (
        frames.filter(
            f"is_alive AND {all_not_null('map_name')} AND {all_finite('x', 'y')}"
        )
        .selectExpr(
            f"{cell_key_expr} AS spot",
            f"spark_partition_id() % {_MERGE_GROUPS} AS part",
        )
        .groupBy("part")
        .agg(
            *aliased_columns(
                n="count(*)", sketch=f"approx_top_k_accumulate(spot, {capacity})"
            )
        )
        # Group by a constant so empty input yields no rows; a global merge would fail on it.
        .groupBy(*aliased_columns(everything="true"))
        .agg(
            *aliased_columns(
                total_frames="sum(n)",
                sketch=f"approx_top_k_combine(sketch, {capacity})",
            )
        )
    )
    return (
        merged.selectExpr(
            "total_frames", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(f"count >= {0.75 * support} * total_frames")
        .selectExpr("split(item, ',', 3) AS parts", "count", "total_frames")
        .selectExpr(
            "parts[2] AS map_name",
            "bigint(parts[0]) AS cell_x",
            "bigint(parts[1]) AS cell_y",
            "count AS est_frames",
            "total_frames",
        )
    )


def flag_possibly_stored_keys(
    incoming: DataFrame, existing: DataFrame, key: list[str]
) -> DataFrame:
    """Count rows per non-null incoming key and flag possibly existing keys with a Bloom filter."""
    bloom_filter = BloomFilter.of(existing.filter(all_not_null(*key)), key)
    key_counts = (
        incoming.filter(all_not_null(*key))
        .groupBy(*key)
        .agg(*aliased_columns(n_rows="count(*)"))
    )
    return bloom_filter.screen(key_counts, "maybe_stored")


def approx_active_players(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a sketch of each map's players per day, and estimate daily and weekly counts."""
    sketches = build_daily_player_sketches(
        read_input(spark, data_dir, "raw_weapon_fires")
    )
    table = Warehouse(spark, warehouse_dir).create(
        "player_sketches", sketches.schema, replace_on=["map_name", "ds"]
    )
    table.write(sketches)
    return estimate_active_players(table.read())


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate movement speed quantiles per active weapon and side."""
    return estimate_speed_quantiles(read_input(spark, data_dir, "raw_player_frames"))


def frequent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most occupied grid cells across all maps without counting every cell."""
    return find_frequent_cells(read_input(spark, data_dir, "raw_player_frames"))


def stored_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check even-day shot keys against a Bloom filter of odd-day keys, simulating a backfill."""
    shots = stamp(read_input(spark, data_dir, "raw_weapon_fires"))
    key = ["match_id", "map_name", "tick", "player_steam_id"]
    return flag_possibly_stored_keys(
        shots.filter(f"NOT {is_odd_day('ds')}"), shots.filter(is_odd_day("ds")), key
    )
