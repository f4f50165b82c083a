"""Weapon and grenade statistics, computed by joining each use to the resulting damage or kills."""

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.sql import (
    band_label,
    all_finite,
    aliased_columns,
    is_in,
    all_not_null,
    sum_columns,
)
from replaylake.game import ROUND_KEY, TICK_BLOCK, TICKS_PER_SECOND
from replaylake.operators.joins import hint_shuffle_join
from replaylake.operators.keyed import (
    ROW_ID,
    count_distinct_rows,
    deduplicate_rows,
    partition_once,
)
from replaylake.operators.ordered import collapse_runs
from replaylake.operators.temporal import interval_join, with_next_tick
from replaylake.sources.inputs import read_inputs

DAMAGING_GRENADES = ("HE Grenade", "Fire Grenade")

BURST_GAP_TICKS = 16
BURST_STYLES = ((2, "tap"), (5, "burst"), (float("inf"), "spray"))


def compute_accuracy(shots: DataFrame, damages: DataFrame) -> DataFrame:
    """Compute hit rate per player and weapon. A hit is enemy damage on the same tick as the shot."""
    shot_key = ["file_path", "tick", "weapon", "steam_id"]
    hits = (
        damages.filter("NOT is_friendly_fire")
        .withColumnRenamed("attacker_steam_id", "steam_id")
        .groupBy(*shot_key)
        .agg(*aliased_columns(to_head="count_if(hit_group = 'Head') > 0"))
    )
    valid_shots = shots.withColumnRenamed("player_steam_id", "steam_id").filter(
        all_not_null(*shot_key)
    )
    valid_shots = partition_once(
        valid_shots, ["file_path"], "tick", "weapon", "steam_id"
    )
    return (
        deduplicate_rows(
            valid_shots, "tick", "weapon", "steam_id", "player_strafe = 1 AS moving"
        )
        .join(hint_shuffle_join(hits), shot_key, "left")
        .groupBy("steam_id", "weapon")
        .agg(
            *aliased_columns(
                n_shots="count(*)",
                n_hits="count(to_head)",
                n_head_hits="count_if(to_head)",
                accuracy="count(to_head) / count(*)",
                n_moving_shots="count_if(moving)",
                n_moving_hits="count(to_head) FILTER (WHERE moving)",
            )
        )
    )


def compute_flash_stats(flashes: DataFrame, kills: DataFrame) -> DataFrame:
    """Count enemies blinded, teammates blinded and enemies killed while blind, per thrower."""
    valid_flashes = flashes.filter(
        f"{all_not_null('attacker_steam_id', 'attacker_side', 'player_side', 'tick')}"
        f" AND {all_finite('flash_duration')} AND flash_duration >= 0"
    )
    deduped_flashes = deduplicate_rows(
        valid_flashes,
        "attacker_steam_id AS steam_id",
        "player_steam_id",
        "tick",
        "flash_duration",
        "attacker_side != player_side AS hostile",
    )
    deaths = kills.selectExpr(
        "file_path", "victim_steam_id AS player_steam_id", "tick"
    ).distinct()
    with_next_death = with_next_tick(
        deduped_flashes, deaths, ["file_path", "player_steam_id"]
    )
    died_while_blind = f"next_tick <= tick + {TICKS_PER_SECOND} * flash_duration"
    return (
        with_next_death.groupBy("steam_id")
        .agg(
            *aliased_columns(
                n_hostile="count_if(hostile)",
                n_friendly="count_if(NOT hostile)",
                hostile_seconds="sum(if(hostile, flash_duration, 0))",
                n_converted=f"count_if(hostile AND {died_while_blind})",
            )
        )
        .selectExpr("*", "try_divide(n_converted, n_hostile) AS conversion_rate")
    )


def attribute_grenade_damage(grenades: DataFrame, damages: DataFrame) -> DataFrame:
    """Attribute each HE or fire hit to the attacker's latest active grenade of that type."""
    join_key = [*ROUND_KEY, "thrower_steam_id", "grenade_type"]
    throws = grenades.filter(is_in("grenade_type", DAMAGING_GRENADES))
    hits = deduplicate_rows(
        damages.filter(is_in("weapon", DAMAGING_GRENADES)),
        "round_num",
        "attacker_steam_id AS thrower_steam_id",
        "weapon AS grenade_type",
        "tick",
        "victim_steam_id",
        "hp_damage_taken",
        "is_friendly_fire",
    ).drop("row_num")
    matched_throws = interval_join(
        hits,
        throws,
        join_key,
        "throw_tick",
        "destroy_tick",
        rank="struct(throw_tick, row_num)",
    )
    attributed_hits = hits.join(
        hint_shuffle_join(matched_throws), [*join_key, "tick"]
    ).selectExpr("*", "best.row_num")
    grenade_key = [*ROW_ID, "thrower_steam_id", "grenade_type"]
    return (
        attributed_hits.unionByName(
            throws.select(*grenade_key), allowMissingColumns=True
        )
        .groupBy(*grenade_key)
        .agg(
            *aliased_columns(
                n_hits="count(tick)", n_victims="count(DISTINCT victim_steam_id)"
            ),
            *sum_columns(
                enemy_damage="if(is_friendly_fire, 0, hp_damage_taken)",
                team_damage="if(is_friendly_fire, hp_damage_taken, 0)",
            ),
        )
    )


def sessionize_bursts(
    shots: DataFrame, kills: DataFrame, max_gap: int = BURST_GAP_TICKS
) -> DataFrame:
    """Sessionize shots into bursts per player and weapon, and count the kills in each burst."""
    shooter_key = ["file_path", "steam_id", "weapon"]
    valid_shots = shots.withColumnRenamed("player_steam_id", "steam_id").filter(
        all_not_null(*shooter_key, "tick")
    )
    valid_shots = partition_once(valid_shots, ["file_path"], "steam_id", "weapon")
    shots_per_tick = count_distinct_rows(valid_shots, ["steam_id", "weapon", "tick"])
    bursts = collapse_runs(shots_per_tick, shooter_key, TICK_BLOCK, max_gap=max_gap)

    # Bin ticks for the range join. Bursts are more than max_gap ticks apart, so a bin of
    # 8 * max_gap ticks overlaps at most nine bursts, which bounds the join fan-out.
    bin_size = 8 * max(max_gap, 1)
    bins_expr = (
        f"sequence(floor(first_tick / {bin_size}), floor(last_tick / {bin_size}))"
    )
    kills_per_tick = (
        deduplicate_rows(kills, "attacker_steam_id AS steam_id", "weapon", "tick")
        .groupBy(*shooter_key, "tick")
        .agg(*aliased_columns(n_kills="count(*)"))
        .selectExpr("*", f"floor(tick / {bin_size}) AS stretch")
    )
    return (
        bursts.selectExpr("*", f"explode({bins_expr}) AS stretch")
        .join(hint_shuffle_join(kills_per_tick), [*shooter_key, "stretch"], "left")
        .groupBy(
            *shooter_key, "first_tick", "last_tick", *aliased_columns(n_shots="n_rows")
        )
        .agg(
            *sum_columns(
                n_kills="if(tick BETWEEN first_tick AND last_tick, n_kills, 0)"
            )
        )
        .selectExpr("*", f"{band_label('n_shots', BURST_STYLES)} AS style")
    )


def weapon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy per player and weapon, with separate counts for shots fired while moving."""
    return compute_accuracy(
        *read_inputs(spark, data_dir, "raw_weapon_fires", "raw_damages")
    )


def flash_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the players blinded and the flash-to-kill conversion rate for each thrower."""
    return compute_flash_stats(
        *read_inputs(spark, data_dir, "raw_flashes", "raw_kills")
    )


def grenade_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute explosive and fire damage to the grenade that caused it."""
    return attribute_grenade_damage(
        *read_inputs(spark, data_dir, "raw_grenades", "raw_damages")
    )


def firing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify shot sequences as taps, bursts or sprays, and count the kills in each."""
    return sessionize_bursts(
        *read_inputs(spark, data_dir, "raw_weapon_fires", "raw_kills")
    )
