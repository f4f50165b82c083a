"""Round event timelines and win probabilities by game state."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.functions.sql import aliased_columns, all_not_null, sum_columns
from replaylake.game import (
    IS_ENEMY,
    ROUND_KEY,
    TEAM_SIZE,
    TICK_BLOCK,
    TICKS_PER_SECOND,
    get_running_death_counts,
    get_decided_rounds,
)
from replaylake.operators.joins import hint_shuffle_join, union_all
from replaylake.operators.keyed import deduplicate_rows, first_per_key
from replaylake.operators.ordered import deduplicate_with_running_values
from replaylake.runtime import materialize
from replaylake.schemas import (
    BOMB_EVENTS,
    DAMAGES,
    FLASHES,
    GRENADES,
    KILLS,
    WEAPON_FIRES,
    EventTable,
)
from replaylake.sources.inputs import read_input, read_inputs

_NULL_STRING = "CAST(NULL AS STRING)"

# Actor, target and detail per event type. Entry order breaks ties on tick: causes precede effects.
TIMELINE_EVENT_TYPES = {
    WEAPON_FIRES: ("player_steam_id", _NULL_STRING, "weapon"),
    GRENADES: ("thrower_steam_id", _NULL_STRING, "grenade_type"),
    FLASHES: ("attacker_steam_id", "player_steam_id", _NULL_STRING),
    DAMAGES: ("attacker_steam_id", "victim_steam_id", "weapon"),
    KILLS: ("attacker_steam_id", "victim_steam_id", "weapon"),
    BOMB_EVENTS: ("player_steam_id", _NULL_STRING, "bomb_action"),
}


def build_timeline(events_by_table: Mapping[EventTable, DataFrame]) -> DataFrame:
    """Union the :data:`TIMELINE_EVENT_TYPES` tables into one numbered event sequence per round."""
    events = union_all(
        events_by_table[table].selectExpr(
            *ROUND_KEY,
            f"{precedence} AS precedence",
            "row_num",
            f"{table.tick_column} AS tick",
            f"{actor} AS actor_id",
            f"{target} AS target_id",
            f"{detail} AS detail",
        )
        for precedence, (table, (actor, target, detail)) in enumerate(
            TIMELINE_EVENT_TYPES.items(), 1
        )
    )
    event_type_literals = ", ".join(f"'{table.name}'" for table in TIMELINE_EVENT_TYPES)
    return deduplicate_with_running_values(
        events.filter(all_not_null("round_num", "tick")),
        group=ROUND_KEY,
        order=["tick", "precedence", "row_num"],
        block=TICK_BLOCK,
        totals={"seq": "1"},
        previous="previous_tick",
    ).selectExpr(
        *ROUND_KEY,
        "int(seq) AS seq",
        f"elt(precedence, {event_type_literals}) AS kind",
        "row_num",
        "tick",
        "actor_id",
        "target_id",
        "detail",
        "try_subtract(tick, previous_tick) AS ticks_since_previous",
    )


def find_clutches(kills: DataFrame, rounds: DataFrame) -> DataFrame:
    """Find clutch situations, where a side has one player left and opponents are still alive."""
    clutch_death_count = TEAM_SIZE - 1
    is_clutch_start = f"victim_side = side AND own_deaths = {clutch_death_count}"
    winners = get_decided_rounds(rounds).select(*ROUND_KEY, "winning_side")
    return (
        get_running_death_counts(kills, "attacker_side")
        .selectExpr(
            "*",
            "stack(2, 'CT', ct_deaths, t_deaths, 'T', t_deaths, ct_deaths)"
            " AS (side, own_deaths, other_deaths)",
        )
        .filter(f"own_deaths >= {clutch_death_count}")
        .groupBy(*ROUND_KEY, "side")
        .agg(
            *aliased_columns(
                start_tick=f"min(tick) FILTER (WHERE {is_clutch_start})",
                n_opponents=f"int({TEAM_SIZE} - min(other_deaths) FILTER (WHERE {is_clutch_start}))",
                n_kills="count_if(victim_side != side AND attacker_side = side)",
                survived=f"max(own_deaths) < {TEAM_SIZE}",
            )
        )
        .filter("n_opponents > 0")
        .join(hint_shuffle_join(winners), ROUND_KEY, "left")
        .selectExpr("* EXCEPT (winning_side)", "winning_side = side AS won")
    )


def build_round_states(
    kills: DataFrame, bomb_events: DataFrame, rounds: DataFrame, *kill_columns: str
) -> DataFrame:
    """Return the state after each death in a decided round, with equipment values and outcome."""
    plants = (
        bomb_events.filter("bomb_action = 'plant'")
        .groupBy(*ROUND_KEY)
        .agg(*aliased_columns(plant_tick="min(tick)"))
    )
    outcomes = get_decided_rounds(rounds).selectExpr(
        *ROUND_KEY,
        "ct_freeze_time_end_eq_val",
        "t_freeze_time_end_eq_val",
        "winning_side = 'CT' AS ct_won",
    )
    round_attributes = outcomes.join(hint_shuffle_join(plants), ROUND_KEY, "left")
    return get_running_death_counts(
        kills, *kill_columns, rounds=round_attributes
    ).selectExpr(
        "* EXCEPT (plant_tick)",
        f"int(greatest({TEAM_SIZE} - ct_deaths, 0)) AS ct_alive",
        f"int(greatest({TEAM_SIZE} - t_deaths, 0)) AS t_alive",
        "coalesce(plant_tick <= tick, false) AS bomb_planted",
    )


def compute_win_rates_by_alive_count(
    kills: DataFrame, bomb_events: DataFrame, rounds: DataFrame
) -> DataFrame:
    """Compute the CT win rate by number of players alive on each side and bomb plant status."""
    return (
        build_round_states(kills, bomb_events, rounds)
        .groupBy("ct_alive", "t_alive", "bomb_planted")
        .agg(*aliased_columns(n_states="count(*)", n_ct_wins="count_if(ct_won)"))
        .selectExpr("*", "n_ct_wins / n_states AS ct_win_rate")
    )


def compute_kill_impact(
    kills: DataFrame, bomb_events: DataFrame, rounds: DataFrame
) -> DataFrame:
    """Sum the win probability each player gained from enemy kills and lost from deaths to enemies.

    A state's probability is its CT win rate with Laplace smoothing (one extra win and loss), so
    rare states stay close to 0.5 and the start of a round is exactly 0.5.
    """
    player_columns = "attacker_steam_id", "victim_steam_id", "attacker_side"
    states = materialize(
        build_round_states(kills, bomb_events, rounds, *player_columns)
    )
    after_columns = ["ct_alive", "t_alive"]
    before_columns = ["ct_before", "t_before"]
    # Safe to broadcast at any input size: at most six alive counts per side and two bomb states.
    win_probabilities = F.broadcast(
        states.groupBy(*after_columns, "bomb_planted").agg(
            *aliased_columns(chance="(count_if(ct_won) + 1) / (count(*) + 2)")
        )
    )
    probability_delta = (
        "(chance - coalesce(chance_before, 0.5)) * if(victim_side = 'T', 1, -1)"
    )
    return (
        states.filter(IS_ENEMY)
        .selectExpr(
            "*",
            f"greatest({TEAM_SIZE} - ct_deaths + int(victim_side = 'CT'), 0) AS ct_before",
            f"greatest({TEAM_SIZE} - t_deaths + int(victim_side = 'T'), 0) AS t_before",
        )
        .join(win_probabilities, [*after_columns, "bomb_planted"])
        .join(
            win_probabilities.toDF(*before_columns, "bomb_planted", "chance_before"),
            [*before_columns, "bomb_planted"],
            "left",
        )
        .selectExpr(
            f"{probability_delta} AS swing",
            "stack(2, attacker_steam_id, true, victim_steam_id, false) AS (steam_id, won)",
        )
        .filter(all_not_null("steam_id"))
        .groupBy("steam_id")
        .agg(
            *aliased_columns(n_kills="count_if(won)", n_deaths="count_if(NOT won)"),
            *sum_columns(
                rounds_gained="if(won, swing, 0)", rounds_lost="if(won, 0, swing)"
            ),
        )
    )


def summarize_post_plant_outcomes(
    bomb_events: DataFrame, kills: DataFrame, rounds: DataFrame
) -> DataFrame:
    """Aggregate decided round outcomes by map, site and T player advantage at the first plant."""
    plants = bomb_events.filter(
        f"bomb_action = 'plant' AND {all_not_null('tick', 'map_name', 'bomb_site')}"
    )
    outcomes = get_decided_rounds(rounds).select(
        *ROUND_KEY, "winning_side", "round_end_reason", "end_tick"
    )
    first_plants = first_per_key(plants, ROUND_KEY, ["tick", "row_num"]).selectExpr(
        *ROUND_KEY, "map_name", "bomb_site", "tick AS plant_tick"
    )
    # Pre-aggregate to limit the join input to one row per round and tick.
    net_deaths = (
        deduplicate_rows(kills, "round_num", "tick", "victim_side")
        .groupBy(*ROUND_KEY, "tick")
        .agg(
            *aliased_columns(
                net="count_if(victim_side = 'CT') - count_if(victim_side = 'T')"
            )
        )
    )
    plant_outcomes = first_plants.join(hint_shuffle_join(outcomes), ROUND_KEY)
    return (
        plant_outcomes.join(hint_shuffle_join(net_deaths), ROUND_KEY, "left")
        .groupBy(*plant_outcomes.columns)
        .agg(*sum_columns(lead="if(tick <= plant_tick, net, 0)"))
        .groupBy("map_name", "bomb_site", *aliased_columns(t_advantage="int(lead)"))
        .agg(
            *aliased_columns(
                n_plants="count(*)",
                n_t_wins="count_if(winning_side = 'T')",
                n_defused="count_if(round_end_reason = 'BombDefused')",
                n_exploded="count_if(round_end_reason = 'TargetBombed')",
                t_win_rate="count_if(winning_side = 'T') / count(*)",
                mean_seconds_to_end=f"avg((bigint(end_tick) - plant_tick) / {TICKS_PER_SECOND})",
            )
        )
    )


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge six event types into one ordered timeline per round."""
    return build_timeline(
        {
            table: read_input(spark, data_dir, table.input_name)
            for table in TIMELINE_EVENT_TYPES
        }
    )


def clutch_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clutch situations (one player left on a side) and their outcomes."""
    return find_clutches(*read_inputs(spark, data_dir, "raw_kills", "raw_rounds"))


def man_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates by players alive on each side, with and without a planted bomb."""
    inputs = read_inputs(spark, data_dir, "raw_kills", "raw_bomb_events", "raw_rounds")
    return compute_win_rates_by_alive_count(*inputs)


def kill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each player's kills and deaths by the change in round win probability."""
    return compute_kill_impact(
        *read_inputs(spark, data_dir, "raw_kills", "raw_bomb_events", "raw_rounds")
    )


def bomb_plant_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize round outcomes after the bomb is planted."""
    inputs = read_inputs(spark, data_dir, "raw_bomb_events", "raw_kills", "raw_rounds")
    return summarize_post_plant_outcomes(*inputs)
