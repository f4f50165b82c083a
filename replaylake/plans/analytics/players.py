"""Player performance statistics and name and team history."""

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.paths import path_date
from replaylake.functions.sql import aliased_columns, over, all_not_null, sum_columns
from replaylake.game import (
    BOT_ID,
    IS_ENEMY,
    ROUND_KEY,
    TRADE_SECONDS,
    get_decided_rounds,
    is_valid_side,
)
from replaylake.operators.joins import hint_shuffle_join
from replaylake.operators.keyed import (
    count_distinct_rows,
    deduplicate_rows,
    first_per_key,
)
from replaylake.operators.temporal import asof_join
from replaylake.sources.inputs import read_input, read_inputs

MULTI_KILL_THRESHOLD = 3

_ROLES = ("attacker", "victim", "assister")
_PLAYER_ID_COLUMNS = tuple(f"{role}_steam_id" for role in _ROLES)


def _explode_roles(events: DataFrame, *roles: str) -> DataFrame:
    """Unpivot events to one row per ``role`` with its ``steam_id``, dropping null IDs."""
    stack_args = ", ".join(f"'{role}', {role}_steam_id" for role in roles)
    stacked = events.selectExpr(
        "*", f"stack({len(roles)}, {stack_args}) AS (role, steam_id)"
    )
    return stacked.filter(all_not_null("steam_id"))


def _count_rounds_per_recording(events: DataFrame) -> DataFrame:
    return events.groupBy("file_path").agg(
        *aliased_columns(n_rounds="count(DISTINCT round_num)")
    )


def build_scoreboard(
    kills: DataFrame, damages: DataFrame, rounds: DataFrame
) -> DataFrame:
    """Aggregate each player's total kills, deaths, assists and headshots, and damage per round."""
    hostile_expr = f"{IS_ENEMY} AS hostile"
    count_exprs = {
        "kills": "count_if(role = 'attacker' AND hostile)",
        "deaths": "count_if(role = 'victim')",
        "assists": "count_if(role = 'assister' AND hostile)",
        "headshots": "count_if(role = 'attacker' AND hostile AND is_headshot)",
    }
    round_stats = (
        _explode_roles(
            deduplicate_rows(
                kills, "round_num", *_PLAYER_ID_COLUMNS, hostile_expr, "is_headshot"
            ),
            *_ROLES,
        )
        .groupBy("steam_id", *ROUND_KEY)
        .agg(*aliased_columns(**count_exprs))
    )
    player_damage = _explode_roles(
        deduplicate_rows(
            damages,
            "attacker_steam_id",
            "victim_steam_id",
            hostile_expr,
            "hp_damage_taken",
        ),
        "attacker",
        "victim",
    ).selectExpr(
        "steam_id",
        "file_path",
        "if(role = 'attacker' AND hostile, hp_damage_taken, 0) AS damage",
    )
    is_multi_kill = f"kills >= {MULTI_KILL_THRESHOLD} AND round_num IS NOT NULL"
    return (
        round_stats.selectExpr("*", f"int({is_multi_kill}) AS multi_kill_rounds")
        .unionByName(player_damage, allowMissingColumns=True)
        .groupBy("steam_id", "file_path")
        .agg(*sum_columns(*count_exprs, "damage", "multi_kill_rounds"))
        .join(_count_rounds_per_recording(rounds), "file_path", "left")
        .groupBy("steam_id")
        .agg(
            *sum_columns(*count_exprs, "damage", rounds_played="n_rounds"),
            *aliased_columns(damage_per_round="try_divide(sum(damage), sum(n_rounds))"),
            *sum_columns("multi_kill_rounds"),
        )
    )


def compute_kast(kills: DataFrame, window_seconds: float = TRADE_SECONDS) -> DataFrame:
    """Compute KAST: the share of rounds where a player killed, assisted, survived or was traded.

    Most player-rounds have no row in ``kills``, so rounds that meet none of the four criteria are
    counted and subtracted from the total. This avoids a cross join of players and rounds.
    """
    kills = kills.filter(all_not_null("round_num"))
    unique_kills = deduplicate_rows(
        kills,
        "round_num",
        "seconds",
        *_PLAYER_ID_COLUMNS,
        "attacker_side",
        "victim_side",
    )
    trade_candidates = unique_kills.select(
        *ROUND_KEY,
        *aliased_columns(
            attacker_steam_id="victim_steam_id", victim_side="attacker_side"
        ),
        "seconds",
    )
    join_key = [*ROUND_KEY, "attacker_steam_id", "victim_side"]
    kills_with_trades = asof_join(
        unique_kills,
        trade_candidates,
        join_key,
        "seconds",
        window_seconds,
        forward=True,
    )
    return (
        _explode_roles(kills_with_trades, *_ROLES)
        .groupBy("steam_id", *ROUND_KEY)
        .agg(
            *aliased_columns(
                killed=f"count_if(role = 'attacker' AND {IS_ENEMY}) > 0",
                assisted="bool_or(role = 'assister')",
                died="bool_or(role = 'victim')",
                traded="bool_or(role = 'victim' AND matched IS NOT NULL)",
            )
        )
        .groupBy("steam_id", "file_path")
        .agg(
            *aliased_columns(
                killed="count_if(killed)",
                assisted="count_if(assisted)",
                died="count_if(died)",
                traded="count_if(traded)",
                wasted="count_if(died AND NOT (killed OR assisted OR traded))",
            )
        )
        .join(_count_rounds_per_recording(kills), "file_path")
        .groupBy("steam_id")
        .agg(
            *sum_columns(
                "n_rounds",
                kill_rounds="killed",
                assist_rounds="assisted",
                survived_rounds="n_rounds - died",
                traded_rounds="traded",
                kast_rounds="n_rounds - wasted",
            )
        )
        .selectExpr("*", "kast_rounds / n_rounds AS kast_rate")
    )


def summarize_opening_duels(kills: DataFrame, rounds: DataFrame) -> DataFrame:
    """Aggregate opening duels (the first enemy kill of each decided round) by player and side."""
    enemy_kills = kills.filter(
        f"{all_not_null('tick')} AND {is_valid_side('attacker_side')} AND {is_valid_side('victim_side')}"
        f" AND {IS_ENEMY}"
    )
    winners = get_decided_rounds(rounds).select(*ROUND_KEY, "winning_side")
    opening_kills = first_per_key(enemy_kills, ROUND_KEY, ["tick", "row_num"])
    return (
        _explode_roles(
            opening_kills.join(hint_shuffle_join(winners), ROUND_KEY),
            "attacker",
            "victim",
        )
        .selectExpr("*", "role = 'attacker' AS won")
        .selectExpr("*", "if(won, attacker_side, victim_side) AS side")
        .groupBy("steam_id", "side")
        .agg(
            *aliased_columns(
                duels_won="count_if(won)",
                duels_lost="count_if(NOT won)",
                duel_win_rate="count_if(won) / count(*)",
                rounds_won_after_win="count_if(won AND side = winning_side)",
                rounds_won_after_loss="count_if(NOT won AND side = winning_side)",
            )
        )
    )


def build_identity_history(shots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from each player's most frequent name and team pair per day."""
    identity_columns = ["player_team", "player_name"]
    valid_shots = shots.filter(
        f"player_steam_id != '{BOT_ID}' AND {all_not_null(*identity_columns)}"
    )
    daily_counts = (
        count_distinct_rows(valid_shots, ["player_steam_id", *identity_columns])
        .groupBy(
            *aliased_columns(steam_id="player_steam_id", ds=path_date()),
            *identity_columns,
        )
        .agg(*sum_columns("n_rows"))
    )
    date_window = over(["steam_id"], ["ds"])
    has_changed = " OR ".join(
        f"{column} != lag({column}) {date_window}" for column in identity_columns
    )
    return (
        first_per_key(
            daily_counts, ["steam_id", "ds"], ["n_rows DESC", *identity_columns]
        )
        .selectExpr(
            "*", f"{has_changed} AS changed", f"lead(ds) {date_window} AS next_date"
        )
        .selectExpr("*", f"int(1 + count_if(changed) {date_window}) AS version_no")
        .groupBy(
            "steam_id",
            "version_no",
            *aliased_columns(team="player_team"),
            "player_name",
        )
        .agg(
            *aliased_columns(
                valid_from="min(ds)",
                valid_to="max_by(next_date, ds)",
                n_days="count(*)",
            )
        )
    )


def player_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every player's overall scoreboard."""
    return build_scoreboard(
        *read_inputs(spark, data_dir, "raw_kills", "raw_damages", "raw_rounds")
    )


def player_kast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's KAST (kill, assist, survived, traded) rate."""
    return compute_kast(read_input(spark, data_dir, "raw_kills"))


def opening_duels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize opening duel results and round outcomes by player and side."""
    return summarize_opening_duels(
        *read_inputs(spark, data_dir, "raw_kills", "raw_rounds")
    )


def roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an effective-dated history of every player's name and team."""
    return build_identity_history(read_input(spark, data_dir, "raw_weapon_fires"))
