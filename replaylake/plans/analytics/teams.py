"""Team results, economy and recent form, computed from round data only."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.functions.paths import TOP_RANK, date_segment, parent_folder, path_date
from replaylake.functions.sql import aliased_columns, over, all_not_null
from replaylake.game import get_contested_rounds, get_decided_rounds, get_played_rounds
from replaylake.operators.joins import lookup_join
from replaylake.operators.ordered import rank_values
from replaylake.plans.ingest.derive import BUY_BANDS, Bands, explode_buys_by_side
from replaylake.runtime import materialize
from replaylake.sources.inputs import read_input

FORM_WINDOW_DAYS = 7


def explode_rounds_by_team(rounds: DataFrame) -> DataFrame:
    """Return one row per contested round and team: ``team``, ``opponent`` and ``won`` (0 or 1)."""
    return get_contested_rounds(rounds).selectExpr(
        "file_path",
        "stack(2, winning_team, losing_team, 1, losing_team, winning_team, 0)"
        " AS (team, opponent, won)",
    )


def compute_series_results(rounds: DataFrame) -> DataFrame:
    """Count rounds and maps won per match and team. A tied series has no winner."""
    team_results = materialize(
        explode_rounds_by_team(rounds)
        .groupBy("file_path", "team")
        .agg(*aliased_columns(won="sum(won)", lost="sum(1 - won)"))
        .groupBy(*aliased_columns(match_folder=parent_folder()), "team")
        .agg(
            *aliased_columns(
                rounds_won="sum(won)",
                rounds_lost="sum(lost)",
                maps_played="count(*)",
                maps_won="count_if(won > lost)",
            )
        )
    )
    leaders = team_results.groupBy("match_folder").agg(
        *aliased_columns(
            first_leader="min_by(team, struct(-maps_won, team))",
            last_leader="max_by(team, struct(maps_won, team))",
        )
    )
    return team_results.join(leaders, "match_folder").selectExpr(
        *team_results.columns, "team = first_leader AND team = last_leader AS is_winner"
    )


def get_top_team_recordings(
    rounds: DataFrame, first_date: date, last_date: date, top: int
) -> DataFrame:
    """Return recordings in the inclusive date range with any of the ``top`` teams by rounds won."""
    played_rounds = materialize(
        get_played_rounds(rounds).select(
            "file_path", "ct_team", "t_team", "winning_team"
        )
    )
    # There are at most ``top`` rows, so it is safe to rank them in one array and broadcast them.
    top_teams = (
        played_rounds.filter(all_not_null("winning_team"))
        .groupBy(*aliased_columns(team="winning_team"))
        .agg(*aliased_columns(behind="-count(*)"))
        .orderBy("behind", "team")
        .limit(top)
        .selectExpr("sort_array(collect_list(struct(behind, team))).team AS teams")
        .selectExpr("posexplode(teams) AS (place, team)")
    )
    return (
        played_rounds.filter(
            f"{date_segment()} BETWEEN '{first_date}' AND '{last_date}'"
        )
        .selectExpr("file_path", "explode(array(ct_team, t_team)) AS team")
        .join(F.broadcast(top_teams), "team", "left")
        .groupBy("file_path", *aliased_columns(ds=date_segment()))
        .agg(
            *aliased_columns(
                best_team="min_by(team, place)",
                best_rank="min(place) + 1",
                n_top_teams="size(collect_set(place))",
                n_rounds="count(*) DIV 2",
            )
        )
        .filter("n_top_teams > 0")
    )


def compute_win_rates_by_buy(rounds: DataFrame, bands: Bands = BUY_BANDS) -> DataFrame:
    """Compute per-team and overall win rates for each pair of own and opponent buy types."""
    matchup_key = ["own_buy", "opponent_buy"]
    team_counts = materialize(
        explode_buys_by_side(get_decided_rounds(rounds), bands)
        .filter(all_not_null("team", "buy_type", "opponent_buy_type"))
        .groupBy(
            "team",
            *aliased_columns(own_buy="buy_type", opponent_buy="opponent_buy_type"),
        )
        .agg(
            *aliased_columns(n_rounds="count(*)", n_won="count_if(winning_side = side)")
        )
    )
    # Safe to broadcast: one row per pair of buy types, regardless of input size.
    overall_rates = team_counts.groupBy(*matchup_key).agg(
        *aliased_columns(overall_win_rate="sum(n_won) / sum(n_rounds)")
    )
    return team_counts.join(F.broadcast(overall_rates), matchup_key).selectExpr(
        *team_counts.columns, "n_won / n_rounds AS win_rate", "overall_win_rate"
    )


def compute_side_balance(rounds: DataFrame) -> DataFrame:
    """Compute the CT win rate and end reason counts by map and week, with subtotals and a total."""
    return (
        get_decided_rounds(rounds)
        .filter(all_not_null("map_name"))
        .selectExpr("*", f"trunc({path_date()}, 'week') AS week_start")
        .cube("map_name", "week_start")
        .agg(
            *aliased_columns(
                scope="elt(int(grouping_id()) + 1, 'map_week', 'map', 'week', 'all')",
                n_rounds="count(*)",
                n_ct_wins="count_if(winning_side = 'CT')",
                ct_win_rate="count_if(winning_side = 'CT') / count(*)",
                n_bombed="count_if(round_end_reason = 'TargetBombed')",
                n_defused="count_if(round_end_reason = 'BombDefused')",
                n_timed_out="count_if(round_end_reason = 'TargetSaved')",
            )
        )
        .selectExpr("scope", "* EXCEPT (scope)")
    )


def compute_recent_form(rounds: DataFrame) -> DataFrame:
    """Compute daily and rolling seven-day team results, ranked per day by rolling win rate."""
    rolling_window = over(
        ["team"], ["unix_date(ds)"], f"RANGE {FORM_WINDOW_DAYS - 1} PRECEDING"
    )
    daily_stats = materialize(
        explode_rounds_by_team(rounds)
        .groupBy("team", *aliased_columns(ds=path_date()))
        .agg(*aliased_columns(n_rounds="count(*)", n_won="sum(won)"))
        .selectExpr(
            "*",
            f"sum(n_rounds) {rolling_window} AS rounds_7d",
            f"sum(n_won) {rolling_window} AS won_7d",
            f"sum(n_won) {rolling_window} / sum(n_rounds) {rolling_window} AS win_rate_7d",
            f"datediff(ds, lag(ds) {over(['team'], ['ds'])}) AS days_since_last",
        )
    )
    ranks = rank_values(daily_stats, ["ds"], "win_rate_7d")
    return lookup_join(
        daily_stats, ranks, ["ds", "win_rate_7d"], spread_by="team"
    ).selectExpr(*daily_stats.columns, "int(1 + n_total - n_at_most) AS day_rank")


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the map and series results of every match."""
    return compute_series_results(read_input(spark, data_dir, "raw_rounds"))


def top_ranked_matches(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2022, 1, 8),
    last_date: date = date(2022, 1, 31),
    top: int = TOP_RANK,
) -> DataFrame:
    """Apply the index page's date range and ranking filters to the available recordings."""
    rounds = read_input(spark, data_dir, "raw_rounds")
    return get_top_team_recordings(rounds, first_date, last_date, top)


def buy_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's win rate by its own and its opponent's buy type."""
    return compute_win_rates_by_buy(read_input(spark, data_dir, "raw_rounds"))


def map_side_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which side each map favours, by week."""
    return compute_side_balance(read_input(spark, data_dir, "raw_rounds"))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each team's form over the trailing seven days."""
    return compute_recent_form(read_input(spark, data_dir, "raw_rounds"))
