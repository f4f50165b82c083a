"""Ratings of teams and players that account for the strength of their opponents."""

from datetime import date
from itertools import accumulate
from operator import xor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.functions.paths import path_date
from replaylake.functions.sql import aliased_columns, over, sum_columns
from replaylake.game import BOT_ID, IS_ENEMY
from replaylake.operators.graphs import page_rank
from replaylake.operators.iterative import (
    Edges,
    copy_to_session,
    fixed_point,
    move_to_sized_session,
    with_reverse_edge_value,
)
from replaylake.operators.keyed import count_distinct_rows
from replaylake.plans.analytics.teams import explode_rounds_by_team
from replaylake.runtime import materialize, materialize_partitioned, new_scratch_path
from replaylake.sources.inputs import read_input
from replaylake.sources.warehouse import Warehouse

# Prior pseudo-counts: each team gets this many wins and losses against an opponent of strength 1.
PRIOR_RESULTS = 5

ELO_START = 1500
ELO_K = 32
ELO_SCALE = 400
_ELO_SCHEMA = """
    team string, ds date, n_games long, rating_before double, rating_after double, digest long"""

PAGERANK_DAMPING = 0.85


def fit_bradley_terry(rounds: DataFrame, prior: float = PRIOR_RESULTS) -> DataFrame:
    """Fit a Bradley-Terry model, in which the odds of winning equal the ratio of team strengths.

    At the optimum a team's weighted wins equal its weighted losses, with each result weighted by
    the probability of the opposite outcome. Each iteration moves every log strength halfway to
    that balance, which guarantees convergence.
    """
    matchups = Edges(
        explode_rounds_by_team(rounds)
        .groupBy(*aliased_columns(id="team"), "opponent")
        .agg(*sum_columns(won="won", lost="1 - won")),
        "id",
        "opponent",
    )
    weighted_wins = (
        f"sum(won / (1 + exp(value - opposite))) + {prior} / (1 + exp(max(value)))"
    )
    weighted_losses = (
        f"sum(lost / (1 + exp(opposite - value))) + {prior} / (1 + exp(-max(value)))"
    )
    update_columns = aliased_columns(
        value=f"max(value) + ln(({weighted_wins}) / ({weighted_losses})) / 2"
    )

    def update_strengths(strengths: DataFrame) -> DataFrame:
        matchup_strengths = with_reverse_edge_value(
            matchups.of(strengths), "id", "opponent", "value"
        )
        return matchup_strengths.groupBy("id").agg(*update_columns)

    teams = matchups.rows.groupBy("id").agg(
        *sum_columns(rounds_won="won", rounds_lost="lost")
    )
    fitted = fixed_point(
        teams.selectExpr("id", "0d AS value"),
        update_strengths,
        steps_per_pass=3,
        max_jump=1,
    )
    result = teams.join(fitted, "id").selectExpr(
        "id AS team", "rounds_won", "rounds_lost", "exp(value) AS strength"
    )
    return copy_to_session(result, rounds.sparkSession)


def compute_elo_history(rounds: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute each team's Elo rating before and after every date on which it played.

    A game is one map between two teams. Each date depends on earlier ones, so dates are processed
    in order, reading only that date's games and team ratings. Ratings are stored in ``elo_ratings``
    with a digest of all games up to their date, so reruns resume at the first new or changed date.
    """
    games, _ = move_to_sized_session(
        explode_rounds_by_team(rounds)
        .groupBy("file_path", "team", "opponent")
        .agg(*aliased_columns(score="(sign(sum(2 * won - 1)) + 1) / 2"))
        .groupBy(*aliased_columns(ds=path_date()), "team", "opponent")
        .agg(*aliased_columns(n_games="count(*)", score="sum(score)"))
    )
    session = games.sparkSession
    digests = _compute_digests_by_date(games)
    table = warehouse.create("elo_ratings", _ELO_SCHEMA, replace_on=["ds"])
    is_current = F.col("digest").isin(list(digests.values()))
    saved_ratings = table.read().filter(is_current)
    rated_dates = {row.ds for row in saved_ratings.select("ds").distinct().collect()}

    next_date_expr = f"lead(ds) {over(['team'], ['ds'])} AS next_ds"
    team_dates = games.select("team", "ds").distinct().selectExpr("*", next_date_expr)
    fixtures = games.join(team_dates, ["team", "ds"]).repartitionByRange(
        "ds", "team", "opponent"
    )
    fixtures = materialize_partitioned(fixtures.sortWithinPartitions("ds"))
    # Ratings are written sorted by next_ds, the date on which each is next read.
    path = new_scratch_path(session, "ratings")
    reader = session.read.schema(f"{_ELO_SCHEMA}, next_ds date")

    def append_ratings(ratings: DataFrame) -> None:
        ratings.sortWithinPartitions("next_ds").write.mode("append").parquet(path)

    append_ratings(
        copy_to_session(saved_ratings, session).join(team_dates, ["team", "ds"])
    )
    for day in sorted(digests.keys() - rated_dates):
        previous_ratings = (
            reader.parquet(path)
            .filter(F.col("next_ds") == day)
            .select("team", "rating_after")
        )
        updated_ratings = _rate_day(
            fixtures.filter(F.col("ds") == day), previous_ratings
        )
        append_ratings(updated_ratings.selectExpr("*", f"{digests[day]}L AS digest"))
    table.write(reader.parquet(path).filter(~F.col("ds").isin(rated_dates)))
    return table.read().filter(is_current).drop("digest")


def _compute_digests_by_date(games: DataFrame) -> dict[date, int]:
    """Map each date to a cumulative hash of all games on or before it."""
    daily_digests = games.groupBy("ds").agg(
        *aliased_columns(digest=f"bit_xor(xxhash64({', '.join(games.columns)}))")
    )
    rows = sorted(daily_digests.collect())
    return dict(
        zip((row.ds for row in rows), accumulate((row.digest for row in rows), xor))
    )


def _rate_day(fixtures: DataFrame, ratings: DataFrame) -> DataFrame:
    expected_score = (
        f"n_games / (1 + pow(10, (opposite - rating_before) / {ELO_SCALE}))"
    )
    rating_after = f"rating_before + {ELO_K} * sum(score - {expected_score})"
    return (
        fixtures.join(ratings.toDF("team", "rating_before"), "team", "left")
        .join(ratings.toDF("opponent", "opposite"), "opponent", "left")
        .fillna(ELO_START, ["rating_before", "opposite"])
        .groupBy("team", "ds", "next_ds", "rating_before")
        .agg(*aliased_columns(n_games="sum(n_games)", rating_after=rating_after))
    )


def compute_duel_pagerank(kills: DataFrame) -> DataFrame:
    """Compute PageRank over kills between human opponents, with edges from victim to killer."""
    edge_key = ["victim_steam_id", "attacker_steam_id"]
    duels = kills.filter(
        f"{IS_ENEMY} AND attacker_steam_id != victim_steam_id"
        f" AND '{BOT_ID}' NOT IN (attacker_steam_id, victim_steam_id)"
    )
    edges = materialize(
        count_distinct_rows(duels, edge_key)
        .groupBy(*edge_key)
        .agg(*sum_columns("n_rows"))
        .toDF("source", "target", "weight")
    )
    player_totals = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (id, won, lost)"
        )
        .groupBy("id")
        .agg(*sum_columns(n_kills="won", n_deaths="lost"))
    )
    return player_totals.join(
        page_rank(edges, PAGERANK_DAMPING), "id"
    ).withColumnRenamed("id", "steam_id")


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Bradley-Terry strength for each team from round outcomes."""
    return fit_bradley_terry(read_input(spark, data_dir, "raw_rounds"))


def team_elo(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute every team's Elo rating history from map results in date order."""
    return compute_elo_history(
        read_input(spark, data_dir, "raw_rounds"), Warehouse(spark, warehouse_dir)
    )


def duel_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by PageRank, giving more weight to kills against strong opponents."""
    return compute_duel_pagerank(read_input(spark, data_dir, "raw_kills"))
