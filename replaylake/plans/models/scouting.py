"""Player similarity search and playing style clustering for scouting."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.functions.sql import aliased_columns, over, all_not_null, sum_columns
from replaylake.game import BOT_ID, IS_ENEMY
from replaylake.operators.keyed import count_distinct_rows, deduplicate_rows
from replaylake.operators.kmeans import best_kmeans_model
from replaylake.operators.neighbours import nearest_by_cosine
from replaylake.runtime import materialize, materialize_with_metrics
from replaylake.sources.inputs import read_input

MIN_KILLS = 10
N_NEIGHBOURS = 5
N_STYLES = 4

STYLE_FEATURES = {
    "opening_share": "is_first_kill",
    "headshot_share": "is_headshot",
    "sniper_share": "weapon = 'Heron LR'",
    "pistol_share": "weapon_class = 'Pistols'",
}

_IS_HOSTILE_KILL_BY_HUMAN = f"attacker_steam_id != '{BOT_ID}' AND {IS_ENEMY}"


def build_kill_profiles(kills: DataFrame) -> DataFrame:
    """Build an L2-normalised sparse vector of each player's kill counts by weapon and side.

    Players with fewer than ``MIN_KILLS`` kills are excluded.
    """
    weapon_kills = kills.filter(
        f"{_IS_HOSTILE_KILL_BY_HUMAN} AND {all_not_null('weapon')}"
    )
    return (
        count_distinct_rows(
            weapon_kills, ["attacker_steam_id", "weapon", "attacker_side"]
        )
        .groupBy(
            *aliased_columns(
                id="attacker_steam_id", habit="xxhash64(weapon, attacker_side)"
            )
        )
        .agg(*sum_columns(n="n_rows"))
        .groupBy("id")
        .agg(
            *aliased_columns(
                n_kills="sum(n)",
                length="sqrt(sum(double(n) * n))",
                counts="sort_array(collect_list(struct(habit, n)))",
            )
        )
        .filter(f"n_kills >= {MIN_KILLS}")
        .selectExpr(
            "id",
            "counts.habit AS axes",
            "transform(counts.n, n -> n / length) AS weights",
        )
    )


def find_similar_players(kills: DataFrame, k: int = N_NEIGHBOURS) -> DataFrame:
    """Find the ``k`` nearest neighbours of each player with at least ``MIN_KILLS`` kills.

    The search is approximate, but the reported cosine similarities are exact.
    """
    rank_window = over(["id"], ["similarity DESC", "neighbour_id"])
    return nearest_by_cosine(materialize(build_kill_profiles(kills)), k).selectExpr(
        "id AS steam_id",
        f"row_number() {rank_window} AS neighbour_no",
        "neighbour_id",
        "similarity",
    )


def cluster_playing_styles(kills: DataFrame, k: int = N_STYLES) -> DataFrame:
    """Cluster players with at least ``MIN_KILLS`` kills on standardised kill-share features."""
    feature_exprs = (
        f"{condition} AS {name}" for name, condition in STYLE_FEATURES.items()
    )
    players, metrics = materialize_with_metrics(
        deduplicate_rows(
            kills.filter(_IS_HOSTILE_KILL_BY_HUMAN),
            "attacker_steam_id AS steam_id",
            *feature_exprs,
        )
        .groupBy("steam_id")
        .agg(
            *aliased_columns(n_kills="count(*)"),
            *aliased_columns(
                **{name: f"count_if({name}) / count(*)" for name in STYLE_FEATURES}
            ),
        )
        .filter(f"n_kills >= {MIN_KILLS}"),
        n_players="count(*)",
        **{
            name: f"if(min({name}) < max({name}), stddev_pop({name}), 1)"
            for name in STYLE_FEATURES
        },
    )
    if not metrics["n_players"]:
        return players.selectExpr("*", "1 AS style_no")
    # Mean centring does not affect distances, so scaling by the standard deviation is enough.
    features = F.array(*(F.col(name) / metrics[name] for name in STYLE_FEATURES))
    player_vectors = players.withColumn("features", array_to_vector(features))
    clustered = best_kmeans_model(player_vectors, k).transform(player_vectors)
    return clustered.selectExpr(*players.columns, "prediction + 1 AS style_no")


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five most similar players based on kills by weapon and side."""
    return find_similar_players(read_input(spark, data_dir, "raw_kills"))


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four playing styles based on their kill features."""
    return cluster_playing_styles(read_input(spark, data_dir, "raw_kills"))
