"""Graph analysis of events: teams linked by shared players, and places linked by movement."""

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.sql import aliased_columns, over
from replaylake.game import BOT_ID
from replaylake.operators.graphs import (
    connected_components,
    count_neighbours,
    shortest_paths,
)
from replaylake.operators.joins import lookup_join
from replaylake.operators.ordered import middle_values
from replaylake.plans.analytics.positions import PLAYER_ROUND_KEY, sessionize_visits
from replaylake.runtime import materialize
from replaylake.sources.inputs import read_input

MIN_MOVES = 3


def find_team_components(kills: DataFrame) -> DataFrame:
    """Find connected components of teams that share players, labelled by the minimum team name."""
    memberships = materialize(
        kills.selectExpr(
            "stack(2, attacker_team, attacker_steam_id, victim_team, victim_steam_id)"
            " AS (team, player)"
        )
        .filter(f"team != '' AND player != '{BOT_ID}'")
        .distinct()
    )
    # Linking a player's teams to one anchor team gives the same components as linking all pairs.
    anchor_teams = memberships.groupBy("player").agg(*aliased_columns(home="min(team)"))
    with_anchor = materialize(
        lookup_join(memberships, anchor_teams, ["player"], spread_by="team")
    )
    components = connected_components(with_anchor.selectExpr("team AS a", "home AS b"))
    teams = (
        with_anchor.groupBy("team")
        .agg(*aliased_columns(n_at_home="count_if(team = home)"))
        .join(components.toDF("team", "component"), "team", "left")
        .selectExpr("team", "n_at_home", "coalesce(component, team) AS group_name")
    )
    component_sizes = teams.groupBy("group_name").agg(
        *aliased_columns(n_teams="count(*)", n_players="sum(n_at_home)")
    )
    degrees = count_neighbours(memberships.toDF("node", "member")).toDF(
        "team", "n_links"
    )
    return (
        lookup_join(teams, component_sizes, ["group_name"], spread_by="team")
        .join(degrees, "team")
        .select("team", "group_name", "n_teams", "n_players", "n_links")
    )


def find_shortest_rotations(frames: DataFrame, min_moves: int = MIN_MOVES) -> DataFrame:
    """Find shortest paths between places, weighting edges by median observed transition time."""
    visit_window = over(PLAYER_ROUND_KEY, ["first_tick"])
    transitions = (
        sessionize_visits(frames, "map_name")
        .selectExpr(
            "map_name AS graph",
            "last_place_name AS source",
            f"lead(last_place_name) {visit_window} AS target",
            f"lead(first_tick) {visit_window} - bigint(first_tick) AS ticks",
            f"lead(map_name) {visit_window} = map_name AS on_one_map",
        )
        .filter("on_one_map")
    )
    edge_key = ["graph", "source", "target"]
    edges = (
        middle_values(materialize(transitions), edge_key, "ticks")
        .filter(f"n_total >= {min_moves}")
        .selectExpr(*edge_key, "lower AS cost")
    )
    return shortest_paths(edges).toDF(
        "map_name", "from_place", "to_place", "total_ticks", "n_links"
    )


def roster_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group team names linked by transfers, stand-ins or spelling variants."""
    return find_team_components(read_input(spark, data_dir, "raw_kills"))


def rotation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shortest typical rotation time between each pair of places on each map."""
    return find_shortest_rotations(read_input(spark, data_dir, "raw_player_frames"))
