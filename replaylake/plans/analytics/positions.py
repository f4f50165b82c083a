"""Position statistics: player routes, team spacing, sightings, and kill and death locations."""

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.sql import (
    all_finite,
    aliased_columns,
    over,
    all_not_null,
    sum_columns,
)
from replaylake.game import IS_ENEMY, ROUND_KEY, TICK_BLOCK, TICKS_PER_SECOND, grid_cell
from replaylake.operators.joins import hint_shuffle_join
from replaylake.operators.keyed import (
    ROW_ID,
    deduplicate_rows,
    first_per_key,
    has_hot_key,
    partition_once,
)
from replaylake.operators.ordered import (
    collapse_runs,
    with_lookback_values,
    middle_values,
)
from replaylake.operators.spatial import with_nearest_distance
from replaylake.operators.temporal import asof_join
from replaylake.sources.inputs import read_input, read_inputs

PLAYER_ROUND_KEY = [*ROUND_KEY, "steam_id"]

MAX_STEP_TICKS = 64
MAX_FRAME_AGE_TICKS = 128
ISOLATION_DISTANCE = 800


def get_alive_frames(frames: DataFrame, condition: str) -> DataFrame:
    """Return living players' frames matching ``condition``, one per round, player and tick."""
    valid_frames = partition_once(frames, ROUND_KEY).filter(
        f"is_alive AND {all_not_null(*PLAYER_ROUND_KEY, 'tick')} AND {condition}"
    )
    return first_per_key(valid_frames, [*PLAYER_ROUND_KEY, "tick"], ["row_num"])


def sessionize_visits(frames: DataFrame, *extra_visit_columns: str) -> DataFrame:
    """Group each player's consecutive frames in the same named place into visits.

    Frames without a place name are ignored and do not end a visit.
    """
    visit_columns = ["last_place_name", *extra_visit_columns]
    valid_frames = get_alive_frames(
        frames, f"last_place_name != '' AND {all_not_null(*visit_columns)}"
    )
    return collapse_runs(
        valid_frames.selectExpr("*", "1L AS n_rows"),
        PLAYER_ROUND_KEY,
        TICK_BLOCK,
        visit_columns,
    )


def build_routes(frames: DataFrame) -> DataFrame:
    """Number visits from :func:`sessionize_visits` per player and round, and add the next place."""
    visit_window = over(PLAYER_ROUND_KEY, ["first_tick"])
    return sessionize_visits(frames).selectExpr(
        *PLAYER_ROUND_KEY,
        f"row_number() {visit_window} AS visit_no",
        "last_place_name AS place_name",
        "first_tick",
        "last_tick",
        "n_rows AS n_frames",
        f"lead(last_place_name) {visit_window} AS next_place",
    )


def compute_movement_stats(frames: DataFrame) -> DataFrame:
    """Compute distance and speed per player and round, excluding gaps over ``MAX_STEP_TICKS``."""
    positions = get_alive_frames(frames, all_finite("x", "y", "z")).select(
        *PLAYER_ROUND_KEY, "tick", "x", "y", "z"
    )
    squared_distance = " + ".join(
        f"({axis} - origin.{axis}) * ({axis} - origin.{axis})" for axis in "xyz"
    )
    lookback_exprs = {"origin": "struct(tick, x, y, z)"}
    return (
        with_lookback_values(
            positions, PLAYER_ROUND_KEY, ["tick"], MAX_STEP_TICKS, lookback_exprs
        )
        .selectExpr(
            *PLAYER_ROUND_KEY,
            f"sqrt({squared_distance}) AS length",
            f"(tick - origin.tick) / {TICKS_PER_SECOND} AS duration",
        )
        .groupBy(*PLAYER_ROUND_KEY)
        .agg(
            *aliased_columns(n_frames="count(*)", n_steps="count(duration)"),
            *sum_columns(path_length="length", tracked_seconds="duration"),
            *aliased_columns(
                mean_speed="sum(length) / sum(duration)",
                top_speed="max(length / duration)",
            ),
        )
    )


def compute_team_spacing(frames: DataFrame) -> DataFrame:
    """Aggregate living players' distances to their nearest teammate by team, map and side."""
    valid_frames = partition_once(frames, ["file_path", "tick"]).filter(
        f"is_alive AND {all_not_null('tick', 'steam_id', 'team', 'side', 'map_name')}"
        f" AND {all_finite('x', 'y')}"
    )
    team_tick_key = ["file_path", "tick", "team", "side"]
    report_key = ["team", "map_name", "side"]
    positions = first_per_key(
        valid_frames, ["file_path", "tick", "steam_id"], ["row_num"]
    )
    distances = with_nearest_distance(
        positions.select(*team_tick_key, "map_name", "x", "y"), team_tick_key
    )
    medians = middle_values(distances, report_key, "distance")
    return (
        distances.groupBy(*report_key)
        .agg(
            *aliased_columns(
                mean_spacing="avg(distance)",
                n_isolated=f"count_if(distance > {ISOLATION_DISTANCE})",
            )
        )
        .join(hint_shuffle_join(medians), report_key)
        .selectExpr(
            *report_key,
            "n_total AS n_positions",
            "mean_spacing",
            "(lower + upper) / 2 AS median_spacing",
            "n_isolated / n_total AS isolated_share",
        )
    )


def explode_sightings(frames: DataFrame) -> DataFrame:
    """Explode spotter lists into distinct rows of round, ``tick``, spotter and spotted player."""
    return (
        frames.filter(f"{all_not_null(*PLAYER_ROUND_KEY, 'tick')} AND spotters != '[]'")
        .selectExpr(
            *ROUND_KEY,
            "tick",
            "explode(regexp_extract_all(spotters, '[0-9]+', 0)) AS spotter_id",
            "steam_id AS spotted_id",
        )
        .filter("spotter_id != spotted_id")
        .distinct()
    )


def count_spotting_pairs(frames: DataFrame) -> DataFrame:
    """Count sightings per ordered player pair, and rounds where the spotter saw the other first."""
    spotter_has_lower_id = "spotter_id < spotted_id"
    pair_stats = (
        explode_sightings(frames)
        .groupBy(
            *ROUND_KEY,
            *aliased_columns(
                low="least(spotter_id, spotted_id)",
                high="greatest(spotter_id, spotted_id)",
            ),
        )
        .agg(
            *aliased_columns(
                n_up=f"count_if({spotter_has_lower_id})",
                n_down=f"count_if(NOT {spotter_has_lower_id})",
                first_up=f"min(tick) FILTER (WHERE {spotter_has_lower_id})",
                first_down=f"min(tick) FILTER (WHERE NOT {spotter_has_lower_id})",
            )
        )
    )
    return (
        pair_stats.selectExpr("""stack(2, low, high, n_up, first_up < first_down,
                        high, low, n_down, first_down < first_up)
               AS (spotter_id, spotted_id, n, sooner)""")
        .filter("n > 0")
        .groupBy("spotter_id", "spotted_id")
        .agg(
            *aliased_columns(
                n_sightings="sum(n)",
                n_rounds="count(*)",
                n_rounds_first="count_if(sooner IS NOT FALSE)",
            )
        )
    )


def with_pre_kill_frames(kills: DataFrame, frames: DataFrame) -> DataFrame:
    """Join each kill to its victim's and attacker's latest frames in the preceding two seconds."""
    unique_kills = deduplicate_rows(
        kills, "round_num", "tick", "victim_steam_id", "attacker_steam_id"
    )
    participants = unique_kills.selectExpr(
        *ROW_ID,
        "round_num",
        "tick",
        "stack(2, 'victim', victim_steam_id, 'attacker', attacker_steam_id) AS (role, steam_id)",
    )
    player_states = frames.selectExpr(
        *PLAYER_ROUND_KEY,
        "tick",
        "~row_num AS latest_first",
        "hp",
        "last_place_name AS place",
        "equipment_value AS equipment",
        "active_weapon AS weapon",
    )
    # Duplicate frames do not affect the result, so deduplication is only worth a shuffle under skew.
    if has_hot_key(player_states, ROUND_KEY):
        player_states = player_states.distinct()

    common_fields = {
        "frame_tick": "tick",
        "hp": "hp",
        "place": "place",
        "equipment": "equipment",
    }
    fields_by_role = {
        "victim": common_fields | {"weapon": "weapon"},
        "attacker": common_fields,
    }
    agg_exprs = {
        f"{role}_{name}": f"max(matched.{field}) FILTER (WHERE role = '{role}')"
        for role, fields in fields_by_role.items()
        for name, field in fields.items()
    }
    matched = asof_join(
        participants, player_states, PLAYER_ROUND_KEY, "tick", MAX_FRAME_AGE_TICKS
    )
    return matched.groupBy(*ROW_ID, "tick").agg(*aliased_columns(**agg_exprs))


def build_kill_heatmap(kills: DataFrame) -> DataFrame:
    """Count kills and deaths by map, side and grid cell, and find the weapon with most kills."""
    stack_args = ", ".join(
        f"{is_kill}, {role}_side, {role}_x, {role}_y"
        for is_kill, role in (("true", "attacker"), ("false", "victim"))
    )
    participant_columns = [
        f"{role}_{field}"
        for role in ("attacker", "victim")
        for field in ("side", "x", "y")
    ]
    cell_key = ["map_name", "side", "cell_x", "cell_y"]
    enemy_kills = kills.filter(f"{all_not_null('map_name')} AND {IS_ENEMY}")
    return (
        deduplicate_rows(enemy_kills, "map_name", "weapon", *participant_columns)
        .selectExpr(
            "map_name", "weapon", f"stack(2, {stack_args}) AS (is_kill, side, x, y)"
        )
        .filter(all_finite("x", "y"))
        .selectExpr("*", f"{grid_cell('x')} AS cell_x", f"{grid_cell('y')} AS cell_y")
        .groupBy(*cell_key, *aliased_columns(used="if(is_kill, weapon, NULL)"))
        .agg(
            *aliased_columns(kills="count_if(is_kill)", deaths="count_if(NOT is_kill)")
        )
        .groupBy(*cell_key)
        .agg(
            *aliased_columns(
                n_kills="sum(kills)",
                n_deaths="sum(deaths)",
                kill_share="sum(kills) / sum(kills + deaths)",
                top_weapon="min_by(used, nvl2(used, struct(-kills, used), NULL))",
            )
        )
    )


def player_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's distance travelled and speed per round."""
    return compute_movement_stats(read_input(spark, data_dir, "raw_player_frames"))


def place_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sequence of places each player visited in each round."""
    return build_routes(read_input(spark, data_dir, "raw_player_frames"))


def team_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nearest-teammate distance statistics for each team."""
    return compute_team_spacing(read_input(spark, data_dir, "raw_player_frames"))


def spotting_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings and first sightings for each pair of spotter and spotted player."""
    return count_spotting_pairs(read_input(spark, data_dir, "raw_player_frames"))


def kill_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each kill with the last known state of its victim and attacker."""
    return with_pre_kill_frames(
        *read_inputs(spark, data_dir, "raw_kills", "raw_player_frames")
    )


def kill_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of kill and death locations for each map and side."""
    return build_kill_heatmap(read_input(spark, data_dir, "raw_kills"))
