"""Recurring patterns across matches: grenade landing spots and team attack setups."""

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.sql import all_finite, aliased_columns, over, all_not_null
from replaylake.game import ROUND_KEY, TEAM_SIZE, get_decided_rounds
from replaylake.operators.joins import lookup_join, hint_shuffle_join
from replaylake.operators.keyed import ROW_ID, deduplicate_rows
from replaylake.operators.kmeans import cluster
from replaylake.runtime import materialize
from replaylake.sources.inputs import read_input, read_inputs

N_SPOTS = 5
N_SETUPS = 4

# Number of equal-length phases per attack, from the start of the round to its last frame.
N_PHASES = 4

# A formation is the sorted player positions projected onto each of these directions (degrees).
_DIRECTION_ANGLES = (0, 60, 120)

# Feature scales. These differences contribute equally to the distance between two attacks:
# map units for one player along one direction, seconds, and grenades per phase.
_UNITS, _SECONDS, _GRENADES = 1400, 10, 4

# Round positions to this many map units to bound the memory used by exact percentiles.
_STEP = 16


def cluster_landing_spots(grenades: DataFrame, k: int = N_SPOTS) -> DataFrame:
    """Cluster grenade throws into ``k`` landing spots per map and grenade type."""
    group_keys = ["map_name", "grenade_type"]
    valid_grenades = grenades.filter(
        f"{all_not_null(*group_keys)} AND {all_finite('grenade_x', 'grenade_y')}"
    )
    throws = deduplicate_rows(valid_grenades, *group_keys, "grenade_x", "grenade_y")
    points = throws.selectExpr("*", "array(grenade_x, grenade_y) AS features")
    return cluster(points, group_keys, k).selectExpr(
        *ROW_ID,
        *group_keys,
        "cluster_no AS spot_no",
        "centre[0] AS centre_x",
        "centre[1] AS centre_y",
    )


def build_attack_features(
    frames: DataFrame, grenades: DataFrame, rounds: DataFrame
) -> DataFrame:
    """Build the attacking side's feature vector for every decided round that has frames.

    ``features`` holds the formation and grenade count per phase, the first and last throw times,
    the attack duration and a no-grenades flag. Sorted positions distinguish a split from a stack
    with the same centroid, regardless of which player takes which route. A phase without frames
    is imputed with the formation of the nearest non-empty phase.
    """
    phases = range(N_PHASES)
    attackers = frames.filter(
        f"side = 'T' AND is_alive AND {all_finite('seconds', 'x', 'y')}"
    )
    durations = materialize(
        attackers.groupBy(*ROUND_KEY).agg(
            *aliased_columns(duration="greatest(max(seconds), 1)")
        )
    )

    def assign_phases(df: DataFrame, *columns: str) -> DataFrame:
        deduplicated = deduplicate_rows(df, "round_num", *columns)
        phase_expr = (
            f"int(least(greatest(seconds / duration * {N_PHASES}, 0), {N_PHASES - 1}))"
        )
        with_duration = lookup_join(
            deduplicated, durations, ROUND_KEY, spread_by="row_num"
        )
        return with_duration.selectExpr("*", f"{phase_expr} AS phase")

    formations = (
        assign_phases(attackers, "seconds", "x", "y", "last_place_name")
        .groupBy(*ROUND_KEY, "duration", "phase")
        .agg(
            *aliased_columns(
                formation=_formation_expr(),
                place="mode(nullif(last_place_name, ''), true)",
            )
        )
        .groupBy(*ROUND_KEY, "duration")
        .agg(
            *aliased_columns(target="max_by(place, nvl2(place, phase, NULL))"),
            *aliased_columns(
                **{
                    f"at_{n}": f"min_by(formation, struct(abs(phase - {n}), phase))"
                    for n in phases
                }
            ),
        )
    )
    attacker_throws = grenades.filter(
        f"thrower_side = 'T' AND {all_finite('throw_seconds')}"
    )
    grenade_stats = (
        assign_phases(attacker_throws, "throw_seconds AS seconds")
        .groupBy(*ROUND_KEY)
        .agg(
            *aliased_columns(first_grenade="min(seconds)", last_grenade="max(seconds)"),
            *aliased_columns(
                **{f"thrown_{n}": f"count_if(phase = {n})" for n in phases}
            ),
        )
    )
    outcomes = get_decided_rounds(rounds).selectExpr(
        *ROUND_KEY, "t_team AS team", "map_name", "winning_side = 'T' AS won"
    )
    route_features = f"transform(concat({', '.join(f'at_{n}' for n in phases)}), units -> units / {_UNITS})"
    timing_features = [
        *(f"coalesce(thrown_{n}, 0) / {_GRENADES}" for n in phases),
        *(
            f"coalesce({prefix}_grenade, 0) / {_SECONDS}"
            for prefix in ("first", "last")
        ),
        f"duration / {_SECONDS}",
        "double(first_grenade IS NULL)",
    ]
    return (
        formations.join(
            hint_shuffle_join(outcomes.filter(all_not_null("team", "map_name"))),
            ROUND_KEY,
        )
        .join(hint_shuffle_join(grenade_stats), ROUND_KEY, "left")
        .selectExpr(
            *outcomes.columns,
            "target",
            "first_grenade",
            f"concat({route_features}, array({', '.join(timing_features)})) AS features",
        )
        .filter(f"forall(features, feature -> {all_finite('feature')})")
    )


def _formation_expr() -> str:
    """Return a SQL aggregate estimating the five sorted player positions along each direction."""
    quantiles = ", ".join(str((rank + 0.5) / TEAM_SIZE) for rank in range(TEAM_SIZE))
    projections = (
        f"x * cos(radians({angle})) + y * sin(radians({angle}))"
        for angle in _DIRECTION_ANGLES
    )
    rounded = (
        f"rint(({projection}) / {_STEP}) * {_STEP}" for projection in projections
    )
    return f"concat({', '.join(f'percentile({expr}, array({quantiles}))' for expr in rounded)})"


def build_playbook(
    frames: DataFrame, grenades: DataFrame, rounds: DataFrame, k: int = N_SETUPS
) -> DataFrame:
    """Compute each team's usage share and win rate for the ``k`` attack setups of each map.

    Setups are clustered per map across all teams, so setup numbers are comparable between teams
    and teams with few rounds still get assignments. ``target_place`` is the most common final
    location of those attacks.
    """
    attacks = materialize(build_attack_features(frames, grenades, rounds))
    return (
        cluster(attacks, ["map_name"], k)
        .groupBy("team", "map_name", *aliased_columns(setup_no="cluster_no"))
        .agg(
            *aliased_columns(
                target_place="mode(target, true)",
                first_grenade_seconds="avg(first_grenade)",
                n_rounds="count(*)",
                n_won="count_if(won)",
            )
        )
        .selectExpr(
            "*",
            "n_won / n_rounds AS win_rate",
            f"n_rounds / sum(n_rounds) {over(['team', 'map_name'])} AS usage_share",
            "n_rounds > 1 AS is_recurring",
        )
    )


def grenade_spot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the common landing spots for each map and grenade type."""
    return cluster_landing_spots(read_input(spark, data_dir, "raw_grenades"))


def round_tactic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's recurring attack setups by clustering routes and grenade timings."""
    inputs = read_inputs(
        spark, data_dir, "raw_player_frames", "raw_grenades", "raw_rounds"
    )
    return build_playbook(*inputs)
