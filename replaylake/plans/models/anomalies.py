"""Detect players with anomalous aim. A flag calls for review and is not proof of cheating.

Each signal is a success rate. A player's success count is converted to a z-score against the peer
baseline for the same weapons, so a few lucky shots have little effect. Skill differences make these
scores overdispersed, so they are then rescaled by the interquartile range (IQR) across all players,
which is robust to a few cheaters.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.functions.sql import aliased_columns, all_not_null, sum_columns
from replaylake.game import BOT_ID, IS_ENEMY, ROUND_KEY
from replaylake.operators.joins import lookup_join, hint_shuffle_join, union_all
from replaylake.operators.keyed import deduplicate_rows
from replaylake.operators.temporal import asof_join
from replaylake.plans.analytics.positions import explode_sightings
from replaylake.plans.analytics.weapons import DAMAGING_GRENADES, compute_accuracy
from replaylake.runtime import materialize
from replaylake.sources.inputs import read_inputs

SIGNALS = ("hit", "head_hit", "unseen_kill", "instant_reaction")

# 375 ms from sighting to hit: fast for a human, but not below the frame sampling resolution.
INSTANT_REACTION_TICKS = 24

# A sighting cannot be timed reliably if the previous frame is more than this many ticks earlier.
MAX_FRAME_GAP = 64
MIN_TRIALS = 10
ANOMALY_SCORE_THRESHOLD = 4

# Interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349


def compute_reaction_times(damages: DataFrame, frames: DataFrame) -> DataFrame:
    """Compute ``reaction_ticks`` from first sighting to first hit, per round, player and enemy.

    The enemy became visible between the first frame that shows them and the previous frame, so
    the time is measured from the midpoint of the two. Duels with a hit before the first sighting
    are excluded, because that hit cannot be a reaction to it.
    """
    duel_key = [*ROUND_KEY, "spotter_id", "spotted_id"]
    first_hits = (
        damages.filter(
            f"{IS_ENEMY} AND weapon NOT IN {DAMAGING_GRENADES} AND {all_not_null('tick')}"
        )
        .groupBy(
            *ROUND_KEY,
            *aliased_columns(
                spotter_id="attacker_steam_id", spotted_id="victim_steam_id"
            ),
        )
        .agg(*aliased_columns(hit_tick="min(tick)"))
    )
    first_sightings = (
        explode_sightings(frames)
        .groupBy(*duel_key)
        .agg(*aliased_columns(tick="min(tick)"))
    )
    sightings_with_hits = first_sightings.join(
        hint_shuffle_join(first_hits), duel_key
    ).filter("hit_tick >= tick")
    frame_ticks = frames.select(*ROUND_KEY, "tick").distinct()
    return (
        asof_join(sightings_with_hits, frame_ticks, ROUND_KEY, "tick", MAX_FRAME_GAP)
        .filter(all_not_null("matched"))
        .selectExpr(
            *duel_key, "hit_tick - (bigint(tick) + matched.tick) / 2 AS reaction_ticks"
        )
    )


def aggregate_aim_signals(
    shots: DataFrame, damages: DataFrame, kills: DataFrame, frames: DataFrame
) -> DataFrame:
    """Count ``successes`` and ``trials`` per ``steam_id``, ``weapon`` and ``signal``."""
    accuracy = compute_accuracy(shots, damages).selectExpr(
        "steam_id",
        "weapon",
        "stack(2, 'hit', n_hits, n_shots, 'head_hit', n_head_hits, n_hits)",
    )
    unseen_expr = "is_wallbang OR thru_smoke OR attacker_blinded AS unseen"
    unseen_kills = (
        deduplicate_rows(
            kills.filter(IS_ENEMY), "attacker_steam_id", "weapon", unseen_expr
        )
        .groupBy("attacker_steam_id", "weapon")
        .agg(
            *aliased_columns(
                signal="'unseen_kill'", successes="count_if(unseen)", trials="count(*)"
            )
        )
    )
    instant_count_expr = f"count_if(reaction_ticks <= {INSTANT_REACTION_TICKS})"
    reactions = (
        compute_reaction_times(damages, frames)
        .groupBy("spotter_id")
        .agg(
            *aliased_columns(
                weapon="''",
                signal="'instant_reaction'",
                successes=instant_count_expr,
                trials="count(*)",
            )
        )
    )
    columns = ["steam_id", "weapon", "signal", "successes", "trials"]
    signal_counts = union_all(
        df.toDF(*columns) for df in (accuracy, unseen_kills, reactions)
    )
    return signal_counts.filter(
        f"steam_id != '{BOT_ID}' AND {all_not_null('weapon')} AND trials > 0"
    )


def score_players(signal_counts: DataFrame) -> DataFrame:
    """Return one row per player with each signal's rate and score, and a ``flagged`` indicator.

    ``anomaly_score`` is the greater of the highest signal score and the combined score.
    """
    signal_counts = materialize(signal_counts)
    baseline_rates = signal_counts.groupBy("signal", "weapon").agg(
        *aliased_columns(usual="sum(successes) / sum(trials)")
    )
    # Add 1 to the variance so a few occurrences of a very rare event do not inflate the score.
    z_score_expr = (
        "sum(successes - trials * usual) / sqrt(1 + sum(trials * usual * (1 - usual)))"
    )
    players = materialize(
        lookup_join(
            signal_counts, baseline_rates, ["signal", "weapon"], spread_by="steam_id"
        )
        .groupBy("steam_id", "signal")
        .agg(
            *sum_columns("successes", "trials"),
            *aliased_columns(
                deviation=f"if(sum(trials) >= {MIN_TRIALS}, {z_score_expr}, NULL)"
            ),
        )
    )
    # Safe to broadcast: one row per signal, regardless of the number of players.
    quartiles = players.groupBy("signal").agg(
        *aliased_columns(q="percentile_approx(deviation, array(0.25, 0.5, 0.75))")
    )
    robust_score_expr = (
        f"(deviation - q[1]) / greatest((q[2] - q[0]) / {_STANDARD_NORMAL_IQR}, 1)"
    )
    pivot_exprs = {
        f"{signal}_{metric}": f"max({metric}) FILTER (WHERE signal = '{signal}')"
        for signal in SIGNALS
        for metric in ("rate", "score")
    }
    return (
        players.join(F.broadcast(quartiles), "signal")
        .selectExpr("*", "successes / trials AS rate", f"{robust_score_expr} AS score")
        .groupBy("steam_id")
        .agg(
            *sum_columns(n_shots="if(signal = 'hit', trials, 0)"),
            *aliased_columns(
                **pivot_exprs,
                strongest_signal="max_by(signal, nvl2(score, struct(score, signal), NULL))",
                anomaly_score="greatest(max(score), try_divide(sum(score), sqrt(count(score))))",
            ),
        )
        .selectExpr(
            "*",
            f"coalesce(anomaly_score >= {ANOMALY_SCORE_THRESHOLD}, false) AS flagged",
        )
    )


def aim_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag players who far outperform their peers in aim, reactions and kills through cover."""
    input_names = "raw_weapon_fires", "raw_damages", "raw_kills", "raw_player_frames"
    return score_players(
        aggregate_aim_signals(*read_inputs(spark, data_dir, *input_names))
    )
