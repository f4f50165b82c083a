"""Consistency checks for parsed round data."""

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.sql import aliased_columns, all_not_null
from replaylake.game import BOT_ID, ROUND_KEY
from replaylake.operators.joins import hint_shuffle_join
from replaylake.sources.inputs import read_inputs

# A condition that depends on a missing value evaluates to null, so no issue is reported.
ISSUE_CONDITIONS = {
    "restarted": "restarted",
    "missing_round": "played IS NULL",
    "score_step": "played.score_after != played.score_before + 1",
    "score_gap": "played.score_before != previous.score_after",
    "overlap": "played.start_tick <= previous.end_tick",
    "kill_outside": "first_kill < played.start_tick OR last_kill > played.end_official_tick",
    "died_twice": "died_twice",
}

_HAS_MULTIPLE_ROWS = "min(row_num) != max(row_num)"


def find_round_issues(rounds: DataFrame, kills: DataFrame) -> DataFrame:
    """Return one row per round and issue detected by :data:`ISSUE_CONDITIONS`."""
    round_struct = """struct(start_tick, end_tick, end_official_tick,
                      bigint(t_score) + ct_score AS score_before,
                      bigint(end_t_score) + end_ct_score AS score_after)"""
    played_rounds = (
        rounds.filter(all_not_null("round_num"))
        .groupBy(*ROUND_KEY)
        .agg(
            *aliased_columns(
                played=f"max_by({round_struct}, row_num)", restarted=_HAS_MULTIPLE_ROWS
            )
        )
    )
    previous_rounds = played_rounds.selectExpr(
        "file_path", "try_add(round_num, 1) AS round_num", "played AS previous"
    )
    kill_stats = (
        kills.filter(all_not_null("round_num"))
        .groupBy(*ROUND_KEY, "victim_steam_id")
        .agg(
            *aliased_columns(
                first_kill="min(tick)",
                last_kill="max(tick)",
                repeated=_HAS_MULTIPLE_ROWS,
            )
        )
        .groupBy(*ROUND_KEY)
        .agg(
            *aliased_columns(
                first_kill="min(first_kill)",
                last_kill="max(last_kill)",
                died_twice=f"bool_or(repeated AND victim_steam_id != '{BOT_ID}')",
            )
        )
    )
    checks = ", ".join(
        f"'{issue}', {condition}" for issue, condition in ISSUE_CONDITIONS.items()
    )
    return (
        played_rounds.join(hint_shuffle_join(previous_rounds), ROUND_KEY, "left")
        .join(kill_stats, ROUND_KEY, "full")
        .selectExpr(*ROUND_KEY, f"explode(map({checks})) AS (issue, found)")
        .filter("found")
        .drop("found")
    )


def round_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rounds with inconsistent scores, ticks or deaths before they are used for analysis."""
    return find_round_issues(*read_inputs(spark, data_dir, "raw_rounds", "raw_kills"))
