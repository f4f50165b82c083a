"""Schedule reports built from the task log: dates to backfill, run health and task concurrency."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.paths import index_url
from replaylake.functions.sql import aliased_columns, seconds_between
from replaylake.operators.ordered import with_running_values
from replaylake.sources.inputs import read_input
from replaylake.tasks import FINAL_TASK

SCHEDULE_START = date(2022, 1, 1)
RUN_TIME_LIMIT = timedelta(minutes=240)
MAX_ACTIVE_TASKS = 4


def find_unfinished_dates(
    attempts: DataFrame, start_date: date = SCHEDULE_START
) -> DataFrame:
    """Return each site's dates whose final task never succeeded.

    Covers ``start_date`` through the latest execution date in the log.
    """
    latest_date = attempts.selectExpr("date(max(execution_date))").scalar()
    calendar = (
        attempts.select("site")
        .distinct()
        .withColumn("newest", latest_date)
        .filter(f"newest >= DATE '{start_date}'")
        .selectExpr("site", f"explode(sequence(DATE '{start_date}', newest)) AS ds")
    )
    attempted_runs = attempts.groupBy(
        "site", *aliased_columns(ds="date(execution_date)")
    ).agg(
        *aliased_columns(
            n_attempts="count(DISTINCT attempt_id)",
            done=f"bool_or(task_id = '{FINAL_TASK}' AND task_state = 'success')",
        )
    )
    return (
        calendar.join(attempted_runs, ["site", "ds"], "left")
        .filter("done IS NOT TRUE")
        .selectExpr(
            "site",
            "ds",
            "nvl2(n_attempts, 'unfinished', 'never_run') AS reason",
            "coalesce(n_attempts, 0) AS n_attempts",
            f"{index_url()} AS index_url",
        )
    )


def summarize_run_health(
    attempts: DataFrame, time_limit: timedelta = RUN_TIME_LIMIT
) -> DataFrame:
    """Summarize each scheduled run's outcome, retries, duration and slowest task."""
    task_stats = (
        attempts.drop("site", "log_url")
        .distinct()
        .groupBy("dag_id", *aliased_columns(ds="date(execution_date)"), "task_id")
        .agg(
            *aliased_columns(
                n_attempts="count(*)",
                n_retries="count_if(task_state = 'up_for_retry')",
                last_state="max_by(task_state, struct(try_number, attempt_id))",
                started_at="min(started_at)",
                ended_at="max(ended_at)",
                seconds=f"sum({seconds_between('started_at', 'ended_at')})",
            )
        )
    )
    duration_expr = seconds_between("min(started_at)", "max(ended_at)")
    return task_stats.groupBy("dag_id", "ds").agg(
        *aliased_columns(
            run_state=f"""
                CASE WHEN bool_or(task_id = '{FINAL_TASK}' AND last_state = 'success')
                          THEN 'success'
                     WHEN bool_or(last_state = 'failed') THEN 'failed'
                     ELSE 'open' END""",
            n_attempts="sum(n_attempts)",
            n_retries="sum(n_retries)",
            run_seconds=f"double({duration_expr})",
            over_limit=f"coalesce({duration_expr} > {time_limit.total_seconds()}, false)",
            slowest_task="min_by(task_id, nvl2(seconds, struct(-seconds, task_id), NULL))",
        )
    )


def compute_peak_concurrency(
    attempts: DataFrame, limit: int = MAX_ACTIVE_TASKS
) -> DataFrame:
    """Compute each DAG's peak task concurrency for every day on which it started a task.

    Uses a sweep line to avoid a self-join: starts (+1) and ends (-1) are summed in time order.
    Intervals exclude their end time, and attempts missing either timestamp are ignored.
    """
    deltas = (
        attempts.filter("started_at < ended_at")
        .select("attempt_id", "dag_id", "started_at", "ended_at")
        .distinct()
        .selectExpr("dag_id", "stack(2, started_at, 1, ended_at, -1) AS (moment, step)")
        .groupBy("dag_id", "moment")
        .agg(*aliased_columns(step="sum(step)", n_started="count_if(step = 1)"))
    )
    hour_bucket = "24 * unix_date(date(moment)) + hour(moment)"
    return (
        with_running_values(
            deltas, ["dag_id"], ["moment"], hour_bucket, totals={"running": "step"}
        )
        .filter("n_started > 0")
        .groupBy("dag_id", *aliased_columns(start_date="date(moment)"))
        .agg(
            *aliased_columns(
                n_attempts="sum(n_started)",
                peak_tasks="max(running)",
                peak_at="min_by(moment, struct(-running, moment))",
                over_limit=f"max(running) > {limit}",
            )
        )
    )


def catch_up_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates to backfill for each site, with the index URL to fetch."""
    return find_unfinished_dates(read_input(spark, data_dir, "task_attempts"))


def run_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the health of every scheduled run and whether it exceeded the time limit."""
    return summarize_run_health(read_input(spark, data_dir, "task_attempts"))


def task_concurrency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each DAG's daily peak task concurrency and whether a backfill exceeded the limit."""
    return compute_peak_concurrency(read_input(spark, data_dir, "task_attempts"))
