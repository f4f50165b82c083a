"""Chat alert messages, appended to outbox tables for a separate sender to deliver."""

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.sql import literal, aliased_columns
from replaylake.operators.joins import hint_shuffle_join
from replaylake.plans.crawl.links import RUN_KEY, demo_links, get_runs
from replaylake.sources.inputs import read_input, read_inputs
from replaylake.sources.warehouse import Warehouse
from replaylake.tasks import DOWNLOAD_TASK

# Alert message templates, in chat markup.
FAILURE_TEMPLATE = (
    ":x: Task Failed.\n*Task*: %s\n*Dag*: %s\n*Execution Time*: %s\n<%s|*Logs*>"
)
SUCCESS_TEMPLATE = ":bell: Task Success.\n*Task*: %s\n*Dag*: %s\n*Demo Urls*: %s"


def build_failure_messages(attempts: DataFrame) -> DataFrame:
    """Build one message per permanently failed attempt, skipping attempts that are up for retry."""
    # Formatting the full timestamp would apply the session time zone and its DST transitions.
    day_expr = "date_format(date(execution_date), 'MMM-dd')"
    time_expr = "substr(execution_date, 12, 8)"
    format_args = "task_id, dag_id, execution_time, coalesce(log_url, 'None')"
    return (
        attempts.filter("task_state = 'failed'")
        .selectExpr("*", f"concat({day_expr}, ' ', {time_expr}) AS execution_time")
        .selectExpr(
            "attempt_id",
            "dag_id",
            "task_id",
            "execution_time",
            f"format_string({literal(FAILURE_TEMPLATE)}, {format_args}) AS message",
        )
        .distinct()
    )


def build_success_messages(attempts: DataFrame, links: DataFrame) -> DataFrame:
    """Build one message per successful download attempt, listing its run's links in page order.

    A run's links come from a single index page, so the collected list is never larger than one
    input row.
    """
    sorted_urls_expr = "transform(sort_array(collect_list(struct(pos, demo_url))), link -> link.demo_url)"
    urls_by_run = (
        links.filter("demo_url IS NOT NULL")
        .groupBy(*RUN_KEY)
        .agg(*aliased_columns(urls=sorted_urls_expr))
    )
    format_args = f"'{DOWNLOAD_TASK}', dag_id, array_join(demo_urls, ' ')"
    return (
        attempts.filter(f"task_id = '{DOWNLOAD_TASK}' AND task_state = 'success'")
        .selectExpr("attempt_id", "dag_id", "site", "date(execution_date) AS ds")
        .distinct()
        .join(hint_shuffle_join(urls_by_run), RUN_KEY, "left")
        .selectExpr(
            "attempt_id", "dag_id", "ds", "coalesce(urls, array()) AS demo_urls"
        )
        .selectExpr(
            "*",
            "size(demo_urls) AS n_demos",
            f"format_string({literal(SUCCESS_TEMPLATE)}, {format_args}) AS message",
        )
    )


def append_new_alerts(
    warehouse: Warehouse, table_name: str, messages: DataFrame
) -> DataFrame:
    """Append messages for attempts that have no alert yet, and return the full table."""
    table = warehouse.create(table_name, messages.schema)
    table.write_new(messages, ["attempt_id"])
    return table.read()


def announce_runs(warehouse: Warehouse, outcomes: DataFrame, trace: DataFrame) -> None:
    """Write the daily job's alerts to ``run_alerts`` without relying on a scheduler log.

    Each run reports its failed step, or its download links on success. The attempt ID is a hash of
    the run key and outcome, so a rerun only raises an alert if its outcome is new.
    """
    attempts = outcomes.selectExpr(
        "xxhash64(site, ds, failed_step) AS attempt_id",
        "site AS dag_id",
        "site",
        f"coalesce(failed_step, '{DOWNLOAD_TASK}') AS task_id",
        "nvl2(failed_step, 'failed', 'success') AS task_state",
        "CAST(ds AS TIMESTAMP_NTZ) AS execution_date",
        f"{literal(f'{warehouse.root}/runs')} AS log_url",
    )
    columns = ["attempt_id", "dag_id", "message"]
    failures = build_failure_messages(attempts)
    successes = build_success_messages(attempts, trace)
    append_new_alerts(
        warehouse,
        "run_alerts",
        failures.select(columns).union(successes.select(columns)),
    )


def failure_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Raise one alert for every permanently failed task."""
    messages = build_failure_messages(read_input(spark, data_dir, "task_attempts"))
    return append_new_alerts(
        Warehouse(spark, warehouse_dir), "failure_alerts", messages
    )


def success_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Raise one alert, with the run's download links, for every successful download attempt."""
    attempts, responses = read_inputs(spark, data_dir, "task_attempts", "web_responses")
    messages = build_success_messages(
        attempts, demo_links(get_runs(responses), responses)
    )
    return append_new_alerts(
        Warehouse(spark, warehouse_dir), "success_alerts", messages
    )
