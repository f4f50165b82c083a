"""Crawl monitoring: per-run funnel metrics, the retry queue and a rate limit audit."""

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.sql import aliased_columns, seconds_between, sum_columns
from replaylake.operators.joins import lookup_join
from replaylake.operators.ordered import with_lookback_values, with_row_number
from replaylake.plans.crawl.links import (
    HTTP_OK,
    HTTP_TOO_MANY_REQUESTS,
    RUN_KEY,
    get_runs,
    trace_links,
)
from replaylake.sources.inputs import read_input

# Minimum delay the fetcher should leave between consecutive requests to the same site.
MIN_REQUEST_INTERVAL_SECONDS = 5


def summarize_run_outcomes(runs: DataFrame, trace: DataFrame) -> DataFrame:
    """Count each run's links per stage, and report the first error a fail-fast run would hit."""
    count_exprs = {
        "n_listed": "count(stats_url)",
        "n_match_pages": "count(match_url)",
        "n_demo_links": "count(demo_url)",
        "n_downloads": f"count_if(status = {HTTP_OK})",
        "n_errors": "count(error)",
    }
    error_columns = ["failed_step", "failed_pos", "error", "failed_url"]
    stage_index = "size(array_compact(array(stats_url, match_url, demo_url)))"
    first_error = f"min(struct({stage_index}, {', '.join(error_columns)})) FILTER (WHERE error IS NOT NULL)"
    return (
        trace.withColumnRenamed("pos", "failed_pos")
        .unionByName(runs, allowMissingColumns=True)
        .groupBy(*RUN_KEY)
        .agg(*aliased_columns(**count_exprs, first_error=first_error))
        .selectExpr(
            *RUN_KEY, *count_exprs, *(f"first_error.{name}" for name in error_columns)
        )
    )


def build_refetch_queue(responses: DataFrame) -> DataFrame:
    """Build a per-site retry queue of URLs whose latest fetch failed, longest failing first."""
    is_failed = f"status IS DISTINCT FROM {HTTP_OK}"
    last_success = (
        responses.filter(f"status = {HTTP_OK}")
        .groupBy("url")
        .agg(*aliased_columns(good_id="max(fetch_id)"))
    )
    failing_urls = (
        lookup_join(
            responses.filter(is_failed),
            last_success,
            ["url"],
            "left",
            spread_by="fetch_id",
        )
        .filter("good_id IS NULL OR fetch_id > good_id")
        .groupBy("url")
        .agg(
            *aliased_columns(
                newest="max_by(struct(site, ds, status AS last_status), fetch_id)",
                n_failures="count(*)",
                failing_since="min(fetched_at)",
                ever_good="count(good_id) > 0",
            )
        )
        .selectExpr(
            "url",
            "newest.*",
            "n_failures",
            "failing_since",
            "ever_good",
            "concat('Error ', nvl(string(newest.last_status), 'None'), ' for ', url) AS message",
        )
    )
    return with_row_number(
        failing_urls, ["site"], ["failing_since", "url"], "queue_pos"
    )


def summarize_request_pacing(
    responses: DataFrame, min_interval: float = MIN_REQUEST_INTERVAL_SECONDS
) -> DataFrame:
    """Count rate limit violations and throttled (HTTP 429) requests per site and fetch date.

    A violation (``n_hasty``) is a request less than ``min_interval`` seconds after the site's
    previous one, from any run. Of requests with the same timestamp, all but the first always count.
    """
    is_throttled = f"status <=> {HTTP_TOO_MANY_REQUESTS}"
    epoch_seconds = seconds_between("TIMESTAMP_NTZ '1970-01-01'", "fetched_at")
    counts_by_timestamp = (
        responses.groupBy("site", "fetched_at")
        .agg(
            *aliased_columns(
                n="count(*)",
                throttled=f"count_if({is_throttled})",
                first_throttled=f"min_by(int({is_throttled}), fetch_id)",
            )
        )
        .selectExpr("*", f"bigint({epoch_seconds} * 1000000) AS micros")
    )
    lookback_micros = round(min_interval * 1_000_000)
    return (
        with_lookback_values(
            counts_by_timestamp,
            ["site"],
            ["micros"],
            lookback_micros,
            {"previous": "micros"},
        )
        .selectExpr("*", f"micros - previous < {lookback_micros} AS too_soon")
        .groupBy("site", *aliased_columns(fetch_date="date(fetched_at)"))
        .agg(
            *sum_columns(
                n_requests="n",
                n_hasty="if(too_soon, n, n - 1)",
                n_throttled="throttled",
                n_hasty_throttled="if(too_soon, throttled, throttled - first_throttled)",
            )
        )
    )


def crawl_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each run's matches complete each stage, and where the run would fail."""
    responses = read_input(spark, data_dir, "web_responses")
    runs = get_runs(responses)
    return summarize_run_outcomes(runs, trace_links(runs, responses)).drop(
        "error", "failed_url"
    )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the URLs to retry, with their position in each site's queue."""
    return build_refetch_queue(read_input(spark, data_dir, "web_responses"))


def fetch_pacing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether the fetcher respects the minimum request interval, even when runs overlap."""
    return summarize_request_pacing(read_input(spark, data_dir, "web_responses"))
