"""Backfill of missing dates, and three recovery drills that run on real data.

Each drill simulates a failure in a scratch warehouse, recovers from it, and returns the result.
Drills never touch a live warehouse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.paths import is_odd_day
from replaylake.functions.sql import aliased_columns, all_not_null
from replaylake.operators.joins import ValueSet, union_all
from replaylake.operators.keyed import ROW_ID, insert_ignore
from replaylake.plans.crawl.links import get_runs
from replaylake.plans.ingest.daily import ingest_runs
from replaylake.plans.ingest.load import load_events, read_frames, read_staged_events
from replaylake.plans.ingest.tables import create_declared_tables
from replaylake.schemas import (
    BOMB_EVENTS,
    DAMAGES,
    EVENT_TABLES,
    FLASHES,
    GRENADES,
    KILLS,
)
from replaylake.sources.inputs import read_input
from replaylake.sources.warehouse import Table, Warehouse

LAST_EARLY_ROUND = 4

_TABLE_NAMES = ", ".join(f"'{table.name}'" for table in EVENT_TABLES)
_EXPLODE_TABLE_NAMES = f"explode(array({_TABLE_NAMES})) AS table_name"


def load_missing_dates(
    table: Table, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Backfill all dates missing from ``table`` in a single write and return the inserted rows.

    On a key conflict the existing row is kept, even if the incoming row has an earlier date.
    """
    if table.batches():
        incoming = ValueSet(table.read().select("ds")).remove(incoming)
    return table.append(
        insert_ignore(incoming, table.rivals_of(incoming, "match_id"), key, ROW_ID)
    )


def catch_up_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill: load kills for odd days, then backfill the rest; ``load_no`` identifies the load."""
    kills = read_staged_events(spark, data_dir, [KILLS])[KILLS].select(
        "ds",
        "match_id",
        "map_name",
        "tick",
        "round_num",
        "attacker_steam_id",
        "victim_steam_id",
        "weapon",
        *ROW_ID,
    )
    initial_batch = kills.filter(is_odd_day("ds")).selectExpr("*", "1 AS load_no")
    table = Warehouse(spark).create(KILLS.name, initial_batch.schema, sort_by=KILLS.key)
    load_missing_dates(table, initial_batch, KILLS.key)
    load_missing_dates(table, kills.selectExpr("*", "2 AS load_no"), KILLS.key)
    return table.read()


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill: interrupt a load after four tables, retry it, and count the rows the retry added.

    The retry is idempotent for non-null keys, but reinserts rows with a null in any key column.
    """
    warehouse = Warehouse(spark)
    create_declared_tables(warehouse)
    staged_events = read_staged_events(spark, data_dir, EVENT_TABLES)
    completed_tables = (BOMB_EVENTS, DAMAGES, FLASHES, GRENADES)
    initial_load = load_events(
        warehouse, {table: staged_events[table] for table in completed_tables}
    )
    retry_load = load_events(warehouse, staged_events)
    written = union_all(
        load_result.stored.selectExpr(
            f"'{table.name}' AS table_name",
            f"{is_retry} AS by_retry",
            f"{all_not_null(*table.key)} AS is_complete",
        )
        for is_retry, attempt in ((False, initial_load), (True, retry_load))
        for table, load_result in attempt.items()
    )
    return (
        written.unionByName(
            spark.sql(f"SELECT {_EXPLODE_TABLE_NAMES}"), allowMissingColumns=True
        )
        .groupBy("table_name")
        .agg(
            *aliased_columns(
                n_before="count_if(NOT by_retry)",
                n_added="count_if(by_retry)",
                n_after="count(by_retry)",
                n_complete_keys="count_if(is_complete)",
            )
        )
    )


def ingest_late_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill: ingest first responses and early rounds, then all data, and count late-arriving rows.

    Both passes run the daily job. Rows with a null in any key column are stored but not counted.
    """
    warehouse = Warehouse(spark)
    responses = read_input(spark, data_dir, "web_responses")
    frames = read_frames(spark, data_dir, EVENT_TABLES)
    first_fetch_ids = (
        responses.groupBy("url")
        .agg(*aliased_columns(fetch_id="min(fetch_id)"))
        .select("fetch_id")
    )
    early_responses = ValueSet(first_fetch_ids).keep_by(responses, "fetch_id")
    early_frames = {
        table: df.filter(f"round_num <= {LAST_EARLY_ROUND}")
        for table, df in frames.items()
    }

    first_pass = ingest_runs(
        warehouse, get_runs(early_responses), early_responses, early_frames
    )
    second_pass = ingest_runs(warehouse, get_runs(responses), responses, frames)
    written = union_all(
        load_result.stored.filter(all_not_null(*table.key)).selectExpr(
            "date(ds) AS ds", f"'{table.name}' AS table_name", f"{is_late} AS is_late"
        )
        for is_late, ingest_result in ((False, first_pass), (True, second_pass))
        for table, load_result in ingest_result.loaded.items()
    )
    date_table_pairs = (
        responses.select("ds").distinct().selectExpr("ds", _EXPLODE_TABLE_NAMES)
    )
    return (
        written.unionByName(date_table_pairs, allowMissingColumns=True)
        .groupBy("ds", "table_name")
        .agg(
            *aliased_columns(
                n_first="count_if(NOT is_late)", n_added="count_if(is_late)"
            )
        )
    )
