"""Streaming jobs for parsed events.

A row can be redelivered at any time, so deduplication state must be retained indefinitely. That
state lives in Parquet tables rather than Spark's state store: each micro-batch reads back only the
affected recordings, and executors hold no state between batches.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.paths import last_segment, parent_folder
from replaylake.functions.sql import (
    all_finite,
    aliased_columns,
    all_not_null,
    sum_columns,
)
from replaylake.game import ROUND_KEY, TRADE_SECONDS
from replaylake.operators.conform import conform
from replaylake.operators.joins import ValueSet, hint_shuffle_join, union_all
from replaylake.operators.keyed import ROW_ID, insert_ignore
from replaylake.plans.ingest.derive import TRADE_INPUT_COLUMNS
from replaylake.plans.ingest.load import (
    LoadOptions,
    downsample_to_parse_rate,
    load_events,
)
from replaylake.plans.ingest.recordings import (
    get_archive_folders,
    get_staged_rows,
    get_recordings,
    stamp,
)
from replaylake.plans.ingest.records import EVENT_KINDS, with_route
from replaylake.plans.ingest.tables import create_declared_tables, open_event_table
from replaylake.runtime import run_in_parallel, materialize, materialize_partitioned
from replaylake.schemas import EVENT_TABLES, KILLS, WEAPON_FIRES, EventTable
from replaylake.sources.files import escape_glob
from replaylake.sources.inputs import read_with_schema_check, read_input
from replaylake.sources.warehouse import Table, Warehouse
from replaylake.streaming.runner import (
    process_available_batches,
    replay_by_date,
    stream_input,
    upsert_aggregates,
)

_DAMAGE_METRICS = {
    "n_hits": "1L",
    "enemy_damage": "if(NOT is_friendly_fire, hp_damage_taken, 0)",
    "team_damage": "if(is_friendly_fire, hp_damage_taken, 0)",
    "n_head_hits": "int(hit_group = 'Head')",
}


def append_new_events(
    warehouse: Warehouse, name: str, events: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``ds`` and ``match_id`` to events and append those with a new ``key`` to ``name``."""
    enriched = stamp(events)
    table = warehouse.create(name, enriched.schema, sort_by=key)

    def write_batch(batch: DataFrame, label: str) -> None:
        table.write(
            insert_ignore(batch, table.rivals_of(batch, "match_id"), key, ROW_ID), label
        )

    process_available_batches(warehouse, name, enriched, write_batch)
    return table.read()


def load_event_stream(
    warehouse: Warehouse,
    table_spec: EventTable,
    stream: DataFrame,
    archive_folders: ValueSet,
    options: LoadOptions = LoadOptions(),
) -> Table:
    """Load a stream of parser output files into its event table, using the batch load's rules.

    Files are read and validated as in a batch load. Rows whose archive is not yet in
    ``archive_folders`` are buffered in ``held_KIND`` and loaded by the first call that finds it.

    Trade detection compares a kill with all kills received so far for its recording. Stored rows
    are immutable, so a kill is not flagged as a trade if the kill it avenged arrives in a later
    batch.
    """
    spark = warehouse.spark
    table = open_event_table(warehouse, table_spec)
    pending_table = warehouse.create(
        f"held_{table_spec.name}", table_spec.decoded_schema, sort_by=ROW_ID
    )

    def load_rows(rows: DataFrame, options: LoadOptions, label: str) -> None:
        staged_events = downsample_to_parse_rate(
            {table_spec: get_staged_rows(rows, archive_folders)}, options.parse_rate
        )
        known_kills = (
            _get_candidate_kills(warehouse, staged_events[KILLS], label)
            if table_spec is KILLS
            else None
        )
        load_events(
            warehouse, staged_events, options, label=label, known_kills=known_kills
        )

    def write_batch(batch: DataFrame, label: str) -> None:
        paths = [escape_glob(unquote(path)) for (path,) in batch.distinct().collect()]
        rows = conform(
            read_with_schema_check(spark, paths, table_spec), table_spec.decoded_schema
        )
        # Buffer pending rows first: their archive may arrive between a crash and the batch retry.
        pending_table.write(archive_folders.remove(get_recordings(rows)), label)
        load_rows(rows, options, label)

    if pending_table.batches():
        released_table = warehouse.create(
            f"released_{table_spec.name}", "file_path string"
        )
        ready_rows = ValueSet(released_table.read()).remove(
            archive_folders.keep_by(pending_table.read(), parent_folder())
        )
        if not ready_rows.isEmpty():
            load_rows(ready_rows, replace(options, skip_loaded=True), "")
            released_table.write(ready_rows.select("file_path").distinct())
    process_available_batches(
        warehouse, table_spec.name, stream.select("_metadata.file_path"), write_batch
    )
    return table


def _get_candidate_kills(
    warehouse: Warehouse, kills: DataFrame, label: str
) -> DataFrame:
    trade_inputs = kills.select(*ROW_ID, *TRADE_INPUT_COLUMNS)
    state_table = warehouse.create(
        "trade_evidence", trade_inputs.schema, sort_by=ROW_ID
    )
    state_table.write(trade_inputs, label)
    return state_table.rivals_of(kills, "file_path")


def route_lines(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Append new lines to ``lines_KIND`` or ``lines_quarantined`` and return all routed lines."""
    schema = (
        "ds string, match_id string, route string, file_path string, row_num bigint,"
        " json_text string"
    )
    route_filters = {kind: f"route = '{kind}'" for kind in EVENT_KINDS}
    route_filters["quarantined"] = "route IN ('malformed', 'other')"
    tables = {name: warehouse.create(f"lines_{name}", schema) for name in route_filters}

    def read_routed_lines() -> DataFrame:
        return union_all(table.read() for table in tables.values())

    def write_batch(batch: DataFrame, label: str) -> None:
        existing_lines = ValueSet(batch.select("file_path")).narrow(read_routed_lines())
        new_lines = batch.distinct().join(
            hint_shuffle_join(existing_lines), ROW_ID, "left_anti"
        )
        lines = stamp(materialize_partitioned(with_route(new_lines), "route"))
        writes = (
            partial(tables[name].write, lines.filter(route_filters[name]), label)
            for name in route_filters
        )
        run_in_parallel(warehouse.spark, writes)

    process_available_batches(warehouse, "lines", records, write_batch)
    return read_routed_lines()


def update_trade_kills(warehouse: Warehouse, kills: DataFrame) -> DataFrame:
    """Maintain ``trades``, pairing each kill with its trade kills regardless of arrival order."""
    required_columns = ["round_num", "seconds", "attacker_steam_id", "victim_steam_id"]
    valid_kills = kills.filter(
        f"{all_not_null('round_num')} AND {all_finite('seconds')}"
    ).select(*ROW_ID, *required_columns, "attacker_side", "victim_side")
    state_table = warehouse.create("seen_kills", valid_kills.schema, sort_by=ROW_ID)
    trades_table = warehouse.create(
        "trades", _join_trade_kills(state_table.read(), state_table.read()).schema
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        existing_kills = state_table.rivals_of(batch, "file_path")
        new_kills = materialize(
            batch.distinct().join(
                hint_shuffle_join(existing_kills), ROW_ID, "left_anti"
            )
        )
        # Update the state table last so that a retry after a crash still treats these kills as new.
        trades_table.write(
            _join_trade_kills(new_kills, new_kills.union(existing_kills)).union(
                _join_trade_kills(existing_kills, new_kills)
            ),
            label,
        )
        state_table.write(new_kills, label)

    process_available_batches(warehouse, "trades", valid_kills, write_batch)
    return trades_table.read()


def _join_trade_kills(first_kills: DataFrame, trade_candidates: DataFrame) -> DataFrame:
    """Range-join kills to their trade kills, which fall in the same or the next time bucket."""
    bucket_seconds = TRADE_SECONDS + 1
    buckets_expr = f"array_distinct(array(floor(seconds / {bucket_seconds}), floor(seconds / {bucket_seconds} + 1)))"
    earlier = first_kills.selectExpr(
        *ROUND_KEY,
        "attacker_steam_id AS target",
        "victim_side AS avenging_side",
        f"explode({buckets_expr}) AS slot",
        "row_num AS first_row",
        "victim_steam_id AS traded_id",
        "seconds AS first_seconds",
    )
    later = trade_candidates.selectExpr(
        *ROUND_KEY,
        "victim_steam_id AS target",
        "attacker_side AS avenging_side",
        f"floor(seconds / {bucket_seconds}) AS slot",
        "row_num AS trade_row",
        "attacker_steam_id AS trader_id",
        "seconds",
    )
    return (
        earlier.join(
            hint_shuffle_join(later), [*ROUND_KEY, "target", "avenging_side", "slot"]
        )
        .selectExpr(
            "file_path",
            "first_row",
            "trade_row",
            "round_num",
            "traded_id",
            "trader_id",
            "seconds - first_seconds AS gap_seconds",
        )
        .filter(f"gap_seconds > 0 AND gap_seconds <= {TRADE_SECONDS}")
    )


def update_damage_totals(warehouse: Warehouse, damages: DataFrame) -> DataFrame:
    """Maintain ``player_totals``, deduplicating hits from redelivered recordings."""
    hit_key = ["match_id", "file_name", "row_num"]
    hits = stamp(damages).selectExpr(
        "match_id",
        f"{last_segment()} AS file_name",
        *ROW_ID,
        "attacker_steam_id AS steam_id",
        *(f"bigint({expr}) AS {name}" for name, expr in _DAMAGE_METRICS.items()),
        "ds AS last_ds",
    )
    state_table = warehouse.create("counted_hits", hits.schema, sort_by=hit_key)
    columns = ["steam_id", *_DAMAGE_METRICS, "last_ds"]
    schema = hits.select(*columns).schema
    totals_table = warehouse.create("player_totals", schema, replace_on=["steam_id"])

    def write_batch(batch: DataFrame, label: str) -> None:
        new_hits = insert_ignore(
            batch, state_table.rivals_of(batch, "match_id"), hit_key, ROW_ID
        )
        inserted_hits = state_table.append(new_hits, label)
        upsert_aggregates(
            totals_table,
            inserted_hits.filter(all_not_null("steam_id")),
            _aggregate_player_totals,
            label,
        )

    process_available_batches(warehouse, "player_totals", hits, write_batch)
    return totals_table.read()


def _aggregate_player_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("steam_id").agg(
        *sum_columns(*_DAMAGE_METRICS), *aliased_columns(last_ds="max(last_ds)")
    )


def stream_insert_ignore(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream new shots into a table in date order, ignoring duplicate keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream = stream_input(
        spark, data_dir, WEAPON_FIRES.input_name, max_files=None
    ).select("map_name", "tick", "player_steam_id", "round_num", "weapon", *ROW_ID)
    for shots in replay_by_date(warehouse, "shots", stream):
        append_new_events(warehouse, "streamed_shots", shots, WEAPON_FIRES.key)
    return warehouse.read("streamed_shots").select("ds", "match_id", *stream.columns)


def stream_event_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load parser output into all eight event tables as the files and their archives arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    create_declared_tables(warehouse)
    archive_folders = get_archive_folders(read_input(spark, data_dir, "landed_files"))

    def load_table(table_spec: EventTable) -> DataFrame:
        stream = stream_input(spark, data_dir, table_spec.input_name, max_files=None)
        table = load_event_stream(
            warehouse, table_spec, stream, archive_folders, options
        )
        stored = table.read().selectExpr(
            f"'{table_spec.name}' AS table_name", "true AS is_stored"
        )
        return stored.union(
            table.read_quarantine().selectExpr(f"'{table_spec.name}'", "false")
        )

    return (
        union_all(
            run_in_parallel(
                spark, (partial(load_table, table_spec) for table_spec in EVENT_TABLES)
            )
        )
        .groupBy("table_name")
        .agg(
            *aliased_columns(
                n_stored="count_if(is_stored)", n_quarantined="count_if(NOT is_stored)"
            )
        )
    )


def stream_player_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream new hits into each player's running totals in date order."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream = stream_input(spark, data_dir, "raw_damages", max_files=None).select(
        *ROW_ID, "attacker_steam_id", "is_friendly_fire", "hp_damage_taken", "hit_group"
    )
    for damages in replay_by_date(warehouse, "hits", stream):
        update_damage_totals(warehouse, damages)
    return warehouse.read("player_totals")


def stream_parser_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Route exported JSON lines to their tables, and count the lines per date and route."""
    records = stream_input(spark, data_dir, "parser_records")
    return (
        route_lines(Warehouse(spark, warehouse_dir), records)
        .groupBy("ds", "route")
        .agg(
            *aliased_columns(n_records="count(*)", n_files="count(DISTINCT file_path)")
        )
    )


def stream_trade_kills(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect trade kills, even when the two kills arrive in different batches or out of order."""
    return update_trade_kills(
        Warehouse(spark, warehouse_dir), stream_input(spark, data_dir, "raw_kills")
    )
