"""Load parsed recordings into the event tables.

Each staged row has one of three outcomes: it is quarantined if it violates the declared schema,
ignored if its key already exists, and stored otherwise. Tables are append-only and written
independently, so an interrupted load can be recovered by rerunning it.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from replaylake.dates import ALL_DATES, DateRange
from replaylake.functions.paths import LANDING_ROOT
from replaylake.functions.sql import aliased_columns, all_not_null, sum_columns
from replaylake.game import TRADE_SECONDS
from replaylake.operators.conform import (
    SchemaMismatch,
    violates_any,
    describe_violations,
    declared_rules,
    quarantine_marker,
)
from replaylake.operators.joins import ValueSet, union_all
from replaylake.operators.keyed import (
    ROW_ID,
    KeyCounts,
    count_keys,
    repartition_evenly,
    insert_ignore,
)
from replaylake.operators.sizing import get_task_size_settings, estimate_task_count
from replaylake.plans.ingest import derive
from replaylake.plans.ingest.recordings import (
    get_archive_folders,
    get_staged_rows,
    stamp,
)
from replaylake.plans.ingest.tables import create_declared_tables, open_event_table
from replaylake.runtime import run_in_parallel, materialize, settings
from replaylake.schemas import (
    BOMB_EVENTS,
    DAMAGES,
    EVENT_TABLES,
    FLASHES,
    GRENADES,
    KILLS,
    PLAYER_FRAMES,
    ROUNDS,
    TEAM_FRAMES,
    WEAPON_FIRES,
    EventTable,
)
from replaylake.sources.inputs import read_frame, read_input
from replaylake.sources.warehouse import Table, Warehouse

Frames = Mapping[EventTable, DataFrame]

# Keeps all ten players at each sampled tick, whereas the declared key keeps only one.
ALL_PLAYER_FRAMES = replace(
    PLAYER_FRAMES,
    name="player_frames_wide",
    key=PLAYER_FRAMES.wide_key,
    key_extension=(),
    required=("tick", "map_name", "steam_id"),
)

# Whole-stage codegen on full event rows generates methods too long for the JVM to optimize.
_LOAD_SETTINGS = {"spark.sql.codegen.maxFields": "20"}


@dataclass(frozen=True)
class LoadOptions:
    """Options for transforming and writing events.

    - ``parse_rate``: keep one frame per player in each bucket of this many ticks. None keeps all.
    - ``trade_seconds``: maximum time between two kills for the second to count as a trade.
    - ``buy_bands``: equipment value thresholds and their buy type labels.
    - ``wide_keys``: deduplicate on the extended key, keeping distinct events that share a tick.
    - ``strict``: fail before writing anything if a row violates the schema.
    - ``skip_loaded``: skip null-key and rejected rows that were already loaded. These cannot be
      deduplicated by key, so they are otherwise appended again on every load.
    """

    parse_rate: int | None = None
    trade_seconds: float = TRADE_SECONDS
    buy_bands: derive.Bands = derive.BUY_BANDS
    wide_keys: bool = False
    strict: bool = False
    skip_loaded: bool = False


class Loaded(NamedTuple):
    """The batch that a load wrote to one table."""

    table: Table
    batch: str

    @property
    def stored(self) -> DataFrame:
        """The rows inserted by this batch."""
        return self.table.read([self.batch])

    @property
    def quarantined(self) -> DataFrame:
        """The rejected rows, including duplicates, with lineage columns added."""
        return stamp(self.table.read_quarantine([self.batch]))


def read_frames(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[EventTable],
    dates: DateRange = ALL_DATES,
) -> Frames:
    """Read the parser output for each of ``tables``, validated against its declared columns."""
    reads = [partial(read_frame, spark, data_dir, table, dates) for table in tables]
    return dict(zip(tables, run_in_parallel(spark, reads)))


def read_staged_events(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[EventTable],
    dates: DateRange = ALL_DATES,
    options: LoadOptions = LoadOptions(),
) -> Frames:
    """Read and stage events from recordings whose archive is in the landing folder listing."""
    listing = read_input(spark, data_dir, "landed_files")
    listing = listing.filter(dates.covers("file_path", f"{LANDING_ROOT}/"))
    return stage_events(read_frames(spark, data_dir, tables, dates), listing, options)


def stage_events(frames: Frames, listing: DataFrame, options: LoadOptions) -> Frames:
    """Filter to recordings with an archive in ``listing``, add lineage columns and downsample."""
    folders = get_archive_folders(listing)
    staged = {table: get_staged_rows(df, folders) for table, df in frames.items()}
    return downsample_to_parse_rate(staged, options.parse_rate)


def downsample_to_parse_rate(frames: Frames, rate: int | None) -> Frames:
    """Downsample player frames as a parser would, also dropping rows with a null tick or player."""
    if rate is None or PLAYER_FRAMES not in frames:
        return frames
    valid_frames = frames[PLAYER_FRAMES].filter(all_not_null("tick", "steam_id"))
    return {
        **frames,
        PLAYER_FRAMES: derive.downsample_frames(valid_frames, rate).drop("tick_bucket"),
    }


def load_events(
    warehouse: Warehouse,
    staged: Frames,
    options: LoadOptions = LoadOptions(),
    dates: DateRange = ALL_DATES,
    *,
    label: str = "",
    known_kills: DataFrame | None = None,
    recordings: DataFrame | None = None,
) -> Mapping[EventTable, Loaded]:
    """Load staged rows into their tables in parallel, with a single write per table.

    If ``dates`` is a single day, rows are written directly from the deduplication shuffle.
    Rerunning a load with the same ``label`` skips the tables it has already written.
    Trades are detected in ``known_kills``, which defaults to the staged kills. Pass ``recordings``
    from :func:`count_rows_by_recording`, with lineage columns, to avoid scanning the staged rows
    for row counts and match IDs.
    """

    def load_table(table_spec: EventTable) -> Loaded:
        table = open_event_table(warehouse, table_spec)
        table_recordings = (
            None
            if recordings is None
            else recordings.filter(f"table_name = '{table_spec.name}'")
        )
        df = staged[table_spec]
        is_hot = counts[table_spec].is_hot
        df = prepare_rows_to_write(
            table,
            table_spec,
            df,
            options,
            ROW_ID,
            known_kills,
            table_recordings,
            is_hot=is_hot,
        )
        return Loaded(table, table.write(df, label, gather=not dates.is_one_day))

    if options.strict:
        validate_rows(staged)
    counts = count_rows_by_match(warehouse.spark, staged, recordings)
    loads = (partial(load_table, table_spec) for table_spec in staged)
    with use_load_settings(warehouse.spark, staged, counts):
        return dict(zip(staged, run_in_parallel(warehouse.spark, loads)))


def count_rows_by_recording(frames: Frames) -> DataFrame:
    """Return the row ``count`` per ``table_name`` and ``file_path``, computed in a single scan."""
    paths = union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "file_path")
        for table, df in frames.items()
    )
    return materialize(paths.groupBy(*paths.columns).count())


def count_rows_by_match(
    spark: SparkSession, staged: Frames, recordings: DataFrame | None = None
) -> Mapping[EventTable, KeyCounts]:
    """Count each table's ``staged`` rows by match, using the counts in ``recordings`` if given."""
    if recordings is None:
        scans = [partial(count_keys, df, ["match_id"]) for df in staged.values()]
        return dict(zip(staged, run_in_parallel(spark, scans)))
    match_counts = recordings.groupBy("table_name", "match_id").agg(
        *sum_columns("count")
    )
    table_stats = match_counts.groupBy("table_name").agg(
        *aliased_columns(total="sum(count)", largest="max(count)")
    )
    counts_by_table = {
        name: KeyCounts.of(total, largest)
        for name, total, largest in table_stats.collect()
    }
    return {
        table: counts_by_table.get(table.name, KeyCounts.of(0, 0)) for table in staged
    }


def use_load_settings(
    spark: SparkSession, staged: Frames, counts: Mapping[EventTable, KeyCounts]
) -> AbstractContextManager[None]:
    """Temporarily configure Spark to bound ranking and write task sizes as ``staged`` grows."""
    task_counts = (
        estimate_task_count(df, counts[table].n_rows) for table, df in staged.items()
    )
    return settings(
        spark,
        _LOAD_SETTINGS | get_task_size_settings(spark, max(task_counts, default=0)),
    )


def validate_rows(staged: Frames) -> None:
    """Raise :class:`SchemaMismatch` if any row violates its table's validation rules."""

    def find_violations(table: EventTable, df: DataFrame) -> DataFrame:
        rules = declared_rules(table, df.columns)
        detail_exprs = (
            f"'{table.name}' AS kind",
            *ROW_ID,
            f"{describe_violations(rules)} AS reason",
        )
        return df.filter(violates_any(rules)).selectExpr(*detail_exprs)

    if row := union_all(find_violations(*item) for item in staged.items()).first():
        raise SchemaMismatch(
            f"{row.kind} row {row.row_num} of {row.file_path}: {row.reason}"
        )


def prepare_rows_to_write(
    table: Table,
    table_spec: EventTable,
    staged_df: DataFrame,
    options: LoadOptions,
    order_by: Sequence[str] = ROW_ID,
    known_kills: DataFrame | None = None,
    recordings: DataFrame | None = None,
    *,
    is_hot: bool = True,
) -> DataFrame:
    """Return the first row by ``order_by`` for each key new to ``table``, plus the rejected rows.

    Pass the staged ``recordings`` to avoid scanning the rows for match IDs.

    Rows are never sorted in the scan tasks, whose size depends on the input file layout. They are
    shuffled directly by key unless ``is_hot`` flags a skewed match, which may contain a hot key. In
    that case they are repartitioned evenly and deduplicated within each partition first.
    """
    rules = declared_rules(table_spec, staged_df.columns)
    key = table_spec.wide_key if options.wide_keys else table_spec.key
    df = staged_df.selectExpr("*", f"{violates_any(rules)} AS refused")
    df = _with_derived_columns(table_spec, df, options, known_kills)
    # Pack columns not used for ranking into a struct, so each step copies them as a single value.
    columns = df.columns
    payload_columns = [
        name for name in table.schema.names if name not in (*key, *order_by)
    ]
    df = df.selectExpr("*", f"struct({', '.join(payload_columns)}) AS _values").drop(
        *payload_columns
    )
    if is_hot:
        df = repartition_evenly(df)
    if table_spec is ALL_PLAYER_FRAMES:
        rate = options.parse_rate or derive.PARSE_RATE
        df = derive.downsample_frames(
            df, rate, exempt="refused", shuffle_first=not is_hot
        )
    existing_df = table.rivals_of(
        staged_df if recordings is None else recordings, "match_id"
    )
    if options.skip_loaded and table.batches():
        df = _drop_already_loaded(
            df, table_spec, key, existing_df, table.read_quarantine()
        )
    df = insert_ignore(
        df, existing_df, key, order_by, exempt="refused", shuffle_first=not is_hot
    )
    df = df.select("*", "_values.*")
    return df.selectExpr(
        *columns,
        f"{quarantine_marker('refused', describe_violations(rules))} AS rejection",
    )


def _with_derived_columns(
    table_spec: EventTable,
    staged_df: DataFrame,
    options: LoadOptions,
    known_kills: DataFrame | None = None,
) -> DataFrame:
    """Add derived columns to all staged rows, so rejected kills still count in trade detection."""
    if table_spec is KILLS:
        return derive.with_trades(staged_df, options.trade_seconds, known_kills)
    if table_spec is ROUNDS:
        return derive.with_buy_types(staged_df, options.buy_bands)
    return (
        derive.with_integer_zoom_level(staged_df)
        if table_spec is DAMAGES
        else staged_df
    )


def _drop_already_loaded(
    df: DataFrame,
    table_spec: EventTable,
    key: Sequence[str],
    existing_df: DataFrame,
    quarantined_df: DataFrame,
) -> DataFrame:
    """Drop rejected rows and null-key rows that were already loaded.

    Rejected rows are matched by row ID and null-key rows by their values. Both are checked against
    the table itself, so there is no separate load state that could be lost in a crash.
    """
    row_id_hash = f"xxhash64({', '.join(ROW_ID)})"
    hash_columns = ["ds", "match_id", *(column.name for column in table_spec.parsed)]
    top_level_columns = df.columns
    value_exprs = (
        name if name in top_level_columns else f"_values.{name} AS {name}"
        for name in hash_columns
    )
    existing_hash, staged_hash = (
        f"xxhash64(to_json(struct({', '.join(exprs)})))"
        for exprs in (hash_columns, value_exprs)
    )
    null_key_digests = existing_df.filter(f"NOT {all_not_null(*key)}").select(
        *aliased_columns(_digest=existing_hash)
    )
    digest_expr = f"if(refused, {row_id_hash}, if({all_not_null(*key)}, ~{row_id_hash}, {staged_hash}))"
    loaded_digests = ValueSet(
        null_key_digests.union(quarantined_df.selectExpr(row_id_hash))
    )
    return loaded_digests.remove(
        df.select("*", *aliased_columns(_digest=digest_expr))
    ).drop("_digest")


def count_load_outcomes(
    staged: Frames, results: Mapping[EventTable, Loaded]
) -> DataFrame:
    """Count the staged rows that were quarantined, ignored and stored, per table and date."""
    statuses = "offered", "quarantined", "stored"
    labelled = union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "ds", f"'{status}' AS fate")
        for table, result in results.items()
        for status, df in zip(
            statuses, (staged[table], result.quarantined, result.stored)
        )
    )
    return (
        labelled.groupBy("table_name", "ds")
        .agg(
            *aliased_columns(
                **{f"n_{status}": f"count_if(fate = '{status}')" for status in statuses}
            )
        )
        .selectExpr(
            "* EXCEPT (n_stored)",
            "n_offered - n_quarantined - n_stored AS n_ignored",
            "n_stored",
        )
    )


def load_recordings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: DateRange = ALL_DATES,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load all listed recordings into the eight event tables and return row counts by outcome."""
    warehouse = Warehouse(spark, warehouse_dir)
    create_declared_tables(warehouse)
    staged = read_staged_events(spark, data_dir, EVENT_TABLES, dates, options)
    return count_load_outcomes(staged, load_events(warehouse, staged, options, dates))


def _make_load_job(table_spec: EventTable, docstring: str) -> Callable[..., DataFrame]:
    """Build a job that loads one event type from the listed recordings and returns its table."""

    def job(
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None = None,
        dates: DateRange = ALL_DATES,
        options: LoadOptions = LoadOptions(),
    ) -> DataFrame:
        warehouse = Warehouse(spark, warehouse_dir)
        staged = read_staged_events(spark, data_dir, [table_spec], dates, options)
        load_events(warehouse, staged, options, dates)
        return warehouse.read(table_spec.name).filter(dates.covers())

    job.__name__ = job.__qualname__ = f"load_{table_spec.name}"
    job.__doc__ = docstring
    return job


load_bomb_events = _make_load_job(
    BOMB_EVENTS, "Load the actions on the bomb, one per match, map and tick."
)
load_damages = _make_load_job(
    DAMAGES, "Load hits, one per match, map and tick, filling in missing zoom levels."
)
load_flashes = _make_load_job(
    FLASHES,
    "Load blindings, one per match, map and tick, without the parser's own match column.",
)
load_grenades = _make_load_job(
    GRENADES, "Load grenade throws, one per match, map and throw tick."
)
load_kills = _make_load_job(
    KILLS, "Load kills, one per match, map and tick, marking the trades."
)
load_player_frames = _make_load_job(
    PLAYER_FRAMES,
    "Load player frames under the declared key, which keeps one player per tick.",
)
load_rounds = _make_load_job(
    ROUNDS, "Load rounds, one per match and start tick, labelling each side's buy."
)
load_weapon_fires = _make_load_job(
    WEAPON_FIRES, "Load shots, one per match, map, tick and shooter."
)


def load_player_frames_wide(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dates: DateRange = ALL_DATES,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load the frames of all players, downsampled to one per player per second."""
    warehouse = Warehouse(spark, warehouse_dir)
    staged_df = read_staged_events(spark, data_dir, [PLAYER_FRAMES], dates)[
        PLAYER_FRAMES
    ]
    load_events(warehouse, {ALL_PLAYER_FRAMES: staged_df}, options, dates)
    return warehouse.read(ALL_PLAYER_FRAMES.name).filter(dates.covers())


def build_team_frames(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Populate the ``frames`` table with per-side aggregates for every captured tick."""
    player_frames = read_input(spark, data_dir, "raw_player_frames")
    table = open_event_table(Warehouse(spark, warehouse_dir), TEAM_FRAMES)
    existing_df = table.rivals_of(stamp(player_frames), "match_id")
    team_frames = derive.aggregate_team_frames(player_frames)
    table.write(insert_ignore(team_frames, existing_df, TEAM_FRAMES.key, ["file_path"]))
    leading_columns = ["match_id", "round_num", "tick"]
    return table.read().selectExpr(
        *leading_columns, f"* EXCEPT ({', '.join(leading_columns)})"
    )
