"""Test that streams reach the same final state regardless of input arrival or crash point."""

import itertools
from contextlib import contextmanager
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from replaylake.jobs import JOBS
from replaylake.plans.ingest.load import load_recordings
from replaylake.plans.ingest.recordings import get_archive_folders
from replaylake.schemas import EVENT_TABLES, ROUNDS
from replaylake.sources.warehouse import Table, Warehouse
from replaylake.streaming import events, runner
from replaylake.streaming.runner import stream_input
from tests.builders import (
    DAY,
    write_input_file,
    make_input_df,
    make_input_table,
    make_kill,
    write_inputs,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.stated_results import EXPECTED_SQL_BY_JOB


@contextmanager
def crash_after_write(nth: int):
    """Inject and expect a stream failure after the ``nth`` write, before the checkpoint commit."""
    original_write = Table.write
    counter = itertools.count(1)

    def write_and_crash(*args, **kwargs):
        batch = original_write(*args, **kwargs)
        if next(counter) == nth:
            raise InterruptedError("made-up crash")
        return batch

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "write", write_and_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            yield


@pytest.mark.parametrize(
    ("name", "source", "n_writes"),
    [
        ("stream_fetch_errors", "web_responses", 1),
        ("stream_run_status", "task_attempts", 1),
        ("stream_new_recordings", "landed_files", 2),
        ("stream_parser_records", "parser_records", 9),
        ("stream_trade_kills", "raw_kills", 2),
    ],
)
def test_stream_recovers_from_crashes_with_unordered_input(
    spark, warehouse, rough_dir, tmp_path, name, source, n_writes
):
    rows = pq.read_table(f"{rough_dir}/{source}.parquet")
    midpoint = len(rows) // 2
    for input_batch, crash_at in ((rows[:midpoint], 1), (rows[midpoint:], n_writes)):
        write_input_file(tmp_path, source, input_batch)
        with crash_after_write(crash_at):
            JOBS[name](spark, str(tmp_path), warehouse.root)
        result_df = JOBS[name](spark, str(tmp_path), warehouse.root)
    assert_matches_sql(result_df, rough_dir, EXPECTED_SQL_BY_JOB[name])


@pytest.mark.parametrize("name", ["stream_insert_ignore", "stream_player_totals"])
def test_stream_recovers_from_crashes_with_date_ordered_input(
    spark, warehouse, rough_dir, tmp_path, name
):
    source = "raw_weapon_fires" if name == "stream_insert_ignore" else "raw_damages"
    rows = pq.read_table(f"{rough_dir}/{source}.parquet")
    is_before_cutoff = pc.field("file_path") < "/landing/2022-01-20"
    for input_batch, crash_points in (
        (rows.filter(is_before_cutoff), (1, 2)),
        (rows.filter(~is_before_cutoff), (3,)),
    ):
        write_input_file(tmp_path, source, input_batch)
        for crash_at in crash_points:
            with crash_after_write(crash_at):
                JOBS[name](spark, str(tmp_path), warehouse.root)
        result_df = JOBS[name](spark, str(tmp_path), warehouse.root)
    assert_matches_sql(result_df, rough_dir, EXPECTED_SQL_BY_JOB[name])


def test_streamed_event_tables_match_batch_load(spark, warehouse, tmp_path):
    pending_path, orphan_path = (
        f"/landing/{DAY}/{name}/a.dem" for name in ("m2", "no-archive")
    )
    rounds = [
        {"start_tick": 1, "t_freeze_time_end_eq_val": 0},
        {},
        {"t_team": "x" * 256},
    ]
    data_dir = write_inputs(
        tmp_path / "new files",
        landed_files=[{"file_path": f"/landing/{DAY}/m1.rar"}],
        raw_kills=[make_kill("T1", "CT1", 1.0, tick=1)],
        raw_rounds=[
            *rounds,
            *({"file_path": path} for path in (pending_path, orphan_path)),
        ],
    )
    with crash_after_write(1):
        events.stream_event_tables(spark, data_dir, warehouse.root)
    events.stream_event_tables(spark, data_dir, warehouse.root)
    write_inputs(
        tmp_path / "new files",
        landed_files=[{"file_path": f"/landing/{DAY}/m2.rar"}],
        raw_kills=[make_kill("CT2", "T1", 2.0, tick=2, row_num=1)],
        raw_rounds=rounds,
    )
    for _ in range(2):
        events.stream_event_tables(spark, data_dir, warehouse.root)

    batch_warehouse = Warehouse(spark)
    load_recordings(spark, data_dir, batch_warehouse.root)
    for table in EVENT_TABLES:
        assert collect_sorted_rows(warehouse.read(table.name)) == collect_sorted_rows(
            batch_warehouse.read(table.name)
        )
    assert collect_sorted_rows(warehouse.read_quarantine()) == collect_sorted_rows(
        batch_warehouse.read_quarantine()
    )
    assert collect_sorted_rows(warehouse.read("kills"), "is_trade") == [
        (False,),
        (True,),
    ]
    assert collect_sorted_rows(warehouse.read("rounds"), "match_id") == [
        ("m1",)
    ] * 3 + [("m2",)]


def test_stream_fails_on_file_with_unknown_column(spark, warehouse, tmp_path):
    write_input_file(
        tmp_path,
        "raw_rounds",
        make_input_table("raw_rounds", [{}]).append_column("extra", [[1]]),
    )
    stream_df = stream_input(spark, str(tmp_path), "raw_rounds")
    archive_folders = get_archive_folders(make_input_df(spark, "landed_files", []))
    with pytest.raises(StreamingQueryException, match="Unknown columns: extra"):
        events.load_event_stream(warehouse, ROUNDS, stream_df, archive_folders)


def test_watcher_is_stateless_and_compacts_its_table(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_BATCHES", 1)
    for status in (200, 429, None):
        write_input_file(
            tmp_path,
            "web_responses",
            make_input_table("web_responses", [{"status": status}]),
        )
        windows_df = JOBS["stream_fetch_errors"](spark, str(tmp_path), warehouse.root)
    assert (
        collect_sorted_rows(windows_df, "n_responses", "n_errors", "n_throttled")
        == [(3, 2, 1)] * 2
    )
    assert len(warehouse.table("fetch_errors").batches()) == 1
    assert not list(Path(warehouse.root).glob("_progress/*/state"))
