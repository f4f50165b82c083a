"""End-to-end tests for the daily ingest job, using synthetic pages and recordings."""

import json
from datetime import date, datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from replaylake.dates import DateRange
from replaylake.plans.ingest import daily
from replaylake.plans.ingest.daily import catch_up_ingest, daily_match_ingest
from replaylake.plans.ingest.load import LoadOptions
from replaylake.schemas import DECLARED_TABLES
from tests.builders import (
    DAY,
    NEXT_DAY,
    RECORDING_PATH,
    SITE,
    make_crawl_responses,
    write_input_file,
    make_input_table,
    make_kill,
    write_inputs,
    make_zip_bytes,
)
from tests.compare import executed_plans, collect_sorted_rows

BROKEN_SITE = "https://broken.example.org"
ONE_DAY = DateRange.day(DAY)


def stop(*_):
    raise InterruptedError("made-up crash")


@pytest.fixture
def data_dir(tmp_path):
    """Write inputs for one match landed on two dates and a second site with a missing download."""
    duplicate_path = "/landing/2022-01-06/m1/a.dem"
    failed_run_path = "/landing/2022-01-05/m2/a.dem"
    return write_inputs(
        tmp_path,
        web_responses=make_crawl_responses({"m1": b"bytes"})
        + make_crawl_responses({"m1": b"bytes"}, NEXT_DAY)
        + make_crawl_responses({"m2": b"", "m3": b""}, site=BROKEN_SITE)[:-1],
        raw_bomb_events=[
            {"file_path": path, "tick": tick}
            for path, ticks in (
                (RECORDING_PATH, (1, None)),
                (duplicate_path, (1, 2)),
                (failed_run_path, (3,)),
            )
            for tick in ticks
        ],
    )


def test_overlapping_date_ranges_load_each_row_once(spark, warehouse, data_dir):
    columns = "ds", "n_runs", "n_failed_runs", "n_archives", "n_bomb_events"
    one_day_rows = collect_sorted_rows(
        daily_match_ingest(spark, data_dir, warehouse.root, ONE_DAY), *columns
    )
    assert one_day_rows == [(DAY, 2, 1, 1, 2)]
    both_days_df = daily_match_ingest(
        spark, data_dir, warehouse.root, DateRange(DAY, NEXT_DAY)
    )
    assert collect_sorted_rows(both_days_df, *columns) == [
        *one_day_rows,
        (NEXT_DAY, 1, 0, 1, 1),
    ]

    assert {table.name for table in DECLARED_TABLES} < set(warehouse.table_names())
    assert warehouse.read("frames").isEmpty()
    assert (
        collect_sorted_rows(warehouse.read("archives"), "content") == [(b"bytes",)] * 2
    )
    assert warehouse.read("processed_files").count() == 4
    failed_runs = warehouse.read("runs").where("n_errors > 0")
    assert collect_sorted_rows(failed_runs, "site", "failed_step", "error") == [
        (BROKEN_SITE, "download_demos", "no_page")
    ]
    failure_alert, *success_alerts = collect_sorted_rows(
        warehouse.read("run_alerts"), "dag_id", "message"
    )
    assert failure_alert[1].startswith(":x: Task Failed.\n*Task*: download_demos")
    assert [message.endswith(f"{SITE}/demo/m1") for _, message in success_alerts] == [
        True,
        True,
    ]


def test_rerun_after_crash_before_final_step_adds_no_duplicate_keys(
    spark, warehouse, data_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "mark_processed", stop)
        daily_match_ingest(spark, data_dir, warehouse.root)
    assert (
        warehouse.read("run_alerts").where("message LIKE '%Failed%save_to_db%'").count()
        == 2
    )

    daily_match_ingest(spark, data_dir, warehouse.root)
    non_null_key_df = warehouse.read("bomb_events").where("tick IS NOT NULL")
    assert collect_sorted_rows(non_null_key_df, "ds", "tick") == [
        ("2022-01-05", 1),
        ("2022-01-06", 2),
    ]


def test_strict_mode_fails_on_broken_link(spark, warehouse, data_dir):
    with pytest.raises(
        SparkRuntimeException, match=f"no_page for {BROKEN_SITE}/demo/m3"
    ):
        daily_match_ingest(
            spark, data_dir, warehouse.root, options=LoadOptions(strict=True)
        )
    assert warehouse.read("bomb_events").isEmpty()


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        DateRange(NEXT_DAY, DAY)


def test_landing_failure_is_recorded_without_success_alert(
    spark, warehouse, data_dir, monkeypatch
):
    monkeypatch.setattr(daily, "land", stop)
    with pytest.raises(InterruptedError):
        daily_match_ingest(spark, data_dir, warehouse.root)
    site_runs = warehouse.read("runs").where(f"site = '{SITE}'")
    expected_failure = "download_demos", "InterruptedError: made-up crash"
    assert (
        collect_sorted_rows(site_runs, "failed_step", "error") == [expected_failure] * 2
    )
    messages = [
        message
        for (message,) in collect_sorted_rows(warehouse.read("run_alerts"), "message")
    ]
    assert len(messages) == 3 and all(
        "Failed.\n*Task*: download_demos" in m for m in messages
    )


def test_rerun_loads_late_arriving_rows_without_duplicates(
    spark, warehouse, data_dir, tmp_path
):
    initial_kills = [make_kill("T1", "CT1", 1.0, tick=1, no_scope=None)]
    write_input_file(
        tmp_path, "raw_kills", make_input_table("raw_kills", initial_kills)
    )
    daily_match_ingest(spark, data_dir, warehouse.root)
    late_bomb_events = [
        {"row_num": 8, "tick": 8},
        {"row_num": 9, "tick": None, "bomb_site": "B"},
    ]
    write_input_file(
        tmp_path,
        "raw_bomb_events",
        make_input_table("raw_bomb_events", late_bomb_events),
    )
    trade_kill = make_kill("CT2", "T1", 2.0, tick=2, row_num=1)
    write_input_file(tmp_path, "raw_kills", make_input_table("raw_kills", [trade_kill]))
    daily_match_ingest(spark, data_dir, warehouse.root)

    stored_rows = collect_sorted_rows(
        warehouse.read("bomb_events"), "tick", "bomb_site"
    )
    assert stored_rows == [(None, None), (None, "B"), (1, None), (2, None), (8, None)]
    assert collect_sorted_rows(warehouse.read("kills"), "tick", "is_trade") == [
        (2, True)
    ]
    assert warehouse.table("kills").read_quarantine().count() == 1


def test_single_day_ingest_prunes_other_event_partitions(
    spark, warehouse, data_dir, tmp_path
):
    target_partition, other_partition = (
        tmp_path / "raw_kills.parquet" / f"ds={day}" for day in (DAY, NEXT_DAY)
    )
    target_partition.mkdir()
    other_partition.mkdir()
    pq.write_table(
        make_input_table("raw_kills", [{"tick": 1}]), target_partition / "a.parquet"
    )
    # Deliberately invalid Parquet, so the job fails if it opens this file at all.
    (other_partition / "a.parquet").write_text("not Parquet")
    report = daily_match_ingest(spark, data_dir, warehouse.root, ONE_DAY)
    assert collect_sorted_rows(report, "ds", "n_kills") == [(DAY, 1)]


def test_catch_up_skips_completed_runs_then_retries_only_failures(
    spark, warehouse, data_dir, tmp_path
):
    attempts = [
        {
            "execution_date": datetime(2022, 1, day, 1),
            "task_id": "clean_up",
            "task_state": state,
        }
        for day, state in (dict.fromkeys((1, 2, 3, 5), "success") | {6: None}).items()
    ]
    write_input_file(
        tmp_path, "task_attempts", make_input_table("task_attempts", attempts)
    )
    columns = "ds", "reason", "failed_step", "n_archives", "n_bomb_events"
    missed_date = date(2022, 1, 4)
    assert collect_sorted_rows(
        catch_up_ingest(spark, data_dir, warehouse.root), *columns
    ) == [
        (missed_date, "never_run", "retrieve_match_list", 0, 0),
        (NEXT_DAY, "unfinished", None, 1, 2),
    ]

    index_response = make_crawl_responses({}, missed_date)[0] | {"fetch_id": 99}
    write_input_file(
        tmp_path, "web_responses", make_input_table("web_responses", [index_response])
    )
    retry_report = catch_up_ingest(spark, data_dir, warehouse.root)
    assert collect_sorted_rows(retry_report, *columns) == [
        (missed_date, "never_run", None, 0, 0)
    ]
    assert (
        collect_sorted_rows(warehouse.read("bomb_events"), "ds")
        == [(str(NEXT_DAY),)] * 2
    )


def test_ingest_with_decoder_loads_updated_and_repaired_archives(
    spark, warehouse, tmp_path
):
    def decode_json(content):
        return {name: pd.DataFrame(rows) for name, rows in json.loads(content).items()}

    def make_recording(*ticks):
        kills = [
            {"tick": tick, "isTrade": True, "playerTradedName": "own"} for tick in ticks
        ]
        defaults = (
            make_input_table("raw_kills", [{}])
            .drop_columns(["file_path", "row_num"])
            .to_pylist()[0]
        )
        rounds = [{"startTick": 1, "ctBuyType": "own", "matchId": "stale"}]
        return json.dumps(
            {"kills": [defaults | row for row in kills], "rounds": rounds}
        )

    def get_processed_paths():
        paths = collect_sorted_rows(warehouse.read("processed_files"), "file_path")
        return [path.removeprefix(f"/landing/{DAY}/") for (path,) in paths]

    archives = {
        "m1": make_zip_bytes(
            [
                ("a.dem", make_recording(7)),
                ("sub/b.dem", make_recording(9)),
                ("note", ""),
            ]
        ),
        "m2": b"broken on purpose",
        "m3": make_zip_bytes([("cut.dem", make_recording(7)[:9])]),
    }
    data_dir = write_inputs(tmp_path, web_responses=make_crawl_responses(archives))
    daily_match_ingest(spark, data_dir, warehouse.root, decoder=decode_json)
    skipped_paths = collect_sorted_rows(
        warehouse.read("decoded_recordings").dropna(), "file_path"
    )
    assert skipped_paths == [(f"/landing/{DAY}/m2/",), (f"/landing/{DAY}/m3/cut.dem",)]
    assert get_processed_paths() == ["m1.rar", "m1/a.dem"]

    body = make_zip_bytes([("a.dem", make_recording(7, 8))])
    newer_responses = [
        {"fetch_id": 90 + i, "url": f"{SITE}/demo/m{i}", "archive_bytes": body}
        for i in (1, 2)
    ]
    write_input_file(
        tmp_path, "web_responses", make_input_table("web_responses", newer_responses)
    )
    daily_match_ingest(spark, data_dir, warehouse.root, decoder=decode_json)
    assert get_processed_paths() == ["m1.rar", "m1/a.dem", "m2.rar", "m2/a.dem"]
    assert collect_sorted_rows(
        warehouse.read("kills"), "match_id", "tick", "player_traded_name"
    ) == [(match_id, tick, "own") for match_id in ("m1", "m2") for tick in (7, 8)]
    assert (
        collect_sorted_rows(warehouse.read("rounds"), "ds", "ct_buy_type")
        == [(str(DAY), "own")] * 2
    )


def test_rerun_scans_events_once_to_list_files_and_once_to_load(
    spark, warehouse, data_dir
):
    daily_match_ingest(spark, data_dir, warehouse.root)
    with executed_plans(spark, details=True) as plans:
        daily_match_ingest(spark, data_dir, warehouse.root)
    scans = [plan for plan in plans if "raw_bomb_events.parquet" in plan]
    assert ["InsertInto" in plan for plan in scans] == [False, True]
    processed_df = warehouse.read("processed_files").where("file_kind = 'recording'")
    assert collect_sorted_rows(processed_df, "file_path") == [
        (RECORDING_PATH,),
        ("/landing/2022-01-06/m1/a.dem",),
    ]
