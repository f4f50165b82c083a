"""Tests for failure alerts, processed file cleanup and task log reports."""

from datetime import date, datetime

from replaylake.plans.operations.alerts import failure_alerts
from replaylake.plans.operations.retirement import (
    get_pending_files,
    retire_processed_files,
)
from replaylake.plans.operations.schedule import (
    compute_peak_concurrency,
    run_health_report,
)
from replaylake.sources.inputs import read_input
from tests.builders import make_input_df, write_inputs
from tests.compare import collect_sorted_rows


def test_terminal_failure_creates_one_alert_across_reruns(spark, warehouse, tmp_path):
    states = ("up_for_retry", "failed", "upstream_failed", None)
    attempts = [{"task_id": "save_to_db", "task_state": state} for state in states]
    data_dir = write_inputs(tmp_path, task_attempts=attempts)
    for _ in range(2):
        alerts = failure_alerts(spark, data_dir, warehouse.root)
    ((message,),) = collect_sorted_rows(alerts, "message")
    assert message.split("\n") == [
        ":x: Task Failed.",
        "*Task*: save_to_db",
        "*Dag*: ingest",
        "*Execution Time*: Jan-05 01:00:00",
        "<None|*Logs*>",
    ]


def test_times_are_independent_of_session_time_zone_and_dst(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    attempt = {
        "task_id": "save_to_db",
        "task_state": "failed",
        "execution_date": datetime(2022, 3, 27, 2, 30),
        "started_at": datetime(2022, 3, 27, 0),
        "ended_at": datetime(2022, 3, 27, 4, 0, 0, 1),
    }
    data_dir = write_inputs(tmp_path, task_attempts=[attempt])
    assert collect_sorted_rows(failure_alerts(session, data_dir), "execution_time") == [
        ("Mar-27 02:30:00",)
    ]
    report = run_health_report(session, data_dir)
    assert collect_sorted_rows(report, "run_seconds", "over_limit") == [
        (14400.000001, True)
    ]


def test_file_arriving_after_load_stays_pending(spark, warehouse, tmp_path):
    loaded_at = datetime(2022, 1, 6, 2)
    after_load = datetime(2022, 1, 6, 3)
    files = {
        "m1.rar": loaded_at,
        "m1/sub/a.dem": loaded_at,
        "m2.rar": after_load,
        "m1/x.rar": after_load,
    }
    data_dir = write_inputs(
        tmp_path,
        task_attempts=[
            {"task_id": "save_to_db", "task_state": "success", "ended_at": loaded_at}
        ],
        landed_files=[
            {"file_path": f"/landing/2022-01-05/{name}", "modified_at": modified_at}
            for name, modified_at in files.items()
        ],
    )
    for _ in range(2):
        retire_processed_files(spark, data_dir, warehouse.root)
    assert collect_sorted_rows(warehouse.read("processed_files"), "file_kind") == [
        ("archive",),
        ("recording",),
    ]
    pending_df = get_pending_files(
        warehouse, read_input(spark, data_dir, "landed_files")
    )
    assert collect_sorted_rows(pending_df, "file_path") == [
        ("/landing/2022-01-05/m2.rar",)
    ]


def test_peak_concurrency_counts_overnight_overlap_but_not_back_to_back_tasks(spark):
    intervals = [((5, 23), (6, 5)), ((6, 1), (6, 2)), ((6, 2), (6, 3))]
    attempts = [
        {"started_at": datetime(2022, 1, *start), "ended_at": datetime(2022, 1, *end)}
        for start, end in intervals
    ]
    peaks = compute_peak_concurrency(
        make_input_df(spark, "task_attempts", attempts), limit=1
    )
    assert collect_sorted_rows(peaks, "start_date", "peak_tasks", "over_limit") == [
        (date(2022, 1, 5), 1, False),
        (date(2022, 1, 6), 2, True),
    ]
