"""Tests for event loading: deduplication, validation and derived columns."""

import math

import pytest

from replaylake.operators import keyed
from replaylake.operators.conform import SchemaMismatch
from replaylake.plans.ingest.derive import with_trades, with_integer_zoom_level
from replaylake.plans.ingest.load import (
    LoadOptions,
    build_team_frames,
    count_rows_by_match,
    count_rows_by_recording,
    load_events,
    load_kills,
)
from replaylake.plans.ingest.recordings import stamp
from replaylake.schemas import KILLS, PLAYER_FRAMES, ROUNDS
from tests.builders import (
    RECORDING_PATH,
    write_input_file,
    make_input_df,
    make_input_table,
    make_kill,
    write_inputs,
)
from tests.compare import collect_sorted_rows


def test_incremental_load_inserts_new_keys_without_updating_existing_rows(
    spark, warehouse, tmp_path
):
    data_dir = write_inputs(
        tmp_path,
        landed_files=[
            {"file_path": f"/landing/2022-01-0{day}/m1.rar"} for day in (4, 5)
        ],
        raw_kills=[
            make_kill("T1", "CT1", 1.0, tick=10, is_headshot=None),
            make_kill("CT2", "T1", 2.0, tick=10),
            make_kill("CT2", "T2", 2.0, tick=10),
            make_kill(
                "CT2",
                "T3",
                9.0,
                tick=30,
                file_path="/landing/2022-01-05/no-archive/a.dem",
            ),
        ],
    )
    columns = "ds", "tick", "victim_steam_id", "player_traded_steam_id"
    first_result = collect_sorted_rows(
        load_kills(spark, data_dir, warehouse.root), *columns
    )
    assert first_result == [("2022-01-05", 10, "T1", "CT1")]

    earlier_path = "/landing/2022-01-04/m1/a.dem"
    late_kills = [
        make_kill("CT2", "T4", 5.0, tick=tick, file_path=earlier_path)
        for tick in (10, 20)
    ]
    write_input_file(tmp_path, "raw_kills", make_input_table("raw_kills", late_kills))
    second_result = collect_sorted_rows(
        load_kills(spark, data_dir, warehouse.root), *columns
    )
    assert second_result == [("2022-01-04", 20, "T4", None), *first_result]
    assert collect_sorted_rows(warehouse.read_quarantine().drop("record")) == [
        ("kills", RECORDING_PATH, 0, "not_null(is_headshot)")
    ]


@pytest.mark.parametrize(("wide_keys", "n_kept"), [(False, 1), (True, 2)])
def test_wide_keys_keep_events_that_share_a_tick(spark, warehouse, wide_keys, n_kept):
    rows = {
        ROUNDS: [{"start_tick": 1, "map_name": name} for name in ("kiln", "weir")],
        PLAYER_FRAMES: [{"tick": 1, "steam_id": player} for player in "12"],
    }
    source_dfs = {
        table: stamp(make_input_df(spark, table.input_name, rows[table]))
        for table in rows
    }
    results = load_events(warehouse, source_dfs, LoadOptions(wide_keys=wide_keys))
    assert [result.stored.count() for result in results.values()] == [n_kept, n_kept]


def test_strict_load_writes_nothing_if_any_row_is_invalid(spark, warehouse):
    rounds = make_input_df(
        spark, "raw_rounds", [{"start_tick": 1}, {"t_team": "x" * 256}]
    )
    with pytest.raises(SchemaMismatch, match=r"row 1 .*max_length\(t_team\)"):
        load_events(warehouse, {ROUNDS: stamp(rounds)}, LoadOptions(strict=True))
    assert warehouse.table_names() == []


def test_skew_detection_counts_rows_across_all_recordings_of_a_match(
    spark, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_GROUP_ROWS", 3)
    files = {
        PLAYER_FRAMES: ["m1/a", "m1/b"] * 2,
        ROUNDS: ["m1/a", "m2/a"] * 3,
        KILLS: [],
    }
    source_dfs = {}
    for table, names in files.items():
        rows = [{"file_path": f"/landing/2022-01-05/{name}.dem"} for name in names]
        source_dfs[table] = stamp(make_input_df(spark, table.input_name, rows))
    expected = {PLAYER_FRAMES: (4, True), ROUNDS: (6, False), KILLS: (0, False)}
    assert count_rows_by_match(spark, source_dfs) == expected
    assert (
        count_rows_by_match(
            spark, source_dfs, stamp(count_rows_by_recording(source_dfs))
        )
        == expected
    )


def test_build_team_frames_is_idempotent(spark, warehouse, tmp_path):
    frames = [
        {
            "tick": 1,
            "side": "CT",
            "steam_id": player,
            "is_alive": alive,
            "equipment_value": 100,
        }
        for player, alive in (("1", True), ("1", True), ("2", True), ("3", False))
    ]
    data_dir = write_inputs(tmp_path, raw_player_frames=frames)
    for _ in range(2):
        team_frames_df = build_team_frames(spark, data_dir, warehouse.root)
    assert collect_sorted_rows(
        team_frames_df, "ct_alive_players", "ct_eq_val", "t_eq_val"
    ) == [(2, 200, 0)]


def test_trade_window_excludes_start_and_includes_end(spark):
    expected = {
        10.0: None,
        10.5: "CT1",
        11.5: "CT2",
        14.0: "CT2",
        14.01: None,
        math.nan: None,
    }
    kills = [make_kill("CT5", "T1", seconds) for seconds in expected]
    kills += [make_kill("CT5", "T1", 12.0, round_num=2), make_kill("T2", "T1", 12.0)]
    kills += [
        make_kill("T1", "CT1", 10.0),
        make_kill("T1", "CT2", 11.0),
        make_kill("T1", "CT3", 11.0),
    ]
    result_df = with_trades(make_input_df(spark, "raw_kills", kills))
    traded_players = [
        player
        for _, player in collect_sorted_rows(
            result_df, "row_num", "player_traded_steam_id"
        )
    ]
    assert traded_players == [*expected.values(), *[None] * 5]


def test_missing_zoom_level_defaults_to_zero(spark):
    expected = {None: 0, math.nan: 0, 2.9: 2, -1.5: -1, 1e10: None, math.inf: None}
    damages_df = make_input_df(
        spark, "raw_damages", [{"zoom_level": level} for level in expected]
    )
    result = collect_sorted_rows(
        with_integer_zoom_level(damages_df), "row_num", "zoom_level"
    )
    assert result == list(enumerate(expected.values()))
