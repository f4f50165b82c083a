"""Test jobs on small synthetic inputs with results computed by hand, independently of any SQL."""

import math
from datetime import date, datetime, timedelta

import pytest

from replaylake.jobs import JOBS
from tests.builders import (
    DAY,
    NEXT_DAY,
    RECORDING_PATH,
    SITE,
    make_crawl_responses,
    make_index_url,
    write_inputs,
)
from tests.compare import collect_sorted_rows

REDELIVERED_PATH = "/landing/2022-01-06/m1/a.dem"
BOTH_ARCHIVES = [{"file_path": f"/landing/{day}/m1.rar"} for day in (DAY, NEXT_DAY)]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, *columns, **inputs):
        return collect_sorted_rows(
            JOBS[name](spark, write_inputs(tmp_path / name, **inputs)), *columns
        )

    return run_job


def make_rounds(path, *winners):
    """Build one map's rounds, one per winner, with the Owls as CT and the Bats as T."""
    return [
        {"file_path": path, "round_num": round_num, "ct_team": "Owls", "t_team": "Bats"}
        | {"winning_team": team, "losing_team": "Bats" if team == "Owls" else "Owls"}
        | {"winning_side": "CT" if team == "Owls" else "T"}
        for round_num, team in enumerate(winners, 1)
    ]


def test_wide_frames_keep_first_valid_frame_per_player_per_second(run):
    frames = [
        {"steam_id": "1", "tick": 0, "is_bot": None},
        {"steam_id": None, "tick": 5},
    ]
    frames += [{"steam_id": "1", "tick": tick} for tick in (63, 16, 64)]
    frames += [
        {"steam_id": "2", "tick": 16},
        {"steam_id": "2", "tick": 16, "file_path": REDELIVERED_PATH},
    ]
    inputs = {"raw_player_frames": frames, "landed_files": BOTH_ARCHIVES}
    stored_rows = run("load_player_frames_wide", "steam_id", "tick", "ds", **inputs)
    assert stored_rows == [
        ("1", 16, str(DAY)),
        ("1", 64, str(DAY)),
        ("2", 16, str(DAY)),
    ]


def test_catch_up_load_keeps_existing_row_over_earlier_dated_duplicate(run):
    kills = [
        {"file_path": "/landing/2022-01-04/m1/a.dem", "tick": tick} for tick in (1, 2)
    ]
    archives = [{"file_path": f"/landing/2022-01-0{day}/m1.rar"} for day in (4, 5)]
    inputs = {"raw_kills": [*kills, {"tick": 1}], "landed_files": archives}
    stored_rows = run("catch_up_load", "tick", "ds", "load_no", **inputs)
    assert stored_rows == [(1, "2022-01-05", 1), (2, "2022-01-04", 2)]


def test_resumed_load_duplicates_only_rows_with_null_key_columns(run):
    events = [{"tick": 1}, {"tick": 1}, {"tick": None}]
    inputs = {"raw_flashes": events, "raw_kills": events, "landed_files": BOTH_ARCHIVES}
    nonzero_rows = [row for row in run("resume_interrupted_load", **inputs) if row[3]]
    assert nonzero_rows == [("flashes", 2, 1, 3, 1), ("kills", 0, 2, 2, 1)]


def test_late_content_adds_late_rounds_and_retried_downloads(run):
    retry_responses = make_crawl_responses({"m1": b""}, NEXT_DAY)
    responses = [
        *make_crawl_responses({"m1": b""}),
        retry_responses[0] | {"status": 503},
        retry_responses[0],
    ]
    kills = [{"tick": 1}, {"tick": 2, "round_num": 5}, {"tick": None}]
    kills += [{"tick": tick, "file_path": REDELIVERED_PATH} for tick in (2, 3)]
    report = run("ingest_late_content", web_responses=responses, raw_kills=kills)
    assert len(report) == 16
    nonzero_rows = [row for row in report if any(row[2:])]
    assert nonzero_rows == [(DAY, "kills", 1, 1), (NEXT_DAY, "kills", 0, 1)]


def test_catch_up_plan_lists_missing_and_unfinished_dates(run):
    attempts = [
        {
            "execution_date": datetime(2022, 1, day, 1),
            "task_id": task,
            "task_state": state,
        }
        for day, task, state in [
            (1, "clean_up", "success"),
            (1, "clean_up", "failed"),
            (3, "save_to_db", "success"),
            (3, "clean_up", "running"),
        ]
    ]
    assert run("catch_up_plan", task_attempts=attempts) == [
        (SITE, date(2022, 1, 2), "never_run", 0, make_index_url(date(2022, 1, 2))),
        (SITE, date(2022, 1, 3), "unfinished", 2, make_index_url(date(2022, 1, 3))),
    ]


def test_crawl_funnel_picks_first_failure_by_stage_not_match_order(run):
    newer_responses = [
        {"url": f"{SITE}/demo/a", "status": 404},
        {"url": f"{SITE}/match/b", "html": "no recording"},
        {"url": f"{SITE}/stats/c", "status": 500},
    ]
    funnel = run(
        "crawl_funnel",
        web_responses=make_crawl_responses(dict.fromkeys("abcd", b""))
        + newer_responses,
    )
    assert funnel == [(SITE, DAY, 4, 3, 2, 1, 2, "retrieve_match_more_info", 3)]


def test_refetch_queue_counts_failures_since_last_success(run):
    fetch_log = [
        ("a", 500),
        ("b", None),
        ("a", 200),
        ("a", 429),
        ("c", 500),
        ("a", 503),
        ("c", 200),
    ]
    responses = [
        {"url": url, "status": status, "fetched_at": datetime(2022, 1, 6, hour)}
        for hour, (url, status) in enumerate(fetch_log)
    ]
    columns = "queue_pos", "n_failures", "failing_since", "ever_good", "message"
    assert run("refetch_queue", *columns, web_responses=responses) == [
        (1, 1, datetime(2022, 1, 6, 1), False, "Error None for b"),
        (2, 2, datetime(2022, 1, 6, 3), True, "Error 503 for a"),
    ]


def test_pacing_audit_flags_requests_under_five_seconds_apart_even_across_midnight(run):
    responses = [
        {
            "url": "a",
            "status": status,
            "fetched_at": datetime(2022, 1, 6) + timedelta(seconds=offset),
        }
        for offset, status in [(-2, 200), (2, 429), (7, 429), (7, 200), (60, 200)]
    ]
    report = run("fetch_pacing_audit", web_responses=responses)
    assert report == [(SITE, DAY, 1, 0, 0, 0), (SITE, NEXT_DAY, 4, 2, 2, 1)]


def test_delivery_audit_reports_each_delivery_state(run):
    files = [
        "m1.rar",
        "m1/a.dem",
        "m3.rar",
        "m4.rar",
        "m4/a.dem",
        "m5/a.dem",
        "m6.rar",
        "m6/a.dem",
    ]
    states = run(
        "delivery_audit",
        "match_folder",
        "delivery_state",
        web_responses=make_crawl_responses(
            {f"m{match_num}": b"" for match_num in range(1, 5)}
        ),
        landed_files=[{"file_path": f"/landing/{DAY}/{name}"} for name in files],
        raw_rounds=[{}, {"file_path": f"/landing/{DAY}/m6/a.dem"}],
    )
    expected = "complete not_landed not_unpacked not_parsed no_archive untraced"
    assert [state for _, state in states] == expected.split()


def test_key_audits_distinguish_duplicates_from_key_collisions(run):
    kills = [{"tick": 1, "victim_steam_id": "a", "file_path": REDELIVERED_PATH}]
    kills += [{"tick": 1, "victim_steam_id": "a", "row_num": 7}] * 2
    kills += [
        {"tick": 1, "victim_steam_id": "b"},
        {"tick": None},
        {"tick": None},
        {"tick": 2},
    ]
    conflicts = run("key_conflict_report", raw_kills=kills)
    assert conflicts == [("kills", "m1", 1, "kiln", "", 2, 2, RECORDING_PATH, 3)]
    assert run("key_loss_audit", raw_kills=kills) == [("kills", 6, 2, 4, 5, 0.2)]


def test_kill_context_uses_latest_frame_in_preceding_two_seconds(run):
    frames = [
        ("v", 199, 50),
        ("v", 199, 40),
        ("v", 200, 0),
        ("a", 72, 90),
        ("a", 10, 100),
    ]
    duel = {"victim_steam_id": "v", "attacker_steam_id": "a"}
    context = run(
        "kill_context",
        *("tick", "victim_frame_tick", "victim_hp", "attacker_hp"),
        raw_kills=[duel | {"tick": tick} for tick in (200, 201)],
        raw_player_frames=[
            dict(zip(("steam_id", "tick", "hp"), frame)) for frame in frames
        ],
    )
    assert context == [(200, 199, 40, 90), (201, 200, 0, None)]


def test_flash_conversion_window_is_inclusive_and_uncapped(run):
    flash_by_player = {
        "on": (100, 0.0),
        "edge": (2000, 2.0),
        "late": (100, 1.0),
        "far": (100, 1e6),
    }
    death_ticks = {
        "on": 100,
        "edge": 2128,
        "late": 165,
        "far": 5_000_000,
        "dead": 99,
        "mate": 100,
    }
    flashes = [
        {
            "attacker_steam_id": "a",
            "attacker_side": "T",
            "player_steam_id": player,
            "tick": tick,
        }
        | {"player_side": "T" if player == "mate" else "CT", "flash_duration": seconds}
        for player in death_ticks
        for tick, seconds in [flash_by_player.get(player, (100, 1.0))]
    ]
    kills = [
        {"victim_steam_id": player, "tick": tick}
        for player, tick in death_ticks.items()
    ]
    flashes.append(flashes[0] | {"flash_duration": math.nan})
    inputs = {"raw_flashes": flashes, "raw_kills": kills}
    assert run("flash_conversions", **inputs) == [("a", 5, 1, 1e6 + 4, 3, 0.6)]


def test_damage_is_attributed_to_latest_active_grenade(run):
    grenades = [
        {"thrower_steam_id": "a", "grenade_type": "Fire Grenade"}
        | {"throw_tick": throw_tick, "destroy_tick": destroy_tick}
        for throw_tick, destroy_tick in [(10, None), (20, 30), (90, 95)]
    ]
    hits = [
        {
            "attacker_steam_id": "a",
            "weapon": "Fire Grenade",
            "victim_steam_id": "v",
            "tick": tick,
        }
        | {"hp_damage_taken": tick, "is_friendly_fire": tick == 31}
        for tick in (9, 15, 20, 30, 31)
    ]
    columns = "row_num", "n_hits", "n_victims", "enemy_damage", "team_damage"
    attributed_damage = run(
        "grenade_damage", *columns, raw_grenades=grenades, raw_damages=hits
    )
    assert attributed_damage == [(0, 2, 1, 15, 31), (1, 2, 1, 50, 0), (2, 0, 0, 0, 0)]


def test_match_winner_is_decided_by_maps_not_rounds(run):
    winners_by_map = {
        "a": ["Owls"],
        "b": ["Owls"],
        "c": ["Bats"] * 5,
        "d": ["Owls", "Bats"],
    }
    rounds = [
        row
        for name, winners in winners_by_map.items()
        for row in make_rounds(f"/x/{DAY}/m1/{name}", *winners)
    ]
    columns = "team", "rounds_won", "maps_played", "maps_won", "is_winner"
    results = run("match_results", *columns, raw_rounds=rounds)
    assert results == [("Bats", 6, 4, 1, False), ("Owls", 3, 4, 2, True)]


def test_teams_are_ranked_on_all_dates_but_listed_only_within_date_window(run):
    in_window_path = "/landing/2022-01-08/m2/a.dem"
    rounds = make_rounds(RECORDING_PATH, "Owls", "Owls", "Owls") + make_rounds(
        in_window_path, "Bats", "Bats"
    )
    assert run("top_ranked_matches", raw_rounds=rounds) == [
        (in_window_path, "2022-01-08", "Owls", 1, 2, 2)
    ]


def test_buy_matchups_compare_team_and_overall_win_rates(run):
    equipment_values = [(20000, 4999), (20000, 0), (0, 30000)]
    rounds = [
        row | {"ct_freeze_time_end_eq_val": ct, "t_freeze_time_end_eq_val": t}
        for row, (ct, t) in zip(
            make_rounds(RECORDING_PATH, "Owls", "Bats", "Bats"), equipment_values
        )
    ]
    columns = "team", "own_buy", "win_rate", "overall_win_rate"
    assert run("buy_matchups", *columns, raw_rounds=rounds) == [
        ("Bats", "eco", 0.5, 1 / 3),
        ("Bats", "full_buy", 1.0, 2 / 3),
        ("Owls", "eco", 0.0, 1 / 3),
        ("Owls", "full_buy", 0.5, 2 / 3),
    ]


def test_side_balance_starts_weeks_on_monday_and_includes_all_totals(run):
    rounds = make_rounds("/landing/2022-01-09/m1/a.dem", "Owls", "Bats", "Bats")
    rounds += make_rounds("/landing/2022-01-10/m2/a.dem", "Owls")
    weeks = [(date(2022, 1, 3), 3, 1), (date(2022, 1, 10), 1, 1)]
    columns = "scope", "week_start", "n_rounds", "n_ct_wins"
    assert run("map_side_balance", *columns, raw_rounds=rounds) == [
        ("all", None, 4, 2),
        ("map", None, 4, 2),
        *((scope, *week) for scope in ("map_week", "week") for week in weeks),
    ]


def test_team_form_uses_rolling_seven_day_window_and_ranks_ties_equally(run):
    winner_by_day = {1: "Owls", 7: "Bats", 8: "Bats"}
    rounds = [
        row
        for day, winner in winner_by_day.items()
        for row in make_rounds(f"/x/2022-01-0{day}/m/a.dem", winner)
    ]
    columns = "team", "ds", "rounds_7d", "win_rate_7d", "days_since_last", "day_rank"
    assert [row[2:] for row in run("team_form", *columns, raw_rounds=rounds)] == [
        *[(1, 0.0, None, 2), (2, 0.5, 6, 1), (2, 1.0, 1, 1)],
        *[(1, 1.0, None, 1), (2, 0.5, 6, 1), (2, 0.0, 1, 2)],
    ]
