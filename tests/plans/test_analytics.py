"""Tests for analytics queries against hand-computed results for one short match."""

import pytest

from replaylake.plans.analytics.players import (
    summarize_opening_duels,
    compute_kast,
    build_scoreboard,
)
from replaylake.plans.analytics.situations import find_clutches, compute_kill_impact
from replaylake.plans.analytics.weapons import sessionize_bursts
from tests.builders import make_input_df
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def kills(spark):
    """Return kill events in which T1 kills CT1 to CT4, then CT5 kills T1 and T2."""
    duels = [("T1", f"CT{n}") for n in (1, 2, 3, 4)] + [("CT5", "T1"), ("CT5", "T2")]
    rows = [
        {
            "attacker_steam_id": attacker,
            "attacker_side": attacker[:-1],
            "victim_steam_id": victim,
            "victim_side": victim[:-1],
            "weapon": "rifle",
            "seconds": 2.0 * i,
            "tick": 128 * i,
        }
        for i, (attacker, victim) in enumerate(duels)
    ]
    return make_input_df(spark, "raw_kills", rows)


@pytest.fixture(scope="module")
def rounds(spark):
    """Return two records for a restarted round: the aborted attempt and the CT win."""
    return make_input_df(spark, "raw_rounds", [{}, {"winning_side": "CT"}])


def test_detects_1v5_clutch_win(kills, rounds):
    clutches_df = find_clutches(kills.union(kills), rounds).drop(
        "file_path", "round_num"
    )
    assert collect_sorted_rows(clutches_df) == [("CT", 384, 5, 2, True, True)]


def test_kast_counts_trades_only_within_trade_window(kills):
    kast_rates = dict(collect_sorted_rows(compute_kast(kills), "steam_id", "kast_rate"))
    assert kast_rates == {
        "CT1": 0,
        "CT2": 0,
        "CT3": 0,
        "CT4": 1,
        "CT5": 1,
        "T1": 1,
        "T2": 0,
    }


def test_opening_duel_wins_are_counted_separately_from_round_wins(kills, rounds):
    assert collect_sorted_rows(summarize_opening_duels(kills, rounds)) == [
        ("CT1", "CT", 0, 1, 0.0, 0, 1),
        ("T1", "T", 1, 0, 1.0, 0, 0),
    ]


def test_multi_kill_rounds_exclude_kills_with_null_round(spark, kills, rounds):
    null_round_kills_df = kills.selectExpr(
        "* EXCEPT (round_num, row_num)",
        "int(NULL) AS round_num",
        "row_num + 10 AS row_num",
    )
    scoreboard_df = build_scoreboard(
        kills.unionByName(null_round_kills_df),
        make_input_df(spark, "raw_damages", []),
        rounds,
    )
    assert collect_sorted_rows(
        scoreboard_df.filter("steam_id = 'T1'"), "kills", "multi_kill_rounds"
    ) == [(8, 1)]


def test_kill_impact_is_change_in_smoothed_win_rate(spark, kills, rounds):
    # CT won from every observed state, so each has a smoothed CT win rate of 2/3, up from the initial 1/2.
    impact_df = compute_kill_impact(
        kills, make_input_df(spark, "raw_bomb_events", []), rounds
    )
    nonzero_impact_df = impact_df.filter("rounds_gained != 0 OR rounds_lost != 0")
    assert_same_rows(
        collect_sorted_rows(nonzero_impact_df),
        [("CT1", 0, 1, 0.0, -1 / 6), ("T1", 4, 1, -1 / 6, 0.0)],
    )


def test_burst_ends_when_gap_exceeds_16_ticks(spark, kills):
    ticks = [0, 112, 128, 128, *range(145, 2200, 16)]
    shots = [
        {"player_steam_id": "T1", "weapon": "rifle", "tick": tick} for tick in ticks
    ]
    bursts_df = sessionize_bursts(
        make_input_df(spark, "raw_weapon_fires", shots), kills
    )
    assert collect_sorted_rows(
        bursts_df, "first_tick", "last_tick", "n_kills", "style"
    ) == [
        (0, 0, 1, "tap"),
        (112, 128, 1, "burst"),
        (145, 2193, 2, "spray"),
    ]
