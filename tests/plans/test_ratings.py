"""Tests that compare ratings and shortest paths with reference implementations."""

from collections import Counter
from datetime import date

import pytest

from replaylake.game_sql import DS, KILLS, PLAYED_ROUNDS
from replaylake.operators import iterative
from replaylake.plans.models import networks, networks_sql, ratings
from tests import textbook
from tests.builders import make_input_df
from tests.compare import assert_same_rows, query, collect_sorted_rows

RESULTS = f"(FROM {PLAYED_ROUNDS} WHERE winning_team != losing_team)"


@pytest.fixture(params=[iterative.ROWS_PER_TASK, 5], ids=["whole nodes", "split hubs"])
def any_task_size(request, monkeypatch):
    monkeypatch.setattr(iterative, "ROWS_PER_TASK", request.param)


def assert_maximum_likelihood(fitted_rows, results):
    """Assert that each team's expected wins equal its observed wins, including prior pseudo-counts."""
    strengths = {team: strength for team, _, _, strength in fitted_rows}
    expected_wins = Counter(
        {team: 10 * strength / (strength + 1) for team, strength in strengths.items()}
    )
    for pair in results:
        for team in pair:
            expected_wins[team] += strengths[team] / sum(
                strengths[name] for name in pair
            )
    wins, losses = (Counter(teams) for teams in zip(*results))
    assert [row[:3] for row in fitted_rows] == sorted(
        (t, wins[t], losses[t]) for t in wins + losses
    )
    assert expected_wins == pytest.approx(
        {team: wins[team] + 5 for team in strengths}, rel=1e-7
    )


def test_team_strength_reaches_maximum_likelihood_on_dirty_data(
    spark, rough_dir, any_task_size
):
    results = query(rough_dir, f"SELECT winning_team, losing_team FROM {RESULTS}")
    assert_maximum_likelihood(
        collect_sorted_rows(ratings.team_strength(spark, rough_dir)), results
    )


def test_bradley_terry_converges_with_unbeaten_team_and_skewed_matchups(spark):
    results = (
        [("a", "b")] * 3000
        + [("b", "a")] * 1000
        + [("unbeaten", "a")] * 200
        + [("c", "d")]
    )
    rounds = [
        {"round_num": round_num, "winning_team": winner, "losing_team": loser}
        for round_num, (winner, loser) in enumerate(results)
    ]
    strengths_df = ratings.fit_bradley_terry(make_input_df(spark, "raw_rounds", rounds))
    assert_maximum_likelihood(collect_sorted_rows(strengths_df), results)


def test_elo_matches_single_node_reference(spark, rough_dir):
    games = query(
        rough_dir,
        f"""SELECT {DS}::DATE, team, opponent, (sign(sum(lead)) + 1) / 2 FROM (
                SELECT file_path, unnest([winning_team, losing_team]) AS team,
                       unnest([losing_team, winning_team]) AS opponent, unnest([1, -1]) AS lead
                FROM {RESULTS})
            GROUP BY file_path, team, opponent""",
    )
    assert_same_rows(
        collect_sorted_rows(ratings.team_elo(spark, rough_dir)),
        textbook.elo_history(games),
    )


def test_incremental_elo_recomputes_only_affected_dates_and_teams(
    spark, warehouse, monkeypatch
):
    original_rate_day = ratings._rate_day
    calls = []
    results = []

    def spy_rate_day(games_df, prior_ratings_df):
        calls.append((games_df.count(), prior_ratings_df.count()))
        return original_rate_day(games_df, prior_ratings_df)

    def run_incremental_elo(*new_results):
        results.extend(new_results)
        calls.clear()
        rounds = [
            {
                "file_path": f"/x/2022-01-0{day}/m/{i}.dem",
                "winning_team": winner,
                "losing_team": loser,
            }
            for i, (day, winner, loser) in enumerate(results)
        ]
        games = [
            (date(2022, 1, day), *game)
            for day, winner, loser in results
            for game in ((winner, loser, 1), (loser, winner, 0))
        ]
        history = ratings.compute_elo_history(
            make_input_df(spark, "raw_rounds", rounds), warehouse
        )
        assert_same_rows(collect_sorted_rows(history), textbook.elo_history(games))
        return calls

    monkeypatch.setattr(ratings, "_rate_day", spy_rate_day)
    assert run_incremental_elo(
        *((1, "a", f"idle{i}") for i in range(50)), (2, "b", "a")
    ) == [(100, 0), (2, 1)]
    assert run_incremental_elo((3, "a", "idle0")) == [(2, 2)]
    assert run_incremental_elo((2, "c", "a")) == [(4, 1), (2, 2)]


def test_duel_rank_matches_reference_pagerank(spark, rough_dir, any_task_size):
    duels = query(
        rough_dir,
        f"""SELECT victim_steam_id, attacker_steam_id, 1 FROM {KILLS}
            WHERE attacker_side != victim_side AND attacker_steam_id != victim_steam_id
              AND attacker_steam_id != '0' AND victim_steam_id != '0'""",
    )
    deaths, kills, _ = (Counter(column) for column in zip(*duels))
    expected = [
        (player, kills[player], deaths[player], score)
        for player, score in textbook.page_rank(duels, 0.85).items()
    ]
    assert_same_rows(
        collect_sorted_rows(ratings.duel_rank(spark, rough_dir)),
        expected,
        tolerance=1e-7,
    )


def test_rotation_times_match_shortest_paths_over_median_travel_times(spark, rough_dir):
    expected = textbook.compute_shortest_paths(
        query(rough_dir, networks_sql.PLACE_LINKS)
    )
    assert expected
    assert_same_rows(
        collect_sorted_rows(networks.rotation_times(spark, rough_dir)), expected
    )
