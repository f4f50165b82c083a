"""Tests that evaluate models using holdout dates, brute-force baselines and synthetic patterns."""

import math
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from replaylake.game_sql import DECIDED_ROUNDS, DS, KILLS
from replaylake.plans.analytics.situations_sql import ROUND_STATES
from replaylake.plans.models import (
    anomalies,
    places,
    scouting,
    tactics,
    win_probability,
)
from tests import textbook
from tests.builders import make_input_df, write_inputs
from tests.compare import assert_same_rows, query, collect_sorted_rows

HOLDOUT_FILTER = f"{DS} >= '2022-01-25'"
HUMAN_KILLS = (
    f"(FROM {KILLS} WHERE attacker_steam_id != '0' AND attacker_side != victim_side)"
)

OPPOSING_SIDES = {"attacker_side": "T", "victim_side": "CT"}

WIN_MODELS = [
    (win_probability.round_win_model, DECIDED_ROUNDS, 0.9),
    (win_probability.live_win_probability, ROUND_STATES, 0.75),
]


@pytest.mark.parametrize(
    ("job", "examples", "bound"), WIN_MODELS, ids=["start", "live"]
)
class TestWinProbability:
    def test_brier_score_beats_base_rate_on_holdout(
        self, spark, warehouse, large_dir, job, examples, bound
    ):
        base_rate_sql = f"SELECT avg((winning_side = 'CT')::INT) FROM {examples} WHERE NOT {HOLDOUT_FILTER}"
        ((base_rate,),) = query(large_dir, base_rate_sql)
        predictions = job(spark, large_dir, warehouse.root)
        labels, probabilities = np.array(
            collect_sorted_rows(predictions, "ct_won", "p_ct_win")
        ).T
        assert np.mean((probabilities - labels) ** 2) <= bound * np.mean(
            (base_rate - labels) ** 2
        )
        assert list(Path(warehouse.root).glob("models/*/*/metadata"))

    def test_scores_all_holdout_examples_despite_missing_values(
        self, spark, rough_dir, job, examples, bound
    ):
        scored_df = (
            job(spark, rough_dir).where("p_ct_win BETWEEN 0 AND 1").drop("p_ct_win")
        )
        holdout_sql = f"(SELECT *, winning_side = 'CT' AS ct_won FROM {examples} WHERE {HOLDOUT_FILTER})"
        expected = query(
            rough_dir, f"SELECT {', '.join(scored_df.columns)} FROM {holdout_sql}"
        )
        assert_same_rows(collect_sorted_rows(scored_df), expected)


def test_place_name_accuracy_on_holdout(spark, large_dir):
    well_sampled_maps = query(
        large_dir,
        f"""SELECT map_name FROM raw_player_frames WHERE last_place_name != '' AND NOT {HOLDOUT_FILTER}
            GROUP BY map_name HAVING count(*) >= 10000""",
    )
    predictions = (
        places.fill_place_names(spark, large_dir)
        .toPandas()
        .dropna(subset="known_place")
    )
    predictions = predictions[
        predictions.map_name.isin([name for name, in well_sampled_maps])
    ]
    assert (predictions.known_place == predictions.predicted_place).mean() >= 0.9


def test_place_names_come_from_training_rows_of_the_same_map(spark, tmp_path):
    holdout_path = "/landing/2022-01-25/m2/a.dem"
    frames = [
        {"x": 0.0, "last_place_name": "Yard"},
        {"x": 1.0, "last_place_name": "Yard"},
        {"x": 0.0, "z": 300.0, "last_place_name": "Roof"},
        {"x": 40.0, "z": 290.0, "last_place_name": ""},
        {"x": -1e300},
        {"x": 2.0, "last_place_name": "Leak", "file_path": holdout_path},
        {"x": 0.0, "map_name": "unseen"},
        {"x": math.nan},
    ]
    data_dir = write_inputs(
        tmp_path, raw_player_frames=[{"y": 0.0, "z": 0.0} | f for f in frames]
    )
    predictions = places.fill_place_names(spark, data_dir)
    assert collect_sorted_rows(
        predictions, "row_num", "known_place", "predicted_place"
    ) == [
        (3, None, "Roof"),
        (4, None, "Yard"),
        (5, "Leak", "Yard"),
        (6, None, None),
    ]


@pytest.fixture
def many_weapons_dir(tmp_path):
    rng = random.Random(15)
    kills = [
        {"attacker_steam_id": str(player), "weapon": f"weapon {rng.randrange(1000)}"}
        | dict(zip(("attacker_side", "victim_side"), rng.sample(["CT", "T"], 2)))
        for player in range(1, 401)
        for _ in range(25)
    ]
    return write_inputs(tmp_path, raw_kills=kills)


@pytest.mark.parametrize("data", ["rough_dir", "large_dir", "many_weapons_dir"])
def test_similar_players_against_brute_force_cosine_similarity(spark, request, data):
    data_dir = request.getfixturevalue(data)
    feature_expr = "weapon || '/' || attacker_side AS habit"
    kills_sql = f"SELECT attacker_steam_id, {feature_expr} FROM {HUMAN_KILLS} WHERE weapon IS NOT NULL"
    kills = query(data_dir, kills_sql)
    profiles = pd.crosstab(*map(pd.Series, zip(*kills)))
    profiles = profiles[profiles.sum(axis=1) >= 10]
    profiles = profiles.div(np.linalg.norm(profiles, axis=1), axis=0)
    similarities = profiles @ profiles.T

    neighbours = collect_sorted_rows(scouting.similar_players(spark, data_dir))
    assert [row[:2] for row in neighbours] == [
        (p, n) for p in profiles.index for n in range(1, 6)
    ]
    assert all(
        a != b and abs(similarities.at[a, b] - cosine) < 1e-9
        for a, _, b, cosine in neighbours
    )
    top5_thresholds = dict(zip(similarities.index, np.sort(similarities)[:, -6]))
    assert (
        np.mean([cosine >= top5_thresholds[a] - 1e-9 for a, _, _, cosine in neighbours])
        >= 0.95
    )


def test_player_style_clustering_cost_is_close_to_reference_kmeans(spark, rough_dir):
    players = scouting.player_style_clusters(spark, rough_dir).toPandas()
    predicates = (
        "is_first_kill",
        "is_headshot",
        "weapon = 'Heron LR'",
        "weapon_class = 'Pistols'",
    )
    rate_exprs = ", ".join(
        f"count(*) FILTER ({predicate}) / n" for predicate in predicates
    )
    profiles_sql = f"SELECT attacker_steam_id, count(*) AS n, {rate_exprs} FROM {HUMAN_KILLS} GROUP BY 1"
    assert_same_rows(
        players.values[:, :-1], query(rough_dir, f"{profiles_sql} HAVING n >= 10")
    )

    features = players[list(scouting.STYLE_FEATURES)]
    features = features / features.std(ddof=0)
    cost = (
        (features - features.groupby(players.style_no).transform("mean")) ** 2
    ).values.sum()
    assert set(players.style_no) == {1, 2, 3, 4}
    assert cost <= 1.15 * textbook.compute_best_kmeans_cost(features.values, 4)


def test_grenade_spot_clustering_cost_is_close_to_reference_kmeans(spark, rough_dir):
    throws = query(
        rough_dir,
        """SELECT DISTINCT file_path, row_num, grenade_x, grenade_y FROM raw_grenades
           WHERE map_name || grenade_type IS NOT NULL AND isfinite(grenade_x + grenade_y)""",
    )
    assignments = tactics.grenade_spot_clusters(spark, rough_dir).toPandas()
    assert len(assignments) == len(throws) and set(assignments.spot_no) == {
        1,
        2,
        3,
        4,
        5,
    }
    assignments = assignments.merge(
        pd.DataFrame(throws, columns=["file_path", "row_num", "x", "y"])
    )

    cost = reference_cost = 0
    for _, group in assignments.groupby(["map_name", "grenade_type"]):
        points = group[["x", "y"]].values
        centroids = group[["centre_x", "centre_y"]].values
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert squared_distances.diagonal() == pytest.approx(
            squared_distances.min(axis=1)
        )
        cost = cost + squared_distances.trace()
        reference_cost = reference_cost + textbook.compute_best_kmeans_cost(points, 5)
    assert cost <= 1.15 * reference_cost


def make_duel(player, round_num, delay_ticks):
    """Return two frames, with ``player`` spotting an enemy in the second, and a hit ``delay_ticks`` later."""
    enemy = {"round_num": round_num, "steam_id": f"9{player}"}
    frames = [
        enemy | {"tick": 9000 - 32},
        enemy | {"tick": 9000, "spotters": f"[{player}]"},
    ]
    hit = {
        "attacker_steam_id": player,
        "victim_steam_id": f"9{player}",
        "tick": 9000 + delay_ticks,
    }
    return frames, hit | OPPOSING_SIDES | {"round_num": round_num, "weapon": "pistol"}


def test_flags_injected_cheater_per_signal_but_not_small_sample_outlier(
    spark, tmp_path
):
    rng = random.Random(16)
    cheaters = dict(zip(("101", "102", "103", "104"), anomalies.SIGNALS))
    shots, hits, kills, frames = [], [], [], []
    for player in map(str, range(100, 135)):
        rates = {signal: rng.uniform(0.25, 0.35) for signal in anomalies.SIGNALS}
        rates = (
            dict.fromkeys(rates, 1)
            if player == "100"
            else rates | {cheaters.get(player): 0.9}
        )
        for tick in range(4 if player == "100" else 200):
            outcomes = {signal: rng.random() < rate for signal, rate in rates.items()}
            shot = {"attacker_steam_id": player, "weapon": "rifle", "tick": tick}
            shots.append({"player_steam_id": player, "weapon": "rifle", "tick": tick})
            hits += [
                shot | {"hit_group": "Head" if outcomes["head_hit"] else "Chest"}
            ] * outcomes["hit"]
            if tick < 60:
                kills.append(
                    shot | OPPOSING_SIDES | {"thru_smoke": outcomes["unseen_kill"]}
                )
                duel_frames, hit = make_duel(
                    player, tick, 2 if outcomes["instant_reaction"] else 40
                )
                frames += duel_frames
                hits.append(hit)
    inputs = {
        "raw_weapon_fires": shots,
        "raw_damages": hits,
        "raw_player_frames": frames,
    }
    scored_df = anomalies.aim_anomalies(
        spark, write_inputs(tmp_path, raw_kills=kills, **inputs)
    )
    assert (
        dict(
            collect_sorted_rows(
                scored_df.where("flagged"), "steam_id", "strongest_signal"
            )
        )
        == cheaters
    )


def test_reaction_time_starts_at_frame_midpoint_and_excludes_hits_before_sighting(
    spark,
):
    duels = [
        make_duel("1", round_num, delay)
        for round_num, delay in enumerate([-500, -1, 0, 30, 5])
    ]
    frames = [frame for duel_frames, _ in duels[:-1] for frame in duel_frames] + duels[
        -1
    ][0][1:]
    reactions = anomalies.compute_reaction_times(
        make_input_df(spark, "raw_damages", [hit for _, hit in duels]),
        make_input_df(spark, "raw_player_frames", frames),
    )
    assert collect_sorted_rows(reactions, "round_num", "reaction_ticks") == [
        (2, 16),
        (3, 46),
    ]


def test_aim_anomaly_false_positive_rate_is_low(spark, rough_dir):
    players = anomalies.aim_anomalies(spark, rough_dir).toPandas()
    assert players.steam_id.is_unique and players.flagged.mean() < 0.05
    for signal in anomalies.SIGNALS:
        rates = players[f"{signal}_rate"].dropna()
        assert len(rates) and rates.between(0, 1).all()


def test_two_attack_patterns_form_two_clusters(spark, tmp_path):
    attacks = [("A", 2000.0, 3.0, "T")] * 3 + [("B", -2000.0, 20.0, "CT")]
    rounds, frames, grenades = [], [], []
    for round_num, (site, target_x, throw_seconds, winner) in enumerate(attacks, 1):
        rounds.append(
            {"round_num": round_num, "t_team": "Owls", "winning_side": winner}
        )
        grenades.append(
            {
                "round_num": round_num,
                "thrower_side": "T",
                "throw_seconds": throw_seconds,
            }
        )
        attacker = {
            "round_num": round_num,
            "side": "T",
            "is_alive": True,
            "last_place_name": site,
        }
        frames += [
            attacker
            | {"seconds": seconds, "x": target_x * seconds / 20, "y": 50.0 * player}
            for seconds in (0.0, 10.0, 20.0, math.nan)
            for player in range(5)
        ]
    data_dir = write_inputs(
        tmp_path, raw_rounds=rounds, raw_player_frames=frames, raw_grenades=grenades
    )
    clusters = tactics.round_tactic_clusters(spark, data_dir)
    columns = "target_place", "first_grenade_seconds", "usage_share", "win_rate"
    assert collect_sorted_rows(clusters, *columns) == [
        ("A", 3.0, 0.75, 1.0),
        ("B", 20.0, 0.25, 0.0),
    ]


def test_separates_attacks_with_same_centroid_or_only_late_round_differences(
    spark, tmp_path
):
    # Each value is (y positions of the five players, push time, grenade throw time).
    attacks = {
        "flanks": ((-1000, 0, 0, 0, 1000), 40, 30),
        "lurk": ((-1265, 316, 316, 316, 317), 40, 30),
        "late push": ((-1000, 0, 0, 0, 1000), 70, 30),
        "late grenade": ((-1000, 0, 0, 0, 1000), 40, 70),
    }
    rounds, frames, grenades = [], [], []
    for round_num, team in enumerate([*attacks] * 3):
        y_positions, push_seconds, throw_seconds = attacks[team]
        rounds.append({"round_num": round_num, "t_team": team, "winning_side": "T"})
        grenades.append(
            {
                "round_num": round_num,
                "thrower_side": "T",
                "throw_seconds": throw_seconds,
            }
        )
        frames += [
            {"round_num": round_num, "side": "T", "is_alive": True, "seconds": seconds}
            | {"x": 2000 * (seconds >= push_seconds) + 3 * round_num, "y": y}
            for seconds in range(0, 81, 5)
            for y in y_positions
        ]
    inputs = {
        "raw_rounds": rounds,
        "raw_player_frames": frames,
        "raw_grenades": grenades,
    }
    clusters = tactics.round_tactic_clusters(spark, write_inputs(tmp_path, **inputs))
    assert collect_sorted_rows(clusters, "setup_no", "usage_share") == [
        (i, 1.0) for i in range(1, 5)
    ]


def test_usage_shares_sum_to_one_per_team_and_map_on_dirty_data(spark, rough_dir):
    clusters = tactics.round_tactic_clusters(spark, rough_dir).toPandas()
    assert len(clusters) and clusters.setup_no.between(1, tactics.N_SETUPS).all()
    assert np.allclose(clusters.groupby(["team", "map_name"]).usage_share.sum(), 1)
