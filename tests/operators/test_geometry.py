"""Tests for nearest-neighbour search against brute force, and k-means against known clusters."""

import math

import numpy as np
import pytest

from replaylake.operators.kmeans import cluster
from replaylake.operators.neighbours import nearest_by_cosine
from replaylake.operators.spatial import with_nearest_distance
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows


def test_nearest_distances_are_exact_in_small_and_large_groups(spark):
    rng = np.random.default_rng(9)
    large_group = np.vstack(
        [rng.normal(0, stddev, (60, 2)) for stddev in (0.01, 30, 1e6)]
    ).tolist()
    points_by_group = {
        "alone": [(0.0, 0.0)],
        "stacked": [(1.0, 1.0), (1.0, 1.0), (4.0, 5.0)],
        "crowd": [*large_group, large_group[0]],
        "heap": [(2.0, 2.0)] * 40,
    }
    rows = [
        (group, x, y) for group, points in points_by_group.items() for x, y in points
    ]
    expected = [
        (
            group,
            *point,
            min(math.dist(point, other) for other in points[:i] + points[i + 1 :]),
        )
        for group, points in points_by_group.items()
        for i, point in enumerate(points)
        if len(points) > 1
    ]
    positions_df = make_df(spark, "squad string, x double, y double", rows)
    result = with_nearest_distance(positions_df, ["squad"])
    assert_same_rows(
        collect_sorted_rows(result, "squad", "x", "y", "distance"), expected
    )


def test_kmeans_recovers_known_clusters_per_group(spark):
    rng = np.random.default_rng(10)
    centroids = np.array([[0, 0], [0, 100], [500, 0]])
    large_group = [
        ("big", (centroids[label] + rng.normal(0, 3, 2)).tolist(), int(label) + 1)
        for label in rng.choice(3, 3000, p=[0.9, 0.09, 0.01])
    ]
    small_group = [
        ("few", [1.0, 1.0], 1),
        ("few", [1.0, 1.0], 1),
        ("few", [1e200, 0.0], 2),
    ]
    points_df = make_df(
        spark,
        "name string, features array<double>, planted int",
        large_group + small_group,
    )
    assignments = set(
        collect_sorted_rows(
            cluster(points_df, ["name"], 3), "name", "planted", "cluster_no"
        )
    )
    assert (
        len(assignments)
        == len({(name, cluster_no) for name, _, cluster_no in assignments})
        == 5
    )


@pytest.mark.parametrize("n_vectors", [1, 3, 1500])
def test_nearest_by_cosine_has_high_recall_with_duplicate_vectors(spark, n_vectors):
    vectors = np.random.default_rng(11).random((n_vectors, 8)) ** 3
    vectors[: n_vectors // 3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(i), [*range(8)], vector) for i, vector in enumerate(vectors.tolist())]
    vectors_df = make_df(
        spark, "id string, axes array<bigint>, weights array<double>", rows
    )
    neighbours = collect_sorted_rows(nearest_by_cosine(vectors_df, 5, tile=300))

    k = min(5, n_vectors - 1)
    cosines = vectors @ vectors.T - 2 * np.eye(n_vectors)
    assert len(neighbours) == len({row[:2] for row in neighbours}) == k * n_vectors
    assert all(
        cosine == pytest.approx(cosines[int(a), int(b)]) for a, b, cosine in neighbours
    )
    kth_best = np.sort(cosines)[:, -k]
    assert sum(
        cosine >= kth_best[int(a)] - 1e-9 for a, _, cosine in neighbours
    ) >= 0.95 * len(neighbours)
