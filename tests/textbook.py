"""Naive reference implementations of algorithms whose results cannot be expressed in SQL."""

import itertools
from collections import Counter, defaultdict

import numpy as np


def page_rank(edges: list[tuple], damping: float) -> dict:
    """Compute PageRank for ``(source, target, weight)`` edges by solving the linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(target), nodes.index(source)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return dict(zip(nodes, scores.tolist()))


def compute_shortest_paths(edges: list[tuple]) -> list[tuple]:
    """Run the Floyd-Warshall algorithm on ``(graph, source, target, cost)`` edges."""
    paths = []
    for graph in {edge[0] for edge in edges}:
        shortest = {
            (src, dst): (cost, 1) for name, src, dst, cost in edges if name == graph
        }
        nodes = {node for pair in shortest for node in pair}
        for via, src, dst in itertools.product(nodes, repeat=3):
            if (src, via) in shortest and (via, dst) in shortest:
                candidate = tuple(
                    x + y for x, y in zip(shortest[src, via], shortest[via, dst])
                )
                shortest[src, dst] = min(shortest.get((src, dst), candidate), candidate)
        paths += [
            (graph, src, dst, *path)
            for (src, dst), path in shortest.items()
            if src != dst
        ]
    return paths


def elo_history(games: list[tuple]) -> list[tuple]:
    """Compute daily Elo ratings from ``(date, team, opponent, score)`` rows, one per team per game."""
    ratings, history = defaultdict(lambda: 1500.0), []
    for day, daily_games in itertools.groupby(sorted(games), lambda game: game[0]):
        rating_deltas, game_counts = Counter(), Counter()
        for _, team, opponent, score in daily_games:
            expected = 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
            rating_deltas[team] += 32 * (score - expected)
            game_counts[team] += 1
        for team, delta in rating_deltas.items():
            history.append(
                (team, day, game_counts[team], ratings[team], ratings[team] + delta)
            )
            ratings[team] += delta
    return history


def compute_best_kmeans_cost(points: np.ndarray, k: int, restarts: int = 10) -> float:
    """Return the lowest sum of squared distances from Lloyd's algorithm over k-means++ restarts."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = points[[rng.integers(len(points))]]
        while (
            len(centroids) < k
            and (
                weights := _compute_squared_distances(points, centroids).min(axis=1)
            ).any()
        ):
            sampled_index = rng.choice(len(points), p=weights / weights.sum())
            centroids = np.vstack([centroids, points[sampled_index]])
        for _ in range(50):
            labels = _compute_squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(_compute_squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def _compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)
