"""Tests for distributed graph algorithms against in-memory reference implementations."""

import random

import numpy as np

from replaylake.operators import graphs
from replaylake.operators.graphs import (
    connected_components,
    count_neighbours,
    page_rank,
    shortest_paths,
)
from tests import textbook
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows


def test_page_rank_handles_sinks_sources_and_disconnected_cycles(spark):
    edges = [
        ("a", "b", 3),
        ("b", "a", 1),
        ("a", "sink", 1),
        ("c", "d", 5),
        ("d", "c", 1),
    ]
    edges += [(f"fan{i}", "a", 1) for i in range(30)]
    scores_df = page_rank(
        make_df(spark, "source string, target string, weight bigint", edges), 0.85
    )
    assert_same_rows(
        collect_sorted_rows(scores_df),
        textbook.page_rank(edges, 0.85).items(),
        tolerance=1e-7,
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = np.random.default_rng(12).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((350, leaf) for leaf in range(300, 350)),
        (999, 999),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in range(301, 351)
    ]
    assert (
        collect_sorted_rows(connected_components(make_df(spark, "a int, b int", edges)))
        == expected
    )


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark):
    rng = random.Random(13)
    edges = [("tie", 0, 1, 1), ("tie", 1, 2, 1), ("tie", 0, 2, 2)]
    edges += [("chain", node, node + 1, 2) for node in range(11)]
    pairs = {tuple(rng.sample(range(12), 2)) for _ in range(30)}
    edges += [("random", *pair, rng.randrange(4)) for pair in sorted(pairs)]
    edges_df = make_df(
        spark, "graph string, source int, target int, cost bigint", edges
    )
    assert_same_rows(
        collect_sorted_rows(shortest_paths(edges_df)),
        textbook.compute_shortest_paths(edges),
    )


def test_neighbour_counts_are_exact_for_hub_and_low_degree_members(spark):
    rng = random.Random(14)
    degrees = [1, 2, 2, 3, 3, 4, 5, 20, 25]
    nodes_by_member = {
        member: set(rng.sample(range(50), degree))
        for member, degree in enumerate(degrees)
    }
    memberships = [
        (node, member) for member, nodes in nodes_by_member.items() for node in nodes
    ]
    expected = {
        node: len(
            set().union(*(nodes for nodes in nodes_by_member.values() if node in nodes))
        )
        - 1
        for node, _ in memberships
    }
    counts_df = count_neighbours(
        make_df(spark, "node int, member int", memberships), hub_size=4
    )
    assert dict(collect_sorted_rows(counts_df)) == expected


def test_count_neighbours_avoids_pair_explosion_for_overlapping_hubs(
    spark, monkeypatch
):
    original_hub_meetings = graphs.hub_meetings
    pair_counts = []

    def spy_hub_meetings(paths_df):
        pair_counts.append(original_hub_meetings(paths_df).count())
        return original_hub_meetings(paths_df)

    monkeypatch.setattr(graphs, "hub_meetings", spy_hub_meetings)
    memberships = [
        (node, hub) for node in range(3000) for hub in (-1, -2 - node % 2, node // 5)
    ]
    counts_df = count_neighbours(
        make_df(spark, "node int, member int", memberships), hub_size=4
    )
    assert collect_sorted_rows(counts_df) == [(node, 2999) for node in range(3000)]
    assert pair_counts[0] < 3000
