"""Graph algorithms implemented as iterative joins and aggregations over an edge DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from replaylake.functions.sql import aliased_columns, sum_columns
from replaylake.operators.iterative import (
    MAX_PASSES,
    Edges,
    NotConverged,
    copy_to_session,
    fixed_point,
    move_to_sized_session,
    save_state,
)
from replaylake.operators.joins import lookup_join
from replaylake.runtime import materialize, materialize_with_metrics

HUB_SIZE = 16
_HOPS_PER_PASS = 4


def page_rank(edges: DataFrame, damping: float) -> DataFrame:
    """Run PageRank on ``source``, ``target``, ``weight`` edges and return ``id`` and ``score``.

    Dangling nodes distribute their score uniformly to all nodes. Since that only scales the
    solution, the iteration drops their contribution and the result is normalized at the end.
    """
    out_weights = edges.groupBy("source").agg(*sum_columns(outflow="weight"))
    transitions = lookup_join(
        edges, out_weights, ["source"], spread_by="target"
    ).selectExpr("source AS id", "target", "weight / outflow AS share")
    nodes = edges.selectExpr("explode(array(source, target)) AS id").distinct()
    # Zero-weight self-loops keep nodes without incoming edges in the iteration.
    links = Edges(transitions.union(nodes.selectExpr("id", "id", "0d")), "id", "target")

    def update_scores(scores: DataFrame) -> DataFrame:
        score_expr = f"1 - {damping}d + {damping}d * sum(share * value)"
        return (
            links.of(scores)
            .groupBy(*aliased_columns(id="target"))
            .agg(*aliased_columns(value=score_expr))
        )

    initial_scores = links.rows.selectExpr("id", "1d AS value").distinct()
    scores, metrics = materialize_with_metrics(
        fixed_point(initial_scores, update_scores, steps_per_pass=5),
        total="coalesce(sum(value), 1)",
    )
    normalized = scores.selectExpr("id", f"value / {metrics['total']:.17e}d AS score")
    return copy_to_session(normalized, edges.sparkSession)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the ``a``, ``b`` edges with the smallest node id in its component.

    Returns ``id`` and ``component`` for every node except the smallest in each component.
    Alternates large-star and small-star operations (Kiveris et al., 2014), which takes a
    logarithmic number of passes even on a long chain, where label propagation needs one per edge.
    """

    def apply_star_operations(links: DataFrame) -> DataFrame:
        min_neighbours = links.groupBy(*aliased_columns(low="high")).agg(
            *aliased_columns(lowest="min(low)")
        )
        parents = lookup_join(links, min_neighbours, ["low"], "left", spread_by="high")
        large_star = parents.selectExpr("high", "nvl(lowest, low) AS low")
        roots = large_star.groupBy("high").agg(*aliased_columns(root="min(low)"))
        return (
            lookup_join(large_star, roots, ["high"], spread_by="low")
            .selectExpr("if(low = root, high, low) AS high", "root AS low")
            .distinct()
        )

    canonical_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    links, _ = move_to_sized_session(canonical_edges.distinct())
    stars = _iterate_until_stable(links, apply_star_operations)
    return copy_to_session(stars.toDF("id", "component"), edges.sparkSession)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over ``graph``, ``source``, ``target``, ``cost`` edges.

    Returns those columns and ``hops``, the fewest edges in any minimum-cost path. Costs must be
    non-negative.
    """
    links, _ = move_to_sized_session(edges)
    nodes = links.selectExpr(
        "graph", "explode(array(source, target)) AS via"
    ).distinct()
    adjacency = links.selectExpr(
        "graph", "source AS via", "target AS next", "cost AS leg", "1 AS hop"
    )
    adjacency = materialize(adjacency.union(nodes.selectExpr("*", "via", "0L", "0")))

    def relax_edges(paths: DataFrame) -> DataFrame:
        for _ in range(_HOPS_PER_PASS):
            paths = (
                paths.withColumnRenamed("target", "via")
                .join(adjacency, ["graph", "via"])
                .groupBy("graph", "source", *aliased_columns(target="next"))
                .agg(
                    *aliased_columns(
                        best="min(struct(cost + leg AS cost, hops + hop AS hops))"
                    )
                )
                .select("graph", "source", "target", "best.*")
            )
        return paths

    paths = _iterate_until_stable(
        adjacency.toDF("graph", "source", "target", "cost", "hops"), relax_edges
    )
    return copy_to_session(paths.filter("source != target"), edges.sparkSession)


def count_neighbours(memberships: DataFrame, hub_size: int = HUB_SIZE) -> DataFrame:
    """For each ``node``, count the other nodes that share a ``member`` with it.

    Input rows must be distinct. Enumerating pairs is only cheap for members with at most
    ``hub_size`` nodes. Neighbours through higher-degree members (hubs) are counted with
    :func:`hub_meetings`, without enumerating node pairs.
    """
    degrees = memberships.groupBy("member").agg(*aliased_columns(size="count(*)"))
    edges = materialize(lookup_join(memberships, degrees, ["member"], spread_by="node"))
    edges = edges.selectExpr("*", f"size > {hub_size} AS is_hub")
    hubs_expr = "sort_array(collect_list(struct(size, member)) FILTER (WHERE is_hub), false).member"
    nodes = materialize(edges.groupBy("node").agg(*aliased_columns(hubs=hubs_expr)))

    paths = nodes.selectExpr(
        "node", "hubs", "posexplode(hubs) AS (n_larger, hub)"
    ).selectExpr("node", "hub", "slice(hubs, 1, n_larger) AS larger")
    incremental_counts = (
        hub_meetings(paths)
        .groupBy("hub", "larger")
        .agg(*sum_columns(gain="if(arrays_overlap(larger, other_larger), 0, n_nodes)"))
    )
    hub_counts = (
        lookup_join(paths, incremental_counts, ["hub", "larger"], spread_by="node")
        .groupBy("node")
        .agg(*aliased_columns(n_through_hubs="sum(gain) - 1"))
    )
    non_hub_edges = edges.filter("NOT is_hub").select("member", "node")
    non_hub_counts = (
        non_hub_edges.join(non_hub_edges.toDF("member", "other"), "member")
        .filter("node != other")
        .drop("member")
        .distinct()
        .join(nodes, "node")
        .join(nodes.toDF("other", "other_hubs"), "other")
        .groupBy("node")
        .agg(
            *aliased_columns(
                n_otherwise="count_if(NOT arrays_overlap(hubs, other_hubs))"
            )
        )
    )
    return (
        nodes.join(non_hub_counts, "node", "left")
        .join(hub_counts, "node", "left")
        .selectExpr("node", "nvl(n_through_hubs, 0) + nvl(n_otherwise, 0) AS n_linked")
    )


def hub_meetings(paths: DataFrame) -> DataFrame:
    """Group each ``hub``'s nodes by their ``larger`` hubs and self-join the groups on ``hub``.

    A pair of nodes is counted at the largest hub they share, so smaller hubs do not affect the
    grouping. The largest hub has one group regardless of its size, and the second at most two.
    """
    groups = paths.groupBy("hub", "larger").count()
    return groups.drop("count").join(
        groups.toDF("hub", "other_larger", "n_nodes"), "hub"
    )


def _iterate_until_stable(
    df: DataFrame, step_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step_fn`` to a DataFrame of distinct rows until its fingerprint stops changing."""
    digest_expr = f"bit_xor(xxhash64({', '.join(df.columns)}))"
    prev_fingerprint = None
    for _ in range(MAX_PASSES):
        df, fingerprint = save_state(step_fn(df), n_rows="count(*)", digest=digest_expr)
        if fingerprint == prev_fingerprint:
            return df
        prev_fingerprint = fingerprint
    raise NotConverged(f"The graph still changes after {MAX_PASSES} passes")
