"""Utilities for iterative jobs that run a small query plan many times."""

import math
from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession

from replaylake.functions.sql import aliased_columns, over
from replaylake.operators.joins import broadcast_if_small
from replaylake.runtime import materialize, materialize_with_metrics, new_scratch_path

ROWS_PER_TASK = 100_000
ADAPTIVE_FROM_ROWS = 5_000_000
MAX_PASSES = 500

_HISTORY_SIZE = 8


class NotConverged(RuntimeError):
    """Raised when an iterative algorithm does not converge within the maximum number of passes."""


def copy_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Copy ``df`` to ``session`` through Parquet files in the shared scratch directory."""
    path = new_scratch_path(df.sparkSession, "handover")
    df.write.parquet(path)
    return session.read.schema(df.schema).parquet(path)


def save_state(df: DataFrame, **aggregates: str) -> tuple[DataFrame, dict[str, Any]]:
    """Write iteration state to the scratch directory, computing ``aggregates`` in the same pass.

    A checkpoint would retain Spark's size estimate, which every self-join squares, until query
    planning alone takes minutes. Reading the state back from Parquet uses its actual size instead.
    """
    observation = Observation()
    saved_df = copy_to_session(
        df.observe(observation, *aliased_columns(**aggregates)), df.sparkSession
    )
    return saved_df, observation.get


def move_to_sized_session(df: DataFrame) -> tuple[DataFrame, int]:
    """Copy ``df`` to a new session tuned for its size and return it with its row count.

    An iterative job runs hundreds of shuffles on far less data than the event tables the caller's
    session is tuned for. The new session scales shuffle partitions to the row count and enables
    adaptive query execution only for large inputs. Copy the result back with :func:`copy_to_session`.
    """
    caller_session = df.sparkSession
    session = caller_session.newSession()
    df = copy_to_session(df, session)
    n_rows = df.count()
    max_partitions = max(
        int(caller_session.conf.get("spark.sql.shuffle.partitions")),
        caller_session.sparkContext.defaultParallelism,
    )
    n_partitions = min(max(math.ceil(n_rows / ROWS_PER_TASK), 1), max_partitions)
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    session.conf.set("spark.sql.adaptive.enabled", n_rows >= ADAPTIVE_FROM_ROWS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return df, n_rows


class Edges:
    """An edge table that is partitioned and sorted once for repeated joins on ``node_col``.

    To limit skew, the edges of a hub (a node with more than ``ROWS_PER_TASK`` edges) are salted
    by a hash of ``neighbor_col``, and the hub's value is replicated to every salt bucket.
    """

    def __init__(self, edges: DataFrame, node_col: str, neighbor_col: str):
        edges, n_rows = move_to_sized_session(edges)
        self._node = node_col
        self._key = [node_col]
        self._hubs = None
        bucket_counts = edges.groupBy(node_col).agg(
            *aliased_columns(_shares=f"ceil(count(*) / {ROWS_PER_TASK})")
        )
        hubs = bucket_counts.filter("_shares > 1")
        if n_rows > ROWS_PER_TASK and not hubs.isEmpty():
            self._key = [node_col, "_share"]
            self._hubs = broadcast_if_small(hubs)
            edges = self._with_share(
                edges, f"pmod(xxhash64({neighbor_col}), coalesce(_shares, 1))"
            )
        self.rows = materialize(
            edges.repartition(*self._key).sortWithinPartitions(*self._key)
        )

    def of(self, nodes: DataFrame) -> DataFrame:
        """Join ``nodes`` to their edges."""
        if self._hubs is not None:
            nodes = self._with_share(
                nodes, "explode(sequence(0, coalesce(_shares, 1) - 1))"
            )
        return nodes.join(self.rows, self._key)

    def _with_share(self, df: DataFrame, share: str) -> DataFrame:
        with_bucket_counts = df.join(self._hubs, self._node, "left")
        return with_bucket_counts.selectExpr(*df.columns, f"{share} AS _share")


def with_reverse_edge_value(
    edges: DataFrame, src_col: str, dst_col: str, value: str
) -> DataFrame:
    """Add an ``opposite`` column with the ``value`` of the reverse edge (``dst_col`` to ``src_col``).

    Joining the node values a second time would double the plan size with every chained step, so
    the value is read from a two-row window over both directions of the edge.
    """
    edge_window = over(
        [f"least({src_col}, {dst_col})", f"greatest({src_col}, {dst_col})"], [src_col]
    )
    return edges.selectExpr(
        "*",
        f"coalesce(lag({value}) {edge_window}, lead({value}) {edge_window}) AS opposite",
    )


def fixed_point(
    start: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    *,
    steps_per_pass: int,
    tolerance: float = 1e-9,
    max_jump: float = math.inf,
) -> DataFrame:
    """Iterate ``step``, a contraction mapping on an (``id``, ``value``) DataFrame, to convergence.

    Each pass chains several steps into one job and checkpoints the result. The next pass starts
    from the combination of recent results that minimizes the residual (Anderson acceleration),
    clamped to within ``max_jump`` of the latest. Only a few aggregates are collected to the driver.
    """
    empty_array = "CAST(array() AS ARRAY<DOUBLE>)"
    state = materialize(
        start.selectExpr("*", f"{empty_array} AS results", f"{empty_array} AS changes")
    )
    gram_matrix = np.zeros((0, 0))
    for _ in range(MAX_PASSES):
        values = state.select("id", "value")
        for _ in range(steps_per_pass):
            values = step(values)
        history_size = min(len(gram_matrix) + 1, _HISTORY_SIZE)
        state, metrics = materialize_with_metrics(
            state.join(values.withColumnRenamed("value", "result"), "id").selectExpr(
                "id",
                f"slice(array_prepend(results, result), 1, {history_size}) AS results",
                f"slice(array_prepend(changes, result - value), 1, {history_size}) AS changes",
            ),
            change="coalesce(max(abs(changes[0]) / greatest(abs(results[0]), 1)), 0)",
            **{
                f"product_{lag}": f"sum(changes[0] * changes[{lag}])"
                for lag in range(history_size)
            },
        )
        if metrics["change"] <= tolerance:
            return state.selectExpr("id", "results[0] AS value")
        gram_matrix = np.pad(gram_matrix, (1, 0))[:history_size, :history_size]
        gram_matrix[0, :] = gram_matrix[:, 0] = [
            metrics[f"product_{lag}"] for lag in range(history_size)
        ]
        state = state.selectExpr("*", f"{_extrapolate(gram_matrix, max_jump)} AS value")
    raise NotConverged(
        f"Values still change by {metrics['change']} after {MAX_PASSES} passes"
    )


def _extrapolate(gram_matrix: np.ndarray, max_jump: float) -> str:
    """Build the SQL for the weighted mean of ``results`` that minimizes the expected residual."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix * np.outer(scale, scale) + 1e-12 * np.eye(len(scale))
    weights = scale * np.linalg.solve(cosines, scale)
    weight_literals = ", ".join(f"{weight:.17e}d" for weight in weights / weights.sum())
    terms = f"zip_with(results, array({weight_literals}), (result, share) -> (result - results[0]) * share)"
    correction = f"aggregate({terms}, 0d, (total, term) -> total + term)"
    return f"results[0] + greatest(least({correction}, double('{max_jump}')), -double('{max_jump}'))"
