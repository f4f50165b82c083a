"""k-means without sampling, using MLlib for a single dataset and aggregations for grouped data.

MLlib fits one model per job. For grouped data, each iteration instead joins the points to their
group's centres and aggregates them, which handles all groups and all restarts at once.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from replaylake.functions.sql import aliased_columns
from replaylake.operators.iterative import (
    MAX_PASSES,
    NotConverged,
    copy_to_session,
    move_to_sized_session,
    save_state,
)
from replaylake.operators.joins import hint_join_by_size, size_in_bytes
from replaylake.runtime import run_in_parallel

RESTARTS = 6

# Converged once an iteration reduces no group's cost by more than this fraction.
TOLERANCE = 0.005


def best_kmeans_model(points: DataFrame, k: int) -> KMeansModel:
    """Fit several MLlib models on ``features`` and return the lowest-cost one, if it converged."""
    fit_fns = (
        KMeans(k=k, seed=seed, maxIter=MAX_PASSES).fit for seed in range(RESTARTS)
    )
    models = run_in_parallel(
        points.sparkSession, (partial(fit, points) for fit in fit_fns)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_PASSES:
        raise NotConverged(f"The centres still move after {MAX_PASSES} passes")
    return best_model


def cluster(points: DataFrame, group: Sequence[str], k: int) -> DataFrame:
    """Add the nearest of the group's ``k`` centres as ``centre``, with its 1-based ``cluster_no``.

    ``points`` must have non-null ``group`` columns and a ``features`` column of equal-length arrays
    of finite doubles. A group with fewer than ``k`` distinct points gets one centre for each.
    """
    centres, _ = _saved(find_centres(points, list(group), k))
    return _with_nearest_centre(points.join(centres, list(group))).selectExpr(
        *points.columns, "_nearest AS cluster_no", "_centres[_nearest - 1] AS centre"
    )


def find_centres(points: DataFrame, group: list[str], k: int) -> DataFrame:
    """Return one row per group with its ``_centres``, sorted for deterministic cluster numbering.

    Coordinates are divided by the group's ``_scale`` so that squared distances cannot overflow.
    """
    distinct_points = points.groupBy(*group, "features").agg(
        *aliased_columns(weight="count(*)")
    )
    weighted_points, _ = move_to_sized_session(distinct_points)
    runs = _run_lloyd(weighted_points, group, *_init_centres(weighted_points, group, k))
    best_centres = "sort_array(min_by(_centres, struct(cost, run)))"
    return copy_to_session(
        runs.groupBy(*group, "_scale").agg(*aliased_columns(_centres=best_centres)),
        points.sparkSession,
    )


def _init_centres(points: DataFrame, group: list[str], k: int) -> tuple[DataFrame, int]:
    """Initialize each ``run`` with k-means++, and return the runs and the number of dimensions.

    Weighted sampling draws an exponential variate per point, with its weight as the rate, and
    selects the point with the smallest one.
    """

    def weighted_sample_expr(weight_expr: str, seed: int) -> str:
        uniform = f"(shiftrightunsigned(xxhash64(features, run, {seed}), 12) + 0.5d) / {2**52}"
        return f"max_by(features, nullif({weight_expr}, 0) / -ln({uniform}))"

    max_abs = "max(greatest(array_max(features), -array_min(features)))"
    initial_aggs = aliased_columns(
        _scale=f"greatest({max_abs} / 1e100, 1)",
        _centres=f"array({weighted_sample_expr('weight', 0)})",
    )
    candidates = points.selectExpr("*", f"explode(sequence(1, {RESTARTS})) AS run")
    runs, metrics = _saved(
        candidates.groupBy(*group, "run").agg(*initial_aggs),
        n_axes="coalesce(max(size(_centres[0])), 1)",
    )
    for centre_index in range(1, k):
        new_centres = f"array_compact(array_append(_centres, {weighted_sample_expr('weight * _square', centre_index)}))"
        per_run = _with_nearest_centre(points.join(runs, group)).groupBy(*runs.columns)
        runs, _ = _saved(
            per_run.agg(*aliased_columns(more=new_centres))
            .drop("_centres")
            .toDF(*runs.columns)
        )
    return runs, metrics["n_axes"]


def _run_lloyd(
    points: DataFrame, group: list[str], runs: DataFrame, n_dims: int
) -> DataFrame:
    """Run Lloyd's algorithm to convergence. An empty cluster keeps its previous centre."""
    run_key = [*group, "run", "_scale"]
    mean_exprs = ", ".join(
        f"sum(features[{dim}] / _scale * weight) / sum(weight) * _scale"
        for dim in range(n_dims)
    )
    means_by_cluster = "map_from_entries(collect_list(struct(_nearest, mean)))"
    runs = runs.selectExpr("*", "double('inf') AS cost")
    for _ in range(MAX_PASSES):
        updated_runs = (
            _with_nearest_centre(points.join(runs, group))
            .groupBy(*run_key, "_nearest")
            .agg(
                *aliased_columns(
                    mean=f"array({mean_exprs})", part="sum(weight * _square)"
                )
            )
            .groupBy(*run_key)
            .agg(*aliased_columns(means=means_by_cluster, new_cost="sum(part)"))
            .join(runs, run_key)
        )
        group_window = f"OVER (PARTITION BY {', '.join(group)})"
        runs, metrics = _saved(
            updated_runs.selectExpr(
                *run_key,
                "transform(_centres, (centre, no) -> coalesce(means[no + 1], centre)) AS _centres",
                "new_cost AS cost",
                f"min(new_cost) {group_window} < {1 - TOLERANCE} * min(cost) {group_window} AS is_moving",
            ),
            n_moving="count_if(is_moving)",
        )
        if not metrics["n_moving"]:
            return runs
    raise NotConverged(f"The centres still move after {MAX_PASSES} passes")


def _with_nearest_centre(df: DataFrame) -> DataFrame:
    """Add the nearest centre's 1-based index (``_nearest``) and squared distance (``_square``)."""
    squared_diffs = (
        "zip_with(features, centre, (a, b) -> pow(a / _scale - b / _scale, 2))"
    )
    squared_distances = f"transform(_centres, centre -> aggregate({squared_diffs}, 0d, (a, b) -> a + b))"
    return df.selectExpr("*", f"{squared_distances} AS _squares").selectExpr(
        "*",
        "array_min(_squares) AS _square",
        "int(array_position(_squares, array_min(_squares))) AS _nearest",
    )


def _saved(centres: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Save the centres and return them with their metrics, hinting a broadcast if small enough."""
    saved_df, metrics = save_state(centres, size=size_in_bytes(centres), **aggregates)
    return hint_join_by_size(saved_df, metrics["size"]), metrics
