"""Exact 2D nearest-neighbour search within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from replaylake.functions.sql import aliased_columns
from replaylake.operators.joins import hint_shuffle_join
from replaylake.operators.keyed import top_per_key
from replaylake.runtime import materialize, materialize_with_metrics

SMALL_GROUP_THRESHOLD = 16

# Cell size grows by a factor of four per level. The last level puts all points in a single cell.
_CELL_SIZES = [*(f"{4.0**power}d" for power in range(-3, 9)), "double('inf')"]


def with_nearest_distance(
    points: DataFrame,
    group_columns: Sequence[str],
    small_group_threshold: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Add ``distance``, the Euclidean distance to each row's nearest neighbour in its group.

    ``x`` and ``y`` must be finite. Single-row groups are dropped. Groups of up to
    ``small_group_threshold`` rows are collected into an array and compared pairwise. Larger
    groups, if there are any, use a spatial grid.
    """
    member_struct = f"struct({', '.join(column for column in points.columns if column not in group_columns)})"
    squared_distances = f"transform(_members, (b, j) -> if(i = j, NULL, {_squared_distance('a.', 'b.')}))"
    nearest_distances = (
        f"transform(_members, (a, i) -> sqrt(array_min({squared_distances})))"
    )
    # Collect at most threshold + 1 rows, enough to detect a large group without collecting it all.
    collected_groups, metrics = materialize_with_metrics(
        top_per_key(points, group_columns, ["x"], small_group_threshold + 1)
        .groupBy(*group_columns)
        .agg(*aliased_columns(_members=f"collect_list({member_struct})"))
        .selectExpr("*", f"{nearest_distances} AS _distances"),
        n_large=f"count_if(size(_members) > {small_group_threshold})",
    )
    small_group_distances = (
        collected_groups.filter(f"size(_members) BETWEEN 2 AND {small_group_threshold}")
        .selectExpr(
            *group_columns,
            "inline(arrays_zip(_members, _distances)) AS (_member, distance)",
        )
        .select(*group_columns, "_member.*", "distance")
    )
    if not metrics["n_large"]:
        return small_group_distances
    large_group_keys = collected_groups.filter(
        f"size(_members) > {small_group_threshold}"
    ).select(*group_columns)
    return small_group_distances.unionByName(
        _find_nearest_by_grid(
            points.join(large_group_keys, list(group_columns), "left_semi"),
            group_columns,
        )
    )


def _squared_distance(left_prefix: str, right_prefix: str) -> str:
    return " + ".join(
        f"({left_prefix}{axis} - {right_prefix}{axis}) * ({left_prefix}{axis} - {right_prefix}{axis})"
        for axis in "xy"
    )


def _find_nearest_by_grid(points: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute nearest-neighbour distances using a multi-resolution grid.

    Each point searches the finest grid on which its cell contains another point, so its nearest
    neighbour is at most two cells away. It is the only point in its cell on the next finer grid,
    which bounds the searches per cell and keeps candidate pairs linear in the number of points.
    """
    points = materialize(points)
    location_key = [*group_columns, "x", "y"]
    cell_key = [*group_columns, "_size", "_column", "_row"]
    locations = points.groupBy(*location_key).agg(
        *aliased_columns(_shared="count(*) > 1")
    )
    location_cells = locations.selectExpr(
        *location_key, f"explode(array({', '.join(_CELL_SIZES)})) AS _size"
    ).selectExpr("*", "floor(x / _size) AS _column", "floor(y / _size) AS _row")
    shared_cells = location_cells.groupBy(*cell_key).count().filter("count > 1")
    search_cells = (
        location_cells.join(hint_shuffle_join(shared_cells), cell_key, "left_semi")
        .groupBy(*location_key)
        .agg(*aliased_columns(_size="min(_size)"))
        .selectExpr("*", "explode(sequence(-2, 2)) AS _right")
        .selectExpr("*", "explode(sequence(-2, 2)) AS _up")
        .selectExpr(
            *location_key,
            "_size",
            "try_add(floor(x / _size), _right) AS _column",
            "try_add(floor(y / _size), _up) AS _row",
        )
    )
    nearest_distances = (
        search_cells.join(
            hint_shuffle_join(
                location_cells.selectExpr(*cell_key, "x AS _x", "y AS _y")
            ),
            cell_key,
        )
        .filter("x != _x OR y != _y")
        .selectExpr(*location_key, f"sqrt({_squared_distance('', '_')}) AS distance")
        .unionByName(
            locations.filter("_shared").selectExpr(*location_key, "0d AS distance")
        )
        .groupBy(*location_key)
        .agg(*aliased_columns(distance="min(distance)"))
    )
    return points.join(hint_shuffle_join(nearest_distances), location_key)
