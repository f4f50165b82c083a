"""Skew-resistant window operations on ordered groups.

A window partitioned only by group sorts a hot group on a single core. These operators split each
group into blocks, which are contiguous ranges of its sort order. Blocks are processed in
parallel, and only their aggregates are combined.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from replaylake.functions.sql import aliased_columns, over
from replaylake.operators.joins import broadcast_if_small, hint_shuffle_join
from replaylake.operators.keyed import count_keys
from replaylake.operators.sizing import repartition_by_size
from replaylake.runtime import materialize

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_running_values(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    block: str,
    totals: Mapping[str, str],
    previous: str | None = None,
    per_group: DataFrame | None = None,
) -> DataFrame:
    """Add running totals and an optional lag column within each group, in ascending ``order``.

    ``totals`` maps new columns to expressions summed up to and including the current row.
    ``previous`` names a new column for the lag of the first ``order`` column. ``block`` must be
    non-decreasing in ``order``. ``block``, ``group`` and ``totals`` must not be null.

    If given, ``per_group`` (one row per group) is inner-joined to the result. The join is applied
    to the block aggregates, so it needs no additional shuffle of ``df``.
    """
    block_key = [*group, "_block"]
    preceding_blocks = over(group, ["_block"], PRECEDING_FRAME)
    block_aggs = {}
    offset_exprs = {}
    output_exprs = _running_expressions(block_key, order, totals, previous)
    for name, expr in totals.items():
        block_aggs[f"_{name}"] = f"sum({expr})"
        offset_exprs[f"_{name}"] = f"coalesce(sum(_{name}) {preceding_blocks}, 0)"
        output_exprs[name] += f" + _{name}"
    if previous:
        block_aggs["_last"] = f"max({order[0]})"
        offset_exprs["_last"] = f"max(_last) {preceding_blocks}"
        output_exprs[previous] = f"coalesce({output_exprs[previous]}, _last)"

    # A nullable block would add a filter to one of the two plan branches, computing ``df`` twice.
    blocked_df = df.selectExpr("*", f"coalesce({block}, 0) AS _block")
    per_block_df = blocked_df.groupBy(*block_key).agg(*aliased_columns(**block_aggs))
    offsets_df = per_block_df.select(*block_key, *aliased_columns(**offset_exprs))
    if per_group is not None:
        offsets_df = offsets_df.join(hint_shuffle_join(per_group), list(group))
    joined_df = blocked_df.join(hint_shuffle_join(offsets_df), block_key)
    return joined_df.select("*", *aliased_columns(**output_exprs)).drop(
        "_block", *offset_exprs
    )


def deduplicate_with_running_values(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    block: str,
    totals: Mapping[str, str],
    previous: str | None = None,
    per_group: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate and apply :func:`with_running_values`, in one shuffle if no group is hot."""
    n_rows, is_hot = count_keys(df, group)
    if is_hot:
        return with_running_values(
            df.distinct(), group, order, block, totals, previous, per_group
        )
    df = repartition_by_size(df, group, n_rows).distinct()
    if per_group is not None:
        df = df.join(hint_shuffle_join(per_group), list(group))
    return df.select(
        "*", *aliased_columns(**_running_expressions(group, order, totals, previous))
    )


def _running_expressions(
    partition_key: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
    previous: str | None,
) -> dict[str, str]:
    sums = {
        name: f"sum({expr}) {over(partition_key, order, CUMULATIVE_FRAME)}"
        for name, expr in totals.items()
    }
    return sums | (
        {previous: f"lag({order[0]}) {over(partition_key, order)}"} if previous else {}
    )


def with_row_number(
    df: DataFrame, group: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, for an ``order`` that has no natural blocks.

    Range partitions serve as the blocks. Their bounds come from sampling, so the partitioned data
    is materialized to ensure that a retried task sees the same rows in the same block.
    """
    partitioned_df = df.repartitionByRange(*group, *order)
    materialized_df = materialize(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _range")
    )
    numbered_df = with_running_values(
        materialized_df, group, order, block="_range", totals={output_col: "1"}
    )
    return numbered_df.selectExpr(*df.columns, f"int({output_col}) AS {output_col}")


def with_lookback_values(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    max_lookback: float,
    previous: Mapping[str, str],
) -> DataFrame:
    """Add the last non-null ``previous`` values from at most ``max_lookback`` before each row.

    The first ``order`` column is the time, which must be finite or null. Because the lookback is
    bounded, one shuffle is enough: rows near the end of a block are replicated to the next block.
    """
    time = f"double({order[0]})"
    block_size = 32 * max(max_lookback, 1)
    own_block = f"floor({time} / {block_size})"
    overlap_block = f"floor(({time} + {2 * max_lookback}) / {block_size})"
    blocks = f"if({own_block} <=> {overlap_block}, array({own_block}), array({own_block}, {overlap_block}))"
    preceding_rows = over([*group, "_block"], order, PRECEDING_FRAME)
    output_exprs = {
        name: f"""CASE WHEN {time} - last(nvl2({expr}, {time}, NULL), true) {preceding_rows} <= {max_lookback}
                       THEN last({expr}, true) {preceding_rows} END"""
        for name, expr in previous.items()
    }
    replicated_df = df.selectExpr("*", f"explode_outer({blocks}) AS _block")
    return (
        replicated_df.select("*", *aliased_columns(**output_exprs))
        .filter(f"_block <=> {own_block}")
        .drop("_block")
    )


def collapse_runs(
    df: DataFrame,
    group: Sequence[str],
    block: str,
    same: Sequence[str] = (),
    max_gap: int | None = None,
) -> DataFrame:
    """Collapse each group's rows, in ``tick`` order, into maximal runs (gaps and islands).

    A run ends when any of the non-null ``same`` columns changes or the gap exceeds ``max_gap``
    ticks. Returns ``group``, ``same``, ``first_tick``, ``last_tick`` and the sum of the input's
    ``n_rows``. Runs are found within blocks first and then merged across block boundaries. Only a
    block's first and last run can cross a boundary, so only those are colocated per group.
    """

    def merge_intervals(
        intervals: DataFrame, partition_key: Sequence[str], across_blocks: bool = False
    ) -> DataFrame:
        window = over(partition_key, ["first_tick"])
        break_conditions = [f"{column} != lag({column}) {window}" for column in same]
        if across_blocks:
            break_conditions.append(f"_block = lag(_block) {window}")
        if max_gap is not None:
            break_conditions.append(
                f"bigint(first_tick) - lag(last_tick) {window} > {max_gap}"
            )
        return (
            intervals.selectExpr("*", f"{' OR '.join(break_conditions)} AS _breaks")
            .selectExpr("*", f"count_if(_breaks) {window} AS _run")
            .groupBy(*partition_key, "_run", *same)
            .agg(
                *aliased_columns(
                    first_tick="min(first_tick)",
                    last_tick="max(last_tick)",
                    n_rows="sum(n_rows)",
                )
            )
        )

    intervals = df.selectExpr(
        *group,
        *same,
        "n_rows",
        "tick AS first_tick",
        "tick AS last_tick",
        f"{block} AS _block",
    )
    block_key = [*group, "_block"]
    is_interior = f"_run > 0 AND _run < max(_run) {over(block_key)}"
    runs = merge_intervals(intervals, block_key).selectExpr(
        "*", f"if({is_interior}, _block, NULL) AS _inside"
    )
    return merge_intervals(
        runs.drop("_run"), [*group, "_inside"], across_blocks=True
    ).drop("_inside", "_run")


def rank_values(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values of the numeric ``value_col`` with cumulative counts.

    ``n_at_most`` counts rows less than or equal to the value, out of the group's ``n_total``.
    """
    return _rank_within_blocks(
        df, hint_shuffle_join(_histogram(df, group, value_col)), group, value_col
    )


def middle_values(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``n_total`` and exact ``lower`` and ``upper`` median of ``value_col``.

    A histogram locates the one or two blocks that contain the median, and only their rows are
    sorted. ``df`` is scanned twice, so it should be cheap to read.
    """
    median_blocks = _histogram(df, group, value_col).filter(
        "n_total BETWEEN 2 * _below AND 2 * _through"
    )
    return (
        _rank_within_blocks(df, broadcast_if_small(median_blocks), group, value_col)
        .groupBy(*group, "n_total")
        .agg(
            *aliased_columns(
                lower=f"min({value_col}) FILTER (WHERE 2 * n_at_most >= n_total)",
                upper=f"min({value_col}) FILTER (WHERE 2 * n_at_most > n_total)",
            )
        )
    )


def _with_value_block(df: DataFrame, value_col: str) -> DataFrame:
    """Add a log-scale ``_block`` column, so that even a wide value range needs few blocks."""
    return df.selectExpr(
        "*", f"floor(16 * sign({value_col}) * log1p(abs({value_col}))) AS _block"
    )


def _histogram(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    cumulative_count = f"sum(_size) {over(group, ['_block'], CUMULATIVE_FRAME)}"
    return (
        _with_value_block(df, value_col)
        .groupBy(*group, "_block")
        .agg(*aliased_columns(_size="count(*)"))
        .selectExpr(
            *group,
            "_block",
            f"{cumulative_count} - _size AS _below",
            f"{cumulative_count} AS _through",
            f"sum(_size) {over(group)} AS n_total",
        )
    )


def _rank_within_blocks(
    df: DataFrame, histogram_df: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    block_key = [*group, "_block"]
    cumulative_count = (
        f"_below + sum(_size) {over(block_key, [value_col], CUMULATIVE_FRAME)}"
    )
    return (
        _with_value_block(df, value_col)
        .join(histogram_df, block_key)
        .groupBy(*block_key, "_below", "n_total", value_col)
        .agg(*aliased_columns(_size="count(*)"))
        .selectExpr(*group, value_col, f"{cumulative_count} AS n_at_most", "n_total")
    )
