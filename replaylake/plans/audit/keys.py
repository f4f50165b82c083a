"""Reports on the rows that inserts silently discard because of unique key conflicts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions.paths import last_folder
from replaylake.functions.sql import aliased_columns, all_not_null
from replaylake.operators.joins import union_all
from replaylake.operators.keyed import ROW_ID, count_distinct_rows, count_keys
from replaylake.operators.sizing import repartition_by_size
from replaylake.schemas import EventTable
from replaylake.sources.inputs import read_event_inputs

_KEY_PARTS = ["key_tick", "map_name", "steam_id"]
_AUDIT_KEY = ["table_name", "match_id", *_KEY_PARTS]


def find_key_conflicts(table_dfs: Mapping[EventTable, DataFrame]) -> DataFrame:
    """Return each duplicate key that has no null columns, with the row an insert would keep."""
    non_null_keys = _union_table_keys(table_dfs).filter(all_not_null(*_KEY_PARTS))
    return (
        _count_rows_by_key(non_null_keys, first_row="min(row_num)")
        .groupBy(*_AUDIT_KEY, "file_path")
        .agg(*aliased_columns(n_rows="sum(n_rows)", first_row="min(first_row)"))
        .groupBy(*_AUDIT_KEY)
        .agg(
            *aliased_columns(
                n_discarded="sum(n_rows) - 1",
                n_files="count(*)",
                winner_path="min(file_path)",
                winner_row="min_by(first_row, file_path)",
            )
        )
        .filter("n_discarded > 0")
    )


def count_dedup_losses(table_dfs: Mapping[EventTable, DataFrame]) -> DataFrame:
    """Count rows retained per table when deduplicating on the declared versus the extended key."""
    key_not_null = all_not_null(*_KEY_PARTS)
    return (
        _count_rows_by_key(_union_table_keys(table_dfs), "extension")
        .groupBy(*_AUDIT_KEY, "extension")
        .agg(*aliased_columns(n="sum(n_rows)"))
        .groupBy(*_AUDIT_KEY)
        .agg(
            *aliased_columns(
                n="sum(n)",
                n_wide=f"sum(if({key_not_null} AND extension IS NOT NULL, 1, n))",
            )
        )
        .groupBy("table_name")
        .agg(
            *aliased_columns(
                n_rows="sum(n)",
                n_null_key=f"sum(if({key_not_null}, 0, n))",
                n_kept_declared=f"sum(if({key_not_null}, 1, n))",
                n_kept_wide="sum(n_wide)",
            )
        )
        .selectExpr("*", "(n_kept_wide - n_kept_declared) / n_kept_wide AS lost_share")
    )


def _count_rows_by_key(
    df: DataFrame, *extra_columns: str, **agg_exprs: str
) -> DataFrame:
    """Return partial distinct row counts, partitioned so grouping within a key needs no shuffle.

    Pre-aggregation rarely reduces the row count, so rows are only counted before the shuffle
    when a recording is a hot key.
    """
    n_rows, is_skewed = count_keys(df, ["table_name", "file_path"])
    with_match_id = df.selectExpr("*", f"{last_folder()} AS match_id")
    if is_skewed:
        return repartition_by_size(
            count_distinct_rows(
                with_match_id, [*_AUDIT_KEY, *extra_columns], **agg_exprs
            ),
            _AUDIT_KEY,
            n_rows,
        )
    return count_distinct_rows(
        repartition_by_size(with_match_id, _AUDIT_KEY, n_rows),
        [*_AUDIT_KEY, *extra_columns],
        **agg_exprs,
    )


def _union_table_keys(table_dfs: Mapping[EventTable, DataFrame]) -> DataFrame:
    """Union all table keys into one schema, using an empty string for columns not in a key."""

    def select_key_columns(table: EventTable, df: DataFrame) -> DataFrame:
        def key_part_expr(column: str) -> str:
            return column if column in table.key else "''"

        (extension,) = table.key_extension or ("''",)
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            *ROW_ID,
            f"{table.tick_column} AS key_tick",
            f"{key_part_expr('map_name')} AS map_name",
            f"{key_part_expr('player_steam_id')} AS steam_id",
            f"{extension} AS extension",
        )

    return union_all(select_key_columns(table, df) for table, df in table_dfs.items())


def key_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key for which an insert would discard rows, and the row it would keep."""
    return find_key_conflicts(read_event_inputs(spark, data_dir))


def key_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of distinct events lost by deduplicating on each table's declared key."""
    return count_dedup_losses(read_event_inputs(spark, data_dir))
