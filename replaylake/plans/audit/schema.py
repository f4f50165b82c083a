"""Audit incoming data for constraint violations and schema drift before it is loaded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions import json_lines
from replaylake.functions.sql import aliased_columns, is_in, sum_columns
from replaylake.operators.conform import (
    violates_any,
    describe_violations,
    declared_rules,
)
from replaylake.operators.joins import union_all
from replaylake.operators.keyed import ROW_ID
from replaylake.plans.ingest.records import with_route
from replaylake.runtime import materialize
from replaylake.schemas import EVENT_TABLES, EventTable
from replaylake.sources.inputs import read_event_inputs, read_input


def count_constraint_violations(
    dfs_by_table: Mapping[EventTable, DataFrame],
) -> DataFrame:
    """Count the rows that violate each constraint, per table, recording and column."""

    def find_violations(table: EventTable, df: DataFrame) -> DataFrame:
        rules = declared_rules(table)
        return df.filter(violates_any(rules)).selectExpr(
            f"'{table.name}' AS table_name",
            *ROW_ID,
            f"{describe_violations(rules)} AS faults",
        )

    return (
        union_all(find_violations(table, df) for table, df in dfs_by_table.items())
        .selectExpr("*", "explode(split(faults, ', ')) AS fault")
        .selectExpr("*", "split(fault, '[()]') AS parts")
        .groupBy(
            "table_name",
            "file_path",
            *aliased_columns(column_name="parts[1]", rule_name="parts[0]"),
        )
        .agg(
            *aliased_columns(n_rows="count(DISTINCT row_num)", first_row="min(row_num)")
        )
    )


def profile_field_types(records: DataFrame) -> DataFrame:
    """Count the occurrences of each JSON value type, per record kind and field."""
    type_count_exprs = {
        f"n_{name}": f"count_if(written_as = '{name}')"
        for name in json_lines.VALUE_TYPES
    }
    field_stats = materialize(
        _explode_json_fields(records)
        .groupBy("kind", "name", "file_path")
        .agg(*aliased_columns(**type_count_exprs, n_present="count(*)"))
        .groupBy("kind", *aliased_columns(field_name=json_lines.as_text("name")))
        .agg(
            *sum_columns(*type_count_exprs, "n_present"),
            *aliased_columns(n_files="count(*)"),
        )
    )
    # Lines without a kind have a null join key, so the inner join drops them.
    line_counts = field_stats.filter("field_name = 'kind'").selectExpr(
        "kind", "n_present AS n_lines"
    )
    is_declared = " OR ".join(
        f"kind = '{table.name}' AND "
        + is_in("field_name", (column.name for column in table.parsed + table.stray))
        for table in EVENT_TABLES
    )
    return (
        field_stats.filter("field_name != 'kind'")
        .join(line_counts, "kind")
        .selectExpr(
            "kind",
            "field_name",
            f"{is_declared} AS is_declared",
            *type_count_exprs,
            "n_lines - n_present AS n_missing",
            "n_files",
        )
    )


def _explode_json_fields(records: DataFrame) -> DataFrame:
    """Return one row per field of each well-formed line, keeping the last of any duplicate keys."""
    is_last_occurrence = (
        "NOT array_contains(slice(map_keys(fields), at + 2, size(fields)), name)"
    )
    return (
        with_route(records.distinct())
        .filter("route != 'malformed'")
        .selectExpr(
            "file_path", f"{json_lines.parse_all_fields('json_text')} AS fields"
        )
        .selectExpr(
            "*",
            f"{json_lines.as_text(json_lines.get_last_field('fields', 'kind'))} AS kind",
            "size(array_distinct(map_keys(fields))) = size(fields) AS names_differ",
        )
        # Without "outer" Spark adds a filter for empty maps, which parses every line again.
        .selectExpr("*", "posexplode_outer(fields) AS (at, name, value)")
        .filter(f"names_differ OR {is_last_occurrence}")
        .selectExpr(
            "kind",
            "name",
            "file_path",
            f"{json_lines.value_type('value')} AS written_as",
        )
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recordings that would fail schema validation, with the column and violated rule."""
    return count_constraint_violations(read_event_inputs(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undeclared, missing and inconsistently typed fields in the parser records."""
    return profile_field_types(read_input(spark, data_dir, "parser_records"))
