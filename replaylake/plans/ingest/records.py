"""Route JSON Lines recording exports by event kind and validate them against their schemas."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from replaylake.functions import json_lines
from replaylake.functions.sql import aliased_columns, is_in, over
from replaylake.operators.conform import quarantine_marker
from replaylake.operators.joins import ValueSet
from replaylake.operators.keyed import ROW_ID
from replaylake.plans.ingest.recordings import stamp
from replaylake.runtime import run_in_parallel, materialize_partitioned
from replaylake.schemas import DAMAGES, EVENT_TABLES, MAX_TEXT_LENGTH, EventTable
from replaylake.sources.inputs import read_input
from replaylake.sources.warehouse import Table, Warehouse

EVENT_KINDS = tuple(table.name for table in EVENT_TABLES)


def with_route(records: DataFrame) -> DataFrame:
    """Add a ``route`` column that classifies each line.

    The route is the line's kind if a table exists for it, ``other`` if not, and ``malformed`` if
    the line is not a single JSON object.
    """
    route_expr = f"""CASE WHEN head IS NULL THEN 'malformed'
                     WHEN {is_in("head.kind", EVENT_KINDS)} THEN head.kind ELSE 'other' END"""
    # Wrap in a generator to parse each line once; a plain column is re-parsed in every filter.
    parsed_kind_expr = (
        f"explode(array({json_lines.parse_single_field('json_text', 'kind')}))"
    )
    return records.selectExpr("*", f"{parsed_kind_expr} AS head").selectExpr(
        *records.columns, f"{route_expr} AS route"
    )


def parse_json_lines(lines: DataFrame, table: EventTable) -> DataFrame:
    """Parse JSON lines into the typed columns of ``table``, plus ``ds`` and ``match_id``.

    Lines that fail validation are marked in the ``rejection`` column.
    """
    schema = table.stored_schema
    column_types = {
        column.name: schema[column.name].dataType.simpleString()
        for column in table.parsed
    }
    column_exprs = {
        name: json_lines.cast_value(json_lines.get_field("fields", name), type_name)
        for name, type_name in column_types.items()
    }
    if table is DAMAGES:
        column_exprs["zoom_level"] = f"coalesce({column_exprs['zoom_level']}, 0)"
    ignored_fields = ["kind", "match_id", *(column.name for column in table.stray)]
    reason_expr = _rejection_reason_expr(column_types, ignored_fields)
    rejection_expr = quarantine_marker(
        "reason IS NOT NULL", "reason", record="json_text"
    )
    return (
        stamp(lines)
        .selectExpr(
            "*", f"{json_lines.parse_fields('json_text', column_types)} AS fields"
        )
        .selectExpr(
            *ROW_ID,
            "ds",
            "match_id",
            *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
            f"transform(array({reason_expr}), reason -> {rejection_expr})[0] AS rejection",
        )
    )


def _rejection_reason_expr(types: Mapping[str, str], ignored_fields: list[str]) -> str:
    """Build SQL for the rejection reason of a line with parsed ``fields``; null if it is valid."""

    def any_field_matches(type_name: str, predicate: Callable[[str], str]) -> str:
        values = [
            json_lines.get_field("fields", name)
            for name in types
            if types[name] == type_name
        ]
        return (
            f"exists(array({', '.join(values)}), it -> {predicate('it')})"
            if values
            else "false"
        )

    def any_cast_fails(type_name: str) -> str:
        return any_field_matches(
            type_name, lambda value: f"NOT {json_lines.is_castable(value, type_name)}"
        )

    def is_too_long(value: str) -> str:
        return f"length({json_lines.as_text(value)}) > {MAX_TEXT_LENGTH}"

    is_known_field = is_in("name", [*types, *ignored_fields])
    return f"""
        CASE WHEN NOT forall(json_object_keys(json_text), name -> {is_known_field}) THEN 'unknown_field'
             WHEN {" OR ".join(map(any_cast_fails, sorted(set(types.values()))))} THEN 'bad_value'
             WHEN {any_field_matches("string", is_too_long)} THEN 'too_long'
             WHEN {any_field_matches("boolean", json_lines.is_gap)} THEN 'null_flag' END"""


def store_lines(warehouse: Warehouse, lines: DataFrame, declared: EventTable) -> Table:
    """Insert the routed lines of one kind into ``exported_KIND``, quarantining invalid lines."""
    parsed = parse_json_lines(lines.filter(f"route = '{declared.name}'"), declared)
    table = warehouse.create(
        f"exported_{declared.name}", parsed.drop("rejection").schema, quarantine=True
    )
    table.write_new(parsed, ROW_ID)
    return table


def split_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Write readable recordings to one table per kind; return line counts per recording and kind.

    A recording with any malformed line is skipped entirely, counted under the kind ``unreadable``
    and listed in ``skipped_recordings``.
    """
    lines = materialize_partitioned(with_route(records.distinct()), "route")
    readable_lines = ValueSet(
        lines.filter("route = 'malformed'").select("file_path")
    ).remove(lines)

    # After aggregation a recording has one row per route, so each window partition is small.
    is_unreadable = f"bool_or(route = 'malformed') {over(['file_path'])}"
    summary = (
        lines.groupBy("file_path", "route")
        .agg(*aliased_columns(n="count(*)", low="min(row_num)", high="max(row_num)"))
        .selectExpr("*", f"if({is_unreadable}, 'unreadable', route) AS kind")
        .transform(stamp)
        .groupBy("file_path", "kind", "ds", "match_id")
        .agg(
            *aliased_columns(
                n_records="sum(n)", first_row="min(low)", last_row="max(high)"
            )
        )
    )
    skipped = summary.filter("kind = 'unreadable'").drop("kind")
    skipped_table = warehouse.create("skipped_recordings", skipped.schema)
    writes = [
        partial(store_lines, warehouse, readable_lines, table) for table in EVENT_TABLES
    ]
    run_in_parallel(
        warehouse.spark,
        [*writes, partial(skipped_table.write_new, skipped, ["file_path"])],
    )
    return summary


def conform_records(
    warehouse: Warehouse, records: DataFrame, declared: EventTable
) -> DataFrame:
    """Validate and store each line of one kind independently; return valid and rejected rows.

    Rejected rows have a ``reject_reason`` and nulls in the parsed columns.
    """
    kind_prefilter = (
        f"contains(json_text, '{declared.name}') OR contains(json_text, '\\\\u')"
    )
    table = store_lines(
        warehouse, with_route(records.filter(kind_prefilter).distinct()), declared
    )
    rejected = (
        table.read_quarantine()
        .selectExpr(*ROW_ID, "reason AS reject_reason")
        .distinct()
    )
    return stamp(rejected).unionByName(table.read(), allowMissingColumns=True)


def split_parser_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split exported lines into eight typed tables, skipping unreadable recordings entirely."""
    records = read_input(spark, data_dir, "parser_records")
    return split_records(Warehouse(spark, warehouse_dir), records)


def conform_damage_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Conform exported damage lines to the declared schema, rejecting invalid lines."""
    records = read_input(spark, data_dir, "parser_records")
    return conform_records(Warehouse(spark, warehouse_dir), records, DAMAGES)
