"""Constraint violations and schema drift in DuckDB SQL."""

from replaylake.plans.ingest.records_sql import LINES
from replaylake.schemas import EVENT_TABLES, EventTable

_RULES = {
    "boolean": ("not_null", "{} IS NULL"),
    "string": ("max_length", "length({}) > 255"),
}


def _rule_checks_sql(table: EventTable) -> str:
    return ", ".join(
        f"{{column_name: '{column.name}', rule_name: '{rule}', broken: {predicate.format(column.name)}}}"
        for type_name, (rule, predicate) in _RULES.items()
        for column in table.parsed
        if column.dataType.typeName() == type_name
    )


CONSTRAINT_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, file_path, verdict.column_name, verdict.rule_name,
           count(DISTINCT row_num) AS n_rows, min(row_num) AS first_row
    FROM (SELECT file_path, row_num, unnest([{_rule_checks_sql(table)}]) AS verdict FROM raw_{table.name})
    WHERE verdict.broken GROUP BY ALL""" for table in EVENT_TABLES)

SCHEMA_DRIFT_REPORT = f"""
WITH fields AS (
    SELECT kind, file_path, n_lines, field_name, json_type(line, '/' || field_name) AS written_as
    FROM (SELECT *, unnest(list_distinct(json_keys(line))) AS field_name
          FROM (SELECT *, count(*) OVER (PARTITION BY kind) AS n_lines FROM {LINES}))
    WHERE kind IS NOT NULL AND field_name != 'kind')
SELECT kind, field_name,
       field_name NOT IN ('file_path', 'row_num') AND EXISTS (
           FROM information_schema.columns
           WHERE table_name = 'raw_' || kind AND column_name = field_name) AS is_declared,
       count(*) FILTER (written_as = 'VARCHAR') AS n_string,
       count(*) FILTER (written_as IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
       count(*) FILTER (written_as = 'BOOLEAN') AS n_boolean,
       count(*) FILTER (written_as = 'NULL') AS n_null,
       count(*) FILTER (written_as IN ('ARRAY', 'OBJECT')) AS n_nested,
       max(n_lines) - count(*) AS n_missing, count(DISTINCT file_path) AS n_files
FROM fields GROUP BY kind, field_name"""
