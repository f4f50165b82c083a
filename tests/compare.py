"""Helpers for comparing Spark results with DuckDB, ignoring row order and floating-point error."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from replaylake.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return conn


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the rows."""
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that two collections contain the same rows, including duplicates, in any order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match ``sql`` in DuckDB; return the row count."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(name), str(name).lower()) for name in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, types))
        rows = collect_sorted_rows(result_df)
        assert_same_rows(rows, expected.fetchall())
    return len(rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().simpleString()


@contextmanager
def executed_plans(spark: SparkSession, details: bool = False) -> Iterator[list[str]]:
    """Capture the physical plan of every query executed in the block, including writes.

    With ``details``, each plan also lists its operators' arguments, such as paths and keys.
    """
    store = spark._jsparkSession.sharedState().statusStore()

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return 0 if executions.isEmpty() else executions.last().executionId() + 1

    first_id, plans = get_next_execution_id(), []
    yield plans
    for execution in map(store.execution, range(first_id, get_next_execution_id())):
        if execution.isDefined():
            plan = execution.get().physicalPlanDescription()
            plans.append(plan if details else plan.partition("\n\n")[0])
    assert plans, "nothing ran"


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        is_close = math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
        return is_close or (math.isnan(a) and math.isnan(b))
    return a == b


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, value)
        return (1, value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])
