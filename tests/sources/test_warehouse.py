"""Test that warehouse tables stay consistent across crashes, retries and compaction."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from replaylake.operators.conform import SchemaMismatch, fail_where, quarantine_marker
from replaylake.sources.warehouse import Warehouse
from tests.builders import make_df
from tests.compare import get_physical_plan, collect_sorted_rows

SCHEMA = "ds string, round_num int"


def test_create_table_is_idempotent_and_enforces_schema(spark, warehouse):
    warehouse.create("rounds", SCHEMA).write(make_df(spark, SCHEMA, [("a", 1)]))
    reopened = Warehouse(spark, warehouse.root)
    assert collect_sorted_rows(reopened.create("rounds", SCHEMA).read()) == [("a", 1)]
    with pytest.raises(SchemaMismatch):
        reopened.create("rounds", "ds string")
    with pytest.raises(SchemaMismatch, match="round_num int"):
        reopened.table("rounds").write(
            make_df(spark, "ds string, round_num bigint", [])
        )
    with pytest.raises(LookupError):
        reopened.read("kills")


def test_uncommitted_writes_are_invisible_and_can_be_retried(spark, warehouse):
    table = warehouse.create("rounds", SCHEMA)
    df = spark.range(2).selectExpr("'a' AS ds", "int(id) AS round_num")
    with pytest.raises(SparkRuntimeException):
        table.write(fail_where(df, "round_num = 1", "'made-up failure'"), "load")
    Path(table.folder.path, table.write(df, "load"), "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == []

    table.write(df, "load")
    table.write(df, "load")
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


def test_batch_overwrites_only_matching_keys(spark, warehouse):
    table = warehouse.create("lists", SCHEMA, replace_on=["ds"])
    table.write(make_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 1)]), "first")
    snapshot_df = table.read()
    table.write(make_df(spark, SCHEMA, [("a", 3)]))
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 1)]

    table.compact()
    table.write(make_df(spark, SCHEMA, [("a", 1)]), "first")
    assert len(table.batches()) == 1
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 1)]
    assert snapshot_df.count() == 3


def test_rejected_rows_stay_quarantined_after_compaction(spark, warehouse):
    table = warehouse.create("rounds", SCHEMA, partition_by=["ds"], quarantine=True)
    input_df = make_df(
        spark,
        f"{SCHEMA}, file_path string, row_num bigint",
        [("2022-01-05", 1, "f", 0), ("2022-01-05", -1, "f", 1)],
    )
    rejection_expr = quarantine_marker("round_num < 0", "'negative'")
    for _ in range(2):
        table.write(input_df.selectExpr("*", f"{rejection_expr} AS rejection"))
    table.compact()
    assert collect_sorted_rows(table.read()) == [("2022-01-05", 1)] * 2
    assert collect_sorted_rows(warehouse.read_quarantine()) == [
        ("rounds", "f", 1, "negative", '{"round_num":-1}')
    ]


def test_date_filter_prunes_partitions(spark, warehouse):
    table = warehouse.create("rounds", SCHEMA, partition_by=["ds"])
    filtered_df = table.append(make_df(spark, SCHEMA, [("01", 1), ("02", 2)])).filter(
        "ds = '01'"
    )
    assert "PartitionFilters: [isnotnull(ds" in get_physical_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == [("01", 1)]
