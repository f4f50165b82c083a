"""Tests for conforming DataFrames to a declared schema."""

import math

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql.types import StructType

from replaylake.operators.conform import (
    SchemaMismatch,
    describe_violations,
    conform,
    max_length,
    not_null,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def declared(spark):
    return StructType.fromDDL("round_num int, name string, x double")


def test_matches_columns_by_normalized_name(spark, declared):
    df = make_df(spark, "X double, roundNum double", [(math.nan, math.nan), (1.5, 3.0)])
    conformed_df = conform(df, declared)
    assert conformed_df.columns == declared.names
    assert_same_rows(
        collect_sorted_rows(conformed_df), [(None, None, math.nan), (3, None, 1.5)]
    )


@pytest.mark.parametrize(
    "schema", ["x double, extra int", "roundNum int, round_num int"]
)
def test_rejects_unknown_and_ambiguous_columns(spark, declared, schema):
    with pytest.raises(SchemaMismatch):
        conform(make_df(spark, schema, []), declared)


def test_invalid_cast_raises_only_in_strict_mode(spark, declared):
    df = make_df(spark, "round_num string", [("n/a",)])
    assert collect_sorted_rows(conform(df, declared, strict=False)) == [
        (None, None, None)
    ]
    with pytest.raises(NumberFormatException):
        conform(df, declared).collect()


def test_counts_length_in_characters_and_reports_all_violations(spark):
    rows = [(1, "😀" * 255, True), (2, "x" * 256, None), (3, None, False)]
    violations_expr = describe_violations([max_length("name"), not_null("flag")])
    result = make_df(spark, "id int, name string, flag boolean", rows).selectExpr(
        "id", violations_expr
    )
    assert collect_sorted_rows(result) == [
        (1, ""),
        (2, "max_length(name), not_null(flag)"),
        (3, ""),
    ]
