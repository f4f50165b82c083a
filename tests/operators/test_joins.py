"""Tests that broadcasting depends on measured size and does not change join results."""

from collections import Counter

import pytest

from replaylake.operators import joins
from replaylake.operators.joins import ValueSet, broadcast_if_small, lookup_join
from tests.builders import make_df
from tests.compare import get_physical_plan, collect_sorted_rows


def names(spark, *values):
    return make_df(spark, "name string", [(value,) for value in values])


@pytest.mark.parametrize(
    ("limit", "join"), [(200, "BroadcastHashJoin"), (50, "SortMergeJoin")]
)
def test_broadcasts_only_within_size_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    joined_df = names(spark, "a", "c").join(
        broadcast_if_small(names(spark, "a", "b")), "name"
    )
    assert join in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [("a",)]


@pytest.mark.parametrize(
    ("limit", "narrowed"), [(1000, ["b", "d"]), (10, ["b", "c", "d"])]
)
def test_value_set_filters_above_and_below_broadcast_limit(
    spark, monkeypatch, limit, narrowed
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    value_set = ValueSet(names(spark, "b", "d", "d", None))
    df = names(spark, "a", "b", "c", "d", None)
    assert ("Broadcast" in get_physical_plan(value_set.remove(df))) == (limit == 1000)
    assert collect_sorted_rows(value_set.keep_by(df, "name")) == [("b",), ("d",)]
    assert collect_sorted_rows(value_set.remove(df)) == [(None,), ("a",), ("c",)]
    assert collect_sorted_rows(value_set.narrow(df)) == [(name,) for name in narrowed]


def test_large_value_set_avoids_shuffle_with_few_unmatched_values(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 200)
    filtered_df = ValueSet(names(spark, *"abcdefgh")).keep_by(
        names(spark, "A", "Z", None), "lower(name)"
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == [("A",)]


def test_large_value_set_prefilters_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 20_000)
    value_set = ValueSet(spark.range(0, 50_000, 50).selectExpr("int(id) AS id"))
    filtered_df = value_set.narrow(spark.range(50_000))
    assert "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
    candidate_ids = [value for (value,) in collect_sorted_rows(filtered_df)]
    assert set(range(0, 50_000, 50)) <= set(candidate_ids) and len(candidate_ids) < 1500


def test_does_not_broadcast_oversized_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    right_df = broadcast_if_small(names(spark, "x" * 2000))
    assert "Broadcast" not in get_physical_plan(
        names(spark, "a").join(right_df, "name")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_avoids_skew_from_hot_and_null_keys(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    df = session.range(6000).selectExpr(key_expr, "id")
    lookup_df = session.range(0, 6000, 2).selectExpr("id AS key", "-id AS value")

    joined_df = lookup_join(df, lookup_df, ["key"], how, spread_by="id")
    expected = collect_sorted_rows(df.join(lookup_df, "key", how))
    assert collect_sorted_rows(joined_df) == expected
    rows_per_partition = Counter(
        collect_sorted_rows(joined_df.selectExpr("spark_partition_id()"))
    )
    assert max(rows_per_partition.values()) < len(expected) / 4
