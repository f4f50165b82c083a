"""Tests for insert-ignore against a row-by-row reference, and for distinct row counts."""

import random
from collections import Counter

import pytest

from replaylake.functions.sql import sum_columns
from replaylake.operators.keyed import count_distinct_rows, insert_ignore
from tests.builders import make_df
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows

SCHEMA = "match string, tick int, position int, refused boolean"
KEY = ["match", "tick"]


def insert_sequentially(batch, existing_rows):
    seen_keys = {row[:2] for row in existing_rows}
    output_rows = []
    for row in sorted(batch, key=lambda row: row[2]):
        if None in row[:2] or row[3]:
            output_rows.append(row)
        elif row[:2] not in seen_keys:
            seen_keys.add(row[:2])
            output_rows.append(row)
    return output_rows


def generate_random_rows(rng, count):
    matches = ["a", "A", "a ", "", None]
    ticks = [*range(12), None]
    rows = [
        (rng.choice(matches), rng.choice(ticks), position, rng.random() < 0.2)
        for position in range(count)
    ]
    return rng.choices(rows, k=2 * count)


@pytest.mark.parametrize("seed", range(3))
def test_insert_ignore_matches_sequential_inserts(spark, seed):
    rng = random.Random(seed)
    batch = generate_random_rows(rng, 200)
    existing_rows = generate_random_rows(rng, 20 * seed)
    result = insert_ignore(
        make_df(spark, SCHEMA, batch).repartition(1 + 3 * seed),
        make_df(spark, SCHEMA, existing_rows),
        KEY,
        ["position"],
        exempt="refused",
    )
    assert_same_rows(
        collect_sorted_rows(result), insert_sequentially(batch, existing_rows)
    )


def test_reinserting_batch_adds_only_null_key_rows(spark):
    rows = [("m", 1, 0, False), ("m", None, 1, False), ("m", None, 1, False)]
    batch_df = make_df(spark, SCHEMA, rows)
    assert (
        collect_sorted_rows(insert_ignore(batch_df, batch_df, KEY, ["position"]))
        == rows[1:]
    )


def test_hot_keys_are_reduced_map_side_before_single_shuffle(spark):
    batch_df = spark.range(1000).selectExpr(
        "string(id % 2) AS match", "id % 3 AS tick", "id"
    )
    plan = get_physical_plan(
        insert_ignore(batch_df, batch_df.filter("id = 7"), KEY, ["id"])
    )
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_duplicate_null_key_rows_do_not_skew_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    duplicates_df = session.range(0, 6400, 1, 64).selectExpr(
        "string(id DIV 6400) AS match",
        "nullif(id, id) AS tick",
        "id DIV 6400 AS position",
    )
    result = insert_ignore(duplicates_df, duplicates_df.limit(0), KEY, ["position"])
    rows_per_partition = Counter(
        collect_sorted_rows(result.selectExpr("spark_partition_id()"))
    )
    assert (
        rows_per_partition.total() == 6400
        and max(rows_per_partition.values()) <= 6400 / 3
    )


def test_count_distinct_rows_ignores_duplicates(spark):
    rng = random.Random(4)
    row_nums = [*range(-70, 200), 2**62, -(2**63)]
    rows = [(rng.choice("ab"), rng.choice(row_nums)) for _ in range(900)]
    partial_counts_df = count_distinct_rows(
        make_df(spark, "file_path string, row_num bigint", rows), []
    )
    counts_df = partial_counts_df.groupBy("file_path").agg(*sum_columns("n_rows"))
    assert dict(collect_sorted_rows(counts_df)) == Counter(
        path for path, _ in set(rows)
    )
