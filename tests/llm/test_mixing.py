"""Tests that source mixing meets its targets and splits quotas by sampling without replacement."""

import math
import random
import statistics
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from replaylake.llm import mixing
from replaylake.llm.queries import rotating_weights
from tests.compare import executed_plans, collect_sorted_rows
from tests.llm.corpora import make_documents, table, with_conflicting_columns

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus with five sources of 6,000, 100, 1,000, 2,000 and 900 words."""
    docs_per_source = {"Hot": 600, "a": 10, "b": 100, "é": 200, None: 90}
    sources = [source for source, n in docs_per_source.items() for _ in range(n)]
    rows = [
        (doc_id, source, "w " * (5, 15)[doc_id % 2])
        for doc_id, source in enumerate(sources)
    ]
    return table(spark, rows, SOURCE_DOCUMENTS_SCHEMA)


@pytest.fixture
def recipe(spark):
    return replace(rotating_weights(), block_words=50, shard_blocks=16)


def test_targets_are_iteratively_capped_and_met(spark, corpus, recipe):
    with executed_plans(spark) as plans:
        mix_plan = mixing.plan_mix(corpus, recipe).collect()
    # Weights are 1, 2, 3, 1, 2. Sources a, b and null hit the epoch cap; the others split the rest.
    targets = {"Hot": 2000, "a": 300, "b": 3000, "é": 2000, None: 2700}
    assert {row.source: row.target for row in mix_plan} == pytest.approx(targets)
    sampled_rows = [row for row in mix_plan if row.shard is not None]
    for source, target in targets.items():
        assert (
            abs(sum(row.size for row in sampled_rows if row.source == source) - target)
            <= 7.5
        )
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    assert {row.epoch for row in sampled_rows} == {0, 1, 2}
    assert {row.doc_id for row in mix_plan} == set(range(1000))
    assert not any(
        node in plan for plan in plans for node in ("Python", "Arrow", "Cartesian")
    )


def test_shards_are_balanced_interleaved_and_deterministic(corpus, recipe):
    rows = (
        mixing.mix(corpus, recipe)
        .select("*", F.spark_partition_id().alias("part"))
        .collect()
    )
    assert all(row.shard == row.part for row in rows)
    repartitioned_rows = mixing.mix(corpus.repartition(7), recipe).collect()
    assert [row[:5] for row in rows] == list(map(tuple, repartitioned_rows))
    for shard in range(13):
        shard_rows = [row for row in rows if row.shard == shard]
        assert 650 <= sum(len(row.text) // 2 for row in shard_rows) <= 900
        assert (
            sum(a.source != b.source for a, b in zip(shard_rows, shard_rows[1:]))
            > len(shard_rows) / 3
        )
    reseeded_rows = mixing.mix(corpus, replace(recipe, seed=1)).collect()
    assert {row.doc_id for row in reseeded_rows} != {row.doc_id for row in rows}


def test_quota_splits_are_exact_and_disjoint_with_hypergeometric_variance(spark):
    quotas = {1: 30_000, 2: 1, 3: 0, 4: 59_999}
    n_shards = 600
    quotas_df = table(spark, list(quotas.items()), "source_no int, quota long")
    ranks = defaultdict(list)
    shard_sizes = Counter()
    first_source_counts = []
    for shard, source_no, start, n in collect_sorted_rows(
        mixing.split_quotas(quotas_df, 90_000, n_shards, seed=0)
    ):
        ranks[source_no] += range(start, start + n)
        shard_sizes[shard] += n
        first_source_counts += [n] * (source_no == 1)
    assert all(
        ranks[source_no] == list(range(quota)) for source_no, quota in quotas.items()
    )
    assert shard_sizes == dict.fromkeys(range(n_shards), 150)
    assert statistics.variance(first_source_counts) == pytest.approx(
        150 * 1 / 3 * 2 / 3, rel=0.2
    )


def test_samples_follow_hypergeometric_distribution(spark):
    samples_df = spark.range(20_000).selectExpr(
        mixing.hypergeometric("20L", "15L", "9L", "id")
    )
    counts = Counter(successes for (successes,) in collect_sorted_rows(samples_df))
    assert set(counts) == set(range(4, 10))
    for successes, count in counts.items():
        expected = (
            20_000
            * math.comb(15, successes)
            * math.comb(5, 9 - successes)
            / math.comb(20, 9)
        )
        assert abs(count - expected) < 4 * math.sqrt(expected)


def test_mix_excludes_unweighted_sources_and_respects_max_epochs(corpus):
    config = mixing.MixConfig(
        F.when(F.col("source") == "b", 0.1), share=2.0, max_epochs=2
    )
    assert Counter(collect_sorted_rows(mixing.mix(corpus, config), "source")) == {
        ("b",): 200
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark, recipe):
    long_text = " ".join(random.Random(0).choices("ab", k=50_000))
    rows = [
        (1, "a", long_text),
        (2, "b", None),
        (3, "b", " "),
        *[(None, None, "x y")] * 2,
    ]
    docs_df = with_conflicting_columns(table(spark, rows, SOURCE_DOCUMENTS_SCHEMA))
    mixed_df = mixing.mix(docs_df, replace(recipe, shard_blocks=500))
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "key")) == {
        (1, "mine"): 1,
        (None, "mine"): 6,
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_words(spark, recipe, texts):
    plan_df = mixing.plan_mix(make_documents(spark, texts), recipe)
    assert collect_sorted_rows(plan_df, "size", "target", "shard") == [
        (0, 0.0, None)
    ] * len(texts)
