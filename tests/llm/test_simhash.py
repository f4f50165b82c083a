"""Tests that SimHash blocking preserves connected components, even with skewed buckets."""

import random

import pytest
from xxhash import xxh64_intdigest

from replaylake.llm import simhash
from tests.compare import collect_sorted_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    make_documents_with_ids,
    generate_text,
    table,
    with_conflicting_columns,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def cluster_fingerprints(
    spark, fingerprints: set[int], max_distance: int
) -> tuple[dict, int]:
    df = table(
        spark, [(to_signed_int64(fp),) for fp in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(simhash.link_fingerprints(df, max_distance))
    undirected_edges = {frozenset(node % 2**64 for node in edge) for edge in edges}
    return find_connected_components(
        fingerprints, lambda a, b: {a, b} in undirected_edges
    ), len(edges)


def test_fingerprints_and_groups_match_brute_force(spark):
    near_duplicates = [
        replace_random_words(generate_text(1, 900), seed % 6, seed)
        for seed in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        "two WORDS",
        generate_text(2, 20_000),
        generate_text(3, 40),
    ]
    fingerprints = list(map(fingerprint, texts))
    groups = find_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 3
    )
    assert max(map(len, groups.values())) > 5
    assert collect_sorted_rows(
        simhash.near_duplicate_groups(make_documents(spark, texts))
    ) == [
        (doc_id, to_signed_int64(fp), min(map(fingerprints.index, groups[fp])))
        for doc_id, fp in enumerate(fingerprints)
    ]


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_links_only_pairs_within_hamming_distance(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for n_flips in [distance, distance + 1] * 200:
        fp = rng.getrandbits(64)
        fingerprints |= {
            fp,
            fp ^ sum(1 << bit for bit in rng.sample(range(64), n_flips)),
        }
    expected = find_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= distance
    )
    assert cluster_fingerprints(spark, fingerprints, distance)[0] == expected


def test_tiling_skewed_bucket_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_SIZE", 40)
    rng = random.Random(0)
    fingerprints = {
        rng.getrandbits(19) << 40 | 12345 ^ rng.getrandbits(2) for _ in range(500)
    }
    expected = find_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 3
    )
    assert 100 < len(set(expected.values())) < 450
    assert cluster_fingerprints(spark, fingerprints, 3)[0] == expected


def test_dense_cluster_emits_fewer_edges_than_matching_pairs(spark):
    groups, n_edges = cluster_fingerprints(
        spark, {bits << 40 for bits in range(512)}, 3
    )
    assert len(set(groups.values())) == 1
    assert n_edges <= 32 * 512 < 512 * 129 / 2


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b, c = (generate_text(seed, 50) for seed in "abc")
    rows = [
        (7, a),
        (3, a),
        (3, a),
        (None, a),
        (3, b),
        (None, c),
        (None, c),
        (9, None),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(make_documents_with_ids(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_sorted_rows(deduplicated_df, "text", "doc_id")) == sorted(
        [(a, 3), (b, 3), (c, None), ("", 8)]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(make_documents(spark, [])).collect() == []
