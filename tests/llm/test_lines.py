"""Tests that MinHash line deduplication matches an all-pairs reference and uses no Python UDFs."""

import random

from replaylake.llm import lines
from replaylake.llm.lines import LineSimilarity, remove_duplicate_lines
from tests.compare import assert_same_rows, executed_plans, collect_sorted_rows
from tests.llm.brute_force import find_connected_components, words_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    make_documents_with_ids,
    generate_text,
    with_conflicting_columns,
)

# With this many LSH bands, the false negative rate at the similarity threshold is about 1e-10.
HIGH_RECALL_SIMILARITY = LineSimilarity(n_bands=22, band_hashes=2)


def jaccard(a: str, b: str) -> float:
    shingles_a, shingles_b = (
        {line[i : i + 8] for i in range(len(line) - 7)} for line in (a, b)
    )
    return len(shingles_a & shingles_b) / max(len(shingles_a | shingles_b), 1)


def deduplicate_lines_reference(texts: list[str | None]) -> list[tuple]:
    nonblank_lines = [
        line for text in texts for line in (text or "").split("\n") if words_of(line)
    ]
    clusters = find_connected_components(
        nonblank_lines, lambda a, b: jaccard(a, b) >= 0.8
    )
    seen = set()

    def should_keep(line: str) -> bool:
        is_new = line not in clusters or clusters[line] not in seen
        seen.add(clusters.get(line))
        return is_new

    return list(
        enumerate(t and "\n".join(filter(should_keep, t.split("\n"))) for t in texts)
    )


def test_near_duplicate_removal_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lines, "TILE_SIZE", 8)
    rng = random.Random(0)
    variants = [
        replace_random_words(generate_text(i % 6, 30), rng.randint(0, 4), i)
        for i in range(220)
    ]
    texts = [
        "\n".join(variants[i : i + 4] + ["", " "]) for i in range(0, len(variants), 3)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "🙂😀" * 30 + "a", "🙂😀" * 30 + "b"]
    with executed_plans(spark) as plans:
        actual = collect_sorted_rows(
            remove_duplicate_lines(
                make_documents(spark, texts), HIGH_RECALL_SIMILARITY
            ),
            "doc_id",
            "text",
        )
    assert actual == deduplicate_lines_reference(texts)
    assert not any(
        node in plan for plan in plans for node in ("Python", "Arrow", "Cartesian")
    )


def test_keeps_only_first_of_transitively_similar_lines(spark):
    words = generate_text(1, 200).split()
    chain = [" ".join(words[start : start + 60]) for start in range(0, 140, 2)]
    assert jaccard(chain[0], chain[1]) > 0.9 and jaccard(chain[0], chain[-1]) < 0.1
    result_df = remove_duplicate_lines(make_documents(spark, ["\n".join(chain)]))
    assert collect_sorted_rows(result_df, "text", "n_lines", "removed_lines") == [
        (chain[0], 70, [*range(1, 70)])
    ]


def test_default_lsh_bands_have_high_recall_at_threshold(spark):
    pairs = [
        (
            generate_text(seed, 40),
            replace_random_words(generate_text(seed, 40), 3, seed),
        )
        for seed in range(900)
    ]
    is_similar = [jaccard(*pair) >= 0.8 for pair in pairs]
    result_df = remove_duplicate_lines(make_documents(spark, map("\n".join, pairs)))
    is_detected = [
        bool(removed)
        for _, removed in collect_sorted_rows(result_df, "doc_id", "removed_lines")
    ]
    assert LineSimilarity().recall(0.8) > 0.99 and 100 < sum(is_similar) < 800
    assert all(similar for similar, removed in zip(is_similar, is_detected) if removed)
    assert sum(is_detected) >= 0.98 * sum(is_similar)


def test_signature_depends_only_on_shingle_set(spark):
    texts = [generate_text(seed, 150) for seed in range(20)]
    rotations = [
        (text[offset:] + text[:offset]) * 2 for text in texts for offset in (0, 7, 300)
    ]
    assert jaccard(rotations[0], rotations[2]) == 1
    signatures = lines._compute_line_signatures(
        make_documents(spark, rotations), LineSimilarity()
    ).collect()
    assert len(signatures) == len(rotations)
    assert len({tuple(row.bands) for row in signatures}) == len(texts)


def test_long_lines_are_compared_without_truncation(spark):
    long_line = generate_text(2, 20_000)
    texts = [
        long_line,
        replace_random_words(long_line, 50, 1),
        long_line[: len(long_line) // 2] + generate_text(3, 10_000),
    ]
    result_df = remove_duplicate_lines(make_documents(spark, texts))
    assert collect_sorted_rows(result_df, "doc_id", "removed_lines") == [
        (0, []),
        (1, [0]),
        (2, []),
    ]


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [(None, "a"), (1, "a\nb\nb"), (1, "a\nb\nb"), (1, "c\nd\nb"), (None, None)]
    result_df = remove_duplicate_lines(
        with_conflicting_columns(make_documents_with_ids(spark, rows))
    )
    expected = [
        (None, "a", 1),
        (1, "b", 3),
        (1, "b", 3),
        (1, "c\nd", 3),
        (None, None, 0),
    ]
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "text", "n_lines", "line"),
        [(*row, "mine") for row in expected],
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_lines(make_documents(spark, [])).collect() == []
