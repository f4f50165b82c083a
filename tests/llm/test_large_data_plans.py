"""Tests that operator results are unchanged with broadcasts disabled and skew handling forced."""

from dataclasses import replace

import pytest

from replaylake.llm import (
    lines,
    mixing,
    quality,
    queries,
    simhash,
    substrings,
    templates,
)
from replaylake.llm.neighbours import nearest_neighbours
from replaylake.operators import joins
from replaylake.runtime import run_in_parallel
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_documents_with_ids,
    generate_text,
)

OPERATORS = {
    "lines": lines.remove_duplicate_lines,
    "mixing": lambda df: mixing.mix(
        df, replace(queries.rotating_weights(), block_words=500)
    ),
    "neighbours": lambda df: nearest_neighbours(df, df),
    "quality": lambda df: quality.drop_rejected(df, queries.fertility_vocabularies()),
    "simhash": simhash.near_duplicate_groups,
    "substrings": lambda df: substrings.remove_repeats(df).drop("repeats"),
    "templates": templates.extract_text,
}


@pytest.fixture(scope="module")
def results(spark):
    """Map each operator name to its output rows under the small-data and large-data plans."""
    texts = [
        f"A common notice\n{replace_random_words(generate_text(1, 300), i % 3, i)}"
        for i in range(30)
    ]
    docs_df = make_documents_with_ids(
        spark, [*enumerate(texts + EDGE_CASE_TEXTS), *[(5, texts[5])] * 4]
    ).selectExpr(
        "*",
        "source AS url",
        r"'<p>' || replace(text, '\n', '<p>') AS html",
        "doc_id AS vec_id",
        "array(1d, n_chars % 7, doc_id % 2) AS embedding",
    )

    def run_operators() -> list:
        return run_in_parallel(
            spark,
            (lambda f=f: collect_sorted_rows(f(docs_df)) for f in OPERATORS.values()),
        )

    small_plan_results = run_operators()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        patch.setattr(joins, "MAX_ROWS_PER_KEY", 2)
        return dict(zip(OPERATORS, zip(small_plan_results, run_operators())))


@pytest.mark.parametrize("name", OPERATORS)
def test_small_and_large_data_plans_return_same_rows(results, name):
    small_plan_rows, large_plan_rows = results[name]
    assert small_plan_rows and small_plan_rows == large_plan_rows
