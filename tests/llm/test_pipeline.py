"""Tests for the corpus pipeline stages, both end to end and in isolation on edge-case input."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from replaylake.llm import queries
from replaylake.llm.tables import save
from replaylake.llm.vocabularies import load_tokenizer, tokenizer_file
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

SHORT = generate_text(1, 40)
LONG = generate_text(2, 20_000)


def test_each_stage_produces_expected_documents(spark):
    boilerplate = generate_text("notice", 15)
    body = generate_text("story", 300)
    docs_by_id = {
        1: ("a", f"{boilerplate}\n{body}"),
        2: ("a", generate_text("junk", 200).replace(" ", " | ")),
        3: ("a", f"{generate_text(3, 3000)}\n{boilerplate}."),
        4: ("a", f"{boilerplate}\n{body}"),
        5: ("a", f"{boilerplate} {body}".replace(" ", "  ")),
        6: ("b", SHORT),
    }
    rows = [
        (doc_id, text, "en", source, len(text))
        for doc_id, (source, text) in docs_by_id.items()
    ]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    stage_outputs = {}
    for name, stage in STAGES:
        docs_df = save(stage(spark, docs_df, ""))
        stage_outputs[name] = collect_sorted_rows(docs_df)
    assert {
        name: [row[0] for row in output] for name, output in stage_outputs.items()
    } == {
        "quality_rules": [1, 3, 4, 5, 6],
        "line_dedup": [1, 3, 5, 6],
        "simhash_near_dedup": [1, 3, 6],
        "source_mixing": [1, 3, 6, 6, 6],
        "bpe_encoding": [1, 3, 6, 6, 6],
    }
    assert stage_outputs["line_dedup"][1] == (
        3,
        generate_text(3, 3000),
        "en",
        "a",
        len(generate_text(3, 3000)),
    )
    tokenizer = load_tokenizer(tokenizer_file(queries.ENCODING_TOKENIZER))
    token_ids = tokenizer.encode(generate_text(3, 3000)).ids
    checksum = hashlib.sha256(tokenizer.decode(token_ids).encode()).hexdigest()
    assert stage_outputs["bpe_encoding"][1] == (3, token_ids, len(token_ids), checksum)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality_rules", {None: 1, 3: 2}),
        ("line_dedup", {None: 1, 1: 1, 2: 1, 3: 2}),
        ("simhash_near_dedup", {None: 1, 1: 1, 3: 1}),
        ("source_mixing", {None: 1, 3: 6}),
        ("bpe_encoding", {None: 1, 1: 1, 2: 1, 3: 2}),
    ],
)
def test_stage_handles_edge_case_rows(spark, name, expected):
    rows = [
        (None, LONG, None, None, None),
        (1, None, "en", "a", 0),
        (2, "", None, "a", None),
    ]
    docs_df = table(
        spark, rows + [(3, SHORT, "en", "a", len(SHORT))] * 2, DOCUMENTS_SCHEMA
    )
    result_df = dict(STAGES)[name](spark, with_conflicting_columns(docs_df), "")
    assert (
        name == "bpe_encoding"
        or result_df.dtypes == docs_df.select(DOCUMENT_COLUMNS).dtypes
    )
    assert Counter(row.doc_id for row in result_df.collect()) == expected


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
