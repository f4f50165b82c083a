"""Tests that table-level jobs derive the correct summary columns from operator results."""

import hashlib
import struct
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from replaylake.llm import queries
from replaylake.llm.queries_sql import BASE_QUALITY_COUNTS
from replaylake.llm.vocabularies import tokenizer_file
from tests.compare import collect_sorted_rows
from tests.llm.brute_force import find_connected_components, words_of
from tests.llm.corpora import assert_matches_corpus_sql
from tests.llm.test_simhash import fingerprint


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str]:
    return dict(
        collect_sorted_rows(queries.read_corpus(spark, small_dir), "doc_id", "text")
    )


def test_encoding_digests(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.ENCODING_TOKENIZER))

    def compute_digests(text: str) -> tuple:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            tokenizer.decode(token_ids, False).encode(),
        )
        return len(token_ids), *(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )

    expected = [(doc_id, *compute_digests(text)) for doc_id, text in texts.items()]
    assert collect_sorted_rows(queries.encoding_digests(spark, small_dir)) == expected


def test_token_counts(spark, small_dir, texts):
    encode = SentencePieceProcessor(
        model_file=tokenizer_file(queries.COUNTING_MODEL)
    ).encode
    rows = collect_sorted_rows(queries.document_token_counts(spark, small_dir))
    assert [row[0] for row in rows] == list(texts) and any(row[3] for row in rows)
    for (_, n_bytes, n_tokens, over_limit, n_chars), text in zip(rows, texts.values()):
        assert (n_bytes, n_tokens) == (len(text.encode()), len(encode(text)))
        assert over_limit == (n_tokens > 4096) == (n_chars < len(text))
        if over_limit:
            assert (
                len(encode(text[:n_chars])) <= 4096 < len(encode(text[: n_chars + 1]))
            )


def test_quality_counts(spark, small_dir):
    docs_df = queries.read_corpus(spark, small_dir)
    assert_matches_corpus_sql(
        queries.quality_verdicts(spark, small_dir), docs_df, BASE_QUALITY_COUNTS
    )


def test_simhash_groups(spark, small_dir, texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    groups = find_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    expected = [
        (doc_id, f"{bits:016x}", min(groups[doc_id]))
        for doc_id, bits in fingerprints.items()
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, small_dir)) == expected


def test_mixed_words(spark, small_dir, texts):
    rows = queries.mixed_words(spark, small_dir).collect()
    sampled_word_counts = Counter()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        assert (
            row.size == len(words_of(texts[row.doc_id]))
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_word_counts[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_word_counts) == pytest.approx(
        sum(row.size for row in rows)
    )
    for (source, target), n_words in sampled_word_counts.items():
        assert (
            abs(n_words - target)
            <= max(row.size for row in rows if row.source == source) / 2
        )


def test_deduplicated_lines_are_unique(spark, small_dir, texts):
    rows = collect_sorted_rows(
        queries.deduplicated_lines(spark, small_dir), "doc_id", "text", "n_removed"
    )
    output_lines = [
        line for _, text, _ in rows for line in text.split("\n") if words_of(line)
    ]
    input_lines = [
        line for text in texts.values() for line in text.split("\n") if words_of(line)
    ]
    assert (
        len(output_lines)
        == len(set(output_lines))
        == len(input_lines) - sum(row[2] for row in rows)
    )
    assert set(output_lines) < set(input_lines)
