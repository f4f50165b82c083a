"""BPE encoding by tree concatenation, and decoding.

Long texts are recursively split in half, ignoring word boundaries, into short leaves that are
encoded in parallel. The encodings are then merged bottom-up by re-encoding a window around each
boundary and expanding it until its tokens match both sides. The result is exact, because a token
sequence is a valid encoding if every adjacent pair is (Berglund and van der Merwe, 2023).
"""

import unicodedata
from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial
from itertools import pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from replaylake.functions.sql import aliased_columns
from replaylake.llm.batches import (
    Columns,
    to_list_array,
    flatten_lists,
    with_computed_columns,
)
from replaylake.llm.vocabularies import load_tokenizer, load_vocabulary, split_chunks

LEAF_CHARS = 16_384

# Initial context on each side of a merge boundary. Must cover the longest special token.
_INITIAL_CONTEXT_CHARS = 64
_MIN_MATCHING_TOKENS = 3


class EncodedText(NamedTuple):
    """A text and its exact encoding."""

    text: str
    ids: np.ndarray


def encode(
    docs: DataFrame, tokenizer_path: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Encode each ``text`` with a ``.json`` tokenizer and return ``doc_id`` and ``token_ids``.

    Texts of up to ``leaf_chars`` characters are encoded as a single leaf, without a shuffle. Each
    input row produces one output row, including duplicates and rows with null ids. Null or empty
    texts yield no tokens, and no special tokens are added. Other columns are dropped.
    """
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    is_long = f"octet_length(text) > {leaf_chars} AND length(text) > {leaf_chars}"

    def encode_leaves(leaves: DataFrame) -> DataFrame:
        encode_batch = partial(_encode_leaves, tokenizer_path)
        return with_computed_columns(
            leaves, encode_batch, "token_ids array<int>", "text"
        )

    split_docs = with_computed_columns(
        texts.filter(is_long),
        partial(_split_leaves_batch, leaf_chars),
        "leaves array<string>",
        "text",
    )
    # The shuffle that counts duplicate rows also distributes each text's leaves across tasks.
    leaves = (
        split_docs.selectExpr("doc_id", "unhex(sha2(text, 256)) AS digest", "leaves")
        .selectExpr("doc_id", "digest", "posexplode(leaves) AS (place, text)")
        .groupBy("doc_id", "digest", "place", "text")
        .agg(*aliased_columns(n_rows="count(*)"))
    )
    leaves_by_doc = (
        encode_leaves(leaves)
        .groupBy("doc_id", "digest", "n_rows")
        .agg(
            *aliased_columns(
                leaves="sort_array(collect_list(struct(place, text, token_ids)))"
            )
        )
    )
    merge_batch = partial(_merge_leaves_batch, tokenizer_path)
    merged = with_computed_columns(
        leaves_by_doc,
        merge_batch,
        "token_ids array<int>",
        "leaves.text",
        "leaves.token_ids",
    )
    long_docs = merged.selectExpr(
        "doc_id", "token_ids", "explode(sequence(1, n_rows)) AS copy"
    )
    return (
        encode_leaves(texts.filter(f"NOT ({is_long})"))
        .drop("text")
        .union(long_docs.drop("copy"))
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``decoded``, the text of each row's ``token_ids``, including special tokens.

    Null or empty lists decode to an empty string. Null and unknown ids within a list are skipped.
    """
    return with_computed_columns(
        df, partial(_decode_batch, tokenizer_path), "decoded string", "token_ids"
    )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively split a text into ordered leaves of at most ``leaf_chars`` characters."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_encodings(
    leaves: Sequence[EncodedText], encode_text: Callable[[str], list[int]]
) -> EncodedText:
    """Recursively merge encoded leaves into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_encodings(leaves[:middle], encode_text)
    return _join(left, merge_encodings(leaves[middle:], encode_text), encode_text)


def _join(
    left: EncodedText, right: EncodedText, encode_text: Callable[[str], list[int]]
) -> EncodedText:
    # Normalisation may reorder a whole run of combining marks, so the window must extend past it.
    context_chars = _INITIAL_CONTEXT_CHARS + max(
        _count_leading_marks(reversed(left.text)), _count_leading_marks(right.text)
    )
    while True:
        tail, head = left.text[-context_chars:], right.text[:context_chars]
        tail_ids, head_ids, window_ids = (
            np.array(encode_text(text), np.int32) for text in (tail, head, tail + head)
        )
        n_left = _count_replaced_tokens(
            left.ids, tail_ids, window_ids, context_chars >= len(left.text)
        )
        n_right = _count_replaced_tokens(
            right.ids[::-1],
            head_ids[::-1],
            window_ids[::-1],
            context_chars >= len(right.text),
        )
        if n_left is not None and n_right is not None:
            boundary_ids = window_ids[
                len(tail_ids) - n_left : len(window_ids) - (len(head_ids) - n_right)
            ]
            ids = np.concatenate(
                [left.ids[: len(left.ids) - n_left], boundary_ids, right.ids[n_right:]]
            )
            return EncodedText(left.text + right.text, ids)
        context_chars *= 2


def _count_replaced_tokens(
    side_ids: np.ndarray,
    context_ids: np.ndarray,
    window_ids: np.ndarray,
    covers_side: bool,
) -> int | None:
    """Return how many trailing ``side_ids`` the window replaces, or None if too few tokens match.

    ``context_ids`` encodes this side's part of the window in isolation. It shares a suffix with
    ``side_ids`` and a prefix with ``window_ids``, so the two encodings match where these overlap.
    """
    n_changed = len(context_ids) - _common_prefix_length(context_ids, window_ids)
    n_matching = _common_prefix_length(context_ids[::-1], side_ids[::-1]) - n_changed
    return n_changed if covers_side or n_matching >= _MIN_MATCHING_TOKENS else None


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    return int(np.append(a[:length] != b[:length], True).argmax())


def _count_leading_marks(characters: Iterable[str]) -> int:
    return sum(
        1 for _ in takewhile(lambda c: unicodedata.category(c)[0] == "M", characters)
    )


def _split_leaves_batch(leaf_chars: int, texts: pa.Array) -> Columns:
    return {
        "leaves": [split_into_leaves(text, leaf_chars) for text in texts.to_pylist()]
    }


def _encode_leaves(path: str, texts: pa.Array) -> Columns:
    return {
        "token_ids": to_list_array(
            *load_vocabulary(path).encode_chunks(split_chunks(texts))
        )
    }


def _merge_leaves_batch(path: str, leaf_texts: pa.Array, leaf_ids: pa.Array) -> Columns:
    def merge_leaves(texts: list[str], lists: pa.ListScalar) -> np.ndarray:
        ids, offsets = flatten_lists(lists.values)
        leaves = [
            EncodedText(text, ids[start:end])
            for text, (start, end) in zip(texts, pairwise(offsets))
        ]
        return merge_encodings(leaves, load_vocabulary(path).encode).ids

    return {"token_ids": list(map(merge_leaves, leaf_texts.to_pylist(), leaf_ids))}


def _decode_batch(path: str, lists: pa.Array) -> Columns:
    tokenizer = load_tokenizer(path)
    token_strings = _load_token_strings(path)
    ids, offsets = flatten_lists(lists, null_item=-1)
    unknown_indices = np.flatnonzero((ids < 0) | (ids >= len(token_strings)))
    ids, offsets = np.delete(ids, unknown_indices), offsets - np.searchsorted(
        unknown_indices, offsets
    )
    if tokenizer.decoder is None:
        return {
            "decoded": pc.binary_join(
                to_list_array(token_strings.take(ids), offsets), " "
            )
        }
    decode_ids = partial(tokenizer.decode, skip_special_tokens=False)
    return {
        "decoded": [
            decode_ids(ids[start:end].tolist()) for start, end in pairwise(offsets)
        ]
    }


@cache
def _load_token_strings(path: str) -> pa.Array:
    tokenizer = load_tokenizer(path)
    return pa.array(
        map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
    )
