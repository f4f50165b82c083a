"""Compute the exact token count of every prefix of a text using dynamic programming.

Under BPE, dropping the last token of an encoding gives the encoding of the remaining text. A prefix
therefore has one more token than the prefix before its last token, and that token is the only
suffix that does not merge with the preceding token. Counting the full text's tokens up to a
position would be wrong, because a truncated word is tokenized differently.
"""

from functools import cache, lru_cache, partial
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from replaylake.llm.batches import Columns, to_list_array, with_computed_columns
from replaylake.llm.vocabularies import (
    PIECE_SPACE,
    ChunkMap,
    load_piece_model,
    split_chunks,
    with_leading_space,
)

_PAIR_CACHE_SIZE = 2**18


def with_prefix_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``prefix_counts`` and ``n_tokens`` for each row's ``text``.

    Element ``i`` of the array is the token count of the first ``i`` characters. The model must be
    a SentencePiece BPE model with byte fallback. Null or empty text yields ``[0]``. Rows are
    processed independently, so duplicate rows and other columns are preserved.
    """
    count_fn = partial(_prefix_counts, model_path)
    with_counts = with_computed_columns(
        docs, count_fn, "prefix_counts array<int>", "text"
    )
    return with_counts.withColumn(
        "n_tokens", F.element_at("prefix_counts", -1).cast("long")
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Look up the token count of the first ``n_chars`` characters in ``prefix_counts``."""
    last_idx = F.size("prefix_counts") - 1
    return F.get(
        "prefix_counts",
        F.greatest(F.lit(0), F.least(F.lit(n_chars), last_idx)).cast("int"),
    )


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens.

    A negative or null budget yields 0. Counts can decrease as a word is completed, so the search
    does not stop at the first prefix that exceeds the budget.
    """
    valid_lengths = F.transform(
        "prefix_counts", lambda count, n_chars: F.when(count <= budget, n_chars)
    )
    return F.coalesce(F.array_max(valid_lengths), F.lit(0))


def truncate(df: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate the ``text`` and counts from :func:`with_prefix_counts` to ``budget`` tokens."""
    n_chars = longest_prefix_within(budget)
    truncated = df.withColumn("prefix_counts", F.slice("prefix_counts", 1, n_chars + 1))
    return truncated.withColumns(
        {
            "text": F.left("text", F.size("prefix_counts") - 1),
            "n_tokens": F.element_at("prefix_counts", -1).cast("long"),
        }
    )


class PrefixCounter:
    """Computes prefix token counts for one model using dynamic programming."""

    def __init__(self, model: SentencePieceProcessor):
        if not model.is_byte(model["<0x80>"]):
            raise ValueError("Prefix counts need a model with byte fallback")
        self._model = model
        self._pieces = ahocorasick.Automaton()
        for token_id in range(len(model)):
            if not (
                model.is_control(token_id)
                or model.is_unknown(token_id)
                or model.is_byte(token_id)
            ):
                self._pieces.add_word(piece := model.id_to_piece(token_id), piece)
        self._pieces.make_automaton()
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._is_own_encoding)

    def steps(self, text: str) -> list[int]:
        """Return the token count delta for each character of ``text``."""
        text = text.replace(" ", PIECE_SPACE)
        last_tokens, counts, n_processed = [""], [0], 0

        def apply_byte_fallback(characters: str) -> int:
            for character in characters:
                last_tokens.append(character)
                counts.append(counts[-1] + len(character.encode()))
            return len(characters)

        # The automaton yields every matching piece, ordered by end position.
        for end_idx, piece in self._pieces.iter(text):
            if end_idx > n_processed:
                n_processed += apply_byte_fallback(text[n_processed:end_idx])
            if end_idx == n_processed and self._stay_apart(
                last_tokens[-len(piece)], piece
            ):
                counts.append(counts[-len(piece)] + 1)
                last_tokens.append(piece)
                n_processed += 1
        apply_byte_fallback(text[n_processed:])
        return list(map(sub, counts[1:], counts))

    def _is_own_encoding(self, left: str, right: str) -> bool:
        return self._model.encode(left + right)[-1] == self._model[right]


@cache
def _load_chunk_steps(model_path: str) -> ChunkMap:
    return ChunkMap(PrefixCounter(load_piece_model(model_path)).steps)


def _prefix_counts(model_path: str, texts: pa.Array) -> Columns:
    # The model expects a leading space. Its slot is reused for the count of the empty prefix.
    deltas, offsets = _load_chunk_steps(model_path)(
        split_chunks(with_leading_space(texts))
    )
    starts = offsets[:-1]
    counts = np.cumsum(deltas, dtype=np.int32)
    counts -= np.repeat(counts[starts] - deltas[starts], np.diff(offsets))
    counts[starts] = 0
    return {"prefix_counts": to_list_array(counts, offsets)}
