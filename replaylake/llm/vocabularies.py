"""Public tokenizer files, loaded once per worker and applied once per distinct word.

No token in these vocabularies crosses the boundary before an isolated space or newline. Texts are
therefore split into *chunks* at those boundaries, and results are cached per chunk.
"""

import base64
import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from replaylake.llm.batches import Parts, to_list_array, flatten_lists, utf8_bytes

CHUNK_CACHE_SIZE = 2**18
MAX_CACHED_CHUNK_LENGTH = 48
PIECE_SPACE = "▁"

# Pre-tokenization regex for tiktoken rank files, which do not include one.
_RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# UTF-8 lead bytes of non-ASCII whitespace, and the last byte of PIECE_SPACE.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PIECE_SPACE_LAST_BYTE = 0x81

# Serialized protobuf for "normalizer_spec { add_dummy_prefix: false }". Appending it to a model
# overrides that setting.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"

_PROBE_TEXT = " It's  one of the\nways, in 2 ﬁne\tlines \n"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in ``folder`` (default ``$TOKENIZER_DIR``), used on every node."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_chunks(texts: pa.Array) -> Parts:
    """Split texts before each space or newline that has no adjacent whitespace."""
    data, offsets = utf8_bytes(texts)
    separator_idx = 1 + np.flatnonzero(
        (data[1:-1] == ord(" ")) | (data[1:-1] == ord("\n"))
    )
    prev_bytes = data[separator_idx - 1]
    next_bytes = data[separator_idx + 1]
    is_isolated = (prev_bytes > ord(" ")) & (next_bytes > ord(" "))
    is_isolated &= (prev_bytes != _PIECE_SPACE_LAST_BYTE) & ~np.isin(
        next_bytes, _UNICODE_SPACE_LEAD_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separator_idx[is_isolated]] = is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return Parts.of(chunks, np.searchsorted(chunk_offsets, offsets))


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text, as SentencePiece does. Nulls are treated as empty strings."""
    return pc.utf8_replace_slice(texts.fill_null(""), 0, 0, " ")


class ChunkMap:
    """Maps chunks to integer sequences, with an LRU cache for short chunks.

    The cache is stored in two Arrow arrays, most recent first, using a fifth of a dict's memory.
    """

    def __init__(self, func: Callable[[str], Sequence[int]]):
        self._compute = func
        self._chunks = pa.array([], pa.large_string())
        self._results = pa.array([], pa.list_(pa.int32()))

    def __call__(self, chunks: Parts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results of all chunks and each text's offsets into them."""
        results = self._results_of(chunks.distinct.cast(pa.large_string()))
        values, offsets = flatten_lists(results.take(chunks.codes))
        return values, offsets[chunks.bounds]

    def _results_of(self, unique_chunks: pa.Array) -> pa.Array:
        batch_idx = pc.index_in(self._chunks, unique_chunks).fill_null(-1).to_numpy()
        is_hit = batch_idx >= 0
        result_idx = np.full(len(unique_chunks), -1)
        result_idx[batch_idx[is_hit]] = np.flatnonzero(is_hit)
        (miss_idx,) = np.nonzero(result_idx < 0)
        result_idx[miss_idx] = len(self._chunks) + np.arange(len(miss_idx))

        values, offsets = array("i"), array("q", [0])
        for chunk in unique_chunks.take(miss_idx).to_numpy(zero_copy_only=False):
            values.extend(self._compute(chunk))
            offsets.append(len(values))
        computed = to_list_array(np.asarray(values), np.asarray(offsets))
        results = pa.concat_arrays([self._results, computed]).take(result_idx)

        is_cacheable = (
            pc.binary_length(unique_chunks).to_numpy() <= MAX_CACHED_CHUNK_LENGTH
        )
        retained_idx = np.flatnonzero(np.append(is_cacheable, ~is_hit))[
            :CHUNK_CACHE_SIZE
        ]
        self._chunks = pa.concat_arrays([unique_chunks, self._chunks]).take(
            retained_idx
        )
        self._results = pa.concat_arrays([results, self._results]).take(retained_idx)
        return results


class Vocabulary:
    """A tokenizer that is applied chunk by chunk.

    ``fallback_ids`` are the tokens that represent a single byte of a non-ASCII character.
    """

    def __init__(self, encode: Callable[[str], list[int]], fallback_ids: Sequence[int]):
        self.encode = encode
        self.encode_chunks = ChunkMap(encode)
        self.fallback_ids = np.array(fallback_ids, np.int32)
        if self.encode_chunks(split_chunks(pa.array([_PROBE_TEXT])))[
            0
        ].tolist() != encode(_PROBE_TEXT):
            raise ValueError(
                "The tokenizer has tokens that reach across the start of a word"
            )


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``.json``, ``.model`` or ``.tiktoken`` file.

    Encoding adds no special tokens or leading space.
    """
    non_ascii_bytes = range(0x80, 0x100)
    match Path(path).suffix:
        case ".json":
            tokenizer = load_tokenizer(path)
            # Byte-level vocabularies represent bytes 0x80 and above with these characters.
            byte_tokens = map(chr, [*range(0xA1, 0x100), *range(0x122, 0x144)])
            fallback_ids = [
                token_id
                for token_id in map(tokenizer.token_to_id, byte_tokens)
                if token_id is not None
            ]
            encode = partial(tokenizer.encode, add_special_tokens=False)
            return Vocabulary(lambda text: encode(text).ids, fallback_ids)
        case ".model":
            model = load_piece_model(path)
            return Vocabulary(
                model.encode, [model[f"<0x{byte:02X}>"] for byte in non_ascii_bytes]
            )
        case ".tiktoken":
            entries = map(bytes.split, Path(path).read_bytes().splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
            encoding = tiktoken.Encoding(
                path,
                pat_str=_RANK_FILE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            return Vocabulary(
                encoding.encode_ordinary, [ranks[bytes([b])] for b in non_ascii_bytes]
            )
    raise ValueError(f"Not a known kind of tokenizer file: {path}")


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``.json`` tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def load_piece_model(path: str) -> SentencePieceProcessor:
    """Load a SentencePiece model with its dummy prefix disabled; callers add the leading space.

    Models that apply other normalization or have pieces crossing word boundaries are rejected.
    """
    model = SentencePieceProcessor(model_file=path)
    if model.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(" ", PIECE_SPACE):
        raise ValueError(
            f"The model changes texts by more than a leading space: {path}"
        )
    crosses_word_boundary = re.compile(f"[^{PIECE_SPACE}\n][{PIECE_SPACE}\n]").search
    if any(map(crosses_word_boundary, model.id_to_piece(list(range(len(model)))))):
        raise ValueError(
            f"The model has pieces that reach across the start of a word: {path}"
        )
    return SentencePieceProcessor(
        model_proto=model.serialized_model_proto() + _NO_LEADING_SPACE
    )
