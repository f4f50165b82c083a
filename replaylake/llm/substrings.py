"""Cross-document substring deduplication using fixed-size blocks as anchors.

1. Index each document by its non-overlapping blocks of half a window. Every window, at any
   offset, fully contains one of these blocks.
2. Probe the index with every rolling block of every document. A block matched by another
   document is an *anchor*, and only the passages around anchors are processed further.
3. Extend each anchor to every full window that contains it. Pairwise comparison would be
   quadratic in a passage's frequency, so windows are grouped by a 96-bit fingerprint instead and
   kept only in the earliest document. The duplicates are merged into maximal spans.

There is one probe per word in the corpus. To keep probing cheap, documents are hash-partitioned
into *bundles*, and each bundle sends one list of distinct 32-bit hashes to each index *shard*.
Bundles and shards grow in number, not in size, with the corpus. A false positive only adds work
in step 3.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from replaylake.functions.sql import aliased_columns, sum_columns
from replaylake.llm.batches import (
    Columns,
    Parts,
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    map_batches,
    map_cogroups,
    map_groups,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    split_words,
    with_computed_columns,
)
from replaylake.llm.tables import DOCUMENT_KEY, pack_and_join, save, unpack

WINDOW_WORDS = 50
BUNDLE_BYTES = 2 * 2**20
BUNDLES_PER_SHARD = 8

_SPANS = "array<struct<start: int, end: int>>"


def find_repeats(
    docs: DataFrame, window_words: int = WINDOW_WORDS, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Return the ``key`` and maximal ``repeats`` of each document with duplicate spans.

    A repeat is a zero-based, half-open span of words, ``[start, end)``, covered by windows that
    also occur in a document with a smaller ``doc_id``.
    """
    texts = docs.dropna(subset=["doc_id", "text"]).selectExpr(
        f"{DOCUMENT_KEY} AS key", "text"
    )
    passages = save(_passages_around_anchors(texts, window_words, bundle_bytes))
    fingerprints = map_batches(
        passages,
        partial(map, partial(_fingerprint_windows, window_words)),
        "doc_id long, digest long, start int, end int, high long, low int, has_lost boolean",
    )
    is_repeat = "has_lost OR doc_id > min(doc_id) OVER (PARTITION BY high, low)"
    duplicates = (
        fingerprints.selectExpr(
            "doc_id", "digest", "start", "end", f"{is_repeat} AS is_repeat"
        )
        .filter("is_repeat")
        .groupBy("doc_id", "digest")
        .agg(*aliased_columns(spans="collect_list(shiftleft(bigint(start), 32) + end)"))
    )
    merged = with_computed_columns(
        duplicates, _merge_spans_batch, f"repeats {_SPANS}", "spans"
    )
    return merged.selectExpr("struct(doc_id, digest) AS key", "repeats")


def remove_repeats(
    docs: DataFrame, window_words: int = WINDOW_WORDS, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Add or replace ``repeats``, ``n_words``, ``n_removed`` and ``kept_text``.

    The remaining words are joined by single spaces. Duplicates are detected on the original input,
    ignoring repeats within a document or among rows with the same id. Rows with a null id are
    excluded from matching. Null text has no words. All rows and other columns are preserved.
    """
    joined = pack_and_join(
        docs, find_repeats(docs, window_words, bundle_bytes), DOCUMENT_KEY
    )
    schema = "n_words long, n_removed long, kept_text string"
    return unpack(
        with_computed_columns(
            joined, _remove_spans, schema, "row.text", "repeats.start", "repeats.end"
        ),
        repeats="coalesce(repeats, array())",
        n_words="n_words",
        n_removed="n_removed",
        kept_text="kept_text",
    )


def _passages_around_anchors(
    texts: DataFrame, window_words: int, bundle_bytes: int
) -> DataFrame:
    (n_bytes,) = texts.agg(*sum_columns(n_bytes="octet_length(text)")).first()
    n_bundles = max(math.ceil(n_bytes / bundle_bytes), 1)
    index = _BlockIndex(window_words, math.ceil(n_bundles / BUNDLES_PER_SHARD))
    bundled = texts.selectExpr(
        f"pmod(xxhash64(key), {n_bundles}) AS bundle", "key.*", "text"
    )
    probes = map_groups(
        bundled,
        ["bundle"],
        index.send_probes,
        "shard long, bundle long, blocks array<int>, probes array<int>",
    )
    hits = map_groups(
        probes, ["shard"], index.answer, "bundle long, shard long, hits array<int>"
    )
    schema = "doc_id long, digest long, start int, text string"
    return map_cogroups(bundled, hits, ["bundle"], index.cut_passages, schema)


@dataclass(frozen=True)
class _BlockIndex:
    """A sharded block index. Each block is keyed by its shard id and 32 bits of its hash."""

    window_words: int
    n_shards: int

    @property
    def block_words(self) -> int:
        return (self.window_words + 1) // 2

    def send_probes(self, bundle: pa.RecordBatch) -> Columns:
        """Group blocks and probes by shard, emitting a probe twice if several documents have it."""
        words = split_words(bundle["text"])
        starts, doc_idx, block_keys = self._rolling_blocks(words)
        blocks = block_keys[(starts - words.bounds[doc_idx]) % self.block_words == 0]
        order = np.argsort(block_keys)
        run_starts = run_offsets(block_keys[order])[:-1]
        min_doc, max_doc = (
            ufunc.reduceat(doc_idx[order], run_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        probes = np.repeat(block_keys[order[run_starts]], 1 + (min_doc < max_doc))
        shards = _distinct(probes >> 32)

        def group_by_shard(values: np.ndarray) -> pa.Array:
            offsets = np.append(np.searchsorted(values, shards << 32), len(values))
            return to_list_array(values.astype(np.int32), offsets)

        return {
            "shard": shards,
            "bundle": np.full(len(shards), bundle["bundle"][0].as_py()),
            "blocks": group_by_shard(_distinct(blocks)),
            "probes": group_by_shard(probes),
        }

    def answer(self, shard: pa.RecordBatch) -> Columns:
        """Return each bundle's probes that match an indexed block found in multiple documents."""
        blocks, _ = flatten_lists(shard["blocks"])
        probes, offsets = flatten_lists(shard["probes"])
        sorted_probes = np.sort(probes)
        duplicates = pa.array(
            sorted_probes[1:][sorted_probes[1:] == sorted_probes[:-1]]
        )
        anchors = duplicates.filter(pc.is_in(duplicates, pa.array(blocks)))
        is_hit = pc.is_in(probes, anchors).to_numpy(zero_copy_only=False)
        hits = to_list_array(probes[is_hit], lengths_to_offsets(is_hit)[offsets])
        matches = shard.append_column("hits", hits)
        return matches.filter(pc.greater(pc.list_value_length(hits), 0))

    def cut_passages(self, bundle: pa.RecordBatch, matches: pa.RecordBatch) -> Columns:
        """Extract the passages covered by any window that contains an anchor."""
        words = split_words(bundle["text"])
        starts, doc_idx, block_keys = self._rolling_blocks(words)
        hits, offsets = flatten_lists(matches["hits"])
        anchors = matches["shard"].to_numpy()[
            parent_indices(offsets)
        ] << 32 | hits.view(np.uint32)
        is_anchor = pc.is_in(block_keys, pa.array(anchors)).to_numpy(
            zero_copy_only=False
        )
        starts = starts[is_anchor]
        doc_idx = doc_idx[is_anchor]
        doc_idx, starts, ends = _merge_spans(
            doc_idx,
            np.maximum(
                starts + self.block_words - self.window_words, words.bounds[doc_idx]
            ),
            np.minimum(starts + self.window_words, words.bounds[doc_idx + 1]),
        )
        return {
            "doc_id": bundle["doc_id"].take(doc_idx),
            "digest": bundle["digest"].take(doc_idx),
            "start": starts - words.bounds[doc_idx],
            "text": _join_words(
                words,
                concat_ranges(starts, ends - starts),
                lengths_to_offsets(ends - starts),
            ),
        }

    def _rolling_blocks(
        self, words: Parts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, doc_idx = _window_starts(words, self.block_words)
        hashes = _rolling_hashes(words, self.block_words, seed=0)[starts]
        return starts, doc_idx, (hashes % np.uint64(self.n_shards << 32)).view(np.int64)


def _fingerprint_windows(window_words: int, passages: pa.RecordBatch) -> Columns:
    """Fingerprint a batch's windows, flagging duplicates of an earlier document in the batch."""
    words = split_words(passages["text"])
    starts, passage_idx = _window_starts(words, window_words)
    high = _rolling_hashes(words, window_words, seed=1)[starts].view(np.int64)
    low = _rolling_hashes(words, window_words, seed=2)[starts].astype(np.int32)
    doc_ids = passages["doc_id"].to_numpy()
    digests = passages["digest"].to_numpy()
    starts += passages["start"].to_numpy()[passage_idx] - words.bounds[passage_idx]

    order = np.argsort(high)
    offsets = run_offsets(high[order], low[order])
    ids = doc_ids[passage_idx[order]]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ids > np.repeat(
        np.minimum.reduceat(ids, offsets[:-1]), np.diff(offsets)
    )
    is_candidate = ~is_duplicate
    dup_idx, dup_starts, dup_ends = _merge_spans(
        passage_idx[is_duplicate],
        starts[is_duplicate],
        starts[is_duplicate] + window_words,
    )
    row_idx = np.append(passage_idx[is_candidate], dup_idx)
    # Known duplicates need no further matching, so their shuffle key is their doc_id and position.
    return {
        "doc_id": doc_ids[row_idx],
        "digest": digests[row_idx],
        "start": np.append(starts[is_candidate], dup_starts),
        "end": np.append(starts[is_candidate] + window_words, dup_ends),
        "high": np.append(high[is_candidate], doc_ids[dup_idx]),
        "low": np.append(low[is_candidate], dup_starts),
        "has_lost": np.arange(len(row_idx)) >= is_candidate.sum(),
    }


def _merge_spans_batch(lists: pa.Array) -> Columns:
    spans, offsets = flatten_lists(lists)
    doc_idx = parent_indices(offsets)
    spans = spans[np.argsort(doc_idx << 32 | spans >> 32)]
    doc_idx, starts, ends = _merge_spans(doc_idx, spans >> 32, spans & 0xFFFFFFFF)
    merged = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "repeats": to_list_array(
            merged, np.searchsorted(doc_idx, np.arange(len(offsets)))
        )
    }


def _remove_spans(
    texts: pa.Array, start_lists: pa.Array, end_lists: pa.Array
) -> Columns:
    words = split_words(texts)
    (starts, offsets), (ends, _) = flatten_lists(start_lists), flatten_lists(end_lists)
    keep_mask = np.ones(len(words.codes), bool)
    keep_mask[
        concat_ranges(words.bounds[parent_indices(offsets)] + starts, ends - starts)
    ] = False
    kept_offsets = lengths_to_offsets(keep_mask)[words.bounds]
    return {
        "n_words": np.diff(words.bounds),
        "n_removed": np.diff(words.bounds - kept_offsets),
        "kept_text": _join_words(words, keep_mask, kept_offsets),
    }


def _merge_spans(
    text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per text. Input must be sorted by text and start."""
    max_end = np.maximum.accumulate(text_idx << 32 | ends)
    is_first = np.ones(len(text_idx), bool)
    is_first[1:] = (text_idx << 32 | starts)[1:] > max_end[:-1]
    return (
        text_idx[is_first],
        starts[is_first],
        np.maximum.reduceat(ends, np.flatnonzero(is_first)),
    )


def _window_starts(words: Parts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and text index of every full window."""
    n_windows = np.maximum(np.diff(words.bounds) - length + 1, 0)
    return concat_ranges(words.bounds[:-1], n_windows), parent_indices(
        lengths_to_offsets(n_windows)
    )


def _rolling_hashes(words: Parts, length: int, seed: int) -> np.ndarray:
    """Hash the ``length`` words starting at each position by repeatedly doubling the width."""
    unique_words = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, unique_words, repeat(seed)), np.uint64)[
        words.codes
    ]
    width = 1
    while step := min(width, length - width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
        width += step
    return mix64(hashes)


def _join_words(words: Parts, selection: np.ndarray, offsets: np.ndarray) -> pa.Array:
    decoded = words.distinct.cast(pa.string()).take(words.codes[selection])
    return pc.binary_join(to_list_array(decoded, offsets), " ")


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]
