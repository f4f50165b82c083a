"""Near-duplicate detection with SimHash, using the anchor points of a covering code.

Every 31-bit word is within one bit of exactly one Hamming codeword, its *home* anchor. If two
words differ in at most ``t`` bits, each is within ``1 + t`` bits of the other's home. It is
therefore enough to replicate each word to all anchors within that radius and compare it with their
*residents*, the words whose home is that anchor (Afrati et al., 2014).

A code over all 64 bits would need about 10,000 replicas per fingerprint for a Hamming distance of
3. However, one of the two halves of a matching pair contains at most half of the differing bits.
Covering each half separately finds the same pairs with 31 replicas.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from replaylake.functions.sql import aliased_columns
from replaylake.llm.batches import (
    Columns,
    lengths_to_offsets,
    map_batches,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
    with_computed_columns,
)
from replaylake.llm.tables import DOCUMENT_KEY, save, unpack
from replaylake.operators.graphs import connected_components
from replaylake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    hint_shuffle_join,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Anchors with more fingerprints than this are split into tiles of about this many per side.
TILE_SIZE = 1024

_SEED = 42
_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_COMPARISON_BATCH_SIZE = 2**20


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of each ``text``, as a signed integer.

    Shingles are ASCII-lowercased word n-grams, weighted by frequency. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null or blank text gets 0.
    """
    return with_computed_columns(
        docs, partial(_compute_fingerprints, shingle_words), "fingerprint long", "text"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Transitively group documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the group) for
    every row, including duplicates. A row with a null id is linked like any other, but does not
    supply the component id. Texts without words are duplicates of each other. Other columns are
    dropped.
    """
    members = _with_representatives(docs, shingle_words, max_distance)
    return members.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, nulls last. Ties are broken deterministically.
    """
    representatives = (
        _with_representatives(docs, shingle_words, max_distance)
        .filter("key = leader")
        .select("key")
    )
    packed = docs.select(F.struct("*").alias("row"), *aliased_columns(key=DOCUMENT_KEY))
    key_window = Window.partitionBy("key").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduplicated = packed.withColumn("copy", F.row_number().over(key_window)).filter(
        "copy = 1"
    )
    return unpack(
        deduplicated.join(hint_shuffle_join(representatives), "key", "left_semi")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct fingerprints into near-duplicate groups.

    Each task emits only a spanning forest of the pairs within ``max_distance``, which preserves
    the connected components. Its input is fully sorted, so a retried task emits the same forest.
    """
    anchors = ", ".join(_anchors_of_half(half, max_distance // 2) for half in (0, 1))
    replicated = fingerprints.selectExpr("fingerprint", f"inline(concat({anchors}))")
    grid_sizes = replicated.groupBy("anchor").agg(
        *aliased_columns(
            n_rows=f"greatest(ceil(count_if(is_home) / {TILE_SIZE}), 1)",
            n_columns=f"ceil(count(*) / {TILE_SIZE})",
        )
    )
    skewed_anchors = broadcast_if_small(grid_sizes.filter("n_columns > 1"))
    # Replicate residents across one row of the tile grid, and all fingerprints across one column.
    row, column = (f"pmod(xxhash64(fingerprint), {n})" for n in ("n_rows", "n_columns"))
    tiles = f"""
        CASE WHEN n_columns IS NULL THEN array(struct(0L AS tile, is_home AS is_resident))
        ELSE concat(
            transform(sequence(0, n_rows - 1),
                r -> struct(r * n_columns + {column} AS tile, false AS is_resident)),
            transform(filter(sequence(0, n_columns - 1), c -> is_home),
                c -> struct({row} * n_columns + c AS tile, true AS is_resident))
        ) END"""
    tiled = (
        replicated.join(skewed_anchors, "anchor", "left")
        .selectExpr("anchor", "fingerprint", f"inline({tiles})")
        .repartition("anchor", "tile")
        .sortWithinPartitions("anchor", "tile", F.desc("is_resident"), "fingerprint")
    )
    return map_batches(tiled, partial(_compare_tiles, max_distance), "a long, b long")


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group representative's key (``leader``)."""
    keyed = docs.selectExpr(f"{DOCUMENT_KEY} AS key", "text")
    fingerprints = save(with_fingerprint(keyed, shingle_words).drop("text"))
    min_key = "min(struct(key.doc_id IS NULL AS is_nameless, key))"
    distinct = save(
        fingerprints.groupBy("fingerprint").agg(*aliased_columns(first=min_key))
    )
    repartitioned = distinct.select("fingerprint").repartition(
        _parallelism(docs), "fingerprint"
    )
    roots = connected_components(link_fingerprints(repartitioned, max_distance))
    components = distinct.join(
        hint_shuffle_join(roots.toDF("fingerprint", "root")), "fingerprint", "left"
    )
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = components.groupBy("root").agg(
        *aliased_columns(leader="min(first).key")
    )
    assignments = lookup_join(
        components, representatives, ["root"], spread_by="fingerprint"
    ).select("fingerprint", "leader")
    return lookup_join(fingerprints, assignments, ["fingerprint"], spread_by="key")


def _parallelism(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    Fingerprints are small but expensive to process, so partitions must not be coalesced by size.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _anchors_of_half(half: int, threshold: int) -> str:
    """Build a SQL array of the anchors within the covering radius plus ``threshold`` of one half.

    Flipping bit ``i`` XORs a word's syndrome with ``i + 1``, and codewords have syndrome 0.
    """
    flips = [[] for _ in range(2**_CHECK_BITS)]
    for n_bits in range(_COVERING_RADIUS + threshold + 1):
        for bits in combinations(range(_CODE_BITS), n_bits):
            flips[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    flip_table = ", ".join(f"array({', '.join(map(str, masks))})" for masks in flips)

    word = f"(shiftrightunsigned(fingerprint, {32 * half}) & {2**_CODE_BITS - 1})"
    parity_checks = (
        (sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check & 1), 2**check)
        for check in range(_CHECK_BITS)
    )
    syndrome = " + ".join(
        f"bit_count({word} & {mask}) % 2 * {value}" for mask, value in parity_checks
    )
    return f"""transform(array({flip_table})[{syndrome}], flip -> struct(
        ({word} ^ flip) * 2 + {half} AS anchor,
        bit_count(flip) <= {_COVERING_RADIUS} AS is_home))"""


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    text_bytes = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    return {
        "fingerprint": np.frombuffer(b"".join(map(compute_simhash, text_bytes)), "<i8")
    }


def _compare_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch, offsets in _rebatch_by_tile(batches):
        fingerprints = batch["fingerprint"].to_numpy()
        n_residents = segment_sums(
            batch["is_resident"].to_numpy(zero_copy_only=False), offsets
        )
        tile_idx = parent_indices(offsets)
        # Residents sort first within a tile, so compare each row with the preceding residents.
        n_candidates = np.minimum(
            np.arange(len(fingerprints)) - offsets[tile_idx], n_residents[tile_idx]
        )
        roots = np.arange(len(fingerprints))
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(n_candidates)[1:] // _COMPARISON_BATCH_SIZE)
        ):
            a = np.repeat(np.arange(start, end), n_candidates[start:end])
            b = concat_ranges(offsets[tile_idx[start:end]], n_candidates[start:end])
            is_match = (
                np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
                <= max_distance
            )
            roots = _union_sets(roots, a[is_match], b[is_match])
        is_linked = fingerprints != fingerprints[roots]
        yield {"a": fingerprints[is_linked], "b": fingerprints[roots[is_linked]]}


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to tile boundaries and yield each batch with its tile offsets."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        offsets = run_offsets(rows["anchor"].to_numpy(), rows["tile"].to_numpy())[:-1]
        yield rows[: offsets[-1]], offsets
        remainder = rows[offsets[-1] :]
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each ``a``, ``b`` pair; ``roots`` maps elements to their set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
