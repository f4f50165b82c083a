"""Corpus-wide removal of near-duplicate lines, running entirely in the JVM.

Each distinct line gets a MinHash signature of its character shingles. Lines that share an LSH band
are verified by exact Jaccard similarity, and only the first occurrence in each connected component
of identical or similar lines is kept.
"""

import random
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylake.functions.sql import literal, aliased_columns
from replaylake.llm.tables import DOCUMENT_KEY, pack_and_join, save, unpack
from replaylake.operators.graphs import connected_components
from replaylake.operators.joins import lookup_join, hint_shuffle_join

# A bucket's remaining comparisons are partitioned into tiles of about this many lines per side.
TILE_SIZE = 256

_DENSIFICATION_PROBES = 12
_SHINGLES_PER_ROW = 8
_SKETCH_WORDS = 16
_WHITE_SPACE = " \t\v\f\r"


@dataclass(frozen=True)
class LineSimilarity:
    """MinHash LSH settings. Lines match if their Jaccard similarity is at least ``threshold``."""

    threshold: float = 0.8
    shingle_chars: int = 8
    n_bands: int = 10
    band_hashes: int = 4

    def __post_init__(self):
        if not 0 < self.n_bands * self.band_hashes < 64:
            raise ValueError("A signature has between 1 and 63 hashes")

    def recall(self, similarity: float) -> float:
        """Estimate the probability that two lines with this similarity share an LSH band."""
        return 1 - (1 - similarity**self.band_hashes) ** self.n_bands


def remove_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines in ``text``, and add or replace ``n_lines`` and ``removed_lines``.

    Lines are split on line feeds and numbered from 0. Each duplicate group keeps the line with the
    lowest ``doc_id`` (nulls first), then the lowest line number. Blank lines are always kept, and
    lines shorter than a shingle only match exact duplicates. Rows with the same id and text are
    treated as one document and get the same result. Null text stays null and has no lines. All
    rows and other columns are kept.
    """
    removed_lines = (
        find_duplicates(docs, similarity)
        .groupBy(*aliased_columns(key="struct(place.doc_id, place.digest)"))
        .agg(*aliased_columns(removed="sort_array(collect_set(place.line_no))"))
    )
    # The outer lambda ensures the text is split only once wherever Spark inlines this expression.
    retained_lines = r"""transform(array(split(row.text, '\n')), lines ->
        transform(array_except(sequence(0, size(lines) - 1), removed), no -> lines[no]))[0]"""
    n_newlines = r"octet_length(row.text) - octet_length(replace(row.text, '\n'))"
    return unpack(
        pack_and_join(docs, removed_lines, DOCUMENT_KEY),
        text=rf"if(removed IS NULL, row.text, array_join({retained_lines}, '\n'))",
        n_lines=f"coalesce({n_newlines} + 1, 0)",
        removed_lines="coalesce(removed, array())",
    )


def find_duplicates(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return the location of each duplicate (``place``) and of its retained line (``keeper``)."""
    lines = save(_compute_line_signatures(docs, similarity))
    members = save(_find_candidate_buckets(lines))
    candidates = members.selectExpr("id", "true AS is_candidate").distinct()
    possible_duplicates = (
        lookup_join(lines.drop("bands"), candidates, ["id"], "left", spread_by="id")
        .filter("is_candidate OR n_copies > 1")
        .drop("n_copies")
    )
    occurrences = save(
        lookup_join(
            _line_occurrences(docs),
            possible_duplicates,
            ["high", "low"],
            spread_by="place",
        ).selectExpr("id", "place", "if(is_candidate, line, NULL) AS line")
    )
    texts = save(occurrences.filter("line IS NOT NULL").select("id", "line").distinct())
    components = _group_similar(members, texts, similarity)
    clustered = _with_component(occurrences.drop("line"), components, spread_by="place")
    first_occurrences = clustered.groupBy("component").agg(
        *aliased_columns(keeper="min(place)")
    )
    joined = lookup_join(clustered, first_occurrences, ["component"], spread_by="place")
    return joined.filter("place != keeper").select("place", "keeper")


def _line_occurrences(docs: DataFrame) -> DataFrame:
    """Return every non-blank line with its 128-bit hash, split into ``high`` and ``low``."""
    split_docs = docs.selectExpr(
        f"{DOCUMENT_KEY} AS key", r"split(text, '\n') AS lines"
    )
    lines = split_docs.selectExpr("key", "posexplode_outer(lines) AS (line_no, line)")
    return lines.filter(
        f"trim(LEADING {literal(_WHITE_SPACE)} FROM line) != ''"
    ).selectExpr(
        "xxhash64(line) AS high",
        "xxhash64(1, line) AS low",
        "struct(key.doc_id, line_no, key.digest) AS place",
        "line",
    )


def _compute_line_signatures(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the ``id``, hash, ``n_copies`` and LSH ``bands`` of each distinct line.

    Uses one-permutation hashing: each shingle is hashed once and each bin of the hash range keeps
    its minimum, so a signature depends only on the line's shingle set. Empty bins are densified by
    probing others in a fixed random order (Shrivastava, 2017). Shingles are aggregated map-side,
    so neither they nor the texts are shuffled.
    """
    n_bins = similarity.n_bands * similarity.band_hashes

    def bin_min_sql(index: int) -> str:
        ranks = (
            f"if(bin_{i} = {index}, rank_{i}, NULL)" for i in range(_SHINGLES_PER_ROW)
        )
        return f"min(least({', '.join(ranks)})) FILTER (WHERE (occupied & {2**index}L) != 0)"

    min_exprs = {f"min_{index}": bin_min_sql(index) for index in range(n_bins)}
    bin_minima = (
        _binned_shingles(docs, n_bins, similarity)
        .groupBy("high", "low")
        .agg(*aliased_columns(n_copies="count_if(at = 1)", **min_exprs))
    )
    rng, bin_cols = random.Random(0), list(min_exprs)
    probe_orders = (
        ", ".join(rng.sample(bin_cols, min(_DENSIFICATION_PROBES, n_bins)))
        for _ in bin_cols
    )
    signature = [
        f"coalesce({col}, {probes}, lowest)"
        for col, probes in zip(bin_cols, probe_orders)
    ]
    bands = (
        f"xxhash64({band}, {', '.join(signature[band :: similarity.n_bands])})"
        for band in range(similarity.n_bands)
    )
    return bin_minima.selectExpr(
        "*", f"least(NULL, {', '.join(bin_cols)}) AS lowest"
    ).selectExpr(
        "monotonically_increasing_id() AS id",
        "high",
        "low",
        "n_copies",
        f"array({', '.join(bands)}) AS bands",
    )


def _binned_shingles(
    docs: DataFrame, n_bins: int, similarity: LineSimilarity
) -> DataFrame:
    """Return each shingle's bin and rank within it, batched into rows starting at offset ``at``.

    Batching updates a line's minima once per row, and only for bins set in the ``occupied``
    bitmask. The last row of a line is padded by repeating its last shingle.
    """
    hash_exprs, bin_exprs = {}, {}
    for i in range(_SHINGLES_PER_ROW):
        hash_exprs[f"hash_{i}"] = _shingle_hash(
            "wide", f"least(at + {4 * i}, last)", similarity
        )
        bin_exprs[f"bin_{i}"] = f"int((hash_{i} >>> 32) * {n_bins} >> 32)"
        bin_exprs[f"rank_{i}"] = f"int(hash_{i} & {2**24 - 1})"
    occupied_mask = " | ".join(
        f"shiftleft(1L, bin_{i})" for i in range(_SHINGLES_PER_ROW)
    )
    return (
        _line_occurrences(docs)
        .selectExpr("high", "low", f"{_encode_utf32('line')} AS wide")
        .selectExpr("*", f"{_last_shingle_start('wide', similarity)} AS last")
        .selectExpr("*", f"explode(sequence(1, last, {4 * _SHINGLES_PER_ROW})) AS at")
        .select("high", "low", "at", *aliased_columns(**hash_exprs))
        .select("high", "low", "at", *aliased_columns(**bin_exprs))
        .selectExpr("*", f"{occupied_mask} AS occupied")
    )


def _find_candidate_buckets(lines: DataFrame) -> DataFrame:
    """Return the members of each LSH ``bucket`` that contains more than one line."""
    buckets = lines.selectExpr("id", "n_copies", "explode(bands) AS bucket")
    candidate_buckets = (
        buckets.groupBy("bucket").count().filter("count > 1").drop("count")
    )
    return lookup_join(buckets, candidate_buckets, ["bucket"], spread_by="id")


def _group_similar(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Find the same components as an all-pairs comparison per bucket, at a much lower cost.

    Lines are first compared with their bucket's pivot, its most frequent line, which connects a
    near-duplicate cluster of any size. A second pass checks only pairs that are still unconnected.
    """
    pivots = members.groupBy("bucket").agg(
        *aliased_columns(pivot="max_by(id, n_copies + hash(id) / 5e9d)")
    )
    members = lookup_join(members, pivots, ["bucket"], spread_by="id").drop("n_copies")
    pivot_pairs = members.filter("id != pivot").select("id", "pivot")
    components = connected_components(_verify_pairs(pivot_pairs, texts, similarity))
    remaining_pairs = _find_unconnected_pairs(
        _with_component(members, components, spread_by="bucket"), texts, similarity
    )
    new_edges = _verify_pairs(remaining_pairs, texts, similarity)
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components))
    )


def _with_component(df: DataFrame, components: DataFrame, spread_by: str) -> DataFrame:
    joined = lookup_join(df, components, ["id"], "left", spread_by=spread_by)
    return joined.withColumn("component", F.coalesce("component", "id"))


def _find_unconnected_pairs(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Generate the remaining candidate pairs for lines outside their pivot's ``component``.

    The Hamming distance between parity sketches is a lower bound on the number of differing
    shingles. It prunes nearly all pairs in the join without false negatives (Sandes et al., 2017).
    """
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(
            *aliased_columns(
                home="max(component) FILTER (WHERE id = pivot)",
                n_shares=f"ceil(count(*) / {TILE_SIZE})",
                is_mixed="min(component) < max(component) AND count(*) > 2",
            )
        )
        .filter("is_mixed")
    )
    unresolved = save(
        lookup_join(
            members.filter("id != pivot"), mixed_buckets, ["bucket"], spread_by="id"
        )
    )
    unresolved_texts = texts.join(hint_shuffle_join(unresolved), "id", "left_semi")
    tiled = unresolved.join(
        hint_shuffle_join(save(_compute_parity_sketches(unresolved_texts, similarity))),
        "id",
    ).selectExpr(
        "bucket",
        "pmod(xxhash64(id), n_shares) AS own",
        "explode(sequence(0, n_shares - 1)) AS other",
        "struct(id, component, component = home AS is_home, size, parity) AS line",
    )
    unmatched = tiled.filter("NOT line.is_home").toDF(
        "bucket", "row", "column", "stray"
    )
    word_distances = (
        f"bit_count(stray.parity[{i}] ^ line.parity[{i}])" for i in range(_SKETCH_WORDS)
    )
    max_diff_ratio = (1 - similarity.threshold) / (1 + similarity.threshold) + 1e-9
    return (
        unmatched.join(
            hint_shuffle_join(tiled.toDF("bucket", "column", "row", "line")),
            unmatched.columns[:3],
        )
        .filter(
            "stray.component != line.component AND (line.is_home OR stray.id < line.id)"
        )
        .filter(
            f"{' + '.join(word_distances)} <= {max_diff_ratio}d * (stray.size + line.size)"
        )
        .select("line.id", "stray.id")
    )


def _compute_parity_sketches(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each line's shingle set ``size`` and ``parity``, the XOR of one bit per shingle."""
    word_exprs = (
        f"nvl(bit_xor(bit) FILTER (WHERE word = {i}), 0)" for i in range(_SKETCH_WORDS)
    )
    bit_cols = aliased_columns(
        word=f"pmod(shingle, {_SKETCH_WORDS})", bit="1L << int(shingle >>> 58)"
    )
    distinct_shingles = f"array_distinct({_shingle_hashes('line', similarity)})"
    return (
        texts.selectExpr("id", f"explode({distinct_shingles}) AS shingle")
        .select("id", *bit_cols)
        .groupBy("id")
        .agg(
            *aliased_columns(size="count(*)", parity=f"array({', '.join(word_exprs)})")
        )
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the id pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
    with_line_a = (
        pairs.toDF("a", "b")
        .distinct()
        .join(hint_shuffle_join(texts.toDF("a", "line_a")), "a")
    )
    # Most near-duplicates pass on raw shingle counts alone, which avoids computing the union.
    is_similar = " OR ".join(
        f"n_common / ({union_size}) >= {similarity.threshold}d"
        for union_size in (
            "size(of_a) + size(of_b) - n_common",
            "size(array_union(of_a, of_b))",
        )
    )
    compared_pairs = (
        with_line_a.join(hint_shuffle_join(texts.toDF("b", "line_b")), "b")
        .select(
            "a",
            "b",
            *aliased_columns(
                **{f"of_{x}": _shingle_hashes(f"line_{x}", similarity) for x in "ab"}
            ),
        )
        .selectExpr("*", "size(array_intersect(of_a, of_b)) AS n_common")
        .selectExpr("a", "b", f"{is_similar} AS is_similar")
    )
    # Save first, or predicate pushdown would inline the expensive shingle expressions at each use.
    return save(compared_pairs).filter("is_similar").select("a", "b")


def _encode_utf32(line: str) -> str:
    """Build SQL that encodes a line as UTF-32, so shingles can be sliced in constant time."""
    return f"encode({line}, 'UTF-32')"


def _last_shingle_start(utf32_line: str, similarity: LineSimilarity) -> str:
    return f"greatest(length({utf32_line}) - {4 * similarity.shingle_chars - 1}, 1)"


def _shingle_hash(utf32_line: str, start: str, similarity: LineSimilarity) -> str:
    return f"xxhash64(substring({utf32_line}, {start}, {4 * similarity.shingle_chars}))"


def _shingle_hashes(line: str, similarity: LineSimilarity) -> str:
    """Build SQL for a line's 64-bit shingle hashes. The outer lambda encodes the line only once."""
    starts = f"sequence(1, {_last_shingle_start('wide', similarity)}, 4)"
    hashes = f"transform({starts}, at -> {_shingle_hash('wide', 'at', similarity)})"
    return f"transform(array({_encode_utf32(line)}), wide -> {hashes})[0]"
