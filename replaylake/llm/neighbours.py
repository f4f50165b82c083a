"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Each curve projects the vectors onto a few random directions, shifts them, and sorts them by
Hilbert key. The orderings are range-partitioned and split into equal-sized windows. Each query is
scored exactly against its own and the adjacent windows on every curve, and the top results from
all windows are merged.

The required search radius depends on the data: a few hundred positions for clustered vectors, or
a fixed fraction of the corpus for unstructured ones. The radius is therefore estimated first, from
the exact neighbours of a bounded sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylake.functions.sql import all_finite, aliased_columns, over
from replaylake.llm.batches import (
    Columns,
    to_list_array,
    flatten_lists,
    map_batches,
    map_cogroups,
    parent_indices,
    run_offsets,
    with_computed_columns,
)
from replaylake.llm.hilbert import hilbert_keys
from replaylake.llm.tables import save
from replaylake.operators.joins import lookup_join, hint_shuffle_join

_NEIGHBOUR_SCHEMA = "point long, neighbour long, ids array<long>, score double"
_QUERY_BATCH_SIZE = 64
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CurveIndexConfig:
    """Settings for building and searching the Hilbert curve index.

    The search radius is the smallest that achieves ``target_recall`` on a sample of ``sample_size``
    queries. The window size is between ``min_window`` and ``max_window`` points.
    """

    n_curves: int = 16
    n_axes: int = 12
    axis_bits: int = 5
    target_recall: float = 0.95
    sample_size: int = 256
    min_window: int = 32
    max_window: int = 4096
    seed: int = 0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each vector on each curve."""
        n_dimensions = vectors.shape[1]
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        rng = np.random.default_rng([self.seed, n_dimensions])
        keys = []
        for _ in range(self.n_curves):
            basis, _ = np.linalg.qr(rng.standard_normal((n_dimensions, self.n_axes)))
            shift = rng.uniform(-0.25, 0.25, basis.shape[1])
            # Projections are roughly standard normal, so this maps them near-uniformly to [0, 1].
            scaled = (
                1 + np.tanh(0.85 * (unit_vectors @ basis * n_dimensions**0.5 + shift))
            ) / 2
            cells = np.minimum(scaled * 2**self.axis_bits, 2**self.axis_bits - 1)
            keys.append(hilbert_keys(cells, self.axis_bits))
        return np.stack(keys, axis=1)


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    curves: CurveIndexConfig = CurveIndexConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query in ``corpus``.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, the cosine similarity in double precision. Ties go to the smaller id,
    and a query never matches its own id. Rows are ignored if the id is null, or if the vector is
    null, empty, zero or contains a null or non-finite value. Only vectors of the same length are
    compared. Duplicate rows count once, and other columns are dropped.
    """
    queries = _filter_valid_vectors(queries)
    corpus = _filter_valid_vectors(corpus)
    points = save(_distinct_points(queries, corpus, k + 1))
    indexed = save(
        points.join(
            hint_shuffle_join(_compute_curve_positions(points, curves)), "point"
        )
    )
    radius = _estimate_search_radius(indexed, k + 1, curves)
    matches = _search(indexed, radius, k + 1, curves)

    matches_by_digest = matches.join(
        hint_shuffle_join(points.filter("is_query").select("point", "digest")), "point"
    )
    query_digests = queries.selectExpr("vec_id AS query_id", "digest").distinct()
    return (
        lookup_join(query_digests, matches_by_digest, ["digest"], spread_by="query_id")
        .selectExpr(
            "query_id",
            f"posexplode(slice(filter(best, hit -> hit.vec_id != query_id), 1, {k})) AS (no, hit)",
        )
        .selectExpr("query_id", "no + 1 AS rank", "hit.vec_id", "hit.score")
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = "aggregate(embedding, 0d, (total, x) -> total + double(x) * x)"
    is_valid = f"vec_id IS NOT NULL AND exists(array({squared_norm}), s -> s > 0 AND {all_finite('s')})"
    as_doubles = "CAST(embedding AS ARRAY<DOUBLE>)"
    return df.filter(is_valid).selectExpr(
        "bigint(vec_id) AS vec_id",
        f"struct(xxhash64({as_doubles}) AS high, xxhash64(1, {as_doubles}) AS low) AS digest",
        "embedding",
    )


def _distinct_points(queries: DataFrame, corpus: DataFrame, n_best: int) -> DataFrame:
    """Deduplicate vectors into points. Keep only the smallest ``ids``, as those win any tie."""
    rank = f"dense_rank() {over(['digest'], ['vec_id'])}"
    candidates = (
        corpus.selectExpr("*", f"{rank} AS rank")
        .filter(f"rank <= {n_best}")
        .drop("rank")
    )
    return (
        candidates.union(queries.withColumn("vec_id", F.lit(None)))
        .groupBy("digest")
        .agg(
            *aliased_columns(
                embedding="any_value(embedding)",
                ids="sort_array(collect_set(vec_id))",
                is_query="any(vec_id IS NULL)",
            )
        )
        .selectExpr(
            "*", "monotonically_increasing_id() AS point", "size(embedding) AS length"
        )
    )


def _compute_curve_positions(points: DataFrame, curves: CurveIndexConfig) -> DataFrame:
    """Return each point's position on every curve, numbered consecutively across curves."""
    keyed = with_computed_columns(
        points, partial(_curve_keys, curves), "keys array<long>", "embedding"
    )
    sort_columns = ["length", "curve", "key", "digest"]
    ordered = save(
        keyed.selectExpr(
            "point", "digest", "length", "posexplode_outer(keys) AS (curve, key)"
        )
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr(
            "point",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
        )
    )
    offsets = (
        ordered.groupBy("part")
        .agg(*aliased_columns(n_points="count(*)", first="min(serial)"))
        .selectExpr(
            "part", "sum(n_points) OVER (ORDER BY part) - n_points - first AS offset"
        )
    )
    return (
        ordered.join(F.broadcast(offsets), "part")
        .groupBy("point")
        .agg(*aliased_columns(positions="sort_array(collect_list(serial + offset))"))
    )


def _estimate_search_radius(
    indexed: DataFrame, n_best: int, curves: CurveIndexConfig
) -> int:
    """Estimate the radius, in curve positions, that achieves the target recall.

    The distance from a sampled query to each exact neighbour is the minimum over all curves.
    """
    sample = indexed.filter("is_query").orderBy("digest").limit(curves.sample_size)
    query_batches = (
        sample.select("point", "length", "embedding")
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    if not any(query_batches):
        return 0
    candidates = indexed.filter("size(ids) > 0").select(
        "point", "length", "ids", "embedding"
    )
    scored = map_batches(
        candidates, partial(_score_all, query_batches[0], n_best), _NEIGHBOUR_SCHEMA
    )
    rank = f"row_number() {over(['point'], ['score DESC', 'ids[0]'])}"
    exact_neighbours = (
        scored.selectExpr("point", "neighbour", f"{rank} AS rank")
        .filter(f"rank <= {n_best} AND point != neighbour")
        .join(F.broadcast(sample.selectExpr("point", "positions AS own")), "point")
    )
    gaps = (
        indexed.selectExpr("point AS neighbour", "positions")
        .join(F.broadcast(exact_neighbours), "neighbour")
        .selectExpr("array_min(zip_with(own, positions, (a, b) -> abs(a - b))) AS gap")
    )
    (radius,) = gaps.agg(F.percentile("gap", curves.target_recall)).first()
    return math.ceil(radius or 0)


def _search(
    indexed: DataFrame, radius: int, n_best: int, curves: CurveIndexConfig
) -> DataFrame:
    """Return each query's ``best`` ids and scores within ``radius`` positions on any curve."""
    window_size = min(max(math.ceil(radius / 2), curves.min_window), curves.max_window)
    n_adjacent = max(math.ceil(radius / window_size), 1)
    window_ids = (
        f"array_distinct(transform(positions, position -> position DIV {window_size}))"
    )
    windows = indexed.selectExpr("*", f"explode({window_ids}) AS home")
    candidates = windows.filter("size(ids) > 0").selectExpr(
        "length", "home AS window", "point", "ids", "embedding"
    )
    probe_windows = (
        f"explode(sequence(home - {n_adjacent}, home + {n_adjacent})) AS window"
    )
    queries = windows.filter("is_query").selectExpr(
        "length", probe_windows, "point", "embedding"
    )
    scored = map_cogroups(
        queries,
        candidates,
        ["length", "window"],
        partial(_top_candidates, n_best),
        _NEIGHBOUR_SCHEMA,
    )
    rank = f"dense_rank() {over(['point'], ['score DESC', 'vec_id'])}"
    return (
        scored.selectExpr("point", "explode(ids) AS vec_id", "score")
        .selectExpr("*", f"{rank} AS rank")
        .filter(f"rank <= {n_best}")
        .groupBy("point")
        .agg(
            *aliased_columns(
                best="sort_array(collect_set(struct(rank, vec_id, score)))"
            )
        )
    )


def _curve_keys(curves: CurveIndexConfig, embeddings: pa.Array) -> Columns:
    lengths = pc.list_value_length(embeddings).to_numpy()
    keys = np.empty((len(embeddings), curves.n_curves), np.int64)
    for length in np.unique(lengths):
        keys[lengths == length] = curves.keys(
            _to_matrix(embeddings.filter(lengths == length))
        )
    return {
        "keys": to_list_array(keys.ravel(), np.arange(len(keys) + 1) * curves.n_curves)
    }


def _score_all(
    queries: pa.RecordBatch, n_best: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for length in np.intersect1d(queries["length"], batch["length"]):
            sides = (
                side.filter(pc.equal(side["length"], length))
                for side in (queries, batch)
            )
            yield _top_candidates(n_best, *sides)


def _top_candidates(
    n_best: int, queries: pa.RecordBatch, candidates: pa.RecordBatch
) -> Columns:
    """Return the top ``n_best`` candidates for each query by cosine similarity.

    A matrix product builds a shortlist. Its rounding error depends on the matrix shapes, so the
    shortlist is rescored pairwise to give each pair the same score in every window.
    """
    query_vecs = _to_matrix(queries["embedding"])
    candidate_vecs = _to_matrix(candidates["embedding"])
    query_norms, candidate_norms = (
        np.sqrt((vecs * vecs).sum(axis=1)) for vecs in (query_vecs, candidate_vecs)
    )
    first_ids = pc.list_element(candidates["ids"], 0).to_numpy()
    n_best = min(n_best, len(candidate_vecs))
    results = []
    for start in range(0, len(query_vecs), _QUERY_BATCH_SIZE):
        block = slice(start, start + _QUERY_BATCH_SIZE)
        approx_scores = (
            query_vecs[block]
            @ candidate_vecs.T
            / np.outer(query_norms[block], candidate_norms)
        )
        threshold = (
            np.partition(approx_scores, -n_best, axis=1)[:, [-n_best]]
            - _ROUNDING_TOLERANCE
        )
        rows, cols = np.nonzero(approx_scores >= threshold)
        rows += start
        scores = (query_vecs[rows] * candidate_vecs[cols]).sum(axis=1) / (
            query_norms[rows] * candidate_norms[cols]
        )
        order = np.lexsort((first_ids[cols], -scores, rows))
        offsets = run_offsets(rows[order])
        order = order[np.arange(len(order)) - offsets[parent_indices(offsets)] < n_best]
        results.append((rows[order], cols[order], scores[order]))
    rows, cols, scores = map(np.concatenate, zip(*results))
    return {
        "point": queries["point"].take(rows),
        "neighbour": candidates["point"].take(cols),
        "ids": candidates["ids"].take(cols),
        "score": scores,
    }


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return flatten_lists(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
