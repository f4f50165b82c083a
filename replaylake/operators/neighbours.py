"""Approximate nearest neighbour search on sparse vectors by cosine similarity.

To avoid comparing all pairs, vectors are assigned to cells around sampled centres (an inverted
file index), and each query probes only its nearest cells. The probe count is calibrated on a
sample whose exact neighbours are found in one linear scan. Vectors stay sparse throughout, so
there is no limit on the number of dimensions.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylake.functions.sql import aliased_columns
from replaylake.operators.keyed import top_per_key
from replaylake.runtime import materialize, materialize_with_metrics, ship_library

MAX_CELLS = 16_384
CALIBRATION_SAMPLE = 256

# Large cells are split into tiles of about this many queries by this many candidates.
TILE_SIZE = 2048
_ROWS_PER_PRODUCT = 512
_AXES_PER_PRODUCT = 512
_VECTOR_COLUMNS = ["axes", "weights"]
_MATCH_SCHEMA = "id string, neighbour_id string, similarity double"


def nearest_by_cosine(
    vectors: DataFrame, k: int, recall: float = 0.98, tile: int = TILE_SIZE
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each vector by cosine similarity.

    Each vector has a string ``id``, sorted integer indices in ``axes`` and L2-normalized
    ``weights``. Returns ``id``, ``neighbour_id`` and ``similarity``. A fraction of about ``recall``
    of the pairs are true nearest neighbours, and the rest are the next best candidates found.
    """
    ship_library(vectors.sparkSession)
    # At most k + 1 rows with an identical vector are ever needed as candidates.
    candidates, metrics = materialize_with_metrics(
        top_per_key(vectors, _VECTOR_COLUMNS, ["id"], k + 1), n="count(*)"
    )
    if metrics["n"] < 2:
        return candidates.selectExpr(
            "id", "id AS neighbour_id", "1d AS similarity"
        ).where("false")

    n_cells = min(math.ceil(metrics["n"] / 16), 4 * math.isqrt(metrics["n"]), MAX_CELLS)
    sampled_centres = _sample(candidates, n_cells, seed=1)[_VECTOR_COLUMNS]
    is_duplicate = sampled_centres.map(
        lambda values: values.round(6).tobytes()
    ).duplicated()
    centres = vectors.sparkSession.sparkContext.broadcast(
        sampled_centres[~is_duplicate]
    )
    # Every cell contains at least its own centre, so this many probes always find k neighbours.
    n_probes = max(
        _estimate_probe_count(vectors, candidates, centres, k, recall), 2 * k
    )

    assignments = materialize(
        _assign_cells(candidates, centres, 1)
        .selectExpr("*", "true AS is_member")
        .union(_assign_cells(vectors, centres, n_probes).selectExpr("*", "false"))
    ).selectExpr("id", *_VECTOR_COLUMNS, "is_member", "explode(cells) AS cell")

    def search_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        return _best_matches(pdf[~pdf["is_member"]], pdf[pdf["is_member"]], k)

    matches_df = (
        _split_into_tiles(assignments, tile)
        .groupBy("cell", "member_part", "seeker_part")
        .applyInPandas(search_tile, _MATCH_SCHEMA)
    )
    return top_per_key(matches_df, ["id"], ["similarity DESC", "neighbour_id"], k)


def _sample(vectors: DataFrame, size: int, seed: int) -> pd.DataFrame:
    return (
        vectors.orderBy(F.expr(f"xxhash64(id, {seed})"))
        .limit(size)
        .toArrow()
        .to_pandas()
    )


def _estimate_probe_count(
    vectors: DataFrame, candidates: DataFrame, centres: Broadcast, k: int, recall: float
) -> int:
    """Estimate from a sample how many cells a query must probe to reach the target ``recall``."""
    queries = _sample(vectors, CALIBRATION_SAMPLE, seed=2)

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell_ranks = (-_centre_similarities(queries, centres.value)).argsort(
            axis=1
        ).argsort(axis=1) + 1
        for batch in batches:
            matches = _best_matches(queries, batch, k)
            query_indices = pd.Index(queries["id"]).get_indexer(matches["id"])
            candidate_indices = pd.Index(batch["id"]).get_indexer(
                matches["neighbour_id"]
            )
            candidate_cells = _nearest_cells(
                batch.iloc[candidate_indices], centres.value, 1
            )[:, 0]
            yield matches.assign(depth=cell_ranks[query_indices, candidate_cells])

    matches_df = candidates.mapInPandas(search_batches, f"{_MATCH_SCHEMA}, depth int")
    true_neighbours = top_per_key(matches_df, ["id"], ["similarity DESC", "depth"], k)
    return true_neighbours.selectExpr(f"percentile_approx(depth, {recall})").first()[0]


def _assign_cells(vectors: DataFrame, centres: Broadcast, n_cells: int) -> DataFrame:
    @F.pandas_udf("array<int>")
    def nearest_cells_udf(pdf: pd.DataFrame) -> pd.Series:
        return pd.Series(list(_nearest_cells(pdf, centres.value, n_cells)))

    return vectors.withColumn("cells", nearest_cells_udf(F.struct(*_VECTOR_COLUMNS)))


def _split_into_tiles(assignments: DataFrame, tile: int) -> DataFrame:
    """Bucket each cell's candidates and queries, replicating rows to cover every bucket pair."""
    bucket_counts = assignments.groupBy("cell").agg(
        *aliased_columns(
            member_parts=f"ceil(count_if(is_member) / {tile})",
            seeker_parts=f"ceil(count_if(NOT is_member) / {tile})",
        )
    )

    def bucket_expr(n_buckets: str, is_hashed_side: str) -> str:
        return f"explode(if({is_hashed_side}, array(pmod(hash(id), {n_buckets})), sequence(0, {n_buckets} - 1)))"

    # The broadcast has at most MAX_CELLS rows.
    return (
        assignments.join(
            F.broadcast(bucket_counts.where("member_parts > 0 AND seeker_parts > 0")),
            "cell",
        )
        .selectExpr("*", f"{bucket_expr('member_parts', 'is_member')} AS member_part")
        .selectExpr(
            "*", f"{bucket_expr('seeker_parts', 'NOT is_member')} AS seeker_part"
        )
    )


def _to_coo(vectors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse vectors to COO format: row indices, dimension indices and weights."""
    dims, weights = (
        np.concatenate(vectors[column].to_numpy()) for column in _VECTOR_COLUMNS
    )
    return np.arange(len(vectors)).repeat(vectors["axes"].map(len)), dims, weights


def _cosine_similarities(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Compute pairwise dot products of unit vectors, densifying shared dimensions in chunks."""
    coo_matrices = _to_coo(left), _to_coo(right)
    shared_dims = np.intersect1d(coo_matrices[0][1], coo_matrices[1][1])
    similarities = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_dims), _AXES_PER_PRODUCT):
        chunk_dims = pd.Index(shared_dims[start : start + _AXES_PER_PRODUCT])
        blocks = []
        for n_rows, (row_indices, dims, weights) in zip(
            similarities.shape, coo_matrices
        ):
            # Dimensions outside this chunk map to index -1, an extra column that is then dropped.
            block = np.zeros((n_rows, len(chunk_dims) + 1))
            block[row_indices, chunk_dims.get_indexer(dims)] = weights
            blocks.append(block[:, :-1])
        similarities += blocks[0] @ blocks[1].T
    return similarities


def _centre_similarities(vectors: pd.DataFrame, centres: pd.DataFrame) -> np.ndarray:
    """Compute cosine similarity to each centre, offset slightly to break ties deterministically."""
    return _cosine_similarities(vectors, centres) - 1e-12 * np.arange(len(centres))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, unsorted."""
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _nearest_cells(
    vectors: pd.DataFrame, centres: pd.DataFrame, n_cells: int
) -> np.ndarray:
    chunks = (
        vectors[start : start + _ROWS_PER_PRODUCT]
        for start in range(0, len(vectors), _ROWS_PER_PRODUCT)
    )
    return np.vstack(
        [
            _top_k_indices(_centre_similarities(chunk, centres), n_cells)
            for chunk in chunks
        ]
    )


def _best_matches(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Select each query's top ``k + 1`` candidates, so ``k`` remain after dropping a self-match."""
    if queries.empty or candidates.empty:
        return pd.DataFrame(columns=["id", "neighbour_id", "similarity"])
    scores = _cosine_similarities(queries, candidates)
    top_indices = _top_k_indices(scores, k + 1)
    matches = pd.DataFrame(
        {
            "id": queries["id"].to_numpy().repeat(top_indices.shape[1]),
            "neighbour_id": candidates["id"].to_numpy()[top_indices.ravel()],
            "similarity": np.take_along_axis(scores, top_indices, axis=1).ravel(),
        }
    )
    return matches[matches["id"] != matches["neighbour_id"]]
