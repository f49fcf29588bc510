"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Each shard sorts its rows once per dimension. A query scans every list in order of decreasing contribution and
scores each row when it is first seen. The values at the cursors give an upper bound for all unseen rows, and the
scan stops once that bound falls below the kth score. It terminates early when a query's weight is concentrated in
a few dimensions; evenly distributed high-dimensional vectors require a nearly full scan.
"""

from functools import partial
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.llm.vectors import (
    BLOCK_QUERIES,
    SHARD_ROWS,
    top_k_indices,
    filter_finite_vectors,
    to_padded_matrix,
    search_shards,
    with_unique_row_id,
    count_chunks,
)

SCALE = 1024

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


class SortedLists:
    """Index over integer vectors with one list per dimension, sorted by value."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self._vectors, self._ids = vectors, ids
        ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._lists = np.concatenate([ascending, ascending[:, ::-1]])
        self._largest = np.abs(vectors.astype(float)).max(axis=0)

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        vectors = self._vectors.take(rows, axis=0)
        if self._largest @ np.abs(query.astype(float)) < _HIGHEST / 2:
            return vectors @ query
        # The sums could overflow int64, so use Python's arbitrary-precision integers.
        return (
            (vectors.astype(object) @ query.astype(object))
            .clip(_LOWEST, _HIGHEST)
            .astype(np.int64)
        )

    def top(
        self, query: np.ndarray, exclude_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` rows whose id is not ``exclude_id``, their scores, and the number of rows scored."""
        num_rows, num_dims = self._vectors.shape
        active_dims = np.flatnonzero(query) if query.any() else np.zeros(1, int)
        list_indices = active_dims + num_dims * (query[active_dims] > 0)
        unseen = self._ids != exclude_id
        rows, scores = np.zeros((2, 0), np.int64)
        depth = num_scored = 0
        while unseen.any():
            # Double the scan depth on each iteration, which reads at most twice as far as needed.
            start = depth
            depth = min(max(2 * depth, k), num_rows)
            scanned = np.zeros(num_rows, bool)
            scanned[self._lists[list_indices, start:depth]] = True
            new_rows = np.flatnonzero(scanned & unseen)
            unseen[new_rows], num_scored = False, num_scored + len(new_rows)
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, self._scores(new_rows, query)])
            top_indices = top_k_indices(scores, self._ids[rows], k)
            rows = rows[top_indices]
            scores = scores[top_indices]

            cursor_values = self._vectors[
                self._lists[list_indices, depth - 1], active_dims
            ]
            upper_bound = sum(
                map(mul, cursor_values.tolist(), query[active_dims].tolist())
            )
            # If the bound equals the kth score, an unseen row could still win the tie-break.
            if len(rows) == k and max(upper_bound, _LOWEST) < int(scores[-1]):
                break
        return rows, scores, num_scored


def _search_shard(
    k: int, queries: pa.Table, shard: pa.Table
) -> list[tuple[np.ndarray, np.ndarray]]:
    vectors = to_padded_matrix(shard["vector"])
    index = SortedLists(vectors, shard["id"].to_numpy())
    num_dims = vectors.shape[1]
    queries_with_ids = zip(
        to_padded_matrix(queries["vector"], num_dims)[:, :num_dims],
        queries["id"].to_pylist(),
    )
    return [index.top(query, query_id, k)[:2] for query, query_id in queries_with_ids]


def _quantise_vectors(
    df: DataFrame, scale: int, id_col: str, vector_col: str
) -> DataFrame:
    valid_df = filter_finite_vectors(df, id_col, vector_col)
    return with_unique_row_id(
        valid_df.withColumn(
            "vector", F.transform("vector", lambda x: F.floor(x * scale))
        )
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id, rank, vec_id, score``.

    Each component x is quantised to ``floor(scale * x)``, and ties are broken by smaller id. Candidates with the
    query's id are excluded as self-matches. Duplicate rows are otherwise kept, and each query row is ranked
    separately. Shorter vectors are zero-padded. Rows with a null id or vector, or a null or non-finite component,
    are skipped. Components and scores are clamped to the int64 range. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_vectors, candidate_vectors = (
        _quantise_vectors(df, scale, id_col, vector_col) for df in (queries, candidates)
    )
    num_shards = count_chunks(candidate_vectors.count(), shard_rows)
    num_blocks = count_chunks(query_vectors.count(), block_queries)
    probes = query_vectors.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    shards = candidate_vectors.withColumn(
        "shard", F.pmod(F.xxhash64("number"), F.lit(num_shards)).cast("int")
    )
    results = search_shards(
        probes, shards, num_blocks, partial(_search_shard, k), pa.int64(), k
    )
    return results.select("query_id", "rank", "vec_id", "score")
