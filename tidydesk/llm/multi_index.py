"""Approximate nearest neighbours by cosine similarity, using an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantised with its own codebook, and the pair of codes identifies the row's cell. A
query probes cells in order of summed centroid distance until it has covered a given fraction of all rows, then
reranks those candidates by exact cosine similarity. The fraction is tuned against brute-force search because it
depends on the data: it is tiny for clustered vectors and large for uniformly distributed ones.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.draws import keyed_uniform
from tidydesk.llm.batches import (
    batch_column,
    flatten_lists,
    make_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
)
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
from tidydesk.sources.scratch import checkpoint_table, release_checkpoints

SAMPLE_ROWS = 20_000
MAX_CENTROIDS = 1_024
TARGET_RECALL = 0.97
TUNING_QUERIES = 200

_TARGET_ROWS_PER_CELL = 8
_LLOYD_ITERATIONS = 10
_BATCH_SIZE = 2_048
# Minimum number of candidates to scan per requested neighbour, regardless of the scan fraction.
_MIN_ROWS_PER_NEIGHBOUR = 20


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring. Preserves cosines exactly."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _halves(vectors: pa.Array, dim: int) -> list[np.ndarray]:
    matrix = _rescale_vectors(to_padded_matrix(vectors, dim))
    unit_vectors = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dim]
    return np.split(unit_vectors, [dim // 2], axis=1)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm as it does not affect ranking."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, count_chunks(len(points), _BATCH_SIZE))
    return np.concatenate(
        [_centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    # Deduplicate the points so that repeated vectors do not produce identical centroids.
    points = (
        np.unique(points, axis=0) if len(points) else np.zeros((1, points.shape[1]))
    )
    centroids = points[
        np.random.default_rng(0).permutation(len(points))[:num_centroids]
    ]
    for _ in range(_LLOYD_ITERATIONS):
        codes = _assign_to_centroids(points, centroids)
        sizes = np.bincount(codes, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(codes, column, len(centroids)) for column in points.T], axis=1
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def cells_by_distance(
    first_distances: np.ndarray, second_distances: np.ndarray
) -> Iterator[int]:
    """Yield all cells in ascending order of summed centroid distance. The heap holds only the frontier."""
    rows = np.argsort(first_distances, kind="stable").tolist()
    columns = np.argsort(second_distances, kind="stable").tolist()
    row_distances = first_distances[rows].tolist()
    column_distances = second_distances[columns].tolist()
    frontier = [(row_distances[0] + column_distances[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                frontier,
                (row_distances[row] + column_distances[column + 1], row, column + 1),
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(
                frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
            )


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    def _halves(self, vectors: pa.Array) -> list[np.ndarray]:
        return _halves(vectors, self.first.shape[1] + self.second.shape[1])

    def cells(self, vectors: pa.Array) -> pa.Array:
        """Return the cell id of each vector."""
        first_half, second_half = self._halves(vectors)
        return pa.array(
            _assign_to_centroids(first_half, self.first) * len(self.second)
            + _assign_to_centroids(second_half, self.second),
            pa.int32(),
        )

    def distances(self, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each vector, the distances from each half to the centroids in its codebook."""
        for first_half, second_half in zip(*self._halves(vectors)):
            yield _centroid_distances(first_half, self.first), _centroid_distances(
                second_half, self.second
            )


def _plan_shard_probes(
    codebooks: Codebooks,
    sizes: np.ndarray,
    budget: int,
    shard_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a batch per query, with one row for each shard to search and the cells to probe in it."""
    cell_offsets = lengths_to_offsets(sizes)
    cell_sizes = sizes.tolist()
    for batch in batches:
        for query_index, distances in enumerate(codebooks.distances(batch["vector"])):
            cells, num_candidates = [], 0
            for cell in filter(cell_sizes.__getitem__, cells_by_distance(*distances)):
                cells.append(cell)
                if (num_candidates := num_candidates + cell_sizes[cell]) >= budget:
                    break
            cells = np.sort(np.array(cells, np.int32))
            first_shards = cell_offsets[cells] // shard_rows
            last_shards = (cell_offsets[cells + 1] - 1) // shard_rows
            shards, counts = np.unique(
                concat_ranges(first_shards, last_shards - first_shards + 1),
                return_counts=True,
            )
            cells_by_shard = make_list_array(
                np.repeat(cells, last_shards - first_shards + 1),
                lengths_to_offsets(counts),
            )
            probes = batch.take(np.full(len(shards), query_index))
            yield probes.append_column(
                "shard", pa.array(shards, pa.int32())
            ).append_column("cells", cells_by_shard)


def _rerank(
    k: int, queries: pa.Table, shard: pa.Table
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each query's top ``k`` row indices and cosines from its ``cells``, or the whole shard if not given."""
    vectors = _rescale_vectors(to_padded_matrix(shard["vector"]))
    ids = shard["id"].to_numpy()
    query_vectors = _rescale_vectors(
        to_padded_matrix(queries["vector"], vectors.shape[1])
    )
    norms = np.linalg.norm(vectors, axis=1)
    query_norms = np.linalg.norm(query_vectors, axis=1)
    row_cells = shard["cell"].to_numpy()
    cells, offsets = (
        flatten_lists(queries["cells"].combine_chunks())
        if "cells" in queries.column_names
        else (None, None)
    )
    results = []
    for query_index, query_id in enumerate(queries["id"].to_pylist()):
        is_probed = cells is None or np.isin(
            row_cells,
            cells[offsets[query_index] : offsets[query_index + 1]],
            kind="table",
        )
        candidates = np.flatnonzero((ids != query_id) & is_probed)
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
        dot_products = np.einsum(
            "ij,j->i",
            vectors.take(candidates, axis=0),
            query_vectors[query_index, : vectors.shape[1]],
        )
        cosines = dot_products / (norms[candidates] * query_norms[query_index])
        top_k = top_k_indices(cosines, ids[candidates], k)
        results.append((candidates[top_k], cosines[top_k]))
    return results


def _filter_nonzero_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return filter_finite_vectors(df, id_col, vector_col).filter(
        F.exists("vector", lambda x: x != 0)
    )


def _sample_by_hash(df: DataFrame, max_rows: int, salt: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by hash. Prefiltering avoids every task sending that many rows to the limit."""
    sample_key = keyed_uniform(["id", "vector"], salt)
    return (
        df.filter(sample_key * df.count() <= 2 * max_rows + 100)
        .orderBy(sample_key)
        .limit(max_rows)
    )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: materialised ``rows`` with their cell ids, ``codebooks``, and row counts per cell.

    A row is excluded, both as a candidate and as a query, if its id or vector is null, its vector is zero, or a
    component is null or not finite. Shorter vectors are zero-padded. Other columns are ignored.
    """

    rows: DataFrame
    codebooks: Codebooks
    sizes: np.ndarray
    id_col: str
    vector_col: str
    shard_rows: int = SHARD_ROWS
    block_queries: int = BLOCK_QUERIES

    @classmethod
    def build(
        cls,
        df: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> "MultiIndex":
        """Fit the codebooks on at most ``sample_rows`` rows, and index every row in at most 1,024 x 1,024 cells."""
        valid_df = checkpoint_table(_filter_nonzero_vectors(df, id_col, vector_col))
        num_rows, dim = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
        num_centroids = min(
            max(math.isqrt(num_rows // _TARGET_ROWS_PER_CELL), 1), MAX_CENTROIDS
        )
        sample = _sample_by_hash(valid_df, sample_rows, "codebooks").toArrow()["vector"]
        codebooks = Codebooks(
            *[
                _k_means(half, num_centroids)
                for half in _halves(sample, max(dim or 0, 2))
            ]
        )

        cell = batch_column(
            df.sparkSession, lambda: codebooks.cells, F.col("vector"), "int"
        )
        indexed_df = with_unique_row_id(valid_df.withColumn("cell", cell))
        release_checkpoints(valid_df)
        cell_counts = indexed_df.groupBy("cell").count().toArrow()
        sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(indexed_df, codebooks, sizes, id_col, vector_col)

    def _shards(self) -> DataFrame:
        """Assign rows to evenly sized shards in cell order. A large cell spans multiple shards."""
        cells = {
            "cell": np.arange(len(self.sizes), dtype=np.int32),
            "start": lengths_to_offsets(self.sizes)[:-1],
            "size": self.sizes,
        }
        layout = F.broadcast(self.rows.sparkSession.createDataFrame(pa.table(cells)))
        position = F.col("start") + F.pmod(F.xxhash64("number"), "size")
        shard = F.floor(position / self.shard_rows).cast("int").alias("shard")
        return self.rows.join(layout, "cell").select(
            "number", "id", "vector", "cell", shard
        )

    def _find(self, queries: DataFrame, k: int, share: float | None) -> DataFrame:
        """Search the fraction ``share`` of rows using the index, or all rows by brute force if it is None."""
        if k < 1:
            raise ValueError("k must be at least 1.")
        num_rows = int(self.sizes.sum())
        queries = queries.select("number", "id", "vector")
        if share is None:
            probes = queries.withColumn(
                "shard",
                F.explode(
                    F.sequence(
                        F.lit(0), F.lit(count_chunks(num_rows, self.shard_rows) - 1)
                    )
                ),
            )
        else:
            budget = max(math.ceil(share * num_rows), _MIN_ROWS_PER_NEIGHBOUR * k)
            plan_probes = partial(
                _plan_shard_probes, self.codebooks, self.sizes, budget, self.shard_rows
            )
            repartitioned = queries.repartition(
                int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                "number",
            )
            probes = map_batches(
                repartitioned,
                plan_probes,
                "number long, id long, vector array<double>, shard int, cells array<int>",
            )
        return search_shards(
            probes,
            self._shards(),
            count_chunks(queries.count(), self.block_queries),
            partial(_rerank, k),
            pa.float64(),
            k,
        )

    def share_for_recall(
        self,
        k: int,
        target_recall: float = TARGET_RECALL,
        tuning_queries: int = TUNING_QUERIES,
    ) -> float:
        """Estimate the fraction of rows a search must scan to reach ``target_recall`` at ``k``.

        Ground truth comes from a brute-force search, using at most ``tuning_queries`` indexed rows as queries.
        """
        queries = checkpoint_table(_sample_by_hash(self.rows, tuning_queries, "tuning"))
        ground_truth = F.broadcast(
            self._find(queries, k, None).select("query", F.col("row").alias("number"))
        )
        true_cells = dict(
            self.rows.join(ground_truth, "number")
            .groupBy("query")
            .agg(F.collect_list("cell"))
            .collect()
        )
        query_table, scan_depths = queries.toArrow(), []
        release_checkpoints(queries)
        for row_id, (first_distances, second_distances) in zip(
            query_table["number"].to_pylist(),
            self.codebooks.distances(query_table["vector"]),
        ):
            cell_distances = np.add.outer(first_distances, second_distances).ravel()
            scan_depths += [
                self.sizes[cell_distances < cell_distances[cell]].sum() + 1
                for cell in true_cells.get(row_id, [])
            ]
        return (
            float(
                np.quantile(scan_depths, target_recall, method="higher")
                / self.sizes.sum()
            )
            if scan_depths
            else 1.0
        )

    def search(self, queries: DataFrame, k: int, share: float | None) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query as ``query_id, rank, vec_id, score``.

        The score is the exact cosine similarity, with ties broken by the smaller id. A ``share`` of None runs a
        brute-force search. Rows with the query's id are excluded as self-matches. Neither candidates nor queries
        are deduplicated, and each query row is ranked independently.
        """
        neighbours = self._find(
            with_unique_row_id(
                _filter_nonzero_vectors(queries, self.id_col, self.vector_col)
            ),
            k,
            share,
        )
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, k: int, share: float) -> float:
        """Return the recall at ``k`` of :meth:`search` against brute force, or 1 if there are no true neighbours."""
        retrieved = (
            self.search(queries, k, share)
            .select("query_id", "vec_id", F.lit(1.0).alias("hit"))
            .distinct()
        )
        ground_truth = self.search(queries, k, None).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(
            F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(1.0))
        ).first()[0]
