"""Shared vector search helpers: input filtering, cogrouping query blocks with shards, and final ranking."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidydesk.llm.batches import flatten_lists
from tidydesk.sources.scratch import checkpoint_table

SHARD_ROWS = 8_192
BLOCK_QUERIES = 2_048


def filter_finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select non-null ``id`` and ``vector`` (as doubles), dropping rows with null or non-finite components."""
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    return vectors.dropna().where(F.forall("vector", lambda x: F.abs(x) < float("inf")))


def with_unique_row_id(df: DataFrame) -> DataFrame:
    """Add a ``number`` column that is unique even across duplicate rows, and checkpoint the result."""
    return checkpoint_table(df.withColumn("number", F.monotonically_increasing_id()))


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector or ``min_width``, whichever is larger."""
    values, offsets = flatten_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width or 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, highest first, breaking ties by smaller id."""
    cutoff = np.partition(scores, -k)[-k] if len(scores) > k else scores.min(initial=0)
    indices = np.flatnonzero(scores >= cutoff)
    return indices[np.lexsort((ids[indices], -scores[indices]))[:k]]


def build_results_table(
    queries: pa.Table, shard: pa.Table, matches: Sequence[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Build the results for one query block and shard from each query's matching row indices and scores."""
    query_indices = np.repeat(
        np.arange(len(matches)), [len(rows) for rows, _ in matches]
    )
    rows, scores = (np.concatenate(column) for column in zip(*matches))
    columns = {
        "query": queries["number"].take(query_indices),
        "query_id": queries["id"].take(query_indices),
    }
    return pa.table(
        {
            **columns,
            "row": shard["number"].take(rows),
            "vec_id": shard["id"].take(rows),
            "score": scores,
        }
    )


def search_shards(
    probes: DataFrame,
    shards: DataFrame,
    num_blocks: int,
    search_fn: Callable[[pa.Table, pa.Table], list],
    score_type: pa.DataType,
    k: int,
) -> DataFrame:
    """Run ``search_fn`` on each block of queries routed to a shard, and rank the top ``k`` matches per query.

    Both inputs need ``shard, number, id`` columns. Shards are replicated once per block, so a task holds only one
    shard and one block at a time, regardless of their number. The result has ``query_id, rank, vec_id, score``,
    plus the ``number`` of the query and of the matched row as ``query`` and ``row``.
    """
    schema = pa.schema(
        {
            **dict.fromkeys(["query", "query_id", "row", "vec_id"], pa.int64()),
            "score": score_type,
        }
    )

    def search_group(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(queries) and len(shard)):
            return schema.empty_table()
        return build_results_table(queries, shard, search_fn(queries, shard))

    # Each group is expensive relative to its size, so fix the partition count to stop Spark from coalescing them.
    group_cols = ["shard", "block"]
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = probes.withColumn(
        "block", F.pmod(F.xxhash64("number"), F.lit(num_blocks)).cast("int")
    )
    shards = shards.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    query_groups, shard_groups = (
        df.repartition(num_partitions, *group_cols).groupBy(*group_cols)
        for df in (probes, shards)
    )
    matches = query_groups.cogroup(shard_groups).applyInArrow(
        search_group, from_arrow_schema(schema)
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).where(F.col("rank") <= k)


def count_chunks(num_rows: int, chunk_size: int) -> int:
    """Return the number of chunks of about ``chunk_size`` needed for ``num_rows`` rows, with a minimum of one."""
    return max(-(-num_rows // chunk_size), 1)
