"""Distributed connected components for graphs of any size.

Every edge points from its larger node to its smaller one, the parent. Each iteration redirects every edge
to its target's smallest parent (pointer jumping), repartitions the edges by node, and contracts each block
of edges into stars rooted at the smallest nodes that the block connects. Path lengths at least halve per
iteration and the edge count never grows. The edges into a large star's root are never shuffled to a single
partition, so a giant component does not cause skew.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.llm.batches import map_batches
from tidydesk.llm.tables import GROUP_ROWS, join_summary
from tidydesk.sources.scratch import checkpoint_table, release_checkpoints

EDGES_SCHEMA = "node long, component long"
_BATCHES_PER_BLOCK = 50


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract 2 x n edges into two rows: the non-root nodes, ascending, and the smallest node each one reaches."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A block's last node may have more edges in the next block, so carry its edge over to merge with them.
    carryover = np.empty((2, 0), np.int64)
    while block := [
        np.stack([column.to_numpy() for column in batch.columns])
        for batch in islice(batches, _BATCHES_PER_BLOCK)
    ]:
        star_edges = contract_to_stars(np.concatenate([carryover, *block], axis=1))
        carryover = star_edges[:, -1:]
        yield pa.record_batch(list(star_edges[:, :-1]), ["node", "component"])
    yield pa.record_batch(list(carryover), ["node", "component"])


def _find_junction_nodes(parents_df: DataFrame) -> DataFrame:
    """Return nodes with incoming edges or multiple parents, each with its smallest parent as ``onward``.

    If ``onward`` is null for all of them, the edges form disjoint stars, one per component.
    """
    endpoints_df = parents_df.select(
        F.col("node").alias("component"), F.col("component").alias("onward")
    )
    endpoints_df = endpoints_df.unionByName(
        parents_df.select("component"), allowMissingColumns=True
    )
    degree_counts = F.count_if(F.isnull("onward")).alias(GROUP_ROWS), F.count(
        "onward"
    ).alias("own")
    nodes_df = endpoints_df.groupBy("component").agg(
        *degree_counts, F.min("onward").alias("onward")
    )
    return nodes_df.filter((F.col(GROUP_ROWS) > 0) | (F.col("own") > 1)).drop("own")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node it can reach.

    ``edges_df`` must have two non-null bigint columns. The smallest node of each component gets no output row.
    """
    parents_df = checkpoint_table(
        map_batches(edges_df, _contract_partition, EDGES_SCHEMA)
    )
    junctions_df = checkpoint_table(_find_junction_nodes(parents_df))
    while not junctions_df.filter("onward IS NOT NULL").isEmpty():
        redirected_df = join_summary(parents_df, junctions_df, "component").select(
            "node", F.coalesce("onward", "component")
        )
        partitioned_df = redirected_df.repartition("node").sortWithinPartitions("node")
        previous_df = parents_df
        parents_df = checkpoint_table(
            map_batches(partitioned_df, _contract_partition, EDGES_SCHEMA)
        )
        release_checkpoints(previous_df, junctions_df)
        junctions_df = checkpoint_table(_find_junction_nodes(parents_df))
    release_checkpoints(junctions_df)
    return parents_df


def with_component(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Add a ``component`` column. An isolated node is its own component."""
    labelled_df = df.join(
        components_df.withColumnRenamed("node", node_col), node_col, "left"
    )
    return labelled_df.withColumn("component", F.coalesce("component", node_col))
