"""MinHash LSH banding, and clustering of colliding sets by exact Jaccard similarity.

Candidate pairs are not materialized for a whole bucket. Each member is first compared with the bucket's leader,
which resolves groups of near-duplicates in linear time. In buckets that still span multiple clusters, members that
provably have no match are pruned, and the rest are compared exhaustively in tiles of bounded size. The resulting
clusters are identical to those from verifying every colliding pair.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.llm.batches import flatten_lists, map_batches
from tidydesk.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    contract_to_stars,
    with_component,
)
from tidydesk.llm.tables import join_summary, aggregate_by_key
from tidydesk.llm.words import mix64
from tidydesk.sources.scratch import checkpoint_table

TILE_SIZE = 512
_COLUMN_BATCH_SIZE = 4_096


class Banding(NamedTuple):
    """A signature of ``bands`` times ``rows`` hashes; two sets collide if they agree in all rows of any band."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding whose collision probability at ``threshold`` is at least ``recall``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the bucket key per band for non-empty sets, given as flattened element hashes and offsets."""
        keys = np.tile(
            np.arange(self.bands, dtype=np.uint64) << np.uint64(32),
            (len(offsets) - 1, 1),
        )
        if len(keys):
            hashes32 = (elements >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            seeds = np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
            multipliers = mix64(seeds).astype(np.uint32) | np.uint32(1)
            for hash_index, multiplier in enumerate(multipliers):
                band = hash_index // self.rows
                keys[:, band] = mix64(
                    keys[:, band]
                    + np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
                )
        return keys.view(np.int64)


def find_bucket_collisions(sets_df: DataFrame) -> DataFrame:
    """Return ``bucket, content, size, leader`` for each member of a bucket that contains more than one set.

    ``sets_df`` has one row per distinct set, with the columns ``content, copies, buckets``. The leader is the member
    with the most exact duplicates, as it is the most likely original of the others.
    """
    members_df = sets_df.select(
        "content", "copies", F.explode("buckets").alias("bucket")
    )
    buckets_df = aggregate_by_key(
        members_df, "bucket", size=F.count("*"), leader=F.max_by("content", "copies")
    )
    return join_summary(
        members_df.drop("copies"),
        checkpoint_table(buckets_df.filter("size > 1")),
        "bucket",
    )


def _build_leader_edges(
    members_df: DataFrame, elements_df: DataFrame, threshold: float, tile_side: int
) -> DataFrame:
    """Return edges from members to the leaders they match. Large buckets are salted to avoid join skew."""
    num_partitions = int(
        members_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt = F.pmod(
        "content", F.least(F.ceil(F.max("size") / tile_side), F.lit(num_partitions))
    ).alias("salt")
    pairs_df = checkpoint_table(
        members_df.filter("content != leader").groupBy("content", "leader").agg(salt)
    )
    leaders_df = elements_df.select(
        F.col("content").alias("leader"), F.col("elements").alias("others")
    )
    salted_leaders_df = (
        pairs_df.select("leader", "salt").distinct().join(leaders_df, "leader")
    )
    intersection_size = F.size(F.array_intersect("elements", "others"))
    is_similar = (
        intersection_size / (F.size("elements") + F.size("others") - intersection_size)
        >= threshold
    )
    return (
        pairs_df.join(elements_df, "content")
        .join(salted_leaders_df, ["leader", "salt"])
        .filter(is_similar)
        .select("content", "leader")
    )


def _filter_unresolved_buckets(
    members_df: DataFrame, **aggregations: Column
) -> DataFrame:
    """Return the members of buckets that span multiple clusters, with any per-bucket ``aggregations`` added."""
    buckets_df = aggregate_by_key(
        members_df,
        "bucket",
        mixed=F.min("component") < F.max("component"),
        **aggregations,
    )
    return checkpoint_table(
        join_summary(
            members_df,
            checkpoint_table(buckets_df.filter("mixed").drop("mixed")),
            "bucket",
        )
    )


def _prune_candidates(
    members_df: DataFrame, elements_df: DataFrame, threshold: float
) -> DataFrame:
    """Drop members that have too many unshared elements to match even the smallest set in their bucket.

    Sets of sizes a and b reach the threshold t only if they share at least t (a + b) / (1 + t) elements and b >= t a.
    """
    sets_df = checkpoint_table(
        elements_df.join(members_df.select("content").distinct(), "content")
    )
    exploded_df = sets_df.select("content", F.explode("elements").alias("element"))
    frequencies_df = exploded_df.groupBy("element").agg(
        F.count("*").alias("sets"), F.min("content").alias("content")
    )
    unshared_counts_df = frequencies_df.filter("sets = 1").groupBy("content").count()
    sizes_df = sets_df.select("content", F.size("elements").alias("length")).join(
        unshared_counts_df, "content", "left"
    )
    member_sizes_df = checkpoint_table(members_df.join(sizes_df, "content"))
    min_sizes_df = checkpoint_table(
        aggregate_by_key(member_sizes_df, "bucket", shortest=F.min("length"))
    )
    min_overlap = (
        (F.col("length") + F.greatest("shortest", threshold * F.col("length")))
        * threshold
        / (1 + threshold)
    )
    shared_count = F.col("length") - F.coalesce("count", F.lit(0))
    return (
        join_summary(member_sizes_df, min_sizes_df, "bucket")
        .filter(shared_count >= F.floor(min_overlap))
        .select(*members_df.columns)
    )


def _compute_intersection_sizes(
    elements: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for the sets in a tile."""
    num_sets = len(offsets) - 1
    _, element_ids, frequencies = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_ids] > 1
    rows = np.repeat(np.arange(num_sets), np.diff(offsets))[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[element_ids[is_shared]]
    intersection_sizes = np.zeros((num_sets, num_sets))
    num_columns = np.count_nonzero(frequencies > 1)
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence_matrix = np.zeros(
            (num_sets, min(_COLUMN_BATCH_SIZE, num_columns - start)), np.float32
        )
        incidence_matrix[rows[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += incidence_matrix @ incidence_matrix.T
    return intersection_sizes


def _build_tile_edges(
    members_df: DataFrame, elements_df: DataFrame, threshold: float, tile_side: int
) -> DataFrame:
    """Return edges between clusters, comparing each pair in a bucket unless both are in the leader's cluster."""

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for tile in batch["tile"]:
                flat_elements, offsets = flatten_lists(tile.values.field("elements"))
                intersection_sizes = _compute_intersection_sizes(flat_elements, offsets)
                set_sizes = np.diff(offsets)
                is_similar = (
                    intersection_sizes
                    / (set_sizes[:, None] + set_sizes - intersection_sizes)
                    >= threshold
                )
                clusters = tile.values.field("component").to_numpy()
                edges.append(
                    contract_to_stars(
                        clusters[
                            np.stack(
                                np.nonzero(is_similar & (clusters[:, None] < clusters))
                            )
                        ]
                    )
                )
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), ["node", "component"]
            )

    # Unmatched members are those outside the leader's cluster. Their blocks are numbered first within a bucket,
    # and only they are paired with every block.
    is_unmatched = F.col("component") != F.col("leading")
    num_unmatched_blocks = F.col("stray_blocks")
    unmatched_agg, matched_agg = (
        F.ceil(F.count_if(condition) / tile_side)
        for condition in (is_unmatched, ~is_unmatched)
    )
    block_counts_df = checkpoint_table(
        aggregate_by_key(
            members_df, "bucket", stray_blocks=unmatched_agg, led_blocks=matched_agg
        )
    )
    block_id = F.when(is_unmatched, F.pmod("content", num_unmatched_blocks)).otherwise(
        num_unmatched_blocks + F.pmod("content", "led_blocks")
    )
    paired_block_ids = F.sequence(
        F.lit(0),
        num_unmatched_blocks
        + F.when(is_unmatched, F.col("led_blocks")).otherwise(0)
        - 1,
    )
    tiles_df = (
        join_summary(members_df, block_counts_df, "bucket")
        .join(elements_df, "content")
        .withColumn("partner", F.explode(paired_block_ids))
        .groupBy(
            "bucket", F.least(block_id, "partner"), F.greatest(block_id, "partner")
        )
        .agg(F.collect_list(F.struct("component", "elements")).alias("tile"))
    )
    return map_batches(
        tiles_df.select("tile").filter(F.size("tile") > 1), compute_edges, EDGES_SCHEMA
    )


def cluster_by_jaccard(
    members_df: DataFrame,
    elements_df: DataFrame,
    threshold: float,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Cluster the sets that share a bucket and have an exact Jaccard similarity of at least ``threshold``.

    ``members_df`` comes from :func:`find_bucket_collisions`, and ``elements_df`` has each member's ``content`` and
    distinct ``elements``. Returns the output of :func:`connected_components`.
    """
    leader_components_df = connected_components(
        _build_leader_edges(members_df, elements_df, threshold, tile_side)
    )
    labelled_df = checkpoint_table(
        with_component(
            members_df.filter("size > 2").drop("size"), "content", leader_components_df
        )
    )
    leader_component = F.max(
        F.when(F.col("content") == F.col("leader"), F.col("component"))
    )
    unresolved_df = _filter_unresolved_buckets(
        labelled_df, leading=leader_component
    ).drop("leader")
    if unresolved_df.isEmpty():
        return leader_components_df
    candidates_df = _filter_unresolved_buckets(
        _prune_candidates(unresolved_df, elements_df, threshold)
    )
    # Checkpoint the edges so that each task needs memory for one Python worker instead of two.
    edges_df = checkpoint_table(
        _build_tile_edges(candidates_df, elements_df, threshold, tile_side)
    )
    return connected_components(leader_components_df.unionByName(edges_df))
