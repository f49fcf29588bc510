import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_sorted_tuples,
)
from tidydesk.llm import queries
from tidydesk.llm.multi_index import MultiIndex, cells_by_distance
from tidydesk.llm.threshold_search import SortedLists, top_inner_products
from tidydesk.sources.parquet import read_parquet
from tidydesk.sql_statements import load_statement

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [float("nan"), 1.0]),
    (-4, [float("-inf")]),
    (None, [1.0, 1.0]),
]


def brute_force_top_k(
    rows: list[tuple], query_ids: list[int], k: int, score_fn
) -> list[tuple]:
    dim = max(len(vector) for _, vector in rows)
    padded = [
        (vec_id, np.pad(vector, (0, dim - len(vector)))) for vec_id, vector in rows
    ]
    expected = []
    for query_id, query in (row for row in padded if row[0] in query_ids):
        ranked = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in padded
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(expected)


def whole_product(a: np.ndarray, b: np.ndarray) -> int:
    def clamp_to_int64(number: float) -> int:
        return min(max(math.floor(number), -(2**63)), 2**63 - 1)

    return clamp_to_int64(
        sum(
            clamp_to_int64(1024 * x) * clamp_to_int64(1024 * y)
            for x, y in zip(a.tolist(), b.tolist())
        )
    )


def cosine(a: np.ndarray, b: np.ndarray) -> float:
    return float((a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum()))


def test_threshold_search_matches_brute_force_across_shards_and_blocks(spark):
    # Use few distinct component values to produce many ties.
    rows = [
        *enumerate((np.random.default_rng(0).integers(-2, 3, (400, 4)) / 3).tolist()),
        (400, [0.0] * 4),
        (410, [1.0]),
        (420, []),
        (421, [-1e9, 3.0]),
        (430, [1e300]),
        (440, [1e9, 0.0, -1e9]),
    ]
    rows += [rows[10], rows[11]]
    vectors = make_df(spark, VECTORS_SCHEMA, [*rows, *INVALID_VECTORS]).withColumns(
        {"shard": F.lit(1), "id": F.lit(1)}
    )
    actual = top_inner_products(
        vectors.filter("vec_id % 10 = 0 OR vec_id < 0"),
        vectors,
        7,
        shard_rows=90,
        block_queries=15,
    )
    assert collect_sorted_tuples(actual) == brute_force_top_k(
        rows, list(range(0, 450, 10)), 7, whole_product
    )


def test_threshold_search_terminates_early():
    vectors = np.random.default_rng(0).integers(-1_000, 1_000, (20_000, 8))
    query = np.array([900, 0, 0, -700, 0, 3, 0, 0])
    _, scores, num_scored = SortedLists(vectors, np.arange(20_000)).top(query, -1, 5)
    assert (
        scores.tolist() == sorted(vectors @ query, reverse=True)[:5]
        and num_scored < 3_000
    )


def test_exact_neighbours_matches_sql_on_sample_vectors(spark, samples):
    data_dir = str(samples / "sf0.1")
    assert_matches_sql(
        queries.exact_neighbours(spark, data_dir),
        data_dir,
        load_statement("llm", "exact_neighbours"),
    )


def test_cells_are_ordered_by_summed_distance():
    first = np.random.default_rng(0).random(7)
    second = np.random.default_rng(1).random(5)
    assert (
        list(cells_by_distance(first, second))
        == np.argsort(np.add.outer(first, second).ravel()).tolist()
    )


def test_probing_all_cells_matches_brute_force_on_skewed_data(spark):
    base_vectors = np.random.default_rng(1).normal(size=(200, 5)).tolist()
    rows = [
        *enumerate([*base_vectors, *[base_vectors[0]] * 120]),
        (330, [2.0, -1.0]),
        (20, base_vectors[20]),
    ]
    vectors = make_df(
        spark, VECTORS_SCHEMA, [*rows, *INVALID_VECTORS, (-10, [0.0, 0.0]), (-20, [])]
    ).withColumn("cell", F.lit("mine"))
    index = replace(
        MultiIndex.build(vectors, sample_rows=100), shard_rows=50, block_queries=10
    )
    assert index.sizes.sum() == len(rows)
    actual = index.search(vectors.filter("vec_id % 10 = 0 OR vec_id < 0"), 5, share=1.0)
    assert_same_rows(
        collect_sorted_tuples(actual),
        brute_force_top_k(rows, list(range(0, 340, 10)), 5, cosine),
    )


def test_tuned_share_meets_target_recall_and_is_small_for_clustered_vectors(
    spark, samples
):
    rng = np.random.default_rng(2)
    clustered = np.repeat(rng.normal(size=(100, 16)), 30, axis=0) + rng.normal(
        0, 0.05, (3_000, 16)
    )
    uniform_df = read_parquet(spark, str(samples / "sf0.1"), "embeddings")
    for vectors, max_share in (
        (make_df(spark, VECTORS_SCHEMA, enumerate(clustered.tolist())), 0.05),
        (uniform_df, 0.9),
    ):
        index = MultiIndex.build(vectors)
        share = index.share_for_recall(5)
        assert (
            share < max_share
            and index.recall(vectors.filter("vec_id % 10 = 0"), 5, share) > 0.93
        )


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([(0, [1.0])], []), ([(0, [1.0]), (1, [-1.0])], [(0, 1, 1)])],
)
def test_fewer_candidates_than_neighbours(spark, tmp_path, rows, expected):
    make_df(spark, VECTORS_SCHEMA, rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    for search in (queries.exact_neighbours, queries.approximate_neighbours):
        assert (
            collect_sorted_tuples(
                search(spark, str(tmp_path)), "query_id", "rank", "vec_id"
            )
            == expected
        )
