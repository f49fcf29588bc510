"""Tests that ordering operators match a plain sort, with and without hot-key splitting."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted_tuples, values
from tidydesk.operators import dedup, ordering
from tidydesk.session import default_settings

SCHEMA = "k string, x int"


@pytest.fixture(params=["one task per group", "hot groups cut up"])
def route(request):
    if request.param == "hot groups cut up":
        request.getfixturevalue("small_hot_groups")


def make_skewed_rows() -> list[tuple]:
    """Return rows with two hot keys (one null), a block of exact duplicates and many small groups."""
    rng = random.Random(0)
    keys = ["hot"] * 400 + [None] * 150 + [f"k{n % 40}" for n in range(100)]
    return [(key, rng.choice([None, *range(200)])) for key in keys] + [
        ("hot", 77)
    ] * 250


def group_and_sort_rows(rows: list[tuple]) -> list[list[tuple]]:
    """Group rows by key and sort each group by x, nulls last."""
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1] is None, row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_number_rows(spark, route):
    numbered_df = ordering.number_rows(
        make_df(spark, SCHEMA, make_skewed_rows()), ["k"], [F.asc_nulls_last("x")], "n"
    )
    expected = [
        (*row, n)
        for group in group_and_sort_rows(make_skewed_rows())
        for n, row in enumerate(group, start=1)
    ]
    assert Counter(collect_sorted_tuples(numbered_df)) == Counter(expected)


def test_running_total(spark, route):
    rows = [(*row, count) for row, count in Counter(make_skewed_rows()).items()]
    totals_df = ordering.running_total(
        make_df(spark, f"{SCHEMA}, w bigint", rows), ["k"], [F.asc_nulls_last("x")], "w"
    )
    expected = [
        (
            *row,
            sum(preceding[2] for preceding in group[:index]),
            sum(member[2] for member in group),
        )
        for group in group_and_sort_rows(rows)
        for index, row in enumerate(group)
    ]
    assert Counter(collect_sorted_tuples(totals_df)) == Counter(expected)


@pytest.mark.parametrize("by", [["k"], []])
def test_ties_share_rank_and_nulls_rank_last(spark, route, by):
    rows = make_skewed_rows()

    def compute_rank(key, x) -> int:
        partition_values = [
            y for other_key, y in rows if y is not None and (not by or other_key == key)
        ]
        return 1 + sum(x is None or y > x for y in partition_values)

    ranked_df = ordering.rank_groups(make_df(spark, SCHEMA, rows), "x", "rank", by)
    assert Counter(collect_sorted_tuples(ranked_df)) == Counter(
        (key, x, compute_rank(key, x)) for key, x in rows
    )


@pytest.mark.parametrize("identical", [False, True])
def test_number_rows_spreads_hot_key_across_partitions(
    spark, small_hot_groups, identical
):
    df = spark.range(20_000).select(
        F.lit("hot").alias("k"), (F.lit(0) if identical else F.col("id")).alias("x")
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = Counter(
            values(
                ordering.number_rows(df, ["k"], ["x"], "n").filter("n > 0"),
                F.spark_partition_id(),
            )
        )
    assert partition_counts.total() == 20_000
    assert max(partition_counts.values()) < 10_000


def test_top_rows_include_full_group_size(spark):
    top_df = ordering.top_rows(
        make_df(spark, SCHEMA, make_skewed_rows()),
        ["k"],
        [F.asc_nulls_last("x")],
        3,
        "place",
        "size",
    )
    expected = [
        (*row, n, len(group))
        for group in group_and_sort_rows(make_skewed_rows())
        for n, row in enumerate(group[:3], 1)
    ]
    assert Counter(collect_sorted_tuples(top_df)) == Counter(expected)


def test_pagination_has_no_overlaps_or_gaps(spark):
    pages = [
        collect_sorted_tuples(
            ordering.paginate(spark.range(7), [F.desc("id")], 3, offset)
        )
        for offset in (0, 3, 6, 9)
    ]
    assert pages == [[(1, 6), (2, 5), (3, 4)], [(4, 3), (5, 2), (6, 1)], [(7, 0)], []]


def test_dedup_keep_first_treats_null_keys_as_equal_and_is_idempotent(spark):
    deduped_df = dedup.dedup_keep_first(
        make_df(spark, SCHEMA, make_skewed_rows()), ["k"]
    )
    assert Counter(collect_sorted_tuples(deduped_df)) == Counter(
        group[0] for group in group_and_sort_rows(make_skewed_rows())
    )
    assert collect_sorted_tuples(
        dedup.dedup_keep_first(deduped_df, ["k"])
    ) == collect_sorted_tuples(deduped_df)


def test_dedup_suffix_is_reversible(spark):
    df = make_df(spark, SCHEMA, [(" X", 3), ("x", 2), ("X_2", 1), ("X_2", 1)])
    suffixed_df = dedup.dedup_suffix(df, "k", [F.desc("x")]).withColumn(
        "plain", dedup.strip_dedup_suffix("k")
    )
    assert collect_sorted_tuples(suffixed_df, "k", "copy_rank", "plain") == [
        ("X", 1, "X"),
        ("X_2", 1, "X_2"),
        ("X_2_2", 2, "X_2"),
        ("x_2", 2, "x"),
    ]
