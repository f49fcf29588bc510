"""Tests for statistics (compared with NumPy and pandas), generic summaries and audit checks."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted_tuples, values
from tidydesk.functions.aggregates import rate
from tidydesk.operators import audit, summaries
from tidydesk.operators.distribution import (
    DESCRIPTIVE_STATISTICS,
    FENCE_STATISTICS,
    Distribution,
    box_stats,
    describe,
    iqr_outliers,
)

SAMPLE = [*np.random.default_rng(0).lognormal(3, 1, 500).tolist(), *[20.0] * 300, -4.0]


def test_describe_matches_pandas(spark):
    actual = (
        describe(make_df(spark, "x double", [*SAMPLE, None]), ["x"])
        .select(*DESCRIPTIVE_STATISTICS)
        .first()
    )
    assert list(actual) == pytest.approx(pd.Series(SAMPLE).describe().tolist())


def test_quantiles_are_exact_when_skewed_group_is_split(spark, small_hot_groups):
    df = make_df(
        spark,
        "k string, x double",
        [(None, x) for x in SAMPLE] + [("small", 1.0), ("small", 2.0)],
    )
    probabilities = {
        "least": 0,
        "low": 0.013,
        "middle": 0.5,
        "tail": 0.99,
        "greatest": 1,
    }
    skewed_group, small_group = collect_sorted_tuples(
        Distribution(df, ["x"], ["k"]).quantiles(probabilities), "k", *probabilities
    )
    assert skewed_group[1:] == pytest.approx(
        np.quantile(SAMPLE, list(probabilities.values()))
    )
    assert small_group[1:] == pytest.approx(
        np.quantile([1, 2], list(probabilities.values()))
    )


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [([], (0, None, None)), ([None], (0, None, None)), ([5], (1, 5, None))],
)
def test_too_few_values_give_null_statistics(spark, numbers, expected):
    assert collect_sorted_tuples(
        describe(make_df(spark, "x bigint", numbers), ["x"]), "count", "median", "std"
    ) == [expected]


def test_outliers_are_strictly_outside_iqr_fences(spark):
    df = make_df(spark, "x bigint", [-10, 2, 4, 10, 100])
    assert collect_sorted_tuples(Distribution(df, ["x"]).summary(FENCE_STATISTICS)) == [
        ("x", -10, 22, 1, 20)
    ]
    assert values(iqr_outliers(df, "x"), "x") == [100]
    assert collect_sorted_tuples(
        box_stats(df, ["x"]), "whisker_low", "whisker_high", "outliers"
    ) == [(-10, 10, 1)]


def test_decimal_on_iqr_fence_is_not_an_outlier(spark):
    df = make_df(
        spark, "x decimal(10,2)", map(Decimal, ["0.10", "0.10", "0.20", "0.30", "0.60"])
    )
    assert iqr_outliers(df, "x").isEmpty()


@pytest.mark.parametrize("numbers", [SAMPLE, [0.0, 5.0, 10.0], [3.0, 3.0]])
def test_histogram_matches_numpy(spark, numbers):
    bins = (
        Distribution(make_df(spark, "x double", numbers), ["x"])
        .histogram(20)
        .orderBy("bin")
        .toPandas()
    )
    counts, edges = np.histogram(numbers, 20)
    assert bins.row_count.tolist() == counts.tolist()
    assert [*bins.lower_edge, bins.upper_edge.iloc[-1]] == pytest.approx(edges)
    assert bins.mean_value.tolist() == pytest.approx([np.mean(numbers)] * 20)


def test_decimals_on_inner_edges_go_to_upper_bin(spark):
    df = make_df(spark, "x decimal(10,2)", [Decimal(n) / 10 for n in range(11)])
    assert values(
        Distribution(df, ["x"]).histogram(10).orderBy("bin"), "row_count"
    ) == [1] * 9 + [2]


def test_period_growth_spans_gaps_and_skips_null_month(spark):
    days = (
        [date(2025, 1, 5)] * 100
        + [date(2025, 2, 1)] * 150
        + [date(2025, 4, 30)] * 75
        + [None]
    )
    monthly_df = summaries.monthly_summary(
        make_df(spark, "day date", days), "day", {"n": F.count("*")}
    )
    assert collect_sorted_tuples(
        summaries.period_growth(monthly_df, "n", "month", "growth")
    ) == [
        (None, 1, None),
        ("2025-01", 100, None),
        ("2025-02", 150, 50),
        ("2025-04", 75, -50),
    ]


def test_null_key_and_value_handling_is_configurable(spark):
    df = make_df(spark, "k string, x int", [("a", 1), ("a", None), (None, 1)])
    measures = {"ones": rate(F.col("x") == 1)}
    assert collect_sorted_tuples(summaries.group_summary(df, ["k"], measures)) == [
        (None, 100),
        ("a", 50),
    ]
    assert collect_sorted_tuples(
        summaries.group_summary(df, ["k"], measures, drop_null_keys=True)
    ) == [("a", 50)]
    assert collect_sorted_tuples(summaries.value_counts(df, ["k", "x"])) == [
        ("k", "a", 2),
        ("x", "1", 2),
    ]
    assert collect_sorted_tuples(
        summaries.value_counts(df, ["k"], keep_nulls=True)
    ) == [("k", None, 1), ("k", "a", 2)]


def test_melt_drops_only_column_groups_with_nulls(spark):
    df = make_df(spark, "id int, a int, b int, c int, d int", [(1, 10, 20, 30, None)])
    long_df = summaries.melt(
        df, ["id"], {"first": ["a", "b"], "second": ["c", "d"]}, "pair"
    )
    assert collect_sorted_tuples(long_df) == [
        (1, "first", "a", 10),
        (1, "first", "b", 20),
    ]


def test_audit_checks_count_each_violation_type(spark):
    df = make_df(
        spark,
        "t string, a int, b int",
        [(" ", 1, 2), (None, None, None), ("x", -1, None), ("X", 3, 2)],
    )
    checks = [
        *audit.row_count(),
        *audit.null_counts(["b"]),
        *audit.blank_counts(["t"]),
        *audit.null_density(["a", "b"]),
        *audit.value_ranges(["a"]),
        *audit.negative_rows(["a", "b"]),
        *audit.all_null_rows(["a", "b"]),
        *audit.rule_violations({"a_over_b": F.col("a") > F.col("b")}),
    ]
    assert values(audit.run_checks(df, checks), "value") == [
        4,
        2,
        2,
        37.5,
        -1,
        3,
        1,
        1,
        1,
    ]
    assert values(audit.cardinality_checks(df, ["t", "b"], key=["t"]), "value") == [
        3,
        2,
        1,
    ]
    assert collect_sorted_tuples(audit.distinct_values(df, ["t"], fold_case=True)) == [
        (None,),
        (" ",),
        ("x",),
    ]


def test_duplicate_keys_distinguishes_variants_by_null_position(spark):
    df = make_df(
        spark,
        "k string, a int, b int",
        [("K", 1, None), ("K", None, 1), *[(None, 1, 1)] * 2, ("z", 0, 0)],
    )
    assert collect_sorted_tuples(audit.duplicate_keys(df, ["k"])) == [
        (None, 2, 1),
        ("k", 2, 2),
    ]
    assert audit.duplicate_keys(df, ["k"], min_count=1).count() == 3


def test_table_profile_handles_bigints_dates_and_empty_tables(spark):
    df = make_df(
        spark, "n bigint, day date", [(2**60, date(2025, 1, 1)), (2**60 + 1, None)]
    )
    cols = (
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        "distinct_count",
        "max_value",
        "table_null_pct",
    )
    assert collect_sorted_tuples(audit.table_profile(df), *cols) == [
        ("day", "date", 2, 1, 1, None, 25),
        ("n", "bigint", 2, 0, 2, 2.0**60, 25),
    ]
    assert collect_sorted_tuples(audit.table_profile(df.limit(0)), *cols)[0] == (
        "day",
        "date",
        0,
        0,
        0,
        None,
        None,
    )
