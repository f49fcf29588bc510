"""Tests for row-level cleaning, imputation and lookups."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_df, collect_sorted_tuples, values
from tidydesk.operators import impute, repair
from tidydesk.operators.joins import attach_stats, fill_from_lookup, with_group_stats
from tidydesk.schemas import AMOUNT


def test_non_finite_numbers_become_null(spark):
    df = make_df(
        spark, "x double", [1.0, float("nan"), float("inf"), float("-inf"), None]
    )
    assert values(repair.nullify_non_finite(df), "x") == [1.0, None, None, None, None]


def test_valid_and_rejected_rows_cover_all_input_rows(spark):
    df = make_df(spark, "a string, b int", [("", 1), (None, 1), ("x", 0), (None, None)])
    constraints = {"a": F.isnotnull("a"), "b": F.col("b") != 0}
    assert collect_sorted_tuples(repair.drop_incomplete(df, constraints)) == [("", 1)]
    assert collect_sorted_tuples(repair.drop_incomplete(df, ["a", "b"])) == [
        ("", 1),
        ("x", 0),
    ]
    rejected_df = repair.incomplete_rows(df, constraints)
    assert collect_sorted_tuples(rejected_df, "reasons", "all_failed") == [
        ("a", False),
        ("a,b", True),
        ("b", False),
    ]


def test_conform_selects_reorders_and_casts_columns(spark):
    rows = [(0, 2.5, "4-03-2025", "7.0"), (0, 1e30, "?", "x")]
    df = make_df(spark, "extra int, n double, day string, id string", rows)
    conformed_df = repair.conform(
        df, StructType.fromDDL("id bigint, day date, n bigint")
    )
    assert collect_sorted_tuples(conformed_df) == [
        (None, None, None),
        (7, date(2025, 3, 4), 3),
    ]


def test_fill_constant_trims_and_fills_blanks(spark):
    filled_df = repair.fill_constant(
        make_df(spark, "x string", [" a ", " ", None, "\t"]), {"x": "none"}
    )
    assert values(filled_df, "x") == ["a", "none", "none", "\t"]


def test_invalid_values_are_nulled_and_large_values_capped(spark):
    df = make_df(spark, "x double", [-0.001, 0.0, 105.0, 9999.0, None])
    repaired_df = repair.cap_values(
        repair.null_invalid(df, ["x"], sentinels=[9999]), ["x"], 100
    )
    assert values(repaired_df, "x") == [None, 0.0, 100.0, None, None]


def test_impute_uniform_respects_step_and_inclusive_bounds_and_preserves_non_nulls(
    spark,
):
    df = spark.range(300).withColumn("x", F.when(F.col("id") == 0, 1).cast(AMOUNT))
    half_step_df = impute.impute_uniform(df, "x", 8, 9, ["id"], step=0.5)
    default_step_df = impute.impute_uniform(df, "x", 7.2, 7.23, ["id"])
    assert set(values(half_step_df, "x")) == {1, 8, Decimal("8.5"), 9}
    assert set(values(default_step_df, "x")) == {
        1,
        *map(Decimal, ["7.20", "7.21", "7.22", "7.23"]),
    }


def test_impute_by_group_uses_range_of_first_substring_match(spark):
    teams_df = make_df(
        spark,
        "team string, x bigint",
        [("b and a", None), ("B", None), ("c", None), (None, None)],
    )
    ranges = {"x": impute.FillRanges((9, 9), {"A": (1, 1), "B": (2, 2)}, step=1)}
    assert values(impute.impute_by_group(teams_df, ranges, "team", ["team"]), "x") == [
        1,
        2,
        9,
        9,
    ]


def test_impute_date_covers_full_range(spark):
    df = spark.range(100).withColumn("day", F.lit(None).cast("date"))
    imputed_df = impute.impute_date(
        df, "day", date(2024, 2, 28), date(2024, 3, 1), ["id"]
    )
    assert set(values(imputed_df, "day")) == {
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2024, 3, 1),
    }


def test_impute_median_interpolates_and_leaves_all_null_column_unchanged(spark):
    df = make_df(
        spark, "x bigint, empty bigint", [(x, None) for x in (1, 2, None, 5, 10)]
    )
    imputed_df = impute.impute_median(df, ["x", "empty"])
    assert values(imputed_df, "x") == [1, 2, Decimal("3.5"), 5, 10]
    assert set(values(imputed_df, "empty")) == {None}


def test_lookup_fills_only_blanks_using_normalized_join_key(spark):
    df = make_df(
        spark,
        "id string, name string",
        [(" A1", " own "), ("a1", " "), ("A2", None), (None, None)],
    )
    lookup_df = make_df(spark, "key string, name string", [("A1", "looked UP")])
    filled_df = fill_from_lookup(df, lookup_df, "id", "key", {"name": "nobody"})
    assert collect_sorted_tuples(filled_df) == [
        (None, "nobody"),
        (" A1", "own"),
        ("A2", "nobody"),
        ("a1", "looked UP"),
    ]


def test_stats_are_joined_to_all_rows_including_null_keys(spark):
    df = make_df(spark, "k string, x int", [(None, 1), (None, 2), ("a", 4)])
    assert collect_sorted_tuples(
        with_group_stats(df, ["k"], {"sum": F.sum("x")}), "x", "sum"
    ) == [(1, 3), (2, 3), (4, 4)]
    assert values(attach_stats(df, df.agg(F.sum("x").alias("sum"))), "sum") == [7, 7, 7]
