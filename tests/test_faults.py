"""Tests for fault injection rates, determinism, and the cleaning of reversible faults."""

from math import sqrt

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted_tuples, values
from tidydesk.functions.dates import parse_date, parse_month
from tidydesk.operators import faults
from tidydesk.quality import fault_queries
from tidydesk.sources.parquet import read_parquet


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


def assert_rate(mask, probability: float) -> None:
    assert abs(mask.sum() - len(mask) * probability) <= 4 * sqrt(
        len(mask) * probability * (1 - probability)
    )


def test_columns_are_nulled_independently(spark, data_dir):
    is_null = fault_queries.inject_nulls(spark, data_dir).toPandas().isna()
    for column, rate in {
        "o_orderkey": 0,
        "o_custkey": 0.07,
        "o_orderstatus": 0.04,
        "o_totalprice": 0.065,
    }.items():
        assert_rate(is_null[column], rate)
    assert_rate(is_null.o_totalprice & is_null.o_orderpriority, 0.065**2)


def test_fault_injection_depends_on_seed_not_row_order(spark):
    input_df = spark.range(500).withColumn("x", F.lit(1))
    baseline, shuffled, reseeded = (
        collect_sorted_tuples(faults.inject_nulls(df, {"x": 0.5}, ["id"], seed))
        for df, seed in [(input_df, 1), (input_df.repartition(7), 1), (input_df, 2)]
    )
    assert baseline == shuffled != reseeded


def test_text_noise(spark, data_dir):
    pdf = fault_queries.inject_text_noise(spark, data_dir).toPandas()
    noisy = pdf.noisy_name.str
    assert_rate(noisy.lower().str.contains("custmoer"), 0.04)
    assert_rate(noisy.islower(), 0.10)
    assert_rate(noisy.isupper(), 0.08)
    assert_rate(noisy.fullmatch(r" {1,3}\S+ {1,3}"), 0.03)
    assert (
        noisy.strip()
        .str.lower()
        .str.replace("custmoer", "customer")
        .equals(pdf.c_name.str.lower())
    )
    has_variants = pdf.c_mktsegment == "AUTOMOBILE"
    assert (pdf.noisy_segment == pdf.c_mktsegment)[~has_variants].all()
    for variant in ("AUTOMOBILE", "Auto", "CARS"):
        assert_rate(pdf.noisy_segment[has_variants] == variant, 1 / 3)


def test_mixed_date_formats_round_trip(spark, data_dir):
    formatted_df = fault_queries.inject_date_formats(spark, data_dir)
    same_day = parse_date("date_text").eqNullSafe(F.col("order_date"))
    same_month = parse_month("month_text").eqNullSafe(F.trunc("order_date", "month"))
    assert formatted_df.where(~same_day | ~same_month).isEmpty()
    pdf = formatted_df.toPandas()
    for pattern, rate in {
        r"../../....": 0.35,
        r"....-..-..": 0.35,
        r"..-..-....": 0.2,
        r"... .. ....": 0.1,
    }.items():
        assert_rate(pdf.date_text.str.fullmatch(pattern), rate)
    assert_rate(
        pdf.month_text.str.contains(" ") & pdf.date_text.str.contains(" "), 0.3 * 0.1
    )


def test_numeric_faults(spark, data_dir):
    pdf = fault_queries.inject_numeric_faults(spark, data_dir).toPandas()
    assert_rate(pdf.sentinel_value == 0, 0.05)
    assert_rate(pdf.sentinel_value.abs() == 9999, 0.05)
    assert_rate(pdf.sentinel_value < 0, 0.012 * 0.95)
    assert_rate(pdf.range_value != pdf.o_totalprice, 0.015)
    assert set(pdf.range_value[pdf.range_value != pdf.o_totalprice]) == {-5, 101, 105}


def test_fault_injection_preserves_nulls(spark):
    df = make_df(spark, "id int, x double, t string, day date", [(1, None, None, None)])
    corrupted_df = (
        faults.inject_numeric_faults(df, "x", {0: 1.0}, ["id"], sign_flip_rate=1)
        .transform(faults.inject_text_noise, "t", ["id"], padding_rate=1)
        .transform(faults.inject_date_formats, "day", faults.DAY_LAYOUT_WEIGHTS, ["id"])
        .transform(faults.inject_orphans, "t", df.select("t"), ["id"], fraction=1)
    )
    assert collect_sorted_tuples(corrupted_df) == [(1, None, None, None, False)]


def test_duplicates_are_exact_copies(spark, data_dir):
    counts_df = fault_queries.inject_duplicates(spark, data_dir)
    data_columns = counts_df.columns[:-1]
    assert collect_sorted_tuples(counts_df, *data_columns) == collect_sorted_tuples(
        read_parquet(spark, data_dir, "orders"), *data_columns
    )
    assert_rate(counts_df.toPandas().copies - 1, 0.025)


def test_orphan_foreign_keys_are_injected_at_expected_rate(spark, data_dir):
    pdf = fault_queries.inject_orphans(spark, data_dir).toPandas()
    customer_keys = values(read_parquet(spark, data_dir, "customer"), "c_custkey")
    assert_rate(pdf.injected, 0.2)
    assert pdf.injected.equals(pdf.new_custkey != pdf.o_custkey)
    assert not pdf.new_custkey[pdf.injected].isin(customer_keys).any()


@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        ("bigint", [-(2**63), 0, 2**63 - 2**20 - 1, 2**63 - 1]),
        ("string", ["ORPHAN1", "C1", ""]),
    ],
)
def test_orphan_keys_do_not_collide_with_boundary_parent_keys(spark, kind, keys):
    parent_df = make_df(spark, f"parent {kind}", keys)
    orphan_keys = values(
        faults.inject_orphans(parent_df, "parent", parent_df, ["parent"], fraction=1),
        "parent",
    )
    assert not set(orphan_keys) & {*keys, None}
