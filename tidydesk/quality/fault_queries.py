"""Entry points that inject faults into clean order and customer tables to generate test data for cleaning jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.functions.draws import DEFAULT_SEED
from tidydesk.operators import faults
from tidydesk.sources.parquet import read_parquet
from tidydesk.sources.warehouse import open_warehouse

_ORDER_KEY = ["o_orderkey"]
_CUSTOMER_KEY = ["c_custkey"]
_ORDER_COLUMNS = [
    "o_orderkey",
    "o_custkey",
    "o_orderstatus",
    "o_totalprice",
    "o_orderpriority",
]


def inject_nulls(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return orders with nulls injected at a per-column rate."""
    rates = {
        "o_custkey": 0.07,
        "o_orderstatus": 0.04,
        "o_totalprice": faults.NULL_RATE,
        "o_orderpriority": faults.NULL_RATE,
    }
    return faults.inject_nulls(
        read_parquet(spark, data_dir, "orders").select(*_ORDER_COLUMNS),
        rates,
        _ORDER_KEY,
        seed,
    )


def inject_text_noise(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return customers with typos, case changes or padding injected into names, and synonyms into segments."""
    synonyms = {"AUTOMOBILE": ("AUTOMOBILE", "Auto", "CARS")}
    return (
        read_parquet(spark, data_dir, "customer")
        .select("c_custkey", "c_name", "c_mktsegment")
        .withColumns(
            {"noisy_name": F.col("c_name"), "noisy_segment": F.col("c_mktsegment")}
        )
        .transform(
            faults.inject_text_noise,
            "noisy_name",
            _CUSTOMER_KEY,
            {"Customer": "Custmoer"},
            seed=seed,
        )
        .transform(
            faults.inject_synonyms, "noisy_segment", synonyms, _CUSTOMER_KEY, seed
        )
    )


def inject_date_formats(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each order's date and month as strings in a weighted mix of formats."""
    date = F.to_date("o_orderdate")
    return (
        read_parquet(spark, data_dir, "orders")
        .select(
            "o_orderkey",
            date.alias("order_date"),
            date.alias("date_text"),
            date.alias("month_text"),
        )
        .transform(
            faults.inject_date_formats,
            "date_text",
            faults.DAY_LAYOUT_WEIGHTS,
            _ORDER_KEY,
            seed,
        )
        .transform(
            faults.inject_date_formats,
            "month_text",
            faults.MONTH_LAYOUT_WEIGHTS,
            _ORDER_KEY,
            seed,
        )
    )


def inject_numeric_faults(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return order prices with sentinels and sign flips in one column and out-of-range values in another."""
    price = F.col("o_totalprice")
    prices_df = read_parquet(spark, data_dir, "orders").select(
        "o_orderkey", price, price.alias("sentinel_value"), price.alias("range_value")
    )
    sentinels_df = faults.inject_numeric_faults(
        prices_df,
        "sentinel_value",
        faults.SENTINEL_RATES,
        _ORDER_KEY,
        faults.SIGN_FLIP_RATE,
        seed,
    )
    return faults.inject_numeric_faults(
        sentinels_df, "range_value", faults.OUT_OF_RANGE_RATES, _ORDER_KEY, seed=seed
    )


def inject_duplicates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write orders with a few exact duplicates injected, and return each order with its row count in ``copies``."""
    duplicated_df = faults.inject_duplicates(
        read_parquet(spark, data_dir, "orders"), _ORDER_KEY, seed=seed
    )
    stored_df = open_warehouse(spark, output_dir).write(
        "orders_with_duplicates", duplicated_df
    )
    return (
        stored_df.groupBy(*stored_df.columns)
        .agg(F.count("*").alias("copies"))
        .select(*_ORDER_COLUMNS, "copies")
    )


def inject_orphans(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return orders with 20% of their foreign keys changed to reference nonexistent customers."""
    orders_df = read_parquet(spark, data_dir, "orders").select(
        "o_orderkey", "o_custkey"
    )
    customers_df = read_parquet(spark, data_dir, "customer").select("c_custkey")
    foreign_keys_df = orders_df.withColumn("new_custkey", F.col("o_custkey"))
    return faults.inject_orphans(
        foreign_keys_df, "new_custkey", customers_df, _ORDER_KEY, seed=seed
    )
