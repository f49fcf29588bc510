"""Enrichment joins that add columns and preserve the row count.

None of them forces a broadcast of a whole table. Except in :func:`join_in_buckets`, Spark broadcasts
the smaller side if its runtime size allows, and otherwise shuffles both sides and splits skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.text import folded, trim_to_null
from tidydesk.sources.scratch import checkpoint_bucketed, checkpoint_table

# Each task holds one bucket of the lookup in memory.
_KEYS_PER_BUCKET = 1_000_000
# A key is hot if its row count exceeds the average bucket size divided by this. freqItems needs support >= 1e-4.
_HOT_KEYS_PER_BUCKET = 4
_MIN_HOT_KEY_FRACTION = 1e-4


def attach_stats(df: DataFrame, stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each group's statistics to its rows using a null-safe join.

    ``stats`` has one row per group. Without ``by``, its single row is read as a scalar subquery.
    """
    if not by:
        return df.withColumn("_stats", stats.select(F.struct("*")).scalar()).select(
            *df.columns, "_stats.*"
        )
    key_aliases = {name: f"_stats_{name}" for name in by}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(stats.withColumnsRenamed(key_aliases), join_conditions, "left").drop(
        *key_aliases.values()
    )


def with_group_stats(
    df: DataFrame, by: Sequence[str], stats: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a group into one task."""
    rows = checkpoint_table(df)
    return attach_stats(
        rows,
        rows.groupBy(*by).agg(*[expr.alias(name) for name, expr in stats.items()]),
        by,
    )


def join_in_buckets(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join wide rows to a lookup that has one row per key and may be too large to broadcast.

    Only the lookup is shuffled. ``df`` is written as bucketed Parquet, which is much smaller than its shuffle
    data would be. Rows with hot keys use a broadcast join instead. Both inputs are read three times,
    so they should be cheap to recompute.
    """
    spark = df.sparkSession
    target_buckets = max(
        spark.sparkContext.defaultParallelism, lookup.count() // _KEYS_PER_BUCKET + 1
    )
    num_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    hot_keys = df.freqItems(
        [key], max(1 / (_HOT_KEYS_PER_BUCKET * num_buckets), _MIN_HOT_KEY_FRACTION)
    ).first()[0]
    is_hot = F.isnull(key) | F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    non_hot = checkpoint_bucketed(df.filter(~is_hot), key, num_buckets).join(
        lookup.hint("shuffle_hash"), key, "left"
    )
    return non_hot.unionByName(
        df.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), key, "left")
    )


def fill_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    lookup_key: str,
    defaults: Mapping[str, str],
    salts: int = 1,
) -> DataFrame:
    """Fill blank strings from the lookup row with the same normalised key, falling back to a default.

    ``defaults`` names the columns to fill. ``lookup`` must have one row per normalised key (see
    ``dedup_keep_first``). The lookup is replicated ``salts`` times and each key's rows are distributed across
    the replicas. Streaming queries need this salting because Spark does not handle join skew for them.
    """
    keyed_lookup = lookup.select(
        folded(lookup_key).alias("_key"), F.struct(*defaults).alias("_found")
    )
    # Also join on the key's hash so a downstream groupBy on the key cannot reuse this join's
    # partitioning, which would stop Spark from splitting skewed partitions.
    join_conditions = [
        F.xxhash64(folded(on)) == F.xxhash64("_key"),
        folded(on) == F.col("_key"),
    ]
    if salts > 1:
        keyed_lookup = keyed_lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
        )
        join_conditions.append(
            F.pmod(F.hash(*df.columns), F.lit(salts)) == F.col("_salt")
        )
    filled = {
        name: F.coalesce(trim_to_null(name), f"_found.{name}", F.lit(value))
        for name, value in defaults.items()
    }
    return (
        df.join(keyed_lookup, join_conditions, "left")
        .withColumns(filled)
        .drop("_key", "_found", "_salt")
    )
