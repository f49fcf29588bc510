"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_ROWS = "group_rows"

_MAX_ID = 2**63 - 1
# A key is hot if its row count exceeds the average rows per shuffle partition divided by this value.
_HOT_KEYS_PER_TASK = 10


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def transform_preserving_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to ``input_cols``, passing the other columns through in a struct.

    The transform may change the set of rows. The result has the same columns as ``df``.
    """
    struct_col = unique_column_name(df, "others")
    passthrough_cols = [name for name in df.columns if name not in input_cols]
    if not passthrough_cols:
        return transform(df).select(*df.columns)
    result = transform(
        df.withColumn(
            struct_col, F.struct(*map(_quoted_column, passthrough_cols))
        ).drop(*passthrough_cols)
    )
    return result.select(
        *[
            F.col(struct_col)[name].alias(name) if name in passthrough_cols else name
            for name in df.columns
        ]
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite ``(id, variant)`` key from the id and a hash of the text. Null ids sort last."""
    non_null_id = F.coalesce(F.col(id_col).cast("long"), F.lit(_MAX_ID))
    # Checkpointed keys have nullable fields. Match that type to avoid an implicit cast and extra shuffle in joins.
    return F.struct(non_null_id, F.xxhash64(text_col)).cast(
        "struct<id: bigint, variant: bigint>"
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, deterministically. Duplicates are dropped both before and after the shuffle."""
    row_number_col = unique_column_name(df, "place")
    sort_cols = [
        _quoted_column(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and dtype != "variant"
    ]
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*sort_cols))
    return (
        df.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def aggregate_by_key(rows: DataFrame, key: str, **aggs: Column) -> DataFrame:
    """Compute the named aggregates per key, plus the row count that :func:`join_summary` needs."""
    return rows.groupBy(key).agg(
        F.count("*").alias(GROUP_ROWS), *[agg.alias(name) for name, agg in aggs.items()]
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a checkpointed per-key summary (``inner`` or ``left``), handling key skew.

    Summaries of hot keys are broadcast so that their rows are not shuffled. At most ten keys per shuffle partition
    can be hot, so for fixed-width columns the broadcast size is bounded regardless of the data. The summary may
    omit keys, but not high-frequency ones. ``rows`` is scanned twice, so it should be cheap to compute.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = summary.agg(F.sum(GROUP_ROWS)).first()[0] or 0
    is_hot = F.col(GROUP_ROWS) > total_rows // (_HOT_KEYS_PER_TASK * num_partitions)
    hot_summary = F.broadcast(summary.filter(is_hot).drop(GROUP_ROWS))
    cold_summary = summary.filter(~is_hot).drop(GROUP_ROWS)
    return (
        rows.join(hot_summary, key, "left_anti")
        .join(cold_summary, key, how)
        .unionByName(rows.join(hot_summary, key))
    )
