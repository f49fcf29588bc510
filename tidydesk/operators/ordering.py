"""Row numbers, running totals and ranks within groups of any size.

A window function sorts each group in a single task. These operators first detect hot (skewed)
groups that are too large for that. A hot group is range-partitioned by its sort order, each range
is processed in its own task, and the totals of the preceding ranges are added as offsets. Both
paths give the same exact result, so skew detection only affects how a group is processed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidydesk.functions import ColumnOrName, as_column
from tidydesk.operators.joins import attach_stats
from tidydesk.sources.scratch import checkpoint_table, release_checkpoints

HOT_GROUP_SETTING = "spark.tidydesk.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 25_000

# Expected number of sampled rows for a group whose size is at the threshold.
_HOT_GROUP_SAMPLE_ROWS = 100
# Longer time blocks replicate fewer rows, but put more of a hot group's rows in one task.
_LOOKAHEADS_PER_BLOCK = 2


def group_window(by: Sequence[ColumnOrName]) -> WindowSpec:
    """Return a window partitioned by group. Sorting by the key hash first avoids most string comparisons."""
    return Window.partitionBy(F.xxhash64(*by), *by) if by else Window.partitionBy()


def _split_hot_groups(
    df: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into non-hot and hot groups (None if no group is hot). Scans only the key columns."""
    threshold = int(
        df.sparkSession.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )
    sample_threshold = min(_HOT_GROUP_SAMPLE_ROWS, threshold)
    key_hash = F.xxhash64(F.lit(0), *by)
    sample_counts = (
        df.select(*by)
        .sample(sample_threshold / threshold, seed=0)
        .groupBy(key_hash.alias("_hot"))
        .count()
    )
    hot = checkpoint_table(
        sample_counts.filter(F.col("count") >= sample_threshold).select("_hot")
    )
    if hot.isEmpty():
        release_checkpoints(hot)
        return df, None
    return df.join(hot, key_hash == F.col("_hot"), "left_anti"), df.join(
        hot, key_hash == F.col("_hot"), "left_semi"
    )


def _windowed_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], weight: str
) -> DataFrame:
    window = group_window(by).orderBy(*order)
    running_sum = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_total = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns(
        {"weight_before": running_sum - F.col(weight), "group_weight": group_total}
    )


def _range_partitioned_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], weight: str
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads.
    partitioned = checkpoint_table(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    keys = [*by, "_range"]
    totals = _windowed_totals(
        partitioned.groupBy(*keys).agg(F.sum(weight).alias("_weight")),
        by,
        ["_range"],
        "_weight",
    )
    offsets = totals.select(
        *keys, F.col("weight_before").alias("_offset"), "group_weight"
    )
    return (
        _windowed_totals(partitioned, keys, order, weight)
        .drop("group_weight")
        .transform(attach_stats, offsets, keys)
        .withColumn("weight_before", F.col("weight_before") + F.col("_offset"))
        .drop("_range", "_offset")
    )


def running_total(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], weight: str
) -> DataFrame:
    """Add ``weight_before``, the total weight of preceding rows in the group, and ``group_weight``, the group total.

    ``order`` must be unique within a group. ``df`` is read more than once, so it should be cheap to recompute.
    """
    non_hot, hot = _split_hot_groups(df, by)
    totals = _windowed_totals(non_hot, by, order, weight)
    return (
        totals
        if hot is None
        else totals.unionByName(_range_partitioned_totals(hot, by, order, weight))
    )


def number_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Number each group's rows from 1. Only exact duplicates may tie in ``order``."""
    non_hot, hot = _split_hot_groups(df, by)
    # Partition by the keys alone, without their hash, so a downstream groupBy or join on them avoids a shuffle.
    non_hot = non_hot.repartition(*by) if by else non_hot
    numbered = non_hot.withColumn(
        name, F.row_number().over(group_window(by).orderBy(*order)).cast("long")
    )
    if hot is None:
        return numbered

    # Range partitioning cannot split exact duplicates, so collapse them into one row with a count,
    # then explode them in chunks distributed across the cluster. The chunk size is the square root
    # of the count, which keeps both the number and the size of chunks within the array size limit.
    runs = _range_partitioned_totals(
        hot.groupBy(*df.columns).agg(F.count("*").alias("_copies")),
        by,
        order,
        "_copies",
    )
    chunk_size = F.ceil(F.sqrt("_copies"))
    run_end = F.col("weight_before") + F.col("_copies")
    chunks = runs.withColumn(
        "_first", F.explode(F.sequence(F.col("weight_before") + 1, run_end, chunk_size))
    )
    row_numbers = F.sequence(
        "_first", F.least(F.col("_first") + (chunk_size - 1), run_end)
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    expanded = chunks.repartition(num_partitions, *by, "_first").select(
        *df.columns, F.explode(row_numbers).alias(name)
    )
    return numbered.unionByName(expanded)


def rank_groups(
    df: DataFrame,
    metric: ColumnOrName,
    name: str,
    by: Sequence[str] = (),
    descending: bool = True,
) -> DataFrame:
    """Rank summary rows by a metric from 1, nulls last. Ties share a rank and leave a gap, as in SQL ``RANK``."""
    checkpointed = checkpoint_table(df.withColumn("_metric", as_column(metric)))
    order = F.desc_nulls_last("_metric") if descending else F.asc_nulls_last("_metric")
    non_hot, hot = _split_hot_groups(checkpointed, by)
    ranked = non_hot.withColumn(name, F.rank().over(group_window(by).orderBy(order)))
    if hot is not None:
        tie_keys = [*by, "_metric"]
        ties = _range_partitioned_totals(
            hot.groupBy(*tie_keys).agg(F.count("*").alias("_rows")),
            by,
            [order],
            "_rows",
        )
        ranks = ties.select(
            *tie_keys, (F.col("weight_before") + 1).cast("int").alias(name)
        )
        ranked = ranked.unionByName(attach_stats(hot, ranks, tie_keys))
    return ranked.drop("_metric")


def top_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    position_col: str,
    group_size_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, with their row number and the group's total row count.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so each task emits only its
    local top rows. ``df`` is read twice, so it should be cheap to recompute.
    """
    numbered = df.withColumn(
        position_col, F.row_number().over(group_window(by).orderBy(*order))
    )
    group_sizes = df.groupBy(*by).agg(F.count("*").alias(group_size_col))
    return attach_stats(numbered.filter(F.col(position_col) <= n), group_sizes, by)


def time_to_next(
    df: DataFrame, by: Sequence[str], time_col: str, lookahead: int, name: str
) -> DataFrame:
    """Add the time until the group's next strictly later row, or null if it exceeds ``lookahead``.

    ``time_col`` must hold integers. Each time block is sorted independently, and rows near the start
    of a block are replicated into the previous block so that its last rows can find their successor.
    """
    block_size = _LOOKAHEADS_PER_BLOCK * lookahead
    primary_block = F.floor(F.col(time_col) / block_size)
    blocks = F.explode(
        F.sequence(F.floor((F.col(time_col) - lookahead) / block_size), primary_block)
    )
    window = Window.partitionBy(*by, "_block").orderBy(F.desc(time_col))
    gap = F.min(time_col).over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    ) - F.col(time_col)
    with_gaps = df.withColumn("_block", blocks).withColumn(
        name, F.when(gap <= lookahead, gap)
    )
    return with_gaps.filter(F.col("_block") == primary_block).drop("_block")


def paginate(
    df: DataFrame, order: Sequence[ColumnOrName], page_size: int, offset: int = 0
) -> DataFrame:
    """Return one page of the sorted table, with each row's 1-based global ``position``.

    Each task keeps only its first ``offset + page_size`` rows, which avoids a global sort.
    """
    position = F.row_number().over(Window.orderBy(*order)).cast("long") + offset
    return (
        df.orderBy(*order)
        .offset(offset)
        .limit(page_size)
        .select(position.alias("position"), "*")
    )
