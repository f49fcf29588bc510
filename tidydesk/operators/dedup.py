"""Deduplication operators: keep one row per key, or keep all rows and suffix the duplicate keys."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tidydesk.functions import ColumnOrName
from tidydesk.functions.text import folded
from tidydesk.operators.ordering import group_window, number_rows


def ascending(cols: Iterable[str]) -> list[Column]:
    """Return an ascending, nulls-last sort order. When it covers all columns, only identical rows tie."""
    return [F.asc_nulls_last(name) for name in cols]


def first_rows(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Return the first row in each partition of an ordered window."""
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def dedup_keep_first(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Keep the first row per key by ``order`` (default: all columns ascending). Null keys compare equal.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per input task.
    """
    return first_rows(df, group_window(keys).orderBy(*(order or ascending(df.columns))))


def drop_arriving_copies(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row to arrive for each key.

    Streaming ``dropDuplicates`` has no map-side aggregation, so all duplicates of a row would be
    shuffled to one task. To limit skew, exact duplicates are first removed within each Arrow batch.
    """

    def dedup_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(dedup_within_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def dedup_suffix(
    df: DataFrame,
    key: str,
    order: Sequence[ColumnOrName] = (),
    rank_col: str = "copy_rank",
) -> DataFrame:
    """Trim the key and append ``_n`` for the n-th row (n >= 2) with the same normalised key, keeping all rows.

    Row numbers are stored in ``rank_col``, ordered by ``order`` and then by all columns for deterministic results.
    """
    ranked_df = number_rows(
        df.withColumn("_key", folded(key)),
        ["_key"],
        [*order, *ascending(df.columns)],
        rank_col,
    )
    suffix = F.when(F.col(rank_col) > 1, F.concat(F.lit("_"), rank_col)).otherwise("")
    return ranked_df.withColumn(key, F.concat(F.trim(key), suffix)).drop("_key")


def strip_dedup_suffix(key: str, rank_col: str = "copy_rank") -> Column:
    """Return the trimmed key without the suffix added by :func:`dedup_suffix`."""
    return F.when(F.col(rank_col) > 1, F.regexp_replace(key, r"_\d+\z", "")).otherwise(
        F.col(key)
    )
