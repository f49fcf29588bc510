"""Grouped aggregations and reshaping for reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidydesk.functions import ColumnOrName
from tidydesk.functions.dates import month_label
from tidydesk.functions.numbers import percent

# Label for the rolled-up dimension in a total row.
ALL = "All"


def sum_aggregates(cols: Iterable[str]) -> dict[str, Column]:
    """Map each column name to its sum expression, for rolling up an existing summary."""
    return {name: F.sum(name) for name in cols}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_labelled(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the tables, prepending a ``label_col`` column with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def group_summary(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
    drop_null_keys: bool = False,
) -> DataFrame:
    """Compute named aggregates per group, or over the whole table if ``by`` is empty."""
    summary = df.groupBy(*by).agg(*alias_columns(measures))
    return (
        summary.dropna(subset=summary.columns[: len(by)])
        if drop_null_keys and by
        else summary
    )


def aggregate_rows(df: DataFrame, rows: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Return one row per mapping of global aggregates, all computed in a single scan."""
    return df.agg(
        F.array(*[F.struct(*alias_columns(row)) for row in rows]).alias("rows")
    ).select(F.inline("rows"))


def monthly_summary(
    df: DataFrame, date_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Compute named aggregates per ``month`` (``yyyy-MM``) in the data. Null dates are grouped under a null month."""
    summary = group_summary(df, [F.trunc(date_col, "month").alias("month")], measures)
    return summary.withColumn("month", month_label("month"))


def period_growth(
    df: DataFrame, col: str, period_col: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the percent change from the previous available period, rounded to two decimal places.

    ``df`` must have one row per period and group. Growth is null for the first period and for a null period.
    """
    previous = F.lag(col).over(
        Window.partitionBy(*by, F.isnull(period_col)).orderBy(period_col)
    )
    return df.withColumn(name, F.round(percent(F.col(col) - previous, previous), 2))


def value_counts(
    df: DataFrame, cols: Sequence[str], keep_nulls: bool = False
) -> DataFrame:
    """Compute the ``row_count`` per column and distinct ``value`` in a single scan. Values are cast to string."""
    string_df = df.select(*[F.col(name).cast("string") for name in cols])
    counts = (
        string_df.unpivot([], list(cols), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    counts = counts.withColumnRenamed("count", "row_count")
    return counts if keep_nulls else counts.filter(F.isnotnull("value"))


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    column_sets: Mapping[str, Sequence[str]],
    set_col: str,
) -> DataFrame:
    """Unpivot named column sets to long format, with one ``measure`` and ``value`` row per input row and column.

    A row with a null in a set is excluded from that set, so all columns in a set have the same row count.
    """
    entries = [
        F.struct(
            *alias_columns(
                {set_col: F.lit(label), "measure": F.lit(name), "value": F.col(name)}
            ),
            reduce(and_, map(F.isnotnull, cols)).alias("_complete"),
        )
        for label, cols in column_sets.items()
        for name in cols
    ]
    return (
        df.select(*id_cols, F.inline(F.array(*entries)))
        .filter("_complete")
        .drop("_complete")
    )
