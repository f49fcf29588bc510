"""Data quality checks and profiling for any DataFrame.

Functions that return checks only define metrics. :func:`run_checks` computes any number
of them in a single scan.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add, and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidydesk.functions.aggregates import total
from tidydesk.functions.dates import DATE_FORMATS, detect_date_format, parse_date
from tidydesk.functions.numbers import percent
from tidydesk.functions.text import is_blank
from tidydesk.operators.joins import attach_stats
from tidydesk.operators.repair import update_columns
from tidydesk.operators.summaries import aggregate_rows, group_summary, alias_columns

WHOLE_ROW = "*"


class Check(NamedTuple):
    """A data quality metric: its name, the column it applies to, and its aggregate expression."""

    name: str
    column: str
    value: Column


def run_checks(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Return one row of ``check_name``, ``column_name`` and ``value`` per check, even for empty input."""
    rows = (
        {"check_name": F.lit(name), "column_name": F.lit(column), "value": value}
        for name, column, value in checks
    )
    return aggregate_rows(df, rows)


def row_count() -> list[Check]:
    """Build a check that counts rows."""
    return [Check("rows", WHOLE_ROW, F.count("*"))]


def null_counts(cols: Iterable[str]) -> list[Check]:
    """Build checks that count nulls per column."""
    return [Check("nulls", name, F.count_if(F.isnull(name))) for name in cols]


def blank_counts(cols: Iterable[str]) -> list[Check]:
    """Build checks that count null, empty or space-only values per column."""
    return [Check("blanks", name, F.count_if(is_blank(name))) for name in cols]


def null_density(cols: Sequence[str]) -> list[Check]:
    """Build a check for the percentage of null values across the columns."""
    cell_count = F.count("*") * len(cols)
    return [
        Check(
            "null_pct",
            WHOLE_ROW,
            percent(cell_count - reduce(add, map(F.count, cols)), cell_count),
        )
    ]


def value_ranges(cols: Iterable[str]) -> list[Check]:
    """Build checks for the minimum and maximum of each column."""
    return [
        Check(stat, name, agg_fn(name))
        for name in cols
        for stat, agg_fn in (("min", F.min), ("max", F.max))
    ]


def rule_violations(rules: Mapping[str, Column]) -> list[Check]:
    """Build checks that count rows where each named condition is true; null is not a violation."""
    return [
        Check(name, WHOLE_ROW, F.count_if(is_violation))
        for name, is_violation in rules.items()
    ]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions)


def negative_rows(cols: Iterable[str]) -> list[Check]:
    """Build a check that counts rows where any of the columns is negative."""
    return rule_violations({"negative_rows": any_of(F.col(name) < 0 for name in cols)})


def all_null_rows(cols: Iterable[str]) -> list[Check]:
    """Build a check that counts rows where all of the columns are null."""
    return rule_violations({"ghost_rows": reduce(and_, map(F.isnull, cols))})


def _lowercase_string_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    dtypes = dict(df.dtypes)
    return update_columns(
        df, F.lower, [name for name in cols if dtypes[name] == "string"]
    )


def cardinality_checks(
    df: DataFrame, distinct_cols: Sequence[str], key: Sequence[str] = ()
) -> DataFrame:
    """Count the distinct values of each column and the duplicated values of ``key`` in one scan.

    Case is ignored and null counts as a value. The output schema matches :func:`run_checks`.
    """
    grouping_sets = list(
        dict.fromkeys(
            [*((name,) for name in distinct_cols), *([tuple(key)] if key else [])]
        )
    )
    cols = list(
        dict.fromkeys(name for group_cols in grouping_sets for name in group_cols)
    )
    counts_df = (
        _lowercase_string_columns(df, cols)
        .groupingSets(grouping_sets, *cols)
        .agg(F.grouping_id(), F.count("*"))
    )

    def in_grouping_set(group_cols: Sequence[str]) -> Column:
        return F.col("_set") == sum(
            1 << bit
            for bit, name in enumerate(reversed(cols))
            if name not in group_cols
        )

    checks = [
        Check("distinct", name, F.count_if(in_grouping_set([name])))
        for name in distinct_cols
    ]
    if key:
        duplicate_count = F.count_if(in_grouping_set(key) & (F.col("_rows") > 1))
        checks.append(
            Check(
                "duplicate_keys",
                key[0] if len(key) == 1 else WHOLE_ROW,
                duplicate_count,
            )
        )
    return run_checks(counts_df.toDF(*cols, "_set", "_rows"), checks)


def duplicate_keys(df: DataFrame, keys: Sequence[str], min_count: int = 2) -> DataFrame:
    """Return duplicate keys, lowercased, with their row count (``copies``) and distinct row count (``variants``).

    Null counts as a key value. Rows are compared by a 128-bit fingerprint to avoid shuffling non-key columns.
    """
    # Hashing skips nulls, so include null indicators to capture their positions.
    hash_inputs = [*df.columns, *map(F.isnull, df.columns)]
    fingerprint = {
        f"_half_{half}": F.xxhash64(F.lit(half), *hash_inputs) for half in (1, 2)
    }
    variants_df = (
        _lowercase_string_columns(df.withColumns(fingerprint), keys)
        .groupBy(*keys, *fingerprint)
        .count()
    )
    counts_df = group_summary(
        variants_df, keys, {"copies": F.sum("count"), "variants": F.count("*")}
    )
    return counts_df.filter(F.col("copies") >= min_count)


def distinct_values(
    df: DataFrame, cols: Sequence[str], fold_case: bool = False
) -> DataFrame:
    """Return the distinct combinations of the columns, including nulls; ``fold_case`` lowercases strings first."""
    return (
        (_lowercase_string_columns(df, cols) if fold_case else df)
        .select(*cols)
        .distinct()
    )


def _date_coverage_aggregates(date_col: str) -> dict[str, Column]:
    return {
        "first_date": F.min(date_col),
        "last_date": F.max(date_col),
        "distinct_months": F.count_distinct(F.trunc(date_col, "month")),
    }


def date_coverage(df: DataFrame, col: str) -> DataFrame:
    """Return a column's earliest and latest dates and its number of distinct calendar months."""
    return group_summary(df, [], _date_coverage_aggregates(col))


def format_census(
    df: DataFrame, col: str, formats: Mapping[str, str] = DATE_FORMATS
) -> DataFrame:
    """Return the row count and date coverage per date format of a string column, parsing each distinct value once.

    Unparseable values are reported as ``missing`` (null), ``impossible`` (known format, invalid date)
    or ``unmatched``.
    """
    parsed_df = (
        df.groupBy(col)
        .count()
        .withColumns(
            {
                "_shape": detect_date_format(col, formats),
                "_day": parse_date(col, formats),
            }
        )
    )
    label = (
        F.when(F.isnull(col), "missing")
        .when(F.isnull("_shape"), "unmatched")
        .when(F.isnull("_day"), "impossible")
        .otherwise(F.col("_shape"))
    )
    return group_summary(
        parsed_df,
        [label.alias("layout")],
        {"row_count": F.sum("count"), **_date_coverage_aggregates("_day")},
    )


def retention(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return row counts before and after cleaning, the number removed, and the percentage retained."""
    counts_df = attach_stats(
        raw_df.agg(F.count("*").alias("raw_rows")),
        clean_df.agg(F.count("*").alias("clean_rows")),
    )
    return counts_df.withColumns(
        {
            "removed_rows": F.col("raw_rows") - F.col("clean_rows"),
            "retention_pct": percent("clean_rows", "raw_rows"),
        }
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, range, and null, exact distinct, blank and padded counts.

    All metrics are derived from per-column value counts, computed in a single scan.
    """
    dtypes = [dtype for _, dtype in df.dtypes]
    null_text = F.lit(None).cast("string").alias("text")
    null_number = F.lit(None).cast("double").alias("number")
    value_structs = [
        (
            F.struct(null_text, F.col(name).alias("number"))
            if dtype == "double"
            else F.struct(F.col(name).cast("string").alias("text"), null_number)
        )
        for name, dtype in df.dtypes
    ]
    counts_df = (
        df.select(F.posexplode(F.array(*value_structs)))
        .groupBy("pos", "col.text", "col.number")
        .count()
    )
    # Placeholder rows with a null count keep every column in the result even if the input is empty.
    placeholder_df = df.sparkSession.range(len(dtypes), numPartitions=1).select(
        F.col("id").cast("int").alias("pos")
    )

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    is_null = F.isnull("text") & F.isnull("number")
    is_string = F.get(F.lit(dtypes), "pos") == "string"
    is_numeric = F.get(
        F.lit([isinstance(field.dataType, NumericType) for field in df.schema]), "pos"
    )
    numeric_value = F.when(
        is_numeric, F.coalesce("number", F.col("text").try_cast("double"))
    )
    metrics = {
        "column_name": F.get(F.lit(df.columns), "pos"),
        "data_type": F.get(F.lit(dtypes), "pos"),
        "row_count": total("count"),
        "null_count": count_rows_where(is_null),
        "distinct_count": F.count_if(~is_null),
        "blank_count": F.when(is_string, count_rows_where(is_blank("text"))),
        "padded_count": F.when(
            is_string, count_rows_where(F.col("text") != F.trim("text"))
        ),
        "max_length": F.when(is_string, F.max(F.length("text"))),
        "min_value": F.min(numeric_value),
        "max_value": F.max(numeric_value),
    }
    profile_df = (
        counts_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("pos")
        .agg(*alias_columns(metrics))
        .drop("pos")
    )
    global_window = Window.partitionBy()
    return profile_df.withColumn(
        "table_null_pct",
        percent(
            F.sum("null_count").over(global_window),
            F.sum("row_count").over(global_window),
        ),
    )
