"""Exact quantiles, descriptive statistics, box plots and histograms.

Spark's exact ``percentile`` collects a group's values in one task, and ``summary`` is approximate.
This module aggregates the table once into counts per distinct value and derives every statistic
from those counts. Decimal columns stay decimal throughout, so rounding never misclassifies a value
that lies exactly on an IQR fence or a bin edge.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tidydesk.functions.aggregates import total
from tidydesk.functions.numbers import percent, ratio
from tidydesk.operators.joins import attach_stats
from tidydesk.operators.ordering import running_total
from tidydesk.sources.scratch import checkpoint_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
DESCRIPTIVE_STATISTICS = ("count", "mean", "std", "min", "q1", "median", "q3", "max")
FENCE_STATISTICS = ("lower_fence", "upper_fence", "outliers", "outlier_pct")
BOX_STATISTICS = (
    "count",
    "q1",
    "median",
    "q3",
    "whisker_low",
    "whisker_high",
    "outliers",
)


def _interpolated_quantile(probability: float) -> Column:
    """Build an aggregate that interpolates a quantile from values and their cumulative weights."""
    if not 0 <= probability <= 1:
        raise ValueError(f"A probability lies from 0 to 1, unlike {probability}")
    decimal_places = len(f"{probability:.6f}".rstrip("0").partition(".")[2])
    # Scale positions in the sorted values to integers to avoid rounding errors.
    scale_factor = 10**decimal_places
    position = (F.col("group_weight") - 1) * round(probability * scale_factor)
    lower = F.max(
        F.when(F.col("weight_before") * scale_factor <= position, F.col("value"))
    )
    upper = F.max(
        F.when((F.col("weight_before") - 1) * scale_factor < position, F.col("value"))
    )
    fraction = (F.max(position % scale_factor) / scale_factor).cast(
        DecimalType(decimal_places + 1, decimal_places)
    )
    return lower + (upper - lower) * fraction


def _is_outlier(col: str) -> Column:
    return (F.col(col) < F.col("lower_fence")) | (F.col(col) > F.col("upper_fence"))


class Distribution:
    """Frequency distribution of numeric columns, per group.

    The constructor scans the table once. Results are keyed by group and ``column_name``.
    """

    def __init__(
        self,
        df: DataFrame,
        cols: Sequence[str],
        by: Sequence[str] = (),
        rows: str | None = None,
    ):
        """For pre-aggregated input, ``rows`` names the column that holds the row counts."""
        self.keys = [*by, "column_name"]
        weight = (F.col(rows) if rows else F.lit(1)).alias("rows")
        values = df.unpivot([*by, weight], list(cols), "column_name", "value")
        if not by:
            # Zero-weight rows keep every column in the results even if the table is empty.
            names = df.sparkSession.range(1, numPartitions=1).select(
                F.explode(F.lit(list(cols))).alias("column_name")
            )
            values = values.unionByName(
                names.withColumn("rows", F.lit(0)), allowMissingColumns=True
            )
        counts = checkpoint_table(
            values.groupBy(*self.keys, "value").agg(F.sum("rows").alias("rows"))
        )
        self._counts = counts.withColumn("weight", F.nvl2("value", "rows", F.lit(0)))

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return ``count``, ``mean`` and named, linearly interpolated quantiles. Probabilities use six decimals."""
        cumulative = running_total(self._counts, self.keys, ["value"], "weight")
        return cumulative.groupBy(*self.keys).agg(
            F.sum("weight").alias("count"),
            self._mean().alias("mean"),
            *[
                _interpolated_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ],
        )

    def fences(self, k: float = 1.5) -> DataFrame:
        """Return the quartiles and the outlier fences, ``q1 - k * IQR`` and ``q3 + k * IQR``."""
        margin = (F.col("q3") - F.col("q1")) * Decimal(str(k))
        return self.quantiles(QUARTILES).withColumns(
            {"lower_fence": F.col("q1") - margin, "upper_fence": F.col("q3") + margin}
        )

    def summary(self, statistics: Sequence[str], k: float = 1.5) -> DataFrame:
        """Compute the requested descriptive, fence and box plot statistics. Counts are bigint, the rest double."""
        outlier_count = total(F.when(_is_outlier("value"), F.col("weight")))
        inlier = F.when(~_is_outlier("value"), F.col("value"))
        deviation = F.col("value").cast("double") - F.col("mean")
        sum_of_squares = F.sum(deviation * deviation * F.col("weight"))
        aggregates = {
            **{
                name: F.max(name)
                for name in ("count", "mean", *QUARTILES, "lower_fence", "upper_fence")
            },
            "std": F.sqrt(F.try_divide(sum_of_squares, F.sum("weight") - 1)),
            "min": F.min("value"),
            "max": F.max("value"),
            "whisker_low": F.min(inlier),
            "whisker_high": F.max(inlier),
            "outliers": outlier_count,
            "outlier_pct": percent(outlier_count, F.sum("rows")),
        }
        agg_exprs = [
            aggregates[name]
            .cast("long" if name in ("count", "outliers") else "double")
            .alias(name)
            for name in statistics
        ]
        return (
            attach_stats(self._counts, self.fences(k), self.keys)
            .groupBy(*self.keys)
            .agg(*agg_exprs)
        )

    def histogram(self, bins: int) -> DataFrame:
        """Return equal-width bins from the minimum to the maximum, numbered from 1, including empty bins.

        Bins are left-inclusive, and the last also includes the maximum. If all values are equal,
        the range is extended by 0.5 on each side. A column with no non-null values has no bins.
        """
        values = self._counts.filter(F.isnotnull("value"))
        margin = F.when(F.min("value") == F.max("value"), Decimal("0.5")).otherwise(0)
        ranges = values.groupBy(*self.keys).agg(
            (F.min("value") - margin).alias("low"),
            (F.max("value") - F.min("value") + 2 * margin).alias("width"),
            self._mean().alias("mean_value"),
        )
        # Subtract the remainder first so the division is exact for decimals.
        scaled_offset = (F.col("value") - F.col("low")) * bins
        bin_index = F.round(
            (scaled_offset - scaled_offset % F.col("width")) / F.col("width")
        ).cast("int")
        binned = attach_stats(values, ranges, self.keys).withColumn(
            "bin", F.least(bin_index + 1, F.lit(bins))
        )
        empty_bins = ranges.withColumn(
            "bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))
        )

        def compute_edge(index: Column) -> Column:
            return (F.col("low") * bins + F.col("width") * index).cast("double") / bins

        return (
            binned.unionByName(empty_bins, allowMissingColumns=True)
            .groupBy(*ranges.columns, "bin")
            .agg(total("weight").alias("row_count"))
            .withColumns(
                {
                    "lower_edge": compute_edge(F.col("bin") - 1),
                    "upper_edge": compute_edge(F.col("bin")),
                }
            )
            .select(
                *self.keys, "bin", "lower_edge", "upper_edge", "row_count", "mean_value"
            )
        )

    @staticmethod
    def _mean() -> Column:
        return ratio(F.sum(F.col("value") * F.col("weight")), F.sum("weight"))


def quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of each column, named by the keys of ``probabilities``."""
    return Distribution(df, cols, by).quantiles(probabilities).drop("count", "mean")


def describe(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    statistics: Sequence[str] = DESCRIPTIVE_STATISTICS,
) -> DataFrame:
    """Summarise each column. Defaults to count, mean, sample standard deviation, min, max and quartiles."""
    return Distribution(df, cols, by).summary(statistics)


def histogram(
    df: DataFrame, cols: Sequence[str], bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's row counts in ``bins`` equal-width bins, along with the column's mean."""
    return Distribution(df, cols, by).histogram(bins)


def box_stats(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), k: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme values within the fences) and the outlier count."""
    return Distribution(df, cols, by).summary(BOX_STATISTICS, k)


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Return rows strictly outside the column's IQR fences, with ``lower_fence`` and ``upper_fence`` added."""
    fences = Distribution(df, [col]).fences(k).select("lower_fence", "upper_fence")
    return attach_stats(df, fences).filter(_is_outlier(col))
