"""Null imputation with deterministic random values or the median. Non-null values are unchanged."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.functions import ColumnOrName
from tidydesk.functions.draws import DEFAULT_SEED, keyed_index
from tidydesk.operators.distribution import Distribution

OTHER_BAND = "OTHER"


@dataclass(frozen=True)
class FillRanges:
    """Imputation ranges for a column: one per band of groups, plus a default for all other groups.

    Both bounds are inclusive, and values are sampled in increments of ``step``.
    """

    other: tuple[float, float]
    bands: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    step: float = 0.01

    def of(self, band: str) -> tuple[float, float]:
        """Return the lower and upper bounds for a band, falling back to ``other``."""
        return self.bands.get(band, self.other)


def band_index(group: ColumnOrName, bands: Sequence[str]) -> Column:
    """Return the index of the first band name found in the upper-cased group value, or ``len(bands)`` if none."""
    name = F.upper(group)
    return F.coalesce(
        *[F.when(name.contains(band), index) for index, band in enumerate(bands)],
        F.lit(len(bands))
    )


def impute_by_group(
    df: DataFrame,
    ranges: Mapping[str, FillRanges],
    group: ColumnOrName,
    keys: Sequence[ColumnOrName],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fill nulls by sampling uniformly from the range of the row's band, independently per column."""
    bands = list(dict.fromkeys(band for rule in ranges.values() for band in rule.bands))

    def get_by_band(values: list[float]) -> Column:
        return (
            F.get(F.lit(values), "_band") if len(set(values)) > 1 else F.lit(values[0])
        )

    def impute_column(name: str, rule: FillRanges) -> Column:
        bounds = [rule.of(band) for band in (*bands, OTHER_BAND)]
        size = get_by_band(
            [round((high - low) / rule.step) + 1 for low, high in bounds]
        )
        draw = get_by_band([float(low) for low, _ in bounds]) + keyed_index(
            size, ["_row"], name, seed
        ) * float(rule.step)
        return F.coalesce(name, draw.cast(df.schema[name].dataType))

    return (
        df.withColumns({"_band": band_index(group, bands), "_row": F.xxhash64(*keys)})
        .withColumns({name: impute_column(name, rule) for name, rule in ranges.items()})
        .drop("_band", "_row")
    )


def impute_uniform(
    df: DataFrame,
    col: str,
    low: float,
    high: float,
    keys: Sequence[ColumnOrName],
    step: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fill nulls by sampling uniformly from ``low`` to ``high`` in increments of ``step``, such as 0.5 or 1."""
    return impute_by_group(
        df, {col: FillRanges((low, high), step=step)}, F.lit(""), keys, seed
    )


def impute_date(
    df: DataFrame,
    col: str,
    first: date,
    last: date,
    keys: Sequence[ColumnOrName],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fill null dates by sampling uniformly from ``first`` to ``last``, inclusive."""
    sampled = F.date_add(
        F.lit(first.isoformat()).cast("date"),
        keyed_index((last - first).days + 1, keys, col, seed),
    )
    return df.withColumn(col, F.coalesce(col, sampled))


def impute_median(
    df: DataFrame, cols: Sequence[str], rows: str | None = None
) -> DataFrame:
    """Fill each column's nulls with its exact median. All-null columns stay null.

    Integer and decimal types gain one decimal place to hold the mean of the two middle values.
    For pre-aggregated input, ``rows`` names the column that holds the row counts.
    """
    medians = (
        Distribution(df, cols, rows=rows)
        .quantiles({"median": 0.5})
        .select("column_name", "median")
    )
    median_type = medians.schema["median"].dataType
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(median).cast(median_type))
            for name, median in medians.collect()
        }
    )
