"""Random imputation of performance and staffing measures, with tracking of which values were imputed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidydesk import rules
from tidydesk.functions.numbers import fit
from tidydesk.operators.impute import (
    OTHER_BAND,
    FillRanges,
    band_index,
    impute_by_group,
)
from tidydesk.operators.repair import coerce_types
from tidydesk.operators.summaries import alias_columns
from tidydesk.schemas import AMOUNT


def keep_raw(rows: DataFrame) -> DataFrame:
    """Preserve each original row in a ``raw`` struct column, which imputation and its log depend on."""
    return rows.withColumn("raw", F.struct("*"))


def fill_measures(
    rows: DataFrame, fills: Mapping[str, FillRanges], schema: StructType
) -> DataFrame:
    """Cast measures to their schema types, impute nulls, and list the imputed columns in ``filled_columns``.

    The raw team name selects the imputation range, and the full raw row seeds the random value.
    """
    return (
        coerce_types(rows, {name: schema[name].dataType for name in fills})
        .withColumn(
            "filled_columns",
            F.concat_ws(",", *[F.when(F.isnull(name), name) for name in fills]),
        )
        .transform(impute_by_group, fills, group="raw.team_name", keys=["raw"])
    )


def was_imputed(name: str) -> Column:
    """Return whether the given measure was imputed in a cleaned row."""
    return F.find_in_set(F.lit(name), "filled_columns") > 0


def measured(name: str) -> Column:
    """Return a cleaned row's observed value for the given measure, or null if it was imputed."""
    return F.when(~was_imputed(name), F.col(name))


def fill_log(
    rows: DataFrame, fills: Mapping[str, FillRanges], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per value imputed by :func:`fill_measures`, with the reason, range and imputed value."""
    bands = [*rules.TEAM_BANDS, OTHER_BAND]

    def build_entry(name: str) -> Column:
        raw_value = F.col(f"raw.{name}")
        castable = F.when(
            F.isnotnull(fit(raw_value, rows.schema[name].dataType)), raw_value
        )
        return F.when(
            was_imputed(name),
            F.struct(
                castable.alias("delivered"), F.col(name).cast(AMOUNT).alias("drawn")
            ),
        )

    def get_range_bound(bound_index: int) -> Column:
        bounds = [
            [float(ranges.of(band)[bound_index]) for band in bands]
            for ranges in fills.values()
        ]
        return F.get(F.get(F.lit(bounds), "measure"), "band").cast(AMOUNT)

    raw_value = F.col("entry.delivered")
    log_columns = {
        "column_name": F.get(F.lit(list(fills)), "measure"),
        "reason": F.when(raw_value.isNull(), "missing")
        .when(raw_value < 0, "negative")
        .otherwise("sentinel"),
        "band": F.get(F.lit(bands), "band"),
        "range_low": get_range_bound(0),
        "range_high": get_range_bound(1),
        "filled_value": F.col("entry.drawn"),
    }
    entries = F.posexplode(F.array(*map(build_entry, fills))).alias("measure", "entry")
    exploded_df = rows.select(
        *id_columns,
        band_index("raw.team_name", rules.TEAM_BANDS).alias("band"),
        entries,
    )
    return exploded_df.filter(F.isnotnull("entry")).select(
        *id_columns, *alias_columns(log_columns)
    )
