"""Row-level cleaning transformations. None of them shuffles, so Spark runs a chain of them in one pass."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, StructField

from tidydesk.functions.dates import parse_date
from tidydesk.functions.numbers import finite, fit, parse_number
from tidydesk.functions.text import Categories, trim_to_null


def update_columns(
    df: DataFrame, function: Callable[[str], Column], cols: Iterable[str]
) -> DataFrame:
    """Apply ``function``, such as ``F.trim``, ``title_case`` or ``parse_date``, to each column in ``cols``."""
    return df.withColumns({name: function(name) for name in cols})


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, since Spark would sort and compare them as extreme values."""
    return update_columns(
        df, finite, [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    )


def _required_conditions(
    required: Iterable[str] | Mapping[str, Column],
) -> Mapping[str, Column]:
    return (
        required
        if isinstance(required, Mapping)
        else {name: F.isnotnull(name) for name in required}
    )


def drop_incomplete(
    df: DataFrame, required: Iterable[str] | Mapping[str, Column]
) -> DataFrame:
    """Drop rows that are missing any required value.

    ``required`` either lists columns that must not be null (blank strings are allowed) or maps
    each column to a condition it must satisfy.
    """
    return df.filter(reduce(and_, _required_conditions(required).values()))


def incomplete_rows(
    df: DataFrame, required: Iterable[str] | Mapping[str, Column]
) -> DataFrame:
    """Return the rows rejected by :func:`drop_incomplete`, with the failing columns listed in ``reasons``."""
    failures = {
        name: ~condition.eqNullSafe(True)
        for name, condition in _required_conditions(required).items()
    }
    reasons = F.concat_ws(
        ",", *[F.when(failed, name) for name, failed in failures.items()]
    )
    return df.withColumns(
        {"reasons": reasons, "all_failed": reduce(and_, failures.values())}
    ).filter("reasons != ''")


def _cast_column(name: str, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, StringType) and isinstance(target_type, DateType):
        return parse_date(name)
    if isinstance(source_type, StringType) and isinstance(target_type, NumericType):
        return parse_number(name, target_type)
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        return fit(name, target_type)
    return F.col(name).try_cast(target_type)


def coerce_types(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns leniently: numbers are rounded, and values that cannot be cast become null."""
    current = {field.name: field.dataType for field in df.schema}
    return df.withColumns(
        {
            name: _cast_column(name, current[name], target)
            for name, target in types.items()
            if current[name] != target
        }
    )


def conform(df: DataFrame, schema: Iterable[StructField]) -> DataFrame:
    """Select only the schema's columns, in schema order and cast to the schema's types."""
    types = {field.name: field.dataType for field in schema}
    return coerce_types(df, types).select(*types)


def fill_constant(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Trim string columns and replace null or blank values with a default. To fill only nulls, use ``fillna``."""
    return df.withColumns(
        {
            name: F.coalesce(trim_to_null(name), F.lit(value))
            for name, value in defaults.items()
        }
    )


def map_categories(df: DataFrame, categories: Mapping[str, Categories]) -> DataFrame:
    """Map each column's values to their canonical labels. This also normalises yes/no flags."""
    return df.withColumns({name: rule.label(name) for name, rule in categories.items()})


def null_invalid(
    df: DataFrame,
    cols: Iterable[str],
    minimum: float = 0,
    sentinels: Iterable[float] = (),
) -> DataFrame:
    """Replace sentinel values and values below ``minimum`` with null, without dropping rows."""
    sentinels = list(sentinels)

    def null_if_invalid(name: str) -> Column:
        value = F.col(name)
        return F.when(
            reduce(
                and_, [value >= minimum, *(value != sentinel for sentinel in sentinels)]
            ),
            value,
        )

    return update_columns(df, null_if_invalid, cols)


def cap_values(df: DataFrame, cols: Iterable[str], upper: float) -> DataFrame:
    """Cap values at ``upper``, preserving nulls."""
    return update_columns(
        df, lambda name: F.when(F.isnotnull(name), F.least(name, F.lit(upper))), cols
    )
