"""Numeric conversions and ratios that return null instead of raising. Ties round away from zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from tidydesk.functions import ColumnOrName, as_column

_DECIMAL_PATTERN = r"\A[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\z"


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, as_column(number))


def fit(number: ColumnOrName, data_type: DataType) -> Column:
    """Round and cast the number to a numeric type, returning null on overflow."""
    rounded = (
        F.round(number) if isinstance(data_type, IntegralType) else as_column(number)
    )
    return rounded.try_cast(data_type)


def fits_bigint(number: ColumnOrName) -> Column:
    """Check whether the number is non-null and within bigint range. Much cheaper than casting."""
    return F.isnotnull(number) & (F.abs(number) < 2.0**63)


def is_decimal_number(text: ColumnOrName) -> Column:
    """Check whether the text is ASCII digits with an optional sign, fraction and exponent, and no whitespace."""
    return as_column(text).rlike(_DECIMAL_PATTERN)


def parse_number(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a decimal string as a numeric type, returning null on invalid input or overflow."""
    text = as_column(text)
    double_value = F.when(is_decimal_number(text), text.try_cast("double"))
    if isinstance(data_type, DoubleType | FloatType):
        return finite(double_value.cast(data_type))
    # Cast exact types from the string, since a double would lose precision. Check the magnitude
    # first because an extreme exponent makes exact arithmetic run for hours.
    exact_value = (
        text.try_cast("decimal(38,0)") if isinstance(data_type, IntegralType) else text
    )
    magnitude = F.abs(double_value)
    return F.when(magnitude < 1e-39, F.lit(0).cast(data_type)).when(
        magnitude < 1e38, exact_value.try_cast(data_type)
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole`` (a double), or null if ``whole`` is 0."""
    return F.try_divide(as_column(part) * 100.0, whole)


def scale_measure(
    number: ColumnOrName, divisor: float, places: int | None = None
) -> Column:
    """Convert the number to a larger unit, such as seconds to minutes, rounding if ``places`` is given."""
    scaled = ratio(number, F.lit(divisor))
    return scaled if places is None else F.round(scaled, places)
