"""Aggregate expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidydesk.functions import ColumnOrName, as_column
from tidydesk.functions.numbers import percent


def mean(value: ColumnOrName) -> Column:
    """Return the mean of the non-null values as a double.

    Decimal columns are summed and divided exactly, avoiding the six-decimal-place limit of ``avg``.
    Equal means therefore yield equal doubles regardless of row order, and exact halves round correctly.
    """
    return F.try_divide(F.sum(value), F.count(value)).cast("double")


def total(value: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def bigint_total(value: ColumnOrName) -> Column:
    """Return the :func:`total` of bigint values, or null if the result overflows a bigint."""
    return total(as_column(value).cast("decimal(28,0)")).try_cast("long")


def rate(condition: Column) -> Column:
    """Return the percentage of all rows that meet the condition."""
    return percent(F.count_if(condition), F.count("*"))
