"""Parsing of date, month and time strings in mixed formats."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidydesk.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Label for rows without a parseable date, used by reports that cannot show a null month.
UNDATED = "undated"

# Supported formats, each mapped to a regex that the entire string must match.
# Dashes mean day first and slashes mean month first.
DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d{2}-\d{2}",
    "d-MM-yyyy": r"\d{1,2}-\d{2}-\d{4}",
    "MM/dd/yyyy": r"\d{2}/\d{2}/\d{4}",
    "MMM dd yyyy": r"[A-Za-z]{3} \d{2} \d{4}",
}
MONTH_FORMATS = {
    "yyyy-MM": r"\d{4}-\d{2}",
    "MM-yyyy": r"\d{2}-\d{4}",
    "MMM yyyy": r"[A-Za-z]{3} \d{4}",
}
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def detect_date_format(
    text: ColumnOrName, layouts: Mapping[str, str] = DATE_FORMATS
) -> Column:
    """Return the format whose regex matches the text, or null. The date itself is not validated."""
    text = as_column(text)
    return F.coalesce(
        *[
            F.when(_matches_pattern(text, pattern), fmt)
            for fmt, pattern in layouts.items()
        ]
    )


def parse_date(text: ColumnOrName, layouts: Mapping[str, str] = DATE_FORMATS) -> Column:
    """Parse a date without trimming. Return null for unsupported formats, invalid dates and year 0."""
    text = as_column(text)
    candidates = [
        F.when(_matches_pattern(text, pattern), F.try_to_date(text, fmt))
        for fmt, pattern in layouts.items()
    ]
    return F.when(~text.contains("0000"), F.coalesce(*candidates))


def parse_month(text: ColumnOrName) -> Column:
    """Parse a month without trimming and return its first day, or null if invalid."""
    return parse_date(text, MONTH_FORMATS)


def month_label(date: ColumnOrName, default: str | None = None) -> Column:
    """Format the date as ``yyyy-MM``, or return ``default`` if it is null."""
    return F.coalesce(F.substring(as_column(date).cast("string"), 1, 7), F.lit(default))


def time_of_day(text: ColumnOrName) -> Column:
    """Return the trimmed text if it is a time from ``00:00:00`` to ``23:59:59``, otherwise null."""
    trimmed = F.trim(text)
    return F.when(_matches_pattern(trimmed, _TIME_PATTERN), trimmed)


def epoch_seconds(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Convert a date and an ``HH:mm:ss`` time to seconds since the Unix epoch, ignoring time zones."""
    hour, minute, second = (
        F.substring(time, start, 2).cast("int") for start in (1, 4, 7)
    )
    return (
        F.unix_date(date).cast("long") * SECONDS_PER_DAY
        + hour * SECONDS_PER_HOUR
        + minute * 60
        + second
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert the output of :func:`epoch_seconds` to a timestamp without time zone."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz"))
