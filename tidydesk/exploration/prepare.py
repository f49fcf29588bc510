"""Prepare the clean tables for exploration. These transformations do not affect the KPIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.functions.dates import parse_month
from tidydesk.functions.text import title_case
from tidydesk.operators.impute import impute_median
from tidydesk.operators.repair import update_columns


def title_case_teams(df: DataFrame) -> DataFrame:
    """Title-case team and manager names so that case variants group together."""
    return update_columns(df, title_case, ["team_name", "manager_name"])


def prepare_interactions(
    interactions: DataFrame, durations: Sequence[str] = rules.DURATIONS
) -> DataFrame:
    """Drop rows with a null ``interaction_time``, then impute missing durations with the remaining rows' medians."""
    return (
        interactions.dropna(subset=["interaction_time"])
        .fillna({"agent_location": "Other"})
        .withColumn(
            "filled_durations", sum(F.isnull(name).cast("int") for name in durations)
        )
        .transform(impute_median, durations)
    )


def prepare_performance(performance: DataFrame) -> DataFrame:
    """Impute missing callback counts with the median, parse months to first-of-month dates and title-case names."""
    return (
        impute_median(performance, ["total_callbacks"])
        .withColumn("report_month", parse_month("report_month"))
        .transform(title_case_teams)
    )


def prepare_surveys(surveys: DataFrame) -> DataFrame:
    """Normalize the United States country label to match the interactions table."""
    return surveys.replace({"United States": "U.S."}, subset=["country"])


def prepare_schedule(schedule: DataFrame) -> DataFrame:
    """Title-case team and manager names. Dates and measures need no imputation after cleaning."""
    return title_case_teams(schedule)


def validate_imputed(df: DataFrame, cols: Sequence[str]) -> None:
    """Raise ``ValueError`` if nulls remain in ``cols``. All-null columns are exempt because they have no median."""
    counts = df.agg(
        F.count("*").alias("_rows"), *[F.count(name).alias(name) for name in cols]
    ).first()
    cols_with_nulls = [
        name for name in cols if counts[name] not in (0, counts["_rows"])
    ]
    if cols_with_nulls:
        raise ValueError(f"Nulls remain in {', '.join(cols_with_nulls)}")
