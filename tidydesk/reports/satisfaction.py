"""Satisfaction (CSAT, scored 1 to 6) and dissatisfaction (DSAT, a flag) reports from the clean surveys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.aggregates import mean, rate
from tidydesk.operators.ordering import rank_groups
from tidydesk.operators.summaries import (
    ALL,
    group_summary,
    monthly_summary,
    alias_columns,
)
from tidydesk.plans.surveys import is_dissatisfied
from tidydesk.reports.kpis import survey_measures


def _rounded_measures() -> dict[str, Column]:
    measures = survey_measures()
    return {
        "total_surveys": measures.pop("total"),
        **{kpi: F.round(value, 2) for kpi, value in measures.items()},
    }


def csat_by(surveys: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the response count, mean score, and CSAT and DSAT percentages, per group or overall."""
    return group_summary(surveys, by, _rounded_measures())


def customer_satisfaction(surveys: DataFrame) -> DataFrame:
    """Cube the :func:`csat_by` measures by country and channel, labelling totals ``All``."""
    return (
        surveys.cube("country", "channel")
        .agg(*alias_columns(_rounded_measures()))
        .fillna(ALL, ["country", "channel"])
    )


def monthly_csat(surveys: DataFrame) -> DataFrame:
    """Return mean CSAT and DSAT measures by month. Responses without a valid date are grouped under a null month."""
    measures = {
        "avg_csat": mean("csat_score"),
        "total_surveys": F.count("*"),
        "dsat_count": F.count_if(is_dissatisfied()),
        "dsat_rate": F.round(rate(is_dissatisfied()), 2),
    }
    return monthly_summary(surveys, "recorded_date", measures)


def manager_csat(surveys: DataFrame) -> DataFrame:
    """Rank managers by mean CSAT score, grouping manager names case-insensitively."""
    measures = {
        "manager_name": F.min("manager_name"),
        "avg_csat": F.round(mean("csat_score"), 2),
        "total_surveys": F.count("*"),
        "dsat_count": F.count_if(is_dissatisfied()),
        "dsat_rate_pct": F.round(rate(is_dissatisfied()), 2),
    }
    managers_df = group_summary(surveys, [F.lower("manager_name")], measures).select(
        *measures
    )
    return rank_groups(managers_df, "avg_csat", "csat_rank")
