"""Cleaning transformations for daily team staffing schedules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.functions.dates import parse_date
from tidydesk.functions.numbers import percent
from tidydesk.functions.text import sentence_case
from tidydesk.operators.dedup import dedup_keep_first
from tidydesk.operators.impute import impute_date
from tidydesk.operators.repair import (
    cap_values,
    conform,
    fill_constant,
    null_invalid,
    update_columns,
)
from tidydesk.plans.measures import fill_log, fill_measures, keep_raw, measured
from tidydesk.schemas import SCHEDULE

_NAME_DEFAULTS = {
    "team_name": rules.PLACEHOLDER_TEAM,
    "manager_name": rules.NEW_PLACEHOLDER_MANAGER,
}


def dedup_key() -> list[Column]:
    """Return the deduplication key: lowercased raw date and team. Whitespace and date format still matter."""
    return [F.lower("schedule_date"), F.lower("team_name")]


def _repair_rows(raw: DataFrame) -> DataFrame:
    return (
        dedup_keep_first(raw, dedup_key())
        .transform(keep_raw)
        .withColumn("recorded_date", parse_date("schedule_date"))
        .withColumn("schedule_date", F.col("recorded_date"))
        .transform(
            impute_date, "schedule_date", rules.FIRST_DAY, rules.LAST_DAY, keys=["raw"]
        )
        .transform(update_columns, sentence_case, _NAME_DEFAULTS)
        .transform(fill_constant, _NAME_DEFAULTS)
        .transform(null_invalid, rules.SCHEDULE_MEASURES)
        .transform(cap_values, ["adherence_pct"], rules.MAX_SCORE)
        .transform(fill_measures, rules.SCHEDULE_FILLS, SCHEDULE.clean)
    )


def clean_schedule(raw: DataFrame) -> DataFrame:
    """Build the cleaned staffing schedule table.

    Rows are deduplicated on :func:`dedup_key`, so a date entered in two formats yields two rows.
    Adherence is capped at 100. Missing or negative measures are imputed by sampling independently
    from the team's typical range, and are listed in ``filled_columns``.
    """
    return conform(_repair_rows(raw), SCHEDULE.clean)


def schedule_fill_log(raw: DataFrame) -> DataFrame:
    """Return a log of every measure imputed by :func:`clean_schedule`."""
    return fill_log(
        _repair_rows(raw), rules.SCHEDULE_FILLS, ["recorded_date", "team_name"]
    )


def _absenteeism(scheduled: Column, present: Column) -> Column:
    return percent(scheduled - present, scheduled)


def _utilization(scheduled: Column, actual: Column) -> Column:
    return percent(actual, scheduled)


def with_staffing_ratios(schedule_df: DataFrame) -> DataFrame:
    """Add absenteeism and utilization to each cleaned row, with and without imputed inputs."""
    headcount_columns = ("agents_scheduled", "agents_present")
    hours_columns = ("scheduled_hours", "actual_hours")
    return schedule_df.withColumns(
        {
            "absenteeism_rate": _absenteeism(*map(F.col, headcount_columns)),
            "utilization_pct": _utilization(*map(F.col, hours_columns)),
            "measured_absenteeism": _absenteeism(*map(measured, headcount_columns)),
            "measured_utilization": _utilization(*map(measured, hours_columns)),
        }
    )
