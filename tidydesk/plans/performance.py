"""Cleaning transformations for monthly agent performance scores. Duplicate rows are kept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.functions.dates import month_label, parse_month
from tidydesk.functions.text import sentence_case
from tidydesk.operators.joins import fill_from_lookup
from tidydesk.operators.repair import (
    cap_values,
    conform,
    drop_incomplete,
    null_invalid,
    update_columns,
)
from tidydesk.plans.measures import fill_log, fill_measures, keep_raw
from tidydesk.schemas import PERFORMANCE

_NAME_DEFAULTS = {
    "agent_name": rules.PLACEHOLDER_AGENT,
    "manager_name": rules.OLD_PLACEHOLDER_MANAGER,
    "team_name": rules.PLACEHOLDER_TEAM,
}
FACT_COLUMNS = [name for name in PERFORMANCE.clean.names if name not in _NAME_DEFAULTS]


def requirements() -> dict[str, Column]:
    """Return the completeness conditions a raw row must satisfy to be kept."""
    return {
        "employee_id": F.isnotnull("employee_id"),
        "agent_name": F.isnotnull("agent_name"),
        "report_month": F.isnotnull(parse_month("report_month")),
    }


def _repair_rows(raw: DataFrame) -> DataFrame:
    return (
        drop_incomplete(raw, requirements())
        .transform(keep_raw)
        .withColumns(
            {
                "employee_id": F.trim("employee_id"),
                "report_month": month_label(parse_month("report_month")),
            }
        )
        .transform(
            null_invalid,
            [name for name in rules.PERFORMANCE_FILLS if name != "aht_seconds"],
        )
        .transform(
            null_invalid, ["aht_seconds"], sentinels=[rules.MISSING_READING_SENTINEL]
        )
        .transform(cap_values, rules.SCORES, rules.MAX_SCORE)
        .transform(fill_measures, rules.PERFORMANCE_FILLS, PERFORMANCE.clean)
    )


def performance_facts(raw: DataFrame) -> DataFrame:
    """Return cleaned rows without agent, manager and team names, avoiding the lookup against interactions."""
    return conform(
        _repair_rows(raw), [PERFORMANCE.clean[name] for name in FACT_COLUMNS]
    )


def clean_performance(raw: DataFrame, agents_df: DataFrame) -> DataFrame:
    """Build the cleaned agent performance table.

    Rows without an agent ID, agent name or parseable month are dropped. Blank names are filled from
    the ``agents_df`` lookup. Scores are capped at 100, and missing or negative measures are
    randomly imputed from the team's typical range and listed in ``filled_columns``.
    """
    return (
        _repair_rows(raw)
        .transform(update_columns, sentence_case, ["manager_name", "team_name"])
        .transform(
            fill_from_lookup, agents_df, "employee_id", "agent_id", _NAME_DEFAULTS
        )
        .transform(conform, PERFORMANCE.clean)
    )


def performance_fill_log(raw: DataFrame) -> DataFrame:
    """Return a log of every measure imputed by :func:`clean_performance`."""
    return fill_log(
        _repair_rows(raw), rules.PERFORMANCE_FILLS, ["employee_id", "report_month"]
    )
