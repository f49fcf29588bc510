"""Data quality checks for the clean tables. Failures are reported; the caller decides how to handle them."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from tidydesk import rules
from tidydesk.functions import ColumnOrName
from tidydesk.functions.dates import parse_month
from tidydesk.functions.text import Categories, folded
from tidydesk.operators import audit
from tidydesk.operators.audit import WHOLE_ROW, Check, any_of
from tidydesk.operators.summaries import union_labelled
from tidydesk.plans.dataset import Tables
from tidydesk.plans.measures import measured
from tidydesk.schemas import INTERACTION, PERFORMANCE, SCHEDULE, SURVEY, Table

_EXPECTED_MONTHS = (
    (rules.LAST_DAY.year - rules.FIRST_DAY.year) * 12
    + rules.LAST_DAY.month
    - rules.FIRST_DAY.month
    + 1
)


def _any_null(cols: Iterable[str]) -> Column:
    return any_of(map(F.isnull, cols))


def _any_outside(cols: Iterable[str], low: float, high: float) -> Column:
    return any_of(~F.col(name).between(low, high) for name in cols)


def _any_unknown(column_categories: Mapping[str, Categories]) -> Column:
    return any_of(
        ~F.col(name).isin(categories.labels)
        for name, categories in column_categories.items()
    )


class _TableExpectations(NamedTuple):
    """A table's row-level violation conditions (``faults``), date for month coverage (``day``) and unique ``key``."""

    faults: Mapping[str, Column]
    day: Column
    key: list[ColumnOrName]


def _interaction_expectations() -> _TableExpectations:
    required = [
        "interaction_id",
        "agent_id",
        "person_id",
        "interaction_date",
        "business_domain",
    ]
    name_cols = ["agent_name", "employee_name", "manager_name", "team_name"]
    violation_conditions = {
        "missing_values": _any_null([*required, *name_cols, *rules.INTERACTION_LABELS]),
        "unknown_labels": _any_unknown(rules.INTERACTION_LABELS),
        "negative_durations": any_of(F.col(name) < 0 for name in rules.DURATIONS),
    }
    return _TableExpectations(
        violation_conditions, F.col("recorded_date"), key=[folded("interaction_id")]
    )


def _performance_expectations() -> _TableExpectations:
    violation_conditions = {
        "missing_values": _any_null(
            ["employee_id", "agent_name", "manager_name", "team_name", "report_month"]
        ),
        "score_range": _any_outside(rules.SCORES, 0, rules.MAX_SCORE),
    }
    return _TableExpectations(
        violation_conditions,
        parse_month("report_month"),
        key=[folded("employee_id"), "report_month"],
    )


def _survey_expectations() -> _TableExpectations:
    required = ["survey_id", "interaction_id", "employee_id", "agent_id", "survey_date"]
    violation_conditions = {
        "missing_values": _any_null(
            [
                *required,
                "employee_name",
                "agent_name",
                "manager_name",
                *rules.SURVEY_LABELS,
            ]
        ),
        "unknown_labels": _any_unknown(rules.SURVEY_LABELS),
        "score_range": _any_outside(["csat_score"], rules.MIN_CSAT, rules.MAX_CSAT),
    }
    return _TableExpectations(
        violation_conditions, F.col("recorded_date"), key=[folded("survey_id")]
    )


def _schedule_expectations() -> _TableExpectations:
    violation_conditions = {
        "missing_values": _any_null(["schedule_date", "team_name", "manager_name"]),
        "score_range": _any_outside(
            ["adherence_pct", "shrinkage_pct"], 0, rules.MAX_SCORE
        ),
        "present_over_scheduled": measured("agents_present")
        > measured("agents_scheduled"),
    }
    return _TableExpectations(violation_conditions, F.col("recorded_date"), key=[])


_EXPECTATIONS = {
    INTERACTION.name: _interaction_expectations,
    PERFORMANCE.name: _performance_expectations,
    SURVEY.name: _survey_expectations,
    SCHEDULE.name: _schedule_expectations,
}


def _validate_table(
    table: Table,
    clean_df: DataFrame,
    value_type: str,
    extra_checks: Iterable[Check] = (),
    duplicate_filter: Column | bool = True,
) -> DataFrame:
    """Count rule violations and missing months, plus duplicate keys among rows matching ``duplicate_filter``."""

    def run_typed_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
        return audit.run_checks(
            df, [check._replace(value=check.value.cast(value_type)) for check in checks]
        )

    violation_conditions, date_col, key_cols = _EXPECTATIONS[table.name]()
    month = F.when(
        date_col.between(rules.FIRST_DAY.isoformat(), rules.LAST_DAY.isoformat()),
        F.trunc(date_col, "month"),
    )
    missing_months = Check(
        "missing_months", WHOLE_ROW, _EXPECTED_MONTHS - F.count_distinct(month)
    )
    results_df = run_typed_checks(
        clean_df,
        [*audit.rule_violations(violation_conditions), missing_months, *extra_checks],
    )
    if not key_cols:
        return results_df
    duplicate_checks = audit.rule_violations({"duplicate_keys": F.col("count") > 1})
    return results_df.unionByName(
        run_typed_checks(
            clean_df.filter(F.lit(duplicate_filter)).groupBy(*key_cols).count(),
            duplicate_checks,
        )
    )


def validate_clean(clean_tables: Tables) -> DataFrame:
    """Return the violation count and a ``passed`` flag for each check on each clean table."""
    results_df = union_labelled(
        {
            table.name: _validate_table(table, df, "long")
            for table, df in clean_tables.items()
        },
        "table_name",
    )
    violations = F.col("value")
    return results_df.select(
        "table_name",
        "check_name",
        violations.alias("violations"),
        (violations == 0).alias("passed"),
    )


def cleaning_report(table: Table, clean_df: DataFrame) -> DataFrame:
    """Validate and profile a clean table, reporting check results, row and null counts, and numeric and date ranges.

    Values are cast to strings because dates and numbers share a column.
    """
    range_cols = [
        field.name
        for field in clean_df.schema
        if isinstance(field.dataType, NumericType | DateType)
    ]
    profile_checks = [
        *audit.row_count(),
        *audit.null_counts(clean_df.columns),
        *audit.value_ranges(range_cols),
    ]
    # Immediately after duplicate IDs are suffixed, only interaction IDs ending in "_<digits>" can still collide.
    duplicate_filter = (
        F.col("interaction_id").rlike(r"_\d+\z") if table is INTERACTION else True
    )
    return _validate_table(table, clean_df, "string", profile_checks, duplicate_filter)
