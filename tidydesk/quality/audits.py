"""Data quality audits of the raw tables, run before any cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.functions.dates import MONTH_FORMATS
from tidydesk.functions.text import Categories
from tidydesk.operators import audit
from tidydesk.operators.summaries import union_labelled, value_counts
from tidydesk.plans.dataset import Tables
from tidydesk.schemas import INTERACTION, PERFORMANCE, SCHEDULE, SURVEY

# Expected unique key of each raw table.
RAW_KEYS = {
    INTERACTION.name: ["interaction_id"],
    PERFORMANCE.name: ["employee_id", "report_month"],
    SURVEY.name: ["survey_id"],
    SCHEDULE.name: ["schedule_date", "team_name"],
}


def audit_interactions(raw: DataFrame) -> DataFrame:
    """Audit nulls, blank names, cardinality, duplicate IDs, negative durations and rows missing all required fields."""
    required_columns = ["agent_id", "person_id", "interaction_date"]
    checks = [
        *audit.row_count(),
        *audit.null_counts(
            [
                "interaction_id",
                *required_columns,
                "handle_time_seconds",
                "call_disposition",
                "country",
            ]
        ),
        *audit.blank_counts(
            [
                "agent_first_name",
                "agent_last_name",
                "employee_first_name",
                "employee_last_name",
            ]
        ),
        *audit.negative_rows(rules.DURATIONS),
        *audit.all_null_rows(required_columns),
    ]
    dimensions = [
        "interaction_date",
        "channel",
        "call_disposition",
        "shift",
        "country",
        "person_id",
    ]
    return audit.run_checks(raw, checks).unionByName(
        audit.cardinality_checks(raw, dimensions, RAW_KEYS[INTERACTION.name])
    )


def audit_performance(raw: DataFrame) -> DataFrame:
    """Audit nulls, month and name cardinality, and score ranges."""
    dimensions = ["agent_name", "manager_name", "team_name", "report_month"]
    measures = ["schedule_adherence_pct", "nice_evaluation_score", "aht_seconds"]
    checks = [
        *audit.row_count(),
        *audit.null_counts(["employee_id", *dimensions, *measures]),
        *audit.value_ranges([*measures, "comms_audit_score", "kc_quiz_score"]),
    ]
    return audit.run_checks(raw, checks).unionByName(
        audit.cardinality_checks(raw, dimensions)
    )


def audit_surveys(raw: DataFrame) -> DataFrame:
    """Audit nulls, duplicate IDs, date and label cardinality, and the score range."""
    id_columns = ["survey_id", "interaction_id", "employee_id", "agent_id"]
    checks = [
        *audit.row_count(),
        *audit.null_counts([*id_columns, "csat_score", "survey_date", "country"]),
        *audit.value_ranges(["csat_score"]),
    ]
    dimensions = ["survey_date", "dsat_flag", "channel", "country", "employee_id"]
    return audit.run_checks(raw, checks).unionByName(
        audit.cardinality_checks(raw, dimensions, RAW_KEYS[SURVEY.name])
    )


def audit_schedule(raw: DataFrame) -> DataFrame:
    """Audit nulls, duplicate team-days, cardinality, negative measures and more agents present than scheduled."""
    checks = [
        *audit.row_count(),
        *audit.null_counts(
            name for name in SCHEDULE.raw.names if name != "shrinkage_pct"
        ),
        *audit.negative_rows(rules.SCHEDULE_MEASURES),
        *audit.rule_violations(
            {
                "present_over_scheduled": F.col("agents_present")
                > F.col("agents_scheduled")
            }
        ),
    ]
    dimensions = ["schedule_date", "team_name", "manager_name"]
    return audit.run_checks(raw, checks).unionByName(
        audit.cardinality_checks(raw, dimensions, RAW_KEYS[SCHEDULE.name])
    )


def audit_raw(raw: Tables) -> DataFrame:
    """Audit all four raw tables and union the results."""
    audits = {
        INTERACTION.name: audit_interactions(raw.interactions),
        PERFORMANCE.name: audit_performance(raw.performance),
        SURVEY.name: audit_surveys(raw.surveys),
        SCHEDULE.name: audit_schedule(raw.schedule),
    }
    return union_labelled(audits, "table_name")


def duplicate_key_report(raw: Tables) -> DataFrame:
    """Report every duplicate key. A ``variants`` count of 1 means its rows are exact duplicates."""

    def find_duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
        second_key = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
        return audit.duplicate_keys(df, keys).select(
            F.col(keys[0]).alias("key_1"),
            second_key.alias("key_2"),
            "copies",
            "variants",
        )

    return union_labelled(
        {
            table.name: find_duplicates(df, RAW_KEYS[table.name])
            for table, df in raw.items()
        },
        "table_name",
    )


def date_layouts(raw: Tables) -> DataFrame:
    """Report the formats found in each table's date column and the date range each format covers."""
    format_profiles = {
        INTERACTION.name: audit.format_census(raw.interactions, "interaction_date"),
        PERFORMANCE.name: audit.format_census(
            raw.performance, "report_month", MONTH_FORMATS
        ),
        SURVEY.name: audit.format_census(raw.surveys, "survey_date"),
        SCHEDULE.name: audit.format_census(raw.schedule, "schedule_date"),
    }
    return union_labelled(format_profiles, "table_name")


def label_spellings(raw: DataFrame, label_rules: dict[str, Categories]) -> DataFrame:
    """Report each raw categorical value with its standard label and whether it fell back to the default."""
    column_name = F.col("column_name")
    matched_label = F.coalesce(
        *[
            F.when(column_name == name, rule.match("value"))
            for name, rule in label_rules.items()
        ]
    )
    default_label = F.coalesce(
        *[
            F.when(column_name == name, rule.default)
            for name, rule in label_rules.items()
        ]
    )
    return value_counts(raw, list(label_rules), keep_nulls=True).select(
        "column_name",
        F.col("value").alias("raw_value"),
        F.coalesce(matched_label, default_label).alias("label"),
        matched_label.isNull().alias("is_default"),
        "row_count",
    )
