"""Entry points for data quality reports. Each takes a SparkSession and a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tidydesk import rules
from tidydesk.functions.dates import parse_month
from tidydesk.operators import audit
from tidydesk.operators.summaries import union_labelled
from tidydesk.plans.dataset import Dataset
from tidydesk.plans.interactions import contact_register
from tidydesk.quality import audits, links, losses
from tidydesk.schemas import INTERACTION, PERFORMANCE, SCHEDULE, SURVEY


def audit_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw interactions."""
    return audits.audit_interactions(Dataset(spark, data_dir).raw(INTERACTION))


def audit_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw agent performance scores."""
    return audits.audit_performance(Dataset(spark, data_dir).raw(PERFORMANCE))


def audit_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw surveys."""
    return audits.audit_surveys(Dataset(spark, data_dir).raw(SURVEY))


def audit_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw team schedules."""
    return audits.audit_schedule(Dataset(spark, data_dir).raw(SCHEDULE))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, nulls, distinct values, blanks, padding and range of every raw column."""
    raw = Dataset(spark, data_dir).raw_tables()
    return union_labelled(
        {table.name: audit.table_profile(df) for table, df in raw.items()}, "table_name"
    )


def null_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw table's row count and share of null cells, as a quick check on a new batch."""
    metrics = {
        table.name: audit.run_checks(
            df, [*audit.row_count(), *audit.null_density(df.columns)]
        )
        for table, df in Dataset(spark, data_dir).raw_tables().items()
    }
    return union_labelled(metrics, "table_name").drop("column_name")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the raw tables, distinguishing exact duplicates from conflicting rows."""
    return audits.duplicate_key_report(Dataset(spark, data_dir).raw_tables())


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date and month formats in each raw table and the date range each format covers."""
    return audits.date_layouts(Dataset(spark, data_dir).raw_tables())


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every raw categorical value with its standard label and row count."""
    dataset = Dataset(spark, data_dir)
    label_mappings = {
        INTERACTION.name: audits.label_spellings(
            dataset.raw(INTERACTION), rules.INTERACTION_LABELS
        ),
        SURVEY.name: audits.label_spellings(dataset.raw(SURVEY), rules.SURVEY_LABELS),
    }
    return union_labelled(label_mappings, "table_name")


def team_manager_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct raw team and manager pairs, ignoring case, to reveal padding and unexpected values."""
    dataset = Dataset(spark, data_dir)
    pairs = {
        table.name: audit.distinct_values(
            dataset.raw(table), ["team_name", "manager_name"], fold_case=True
        )
        for table in (INTERACTION, PERFORMANCE, SCHEDULE)
    }
    return union_labelled(pairs, "table_name")


def row_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each table retains after cleaning."""
    dataset = Dataset(spark, data_dir)
    counts = {
        table.name: audit.retention(dataset.raw(table), clean_df)
        for table, clean_df in dataset.facts().items()
    }
    return union_labelled(counts, "table_name")


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cleaned table's date range and month count, based on its parseable dates."""
    facts = Dataset(spark, data_dir).facts()
    dated_facts = facts._replace(
        performance=facts.performance.withColumn(
            "recorded_date", parse_month("report_month")
        )
    )
    date_ranges = {
        table.name: audit.date_coverage(df, "recorded_date")
        for table, df in dated_facts.items()
    }
    return union_labelled(date_ranges, "table_name")


def placeholder_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicates, sentinel handle times and default labels distort four headline KPIs."""
    dataset = Dataset(spark, data_dir)
    return losses.placeholder_impact(dataset.raw(INTERACTION), dataset.raw(SURVEY))


def survey_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each survey response against the interaction it references."""
    dataset = Dataset(spark, data_dir)
    return links.check_links(
        dataset.survey_facts(),
        contact_register(dataset.raw(INTERACTION), through="interaction_date"),
    )


def relink_orphan_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely contact for each survey response with an unmatched interaction ID."""
    dataset = Dataset(spark, data_dir)
    register_df = contact_register(dataset.raw(INTERACTION), through="interaction_time")
    return links.relink_orphans(dataset.survey_facts(), register_df)
