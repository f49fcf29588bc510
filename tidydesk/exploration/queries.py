"""Entry points for exploration. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.exploration import charts, prepare, profiles
from tidydesk.plans.dataset import Dataset, Tables
from tidydesk.session import run_concurrently
from tidydesk.sources.warehouse import open_warehouse


def _prepare_handle_times(interactions: DataFrame) -> DataFrame:
    return prepare.prepare_interactions(interactions, durations=["handle_time_seconds"])


def explore_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the interactions: label frequencies, date range and handle-time statistics."""
    return profiles.explore_interactions(Dataset(spark, data_dir).interaction_facts())


def explore_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the survey responses: label and score frequencies, date range and score statistics."""
    return profiles.explore_surveys(
        prepare.prepare_surveys(Dataset(spark, data_dir).survey_facts())
    )


def explore_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile agent performance: agent count, rows per team, manager and month, and score statistics."""
    return profiles.explore_performance(
        prepare.title_case_teams(Dataset(spark, data_dir).performance())
    )


def explore_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the schedule: rows per team and manager, staffing statistics, and adherence versus the benchmark."""
    return profiles.explore_schedule(
        prepare.prepare_schedule(Dataset(spark, data_dir).schedule())
    )


def handle_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interactions whose handle time is outside the IQR fences."""
    return charts.handle_time_outliers(
        _prepare_handle_times(Dataset(spark, data_dir).interactions())
    )


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histogram bins for nine measures."""
    dataset = Dataset(spark, data_dir)
    interactions = _prepare_handle_times(dataset.interaction_facts())
    return charts.measure_histograms(
        interactions, dataset.performance_facts(), dataset.schedule()
    )


def grouped_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statistics for six box plots."""
    dataset = Dataset(spark, data_dir)
    prepared_tables = Tables(
        interactions=_prepare_handle_times(dataset.interaction_facts()),
        performance=prepare.title_case_teams(dataset.performance()),
        surveys=prepare.prepare_surveys(dataset.survey_facts()),
        schedule=prepare.prepare_schedule(dataset.schedule()),
    )
    return charts.grouped_box_stats(prepared_tables)


def planned_vs_actual_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled and actual hours and headcounts in long format, for side-by-side charts."""
    return charts.planned_vs_actual(
        prepare.prepare_schedule(Dataset(spark, data_dir).schedule())
    )


def planned_vs_actual_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for scheduled versus actual hours and headcounts."""
    return charts.planned_vs_actual_boxes(Dataset(spark, data_dir).schedule())
