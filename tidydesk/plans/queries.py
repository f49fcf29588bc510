"""Entry points for inspecting data derived during cleaning. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.operators.ordering import paginate
from tidydesk.plans import performance, schedule
from tidydesk.plans.dataset import Dataset
from tidydesk.schemas import PERFORMANCE, SCHEDULE


def agent_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-agent lookup used to fill missing agent, manager and team names in other tables."""
    return Dataset(spark, data_dir).agents()


def performance_fill_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every randomly imputed performance measure, with the reason and imputation range."""
    return performance.performance_fill_log(Dataset(spark, data_dir).raw(PERFORMANCE))


def schedule_fill_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every randomly imputed staffing measure, with the reason and imputation range."""
    return schedule.schedule_fill_log(Dataset(spark, data_dir).raw(SCHEDULE))


def finalize_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return absenteeism and utilization for each team-day, with and without imputed inputs."""
    return schedule.with_staffing_ratios(Dataset(spark, data_dir).schedule()).select(
        "recorded_date",
        "team_name",
        "manager_name",
        "absenteeism_rate",
        "utilization_pct",
        "measured_absenteeism",
        "measured_utilization",
    )


def page_interactions(
    spark: SparkSession, data_dir: str, size: int = 100, offset: int = 200
) -> DataFrame:
    """Return one page of cleaned interactions by descending handle time, with deterministic tie-breaking."""
    columns = [
        "interaction_id",
        "agent_id",
        "channel",
        "recorded_date",
        "handle_time_seconds",
        "call_disposition",
    ]
    df = (
        Dataset(spark, data_dir)
        .longest_interactions(offset + size)
        .select(*columns, "copy_rank")
    )
    sort_order = [
        F.desc_nulls_last("handle_time_seconds"),
        "interaction_id",
        "copy_rank",
    ]
    return paginate(df, sort_order, size, offset).drop("copy_rank")
