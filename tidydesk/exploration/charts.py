"""Data for the exploratory charts. Values randomly imputed during cleaning are excluded."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.operators.distribution import box_stats, histogram, iqr_outliers
from tidydesk.operators.repair import update_columns
from tidydesk.operators.summaries import melt, union_all
from tidydesk.plans.dataset import Tables
from tidydesk.plans.measures import measured
from tidydesk.session import run_concurrently

HANDLE_TIME_BINS = 50
SCORE_BINS = 20

_PLANNED_AND_ACTUAL = {
    "hours": ["scheduled_hours", "actual_hours"],
    "agents": ["agents_scheduled", "agents_present"],
}


def measure_histograms(
    interactions: DataFrame, performance: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Compute histograms of handle time, agent scores, callback rate, adherence and shrinkage."""

    def build_score_histograms(df: DataFrame, cols: Sequence[str]) -> DataFrame:
        return histogram(update_columns(df, measured, cols), cols, SCORE_BINS)

    histograms = run_concurrently(
        interactions.sparkSession,
        partial(histogram, interactions, ["handle_time_seconds"], HANDLE_TIME_BINS),
        partial(
            build_score_histograms, performance, [*rules.SCORES, "callback_rate_pct"]
        ),
        partial(build_score_histograms, schedule, ["adherence_pct", "shrinkage_pct"]),
    )
    return union_all(histograms).withColumnRenamed("column_name", "measure")


def grouped_box_stats(tables: Tables) -> DataFrame:
    """Compute box plot statistics for handle time, CSAT by country, and four measures by team or manager."""

    def to_long_format(
        df: DataFrame, charts: Mapping[str, tuple[Column, Column]]
    ) -> DataFrame:
        entries = [
            F.struct(
                F.lit(chart).alias("chart"),
                group.alias("group_name"),
                value.alias("figure"),
            )
            for chart, (group, value) in charts.items()
        ]
        return df.select(F.inline(F.array(*entries)))

    team = F.col("team_name")
    manager = F.col("manager_name")
    performance_charts = {
        "aht_by_team": (team, measured("aht_seconds")),
        "evaluation_by_team": (team, measured("nice_evaluation_score")),
    }
    schedule_charts = {
        "adherence_by_team": (team, measured("adherence_pct")),
        "shrinkage_by_manager": (manager, measured("shrinkage_pct")),
    }
    chart_values = union_all(
        [
            to_long_format(
                tables.interactions,
                {"handle_time": (F.lit("all"), F.col("handle_time_seconds"))},
            ),
            to_long_format(
                tables.surveys,
                {"csat_by_country": (F.col("country"), F.col("csat_score"))},
            ),
            to_long_format(tables.performance, performance_charts),
            to_long_format(tables.schedule, schedule_charts),
        ]
    )
    stats = box_stats(
        chart_values.dropna(subset=["figure"]), ["figure"], by=["chart", "group_name"]
    )
    return stats.drop("column_name").withColumnRenamed("count", "n")


def handle_time_outliers(interactions: DataFrame) -> DataFrame:
    """Return the interactions whose handle time is outside the IQR fences, with the fence each one crosses."""
    handle_time = F.col("handle_time_seconds")
    is_low = handle_time < F.col("lower_fence")
    return iqr_outliers(interactions, "handle_time_seconds").select(
        "interaction_id",
        "copy_rank",
        "agent_id",
        handle_time.cast("double"),
        F.when(is_low, "low").otherwise("high").alias("side"),
        F.when(is_low, F.col("lower_fence"))
        .otherwise(F.col("upper_fence"))
        .cast("double")
        .alias("fence"),
        handle_time.isin(*rules.HANDLE_TIME_SENTINELS).alias("is_sentinel"),
    )


def planned_vs_actual(schedule: DataFrame) -> DataFrame:
    """Unpivot planned and actual hours and headcounts, keeping only pairs where both values were measured."""
    measured_df = update_columns(
        schedule,
        measured,
        [name for pair in _PLANNED_AND_ACTUAL.values() for name in pair],
    )
    long_df = melt(
        measured_df, ["recorded_date", "team_name"], _PLANNED_AND_ACTUAL, "pair"
    )
    return long_df.withColumn("value", F.col("value").cast("decimal(22,2)"))


def planned_vs_actual_boxes(schedule: DataFrame) -> DataFrame:
    """Compute box plot statistics for the four measures of :func:`planned_vs_actual`."""
    long_df = planned_vs_actual(schedule).withColumnRenamed("value", "figure")
    return (
        box_stats(long_df, ["figure"], by=["pair", "measure"])
        .drop("column_name")
        .withColumnRenamed("count", "n")
    )
