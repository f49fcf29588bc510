"""Long-format profiles of the prepared tables: frequencies, date range and summary statistics.

Each row has a ``column_name``, a ``statistic``, a ``label`` (empty unless the statistic refers to a
specific value) and a ``value``. Where cleaning randomly imputes missing measures, ``value`` includes
the imputed values and ``measured`` excludes them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.functions import ColumnOrName, as_column
from tidydesk.functions.aggregates import mean
from tidydesk.operators.distribution import (
    DESCRIPTIVE_STATISTICS,
    FENCE_STATISTICS,
    Distribution,
)
from tidydesk.operators.impute import impute_median
from tidydesk.operators.summaries import monthly_summary, union_all, value_counts
from tidydesk.plans.measures import measured
from tidydesk.sources.scratch import checkpoint_table

_MEASURED_PREFIX = "measured:"


def _profile_columns(
    column: Column, statistic: Column, label: Column, value: ColumnOrName
) -> list[Column]:
    return [
        column.alias("column_name"),
        statistic.alias("statistic"),
        label.cast("string").alias("label"),
        as_column(value).cast("double").alias("value"),
    ]


def _profile_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return value_counts(df, cols).select(
        _profile_columns(
            F.col("column_name"), F.lit("frequency"), F.col("value"), "row_count"
        )
    )


def _profile_date_range(daily_counts: DataFrame) -> DataFrame:
    day = F.when(F.isnotnull("recorded_date"), F.struct("recorded_date", "count"))
    bounds = daily_counts.agg(
        F.min(day).alias("first"), F.max(day).alias("last")
    ).unpivot([], ["first", "last"], "end", "day")
    output_cols = _profile_columns(
        F.lit("recorded_date"), F.col("end"), F.col("day.recorded_date"), "day.count"
    )
    return bounds.filter(F.isnotnull("day")).select(output_cols)


def _profile_statistics(
    distribution: Distribution, statistics: Sequence[str] = DESCRIPTIVE_STATISTICS
) -> DataFrame:
    summary = distribution.summary(statistics).unpivot(
        "column_name", list(statistics), "statistic", "value"
    )
    return summary.select(
        _profile_columns(F.col("column_name"), F.col("statistic"), F.lit(""), "value")
    )


def _profile_with_and_without_imputation(
    df: DataFrame, cols: Sequence[str]
) -> DataFrame:
    measured_cols = {f"{_MEASURED_PREFIX}{name}": measured(name) for name in cols}
    is_measured = F.col("column_name").startswith(_MEASURED_PREFIX)
    return (
        _profile_statistics(
            Distribution(df.withColumns(measured_cols), [*cols, *measured_cols])
        )
        .groupBy(
            F.replace("column_name", F.lit(_MEASURED_PREFIX)).alias("column_name"),
            "statistic",
            "label",
        )
        .agg(
            F.round(F.max(F.when(~is_measured, F.col("value"))), 2).alias("value"),
            F.max(F.when(is_measured, F.col("value"))).alias("measured"),
        )
    )


def explore_interactions(interactions: DataFrame) -> DataFrame:
    """Profile the clean interactions: label frequencies, date range, and handle-time statistics with outlier fences.

    A single scan counts every label, date and handle time. Preparation is done inline: rows with a null
    ``interaction_time`` are dropped, and missing handle times are imputed with the median after counting.
    """
    label_cols = list(rules.INTERACTION_LABELS)
    handle_col = "handle_time_seconds"
    keys = [*label_cols, "recorded_date", handle_col]
    grouping_key = F.coalesce(
        *[F.when(F.grouping(key) == 0, key) for key in keys]
    ).alias("counted")
    grouped = interactions.dropna(subset=["interaction_time"]).groupingSets(
        [[key] for key in keys], *keys
    )
    counts = checkpoint_table(grouped.agg(F.count("*").alias("count"), grouping_key))

    def get_counts(*cols: str) -> DataFrame:
        return counts.filter(F.col("counted").isin(*cols))

    handle_times = impute_median(get_counts(handle_col), [handle_col], rows="count")
    return union_all(
        [
            get_counts(*label_cols).select(
                _profile_columns(
                    F.col("counted"),
                    F.lit("frequency"),
                    F.coalesce(*label_cols),
                    "count",
                )
            ),
            _profile_date_range(get_counts("recorded_date")),
            _profile_statistics(
                Distribution(handle_times, [handle_col], rows="count"),
                [*DESCRIPTIVE_STATISTICS, *FENCE_STATISTICS],
            ),
        ]
    )


def explore_surveys(surveys: DataFrame) -> DataFrame:
    """Profile the prepared surveys: label and score frequencies, date range and score statistics."""
    frequency_cols = [*rules.SURVEY_LABELS, "csat_score"]
    df = checkpoint_table(surveys.select(*frequency_cols, "recorded_date"))
    daily_counts = df.groupBy("recorded_date").count()
    scores = Distribution(df, ["csat_score"])
    return union_all(
        [
            _profile_frequencies(df, frequency_cols),
            _profile_date_range(daily_counts),
            _profile_statistics(scores),
        ]
    )


def explore_performance(performance: DataFrame) -> DataFrame:
    """Profile prepared performance data: agent count, rows per team, manager and month, and measure statistics."""
    frequency_cols = ["team_name", "manager_name", "report_month"]
    measures = [*rules.SCORES, "aht_seconds", "callback_rate_pct"]
    df = checkpoint_table(
        performance.select("employee_id", *frequency_cols, *measures, "filled_columns")
    )
    agent_count = df.agg(
        *_profile_columns(
            F.lit("employee_id"),
            F.lit("distinct"),
            F.lit(""),
            F.count_distinct("employee_id"),
        )
    )
    counts = agent_count.unionByName(
        _profile_frequencies(df, frequency_cols)
    ).withColumn("measured", F.col("value"))
    return counts.unionByName(_profile_with_and_without_imputation(df, measures))


def explore_schedule(schedule: DataFrame) -> DataFrame:
    """Profile the prepared schedule: rows per team and manager, date range, statistics and monthly adherence gap."""
    df = checkpoint_table(schedule.drop("schedule_date"))
    daily_counts = df.groupBy("recorded_date").count()
    counts = _profile_frequencies(df, ["team_name", "manager_name"]).unionByName(
        _profile_date_range(daily_counts)
    )
    gap_aggs = {
        "value": F.round(mean(F.col("adherence_pct") - rules.ADHERENCE_BENCHMARK), 2),
        "measured": mean(measured("adherence_pct") - rules.ADHERENCE_BENCHMARK),
    }
    monthly_gaps = monthly_summary(
        df.dropna(subset=["recorded_date"]), "recorded_date", gap_aggs
    ).select(
        *_profile_columns(
            F.lit("adherence_pct"), F.lit("benchmark_gap"), F.col("month"), "value"
        ),
        "measured",
    )
    return union_all(
        [
            counts.withColumn("measured", F.col("value")),
            _profile_with_and_without_imputation(df, rules.SCHEDULE_MEASURES),
            monthly_gaps,
        ]
    )
