"""Demand analyses: contact arrivals, handle times and workload versus staffing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.functions.aggregates import mean, total
from tidydesk.functions.dates import SECONDS_PER_HOUR, from_epoch_seconds, month_label
from tidydesk.functions.numbers import percent, ratio
from tidydesk.functions.text import title_case
from tidydesk.operators.summaries import (
    ALL,
    group_summary,
    alias_columns,
    sum_aggregates,
)
from tidydesk.plans.interactions import (
    has_disposition,
    valid_handle_time,
    with_start_time,
)
from tidydesk.plans.measures import measured

MIN_SLUMP_DAYS = 3

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000
# Handle times are exact to hundredths of a second.
_TICKS_PER_SECOND = 100


def aggregate_by_hour_of_week(
    contacts: DataFrame, additive_aggs: Mapping[str, Column]
) -> DataFrame:
    """Compute ``contacts``, ``avg_per_day``, ``max_per_day`` and ``additive_aggs`` per channel, weekday and hour.

    Weekday 1 is Monday. The daily mean includes days with no contacts between the first and last contact dates.
    """
    aggs = {"contacts": F.count("*"), **additive_aggs}
    hour = F.substring("interaction_time", 1, 2).cast("int").alias("hour")
    hourly_stats = group_summary(
        with_start_time(contacts), ["channel", "recorded_date", hour], aggs
    )
    min_max_aggs = {
        "max_per_day": F.max("contacts"),
        "first": F.min("recorded_date"),
        "last": F.max("recorded_date"),
    }
    weekday = (F.weekday("recorded_date") + 1).alias("weekday")
    slots = group_summary(
        hourly_stats, ["channel", weekday, "hour"], sum_aggregates(aggs) | min_max_aggs
    )

    # An unpartitioned window is safe here: there are at most 168 slots per channel.
    first_date = F.min("first").over(Window.partitionBy())
    last_date = F.max("last").over(Window.partitionBy())
    weekday_offset = F.pmod(F.col("weekday") - 1 - F.weekday(first_date), F.lit(7))
    weekday_count = (
        F.floor((F.datediff(last_date, first_date) - weekday_offset) / 7) + 1
    )
    return slots.withColumn("avg_per_day", ratio("contacts", weekday_count)).drop(
        "first", "last"
    )


def hourly_arrival_profile(contacts: DataFrame) -> DataFrame:
    """Compute arrivals, abandonment rate and mean hold time per channel and hour of the week."""
    aggs = {
        "abandoned": F.count_if(has_disposition("Abandoned")),
        "hold_seconds": F.sum("hold_time_seconds"),
        "hold_count": F.count("hold_time_seconds"),
    }
    return aggregate_by_hour_of_week(contacts, aggs).select(
        "channel",
        "weekday",
        "hour",
        "contacts",
        "avg_per_day",
        "max_per_day",
        percent("abandoned", "contacts").alias("abandonment_rate"),
        ratio("hold_seconds", "hold_count").alias("avg_hold_seconds"),
    )


def peak_concurrency(contacts: DataFrame) -> DataFrame:
    """Return the peak number of concurrent contacts per channel and day, and when it was first reached.

    Uses a sweep line: start and end events are netted per timestamp, with a separate running sum for each hour.
    Only one row per hour then needs sorting to add the contacts already open at the start of the hour.
    """
    start = F.col("start") * _TICKS_PER_SECOND
    end = start + (valid_handle_time() * _TICKS_PER_SECOND).cast("long")
    events = F.array(
        F.struct(start.alias("instant"), F.lit(1).alias("change")),
        F.struct(end.alias("instant"), F.lit(-1).alias("change")),
    )
    net_changes = (
        with_start_time(contacts)
        .filter(valid_handle_time().isNotNull())
        .select("channel", F.inline(events))
        .groupBy("channel", "instant")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("contacts"),
        )
        .withColumn(
            "hour", F.floor(F.col("instant") / (SECONDS_PER_HOUR * _TICKS_PER_SECOND))
        )
    )

    # Negate the concurrency so that min() over the struct picks the highest peak, breaking ties by earliest time.
    running_sum = F.sum("change").over(
        Window.partitionBy("hour", "channel").orderBy("instant")
    )
    peak_candidate = F.when(
        F.col("contacts") > 0, F.struct((-running_sum).alias("depth"), "instant")
    )
    hourly_peaks = group_summary(
        net_changes.withColumn("peak", peak_candidate),
        ["hour", "channel"],
        {**sum_aggregates(["change", "contacts"]), "peak": F.min("peak")},
    )
    open_at_hour_start = F.sum("change").over(
        Window.partitionBy("channel").orderBy("hour")
    ) - F.col("change")
    peak = F.struct(
        (F.col("peak.depth") - open_at_hour_start).alias("depth"), "peak.instant"
    )
    day = (
        from_epoch_seconds(F.col("hour") * SECONDS_PER_HOUR)
        .cast("date")
        .alias("recorded_date")
    )
    daily_peaks = group_summary(
        hourly_peaks.withColumn("peak", peak).filter(F.col("contacts") > 0),
        ["channel", day],
        {"contacts": F.sum("contacts"), "peak": F.min("peak")},
    )
    peak_timestamp = from_epoch_seconds(
        F.floor(F.col("peak.instant") / _TICKS_PER_SECOND)
    ).cast("string")
    measures = {
        "peak_open": -F.col("peak.depth"),
        "peak_time": F.right(peak_timestamp, F.lit(8)),
    }
    return daily_peaks.select(
        "channel", "recorded_date", "contacts", *alias_columns(measures)
    )


def approx_handle_quantiles(contacts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 handle times per channel and month, per channel, and overall."""
    estimates = F.percentile_approx("seconds", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY)
    month = F.trunc("recorded_date", "month").alias("month")
    summary = (
        contacts.select(
            "channel", month, valid_handle_time().cast("double").alias("seconds")
        )
        .dropna()
        .rollup("channel", "month")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
    )
    percentiles = {
        name: F.col("estimates")[index]
        for index, name in enumerate(("p50", "p90", "p99"))
    }
    labelled = summary.withColumn("month", month_label("month")).fillna(
        ALL, ["channel", "month"]
    )
    return labelled.select("channel", "month", "n", *alias_columns(percentiles))


def team_day_workload(schedule: DataFrame, contacts: DataFrame) -> DataFrame:
    """Compare contact handling hours with staffed hours per team and day.

    The two tables are unioned and aggregated rather than joined, to avoid join fan-out.
    """
    group_keys = ["team_name", "recorded_date"]
    staffed_hours = measured("agents_present").cast("double") * measured("actual_hours")
    supply = schedule.select(
        *group_keys, F.lit(True).alias("is_schedule"), staffed_hours.alias("staffed")
    )
    demand = contacts.select(
        *group_keys,
        has_disposition("Abandoned").alias("is_abandoned"),
        valid_handle_time().alias("seconds"),
    )
    work_hours = total("seconds").cast("double") / SECONDS_PER_HOUR
    measures = {
        "schedule_rows": F.count("is_schedule"),
        "contacts": F.count("is_abandoned"),
        "abandoned": F.count_if("is_abandoned"),
        "work_hours": work_hours,
        "staffed_hours": mean("staffed"),
        "occupancy_pct": percent(work_hours, mean("staffed")),
    }
    combined = supply.unionByName(demand, allowMissingColumns=True).dropna(
        subset=["recorded_date"]
    )
    return group_summary(
        combined.withColumn("team_name", title_case("team_name")), group_keys, measures
    )


def adherence_slumps(schedule: DataFrame, min_days: int = MIN_SLUMP_DAYS) -> DataFrame:
    """Find streaks of at least ``min_days`` calendar days with a team's measured adherence below the benchmark."""
    low_adherence_days = group_summary(
        schedule.dropna(subset=["recorded_date"]),
        [title_case("team_name").alias("team_name"), "recorded_date"],
        {"adherence": mean(measured("adherence_pct"))},
    ).filter(F.col("adherence") < rules.ADHERENCE_BENCHMARK)
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streak_id = F.unix_date("recorded_date") - F.row_number().over(
        Window.partitionBy("team_name").orderBy("recorded_date")
    )
    measures = {
        "start_date": F.min("recorded_date"),
        "end_date": F.max("recorded_date"),
        "days": F.count("*").cast("int"),
        "avg_adherence": F.avg("adherence"),
        "min_adherence": F.min("adherence"),
    }
    streaks = group_summary(
        low_adherence_days.withColumn("run", streak_id), ["team_name", "run"], measures
    )
    return streaks.filter(F.col("days") >= min_days).drop("run")
