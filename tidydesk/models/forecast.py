"""Forecast daily contact volume per channel with a linear regression on log counts.

Each channel has its own intercept and trend. Day-of-week and month-of-year seasonality is shared,
so low-volume channels benefit from the data of high-volume ones. The log transform limits the
influence of single-day spikes.

Training covers all days since the earliest contact. Each is weighted by the share of active days in its
month, so the centuries-long gap caused by one mistyped year is not treated as a history of zero demand.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.sources.scratch import checkpoint_table

HORIZON_DAYS = 28
BASELINE_DAYS = 28
# The trend feature saturates over this many years into the past, which bounds the leverage of very old dates.
_TREND_YEARS = 10


def _feature_vector(cutoff: Column) -> Column:
    channels = [
        (F.col("channel") == label).cast("double") for label in rules.CHANNEL.labels
    ]
    trend = _TREND_YEARS * F.tanh(F.datediff("day", cutoff) / (365 * _TREND_YEARS))
    weekdays = [(F.weekday("day") == weekday).cast("double") for weekday in range(7)]
    months = [(F.month("day") == month).cast("double") for month in range(1, 13)]
    return array_to_vector(
        F.array(
            *channels, *[channel * trend for channel in channels], *weekdays, *months
        )
    )


def _daily_series(contacts: DataFrame, cutoff: Column, horizon_days: int) -> DataFrame:
    """Return the ``actual`` contact count per channel and ``day`` up to the horizon, filling gaps with 0."""
    by_day = contacts.groupBy(F.col("recorded_date").alias("day"), "channel")
    counts_df = checkpoint_table(by_day.agg(F.count("*").alias("actual")))
    [start_offset] = counts_df.agg(
        F.least(F.datediff(F.min("day"), cutoff), F.lit(1 - BASELINE_DAYS))
    ).first()
    day = F.date_add(cutoff, F.col("id").cast("int")).alias("day")
    offsets_df = contacts.sparkSession.range(start_offset, horizon_days + 1)
    date_spine_df = offsets_df.select(
        day, F.explode(F.lit(rules.CHANNEL.labels)).alias("channel")
    )
    return date_spine_df.join(counts_df, ["day", "channel"], "left").fillna(
        0, ["actual"]
    )


def _share_of_active_days(is_observed: Column) -> Column:
    """Return the fraction of the month's observed days with a contact on any channel."""
    month_window = Window.partitionBy(F.trunc("day", "month"))
    active_days = F.collect_set(
        F.when(is_observed & (F.col("actual") > 0), F.col("day"))
    ).over(month_window)
    return F.size(active_days) / F.max(F.when(is_observed, F.dayofmonth("day"))).over(
        month_window
    )


def forecast_volume(
    contacts: DataFrame, last_known_day: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily volume after ``last_known_day`` from the history up to and including it.

    For backtesting, each row also has the ``actual`` count and a naive ``baseline``: the channel's
    mean over the last 28 observed days.
    """
    cutoff = F.lit(last_known_day.isoformat()).cast("date")
    is_observed = F.col("day") <= cutoff
    channel_window = Window.partitionBy("channel")
    recent_count = F.when(
        is_observed & (F.datediff(cutoff, "day") < BASELINE_DAYS), F.col("actual")
    )
    has_contacts = is_observed & (F.col("actual") > 0)
    # Give high-volume channels more weight because their log counts are less noisy.
    geometric_mean = F.exp(
        F.avg(F.when(has_contacts, F.log("actual"))).over(channel_window)
    )
    window_exprs = {
        "baseline": F.avg(recent_count).over(channel_window),
        "opened": F.min(F.when(has_contacts, F.col("day"))).over(channel_window),
        "weight": geometric_mean * _share_of_active_days(is_observed) ** 2,
    }
    series_df = checkpoint_table(
        _daily_series(contacts, cutoff, horizon_days).withColumns(window_exprs)
    )
    series_df = series_df.withColumns(
        {"features": _feature_vector(cutoff), "label": F.log1p("actual")}
    )

    train_df = series_df.filter(
        is_observed & (F.col("day") >= F.col("opened")) & (F.col("weight") > 0)
    )
    future_df = series_df.filter(~is_observed)
    if train_df.isEmpty():
        future_df = future_df.withColumn("prediction", F.lit(0.0))
    else:
        estimator = LinearRegression(
            weightCol="weight", regParam=1e-4, standardization=False, solver="normal"
        )
        future_df = estimator.fit(train_df).transform(future_df)
    predicted_count = F.round(F.greatest(F.expm1("prediction"), F.lit(0.0)), 6)
    forecast = F.nvl2("opened", predicted_count, F.lit(0.0)).alias("forecast")
    return future_df.select(
        "channel", F.col("day").alias("forecast_date"), "actual", "baseline", forecast
    )
