"""Customer experience analyses: repeat contacts, contact episodes and CSAT drivers.

``person_id`` can be heavily skewed, because a shared line may account for a large share of all contacts.
To avoid sorting a customer's full history in one task, time is split into independently processed buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidydesk.functions.aggregates import total
from tidydesk.functions.dates import SECONDS_PER_HOUR, from_epoch_seconds, month_label
from tidydesk.functions.numbers import percent, ratio
from tidydesk.functions.text import folded, title_case
from tidydesk.operators.joins import with_group_stats
from tidydesk.operators.ordering import time_to_next
from tidydesk.operators.summaries import (
    ALL,
    group_summary,
    alias_columns,
    sum_aggregates,
)
from tidydesk.plans.interactions import (
    has_disposition,
    needs_callback,
    valid_handle_time,
    with_start_time,
)
from tidydesk.plans.surveys import with_answer_counts
from tidydesk.sources.scratch import checkpoint_table

REPEAT_HOURS = 168
CALLBACK_HOURS = 48
EPISODE_GAP_HOURS = 72

# 2**14 registers give distinct counts a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def _aggregate_by_team_month(
    contacts: DataFrame,
    keys: list[str],
    hours: int,
    counts: dict[str, Column],
    measures: dict[str, Column],
) -> DataFrame:
    """Compute ``counts`` per start time, then aggregate ``measures`` by team and month.

    ``measures`` can also use ``wait``: the seconds until the next contact with the same ``keys`` within ``hours``.
    """
    month = F.trunc("recorded_date", "month").alias("month")
    join_keys = [*keys, "start"]
    start_counts = checkpoint_table(
        group_summary(
            with_start_time(contacts), [*join_keys, "team_name", month], counts
        )
    )
    # Distinct start times per bucket are bounded by the bucket length, however many teams a shared line reaches.
    waits = time_to_next(
        start_counts.select(*join_keys).distinct(),
        keys,
        "start",
        hours * SECONDS_PER_HOUR,
        "wait",
    )
    joined = start_counts.join(waits.dropna(subset=["wait"]), join_keys, "left")
    labelled = joined.withColumns(
        {"team_name": title_case("team_name"), "month": month_label("month")}
    )
    return group_summary(labelled, ["team_name", "month"], measures)


def first_contact_resolution(
    contacts: DataFrame, hours: int = REPEAT_HOURS
) -> DataFrame:
    """Compute first contact resolution (resolved with no repeat contact) per team and month.

    A contact counts as repeated if the same customer starts a later one on the same topic within ``hours``.
    """
    counts = {
        "contacts": F.count("*"),
        "resolved": F.count_if(has_disposition("Resolved")),
    }
    fcr_count = total(F.when(F.isnull("wait"), F.col("resolved")))
    measures = {
        **sum_aggregates(counts),
        "repeated": total(F.when(F.isnotnull("wait"), F.col("contacts"))),
        "first_contact_resolved": fcr_count,
        "fcr_rate": percent(fcr_count, F.sum("contacts")),
    }
    return _aggregate_by_team_month(
        contacts, ["person_id", "business_domain"], hours, counts, measures
    )


def callback_follow_through(
    contacts: DataFrame, hours: int = CALLBACK_HOURS
) -> DataFrame:
    """Count the callbacks due and those followed up in time, per team and month.

    The data has no call direction, so any contact with the same customer within ``hours`` counts as a follow-up.
    """
    followed_up = total(F.when(F.isnotnull("wait"), F.col("due")))
    measures = {
        "callbacks_due": F.sum("due"),
        "followed_up": followed_up,
        "follow_up_rate": percent(followed_up, F.sum("due")),
        "avg_wait_hours": ratio(
            F.sum(F.col("wait") * F.col("due")), followed_up * SECONDS_PER_HOUR
        ),
    }
    summary = _aggregate_by_team_month(
        contacts, ["person_id"], hours, {"due": F.count_if(needs_callback())}, measures
    )
    return summary.filter(F.col("callbacks_due") > 0)


def contact_episodes(
    contacts: DataFrame, gap_hours: int = EPISODE_GAP_HOURS
) -> DataFrame:
    """Sessionize each customer's contacts into episodes; a gap of more than ``gap_hours`` starts a new one.

    Time buckets are as long as the gap, so a bucket never spans two episodes and can be pre-aggregated.
    Each (customer, agent, bucket) row records the agent's previous bucket for that customer. This identifies
    the agent's first appearance in an episode, so distinct agents can be counted without retaining their IDs.
    """
    gap_seconds = gap_hours * SECONDS_PER_HOUR
    merge_aggs = {
        "first_start": F.min("first_start"),
        "last": F.max("last"),
        **sum_aggregates(["contacts", "handle_seconds"]),
    }
    agent_buckets = group_summary(
        with_start_time(contacts),
        [
            "person_id",
            folded("agent_id").alias("agent"),
            F.floor(F.col("start") / gap_seconds).alias("block"),
        ],
        {
            "first_start": F.min("start"),
            "last": F.max(F.struct("start", "interaction_id", "call_disposition")),
            "contacts": F.count("*"),
            "handle_seconds": F.sum(valid_handle_time()),
        },
    ).withColumn(
        "previous_visit",
        F.lag("block").over(Window.partitionBy("person_id", "agent").orderBy("block")),
    )
    bucket_stats = group_summary(
        agent_buckets,
        ["person_id", "block", "previous_visit"],
        {**merge_aggs, "agents": F.count("*")},
    )

    customer_window = Window.partitionBy("person_id").orderBy(
        "first_start", "previous_visit"
    )
    previous_start = F.max("last.start").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_episode = (F.col("first_start") - previous_start <= gap_seconds).eqNullSafe(
        True
    )
    sessionized = bucket_stats.withColumn(
        "opening_block", F.when(~is_same_episode, F.col("block"))
    ).withColumn(
        "episode",
        F.max("opening_block").over(
            customer_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    agent_count = F.sum(
        F.when(F.col("previous_visit") >= F.col("episode"), 0).otherwise(
            F.col("agents")
        )
    )
    return group_summary(
        sessionized, ["person_id", "episode"], {**merge_aggs, "agents": agent_count}
    ).select(
        "person_id",
        from_epoch_seconds("first_start").alias("first_start"),
        from_epoch_seconds("last.start").alias("last_start"),
        "contacts",
        "agents",
        F.col("handle_seconds").cast("decimal(20,2)"),
        F.col("last.call_disposition").alias("last_disposition"),
    )


def csat_drivers(surveys: DataFrame, contacts: DataFrame) -> DataFrame:
    """Break down CSAT by the disposition, channel, shift, topic and hold time of the rated contact.

    ``csat_index`` is a level's mean score as a percentage of the mean over all linked survey responses.
    """
    hold_minutes = F.floor(F.col("hold_time_seconds") / 60)
    hold_bucket = F.when(hold_minutes >= 10, "10+").otherwise(
        F.coalesce(hold_minutes.cast("string"), F.lit("unknown"))
    )
    factors = [
        "call_disposition",
        "channel",
        "shift",
        "business_domain",
        "hold_minutes",
    ]
    sum_cols = ["surveys", "dsat_surveys", "points"]
    level_stats = (
        with_answer_counts(contacts, surveys)
        .filter(F.isnotnull("points"))
        .withColumn("hold_minutes", hold_bucket)
        .unpivot(sum_cols, factors, "factor", "level")
        .transform(group_summary, ["factor", "level"], sum_aggregates(sum_cols))
        .transform(
            with_group_stats,
            ["factor"],
            {"overall": ratio(F.sum("points"), F.sum("surveys"))},
        )
    )
    avg_csat = ratio("points", "surveys")
    measures = {
        "avg_csat": avg_csat,
        "dsat_rate": percent("dsat_surveys", "surveys"),
        "csat_index": percent(avg_csat, "overall"),
    }
    return level_stats.select("factor", "level", "surveys", *alias_columns(measures))


def approx_distinct_customers(interactions: DataFrame) -> DataFrame:
    """Estimate distinct customers per topic and month; the ``All`` rows merge the per-group HyperLogLog sketches."""
    dimensions = ["business_domain", "month"]
    sketches = group_summary(
        interactions.dropna(subset=["recorded_date"]),
        ["business_domain", F.trunc("recorded_date", "month").alias("month")],
        {
            "interactions": F.count("*"),
            "sketch": F.hll_sketch_agg("person_id", _HLL_LG_CONFIG_K),
        },
    ).withColumn("month", month_label("month"))
    measures = {
        "interactions": F.sum("interactions"),
        "customers": F.hll_sketch_estimate(F.hll_union_agg("sketch")),
    }
    return (
        sketches.cube(*dimensions).agg(*alias_columns(measures)).fillna(ALL, dimensions)
    )
