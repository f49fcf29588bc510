"""Transformations of raw streams, using the same cleaning rules as the batch plans.

No watermarks are used because rows can arrive months late and must still be included. Results
are therefore independent of arrival order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.functions.aggregates import mean
from tidydesk.functions.dates import parse_date
from tidydesk.functions.text import folded, is_blank
from tidydesk.operators.audit import any_of
from tidydesk.operators.dedup import drop_arriving_copies
from tidydesk.operators.repair import drop_incomplete
from tidydesk.operators.summaries import group_summary
from tidydesk.plans import interactions, surveys
from tidydesk.plans.interactions import has_disposition, needs_callback

LOW_SCORES = (1, 2)
ALERT_DAYS = 30
LATE_AFTER_DAYS = 7
# Salt the lookup join to spread each agent's responses with a missing agent name across this many tasks.
LOOKUP_SALT_BUCKETS = 64


def clean_surveys(raw: DataFrame, agents: DataFrame) -> DataFrame:
    """Clean complete responses, deduplicate by raw survey ID, and fill blank agent names from the static ``agents``."""
    output_columns = [
        "agent_id",
        "agent_name",
        "channel",
        "recorded_date",
        "csat_score",
        "dsat_flag",
        "country",
    ]
    complete = drop_incomplete(raw, surveys.requirements()).withColumn(
        "written_id", F.col("survey_id")
    )
    cleaned = surveys.clean_values(complete).select(
        F.col("written_id").alias("survey_id"), *output_columns
    )
    return surveys.fill_names(
        drop_arriving_copies(cleaned, ["survey_id"]), agents, LOOKUP_SALT_BUCKETS
    )


def daily_kpis(raw: DataFrame) -> DataFrame:
    """Aggregate volume, outcomes and mean handle time by day and channel, flagging high abandonment rates."""
    volume = F.count("*")
    abandoned = F.count_if(has_disposition("Abandoned"))
    measures = {
        "interactions": volume,
        "resolved": F.count_if(has_disposition("Resolved")),
        "abandoned": abandoned,
        "callbacks": F.count_if(needs_callback()),
        "avg_handle_seconds": mean("handle_time_seconds"),
        "abandonment_alert": abandoned * 100 > volume * rules.ABANDONMENT_BENCHMARK,
    }
    facts = interactions.interaction_facts(raw).dropna(subset=["recorded_date"])
    return group_summary(facts, ["recorded_date", "channel"], measures)


def low_score_alerts(raw_surveys: DataFrame, raw_interactions: DataFrame) -> DataFrame:
    """Join each low-score response to its contact's date and agent, if the contact was at most 30 days earlier.

    The streams are joined on interaction ID and a date bucket. This reduces skew from heavily
    reused IDs and compares each response only with contacts that are close in time.
    """
    bucket_days = ALERT_DAYS + 1
    join_key = folded("interaction_id").alias("link")
    response_bucket = F.floor(F.unix_date("answer_date") / bucket_days)
    responses = (
        raw_surveys.filter(F.col("csat_score").between(*LOW_SCORES))
        .select(
            join_key,
            "survey_id",
            "csat_score",
            parse_date("survey_date").alias("answer_date"),
        )
        .dropna(subset=["answer_date"])
        .transform(drop_arriving_copies, ["survey_id"])
        .withColumn("block", F.explode(F.array(response_bucket - 1, response_bucket)))
    )
    contacts = (
        raw_interactions.filter(~is_blank("agent_id"))
        .select(
            join_key,
            parse_date("interaction_date").alias("contact_date"),
            folded("agent_id").alias("agent_id"),
        )
        .dropna(subset=["contact_date"])
        .transform(drop_arriving_copies, ["link", "contact_date", "agent_id"])
        .withColumn("block", F.floor(F.unix_date("contact_date") / bucket_days))
    )
    return (
        responses.join(contacts, ["link", "block"])
        .withColumn("lag_days", F.datediff("answer_date", "contact_date"))
        .filter(F.col("lag_days").between(0, ALERT_DAYS))
        .select("survey_id", "contact_date", "agent_id", "csat_score", "lag_days")
    )


def feed_quality(feed: DataFrame) -> DataFrame:
    """Count incomplete rows, unparseable dates, rows with negative durations and late arrivals per received date."""
    received_date = F.col("received_at").cast("date")
    event_date = parse_date("interaction_date")
    df = feed.withColumns(
        {"received_date": received_date, "delay": F.datediff(received_date, event_date)}
    )
    measures = {
        "deliveries": F.count("*"),
        "incomplete_rows": F.count_if(
            any_of(map(F.isnull, interactions.requirements()))
        ),
        "unreadable_dates": F.count_if(
            F.isnotnull("interaction_date") & F.isnull("delay")
        ),
        "negative_rows": F.count_if(
            any_of(F.col(name) < 0 for name in rules.DURATIONS)
        ),
        "late_rows": F.count_if(F.col("delay") > LATE_AFTER_DAYS),
        "max_delay_days": F.max("delay"),
    }
    return group_summary(df, ["received_date"], measures)


def latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest version of each interaction and whether its disposition differs from the first version."""
    version = F.struct(
        "received_at", "delivery_id", "call_disposition", "handle_time_seconds"
    )
    first, last = F.min(version), F.max(version)
    measures = {
        "versions": F.count("*"),
        "first_received": first["received_at"],
        "last_received": last["received_at"],
        **{
            name: last[name]
            for name in ("delivery_id", "call_disposition", "handle_time_seconds")
        },
        "outcome_changed": first["call_disposition"] != last["call_disposition"],
    }
    cleaned = interactions.clean_values(feed).withColumn(
        "interaction_id", folded("interaction_id")
    )
    return group_summary(cleaned, ["interaction_id"], measures)
