"""Referential integrity checks between surveys and interactions, and relinking of orphaned responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.aggregates import total
from tidydesk.functions.text import folded
from tidydesk.operators.summaries import group_summary
from tidydesk.plans.interactions import LINK_COLUMNS, with_link_columns
from tidydesk.sources.scratch import checkpoint_table

RELINK_DAYS = 7


def check_links(surveys_df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Validate each cleaned response against its interaction, reporting the first failed check or ``ok``.

    ``register_df`` is the contact register, which also includes the IDs dropped during cleaning.
    """
    contact = F.struct("is_contact", "person_id", "agent_id", "recorded_date")
    contacts_df = with_link_columns(register_df).select(
        *LINK_COLUMNS, contact.alias("contact")
    )
    lag_days = F.when(
        F.col("contact.is_contact"),
        F.datediff("recorded_date", "contact.recorded_date"),
    )
    status = (
        F.when(F.isnull("contact"), "orphan")
        .when(~F.col("contact.is_contact"), "contact_dropped")
        .when(F.col("employee_id") != F.col("contact.person_id"), "other_customer")
        .when(folded("agent_id") != folded("contact.agent_id"), "other_agent")
        .when(lag_days < 0, "before_contact")
        .otherwise("ok")
    )
    return (
        with_link_columns(surveys_df)
        .join(contacts_df, LINK_COLUMNS, "left")
        .select(
            "survey_id",
            "interaction_id",
            status.alias("status"),
            lag_days.alias("lag_days"),
        )
    )


def relink_orphans(
    surveys_df: DataFrame, register_df: DataFrame, max_lag_days: int = RELINK_DAYS
) -> DataFrame:
    """Match each orphaned response to the customer's most likely contact in the preceding ``max_lag_days``.

    Contacts with the same agent rank first, then those with the latest start time. Contacts are
    pre-aggregated to the best one per customer and day, both overall and per agent. Each response
    looks up a fixed number of these, so a skewed key, such as a shared line with millions of
    contacts, does not increase the cost per response.
    """
    register_df = checkpoint_table(
        register_df.select(
            "interaction_id",
            "is_contact",
            "person_id",
            "agent_id",
            "recorded_date",
            "interaction_time",
        )
    )
    known_ids_df = register_df.select(folded("interaction_id").alias("_link"))
    orphans_df = surveys_df.join(
        known_ids_df, folded("interaction_id") == F.col("_link"), "left_anti"
    )
    lags = F.explode_outer(
        F.when(F.isnotnull("recorded_date"), F.lit(list(range(max_lag_days + 1))))
    ).alias("lag_days")
    lookback_df = checkpoint_table(
        orphans_df.select(
            "survey_id",
            F.col("employee_id").alias("person_id"),
            "agent_id",
            "recorded_date",
            lags,
        )
    ).withColumn("recorded_date", F.date_sub("recorded_date", "lag_days"))

    # Explode each row on both sides of the join into two scopes: same agent and any agent.
    scope = F.explode(
        F.array(F.concat(F.lit("agent "), folded("agent_id")), F.lit("any"))
    )
    join_keys = ["person_id", "recorded_date"]
    latest_first = F.coalesce(
        -F.translate("interaction_time", ":", "").cast("int"), F.lit(1)
    )
    candidates_df = register_df.filter("is_contact").join(
        lookback_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    daily_best_df = group_summary(
        candidates_df.withColumn("scope", scope),
        [*join_keys, "scope"],
        {
            "contacts": F.count("*"),
            "best": F.min(F.struct(latest_first, "interaction_id")),
        },
    )
    joined_df = lookback_df.withColumn("scope", scope).join(
        daily_best_df, [*join_keys, "scope"], "left"
    )

    is_any_agent = F.col("scope") == "any"
    ranking_key = F.struct(
        is_any_agent.alias("any_agent"), "lag_days", "best.interaction_id"
    )
    best_match = F.min(F.when(F.isnotnull("best"), ranking_key))
    aggregations = {
        "candidates": total(F.when(is_any_agent, F.col("contacts"))),
        "matched_interaction_id": best_match["interaction_id"],
        "lag_days": best_match["lag_days"],
        "same_agent": ~best_match["any_agent"],
    }
    return group_summary(joined_df, ["survey_id"], aggregations)
