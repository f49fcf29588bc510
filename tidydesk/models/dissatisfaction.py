"""Predict dissatisfaction (DSAT) from contact features or comment text when the customer did not report it."""

from datetime import date

from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.dates import parse_date
from tidydesk.functions.text import folded, is_blank, words
from tidydesk.models.classifier import StoredClassifier
from tidydesk.operators.joins import attach_stats
from tidydesk.operators.summaries import group_summary, alias_columns
from tidydesk.plans.interactions import valid_handle_time
from tidydesk.plans.surveys import (
    deduplicate_responses,
    stated_dsat,
    with_answer_counts,
)
from tidydesk.sources.scratch import checkpoint_table
from tidydesk.sources.warehouse import Warehouse

_TYPICAL_HANDLE_SECONDS = 600
_TYPICAL_HOLD_MINUTES = 4


def _contact_features() -> dict[str, Column]:
    """Return contact features, bucketed to bound the number of distinct combinations at any data volume."""
    handle_seconds = valid_handle_time()
    hold_minutes = F.coalesce(F.floor(F.col("hold_time_seconds") / 60), F.lit(0))
    return {
        **{
            name: F.col(name)
            for name in ("call_disposition", "channel", "callback_flag")
        },
        "hold_quarter_doublings": F.rint(
            4 * F.log2(1 + hold_minutes / _TYPICAL_HOLD_MINUTES)
        ),
        "hold_unknown": F.isnull("hold_time_seconds"),
        "handle_doublings": F.coalesce(
            F.rint(F.log2(handle_seconds.cast("double") / _TYPICAL_HANDLE_SECONDS)),
            F.lit(0.0),
        ),
        "handle_unknown": handle_seconds.isNull(),
    }


def _with_agent_pace(df: DataFrame, is_training: Column) -> DataFrame:
    """Add each agent's mean log2 handle time over training rows, in quarter steps; slow agents have higher DSAT."""
    pace_aggs = {"agent_pace": F.rint(4 * F.avg("handle_doublings"))}
    agents_df = checkpoint_table(
        group_summary(
            df.filter(is_training & ~F.col("handle_unknown")), ["agent"], pace_aggs
        )
    )
    return attach_stats(df, agents_df, ["agent"]).fillna(0, ["agent_pace"])


def contact_risk(
    contacts: DataFrame, surveys: DataFrame, warehouse: Warehouse, train_before: date
) -> DataFrame:
    """Predict the DSAT probability of each contact on or after ``train_before``.

    The model is trained only on survey responses for earlier contacts. Response counts for the
    scored contacts are returned alongside the risk for evaluation.
    """
    feature_exprs = _contact_features()
    feature_cols = [*feature_exprs, "agent_pace"]
    output_cols = ["interaction_id", "recorded_date", "surveys", "dsat_surveys"]
    response_counts_df = with_answer_counts(contacts, surveys)
    base_df = response_counts_df.select(
        *output_cols, *alias_columns({"agent": folded("agent_id"), **feature_exprs})
    )
    is_before_cutoff = F.col("recorded_date") < train_before.isoformat()
    features_df = _with_agent_pace(checkpoint_table(base_df), is_before_cutoff)
    outcomes = F.create_map(
        F.lit(True),
        F.sum("dsat_surveys"),
        F.lit(False),
        F.sum("surveys") - F.sum("dsat_surveys"),
    )
    train_df = (
        features_df.filter(is_before_cutoff & (F.col("surveys") > 0))
        .groupBy(*feature_cols)
        .agg(outcomes.alias("outcomes"))
        .select(*feature_cols, F.explode("outcomes").alias("outcome", "weight"))
        .filter(F.col("weight") > 0)
    )

    hasher = FeatureHasher(
        numFeatures=2**12, inputCols=list(feature_cols), outputCol="features"
    )
    model = StoredClassifier(warehouse, "contact_risk")
    model.train(hasher.transform(train_df), regularization=0.005)
    scored_df = model.score(
        hasher.transform(features_df.filter(~is_before_cutoff)), "risk"
    )
    return scored_df.select(*output_cols, "risk")


def comment_risk(
    raw_surveys: DataFrame, warehouse: Warehouse, train_before: date
) -> DataFrame:
    """Predict the DSAT probability of each response with a comment, using all its words and emoji as features.

    The model is trained on responses before ``train_before`` that have an explicit DSAT flag.
    """
    is_before_cutoff = parse_date("survey_date") < train_before.isoformat()
    comments_df = checkpoint_table(
        deduplicate_responses(raw_surveys)
        .filter(~is_blank("verbatim_comment"))
        .select(
            F.trim("survey_id").alias("survey_id"),
            stated_dsat().alias("stated_dsat"),
            (stated_dsat().isNotNull() & is_before_cutoff)
            .eqNullSafe(True)
            .alias("is_training"),
            F.array_distinct(words("verbatim_comment")).alias("words"),
        )
    )
    train_df = (
        comments_df.filter("is_training")
        .groupBy("words", F.col("stated_dsat").alias("outcome"))
        .count()
    )

    hasher = HashingTF(
        numFeatures=2**16, binary=True, inputCol="words", outputCol="features"
    )
    model = StoredClassifier(warehouse, "comment_risk")
    model.train(
        hasher.transform(train_df.withColumnRenamed("count", "weight")),
        regularization=0.05,
    )
    return model.score(hasher.transform(comments_df), "dsat_probability").drop("words")
