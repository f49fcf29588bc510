"""Correlations between performance scores and service outcomes at the agent-month grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.functions.aggregates import mean, rate
from tidydesk.functions.dates import month_label
from tidydesk.functions.text import folded
from tidydesk.operators.summaries import group_summary, alias_columns
from tidydesk.plans.interactions import (
    has_disposition,
    needs_callback,
    valid_handle_time,
)
from tidydesk.plans.measures import measured

_AGENT_MONTH_KEYS = ["agent_id", "month"]
_PAIR_KEYS = ["score", "outcome"]


def _aggregate_by_agent_month(
    df: DataFrame, agent_col: str, month: Column, measures: dict[str, Column]
) -> DataFrame:
    return group_summary(
        df,
        alias_columns(dict(zip(_AGENT_MONTH_KEYS, (folded(agent_col), month)))),
        measures,
        drop_null_keys=True,
    )


def score_correlations(
    performance_df: DataFrame, contacts_df: DataFrame, surveys_df: DataFrame
) -> DataFrame:
    """Compute the Pearson ``correlation`` and regression ``slope`` for each score-outcome pair.

    ``agent_months`` counts the observations with both values. Only measured scores are used, and agent-months are
    weighted equally. The slope is the change in the outcome per score point. Correlation and slope are null unless
    both variables have non-zero variance.
    """
    contact_measures = {
        "observed_aht": mean(valid_handle_time()),
        "resolution_rate": rate(has_disposition("Resolved")),
        "escalation_rate": rate(has_disposition("Escalated")),
        "callback_rate": rate(needs_callback()),
    }
    score_cols = list(rules.SCORES)
    outcome_cols = [*contact_measures, "avg_csat"]
    month = month_label("recorded_date")
    scores_df = _aggregate_by_agent_month(
        performance_df,
        "employee_id",
        F.col("report_month"),
        {name: mean(measured(name)) for name in score_cols},
    )
    contact_outcomes_df = _aggregate_by_agent_month(
        contacts_df, "agent_id", month, contact_measures
    )
    csat_df = _aggregate_by_agent_month(
        surveys_df, "agent_id", month, {"avg_csat": mean("csat_score")}
    )
    observations_df = (
        scores_df.join(contact_outcomes_df, _AGENT_MONTH_KEYS, "left")
        .join(csat_df, _AGENT_MONTH_KEYS, "left")
        .unpivot(outcome_cols, score_cols, "score", "x")
        .unpivot(["score", "x"], outcome_cols, "outcome", "y")
        .dropna()
    )
    both_have_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    covariance = F.when(both_have_variance, F.covar_pop("x", "y"))
    pair_measures = {
        "agent_months": F.count("*"),
        "correlation": F.try_divide(covariance, F.stddev_pop("x") * F.stddev_pop("y")),
        "slope": F.try_divide(covariance, F.var_pop("x")),
    }
    pairs_df = performance_df.sparkSession.range(1).select(
        F.explode(F.lit(score_cols)).alias("score")
    )
    pairs_df = pairs_df.withColumn("outcome", F.explode(F.lit(outcome_cols)))
    return pairs_df.join(
        group_summary(observations_df, _PAIR_KEYS, pair_measures), _PAIR_KEYS, "left"
    ).fillna(0, ["agent_months"])
