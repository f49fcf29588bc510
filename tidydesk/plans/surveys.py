"""Cleaning transformations for satisfaction surveys. Here ``employee_id`` is the customer, not an agent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.functions.dates import parse_date
from tidydesk.functions.numbers import fit, fits_bigint
from tidydesk.functions.text import folded, is_blank, sentence_case
from tidydesk.operators.audit import any_of
from tidydesk.operators.dedup import dedup_keep_first
from tidydesk.operators.impute import impute_date
from tidydesk.operators.joins import fill_from_lookup
from tidydesk.operators.repair import (
    coerce_types,
    conform,
    drop_incomplete,
    fill_constant,
    map_categories,
    update_columns,
)
from tidydesk.operators.summaries import group_summary
from tidydesk.plans.interactions import LINK_COLUMNS, with_link_columns
from tidydesk.schemas import BIGINT, SMALL_AMOUNT, SURVEY

_NAME_DEFAULTS = {
    "agent_name": rules.PLACEHOLDER_AGENT,
    "manager_name": rules.NEW_PLACEHOLDER_MANAGER,
}
FACT_COLUMNS = [name for name in SURVEY.clean.names if name not in _NAME_DEFAULTS]


def requirements() -> dict[str, Column]:
    """Return the completeness conditions for a raw row. A score of 0 means the question was skipped."""
    return {
        "employee_id": fits_bigint("employee_id"),
        "agent_id": F.isnotnull("agent_id"),
        "csat_score": (F.col("csat_score") != 0)
        & F.isnotnull(fit("csat_score", SMALL_AMOUNT)),
    }


def deduplicate_responses(raw: DataFrame) -> DataFrame:
    """Drop incomplete rows and deduplicate by normalized ID. Rows with identical raw IDs are exact duplicates."""
    return dedup_keep_first(
        drop_incomplete(raw, requirements()), [folded("survey_id")], ["survey_id"]
    )


def stated_dsat() -> Column:
    """Parse the raw DSAT flag: true for yes, false for no, and null where cleaning would apply a default."""
    flag = folded("dsat_flag")
    return F.when(flag.isin("yes", "no"), flag == "yes")


def clean_values(df: DataFrame) -> DataFrame:
    """Apply row-level cleaning. Agent and manager names may still be blank."""
    return (
        update_columns(
            df, F.trim, ["survey_id", "interaction_id", "agent_id", "verbatim_comment"]
        )
        .transform(update_columns, sentence_case, ["employee_name", *_NAME_DEFAULTS])
        .transform(fill_constant, {"employee_name": rules.EMPLOYEE_NAME_FALLBACKS.both})
        .transform(map_categories, rules.SURVEY_LABELS)
        .transform(coerce_types, {"employee_id": BIGINT, "csat_score": SMALL_AMOUNT})
        .withColumn("recorded_date", parse_date("survey_date"))
        .withColumn("survey_date", F.col("recorded_date"))
        .transform(
            impute_date,
            "survey_date",
            rules.FIRST_DAY,
            rules.LAST_DAY,
            keys=["survey_id"],
        )
    )


def fill_names(df: DataFrame, agents_df: DataFrame, num_salts: int = 1) -> DataFrame:
    """Fill blank agent and manager names from the agent lookup, skipping columns absent from ``df``."""
    defaults = {
        name: default for name, default in _NAME_DEFAULTS.items() if name in df.columns
    }
    # Rows with no blank names use survey_id as the join key, which reduces skew from high-volume agents.
    key = F.when(any_of(map(is_blank, defaults)), F.col("agent_id")).otherwise(
        F.col("survey_id")
    )
    return fill_from_lookup(
        df.withColumn("_who", key), agents_df, "_who", "agent_id", defaults, num_salts
    ).drop("_who")


def survey_facts(raw: DataFrame) -> DataFrame:
    """Return cleaned rows without agent and manager names, avoiding the lookup against interactions."""
    return clean_values(deduplicate_responses(raw)).select(*FACT_COLUMNS)


def clean_surveys(raw: DataFrame, agents_df: DataFrame) -> DataFrame:
    """Build the cleaned surveys table.

    Duplicates and responses missing a customer, agent or score are dropped. Out-of-range scores
    and responses with no matching interaction are kept. ``recorded_date`` is the parsed date. If
    parsing fails, it is null and ``survey_date`` is randomly imputed.
    """
    return conform(
        fill_names(clean_values(deduplicate_responses(raw)), agents_df), SURVEY.clean
    )


def is_dissatisfied() -> Column:
    """Return whether a cleaned row is flagged as dissatisfied, regardless of its score."""
    return F.col("dsat_flag") == "Yes"


def is_satisfied() -> Column:
    """Return whether a cleaned row's score meets the satisfaction threshold."""
    return F.col("csat_score") >= rules.SATISFIED_CSAT


def with_answer_counts(contacts_df: DataFrame, surveys_df: DataFrame) -> DataFrame:
    """Add each contact's cleaned response counts (``surveys``, ``dsat_surveys``) and total score (``points``).

    Responses are aggregated per contact first, so the join key is unique on both sides.
    """
    metrics = {
        "surveys": F.count("*"),
        "dsat_surveys": F.count_if(is_dissatisfied()),
        "points": F.sum("csat_score"),
    }
    totals_df = group_summary(with_link_columns(surveys_df), LINK_COLUMNS, metrics)
    return (
        with_link_columns(contacts_df)
        .join(totals_df, LINK_COLUMNS, "left")
        .drop(*LINK_COLUMNS)
        .fillna(0, ["surveys", "dsat_surveys"])
    )
