"""Cleaning of calls and chats.

Three views of the result differ in what they cost, so a caller takes the cheapest that will do:

* :func:`interaction_facts` has every clean row but no ids, and needs no shuffle.
* :func:`contacts` has each interaction once.
* :func:`clean_interactions` has every row, with repeated ids made distinct.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.functions.dates import epoch_seconds, parse_date, time_of_day
from tidydesk.functions.numbers import fits_bigint
from tidydesk.functions.text import folded, merge_name
from tidydesk.operators.dedup import ascending, dedup_suffix, first_rows
from tidydesk.operators.impute import impute_date
from tidydesk.operators.repair import (
    coerce_types,
    conform,
    drop_incomplete,
    fill_constant,
    map_categories,
    null_invalid,
)
from tidydesk.schemas import AMOUNT, BIGINT, INTERACTION

FACT_COLUMNS = [
    name
    for name in INTERACTION.clean.names
    if name not in ("interaction_id", "copy_rank", "interaction_date")
]

# What the copies of an interaction, and the answers about it, have in common: the folded id and its hash.
LINK_COLUMNS = ["link_hash", "link_id"]

_DEFAULTS = {
    "manager_name": rules.OLD_PLACEHOLDER_MANAGER,
    "team_name": rules.PLACEHOLDER_TEAM,
    "business_domain": rules.PLACEHOLDER_DOMAIN,
}

# The last raw column that each derived clean column depends on.
_DERIVED_FROM = {
    "agent_name": "agent_last_name",
    "employee_name": "employee_last_name",
    "copy_rank": "interaction_id",
    "recorded_date": "interaction_date",
}


def requirements() -> dict[str, Column]:
    """What a raw row needs to be kept."""
    return {
        "agent_id": F.isnotnull("agent_id"),
        "person_id": fits_bigint("person_id"),
        "interaction_date": F.isnotnull("interaction_date"),
    }


def is_complete() -> Column:
    """Whether a raw row meets all :func:`requirements`; never null."""
    agent, person, day = requirements().values()
    return agent & person & day


def clean_values(rows: DataFrame) -> DataFrame:
    """Repair what can be repaired row by row. The id and the raw date text are left as they are."""
    derived = {
        "agent_id": F.trim("agent_id"),
        "agent_name": merge_name(
            "agent_first_name", "agent_last_name", rules.AGENT_NAME_FALLBACKS
        ),
        "agent_location": F.trim("agent_location"),
        "employee_name": merge_name(
            "employee_first_name", "employee_last_name", rules.EMPLOYEE_NAME_FALLBACKS
        ),
        "recorded_date": parse_date("interaction_date"),
        "interaction_time": time_of_day("interaction_time"),
        "business_domain": F.lower("business_domain"),
    }
    return (
        rows.withColumns(derived)
        .transform(fill_constant, _DEFAULTS)
        .transform(map_categories, rules.INTERACTION_LABELS)
        .transform(null_invalid, rules.DURATIONS)
        .transform(
            coerce_types,
            {"person_id": BIGINT, **dict.fromkeys(rules.DURATIONS, AMOUNT)},
        )
    )


def _clean_ranked_rows(rows: DataFrame) -> DataFrame:
    dated = clean_values(rows).withColumn("interaction_date", F.col("recorded_date"))
    return impute_date(
        dated,
        "interaction_date",
        rules.FIRST_DAY,
        rules.LAST_IMPUTED_INTERACTION_DAY,
        keys=["interaction_id"],
    )


def clean_unique(rows: DataFrame) -> DataFrame:
    """Clean raw rows of which no two share a folded id; columns of the caller's own are kept."""
    return _clean_ranked_rows(
        rows.withColumns(
            {"interaction_id": F.trim("interaction_id"), "copy_rank": F.lit(1)}
        )
    )


def interaction_facts(raw: DataFrame) -> DataFrame:
    """Every clean row, without the columns that depend on numbering the copies of an id."""
    return clean_values(drop_incomplete(raw, requirements())).select(*FACT_COLUMNS)


def clean_interactions(raw: DataFrame) -> DataFrame:
    """The clean interaction table.

    Rows without an agent, a customer or a date are dropped. Rows that share an id all stay: the
    one with the longest handle time keeps the id and the others get ``_2``, ``_3`` and so on.
    ``recorded_date`` is the date as read, null if unreadable; ``interaction_date`` then holds a
    drawn day.
    """
    complete = drop_incomplete(raw, requirements())
    numbered = dedup_suffix(
        complete, "interaction_id", order=[F.desc_nulls_last("handle_time_seconds")]
    )
    return conform(_clean_ranked_rows(numbered), INTERACTION.clean)


def long_interactions(raw: DataFrame, seconds: Decimal) -> DataFrame:
    """The clean rows that took at least ``seconds``, and perhaps a few just below.

    Copies are numbered from the longest down, so the shorter rows need not be cleaned at all.
    """
    return clean_interactions(
        raw.filter(F.col("handle_time_seconds") >= float(seconds) - 0.01)
    )


def _raw_columns(through: str) -> list[str]:
    return INTERACTION.raw.names[: INTERACTION.raw.names.index(through) + 1]


def contact_columns(through: str, linked: bool = False) -> list[str]:
    """The clean columns that the raw columns up to and including ``through`` decide, and LINK if ``linked``."""
    decided = [
        name
        for name in INTERACTION.clean.names
        if _DERIVED_FROM.get(name, name) in _raw_columns(through)
    ]
    return [*decided, *LINK_COLUMNS] if linked else decided


def with_link_columns(rows: DataFrame) -> DataFrame:
    """Add the LINK columns, unless the rows have them.

    Rows that kept them when their copies were dropped are partitioned by them already, so a join on them
    shuffles only its other side. The hash spares the sorts most text comparisons.
    """
    if set(LINK_COLUMNS) <= set(rows.columns):
        return rows
    link = folded("interaction_id")
    return rows.withColumns(dict(zip(LINK_COLUMNS, (F.xxhash64(link), link))))


def _dedup_order(through: str) -> list[Column]:
    return [F.desc_nulls_last("handle_time_seconds"), *ascending(_raw_columns(through))]


def deduplicate_raw_contacts(
    raw: DataFrame, through: str = "business_domain"
) -> DataFrame:
    """The raw row behind each contact. Only its columns up to and including ``through`` may be used.

    Ties between copies are broken column by column, so later columns cannot change the earlier
    ones. Not comparing them keeps them out of the scan and the shuffle.
    """
    complete = with_link_columns(drop_incomplete(raw, requirements()))
    return first_rows(
        complete, Window.partitionBy(*LINK_COLUMNS).orderBy(*_dedup_order(through))
    )


def contacts(
    raw: DataFrame, through: str = "business_domain", linked: bool = False
) -> DataFrame:
    """Each interaction once: the clean rows with ``copy_rank`` 1, in the :func:`contact_columns`."""
    return clean_unique(deduplicate_raw_contacts(raw, through)).select(
        *contact_columns(through, linked)
    )


def contact_register(raw: DataFrame, through: str = "business_domain") -> DataFrame:
    """One row for every id that was delivered: its contact, or ``is_contact`` false if cleaning kept none."""
    rows = with_link_columns(raw).withColumn("is_contact", is_complete())
    first = first_rows(
        rows,
        Window.partitionBy(*LINK_COLUMNS).orderBy(
            F.desc("is_contact"), *_dedup_order(through)
        ),
    )
    return clean_unique(first).select(
        *contact_columns(through, linked=True), "is_contact"
    )


def valid_handle_time() -> Column:
    """A clean row's handle time, or null where it only marks a missing reading."""
    seconds = F.col("handle_time_seconds")
    return F.when(~seconds.isin(*rules.HANDLE_TIME_SENTINELS), seconds)


def has_disposition(disposition: str) -> Column:
    """Whether a clean row has this disposition label."""
    return F.col("call_disposition") == disposition


def needs_callback() -> Column:
    """Whether a clean row is flagged for a callback."""
    return F.col("callback_flag") == "Yes"


def with_start_time(rows: DataFrame) -> DataFrame:
    """The clean rows that have a recorded date and a time, with their ``start`` in seconds."""
    timed = rows.filter(F.isnotnull("recorded_date") & F.isnotnull("interaction_time"))
    return timed.withColumn("start", epoch_seconds("recorded_date", "interaction_time"))
