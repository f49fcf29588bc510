"""Reports on rows dropped during cleaning and the impact of cleaning assumptions on headline KPIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.functions.aggregates import mean
from tidydesk.functions.text import folded, is_blank
from tidydesk.operators.repair import incomplete_rows
from tidydesk.operators.summaries import aggregate_rows, group_summary, union_labelled
from tidydesk.plans import interactions, performance, schedule, surveys
from tidydesk.plans.dataset import Tables
from tidydesk.schemas import INTERACTION, PERFORMANCE, SCHEDULE, SURVEY, Table

_REQUIREMENTS = {
    INTERACTION.name: interactions.requirements,
    PERFORMANCE.name: performance.requirements,
    SURVEY.name: surveys.requirements,
}
TABLES_WITH_REQUIREMENTS = (INTERACTION, PERFORMANCE, SURVEY)


def rejected_rows(table: Table, raw: DataFrame) -> DataFrame:
    """Return the full raw rows rejected as incomplete, each with all of its rejection ``reasons``."""
    return incomplete_rows(raw, _REQUIREMENTS[table.name]())


def dropped_row_counts(raw: Tables) -> DataFrame:
    """Count each table's raw rows and how many cleaning should drop as incomplete or duplicate.

    The counts are independent of the cleaned tables, so they can be used for reconciliation.
    """
    dedup_keys = {
        SURVEY.name: F.struct(folded("survey_id")),
        SCHEDULE.name: F.struct(*schedule.dedup_key()),
    }

    def count_rows(table: Table, df: DataFrame) -> DataFrame:
        is_complete = F.lit(True)
        for condition in _REQUIREMENTS.get(table.name, dict)().values():
            is_complete &= condition
        n_complete = F.count_if(is_complete)
        n_retained = (
            F.count_distinct(F.when(is_complete, dedup_keys[table.name]))
            if table.name in dedup_keys
            else n_complete
        )
        metrics = {
            "raw_rows": F.count("*"),
            "incomplete_rows": F.count("*") - n_complete,
            "duplicate_rows": n_complete - n_retained,
        }
        return group_summary(df, [], metrics)

    return union_labelled(
        {table.name: count_rows(table, df) for table, df in raw.items()}, "table_name"
    )


def _kpi_means(df: DataFrame, basis: str, kpis: dict[str, Column]) -> DataFrame:
    return aggregate_rows(
        df,
        (
            {"kpi": F.lit(kpi), basis: mean(expr), f"{basis}_rows": F.count(expr)}
            for kpi, expr in kpis.items()
        ),
    )


def _as_percent(condition: Column) -> Column:
    return condition.cast("int") * 100


def placeholder_impact(
    raw_interactions: DataFrame, raw_surveys: DataFrame
) -> DataFrame:
    """Compare four ``reported`` KPIs with their ``strict`` versions.

    The strict versions exclude duplicates, sentinel handle times and defaulted labels.
    """
    callback_pct = _as_percent(interactions.needs_callback())
    resolved_pct = _as_percent(interactions.has_disposition("Resolved"))
    reported_kpis = {
        "avg_handle": F.col("handle_time_seconds"),
        "callback_rate": callback_pct,
        "resolution_rate": resolved_pct,
    }
    strict_kpis = {
        "avg_handle": interactions.valid_handle_time(),
        "callback_rate": F.when(F.col("has_callback_flag"), callback_pct),
        "resolution_rate": F.when(F.col("has_disposition"), resolved_pct),
    }
    presence_flags = {
        "has_callback_flag": F.isnotnull(rules.CALLBACK_FLAG.match("callback_flag")),
        "has_disposition": ~is_blank("call_disposition"),
    }
    deduped_df = interactions.deduplicate_raw_contacts(
        raw_interactions, through="callback_flag"
    )
    contacts_df = interactions.clean_values(deduped_df.withColumns(presence_flags))
    responses_df = surveys.clean_values(
        surveys.deduplicate_responses(raw_surveys).withColumn(
            "stated", surveys.stated_dsat()
        )
    )

    reported_df = _kpi_means(
        interactions.interaction_facts(raw_interactions), "reported", reported_kpis
    ).unionByName(
        _kpi_means(
            responses_df,
            "reported",
            {"dsat_rate": _as_percent(surveys.is_dissatisfied())},
        )
    )
    strict_df = _kpi_means(contacts_df, "strict", strict_kpis).unionByName(
        _kpi_means(responses_df, "strict", {"dsat_rate": _as_percent(F.col("stated"))})
    )
    return reported_df.join(strict_df, "kpi").select(
        "kpi", "reported", "strict", "reported_rows", "strict_rows"
    )
