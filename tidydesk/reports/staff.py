"""Agent performance and staffing reports by agent, team and month.

For each measure ``x``, ``avg_x`` is the mean including imputed values, rounded to two decimal places,
and ``measured_x`` is the unrounded mean excluding them. Rankings use ``measured_x`` rounded to two
decimal places, so imputed values never affect a rank.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.aggregates import mean, bigint_total
from tidydesk.functions.dates import month_label
from tidydesk.functions.text import folded, title_case
from tidydesk.operators.joins import with_group_stats
from tidydesk.operators.ordering import rank_groups
from tidydesk.operators.summaries import group_summary, monthly_summary
from tidydesk.plans.measures import measured
from tidydesk.plans.schedule import with_staffing_ratios

# Map each measure's short name in the reports to its source column.
_SCORE_COLUMNS = {
    "adherence": "schedule_adherence_pct",
    "util": "resource_utilization_pct",
    "nice": "nice_evaluation_score",
    "kc": "kc_quiz_score",
    "comms": "comms_audit_score",
    "aht": "aht_seconds",
    "callback": "callback_rate_pct",
}
_STAFFING_COLUMNS = {
    "adherence": "adherence_pct",
    "shrinkage": "shrinkage_pct",
    "absenteeism": "absenteeism_rate",
    "utilization": "utilization_pct",
    "actual_hours": "actual_hours",
    "agents_present": "agents_present",
}
_RATIOS = ("absenteeism", "utilization")


def _mean_aggregates(
    columns: dict[str, str], names: Collection[str], **extra_aggs: Column
) -> dict[str, Column]:
    """Return the ``avg_`` aggregates, ``extra_aggs`` and the ``measured_`` aggregates, in that order."""
    avg_aggs = {f"avg_{name}": F.round(mean(columns[name]), 2) for name in names}
    measured_aggs = {
        f"measured_{name}": mean(
            f"measured_{name}" if name in _RATIOS else measured(columns[name])
        )
        for name in names
    }
    return avg_aggs | extra_aggs | measured_aggs


def _normalised_team_name() -> Column:
    return title_case("team_name").alias("team_name")


def _rank_teams_by_adherence(teams_df: DataFrame) -> DataFrame:
    return rank_groups(teams_df, F.round("measured_adherence", 2), "adherence_rank")


def agent_performance(performance: DataFrame) -> DataFrame:
    """Return mean scores and total callbacks per agent, with separate rows for each name spelling, team and manager."""
    measures = _mean_aggregates(
        _SCORE_COLUMNS, _SCORE_COLUMNS, total_callbacks=bigint_total("total_callbacks")
    )
    group_cols = ["employee_id", "agent_name", _normalised_team_name(), "manager_name"]
    return group_summary(
        performance, group_cols, {"row_count": F.count("*"), **measures}
    )


def team_performance(performance: DataFrame) -> DataFrame:
    """Return mean scores and handle time per team, ranked by adherence."""
    measures = _mean_aggregates(
        _SCORE_COLUMNS, ["adherence", "util", "nice", "kc", "comms", "aht"]
    )
    return _rank_teams_by_adherence(
        group_summary(
            performance,
            [_normalised_team_name()],
            {"row_count": F.count("*"), **measures},
        )
    )


def monthly_performance(performance: DataFrame) -> DataFrame:
    """Return mean adherence, utilisation, evaluation and quiz scores, and handle time by month."""
    measures = _mean_aggregates(
        _SCORE_COLUMNS, ["adherence", "util", "nice", "kc", "aht"]
    )
    return group_summary(
        performance,
        [F.col("report_month").alias("month")],
        {"row_count": F.count("*"), **measures},
    )


def agent_analysis(performance: DataFrame) -> DataFrame:
    """Compare each agent's reported handle time with their latest team's average and rank them within that team."""
    latest_first = -F.translate("report_month", "-", "").cast("int")
    measures = {
        "team_name": F.min(F.struct(latest_first, _normalised_team_name()))[
            "team_name"
        ],
        "months": F.size(F.collect_set("report_month")).cast("long"),
        **_mean_aggregates(_SCORE_COLUMNS, ["aht"]),
    }
    agents_df = group_summary(
        performance, [folded("employee_id").alias("employee_id")], measures
    )
    with_team_aht_df = with_group_stats(
        agents_df, ["team_name"], {"team_aht": F.avg("measured_aht")}
    )
    return rank_groups(
        with_team_aht_df,
        F.round("measured_aht", 2),
        "team_rank",
        by=["team_name"],
        descending=False,
    )


def team_schedule(schedule: DataFrame) -> DataFrame:
    """Return adherence, shrinkage, absenteeism, utilisation and staffing per team, ranked by adherence."""
    measures = {
        "total_records": F.count("*"),
        **_mean_aggregates(_STAFFING_COLUMNS, _STAFFING_COLUMNS),
    }
    # Cast to double: realistic headcounts still sum exactly, and extreme values cannot overflow.
    staffing_df = with_staffing_ratios(schedule).withColumn(
        "agents_present", F.col("agents_present").cast("double")
    )
    return _rank_teams_by_adherence(
        group_summary(staffing_df, [_normalised_team_name()], measures)
    )


def monthly_schedule(schedule: DataFrame) -> DataFrame:
    """Return mean adherence, shrinkage and absenteeism by month. Undated rows are grouped under a null month."""
    measures = {
        "total_records": F.count("*"),
        **_mean_aggregates(
            _STAFFING_COLUMNS, ["adherence", "shrinkage", "absenteeism"]
        ),
    }
    return monthly_summary(with_staffing_ratios(schedule), "recorded_date", measures)


def workforce_analysis(schedule: DataFrame) -> DataFrame:
    """Return reported and missing days, scheduled and present agents, adherence and shrinkage per team and month."""
    scheduled = measured("agents_scheduled")
    present = measured("agents_present")
    both_measured = scheduled.isNotNull() & present.isNotNull()
    # Count distinct days with a day-of-month bitmap to avoid a second shuffle.
    distinct_days = F.bit_count(
        F.bit_or(F.expr("shiftleft(1L, dayofmonth(recorded_date))"))
    )
    measures = {
        "total_records": F.count("*"),
        "days_reported": distinct_days,
        "days_missing": F.dayofmonth(F.last_day(F.max("recorded_date")))
        - distinct_days,
        "agents_scheduled": bigint_total(F.when(both_measured, scheduled)),
        "agents_present": bigint_total(F.when(both_measured, present)),
        "short_records": F.count_if(present < scheduled),
        "measured_adherence": mean(measured("adherence_pct")),
        "measured_shrinkage": mean(measured("shrinkage_pct")),
    }
    dated_df = schedule.dropna(subset=["recorded_date"])
    return group_summary(
        dated_df,
        [_normalised_team_name(), month_label("recorded_date").alias("month")],
        measures,
    )
