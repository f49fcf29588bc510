"""Staffing requirements per hour of the week, based on the Erlang C queueing formula."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidydesk.analysis.demand import aggregate_by_hour_of_week
from tidydesk.functions.dates import SECONDS_PER_HOUR
from tidydesk.functions.numbers import percent, ratio
from tidydesk.operators.summaries import alias_columns
from tidydesk.plans.interactions import valid_handle_time

# Standard service level target: 80 percent of contacts answered within 20 seconds.
SERVICE_LEVEL = 0.8
ANSWER_SECONDS = 20

# Only agent counts within this many standard deviations of the load need to be searched.
_SEARCH_WIDTH = 10


def _min_required_agents(
    load: Column, work_seconds: Column, service_level: float, answer_seconds: float
) -> Column:
    """Return a struct with the minimum ``agents`` meeting the service level at ``load``, and the ``level`` achieved.

    The Erlang B blocking probability for n agents is derived from that for n - 1. The recurrence converges
    quickly regardless of its initial value, so it starts just below the load rather than at zero agents.
    """
    search_radius = _SEARCH_WIDTH * (F.sqrt(load) + 1)
    candidates = F.sequence(
        F.greatest(F.floor(load - search_radius), F.lit(1)),
        F.ceil(load + search_radius),
    )

    def add_agent(state: Column, agents: Column) -> Column:
        blocking_prob = load * state["all_busy"] / (agents + load * state["all_busy"])
        wait_prob = F.try_divide(
            agents * blocking_prob, agents - load * (1 - blocking_prob)
        )
        level = F.when(
            agents > load,
            1 - wait_prob * F.exp((load - agents) * answer_seconds / work_seconds),
        )
        next_state = F.struct(
            *alias_columns(
                {"agents": agents, "all_busy": blocking_prob, "level": level}
            )
        )
        return F.when(state["level"] >= service_level, state).otherwise(next_state)

    initial_state = F.struct(
        *alias_columns(
            {
                "agents": F.lit(0).cast("long"),
                "all_busy": F.lit(1.0),
                "level": F.lit(0.0),
            }
        )
    )
    target_error = F.raise_error(
        F.lit(
            f"No number of agents near the load reaches a service level of {service_level}"
        )
    )
    return F.aggregate(
        candidates,
        initial_state,
        add_agent,
        lambda state: F.when(state["level"] >= service_level, state).otherwise(
            target_error
        ),
    )


def staffing_requirement(
    contacts: DataFrame,
    service_level: float = SERVICE_LEVEL,
    answer_seconds: float = ANSWER_SECONDS,
) -> DataFrame:
    """Compute the mean load and the agents needed to meet the service level, per channel, weekday and hour.

    Work time is valid handle time plus wrap time. ``load`` is the offered load in Erlangs (continuously busy agents).
    A slot with no valid handle time falls back to its channel's mean work time, then to the global mean, and is
    flagged ``work_is_estimated``. If neither mean exists, the measures derived from work time are null.
    """
    work_time = valid_handle_time() + F.coalesce("wrap_time_seconds", F.lit(0))
    load = F.col("load")
    work_seconds = F.col("avg_work_seconds")
    # An unpartitioned window is safe here: there are at most 168 slots per channel.
    windows = [Window.partitionBy("channel"), Window.partitionBy()]
    fallback_means = [
        ratio(F.sum("work_seconds").over(window), F.sum("work_count").over(window))
        for window in windows
    ]
    return (
        aggregate_by_hour_of_week(
            contacts,
            {"work_seconds": F.sum(work_time), "work_count": F.count(work_time)},
        )
        .withColumn(
            "avg_work_seconds",
            F.coalesce(ratio("work_seconds", "work_count"), *fallback_means),
        )
        .withColumn("load", F.col("avg_per_day") * work_seconds / SECONDS_PER_HOUR)
        .withColumn(
            "staff",
            _min_required_agents(load, work_seconds, service_level, answer_seconds),
        )
        .select(
            "channel",
            "weekday",
            "hour",
            F.col("avg_per_day").alias("arrivals_per_hour"),
            work_seconds,
            load,
            F.col("staff.agents").alias("agents_needed"),
            (F.col("staff.level") * 100).alias("service_level_pct"),
            percent(load, "staff.agents").alias("occupancy_pct"),
            (F.col("work_count") == 0).alias("work_is_estimated"),
        )
    )
