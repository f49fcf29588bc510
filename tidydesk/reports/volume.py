"""Interaction volume, handle time and outcome reports. Retained duplicates are counted, as in the KPIs."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidydesk.functions.aggregates import mean, total
from tidydesk.functions.dates import UNDATED, month_label
from tidydesk.functions.numbers import percent, ratio
from tidydesk.functions.text import folded, title_case
from tidydesk.operators.joins import with_group_stats
from tidydesk.operators.summaries import (
    ALL,
    aggregate_rows,
    group_summary,
    monthly_summary,
    alias_columns,
    period_growth,
    sum_aggregates,
)
from tidydesk.plans.interactions import has_disposition, needs_callback
from tidydesk.reports.kpis import survey_measures
from tidydesk.sources.scratch import checkpoint_table

TRAILING_DAYS = 28


def _additive_measures() -> dict[str, Column]:
    """Return counts and sums that can be rolled up to any coarser grain."""
    return {
        "interactions": F.count("*"),
        "handle_count": F.count("handle_time_seconds"),
        "handle_seconds": F.sum("handle_time_seconds"),
        "resolved": F.count_if(has_disposition("Resolved")),
        "escalated": F.count_if(has_disposition("Escalated")),
        "transferred": F.count_if(has_disposition("Transferred")),
        "abandoned": F.count_if(has_disposition("Abandoned")),
        "callbacks": F.count_if(needs_callback()),
    }


def monthly_interactions(interactions: DataFrame) -> DataFrame:
    """Return monthly volume, growth and mean handle, hold and wrap times, with undated rows under a null month."""
    measures = {
        "total_interactions": F.count("*"),
        "avg_aht": mean("handle_time_seconds"),
        "avg_hold": mean("hold_time_seconds"),
        "avg_wrap": mean("wrap_time_seconds"),
    }
    monthly_df = monthly_summary(interactions, "recorded_date", measures)
    return period_growth(monthly_df, "total_interactions", "month", "mom_growth")


def executive_summary(interactions: DataFrame, surveys: DataFrame) -> DataFrame:
    """Return six KPI cards, plus interaction counts and shares by month, channel and disposition."""

    def build_cards(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
        return aggregate_rows(
            df,
            (
                {"visual": F.lit("card"), "label": F.lit(label), "value": value}
                for label, value in measures.items()
            ),
        )

    group_cols = [
        F.trunc("recorded_date", "month").alias("month"),
        "channel",
        F.col("call_disposition").alias("disposition"),
    ]
    counts_df = group_summary(interactions, group_cols, _additive_measures())
    pre_agg_df = checkpoint_table(
        counts_df.withColumn("month", month_label("month", UNDATED))
    )
    volume = total("interactions").cast("double")
    interaction_kpis = {
        "total_interactions": volume,
        "avg_handle_minutes": ratio(
            F.sum("handle_seconds"), F.sum("handle_count") * 60
        ),
        "resolution_rate": percent(F.sum("resolved"), volume),
        "callback_rate": percent(F.sum("callbacks"), volume),
    }
    survey_kpis = {
        kpi: value
        for kpi, value in survey_measures().items()
        if kpi in ("avg_csat", "dsat_rate")
    }
    breakdown_df = (
        pre_agg_df.unpivot(
            "interactions", ["month", "channel", "disposition"], "visual", "label"
        )
        .transform(group_summary, ["visual", "label"], {"value": volume})
        .withColumn(
            "share_pct",
            percent("value", F.sum("value").over(Window.partitionBy("visual"))),
        )
    )
    cards_df = build_cards(pre_agg_df, interaction_kpis).unionByName(
        build_cards(surveys, survey_kpis)
    )
    return breakdown_df.unionByName(cards_df, allowMissingColumns=True)


def interaction_analysis(interactions: DataFrame) -> DataFrame:
    """Return volume, share, mean handle time and callback rate by team, disposition, shift and channel."""
    measure_cols = ["interactions", "handle_count", "handle_seconds", "callbacks"]
    pre_agg_df = group_summary(
        interactions,
        ["team_name", "call_disposition", "shift", "channel"],
        _additive_measures(),
    )
    breakdown_df = (
        pre_agg_df.withColumns(
            {"team": title_case("team_name"), "disposition": F.col("call_disposition")}
        )
        .unpivot(
            measure_cols,
            ["team", "disposition", "shift", "channel"],
            "dimension",
            "member",
        )
        .transform(group_summary, ["dimension", "member"], sum_aggregates(measure_cols))
    )
    measures = {
        "share_pct": percent("interactions", "all_interactions"),
        "avg_handle_seconds": ratio("handle_seconds", "handle_count"),
        "callback_rate": percent("callbacks", "interactions"),
    }
    with_totals_df = with_group_stats(
        breakdown_df, ["dimension"], {"all_interactions": F.sum("interactions")}
    )
    return with_totals_df.select(
        "dimension", "member", "interactions", *alias_columns(measures)
    )


def interaction_cube(interactions: DataFrame) -> DataFrame:
    """Cube interaction counts by month, country, channel and shift, labelling rolled-up dimensions ``All``.

    Distinct agent counts are not additive, so each agent is assigned one bit in a 64-bit bitmap block, and bitmaps
    are merged with bitwise OR. The cube then expands one row per group and block instead of one per group and agent.
    """
    category_cols = ["country", "channel", "shift"]
    additive_measures = _additive_measures()
    dimensions = ["month", *category_cols]
    keyed_df = interactions.withColumn("agent", folded("agent_id"))
    agent_index_df = checkpoint_table(
        keyed_df.select("agent")
        .distinct()
        .withColumn("number", F.monotonically_increasing_id())
    )

    group_cols = [
        F.trunc("recorded_date", "month").alias("month"),
        *category_cols,
        F.expr("number div 64").alias("block"),
    ]
    agent_bit = F.expr("shiftleft(1L, int(number % 64))")
    pre_agg_df = group_summary(
        keyed_df.join(agent_index_df, "agent", "left"),
        group_cols,
        additive_measures | {"bits": F.bit_or(agent_bit)},
    )
    # Repartition explicitly: Spark would size partitions by the cube's input, not its much larger expanded output.
    num_partitions = int(
        interactions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pre_agg_df = pre_agg_df.repartition(num_partitions, "block").withColumn(
        "month", month_label("month", UNDATED)
    )

    grouping_sets = [
        [*subset, "block"]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    block_measures = sum_aggregates(additive_measures) | {
        "agents": F.bit_count(F.bit_or("bits")),
        "subset": F.grouping_id(),
    }
    block_cube_df = pre_agg_df.groupingSets(grouping_sets, *dimensions, "block").agg(
        *alias_columns(block_measures)
    )

    measures = {
        "interactions": F.sum("interactions"),
        "agents": total("agents"),
    } | sum_aggregates(additive_measures)
    measures["handle_seconds"] = F.sum("handle_seconds").cast("decimal(20,2)")
    return (
        group_summary(block_cube_df, [*dimensions, "subset"], measures)
        .drop("subset")
        .fillna(ALL, dimensions)
    )


def rolling_team_kpis(interactions: DataFrame) -> DataFrame:
    """Return rolling 28-day volume, mean handle time and resolution rate per team and active day."""
    dated_df = interactions.dropna(subset=["recorded_date"])
    daily_df = group_summary(
        dated_df,
        [title_case("team_name").alias("team_name"), "recorded_date"],
        _additive_measures(),
    )
    # With one row per team and day, each window partition is bounded by the number of calendar days.
    team_window = Window.partitionBy("team_name").orderBy("day")

    def rolling_sum(col_name: str) -> Column:
        """Subtract two cumulative sums, which Spark updates incrementally instead of re-summing 28 days per row."""
        sum_before_window = F.sum(col_name).over(
            team_window.rangeBetween(Window.unboundedPreceding, -TRAILING_DAYS)
        )
        return F.sum(col_name).over(team_window) - F.coalesce(
            sum_before_window, F.lit(0)
        )

    measures = {
        "interactions_28d": rolling_sum("interactions"),
        "avg_handle_28d": ratio(
            rolling_sum("handle_seconds"), rolling_sum("handle_count")
        ),
        "resolution_rate_28d": percent(
            rolling_sum("resolved"), rolling_sum("interactions")
        ),
    }
    with_epoch_day_df = daily_df.withColumn("day", F.unix_date("recorded_date"))
    return with_epoch_day_df.select(
        "team_name", "recorded_date", "interactions", *alias_columns(measures)
    )
