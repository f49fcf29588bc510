"""Agent-level analyses keyed by normalised agent ID. Shared logins can cause heavy data skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.functions.aggregates import mean
from tidydesk.functions.dates import month_label, parse_month
from tidydesk.functions.draws import DEFAULT_SEED, keyed_uniform
from tidydesk.functions.numbers import percent, ratio
from tidydesk.functions.text import folded, is_blank, title_case
from tidydesk.operators.dedup import dedup_keep_first
from tidydesk.operators.distribution import quantiles
from tidydesk.operators.joins import attach_stats, with_group_stats
from tidydesk.operators.ordering import top_rows
from tidydesk.operators.repair import drop_incomplete
from tidydesk.operators.summaries import group_summary, alias_columns
from tidydesk.plans.interactions import has_disposition, valid_handle_time
from tidydesk.plans.measures import measured
from tidydesk.session import run_concurrently
from tidydesk.sources.scratch import checkpoint_table

COACHING_TOP_N = 3
REVIEWS_PER_MONTH = 3


def _normalised_agent_id(column: str = "agent_id") -> Column:
    return folded(column).alias("agent_id")


def _recorded_month() -> Column:
    return month_label("recorded_date").alias("month")


def _drop_blank_rows(df: DataFrame, *cols: str) -> DataFrame:
    return drop_incomplete(df, {name: ~is_blank(name) for name in cols})


def fill_agent_medians(contacts_df: DataFrame) -> DataFrame:
    """Impute missing or invalid handle times with the agent's median, falling back to the overall median."""
    handle_times_df = checkpoint_table(
        contacts_df.select(
            "interaction_id",
            _normalised_agent_id(),
            valid_handle_time().cast("double").alias("own"),
        )
    )

    def compute_medians(group_cols: list[str], output_col: str) -> DataFrame:
        return checkpoint_table(
            quantiles(handle_times_df, ["own"], {output_col: 0.5}, group_cols).drop(
                "column_name"
            )
        )

    agent_medians_df, overall_median_df = run_concurrently(
        handle_times_df.sparkSession,
        lambda: compute_medians(["agent_id"], "agent"),
        lambda: compute_medians([], "overall"),
    )
    source_cols = ["own", "agent", "overall"]
    handle_seconds = F.coalesce(*source_cols)
    output_exprs = {
        "handle_seconds": handle_seconds,
        "source": F.coalesce(
            *[F.when(F.isnotnull(source), source) for source in source_cols],
            F.lit("none")
        ),
        "agent_median": F.col("agent"),
        "ratio_to_median": ratio(handle_seconds, "agent"),
    }
    with_medians_df = attach_stats(
        attach_stats(handle_times_df, agent_medians_df, ["agent_id"]), overall_median_df
    )
    return with_medians_df.select(
        "interaction_id", "agent_id", *alias_columns(output_exprs)
    )


def resolve_canonical_names(raw_interactions_df: DataFrame) -> DataFrame:
    """Return each spelling of an agent's name with the canonical (most frequent) spelling and their edit distance."""
    name_cols = ["agent_first_name", "agent_last_name"]
    raw_counts_df = (
        _drop_blank_rows(raw_interactions_df, "agent_id", *name_cols)
        .groupBy(_normalised_agent_id(), *name_cols)
        .count()
    )
    spelling = title_case(F.concat_ws(" ", *map(F.trim, name_cols))).alias("spelling")
    spellings_df = group_summary(
        raw_counts_df, ["agent_id", spelling], {"row_count": F.sum("count")}
    )
    canonical_name = F.min(F.struct(-F.col("row_count"), "spelling"))["spelling"]
    with_canonical_df = with_group_stats(
        spellings_df, ["agent_id"], {"canonical_name": canonical_name}
    )
    return with_canonical_df.withColumn(
        "edit_distance", F.levenshtein("spelling", "canonical_name")
    )


def reconcile_monthly_handle_times(
    performance_df: DataFrame, contacts_df: DataFrame, surveys_df: DataFrame
) -> DataFrame:
    """Compare each agent's reported monthly handle time with the average observed in their contacts.

    The three tables are unioned and aggregated to avoid join fan-out.
    """
    reported_df = performance_df.select(
        _normalised_agent_id("employee_id"),
        F.col("report_month").alias("month"),
        F.lit(True).alias("is_report"),
        F.nullif(measured("aht_seconds"), F.lit(0)).alias("reported"),
    )
    observed_df = contacts_df.select(
        _normalised_agent_id(),
        _recorded_month(),
        has_disposition("Resolved").alias("is_resolved"),
        valid_handle_time().alias("observed"),
    )
    csat_df = surveys_df.select(_normalised_agent_id(), _recorded_month(), "csat_score")
    combined_df = reported_df.unionByName(
        observed_df, allowMissingColumns=True
    ).unionByName(csat_df, allowMissingColumns=True)
    measures = {
        "performance_rows": F.count("is_report"),
        "contacts": F.count("is_resolved"),
        "surveys": F.count("csat_score"),
        "reported_aht": mean("reported"),
        "observed_aht": mean("observed"),
        "aht_ratio": ratio(mean("reported"), mean("observed")),
        "resolution_rate": percent(F.count_if("is_resolved"), F.count("is_resolved")),
        "avg_csat": mean("csat_score"),
    }
    return group_summary(
        combined_df.dropna(subset=["month"]), ["agent_id", "month"], measures
    )


def team_history(raw_performance_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 team history from each agent's most frequent team in each month's performance rows.

    An assignment is valid until the next one starts, so months without rows do not end it.
    """
    team_counts_df = (
        _drop_blank_rows(raw_performance_df, "employee_id", "team_name")
        .select(
            _normalised_agent_id("employee_id"),
            parse_month("report_month").alias("month"),
            title_case("team_name").alias("team_name"),
        )
        .dropna(subset=["month"])
        .groupBy("agent_id", "month", "team_name")
        .count()
    )
    monthly_teams_df = dedup_keep_first(
        team_counts_df, ["agent_id", "month"], [F.desc("count"), "team_name"]
    )
    agent_window = Window.partitionBy("agent_id").orderBy("month")
    is_same_team = F.lag("team_name").over(agent_window).eqNullSafe(F.col("team_name"))
    assignments_df = (
        monthly_teams_df.withColumn("joined", F.when(~is_same_team, F.col("month")))
        .withColumn("valid_from", F.max("joined").over(agent_window))
        .transform(
            group_summary,
            ["agent_id", "team_name", "valid_from"],
            {"months_reported": F.count("*")},
        )
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("agent_id").orderBy("valid_from")
    )
    return assignments_df.select(
        "agent_id",
        "team_name",
        "valid_from",
        valid_to.alias("valid_to"),
        "months_reported",
    )


def coaching_list(performance_df: DataFrame, top_n: int = COACHING_TOP_N) -> DataFrame:
    """Return the ``top_n`` agents furthest below the quiz benchmark for each team and month."""
    scores_df = group_summary(
        performance_df,
        [
            title_case("team_name").alias("team_name"),
            F.col("report_month").alias("month"),
            _normalised_agent_id("employee_id"),
        ],
        {"quiz_score": mean(measured("kc_quiz_score"))},
    )
    below_benchmark_df = checkpoint_table(
        scores_df.filter(F.col("quiz_score") < rules.QUIZ_BENCHMARK)
    )
    ranked_df = top_rows(
        below_benchmark_df,
        ["team_name", "month"],
        ["quiz_score", "agent_id"],
        top_n,
        "priority",
        "agents_below",
    )
    return ranked_df.select(
        "team_name", "month", "priority", "agent_id", "quiz_score", "agents_below"
    )


def review_sample(
    contacts_df: DataFrame,
    sample_size: int = REVIEWS_PER_MONTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reproducibly sample up to ``sample_size`` contacts per agent and month, with weights summing to group size."""
    candidates_df = contacts_df.dropna(subset=["recorded_date"]).select(
        _normalised_agent_id(), _recorded_month(), "interaction_id"
    )
    random_order = [
        keyed_uniform([folded("interaction_id")], "review", seed),
        "interaction_id",
    ]
    sample_df = top_rows(
        checkpoint_table(candidates_df),
        ["agent_id", "month"],
        random_order,
        sample_size,
        "pick",
        "group_size",
    )
    weight = ratio("group_size", F.least("group_size", F.lit(sample_size)))
    return sample_df.select(
        "agent_id",
        "month",
        "pick",
        "interaction_id",
        "group_size",
        weight.alias("weight"),
    )
