"""Entry points for the analyses. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidydesk.analysis import agents, customers, demand, staffing
from tidydesk.functions.draws import DEFAULT_SEED
from tidydesk.analysis.correlations import score_correlations
from tidydesk.plans.dataset import Dataset
from tidydesk.schemas import INTERACTION, PERFORMANCE


def first_contact_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of contacts resolved with no repeat contact within a week, per team and month."""
    return customers.first_contact_resolution(Dataset(spark, data_dir).contacts())


def callback_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the due callbacks followed by another contact within two days, per team and month."""
    return customers.callback_follow_through(
        Dataset(spark, data_dir).contacts(through="team_name")
    )


def contact_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's contacts into episodes, with handling effort and final disposition."""
    return customers.contact_episodes(
        Dataset(spark, data_dir).contacts(through="call_disposition")
    )


def csat_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down CSAT by the disposition, channel, shift, topic and hold time of the rated contact."""
    dataset = Dataset(spark, data_dir)
    return customers.csat_drivers(dataset.survey_facts(), dataset.contacts(linked=True))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers per topic and month, with totals."""
    return customers.approx_distinct_customers(
        Dataset(spark, data_dir).interaction_facts()
    )


def hourly_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contact arrivals by channel, weekday and hour, for shift planning."""
    return demand.hourly_arrival_profile(
        Dataset(spark, data_dir).contacts(through="call_disposition")
    )


def staffing_requirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the agents needed per channel, weekday and hour to answer 80 percent of contacts within 20 seconds."""
    return staffing.staffing_requirement(
        Dataset(spark, data_dir).contacts(through="wrap_time_seconds")
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent contacts per channel and day, for line and seat capacity planning."""
    return demand.peak_concurrency(
        Dataset(spark, data_dir).contacts(through="handle_time_seconds")
    )


def approx_handle_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 handle times per channel and month, with totals."""
    return demand.approx_handle_quantiles(
        Dataset(spark, data_dir).contacts(through="handle_time_seconds")
    )


def team_day_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's daily workload and abandonment with its actual staffing."""
    dataset = Dataset(spark, data_dir)
    return demand.team_day_workload(
        dataset.schedule(), dataset.contacts(through="team_name")
    )


def adherence_slumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more days on which a team was below the adherence benchmark."""
    return demand.adherence_slumps(Dataset(spark, data_dir).schedule())


def fill_agent_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing handle times with the agent's median, and compare each contact with that median."""
    return agents.fill_agent_medians(
        Dataset(spark, data_dir).contacts(through="handle_time_seconds")
    )


def canonical_agent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's canonical name and the misspellings left after case and whitespace normalization."""
    return agents.resolve_canonical_names(Dataset(spark, data_dir).raw(INTERACTION))


def score_outcome_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each agent score with handle time, resolution, escalation, callbacks and CSAT."""
    dataset = Dataset(spark, data_dir)
    return score_correlations(
        dataset.performance_facts(),
        dataset.contacts(through="callback_flag"),
        dataset.survey_facts(),
    )


def agent_month_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported and observed handle times per agent and month, with resolution and CSAT."""
    dataset = Dataset(spark, data_dir)
    contacts = dataset.contacts(through="call_disposition")
    return agents.reconcile_monthly_handle_times(
        dataset.performance_facts(), contacts, dataset.survey_facts()
    )


def agent_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's team assignment history."""
    return agents.team_history(Dataset(spark, data_dir).raw(PERFORMANCE))


def coaching_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List up to three agents per team and month with the largest gap to the quiz benchmark."""
    return agents.coaching_list(Dataset(spark, data_dir).performance())


def review_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deterministically sample three contacts per agent and month for quality review."""
    return agents.review_sample(
        Dataset(spark, data_dir).contacts(through="interaction_date"), seed=seed
    )
