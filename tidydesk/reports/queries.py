"""Entry points for the KPI and dashboard tables. Each takes a SparkSession and a directory of raw or clean tables."""

from pyspark.sql import DataFrame, SparkSession

from tidydesk.plans.dataset import Dataset
from tidydesk.reports import satisfaction, staff, volume


def survey_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the response count, mean score, and CSAT and DSAT percentages."""
    return satisfaction.csat_by(Dataset(spark, data_dir).survey_facts())


def monthly_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume, mean handle, hold and wrap times, and month-over-month growth."""
    return volume.monthly_interactions(Dataset(spark, data_dir).interaction_facts())


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the executive page dataset: KPI cards, monthly volume, and channel and disposition shares."""
    dataset = Dataset(spark, data_dir)
    return volume.executive_summary(dataset.interaction_facts(), dataset.survey_facts())


def interaction_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the interaction page dataset: handle time by team, disposition and shift mix, and callbacks by channel."""
    return volume.interaction_analysis(Dataset(spark, data_dir).interaction_facts())


def interaction_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions for every combination of the dashboard's month, country, channel and shift filters."""
    return volume.interaction_cube(Dataset(spark, data_dir).interaction_facts())


def rolling_team_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 28-day volume, handle time and resolution rate per team and day."""
    return volume.rolling_team_kpis(Dataset(spark, data_dir).interaction_facts())


def csat_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return satisfaction measures by channel."""
    return satisfaction.csat_by(Dataset(spark, data_dir).survey_facts(), ["channel"])


def csat_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return satisfaction measures by country."""
    return satisfaction.csat_by(Dataset(spark, data_dir).survey_facts(), ["country"])


def customer_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the satisfaction page dataset: CSAT and DSAT by country, by channel, by both and overall."""
    return satisfaction.customer_satisfaction(Dataset(spark, data_dir).survey_facts())


def monthly_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSAT and DSAT measures by month."""
    return satisfaction.monthly_csat(Dataset(spark, data_dir).survey_facts())


def manager_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank managers by mean CSAT score."""
    return satisfaction.manager_csat(Dataset(spark, data_dir).surveys())


def agent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean scores, handle time and callbacks per agent."""
    return staff.agent_performance(Dataset(spark, data_dir).performance())


def team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean agent scores per team, ranked by adherence."""
    return staff.team_performance(Dataset(spark, data_dir).performance())


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean agent scores by month."""
    return staff.monthly_performance(Dataset(spark, data_dir).performance_facts())


def agent_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the agent page dataset: each agent's reported handle time versus their current team's average."""
    return staff.agent_analysis(Dataset(spark, data_dir).performance())


def team_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staffing measures per team, ranked by adherence."""
    return staff.team_schedule(Dataset(spark, data_dir).schedule())


def monthly_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean adherence, shrinkage and absenteeism by month."""
    return staff.monthly_schedule(Dataset(spark, data_dir).schedule())


def workforce_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the workforce page dataset: scheduled versus present agents, adherence and shrinkage per team and month."""
    return staff.workforce_analysis(Dataset(spark, data_dir).schedule())
