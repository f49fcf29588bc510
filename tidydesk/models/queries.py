"""Entry points for the models. Each takes a SparkSession and a data directory.

Trained models are stored in ``output_dir``, or in a scratch directory if it is not set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidydesk.models import dissatisfaction, forecast, pace, themes, tiers, weighting
from tidydesk.plans.dataset import Dataset
from tidydesk.schemas import SURVEY
from tidydesk.sources.warehouse import open_warehouse

# By default the most recent months of data are held out for model evaluation.
TRAIN_BEFORE = date(2026, 1, 1)
LAST_KNOWN_DAY = date(2026, 4, 2)


def weighted_csat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CSAT with responses weighted to the contact distribution by channel, disposition and country."""
    dataset = Dataset(spark, data_dir)
    return weighting.weighted_csat(
        dataset.survey_facts(),
        dataset.contacts(through="call_disposition", linked=True),
    )


def adjusted_agent_handle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agent's pace, adjusted for case mix."""
    return pace.adjusted_handle_times(Dataset(spark, data_dir).contacts())


def predict_handle_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict every contact's handle time and use the predictions to impute missing values."""
    contacts = Dataset(spark, data_dir).contacts()
    return pace.predict_handle_times(
        contacts, open_warehouse(spark, output_dir), train_before
    )


def agent_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agents by score into top, mid and low tiers to target coaching."""
    return tiers.agent_tiers(Dataset(spark, data_dir).performance_facts())


def dsat_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict the DSAT probability of each recent contact, with or without a survey response."""
    dataset = Dataset(spark, data_dir)
    contacts = dataset.contacts(through="callback_flag", linked=True)
    return dissatisfaction.contact_risk(
        contacts,
        dataset.survey_facts(),
        open_warehouse(spark, output_dir),
        train_before,
    )


def dsat_from_comment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict DSAT from each response's comment, so a missing flag does not have to default to No."""
    raw_surveys = Dataset(spark, data_dir).raw(SURVEY)
    return dissatisfaction.comment_risk(
        raw_surveys, open_warehouse(spark, output_dir), train_before
    )


def forecast_contact_volume(
    spark: SparkSession, data_dir: str, last_known_day: date = LAST_KNOWN_DAY
) -> DataFrame:
    """Forecast four weeks of daily contacts per channel, with actual counts and a naive baseline for comparison."""
    return forecast.forecast_volume(
        Dataset(spark, data_dir).contacts(through="interaction_date"), last_known_day
    )


def comment_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring complaints from dissatisfied customers' comments, by month and manager."""
    return themes.complaint_themes(Dataset(spark, data_dir).surveys())
