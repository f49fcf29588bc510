"""Tests for models against pandas reference implementations, held-out data and degenerate training sets."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_raw_df, collect_sorted_tuples, values
from tidydesk import rules
from tidydesk.models import dissatisfaction, forecast, pace, themes, tiers, weighting
from tidydesk.models.queries import LAST_KNOWN_DAY, TRAIN_BEFORE
from tidydesk.plans import interactions, performance, surveys
from tidydesk.plans.dataset import Dataset
from tidydesk.schemas import INTERACTION, PERFORMANCE, SURVEY
from tidydesk.sources.scratch import checkpoint_table

SCORES = ["adherence", "util", "comms", "nice", "kc"]


@pytest.fixture(scope="module")
def sample(spark, samples) -> Dataset:
    return Dataset(spark, str(samples / "sf0.01"))


@pytest.fixture(scope="module")
def contacts(sample):
    return checkpoint_table(sample.contacts())


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_pace_factors_match_pandas_reference(spark, awkward_dir):
    contacts_df = Dataset(spark, awkward_dir).contacts()
    pdf = contacts_df.toPandas().assign(
        seconds=lambda df: df.handle_time_seconds.astype(float)
    )
    pdf = pdf.query("seconds > 0 and seconds != 9999")
    agent_ids = pdf.agent_id.str.lower()
    case_keys = [pdf.business_domain, pdf.channel, pdf.call_disposition]
    log_seconds = np.log(pdf.seconds)
    agent_effects = agent_ids.value_counts() * 0.0
    for _ in range(10):
        case_means = (
            (log_seconds - agent_ids.map(agent_effects))
            .groupby(case_keys)
            .transform("mean")
        )
        agent_effects = (log_seconds - case_means).groupby(agent_ids).sum() / (
            agent_ids.value_counts() + 10
        )
    expected = (
        pdf.seconds.groupby(agent_ids)
        .agg(["size", "mean"])
        .assign(factor=np.exp(agent_effects))
    )
    assert_same_rows(
        collect_sorted_tuples(pace.adjusted_handle_times(contacts_df)),
        list(expected.itertuples(name=None)),
    )


def test_predicted_handle_times_beat_median_baseline_on_holdout(contacts, warehouse):
    pdf = pace.predict_handle_times(contacts, warehouse, TRAIN_BEFORE).toPandas()
    actual = pdf.real_seconds.astype(float)
    model_mae = (pdf.predicted_seconds - actual)[~pdf.is_training].abs().mean()
    assert (
        model_mae
        < 0.7
        * (actual[pdf.is_training].median() - actual)[~pdf.is_training].abs().mean()
    )
    assert pdf.filled_seconds.equals(actual.fillna(pdf.predicted_seconds))
    assert (pdf.predicted_seconds > 0).all()


def test_predicts_mean_for_unseen_categories_and_null_without_training_data(
    spark, warehouse
):
    unseen_row = {
        "interaction_id": "C2",
        "agent_id": "new",
        "channel": None,
        "interaction_date": "2026-02-01",
    }
    df = interactions.contacts(
        make_raw_df(
            spark, INTERACTION.name, {}, unseen_row | {"handle_time_seconds": 5}
        )
    )
    predictions = values(
        pace.predict_handle_times(df, warehouse, TRAIN_BEFORE), "predicted_seconds"
    )
    assert predictions == pytest.approx([300, 300])
    assert values(
        pace.predict_handle_times(df, warehouse, date(2020, 1, 1)), "predicted_seconds"
    ) == [None, None]


def test_weights_match_row_level_raking(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    population, responses = (
        df.toPandas() for df in (data.contacts(), data.survey_facts())
    )
    joined = responses[["csat_score"]].assign(key=responses.interaction_id.str.lower())
    joined = joined.merge(
        population.assign(key=population.interaction_id.str.lower())
    ).assign(weight=1.0)
    for _ in range(25):
        for margin in weighting.MARGINS:
            joined.weight *= joined[margin].map(
                population[margin].value_counts() / joined.groupby(margin).weight.sum()
            )
    joined = joined.assign(score=joined.csat_score.astype(float))
    expected = joined.groupby(list(weighting.MARGINS), as_index=False).agg(
        surveys=("key", "size"), weight=("weight", "first"), score=("score", "mean")
    )
    expected["overall"] = np.average(joined.score, weights=joined.weight)
    weighted_df = weighting.weighted_csat(data.survey_facts(), data.contacts())
    assert_same_rows(
        collect_sorted_tuples(weighted_df),
        list(expected.itertuples(index=False, name=None)),
    )


def assert_valid_tiers(pdf: pd.DataFrame) -> None:
    z_scores = (
        (pdf[SCORES] - pdf[SCORES].mean()) / pdf[SCORES].std(ddof=0).round(12)
    ).fillna(0)
    centroids = z_scores.groupby(pdf.tier).mean()
    distances = pd.DataFrame(
        {
            tier: np.linalg.norm(z_scores - centroids.loc[tier], axis=1)
            for tier in tiers.TIERS
        }
    )
    assert centroids.sum(axis=1)[list(tiers.TIERS)].is_monotonic_decreasing
    assert pdf.distance.tolist() == pytest.approx(
        [distances.at[agent, tier] for agent, tier in pdf.tier.items()]
    )
    assert (distances.idxmin(axis=1) == pdf.tier).mean() >= 0.99
    tertiles = np.array_split(
        z_scores.to_numpy()[pdf.sort_values(["adherence", "agent_id"]).index], 3
    )
    assert (pdf.distance**2).sum() <= sum(
        ((tertile - tertile.mean(axis=0)) ** 2).sum() for tertile in tertiles
    ) + 1e-9


def test_tiers_are_compact_and_independent_of_row_order(sample):
    scores_df = sample.performance_facts()
    tiers_df = tiers.agent_tiers(scores_df)
    assert_valid_tiers(tiers_df.toPandas())
    assert collect_sorted_tuples(tiers_df, "agent_id", "tier") == collect_sorted_tuples(
        tiers.agent_tiers(scores_df.repartition(5)), "agent_id", "tier"
    )


@pytest.mark.parametrize(
    "quiz_scores", [[], [70], [70, 70, 10], [70] * 20 + [71, 72], [0, 1] + [100] * 9]
)
def test_tiers_with_few_distinct_scores(spark, quiz_scores):
    rows = [
        {"employee_id": f"A{n}", "kc_quiz_score": score}
        for n, score in enumerate(quiz_scores)
    ]
    tiers_pdf = tiers.agent_tiers(
        performance.performance_facts(make_raw_df(spark, PERFORMANCE.name, *rows))
    ).toPandas()
    if len(set(quiz_scores)) < 3:
        assert tiers_pdf.tier.tolist() == ["mid"] * len(quiz_scores)
    else:
        assert_valid_tiers(tiers_pdf)


def test_contact_risk_ranks_holdout_without_label_leakage(sample, contacts, warehouse):
    surveys_df = sample.survey_facts()
    scored_pdf = dissatisfaction.contact_risk(
        contacts, surveys_df, warehouse, TRAIN_BEFORE
    ).toPandas()
    negative_counts = scored_pdf.surveys - scored_pdf.dsat_surveys
    risks = pd.concat(
        [
            scored_pdf.risk.repeat(scored_pdf.dsat_surveys),
            scored_pdf.risk.repeat(negative_counts),
        ]
    )
    labels = pd.Series(np.arange(len(risks)) < scored_pdf.dsat_surveys.sum())
    assert compute_roc_auc(risks.reset_index(drop=True), labels) > 0.65
    assert risks.mean() == pytest.approx(labels.mean(), abs=0.05)

    holdout_ids = scored_pdf.query("surveys > 0").interaction_id.str.upper().tolist()
    train_surveys_df = surveys_df.where(~F.upper("interaction_id").isin(holdout_ids))
    rescored_df = dissatisfaction.contact_risk(
        contacts, train_surveys_df, warehouse, TRAIN_BEFORE
    )
    assert dict(
        collect_sorted_tuples(rescored_df, "interaction_id", "risk")
    ) == pytest.approx(dict(zip(scored_pdf.interaction_id, scored_pdf.risk)))


def test_comment_risk_predicts_dissatisfaction_on_holdout(sample, warehouse):
    scored_df = dissatisfaction.comment_risk(
        sample.raw(SURVEY), warehouse, TRAIN_BEFORE
    )
    holdout_pdf = scored_df.where(
        "NOT is_training AND stated_dsat IS NOT NULL"
    ).toPandas()
    assert compute_roc_auc(holdout_pdf.dsat_probability, holdout_pdf.stated_dsat) > 0.75


def test_comment_risk_ignores_case_and_does_not_truncate_long_comments(
    spark, warehouse
):
    # These survey comments are synthetic.
    labelled = [("awful", "yes"), ("lovely", "no")] * 5
    unlabelled = [
        (comment, None)
        for comment in ("AWFUL ", "filler " * 9000 + "awful", "lovely", "🙃", "--")
    ]
    rows = [
        {"survey_id": f"S{n:02}", "verbatim_comment": comment, "dsat_flag": flag}
        for n, (comment, flag) in enumerate(unlabelled + labelled)
    ]
    scored_df = dissatisfaction.comment_risk(
        make_raw_df(spark, SURVEY.name, *rows), warehouse, TRAIN_BEFORE
    )
    uppercase, long_text, satisfied, emoji, punctuation, lowercase, *_ = values(
        scored_df.orderBy("survey_id"), "dsat_probability"
    )
    assert uppercase == long_text == lowercase > emoji == punctuation > satisfied


@pytest.mark.parametrize("flag", ["yes", None])
def test_comment_risk_is_constant_with_fewer_than_two_classes(spark, warehouse, flag):
    rows = [
        {"survey_id": comment, "verbatim_comment": comment, "dsat_flag": flag}
        for comment in ("bad", "good")
    ]
    scored_df = dissatisfaction.comment_risk(
        make_raw_df(spark, SURVEY.name, *rows), warehouse, TRAIN_BEFORE
    )
    first, second = values(scored_df, "dsat_probability")
    assert 0 < first == second < 1


def test_forecast_beats_baseline_without_data_leakage(contacts):
    pdf = forecast.forecast_volume(contacts, LAST_KNOWN_DAY).toPandas()
    assert len(pdf) == 28 * len(rules.CHANNEL.labels)
    assert (pdf.forecast - pdf.actual).abs().sum() < (
        pdf.baseline - pdf.actual
    ).abs().sum()
    history_only_forecast_df = forecast.forecast_volume(
        contacts.where(F.col("recorded_date") <= str(LAST_KNOWN_DAY)), LAST_KNOWN_DAY
    )
    assert sorted(values(history_only_forecast_df, "forecast")) == pytest.approx(
        sorted(pdf.forecast)
    )


@pytest.mark.parametrize(
    "day", ["2026-04-02", "2026-03-20", "2024-01-01", "0001-01-01", "2026-04-03"]
)
def test_single_contact_forecast_is_bounded_and_zero_for_other_channels(spark, day):
    contact_df = interactions.contacts(
        make_raw_df(spark, INTERACTION.name, {"interaction_date": day})
    )
    pdf = forecast.forecast_volume(contact_df, LAST_KNOWN_DAY).toPandas()
    assert pdf.forecast.between(0, 1.5).all()
    assert (pdf.forecast[pdf.channel != "Call"] == 0).all()


def test_forecast_is_robust_to_single_day_spike(spark):
    days_ago = F.when(F.col("id") < 400, F.col("id")).otherwise(3).cast("int")
    date_col = F.date_sub(F.lit(str(LAST_KNOWN_DAY)).cast("date"), days_ago).alias(
        "recorded_date"
    )
    spike_df = spark.range(1_000_000).select(date_col, F.lit("Call").alias("channel"))
    assert (
        forecast.forecast_volume(spike_df, LAST_KNOWN_DAY)
        .toPandas()
        .forecast.between(0, 5)
        .all()
    )


def test_forecast_uses_old_history_but_ignores_outlier_year(spark):
    def make_calls(start_date: str, days: int, per_day: int):
        date_col = F.date_add(
            F.lit(start_date).cast("date"), (F.col("id") % days).cast("int")
        ).alias("recorded_date")
        return spark.range(days * per_day).select(
            date_col, F.lit("Call").alias("channel")
        )

    def sum_forecast(contacts_df) -> float:
        return sum(
            values(forecast.forecast_volume(contacts_df, LAST_KNOWN_DAY), "forecast")
        )

    recent_df = make_calls("2024-01-01", 823, 20)
    assert sum_forecast(
        recent_df.union(make_calls("0001-01-01", 1, 1))
    ) == pytest.approx(28 * 20, rel=0.01)
    assert (
        sum_forecast(recent_df.union(make_calls("2019-01-01", 365, 10)))
        > 1.05 * 28 * 20
    )


def test_themes_are_extracted_from_dissatisfied_comments(spark):
    # These survey comments are synthetic.
    comments = [("The line dropped again (payroll). The LINE DROPPED!", "yes")] * 12
    comments += [("So, my line dropped. Wrong advice (payroll)", "yes")] * 8 + [
        ("Lovely help (payroll).", "no")
    ] * 60
    rows = [
        {"survey_id": f"S{n}", "verbatim_comment": comment, "dsat_flag": flag}
        for n, (comment, flag) in enumerate(
            [*comments, ("😠", "yes"), (None, "yes"), ("a rare gripe", "yes")]
        )
    ]
    themes_df = themes.complaint_themes(
        surveys.clean_values(make_raw_df(spark, SURVEY.name, *rows))
    )
    assert collect_sorted_tuples(
        themes_df, "theme", "month", "manager_name", "mentions", "dissatisfied_comments"
    ) == [
        ("line dropped", "2025-03", "Mia Wren", 20, 22),
        ("wrong advice", "2025-03", "Mia Wren", 8, 22),
    ]
