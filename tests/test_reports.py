"""Tests for report logic that no SQL query covers: imputed values, thresholds and validation failures."""

import pytest
from pyspark.sql import functions as F

from tests.support import make_raw_row, collect_sorted_tuples, write_dataset
from tidydesk.exploration import prepare, profiles
from tidydesk.plans.dataset import Dataset, Tables
from tidydesk.plans.schedule import clean_schedule, with_staffing_ratios
from tidydesk.quality.validation import validate_clean
from tidydesk.reports import staff
from tidydesk.schemas import TABLES
from tidydesk.sources.scratch import checkpoint_table


@pytest.fixture(scope="module")
def clean(spark, awkward_dir) -> Tables:
    data = Dataset(spark, awkward_dir)
    return Tables(
        *map(
            checkpoint_table,
            (data.interactions(), data.performance(), data.surveys(), data.schedule()),
        )
    )


def test_averages_include_imputed_values(clean):
    scores_pdf = clean.performance.toPandas()
    expected = (
        scores_pdf.kc_quiz_score.astype(float)
        .groupby(scores_pdf.report_month)
        .mean()
        .to_dict()
    )
    actual = dict(
        collect_sorted_tuples(
            staff.monthly_performance(clean.performance), "month", "avg_kc"
        )
    )
    assert actual == pytest.approx(expected, abs=0.00501)


def test_profile_statistics_include_imputed_values(clean):
    profile_df = profiles.explore_schedule(prepare.prepare_schedule(clean.schedule))
    actual = dict(
        collect_sorted_tuples(
            profile_df.where("column_name = 'shrinkage_pct'"), "statistic", "value"
        )
    )
    shrinkage = clean.schedule.toPandas().shrinkage_pct.astype(float)
    expected = [len(shrinkage), shrinkage.median(), shrinkage.std()]
    assert [actual["count"], actual["median"], actual["std"]] == pytest.approx(
        expected, abs=0.00501
    )


def test_validation_detects_invalid_values_injected_after_cleaning(spark, tmp_path):
    data = Dataset(
        spark,
        write_dataset(
            tmp_path, {table.name: [make_raw_row(table.name)] for table in TABLES}
        ),
    )
    null_string = F.lit(None).cast("string")
    invalid_tables = Tables(
        data.interactions().withColumns(
            {"shift": F.lit("Noon"), "wrap_time_seconds": F.lit(-1)}
        ),
        data.performance().withColumn("kc_quiz_score", F.lit(101)),
        data.surveys().withColumn("agent_name", null_string),
        data.schedule().withColumn("team_name", null_string),
    )
    failed_checks_df = validate_clean(invalid_tables).where(
        "NOT passed AND check_name != 'missing_months'"
    )
    assert collect_sorted_tuples(
        failed_checks_df, "table_name", "check_name", "violations"
    ) == [
        ("interaction", "negative_durations", 1),
        ("interaction", "unknown_labels", 1),
        ("performance", "score_range", 1),
        ("schedule_adherence", "missing_values", 1),
        ("survey_report", "missing_values", 1),
    ]


def test_validate_imputed_rejects_column_with_nulls(clean):
    with pytest.raises(ValueError, match="total_callbacks"):
        prepare.validate_imputed(clean.performance, ["total_callbacks"])
    prepare.validate_imputed(
        prepare.prepare_performance(clean.performance), ["total_callbacks"]
    )
