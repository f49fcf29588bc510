"""Tests that check the error bounds of sketches and samples against exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import run_sql, collect_sorted_tuples
from tidydesk.analysis import agents, demand, queries
from tidydesk.plans.dataset import Dataset
from tidydesk.sources.scratch import checkpoint_table
from tidydesk.sql_statements import load_statement


@pytest.fixture(scope="module")
def contacts(spark, awkward_dir):
    return checkpoint_table(Dataset(spark, awkward_dir).contacts())


@pytest.fixture(scope="module")
def dated(contacts):
    pdf = contacts.dropna(subset=["recorded_date"]).toPandas()
    return pdf.assign(
        month=pdf.recorded_date.astype(str).str[:7], agent_id=pdf.agent_id.str.lower()
    )


def test_approx_distinct_customers_within_tolerance(spark, samples):
    data_dir = str(samples / "sf0.1")
    exact = run_sql(
        data_dir, load_statement("analysis", "exact_distinct_customers")
    ).to_pandas()
    estimated = queries.approx_distinct_customers(spark, data_dir).toPandas()
    joined = exact.merge(
        estimated,
        on=["business_domain", "month", "interactions"],
        suffixes=("", "_estimate"),
    )
    assert len(joined) == len(exact) == len(estimated)
    assert (
        (joined.customers_estimate - joined.customers).abs()
        <= np.maximum(0.03 * joined.customers, 1)
    ).all()


def test_approx_handle_time_quantiles_within_rank_error(contacts, dated):
    pdf = dated.assign(seconds=dated.handle_time_seconds.astype(float)).query(
        "seconds > 0 and seconds != 9999"
    )
    estimates = demand.approx_handle_quantiles(contacts).collect()
    assert (
        len(estimates)
        == pdf.groupby(["channel", "month"]).ngroups + pdf.channel.nunique() + 1
    )
    for group in estimates:
        in_channel = (pdf.channel == group.channel) | (group.channel == "All")
        seconds = pdf.seconds[
            in_channel & ((pdf.month == group.month) | (group.month == "All"))
        ]
        assert group.n == len(seconds)
        for quantile, estimate in {
            0.5: group.p50,
            0.9: group.p90,
            0.99: group.p99,
        }.items():
            assert (seconds < estimate).sum() <= (quantile + 0.002) * group.n + 1
            assert (seconds <= estimate).sum() >= (quantile - 0.002) * group.n - 1


def test_review_sample_selects_up_to_three_distinct_contacts_per_group(contacts, dated):
    sample = agents.review_sample(contacts).toPandas()
    ids_by_group = dated.groupby(["agent_id", "month"]).interaction_id.agg(set)
    assert sample.weight.sum() == pytest.approx(len(dated))
    for key, group_sample in sample.groupby(["agent_id", "month"]):
        assert sorted(group_sample.pick) == [1, 2, 3][: len(ids_by_group[key])]
        assert len(set(group_sample.interaction_id) & ids_by_group[key]) == len(
            group_sample
        )
        assert set(group_sample.group_size) == {len(ids_by_group[key])}


def test_review_sample_is_deterministic_per_seed_and_unbiased(spark):
    contacts = spark.range(6000).select(
        F.col("id").cast("string").alias("interaction_id"),
        F.floor(F.col("id") / 10).cast("string").alias("agent_id"),
        F.lit("2025-03-04").cast("date").alias("recorded_date"),
    )
    sample = collect_sorted_tuples(agents.review_sample(contacts), "interaction_id")
    assert sample == collect_sorted_tuples(
        agents.review_sample(contacts.repartition(5)), "interaction_id"
    )
    assert sample != collect_sorted_tuples(
        agents.review_sample(contacts, seed=7), "interaction_id"
    )
    assert np.bincount(
        [int(interaction_id) % 10 for (interaction_id,) in sample]
    ) == pytest.approx([180] * 10, abs=45)
