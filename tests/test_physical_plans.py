"""Tests that physical plans scale to large tables: shuffle counts, column pruning and skew handling."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.catalogue import QUERIES
from tidydesk.functions.text import folded
from tidydesk.operators import ordering
from tidydesk.operators.joins import fill_from_lookup, with_group_stats
from tidydesk.plans.agents import agent_lookup, agent_lookup_from_raw
from tidydesk.plans.dataset import Dataset
from tidydesk.plans.surveys import fill_names, with_answer_counts
from tidydesk.reports.volume import interaction_cube
from tidydesk.session import default_settings
from tidydesk.streaming.plans import LOOKUP_SALT_BUCKETS


def get_physical_plan(df: DataFrame) -> str:
    with default_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(df: DataFrame) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return set(re.findall(r"(\w+):", ",".join(schemas)))


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_cleaning_shuffles_at_most_once(data):
    views = (
        "interaction_facts",
        "performance_facts",
        "interactions",
        "contacts",
        "survey_facts",
        "schedule",
    )
    assert [
        get_physical_plan(getattr(data, view)()).count("Exchange") for view in views
    ] == [0, 0, 1, 1, 1, 1]


@pytest.mark.parametrize("view", ["contacts", "survey_facts", "schedule"])
def test_partial_deduplication_runs_before_shuffle(data, view):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(getattr(data, view)()),
    )


def test_survey_join_does_not_reshuffle_contacts(spark, data, awkward_dir):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts_df = with_answer_counts(data.contacts(linked=True), data.survey_facts())
        link_check_df = QUERIES["survey_link_check"](spark, awkward_dir)
        # Expect one shuffle per table to deduplicate, plus one to repartition surveys by the join key.
        assert [
            get_physical_plan(joined_df).count("Exchange")
            for joined_df in (counts_df, link_check_df)
        ] == [3, 3]


def test_reports_prune_unused_columns(spark, data, awkward_dir):
    duration_cols = {"handle_time_seconds", "hold_time_seconds", "wrap_time_seconds"}
    monthly_df = QUERIES["monthly_interactions"](spark, awkward_dir)
    assert (
        get_scanned_columns(monthly_df)
        == {"agent_id", "person_id", "interaction_date"} | duration_cols
    )
    assert (
        "IsNotNull(agent_id)" in get_physical_plan(monthly_df).split("PushedFilters")[1]
    )
    assert "verbatim_comment" not in get_scanned_columns(
        QUERIES["customer_satisfaction"](spark, awkward_dir)
    )
    assert "team_name" not in get_scanned_columns(
        data.contacts(through="call_disposition")
    )


@pytest.mark.parametrize(
    "name",
    [
        "handle_time_outliers",
        "relink_orphan_surveys",
        "first_contact_resolution",
        "row_retention",
    ],
)
def test_no_cross_joins_and_no_python_workers(spark, awkward_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas",
        get_physical_plan(QUERIES[name](spark, awkward_dir)),
    )


@pytest.mark.parametrize("join", ["lookup", "group statistics"])
def test_skew_join_splits_hot_key_when_broadcast_is_unavailable(spark, join):
    session = spark.newSession()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in skew_conf.items():
        session.conf.set(key, value)
    id_hash = F.md5(F.col("id").cast("string"))
    skewed_df = session.range(30_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, "hot")
        .otherwise(F.substring(id_hash, 1, 2))
        .alias("agent_id"),
        *[
            id_hash.alias(name)
            for name in (
                "interaction_id",
                "copy_rank",
                "agent_name",
                "manager_name",
                "team_name",
            )
        ],
    )
    if join == "lookup":
        joined_df = fill_from_lookup(
            skewed_df,
            agent_lookup(skewed_df),
            "agent_id",
            "agent_id",
            {"team_name": "none"},
        )
    else:
        joined_df = with_group_stats(skewed_df, ["agent_id"], {"rows": F.count("*")})

    per_agent_df = joined_df.groupBy(folded("agent_id")).agg(
        F.count("*").alias("n"), *map(F.max, joined_df.columns)
    )
    assert sum(row.n for row in per_agent_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(per_agent_df)


def test_agent_lookup_shuffles_unaggregated_rows_only_by_id(data):
    agent_exchange, id_exchange = re.findall(
        r"Exchange.*\n.*",
        get_physical_plan(agent_lookup_from_raw(data.raw("interaction"))),
    )
    assert (
        "agent_id" in agent_exchange
        and "partial_min" in agent_exchange
        and "hashpartitioning(_key" in id_exchange
    )


def test_exploration_result_does_not_rescan_raw_table(spark, awkward_dir):
    assert awkward_dir not in get_physical_plan(
        QUERIES["explore_interactions"](spark, awkward_dir)
    )


def test_top_rows_are_limited_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(QUERIES["review_sample"](spark, awkward_dir)),
    )


def test_split_hot_groups_handles_many_hot_keys(spark, small_hot_groups):
    regular_df, hot_df = ordering._split_hot_groups(
        spark.range(120_050).select(F.expr("id div 100 AS k")), ["k"]
    )
    assert (regular_df.count(), hot_df.distinct().count()) == (50, 1_200)


def test_salted_name_lookup_spreads_hot_key_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    surveys_df = session.range(8_000).selectExpr(
        "string(id) AS survey_id",
        "'A' || (id div 7999) AS agent_id",
        "'' AS agent_name",
    )
    agents_df = session.range(2).selectExpr(
        "'a' || id AS agent_id", "'Nora Diaz' AS agent_name"
    )
    partition_counts = (
        fill_names(surveys_df, agents_df, LOOKUP_SALT_BUCKETS)
        .groupBy("agent_name", F.spark_partition_id())
        .count()
        .collect()
    )
    assert {name for name, *_ in partition_counts} == {"Nora Diaz"}
    assert (
        sum(n for *_, n in partition_counts) == 8_000
        and max(n for *_, n in partition_counts) < 2_400
    )


def test_cube_handles_many_dimension_combinations(spark):
    dimension_exprs = [
        f"string(id div {4**index} % 4) AS {name}"
        for index, name in enumerate(("country", "channel", "shift"))
    ]
    fact_exprs = [
        "date'2025-03-04' AS recorded_date",
        "string(id % 2) AS agent_id",
        "1.5 AS handle_time_seconds",
    ]
    cube_df = interaction_cube(
        spark.range(64).selectExpr(
            *dimension_exprs,
            *fact_exprs,
            "'Resolved' AS call_disposition",
            "'No' AS callback_flag",
        )
    )
    measures = {row[:4]: row[4:8] for row in cube_df.collect()}
    assert len(measures) == 2 * 5**3
    assert (
        measures["All", "All", "All", "All"],
        measures["2025-03", "3", "All", "0"],
    ) == ((64, 2, 64, 96), (4, 1, 4, 6))


def test_cube_counts_distinct_agents_without_expanding_per_agent_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    dimension_exprs = [
        "string(id div 1000) AS country",
        "'Call' AS channel",
        "'Night' AS shift",
        "'No' AS callback_flag",
    ]
    fact_exprs = [
        "date'2025-03-04' AS recorded_date",
        "1.5 AS handle_time_seconds",
        "'Resolved' AS call_disposition",
    ]
    agent_expr = "if(id < 2000, 'A' || id % 1500, NULL) AS agent_id"
    cube_df = interaction_cube(
        session.range(2_001).selectExpr(*dimension_exprs, *fact_exprs, agent_expr)
    )
    measures = {
        (row.country, row.interactions, row.agents) for row in cube_df.collect()
    }
    assert measures == {
        ("0", 1_000, 1_000),
        ("1", 1_000, 1_000),
        ("2", 1, 0),
        ("All", 2_001, 1_500),
    }

    plan_node = cube_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Expand":
        plan_node = plan_node.children().head()
    assert 0 < plan_node.metrics().apply("numOutputRows").value() < 2_001
