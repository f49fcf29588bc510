"""Tests for publishing: league tables, the dashboard star schema and the SQL database run."""

import csv
import os
import re
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    make_raw_row,
    collect_sorted_tuples,
    write_dataset,
)
from tidydesk.jobs.publishing import publish_league_tables
from tidydesk.operators.joins import join_in_buckets
from tidydesk.plans.dataset import Dataset

SPECIAL_CHARS_TEAM = 'É, "Two"\nLines'


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    teams = [("Team Alpha", 90.0), (SPECIAL_CHARS_TEAM, 95.0), (None, 90.0)]
    tables = {
        "interaction": [
            make_raw_row("interaction"),
            make_raw_row(
                "interaction",
                interaction_id="C2",
                agent_id=" a0",
                interaction_date="soon",
            ),
        ],
        "performance": [
            make_raw_row("performance"),
            make_raw_row("performance", team_name="new team", report_month="2026-01"),
        ],
        "survey_report": [
            make_raw_row(
                "survey_report", agent_id="a1 ", verbatim_comment="🙂" * 40_000
            )
        ],
        "schedule_adherence": [
            make_raw_row("schedule_adherence", team_name=team, adherence_pct=adherence)
            for team, adherence in teams
        ],
    }
    return Dataset(spark, write_dataset(tmp_path_factory.mktemp("raw"), tables))


@pytest.mark.parametrize("count", [0, 3_000])
def test_bucketed_join_preserves_rows_with_hot_null_and_unmatched_keys(spark, count):
    fact_df = spark.range(count).selectExpr(
        "string(if(id % 2 = 0, 7, nullif(id div 4, 5))) AS member", "id div 8 AS fact"
    )
    lookup_df = spark.range(500).selectExpr(
        "string(nullif(id, 9)) AS member", "-id AS member_key"
    )
    tables_before = spark.catalog.listTables()
    assert_same_rows(
        collect_sorted_tuples(join_in_buckets(fact_df, lookup_df, "member")),
        collect_sorted_tuples(fact_df.join(lookup_df, "member", "left")),
    )
    assert spark.catalog.listTables() == tables_before
