"""Tests for the cleaning rules, using hand-computed expected values."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_raw_df,
    collect_sorted_tuples,
    values,
)
from tidydesk import rules
from tidydesk.operators.repair import update_columns
from tidydesk.plans import interactions, performance, schedule, surveys
from tidydesk.plans.agents import agent_lookup, agent_lookup_from_raw
from tidydesk.plans.dataset import Dataset
from tidydesk.plans.measures import measured
from tidydesk.schemas import INTERACTION, PERFORMANCE, SCHEDULE, SURVEY
from tidydesk.sql_statements import load_statement


@pytest.fixture(scope="module")
def agents(spark):
    other_agent = {
        "interaction_id": "C2",
        "agent_id": "A2",
        "agent_first_name": "Omar",
        "manager_name": "Lea BERG",
    }
    return agent_lookup(
        interactions.clean_interactions(
            make_raw_df(spark, INTERACTION.name, {}, other_agent)
        )
    )


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_duplicates_are_ranked_by_raw_handle_time(spark):
    duplicates = [
        {"handle_time_seconds": seconds, "hold_time_seconds": n}
        for n, seconds in enumerate([None, -300, 300])
    ]
    clean_df = interactions.clean_interactions(
        make_raw_df(spark, INTERACTION.name, *duplicates)
    )
    assert collect_sorted_tuples(
        clean_df, "interaction_id", "handle_time_seconds", "hold_time_seconds"
    ) == [
        ("C1", 300, 2),
        ("C1_2", None, 1),
        ("C1_3", None, 0),
    ]


def test_drops_rows_with_null_dates_and_imputes_unparseable_dates(spark):
    rows = [
        {"interaction_id": f"C{n}", "interaction_date": "soon"} for n in range(200)
    ] + [{"interaction_date": None}]
    clean_df = interactions.clean_interactions(
        make_raw_df(spark, INTERACTION.name, *rows)
    )
    dates = collect_sorted_tuples(clean_df, "recorded_date", "interaction_date")
    assert [recorded for recorded, _ in dates] == [None] * 200
    assert rules.FIRST_DAY <= dates[0][1] < date(2024, 3, 1)
    assert date(2026, 2, 1) < dates[-1][1] <= rules.LAST_IMPUTED_INTERACTION_DAY


@pytest.mark.parametrize(
    ("column", "cases"),
    [
        (
            "country",
            {
                "usa": "U.S.",
                "U.S.A": "Other",
                "CA": "Other",
                "can": "Canada",
                None: "Other",
            },
        ),
        (
            "handle_time_seconds",
            {0.0: 0, 9999.0: 9999, -1.0: None, 0.125: Decimal("0.13"), 1e9: None},
        ),
        (
            "call_disposition",
            {
                "FOLLOW-UP REQUIRED": "Appreciation",
                "voice mail": "Voicemail",
                None: "Follow-Up",
            },
        ),
        ("business_domain", {" Payroll ": "payroll", "": "IT Concern"}),
        ("team_name", {" TEAM BETA": "TEAM BETA", " ": "Team Eta"}),
    ],
)
def test_interaction_values_are_normalized(spark, column, cases):
    facts = interactions.interaction_facts(
        make_raw_df(spark, INTERACTION.name, *[{column: raw} for raw in cases])
    )
    assert values(facts, column) == list(cases.values())


@pytest.mark.parametrize(
    "through",
    ["interaction_date", "handle_time_seconds", "callback_flag", "business_domain"],
)
def test_projected_contacts_match_deduplicated_interactions(data, through):
    contacts = data.contacts(through)
    assert collect_sorted_tuples(contacts) == collect_sorted_tuples(
        data.interactions().filter("copy_rank = 1"), *contacts.columns
    )


def test_agent_lookup_uses_min_interaction_id_after_suffixing_duplicates(spark):
    rows = [
        {"agent_id": "A2", "handle_time_seconds": 900},
        {"agent_first_name": "suffixed"},
        {"interaction_id": "C10", "agent_first_name": "chosen"},
        {"interaction_id": "C2", "agent_first_name": "later"},
    ]
    raw_df = make_raw_df(spark, INTERACTION.name, *rows)
    lookup = agent_lookup_from_raw(raw_df)
    assert collect_sorted_tuples(lookup) == collect_sorted_tuples(
        agent_lookup(interactions.clean_interactions(raw_df))
    )
    assert collect_sorted_tuples(
        lookup, "agent_id", "source_interaction_id", "agent_name", "interactions"
    ) == [
        ("a1", "C10", "Chosen Diaz", 3),
        ("a2", "C1", "Nora Diaz", 1),
    ]


def test_caps_scores_and_imputes_negative_scores_from_team_range(spark, agents):
    rows = [
        {"team_name": "Team Gamma", "kc_quiz_score": score} for score in (105, -5, 0)
    ]
    clean_df = performance.clean_performance(
        make_raw_df(spark, PERFORMANCE.name, *rows), agents
    )
    zero, (imputed, filled_columns), capped = collect_sorted_tuples(
        clean_df, "kc_quiz_score", "filled_columns"
    )
    assert (zero, filled_columns, capped) == ((0, ""), "kc_quiz_score", (100, ""))
    assert 48 <= imputed <= 70


def test_imputation_range_uses_raw_team_instead_of_lookup_team(spark, agents):
    rows = [
        {"team_name": None, "aht_seconds": 9999, "total_callbacks": n}
        for n in range(60)
    ]
    clean_df = performance.clean_performance(
        make_raw_df(spark, PERFORMANCE.name, *rows), agents
    )
    imputed = collect_sorted_tuples(clean_df, "team_name", "aht_seconds")
    assert {team for team, _ in imputed} == {"Team Alpha"}
    assert 500 <= imputed[0][1] < 700 < imputed[-1][1] <= 1100


def test_clean_performance_fills_agent_names_and_removes_duplicates(spark, agents):
    rows = [
        {"agent_name": None},
        {"agent_name": " ", "employee_id": "unknown"},
        *[{"agent_name": ""}] * 2,
    ]
    clean_df = performance.clean_performance(
        make_raw_df(spark, PERFORMANCE.name, *rows), agents
    )
    assert sorted(values(clean_df, "agent_name")) == [
        "Alex Smith",
        "Nora Diaz",
        "Nora Diaz",
    ]


def test_drops_only_surveys_with_null_or_zero_scores(spark):
    rows = [
        {"survey_id": f"S{n}", "csat_score": score}
        for n, score in enumerate([None, 0, 7, -1])
    ]
    assert sorted(
        values(
            surveys.survey_facts(make_raw_df(spark, SURVEY.name, *rows)), "csat_score"
        )
    ) == [-1, 7]


def test_invalid_surveys_are_dropped_before_deduplication(spark):
    rows = [
        {"csat_score": None},
        {"survey_id": "s1"},
        {"survey_id": "s1 ", "csat_score": 1},
    ]
    raw_df = make_raw_df(spark, SURVEY.name, *rows)
    assert collect_sorted_tuples(
        surveys.survey_facts(raw_df), "survey_id", "csat_score"
    ) == [("s1", 5)]


def test_missing_survey_names_are_filled_from_agent_lookup(spark, agents):
    raw_df = make_raw_df(
        spark,
        SURVEY.name,
        {"agent_id": " a2", "agent_name": None, "manager_name": "", "country": "CA"},
    )
    clean_df = surveys.clean_surveys(raw_df, agents)
    assert collect_sorted_tuples(clean_df, "agent_name", "manager_name", "country") == [
        ("Omar Diaz", "Lea BERG", "Canada")
    ]


def test_schedule_deduplication_ignores_case_but_not_date_format(spark):
    rows = [
        {},
        {"team_name": "TEAM ALPHA"},
        {"schedule_date": "03/04/2025"},
        *[{"schedule_date": None}] * 3,
    ]
    clean_df = schedule.clean_schedule(make_raw_df(spark, SCHEDULE.name, *rows))
    dated_row = (date(2025, 3, 4), "Team alpha")
    assert collect_sorted_tuples(clean_df, "recorded_date", "team_name") == [
        (None, "Team alpha"),
        dated_row,
        dated_row,
    ]
    assert None not in values(clean_df, "schedule_date")


def test_only_adherence_is_capped(spark):
    clean_df = schedule.clean_schedule(
        make_raw_df(spark, SCHEDULE.name, {"adherence_pct": 120, "shrinkage_pct": 120})
    )
    assert collect_sorted_tuples(clean_df, "adherence_pct", "shrinkage_pct") == [
        (100, 120)
    ]


@pytest.mark.parametrize(
    ("view", "rows", "fills"),
    [
        ("performance", "performance_rows", rules.PERFORMANCE_FILLS),
        ("schedule", "schedule_rows", rules.SCHEDULE_FILLS),
    ],
)
def test_measured_values_are_only_capped_and_rounded(
    data, awkward_dir, view, rows, fills
):
    sql = f"SELECT team_name, {', '.join(fills)} FROM ({load_statement('plans', rows)})"
    assert_matches_sql(
        update_columns(getattr(data, view)(), measured, fills), awkward_dir, sql
    )


@pytest.mark.parametrize(
    ("table", "clean", "log"),
    [
        (PERFORMANCE, performance.performance_facts, performance.performance_fill_log),
        (SCHEDULE, schedule.clean_schedule, schedule.schedule_fill_log),
    ],
)
def test_fill_logs_match_imputed_values_regardless_of_row_order(
    data, table, clean, log
):
    raw_df = data.raw(table)
    rows = clean(raw_df.repartition(5, F.rand(1))).collect()
    imputed = Counter(
        (name, row[name])
        for row in rows
        for name in row.filled_columns.split(",")
        if name
    )
    log_entries = log(raw_df).collect()
    assert (
        Counter((entry.column_name, entry.filled_value) for entry in log_entries)
        == imputed
    )
    assert all(
        entry.range_low <= entry.filled_value <= entry.range_high
        for entry in log_entries
    )


def test_fill_log_records_reason_band_and_range(spark):
    raw_df = make_raw_df(
        spark,
        SCHEDULE.name,
        {"team_name": "delta force", "actual_hours": -1, "agents_scheduled": None},
    )
    assert_same_rows(
        collect_sorted_tuples(
            schedule.schedule_fill_log(raw_df),
            "column_name",
            "reason",
            "band",
            "range_low",
            "range_high",
        ),
        [
            ("actual_hours", "negative", "DELTA", Decimal("7.2"), Decimal("8.8")),
            ("agents_scheduled", "missing", "DELTA", 6, 10),
        ],
    )
