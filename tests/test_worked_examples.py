"""End-to-end query tests on small boundary-case datasets, with hand-calculated expected results."""

from datetime import date

import pytest

from tests.support import make_raw_row, collect_sorted_tuples, write_dataset
from tidydesk.catalogue import QUERIES


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on tables built from overrides of the default valid row. IDs are sequential unless overridden."""

    def run_query(name: str, **overrides_by_table: list[dict]):
        id_specs = {
            "interaction": ("interaction_id", "C"),
            "survey_report": ("survey_id", "S"),
        }

        def make_row_with_id(table: str, row_number: int, overrides: dict) -> dict:
            return make_raw_row(
                table,
                **(
                    {id_specs[table][0]: f"{id_specs[table][1]}{row_number}"}
                    | overrides
                    if table in id_specs
                    else overrides
                ),
            )

        rows_by_table = {
            table: [
                make_row_with_id(table, *entry) for entry in enumerate(overrides, 1)
            ]
            for table, overrides in overrides_by_table.items()
        }
        return QUERIES[name](spark, write_dataset(tmp_path / name, rows_by_table))

    return run_query


def make_row_overrides(column: str, *values, **shared_overrides) -> list[dict]:
    return [{column: value, **shared_overrides} for value in values]


def test_orphan_survey_is_relinked_at_seven_days_but_not_eight(run):
    surveys = make_row_overrides(
        "survey_date", "2025-03-11", "2025-03-12", "2025-03-03", interaction_id="lost"
    )
    result_df = run(
        "relink_orphan_surveys",
        interaction=[{}, {"agent_id": "A2", "interaction_time": "11:00:00"}],
        survey_report=surveys,
    )
    assert collect_sorted_tuples(result_df) == [
        ("S1", 2, "C1", 7, True),
        ("S2", 0, None, None, None),
        ("S3", 0, None, None, None),
    ]


def test_link_status_uses_first_matching_rule(run):
    before_contact = {"survey_date": "2025-03-01"}
    other_agent = {**before_contact, "agent_id": "A2"}
    other_customer = {**other_agent, "employee_id": 5.0}
    surveys = [
        *make_row_overrides("interaction_id", "lost", "C2", **other_customer),
        other_customer,
        other_agent,
        before_contact,
        {"interaction_id": " c1"},
    ]
    result_df = run(
        "survey_link_check",
        interaction=[{}, {"agent_id": None}, {"interaction_id": "C1"}],
        survey_report=surveys,
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(result_df, "survey_id", "status", "lag_days")
    ] == [
        ("orphan", None),
        ("contact_dropped", None),
        ("other_customer", -3),
        ("other_agent", -3),
        ("before_contact", -3),
        ("ok", 1),
    ]


def test_rolling_window_includes_day_28_but_not_day_29(run):
    first_contact = {
        "interaction_date": "2025-03-01",
        "handle_time_seconds": 100.0,
        "call_disposition": "Escalated",
    }
    result_df = run(
        "rolling_team_kpis",
        interaction=[
            first_contact,
            *make_row_overrides("interaction_date", "2025-03-28", "2025-03-29"),
        ],
    )
    assert collect_sorted_tuples(result_df.drop("team_name", "interactions")) == [
        (date(2025, 3, 1), 1, 100, 0),
        (date(2025, 3, 28), 2, 200, 50),
        (date(2025, 3, 29), 2, 300, 100),
    ]


def test_rejoining_former_team_starts_new_validity_period(run):
    performance_rows = [
        *make_row_overrides("report_month", "2025-01", "2025-03", "2025-06"),
        {"report_month": "2025-04", "team_name": "beta"},
    ]
    assert collect_sorted_tuples(
        run("agent_team_history", performance=performance_rows),
        "valid_from",
        "valid_to",
        "team_name",
        "months_reported",
    ) == [
        (date(2025, 1, 1), date(2025, 4, 1), "Team Alpha", 2),
        (date(2025, 4, 1), date(2025, 6, 1), "Beta", 1),
        (date(2025, 6, 1), None, "Team Alpha", 1),
    ]


def test_missing_or_on_target_day_ends_low_adherence_streak(run):
    adherence_by_day = {1: 80.0, 2: 80.0, 4: 84.0, 5: 70.0, 6: 80.0, 7: 85.0, 8: 80.0}
    schedule_rows = [
        {"schedule_date": f"2025-03-0{day}", "adherence_pct": pct}
        for day, pct in adherence_by_day.items()
    ]
    assert collect_sorted_tuples(
        run("adherence_slumps", schedule_adherence=schedule_rows)
    ) == [("Team Alpha", date(2025, 3, 4), date(2025, 3, 6), 3, 78, 70)]


def test_coaching_list_selects_bottom_three_and_counts_all_below_benchmark(run):
    scores = {"e": 50.0, "d": 60.0, "c": 60.0, "b": 79.9, "a": 80.0}
    result_df = run(
        "coaching_list",
        performance=[
            {"employee_id": agent, "kc_quiz_score": score}
            for agent, score in scores.items()
        ],
    )
    assert collect_sorted_tuples(result_df, "priority", "agent_id", "agents_below") == [
        (1, "e", 4),
        (2, "c", 4),
        (3, "d", 4),
    ]


def test_handle_time_imputation_prefers_agent_median_to_overall_median(run):
    other_contacts = [
        {"agent_id": "A2", "handle_time_seconds": 900.0},
        {"agent_id": "A3", "handle_time_seconds": 0.0},
    ]
    result_df = run(
        "fill_agent_medians",
        interaction=[
            *make_row_overrides("handle_time_seconds", 100.0, 200.0, 9999.0),
            *other_contacts,
        ],
    )
    assert collect_sorted_tuples(
        result_df.filter("source != 'own'"),
        "interaction_id",
        "handle_seconds",
        "source",
    ) == [
        ("C3", 150, "agent"),
        ("C5", 200, "overall"),
    ]


def test_canonical_name_is_most_frequent_spelling(run):
    result_df = run(
        "canonical_agent_names",
        interaction=make_row_overrides("agent_first_name", "NORA", " nora", "Nroa"),
    )
    assert collect_sorted_tuples(
        result_df, "spelling", "row_count", "canonical_name", "edit_distance"
    ) == [
        ("Nora Diaz", 2, "Nora Diaz", 0),
        ("Nroa Diaz", 1, "Nora Diaz", 2),
    ]


def test_callback_counts_for_every_team_contacted_from_shared_line(run):
    callbacks_due = make_row_overrides("team_name", "A", "B", "C", callback_flag="yes")
    follow_ups = make_row_overrides(
        "interaction_date", "2025-03-06", team_name="A", callback_flag="yes"
    )
    late_follow_up = {"interaction_date": "2025-03-08", "interaction_time": "10:00:01"}
    result_df = run(
        "callback_follow_through",
        interaction=[*callbacks_due, *follow_ups, late_follow_up],
    )
    assert collect_sorted_tuples(result_df.drop("month")) == [
        ("A", 2, 1, 50, 48),
        ("B", 1, 1, 100, 48),
        ("C", 1, 1, 100, 48),
    ]


def test_reconciliation_avoids_join_fan_out(run):
    result_df = run(
        "agent_month_reconciliation",
        performance=make_row_overrides("aht_seconds", 500.0, 0.0),
        interaction=make_row_overrides("handle_time_seconds", 200.0, 300.0, 9999.0),
        survey_report=make_row_overrides("csat_score", 2.0, 5.0),
    )
    assert collect_sorted_tuples(result_df) == [
        ("a1", "2025-03", 2, 3, 2, 500, 250, 2, 100, 3.5)
    ]


def test_csat_by_hold_time_counts_surveys_not_contacts(run):
    surveys = [
        *make_row_overrides("csat_score", 6.0, 4.0),
        {"interaction_id": "C2", "csat_score": 2.0, "dsat_flag": "yes"},
    ]
    result_df = run(
        "csat_drivers",
        interaction=make_row_overrides("hold_time_seconds", 599.0, 600.0),
        survey_report=surveys,
    )
    assert collect_sorted_tuples(
        result_df.filter("factor = 'hold_minutes'").drop("factor")
    ) == [("10+", 1, 2, 100, 50), ("9", 2, 5, 0, 125)]


def test_staffing_covers_every_hour_with_arrivals(run):
    sentinel_contact = {"interaction_time": "11:00:00", "handle_time_seconds": 9999.0}
    contacts = [
        {},
        sentinel_contact,
        {
            "interaction_date": "2025-03-11",
            "channel": "chat",
            "handle_time_seconds": 80.0,
        },
    ]
    slot_keys = ["channel", "weekday", "hour"]
    profile_df = run("hourly_arrival_profile", interaction=contacts)
    assert collect_sorted_tuples(profile_df, *slot_keys, "avg_per_day") == [
        ("Call", 2, 10, 0.5),
        ("Call", 2, 11, 0.5),
        ("Chat", 2, 10, 0.5),
    ]
    result_df = run("staffing_requirement", interaction=contacts)
    assert collect_sorted_tuples(
        result_df, *slot_keys, "avg_work_seconds", "agents_needed", "work_is_estimated"
    ) == [
        ("Call", 2, 10, 320, 1, False),
        ("Call", 2, 11, 320, 1, True),
        ("Chat", 2, 10, 100, 1, False),
    ]


def test_agents_are_ranked_within_their_latest_team(run):
    previous_team_row = {
        "report_month": "2025-02",
        "team_name": "Beta",
        "aht_seconds": 300.0,
    }
    result_df = run(
        "agent_analysis",
        performance=[
            {},
            previous_team_row,
            {"employee_id": "A2", "aht_seconds": 200.0},
        ],
    )
    assert collect_sorted_tuples(
        result_df, "employee_id", "team_name", "measured_aht", "team_aht", "team_rank"
    ) == [
        ("a1", "Team Alpha", 400, 300, 2),
        ("a2", "Team Alpha", 200, 300, 1),
    ]


def test_extreme_counts_do_not_raise_overflow_errors(run):
    schedule_rows = make_row_overrides(
        "schedule_date",
        "2025-02-03",
        "2025-02-04",
        agents_scheduled=10.0,
        agents_present=9e18,
    )
    assert collect_sorted_tuples(
        run("team_schedule", schedule_adherence=schedule_rows),
        "measured_agents_present",
    ) == [(9e18,)]
    workforce_df = run("workforce_analysis", schedule_adherence=schedule_rows)
    assert collect_sorted_tuples(
        workforce_df, "days_missing", "agents_scheduled", "agents_present"
    ) == [(26, 20, None)]
    assert collect_sorted_tuples(
        run(
            "agent_performance",
            performance=make_row_overrides("total_callbacks", 9e18, 9e18),
        ),
        "total_callbacks",
    ) == [(None,)]


def test_correlation_requires_variance_in_both_variables(run):
    agents = {
        "A1": (60.0, 400.0),
        "A2": (70.0, 200.0),
        "A3": (80.0, 300.0),
        "A4": (None, 900.0),
    }
    result_df = run(
        "score_outcome_correlations",
        performance=[
            {"employee_id": agent, "kc_quiz_score": score}
            for agent, (score, _) in agents.items()
        ],
        interaction=[
            {"agent_id": agent, "handle_time_seconds": seconds}
            for agent, (_, seconds) in agents.items()
        ],
    )
    stats_by_pair = {row[:2]: row[2:] for row in collect_sorted_tuples(result_df)}
    assert len(stats_by_pair) == 25
    assert stats_by_pair["kc_quiz_score", "observed_aht"] == pytest.approx(
        (3, -0.5, -5)
    )
    assert stats_by_pair["kc_quiz_score", "resolution_rate"] == (3, None, None)
    assert stats_by_pair["comms_audit_score", "observed_aht"] == (4, None, None)
    assert stats_by_pair["kc_quiz_score", "avg_csat"] == (0, None, None)


def test_duplicate_team_day_does_not_double_count_contacts(run):
    contacts = [
        {"handle_time_seconds": 7200.0},
        {"interaction_id": "C1", "handle_time_seconds": 3600.0},
        {
            "handle_time_seconds": 9999.0,
            "call_disposition": "abandoned",
            "team_name": " TEAM ALPHA",
        },
        {"handle_time_seconds": 1800.0, "interaction_date": "2025-03-05"},
        {"interaction_date": "some day"},
    ]
    schedule_rows = [
        {},
        {"schedule_date": "03/04/2025", "agents_present": 3.0, "actual_hours": 8.0},
        {"schedule_date": "2025-03-06", "agents_present": None},
        {"schedule_date": "2025-03-07", "actual_hours": 0.0},
    ]
    assert collect_sorted_tuples(
        run("team_day_workload", interaction=contacts, schedule_adherence=schedule_rows)
    ) == [
        ("Team Alpha", date(2025, 3, 4), 2, 2, 1, 2, 40, 5),
        ("Team Alpha", date(2025, 3, 5), 0, 1, 0, 0.5, None, None),
        ("Team Alpha", date(2025, 3, 6), 1, 0, 0, 0, None, None),
        ("Team Alpha", date(2025, 3, 7), 1, 0, 0, 0, 0, None),
    ]


def test_strict_kpis_exclude_duplicates_sentinels_and_default_labels(run):
    contacts = [
        {},
        {"interaction_id": "C1", "handle_time_seconds": 101.0},
        {
            "handle_time_seconds": 9999.0,
            "callback_flag": "maybe",
            "call_disposition": " ",
        },
        {
            "handle_time_seconds": 0.0,
            "callback_flag": " Y",
            "call_disposition": "resolved",
        },
    ]
    surveys = make_row_overrides("dsat_flag", "YES", "no", None, "y")
    assert collect_sorted_tuples(
        run("placeholder_impact", interaction=contacts, survey_report=surveys)
    ) == [
        ("avg_handle", 2600, 300, 4, 1),
        ("callback_rate", 50, 50, 4, 2),
        ("dsat_rate", 25, 50, 4, 2),
        ("resolution_rate", 75, 100, 4, 2),
    ]
