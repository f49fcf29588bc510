"""Boundary tests for time-based analyses, with contacts exactly at a threshold or spanning time buckets."""

from datetime import datetime, timedelta
from math import exp

import pytest
from pyspark.sql import functions as F

from tests.support import make_raw_df, collect_sorted_tuples
from tidydesk.analysis import customers, demand, staffing
from tidydesk.plans.interactions import contacts
from tidydesk.schemas import INTERACTION

MIDNIGHT = datetime(2025, 3, 4)


def make_contacts_at(spark, *starts: tuple[timedelta, dict]):
    """Build one contact per (offset from midnight, column overrides) pair."""
    rows = [
        {
            "interaction_id": f"C{n:03}",
            "interaction_date": f"{MIDNIGHT + offset:%Y-%m-%d}",
            "interaction_time": f"{MIDNIGHT + offset:%H:%M:%S}",
            **overrides,
        }
        for n, (offset, overrides) in enumerate(starts)
    ]
    return contacts(make_raw_df(spark, INTERACTION.name, *rows))


def test_repeat_window_is_seven_days_inclusive_across_bucket_boundaries(spark):
    starts = [
        (
            timedelta(days=day) + delay,
            {
                "person_id": 100 * seconds_late + day,
                "team_name": f"Late {seconds_late}",
            },
        )
        for day in range(30)
        for seconds_late in (0, 1)
        for delay in (
            timedelta(0),
            timedelta(0),
            timedelta(days=7, seconds=seconds_late),
        )
    ]
    teams = customers.first_contact_resolution(
        make_contacts_at(spark, *starts)
    ).groupBy("team_name")
    assert collect_sorted_tuples(teams.sum("contacts", "repeated")) == [
        ("Late 0", 90, 60),
        ("Late 1", 90, 0),
    ]


def test_episode_spans_multiple_buckets_and_counts_distinct_agents(spark):
    first_episode = [
        (timedelta(hours=72 * n), {"agent_id": f"A{n % 3}"}) for n in range(20)
    ]
    contact_after_gap = (
        timedelta(hours=72 * 20, seconds=1),
        {"call_disposition": "escalated", "handle_time_seconds": 0},
    )
    episodes = customers.contact_episodes(
        make_contacts_at(spark, *first_episode, contact_after_gap)
    )
    assert collect_sorted_tuples(
        episodes, "contacts", "agents", "handle_seconds", "last_disposition"
    ) == [
        (1, 1, None, "Escalated"),
        (20, 3, 6000, "Resolved"),
    ]


def test_peak_concurrency_spans_midnight_with_centisecond_precision(spark):
    starts = [
        (timedelta(days=-2), {"handle_time_seconds": 3 * 86400}),
        (timedelta(hours=9), {"handle_time_seconds": 60}),
        (timedelta(hours=9, seconds=60), {"handle_time_seconds": 60.01}),
        (timedelta(hours=9, seconds=120), {}),
    ]
    peaks = demand.peak_concurrency(make_contacts_at(spark, *starts))
    assert collect_sorted_tuples(peaks, "contacts", "peak_open", "peak_time") == [
        (1, 1, "00:00:00"),
        (3, 3, "09:02:00"),
    ]


@pytest.mark.parametrize("arrivals", [1, 200, 90_000])
def test_staffing_matches_reference_erlang_c(spark, arrivals):
    contact_df = make_contacts_at(spark, (timedelta(0), {"handle_time_seconds": 160}))
    actual = staffing.staffing_requirement(
        contact_df.withColumn("copy", F.explode(F.array_repeat(F.lit(0), arrivals)))
    ).first()

    load = arrivals * 180 / 3600
    agents = 0
    erlang_b = 1.0
    service_level = 0.0
    while service_level < 0.8:
        agents += 1
        erlang_b = load * erlang_b / (agents + load * erlang_b)
        if agents > load:
            service_level = 1 - erlang_b / (1 - load / agents * (1 - erlang_b)) * exp(
                (load - agents) * 20 / 180
            )
    assert (
        actual.load,
        actual.agents_needed,
        actual.service_level_pct,
    ) == pytest.approx((load, agents, 100 * service_level))
    assert arrivals != 200 or agents == 14
