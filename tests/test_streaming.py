"""Tests that streaming output is independent of batching and arrival order. The query restarts for each batch."""

import uuid
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    make_df,
    make_raw_df,
    make_raw_row,
    collect_sorted_tuples,
)
from tidydesk.plans.interactions import clean_interactions
from tidydesk.schemas import FEED, INTERACTION, SURVEY
from tidydesk.streaming import jobs
from tidydesk.streaming.tables import UpsertTable


@pytest.fixture
def arrive(warehouse, tmp_path):
    def ingest_batch(job: jobs.StreamJob, overrides_by_table: dict[str, list[dict]]):
        for table in job.inputs:
            landing_dir = tmp_path / "landing" / table
            landing_dir.mkdir(parents=True, exist_ok=True)
            rows = [
                make_raw_row(table, **overrides)
                for overrides in overrides_by_table.get(table, [])
            ]
            pq.write_table(
                make_arrow_table(table, rows),
                landing_dir / f"{uuid.uuid4().hex}.parquet",
            )
        job.start(str(tmp_path / "landing"), warehouse).awaitTermination()
        return job.table(warehouse).read()

    return ingest_batch


def test_late_duplicate_is_dropped_but_late_new_survey_is_kept(
    spark, warehouse, arrive
):
    warehouse.write(
        INTERACTION.clean_name,
        clean_interactions(make_raw_df(spark, INTERACTION.name, {})),
    )
    arrive(
        jobs.CLEAN_SURVEYS,
        {SURVEY.name: [{}, {}, {"survey_id": "skipped", "csat_score": 0}]},
    )
    late_survey = {"survey_id": " s1", "survey_date": "2024-01-01", "agent_name": None}
    assert collect_sorted_tuples(
        arrive(jobs.CLEAN_SURVEYS, {SURVEY.name: [{}, late_survey]}),
        "survey_id",
        "agent_name",
    ) == [
        (" s1", "Nora Diaz"),
        ("S1", "Nora diaz"),
    ]


def test_late_row_updates_kpis_for_its_event_date(arrive):
    on_time_rows = [
        *[{}] * 19,
        {"call_disposition": "abandoned"},
        {"interaction_date": "2026-04-30"},
    ]
    cols = ("recorded_date", "interactions", "abandoned", "abandonment_alert")
    assert collect_sorted_tuples(
        arrive(jobs.DAILY_KPIS, {INTERACTION.name: on_time_rows}), *cols
    )[0] == (date(2025, 3, 4), 20, 1, False)
    late_rows = [{"call_disposition": "abandoned"}, {"interaction_date": "soon"}]
    assert collect_sorted_tuples(
        arrive(jobs.DAILY_KPIS, {INTERACTION.name: late_rows}), *cols
    ) == [
        (date(2025, 3, 4), 21, 2, True),
        (date(2026, 4, 30), 1, 0, False),
    ]


def test_alerts_are_emitted_once_regardless_of_arrival_order(arrive):
    def make_low_score_survey(
        survey_id: str, survey_date: str, interaction_id: str
    ) -> dict:
        return {
            "survey_id": survey_id,
            "survey_date": survey_date,
            "interaction_id": interaction_id,
            "csat_score": 2,
        }

    pending_survey = make_low_score_survey("waiting", "2025-03-04", " c2")
    arrive(
        jobs.LOW_SCORE_ALERTS,
        {INTERACTION.name: [{}], SURVEY.name: [pending_survey, {}]},
    )
    surveys = [pending_survey, make_low_score_survey("day 30", "2025-04-03", "C1")]
    surveys += [
        make_low_score_survey("day 31", "2025-04-04", "C1"),
        make_low_score_survey("early", "2025-03-03", "C1"),
    ]
    alerts_df = arrive(
        jobs.LOW_SCORE_ALERTS,
        {INTERACTION.name: [{}, {"interaction_id": "C2"}], SURVEY.name: surveys},
    )
    assert collect_sorted_tuples(alerts_df, "survey_id", "agent_id", "lag_days") == [
        ("day 30", "a1", 30),
        ("waiting", "a1", 0),
    ]


def test_replaying_written_but_uncommitted_batch_is_idempotent(arrive, monkeypatch):
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, updates_df, batch_id):
        original_upsert(table, updates_df, batch_id)
        raise RuntimeError("stopped on purpose")

    arrive(jobs.FEED_QUALITY, {FEED: [{}]})
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        arrive(
            jobs.FEED_QUALITY,
            {FEED: [{"interaction_date": "2025-03-02", "hold_time_seconds": -1}]},
        )
    quality_df = arrive(
        jobs.FEED_QUALITY, {FEED: [{"interaction_date": "soon", "agent_id": None}]}
    )
    assert collect_sorted_tuples(quality_df) == [(date(2025, 3, 10), 3, 1, 1, 1, 1, 8)]


def test_latest_version_is_kept_when_rows_arrive_out_of_order(arrive):
    arrive(
        jobs.LATEST_VERSIONS,
        {FEED: [{"delivery_id": 2, "handle_time_seconds": None}, {"delivery_id": 1}]},
    )
    oldest_version = {
        "delivery_id": 3,
        "received_at": datetime(2025, 3, 5),
        "interaction_id": "c1 ",
        "call_disposition": "?",
    }
    assert collect_sorted_tuples(
        arrive(jobs.LATEST_VERSIONS, {FEED: [oldest_version]})
    ) == [
        (
            "c1",
            3,
            datetime(2025, 3, 5),
            datetime(2025, 3, 10),
            2,
            "Resolved",
            None,
            True,
        )
    ]


def test_compaction_keeps_latest_row_per_key(spark, warehouse):
    table = UpsertTable(warehouse, "t", ["k"], compact_after=2)
    for batch_id, updates in enumerate(
        [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)]]
    ):
        table.upsert(make_df(spark, "k string, x int", updates), batch_id)
    assert collect_sorted_tuples(table.read()) == [("a", 2), ("b", 4), ("c", 3)]
    assert len(warehouse.loads("t")) == 1
