"""Tests that jobs write their expected outputs and are resumable and idempotent."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.support import make_raw_df, collect_sorted_tuples, values
from tidydesk.jobs import corrections, loading, maintenance, publishing, refresh
from tidydesk.jobs.batched_load import RowCountError, load_in_batches
from tidydesk.jobs.journal import CheckpointLog
from tidydesk.plans.dataset import Dataset
from tidydesk.plans.interactions import clean_interactions
from tidydesk.reports.queries import monthly_interactions, team_performance
from tidydesk.schemas import CSV_LINES, FEED, INTERACTION, SCHEDULE, TABLES
from tidydesk.sources.csv_files import export_csv, read_quoted_csv
from tidydesk.sources.warehouse import Warehouse


def list_part_files(directory: str) -> set[Path]:
    return {path for path in Path(directory).rglob("part-*")}


def make_delivery(delivery_id: int, day: int, **overrides) -> dict:
    return {
        "delivery_id": delivery_id,
        "received_at": datetime(2026, 4, day),
        **overrides,
    }


@pytest.fixture(scope="module")
def refreshed(spark, awkward_dir, tmp_path_factory) -> Warehouse:
    """Return a warehouse whose refresh was stopped after the interactions step and then resumed."""
    data = Dataset(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")))
    refresh.run_refresh(data, warehouse, "first", stop_after="interactions")
    assert warehouse.exists(INTERACTION.clean_name) and not warehouse.exists(
        SCHEDULE.clean_name
    )
    files_before_resume = list_part_files(warehouse.root)
    refresh.run_refresh(data, warehouse, "first")
    assert files_before_resume < list_part_files(warehouse.root)
    assert (
        list_part_files(f"{warehouse.root}/{INTERACTION.clean_name}")
        < files_before_resume
    )
    return warehouse


def test_refresh_writes_all_outputs(refreshed):
    expected = {
        "raw_audit": 75,
        "validation": 18,
        "kpi_summary": 25,
        "channel_split": 3,
    }
    assert {name: refreshed.read(name).count() for name in expected} == expected
    assert all(
        map(
            refreshed.exists,
            ["csat_by_channel", "csat_by_country", "team_performance", "team_schedule"],
        )
    )


def test_refresh_skips_completed_run(spark, awkward_dir, refreshed):
    files_before = list_part_files(refreshed.root)
    refresh.run_refresh(Dataset(spark, awkward_dir), refreshed, "first")
    assert list_part_files(refreshed.root) == files_before


@pytest.mark.parametrize("report", [monthly_interactions, team_performance])
def test_reports_match_between_warehouse_and_raw_tables(
    spark, awkward_dir, refreshed, report
):
    assert collect_sorted_tuples(
        report(spark, refreshed.root)
    ) == collect_sorted_tuples(report(spark, awkward_dir))


def test_dashboard_files_contain_final_rows(refreshed):
    exports = publishing.read_dashboard_files(refreshed)
    assert [len(df.columns) for df in exports] == [19, 14, 13, 11]
    assert exports.schedule.columns[-2:] == ["absenteeism_rate", "utilization_pct"]
    assert {month.day for month in values(exports.performance, "report_month")} == {1}
    surveys_df = refreshed.read("survey_clean").drop("recorded_date")
    assert collect_sorted_tuples(exports.surveys) == collect_sorted_tuples(
        surveys_df.replace("", None)
    )

    comments = [comment or "" for comment in values(surveys_df, "verbatim_comment")]
    totals_df = publishing.compute_export_totals(exports).filter(
        "column_name = 'verbatim_comment'"
    )
    expected = (
        "survey_final",
        "verbatim_comment",
        11,
        len(comments),
        comments.count(""),
        sum(map(len, comments)),
    )
    assert collect_sorted_tuples(totals_df) == [expected]


def test_new_run_invalidates_previous_checkpoints(warehouse):
    CheckpointLog(warehouse, "job", "monday").record("audit")
    assert CheckpointLog(warehouse, "job", "monday").finished == ["audit"]
    assert CheckpointLog(warehouse, "job", "tuesday").finished == []
    assert CheckpointLog(warehouse, "job", "monday").finished == []


def test_batched_load_recovers_from_failure_between_write_and_checkpoint(
    spark, awkward_dir, warehouse
):
    raw_df = Dataset(spark, awkward_dir).raw(INTERACTION)
    written_batches = []

    def fail_once_on_second_batch(batch: int) -> None:
        written_batches.append(batch)
        if written_batches == [1, 2]:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_in_batches(raw_df, warehouse, "run", 3, fail_once_on_second_batch)
    for _ in range(2):
        loaded_df = load_in_batches(
            raw_df, warehouse, "run", 3, fail_once_on_second_batch
        )
    assert written_batches == [1, 2, 2, 3]
    assert collect_sorted_tuples(loaded_df) == collect_sorted_tuples(
        clean_interactions(raw_df)
    )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("batches-*"))
    with pytest.raises(RowCountError):
        load_in_batches(raw_df.union(raw_df), warehouse, "run", 3)


def test_load_delivery_is_idempotent_and_quarantines_malformed_lines(
    spark, awkward_dir, tmp_path
):
    lines_df = Dataset(spark, awkward_dir).raw(CSV_LINES)
    totals = []
    for _ in range(2):
        loading.load_delivery(lines_df, "delivered", str(tmp_path))
        totals.append(
            collect_sorted_tuples(
                loading.compute_delivery_totals(spark, "delivered").drop("total_value")
            )
        )
    assert totals[0] == totals[1]
    reasons = values(spark.table("delivered.rejected_lines"), "reason")
    assert set(reasons) == {"bad_quotes", "field_count", "not_a_number"}
    assert values(
        spark.table("delivered.file_headers").filter("NOT as_declared"), "file_name"
    ) == ["bad_header.csv"]


def test_reloading_one_table_preserves_other_tables(spark, tmp_path):
    def load_table(table: str, **overrides) -> None:
        export_csv({table: make_raw_df(spark, table, overrides)}, str(tmp_path / "csv"))
        loading.load_tables(
            spark,
            {table: str(tmp_path / "csv" / table)},
            "reloaded",
            str(tmp_path / "raw"),
        )

    load_table("performance")
    load_table("interaction", agent_id="older")
    load_table("interaction", agent_id=" NA ")
    assert values(
        Dataset(spark, str(tmp_path / "raw")).raw(INTERACTION), "agent_id"
    ) == [" NA "]
    assert spark.table("reloaded.performance").count() == 1


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_stale_corrections_do_not_undo_newer_updates_or_deletes(
    spark, warehouse, order
):
    existing_rows = [
        {"interaction_id": row_id}
        for row_id in ("changed", "changed", "removed", "changed_2")
    ]
    warehouse.write(
        INTERACTION.clean_name,
        clean_interactions(make_raw_df(spark, INTERACTION.name, *existing_rows)),
    )
    older_batch = [
        make_delivery(9, 1, interaction_id="CHANGED"),
        make_delivery(8, 1, interaction_id="removed"),
    ]
    newer_batch = [
        make_delivery(2, 2, interaction_id=" Changed "),
        make_delivery(3, 2, interaction_id="removed", agent_id=None),
        make_delivery(4, 2, interaction_id="late"),
    ]
    for batch_index in order:
        corrections.apply_corrections(
            warehouse,
            make_raw_df(spark, FEED, *(older_batch, newer_batch)[batch_index]),
        )

    expected = [("Changed", 2), ("changed_2", None), ("late", 4)]
    assert (
        collect_sorted_tuples(
            corrections.read_corrected_interactions(warehouse),
            "interaction_id",
            "delivery_id",
        )
        == expected
    )
    corrections.compact_corrections(warehouse)
    assert (
        collect_sorted_tuples(
            corrections.read_corrected_interactions(warehouse),
            "interaction_id",
            "delivery_id",
        )
        == expected
    )
    assert Dataset(spark, warehouse.root).interactions().count() == 3


def test_date_correction_rewrites_only_old_and_new_month_partitions(spark, warehouse):
    raw_df = make_raw_df(
        spark,
        INTERACTION.name,
        {},
        {"interaction_id": "C2", "interaction_date": "2025-01-10"},
    )
    empty_df = make_raw_df(spark, FEED)
    updates_df = make_raw_df(
        spark, FEED, make_delivery(1, 1, interaction_date="2025-06-01")
    )
    table = corrections.MonthlyKpis(warehouse)
    table.build(raw_df, empty_df)
    january_files = list_part_files(f"{table.path}/month=2025-01")

    assert table.refresh(raw_df, empty_df, empty_df) == []
    assert table.refresh(raw_df, empty_df, updates_df) == ["2025-03", "2025-06"]
    assert list_part_files(f"{table.path}/month=2025-01") == january_files != set()
    assert collect_sorted_tuples(table.read()) == [
        ("2025-01", 1, 1, 1, 300, False),
        ("2025-03", 1, 0, 0, None, True),
        ("2025-06", 0, 1, 1, 300, True),
    ]


def test_monthly_refresh_is_incremental_and_idempotent(spark, warehouse):
    superseded_row = {"handle_time_seconds": 100.0}
    unchanged_row = {"interaction_id": "C2"}
    empty_df = make_raw_df(spark, FEED)
    updates_df = make_raw_df(
        spark, FEED, make_delivery(1, 1, handle_time_seconds=500.0)
    )
    table = corrections.MonthlyKpis(warehouse)
    table.build(
        make_raw_df(spark, INTERACTION.name, superseded_row, unchanged_row), empty_df
    )
    # Omit the unchanged row from the input so it can only contribute through the stored aggregates.
    for expected_months in (["2025-03"], []):
        assert (
            table.refresh(
                make_raw_df(spark, INTERACTION.name, superseded_row),
                empty_df,
                updates_df,
            )
            == expected_months
        )
        assert collect_sorted_tuples(table.read()) == [("2025-03", 2, 2, 2, 400, True)]


def test_reassign_manager_uses_exact_match_and_is_idempotent(spark, warehouse):
    names = ["Old Name", "old name", "New Name", "Old Name"]
    for table in TABLES:
        warehouse.write(
            table.clean_name,
            make_raw_df(spark, table.name, *[{"manager_name": name} for name in names]),
        )
    for expected_updates in (2, 0):
        counts_df = maintenance.reassign_manager(
            warehouse, "Old Name", "New Name"
        ).drop("table_name")
        assert collect_sorted_tuples(counts_df) == [(4, expected_updates, 0, 3, 2)] * 4
