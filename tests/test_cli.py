"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    make_raw_row,
    collect_sorted_tuples,
    values,
    write_dataset,
)
from tidydesk.catalogue import QUERIES
from tidydesk.cli import main
from tidydesk.schemas import FEED, INTERACTION
from tidydesk.streaming.jobs import FEED_QUALITY


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_run_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["run", "no_such_query", "--data", "anywhere"])


def test_csv_to_corrected_report_end_to_end(warehouse, tmp_path, capsys):
    record = make_raw_row("interaction")
    (tmp_path / "in.csv").write_text(
        f"{','.join(record)}\n{','.join(map(str, record.values()))}\n"
    )
    raw_dir = str(tmp_path / "raw")
    warehouse_args = ["--warehouse", warehouse.root]
    feed_dir = write_dataset(
        tmp_path / "feed", {FEED: [make_raw_row(FEED, interaction_id="C2")]}
    )

    main(
        [
            "load",
            "--data",
            raw_dir,
            "--table",
            INTERACTION.name,
            str(tmp_path / "in.csv"),
        ]
    )
    main(
        [
            "clean-in-batches",
            "--data",
            raw_dir,
            *warehouse_args,
            "--run-id",
            "first",
            "--batches",
            "2",
        ]
    )
    main(["correct", "--data", feed_dir, *warehouse_args, "--compact"])
    main(["run", "monthly_interactions", "--data", warehouse.root, *warehouse_args])

    assert "2025-03" in capsys.readouterr().out
    assert collect_sorted_tuples(
        warehouse.read("results/monthly_interactions"), "month", "total_interactions"
    ) == [("2025-03", 2)]


def test_stream_ingests_available_files(warehouse, tmp_path):
    (tmp_path / FEED).mkdir()
    pq.write_table(
        make_arrow_table(FEED, [make_raw_row(FEED)]), tmp_path / FEED / "first.parquet"
    )
    main(
        [
            "stream",
            "feed_quality",
            "--landing",
            str(tmp_path),
            "--warehouse",
            warehouse.root,
        ]
    )
    assert values(FEED_QUALITY.table(warehouse).read(), "deliveries") == [1]
