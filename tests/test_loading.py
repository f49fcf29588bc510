"""Tests that CSV loads map columns by header and preserve the existing table on failure. All files are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted_tuples, values
from tidydesk.jobs.loading import load_tables
from tidydesk.plans.dataset import Dataset
from tidydesk.schemas import SCHEDULE, SchemaError
from tidydesk.session import default_settings
from tidydesk.sources.catalog import publish
from tidydesk.sources.csv_files import read_by_header, read_csv
from tidydesk.sources.warehouse import Warehouse

TABLE = f"by_header.{SCHEDULE.name}"


@pytest.fixture
def load(spark, tmp_path_factory, tmp_path):
    def load_files(files: dict[str, str]) -> None:
        delivery_dir = tmp_path_factory.mktemp("delivery")
        for name, text in files.items():
            (delivery_dir / name).write_bytes(
                gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
            )
        load_tables(
            spark, {SCHEDULE.name: str(delivery_dir)}, "by_header", str(tmp_path)
        )

    return load_files


def test_load_maps_columns_by_file_header_and_quarantines_malformed_records(
    spark, load
):
    load(
        {
            "a [1].csv": "\N{BYTE ORDER MARK}Manager Name,team_name, DATE ,Adherence %\r\n"
            '"Wren,\nMia",Alpha,soon,90\r\n',
            "b.csv.gz": "team_name,note,adherence_pct\nBeta,fine,80\nshort\nGamma,x,many\nDelta,x,1,extra\n",
            "empty.csv": "",
        }
    )
    columns = ["team_name", "manager_name", "schedule_date", "adherence_pct"]
    assert collect_sorted_tuples(spark.table(TABLE), *columns) == [
        ("Alpha", "Wren,\nMia", "soon", 90),
        ("Beta", None, None, 80),
    ]
    assert sorted(values(spark.table(f"{TABLE}_malformed"), "record")) == [
        "Delta,x,1,extra",
        "Gamma,x,many",
        "short",
    ]
    assert collect_sorted_tuples(
        spark.table(f"{TABLE}_headers").select(
            F.size("missing_columns"), "unknown_columns"
        )
    ) == [(5, []), (7, ["note"])]


def test_rejected_or_failed_load_preserves_existing_table(spark, load, tmp_path):
    load({"good.csv": "team_name\nAlpha\n"})
    for invalid_csv in ("date,schedule_date\n1,2\n", "colour\nred\n", ""):
        with pytest.raises(SchemaError):
            load({"bad.csv": invalid_csv})
    failing_df = make_df(spark, "team_name string", ["Beta"]).filter(
        F.raise_error(F.col("team_name")).isNull()
    )
    with pytest.raises(Exception, match="Beta"):
        publish(failing_df, Warehouse(spark, str(tmp_path)), "by_header", SCHEDULE.name)
    for stored_df in (spark.table(TABLE), Dataset(spark, str(tmp_path)).raw(SCHEDULE)):
        assert values(stored_df, "team_name") == ["Alpha"]


def test_splittable_file_is_read_into_multiple_partitions(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text(
        "agents_present,team_name\n"
        + "".join(f"{count},Alpha\n" for count in range(5_000))
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        df = read_by_header(
            spark,
            [str(path)],
            ["agents_present", "team_name"],
            SCHEDULE.raw,
            splittable=True,
        )
        rows = df.select("agents_present", F.spark_partition_id()).collect()
    assert (
        sorted(count for count, _ in rows) == list(range(5_000))
        and len({partition_id for _, partition_id in rows}) > 3
    )


def test_read_csv_with_schema_rejects_reordered_header(spark, tmp_path):
    (tmp_path / "in.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(
            spark, str(tmp_path / "in.csv"), make_df(spark, "a int, b int", []).schema
        ).collect()
