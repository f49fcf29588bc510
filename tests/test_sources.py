"""Tests for source round trips and for failed writes leaving existing data unchanged."""

import csv
import os
from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_df, make_raw_df, collect_sorted_tuples, values
from tidydesk.schemas import SchemaError
from tidydesk.session import default_settings, run_concurrently
from tidydesk.sources import catalog, csv_files, scratch
from tidydesk.sources.filesystem import write_record
from tidydesk.sources.jdbc import SETTINGS_PREFIX, Database, read_jdbc, write_jdbc
from tidydesk.sources.parquet import read_raw

# Synthetic strings covering null, encoding, quoting and escaping edge cases.
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " padded ",
        "NA",
        "null",
        "#note",
        "\ufeffmarked",
        "é😀",
        "long " * 20_000,
    ],
    *[
        'a,"b"',
        '"',
        '""',
        ",",
        "line\nfeed",
        "carriage\rreturn",
        "both\r\nkinds",
        "\n",
        "nul\0byte",
    ],
    *["\\", "\\\\", r"\N", r"\n", r"\_", '\\"', 'ends in "\\'],
]


@pytest.fixture
def awkward_table(spark):
    rows = [
        (text, n, Decimal("-1.50"), date(2025, 3, 4), text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return make_df(
        spark,
        "first string, n bigint, x decimal(5,2), day date, last string",
        [*rows, (None,) * 5],
    )


def inject_failure(df):
    return df.withColumn(
        df.columns[0], F.raise_error("stopped on purpose").cast(df.dtypes[0][1])
    )


def test_quoted_csv_round_trip_preserves_values(spark, awkward_table, tmp_path):
    csv_files.export_quoted_csv(spark.range(5), str(tmp_path), "out")
    csv_files.export_quoted_csv(awkward_table, str(tmp_path), "out")
    loaded_df = csv_files.read_quoted_csv(
        spark, str(tmp_path / "out"), awkward_table.schema
    )
    assert collect_sorted_tuples(loaded_df) == collect_sorted_tuples(awkward_table)


def test_quoted_csv_output_format(spark, tmp_path):
    df = make_df(
        spark, "a string, b string, day date", [('x"\n', None, date(2025, 3, 4))]
    )
    csv_files.export_quoted_csv(df, str(tmp_path), "out")
    assert (
        "".join(part.read_text() for part in tmp_path.glob("out/part-*"))
        == '"x""\\n",\\N,"2025-03-04"\n'
    )


def test_csv_with_header_round_trips_except_empty_strings_become_null(
    spark, awkward_table, tmp_path
):
    (tmp_path / "notes.txt").write_text("not an export")
    csv_files.export_csv({"out": awkward_table}, str(tmp_path))
    loaded_df = csv_files.read_csv(spark, str(tmp_path / "out"), awkward_table.schema)
    assert collect_sorted_tuples(loaded_df) == collect_sorted_tuples(
        awkward_table.replace("", None)
    )
    assert (tmp_path / "notes.txt").exists()


def test_exported_csv_is_readable_by_standard_parser(awkward_table, tmp_path):
    csv_files.export_csv({"out": awkward_table.dropna(subset=["n"])}, str(tmp_path))
    actual = {}
    for part in tmp_path.glob("out/part-*"):
        with part.open(newline="", encoding="utf-8") as file:
            actual |= {
                int(record["n"]): record["last"] for record in csv.DictReader(file)
            }
    assert actual == {n: text or "" for n, text in enumerate(EDGE_CASE_TEXTS)}


def test_csv_schema_inference_normalises_headers(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b" Team Name ,Adherence %\r\n Alpha ,85.5\r\n")
    df = csv_files.read_csv(spark, str(tmp_path / "in.csv"))
    assert df.dtypes == [("team_name", "string"), ("adherence_pct", "double")]
    assert collect_sorted_tuples(df) == [(" Alpha ", 85.5)]
    with pytest.raises(SchemaError, match="a_b"):
        csv_files.normalize_headers(df.toDF("A b", "a_b"))


def test_read_raw_rejects_schema_mismatch(spark, tmp_path):
    invalid_df = (
        make_raw_df(spark, "performance", {})
        .drop("team_name")
        .withColumn("aht_seconds", F.lit("slow"))
    )
    invalid_df.write.parquet(str(tmp_path / "performance.parquet"))
    with pytest.raises(
        SchemaError,
        match="team_name should be string but is absent; aht_seconds should be double",
    ):
        read_raw(spark, str(tmp_path), "performance")


def test_read_raw_accepts_narrower_types_and_extra_columns(spark, tmp_path):
    expected_df = make_raw_df(spark, "performance", {})
    source_df = expected_df.withColumns(
        {"aht_seconds": F.col("aht_seconds").cast("int"), "note": F.lit("extra")}
    )
    source_df.select(*reversed(source_df.columns)).write.parquet(
        str(tmp_path / "performance.parquet")
    )
    loaded_df = read_raw(spark, str(tmp_path), "performance")
    assert (loaded_df.dtypes, collect_sorted_tuples(loaded_df)) == (
        expected_df.dtypes,
        collect_sorted_tuples(expected_df),
    )


def test_table_can_be_overwritten_from_itself(spark, warehouse):
    assert not warehouse.exists("t")
    warehouse.write("t", spark.range(3))
    for _ in range(3):
        warehouse.write("t", warehouse.read("t").withColumn("id", F.col("id") + 10))
    assert sorted(values(warehouse.read("t"), "id")) == [30, 31, 32]


def test_failed_write_or_append_leaves_table_unchanged(spark, warehouse):
    warehouse.write("t", spark.range(3))
    for write_fn in (warehouse.write, warehouse.append):
        with pytest.raises(Exception, match="stopped on purpose"):
            write_fn("t", inject_failure(spark.range(5)))
        assert warehouse.read("t").count() == 3
    warehouse.append("t", spark.range(2))
    assert warehouse.read("t").count() == 5


def test_append_evolves_schema_and_is_idempotent_per_label(spark, warehouse):
    warehouse.write("t", spark.range(1))
    for _ in range(2):
        warehouse.append(
            "t", make_df(spark, "note string, id bigint", [("new", 7)]), label="first"
        )
    assert collect_sorted_tuples(warehouse.read("t")) == [(0, None), (7, "new")]
    with pytest.raises(SchemaError, match="id"):
        warehouse.append("t", make_df(spark, "id string", ["7"]))
    for _ in range(2):
        assert collect_sorted_tuples(warehouse.write("t", spark.range(1))) == [(0,)]


def test_duplicate_commit_is_rejected(spark, tmp_path):
    write_record(spark, str(tmp_path), {"number": 1})
    with pytest.raises(FileExistsError):
        write_record(spark, str(tmp_path), {"number": 1})


def test_checkpoints_use_shared_directory_and_only_new_ones_are_released(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = scratch.checkpoint_table(spark.range(3))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch.releasing_scratch(spark):
        run_concurrently(spark, lambda: scratch.checkpoint_table(spark.range(4)))
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths
    assert existing_df.count() == 3


def test_catalog_tables_support_positional_append_and_overwrite(spark, tmp_path):
    catalog.create_database(spark, "typed", str(tmp_path))
    schema = StructType.fromDDL("id bigint, amount decimal(5,2)")
    for record in [(1.0, "2.345"), (2.5, "x")]:
        catalog.append_typed(
            make_df(spark, "a double, b string", [record]), "typed.t", schema
        )
    assert collect_sorted_tuples(spark.table("typed.t")) == [
        (1, Decimal("2.35")),
        (3, None),
    ]
    assert collect_sorted_tuples(catalog.materialize(spark.range(1), "typed.t")) == [
        (0,)
    ]


def test_jdbc_overwrite_and_partitioned_read(spark):
    # Derby runs embedded in the Spark JVM and does not open a port.
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    settings = {
        f"{SETTINGS_PREFIX}url": "jdbc:derby:memory:sources;create=true",
        f"{SETTINGS_PREFIX}connections": "3",
    }
    assert Database.from_session(spark) is None
    with default_settings(spark, settings):
        database = Database.from_session(spark)
    numbers = [None, -1e300, 1e300, *map(float, range(len(EDGE_CASE_TEXTS)))]
    df = make_df(
        spark, "text string, number double", [*zip(EDGE_CASE_TEXTS, numbers)] * 2
    )

    write_jdbc(spark.range(4), database, "scores")
    write_jdbc(df, database, "scores")
    for partition_col in (None, "number"):
        assert collect_sorted_tuples(
            read_jdbc(spark, database, "scores", partition_col)
        ) == collect_sorted_tuples(df)
    assert read_jdbc(spark, database, "scores", "number").rdd.getNumPartitions() == 3


def test_database_repr_hides_credentials():
    # These are dummy credentials.
    assert "secret" not in repr(
        Database("jdbc:example://host?password=secret", {"password": "secret"})
    )


def test_result_survives_intermediate_cleanup_and_only_checkpoints_are_released(
    spark, warehouse
):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(scratch.checkpoint_table(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    def is_on_disk(df) -> bool:
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    result_df = scratch.checkpoint_result(spark, build)
    stored_df = warehouse.write("kept", spark.range(1))
    assert collect_sorted_tuples(result_df) == [(1,), (2,)] and not is_on_disk(
        intermediate_dfs[0]
    )
    scratch.release_checkpoints(result_df, stored_df)
    assert is_on_disk(stored_df) and not is_on_disk(result_df)
