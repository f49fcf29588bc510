"""Ingestion of CSV deliveries into the raw tables of a catalog database.

The database location is a warehouse, so a table is replaced only after its new rows are written,
and every other job can use that location as its data directory.
"""

from collections import ChainMap
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.operators.joins import attach_stats
from tidydesk.operators.repair import nullify_non_finite
from tidydesk.operators.summaries import aggregate_rows, union_all, union_labelled
from tidydesk.schemas import RAW_SCHEMAS, TABLES, SchemaError, Table
from tidydesk.session import run_concurrently
from tidydesk.sources import csv_lines
from tidydesk.sources.catalog import create_database, publish
from tidydesk.sources.csv_files import group_files_by_header, read_by_header, read_csv
from tidydesk.sources.scratch import checkpoint_table, releasing_scratch
from tidydesk.sources.warehouse import Warehouse

DEFAULT_DATABASE = "tidydesk_raw"
REJECTED_LINES_TABLE = "rejected_lines"
FILE_HEADERS_TABLE = "file_headers"

# Maps source system headers to the corresponding raw column names.
HEADER_ALIASES = {
    "date": "schedule_date",
    "month": "report_month",
    "domain": "business_domain",
}


def _replace_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], database: str, location: str
) -> None:
    create_database(spark, database, location)
    warehouse = Warehouse(spark, location)
    run_concurrently(
        spark,
        *[
            partial(publish, df, warehouse, database, name)
            for name, df in tables.items()
        ],
    )


def _build_header_report(
    spark: SparkSession,
    files_by_header: Mapping[tuple[str, ...], list[str]],
    expected_columns: list[str],
) -> DataFrame:
    rows = [
        {
            "file_name": file,
            "missing_columns": [
                name for name in expected_columns if name not in header
            ],
            "unknown_columns": [
                name for name in header if name not in expected_columns
            ],
        }
        for header, files in files_by_header.items()
        for file in files
    ]
    list_type = pa.list_(pa.string())
    schema = pa.schema(
        {
            "file_name": pa.string(),
            "missing_columns": list_type,
            "unknown_columns": list_type,
        }
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _stage_table(
    spark: SparkSession, name: str, path: str, splittable: bool
) -> dict[str, DataFrame]:
    """Parse one table's files into scratch storage and return the staged DataFrames by output table name."""
    if name not in RAW_SCHEMAS:
        return {
            name: checkpoint_table(
                nullify_non_finite(read_csv(spark, path, splittable=splittable))
            )
        }
    schema = RAW_SCHEMAS[name]
    aliases = {
        header: column
        for header, column in HEADER_ALIASES.items()
        if column in schema.names
    }
    files_by_header = group_files_by_header(spark, path, aliases)
    if not files_by_header:
        raise SchemaError(f"No file in {path} has a header")
    dfs = (
        read_by_header(spark, files, header, schema, splittable)
        for header, files in files_by_header.items()
    )
    records_df = checkpoint_table(union_all(dfs))
    return {
        name: nullify_non_finite(
            records_df.filter(F.isnull("malformed")).select(*schema.names)
        ),
        f"{name}_malformed": records_df.select(
            "file_name", F.col("malformed").alias("record")
        ).dropna(),
        f"{name}_headers": _build_header_report(spark, files_by_header, schema.names),
    }


def load_tables(
    spark: SparkSession,
    table_paths: Mapping[str, str],
    database: str,
    location: str,
    splittable: bool = False,
) -> None:
    """Overwrite each named table from its CSV file or directory, leaving other tables in the database unchanged.

    For known raw tables, each file is mapped to the declared schema by its own header. Malformed records go to
    ``<table>_malformed``, and ``<table>_headers`` lists each file's missing and unknown columns. A header with
    duplicate columns or no known columns is rejected. For any other table, the schema is inferred.

    All files are parsed before any table is modified. Set ``splittable`` only if no value contains a line break;
    it lets multiple tasks read one large file.
    """
    with releasing_scratch(spark):
        staged_tables = run_concurrently(
            spark,
            *[
                partial(_stage_table, spark, name, path, splittable)
                for name, path in table_paths.items()
            ],
        )
        _replace_tables(spark, ChainMap(*staged_tables), database, location)


def load_delivery(lines_df: DataFrame, database: str, location: str) -> None:
    """Overwrite the four raw tables from a DataFrame of CSV lines.

    Malformed lines go to ``rejected_lines``, and ``file_headers`` shows which files have an
    unexpected header.
    """
    with releasing_scratch(lines_df.sparkSession):
        parsed_lines = csv_lines.parse_lines(lines_df, TABLES)
        tables = {
            **{
                table.name: csv_lines.get_accepted_records(parsed_lines, table)
                for table in TABLES
            },
            REJECTED_LINES_TABLE: csv_lines.rejected_lines(parsed_lines),
            FILE_HEADERS_TABLE: union_all(
                csv_lines.validate_headers(parsed_lines, table) for table in TABLES
            ),
        }
        _replace_tables(lines_df.sparkSession, tables, database, location)


def compute_control_totals(spark: SparkSession, database: str) -> DataFrame:
    """Compute control totals for the four raw tables: row count, and per-column null count and sum or total length."""

    def build_column_aggregates(name: str, dtype: str) -> dict[str, Column]:
        is_string = dtype == "string"
        return {
            "column_name": F.lit(name),
            "loaded_rows": F.count("*"),
            "null_count": F.count_if(F.isnull(name)),
            "total_chars": (
                F.sum(F.length(name)) if is_string else F.lit(None).cast("long")
            ),
            "total_value": F.lit(None).cast("double") if is_string else F.sum(name),
        }

    def compute_table_totals(table: Table) -> DataFrame:
        stored_df = spark.table(f"{database}.{table.name}")
        return aggregate_rows(
            stored_df,
            (build_column_aggregates(name, dtype) for name, dtype in stored_df.dtypes),
        )

    return union_labelled(
        {table.name: compute_table_totals(table) for table in TABLES}, "table_name"
    )


def compute_delivery_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return :func:`compute_control_totals` with each table's rejected line count from :func:`load_delivery`."""
    totals_df = compute_control_totals(spark, database)
    rejected_counts_df = (
        spark.table(f"{database}.{REJECTED_LINES_TABLE}")
        .groupBy(F.col("target_table").alias("table_name"))
        .count()
    )
    return attach_stats(totals_df, rejected_counts_df, ["table_name"]).select(
        "table_name",
        "column_name",
        "loaded_rows",
        F.coalesce("count", F.lit(0)).alias("rejected_rows"),
        "null_count",
        "total_chars",
        "total_value",
    )
