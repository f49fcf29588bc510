"""Command-line interface: ``python -m tidydesk COMMAND``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidydesk.catalogue import QUERIES
from tidydesk.jobs import corrections, database, loading, refresh
from tidydesk.jobs.batched_load import BATCHES, load_in_batches
from tidydesk.operators.dedup import ascending
from tidydesk.plans.dataset import Dataset
from tidydesk.schemas import FEED, INTERACTION
from tidydesk.session import build_session
from tidydesk.sources.jdbc import SETTINGS_PREFIX, Database
from tidydesk.sources.scratch import releasing_scratch
from tidydesk.sources.warehouse import Warehouse
from tidydesk.streaming.jobs import STREAM_JOBS


def _sort_for_display(result: DataFrame) -> DataFrame:
    """Sort by the report, rank and time columns present; return the result unchanged if there are none."""
    rank_cols = [
        name
        for name in result.columns
        if name.endswith("_rank") and name != "copy_rank"
    ]
    sort_cols = [
        name
        for name in ("report", *rank_cols, "month", "forecast_date")
        if name in result.columns
    ]
    return (
        result.orderBy(*ascending([*sort_cols, *result.columns[:2]]))
        if sort_cols
        else result
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query and show its first rows; also write the result to the warehouse if one is given."""
    query = QUERIES[args.query]
    options = (
        {"output_dir": args.warehouse}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, args.data, **options)
    if args.warehouse:
        result = Warehouse(spark, args.warehouse).write(f"results/{args.query}", result)
    _sort_for_display(result).show(args.rows, truncate=40)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite raw tables with data from CSV files."""
    loading.load_tables(
        spark, dict(args.table), args.database, args.data, args.splittable
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit, clean, validate, compute the KPIs and export the dashboard files."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.run_refresh(
        Dataset(spark, args.data), warehouse, args.run_id, args.stop_after
    )
    if args.stop_after is None:
        warehouse.read(refresh.ROW_ACCOUNTING_TABLE).orderBy("table_name").show()


def _run_batched_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the clean interactions using a resumable batched load."""
    raw_interactions = Dataset(spark, args.data).raw(INTERACTION)
    load_in_batches(
        raw_interactions,
        Warehouse(spark, args.warehouse),
        args.run_id,
        args.batches,
        lambda batch: print(f"Wrote batch {batch}"),
    )


def _run_corrections(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the feed of late and corrected contacts into the clean interactions."""
    warehouse = Warehouse(spark, args.warehouse)
    merge = corrections.merge_feed if args.compact else corrections.apply_corrections
    merge(warehouse, Dataset(spark, args.data).raw(FEED))


def _run_database_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the raw tables in the configured SQL database, write the results back and show the KPIs."""
    target = Database.from_session(spark)
    if target is None:
        raise SystemExit(f"Set {SETTINGS_PREFIX}url to the database.")
    if args.data:
        database.store_raw_tables(Dataset(spark, args.data).raw_tables(), target)
    database.clean_in_database(spark, target)
    database.database_report(spark, target).orderBy("section", "kpi").show(
        100, truncate=False
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from incoming files."""
    STREAM_JOBS[args.job].start(
        args.landing, Warehouse(spark, args.warehouse), args.interval
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidydesk", description="Audit, clean and report on contact-centre data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    required_options = {
        "--data": "folder of <table>.parquet inputs",
        "--warehouse": "folder of stored tables",
        "--landing": "folder in which files arrive, under one subfolder per table",
        "--run-id": "repeat an id to resume that run; a new id starts over",
    }

    def add_command(name: str, action, *options: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for option in options:
            command.add_argument(option, required=True, help=required_options[option])
        return command

    subparsers.add_parser("list", help="List the queries.")

    command = add_command("run", _run_query, "--data")
    command.add_argument("query", choices=QUERIES, metavar="QUERY")
    command.add_argument(
        "--warehouse", help="folder for the result and for whatever the query stores"
    )
    command.add_argument("--rows", type=int, default=20, help="how many rows to show")

    command = add_command("load", _load, "--data")
    command.add_argument(
        "--table", nargs=2, action="append", required=True, metavar=("NAME", "CSV_PATH")
    )
    command.add_argument(
        "--database",
        default=loading.DEFAULT_DATABASE,
        help="catalog database for the tables",
    )
    command.add_argument(
        "--splittable",
        action="store_true",
        help="no value has a line break, so tasks can share a file",
    )

    command = add_command("refresh", _run_refresh, "--data", "--warehouse", "--run-id")
    command.add_argument("--stop-after", choices=refresh.STAGES)

    command = add_command(
        "clean-in-batches", _run_batched_load, "--data", "--warehouse", "--run-id"
    )
    command.add_argument("--batches", type=int, default=BATCHES)

    command = add_command("correct", _run_corrections, "--data", "--warehouse")
    command.add_argument(
        "--compact",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="rewrite the table; without it, the load is only recorded, and reports see it after the next rewrite",
    )

    command = add_command("database", _run_database_pipeline)
    command.add_argument(
        "--data", help="folder of raw tables with which to replace the database's first"
    )

    command = add_command("stream", _run_stream, "--landing", "--warehouse")
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and other settings come from ``spark-submit`` or Spark's defaults."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    spark = build_session()
    with releasing_scratch(spark):
        args.action(spark, args)
