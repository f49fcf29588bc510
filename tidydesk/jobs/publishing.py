"""Dashboard outputs: row-level exports, KPI tables for reconciliation, and league tables."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.functions.aggregates import total
from tidydesk.operators.ordering import number_rows
from tidydesk.operators.summaries import (
    aggregate_rows,
    alias_columns,
    union_labelled,
    value_counts,
)
from tidydesk.plans.dataset import Tables, load_clean_tables
from tidydesk.plans.final import finalize
from tidydesk.reports import kpis, satisfaction, staff
from tidydesk.session import run_concurrently
from tidydesk.sources.csv_files import export_csv, read_csv
from tidydesk.sources.scratch import checkpoint_table, releasing_scratch
from tidydesk.sources.warehouse import Warehouse

KPI_SUMMARY_TABLE = "kpi_summary"


def store_kpi_tables(warehouse: Warehouse) -> DataFrame:
    """Write the KPI summary and its five breakdowns from the stored clean tables, and return the summary."""
    clean_tables = load_clean_tables(warehouse)
    report_builders = {
        KPI_SUMMARY_TABLE: partial(kpis.kpi_summary, clean_tables),
        "channel_split": partial(value_counts, clean_tables.interactions, ["channel"]),
        "csat_by_channel": partial(
            satisfaction.csat_by, clean_tables.surveys, ["channel"]
        ),
        "csat_by_country": partial(
            satisfaction.csat_by, clean_tables.surveys, ["country"]
        ),
        "team_performance": partial(staff.team_performance, clean_tables.performance),
        "team_schedule": partial(staff.team_schedule, clean_tables.schedule),
    }

    def write_report(name: str) -> None:
        warehouse.write(name, report_builders[name]())

    with releasing_scratch(warehouse.spark):
        run_concurrently(
            warehouse.spark, *[partial(write_report, name) for name in report_builders]
        )
    return warehouse.read(KPI_SUMMARY_TABLE)


def _get_dashboard_dir(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/dashboard"


def export_dashboard_files(warehouse: Warehouse) -> None:
    """Overwrite the four CSV exports in ``dashboard/`` from the stored clean tables."""
    final_tables = finalize(load_clean_tables(warehouse))
    export_csv(
        {table.final_name: df for table, df in final_tables.items()},
        _get_dashboard_dir(warehouse),
    )


def read_dashboard_files(warehouse: Warehouse) -> Tables:
    """Read the four CSV exports with their original schemas."""
    dfs = (
        read_csv(
            warehouse.spark,
            f"{_get_dashboard_dir(warehouse)}/{table.final_name}",
            df.schema,
        )
        for table, df in finalize(load_clean_tables(warehouse)).items()
    )
    return Tables(*dfs)


def compute_export_totals(exports: Tables) -> DataFrame:
    """Compute control totals for the exports: each column's position, row count, empty count and total length."""

    def build_column_aggregates(
        position: int, name: str, dtype: str
    ) -> dict[str, Column]:
        is_string = dtype == "string"
        return {
            "column_name": F.lit(name),
            "position": F.lit(position),
            "row_count": F.count("*"),
            "empty_count": F.count_if(
                F.isnull(F.nullif(name, F.lit("")) if is_string else name)
            ),
            "total_chars": (
                total(F.length(name)) if is_string else F.lit(None).cast("long")
            ),
        }

    def compute_file_totals(df: DataFrame) -> DataFrame:
        return aggregate_rows(
            df,
            (
                build_column_aggregates(position, *column)
                for position, column in enumerate(df.dtypes, start=1)
            ),
        )

    return union_labelled(
        {table.final_name: compute_file_totals(df) for table, df in exports.items()},
        "output_name",
    )


class _LeagueTableSpec(NamedTuple):
    """A league table's name, rank and score columns, and the names to flag as placeholders."""

    name: str
    rank: str
    score: str
    placeholders: tuple[str, ...]


_TEAM_LEAGUE_SPEC = _LeagueTableSpec(
    "team_name", "adherence_rank", "measured_adherence", (rules.PLACEHOLDER_TEAM,)
)
_MANAGER_LEAGUE_SPEC = _LeagueTableSpec(
    "manager_name",
    "csat_rank",
    "avg_csat",
    (rules.OLD_PLACEHOLDER_MANAGER, rules.NEW_PLACEHOLDER_MANAGER),
)


def publish_league_tables(
    surveys_df: DataFrame,
    performance_df: DataFrame,
    schedule_df: DataFrame,
    directory: str,
) -> DataFrame:
    """Overwrite the three league table CSV reports, sorted by rank, and return their rows with their file positions."""
    spark = surveys_df.sparkSession

    def publish_report(
        report_name: str, spec: _LeagueTableSpec, build_report: Callable[[], DataFrame]
    ) -> tuple[str, DataFrame]:
        is_placeholder = F.lower(spec.name).isin(
            [name.lower() for name in spec.placeholders]
        )
        report_df = build_report().withColumn("is_placeholder", is_placeholder)
        export_csv({report_name: report_df.orderBy(spec.rank, spec.name)}, directory)

        order_columns = {
            "_file": F.col("_metadata.file_name"),
            "_line": F.monotonically_increasing_id(),
        }
        exported_df = checkpoint_table(
            read_csv(spark, f"{directory}/{report_name}", report_df.schema).withColumns(
                order_columns
            )
        )
        output_columns = {
            "name": F.col(spec.name),
            "league_rank": F.col(spec.rank),
            "score": F.col(spec.score),
        }
        numbered_df = number_rows(exported_df, [], list(order_columns), "position")
        return report_name, numbered_df.select(
            "position", *alias_columns(output_columns), "is_placeholder"
        )

    reports = run_concurrently(
        spark,
        partial(
            publish_report,
            "manager_csat",
            _MANAGER_LEAGUE_SPEC,
            partial(satisfaction.manager_csat, surveys_df),
        ),
        partial(
            publish_report,
            "team_performance",
            _TEAM_LEAGUE_SPEC,
            partial(staff.team_performance, performance_df),
        ),
        partial(
            publish_report,
            "team_schedule",
            _TEAM_LEAGUE_SPEC,
            partial(staff.team_schedule, schedule_df),
        ),
    )
    return union_labelled(dict(reports), "report")
