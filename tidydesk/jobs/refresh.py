"""The end-to-end pipeline from raw tables to dashboard files, as one restartable job."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.numbers import percent
from tidydesk.jobs import cleaning, publishing
from tidydesk.jobs.journal import CheckpointLog
from tidydesk.operators.summaries import group_summary, sum_aggregates, union_labelled
from tidydesk.plans.dataset import Dataset, Tables, load_clean_tables
from tidydesk.quality.audits import audit_raw
from tidydesk.quality.losses import dropped_row_counts
from tidydesk.quality.validation import validate_clean
from tidydesk.schemas import INTERACTION, SCHEDULE
from tidydesk.session import run_concurrently
from tidydesk.sources.warehouse import Warehouse

STAGES = (
    "audit",
    "interactions",
    "other_tables",
    "validation",
    "kpis",
    "export",
    "accounting",
)
ROW_ACCOUNTING_TABLE = "row_accounting"


def run_refresh(
    dataset: Dataset, warehouse: Warehouse, run_id: str, stop_after: str | None = None
) -> None:
    """Run the :data:`STAGES` still pending for ``run_id``, up to and including ``stop_after``.

    A new ``run_id`` starts from the first stage and overwrites every output. The last stage writes
    ``row_accounting``, which reconciles each table's raw, dropped, clean and exported row counts.
    """
    stage_actions = {
        "audit": lambda: warehouse.write("raw_audit", audit_raw(dataset.raw_tables())),
        "interactions": lambda: cleaning.store_clean(dataset, warehouse, INTERACTION),
        "other_tables": lambda: run_concurrently(
            warehouse.spark,
            partial(cleaning.store_agent_tables, dataset, warehouse),
            partial(cleaning.store_clean, dataset, warehouse, SCHEDULE),
        ),
        "validation": lambda: warehouse.write(
            "validation", validate_clean(load_clean_tables(warehouse))
        ),
        "kpis": lambda: publishing.store_kpi_tables(warehouse),
        "export": lambda: publishing.export_dashboard_files(warehouse),
        "accounting": lambda: warehouse.write(
            ROW_ACCOUNTING_TABLE, _reconcile_row_counts(dataset, warehouse)
        ),
    }
    stages = STAGES if stop_after is None else STAGES[: STAGES.index(stop_after) + 1]
    checkpoint_log = CheckpointLog(warehouse, "refresh", run_id)
    for stage in stages:
        if stage not in checkpoint_log.finished:
            stage_actions[stage]()
            checkpoint_log.record(stage)


def _reconcile_row_counts(dataset: Dataset, warehouse: Warehouse) -> DataFrame:
    def count_rows(tables: Tables, count_column: str) -> DataFrame:
        counts_by_table = {
            table.name: df.agg(F.count("*").alias(count_column))
            for table, df in tables.items()
        }
        return union_labelled(counts_by_table, "table_name")

    counts_df = (
        dropped_row_counts(dataset.raw_tables())
        .unionByName(
            count_rows(load_clean_tables(warehouse), "clean_rows"),
            allowMissingColumns=True,
        )
        .unionByName(
            count_rows(publishing.read_dashboard_files(warehouse), "exported_rows"),
            allowMissingColumns=True,
        )
    )
    summary_df = group_summary(
        counts_df, ["table_name"], sum_aggregates(counts_df.columns[1:])
    )
    return summary_df.withColumn("retention_pct", percent("clean_rows", "raw_rows"))
