"""Entry points that run a job on a directory of raw tables and return its output.

Outputs are written to ``output_dir``. If it is omitted, the job is a trial run that writes to a scratch directory.
"""

import uuid
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.jobs import (
    corrections,
    loading,
    maintenance,
    publishing,
    refresh,
    star_schema,
)
from tidydesk.jobs.batched_load import load_in_batches
from tidydesk.operators.summaries import monthly_summary
from tidydesk.plans.dataset import Dataset, load_clean_tables
from tidydesk.quality.validation import validate_clean
from tidydesk.schemas import CSV_LINES, FEED, INTERACTION, PERFORMANCE, SCHEDULE, SURVEY
from tidydesk.sources import csv_files, csv_lines
from tidydesk.sources.scratch import allocate_scratch_folder
from tidydesk.sources.warehouse import Warehouse, open_warehouse


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's normalised column names and inferred types, to detect bad data before loading."""
    return csv_lines.infer_schema(Dataset(spark, data_dir).raw(CSV_LINES))


def coerce_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source interaction records permissively, setting values that fail to cast to null."""
    cast_columns = ["person_id", "interaction_date", *rules.DURATIONS]
    target_types = {name: INTERACTION.clean[name].dataType for name in cast_columns}
    records_df = csv_lines.parse_records_permissive(
        Dataset(spark, data_dir).raw(CSV_LINES), INTERACTION, target_types
    )
    return records_df.select(
        "line_id", "interaction_id", *cast_columns, "failed_values"
    )


def load_raw_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = loading.DEFAULT_DATABASE,
) -> DataFrame:
    """Load the source CSV lines into the four raw tables, quarantine malformed lines, and return control totals."""
    if output_dir is None:
        output_dir = allocate_scratch_folder(spark, "raw")
        database = f"{database}_trial"
    loading.load_delivery(Dataset(spark, data_dir).raw(CSV_LINES), database, output_dir)
    return loading.compute_delivery_totals(spark, database)


def publish_league_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the manager and team league tables sorted by rank, and return their rows with their file positions."""
    dataset = Dataset(spark, data_dir)
    directory = f"{open_warehouse(spark, output_dir).root}/league_tables"
    return publishing.publish_league_tables(
        dataset.surveys(), dataset.performance(), dataset.schedule(), directory
    )


def export_quoted_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean surveys as quoted CSV and read them back, to show that comments round-trip intact."""
    directory = output_dir or allocate_scratch_folder(spark, "export")
    csv_files.export_quoted_csv(
        Dataset(spark, data_dir).surveys(), directory, SURVEY.clean_name
    )
    return csv_files.read_quoted_csv(
        spark, f"{directory}/{SURVEY.clean_name}", SURVEY.clean
    ).drop("survey_date")


def append_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw history and append the feed twice, to show that the append is idempotent."""
    dataset = Dataset(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    warehouse.write(corrections.HISTORY_TABLE, dataset.raw(INTERACTION))
    feed_df = dataset.raw(FEED)
    corrections.append_deliveries(warehouse, feed_df)
    corrections.append_deliveries(warehouse, feed_df)
    return warehouse.read(corrections.HISTORY_TABLE)


def refresh_changed_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str = "2026-04-01",
) -> DataFrame:
    """Build the monthly KPIs from data received before ``since``, then refresh months affected by later deliveries."""
    dataset = Dataset(spark, data_dir)
    monthly_kpis = corrections.MonthlyKpis(open_warehouse(spark, output_dir))
    raw_df = dataset.raw(INTERACTION)
    feed_df = dataset.raw(FEED)
    is_new = F.col("received_at") >= F.lit(since).cast("timestamp_ntz")
    monthly_kpis.build(raw_df, feed_df.filter(~is_new))
    monthly_kpis.refresh(
        raw_df, applied=feed_df.filter(~is_new), new=feed_df.filter(is_new)
    )
    return monthly_kpis.read()


def resume_batched_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate failure and recovery of the batched load, and return the stored table's control totals by month.

    The failure is injected at the worst-case point: after the third batch is written but before it is checkpointed.
    """
    raw_df = Dataset(spark, data_dir).raw(INTERACTION)
    warehouse = open_warehouse(spark, output_dir)
    run_id = uuid.uuid4().hex

    def fail_on_third_batch(batch: int) -> None:
        if batch == 3:
            raise InterruptedError

    with suppress(InterruptedError):
        load_in_batches(raw_df, warehouse, run_id, on_written=fail_on_third_batch)
    aggregates = {
        "stored_rows": F.count("*"),
        "distinct_ids": F.count_distinct("interaction_id"),
        "suffixed_rows": F.count_if(F.col("copy_rank") > 1),
        "handle_seconds": F.sum("handle_time_seconds"),
    }
    return monthly_summary(
        load_in_batches(raw_df, warehouse, run_id), "recorded_date", aggregates
    )


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full refresh, restarting after the interactions stage, and return the row count reconciliation."""
    dataset = Dataset(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    run_id = uuid.uuid4().hex
    refresh.run_refresh(dataset, warehouse, run_id, stop_after="interactions")
    refresh.run_refresh(dataset, warehouse, run_id)
    return warehouse.read(refresh.ROW_ACCOUNTING_TABLE)
