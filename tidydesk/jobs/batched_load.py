"""Batched load of the clean interaction table, so that a failure loses at most one batch of work."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.draws import keyed_index
from tidydesk.functions.text import folded
from tidydesk.jobs.journal import CheckpointLog
from tidydesk.plans.interactions import clean_interactions, is_complete
from tidydesk.schemas import INTERACTION
from tidydesk.sources.scratch import releasing_scratch, allocate_scratch_folder
from tidydesk.sources.warehouse import Warehouse

BATCHES = 5


class RowCountError(RuntimeError):
    """Raised when a stored table's row count differs from the count expected from its input."""


def load_in_batches(
    raw_df: DataFrame,
    warehouse: Warehouse,
    run_id: str,
    num_batches: int = BATCHES,
    on_written: Callable[[int], None] = lambda batch: None,
) -> DataFrame:
    """Overwrite the clean interaction table in batches and return it.

    Rerunning with the same ``run_id`` resumes after the last completed batch. All duplicates of
    an id hash to the same batch, so batches are cleaned independently. ``on_written`` is called
    with the 1-based batch number after each batch is written and before it is checkpointed.
    """
    spark = warehouse.spark
    table_name = INTERACTION.clean_name
    checkpoint_log = CheckpointLog(
        warehouse, "batched_load", f"{run_id} in {num_batches} batches"
    )
    if "create" not in checkpoint_log.finished:
        warehouse.write(
            table_name, spark.createDataFrame([], INTERACTION.clean).limit(0)
        )
        checkpoint_log.record("create")

    complete_df = raw_df.filter(is_complete())
    pending_batches = [
        batch
        for batch in range(1, num_batches + 1)
        if f"batch-{batch}" not in checkpoint_log.finished
    ]
    if pending_batches:
        batched_df = complete_df.withColumn(
            "batch", keyed_index(num_batches, [folded("interaction_id")], "batch") + 1
        )
        with releasing_scratch(spark):
            staging_dir = allocate_scratch_folder(spark, "batches")
            batched_df.filter(F.col("batch").isin(pending_batches)).write.partitionBy(
                "batch"
            ).parquet(staging_dir)
            staged_df = spark.read.schema(batched_df.schema).parquet(staging_dir)
            for batch in pending_batches:
                batch_df = staged_df.filter(F.col("batch") == batch).drop("batch")
                warehouse.append(
                    table_name, clean_interactions(batch_df), label=f"batch-{batch}"
                )
                on_written(batch)
                checkpoint_log.record(f"batch-{batch}")

    stored_df = warehouse.read(table_name)
    expected_count = complete_df.count()
    actual_count = stored_df.count()
    if actual_count != expected_count:
        raise RowCountError(
            f"{table_name} holds {actual_count} rows instead of {expected_count}"
        )
    return stored_df
