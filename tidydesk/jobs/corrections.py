"""Incremental ingestion of late-arriving and corrected interactions, without reloading the history.

Each feed row is a full snapshot of an interaction. The most recently received version of an id takes
precedence, with ties broken by the highest ``delivery_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidydesk.functions.aggregates import total
from tidydesk.functions.dates import UNDATED
from tidydesk.functions.text import folded
from tidydesk.operators.dedup import dedup_keep_first, strip_dedup_suffix
from tidydesk.operators.summaries import monthly_summary
from tidydesk.plans.interactions import (
    clean_unique,
    has_disposition,
    interaction_facts,
    is_complete,
)
from tidydesk.schemas import INTERACTION
from tidydesk.sources.scratch import checkpoint_table
from tidydesk.sources.warehouse import Warehouse

HISTORY_TABLE = "interaction_history"
CORRECTIONS_TABLE = "interaction_corrections"


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest version for each normalised interaction id."""
    return dedup_keep_first(
        feed, [folded("interaction_id")], [F.desc("received_at"), F.desc("delivery_id")]
    )


def _ids(df: DataFrame) -> DataFrame:
    return df.select(folded("interaction_id").alias("_id"))


def _id_join_condition() -> Column:
    return folded("interaction_id") == F.col("_id")


def append_deliveries(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append feed rows to the raw history unchanged, skipping any ``delivery_id`` already present."""
    history_df = warehouse.read(HISTORY_TABLE)
    if "delivery_id" in history_df.columns:
        feed = feed.join(
            history_df.select("delivery_id").dropna(), "delivery_id", "left_anti"
        )
    warehouse.append(HISTORY_TABLE, feed)


def apply_corrections(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert one feed load into the corrections table in a single commit. See :func:`merge_feed` for the full job.

    The base table is not rewritten yet. The latest version of each id is stored separately, and
    :func:`read_corrected_interactions` merges them on read. An incomplete latest version is kept as a
    tombstone, flagged ``removed``, so that a late-arriving older version cannot restore the id. Loads are
    therefore idempotent and can be applied in any order.
    """
    versions_df = clean_unique(feed.withColumn("removed", ~is_complete()))
    versions_df = versions_df.select(
        *INTERACTION.clean.names, "delivery_id", "received_at", "removed"
    )
    if warehouse.exists(CORRECTIONS_TABLE):
        versions_df = versions_df.unionByName(warehouse.read(CORRECTIONS_TABLE))
    warehouse.write(CORRECTIONS_TABLE, get_latest_versions(versions_df))


def read_corrected_interactions(warehouse: Warehouse) -> DataFrame:
    """Read the clean interactions with all corrections applied, including each corrected row's ``delivery_id``."""
    base_df = warehouse.read(INTERACTION.clean_name).withColumn(
        "delivery_id", F.lit(None).cast("long")
    )
    if not warehouse.exists(CORRECTIONS_TABLE):
        return base_df
    corrections_df = warehouse.read(CORRECTIONS_TABLE)
    unchanged_df = base_df.join(
        _ids(corrections_df),
        F.lower(strip_dedup_suffix("interaction_id")) == F.col("_id"),
        "left_anti",
    )
    return unchanged_df.unionByName(
        corrections_df.filter(~F.col("removed")).select(*base_df.columns)
    )


def compact_corrections(warehouse: Warehouse) -> None:
    """Rewrite the clean interaction table with its corrections applied, making them visible to reports."""
    warehouse.write(
        INTERACTION.clean_name,
        read_corrected_interactions(warehouse).drop("delivery_id"),
    )


def merge_feed(warehouse: Warehouse, *loads: DataFrame) -> None:
    """Apply the feed loads, then compact once to make them visible to all reports and exports."""
    for load_df in loads:
        apply_corrections(warehouse, load_df)
    compact_corrections(warehouse)


def _upsert_versions(raw_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Upsert the latest versions into the raw data, replacing all rows with a matching id."""
    unchanged_df = raw_df.join(_ids(latest_df), _id_join_condition(), "left_anti")
    return unchanged_df.unionByName(latest_df.select(*raw_df.columns))


def _get_superseded_rows(
    raw_df: DataFrame, applied: DataFrame, new: DataFrame
) -> DataFrame:
    """Return the previous state of each id in ``new``: its latest applied version if any, otherwise its raw rows."""
    unseen_ids_df = checkpoint_table(_ids(new).subtract(_ids(applied)))
    versions_df = get_latest_versions(applied).join(
        _ids(new).distinct(), _id_join_condition(), "left_semi"
    )
    return raw_df.join(unseen_ids_df, _id_join_condition(), "left_semi").unionByName(
        versions_df.select(*raw_df.columns)
    )


def _compute_monthly_deltas(raw_df: DataFrame, sign: int = 1) -> DataFrame:
    """Compute the change in each month's aggregates from adding raw rows, or from removing them if ``sign`` is -1."""
    aggregates = {
        "rows_after": F.count("*"),
        "resolved": F.count_if(has_disposition("Resolved")),
        "handle_count": F.count("handle_time_seconds"),
        "handle_seconds": total("handle_time_seconds"),
    }
    signed_aggregates = {name: sign * expr for name, expr in aggregates.items()}
    return monthly_summary(
        interaction_facts(raw_df), "recorded_date", signed_aggregates
    ).fillna(UNDATED, ["month"])


class MonthlyKpis:
    """The ``monthly_kpis`` table, partitioned by month so that each month can be overwritten independently.

    It stores exact sums and counts, so an incremental refresh only cleans the superseded rows and their
    replacements, then applies the delta.
    """

    _SUMS = ("rows_after", "resolved", "handle_count", "handle_seconds")
    _SCHEMA = (
        "rows_before bigint, rows_after bigint, resolved bigint, handle_count bigint, handle_seconds decimal(22,2), "
        "last_load bigint, month string"
    )

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self.path = f"{warehouse.root}/monthly_kpis"

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(self._SCHEMA).parquet(self.path)

    def read(self) -> DataFrame:
        """Return each month's KPIs, its row count before its last refresh, and whether it has been refreshed."""
        avg_aht = (
            F.try_divide("handle_seconds", "handle_count")
            .cast("double")
            .alias("avg_aht")
        )
        refreshed = F.isnotnull("last_load").alias("refreshed")
        return self._stored().select(
            "month", "rows_before", "rows_after", "resolved", avg_aht, refreshed
        )

    def build(self, raw_df: DataFrame, feed: DataFrame) -> None:
        """Rebuild all months from the raw interactions and the feed received so far."""
        totals_df = _compute_monthly_deltas(
            _upsert_versions(raw_df, checkpoint_table(get_latest_versions(feed)))
        )
        self._write(
            totals_df.withColumns(
                {"rows_before": F.col("rows_after"), "last_load": F.lit(None)}
            ),
            "static",
        )

    def refresh(
        self, raw_df: DataFrame, applied: DataFrame, new: DataFrame
    ) -> list[str]:
        """Update and return the months affected by the ``new`` feed rows, given the rows already ``applied``.

        A month is affected if it contains a newly delivered id before or after the update, so a
        corrected date refreshes both the old and the new month. Each month stores a hash of the last
        load applied to it, so an interrupted refresh can be retried without double counting.
        """
        latest_df = get_latest_versions(applied.unionByName(new))
        updates_df = latest_df.join(
            _ids(new).distinct(), _id_join_condition(), "left_semi"
        ).select(*raw_df.columns)
        superseded_df = _get_superseded_rows(raw_df, applied, new)
        deltas_df = checkpoint_table(
            _compute_monthly_deltas(updates_df).unionByName(
                _compute_monthly_deltas(superseded_df, sign=-1)
            )
        )

        [load_hash] = new.agg(F.bit_xor(F.xxhash64("delivery_id"))).first()
        up_to_date_df = self._stored().filter(F.col("last_load") == load_hash)
        months = sorted(
            month
            for [month] in deltas_df.select("month")
            .subtract(up_to_date_df.select("month"))
            .collect()
        )
        if months:
            stored_df = self._stored().withColumn("rows_before", F.col("rows_after"))
            combined_df = stored_df.unionByName(
                deltas_df, allowMissingColumns=True
            ).filter(F.col("month").isin(months))
            totals_df = combined_df.groupBy("month").agg(
                *[total(name).alias(name) for name in ("rows_before", *self._SUMS)]
            )
            self._write(
                checkpoint_table(totals_df).withColumn("last_load", F.lit(load_hash)),
                "dynamic",
            )
        return months

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        typed_df = df.select(
            *[
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self._SCHEMA)
            ]
        )
        writer = typed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy("month").parquet(self.path)
