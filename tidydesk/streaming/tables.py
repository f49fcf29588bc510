"""Streaming sources and sinks. A stopped stream resumes from its checkpoint with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidydesk.operators.dedup import dedup_keep_first
from tidydesk.operators.repair import nullify_non_finite
from tidydesk.schemas import RAW_SCHEMAS
from tidydesk.session import default_settings
from tidydesk.sources.warehouse import Warehouse

# These jobs accept arbitrarily late data, so state is never evicted and must be stored on disk.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count requires an extra read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a raw table's Parquet files as a stream, discovering new files recursively under ``folder``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    return nullify_non_finite(
        reader.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        ).parquet(folder)
    )


class StreamTable(ABC):
    """A warehouse table used as the sink of a single stream."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start writing to the table every ``interval``. If omitted, process all available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.warehouse.root}/_checkpoints/{self.name}"
        )
        with default_settings(self.warehouse.spark, _STATE_STORE_SETTINGS):
            return writer.trigger(**trigger).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without a trigger or checkpoint location."""


class AppendTable(StreamTable):
    """An append-only sink that writes each row exactly once."""

    def read(self) -> DataFrame:
        """Read all rows from completed micro-batches."""
        return self.warehouse.spark.read.parquet(f"{self.warehouse.root}/{self.name}")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.format("parquet").option(
            "path", f"{self.warehouse.root}/{self.name}"
        )


class UpsertTable(StreamTable):
    """A sink that upserts rows, exposing one row per key.

    Each micro-batch appends only its changed rows, and reads deduplicate to the latest row per key.
    The table is compacted once ``compact_after`` batches have been appended.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        compact_after: int = 50,
    ):
        super().__init__(warehouse, name)
        self.keys = keys
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._latest().drop("_batch")

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's changed rows. Replaying a batch is idempotent."""
        versioned_df = batch_df.withColumn("_batch", F.lit(batch_id).cast("long"))
        if not self.warehouse.exists(self.name):
            self.warehouse.write(self.name, versioned_df)
            return
        # Write replayed batches too, because Spark commits state only when the batch is evaluated.
        self.warehouse.append(self.name, versioned_df)
        if len(self.warehouse.loads(self.name)) >= self.compact_after:
            self.warehouse.write(self.name, self._latest())

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.outputMode("update").foreachBatch(self.upsert)

    def _latest(self) -> DataFrame:
        return dedup_keep_first(
            self.warehouse.read(self.name), self.keys, [F.desc("_batch")]
        )
