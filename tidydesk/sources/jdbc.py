"""Read and write tables in an external SQL database over parallel JDBC connections."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

SETTINGS_PREFIX = "spark.tidydesk.jdbc."


class IncompleteWriteError(RuntimeError):
    """Raised when the target table's row count does not match the source after a write."""


@dataclass(frozen=True)
class Database:
    """Database connection settings. ``options`` are Spark's JDBC options, such as user and password."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """Load connection settings from ``spark.tidydesk.jdbc.*``, or return None if ``url`` is not set."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        url = options.pop("url", None)
        connections = int(options.pop("connections", cls.connections))
        return cls(url, options, connections) if url else None


def _load(spark: SparkSession, database: Database, **options) -> DataFrame:
    return (
        spark.read.format("jdbc")
        .options(**database.options)
        .options(url=database.url, **options)
        .load()
    )


def count_rows(spark: SparkSession, database: Database, table: str) -> int:
    """Return a table's row count, pushing the count down to the database."""
    return _load(
        spark, database, query=f"SELECT COUNT(*) AS stored_rows FROM {table}"
    ).first()[0]


def write_jdbc(
    df: DataFrame, database: Database, table: str, max_attempts: int = 3
) -> None:
    """Overwrite a database table with the rows of ``df``.

    Each task commits independently, so a task that fails just after its commit inserts duplicates
    when retried. The row count is therefore validated, and the write is retried on a mismatch.
    """
    expected_count = df.count()
    writer = df.repartition(database.connections).write.mode("overwrite")
    for _ in range(max_attempts):
        writer.jdbc(
            database.url, table, properties={"batchsize": "10000", **database.options}
        )
        actual_count = count_rows(df.sparkSession, database, table)
        if actual_count == expected_count:
            return
    raise IncompleteWriteError(
        f"{table} holds {actual_count} rows instead of {expected_count}"
    )


def read_jdbc(
    spark: SparkSession,
    database: Database,
    table: str,
    partition_column: str | None = None,
) -> DataFrame:
    """Read a full database table, range-partitioned on the numeric ``partition_column`` if given.

    Rows where that column is null are read into the first partition.
    """
    unpartitioned_df = _load(spark, database, dbtable=table)
    if partition_column is None:
        return unpartitioned_df
    column = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        database.url
    ).quoteIdentifier(partition_column)
    low, high = _load(
        spark,
        database,
        query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}",
    ).first()
    if low is None:
        return unpartitioned_df
    lower, upper = (int(max(min(bound, 2**62), -(2**62))) for bound in (low, high))
    partition_options = {
        "lowerBound": lower,
        "upperBound": upper,
        "numPartitions": database.connections,
    }
    return _load(
        spark,
        database,
        dbtable=table,
        partitionColumn=partition_column,
        **partition_options,
    )
