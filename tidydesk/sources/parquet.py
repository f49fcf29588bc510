"""Read input tables from ``<folder>/<table>.parquet`` (a file or a folder of files) or from a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tidydesk.operators.repair import nullify_non_finite
from tidydesk.schemas import RAW_SCHEMAS, require_schema
from tidydesk.sources.warehouse import Warehouse


def table_path(folder: str, table: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{folder}/{table}.parquet"


def read_parquet(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table from a data folder without validation or cleaning."""
    return spark.read.parquet(table_path(folder, table))


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table, validate it against its declared schema, and replace NaN and infinities with null.

    A warehouse table committed to the folder takes precedence over plain Parquet files.
    """
    warehouse = Warehouse(spark, str(folder))
    df = (
        warehouse.read(table)
        if warehouse.exists(table)
        else read_parquet(spark, folder, table)
    )
    return nullify_non_finite(require_schema(df, RAW_SCHEMAS[table], table))
