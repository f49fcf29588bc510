"""Manage Spark catalog tables for teams that query them by name in SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidydesk.operators.repair import conform
from tidydesk.sources.warehouse import Warehouse


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database at ``location`` if it does not exist."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER({name}) LOCATION {folder}",
        name=database,
        folder=location,
    )


def materialize(df: DataFrame, table_name: str, path: str | None = None) -> DataFrame:
    """Save ``df`` as a Parquet table, at ``path`` if given, overwriting any existing table of that name."""
    writer = df.write.format("parquet").mode("overwrite")
    (writer.option("path", path) if path else writer).saveAsTable(table_name)
    return df.sparkSession.table(table_name)


def publish(df: DataFrame, warehouse: Warehouse, database: str, name: str) -> None:
    """Overwrite a warehouse table and update its catalog entry. If the write fails, both are left unchanged."""
    spark = df.sparkSession
    qualified_name = f"{database}.{name}"
    written_df = warehouse.write(name, df)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER({name})", name=qualified_name)
    spark.catalog.createTable(
        qualified_name, warehouse.folder(name), "parquet", written_df.schema
    )


def append_typed(df: DataFrame, table_name: str, schema: StructType) -> None:
    """Cast columns to ``schema`` by position and append the rows, creating the table if it does not exist."""
    conform(df.toDF(*schema.names), schema).write.format("parquet").mode(
        "append"
    ).saveAsTable(table_name)
