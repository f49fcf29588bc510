"""Maintenance updates to the stored clean tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.operators.summaries import alias_columns, union_all
from tidydesk.schemas import TABLES, Table
from tidydesk.session import run_concurrently
from tidydesk.sources.warehouse import Warehouse


def reassign_manager(warehouse: Warehouse, old_name: str, new_name: str) -> DataFrame:
    """Replace exact matches of a manager name in the four clean tables and return summary counts per table.

    Each table is updated in a single commit. Tables with no matching rows are not rewritten.
    """
    manager = F.col("manager_name")

    def update_table(table: Table) -> DataFrame:
        stored_df = warehouse.read(table.clean_name)
        match_count = stored_df.filter(manager == old_name).count()
        if match_count:
            stored_df = warehouse.write(
                table.clean_name,
                stored_df.replace({old_name: new_name}, subset=["manager_name"]),
            )
        metrics = {
            "table_name": F.lit(table.name),
            "row_count": F.count("*"),
            "updated_rows": F.lit(match_count).cast("long"),
            "old_name_rows": F.count_if(manager == old_name),
            "new_name_rows": F.count_if(manager == new_name),
            "managers": F.count_distinct(manager),
        }
        return stored_df.agg(*alias_columns(metrics))

    return union_all(
        run_concurrently(
            warehouse.spark, *[partial(update_table, table) for table in TABLES]
        )
    )
