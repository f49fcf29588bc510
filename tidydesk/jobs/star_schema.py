"""Star schema for the dashboard: four fact tables with conformed agent, customer, team and manager dimensions.

``dim_<dimension>`` assigns each member a surrogate key that is stable across loads. ``fact_<table>`` holds the cleaned
rows with each natural key replaced by a ``<dimension>_key``, so one filter applies to every dashboard page.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.dates import parse_month
from tidydesk.functions.text import folded, title_case
from tidydesk.operators.joins import join_in_buckets
from tidydesk.operators.ordering import number_rows
from tidydesk.operators.summaries import group_summary, union_all, union_labelled
from tidydesk.plans.dataset import Tables
from tidydesk.schemas import INTERACTION, PERFORMANCE, SCHEDULE, SURVEY, TABLES, Table
from tidydesk.session import default_settings, run_concurrently
from tidydesk.sources.scratch import checkpoint_table, releasing_scratch
from tidydesk.sources.warehouse import Warehouse

# How each dimension normalises its natural key, and the source column for that key in each table.
_DIMENSION_NORMALISERS = {
    "agent": folded,
    "customer": lambda name: F.col(name).cast("string"),
    "team": title_case,
    "manager": title_case,
}
_DIMENSION_COLUMNS = {
    INTERACTION.name: {
        "agent": "agent_id",
        "customer": "person_id",
        "team": "team_name",
        "manager": "manager_name",
    },
    SURVEY.name: {
        "agent": "agent_id",
        "customer": "employee_id",
        "manager": "manager_name",
    },
    PERFORMANCE.name: {
        "agent": "employee_id",
        "team": "team_name",
        "manager": "manager_name",
    },
    SCHEDULE.name: {"team": "team_name", "manager": "manager_name"},
}
_ROW_COUNT_COLUMNS = dict(
    zip(
        _DIMENSION_COLUMNS,
        ("interaction_rows", "survey_rows", "performance_rows", "schedule_rows"),
    )
)

# Each task sorts its rows into buckets, and rows are 10x larger in memory than on disk. Small splits avoid spills.
_FACT_WRITE_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.parquet.compression.codec": "zstd",
}


class ReferentialIntegrityError(RuntimeError):
    """Raised when a foreign key in a fact table does not match exactly one dimension member."""


def filter_before_date(clean: Tables, cutoff_date: str) -> Tables:
    """Return the rows whose recorded date, or report month start, is before the ISO date ``cutoff_date``."""

    def get_date_column(table: Table) -> Column:
        return (
            parse_month("report_month")
            if table is PERFORMANCE
            else F.col("recorded_date")
        )

    return Tables(
        *(
            df.filter(get_date_column(table) < F.lit(cutoff_date).cast("date"))
            for table, df in clean.items()
        )
    )


def _insert_new_members(
    warehouse: Warehouse, clean: Tables, dimension: str, load: int
) -> None:
    """Insert members missing from the dimension, assigning the next surrogate keys in name order."""
    dim_table = f"dim_{dimension}"
    sources = [
        (df, _DIMENSION_COLUMNS[table.name][dimension])
        for table, df in clean.items()
        if dimension in _DIMENSION_COLUMNS[table.name]
    ]
    raw_members_df = union_all(
        df.select(F.col(column).alias("member")) for df, column in sources
    ).distinct()
    members_df = raw_members_df.select(
        _DIMENSION_NORMALISERS[dimension]("member").alias("member")
    ).distinct()
    max_key = 0
    if table_exists := warehouse.exists(dim_table):
        members_df = members_df.join(warehouse.read(dim_table), "member", "left_anti")
        max_key = warehouse.read(dim_table).agg(F.max("member_key")).first()[0] or 0
    members_df = checkpoint_table(members_df)
    if not (table_exists and members_df.isEmpty()):
        dim_columns = {
            "member_key": F.col("member_key") + max_key,
            "first_load": F.lit(load),
        }
        new_members_df = number_rows(
            members_df, [], ["member"], "member_key"
        ).withColumns(dim_columns)
        (warehouse.append if table_exists else warehouse.write)(
            dim_table, new_members_df
        )


def _replace_facts(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Look up surrogate keys and overwrite the fact table. Customers join first, as only they outgrow a broadcast."""
    source_columns = _DIMENSION_COLUMNS[table.name]
    output_columns = [
        *rows.drop(*source_columns.values()).columns,
        *(f"{dimension}_key" for dimension in source_columns),
    ]
    with releasing_scratch(warehouse.spark):
        for dimension in sorted(source_columns, key=lambda name: name != "customer"):
            dim_df = warehouse.read(f"dim_{dimension}").select(
                "member", F.col("member_key").alias(f"{dimension}_key")
            )
            normalised_df = rows.withColumn(
                "member", _DIMENSION_NORMALISERS[dimension](source_columns[dimension])
            ).drop(source_columns[dimension])
            if dimension == "customer":
                rows = join_in_buckets(normalised_df, dim_df, "member")
            else:
                rows = normalised_df.join(dim_df, "member", "left")
        warehouse.write(f"fact_{table.name}", rows.select(*output_columns))


def _count_facts_by_key(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each fact table that reference each dimension key."""

    def unpivot_foreign_keys(table: Table) -> DataFrame:
        key_columns = [
            F.col(f"{dimension}_key").alias(dimension)
            for dimension in _DIMENSION_COLUMNS[table.name]
        ]
        return warehouse.read(f"fact_{table.name}").unpivot(
            [], key_columns, "dimension", "member_key"
        )

    foreign_keys_df = union_labelled(
        {table.name: unpivot_foreign_keys(table) for table in TABLES}, "table"
    )
    counts = {
        name: F.count_if(F.col("table") == table)
        for table, name in _ROW_COUNT_COLUMNS.items()
    }
    return group_summary(foreign_keys_df, ["dimension", "member_key"], counts)


def _read_dimension_members(warehouse: Warehouse) -> DataFrame:
    return union_labelled(
        {
            dimension: warehouse.read(f"dim_{dimension}")
            for dimension in _DIMENSION_NORMALISERS
        },
        "dimension",
    )


def check_referential_integrity(warehouse: Warehouse) -> None:
    """Raise unless every foreign key in every fact table matches exactly one dimension member."""
    join_keys = ["dimension", "member_key"]
    unique_keys_df = (
        _read_dimension_members(warehouse)
        .groupBy(*join_keys)
        .count()
        .filter("count = 1")
    )
    if (
        violations := _count_facts_by_key(warehouse)
        .join(unique_keys_df, join_keys, "left_anti")
        .select(*join_keys)
        .take(5)
    ):
        raise ReferentialIntegrityError(
            f"Keys without exactly one member include {[tuple(row) for row in violations]}"
        )


def load_star_schema(warehouse: Warehouse, clean: Tables, load: int) -> None:
    """Insert new members under load number ``load``, overwrite the fact tables, and check referential integrity.

    Dimensions are append-only and written first, so an interrupted load leaves valid keys and is safe to rerun.
    """
    spark = warehouse.spark
    with releasing_scratch(spark):
        run_concurrently(
            spark,
            *[
                partial(_insert_new_members, warehouse, clean, dimension, load)
                for dimension in _DIMENSION_NORMALISERS
            ],
        )
    with default_settings(spark, _FACT_WRITE_CONF):
        run_concurrently(
            spark,
            *[
                partial(_replace_facts, warehouse, table, df)
                for table, df in clean.items()
            ],
        )
    check_referential_integrity(warehouse)


def count_facts_by_member(warehouse: Warehouse) -> DataFrame:
    """Return each member with its surrogate key, the load that inserted it, and its row count in each fact table."""
    counts_df = _read_dimension_members(warehouse).join(
        _count_facts_by_key(warehouse), ["dimension", "member_key"], "left"
    )
    return counts_df.select(
        "dimension", "member", "member_key", "first_load", *_ROW_COUNT_COLUMNS.values()
    ).fillna(0)
