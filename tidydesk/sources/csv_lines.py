"""Parse CSV files stored as a table of lines: ``file_name``, ``target_table``, ``line_no`` and ``line_text``.

Line 1 of each file is its header. Lines are parsed independently, so a large file is distributed
across the cluster just like many small ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from tidydesk.functions.delimited import header_name, split_fields
from tidydesk.functions.numbers import is_decimal_number
from tidydesk.operators.audit import any_of
from tidydesk.operators.repair import coerce_types, conform
from tidydesk.operators.summaries import group_summary
from tidydesk.schemas import Table
from tidydesk.sources.scratch import checkpoint_table

_HEADER, _ACCEPTED = "header", "accepted"


def _with_fields(lines: DataFrame) -> DataFrame:
    # Using explode prevents Spark from inlining the split into every filter that references the column.
    return lines.filter(F.col("line_text") != "").withColumn(
        "fields", F.explode(F.array(split_fields("line_text")))
    )


def _headers(lines: DataFrame) -> DataFrame:
    return _with_fields(lines.filter(F.col("line_no") == 1)).withColumn(
        "names", F.transform("fields", header_name)
    )


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    return _with_fields(lines.filter(F.col("line_no") > 1))


def _extract_field_values(table: Table) -> dict[str, Column]:
    """Map each column to its string field by position, converting empty strings to null."""
    return {
        name: F.nullif(F.get("fields", index), F.lit(""))
        for index, name in enumerate(table.raw.names)
    }


def _classify_line(table: Table) -> Column:
    values = _extract_field_values(table)
    numeric_values = [
        values[field.name]
        for field in table.raw
        if isinstance(field.dataType, NumericType)
    ]
    return (
        F.when(F.col("line_no") == 1, _HEADER)
        .when(F.isnull("fields"), "bad_quotes")
        .when(F.size("fields") != len(values), "field_count")
        .when(
            any_of(~is_decimal_number(value) for value in numeric_values),
            "not_a_number",
        )
        .otherwise(_ACCEPTED)
    )


def parse_lines(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Parse and classify the tables' lines once, and checkpoint them partitioned by target table and ``outcome``.

    The three public functions that take this result then read only the partitions they need.
    """
    outcome = F.coalesce(
        *[
            F.when(F.col("target_table") == table.name, _classify_line(table))
            for table in tables
        ]
    )
    target_lines = lines.filter(
        F.col("target_table").isin([table.name for table in tables])
        & (F.col("line_no") >= 1)
    )
    classified = _with_fields(target_lines).withColumn("outcome", outcome)
    classified = classified.withColumn(
        "line_text", F.when(F.col("outcome") != _ACCEPTED, F.col("line_text"))
    )
    return checkpoint_table(classified, ["target_table", "outcome"]).select(
        *classified.columns
    )


def _filter_partition(parsed: DataFrame, table: Table, outcome: str) -> DataFrame:
    return parsed.filter(
        (F.col("target_table") == table.name) & (F.col("outcome") == outcome)
    )


def get_accepted_records(parsed: DataFrame, table: Table) -> DataFrame:
    """Return the table's well-formed records in its raw schema. Fields are mapped by position and not cleaned."""
    return conform(
        _filter_partition(parsed, table, _ACCEPTED).withColumns(
            _extract_field_values(table)
        ),
        table.raw,
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return lines with malformed quotes, a wrong field count or an invalid number, along with the ``reason``."""
    rejected = parsed.filter(~F.col("outcome").isin(_HEADER, _ACCEPTED))
    return rejected.drop("fields").withColumnRenamed("outcome", "reason")


def validate_headers(parsed: DataFrame, table: Table) -> DataFrame:
    """Return the normalised header of each of the table's files and whether it matches the declared columns."""
    names = F.transform("fields", header_name)
    matches_schema = names.eqNullSafe(F.lit(table.raw.names)).alias("as_declared")
    return _filter_partition(parsed, table, _HEADER).select(
        "file_name", "target_table", names.alias("column_names"), matches_schema
    )


def parse_records_permissive(
    lines: DataFrame, table: Table, types: Mapping[str, DataType]
) -> DataFrame:
    """Parse records with the expected field count. Failed casts become null and are counted in ``failed_values``."""
    non_null_count = sum(F.isnotnull(name).cast("int") for name in types)
    records = _parse_data_lines(
        lines.filter(F.col("target_table") == table.name)
    ).filter(F.size("fields") == len(table.raw))
    records = records.withColumns(_extract_field_values(table))
    converted = coerce_types(records.withColumn("delivered", non_null_count), types)
    return converted.select(
        "line_id",
        *table.raw.names,
        (F.col("delivered") - non_null_count).alias("failed_values")
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer each file's normalised column names and types: ``double`` if all values are numeric, else ``string``.

    Values are aggregated by file, field count and position before the join with the headers, so
    only the counts are shuffled.
    """
    join_keys = ["file_name", "width", "place"]
    field_count = F.size("fields").alias("width")
    values = _parse_data_lines(lines).select(
        "file_name", field_count, F.posexplode("fields").alias("place", "value")
    )
    counts = group_summary(
        values,
        join_keys,
        {
            "value_count": F.count_if(F.col("value") != ""),
            "numeric_count": F.count_if(is_decimal_number("value")),
        },
    )
    columns = (
        _headers(lines)
        .select(
            "file_name",
            field_count,
            "names",
            F.posexplode("fields").alias("place", "raw_name"),
        )
        .withColumn("column_name", F.get("names", "place"))
        .withColumn(
            "name_collides",
            F.col("width") - F.size(F.array_remove("names", F.col("column_name"))) > 1,
        )
    )
    is_numeric = (F.col("value_count") > 0) & (
        F.col("value_count") == F.col("numeric_count")
    )
    return (
        columns.join(counts, join_keys, "left")
        .fillna(0, ["value_count", "numeric_count"])
        .select(
            "file_name",
            (F.col("place") + 1).alias("position"),
            "raw_name",
            "column_name",
            "name_collides",
            "value_count",
            "numeric_count",
            F.when(is_numeric, "double").otherwise("string").alias("inferred_type"),
        )
    )
