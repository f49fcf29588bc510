"""Test helpers for building small raw tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidydesk.operators.repair import nullify_non_finite
from tidydesk.schemas import RAW_SCHEMAS

# One valid row per table. All people and teams in the tests are fictional.
_INTERACTION = {
    "interaction_id": "C1",
    "agent_id": "A1",
    "agent_first_name": "Nora",
    "agent_last_name": "Diaz",
    "agent_location": "Harbour",
    "person_id": 100000001.0,
    "employee_first_name": "Ivo",
    "employee_last_name": "Lund",
    "country": "US",
    "channel": "call",
    "interaction_date": "2025-03-04",
    "interaction_time": "10:00:00",
    "handle_time_seconds": 300.0,
    "hold_time_seconds": 30.0,
    "wrap_time_seconds": 20.0,
    "call_disposition": "Resolved",
    "callback_flag": "no",
    "manager_name": "Mia Wren",
    "team_name": "Team Alpha",
    "shift": "Morning",
    "business_domain": "Payroll",
}
VALID_ROWS = {
    "interaction": _INTERACTION,
    "interaction_feed": {
        "delivery_id": 1,
        "received_at": datetime(2025, 3, 10),
        **_INTERACTION,
    },
    "performance": {
        "employee_id": "A1",
        "agent_name": "Nora Diaz",
        "manager_name": "Mia Wren",
        "team_name": "Team Alpha",
        "report_month": "2025-03",
        "schedule_adherence_pct": 90.0,
        "resource_utilization_pct": 80.0,
        "comms_audit_score": 85.0,
        "nice_evaluation_score": 75.0,
        "kc_quiz_score": 70.0,
        "aht_seconds": 500.0,
        "total_callbacks": 12.0,
        "callback_rate_pct": 5.0,
        "average_hold_time_seconds": 100.0,
    },
    "survey_report": {
        "survey_id": "S1",
        "interaction_id": "C1",
        "employee_id": 100000001.0,
        "employee_name": "Ivo Lund",
        "agent_id": "A1",
        "agent_name": "Nora Diaz",
        "channel": "call",
        "survey_date": "2025-03-05",
        "csat_score": 5.0,
        "dsat_flag": "no",
        "verbatim_comment": "Fine.",
        "country": "US",
        "manager_name": "Mia Wren",
    },
    "schedule_adherence": {
        "schedule_date": "2025-03-04",
        "team_name": "Team Alpha",
        "manager_name": "Mia Wren",
        "scheduled_hours": 8.0,
        "actual_hours": 7.0,
        "adherence_pct": 90.0,
        "shrinkage_pct": 15.0,
        "agents_scheduled": 10.0,
        "agents_present": 8.0,
    },
}


def make_raw_row(table: str, **overrides) -> dict:
    """Return the table's valid raw row with the given column overrides applied."""
    assert overrides.keys() <= VALID_ROWS[table].keys()
    return VALID_ROWS[table] | overrides


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table using the raw table's declared schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_SCHEMAS[table]))


def make_raw_df(spark: SparkSession, table: str, *row_overrides: dict) -> DataFrame:
    """Build a raw DataFrame with one row per dict of overrides to the valid row."""
    rows = make_arrow_table(
        table, (make_raw_row(table, **overrides) for overrides in row_overrides)
    )
    return nullify_non_finite(spark.createDataFrame(rows, RAW_SCHEMAS[table]))


def make_df(spark: SparkSession, ddl: str, rows: Iterable) -> DataFrame:
    """Build a DataFrame from tuples, or from scalars if the schema has a single column."""
    schema = StructType.fromDDL(ddl)
    records = [
        dict(zip(schema.names, values if len(schema) > 1 else [values], strict=True))
        for values in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write every raw table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in RAW_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def collect_sorted_tuples(df: DataFrame, *cols: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return _sort_nulls_first(map(tuple, (df.select(*cols) if cols else df).collect()))


def values(df: DataFrame, column) -> list:
    """Collect one column or expression as a list, preserving row order."""
    return [row[0] for row in df.select(column).collect()]


def _sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows are equal, ignoring order and allowing for floating-point error."""
    assert len(actual) == len(expected)
    float_indices = {
        i
        for row in [*actual, *expected]
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        exact = [value for i, value in enumerate(row) if i not in float_indices]
        rounded = [row[i] and float(f"{row[i]:.7g}") for i in sorted(float_indices)]
        return [(value is not None, value) for value in [*exact, *rounded]]

    def values_match(i: int, a, b) -> bool:
        return a == b or (
            i in float_indices
            and None not in (a, b)
            and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        )

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            values_match(i, *pair)
            for i, pair in enumerate(zip(left, right, strict=True))
        ), (left, right)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame matches a DuckDB query result, comparing only the columns the query returns."""
    expected = run_sql(data_dir, sql)
    actual = df.select(*expected.column_names).toArrow()
    assert_same_rows(
        *[list(zip(*result.to_pydict().values())) for result in (actual, expected)]
    )
