"""Schema definitions for the raw and clean tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
AMOUNT = DecimalType(10, 2)
SMALL_AMOUNT = DecimalType(5, 2)

# Alternative types that other writers use for the same values; these are cast to the expected type on read.
_COMPATIBLE_TYPES = {
    "double": ("float", "int", "bigint"),
    "bigint": ("int",),
    "timestamp_ntz": ("timestamp",),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


@dataclass(frozen=True)
class Table:
    """A source table, with its name and schema at each pipeline stage."""

    name: str
    clean_name: str
    final_name: str
    raw: StructType
    clean: StructType


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


INTERACTION = Table(
    name="interaction",
    clean_name="interaction_clean",
    final_name="interaction_final",
    raw=_build_schema(
        interaction_id=TEXT,
        agent_id=TEXT,
        agent_first_name=TEXT,
        agent_last_name=TEXT,
        agent_location=TEXT,
        person_id=DOUBLE,
        employee_first_name=TEXT,
        employee_last_name=TEXT,
        country=TEXT,
        channel=TEXT,
        interaction_date=TEXT,
        interaction_time=TEXT,
        handle_time_seconds=DOUBLE,
        hold_time_seconds=DOUBLE,
        wrap_time_seconds=DOUBLE,
        call_disposition=TEXT,
        callback_flag=TEXT,
        manager_name=TEXT,
        team_name=TEXT,
        shift=TEXT,
        business_domain=TEXT,
    ),
    clean=_build_schema(
        interaction_id=TEXT,
        agent_id=TEXT,
        agent_name=TEXT,
        agent_location=TEXT,
        person_id=BIGINT,
        employee_name=TEXT,
        country=TEXT,
        channel=TEXT,
        interaction_date=DATE,
        interaction_time=TEXT,
        handle_time_seconds=AMOUNT,
        hold_time_seconds=AMOUNT,
        wrap_time_seconds=AMOUNT,
        call_disposition=TEXT,
        callback_flag=TEXT,
        manager_name=TEXT,
        team_name=TEXT,
        shift=TEXT,
        business_domain=TEXT,
        copy_rank=INT,
        recorded_date=DATE,
    ),
)

PERFORMANCE = Table(
    name="performance",
    clean_name="performance_clean",
    final_name="performance_final",
    raw=_build_schema(
        employee_id=TEXT,
        agent_name=TEXT,
        manager_name=TEXT,
        team_name=TEXT,
        report_month=TEXT,
        schedule_adherence_pct=DOUBLE,
        resource_utilization_pct=DOUBLE,
        comms_audit_score=DOUBLE,
        nice_evaluation_score=DOUBLE,
        kc_quiz_score=DOUBLE,
        aht_seconds=DOUBLE,
        total_callbacks=DOUBLE,
        callback_rate_pct=DOUBLE,
        average_hold_time_seconds=DOUBLE,
    ),
    clean=_build_schema(
        employee_id=TEXT,
        agent_name=TEXT,
        manager_name=TEXT,
        team_name=TEXT,
        report_month=TEXT,
        schedule_adherence_pct=AMOUNT,
        resource_utilization_pct=AMOUNT,
        comms_audit_score=AMOUNT,
        nice_evaluation_score=AMOUNT,
        kc_quiz_score=AMOUNT,
        aht_seconds=AMOUNT,
        total_callbacks=BIGINT,
        callback_rate_pct=AMOUNT,
        average_hold_time_seconds=AMOUNT,
        filled_columns=TEXT,
    ),
)

SURVEY = Table(
    name="survey_report",
    clean_name="survey_clean",
    final_name="survey_final",
    raw=_build_schema(
        survey_id=TEXT,
        interaction_id=TEXT,
        employee_id=DOUBLE,
        employee_name=TEXT,
        agent_id=TEXT,
        agent_name=TEXT,
        channel=TEXT,
        survey_date=TEXT,
        csat_score=DOUBLE,
        dsat_flag=TEXT,
        verbatim_comment=TEXT,
        country=TEXT,
        manager_name=TEXT,
    ),
    clean=_build_schema(
        survey_id=TEXT,
        interaction_id=TEXT,
        employee_id=BIGINT,
        employee_name=TEXT,
        agent_id=TEXT,
        agent_name=TEXT,
        channel=TEXT,
        survey_date=DATE,
        csat_score=SMALL_AMOUNT,
        dsat_flag=TEXT,
        verbatim_comment=TEXT,
        country=TEXT,
        manager_name=TEXT,
        recorded_date=DATE,
    ),
)

SCHEDULE = Table(
    name="schedule_adherence",
    clean_name="schedule_adherence_clean",
    final_name="schedule_adherence_final",
    raw=_build_schema(
        schedule_date=TEXT,
        team_name=TEXT,
        manager_name=TEXT,
        scheduled_hours=DOUBLE,
        actual_hours=DOUBLE,
        adherence_pct=DOUBLE,
        shrinkage_pct=DOUBLE,
        agents_scheduled=DOUBLE,
        agents_present=DOUBLE,
    ),
    clean=_build_schema(
        schedule_date=DATE,
        team_name=TEXT,
        manager_name=TEXT,
        scheduled_hours=AMOUNT,
        actual_hours=AMOUNT,
        adherence_pct=SMALL_AMOUNT,
        shrinkage_pct=SMALL_AMOUNT,
        agents_scheduled=BIGINT,
        agents_present=BIGINT,
        recorded_date=DATE,
        filled_columns=TEXT,
    ),
)

TABLES = (INTERACTION, PERFORMANCE, SURVEY, SCHEDULE)

# Additional inputs: late-arriving and corrected interaction records, and raw CSV lines awaiting ingestion.
FEED = "interaction_feed"
CSV_LINES = "csv_lines"

RAW_SCHEMAS = {
    **{table.name: table.raw for table in TABLES},
    FEED: StructType(
        [
            *_build_schema(delivery_id=BIGINT, received_at=TimestampNTZType()),
            *INTERACTION.raw,
        ]
    ),
    CSV_LINES: _build_schema(
        line_id=BIGINT,
        file_name=TEXT,
        target_table=TEXT,
        line_no=BIGINT,
        line_text=TEXT,
    ),
}


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Raise ``SchemaError`` if any is missing or incompatible."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'absent')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) not in (dtype, *_COMPATIBLE_TYPES.get(dtype, ()))
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    if df.dtypes == list(expected_types.items()):
        return df
    return df.select(*[df[name].cast(dtype) for name, dtype in expected_types.items()])
