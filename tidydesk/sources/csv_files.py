"""Read and write CSV in two dialects: with a header for users and dashboards, and fully quoted for databases.

Each export writes part files to ``<directory>/<name>``. Exporting again overwrites only that
subdirectory.
"""

import csv
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidydesk.functions.delimited import HEADER_REPLACEMENTS, quote_text, unescape_text
from tidydesk.operators.repair import update_columns
from tidydesk.schemas import SchemaError
from tidydesk.session import run_concurrently
from tidydesk.sources.filesystem import first_line

NULL_MARKER = r"\N"

# Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
_ROWS_PER_FILE = 1_000_000
_HEADER_READERS = 16
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _normalize_column_names(
    headers: Iterable[str], aliases: Mapping[str, str]
) -> list[str]:
    normalized = (
        header.strip(" ").lower().translate(str.maketrans(HEADER_REPLACEMENTS))
        for header in headers
    )
    names = [aliases.get(name, name) for name in normalized]
    duplicates = [name for name, count in Counter(names).items() if name and count > 1]
    if duplicates:
        raise SchemaError(f"Several headers become {', '.join(duplicates)}")
    return names


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, replacing spaces with ``_`` and ``%`` with ``pct``."""
    return df.toDF(*_normalize_column_names(df.columns, {}))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Read CSV files that share a header. Empty fields become null; whitespace and strings like ``NA`` are preserved.

    With a schema, a mismatched header or malformed record fails the job. Without one, types are inferred in an
    extra pass and the normalised headers become column names. Set ``splittable`` only if no value contains a
    line break; it allows multiple tasks to read one file.
    """
    reader = spark.read.options(
        **_DIALECT,
        header=True,
        multiLine=not splittable,
        mode="FAILFAST",
        enforceSchema=False,
    )
    if schema is None:
        return normalize_headers(reader.csv(path, inferSchema=True))
    return reader.csv(path, schema=schema)


def group_files_by_header(
    spark: SparkSession, path: str, aliases: Mapping[str, str]
) -> dict[tuple[str, ...], list[str]]:
    """Group the files under ``path`` by their normalised header columns, skipping empty files."""
    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        headers = list(pool.map(partial(first_line, spark), files))
    files_by_header = defaultdict(list)
    for file, header in zip(files, headers):
        if header is not None:
            [fields] = csv.reader([header.removeprefix("\N{BYTE ORDER MARK}")])
            files_by_header[tuple(_normalize_column_names(fields, aliases))].append(
                file
            )
    return dict(files_by_header)


def read_by_header(
    spark: SparkSession,
    files: Sequence[str],
    header_cols: Sequence[str],
    schema: StructType,
    splittable: bool = False,
) -> DataFrame:
    """Read files with columns ``header_cols`` into ``schema``. Missing columns are null and unknown ones are ignored.

    Adds the source ``file_name`` and a ``malformed`` column, which holds the raw text of records with the wrong
    number of fields or a value that cannot be parsed.
    """
    if not set(header_cols) & set(schema.names):
        raise SchemaError(f"The header of {files[0]} names no known column")
    read_schema = StructType()
    for index, name in enumerate(header_cols):
        read_schema.add(
            f"_{index}", schema[name].dataType if name in schema.names else StringType()
        )
    # Disable column pruning so the parser detects records with too few or too many fields.
    permissive_options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "malformed",
        "columnPruning": False,
    }
    reader = spark.read.options(
        **_DIALECT, **permissive_options, header=True, multiLine=not splittable
    )
    parsed_df = reader.csv(
        [_GLOB_CHARACTER.sub(r"\\\g<0>", file) for file in files],
        read_schema.add("malformed", "string"),
    )
    source_cols = {name: F.col(f"_{index}") for index, name in enumerate(header_cols)}
    output_cols = [
        source_cols.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return parsed_df.select(
        *output_cols, F.col("_metadata.file_path").alias("file_name"), "malformed"
    )


def export_csv(tables: Mapping[str, DataFrame], directory: str) -> None:
    """Write each table as CSV with a header, null as an empty field and dates as ``yyyy-MM-dd``."""

    def write_table(name: str) -> None:
        writer = tables[name].write.options(
            **_DIALECT, header=True, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
        )
        writer.mode("overwrite").csv(f"{directory}/{name}")

    if tables:
        run_concurrently(
            next(iter(tables.values())).sparkSession,
            *[partial(write_table, name) for name in tables],
        )


def export_quoted_csv(df: DataFrame, directory: str, name: str) -> None:
    r"""Write CSV without a header, with every value in double quotes and null as an unquoted ``\N``.

    Backslashes and line breaks in strings are escaped, so each record is one line, the files are
    splittable, and the literal string ``\N`` is never read as null.
    """
    quote = F.lit('"')
    quoted_values = [
        (
            quote_text(column)
            if dtype == "string"
            else F.concat(quote, F.col(column).cast("string"), quote)
        )
        for column, dtype in df.dtypes
    ]
    line = F.concat_ws(
        ",", *[F.coalesce(value, F.lit(NULL_MARKER)) for value in quoted_values]
    )
    df.select(line).write.mode("overwrite").text(f"{directory}/{name}", lineSep="\n")


def read_quoted_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`export_quoted_csv`."""
    reader = spark.read.options(
        **_DIALECT, nullValue=NULL_MARKER, lineSep="\n", mode="FAILFAST"
    )
    string_cols = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    return update_columns(reader.csv(path, schema=schema), unescape_text, string_cols)
