"""Named Parquet tables under one root folder, with atomic overwrites and appends.

Spark's built-in overwrite deletes a table before writing the new rows, so a job that fails midway
loses the data, and a job cannot overwrite the table it reads. Here each table alternates between
two folders, and a small commit file records which one is current::

    <root>/<table>/a/, b/             the rows, as plain Parquet
    <root>/<table>/a/_loads/<label>/  rows appended since the last overwrite
    <root>/<table>/_commits/<n>.json  the current folder, schema and loads

Data is written before the commit file. Concurrent writes to the same table are not supported.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidydesk.schemas import SchemaError
from tidydesk.sources.filesystem import read_latest_record, write_record
from tidydesk.sources.scratch import allocate_scratch_folder


@dataclass(frozen=True)
class _Commit:
    number: int
    folder: str
    schema: dict
    loads: list[str]


class Warehouse:
    """Read and write the tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self._current(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read the latest committed snapshot. It stays valid after the next overwrite, but not the one after that."""
        commit = self._require(name)
        folder = f"{self.root}/{name}/{commit.folder}"
        paths = [folder, *(f"{folder}/_loads/{label}" for label in commit.loads)]
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            *paths
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table and return the stored result. ``df`` may read from the same table."""
        current = self._current(name)
        folder = "b" if current and current.folder == "a" else "a"
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/{folder}")
        self._commit(
            name,
            _Commit(
                current.number + 1 if current else 1, folder, df.schema.jsonValue(), []
            ),
        )
        return self.read(name)

    def append(self, name: str, df: DataFrame, label: str | None = None) -> None:
        """Append rows to a table, matching columns by name. New columns are null in existing rows.

        A load is skipped if the table already has its ``label``, which makes retries idempotent.
        """
        current = self._require(name)
        label = label or f"load-{current.number + 1}"
        if label in current.loads:
            return
        schema = _merge_schemas(StructType.fromJson(current.schema), df.schema, name)
        df.write.mode("overwrite").parquet(
            f"{self.root}/{name}/{current.folder}/_loads/{label}"
        )
        self._commit(
            name,
            _Commit(
                current.number + 1,
                current.folder,
                schema.jsonValue(),
                [*current.loads, label],
            ),
        )

    def version(self, name: str) -> int:
        """Return the table's version number, which increments with every commit."""
        return self._require(name).number

    def folder(self, name: str) -> str:
        """Return the Parquet folder written by the table's last overwrite."""
        return f"{self.root}/{name}/{self._require(name).folder}"

    def loads(self, name: str) -> list[str]:
        """Return the labels of the loads appended since the table's last overwrite."""
        return self._require(name).loads

    def _current(self, name: str) -> _Commit | None:
        record = read_latest_record(self.spark, f"{self.root}/{name}/_commits")
        return _Commit(**record) if record else None

    def _require(self, name: str) -> _Commit:
        commit = self._current(name)
        if commit is None:
            raise FileNotFoundError(f"There is no table {name} in {self.root}")
        return commit

    def _commit(self, name: str, commit: _Commit) -> None:
        write_record(self.spark, f"{self.root}/{name}/_commits", asdict(commit))


def open_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    """Open the warehouse at ``root``, or a new scratch warehouse for a trial run if no root is given."""
    return Warehouse(
        spark, str(root) if root else allocate_scratch_folder(spark, "warehouse")
    )


def _merge_schemas(existing: StructType, incoming: StructType, name: str) -> StructType:
    type_conflicts = [
        f.name
        for f in incoming
        if f.name in existing.names and existing[f.name].dataType != f.dataType
    ]
    if type_conflicts:
        raise SchemaError(
            f"{name}: the appended rows change the type of {', '.join(type_conflicts)}"
        )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing.names)]
    )
