"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

What is written here outlives any executor, so a job that reads it never has to go back further.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tidydesk.session import default_settings
from tidydesk.sources.filesystem import resolve_path

# Folders allocated so far in the innermost releasing_scratch block.
_created_folders: ContextVar[list[str]] = ContextVar("scratch_folders")
# Maps each DataFrame checkpointed by this module to its folder.
_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Shuffle files are not needed once the result is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@cache
def _get_local_root() -> str:
    folder = tempfile.mkdtemp(prefix="tidydesk-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_root()


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder path, registered for cleanup by any enclosing :func:`releasing_scratch`."""
    folder = f"{_get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    _created_folders.get([]).append(folder)
    return folder


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = resolve_path(spark, folder)
    file_system.delete(path, True)


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, even if it raises.

    Results may still depend on those folders, so they must be written or shown inside the block.
    """
    folders: list[str] = []
    token = _created_folders.set(folders)
    try:
        yield
    finally:
        _created_folders.reset(token)
        for folder in folders:
            _delete_folder(spark, folder)


def _write(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.partitionBy(*partition_by).parquet(folder)
    checkpoint_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    _checkpoint_folders[checkpoint_df] = folder
    return checkpoint_df


def checkpoint_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly materialise ``df`` and return a DataFrame that reads the written result.

    Parquet is used rather than ``DataFrame.checkpoint`` so that downstream steps can prune
    columns and Spark can choose broadcast joins based on the table's actual size.
    """
    return _write(
        df, allocate_scratch_folder(df.sparkSession, "checkpoint"), partition_by
    )


def checkpoint_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Checkpoint ``df`` bucketed by ``key``, so joins on that key do not shuffle it."""
    spark = df.sparkSession
    table_name = f"tidydesk_buckets_{uuid.uuid4().hex}"
    folder = allocate_scratch_folder(spark, "buckets")
    # Bucketing requires a catalog entry. Dropping the external table leaves the files and the read plan intact.
    try:
        df.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, format="parquet", path=folder
        )
        bucketed_df = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    _checkpoint_folders[bucketed_df] = folder
    return bucketed_df


def checkpoint_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``build`` and delete any intermediate scratch folders it created."""
    folder = allocate_scratch_folder(spark, "checkpoint")
    with releasing_scratch(spark):
        return _write(build(), folder)


def release_checkpoints(*dfs: DataFrame) -> None:
    """Delete the given checkpoints, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _checkpoint_folders.pop(df, None):
            _delete_folder(df.sparkSession, folder)
