"""Helpers for processing columns with numpy inside Spark tasks, using size-limited Arrow batches."""

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.llm.memory import release_process_memory

BatchFunction = Callable[[pa.Array], pa.Array]

# Intermediate arrays can be up to 20x the size of a batch, so Spark's default of 64 MB is too large.
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20


def _limit_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_MAX_BATCH_BYTES))


def _spool_results(results: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer a task's results in a temporary file and yield them once all of its input has been consumed.

    Input and results share one socket. If a worker writes while the socket is full of unread input, both
    directions can block and deadlock the task.
    """
    with tempfile.SpooledTemporaryFile(_MAX_BATCH_BYTES) as spool_file:
        batch_metadata = [
            (batch.schema, spool_file.write(batch.serialize())) for batch in results
        ]
        release_process_memory()
        spool_file.seek(0)
        for schema, size in batch_metadata:
            yield pa.ipc.read_record_batch(pa.py_buffer(spool_file.read(size)), schema)


def batch_column(
    spark: SparkSession,
    func_factory: Callable[[], BatchFunction],
    source: Column,
    return_type: str,
) -> Column:
    """Compute a column from ``source`` in batches. ``func_factory`` runs once per task to build the batch function.

    Only ``source`` is sent to the Python worker; all other columns stay in the JVM.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        results = (
            pa.record_batch({"result": result})
            for result in map(func_factory(), batches)
        )
        yield from (batch["result"] for batch in _spool_results(results))

    _limit_batch_size(spark)
    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it in filters on its result.
    return F.arrow_udf(compute, return_type).asNondeterministic()(source)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a limited batch size."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: _spool_results(func(batches)), schema)


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode UTF-8 values to strings, replacing malformed sequences with U+FFFD."""
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate each ``range(start, start + count)`` into one array."""
    offsets = lengths_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the ``data`` buffer and byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and offsets of a numeric list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def make_list_array(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``elements`` and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def make_struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
