"""Read and write small metadata records on any Hadoop-compatible file system (local, HDFS, object stores)."""

import json
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first non-blank line of a UTF-8 text file, if any. The file may be compressed."""
    jvm = spark._jvm
    file_system, file = resolve_path(spark, path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    ).getCodec(file)
    stream = file_system.open(file)
    reader = jvm.java.io.InputStreamReader(
        stream if codec is None else codec.createInputStream(stream), "UTF-8"
    )
    with closing(jvm.java.io.BufferedReader(reader)) as buffered_reader:
        return next(
            (line for line in iter(buffered_reader.readLine, None) if line.strip()),
            None,
        )


def read_latest_record(spark: SparkSession, folder: str) -> dict | None:
    """Return the record with the highest ``number`` in a folder, or None if there are no records."""
    file_system, path = resolve_path(spark, folder)
    files = (
        [status.getPath() for status in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )
    record_files = {
        name: file for file in files if (name := file.getName()).endswith(".json")
    }
    if not record_files:
        return None
    stream = file_system.open(record_files[max(record_files)])
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_record(spark: SparkSession, folder: str, record: dict) -> None:
    """Atomically write a record to a file named after its ``number``, without overwriting an existing record."""
    file_system, path = resolve_path(spark, f"{folder}/{record['number']:012d}.json")
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{path} was written by another job")
