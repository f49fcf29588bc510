import os
import re
from pathlib import Path

import corpus_pipeline
from tests.support import make_df, values
from tidydesk.llm import memory

# Blocks this small are heap-allocated, so a few live ones fragment the heap and keep the freed memory resident.
BLOCK_BYTES = 100_000
BLOCKS = 3_000
RETAIN_INTERVAL = 50
HALF_ALLOCATED_BYTES = BLOCKS * BLOCK_BYTES / 2


def get_resident_bytes(pid: int) -> int:
    return 1024 * int(
        re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[1]
    )


def measure_stage_released_bytes(spark, pid: int) -> int:
    rss_before = get_resident_bytes(pid)
    corpus_pipeline.encode_tokens(
        spark, make_df(spark, "doc_id long, text string", [(1, "a few words")]), ""
    )
    return rss_before - get_resident_bytes(pid)


def test_stage_releases_freed_python_memory(spark):
    blocks = [b"x" * BLOCK_BYTES for _ in range(BLOCKS)]
    blocks[:] = blocks[::-RETAIN_INTERVAL]
    assert measure_stage_released_bytes(spark, os.getpid()) > HALF_ALLOCATED_BYTES


def test_stage_releases_freed_jvm_native_memory(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    pid = spark.sparkContext._gateway.proc.pid
    # Warm up first so that class loading does not offset the released memory in the measurement.
    measure_stage_released_bytes(spark, pid)
    blocks = [platform.allocateMemory(BLOCK_BYTES) for _ in range(BLOCKS)]
    for block in blocks[1:]:
        platform.copyMemory(None, blocks[0], None, block, BLOCK_BYTES)
    retained_blocks = set(blocks[::-RETAIN_INTERVAL])
    for block in set(blocks) - retained_blocks:
        platform.freeMemory(block)
    try:
        assert measure_stage_released_bytes(spark, pid) > HALF_ALLOCATED_BYTES
    finally:
        for block in retained_blocks:
            platform.freeMemory(block)


def test_stage_succeeds_when_jvm_heap_trim_is_unsupported(spark, monkeypatch):
    monkeypatch.setattr(memory, "_TRIM_COMMAND", "noSuchCommand")
    encoded_df = corpus_pipeline.encode_tokens(
        spark, make_df(spark, "text string", ["a few words"]), ""
    )
    assert values(encoded_df, "round_trip") == [True]
