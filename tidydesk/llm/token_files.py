"""Binary storage for a tokenised corpus, with random access to any token without decoding its neighbours.

The corpus is a single sequence of token ids in document order. ``<folder>/tokens`` has one file per range
partition of documents, made up of segments of directly addressable codes. ``<folder>/index`` is a Parquet table
with one row per segment: its file and byte offset, its ``start`` in the sequence, and its document ids and lengths.

Each task attempt writes a uniquely named file, and the index is written last from the successful attempts.
Executor loss can therefore leave an orphaned file, but cannot corrupt the corpus.
"""

import json
import os
import uuid
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidydesk.llm.batches import (
    map_batches,
    lengths_to_offsets,
    decode_utf8,
    encode_utf8,
)
from tidydesk.llm.direct_codes import DirectCodes, encode
from tidydesk.llm.token_ids import WordCache, ids_to_arrow, ids_type, flatten_id_lists
from tidydesk.operators.ordering import running_total
from tidydesk.sources.filesystem import resolve_path
from tidydesk.sources.scratch import checkpoint_table, releasing_scratch

_SEGMENT_SCHEMA = "part int, file string, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>"
# Positions are matched to segments by an equi-join on blocks of 2 ** _POSITION_BLOCK_BITS tokens.
_POSITION_BLOCK_BITS = 20
_CHARS_PER_CALL = 2_000


def _qualified_uri(spark: SparkSession, folder: str) -> str:
    file_system, path = resolve_path(spark, folder)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for a plain byte-level BPE, whose tokens reproduce the text with one character per byte."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported_options += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
            model.get("type"),
        )
        == ("ByteLevel", True, "BPE")
        and not any(unsupported_options)
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _load_tokenizer(
    tokenizer_json: str, use_word_cache: bool
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def tokenize(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flatten_id_lists(
            [
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
                for text in texts
            ]
        )

    if not use_word_cache:
        return lambda texts: tokenize(decode_utf8(texts))

    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def tokenize_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The overhead of a call is as high as encoding a word. Concatenate words that cannot merge with the
        # preceding one into a single call, then recover the word boundaries from the tokens' byte lengths.
        chunks = [""]
        for word in words:
            if (
                len(chunks[-1]) < _CHARS_PER_CALL
                and word[0] == " "
                and word[1:2].strip()
            ):
                chunks[-1] += word
            else:
                chunks.append(word)
        ids, _ = tokenize(chunks)
        return ids, np.searchsorted(
            lengths_to_offsets(token_lengths[ids]),
            lengths_to_offsets([len(word.encode()) for word in words]),
        )

    return WordCache(tokenize_words)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenise each text without truncation, append ``end_id``, and write the ids in ascending ``id_col`` order.

    ``tokenizer_path`` is a ``tokenizers`` JSON file; special token strings are encoded as ordinary text. ``folder``
    must not already contain an index, and must be accessible to executors through pyarrow. A null or empty text
    produces only ``end_id``. Null ids sort last, rows with the same id are all kept and ordered by text hash, and
    other columns are ignored. Each segment holds one batch of documents, so memory use is independent of file size.
    """
    spark = docs.sparkSession
    tokens_uri = _qualified_uri(spark, f"{folder}/tokens")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    use_word_cache = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        tokenize = _load_tokenizer(tokenizer_json, use_word_cache)
        partition_id = first_batch["part"][0].as_py()
        file_system, root = FileSystem.from_uri(tokens_uri)
        file_system.create_dir(root)
        file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.dac"
        with file_system.open_output_stream(f"{root}/{file_name}") as file:
            for batch in chain([first_batch], batches):
                ids, offsets = tokenize(batch["text"])
                ids = np.insert(ids, offsets[1:], end_id)
                segment = [
                    partition_id,
                    file_name,
                    file.tell(),
                    len(ids),
                    batch["id"].to_pylist(),
                    np.diff(offsets) + 1,
                ]
                file.write(encode(ids))
                yield pa.record_batch([[value] for value in segment], schema=schema)

    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), encode_utf8(text_col).alias("text")
    )
    sort_cols = [F.asc_nulls_last("id"), F.xxhash64("text")]
    partitioned = (
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("part", F.spark_partition_id())
    )
    with releasing_scratch(spark):
        segments = checkpoint_table(
            map_batches(partitioned, write_partition, _SEGMENT_SCHEMA)
        )
        segment_key = ["part", "offset"]
        totals = running_total(
            segments.select(*segment_key, "n_tokens"), [], segment_key, "n_tokens"
        )
        starts = totals.select(*segment_key, F.col("weight_before").alias("start"))
        segments.join(starts, segment_key).drop("part").write.parquet(f"{folder}/index")


def _repartition_round_robin(df: DataFrame) -> DataFrame:
    # Index rows are tiny relative to the work they represent, so Spark must not coalesce partitions by size.
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start`` position, ``n_tokens`` and ``token_ids``."""
    tokens_uri = _qualified_uri(spark, f"{folder}/tokens")

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(tokens_uri)
        for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{segment['file']}") as file:
                ids = DirectCodes(file.read_at, segment["offset"]).to_numpy()
            offsets = lengths_to_offsets(segment["doc_lengths"])
            documents = {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": ids_to_arrow(ids, offsets, packed).cast(
                    pa.binary() if packed else pa.list_(pa.int32())
                ),
            }
            yield pa.record_batch(documents)

    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type(packed)}"
    return map_batches(
        _repartition_round_robin(spark.read.parquet(f"{folder}/index")),
        read_segments,
        schema,
    )


def tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token_id`` at each 0-based corpus ``position``. Null and out-of-range positions are dropped."""
    spark = positions.sparkSession
    tokens_uri = _qualified_uri(spark, f"{folder}/tokens")

    def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(tokens_uri)
        for batch in batches:
            ids = []
            for (file_name, offset), rows in groupby(
                batch.to_pylist(), lambda row: (row["file"], row["offset"])
            ):
                with file_system.open_input_file(f"{root}/{file_name}") as file:
                    codes = DirectCodes(file.read_at, offset)
                    ids += [codes[row["position"] - row["start"]] for row in rows]
            yield pa.record_batch(
                {"position": batch["position"], "token_id": pa.array(ids, pa.int64())}
            )

    position = F.col("position").cast("long")
    last_position = F.col("start") + F.col("n_tokens") - 1
    block_ids = F.explode(
        F.sequence(
            F.shiftright("start", _POSITION_BLOCK_BITS),
            F.shiftright(last_position, _POSITION_BLOCK_BITS),
        )
    )
    segments = spark.read.parquet(f"{folder}/index").withColumn("stretch", block_ids)
    lookups = positions.select(
        position.alias("position"),
        F.shiftright(position, _POSITION_BLOCK_BITS).alias("stretch"),
    )
    matched = lookups.join(segments, "stretch").where(
        position.between(F.col("start"), last_position)
    )
    by_segment = matched.select(
        "file", "offset", "start", "position"
    ).sortWithinPartitions("position")
    return map_batches(by_segment, look_up_tokens, "position long, token_id long")
