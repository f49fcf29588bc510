"""Corpus pipeline from raw documents to token IDs: language filtering, deduplication, mixing and BPE encoding.

Each stage consumes the previous stage's output. All stages but the last preserve the ``documents`` schema.
"""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.llm import bpe, language, mixing, simhash, substring_dedup
from tidydesk.llm.batches import encode_utf8
from tidydesk.llm.memory import release_session_memory
from tidydesk.llm.queries import RANK_FILE, compute_sampling_rates
from tidydesk.llm.tables import transform_preserving_columns, unique_column_name
from tidydesk.llm.token_ids import resolve_tokenizer_path
from tidydesk.sources.parquet import read_parquet
from tidydesk.sources.scratch import (
    checkpoint_result,
    checkpoint_table,
    release_checkpoints,
)

# Fraction of tokens retained by mixing. Mixing only downsamples, since upsampling would reintroduce duplicates.
MIXTURE_TOKEN_FRACTION = 0.6

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_release(stage: Stage) -> Stage:
    """Wrap a stage to release the memory used for fitting and planning, so it does not accumulate across stages."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        result = stage(spark, docs, sf_dir)
        release_session_memory(spark)
        return result

    return wrapper


@_with_memory_release
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low language identification score and set ``lang`` on the rest."""
    return language.filter_by_language_score(docs, language.train_language_model(docs))


@_with_memory_release
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one document per SimHash group."""
    return simhash.drop_near_duplicates(docs)


@_with_memory_release
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, and drop documents left blank as a result."""

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        deduped_df = substring_dedup.remove_repeated_passages(df).filter(
            (F.col("removed_chars") == 0) | F.col("text").rlike(r"\S")
        )
        return deduped_df.withColumn("n_chars", F.length("text").cast("long"))

    return transform_preserving_columns(
        docs, ["doc_id", "text", "n_chars"], deduplicate_passages
    )


@_with_memory_release
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents to reduce the proportion of large sources and of low-quality or toxic text."""

    def sample_documents(df: DataFrame) -> DataFrame:
        return mixing.sample_mixture(
            compute_sampling_rates(
                df,
                read_parquet(spark, sf_dir, "labels"),
                MIXTURE_TOKEN_FRACTION,
                max_rate=1.0,
            )
        )

    return transform_preserving_columns(
        docs, ["doc_id", "text", "source"], sample_documents
    )


@_with_memory_release
def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the IDs decode to the text)."""
    vocabulary = bpe.Vocabulary.from_file(resolve_tokenizer_path(RANK_FILE))
    digest_col, decoded_col = (
        unique_column_name(docs, name) for name in ("digest", "decoded")
    )
    encoded_df = (
        bpe.encode(docs, vocabulary)
        .withColumn(digest_col, F.sha2(encode_utf8("text"), 256))
        .drop("text")
    )
    # Checkpoint between encoding and decoding so each task needs memory for one Python worker instead of two.
    decoded_df = bpe.decode(
        checkpoint_table(encoded_df), vocabulary, bytes_col=decoded_col
    )
    output_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": F.sha2(decoded_col, 256) == F.col(digest_col),
    }
    return decoded_df.withColumns(output_columns).drop(digest_col, decoded_col)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_parquet(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = checkpoint_result(spark, partial(stage, spark, docs, sf_dir))
        release_checkpoints(previous_docs)
    return docs
