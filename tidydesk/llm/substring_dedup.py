"""Substring deduplication: remove repeated passages from a corpus, keeping the first occurrence.

Paragraphs are matched by MinHash banding, verified by exact Jaccard similarity, and clustered; the first
paragraph of each cluster is kept. That alone would miss a passage embedded in a long paragraph or spread over
many short ones, so it is combined with exact matching on sliding windows of words.

Both stages operate on hashes. Identical segments are deduplicated before any comparison, and text is fetched only
for the candidates that cannot be resolved from their hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.llm import minhash
from tidydesk.llm.batches import batch_column, encode_utf8
from tidydesk.llm.components import with_component
from tidydesk.llm.passages import (
    SPAN_REMOVAL_SCHEMA,
    SKETCH_SCHEMA,
    WINDOWS_SCHEMA,
    Sketcher,
    cut_spans,
    quote_spans,
)
from tidydesk.llm.tables import (
    GROUP_ROWS,
    join_summary,
    deduplicate_by_key,
    row_key,
    aggregate_by_key,
    unique_column_name,
)
from tidydesk.sources.scratch import (
    checkpoint_result,
    checkpoint_table,
    release_checkpoints,
)

MIN_WORDS = 50
SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 96

_SPAN_COLUMNS = ["row", "start", "end"]


def _deduplicate_paragraphs(paragraphs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each paragraph's first occurrence with its ``copies`` count, and the spans of its duplicates."""
    grouped = paragraphs.groupBy("content").agg(
        F.min(F.struct(*_SPAN_COLUMNS, "buckets")).alias("first"),
        F.count("*").alias("copies"),
    )
    unique_paragraphs = checkpoint_table(grouped.select("content", "first.*", "copies"))
    return unique_paragraphs, checkpoint_table(
        paragraphs.select(*_SPAN_COLUMNS).join(
            unique_paragraphs, _SPAN_COLUMNS, "left_anti"
        )
    )


def _flag_repeated_segments(segments: DataFrame, **aggs: Column) -> DataFrame:
    """Flag segments as ``repeated`` if they start after the first segment with the same content has ended.

    Any ``aggs`` are computed per content and added as columns. They are null for content that occurs only once.
    """
    content_stats = aggregate_by_key(
        segments, "content", first=F.min(F.struct("row", "end")), **aggs
    )
    joined = join_summary(
        segments,
        checkpoint_table(content_stats.filter(F.col(GROUP_ROWS) > 1)),
        "content",
        "left",
    )
    is_later = (F.col("row") > F.col("first.row")) | (
        F.col("start") >= F.col("first.end")
    )
    return joined.withColumn("repeated", F.coalesce(is_later, F.lit(False))).drop(
        "first"
    )


def _find_shared_runs(runs: DataFrame) -> DataFrame:
    """Return exact duplicates of earlier runs, flagged ``repeated``, and runs that may share some windows."""
    seeds = aggregate_by_key(
        runs, "seed", varied=F.min("content") < F.max("content")
    ).filter(F.col(GROUP_ROWS) > 1)
    shared_runs = checkpoint_table(
        join_summary(runs, checkpoint_table(seeds), "seed").drop("seed")
    )
    # A run that recurs within its first row may overlap itself even though some of its windows do not.
    recurs = F.min_by("start", F.struct("row", "start")) < F.min_by(
        "start", F.struct("row", -F.col("start"))
    )
    return (
        _flag_repeated_segments(shared_runs, recurs=recurs)
        .filter("repeated OR varied OR recurs")
        .select(*_SPAN_COLUMNS, "repeated")
    )


def _with_span_text(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the text of each span as the ``quote`` column."""
    spans_by_row = spans.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "end", "content"))).alias("spans")
    )
    span_texts = batch_column(
        texts.sparkSession,
        lambda: quote_spans,
        F.struct("text", "spans"),
        "array<binary>",
    )
    extracted = (
        deduplicate_by_key(texts, "row")
        .join(spans_by_row, "row")
        .select("row", "spans", span_texts.alias("quote"))
    )
    return extracted.select("row", F.inline(F.arrays_zip("spans", "quote"))).select(
        "row", "spans.*", "quote"
    )


def _find_near_duplicate_paragraphs(
    paragraphs: DataFrame,
    bucket_members: DataFrame,
    span_texts: DataFrame,
    sketcher: Sketcher,
    similarity: float,
) -> DataFrame:
    """Return the spans of all but the first paragraph in each cluster, excluding any with the same row and start."""
    shingles = batch_column(
        span_texts.sparkSession,
        lambda: sketcher.shingles,
        F.col("quote"),
        "array<bigint>",
    )
    shingle_sets = checkpoint_table(
        span_texts.select("content", F.array_distinct(shingles).alias("elements"))
    )
    clusters = minhash.cluster_by_jaccard(bucket_members, shingle_sets, similarity)
    clustered = checkpoint_table(
        with_component(paragraphs, "content", clusters).select(
            "component", *_SPAN_COLUMNS
        )
    )
    first_per_cluster = clustered.groupBy("component").agg(
        F.min(F.struct("row", "start")).alias("first")
    )
    duplicates = clustered.join(
        first_per_cluster.select("component", "first.*"),
        ["component", "row", "start"],
        "left_anti",
    )
    return duplicates.select(*_SPAN_COLUMNS)


def _find_repeated_windows(span_texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return the spans of the word windows in ``span_texts`` that duplicate an earlier window."""
    windows_expr = batch_column(
        span_texts.sparkSession,
        lambda: sketcher.windows,
        F.col("quote"),
        WINDOWS_SCHEMA,
    )
    windows_by_span = checkpoint_table(
        span_texts.select(
            "row", F.col("start").alias("origin"), windows_expr.alias("windows")
        )
    )
    windows = windows_by_span.select("row", "origin", F.inline("windows"))
    offsets = [(F.col("origin") + F.col(name)).alias(name) for name in ("start", "end")]
    return (
        _flag_repeated_segments(windows.select("row", *offsets, "content"))
        .filter("repeated")
        .select(*_SPAN_COLUMNS)
    )


def _find_repeated_spans(
    texts: DataFrame, sketcher: Sketcher, similarity: float
) -> DataFrame:
    """Given ``row, text`` columns, return the byte ``spans`` to remove from each row that has any."""
    spark = texts.sparkSession
    sketch = batch_column(spark, lambda: sketcher.sketch, F.col("text"), SKETCH_SCHEMA)
    sketches = checkpoint_table(
        texts.select("row", sketch.alias("sketch")).select("row", "sketch.*")
    )
    runs = checkpoint_result(
        spark, lambda: _find_shared_runs(sketches.select("row", F.inline("runs")))
    )
    unique_paragraphs, exact_duplicates = _deduplicate_paragraphs(
        sketches.select("row", F.inline("paragraphs"))
    )
    release_checkpoints(sketches)

    bucket_members = checkpoint_result(
        spark, lambda: minhash.find_bucket_collisions(unique_paragraphs)
    )
    colliding = checkpoint_table(
        unique_paragraphs.select(*_SPAN_COLUMNS, "content").join(
            bucket_members, "content", "left_semi"
        )
    )
    release_checkpoints(unique_paragraphs)

    candidates = colliding.unionByName(
        runs.filter("NOT repeated").select(*_SPAN_COLUMNS), allowMissingColumns=True
    )
    span_texts = checkpoint_table(_with_span_text(texts, candidates))
    paragraph_texts = span_texts.filter("content IS NOT NULL")
    run_texts = span_texts.filter("content IS NULL")
    near_duplicates = checkpoint_result(
        spark,
        lambda: _find_near_duplicate_paragraphs(
            colliding, bucket_members, paragraph_texts, sketcher, similarity
        ),
    )
    windows = checkpoint_result(
        spark, lambda: _find_repeated_windows(run_texts, sketcher)
    )

    spans = (
        exact_duplicates.unionByName(near_duplicates)
        .unionByName(runs.filter("repeated").select(*_SPAN_COLUMNS))
        .unionByName(windows)
    )
    return spans.groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove repeated passages from ``text_col`` and add ``removed_spans`` and ``removed_chars``, keeping all rows.

    The following are removed, along with the whitespace on one side:

    * a paragraph connected to an earlier one through pairs whose shingle similarity is at least ``similarity``. A
      pair exactly at the threshold is found with probability ``recall``. A paragraph is a line of at least
      ``min_words`` words; adjacent shorter lines are merged in order until they reach that length. Only whole
      paragraphs are compared;
    * any window of ``min_words`` consecutive words that occurred earlier, regardless of line breaks: either in a
      document with a smaller id, or in the same document without overlapping this window.

    Words are compared case-insensitively by 64-bit hash. Spans are 0-based, end-exclusive code point offsets into
    the original text. Shorter repeats and null or empty texts are left unchanged. Rows that share an id are treated
    as one document, ordered by text hash, and identical rows get identical results. Null ids sort last.
    """
    if not 1 <= shingle_words <= min_words:
        raise ValueError("A shingle needs at least one word, and at most min_words.")
    spark = docs.sparkSession
    sketcher = Sketcher(
        min_words, shingle_words, minhash.Banding.tuned(similarity, recall, MAX_HASHES)
    )
    texts = docs.select(
        row_key(id_col, text_col).alias("row"), encode_utf8(text_col).alias("text")
    )
    repeated_spans = checkpoint_result(
        spark, lambda: _find_repeated_spans(texts, sketcher, similarity)
    )

    key_col, spans_col, removal_col = (
        unique_column_name(docs, name) for name in ("row", "spans", "cut")
    )
    docs_with_spans = docs.withColumn(key_col, row_key(id_col, text_col)).join(
        repeated_spans.toDF(key_col, spans_col), key_col, "left"
    )
    removal_input = F.struct(
        F.when(F.col(spans_col).isNotNull(), encode_utf8(text_col)).alias("text"),
        F.col(spans_col).alias("spans"),
    )
    removed_spans = F.coalesce(F.col(removal_col)["spans"], F.array())
    removed_chars = F.aggregate(
        removed_spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    outputs = {
        text_col: F.coalesce(F.col(removal_col)["text"].cast("string"), text_col),
        "removed_spans": removed_spans,
        "removed_chars": removed_chars,
    }
    removal_expr = batch_column(
        spark, lambda: cut_spans, removal_input, SPAN_REMOVAL_SCHEMA
    )
    return (
        docs_with_spans.withColumn(removal_col, removal_expr)
        .withColumns(outputs)
        .drop(key_col, spans_col, removal_col)
    )
