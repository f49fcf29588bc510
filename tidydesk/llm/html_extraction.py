"""Extract the main text of web pages by classifying their text blocks with a decision tree."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.llm.batches import batch_column, decode_utf8, encode_utf8
from tidydesk.llm.decision_tree import Tree, predict_tree, fit_tree
from tidydesk.llm.html_blocks import FEATURE_NAMES, extract_text_blocks
from tidydesk.llm.tables import unique_column_name

MAX_BLOCKS = 100_000
MAX_DEPTH = 7

_SEED_PAGES_PATH = Path(__file__).with_name("labelled_pages.txt")
_MAIN_TEXT_MARKER = "\N{PILCROW SIGN}"


def load_seed_pages(spark: SparkSession) -> DataFrame:
    """Load a small labelled dataset (``html, main_text``) of synthetic pages with common layouts.

    Use it to train a baseline tree. Labelled pages from the target crawl will give a better one.
    """
    annotated_pages = _SEED_PAGES_PATH.read_text(encoding="utf-8").split("\n\n")[1:]
    main_texts = [
        "\n".join(
            text for text, *_ in extract_text_blocks(page) if _MAIN_TEXT_MARKER in text
        )
        for page in annotated_pages
    ]
    columns = [
        [text.replace(_MAIN_TEXT_MARKER, "") for text in column]
        for column in (annotated_pages, main_texts)
    ]
    return spark.createDataFrame(pa.table(columns, ["html", "main_text"]))


def _parse_html_blocks(spark: SparkSession, html_col: str) -> Column:
    def parse_batch(pages: pa.Array) -> pa.Array:
        block_type = pa.struct(
            {"text": pa.string(), **dict.fromkeys(FEATURE_NAMES, pa.float64())}
        )
        return pa.array(
            [extract_text_blocks(page) for page in decode_utf8(pages)],
            pa.list_(block_type),
        )

    feature_fields = ", ".join(f"{name}: double" for name in FEATURE_NAMES)
    return batch_column(
        spark,
        lambda: parse_batch,
        encode_utf8(html_col),
        f"array<struct<text: string, {feature_fields}>>",
    )


def train_block_tree(
    labelled_df: DataFrame, max_blocks: int = MAX_BLOCKS, max_depth: int = MAX_DEPTH
) -> Tree:
    """Train a block classifier on a sample of at most ``max_blocks`` blocks.

    ``labelled_df`` has the columns ``html`` and ``main_text`` (one line per block). Pages with a null ``main_text``
    are treated as unlabelled. If there are no labelled blocks, the tree keeps every block.
    """
    pages_df = labelled_df.filter("main_text IS NOT NULL")
    pages_df = pages_df.select(
        _parse_html_blocks(labelled_df.sparkSession, "html").alias("blocks"),
        F.split("main_text", "\n").alias("lines"),
    )
    blocks_df = pages_df.select(F.inline("blocks"), "lines").withColumn(
        "is_main", F.array_contains("lines", F.col("text"))
    )
    hashed_df = blocks_df.select(
        F.xxhash64("text", *FEATURE_NAMES).alias("draw"), *FEATURE_NAMES, "is_main"
    )
    sample = hashed_df.orderBy(*hashed_df.columns).limit(max_blocks).toArrow()
    feature_matrix = np.column_stack(
        [sample[name].to_numpy() for name in FEATURE_NAMES]
    )
    return fit_tree(
        feature_matrix, sample["is_main"].to_numpy(), FEATURE_NAMES, max_depth
    )


def extract_main_text(
    pages_df: DataFrame, tree: Tree, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add ``text_col`` with the blocks that the tree classifies as main text, one per line in document order.

    Each page is parsed in full, and malformed HTML is handled on a best-effort basis. Null, empty and
    boilerplate-only pages give an empty string. All rows are preserved, and no shuffle is needed.
    """
    blocks_col = unique_column_name(pages_df, "blocks")
    main_blocks = F.filter(blocks_col, lambda block: predict_tree(tree, block))
    parsed_df = pages_df.withColumn(
        blocks_col, _parse_html_blocks(pages_df.sparkSession, html_col)
    )
    return parsed_df.withColumn(text_col, F.array_join(main_blocks["text"], "\n")).drop(
        blocks_col
    )
