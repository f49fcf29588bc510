"""Language identification from the TF-IDF of character n-grams."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.llm.batches import (
    batch_column,
    decode_utf8,
    make_struct_array,
    encode_utf8,
)
from tidydesk.llm.classifier import (
    FEATURE_BITS,
    NUM_FEATURES,
    TextClassifier,
    TrainingConfig,
    draw_sample,
    compute_idf,
)
from tidydesk.llm.tables import unique_column_name

UNDETERMINED = "und"
MIN_SCORE = 0.65

_MAX_NGRAM_LENGTH = 3
_CHARS_AT_ONCE = 1 << 18
# The 32-bit golden ratio constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _hash_ngrams(text: str, start: int) -> np.ndarray:
    """Hash the n-grams that begin within the chunk of ``text`` at offset ``start``."""
    code_points = np.frombuffer(
        text[start : start + _CHARS_AT_ONCE + _MAX_NGRAM_LENGTH - 1].encode(
            "utf-32-le"
        ),
        "<u4",
    )
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        )
    return np.concatenate(
        [hashes[:_CHARS_AT_ONCE] for hashes in ngram_hashes]
    ) >> np.uint32(32 - FEATURE_BITS)


def character_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character 1-, 2- and 3-grams of the full lowercased text, and their counts."""
    text = f" {text.lower()} "
    if len(text) <= _CHARS_AT_ONCE:
        return np.unique(_hash_ngrams(text, 0), return_counts=True)
    counts = sum(
        np.bincount(_hash_ngrams(text, start), minlength=NUM_FEATURES)
        for start in range(0, len(text), _CHARS_AT_ONCE)
    )
    return np.flatnonzero(counts), counts[counts > 0]


def train_language_model(
    docs_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> TextClassifier:
    """Train a language classifier on the labelled rows whose text contains at least one letter.

    Document frequencies are computed over all these rows; the weights are fitted on a sample limited by ``config``.
    If there are no such rows, the model has no labels.
    """
    valid_df = docs_df.filter(
        F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")
    )
    labelled_df = valid_df.select(
        F.col(lang_col).cast("string").alias("label"),
        encode_utf8(text_col).alias("text"),
    )
    idf = compute_idf(labelled_df, character_grams)
    return TextClassifier.fit(
        draw_sample(labelled_df, config),
        character_grams,
        idf,
        config,
        equal_priors=True,
    )


def _with_prediction(
    docs_df: DataFrame, model: TextClassifier, text_col: str
) -> tuple[DataFrame, str]:
    def predict_batch(batch: pa.Array) -> pa.Array:
        texts = decode_utf8(batch)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_indices and model.labels:
            posteriors = model.posteriors([texts[i] for i in valid_indices])
            languages[valid_indices] = np.array(model.labels, object)[
                posteriors.argmax(axis=1)
            ]
            scores[valid_indices] = posteriors.max(axis=1)
        return make_struct_array(lang=pa.array(languages, pa.string()), score=scores)

    pred_col = unique_column_name(docs_df, "guess")
    predictions = batch_column(
        docs_df.sparkSession,
        lambda: predict_batch,
        encode_utf8(text_col),
        "lang string, score double",
    )
    return docs_df.withColumn(pred_col, predictions), pred_col


def identify_language(
    docs_df: DataFrame, model: TextClassifier, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its calibrated probability, ``score``.

    The prediction is ``und`` with a score of 0 if the text is null or has no letters, or if the model has no
    labels. Ties go to the language whose name sorts first. All rows are preserved, and no shuffle is needed.
    """
    scored_df, pred_col = _with_prediction(docs_df, model, text_col)
    return scored_df.withColumns(
        {"lang_pred": F.col(pred_col)["lang"], "score": F.col(pred_col)["score"]}
    ).drop(pred_col)


def filter_by_language_score(
    docs_df: DataFrame,
    model: TextClassifier,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Keep rows whose detected language scores at least ``min_score``, and write that language to ``lang_col``."""
    scored_df, pred_col = _with_prediction(docs_df, model, text_col)
    is_confident = (F.col(pred_col)["lang"] != UNDETERMINED) & (
        F.col(pred_col)["score"] >= min_score
    )
    return (
        scored_df.filter(is_confident)
        .withColumn(lang_col, F.col(pred_col)["lang"])
        .drop(pred_col)
    )
