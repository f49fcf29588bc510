"""Sparse multinomial logistic regression on hashed text features.

The model is fitted on a bounded sample of labelled texts using follow-the-regularised-leader (FTRL) with L1 and L2
penalties (McMahan et al., "Ad click prediction: a view from the trenches", 2013). Its probabilities are then
calibrated by temperature scaling on a held-out set.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidydesk.llm.batches import map_batches, decode_utf8
from tidydesk.llm.memory import release_process_memory
from tidydesk.llm.tables import deduplicate_by_key
from tidydesk.sources.scratch import checkpoint_table, release_checkpoints

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
MAX_LABELS = 256

# Maps a text to its distinct feature indices, each below NUM_FEATURES, and their counts.
FeatureExtractor = Callable[[str], tuple[np.ndarray, np.ndarray]]

_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and size limits for the sample, which is collected to the driver.

    The sample has at most ``rows_per_label`` distinct texts per label, selected by hash, and at most
    ``max_bytes`` of text, split equally across labels. Texts that do not fit are skipped, never truncated.
    """

    rows_per_label: int = 1_000
    max_bytes: int = 32 << 20
    epochs: int = 3
    step: float = 2.0
    smoothing: float = 0.01
    l1: float = 0.002
    l2: float = 0.001


class TrainingSample(NamedTuple):
    """Sampled texts, their indices into ``labels``, and each label's distinct text count in the full dataset."""

    texts: list[str]
    targets: np.ndarray
    labels: list[str]
    label_counts: np.ndarray


def collect_bottom_k_per_label(
    df: DataFrame, k: int
) -> tuple[list[Row], dict[str, int]]:
    """Collect each ``label``'s ``k`` distinct rows with the lowest hash ``key``, ascending, and its distinct count.

    Expects narrow rows. Hashes are uniform, so the counts give a key threshold that avoids a distributed sort.
    """
    df = checkpoint_table(df.distinct())
    label_counts = dict(df.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"A classifier can tell at most {MAX_LABELS} labels apart.")
    label_count = F.create_map(*map(F.lit, chain(*label_counts.items()))).cast(
        "map<string, long>"
    )[F.col("label")]
    expected_rank = (F.col("key") / 2.0**64 + 0.5) * label_count
    candidates = sorted(
        df.filter(expected_rank <= 1.25 * k + 100).collect(),
        key=itemgetter("label", "key"),
    )
    release_checkpoints(df)
    return [
        row
        for _, label_rows in groupby(candidates, itemgetter("label"))
        for row in islice(label_rows, k)
    ], label_counts


def draw_sample(labelled_df: DataFrame, config: TrainingConfig) -> TrainingSample:
    """Sample non-null rows of ``label`` and UTF-8 ``text`` deterministically, regardless of partitioning."""
    keyed_df = labelled_df.select(
        F.xxhash64("text", "label").alias("key"), "label", "text"
    )
    candidates, label_counts = collect_bottom_k_per_label(
        keyed_df.select("key", "label", F.length("text").alias("size")),
        config.rows_per_label,
    )
    keys, bytes_used = [], Counter()
    for row in candidates:
        if bytes_used[row["label"]] + row["size"] <= config.max_bytes / len(
            label_counts
        ):
            bytes_used[row["label"]] += row["size"]
            keys.append(row["key"])
    sample_keys_df = labelled_df.sparkSession.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    )
    sample_table = (
        deduplicate_by_key(keyed_df.join(F.broadcast(sample_keys_df), "key"), "key")
        .toArrow()
        .sort_by("key")
    )
    labels = sorted(bytes_used)
    targets = np.array(
        [labels.index(label) for label in sample_table["label"].to_pylist()], int
    )
    return TrainingSample(
        decode_utf8(sample_table["text"].combine_chunks()),
        targets,
        labels,
        np.array([label_counts[label] for label in labels]),
    )


def compute_idf(texts_df: DataFrame, extract_features: FeatureExtractor) -> np.ndarray:
    """Compute each feature's smoothed IDF over all rows of UTF-8 ``text``. Each task emits one vector of counts."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last element holds the total document count.
        doc_counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_counts[NUM_FEATURES] += len(batch)
            for text in decode_utf8(batch["text"]):
                doc_counts[extract_features(text)[0]] += 1
        nonzero_indices = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"feature": nonzero_indices, "documents": doc_counts[nonzero_indices]}
        )

    partial_counts_df = map_batches(
        texts_df.select("text"), count_doc_frequencies, "feature long, documents long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_counts = np.zeros(NUM_FEATURES + 1)
    doc_counts[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (
        1 + np.log((1 + doc_counts[NUM_FEATURES]) / (1 + doc_counts[:NUM_FEATURES]))
    ).astype(np.float32)


def _compute_tfidf_vector(
    text: str, extract_features: FeatureExtractor, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and L2-normalised TF-IDF values, using sublinear term frequency."""
    indices, counts = extract_features(text)
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(indices)
    return indices, values / (np.linalg.norm(values) or 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_ftrl(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    num_classes: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit feature-by-class weights with FTRL. A weight is exactly zero if its gradient sum is within the L1 penalty."""
    grad_sums, grad_norms = np.zeros((2, NUM_FEATURES, num_classes), np.float32)

    def compute_weights(grad_sum: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(grad_sum, -config.l1, config.l1) - grad_sum
        return soft_thresholded / (
            (config.smoothing + grad_norm) / config.step + config.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for example_index in rng.permutation(len(vectors)):
            indices, values = vectors[example_index]
            grad_sum, grad_norm = grad_sums.take(indices, axis=0), grad_norms.take(
                indices, axis=0
            )
            weights = compute_weights(grad_sum, grad_norm)
            gradient = np.outer(
                values,
                _softmax(values @ weights)
                - (np.arange(num_classes) == targets[example_index]),
            )
            grad_norms[indices] = updated_norm = np.sqrt(
                grad_norm * grad_norm + gradient * gradient
            )
            grad_sums[indices] = (
                grad_sum + gradient - (updated_norm - grad_norm) / config.step * weights
            )
    return compute_weights(grad_sums, grad_norms)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out logits, or 1 if there are none.

    As in Platt scaling, the targets are smoothed as if one extra example had been misclassified. Otherwise a
    perfectly classified sample would push every predicted probability to 1.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    smoothed_targets = (
        np.eye(num_classes)[targets] * num_examples + 1 / num_classes
    ) / (num_examples + 1)
    low, high = 1e-2, 1e2
    while high > low * 1.0001:
        mid = (low * high) ** 0.5
        is_overconfident = (
            np.sum((_softmax(logits / mid) - smoothed_targets) * logits) > 0
        )
        low, high = (mid, high) if is_overconfident else (low, mid)
    return low


@dataclass(frozen=True)
class TextClassifier:
    """A fitted text classifier. Model size depends only on the number of labels."""

    labels: list[str]
    features: FeatureExtractor
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    log_priors: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: TrainingSample,
        extract_features: FeatureExtractor,
        idf: np.ndarray,
        config: TrainingConfig,
        equal_priors: bool,
    ) -> "TextClassifier":
        """Train on 80% of each label's texts and calibrate on the rest.

        Unless ``equal_priors`` is set, class priors follow label frequencies in the full dataset, not the sample.
        """
        num_classes = len(sample.labels)
        if not num_classes:
            return cls(
                [],
                extract_features,
                idf,
                np.zeros((NUM_FEATURES, 0), np.float32),
                1.0,
                np.zeros(0),
            )
        # Collecting the sample made several temporary copies, and numpy cannot reuse their freed memory.
        release_process_memory()
        vectors = [
            _compute_tfidf_vector(text, extract_features, idf) for text in sample.texts
        ]
        rows_by_label = [
            np.flatnonzero(sample.targets == target) for target in range(num_classes)
        ]
        holdout_rows = np.concatenate(
            [
                rows[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
                for rows in rows_by_label
            ]
        )
        train_rows = np.setdiff1d(np.arange(len(vectors)), holdout_rows)
        weights = fit_ftrl(
            [vectors[row] for row in train_rows],
            sample.targets[train_rows],
            num_classes,
            config,
        )
        logits = np.array(
            [vectors[row][1] @ weights[vectors[row][0]] for row in holdout_rows], float
        ).reshape(-1, num_classes)
        log_priors = (
            np.zeros(num_classes)
            if equal_priors
            else np.log(sample.label_counts / np.bincount(sample.targets))
        )
        return cls(
            sample.labels,
            extract_features,
            idf,
            weights,
            fit_temperature(logits, sample.targets[holdout_rows]),
            log_priors,
        )

    def posteriors(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row of class probabilities per text, with columns in the order of ``labels``."""
        logits = np.zeros((len(texts), len(self.labels)))
        for row, text in enumerate(texts):
            indices, values = _compute_tfidf_vector(text, self.features, self.idf)
            logits[row] = values @ self.weights.take(indices, axis=0)
        return (
            _softmax(logits / self.temperature + self.log_priors)
            if self.labels
            else logits
        )
