"""Resample a corpus to match target token proportions, using probabilistic domain membership.

A classifier gives each document a posterior over the domains. Its source is known, so its source membership is 1.
Given memberships m, token count t and sampling rate r, the expected totals are the sum of r t m. The rates are
initialised uniformly, then fitted to the targets by projected gradient descent on a least-squares objective.

Each step updates every rate by ``m . shift``. Domain shifts are one small vector per step. There can be as many
sources as rows, so source targets, totals and shifts stay in a DataFrame that is joined to the rows. Tasks replay
the steps from both sets of shifts, so rates are never stored or collected, and failed tasks are safe to retry.
"""

import string
import warnings
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.functions.draws import DEFAULT_SEED, keyed_uniform
from tidydesk.llm.batches import (
    batch_column,
    flatten_lists,
    make_list_array,
    map_batches,
    decode_utf8,
    make_struct_array,
    encode_utf8,
)
from tidydesk.llm.classifier import (
    NUM_FEATURES,
    TextClassifier,
    TrainingConfig,
    draw_sample,
    collect_bottom_k_per_label,
)
from tidydesk.llm.tables import (
    GROUP_ROWS,
    join_summary,
    aggregate_by_key,
    unique_column_name,
)
from tidydesk.llm.words import mix64
from tidydesk.sources.scratch import (
    checkpoint_table,
    release_checkpoints,
    releasing_scratch,
)

MAX_RATE = 4.0
TOLERANCE = 1e-3
MAX_STEPS = 100
# Use a strong L1 penalty because only a few words are predictive of the domain.
DOMAIN_TRAINING_CONFIG = TrainingConfig(step=10.0, l1=0.2)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Stem words by truncating them to a prefix, so that inflected forms share a feature.
_STEM_BYTES = 6
_SHARE_STEPS = 12
_RIDGE = 1e-2
# Salt the join with the source shifts into blocks of about this many rows, to avoid skew from large sources.
_BLOCK_ROWS = 1_000


def word_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed feature indices and counts for word stems and binned repeated-word, symbol and capital ratios."""
    data = text.encode()
    lowered = data.lower()
    normalised = lowered.translate(_PUNCTUATION_TO_SPACE)
    words = normalised.split()
    stems = np.array(words, f"S{_STEM_BYTES}").astype("S8").view("<u8")
    stem_features = (mix64(stems) % NUM_FEATURES).astype(np.int64)
    raw_bytes, lowered_bytes, normalised_bytes = (
        np.frombuffer(buffer, np.uint8) for buffer in (data, lowered, normalised)
    )
    ratios = {
        b"repeats": 1 - len(set(words)) / max(len(words), 1),
        b"symbols": (
            np.count_nonzero(normalised_bytes != lowered_bytes) / max(len(data), 1)
        )
        ** 0.5,
        b"capitals": (np.count_nonzero(raw_bytes != lowered_bytes) / max(len(data), 1))
        ** 0.5,
    }
    ratio_features = (
        np.array(
            [
                zlib.crc32(b"%s %d" % (name, _SHARE_STEPS * ratio))
                for name, ratio in ratios.items()
            ]
        )
        % NUM_FEATURES
    )
    indices, counts = np.unique(
        np.concatenate([stem_features, ratio_features]), return_counts=True
    )
    # Ratio features describe the whole text, so weight them by its word count.
    counts[np.searchsorted(indices, ratio_features)] += len(words)
    return indices, counts


def train_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = DOMAIN_TRAINING_CONFIG,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TextClassifier:
    """Train a classifier on ``labels``, which map some ids to a ``domain``. With no labels, it has no classes.

    The labels are sampled to a bounded size and broadcast for the join, which avoids shuffling the corpus.
    """
    valid_labels = labels.dropna(subset=[id_col, "domain"])
    keyed_labels = valid_labels.select(
        F.xxhash64(F.col(id_col).cast("long")).alias("key"),
        F.col("domain").cast("string").alias("label"),
    )
    sampled_rows, label_counts = collect_bottom_k_per_label(
        keyed_labels, config.rows_per_label
    )
    schema = pa.schema({"key": pa.int64(), "label": pa.string()})
    sampled_labels = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist([row.asDict() for row in sampled_rows], schema)
    )
    texts = docs.select(
        F.xxhash64(F.col(id_col).cast("long")).alias("key"),
        encode_utf8(text_col).alias("text"),
    )
    with releasing_scratch(docs.sparkSession):
        sample = draw_sample(
            checkpoint_table(texts.join(F.broadcast(sampled_labels), "key")), config
        )

    scale_factors = [
        max(label_counts[label] / config.rows_per_label, 1) for label in sample.labels
    ]
    sample = sample._replace(label_counts=sample.label_counts * scale_factors)
    return TextClassifier.fit(
        sample,
        word_features,
        np.ones(NUM_FEATURES, np.float32),
        config,
        equal_priors=False,
    )


def with_posteriors(
    docs: DataFrame, model: TextClassifier, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the full text's word count, and ``posteriors``, a map from each domain to its probability."""

    def score_batch(batch: pa.Array) -> pa.Array:
        texts = decode_utf8(batch)
        posteriors = make_list_array(
            model.posteriors(texts).ravel(),
            np.arange(len(texts) + 1) * len(model.labels),
        )
        return make_struct_array(
            tokens=pa.array([len(text.split()) for text in texts], pa.int64()),
            posteriors=posteriors,
        )

    temp_col = unique_column_name(docs, "described")
    schema = "tokens long, posteriors array<double>"
    scores = batch_column(
        docs.sparkSession, lambda: score_batch, encode_utf8(text_col), schema
    )
    posteriors = F.map_from_arrays(
        F.lit(model.labels).cast("array<string>"), F.col(temp_col)["posteriors"]
    )
    outputs = {"n_tokens": F.col(temp_col)["tokens"], "posteriors": posteriors}
    return docs.withColumn(temp_col, scores).withColumns(outputs).drop(temp_col)


def compute_smoothed_weights(
    docs: DataFrame, exponent: float, source_col: str = "source"
) -> DataFrame:
    """Return a ``weight`` per ``source``, including null: its total ``n_tokens`` raised to ``exponent``.

    An exponent below 1 upweights small sources.
    """
    by_source = docs.groupBy(F.col(source_col).cast("string").alias("source"))
    return by_source.agg(F.pow(F.sum("n_tokens"), exponent).alias("weight")).filter(
        "weight > 0"
    )


def _null_safe_join_key(source: Column) -> Column:
    """Encode a source as a non-null join key, keeping null distinct from every source name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return flatten_lists(lists)[0].reshape(len(lists), width)


def _weighted_vector_sum(
    vector_col: str, dim: int, weight: Column | float = 1.0
) -> Column:
    """Build an aggregate expression for the element-wise sum of vectors, each scaled by ``weight``."""
    sums = [
        F.coalesce(F.sum(F.col(vector_col)[i] * weight), F.lit(0.0)) for i in range(dim)
    ]
    return F.array(*sums).cast("array<double>")


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling targets: relative weights for ``domains`` and ``sources``, and ``size`` as a fraction of all tokens.

    ``sources`` is either a ``source, weight`` DataFrame of any size or a mapping. In a DataFrame, null is a regular
    source and unlisted sources get zero weight. In a mapping, null and unlisted sources share the weight under
    ``None``, or get zero if that key is absent. Either set of weights may be empty. The weight of a domain or source
    with no tokens is redistributed to the others. Sampling rates are capped at ``max_rate``.
    """

    domains: Mapping[str, float]
    sources: DataFrame | Mapping[str | None, float]
    size: float = 1.0
    max_rate: float = MAX_RATE

    def __post_init__(self) -> None:
        if isinstance(self.sources, DataFrame):
            min_source_weight = self.sources.agg(F.min("weight")).first()[0] or 0
        else:
            min_source_weight = min(self.sources.values(), default=0)
        if min(self.size, self.max_rate, *self.domains.values(), min_source_weight) < 0:
            raise ValueError("Weights, size and max_rate cannot be negative.")

    def source_key(self, source_col: str) -> Column:
        """Return the join key used to look up a row's source weight."""
        source = F.col(source_col).cast("string")
        if isinstance(self.sources, DataFrame):
            return _null_safe_join_key(source)
        return _null_safe_join_key(
            F.when(
                source.isin([name for name in self.sources if name is not None]), source
            )
        )

    def source_weights(self, spark: SparkSession) -> DataFrame:
        """Return the total ``weight`` for each ``source`` join key."""
        weights = self.sources
        if not isinstance(weights, DataFrame):
            data = {"source": list(weights), "weight": list(weights.values())}
            schema = pa.schema({"source": pa.string(), "weight": pa.float64()})
            weights = spark.createDataFrame(pa.table(data, schema))
        by_key = weights.groupBy(_null_safe_join_key(F.col("source")).alias("source"))
        return by_key.agg(F.sum(F.col("weight").cast("double")).alias("weight"))

    def inputs(self) -> list[Column]:
        """Return the ``tokens`` and ``posteriors`` columns that the fit needs in addition to the source."""
        posteriors = [
            F.coalesce(F.try_element_at("posteriors", F.lit(name)), F.lit(0.0))
            for name in self.domains
        ]
        return [
            F.greatest(F.col("n_tokens").cast("double"), F.lit(0.0)).alias("tokens"),
            F.array(*posteriors).cast("array<double>").alias("posteriors"),
        ]


class _DescentState(NamedTuple):
    """Optimiser state sent to every task: initial and maximum rates, domain count, and domain shifts per step."""

    first_rate: float
    max_rate: float
    width: int
    shifts: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: pa.Array, source_shifts: pa.Array) -> np.ndarray:
        """Replay the gradient steps and return two rows: the current rates and their Nesterov lookahead."""
        memberships = _lists_to_matrix(posteriors, self.width)
        source_shift_matrix = _lists_to_matrix(source_shifts, len(self.shifts))
        rates = lookahead = np.full(len(memberships), self.first_rate, float)
        for step, shift in enumerate(self.shifts):
            previous_rates = rates
            rates = np.clip(
                lookahead + memberships @ shift + source_shift_matrix[:, step],
                0,
                self.max_rate,
            )
            lookahead = rates + step / (step + 3) * (rates - previous_rates)
        return np.stack([rates, lookahead])


def _compute_targets(
    inputs: DataFrame, mixture: MixtureConfig
) -> tuple[DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """Return the checkpointed source table, and each domain's available tokens, target tokens and has-target flag.

    The source table holds the same values per source in ``tokens``, ``wanted`` and ``counts``, plus its tokens per
    domain in ``overlap``.
    """
    num_domains = len(mixture.domains)
    has_tokens = F.col("tokens") > 0
    source_totals = aggregate_by_key(
        inputs,
        "source",
        tokens=F.sum("tokens"),
        overlap=_weighted_vector_sum("posteriors", num_domains, F.col("tokens")),
    )
    weighted = source_totals.join(
        mixture.source_weights(inputs.sparkSession), "source", "left"
    )
    weighted = checkpoint_table(
        weighted.withColumn("weight", F.when(has_tokens, F.col("weight"))).fillna(
            0, "weight"
        )
    )
    total_tokens, total_weight, available = weighted.agg(
        F.sum("tokens"), F.sum("weight"), _weighted_vector_sum("overlap", num_domains)
    ).first()
    token_budget = mixture.size * (total_tokens or 0.0)
    available = np.array(available, float)
    columns = {
        "wanted": F.col("weight") / (total_weight or 1) * token_budget,
        "counts": has_tokens & F.lit(bool(total_weight)),
        "blocks": F.ceil(F.col(GROUP_ROWS) / _BLOCK_ROWS),
        "shifts": F.array().cast("array<double>"),
        "previous": F.lit(float("inf")),
    }
    sources = checkpoint_table(weighted.withColumns(columns).drop("weight"))
    release_checkpoints(weighted)
    domain_weights = np.array(list(mixture.domains.values()), float) * (available > 0)
    return (
        sources,
        available,
        domain_weights / (domain_weights.sum() or 1) * token_budget,
        (available > 0) & domain_weights.any(),
    )


def _compute_gram_matrix(
    df: DataFrame, vector_col: str, dim: int, weight: Column
) -> np.ndarray:
    """Compute the weighted Gram matrix: the sum of each vector's outer product with itself, scaled by ``weight``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((dim, dim))
        for batch in batches:
            matrix = _lists_to_matrix(batch[vector_col], dim)
            totals += matrix.T * batch["factor"].to_numpy() @ matrix
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    partial_sums = map_batches(
        df.select(vector_col, weight.alias("factor")),
        compute_partial_sums,
        "cell long, total double",
    )
    gram = np.zeros((dim, dim))
    for flat_index, total in partial_sums.groupBy("cell").agg(F.sum("total")).collect():
        gram.flat[flat_index] = total
    return gram


def _with_token_totals(
    df: DataFrame, sources: DataFrame, state: _DescentState
) -> DataFrame:
    """Add each source's expected tokens at the current rates (``reached``) and the lookahead rates (``ahead``).

    Each array holds the per-domain totals followed by the overall total.
    """
    total_cols = ("reached", "ahead")
    array_length = state.width + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_sources = batch["source"].dictionary_encode()
            totals = {}
            memberships = np.column_stack(
                [
                    _lists_to_matrix(batch["posteriors"], state.width),
                    np.ones(len(batch)),
                ]
            )
            for name, rates in zip(
                total_cols, state.rates(batch["posteriors"], batch["shifts"])
            ):
                sums = np.zeros((len(encoded_sources.dictionary), array_length))
                np.add.at(
                    sums,
                    encoded_sources.indices.to_numpy(),
                    (rates * batch["tokens"].to_numpy())[:, None] * memberships,
                )
                totals[name] = make_list_array(
                    sums.ravel(), np.arange(len(sums) + 1) * array_length
                )
            yield pa.record_batch({"source": encoded_sources.dictionary, **totals})

    salted_shifts = sources.select(
        "source",
        "shifts",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )
    schema = "source string, reached array<double>, ahead array<double>"
    partial_sums = map_batches(
        df.join(salted_shifts, ["source", "block"]).drop("block"),
        compute_partial_sums,
        schema,
    )
    passthrough_aggs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in sources.columns
        if name != "source"
    ]
    by_source = partial_sums.unionByName(sources, allowMissingColumns=True).groupBy(
        "source"
    )
    return by_source.agg(
        *passthrough_aggs,
        *[_weighted_vector_sum(name, array_length).alias(name) for name in total_cols],
    )


def _fit_shifts(
    inputs: DataFrame, mixture: MixtureConfig, tolerance: float, max_steps: int
) -> tuple[_DescentState, DataFrame]:
    """Fit the shifts, returning the state with the domain shifts and a checkpointed summary of source ``shifts``."""
    num_domains = len(mixture.domains)
    sources, available, targets, has_target = _compute_targets(inputs, mixture)
    df = join_summary(inputs, sources.select("source", GROUP_ROWS, "blocks"), "source")
    df = checkpoint_table(
        df.withColumn("block", F.monotonically_increasing_id() % F.col("blocks")).drop(
            "blocks"
        )
    )

    # Precondition the residuals with the inverse Gram matrix, so large and small domains converge at the same rate
    # and a unit step never overshoots. Each row has one source, so the source block of that matrix is diagonal.
    # Its Schur complement is a system over the domains only, whose solution gives each source's shift exactly.
    inverse_diagonal = F.when(
        F.col("counts"), 1 / ((1 + _RIDGE) * F.col("tokens"))
    ).otherwise(0.0)
    schur = _compute_gram_matrix(
        df, "posteriors", num_domains, F.col("tokens")
    ) - _compute_gram_matrix(sources, "overlap", num_domains, inverse_diagonal)
    active_indices = np.ix_(has_target, has_target)
    preconditioner = np.zeros_like(schur)
    preconditioner[active_indices] = np.linalg.inv(
        schur[active_indices] + _RIDGE * np.diag(available[has_target])
    )
    domain_tolerance = tolerance * np.where(targets > 0, targets, available)

    source_total = F.col("reached")[num_domains]
    source_residual = F.col("wanted") - F.col("ahead")[num_domains]
    source_tolerance = tolerance * F.when(
        F.col("wanted") > 0, F.col("wanted")
    ).otherwise(F.col("tokens"))
    progress_aggs = [
        F.count_if(
            F.col("counts") & (F.abs(source_total - F.col("wanted")) > source_tolerance)
        ),
        F.count_if(
            F.col("counts")
            & (F.abs(source_total - F.col("previous")) > source_tolerance / 10)
        ),
        F.array(
            _weighted_vector_sum("reached", num_domains),
            _weighted_vector_sum("ahead", num_domains),
            _weighted_vector_sum(
                "overlap", num_domains, inverse_diagonal * source_residual
            ),
        ),
    ]

    state = _DescentState(
        min(mixture.size, mixture.max_rate), mixture.max_rate, num_domains
    )
    checkpoint = sources
    previous_totals = np.full(num_domains, np.inf)
    targets_met = False
    for _ in range(max_steps):
        previous_checkpoint = checkpoint
        checkpoint = checkpoint_table(_with_token_totals(df, sources, state))
        release_checkpoints(previous_checkpoint)
        sources = checkpoint
        num_off_target, num_changed, domain_sums = checkpoint.agg(
            *progress_aggs
        ).collect()[0]
        domain_totals, lookahead_totals, source_correction = np.array(
            domain_sums, float
        )
        targets_met = not num_off_target and np.all(
            (np.abs(domain_totals - targets) <= domain_tolerance)[has_target]
        )
        if targets_met or (
            not num_changed
            and np.all(
                (np.abs(domain_totals - previous_totals) <= domain_tolerance / 10)[
                    has_target
                ]
            )
        ):
            break
        shift = preconditioner @ (targets - lookahead_totals - source_correction)
        domain_correction = sum(
            F.col("overlap")[i] * value for i, value in enumerate(shift.tolist())
        )
        updates = {
            "shifts": F.array_append(
                "shifts", inverse_diagonal * (source_residual - domain_correction)
            ),
            "previous": source_total,
        }
        sources = checkpoint.withColumns(updates).drop("reached", "ahead")
        state = state._replace(shifts=(*state.shifts, shift))
        previous_totals = domain_totals
    release_checkpoints(df)
    if not targets_met:
        warnings.warn(
            "The mixture's targets were not met; the rates are the nearest found within their bounds.",
            stacklevel=3,
        )
    return state, sources.select("source", GROUP_ROWS, "shifts")


def with_sampling_rates(
    docs: DataFrame,
    mixture: MixtureConfig,
    source_col: str = "source",
    keys: Sequence[str] = ("doc_id",),
    seed: int = DEFAULT_SEED,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Add the fitted sampling ``rate``, and ``copies``: the rate stochastically rounded using a hash of ``keys``.

    ``docs`` must have the columns from :func:`with_posteriors`. It is scanned several times, so materialise it first.
    Fitting stops when every total is within the relative ``tolerance`` of its target, and warns if the targets are
    not met. Rows with no tokens get a rate of 0. No rows are dropped, and identical rows get identical results.
    """
    source_key = mixture.source_key(source_col)
    state, sources = _fit_shifts(
        docs.select(source_key.alias("source"), *mixture.inputs()),
        mixture,
        tolerance,
        max_steps,
    )

    def compute_rates(inputs: pa.StructArray) -> pa.Array:
        rates = state.rates(inputs.field("posteriors"), inputs.field("shifts"))[0]
        # Round away floating-point noise caused by nondeterministic summation order.
        return pa.array(np.round(rates, 9) * (inputs.field("tokens").to_numpy() > 0))

    key_col, shifts_col = (
        unique_column_name(docs, name) for name in ("source_key", "shifts")
    )
    joined = join_summary(
        docs.withColumn(key_col, source_key),
        sources.toDF(key_col, GROUP_ROWS, shifts_col),
        key_col,
    )
    inputs = F.struct(*mixture.inputs(), F.col(shifts_col).alias("shifts"))
    rate = batch_column(docs.sparkSession, lambda: compute_rates, inputs, "double")
    docs_with_rates = joined.withColumn("rate", rate).drop(key_col, shifts_col)
    return docs_with_rates.withColumn(
        "copies",
        F.floor(F.col("rate") + keyed_uniform(keys, "mixture", seed)).cast("int"),
    )


def sample_mixture(docs_with_rates: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, dropping rows with zero copies."""
    temp_col = unique_column_name(docs_with_rates, "copy")
    return docs_with_rates.withColumn(
        temp_col, F.explode(F.array_repeat(F.lit(0), "copies"))
    ).drop(temp_col)
