import random
import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted_tuples, values
from tidydesk.llm import classifier, language, mixing, queries
from tidydesk.llm.batches import encode_utf8
from tidydesk.sources.parquet import read_parquet


def generate_synthetic_text(seed: int, syllables: str, num_words: int = 30) -> str:
    """Generate text in a synthetic language of random two-syllable words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=2)) for _ in range(num_words)
    )


SYLLABLES = {"ka": "ka ki ku to", "ör": "ör ben sch ul", "жа": "жа ли но ст"}
LABELLED_TEXTS = [
    (generate_synthetic_text(seed, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(20)
]


def test_language_id_is_accurate_and_calibrated_on_held_out_documents(spark, samples):
    sf_dir = str(samples / "sf0.01")
    held_out_df = (
        queries.document_languages(spark, sf_dir)
        .join(read_parquet(spark, sf_dir, "documents"), "doc_id")
        .filter("held_out")
    )
    row_count, accuracy, confidence = held_out_df.agg(
        F.count("*"), F.avg(F.expr("int(lang = lang_pred)")), F.avg("score")
    ).first()
    assert row_count > 200 and accuracy > 0.97 and abs(confidence - accuracy) < 0.03


def test_language_id_handles_edge_cases(spark):
    training_df = make_df(
        spark,
        "text string, lang string",
        [
            *LABELLED_TEXTS,
            *LABELLED_TEXTS[:3],
            (None, "ka"),
            ("123", "xx"),
            ("kaki", None),
        ],
    )
    model = language.train_language_model(training_df)
    assert model.labels == sorted(SYLLABLES)
    # The last text is mostly in the second language, which is only detectable if it is not truncated.
    texts = [
        None,
        "",
        "12 + 3 ²",
        "KAKI TOKU",
        generate_synthetic_text(1, SYLLABLES["ka"], 50)
        + " " * 300_000
        + generate_synthetic_text(1, SYLLABLES["ör"], 90_000),
    ]
    docs = make_df(spark, "text string", texts).withColumns(
        {"score": F.lit("old"), "guess": F.lit("mine")}
    )
    predictions = language.identify_language(docs, model).collect()
    assert [row.lang_pred for row in predictions] == ["und", "und", "und", "ka", "ör"]
    assert [(row.score, row.guess) for row in predictions[:3]] == [(0.0, "mine")] * 3
    assert collect_sorted_tuples(
        language.filter_by_language_score(docs, model), "lang", "score"
    ) == [("ka", "old"), ("ör", "old")]
    assert (
        values(
            language.identify_language(
                docs, language.train_language_model(training_df.limit(0))
            ),
            "lang_pred",
        )
        == ["und"] * 5
    )


def test_character_ngrams_are_independent_of_chunk_size(monkeypatch):
    text = generate_synthetic_text(0, "a bé c日", 500)
    expected = language.character_grams(text)
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", 37)
    assert np.array_equal(language.character_grams(text), expected)


def test_training_sample_respects_limits_and_idf_uses_all_rows(spark):
    labelled_df = make_df(
        spark, "text string, label string", LABELLED_TEXTS * 2
    ).withColumn("text", encode_utf8("text"))
    sample = classifier.draw_sample(
        labelled_df, classifier.TrainingConfig(rows_per_label=5, max_bytes=2_400)
    )
    assert (
        np.bincount(sample.targets).max() == 5
        and sum(len(text.encode()) for text in sample.texts) <= 2_400
    )
    assert sample.label_counts.tolist() == [20, 20, 20]
    idf = classifier.compute_idf(labelled_df, language.character_grams)
    assert (idf.min(), idf.max()) == pytest.approx((1, 1 + np.log(121)))


def test_l1_penalty_zeroes_uninformative_weights():
    vectors = [
        (np.array([i % 2, 2 + i]), np.array([1, 0.01], np.float32)) for i in range(100)
    ]
    weights = classifier.fit_ftrl(
        vectors, np.arange(100) % 2, 2, classifier.TrainingConfig(l1=0.05)
    )
    assert weights[0, 0] > 0 > weights[1, 0] and not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (20_000, 3))
    targets = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert classifier.fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.05)


POSTERIORS_SCHEMA = (
    "doc_id long, source string, n_tokens long, posteriors map<string, double>"
)


@pytest.fixture(scope="module")
def described(spark):
    rng = random.Random(0)
    prose_probs = [rng.betavariate(0.5, 0.3) for _ in range(3_000)]
    sources = rng.choices(
        ["web", "books", "forum", None], [14, 3, 2, 1], k=len(prose_probs)
    )
    rows = [
        (
            doc_id,
            sources[doc_id],
            rng.randrange(1, 300),
            {"prose": prob, "code": 1 - prob},
        )
        for doc_id, prob in enumerate(prose_probs)
    ]
    return make_df(
        spark,
        POSTERIORS_SCHEMA,
        [*rows, rows[0], (None, "web", None, None), (-1, "web", 0, {})],
    ).withColumn("rate", F.lit("old"))


def test_expected_token_counts_meet_domain_and_source_targets(described):
    config = mixing.MixtureConfig(
        {"prose": 1, "code": 1, "absent": 5},
        {"web": 0.4, "books": 0.4, None: 0.2},
        size=0.8,
    )
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        rates_df = mixing.with_sampling_rates(described, config)
    expected_tokens = F.col("rate") * F.col("n_tokens")
    token_budget = 0.8 * F.sum("n_tokens")
    memberships = [
        F.try_element_at("posteriors", F.lit("code")),
        F.expr("int(source = 'web')"),
        F.expr("int(source = 'books')"),
        F.lit(1),
    ]
    assert rates_df.agg(
        *[
            F.sum(expected_tokens * membership) / token_budget
            for membership in memberships
        ]
    ).first() == pytest.approx((0.5, 0.4, 0.4, 1), rel=2e-3)
    assert rates_df.filter("rate < 0 OR rate > 4 OR abs(copies - rate) >= 1").isEmpty()
    assert collect_sorted_tuples(
        rates_df.filter("n_tokens IS NULL OR n_tokens = 0"), "copies"
    ) == [(0,), (0,)]
    tokens_by_source = dict(
        mixing.sample_mixture(rates_df).groupBy("source").sum("n_tokens").collect()
    )
    assert tokens_by_source["web"] / sum(tokens_by_source.values()) == pytest.approx(
        0.4, abs=0.03
    )


def test_infeasible_targets_warn_and_return_closest_rates(described):
    with pytest.warns(UserWarning, match="not met"):
        rates_df = mixing.with_sampling_rates(
            described, mixing.MixtureConfig({}, {"books": 0.5, "web": 0.5}, max_rate=1)
        )
    rates = dict(
        rates_df.filter("n_tokens > 0").groupBy("source").avg("rate").collect()
    )
    assert rates["books"] == 1 and rates["forum"] < 0.01 and 0.6 < rates["web"] < 0.8


def test_smoothed_weights_include_every_source_with_tokens(spark):
    docs = make_df(
        spark,
        "source string, n_tokens long",
        [("a", 100), ("b", 9), ("c", 4), (None, 16), ("d", None)],
    )
    assert dict(mixing.compute_smoothed_weights(docs, 0.5).collect()) == {
        "a": 10,
        "b": 3,
        "c": 2,
        None: 4,
    }


def test_each_long_tail_source_meets_its_target(spark):
    sizes = {
        **{f"site{rank}": 250_000 for rank in range(150)},
        "mid": 160_000,
        "low": 10_000,
        "": 40_000,
        None: 90_000,
    }
    doc_posteriors = [{"prose": 0.9, "code": 0.1}, {"prose": 0.2, "code": 0.8}]
    rows = [
        (source, tokens // 2, posteriors)
        for source, tokens in sizes.items()
        for posteriors in doc_posteriors
    ]
    docs = make_df(
        spark, POSTERIORS_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    config = mixing.MixtureConfig(
        {"prose": 0.6, "code": 0.4},
        mixing.compute_smoothed_weights(docs, 0.5),
        size=0.5,
    )
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        result = mixing.with_sampling_rates(
            docs.withColumn("shifts", F.lit("mine")), config
        ).collect()
    tokens_by_source = {
        source: sum(row.rate * row.n_tokens for row in result if row.source == source)
        for source in sizes
    }
    token_budget = 0.5 * sum(sizes.values())
    total_weight = sum(tokens**0.5 for tokens in sizes.values())
    assert (tokens_by_source["low"] / sizes["low"]) / (
        tokens_by_source["mid"] / sizes["mid"]
    ) == pytest.approx(4, rel=2e-3)
    assert tokens_by_source == pytest.approx(
        {
            source: token_budget * tokens**0.5 / total_weight
            for source, tokens in sizes.items()
        },
        rel=1e-3,
    )
    code_tokens = sum(
        row.rate * row.n_tokens * row.posteriors["code"] for row in result
    )
    assert code_tokens == pytest.approx(0.4 * token_budget, rel=1e-3)
    assert [row.shifts for row in result] == ["mine"] * len(rows)


def test_domain_model_generalizes_to_held_out_labels(spark, samples):
    docs, labels_df = (
        read_parquet(spark, str(samples / "sf0.1"), table)
        for table in ("documents", "labels")
    )
    domain = F.expr(
        "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'poor' ELSE 'clean' END"
    )
    labelled_df = docs.join(labels_df, "doc_id").withColumn("domain", domain)
    model = mixing.train_domain_model(docs, labelled_df.filter("doc_id % 4 > 0"))
    predictions_df = mixing.with_posteriors(labelled_df.filter("doc_id % 4 = 0"), model)
    recalls = dict(
        predictions_df.groupBy("domain")
        .agg(F.avg(F.expr("int(posteriors[domain] > 0.5)")))
        .collect()
    )
    assert min(recalls.values()) > 0.7 and recalls["clean"] > 0.9, recalls
