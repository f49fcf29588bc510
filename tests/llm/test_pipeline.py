from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import make_df, collect_sorted_tuples
from tidydesk.llm import bpe
from tidydesk.llm.queries import RANK_FILE
from tidydesk.llm.token_ids import resolve_tokenizer_path
from tidydesk.sources.parquet import read_parquet
from tidydesk.sources.scratch import checkpoint_table

CONFLICTING_COLUMNS = [
    "score",
    "rate",
    "copies",
    "posteriors",
    "removed_chars",
    "row",
    "others",
    "domain",
]


def test_each_stage_applies_its_transform_and_preserves_schema(spark, samples):
    sf_dir = str(samples / "sf0.01")
    sample_df = read_parquet(spark, sf_dir, "documents")
    original = (
        sample_df.filter("lang = 'en' AND n_chars > 3000").orderBy("doc_id").first()
    )
    # Synthetic rows: a duplicate text, a text containing a copied passage, rows with nulls, and a duplicate row.
    unique_text = " ".join(original.text.split()[::-1])
    passage = " ".join(original.text.split()[20:90])
    extra_rows = [
        (5_000, original.text),
        (5_001, f"{unique_text} {passage} end"),
        (5_002, None),
        (5_003, "1 2 3"),
        (None, None),
        (5_000, original.text),
    ]
    docs = sample_df.unionByName(
        make_df(spark, "doc_id long, text string", extra_rows), allowMissingColumns=True
    )
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))

    input_dtypes, stage_texts = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_table(stage(spark, docs, sf_dir))
        assert docs.dtypes == input_dtypes and docs.select(
            *CONFLICTING_COLUMNS
        ).distinct().collect() == [("mine",) * len(CONFLICTING_COLUMNS)]
        stage_texts.append(dict(docs.select("doc_id", "text").collect()))
    lang_filtered, near_deduped, substring_deduped, mixed = stage_texts
    assert len(lang_filtered) > 980 and not {5_002, 5_003, None} & lang_filtered.keys()
    assert 5_000 in lang_filtered and 5_000 not in near_deduped
    assert (
        passage in near_deduped[5_001]
        and substring_deduped[5_001] == f"{unique_text} end"
    )
    assert mixed.items() < substring_deduped.items() and len(
        mixed
    ) == docs.count() > 0.4 * len(substring_deduped)
    assert docs.filter("n_chars != length(text)").isEmpty()

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    decoded_df = bpe.decode(
        encoded_df, bpe.Vocabulary.from_file(resolve_tokenizer_path(RANK_FILE))
    )
    assert (
        dict(decoded_df.select("doc_id", F.col("decoded").cast("string")).collect())
        == mixed
    )


def test_encode_tokens_reports_round_trip_status(spark, monkeypatch):
    docs = make_df(
        spark, "doc_id long, text string", enumerate(EDGE_CASE_TEXTS)
    ).withColumn("decoded", F.lit("mine"))
    encoded_df = corpus_pipeline.encode_tokens(spark, docs, "")
    assert encoded_df.columns == [
        "doc_id",
        "decoded",
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    assert collect_sorted_tuples(encoded_df, "decoded", "round_trip") == [
        ("mine", True)
    ] * len(EDGE_CASE_TEXTS)

    # Stub the encoder to return deliberately incorrect token IDs.
    monkeypatch.setattr(
        bpe,
        "encode",
        lambda df, _: df.withColumn("token_ids", F.array(F.lit(70), F.lit(71))),
    )
    assert collect_sorted_tuples(
        corpus_pipeline.encode_tokens(spark, docs, ""), "round_trip"
    ) == [(False,)] * len(EDGE_CASE_TEXTS)


def test_encode_tokens_uses_one_python_worker_per_task(spark):
    encoded_df = corpus_pipeline.encode_tokens(
        spark,
        make_df(spark, "doc_id long, text string", enumerate(EDGE_CASE_TEXTS)),
        "",
    )
    assert (
        encoded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_handles_empty_corpus(spark, samples, tmp_path):
    for table in ("documents", "labels"):
        read_parquet(spark, str(samples / "sf0.001"), table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
