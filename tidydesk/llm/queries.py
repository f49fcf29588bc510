"""Entry points that apply the corpus operators to the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.llm import (
    bpe,
    html_extraction,
    language,
    mixing,
    simhash,
    substring_dedup,
    threshold_search,
    token_files,
)
from tidydesk.llm.multi_index import MultiIndex
from tidydesk.llm.token_ids import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tidydesk.sources.parquet import read_parquet
from tidydesk.sources.scratch import checkpoint_table, allocate_scratch_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0

DOMAIN_WEIGHTS = {"clean": 0.85, "low_quality": 0.10, "toxic": 0.05}
SOURCE_EXPONENT = 0.5


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_file(
        resolve_tokenizer_path(RANK_FILE, tokenizer_dir)
    )
    encoded = bpe.encode(
        read_parquet(spark, data_dir, "documents").select("doc_id", "text"),
        vocabulary,
        packed=True,
    )
    return bpe.decode(encoded.drop("text"), vocabulary).select(
        "doc_id",
        (F.length("token_ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to token files, then read back each document's start offset, token count and checksum."""
    token_dir = output_dir or allocate_scratch_folder(spark, "token-files")
    docs = read_parquet(spark, data_dir, "documents")
    token_files.write_token_files(
        docs,
        token_dir,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    tokens_df = token_files.read_token_files(spark, token_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, returning each remaining text and what was removed."""
    return substring_dedup.remove_repeated_passages(
        read_parquet(spark, data_dir, "documents").select("doc_id", "text")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.near_duplicate_groups(read_parquet(spark, data_dir, "documents"))


def compute_sampling_rates(
    docs: DataFrame, labels: DataFrame, size: float, max_rate: float
) -> DataFrame:
    """Compute sampling rates that smooth the source distribution and match the proportions in DOMAIN_WEIGHTS.

    Conflicting labels resolve to the highest toxicity and lowest quality. Documents whose labels do not determine
    a domain are excluded from training.
    """
    worst_labels = labels.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"), F.min("quality").alias("quality")
    )
    non_toxic_domain = F.when(F.col("quality") == 0, "low_quality").when(
        F.col("quality") == 1, "clean"
    )
    domain = F.when(F.col("toxic") == 1, "toxic").when(
        F.col("toxic") == 0, non_toxic_domain
    )
    model = mixing.train_domain_model(
        docs, worst_labels.select("doc_id", domain.alias("domain"))
    )

    scored_docs = checkpoint_table(mixing.with_posteriors(docs, model))
    mixture = mixing.MixtureConfig(
        DOMAIN_WEIGHTS,
        mixing.compute_smoothed_weights(scored_docs, SOURCE_EXPONENT),
        size,
        max_rate,
    )
    return mixing.with_sampling_rates(scored_docs, mixture)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for a corpus-sized mixture."""
    docs, labels = (
        read_parquet(spark, data_dir, table) for table in ("documents", "labels")
    )
    docs_with_rates = compute_sampling_rates(
        docs.select("doc_id", "source", "text"),
        labels,
        size=1.0,
        max_rate=mixing.MAX_RATE,
    )
    posteriors = [
        F.coalesce(F.try_element_at("posteriors", F.lit(name)), F.lit(0.0)).alias(
            f"p_{name}"
        )
        for name in DOMAIN_WEIGHTS
    ]
    return docs_with_rates.select(
        "doc_id", "source", "n_tokens", *posteriors, "rate", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    tree = html_extraction.train_block_tree(html_extraction.load_seed_pages(spark))
    extracted = html_extraction.extract_main_text(
        read_parquet(spark, data_dir, "pages"), tree
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 neighbours by integer inner product for each vector whose id is a multiple of 100."""
    vectors = read_parquet(spark, data_dir, "embeddings")
    return threshold_search.top_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the multi-index for the top 5 cosine neighbours of each vector whose id is a multiple of 50."""
    vectors = read_parquet(spark, data_dir, "embeddings")
    k = 5
    index = MultiIndex.build(vectors)
    return index.search(
        vectors.filter(F.col("vec_id") % 50 == 0), k, index.share_for_recall(k)
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_parquet(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out().alias("held_out")
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
