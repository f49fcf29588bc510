"""Extract recurring complaint themes without a predefined topic list.

A theme is a phrase that is significantly overrepresented in dissatisfied customers' comments. Each
clause is assigned only to its phrase with the highest z-score, so overlapping phrases from the
same complaint produce a single theme.
"""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.dates import UNDATED, month_label
from tidydesk.functions.numbers import percent, ratio
from tidydesk.functions.text import is_blank, title_case, words
from tidydesk.operators.dedup import dedup_keep_first
from tidydesk.operators.joins import attach_stats, with_group_stats
from tidydesk.operators.summaries import group_summary, sum_aggregates
from tidydesk.plans.surveys import is_dissatisfied
from tidydesk.sources.scratch import checkpoint_table

MIN_MENTIONS = 5
MIN_Z_SCORE = 3.0
LANGUAGES = ("english", "french")

# Clauses are delimited by sentence punctuation, parentheses, line breaks and emoji.
_CLAUSE_PATTERN = r"[^.!?;:()\n\r。！？\p{So}]+"


def _extract_phrases(clauses_df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Explode clauses into one row per distinct ``phrase``: a bigram of content words, or a lone content word."""
    stop_words = [
        word
        for language in languages
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    remover = StopWordsRemover(
        inputCol="words", outputCol="content", stopWords=stop_words, caseSensitive=True
    )
    bigrams = F.transform(
        "content",
        lambda word, index: F.concat_ws(" ", word, F.get("content", index + 1)),
    )
    phrases = F.slice(bigrams, 1, F.greatest(F.size("content") - 1, F.lit(1)))
    tokens_df = remover.transform(clauses_df.withColumn("words", words("clause")))
    return tokens_df.select(
        *clauses_df.columns, F.explode(F.array_distinct(phrases)).alias("phrase")
    )


def _assign_clause_themes(
    df: DataFrame, languages: Sequence[str], min_mentions: int, min_z_score: float
) -> DataFrame:
    """Return the clauses that match a theme, with the theme's lift and its most common clause as an example."""
    count_aggs = {"uses": F.count("*"), "complaints": F.count_if("is_dissatisfied")}
    clauses_df = checkpoint_table(group_summary(df, ["clause"], count_aggs))
    phrases_df = _extract_phrases(clauses_df, languages)

    base_rate_df = clauses_df.agg(
        ratio(F.sum("complaints"), F.sum("uses")).alias("base_rate")
    )
    expected = F.col("uses") * F.col("base_rate")
    z_score = ratio(
        F.col("complaints") - expected, F.sqrt(expected * (1 - F.col("base_rate")))
    )
    themes_df = (
        group_summary(phrases_df, ["phrase"], sum_aggregates(count_aggs))
        .transform(attach_stats, base_rate_df)
        .filter((F.col("complaints") >= min_mentions) & (z_score >= min_z_score))
        .select(
            "phrase",
            z_score.alias("z_score"),
            ratio("complaints", expected).alias("lift"),
        )
        .transform(checkpoint_table)
    )
    assigned_df = dedup_keep_first(
        phrases_df.join(themes_df, "phrase"), ["clause"], [F.desc("z_score"), "phrase"]
    )
    example = F.min(F.struct(-F.col("complaints"), "clause"))["clause"]
    examples_df = with_group_stats(assigned_df, ["phrase"], {"example": example})
    return checkpoint_table(
        examples_df.select("clause", F.col("phrase").alias("theme"), "example", "lift")
    )


def complaint_themes(
    surveys: DataFrame,
    languages: Sequence[str] = LANGUAGES,
    min_mentions: int = MIN_MENTIONS,
    min_z_score: float = MIN_Z_SCORE,
) -> DataFrame:
    """Count the dissatisfied responses that mention each theme, per month and manager.

    ``lift`` is the DSAT rate of clauses containing the theme divided by the rate across all
    clauses. ``share_pct`` is the mentions as a percentage of the dissatisfied comments for that
    month and manager; a comment can mention several themes.
    """
    clauses = F.regexp_extract_all(
        F.lower("verbatim_comment"), F.lit(_CLAUSE_PATTERN), 0
    )
    comments_df = checkpoint_table(
        surveys.filter(~is_blank("verbatim_comment")).select(
            "survey_id",
            month_label("recorded_date", UNDATED).alias("month"),
            title_case("manager_name").alias("manager_name"),
            is_dissatisfied().alias("is_dissatisfied"),
            F.array_distinct(F.transform(clauses, lambda clause: F.trim(clause))).alias(
                "clauses"
            ),
        )
    )
    clauses_df = comments_df.withColumn(
        "clause", F.explode(F.array_remove("clauses", ""))
    ).drop("clauses")
    matched_df = clauses_df.filter("is_dissatisfied").join(
        _assign_clause_themes(clauses_df, languages, min_mentions, min_z_score),
        "clause",
    )

    keys = ["month", "manager_name"]
    mentions_df = group_summary(
        matched_df,
        ["theme", "example", "lift", *keys],
        {"mentions": F.count_distinct("survey_id")},
    )
    totals_df = group_summary(
        comments_df.filter("is_dissatisfied"),
        keys,
        {"dissatisfied_comments": F.count("*")},
    )
    return attach_stats(mentions_df, totals_df, keys).withColumn(
        "share_pct", percent("mentions", "dissatisfied_comments")
    )
