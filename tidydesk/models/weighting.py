"""Correct CSAT for non-response bias by raking survey responses to the contact distribution."""

from collections import Counter
from math import prod

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidydesk.functions.numbers import ratio
from tidydesk.operators.joins import attach_stats
from tidydesk.operators.summaries import group_summary, sum_aggregates
from tidydesk.plans.surveys import with_answer_counts
from tidydesk.sources.scratch import checkpoint_table

MARGINS = ("channel", "call_disposition", "country")
ITERATIONS = 25


def _rake(cells: list[Row], iterations: int) -> dict[str, dict[str, float]]:
    """Fit a raking factor per label of each margin; a response's weight is the product of its labels' factors."""
    factors = {
        margin: {cell[margin]: 1.0 for cell in cells if cell.surveys}
        for margin in MARGINS
    }
    for _ in range(iterations):
        for margin in MARGINS:
            target_totals = Counter()
            weighted_totals = Counter()
            for cell in cells:
                target_totals[cell[margin]] += cell.contacts
                if cell.surveys:
                    weighted_totals[cell[margin]] += cell.surveys * prod(
                        factors[dim][cell[dim]] for dim in MARGINS
                    )
            for label, weight in weighted_totals.items():
                factors[margin][label] *= target_totals[label] / weight
    return factors


def weighted_csat(
    surveys: DataFrame, contacts: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return the response weight per channel, disposition and country, and the overall weighted mean score.

    Spark aggregates both tables to one row per combination of labels. The label sets are fixed and
    yield at most 63 combinations, so raking runs on the driver.
    """
    response_counts_df = with_answer_counts(contacts, surveys)
    aggs = {"contacts": F.count("*"), **sum_aggregates(["surveys", "points"])}
    cells_df = checkpoint_table(group_summary(response_counts_df, MARGINS, aggs))

    weight = F.lit(1.0)
    for margin, factors in _rake(sorted(cells_df.collect()), iterations).items():
        weight *= F.coalesce(
            *[
                F.when(F.col(margin) == label, factor)
                for label, factor in factors.items()
            ],
            F.lit(1.0)
        )
    weighted_df = cells_df.filter(F.col("surveys") > 0).withColumn("weight", weight)
    weighted_mean = ratio(
        F.sum(F.col("weight") * F.col("points")),
        F.sum(F.col("weight") * F.col("surveys")),
    )
    output_df = weighted_df.select(
        *MARGINS, "surveys", "weight", ratio("points", "surveys").alias("avg_csat")
    )
    return attach_stats(
        output_df, weighted_df.agg(weighted_mean.alias("weighted_csat"))
    )
