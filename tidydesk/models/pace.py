"""Model handle time as the product of case difficulty and agent pace.

A case type is a combination of channel, disposition and topic. The model is additive in log
handle time and is fitted by alternating mean updates (backfitting). Its parameters are stored as
DataFrames rather than vectors, since there is one per agent.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.numbers import ratio
from tidydesk.functions.text import folded
from tidydesk.operators.joins import attach_stats
from tidydesk.operators.summaries import group_summary
from tidydesk.plans.interactions import valid_handle_time
from tidydesk.sources.scratch import checkpoint_table, release_checkpoints
from tidydesk.sources.warehouse import Warehouse

COMPARISON_ITERATIONS = 10
# The fit has converged once no agent effect changes by more than this (0.01%) in an iteration.
TOLERANCE = 1e-4
_MAX_ITERATIONS = 200
# Pseudo-count of average-pace contacts added to each agent, to shrink estimates from small samples.
PRIOR_CONTACTS = 10


@dataclass(frozen=True)
class PaceModel:
    """Fitted parameters: a ``level`` per ``case_type`` and an ``effect`` per ``agent_id``, with ``contacts`` counts."""

    cases: DataFrame
    agents: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, iterations: int | None = None) -> "PaceModel":
        """Fit on :func:`prepare_model_input` rows with ``real_seconds``, for ``iterations`` or until convergence."""
        sums = {
            "contacts": F.count("*"),
            "seconds": F.sum("real_seconds"),
            "log_sum": F.sum(F.log("real_seconds")),
        }
        stats_df = checkpoint_table(
            group_summary(
                df.dropna(subset=["real_seconds"]), ["agent_id", "case_type"], sums
            )
        )
        contact_count = F.sum("contacts")

        def sum_residuals(term_col: str) -> Column:
            return F.sum(F.col("log_sum") - F.col("contacts") * F.col(term_col))

        case_aggs = {
            "contacts": contact_count,
            "level": sum_residuals("effect") / contact_count,
        }
        agent_aggs = {
            "contacts": contact_count,
            "avg_handle_seconds": ratio(F.sum("seconds"), contact_count),
            "effect": sum_residuals("level") / (contact_count + PRIOR_CONTACTS),
            "before": F.max("effect"),
        }
        effects_df = stats_df.withColumn("effect", F.lit(0.0))
        previous_checkpoints = []
        for _ in range(iterations or _MAX_ITERATIONS):
            cases = checkpoint_table(
                group_summary(effects_df, ["case_type"], case_aggs)
            )
            levels_df = effects_df.join(cases.select("case_type", "level"), "case_type")
            agents = checkpoint_table(
                group_summary(levels_df, ["agent_id"], agent_aggs)
            )
            release_checkpoints(*previous_checkpoints)
            previous_checkpoints = [cases, agents]
            mean_effect = 0.0
            if iterations is None:
                # The converged effects have zero mean, so centring them speeds up convergence.
                delta = F.col("effect") - F.col("before")
                mean_effect, min_delta, max_delta = agents.agg(
                    F.avg("effect"), F.min(delta), F.max(delta)
                ).first()
                if (
                    mean_effect is None
                    or max(max_delta - mean_effect, mean_effect - min_delta)
                    <= TOLERANCE
                ):
                    break
            effects_df = stats_df.join(
                agents.select(
                    "agent_id", (F.col("effect") - mean_effect).alias("effect")
                ),
                "agent_id",
            )
        else:
            if iterations is None:
                raise RuntimeError(
                    f"The agents' paces did not settle in {_MAX_ITERATIONS} iterations."
                )
        release_checkpoints(stats_df)
        return cls(cases, agents.drop("before"))

    @classmethod
    def load(cls, warehouse: Warehouse) -> "PaceModel":
        """Load the model written by :meth:`save`."""
        return cls(
            warehouse.read("pace_model_cases"), warehouse.read("pace_model_agents")
        )

    def save(self, warehouse: Warehouse) -> None:
        """Store the model as two tables."""
        warehouse.write("pace_model_cases", self.cases)
        warehouse.write("pace_model_agents", self.agents)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``. Unseen agents and case types use the average; an empty model predicts null."""
        avg_df = self.cases.agg(
            ratio(F.sum(F.col("level") * F.col("contacts")), F.sum("contacts")).alias(
                "average"
            )
        )
        log_seconds = F.coalesce("level", "average") + F.coalesce("effect", F.lit(0.0))
        return (
            df.join(self.cases.select("case_type", "level"), "case_type", "left")
            .join(self.agents.select("agent_id", "effect"), "agent_id", "left")
            .transform(attach_stats, avg_df)
            .select(*df.columns, F.exp(log_seconds).alias("predicted_seconds"))
        )


def prepare_model_input(contacts: DataFrame) -> DataFrame:
    """Select and derive the model's input columns for each contact."""
    return contacts.select(
        "interaction_id",
        "recorded_date",
        folded("agent_id").alias("agent_id"),
        F.concat_ws("/", "channel", "call_disposition", "business_domain").alias(
            "case_type"
        ),
        valid_handle_time().alias("real_seconds"),
    )


def adjusted_handle_times(contacts: DataFrame) -> DataFrame:
    """Return each agent's raw mean handle time and ``pace_factor`` (above 1 if slower than the case mix predicts)."""
    agents = PaceModel.fit(prepare_model_input(contacts), COMPARISON_ITERATIONS).agents
    return agents.select(
        "agent_id",
        "contacts",
        "avg_handle_seconds",
        F.exp("effect").alias("pace_factor"),
    )


def predict_handle_times(
    contacts: DataFrame, warehouse: Warehouse, train_before: date
) -> DataFrame:
    """Train and save a model on contacts before ``train_before``, then predict every contact's handle time."""
    is_training = (
        F.isnotnull("real_seconds")
        & (F.col("recorded_date") < train_before.isoformat())
    ).eqNullSafe(True)
    input_df = checkpoint_table(
        prepare_model_input(contacts).withColumn("is_training", is_training)
    )
    PaceModel.fit(input_df.filter("is_training")).save(warehouse)
    imputed_seconds = F.coalesce(
        F.col("real_seconds").cast("double"), "predicted_seconds"
    ).alias("filled_seconds")
    predictions_df = PaceModel.load(warehouse).predict(input_df)
    return predictions_df.select(
        "interaction_id",
        "real_seconds",
        "is_training",
        "predicted_seconds",
        imputed_seconds,
    )
