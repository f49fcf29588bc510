"""Agent lookup with one name, manager and team per agent, used to fill missing values in other tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.functions.text import folded
from tidydesk.plans.interactions import clean_interactions
from tidydesk.schemas import INTERACTION
from tidydesk.sources.warehouse import Warehouse

AGENT_LOOKUP = "agent_lookup"


def agent_lookup(interactions: DataFrame) -> DataFrame:
    """For each normalised agent id, return the clean row count and the names from the lowest interaction id."""
    name_cols = ["agent_name", "manager_name", "team_name"]
    source = F.struct(
        F.col("interaction_id").alias("source_interaction_id"), "copy_rank", *name_cols
    )
    # Aggregating strings uses a sort aggregate, which is faster with a hash as the leading key.
    per_agent = interactions.withColumn("agent_id", folded("agent_id")).groupBy(
        F.xxhash64("agent_id"), "agent_id"
    )
    agents = per_agent.agg(
        F.min(source).alias("source"), F.count("*").alias("interactions")
    )
    return agents.select("agent_id", "source.*", "interactions").drop("copy_rank")


def agent_lookup_from_raw(raw: DataFrame) -> DataFrame:
    """Build the lookup from raw rows. After one full shuffle by id, each task shuffles at most one row per agent."""
    return agent_lookup(clean_interactions(raw))


def _source_version_metadata(warehouse: Warehouse) -> dict[str, int]:
    return {"interactions_version": warehouse.version(INTERACTION.clean_name)}


def load_agent_lookup(warehouse: Warehouse) -> DataFrame | None:
    """Return the stored lookup, or None if it is missing or stale relative to the clean interactions."""
    lookup = warehouse.read(AGENT_LOOKUP) if warehouse.exists(AGENT_LOOKUP) else None
    return (
        lookup
        if lookup is not None
        and lookup.schema["agent_id"].metadata == _source_version_metadata(warehouse)
        else None
    )


def store_agent_lookup(warehouse: Warehouse) -> DataFrame:
    """Return the lookup, building and storing it once per version of the warehouse's clean interactions."""
    if (stored := load_agent_lookup(warehouse)) is not None:
        return stored
    lookup = agent_lookup(warehouse.read(INTERACTION.clean_name))
    return warehouse.write(
        AGENT_LOOKUP,
        lookup.withMetadata("agent_id", _source_version_metadata(warehouse)),
    )
