"""Unified access to the raw and clean tables in a folder."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidydesk.plans import agents, interactions, performance, schedule, surveys
from tidydesk.schemas import INTERACTION, PERFORMANCE, SCHEDULE, SURVEY, TABLES, Table
from tidydesk.sources.parquet import read_raw
from tidydesk.sources.scratch import checkpoint_table
from tidydesk.sources.warehouse import Warehouse


class Tables(NamedTuple):
    """The four tables at one pipeline stage: raw, clean, prepared or final."""

    interactions: DataFrame
    performance: DataFrame
    surveys: DataFrame
    schedule: DataFrame

    def items(self) -> Iterator[tuple[Table, DataFrame]]:
        """Iterate over (table definition, DataFrame) pairs."""
        return zip(TABLES, self)


def load_clean_tables(warehouse: Warehouse) -> Tables:
    """Read the four clean tables from a warehouse."""
    return Tables(*(warehouse.read(table.clean_name) for table in TABLES))


class Dataset:
    """Reader for a folder of raw Parquet tables or a warehouse of clean tables.

    A clean table is read from the folder if it exists there, and otherwise derived from the raw
    table. The same report can therefore run on new raw data or, much more cheaply, on the output
    of a refresh. The ``*_facts`` methods omit columns that are expensive to compute.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raw: Mapping[str, DataFrame] | None = None,
    ):
        """``raw`` maps table names to DataFrames that override the raw tables in the folder."""
        self._spark = spark
        self._folder = str(folder)
        self._warehouse = Warehouse(spark, self._folder)
        self._raw = dict(raw or {})

    def raw(self, table: Table | str) -> DataFrame:
        """Return a raw table, validated against its declared schema. Its files are listed only once."""
        name = table if isinstance(table, str) else table.name
        if name not in self._raw:
            self._raw[name] = read_raw(self._spark, self._folder, name)
        return self._raw[name]

    def raw_tables(self) -> Tables:
        """Return the four raw tables."""
        return Tables(*map(self.raw, TABLES))

    def interactions(self) -> DataFrame:
        """Return the clean interactions."""
        return self._clean(INTERACTION, interactions.clean_interactions)

    def longest_interactions(self, n: int) -> DataFrame:
        """Return a superset of the ``n`` longest clean interactions, including ties."""
        durations = (
            self.interaction_facts()
            .select("handle_time_seconds")
            .orderBy(F.desc("handle_time_seconds"))
        )
        count, cutoff = (
            durations.limit(n)
            .agg(F.count("handle_time_seconds"), F.min("handle_time_seconds"))
            .first()
        )
        if count < n or cutoff is None:
            return self.interactions()
        return self._clean(
            INTERACTION, lambda raw: interactions.long_interactions(raw, cutoff)
        )

    def interaction_facts(self) -> DataFrame:
        """Return the clean interactions without their ids."""
        return self._clean(
            INTERACTION, interactions.interaction_facts, interactions.FACT_COLUMNS
        )

    def contacts(
        self, through: str = "business_domain", linked: bool = False
    ) -> DataFrame:
        """Return deduplicated interactions with the columns up to and including ``through``.

        If ``linked``, also include the join keys for an efficient join with survey responses.
        """
        cleaned = self._clean(
            INTERACTION, lambda raw: interactions.contacts(raw, through, linked)
        )
        deduplicated = interactions.with_link_columns(cleaned.filter("copy_rank = 1"))
        return deduplicated.select(*interactions.contact_columns(through, linked))

    def agents(self) -> DataFrame:
        """Return the agent lookup, materialised so Spark can tell whether it is small enough to broadcast."""
        if self._warehouse.exists(INTERACTION.clean_name):
            stored = agents.load_agent_lookup(self._warehouse)
            return (
                checkpoint_table(agents.agent_lookup(self.interactions()))
                if stored is None
                else stored
            )
        return checkpoint_table(agents.agent_lookup_from_raw(self.raw(INTERACTION)))

    def performance(self) -> DataFrame:
        """Return the clean agent scores."""
        return self._clean(
            PERFORMANCE, lambda raw: performance.clean_performance(raw, self.agents())
        )

    def performance_facts(self) -> DataFrame:
        """Return the clean agent scores without agent, manager and team names."""
        return self._clean(
            PERFORMANCE, performance.performance_facts, performance.FACT_COLUMNS
        )

    def surveys(self) -> DataFrame:
        """Return the clean surveys."""
        return self._clean(
            SURVEY, lambda raw: surveys.clean_surveys(raw, self.agents())
        )

    def survey_facts(self) -> DataFrame:
        """Return the clean surveys without agent and manager names."""
        return self._clean(SURVEY, surveys.survey_facts, surveys.FACT_COLUMNS)

    def schedule(self) -> DataFrame:
        """Return the clean staffing table."""
        return self._clean(SCHEDULE, schedule.clean_schedule)

    def facts(self) -> Tables:
        """Return all four clean tables without the columns that are expensive to compute."""
        return Tables(
            self.interaction_facts(),
            self.performance_facts(),
            self.survey_facts(),
            self.schedule(),
        )

    def _clean(
        self,
        table: Table,
        plan: Callable[[DataFrame], DataFrame],
        cols: Sequence[str] = (),
    ) -> DataFrame:
        if self._warehouse.exists(table.clean_name):
            return self._warehouse.read(table.clean_name).select(
                *(cols or table.clean.names)
            )
        return plan(self.raw(table))
