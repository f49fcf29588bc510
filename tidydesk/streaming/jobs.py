"""Streaming job definitions: the raw input tables and the output table of each job."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidydesk.plans.agents import agent_lookup
from tidydesk.schemas import FEED, INTERACTION, SURVEY
from tidydesk.sources.warehouse import Warehouse
from tidydesk.streaming import plans
from tidydesk.streaming.tables import (
    AppendTable,
    StreamTable,
    UpsertTable,
    read_landing_stream,
)


@dataclass(frozen=True)
class StreamJob:
    """A job that applies ``plan`` to its input streams. Output is upserted by ``keys`` if set, otherwise appended."""

    name: str
    inputs: tuple[str, ...]
    plan: Callable[..., DataFrame]
    keys: tuple[str, ...] = ()
    needs_agents: bool = False

    def table(self, warehouse: Warehouse) -> StreamTable:
        """Return the job's output table in the given warehouse."""
        return (
            UpsertTable(warehouse, self.name, self.keys)
            if self.keys
            else AppendTable(warehouse, self.name)
        )

    def start(
        self,
        landing_dir: str,
        warehouse: Warehouse,
        interval: str | None = None,
        agents: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start streaming files from ``<landing_dir>/<table>``, resuming from the last checkpoint.

        ``interval`` is the trigger interval, such as ``1 minute``. If omitted, the job processes
        all available files and stops. If ``agents`` is required but not provided, the lookup is
        built once from the warehouse's clean interactions.
        """
        inputs = [
            read_landing_stream(warehouse.spark, f"{landing_dir}/{table}", table)
            for table in self.inputs
        ]
        if self.needs_agents:
            if agents is None:
                agents = warehouse.write(
                    f"{self.name}_agents",
                    agent_lookup(warehouse.read(INTERACTION.clean_name)),
                )
            inputs.append(agents)
        return self.table(warehouse).start(self.plan(*inputs), interval)


CLEAN_SURVEYS = StreamJob(
    "arriving_surveys", (SURVEY.name,), plans.clean_surveys, needs_agents=True
)
DAILY_KPIS = StreamJob(
    "daily_kpis",
    (INTERACTION.name,),
    plans.daily_kpis,
    keys=("recorded_date", "channel"),
)
LOW_SCORE_ALERTS = StreamJob(
    "low_score_alerts", (SURVEY.name, INTERACTION.name), plans.low_score_alerts
)
FEED_QUALITY = StreamJob(
    "feed_quality", (FEED,), plans.feed_quality, keys=("received_date",)
)
LATEST_VERSIONS = StreamJob(
    "latest_versions", (FEED,), plans.latest_versions, keys=("interaction_id",)
)

STREAM_JOBS = {
    job.name: job
    for job in (
        CLEAN_SURVEYS,
        DAILY_KPIS,
        LOW_SCORE_ALERTS,
        FEED_QUALITY,
        LATEST_VERSIONS,
    )
}
