"""Three tiers of agents with similar scores, by k-means on the standardised mean scores.

MLlib's k-means starts from a sample that depends on the partitioning, so agents could change tier
between two runs on the same data. Here the starts are fixed splits of the agents. All starts
improve together, in one pass over the agents per iteration, and the tightest result is kept.
"""

import math
import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidydesk import rules
from tidydesk.functions.aggregates import mean
from tidydesk.functions.text import folded
from tidydesk.operators.ordering import running_total
from tidydesk.operators.summaries import aggregate_rows, group_summary
from tidydesk.plans.measures import measured
from tidydesk.sources.scratch import checkpoint_table

TIERS = ("top", "mid", "low")

_SCORES = dict(zip(("adherence", "util", "comms", "nice", "kc"), rules.SCORES))
_MAX_ITERATIONS = 100
# Iteration ends once no centre moves further than this along any score, in standard deviations.
_TOLERANCE = 0.002

Centres = list[list[float]]


@dataclass(frozen=True)
class _Grouping:
    """Agents assigned to the nearest of the ``seeds``: the groups' own ``centres``, and their squared error."""

    seeds: Centres
    centres: Centres
    error: float

    @property
    def is_settled(self) -> bool:
        moves = [
            abs(a - b)
            for seed, centre in zip(self.seeds, self.centres)
            for a, b in zip(seed, centre)
        ]
        return max(moves) <= _TOLERANCE


def _standardised(profiles: DataFrame) -> DataFrame:
    """Add ``point``, the scores in standard deviations from their means; a constant score becomes 0."""
    spreads = aggregate_rows(
        profiles,
        (
            {
                "mean": F.avg(name),
                "std": F.stddev_pop(name),
                "varies": F.min(name) < F.max(name),
            }
            for name in _SCORES
        ),
    ).collect()
    point = [
        (F.col(name) - s.mean) / s.std if s.varies else F.lit(0.0)
        for name, s in zip(_SCORES, spreads)
    ]
    return profiles.withColumn("point", F.array(*point))


def _squared_distance(centre: Column) -> Column:
    return sum(
        (F.col("point")[axis] - centre[axis]) ** 2 for axis in range(len(_SCORES))
    )


def _nearest_seed() -> Column:
    """The ``group`` of the nearest of the row's ``seeds``, and the squared distance to it as ``gap``."""
    options = [
        F.struct(
            _squared_distance(F.col("seeds")[group]).alias("gap"),
            F.lit(group).alias("group"),
        )
        for group in range(len(TIERS))
    ]
    return F.least(*options)


def _groups_by_start(members: DataFrame) -> list[list[Row]]:
    """Each start's non-empty groups, with their centre, squared error and most distant member."""
    axes = [F.get("point", axis) for axis in range(len(_SCORES))]
    measures = {
        "centre": F.array(*map(F.avg, axes)),
        "error": sum(map(F.var_pop, axes)) * F.count("*"),
        "outlier": F.max(F.struct("gap", "point")),
    }
    groups = sorted(group_summary(members, ["start", "group"], measures).collect())
    return [
        [group for group in groups if group.start == start]
        for start in sorted({row.start for row in groups})
    ]


def _next_seeds(groups: list[Row]) -> Centres:
    """The groups' centres; a group that fell empty starts again from the worst-placed agent."""
    outlier = max(group.outlier for group in groups).point
    return [group.centre for group in groups] + [outlier] * (len(TIERS) - len(groups))


def _error(groups: list[Row]) -> float:
    """The summed squared error, without the last digits that vary by run; infinite while a group is empty."""
    return (
        float(f"{sum(group.error for group in groups):.9g}")
        if len(groups) == len(TIERS)
        else math.inf
    )


def _first_seeds(points: DataFrame) -> list[Centres]:
    """Two starts: equal thirds by adherence, and a cut of the mean standardised score at ±0.6."""
    placed = running_total(
        points.withColumn("one", F.lit(1)), [], ["adherence", "agent_id"], "one"
    )
    third = F.floor(F.col("weight_before") * len(TIERS) / F.col("group_weight"))
    overall = sum(F.get("point", axis) for axis in range(len(_SCORES))) / len(_SCORES)
    band = (overall > -0.6).cast("long") + (overall > 0.6).cast("long")
    gap = _squared_distance(F.lit([0.0] * len(_SCORES))).alias("gap")
    members = placed.select(
        "point", gap, F.posexplode(F.array(third, band)).alias("start", "group")
    )
    return [_next_seeds(groups) for groups in _groups_by_start(members)]


def _tightest_grouping(points: DataFrame) -> _Grouping:
    nearest = _nearest_seed().alias("nearest")
    starts = _first_seeds(points)
    for _ in range(_MAX_ITERATIONS):
        seeded = points.select(
            "point", F.posexplode(F.lit(starts)).alias("start", "seeds")
        )
        members = seeded.select("point", "start", nearest).select(
            "point", "start", "nearest.*"
        )
        groupings = [
            _Grouping(seeds, _next_seeds(groups), _error(groups))
            for seeds, groups in zip(starts, _groups_by_start(members))
        ]
        best = min(groupings, key=lambda grouping: grouping.error)
        if best.is_settled and all(grouping.error < math.inf for grouping in groupings):
            return best
        starts = [grouping.centres for grouping in groupings]
    warnings.warn(
        f"The tiers did not settle in {_MAX_ITERATIONS} iterations; these are the last ones.",
        stacklevel=2,
    )
    return best


def agent_tiers(performance: DataFrame) -> DataFrame:
    """Each agent's mean measured scores, ``tier``, and ``distance`` to the tier's centre.

    Agents who lack one of the five scores are left out. With fewer than three different profiles
    there is nothing to tell apart, and every agent is ``mid``.
    """
    means = {name: mean(measured(column)) for name, column in _SCORES.items()}
    profiles = checkpoint_table(
        group_summary(
            performance, [folded("employee_id").alias("agent_id")], means
        ).dropna()
    )
    points = _standardised(profiles)
    if profiles.select(*_SCORES).distinct().count() < len(TIERS):
        tier = F.lit("mid")
        centre = F.lit([0.0] * len(_SCORES))
    else:
        best = _tightest_grouping(points)
        ranking = sorted(range(len(TIERS)), key=lambda group: -sum(best.centres[group]))
        points = points.withColumn("seeds", F.lit(best.seeds)).withColumn(
            "group", _nearest_seed()["group"]
        )
        tier = F.get(
            F.lit([TIERS[ranking.index(group)] for group in range(len(TIERS))]), "group"
        )
        centre = F.get(F.lit(best.centres), "group")
    return points.select(
        *profiles.columns,
        tier.alias("tier"),
        F.sqrt(_squared_distance(centre)).alias("distance"),
    )
