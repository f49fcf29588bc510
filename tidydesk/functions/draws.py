"""Deterministic pseudo-random values derived from a row's keys.

``rand`` depends on how rows are partitioned, so a rerun or a retried task could produce different
values. These functions hash the seed, a salt and the keys instead. Different salts give independent
values for the same row.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidydesk.functions import ColumnOrName

DEFAULT_SEED = 42


def _keyed_hash(keys: Sequence[ColumnOrName], salt: str, seed: int) -> Column:
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)


def keyed_uniform(
    keys: Sequence[ColumnOrName], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(_keyed_hash(keys, salt, seed), 11) / 2.0**53


def keyed_index(
    count: Column | int,
    keys: Sequence[ColumnOrName],
    salt: str,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a uniformly distributed integer from 0 to ``count - 1``."""
    return F.pmod(_keyed_hash(keys, salt, seed), F.lit(count)).cast("int")


def weighted_choice(
    draw: Column, options: Sequence[tuple[Column, float]], otherwise: Column
) -> Column:
    """Select a weighted option using a uniform draw, with the remaining probability assigned to ``otherwise``."""
    thresholds = accumulate(probability for _, probability in options)
    choice = F.when(F.lit(False), otherwise)
    for (value, _), threshold in zip(options, thresholds):
        choice = choice.when(draw < threshold, value)
    return choice.otherwise(otherwise)
