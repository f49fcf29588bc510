"""Deterministic fault injection for any table, for testing cleaning jobs at scale.

``keys`` identify a row. Whether a row is affected depends only on its keys, the column and the
seed, so results are reproducible and independent of row order. Nulls are always preserved.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidydesk.functions.draws import (
    DEFAULT_SEED,
    keyed_index,
    keyed_uniform,
    weighted_choice,
)

# Typical rate of each fault type in raw contact-centre data.
NULL_RATE = 0.065
TYPO_RATE = 0.04
LOWER_CASE_RATE = 0.10
UPPER_CASE_RATE = 0.08
PADDING_RATE = 0.03
SIGN_FLIP_RATE = 0.012
DUPLICATE_RATE = 0.025
ORPHAN_RATE = 0.20
SENTINEL_RATES = {0: 0.05, 9999: 0.05}
OUT_OF_RANGE_RATES = {-5: 0.005, 101: 0.005, 105: 0.005}
DAY_LAYOUT_WEIGHTS = {
    "MM/dd/yyyy": 35,
    "yyyy-MM-dd": 35,
    "dd-MM-yyyy": 20,
    "MMM dd yyyy": 10,
}
MONTH_LAYOUT_WEIGHTS = {"yyyy-MM": 40, "MM-yyyy": 30, "MMM yyyy": 30}

# Numeric orphan keys are drawn from a block of 2**20 values that contains no existing key.
_ORPHAN_BLOCK_BITS = 20


def inject_nulls(
    df: DataFrame,
    rates: Mapping[str, float],
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set values to null at each column's rate, independently per column."""
    return df.withColumns(
        {
            name: F.when(keyed_uniform(keys, f"null:{name}", seed) >= rate, F.col(name))
            for name, rate in rates.items()
        }
    )


def inject_text_noise(
    df: DataFrame,
    col: str,
    keys: Sequence[str],
    typos: Mapping[str, str] | None = None,
    typo_rate: float = TYPO_RATE,
    lower_rate: float = LOWER_CASE_RATE,
    upper_rate: float = UPPER_CASE_RATE,
    padding_rate: float = PADDING_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Independently inject typos, case changes and padding of one to three spaces on each side."""
    text = misspelt = F.col(col)
    for word, typo in (typos or {}).items():
        misspelt = F.replace(misspelt, F.lit(word), F.lit(typo))
    left, right = (
        F.repeat(F.lit(" "), keyed_index(3, keys, f"{side}:{col}", seed) + 1)
        for side in ("left", "right")
    )
    steps = {
        "typo": [(misspelt, typo_rate)],
        "case": [(F.lower(text), lower_rate), (F.upper(text), upper_rate)],
        "padding": [(F.concat(left, text, right), padding_rate)],
    }
    for step, options in steps.items():
        df = df.withColumn(
            col,
            weighted_choice(keyed_uniform(keys, f"{step}:{col}", seed), options, text),
        )
    return df


def inject_synonyms(
    df: DataFrame,
    col: str,
    synonyms: Mapping[str, Sequence[str]],
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace each listed value with one of its synonyms, chosen uniformly."""
    choices = [
        F.when(
            F.col(col) == value,
            F.get(
                F.lit(list(words)),
                keyed_index(len(words), keys, f"synonym:{col}", seed),
            ),
        )
        for value, words in synonyms.items()
    ]
    return df.withColumn(col, F.coalesce(*choices, col))


def inject_date_formats(
    df: DataFrame,
    col: str,
    weights: Mapping[str, float],
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Convert a date column to strings, sampling each row's date format according to ``weights``."""
    options = [
        (F.date_format(col, fmt), weight / sum(weights.values()))
        for fmt, weight in weights.items()
    ]
    draw = keyed_uniform(keys, f"layout:{col}", seed)
    return df.withColumn(
        col, weighted_choice(draw, options[:-1], otherwise=options[-1][0])
    )


def inject_numeric_faults(
    df: DataFrame,
    col: str,
    replacements: Mapping[float, float],
    keys: Sequence[str],
    sign_flip_rate: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject each replacement value at its rate, then independently make a fraction of values negative."""
    value = F.col(col)
    options = [
        (F.lit(replacement).cast(df.schema[col].dataType), rate)
        for replacement, rate in replacements.items()
    ]
    replaced = F.when(
        value.isNotNull(),
        weighted_choice(keyed_uniform(keys, f"value:{col}", seed), options, value),
    )
    flipped = weighted_choice(
        keyed_uniform(keys, f"sign:{col}", seed),
        [(0 - F.abs(value), sign_flip_rate)],
        value,
    )
    return df.withColumn(col, replaced).withColumn(
        col, flipped.cast(df.schema[col].dataType)
    )


def inject_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float = DUPLICATE_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add one exact duplicate for a fraction of the rows, in a single scan."""
    num_copies = F.when(keyed_uniform(keys, "duplicate", seed) < fraction, 2).otherwise(
        1
    )
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), num_copies))).drop(
        "_copy"
    )


def _find_unused_key_block(keys: DataFrame) -> int:
    """Return the index of a block containing no ``key``, preferring the one after the maximum if it fits in bigint."""
    blocks = keys.select(
        F.shiftright(F.col("key").cast("long"), _ORPHAN_BLOCK_BITS).alias("block")
    )
    block_limit = 2 ** (63 - _ORPHAN_BLOCK_BITS)
    next_block = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    if next_block < block_limit:
        return next_block
    unused_blocks = blocks.select((F.col("block") - 1).alias("block")).subtract(blocks)
    return unused_blocks.agg(F.max("block")).first()[0]


def inject_orphans(
    df: DataFrame,
    col: str,
    parents: DataFrame,
    keys: Sequence[str],
    fraction: float = ORPHAN_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace a fraction of bigint or string foreign keys with orphan keys, flagged in ``injected``.

    ``parents`` has the parent keys as its only column. Generated keys never collide with existing ones.
    """
    existing_keys = parents.toDF("key").unionByName(df.select(F.col(col).alias("key")))
    key_offset = keyed_index(2**_ORPHAN_BLOCK_BITS, keys, f"orphan key:{col}", seed)
    if isinstance(df.schema[col].dataType, StringType):
        max_length = existing_keys.agg(F.max(F.length("key"))).first()[0] or 0
        orphan_key = F.concat(F.lit("ORPHAN".ljust(max_length, "0")), key_offset)
    else:
        orphan_key = key_offset.cast("long") + (
            _find_unused_key_block(existing_keys) << _ORPHAN_BLOCK_BITS
        )
    is_injected = F.isnotnull(col) & (
        keyed_uniform(keys, f"orphan:{col}", seed) < fraction
    )
    return df.withColumns(
        {
            col: F.when(is_injected, orphan_key).otherwise(F.col(col)),
            "injected": is_injected,
        }
    )
