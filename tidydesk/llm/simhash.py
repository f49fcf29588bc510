"""Near-duplicate detection with SimHash, using a similarity join on the anchor points of a covering code.

The anchors are the codewords of a Hamming code, which has covering radius 1: each fingerprint is within one bit
of exactly one anchor, its home anchor. Any value within ``d`` bits of the fingerprint is then within ``1 + d``
bits of that anchor. Each fingerprint is therefore replicated to the anchors within ``1 + d`` bits and compared
with the fingerprints assigned to them. A pair would match at both of its home anchors, so anchors greater than a
fingerprint's own are skipped. (Afrati et al., "Fuzzy joins using MapReduce", 2012.)

Fingerprints are deduplicated first. With the length-63 code, at most 128 then share a home anchor, so even very
large groups of duplicates cannot skew the join.
"""

from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidydesk.llm.batches import batch_column, encode_utf8
from tidydesk.llm.components import connected_components, with_component
from tidydesk.llm.tables import (
    join_summary,
    deduplicate_by_key,
    row_key,
    aggregate_by_key,
    unique_column_name,
)
from tidydesk.sources.scratch import checkpoint_result, checkpoint_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CHECK_BITS = 6

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_MAX_MASKS = 1_000_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a 64-bit SimHash: the bits set in more than half of the XXH64 shingle hashes, counting duplicates.

    The text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(), "little"
    )


def _masks_by_syndrome(check_bits: int, radius: int) -> pa.Table:
    """List, for each syndrome, all XOR masks of at most ``radius`` bits that map a word with it to a codeword."""
    masks: list[list[int]] = [[] for _ in range(1 << check_bits)]
    error_patterns = (
        positions
        for weight in range(radius + 1)
        for positions in combinations(range(1, len(masks)), weight)
    )
    for positions in islice(error_patterns, _MAX_MASKS):
        masks[reduce(xor, positions, 0)].append(sum(1 << pos - 1 for pos in positions))
    if next(error_patterns, None):
        raise ValueError(
            "Too many anchors lie within this distance; choose fewer check_bits."
        )
    return pa.table(
        {"syndrome": pa.array(range(len(masks)), pa.int32()), "masks": masks}
    )


def _syndrome(word: Column, check_bits: int) -> Column:
    """Compute the XOR of the 1-based positions of the set bits: 0 for a codeword, otherwise the bit to flip."""
    positions = range(1, 1 << check_bits)
    parity_masks = [
        sum(1 << pos - 1 for pos in positions if pos >> bit & 1)
        for bit in range(check_bits)
    ]
    return sum(
        F.shiftleft(F.bit_count(word.bitwiseAND(mask)) % 2, bit)
        for bit, mask in enumerate(parity_masks)
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    check_bits: int = CHECK_BITS,
) -> DataFrame:
    """Return each pair of distinct bigint ``fingerprint`` values within Hamming distance ``max_distance``, once.

    The code covers the lowest ``2 ** check_bits - 1`` bits, but all 64 are compared, so ``check_bits`` does not
    affect the result. At distance 2, each fingerprint is replicated to 326 anchors on average with 6 check bits.
    With 5 this drops to 78, but the number of fingerprints per home anchor is no longer tightly bounded.
    """
    if not 2 <= check_bits <= 6:
        raise ValueError("check_bits must lie between 2 and 6.")
    code_mask = 2 ** (2**check_bits - 1) - 1
    code_bits = F.col("fingerprint").bitwiseAND(code_mask)
    error_bit = F.expr("IF(syndrome = 0, 0L, shiftleft(1L, syndrome - 1))")
    assigned = fingerprints.select(
        "fingerprint", _syndrome(code_bits, check_bits).alias("syndrome")
    )
    assigned = assigned.withColumn("home", code_bits.bitwiseXOR(error_bit))

    masks = fingerprints.sparkSession.createDataFrame(
        _masks_by_syndrome(check_bits, 1 + max_distance)
    )
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probes = (
        assigned.repartition(num_partitions, "fingerprint")
        .join(F.broadcast(masks), "syndrome")
        .select("fingerprint", "home", F.explode("masks").alias("mask"))
        .withColumn("anchor", code_bits.bitwiseXOR(F.col("mask")))
        .filter(F.col("anchor") <= F.col("home"))
        .select("anchor", F.col("fingerprint").alias("other"))
    )
    home_anchors = assigned.select(F.col("home").alias("anchor"), "fingerprint")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    is_cross_anchor = (
        F.bit_count(F.col("other").bitwiseAND(code_mask).bitwiseXOR(F.col("anchor")))
        > 1
    )
    candidates = probes.join(home_anchors.hint("shuffle_hash"), "anchor")
    return candidates.filter(
        (distance <= max_distance)
        & (is_cross_anchor | (F.col("other") > F.col("fingerprint")))
    ).drop("anchor")


def _cluster_fingerprints(
    docs: DataFrame,
    label: Column,
    text_col: str,
    shingle_words: int,
    max_distance: int,
    check_bits: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fingerprint the documents and cluster the fingerprints into connected components.

    Returns three DataFrames: ``label`` and ``fingerprint`` per row, ``component`` per fingerprint, and the minimum
    label (``first``) per component.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            fingerprint(text, shingle_words)
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    fingerprint_expr = batch_column(
        docs.sparkSession, lambda: fingerprint_batch, encode_utf8(text_col), "long"
    )
    rows = checkpoint_table(
        docs.select(label.alias("label"), fingerprint_expr.alias("fingerprint"))
    )
    distinct = checkpoint_table(
        aggregate_by_key(rows, "fingerprint", first=F.min("label"))
    )
    components = connected_components(
        find_hamming_pairs(distinct, max_distance, check_bits)
    )
    members = checkpoint_table(with_component(distinct, "fingerprint", components))
    return (
        rows,
        members.drop("first"),
        aggregate_by_key(members, "component", first=F.min("first")),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    check_bits: int = CHECK_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, hex ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null texts and texts with no words get fingerprint 0, which is matched like any other. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    rows, members, min_labels = _cluster_fingerprints(
        docs, F.col(id_col), text_col, shingle_words, max_distance, check_bits
    )
    labels = checkpoint_table(
        join_summary(members, checkpoint_table(min_labels), "component").drop(
            "component"
        )
    )
    return join_summary(rows, labels, "fingerprint").select(
        F.col("label").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    check_bits: int = CHECK_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id per group, even if that id or the entire row is duplicated."""
    key_col = unique_column_name(docs, "row")
    key_expr = row_key(id_col, text_col)

    def find_canonical_keys() -> DataFrame:
        _, _, min_labels = _cluster_fingerprints(
            docs, key_expr, text_col, shingle_words, max_distance, check_bits
        )
        return min_labels.select(F.col("first").alias(key_col))

    canonical_keys = checkpoint_result(docs.sparkSession, find_canonical_keys)
    return (
        deduplicate_by_key(docs.withColumn(key_col, key_expr), key_col)
        .join(canonical_keys, key_col)
        .drop(key_col)
    )
