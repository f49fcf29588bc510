"""Vectorised word splitting and n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from tidydesk.llm.batches import (
    make_binary_array,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    decode_utf8,
)

# Odd constants with well-distributed bits: the golden ratio and the two SplitMix64 multipliers.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer, so that sums and minima of the results behave like those of random numbers."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ values >> np.uint64(31)) * multiplier
    return values ^ values >> np.uint64(31)


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the sum of each ``values[start:end]``, modulo 2^64."""
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)]
    )
    return prefix_sums[ends] - prefix_sums[starts]


class WordBatch:
    """The words of a batch of texts as flat arrays, split on ASCII whitespace and hashed case-insensitively.

    Attributes:
        firsts: index of each text's first word, followed by the total word count.
        texts: index of the text that each word belongs to.
        starts, ends: byte offsets of each word within its text.
        line_firsts: index of each line's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_binary(texts)
        is_non_whitespace = (data != ord(" ")) & (
            (data < ord("\t")) | (data > ord("\r"))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_non_whitespace[1:] != is_non_whitespace[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = is_non_whitespace[boundaries[:-1]]
        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]

        self.firsts = np.searchsorted(starts, offsets)
        self.line_firsts = np.union1d(
            self.firsts, np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
        )
        self.texts = np.repeat(np.arange(len(texts)), np.diff(self.firsts))
        self.starts, self.ends = (
            (positions - offsets[self.texts]).astype(np.int32)
            for positions in (starts, ends)
        )

        dict_encoded = make_binary_array(
            np.compress(is_non_whitespace, data), lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        hashes = [
            xxhash.xxh3_64_intdigest(word.lower().encode())
            for word in decode_utf8(dict_encoded.dictionary)
        ]
        self._hashes = np.array(hashes, np.uint64)[dict_encoded.indices.to_numpy()]

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. N-grams near the end of a text extend into the next text."""
        hashes = np.concatenate([self._hashes, np.zeros(n, np.uint64)])
        ngrams, width = hashes, 1
        for bit in bin(n)[3:]:
            ngrams = (
                ngrams[:-width] * np.uint64(pow(_HASH_BASE, width, 2**64))
                + ngrams[width:]
            )
            width = 2 * width
            if bit == "1":
                ngrams = ngrams[:-1] * np.uint64(_HASH_BASE) + hashes[width:]
                width = width + 1
        return mix64(ngrams[: len(self._hashes)])

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the starting word indices of the n-grams that fit within a single text."""
        return concat_ranges(
            self.firsts[:-1], np.maximum(np.diff(self.firsts) - n + 1, 0)
        )
