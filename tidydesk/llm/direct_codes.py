"""Directly addressable codes (DACs): a variable-length integer encoding with random access.

Each value is split into chunks, least significant bits first. Level 1 holds every value's first chunk, level 2 the
second chunk of the values that need one, and so on. A level's bitmap marks the values that continue, and its rank
directory counts the set bits before each 512-bit block, so finding a value's index in the next level takes two
small reads.
(Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes", 2013.)

An encoded sequence consists of little-endian 64-bit words::

    magic, number of levels, (chunk width, number of chunks) for each level
    for each level: chunks, ``64 // width`` per word; then, except for the last level, bitmap and rank directory
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_WORD_DTYPE = np.dtype("<u8")
_MAGIC = int.from_bytes(b"TDYDAC01", "little")
_WORDS_PER_RANK = 8


def _ceil_div(count: int, size: int) -> int:
    return -(-count // size)


def choose_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, using dynamic programming over bit offsets."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    chunk_counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << offset) for offset in range(1, max_bits)),
    ]
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0.0, [])}
    for offset in reversed(range(max_bits)):
        candidates = []
        for width in range(1, max_bits - offset + 1):
            remaining_cost, remaining_widths = best[offset + width]
            bits_per_chunk = 64 / (64 // width) + (
                1 + 1 / _WORDS_PER_RANK if remaining_widths else 0
            )
            candidates.append(
                (
                    chunk_counts[offset] * bits_per_chunk + remaining_cost,
                    [width, *remaining_widths],
                )
            )
        best[offset] = min(candidates)
    return best[0][1]


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_word = 64 // width
    words = np.zeros(_ceil_div(len(chunks), chunks_per_word), _WORD_DTYPE)
    for slot in range(chunks_per_word):
        slot_chunks = chunks[slot::chunks_per_word].astype(_WORD_DTYPE)
        words[: len(slot_chunks)] |= slot_chunks << np.uint64(slot * width)
    return words


def _unpack_bits(words: np.ndarray, width: int, count: int) -> np.ndarray:
    chunks = np.empty((len(words), 64 // width), np.uint32)
    for slot in range(64 // width):
        chunks[:, slot] = words >> np.uint64(slot * width) & np.uint64((1 << width) - 1)
    return chunks.ravel()[:count]


def _build_bitmap_and_ranks(continuation_mask: np.ndarray) -> list[np.ndarray]:
    packed = np.packbits(continuation_mask, bitorder="little")
    bitmap = np.pad(packed, (0, -len(packed) % _WORD_DTYPE.itemsize)).view(_WORD_DTYPE)
    popcounts = np.bitwise_count(bitmap).astype(_WORD_DTYPE)
    return [bitmap, (np.cumsum(popcounts) - popcounts)[::_WORDS_PER_RANK]]


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit values."""
    widths = choose_widths(values)
    header, sections = [_MAGIC, len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_bits(values & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            continuation_mask = values >= 1 << width
            sections += _build_bitmap_and_ranks(continuation_mask)
            values = np.compress(continuation_mask, values) >> np.uint32(width)
    return np.concatenate([np.array(header, _WORD_DTYPE), *sections]).tobytes()


class _Level(NamedTuple):
    """A level's chunk width, chunk count, and the word offsets of its three sections."""

    width: int
    count: int
    chunks: int
    bitmap: int
    ranks: int


class DirectCodes:
    """Reads an encoded sequence at byte offset ``base`` via ``read(length, offset)``, such as a file's ``read_at``."""

    def __init__(self, read: Callable[[int, int], bytes], base: int = 0):
        self._read, self._base = read, base
        magic, num_levels = self._words(0, 2).tolist()
        if magic != _MAGIC:
            raise ValueError(f"No directly addressable codes begin at byte {base}.")
        self._levels: list[_Level] = []
        chunks_offset = 2 + 2 * num_levels
        for width, count in self._words(2, 2 * num_levels).reshape(-1, 2).tolist():
            bitmap_offset = chunks_offset + _ceil_div(count, 64 // width)
            ranks_offset = bitmap_offset + _ceil_div(count, 64)
            self._levels.append(
                _Level(width, count, chunks_offset, bitmap_offset, ranks_offset)
            )
            chunks_offset = ranks_offset + _ceil_div(count, 64 * _WORDS_PER_RANK)

    def _words(self, start: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._read(8 * count, self._base + 8 * start), _WORD_DTYPE, count
        )

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, place: int) -> int:
        """Decode the value at index ``place``, reading at most ten words per level."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = shift = 0
        for level in self._levels:
            word_index, slot = divmod(place, 64 // level.width)
            chunk = (
                int(self._words(level.chunks + word_index, 1)[0]) >> slot * level.width
                & (1 << level.width) - 1
            )
            value = value | chunk << shift
            shift = shift + level.width
            if level is self._levels[-1]:
                break
            block_index, bit_index = divmod(place, 64 * _WORDS_PER_RANK)
            flags = self._words(
                level.bitmap + block_index * _WORDS_PER_RANK, bit_index // 64 + 1
            )
            flags = int.from_bytes(flags.tobytes(), "little")
            if not flags >> bit_index & 1:
                break
            place = (
                int(self._words(level.ranks + block_index, 1)[0])
                + (flags & (1 << bit_index) - 1).bit_count()
            )
        return value

    def to_numpy(self) -> np.ndarray:
        """Decode all values into a NumPy array."""
        decoded = None
        for level in reversed(self._levels):
            values = _unpack_bits(
                self._words(level.chunks, level.bitmap - level.chunks),
                level.width,
                level.count,
            )
            if decoded is not None:
                bitmap = self._words(level.bitmap, level.ranks - level.bitmap).view(
                    np.uint8
                )
                continuation_indices = np.flatnonzero(
                    np.unpackbits(bitmap, bitorder="little").view(bool)
                )
                values[continuation_indices] |= decoded << np.uint32(level.width)
            decoded = values
        return decoded
