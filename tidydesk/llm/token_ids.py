"""Arrow conversions for token ids, and a word-level tokenisation cache.

A text's ids are either an ``array<int>`` or *packed*: a single binary value of little-endian unsigned 32-bit
integers, which Spark can shuffle and store without per-element overhead.
"""

import os
import string
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from tidydesk.llm.batches import (
    make_binary_array,
    flatten_binary,
    flatten_lists,
    make_list_array,
    lengths_to_offsets,
    decode_utf8,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHE_BYTES = 32 << 20
# Limits memory use: during encoding, a word takes many times its length in Python objects.
_WORD_BATCH_SIZE = 4_096

# Bytes that cannot start a UTF-8 whitespace character: all except controls, space, and these four lead bytes.
_IS_NON_WHITESPACE_BYTE = ~np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def ids_type(packed: bool) -> str:
    """Return the Spark type of a token id column."""
    return "binary" if packed else "array<int>"


def ids_to_arrow(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Split a flat id array at ``offsets`` into an Arrow array with one value per text."""
    ids = ids.astype(TOKEN_ID_DTYPE, copy=False)
    return (
        make_binary_array(ids, offsets * TOKEN_ID_DTYPE.itemsize)
        if packed
        else make_list_array(ids.view("<i4"), offsets)
    )


def ids_from_arrow(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`ids_to_arrow`. Null ids become the maximum uint32, which is outside every vocabulary."""
    if pa.types.is_list(column.type):
        ids, offsets = flatten_lists(
            pa.ListArray.from_arrays(column.offsets, column.values.fill_null(-1))
        )
        return ids.astype(TOKEN_ID_DTYPE), offsets
    data, offsets = flatten_binary(column)
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


def flatten_id_lists(
    id_lists: Sequence[Sequence[int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of ids into a single array, and return it with the offsets of the lists."""
    return np.fromiter(
        chain.from_iterable(id_lists), TOKEN_ID_DTYPE
    ), lengths_to_offsets([len(ids) for ids in id_lists])


class WordCache:
    """Tokenises texts word by word, caching the ids of each distinct word.

    Texts are split before a space followed by non-whitespace, and between an ASCII letter and an ASCII character
    below "A". The standard byte-level pre-tokenizer regex never matches across these boundaries, so the ids are
    the same as when tokenising the whole text.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._words = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise UTF-8 texts, returning a flat id array and the offsets of the texts in it."""
        data, offsets = flatten_binary(texts)
        candidates = np.flatnonzero(data[:-1] < ord("A"))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = (
            data[candidates] == ord(" ")
        ) & _IS_NON_WHITESPACE_BYTE[data[candidates + 1]] | _IS_LETTER[
            data[candidates - 1]
        ]
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, make_binary_array(data, boundaries)]
        ).dictionary_encode()
        new_ids = [
            ids_to_arrow(
                *self._encode(
                    decode_utf8(dict_encoded.dictionary.slice(start, _WORD_BATCH_SIZE))
                ),
                packed=True,
            )
            for start in range(
                num_cached, len(dict_encoded.dictionary), _WORD_BATCH_SIZE
            )
        ]
        self._words, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        ids, word_offsets = ids_from_arrow(
            self._ids.take(dict_encoded.indices[num_cached:])
        )

        # Frequent words tend to be cached first, so evict the newer half.
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]
