"""Executor-side text operations for substring deduplication: sketching, span extraction and span removal.

A *paragraph* is a line of at least ``min_words`` words, or adjacent shorter lines that together reach that length.

A *window* is ``min_words`` consecutive words. Its *seed* is the minimum hash over its n-grams of half that length,
so identical windows have identical seeds, and adjacent windows usually share one. A *run* is a sequence of
consecutive windows with the same seed, split into chunks of at most ``min_words`` windows. (Schleimer, Wilkerson
and Aiken, "Winnowing", 2003.)

Spans are UTF-8 byte offsets, except in the result of :func:`cut_spans`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidydesk.llm.batches import (
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from tidydesk.llm.minhash import Banding
from tidydesk.llm.words import WordBatch, range_sums

_SEGMENT_FIELDS = "start: int, end: int, content: bigint"
SKETCH_SCHEMA = f"paragraphs array<struct<{_SEGMENT_FIELDS}, buckets: array<bigint>>>, runs array<struct<{_SEGMENT_FIELDS}, seed: bigint>>"
WINDOWS_SCHEMA = f"array<struct<{_SEGMENT_FIELDS}>>"
SPAN_REMOVAL_SCHEMA = "text binary, spans array<struct<start: int, end: int>>"

_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _pieces(
    words: WordBatch,
    first_words: np.ndarray,
    last_words: np.ndarray,
    content_hashes: np.ndarray,
    **extra_fields,
) -> pa.Array:
    """Build one list of segments per text from the indices of each segment's first and last words."""
    segments = make_struct_array(
        start=words.starts[first_words],
        end=words.ends[last_words],
        content=content_hashes.view(np.int64),
        **extra_fields,
    )
    return make_list_array(segments, np.searchsorted(first_words, words.firsts))


@dataclass(frozen=True)
class Sketcher:
    """Computes paragraph, run and window hashes for UTF-8 texts."""

    min_words: int
    shingle_words: int
    banding: Banding

    def _paragraph_edges(self, words: WordBatch) -> np.ndarray:
        """Return the start (inclusive) and end (exclusive) word indices of the paragraphs.

        Short lines are merged, starting after the last long line, until they reach ``min_words``. Leftover lines
        may or may not belong to the preceding paragraph, so it is emitted both without and with them.
        """
        line_offsets = words.line_firsts
        is_long = np.diff(line_offsets) >= self.min_words
        is_boundary = np.isin(
            line_offsets,
            np.concatenate(
                [words.firsts, line_offsets[:-1][is_long], line_offsets[1:][is_long]]
            ),
        )
        ranges, last_boundary, start = [], 0, 0
        for end, at_boundary in zip(
            line_offsets[1:].tolist(), is_boundary[1:].tolist()
        ):
            if end - start >= self.min_words:
                ranges.append((start, end))
                start = end
            elif at_boundary and start > last_boundary:
                ranges.append((ranges[-1][0], end))
            if at_boundary:
                last_boundary = start = end
        return np.array(ranges, np.int64).reshape(-1, 2).T

    def _paragraphs(self, words: WordBatch) -> pa.Array:
        starts, ends = self._paragraph_edges(words)
        shingle_counts = ends - starts - self.shingle_words + 1
        shingles = words.grams(self.shingle_words)[
            concat_ranges(starts, shingle_counts)
        ]
        offsets = lengths_to_offsets(shingle_counts)
        buckets = self.banding.buckets(shingles, offsets)
        buckets = make_list_array(
            buckets.ravel(), np.arange(len(buckets) + 1) * self.banding.bands
        )
        return _pieces(
            words,
            starts,
            ends - 1,
            range_sums(shingles, offsets[:-1], offsets[1:]),
            buckets=buckets,
        )

    def _runs(self, words: WordBatch) -> pa.Array:
        window_starts = words.gram_starts(self.min_words)
        seed_words = max(self.min_words // 2, 1)
        seeds = _sliding_minimum(
            words.grams(seed_words), self.min_words - seed_words + 1
        )[window_starts]
        is_boundary = np.ones(len(window_starts) + 1, bool)
        is_boundary[1:-1] = (seeds[1:] != seeds[:-1]) | (
            np.diff(words.texts[window_starts]) > 0
        )
        # Periodic text has a constant seed. Split long runs so none contains a window and a non-overlapping duplicate.
        run_lengths = np.diff(np.flatnonzero(is_boundary))
        is_boundary[:-1] = (
            concat_ranges(np.zeros_like(run_lengths), run_lengths) % self.min_words == 0
        )
        boundaries = np.flatnonzero(is_boundary)
        content_hashes = range_sums(
            words.grams(self.min_words)[window_starts], boundaries[:-1], boundaries[1:]
        )
        first_words = window_starts[boundaries[:-1]]
        last_words = window_starts[boundaries[1:] - 1] + self.min_words - 1
        return _pieces(
            words,
            first_words,
            last_words,
            content_hashes,
            seed=seeds[boundaries[:-1]].view(np.int64),
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's paragraphs with their MinHash buckets, and its runs with their seeds."""
        words = WordBatch(texts)
        return make_struct_array(
            paragraphs=self._paragraphs(words), runs=self._runs(words)
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the shingle hashes of each text."""
        words = WordBatch(texts)
        starts = words.gram_starts(self.shingle_words)
        return make_list_array(
            words.grams(self.shingle_words)[starts].view(np.int64),
            np.searchsorted(starts, words.firsts),
        )

    def windows(self, texts: pa.Array) -> pa.Array:
        """Return the span and content hash of every window in each text."""
        words = WordBatch(texts)
        starts = words.gram_starts(self.min_words)
        return _pieces(
            words,
            starts,
            starts + self.min_words - 1,
            words.grams(self.min_words)[starts],
        )


def _iter_texts_with_spans(
    rows: pa.StructArray,
) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    flat_spans = rows.field("spans").flatten()
    spans = list(
        zip(
            flat_spans.field("start").to_numpy().tolist(),
            flat_spans.field("end").to_numpy().tolist(),
        )
    )
    offsets = lengths_to_offsets(
        rows.field("spans").value_lengths().fill_null(0).to_numpy()
    )
    for text, start, end in zip(rows.field("text").to_pylist(), offsets, offsets[1:]):
        yield text, spans[start:end]


def quote_spans(rows: pa.StructArray) -> pa.Array:
    """Extract the substring for each span from rows of ``text, spans``."""
    substrings = [
        [text[start:end] for start, end in spans]
        for text, spans in _iter_texts_with_spans(rows)
    ]
    return pa.array(substrings, pa.list_(pa.binary()))


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> dict:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    boundaries = [0, *(offset for span in merged for offset in span), len(text)]
    parts = [text[start:end] for start, end in zip(boundaries, boundaries[1:])]
    # Remove the whitespace on one side of each span, to preserve line breaks without leaving doubled whitespace.
    for i in range(1, len(parts), 2):
        before = parts[i - 1].rstrip()
        after = parts[i + 1].lstrip()
        space_before = parts[i - 1][len(before) :]
        space_after = parts[i + 1][: len(parts[i + 1]) - len(after)]
        if before and (
            not after or space_after.count(b"\n") > space_before.count(b"\n")
        ):
            parts[i - 1 : i + 1] = before, space_before + parts[i]
        else:
            parts[i : i + 2] = parts[i] + space_after, after
    char_offsets = lengths_to_offsets(
        [len(part.decode(errors="replace")) for part in parts]
    ).tolist()
    return {
        "text": b"".join(parts[::2]),
        "spans": list(zip(char_offsets[1::2], char_offsets[2::2])),
    }


def cut_spans(rows: pa.StructArray) -> pa.Array:
    """Remove the spans from rows of ``text, spans``.

    Return the remaining text and the removed spans as code point offsets, or null for rows with no spans.
    """
    results = [
        _remove_spans(text, spans) if spans else None
        for text, spans in _iter_texts_with_spans(rows)
    ]
    return pa.array(
        results, pa.struct({"text": pa.binary(), "spans": _SPANS_ARROW_TYPE})
    )
