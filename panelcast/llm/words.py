"""Words of a batch of texts as numpy arrays: where they stand and 64-bit hashes of them.

The functions work on the UTF-8 bytes of an Arrow string column, so a batch is
split and hashed without making one Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000
SLICE_ROWS = 1_000
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Bytes between words: the space and the control characters from tab to carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """All words of some texts in reading order; text ``i`` has words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any bits of the result serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The column in slices of about ``CHUNK_BYTES`` of text, with the first row of each."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES, "right")) - 1)
        yield row, texts.slice(row, stop - row)
        row = stop


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of ``SLICE_ROWS``, for steps that turn texts into Python strings."""
    for batch in batches:
        for row in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(row, SLICE_ROWS)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a slice from :func:`chunks` and where each text starts (and the end)."""
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return data, at - at[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each span of bytes; equal bytes give equal hashes anywhere."""
    if len(_powers[0]) <= len(data):
        n = max(len(data), CHUNK_BYTES) + 1
        inverse = pow(_BASE, -1, 1 << 64)
        for i, base in enumerate((_BASE, inverse)):
            p = np.full(n, base, np.uint64)
            p[0] = 1
            _powers[i] = np.cumprod(p, dtype=np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0][:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * _powers[1][start] + (end - start).astype(np.uint64))


def split_words(texts: pa.Array, between: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Split a slice from :func:`chunks` at the bytes marked in ``between``."""
    data, at = text_bytes(texts)
    return _split(LOWER[data] if lower else data, at, between)


def split_lines(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The lower-case words of every line, line by line, and the number of each text's first line (and the end)."""
    data, at = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([at[:-1], breaks + 1]))
    first = np.arange(len(at)) + np.searchsorted(breaks, at)
    return _split(LOWER[data], np.append(starts, at[-1]), SPACES), first


def _split(data: np.ndarray, at: np.ndarray, between: np.ndarray) -> Words:
    inside = ~between[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    before[edges], after[edges - 1] = False, False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(data, at, start, end, np.searchsorted(start, at), span_hashes(data, start, end))


def gram_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the number of their first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words.hash[:n].copy()
    for i in range(1, size):
        total *= np.uint64(_BASE)
        total += words.hash[i:i + n]
    left = np.repeat(words.first[1:], words.counts)[:n] - np.arange(n)
    at = np.flatnonzero(left >= size)
    return mix(total[at]), at


def window_seeds(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Winnowing: for each run of ``window`` words its first word, and where its seed starts; the hashes of all grams.

    The seed is the run of ``gram`` words with the smallest hash in the window, the first
    of equals, so equal windows have equal seeds at the same place.
    """
    n = len(words.hash)
    left = np.repeat(words.first[1:], words.counts) - np.arange(n)
    start = np.flatnonzero(left >= window)
    if not len(start):
        return start, start, np.zeros(0, np.uint64)
    grams = words.hash[:n - gram + 1].copy()
    for i in range(1, gram):
        grams *= np.uint64(_BASE)
        grams += words.hash[i:i + len(grams)]
    grams = mix(grams)
    seed, least = start.copy(), grams[start]
    for i in range(1, window - gram + 1):
        other = grams[start + i]
        less = other < least
        seed[less], least[less] = start[less] + i, other[less]
    return start, seed, grams
