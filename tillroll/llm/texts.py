"""Texts as numpy byte arrays: slicing Arrow batches, words and rolling hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashes are 64-bit polynomials modulo 2**64 over
randomised byte values, finished with a mixing step; equal byte strings have
equal hashes everywhere, which is what the distributed operators rely on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, dtype=np.uint64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_slices(batches, column: str = "text", most: int = SLICE_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as bytes; a null text is empty.

    A slice holds about ``most`` bytes of text, or one text that is longer,
    so memory follows the longest text and not the batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
            yield (batch.slice(start, stop - start),
                   [t or b"" for t in texts.slice(start, stop - start).to_pylist()])
            start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call of a task."""
    kept = _POWERS.get(int(base))
    if kept is None or len(kept) < n:
        kept = np.full(max(n, SLICE_BYTES + 100_000), base, np.uint64)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        _POWERS[int(base)] = kept
    return kept[:n]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` successive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


class Rolling:
    """Hashes of any ranges of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self._sums[1:])
        self._back = powers(BASE_INVERSE, len(values) + 1)

    def hashes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The hash of each range [a, b)."""
        return mix((self._sums[b] - self._sums[a]) * self._back[a])


class Joined:
    """Several texts in one byte array, each followed by a line feed.

    ``starts`` and ``ends`` bound the texts.  ``hashes(a, b)`` are the hashes
    of the byte ranges [a, b).
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        self._rolling = None

    def hashes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if self._rolling is None:
            self._rolling = Rolling(BYTE_VALUES[self.data])
        return self._rolling.hashes(a, b)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the index of its text."""
        inside = np.empty(len(self.data) + 1, np.int8)
        inside[0] = 0
        inside[1:] = ~IS_SPACE[self.data]
        turns = np.flatnonzero(np.diff(inside))
        starts, ends = turns[::2], turns[1::2]
        return starts, ends, np.searchsorted(self.ends, starts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of per-byte values over each text."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[self.ends] - sums[self.starts]
