"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once.

Words are maximal runs of characters other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lower-cased.  A text's shingles are
its distinct runs of `WIDTH` words; a shorter text has its whole word sequence as
its one shingle, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
#: Bytes of text hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 1 << 20
#: The same for sets of shingles, whose tables then fit the processor's cache.
SET_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of each 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]  # A-Z count as a-z
    return values


_BYTES = _byte_values()
_FACTORS = mix(np.arange(11, 11 + WIDTH, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class WordHasher:
    """Hashes every word of a run of texts; keeps its tables of powers between calls."""

    def __init__(self, separators: np.ndarray = _SEPARATORS) -> None:
        """``separators`` marks the byte values that end a word."""
        self.separators = separators
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hashes, bounds): the words of text i are hashes[bounds[i]:bounds[i + 1]]."""
        n = len(data)
        if n + 1 > len(self.up):
            self.up, self.down = _powers(_BASE, n + 1), _powers(_INVERSE, n + 1)
        inside = ~self.separators[data]
        breaks = np.zeros(n + 1, dtype=bool)
        breaks[offsets] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | breaks[1:n]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | breaks[1:n]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * self.up[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts])
        return hashes, np.searchsorted(starts, offsets)


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts of about ``size`` bytes; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def shingle_sets(texts: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for _, data, offsets in text_chunks(texts, SET_BYTES):
        if not len(data):
            yield from (np.empty(0, dtype=np.uint64) for _ in offsets[1:])
            continue
        hashes, bounds = hasher.words(data, offsets)
        joined = np.zeros(max(0, len(hashes) - WIDTH + 1), dtype=np.uint64)
        for k, factor in enumerate(_FACTORS):
            joined += hashes[k:k + len(joined)] * factor
        joined = mix(joined)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= WIDTH:
                yield np.unique(joined[a:b - WIDTH + 1])
            elif b > a:
                part = hashes[a:b] * _FACTORS[:b - a]
                yield mix(np.add.reduce(part, keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, dtype=np.uint64)
