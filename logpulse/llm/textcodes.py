"""Vectorised access to the bytes, words and substrings of Arrow text columns.

The text operators work on whole Arrow batches instead of one Python string at
a time: a batch's texts are one flat byte array with offsets, words are index
ranges in it, and any substring is hashed from prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this many bytes, so that the working
# arrays of a task stay near 15 MB whatever the batch holds. A single longer
# text is a slice of its own.
SLICE_BYTES = 1 << 18

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n (kept and grown as longer texts come)."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = 1 << max(16, int(n).bit_length())
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def lower_table(separators=SPACE_BYTES, lower: bool = True) -> np.ndarray:
    """Byte translation: separators become 0; A-Z are lower-cased on request.

    A NUL byte of the text becomes 0xFF, which UTF-8 never uses, so it stays a
    letter of its own.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


class Texts:
    """Texts ``0..n-1`` as one byte array; text ``i`` is ``data[offsets[i]:offsets[i+1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self, mask: np.ndarray) -> np.ndarray:
        """Bytes of each text for which ``mask`` holds."""
        total = np.zeros(len(mask) + 1, dtype=np.int64)
        np.cumsum(mask, out=total[1:])
        return np.diff(total[self.offsets])

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def slices(text: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut a text column into runs of rows with about ``limit`` bytes: first row and texts. Null counts as empty."""
    text = pc.fill_null(text.cast(pa.large_binary()), b"")
    if not len(text):
        return
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(text):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, Texts(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


class Hasher:
    """Hashes of any byte ranges of one array, each from two prefix sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE_INVERSE, len(data)), out=self.sums[1:])
        self.scale = _power_table(_BASE, len(data) + 1)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of ``data[starts:ends]``; equal content gives equal hashes."""
        return mix((self.sums[ends] - self.sums[starts]) * self.scale[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all ranges of ``width`` bytes, by start."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.scale[:n]) if n > 0 else np.zeros(0, np.uint64)


def word_ranges(texts: Texts, coded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of non-zero codes), and each text's first word index.

    ``coded`` are the texts' bytes after :func:`lower_table`. Words never cross texts.
    """
    inside = coded != 0
    first = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[first] = inside[first]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    last = first[first > 0] - 1
    stops[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, texts.offsets)


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive word hashes, by first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = words[:n].copy()
    for k in range(1, width):
        h *= np.uint64(_BASE)
        h += words[k : k + n]
    return mix(h)


def within_text(first_word: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of the first ``n`` word windows of ``width`` words lie inside one text."""
    room = np.repeat(first_word[1:], np.diff(first_word))[:n]
    return np.arange(n) + width <= room
