"""Words of UTF-8 text as 64-bit codes, found with array operations on whole batches.

A word's code is a polynomial over its bytes modulo 2**64, so every word of a
batch comes out of one running sum, and so do the codes of word beginnings.
A-Z count as a-z unless an alphabet tells them apart. Two different words share a code with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once: several 8-byte arrays of this length are alive together.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; different inputs stay different."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and the value that each one adds to a code."""

    inside: np.ndarray
    values: np.ndarray

    @classmethod
    def without(cls, separators: bytes, fold: bool = True) -> Alphabet:
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        values = mix(np.arange(1, 257, dtype=np.uint64))
        if fold:
            values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
        return cls(inside, values)


#: Words end at ASCII white space only.
SPACED = Alphabet.without(b"\t\n\v\f\r ")
#: The same, with A-Z apart from a-z.
SPACED_EXACT = Alphabet.without(b"\t\n\v\f\r ", fold=False)
#: Words are runs of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC = Alphabet.without(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass(frozen=True)
class Words:
    """The words of some texts: word i of text t has bounds[t] <= i < bounds[t + 1]."""

    data: np.ndarray
    texts: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray

    def codes(self, first_bytes: int | None = None) -> np.ndarray:
        """Code of each word, or of its first bytes; a shorter word then counts whole."""
        ends = self.ends if first_bytes is None else np.minimum(self.ends, self.starts + first_bytes)
        return mix((self.sums[ends] - self.sums[self.starts]) * _power("down", len(self.data))[self.starts])

    def characters(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Characters that start from each ``low`` up to its ``high``, both in bytes."""
        begun = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80)])
        return begun[high] - begun[low]


def _power(which: str, length: int) -> np.ndarray:
    if len(_powers[which]) < length + 1:
        base = _BASE if which == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(length + 1 + SLICE_BYTES, base, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which]


def split_words(data: np.ndarray, texts: np.ndarray, alphabet: Alphabet) -> Words:
    """Find the words of the texts that lie end to end in ``data``; text t starts at texts[t]."""
    inside = alphabet.inside[data]
    breaks = texts[(texts > 0) & (texts < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[breaks] = inside[breaks]
    closes[:-1] &= ~inside[1:]
    closes[breaks - 1] = inside[breaks - 1]
    starts = np.flatnonzero(opens)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(alphabet.values[data] * _power("up", len(data))[: len(data)], out=sums[1:])
    return Words(data, texts, np.searchsorted(starts, texts), starts, np.flatnonzero(closes) + 1, sums)


def _string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes behind a string column, and where each row starts in them, with the end last. A null is an empty text."""
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if pa.types.is_large_string(column.type) else np.int32)
    return (np.frombuffer(column.buffers()[2] or b"", np.uint8),
            offsets[column.offset: column.offset + len(column) + 1].astype(np.int64))


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about SLICE_BYTES together.

    Yields first row, row after the last, the bytes, and where each text starts
    in them with the total length last. A null is an empty text.
    """
    whole, offsets = _string_buffers(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1)
        yield low, high, whole[offsets[low]: offsets[high]], offsets[low: high + 1] - offsets[low]
        low = high


def _next_break(whole: np.ndarray, offsets: np.ndarray, low: int, high: int) -> int:
    """Where to cut near ``high``: at white space or between two texts, as far on as that needs."""
    if high >= offsets[-1]:
        return int(offsets[-1])
    tail = max(low + 1, high - 4096)
    spaces = np.flatnonzero(~SPACED.inside[whole[tail:high]])
    if len(spaces):
        return tail + int(spaces[-1])
    until = int(offsets[np.searchsorted(offsets, high)])
    for start in range(high, until, SLICE_BYTES):
        spaces = np.flatnonzero(~SPACED.inside[whole[start: min(until, start + SLICE_BYTES)]])
        if len(spaces):
            return start + int(spaces[0])
    return until


def spaced_slices(column: pa.Array) -> Iterator[tuple[int, Words]]:
    """Runs of characters between ASCII white space, from about SLICE_BYTES of a string column at a time.

    Yields the row of the first text in the slice, and the runs. A text longer than a slice goes on in the next.
    """
    whole, offsets = _string_buffers(column)
    low = int(offsets[0])
    while low < offsets[-1]:
        high = _next_break(whole, offsets, low, low + SLICE_BYTES)
        first = int(np.searchsorted(offsets, low, "right")) - 1
        last = int(np.searchsorted(offsets, high))
        yield first, split_words(whole[low:high], offsets[first: last + 1].clip(low, high) - low, SPACED_EXACT)
        low = high


def word_slices(column: pa.Array, alphabet: Alphabet) -> Iterator[tuple[int, int, Words]]:
    """The words of a string column, slice by slice."""
    for low, high, data, texts in text_slices(column):
        yield low, high, split_words(data, texts, alphabet)
