"""Find benchmark passages in training texts with a Wu-Manber search over words.

A shift table tells for the last two words at a position how far the search may
move on without missing a passage. Only where it says 0 does the suffix hash pick
a bucket of passages, whose first word and then whole word sequence are compared
(Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994). Words are
compared by their 64-bit codes. Many positions of a batch move on together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitreach.llm.word_codes import ALPHANUMERIC, mix, split_words, word_slices

#: Benchmark text whose search tables are broadcast together; a larger benchmark takes several passes.
PASS_BYTES = 4 << 20
_SHIFT_BITS = 18
#: Positions that each moving search pointer covers.
_STRETCH = 128

RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<first: int, last: int>>"


def _suffix(codes: np.ndarray, at: np.ndarray, block: int) -> np.ndarray:
    """Hash of the last ``block`` words up to each position."""
    return mix(codes[at] * np.uint64(3) + codes[at - 1]) if block == 2 else codes[at]


@dataclass(frozen=True)
class Passages:
    """Search tables for passages of one length in words."""

    codes: np.ndarray
    items: np.ndarray
    suffixes: np.ndarray
    shifts: np.ndarray
    block: int

    @classmethod
    def of(cls, codes: np.ndarray, items: np.ndarray) -> Passages:
        length = codes.shape[1]
        block = min(2, length)
        shifts = np.full(1 << _SHIFT_BITS, length - block + 1, np.uint8 if length < 255 else np.int64)
        flat, first = codes.ravel(), np.arange(len(codes)) * length
        for end in range(block - 1, length):
            slots = _suffix(flat, first + end, block) >> np.uint64(64 - _SHIFT_BITS)
            shifts[slots] = np.minimum(shifts[slots], length - 1 - end)
        suffixes = _suffix(flat, first + length - 1, block)
        order = np.argsort(suffixes, kind="stable")
        return cls(codes[order], items[order], suffixes[order], shifts, block)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the first word, and items, of all occurrences in a sequence of word codes."""
        length = self.codes.shape[1]
        at = np.arange(length - 1, len(text), _STRETCH)
        stop = np.minimum(at + _STRETCH, len(text))
        possible = [np.zeros(0, np.int64)]
        while len(at):
            shift = self.shifts[_suffix(text, at, self.block) >> np.uint64(64 - _SHIFT_BITS)]
            possible.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        ends = np.concatenate(possible)
        wanted = _suffix(text, ends, self.block)
        row, last = (np.searchsorted(self.suffixes, wanted, side) for side in ("left", "right"))
        starts, found = ends - length + 1, []
        while (inside := row < last).any():
            starts, row, last = starts[inside], row[inside], last[inside]
            same = np.flatnonzero(text[starts] == self.codes[row, 0])
            same = same[(text[starts[same][:, None] + np.arange(length)] == self.codes[row[same]]).all(1)]
            found.append((starts[same], self.items[row[same]]))
            row = row + 1
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (ends[:0], ends[:0])


def passages(texts: list[str | None], window: int) -> list[Passages]:
    """All runs of ``window`` words of each text; a shorter text with words is one run."""
    data = [(t or "").encode() for t in texts]
    words = split_words(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), ALPHANUMERIC)
    codes, by_length = words.codes(), {}
    for item, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        if length := min(window, high - low):
            runs = np.lib.stride_tricks.sliding_window_view(codes[low:high], length)
            by_length.setdefault(length, []).append((runs, np.full(len(runs), item)))
    return [Passages.of(*(np.concatenate(x) for x in zip(*runs))) for _, runs in sorted(by_length.items())]


def _hits(texts: pa.Array, tables: list[Passages], names: np.ndarray, earlier: pa.Array | None) -> pa.Array:
    n_words, n_hit, items, spans = [], [], [], []
    for low, high, words in word_slices(texts, ALPHANUMERIC):
        codes, bounds = words.codes(), words.bounds
        edges = np.zeros(len(codes) + 1, np.int64)
        named: dict[int, set[str]] = {}
        for table in tables:
            starts, found = table.search(codes)
            text = np.searchsorted(bounds, starts, "right") - 1
            length = table.codes.shape[1]
            whole = starts + length <= bounds[text + 1]
            np.add.at(edges, starts[whole], 1)
            np.add.at(edges, starts[whole] + length, -1)
            for t, item in set(zip(text[whole].tolist(), found[whole].tolist())):
                named.setdefault(t, set()).add(names[item])
        for t, before in enumerate(earlier.slice(low, high - low).to_pylist() if earlier else ()):
            named.setdefault(t, set()).update(before["items"])
            for span in before["spans"]:
                edges[bounds[t] + span["first"]] += 1
                edges[bounds[t] + span["last"] + 1] -= 1
        covered = np.cumsum(edges[:-1]) > 0
        sums = np.concatenate([[0], np.cumsum(covered)])
        n_words += np.diff(bounds).tolist()
        n_hit += (sums[bounds[1:]] - sums[bounds[:-1]]).tolist()
        for t, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            items.append(sorted(named.get(t, set()) - {None}))
            turns = np.flatnonzero(np.diff(covered[a:b], prepend=False, append=False)) if sums[b] > sums[a] else ()
            spans.append([{"first": int(x), "last": int(y) - 1} for x, y in zip(turns[::2], turns[1::2])])
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string())),
         pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
        ["n_words", "n_hit", "items", "spans"])


def _search(texts: list[str | None], items: list[str | None], window: int, spark: SparkSession, later: bool):
    """A column function of the text, and in a later pass also of what was found before."""
    shared = spark.sparkContext.broadcast((passages(texts, window), np.array(items, object)))

    def first_pass(text: pa.Array) -> pa.Array:
        return _hits(text, *shared.value, None)

    def later_pass(text: pa.Array, before: pa.Array) -> pa.Array:
        return _hits(text, *shared.value, before)

    return F.arrow_udf(later_pass if later else first_pass, RESULT)


def with_occurrences(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                     item_text_column: str = "text", window: int = 13, result_column: str = "occurrences") -> DataFrame:
    """Add what each text shares with the benchmark items, as one struct column.

    A passage is any run of ``window`` words of an item, or the whole of a shorter item. The struct
    holds n_words, n_hit (words inside any passage that occurs), items (ids of items with such
    passages, as sorted strings without repeats) and spans (first and last word of each run of hit
    words, counted from 0). Null and empty texts have no words; null and empty items no passages.
    Passages of an item without an id count as hits but name no item. Every row is returned once,
    with all its columns; a column that has the name of the result is replaced.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // PASS_BYTES))
    earlier: Column | None = None
    for number in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()
        found = _search([r.text for r in rows], [r.item for r in rows], window, spark, later=earlier is not None)
        documents = documents.withColumn(result_column, found(F.col(text_column), *([] if earlier is None else [earlier])))
        earlier = F.col(result_column)
    return documents


def is_contaminated(occurrences: Column, share: float = 0.05) -> Column:
    """At least one word is hit, and at least this share of all words."""
    return (occurrences["n_hit"] > 0) & (occurrences["n_hit"] >= F.lit(str(share)).cast("decimal(9,6)") * occurrences["n_words"])
