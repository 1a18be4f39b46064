"""Pack token sequences into windows of one length without padding, cutting as few documents as possible.

A document longer than a window fills windows of its own; what is left of it is its rest. Only a
histogram of rests leaves the executors. Combinations of few lengths that fill a window exactly are
listed, and non-negative least squares finds how often to repeat each so that together they use up
the histogram. What rounding leaves over is packed greedily, and rests that fit nowhere are laid end
to end and cut. A document then finds its place from its rank among rests of the same length, so no
window is ever gathered anywhere.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitreach.llm.grouping import binary_rows, written
from transitreach.operators.joins import small_side

#: Documents in one combination, at most.
SHALLOW = 8


def combinations(window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ways to fill a window with ``times`` documents of length a and one of length b: (a, b, times)."""
    found = [(a, window - a * times, times) for times in range(1, SHALLOW) for a in range(1, (window - 1) // times + 1)
             if times > 1 or a <= window - a]
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def repeat_counts(a: np.ndarray, b: np.ndarray, times: np.ndarray, histogram: np.ndarray, rounds: int = 1500) -> np.ndarray:
    """Non-negative x that makes the sum of x times each combination come closest to the histogram.

    Accelerated projected gradient steps on columns scaled to length 1 (Beck and Teboulle, 2009).
    """
    scale = np.sqrt(np.where(a == b, (times + 1.0) ** 2, times ** 2 + 1.0))

    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(a, x * times / scale, len(histogram)) + np.bincount(b, x / scale, len(histogram))

    def against(rest: np.ndarray) -> np.ndarray:
        return (rest[a] * times + rest[b]) / scale

    probe = np.ones(len(a))
    for _ in range(30):
        probe = against(used(probe))
        steepest = np.linalg.norm(probe)
        probe /= steepest
    x, ahead, pace = np.zeros(len(a)), np.zeros(len(a)), 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - against(used(ahead) - histogram) / (1.02 * steepest))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    return x / scale


def _completion(left: np.ndarray, size: int) -> list[int] | None:
    """One or two lengths that are still there and add up to ``size``, the largest first."""
    if left[size] > 0:
        return [size]
    half = np.arange((size + 1) // 2, size)
    fits = half[(left[half] > 0) & (left[size - half] > (half == size - half))]
    return [int(fits[-1]), size - int(fits[-1])] if len(fits) else None


def _greedy(left: np.ndarray) -> Iterator[tuple[dict[int, int], int]]:
    """Fill windows from the largest length down; takes what it uses out of ``left``."""
    window = len(left)
    for largest in range(window - 1, 0, -1):
        while left[largest]:
            left[largest] -= 1
            gap = window - largest
            found = _completion(left, gap)
            if found is None:
                for third in np.flatnonzero(left[:gap])[: -9: -1].tolist():
                    left[third] -= 1
                    more = _completion(left, gap - third)
                    left[third] += 1
                    if more:
                        found = [third, *more]
                        break
            left[largest] += 1
            if found is None:
                break
            parts = Counter([largest, *found])
            times = min(int(left[size]) // count for size, count in parts.items())
            for size, count in parts.items():
                left[size] -= times * count
            yield parts, times


@dataclass(frozen=True)
class Plan:
    """Where each rest goes, in tokens from the start of the first shared window.

    Rests are numbered by length, then by rank. Those up to ``ends[i]`` (and past the one before)
    come in groups of ``together[i]``, a group every ``stride[i]`` tokens from ``origin[i]`` on.
    """

    window: int
    before: np.ndarray
    ends: np.ndarray
    together: np.ndarray
    stride: np.ndarray
    origin: np.ndarray
    breaks: np.ndarray

    def places(self, rest: np.ndarray, rank: np.ndarray) -> np.ndarray:
        number = self.before[rest] + rank
        entry = np.searchsorted(self.ends, number, "right")
        at = number - np.append(0, self.ends)[entry]
        return self.origin[entry] + at // self.together[entry] * self.stride[entry] + at % self.together[entry] * rest


def plan_windows(histogram: np.ndarray) -> Plan:
    """Plan for histogram[r] rests of r tokens; its length is the window, and histogram[0] doesn't count.

    All windows are full but for the last few sequences, whose lengths are different powers of two.
    """
    window, left = len(histogram), histogram.astype(np.int64).copy()
    left[0] = 0
    entries: list[tuple[int, int, int, int, int]] = []
    at = 0

    def add(parts: dict[int, int], times: int) -> None:
        nonlocal at
        offset = at
        for size, count in parts.items():
            entries.append((size, times * count, count, window, offset))
            offset += size * count
        at += times * window

    a, b, times = combinations(window)
    possible = (left[a] > 0) & (left[b] > 0)
    a, b, times = a[possible], b[possible], times[possible]
    wanted = np.floor(repeat_counts(a, b, times, left)).astype(np.int64) if len(a) else np.zeros(0, np.int64)
    for i in np.argsort(-wanted, kind="stable")[: np.count_nonzero(wanted)].tolist():
        parts = Counter({int(a[i]): int(times[i])}) + Counter([int(b[i])])
        repeats = min(int(wanted[i]), *(int(left[size]) // count for size, count in parts.items()))
        if repeats:
            for size, count in parts.items():
                left[size] -= repeats * count
            add(parts, repeats)
    for parts, repeats in _greedy(left):
        add(parts, repeats)
    for size in np.flatnonzero(left)[::-1].tolist():
        entries.append((size, int(left[size]), 1, size, at))
        at += size * int(left[size])
    table = np.array(entries, np.int64).reshape(-1, 5)
    table = table[np.argsort(table[:, 0], kind="stable")]
    last = at // window * window
    powers = [1 << bit for bit in reversed(range(window.bit_length())) if at - last & 1 << bit]
    counted = np.append(0, histogram[1:]).astype(np.int64)
    return Plan(window, np.cumsum(counted) - counted, np.cumsum(table[:, 1]), table[:, 2], table[:, 3], table[:, 4],
                last + np.cumsum([0, *powers]))


def _ranked(window: int, encode: Callable[[pa.Array], pa.Array] | None):
    """Ids and length of each document, and its rank among equal rests and full windows of this task."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, windows, part = np.zeros(window, np.int64), 0, TaskContext.get().partitionId()
        for batch in batches:
            ids = encode(batch.column("ids")) if encode else batch.column("ids").fill_null(b"")
            size = np.diff(binary_rows(ids, np.uint32)[1])
            rest, full = size % window, size // window
            order = np.argsort(rest, kind="stable")
            counts = np.bincount(rest, minlength=window)
            rank = np.empty(len(rest), np.int64)
            rank[order] = np.arange(len(rest)) - (np.cumsum(counts) - counts)[rest[order]]
            own = {"part": np.full(len(rest), part), "rest": rest, "rank": rank + seen[rest],
                   "first_window": windows + np.cumsum(full) - full, "windows": full}
            seen += counts
            windows += int(full.sum())
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids, *(pa.array(v, pa.int64()) for v in own.values())],
                                             ["id", "ids", *own])
    return run


def _cut(shared, filled: int):
    """One row per piece of each document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        window = plan.window
        for batch in batches:
            rest, rank, first, full = (batch.column(c).to_numpy() for c in ("rest", "rank", "first_window", "windows"))
            place = np.where(rest > 0, plan.places(rest, rank) if len(plan.ends) else 0, 0)
            document, start, size, sequence, offset = [], [], [], [], []
            for i in range(batch.num_rows):
                for k in range(full[i]):
                    sequence.append(int(first[i]) + k)
                    offset.append(0)
                    start.append(k * window)
                    size.append(window)
                low, end, done = int(place[i]), int(place[i] + rest[i]), int(full[i]) * window
                while low < end:
                    if low < plan.breaks[0]:
                        number, begun = divmod(low, window)
                        begun, stop = low - begun, (number + 1) * window
                    else:
                        k = int(np.searchsorted(plan.breaks, low, "right")) - 1
                        number, begun, stop = int(plan.breaks[0]) // window + k, int(plan.breaks[k]), int(plan.breaks[k + 1])
                    sequence.append(filled + number)
                    offset.append(low - begun)
                    start.append(done)
                    size.append(min(end, stop) - low)
                    done += size[-1]
                    low = min(end, stop)
                document += [i] * (len(start) - len(document))
            ids = batch.column("ids").to_pylist()
            pieces = pa.array([ids[d][4 * s: 4 * (s + n)] for d, s, n in zip(document, start, size)], pa.binary())
            total = pa.array((full * window + rest)[np.array(document, np.int64)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(document, pa.int64())), pa.array(start, pa.int64()), pa.array(size, pa.int64()),
                 pieces, total, pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                ["id", "start", "length", "ids", "tokens", "sequence_id", "offset"])
    return run


def packed(documents: DataFrame, id_column: str = "doc_id", ids_column: str = "ids", window: int = 2048,
           encode: Callable[[pa.Array], pa.Array] | None = None) -> DataFrame:
    """Pieces of documents, each with its place in a training sequence of ``window`` tokens.

    ids_column holds packed little-endian unsigned 32-bit ids, or what ``encode`` turns into such. Returns one row per piece: the id, start
    (tokens of its document before it), length, ids, tokens (of the whole document), sequence_id (from 0
    without gaps) and offset in that sequence. Every token is in exactly one piece, and sequences are full
    but for a last few, whose lengths are powers of two. Documents without ids have no piece; rows that
    share an id, or have none, are packed one by one.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    ranked = written(rows.mapInArrow(_ranked(window, encode), f"id {kind}, ids binary, part long, rest long, rank long, "
                                     "first_window long, windows long"), "token-ids")
    cells = written(ranked.groupBy("part", "rest").agg(F.count("*").alias("documents"), F.sum("windows").alias("full")), "rests")
    histogram = np.zeros(window, np.int64)
    for row in cells.groupBy("rest").agg(F.sum("documents").alias("n")).collect():
        histogram[row.rest] = row.n
    shared = spark.sparkContext.broadcast(plan_windows(histogram))
    filled = cells.agg(F.sum("full")).first()[0] or 0

    parts = cells.groupBy("part").agg(F.sum("full").alias("full"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("full").over(earlier), F.lit(0)).alias("windows_before"))
    same = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = cells.select("part", "rest", F.coalesce(F.sum("documents").over(same), F.lit(0)).alias("rank_before")).join(parts, "part")
    placed = (ranked.join(small_side(before), ["part", "rest"])
              .select("id", "ids", "rest", (F.col("rank") + F.col("rank_before")).alias("rank"),
                      (F.col("first_window") + F.col("windows_before")).alias("first_window"), "windows"))
    return (placed.mapInArrow(_cut(shared, int(filled)), f"id {kind}, start long, length long, ids binary, tokens long, "
                              "sequence_id long, offset long").withColumnRenamed("id", id_column))
