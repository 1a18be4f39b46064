"""Near-duplicate vectors by product quantisation over inverted lists, with an exact cosine at the end.

Every vector is filed under its nearest coarse centroid and label; what is left of it is coded
with one codeword per subspace. A query visits the lists that can hold a close neighbour, adds up
tabulated distances between its own exact remainder and the codewords, and computes the exact
cosine only where that sum leaves it possible (Jegou et al., "Product Quantization for Nearest
Neighbor Search", 2011). Equal vectors are one class with a count, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitreach.llm.grouping import Forest, binary_rows, run_starts, whole_groups, written
from transitreach.operators.components import connected_components

#: Most vectors on either side of one comparison task, and queries compared at once.
BLOCK, TOGETHER = 2_000, 64
#: How far a close neighbour strays in one direction, in standard deviations of a random direction.
STRAY = 4.0


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids, and for each subspace the codewords of what is left."""

    coarse: np.ndarray
    words: np.ndarray
    radius: float

    @property
    def stray(self) -> float:
        return min(1.0, STRAY / np.sqrt(self.coarse.shape[1]))

    def lists(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own list, and which lists it has to visit.

        A neighbour in another list lies beyond the plane half-way between the two centroids.
        """
        far = ((self.coarse ** 2).sum(1) - 2 * vectors @ self.coarse.T)
        own = far.argmin(1)
        between = np.linalg.norm(self.coarse[own][:, None] - self.coarse, axis=2) if len(self.coarse) <= 64 else \
            np.sqrt(np.maximum(0, (self.coarse ** 2).sum(1) + (self.coarse[own] ** 2).sum(1)[:, None]
                               - 2 * self.coarse[own] @ self.coarse.T))
        beyond = far - far[np.arange(len(own)), own][:, None]
        return own, beyond <= 2 * between * self.radius * self.stray + 1e-9

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codeword of each subspace, and the length of what the codewords miss."""
        parts, _, width = self.words.shape
        codes, missed = np.empty((len(rest), parts), np.uint8), np.zeros(len(rest))
        for m in range(parts):
            part = rest[:, m * width: (m + 1) * width]
            far = (self.words[m] ** 2).sum(1) - 2 * part @ self.words[m].T
            codes[:, m] = far.argmin(1)
            missed += ((part - self.words[m][codes[:, m]]) ** 2).sum(1)
        return codes, np.sqrt(missed)

    def possible(self, rest: np.ndarray, codes: np.ndarray, missed: np.ndarray) -> np.ndarray:
        """Pairs (query, coded vector) whose tabulated distance allows them to be close."""
        width = self.words.shape[2]
        total = np.zeros((len(rest), len(codes)))
        for m in range(len(self.words)):
            part = rest[:, m * width: (m + 1) * width]
            table = (part ** 2).sum(1)[:, None] + (self.words[m] ** 2).sum(1) - 2 * part @ self.words[m].T
            total += table[:, codes[:, m]]
        limit = self.radius ** 2 + missed ** 2 + 2 * self.radius * missed * self.stray
        return np.argwhere(total <= limit + 1e-6)


def _centroids(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Plain k-means; an empty cluster keeps its centre."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)
        order = np.argsort(nearest, kind="stable")
        filled, starts = np.unique(nearest[order], return_index=True)
        centres[filled] = np.add.reduceat(points[order], starts) / np.diff([*starts, len(points)])[:, None]
    return centres


def fit_quantiser(sample: np.ndarray, lists: int, cosine: float, subspaces: int = 8) -> Quantiser:
    """Fit on unit vectors; the dimension is filled up with zeros to a multiple of ``subspaces``."""
    coarse = _centroids(sample, lists)
    rest = sample - coarse[((coarse ** 2).sum(1) - 2 * sample @ coarse.T).argmin(1)]
    words = [_centroids(part, 256) for part in np.split(rest, subspaces, 1)]
    return Quantiser(coarse, np.stack(words), float(np.sqrt(2 - 2 * cosine)))


def _unit(vectors: np.ndarray, parts: int = 8) -> np.ndarray:
    """Unit vectors in double precision, padded for the subspaces."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % parts)))


def _dense(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _filed(shared):
    """One row per vector for its own list, and one for each list that it visits."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(low, BLOCK)
                raw = _dense(batch.column("vector"))
                vectors = _unit(raw)
                own, visits = shared.value.lists(vectors)
                query, list_ = np.nonzero(visits)
                rows = np.concatenate([np.arange(len(own)), query])
                packed = [v.tobytes() for v in raw]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(pa.array(rows)) for c in ("label", "size", "vertex", "copies")]
                    + [pa.array(np.concatenate([own, list_]), pa.int64()), pa.array(np.arange(len(rows)) >= len(own)),
                       pa.array([packed[r] for r in rows.tolist()], pa.binary())],
                    ["label", "size", "vertex", "copies", "list", "asks", "vector"])
    return run


_TASK = ["label", "size", "list", "filed_block", "asking_block"]


def _compared(shared, cosine: float, kind: type):
    """Links of each asking vector within a task, counted, and a spanning forest of them."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = shared.value
        for table in whole_groups(batches, _TASK):
            units = _unit(binary_rows(table.column("vector"), kind)[0].reshape(table.num_rows, -1))
            vertex, copies, asks, lists = (table.column(c).to_numpy() for c in ("vertex", "copies", "asks", "list"))
            starts = run_starts(table, _TASK)
            counts, edges = [], []
            for low, high in zip(starts, [*starts[1:], table.num_rows]):
                filed, asking = (low + np.flatnonzero(asks[low:high] == side) for side in (False, True))
                if not len(filed) or not len(asking):
                    continue
                centre = quantiser.coarse[lists[low]]
                codes, missed = quantiser.encode(units[filed] - centre)
                members, places = np.unique(vertex[low:high], return_inverse=True)
                forest = Forest(len(members))
                for some in np.split(asking, range(TOGETHER, len(asking), TOGETHER)):
                    pairs = quantiser.possible(units[some] - centre, codes, missed)
                    a, b = some[pairs[:, 0]], filed[pairs[:, 1]]
                    near = (vertex[a] != vertex[b]) & (np.einsum("ij,ij->i", units[a], units[b]) >= cosine)
                    a, b = a[near], b[near]
                    counts.append((vertex[a], copies[b]))
                    x, y = places[a - low], places[b - low]
                    new = forest.labels[x] != forest.labels[y]
                    edges += [(members[i], members[j]) for i, j in zip(x[new].tolist(), y[new].tolist())
                              if forest.join(i, j)]
                    forest.settle()
            linked = [np.concatenate(c) for c in zip(*counts)] if counts else [np.zeros(0, np.int64)] * 2
            who, at = np.unique(linked[0], return_inverse=True)
            total = np.bincount(at, linked[1], len(who)).astype(np.int64)
            ends = np.array(edges, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([who, ends[:, 0]])),
                pa.array([None] * len(who) + ends[:, 1].tolist(), pa.int64()),
                pa.array(np.concatenate([total, np.zeros(len(ends), np.int64)]))], ["a", "b", "links"])
    return run


def _links(classes: DataFrame, longest: int, count: int, cosine: float, fit_on: int) -> DataFrame:
    """Links among ``count`` classes of vectors, none of which is longer than ``longest``.

    Shorter ones are filled up with zeros, which changes no cosine, and only meet those of their own length.
    """
    spark = classes.sparkSession
    kind = classes.schema["vector"].dataType.elementType.simpleString()
    zeros = F.array_repeat(F.lit(0).cast(kind), F.lit(longest) - F.size("vector"))
    classes = classes.withColumn("vector", F.concat("vector", zeros))
    sample = classes.filter(F.pmod(F.xxhash64("vertex"), F.lit(1_000_003)) <= 1_000_003 * min(1.0, fit_on / count))
    fitted = sample.select("vector").toArrow().column("vector").combine_chunks()
    if not len(fitted):
        fitted = classes.limit(1).select("vector").toArrow().column("vector").combine_chunks()
    quantiser = fit_quantiser(_unit(_dense(fitted)), int(min(1_024, max(1, (count / 10) ** 0.5))), cosine)
    shared = spark.sparkContext.broadcast(quantiser)

    filed = classes.select("label", "size", "vertex", "copies", "vector").mapInArrow(
        _filed(shared), "label long, size int, vertex long, copies long, list long, asks boolean, vector binary")
    keys = ["label", "size", "list"]
    sizes = filed.groupBy(*keys).agg(
        F.ceil(F.count_if(~F.col("asks")) / BLOCK).cast("int").alias("filed_blocks"),
        F.ceil(F.count_if("asks") / BLOCK).cast("int").alias("asking_blocks"))
    own = F.when(F.col("asks"), F.pmod(F.xxhash64("vertex"), "asking_blocks")) \
        .otherwise(F.pmod(F.xxhash64("vertex"), "filed_blocks")).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("asks"), F.col("filed_blocks")).otherwise(F.col("asking_blocks")) - 1)
    tasks = (filed.join(sizes.filter("filed_blocks > 0 and asking_blocks > 0"), keys)
             .withColumn("own", own).withColumn("other", F.explode(others))
             .withColumn("filed_block", F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")))
             .withColumn("asking_block", F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")))
             .select(*_TASK, "vertex", "copies", "asks", "vector").repartition(*_TASK).sortWithinPartitions(*_TASK))
    number = np.float32 if kind == "float" else np.float64
    return written(tasks.mapInArrow(_compared(shared, cosine, number), "a long, b long, links long"), "vector-links")


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", cosine: float = 0.98, fit_on: int = 20_000) -> DataFrame:
    """Link vectors of the same label and length whose cosine is ``cosine`` or more.

    Returns one row for each input row: the id, n_links (other rows linked directly), component_id
    (smallest id reachable over links) and kept (the row's id is that smallest id). Vectors that are
    null, empty, zero, or that hold a null or a non-finite component link with nothing, and so do rows
    without a label. A row without an id counts as a link of others and gets the component of its
    links. A quantiser is fitted on about ``fit_on`` vectors for each doubling of the length; all are indexed.
    """
    kind = "float" if vectors.schema[vector_column].dataType.simpleString() == "array<float>" else "double"
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                          F.col(vector_column).cast(f"array<{kind}>").alias("vector"))
    usable = (F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    classes = written(rows.filter(usable).groupBy("label", "vector")
                      .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
                      .withColumn("vertex", F.monotonically_increasing_id()).withColumn("size", F.size("vector"))
                      .withColumn("doubling", F.ceil(F.log2("size")).cast("int")), "vector-classes")
    bands = classes.groupBy("doubling").agg(F.max("size").alias("longest"), F.count("*").alias("count")).collect()
    result = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    if not bands:
        return result.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                             F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    parts = [_links(classes.filter(F.col("doubling") == band.doubling), band.longest, band["count"], cosine, fit_on) for band in bands]
    found = reduce(DataFrame.union, parts)

    linked = connected_components(found.filter("b is not null").select("a", "b")) \
        .join(classes.select("vertex", "first_id"), "vertex")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component"))
    links = found.filter("b is null").groupBy(F.col("a").alias("vertex")).agg(F.sum("links").alias("links"))
    described = (classes.join(linked.join(smallest, "root").select("vertex", "component"), "vertex", "left")
                 .join(links, "vertex", "left")
                 .select("label", "vector", F.coalesce("component", "first_id").alias("component"),
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.lit(True).alias("usable")))
    return (result.join(described, ["label", "vector", "usable"], "left")
            .withColumn("component", F.when(F.col("usable"), F.col("component")).otherwise(F.col("id")))
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept")))
