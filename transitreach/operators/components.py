"""Connected components of a distributed link table, by alternating stars.

Each round hangs every vertex's larger neighbours on its smallest one, then does
the same with its smaller neighbours (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). Only joins and minima are used, so no component is
ever gathered in one place, and about log(n) rounds suffice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

MAX_ROUNDS = 60


def _hang_on_smallest(pairs: DataFrame) -> DataFrame:
    """pairs(u, v) with each u's smallest v, or u itself where that is smaller, as ``least``."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("least"))
    return pairs.join(smallest, "u").withColumn("least", F.least("u", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked vertex with the smallest vertex that it can reach.

    links: two long columns a and b. Returns (vertex, root); vertices without a
    link to another one do not appear. Nulls link nothing, repeats count once.
    Each round is kept in the shared checkpoint folder, so a lost executor costs
    no more than the round at hand.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = None
    for _ in range(MAX_ROUNDS):
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            leaves = edges.select(F.col("u").alias("vertex"), F.col("v").alias("root"))
            return leaves.union(edges.select("v", "v").distinct())
        before = seen
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_on_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        small = _hang_on_smallest(large.distinct())
        edges = (small.select(F.explode(F.array(F.struct("u", F.col("least").alias("v")),
                                                F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("e"))
                 .select("e.*").filter("u != v").distinct().checkpoint())
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def local_components(links: DataFrame, most: int = 100_000) -> DataFrame:
    """As connected_components(), in one task when there are at most ``most`` links, which saves the rounds."""
    kept = links.select("a", "b").checkpoint()
    if kept.limit(most + 1).count() > most:
        return connected_components(kept)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def root(vertex: int) -> int:
            while above.setdefault(vertex, vertex) != vertex:
                above[vertex] = vertex = above[above[vertex]]
            return vertex

        for batch in batches:
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                if a is not None and b is not None and a != b:
                    low, high = sorted((root(a), root(b)))
                    above[high] = low
        yield pa.RecordBatch.from_arrays([pa.array(list(above), pa.int64()), pa.array([root(v) for v in list(above)], pa.int64())],
                                         ["vertex", "root"])

    return kept.repartition(1).mapInArrow(label, "vertex long, root long")
