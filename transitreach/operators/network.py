"""Walking reach over a street network: bounded multi-source shortest paths.

The search is a frontier expansion written as DataFrame joins and
aggregates: each round joins the nodes whose best time just improved to
their incident edges, keeps the least time per (origin, node) within the
budget, and continues with the rows that beat the best time known so far.
The least-time state marks these rows and is checkpointed to the shared
checkpoint folder in every round. The next round reads nothing else but the
edges, so plans don't grow and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def walkable_edges(edges: DataFrame, cost: str = "walk_seconds") -> DataFrame:
    """Directed (src, dst, cost) rows: both directions, least cost per pair, no self-loops.

    Edges without a cost are unusable.
    """
    usable = edges.filter(F.col(cost).isNotNull() & (F.col("src") != F.col("dst")))
    both = usable.select("src", "dst", F.col(cost).alias("cost")).unionByName(
        usable.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col(cost).alias("cost")))
    return both.groupBy("src", "dst").agg(F.min("cost").alias("cost"))


def reach(starts: DataFrame, edges: DataFrame, budget: float = 900.0, max_rounds: int = 10_000,
          partitions: int | None = None) -> DataFrame:
    """Least cost from each origin to every node reachable within ``budget``.

    ``starts``: (origin, node_id) rows; ``edges``: directed (src, dst, cost)
    rows with non-negative costs. Returns (origin, node_id, seconds), every
    start node at 0, as a checkpointed DataFrame. Cycles and islands end the
    search naturally; exceeding ``max_rounds`` raises instead of returning a
    partial answer.
    """
    spark = starts.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    level = StorageLevel.MEMORY_AND_DISK
    # A checkpoint forgets how rows were dealt out, a cached table doesn't: rounds then leave the edges where they are.
    adj = edges.filter(F.col("cost") <= budget).checkpoint(eager=True).repartition(n, "src").persist(level)
    best = starts.select("origin", "node_id", F.lit(0.0).alias("seconds"), F.lit(True).alias("improved")).dropDuplicates(
        ["origin", "node_id"]).checkpoint(eager=True)
    for _ in range(max_rounds):
        step = (best.filter("improved").join(adj, F.col("node_id") == F.col("src"))
                .select("origin", F.col("dst").alias("node_id"), (F.col("seconds") + F.col("cost")).alias("seconds"))
                .filter(F.col("seconds") <= budget))
        known = best.select("origin", "node_id", "seconds", F.col("seconds").alias("known"))
        least = known.unionByName(step, allowMissingColumns=True).groupBy("origin", "node_id").agg(
            F.min("seconds").alias("seconds"), F.min("known").alias("known"))
        improved = F.col("known").isNull() | (F.col("seconds") < F.col("known"))
        best = least.select("origin", "node_id", "seconds", improved.alias("improved")).checkpoint(eager=True)
        if best.filter("improved").isEmpty():
            adj.unpersist()
            return best.select("origin", "node_id", "seconds")
    raise RuntimeError(f"walk search did not settle within {max_rounds} rounds")
