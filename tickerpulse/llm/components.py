"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.sources.store import TableStore


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours of each node to the smallest among them: those above the node if
    ``both_ways`` (neighbours on either side count), else the node and those below it."""
    links = edges.select("a", "b")
    if both_ways:
        links = links.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = links.join(least, "a")
    if both_ways:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, store: TableStore) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``edges`` but the roots.

    ``edges`` has columns ``a`` and ``b``. Large-star and small-star steps alternate until
    nothing changes, which takes about as many rounds as the logarithm of the longest path.
    Each round works on edges only and is written to the shared folder, so a lost executor
    repeats one round at most.
    """
    larger = F.greatest("a", "b").alias("a")
    current = store.save(edges.where(F.col("a") != F.col("b")).select(larger, F.least("a", "b").alias("b")).distinct(),
                         "edges_0")
    state, rounds = None, 0
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, rounds = now, rounds + 1
        current = store.save(_stars(_stars(current, True), False), f"edges_{rounds}")
