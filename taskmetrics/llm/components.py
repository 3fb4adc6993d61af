"""Connected components of a graph held as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of ``links(a, b)``, named by its smallest id.

    Alternates two steps that hang each node's neighbours on the smallest of
    them, until nothing moves; the number of rounds grows with the logarithm of
    the longest chain. Only minima are gathered per node, so a node with very
    many links is combined before the shuffle. Each round is checkpointed.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    seen = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
        hung = both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("root").alias("low")).distinct()
        least = hung.groupBy("high").agg(F.min("low").alias("root"))
        moved = hung.join(least, "high").select(F.explode(F.array(
            F.struct("high", F.col("root").alias("low")), F.struct(F.col("low").alias("high"), F.col("root").alias("low")))).alias("e"))
        edges = moved.select("e.*").where("high > low").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_003)).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        edges.select("low", F.col("low")).distinct())
