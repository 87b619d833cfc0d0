"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.staging import stage


def components(edges: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex is connected to: ``vertex``, ``root``.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.  Every round
    links each vertex's larger neighbours, and itself, to its smallest one.
    Paths shorten by about half in a round, and edges never grow in number.
    """
    both = edges.select("a", "b").where("a <> b")
    links = stage(both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # Each vertex hands its other smaller neighbours over to the smallest.
        least = stage(links.groupBy("a").agg(F.min("b").alias("root"), F.count("*").alias("n")), "least")
        over = links.join(least.where("n > 1"), "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        # A vertex whose root has a smaller neighbour moves on to it.
        above = least.select(F.col("a").alias("root"), F.col("root").alias("top"))
        moved = least.join(above, "root", "left").select(
            "a", F.coalesce("top", "root").alias("b"), F.col("top").isNotNull().alias("moved"))
        after = stage(over.select("a", "b", F.lit(True).alias("moved")).union(moved)
                      .groupBy("a", "b").agg(F.max("moved").alias("moved")), "links")
        links = after.select("a", "b")
        if after.where("moved").isEmpty():
            break
    roots = links.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
    return roots.union(roots.select(F.col("root").alias("vertex"), "root").distinct())
