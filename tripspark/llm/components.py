"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.tables import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """node and root (the component's smallest node) for every node of ``edges`` (a, b: long).

    Alternates large-star and small-star steps: each links a node's neighbours to the smallest
    one it knows, until every component is a star around its root. No step gathers a
    component; each round is stored, so a lost executor never replays earlier rounds.
    """
    def linked_to_least(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        return pairs.join(least, "a")

    edges, before = settle(edges.filter("a <> b").distinct(), "edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = linked_to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        small = linked_to_least(down)
        edges = settle(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(small.select("a", F.col("least").alias("b"))).filter("a <> b").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select("node", F.col("node").alias("root")))
