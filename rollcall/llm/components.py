"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b); a component is its smallest node.

    Two steps alternate until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones.  Stars grow
    around the smallest nodes, in a number of rounds that grows with the
    logarithm of the graph.  Neighbours are never collected; a round is two
    aggregations and two joins.  Links of a node with itself and nulls are ignored.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = staged(links.where("a is not null and b is not null and a <> b")
                   .select(larger.alias("a"), smaller.alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("of")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = (both.join(least, F.col("a") == F.col("of")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        large = staged(large, "links")
        least = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
        small = large.join(least, F.col("a") == F.col("of"))
        edges = staged(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionAll(least.select(F.col("of"), F.col("least"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select("b", "b").distinct())
