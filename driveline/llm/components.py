"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driveline.llm.store import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (a, b), both long; ``component`` is one of its nodes.

    Each round points every node to the neighbour that comes first in an order
    drawn anew for the round, and shrinks the graph to the nodes pointed to.
    That removes a constant share of the nodes on average, also on long chains.
    Links stay in distributed tables; only their number reaches the driver.
    """
    left = written(edges.where("a <> b").select("a", "b").distinct(), "links")
    rounds = []
    while not left.isEmpty():
        seed = F.lit(len(rounds))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min(F.struct(F.xxhash64(seed, "b").alias("h"), F.col("b").alias("n")))
        heads = both.groupBy("a").agg(first.alias("first"))
        own = F.struct(F.xxhash64(seed, "a").alias("h"), F.col("a").alias("n"))
        heads = written(heads.select(F.col("a").alias("node"), F.least("first", own)["n"].alias("head")), "link_heads")
        rounds.append(heads)
        a, b = (heads.toDF(x, f"{x}_head") for x in "ab")
        next_links = left.join(a, "a").join(b, "b").where("a_head <> b_head")
        ends = F.least("a_head", "b_head").alias("a"), F.greatest("a_head", "b_head").alias("b")
        left = written(next_links.select(*ends).distinct(), "links")
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop().withColumnRenamed("head", "component")
    while rounds:
        later = found.toDF("head", "component")
        found = rounds.pop().join(later, "head", "left").select("node", F.coalesce("component", "head").alias("component"))
    return found
