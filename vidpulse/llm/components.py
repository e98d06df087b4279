"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.tables import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the least of the node and its neighbours, where that is smaller.

    The two steps take larger neighbours, then smaller ones; neither adds links.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
              .union(least.where("m < a").select("a", F.col("m").alias("b"))).distinct())
    root = larger.groupBy("a").agg(F.min("b").alias("m"))
    return (larger.join(root, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(root.select("a", F.col("m").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; the component is its smallest node.

    ``links`` has two number columns. Each round writes its links to the
    shared folder; the rounds end when every node is linked to its
    component alone, after about the logarithm of the longest chain.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, links = state, stored(_to_least(links), "links")
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(members.select(F.col("component").alias("node"), "component").distinct())
