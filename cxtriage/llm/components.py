"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxtriage.llm.common import persisted


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; a component is named by its smallest node.

    ``links`` has the columns a and b.  Each round ties every node's larger
    neighbours, then its smaller ones, to the smallest neighbour it has, until
    each component is a star around its smallest node.  Links to themselves or
    to null are ignored.
    """
    stars = persisted(
        links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    )
    seen = None
    while seen != (state := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()):
        seen = state
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        outer = persisted(
            both.join(smallest, "node").filter(F.col("to") > F.col("node")).select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        )
        smallest = outer.groupBy("node").agg(F.min("to").alias("least"))
        tied = outer.join(smallest, "node")
        stars = persisted(
            tied.select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to")).filter(F.col("node") != F.col("to")).distinct()
        )
    return stars.toDF("node", "component").unionByName(stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
