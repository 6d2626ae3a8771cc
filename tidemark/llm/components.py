"""Connected components of a graph given as pairs, found by rounds of joins over the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stored import stored


def _nearest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Move every link of a node to the smallest neighbour that the node knows (itself included)."""
    both = links if smaller_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = both.join(least, "a")
    if smaller_only:
        kept = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        return kept.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()
    return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``(node, component)``.

    ``links`` has the columns ``a`` and ``b``; nulls and links of a node to
    itself are left out, and nodes without a link don't appear. Rounds
    alternate between tying each node's larger neighbours and its smaller
    neighbours to the smallest one, until only stars around the smallest
    nodes are left; a component of n nodes needs about log n rounds.
    """
    links = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a is not null and b is not null and a != b")
        .distinct(),
        "links",
    )
    sign = None
    while True:
        links = stored(_nearest(_nearest(links, False), True), "links")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == sign:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        sign = seen
