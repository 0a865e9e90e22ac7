"""Connected components of a link table, with Spark joins only.

Each round links every node's larger neighbours to its smallest neighbour, then the
node itself and its smaller neighbours. Trees of links flatten to stars in a number
of rounds that grows with the logarithm of the longest path. Each round is written
to the checkpoint folder, so a lost executor never recomputes earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b) that is not the smallest of its component."""
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = links.where("a <> b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        links = (links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
                 .where("a <> b").distinct().checkpoint())
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
