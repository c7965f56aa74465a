"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (two long columns) that is not its component's smallest.

    Alternating stars: every node links its larger neighbours to the smallest
    one it knows, then its smaller neighbours and itself, until only stars
    remain.  The number of links never grows, and each step is an aggregate
    that combines before its shuffle and a join whose hot keys Spark can split.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint()
    before = None
    while True:
        back = links.select(F.col("root").alias("node"), F.col("node").alias("root"))
        both = links.unionByName(back)
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        links = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        smaller = links.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = smaller.unionByName(least.withColumnRenamed("least", "root")).distinct().checkpoint()
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).head()
        if state == before:
            return links
        before = state
