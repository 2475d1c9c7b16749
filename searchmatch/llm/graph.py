"""Connected components of an edge table by repeated grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchmatch.llm.shared import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for each node of an edge.

    ``edges`` has ``a`` and ``b``. In turns, each node hands its smallest neighbour to its larger and to
    its smaller neighbours, until every node hangs on the smallest of its component. Minima are
    combined before each shuffle, so a node with very many edges costs no more than others.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        least = least.select("hub", F.least("hub", "low").alias("low"))
        larger = links.join(least, F.col("b") == F.col("hub")).select(F.col("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        onward = larger.join(low, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(onward.union(low).where("a <> b").distinct())
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = new
