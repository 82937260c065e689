"""Connected components of a large link table, by rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import scratch_dir


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write a table to shared storage and read it back, so that nothing before it runs again."""
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def smallest_neighbour(links: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node ``node``, ``component``: the smallest node that links lead to from it.

    ``links`` has columns ``a`` and ``b``; either direction will do, and null
    ends and links to oneself count for nothing.  Each round ties every node's
    larger neighbours, then its smaller ones, to the smallest node around it
    (large-star and small-star), until all are tied to their component's
    smallest.  The number of links never grows, and a node with very many of
    them is a sum to an aggregation and a splittable side to a join.
    """
    folder, turn = scratch_dir(links.sparkSession, "components"), 0
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = stored(links, f"{folder}/{turn}")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        large = both.join(smallest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # a node that is smallest around itself keeps its links; the others' larger neighbours go to the smallest
        large = large.where("a > b").distinct()
        least = smallest_neighbour(large)
        small = (large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", "least"))).distinct()
        turn += 1
        links = stored(small, f"{folder}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
