"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.streaming.workdir import work_dir


def components(links: DataFrame, folder: str | None = None) -> DataFrame:
    """For every ``a`` or ``b`` in ``links`` the smallest id reachable from it, as ``id`` and ``component``.

    Each round ties all neighbours of a node to the smallest id among them,
    first the larger neighbours, then the smaller ones. The number of rounds
    grows with the logarithm of the longest chain. A node's neighbours are
    never gathered, only their minimum, so a node may have any number of them.
    Every round's links are written to ``folder`` (by default a new one under
    the shared checkpoint folder).
    """
    spark = links.sparkSession
    folder = folder or work_dir(spark, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links.write.parquet(f"{folder}/0")
    links, step = spark.read.parquet(f"{folder}/0"), 0
    while True:
        # Larger neighbours of each node go to the smallest id around it.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Smaller neighbours, and the node itself, go to the smallest of them.
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")).select("l.*").where("a != b").distinct()
        step += 1
        small.write.parquet(f"{folder}/{step}")
        after = spark.read.parquet(f"{folder}/{step}")
        # Done when no node has two parents and no parent has one of its own.
        state = after.agg(F.count("*").alias("n"), F.countDistinct("a").alias("nodes")).first()
        if state["n"] == state["nodes"] and after.select("b").distinct().join(after.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return after.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(after.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        links = after
