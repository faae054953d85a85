"""Connected components of links between records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.session import new_work_dir


def _minimum(links: DataFrame) -> DataFrame:
    """Links (x, y) with ``low``, the smallest y of their x."""
    return links.join(links.groupBy("x").agg(F.min("y").alias("low")), "x")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the links (a, b); the root is the smallest node.

    Alternates large-star and small-star steps, which link every node to smaller ones until
    each component is a star around its smallest node. A step needs its nodes' smallest
    neighbours only, never a component in one task, and takes few rounds even on long chains.
    Every round is written to the shared folder, so a lost executor costs a round at most.
    """
    spark = links.sparkSession
    root = new_work_dir(spark, "components")
    found = links.where("a <> b").select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")).distinct()
    number, before = 0, None
    while True:
        found.write.parquet(f"{root}/{number}")
        found = spark.read.parquet(f"{root}/{number}")
        state = found.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = found.union(found.select(F.col("y").alias("x"), F.col("x").alias("y")))
        large = (_minimum(both).where("y > x")
                 .select(F.col("y").alias("x"), F.least("low", "x").alias("y")).distinct())
        small = _minimum(large)
        found = (small.select("x", F.col("low").alias("y"))
                 .union(small.where("y <> low").select(F.col("y").alias("x"), F.col("low").alias("y"))).distinct())
        number += 1
    stars = found.select(F.col("x").alias("node"), F.col("y").alias("root"))
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())
