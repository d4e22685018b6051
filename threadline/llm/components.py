"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.session import scratch_path


def _stored(frame: DataFrame, label: str) -> DataFrame:
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node with a link to another.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to the
    smallest node around it, then its smaller neighbours are. The number of links never grows and
    each round is two aggregates and two joins. Links to oneself and repeated links do no harm.
    """
    current = _stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                      .where("u <> v").distinct(), "links")
    before = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        outer = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        outer = _stored(outer, "links")
        least = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = (outer.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        current = _stored(inner, "links")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
        before = state
