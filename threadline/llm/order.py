"""Positions of rows in a global order, found without sending a group through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.session import scratch_path


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to the session's shared folder and read back."""
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def numbered(rows: DataFrame, group: str, order: list[Column], label: str) -> DataFrame:
    """``rows`` with ``position``, their place (from 0) in the ``order`` of their ``group``, and
    ``group_rows``, the number of rows in the group.

    Rows are sorted into ranges of ``group`` and ``order``, so a group with most of the rows spreads over
    many tasks. Each range then only needs the number of rows that earlier ranges hold of the group.
    Rows that are equal in ``order`` get their places in any order. Pass stored rows: finding the ranges
    reads them twice. ``group`` must not be null.
    """
    ranges = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("_range", F.spark_partition_id())
                    .withColumn("_at", F.monotonically_increasing_id()), label)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (ranges.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .withColumn("group_rows", F.sum("_n").over(Window.partitionBy(group))))
    return (ranges.join(firsts, [group, "_range"])
            .withColumn("position", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_range", "_at", "_first", "_n", "_before"))
