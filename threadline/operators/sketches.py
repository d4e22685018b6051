"""Approximate counting in one pass over the data.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
Frequent items use a Misra-Gries summary: every partition folds its rows,
batch by batch, into at most ``capacity`` counters (vectorised with pandas
inside the task), and the partition summaries are summed by a small Spark
aggregate. A summary of capacity ``k`` under-counts any item by at most
``N / (k + 1)`` for ``N`` input rows, and the bound survives merging, so the
raw rows are never shuffled and no partition holds more than ``k`` counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(df: DataFrame, column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """One row: the estimated number of distinct non-NULL ``column`` values
    as DOUBLE (relative standard deviation ``rsd``)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(alias))


def frequent_items(df: DataFrame, column: str, capacity: int) -> DataFrame:
    """Merged Misra-Gries summary of ``column``: ``item, est, rows``.

    ``est`` under-counts the item's true count by at most ``N / (capacity +
    1)``, where ``N`` is the number of non-NULL values; ``N`` itself is the
    ``rows`` of the single row whose ``item`` is NULL (``rows`` is 0
    elsewhere). Items that no partition kept are absent; their true count is
    below the same bound.
    """
    item_type = df.schema[column].dataType
    summary_schema = T.StructType([T.StructField("item", item_type),
                                   T.StructField("count", T.LongType()),
                                   T.StructField("rows", T.LongType())])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Runs inside the task: only pandas is referenced, so executors need
        # nothing but pandas and pyarrow.
        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            seen = batch[column].dropna().value_counts()
            rows += int(seen.sum())
            counts = counts.add(seen, fill_value=0).astype("int64")
            if len(counts) > capacity:
                # Misra-Gries reduction: subtract the (capacity+1)-th largest
                # count from every counter and keep the positive ones.
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        out = pd.DataFrame({"item": counts.index, "count": counts.to_numpy(dtype="int64"),
                            "rows": 0})
        total = pd.DataFrame({"item": [None], "count": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True)

    partial = df.select(column).mapInPandas(summarize, summary_schema)
    return partial.groupBy("item").agg(F.sum("count").alias("est"), F.sum("rows").alias("rows"))


def top_frequent(summary: DataFrame, k: int) -> DataFrame:
    """The ``k`` items with the largest estimates, ties by item:
    ``rank, item, est``."""
    best = (summary.where(F.col("item").isNotNull())
            .orderBy(F.desc("est"), F.asc("item")).limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("est"), F.asc("item"))).cast("int")
    return best.select(rank.alias("rank"), "item", "est")


def heavy_hitters(summary: DataFrame, share: float) -> DataFrame:
    """Items whose estimate reaches ``share`` of all rows: ``item, est``.

    At most ``1 / share`` items can qualify, so only that many candidates
    (the largest estimates, a distributed top-k) meet the total in one small
    final step.
    """
    cap = int(1 / share) + 1
    candidates = (summary.where(F.col("item").isNotNull())
                  .orderBy(F.desc("est"), F.asc("item")).limit(cap))
    total = summary.where(F.col("item").isNull())
    both = candidates.unionByName(total)
    n = F.sum("rows").over(Window.partitionBy())
    return (both.withColumn("n", n)
            .where(F.col("item").isNotNull() & (F.col("est") >= F.lit(share) * F.col("n")))
            .select("item", "est"))
