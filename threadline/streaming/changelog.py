"""A batch-keyed change log: the sink side of the streaming jobs.

Each micro-batch writes the rows it changed to ``<root>/batch_id=<n>``,
overwriting that folder only, so a batch replayed after a failure rewrites
the same rows instead of adding them twice. The current table is the newest
row per key across all batches (merge on read); :func:`compact` folds the log
into a plain table when it grows long.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(rows: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None,
                ) -> None:
    """Writes one micro-batch's changed rows, replacing an earlier attempt of
    the same batch."""
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch_id={batch_id}")


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All logged rows with their ``batch_id``; empty when nothing was logged."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], full)


def latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest logged row per key (by ``batch_id``), without ``batch_id``."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), "batch_id")
    return log.groupBy(*keys).agg(newest.alias("_row")).select(*keys, "_row.*")


def compact(spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
            path: str) -> None:
    """Writes the current table of a log to ``path`` as plain Parquet."""
    latest(read_log(spark, root, schema), keys).write.parquet(path)
