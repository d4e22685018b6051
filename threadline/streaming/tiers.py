"""A log of changed rows whose batches are merged in tiers, so that a read opens few segments.

Each micro-batch becomes a segment. Whenever ``fan`` segments of a tier are full, they are merged into one
of the next tier, with only the newest row per key. After ``n`` batches a read opens fewer than ``fan``
segments per tier, of which there are about ``log(n) / log(fan)``, and a row is rewritten once per tier.

A batch counts from when its mark is written, after all merging. One that stopped before is not seen by
readers and can be repeated. Nothing is deleted: merged segments stay for readers that opened them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TieredLog:
    """The log below ``root``: rows of ``schema``, the newest for each of ``keys``; batches count up from 0."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
                 partition_by: list[str] | None = None, fan: int = 8) -> None:
        self.spark, self.root, self.schema, self.keys, self.fan = spark, root, schema, keys, fan
        self.partition_by = partition_by or []

    def last_batch(self) -> int:
        """The last complete batch, or -1. Only file names are read."""
        try:
            marks = self.spark.read.format("binaryFile").load(f"{self.root}/complete/*/part-*.parquet")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1
        number = F.regexp_extract("path", r"/complete/([0-9]+)/[^/]*$", 1).cast("bigint")
        return marks.agg(F.coalesce(F.max(number), F.lit(-1))).first()[0]

    def segments(self, batches: int) -> list[tuple[int, int]]:
        """First batch and size of the segments that hold the first ``batches``, oldest and largest first."""
        size, start, found = 1, 0, []
        while size * self.fan <= batches:
            size *= self.fan
        while start < batches:
            while start + size > batches:
                size //= self.fan
            found.append((start, size))
            start += size
        return found

    def _newest(self, segments: list[tuple[int, int]]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self.schema)
        rows = reduce(DataFrame.unionByName, [
            self.spark.read.schema(self.schema).parquet(f"{self.root}/segments/{start}-{size}").withColumn("_at", F.lit(start))
            for start, size in segments])
        values = [c for c in self.schema.names if c not in self.keys]
        return (rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_at").alias("_row"))
                .select(*self.keys, "_row.*").select(*self.schema.names))

    def read(self) -> DataFrame:
        """The newest row per key of all complete batches."""
        return self._newest(self.segments(self.last_batch() + 1))

    def append(self, rows: DataFrame, batch: int) -> None:
        """Adds a batch that holds each key once at most; repeating the last one, complete or not, changes nothing."""
        self._write(rows.select(*self.schema.names), batch, 1)
        size = self.fan
        while (batch + 1) % size == 0:
            start, part = batch + 1 - size, size // self.fan
            self._write(self._newest([(start + i * part, part) for i in range(self.fan)]), start, size)
            size *= self.fan
        self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/complete/{batch}")

    def _write(self, rows: DataFrame, start: int, size: int) -> None:
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(f"{self.root}/segments/{start}-{size}")
