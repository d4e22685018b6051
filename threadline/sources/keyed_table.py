"""A table that is kept current by merging changes into it, rewriting only what they touch.

Rows are stored in ranges of their first key column, each range in its own files, sorted by key. A manifest
names the ranges and their files. Merging changes reads the ranges that they fall in, writes these anew and
then adds a manifest that names the new files beside the untouched ones. A run that stops before its
manifest is written changes nothing, and readers always see one whole manifest. Ranges that grow beyond
twice the wanted size are split.

Nothing is deleted: earlier manifests stay readable, and with them the files that newer ones don't name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadline.session import scratch_path


def replace_rows(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merges by taking the changed row of each key that has one. Changes hold a key once at most."""
    def combine(rows: DataFrame, changes: DataFrame) -> DataFrame:
        return rows.join(changes.select(*keys), keys, "left_anti").select(*rows.columns).unionByName(
            changes.select(*rows.columns))

    return combine


def _last_at_most(firsts: Column, key: Column, size: int) -> Column:
    """Place of the last of ``size`` ascending ``firsts`` that isn't above ``key``, by bisection; the first
    one counts as below everything."""
    steps = F.array(*[F.lit(1 << n) for n in reversed(range(size.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(firsts, at + step) <= key, at + step).otherwise(at))


class KeyedTable:
    """The table below ``root``: rows of ``schema`` that are unique in ``keys``, none of them null.

    One writer at a time may merge changes; readers need no care.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
                 rows_per_range: int = 1_000_000) -> None:
        self.spark, self.root, self.schema, self.keys, self.rows_per_range = spark, root, schema, keys, rows_per_range
        first = T.StructField("first", schema[keys[0]].dataType)
        self._manifest = T.StructType([
            T.StructField("applied", T.ArrayType(T.LongType())), first, T.StructField("rows", T.LongType()),
            T.StructField("path", T.StringType())])

    def versions(self) -> list[int]:
        """Numbers of the manifests, ascending from 1. Only file names are read."""
        try:
            files = self.spark.read.format("binaryFile").load(f"{self.root}/manifests/*/part-*.parquet")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        number = F.regexp_extract("path", r"/manifests/([0-9]+)/[^/]*$", 1).cast("int")
        return sorted(row.number for row in files.select(number.alias("number")).distinct().collect())

    def ranges(self, version: int | None = None) -> list[Row]:
        """The ranges of a version (the newest by default) in order: ``applied, first, rows, path``."""
        version = version or max(self.versions(), default=0)
        if not version:
            return []
        rows = self.spark.read.schema(self._manifest).parquet(f"{self.root}/manifests/{version}").collect()
        return sorted(rows, key=lambda r: (r.first is not None, r.first))

    def applied(self, version: int | None = None) -> set[int]:
        """The numbers that the newest merge, or that of ``version``, gave as applied so far."""
        return {n for row in self.ranges(version)[:1] for n in row.applied}

    def _rows(self, ranges: Iterable[Row]) -> DataFrame:
        paths = [r.path for r in ranges if r.path]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self, version: int | None = None) -> DataFrame:
        """All rows of a version, the newest by default. A table without versions is empty."""
        return self._rows(self.ranges(version))

    def rewritten(self) -> tuple[DataFrame, DataFrame]:
        """The rows of the ranges that the newest merge wrote anew: as they were before it, and as they are."""
        newest = max(self.versions(), default=0)
        after, before = self.ranges(newest), self.ranges(newest - 1) if newest > 1 else []
        kept = {r.path for r in after} & {r.path for r in before}
        return self._rows(r for r in before if r.path not in kept), self._rows(r for r in after if r.path not in kept)

    def lookup(self, values: list) -> DataFrame:
        """The rows whose first key column is one of ``values``. Only ranges that may hold one are read, and
        of their sorted files only the row groups that may."""
        ranges = self.ranges()
        ends = [r.first for r in ranges[1:]] + [None]
        hit = [r for r, end in zip(ranges, ends) if any(
            (r.first is None or r.first <= v) and (end is None or v < end) for v in values)]
        return self._rows(hit).where(F.col(self.keys[0]).isin(values))

    def merge(self, changes: DataFrame, applied: Iterable[int],
              combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> int:
        """Merges ``changes`` and returns the number of the new version.

        ``changes`` needs the first key column; ``combine`` makes the new rows of a range from its old rows and
        its changes, by default by :func:`replace_rows`. ``applied`` is kept with the version, so that a caller
        knows what it has merged already. Changes are stored first, as they are read several times.
        """
        key = self.keys[0]
        versions = self.versions()
        ranges = self.ranges(max(versions)) if versions else [Row(applied=[], first=None, rows=0, path=None)]
        path = scratch_path(self.spark, "table-changes")
        changes.write.parquet(path)
        stored = self.spark.read.schema(changes.schema).parquet(path)
        firsts = self.spark.createDataFrame([([r.first for r in ranges],)], T.StructType(
            [T.StructField("_firsts", T.ArrayType(self.schema[key].dataType))]))

        def placed(rows: DataFrame) -> DataFrame:
            return (rows.join(F.broadcast(firsts))
                    .withColumn("_range", _last_at_most(F.col("_firsts"), F.col(key), len(ranges))).drop("_firsts"))

        touched = {r["_range"]: r["count"] for r in placed(stored.select(key)).groupBy("_range").count().collect()}
        entries = [(r.first, r.rows, r.path) for i, r in enumerate(ranges) if i not in touched]
        if touched:
            rows = placed((combine or replace_rows(self.keys))(self._rows(ranges[i] for i in touched), stored))
            entries += self._write(rows, {i: ranges[i].rows + n for i, n in touched.items()}, ranges)
        number = max(versions, default=0) + 1
        manifest = [(sorted(applied), *entry) for entry in entries]
        self.spark.createDataFrame(manifest, self._manifest).coalesce(1).write.mode("append").parquet(
            f"{self.root}/manifests/{number}")
        return number

    def _write(self, rows: DataFrame, most: dict[int, int], ranges: list[Row]) -> list[tuple]:
        """Writes the rows of the touched ranges; ``most`` is how many rows each can have now. Returns their
        manifest entries. A range that needn't be split is sorted by one task, others by several."""
        key, folder = self.keys[0], f"{self.root}/rows/{uuid.uuid4().hex[:12]}"
        large = [i for i, n in most.items() if n > 2 * self.rows_per_range]
        if large:
            split = F.when(F.col("_range").isin(large), F.col(key))
            parts = -(-sum(most.values()) // self.rows_per_range)
            rows = rows.repartitionByRange(parts, F.col("_range"), split)
        else:
            rows = rows.repartition("_range")
        rows = rows.withColumn("_piece", F.concat_ws("-", "_range", F.spark_partition_id() if large else F.lit(0)))
        rows.drop("_range").sortWithinPartitions("_piece", *self.keys).write.partitionBy("_piece").parquet(folder)
        written = self.spark.read.schema(T.StructType([self.schema[key], T.StructField("_piece", T.StringType())])).parquet(folder)
        pieces = written.groupBy("_piece").agg(F.min(key).alias("first"), F.count(F.lit(1)).alias("rows")).collect()
        entries = []
        for i in most:
            own = sorted((p for p in pieces if p["_piece"].split("-")[0] == str(i)), key=lambda p: p.first)
            entries += [(ranges[i].first if n == 0 else p.first, p.rows, f"{folder}/_piece={p['_piece']}")
                        for n, p in enumerate(own)] or [(ranges[i].first, 0, None)]
        return entries
