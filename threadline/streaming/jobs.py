"""Incremental versions of the ingest, table, index and search jobs.

Every job takes a streaming DataFrame and an output folder. Posts and
resolved queries are merged in Spark's state store under
``<output>/_checkpoints``, all else in the output itself. Each
micro-batch merges the rows it changed into a current table (see
:mod:`threadline.sources.keyed_table`) or writes them to a change log (see
:mod:`threadline.streaming.changelog`). A stop at any point is safe: on
restart the checkpoint names the next unprocessed files, and a batch that
was cut short is replayed; one that was already merged is left out. Because every
merge ranks rows by the position carried in the data (load, file, line) or
by time, the result does not depend on how rows are split into batches.

With ``available_now`` (the default) a job processes what has landed and
returns once done; otherwise its queries keep polling (every ``interval``
where a job takes one) and are returned running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from threadline.functions.attributes import trimmed_bigint, trimmed_int
from threadline.operators import cells as cell_ops
from threadline.operators import index as index_ops
from threadline.operators import posts as post_ops
from threadline.operators import search as search_ops
from threadline.sources.keyed_table import KeyedTable
from threadline.sources.text import in_order
from threadline.streaming.changelog import read_log, write_batch

LINE_SCHEMA = T.StructType([T.StructField("file", T.StringType()),
                            T.StructField("line_no", T.LongType()),
                            T.StructField("line", T.StringType()),
                            T.StructField("load_no", T.IntegerType())])
CORPUS_SCHEMA = T.StructType([T.StructField("doc", T.StringType()),
                              T.StructField("line_no", T.IntegerType()),
                              T.StructField("line", T.StringType())])
QUERY_SCHEMA = T.StructType([T.StructField("query_id", T.LongType()),
                             T.StructField("query", T.StringType()),
                             T.StructField("asked_at", T.TimestampNTZType())])


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing below ``path`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(stream: DataFrame, output: str, name: str, sink, mode: str = "update",
           available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", f"{output}/_checkpoints/{name}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def _finish(queries: list[StreamingQuery], available_now: bool) -> list[StreamingQuery]:
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def _merge_batch(table: KeyedTable, batch: DataFrame, batch_id: int,
                 combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Merges the changed rows of a micro-batch, unless an earlier attempt has."""
    if batch_id > max(table.applied(), default=-1):
        table.merge(batch, [batch_id], combine)


#: Where a line stands in the dump; later places are greater.
_PLACE = T.StructType([T.StructField("load_no", T.IntegerType()), T.StructField("file", T.StringType()),
                       T.StructField("line_no", T.LongType())])


def _place() -> Column:
    return F.struct("load_no", "file", "line_no").cast(_PLACE)


# Typed posts ---------------------------------------------------------------

POST_SCHEMA = T.StructType([T.StructField("id", T.LongType()),
                            T.StructField("post_type_id", T.IntegerType()),
                            T.StructField("parent_id", T.LongType()),
                            T.StructField("accepted_answer_id", T.LongType()),
                            T.StructField("score", T.IntegerType()),
                            T.StructField("answer_count", T.IntegerType()),
                            T.StructField("owner_user_id", T.LongType()),
                            T.StructField("creation_date", T.TimestampNTZType()),
                            T.StructField("title", T.StringType()),
                            T.StructField("tags", T.StringType()),
                            T.StructField("body", T.StringType())])


def _posts_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/posts", POST_SCHEMA, ["id"])


def ingest_posts(lines: DataFrame, output: str, available_now: bool = True,
                 interval: str = "1 minute") -> list[StreamingQuery]:
    """Keeps the typed posts table current as dump lines stream in.

    The raw attribute values merge per id in the state store; each batch merges
    the changed posts, typed, into the table ``<output>/posts``. Lines holding ``<row``
    but no valid Id are appended to ``<output>/rejected`` by a second query
    with its own checkpoint.
    """
    merged = post_ops.merge_attributes(lines)

    def sink(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(_posts_table(batch.sparkSession, output), post_ops.typed_posts(batch), batch_id)

    posts = _start(merged, output, "posts", sink, available_now=available_now, interval=interval)
    rejected = (post_ops.rejected_post_lines(lines).writeStream.format("parquet")
                .option("path", f"{output}/rejected")
                .option("checkpointLocation", f"{output}/_checkpoints/rejected"))
    rejected = (rejected.trigger(availableNow=True) if available_now
                else rejected.trigger(processingTime=interval)).start()
    return _finish([posts, rejected], available_now)


def current_posts(spark: SparkSession, output: str) -> DataFrame:
    """The typed posts table kept by :func:`ingest_posts`."""
    return _posts_table(spark, output).read()


_RAW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("attribute", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("at", T.StructType([
        T.StructField("load_no", T.IntegerType()), T.StructField("file", T.StringType()),
        T.StructField("line_no", T.StructType([T.StructField("block", T.LongType()), T.StructField("seq", T.LongType())]))]))])


def _raw_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/attributes", _RAW_SCHEMA, ["id", "attribute"])


def ingest_dump_files(files: DataFrame, output: str, available_now: bool = True,
                      interval: str = "1 minute") -> list[StreamingQuery]:
    """Keeps posts current as dump text files land (:func:`~threadline.sources.text.stream_dump`).

    The table ``<output>/attributes`` holds the newest value of each post attribute with the place of the
    line that it came from. A batch is merged by these places, so files may arrive in any order, and no
    state but the table is needed: long texts never lie in the memory of a state store. Lines that hold
    ``<row`` but no valid Id are logged to ``<output>/rejected``.
    """
    wanted = ["Id", *[attribute for _, attribute, _ in post_ops.POST_COLUMNS]]

    def newest(rows: DataFrame, changes: DataFrame) -> DataFrame:
        return (rows.unionByName(changes).groupBy("id", "attribute")
                .agg(F.max_by("value", "at").alias("value"), F.max("at").alias("at")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table = _raw_table(batch.sparkSession, output)
        if batch_id <= max(table.applied(), default=-1):
            return
        lines = in_order(batch)
        write_batch(post_ops.rejected_post_lines(lines), f"{output}/rejected", batch_id)
        values = post_ops.first_attributes(post_ops.lines_with_id(lines), "id", post_ops.line_order().alias("at"))
        table.merge(values.where(F.col("qualifier").isin(wanted))
                    .select("id", F.col("qualifier").alias("attribute"), "value", "at"), [batch_id], newest)

    return _finish([_start(files, output, "files", sink, mode="append", available_now=available_now,
                           interval=interval)], available_now)


def current_ingested_posts(spark: SparkSession, output: str) -> DataFrame:
    """The typed posts of the files that :func:`ingest_dump_files` has taken in."""
    values = [F.max(F.when(F.col("attribute") == attribute, F.col("value"))).alias(name)
              for name, attribute, _ in post_ops.POST_COLUMNS]
    return post_ops.typed_posts(_raw_table(spark, output).read().groupBy("id").agg(*values))


# Answers per user ----------------------------------------------------------

_OWNER_DELTA = T.StructType([T.StructField("owner_user_id", T.LongType()),
                             T.StructField("delta", T.LongType())])
_PLACED = T.StructType([T.StructField("at", _PLACE), T.StructField("value", T.StringType())])
_OWNER_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("type", _PLACED),
                              T.StructField("owner", _PLACED)])


def _owners_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/owners", _OWNER_SCHEMA, ["id"])


def answers_per_user(lines: DataFrame, output: str, available_now: bool = True,
                     interval: str = "1 minute") -> list[StreamingQuery]:
    """Keeps answers-per-user counts current as dump lines stream in.

    The table ``<output>/owners`` holds the latest type and owner of each post
    with the places of their lines, so a re-delivered answer moves between
    users instead of counting twice. Each batch merges its posts and logs to
    ``<output>/deltas`` how the counts differ between the parts of the table
    that it rewrote and what these held before.
    """
    def placed(attribute: str) -> Column:
        value = post_ops.attr(attribute)
        return F.when(value.isNotNull(), F.struct(_place().alias("at"), value.alias("value")))

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(F.max("type").alias("type"), F.max("owner").alias("owner"))

    def counted(rows: DataFrame, times: int) -> DataFrame:
        return (rows.where(trimmed_int(F.col("type.value")) == post_ops.ANSWER)
                .select(trimmed_bigint(F.col("owner.value")).alias("owner_user_id"), F.lit(times).alias("delta"))
                .where("owner_user_id is not null"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table = _owners_table(batch.sparkSession, output)
        posts = post_ops.post_lines_with_id(batch).select(
            "id", placed("PostTypeId").alias("type"), placed("OwnerUserId").alias("owner"))
        _merge_batch(table, newest(posts), batch_id, lambda rows, changes: newest(rows.unionByName(changes)))
        before, after = table.rewritten()
        deltas = (counted(before, -1).unionByName(counted(after, 1)).groupBy("owner_user_id")
                  .agg(F.sum("delta").alias("delta")).where("delta <> 0"))
        write_batch(deltas, f"{output}/deltas", batch_id)

    return _finish([_start(lines, output, "answers", sink, mode="append",
                           available_now=available_now, interval=interval)], available_now)


def current_answers_per_user(spark: SparkSession, output: str) -> DataFrame:
    """Answers per user kept by :func:`answers_per_user`, by ascending id."""
    log = read_log(spark, f"{output}/deltas", _OWNER_DELTA)
    return (log.groupBy("owner_user_id").agg(F.sum("delta").alias("answers"))
            .where(F.col("answers") > 0).orderBy("owner_user_id"))


# Column-family table -------------------------------------------------------

_CELL_SCHEMA = T.StructType([*[T.StructField(c, T.StringType()) for c in cell_ops.CELL_COLUMNS],
                             T.StructField("at", _PLACE)])
_CELL_KEY = ["row_key", "family", "qualifier"]


def _cells_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/cells", _CELL_SCHEMA, _CELL_KEY)


def merge_loads(lines: DataFrame, output: str, available_now: bool = True,
                interval: str = "1 minute") -> list[StreamingQuery]:
    """Upserts the cells of streaming dump lines into the table: per cell the
    value of the latest line by load, file and line wins, in whichever batch
    it arrived. The table ``<output>/cells`` keeps that line's place with each
    cell, so values never lie in the memory of a state store."""
    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*_CELL_KEY).agg(F.max_by("value", "at").alias("value"), F.max("at").alias("at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        cells = newest(cell_ops.dump_cells(batch).withColumn("at", _place())).select(*cell_ops.CELL_COLUMNS, "at")
        _merge_batch(_cells_table(batch.sparkSession, output), cells, batch_id,
                     lambda rows, changes: newest(rows.unionByName(changes)))

    return _finish([_start(lines, output, "cells", sink, mode="append", available_now=available_now,
                           interval=interval)],
                   available_now)


def current_cells(spark: SparkSession, output: str) -> DataFrame:
    """The table's cells kept by :func:`merge_loads`."""
    return _cells_table(spark, output).read().select(*cell_ops.CELL_COLUMNS)


# Inverted index ------------------------------------------------------------

_POSTING_SCHEMA = T.StructType([T.StructField("term", T.StringType()),
                                T.StructField("doc", T.StringType()),
                                T.StructField("tf", T.LongType()),
                                T.StructField("shard", T.StringType())])


def build_index(corpus: DataFrame, stop_words: DataFrame, output: str,
                available_now: bool = True, interval: str = "1 minute") -> list[StreamingQuery]:
    """Maintains the sharded index as corpus lines stream in: each batch logs
    the term counts of its own lines, partitioned by shard, to
    ``<output>/postings``. The counts of a term and document are added up when
    the index is read, so no batch needs those of earlier ones."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(index_ops.build_index(batch, stop_words), f"{output}/postings", batch_id, partition_by=["shard"])

    return _finish([_start(corpus, output, "postings", sink, mode="append", available_now=available_now,
                           interval=interval)],
                   available_now)


def current_index(spark: SparkSession, output: str) -> DataFrame:
    """The index kept by :func:`build_index`: ``shard, term, doc, tf``."""
    log = read_log(spark, f"{output}/postings", _POSTING_SCHEMA)
    return log.groupBy("shard", "term", "doc").agg(F.sum("tf").alias("tf"))


# Search --------------------------------------------------------------------

_HIT_SCHEMA = T.StructType([T.StructField("query_id", T.LongType()),
                            T.StructField("rank", T.IntegerType()),
                            T.StructField("doc", T.StringType()),
                            T.StructField("score", T.LongType())])


def search_queries(queries: DataFrame, index: DataFrame, output: str,
                   available_now: bool = True, interval: str = "1 minute",
                   ) -> list[StreamingQuery]:
    """Answers logged queries as they arrive against a fixed index.

    The state store keeps the winning row per query id (latest ``asked_at``,
    then greatest text); a retry or late row that changes the winner is
    searched again. Each batch logs the re-resolved queries to
    ``<output>/resolved``, then searches them from there and logs their hits
    to ``<output>/hits``. No watermark
    is set, so late rows are never dropped.
    """
    rank = F.struct("asked_at", F.col("query").isNotNull().alias("has_text"), "query")
    resolved = (queries.groupBy("query_id")
                .agg(F.max_by(F.struct("query", "asked_at"), rank).alias("best"))
                .select("query_id", "best.query", "best.asked_at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{output}/resolved", batch_id)
        spark = batch.sparkSession
        written = spark.read.schema(QUERY_SCHEMA).parquet(f"{output}/resolved/batch_id={batch_id}")
        hits = search_ops.search(index, search_ops.query_terms(written))
        write_batch(hits, f"{output}/hits", batch_id)

    return _finish([_start(resolved, output, "queries", sink, available_now=available_now,
                           interval=interval)],
                   available_now)


def current_hits(spark: SparkSession, output: str) -> DataFrame:
    """Hits of every query from the batch that last resolved it."""
    resolved = read_log(spark, f"{output}/resolved", QUERY_SCHEMA)
    last = resolved.groupBy("query_id").agg(F.max("batch_id").alias("batch_id"))
    hits = read_log(spark, f"{output}/hits", _HIT_SCHEMA)
    return hits.join(last, ["query_id", "batch_id"]).select("query_id", "rank", "doc", "score")
