"""Readers for the archive's Parquet tables.

A folder holds one ``<name>.parquet`` per table. Each reader selects only the
columns the jobs use, so Parquet column pruning applies from the first step.

Parsing dump lines and tokenizing text is CPU-bound. A large table reads as
many partitions (one per row group at least) and is used as it is; a table
stored in fewer row groups than the session has cores would be parsed by a
few tasks, so the line readers spread such a scan round-robin first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """``df`` split round-robin over the default parallelism when its scan
    has fewer partitions; unchanged otherwise. The round-robin exchange is
    deterministic, so a retried task sees the same rows."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def dump_lines(spark: SparkSession, folder: str, name: str, spread_scan: bool = True) -> DataFrame:
    """Raw lines of the dump table ``name``: ``file, line_no, line, load_no``."""
    lines = read_table(spark, folder, name).select("file", "line_no", "line", "load_no")
    return spread(lines) if spread_scan else lines


def post_lines(spark: SparkSession, folder: str, spread_scan: bool = True) -> DataFrame:
    """Raw lines of the post dump: ``file, line_no, line, load_no``."""
    return dump_lines(spark, folder, "post_lines", spread_scan)


def post_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Export of the existing column-family store: one row per cell version."""
    return read_table(spark, folder, "post_cells").select(
        "row_key", "family", "qualifier", "value", "written_at")


def corpus_lines(spark: SparkSession, folder: str, spread_scan: bool = True) -> DataFrame:
    """Lines of the text corpus: ``doc, line_no, line``."""
    lines = read_table(spark, folder, "corpus_lines").select("doc", "line_no", "line")
    return spread(lines) if spread_scan else lines


def search_queries(spark: SparkSession, folder: str) -> DataFrame:
    """The search query log: ``query_id, query, asked_at``."""
    return read_table(spark, folder, "search_queries").select("query_id", "query", "asked_at")


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """The stop-word list: ``word``."""
    return read_table(spark, folder, "stop_words").select("word")
