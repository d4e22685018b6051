"""Corpus indexing jobs: tokens, terms, the sharded index and its exports.

``name(spark, folder)`` functions read ``corpus_lines`` and ``stop_words``
from a folder of Parquet tables. ``run_build_index`` is the file-based job:
it reads a folder of text files, tags every line with its file's base name
and writes the index partitioned by shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadline.operators import index as ops
from threadline.session import scratch_path
from threadline.sources.tables import corpus_lines, stop_words
from threadline.sources.text import read_corpus, write_lines


def corpus_index(spark: SparkSession, folder: str) -> DataFrame:
    """The in-memory index of the folder's corpus: ``shard, term, doc, tf``."""
    return ops.build_index(corpus_lines(spark, folder), stop_words(spark, folder))


def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased whitespace tokens of every corpus line: ``doc, token``."""
    return ops.tokenize(corpus_lines(spark, folder))


def normalized_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Index terms, one row per occurrence: ``doc, term``."""
    return ops.normalized_terms(corpus_lines(spark, folder), stop_words(spark, folder))


def build_inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index written partitioned by shard and read back."""
    path = scratch_path(spark, "index")
    ops.write_index(corpus_index(spark, folder), path)
    return ops.read_index(spark, path)


def run_build_index(spark: SparkSession, corpus_path: str, words: DataFrame,
                    index_path: str) -> DataFrame:
    """Indexes the text files below ``corpus_path`` (documents named by file
    base name) with the stop list ``words``; writes the index partitioned by
    shard to ``index_path`` and returns it read back."""
    ops.write_index(ops.build_index(read_corpus(spark, corpus_path), words), index_path)
    return ops.read_index(spark, index_path)


def posting_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each term's postings as one list, most frequent first."""
    return ops.posting_lists(corpus_index(spark, folder))


def _report_left_out(spark: SparkSession, index: DataFrame, path: str) -> None:
    ops.left_out_documents(index).write.parquet(f"{path}/_left_out")


def index_text_lines(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """The index as ``term<TAB>doc:tf ...`` lines in sharded text files below
    the new ``output_path`` (by default a scratch folder), in ``lines``. The
    documents left out (white space in the name) are in ``_left_out``."""
    index = build_inverted_index(spark, folder)
    root = output_path or scratch_path(spark, "index-text")
    ops.write_index_text(ops.index_text_lines(index), f"{root}/lines")
    _report_left_out(spark, index, root)
    raw = spark.read.schema("value STRING, shard STRING").text(f"{root}/lines")
    return raw.selectExpr("shard", "split_part(value, '\t', 1) AS term", "value AS line")


def export_term_counts(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """``term<TAB>doc:tf`` lines written as text below the new ``output_path``
    (by default a scratch folder), in ``lines``, left-out documents in
    ``_left_out``."""
    index = build_inverted_index(spark, folder)
    root = output_path or scratch_path(spark, "term-counts")
    write_lines(ops.term_count_lines(index), "line", f"{root}/lines")
    _report_left_out(spark, index, root)
    return spark.read.text(f"{root}/lines").withColumnRenamed("value", "line")


def reload_index_text(spark: SparkSession, folder: str) -> DataFrame:
    """Index text lines written, then read back into one row per posting."""
    index = corpus_index(spark, folder)
    path = scratch_path(spark, "index-text")
    ops.write_index_text(ops.index_text_lines(index), path)
    return ops.read_index_text(spark, path).select("shard", "term", "doc", "tf")


def reload_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Term count lines written, then read back into postings."""
    index = corpus_index(spark, folder)
    path = scratch_path(spark, "term-counts")
    write_lines(ops.term_count_lines(index), "line", path)
    return ops.parse_term_counts(spark.read.text(path).withColumnRenamed("value", "line"))


def index_shard_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Terms, postings and total frequency per shard."""
    return ops.shard_stats(corpus_index(spark, folder))


def term_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Document and collection frequency per term."""
    return ops.term_statistics(corpus_index(spark, folder))


def top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent terms of the corpus."""
    return ops.top_terms(corpus_index(spark, folder), 100)


def document_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Terms and distinct terms per document."""
    return ops.document_sizes(corpus_index(spark, folder))
