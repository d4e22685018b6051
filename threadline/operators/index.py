"""Inverted index of a text corpus.

Pipeline: lines are lower-cased and split into tokens; tokens equal to a stop
word are dropped *before* cleaning (so ``the`` goes but ``the,`` stays as
``the``); every character outside ``a-z0-9`` is deleted; the remaining terms
are counted per (term, document). The index is flat **postings**
``shard, term, doc, tf`` with ``shard`` the first character of the term.
Flat postings keep a frequent term's list spread over many rows and tasks;
arrays per term (:func:`posting_lists`) are built only for export.

Stop words are removed by a left-anti join, which Spark runs as a broadcast
while the list is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadline.functions.text import clean_term, has_whitespace, shard_of, split_tokens
from threadline.operators.posts import top_rows

INDEX_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("doc", T.StringType()),
    T.StructField("tf", T.LongType()),
    T.StructField("shard", T.StringType()),
])


def tokenize(docs: DataFrame, text: str = "line") -> DataFrame:
    """One row per lower-cased whitespace token: ``doc, token``. Every input
    row counts, repeated rows included; punctuation and non-ASCII stay."""
    return docs.select("doc", F.explode(split_tokens(F.lower(F.col(text)))).alias("token"))


def drop_stop_words(tokens: DataFrame, stop_words: DataFrame, column: str = "token") -> DataFrame:
    """Removes rows whose ``column`` equals a stop word exactly (no trimming,
    case-sensitive). An anti-join, so Spark broadcasts the list while it is small."""
    return tokens.join(stop_words.select(F.col("word").alias(column)), column, "left_anti").select(*tokens.columns)


def clean_tokens(tokens: DataFrame, column: str = "token") -> DataFrame:
    """Replaces ``column`` by the cleaned ``term`` and drops empty terms."""
    others = [c for c in tokens.columns if c != column]
    return (tokens.select(*others, clean_term(F.col(column)).alias("term"))
            .where(F.col("term") != ""))


def normalized_terms(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Index terms, one row per occurrence: ``doc, term``."""
    return clean_tokens(drop_stop_words(tokenize(docs), stop_words))


def term_frequencies(terms: DataFrame) -> DataFrame:
    """Raw count per (term, doc): ``term, doc, tf``; no length normalisation."""
    return terms.groupBy("term", "doc").agg(F.count(F.lit(1)).alias("tf"))


def build_index(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The inverted index of ``docs`` (``doc, line``): ``shard, term, doc, tf``.
    Documents are compared by name only."""
    postings = term_frequencies(normalized_terms(docs, stop_words))
    return postings.select(shard_of(F.col("term")).alias("shard"), "term", "doc", "tf")


def sort_postings(index: DataFrame) -> DataFrame:
    """Range-partitions postings on ``shard, term`` (not on the uneven shard
    alone) and sorts each partition by term, then tf descending, then doc."""
    return (index.repartitionByRange("shard", "term")
            .sortWithinPartitions("shard", "term", F.desc("tf"), "doc"))


def write_index(index: DataFrame, path: str) -> None:
    """Stores the index partitioned by shard at a new ``path``; only shards
    with rows get a folder, and rows within a shard keep the term order."""
    sort_postings(index).write.partitionBy("shard").parquet(path)


def read_index(spark: SparkSession, path: str, schema: T.StructType | str = INDEX_SCHEMA) -> DataFrame:
    """Reads a stored index: ``shard, term, doc, tf`` with ``shard`` always
    text (an explicit schema stops digit shards being typed as numbers).
    Pass a ``schema`` if ``doc`` is no text."""
    return spark.read.schema(schema).parquet(path).select("shard", "term", "doc", "tf")


def posting_lists(index: DataFrame) -> DataFrame:
    """Each term's postings as one list, most frequent document first, then
    doc ascending by bytes: ``term, postings ARRAY<STRUCT<doc, tf>>``.

    The list of a frequent term is as long as its document count; use flat
    postings for search and keep these arrays for export.
    """
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("tf")).alias("neg_tf"), "doc")))
    return (index.groupBy("term").agg(ranked.alias("ranked"))
            .select("term", F.transform("ranked", lambda p: F.struct(
                p["doc"].alias("doc"), (-p["neg_tf"]).alias("tf"))).alias("postings")))


def exportable(index: DataFrame) -> DataFrame:
    """Postings whose document name holds no white space, which the text
    formats cannot carry."""
    return index.where(~has_whitespace(F.col("doc")))


def left_out_documents(index: DataFrame) -> DataFrame:
    """Documents the text formats leave out because of white space: ``doc``."""
    return index.where(has_whitespace(F.col("doc"))).select("doc").distinct()


def index_text_lines(index: DataFrame) -> DataFrame:
    """One text line per term: ``term<TAB>doc:tf doc:tf `` (each entry followed
    by a space), in list order: ``shard, term, line``."""
    lists = posting_lists(exportable(index))
    entries = F.transform("postings", lambda p: F.concat(p["doc"], F.lit(":"),
                                                         p["tf"].cast("string"), F.lit(" ")))
    return lists.select(shard_of(F.col("term")).alias("shard"), "term",
                        F.concat(F.col("term"), F.lit("\t"),
                                 F.array_join(entries, "")).alias("line"))


def write_index_text(lines: DataFrame, path: str) -> None:
    """Writes index lines as one text file set per shard, lines ordered by
    term, trailing spaces kept."""
    (lines.repartitionByRange("shard", "term").sortWithinPartitions("shard", "term")
     .select("shard", "line").write.partitionBy("shard").text(path))


def parse_index_text(lines: DataFrame) -> DataFrame:
    """Index text lines (``shard, line``) back to postings: the line splits at
    its tab, entries on spaces, each entry at its last colon."""
    entries = F.filter(F.split(F.substring_index(F.col("line"), "\t", -1), " "), lambda e: e != "")
    # The term is taken from the line before the line is split into rows, not once per entry.
    return (lines.select("shard", F.split_part(F.col("line"), F.lit("\t"), F.lit(1)).alias("term"), entries.alias("entries"))
            .select("shard", "term", F.explode("entries").alias("entry"))
            .select("shard", "term",
                    F.regexp_extract("entry", r"^(.*):([0-9]+)$", 1).alias("doc"),
                    F.regexp_extract("entry", r"^(.*):([0-9]+)$", 2).cast("bigint").alias("tf")))


def read_index_text(spark: SparkSession, path: str) -> DataFrame:
    """Reads index text written by :func:`write_index_text`: ``shard, term,
    doc, tf`` with ``shard`` read as text from the folder names."""
    raw = spark.read.schema("value STRING, shard STRING").text(path)
    return parse_index_text(raw.select("shard", F.col("value").alias("line")))


def index_entries(lines: DataFrame) -> DataFrame:
    """Every entry of index text lines (``line``): ``term, entry, doc, tf``.

    A line splits at its first tab, its entries on spaces, an entry at its last
    colon. ``doc`` is NULL for what can't be used: an entry without a colon, a
    document or an INT frequency, and a line without a tab (``entry`` is the line).
    """
    tab = F.instr("line", "\t")
    pieces = F.filter(F.split(F.substr(F.col("line"), tab + 1), " "), lambda e: e != "")
    entries = (lines.select(F.when(tab > 0, F.substr(F.col("line"), F.lit(1), tab - 1)).alias("term"),
                            F.when(tab > 0, pieces).otherwise(F.array("line")).alias("entries"))
               .select("term", F.explode("entries").alias("entry")))
    pattern = r"(?s)\A(.+):([0-9]+)\z"
    tf = F.regexp_extract("entry", pattern, 2).try_cast("int")
    return entries.select("term", "entry",
                          F.when(F.col("term").isNotNull() & tf.isNotNull(),
                                 F.regexp_extract("entry", pattern, 1)).alias("doc"), tf.alias("tf"))


def merged_postings(entries: DataFrame) -> DataFrame:
    """The usable entries as an index, frequencies of one term and document
    added up: ``shard, term, doc, tf``."""
    return (entries.where(F.col("doc").isNotNull()).groupBy("term", "doc")
            .agg(F.sum(F.col("tf").cast("bigint")).alias("tf"))
            .select(shard_of(F.col("term")).alias("shard"), "term", "doc", "tf"))


def term_count_lines(index: DataFrame) -> DataFrame:
    """``term<TAB>doc:tf`` lines, the hand-off format between indexing stages:
    ``line``. Documents with white space in their names are left out."""
    return exportable(index).select(
        F.concat(F.col("term"), F.lit("\t"), F.col("doc"), F.lit(":"),
                 F.col("tf").cast("string")).alias("line"))


def parse_term_counts(lines: DataFrame) -> DataFrame:
    """``term<TAB>doc:tf`` lines back to postings: the line splits at its first
    tab, the rest at its last colon: ``term, doc, tf``."""
    pattern = r"^([^\t]*)\t(.*):([0-9]+)$"
    return lines.select(F.regexp_extract("line", pattern, 1).alias("term"),
                        F.regexp_extract("line", pattern, 2).alias("doc"),
                        F.regexp_extract("line", pattern, 3).cast("bigint").alias("tf"))


def shard_stats(index: DataFrame) -> DataFrame:
    """Size of every shard: ``shard, terms, postings, total_tf``."""
    return index.groupBy("shard").agg(F.count_distinct("term").alias("terms"),
                                      F.count(F.lit(1)).alias("postings"),
                                      F.sum("tf").alias("total_tf"))


def term_statistics(index: DataFrame) -> DataFrame:
    """Document and collection frequency of every term:
    ``term, doc_freq, total_tf``."""
    return index.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"),
                                     F.sum("tf").alias("total_tf"))


def top_terms(index: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent terms: ``rank, term, total_tf, doc_freq``."""
    stats = term_statistics(index).select("term", "total_tf", "doc_freq")
    return top_rows(stats, k, [F.desc("total_tf"), F.asc("term")])


def document_sizes(index: DataFrame) -> DataFrame:
    """Index terms and distinct terms per document:
    ``doc, terms, distinct_terms``."""
    return index.groupBy("doc").agg(F.sum("tf").alias("terms"),
                                    F.count(F.lit(1)).alias("distinct_terms"))
