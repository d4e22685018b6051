"""Mixes the documents of many sources so that each source gets its share of the words.

A source's target is its share of the mixture by weight, at most so many times its size; what capped
sources can't take goes to the others. Every document of a source is expected equally often: target over
size. Documents are laid end to end in order of length, each as long as its expected copies, and shifted
by one random offset per source; a document is taken once for each whole number that it crosses. As
documents of like length lie side by side, long and short ones are taken in proportion. Of several
random offsets, each source keeps the one whose words come nearest its target, which matters where a
few documents hold much of a source. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadline.llm.order import numbered, stored

#: Weights of the sources by code point, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words in the mixture for each word of the input.
SHARE = 1.5
#: How often a document may be taken.
MOST_COPIES = 2


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the control characters 9 to 13; 0 for null."""
    pieces = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.size(F.array_remove(pieces, "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """``sizes`` (one row per ``source`` with its ``source_size``) with ``target``, the words to take.

    Sources are weighted in order of their names by code point, null last. Those that reach ``most`` times
    their size first, by size over weight, are capped, and the others share the rest by weight. Everything
    is capped if ``share`` exceeds ``most``. A source without words has the target 0.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(order) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    up_to = Window.orderBy("_full", "source").rowsBetween(Window.unboundedPreceding, -1)
    rows = (sizes.withColumn("_weight", weight).withColumn("_cap", most * F.col("source_size").cast("double"))
            .withColumn("_full", F.col("_cap") / F.col("_weight")))
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(up_to), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(up_to), F.lit(0.0))))
    first = F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_level"))
    return (rows.withColumn("_level", level).withColumn("_level", F.min(first).over(everything)["_level"])
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), "_cap")))
            .drop("_weight", "_cap", "_full", "_level"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                  most: int = MOST_COPIES, seed: int = 0, draws: int = 16) -> DataFrame:
    """How often each document goes into the mixture: ``doc_id, source, size, source_size, target, copies``.

    ``docs`` holds ``doc_id``, ``source`` and ``text``; other columns are ignored. A null text has the size
    0, and documents without words are taken like others of their source. Null is a source of its own.
    Rows with the same id are documents of their own. The same rows and ``seed`` give the same mixture.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = stored(docs.select(F.col("doc_id"), F.col("source").cast("string").alias("source"), name.alias("_source"),
                               word_count(F.col("text")).alias("size")), "document-sizes")
    sizes = sized.groupBy("_source").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).drop("source")
    order = [F.col("size"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    laid = stored(numbered(sized, "_source", order, "document-order").join(targets, "_source")
                  .withColumn("_rate", rate), "documents-in-order")

    def copies(offset: Column) -> Column:
        start = F.col("position") * F.col("_rate") + offset
        end = (F.col("position") + 1) * F.col("_rate") + offset
        return F.least(F.floor(end) - F.floor(start), F.lit(most))

    offsets = [F.pmod(F.xxhash64(F.lit(seed), F.lit(draw), "_source"), F.lit(1 << 30)) / (1 << 30)
               for draw in range(draws)]
    tried = laid.groupBy("_source").agg(F.first("target").alias("target"),
                                        *[F.sum(F.col("size") * copies(o)).alias(f"_{i}") for i, o in enumerate(offsets)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{i}") - F.col("target")), o.alias("offset"))
                                    for i, o in enumerate(offsets)]))["offset"]
    return (laid.join(tried.select("_source", nearest.alias("_offset")), "_source")
            .select("doc_id", "source", "size", "source_size", "target", copies(F.col("_offset")).alias("copies")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mixture takes of every document: ``doc_id, size, source_size, target, taken`` in words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_documents(docs).select("doc_id", "size", "source_size", "target",
                                      (F.col("size") * F.col("copies")).alias("taken"))
