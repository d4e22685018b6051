"""Removes word passages that an earlier document already holds.

Reference blocks are fixed: every document is cut into non-overlapping blocks of half a passage,
so each passage of ``width`` words holds at least one whole block. Every rolling window of block
length probes the index of blocks. A hit is extended to all passages around it, which are
compared in full, so that overlapping equal passages make up the maximal repeat.

Blocks are indexed by an anchor, the smallest hash of the ten-word runs inside. Equal windows have
equal anchors, and neighbouring windows mostly share theirs, so the windows of a document probe
with about one row per eight words instead of one per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm.words import KeyFilter, sliding_minimum, window_hashes, word_hashes
from threadline.session import scratch_path

_RUN = 10


def _anchors(hashes: np.ndarray, block: int) -> np.ndarray:
    """The anchor of every window of ``block`` words."""
    run = min(_RUN, block)
    return sliding_minimum(window_hashes(hashes, run), block - run + 1)


def _shared_anchors(docs: DataFrame, width: int) -> DataFrame:
    """Anchors that several documents have; ``hit`` if a later document's window probes a block with it."""
    block = width // 2

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, texts in _slices(batch):
                keys, owners, blocks = [], [], []
                for doc_id, text in zip(ids, texts):
                    words = text.encode().split()
                    if len(words) >= width:
                        anchors = _anchors(word_hashes(words), block)
                        own = np.unique(anchors)
                        keys.append(own)
                        owners.append(np.full(len(own), doc_id, np.int64))
                        blocks.append(np.isin(own, anchors[::block]))
                if keys:
                    yield pd.DataFrame({"anchor": np.concatenate(keys).view(np.int64), "doc_id": np.concatenate(owners),
                                        "block": np.concatenate(blocks)})

    found = docs.mapInPandas(probe, "anchor long, doc_id long, block boolean")
    return (found.groupBy("anchor")
            .agg(F.min(F.when(F.col("block"), F.col("doc_id"))).alias("block"), F.min("doc_id").alias("first"),
                 F.max("doc_id").alias("last"))
            .where("first < last").select("anchor", F.expr("coalesce(block < last, false)").alias("hit")))


def _slices(batch: pd.DataFrame, chars: int = 4_000_000) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of a batch, a bounded number of characters at a time."""
    total = batch["text"].str.len().cumsum() // chars
    for _, part in batch.groupby(total, sort=False):
        yield part["doc_id"].tolist(), part["text"].tolist()


def _passages(docs: DataFrame, hits: KeyFilter, shared: KeyFilter, width: int) -> DataFrame:
    """Hash and position of every passage that may repeat.

    It holds a window that hit a block, and other documents have the anchors of all its windows.
    """
    block = width // 2

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, texts in _slices(batch):
                parts = []
                for doc_id, text in zip(ids, texts):
                    words = text.encode().split()
                    if len(words) < width:
                        continue
                    hashes = word_hashes(words)
                    anchors, n = _anchors(hashes, block), width - block + 1
                    hit, alone = (np.r_[0, np.cumsum(x)] for x in (hits.holds(anchors), ~shared.holds(anchors)))
                    inside = np.flatnonzero((hit[n:] > hit[:-n]) & (alone[n:] == alone[:-n]))
                    if len(inside):
                        parts.append((window_hashes(hashes, width)[inside], np.full(len(inside), doc_id), inside))
                if parts:
                    passage, owner, start = map(np.concatenate, zip(*parts))
                    yield pd.DataFrame({"passage": passage.view(np.int64), "doc_id": owner, "start": start})

    return docs.mapInPandas(extend, "passage long, doc_id long, start int")


def repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """``doc_id`` and sorted ``starts`` of the passages that also start in a document with a smaller id.

    ``docs`` holds ``doc_id`` (unique) and ``text`` (not null).
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "shared-anchors")
    _shared_anchors(docs, width).write.parquet(path)
    anchors = spark.read.parquet(path)
    hits, shared = KeyFilter.of(anchors.where("hit"), "anchor"), KeyFilter.of(anchors, "anchor")
    path = scratch_path(spark, "passages")
    _passages(docs, hits, shared, width).write.parquet(path)
    passages = spark.read.parquet(path)
    firsts_path = scratch_path(spark, "first-passages")
    (passages.groupBy("passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
     .where("first < last").select("passage", "first").write.parquet(firsts_path))
    return (passages.join(spark.read.parquet(firsts_path), "passage").where("first < doc_id")
            .groupBy("doc_id").agg(F.sort_array(F.collect_list("start")).alias("starts")))


def without_repeats(words: list[bytes], starts: np.ndarray, width: int) -> list[bytes]:
    """The words that no passage starting at ``starts`` covers."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def remove_repeated_passages(docs: DataFrame, width: int = 50, text: str = "text") -> DataFrame:
    """Each document's ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by one space.

    A word goes if it lies in a run of ``width`` words that also occurs in a document with a
    smaller id. Runs are judged on the input. Null and empty texts have no words; rows without an id are left out. ``doc_id`` must
    be unique; other columns of ``docs`` are ignored.
    """
    narrow = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    path = scratch_path(docs.sparkSession, "repeated-passages")
    repeated_passages(narrow, width).write.parquet(path)
    starts = docs.sparkSession.read.parquet(path)
    touched = KeyFilter.of(starts.select(F.xxhash64("doc_id").alias("key")), "key")

    def cleaned(ids: pd.Series, texts: pd.Series, starts: Iterable) -> pd.DataFrame:
        rows = []
        for doc_id, content, repeats in zip(ids, texts, starts):
            words = content.encode().split()
            kept = words if repeats is None else without_repeats(words, np.asarray(repeats), width)
            rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_text"])

    def untouched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[~touched.holds(batch["key"].to_numpy(np.int64).view(np.uint64))]
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first:first + 1000]
                yield cleaned(part["doc_id"], part["text"], repeat(None))

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first:first + 1000]
                yield cleaned(part["doc_id"], part["text"], part["starts"])

    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    keyed = narrow.withColumn("key", F.xxhash64("doc_id"))
    maybe = keyed.where(touched.test("key")).select("doc_id", "text").join(starts, "doc_id", "left")
    return keyed.mapInPandas(untouched, schema).unionByName(maybe.mapInPandas(joined, schema))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
