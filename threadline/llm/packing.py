"""Packs tokenized documents into training sequences of a fixed length.

Every document fills as many whole sequences as it can; only its last piece is shorter than
a sequence. The histogram of those pieces has at most one bin per length. Shallow combinations
of two or three lengths that fill a sequence exactly are enumerated, a non-negative least
squares fit finds how often to repeat each, and what rounding leaves over is packed greedily.
The plan is a small table of rank ranges per length, so placing the pieces takes one pass.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadline.llm.tokens import word_tokens
from threadline.session import scratch_path

#: Texts tokenized at once; bounds a task's memory whatever the batch size.
_SLICE_CHARS = 1_000_000


def combinations(counts: np.ndarray, most: int = 40_000) -> np.ndarray:
    """Rows of three lengths (0: none) that occur and together fill a sequence.

    All pairs are listed. Triples take their smallest length from an even selection of the
    lengths, wide enough to stay near ``most`` rows.
    """
    size = len(counts) - 1
    present = np.flatnonzero(counts)
    present = present[(present > 0) & (present < size)]
    there = np.zeros(size + 1, dtype=bool)
    there[present] = True
    first = present[(2 * present <= size) & there[size - present]]
    found = [np.c_[first, size - first, np.zeros_like(first)]]
    small = present[3 * present <= size]
    step = max(1, len(small) * len(present) // most)
    for a in small[::step]:
        b = present[(present >= a) & (2 * present <= size - a)]
        b = b[there[size - a - b]]
        found.append(np.c_[np.full_like(b, a), b, size - a - b])
    return np.concatenate(found)


def repeat_counts(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern so that the histogram is used up.

    Accelerated projected gradient. A column holds at most three entries, so a product with the
    pattern matrix is a gather or a scatter.
    """
    if not len(patterns):
        return np.zeros(0)
    size = len(counts)
    used = patterns > 0
    target = counts.astype(float)

    def lengths(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns[used], np.broadcast_to(x[:, None], patterns.shape)[used], size)

    x = y = np.zeros(len(patterns))
    step = 1 / (3 * max(1.0, np.bincount(patterns[used], minlength=size).max()))
    momentum = 1.0
    for _ in range(rounds):
        gradient = np.where(used, (lengths(y) - target)[patterns], 0).sum(1)
        following = np.maximum(0, y - step * gradient)
        grown = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        y = following + (momentum - 1) / grown * (following - x)
        x, momentum = following, grown
    return x


def plan(counts: np.ndarray) -> pd.DataFrame:
    """Where pieces go: for each length, ranges of piece ranks and their first sequence and offset.

    ``counts[n]`` is the number of pieces of ``n`` tokens. The result has at most a few rows per
    pattern used, whatever the counts are.
    """
    left, taken = counts.astype(np.int64).copy(), np.zeros(len(counts), dtype=np.int64)
    size, sequences, rows = len(counts) - 1, 0, []

    def place(lengths: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            each = lengths.count(length)
            rows.append((length, taken[length], each, sequences, offset))
            taken[length] += each * times
            left[length] -= each * times
            offset += each * length
        sequences += times

    def possible(lengths: list[int]) -> int:
        return min(int(left[n]) // lengths.count(n) for n in set(lengths))

    if left[size]:
        place([size], int(left[size]))
    patterns = combinations(left)
    fitted = repeat_counts(patterns, left)
    for i in np.argsort(-fitted, kind="stable"):
        if fitted[i] < .5:
            break
        lengths = [int(n) for n in patterns[i] if n]
        times = min(round(fitted[i]), possible(lengths))
        if times:
            place(lengths, times)
    for longest in range(size, 0, -1):
        while left[longest]:
            lengths, room = [longest], size - longest
            while room:
                fits = np.flatnonzero(left[1:room + 1]) + 1
                fits = [n for n in fits[::-1][:4] if left[n] > lengths.count(n)]
                if not fits:
                    break
                lengths.append(int(fits[0]))
                room -= lengths[-1]
            place(lengths, possible(lengths))
    return pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"]).sort_values(["length", "rank"])


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int, text: str = "text") -> DataFrame:
    """The pieces of every document, with the crc32 of their ids.

    ``task`` and ``rank`` number the pieces of one length within the task that cut them. Null
    texts count as empty: a document always has its end token.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], dtype="<u4").tobytes()

    def slices(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        total = batch["text"].str.len().cumsum() // _SLICE_CHARS
        for _, part in batch.groupby(total, sort=False):
            yield part

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = word_tokens(definition)
        seen, task = np.zeros(size + 1, dtype=np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, ids in zip(part["doc_id"].tolist(), table.ids(part["text"].tolist())):
                    ids += end
                    tokens = len(ids) // 4
                    for start in range(0, tokens, size):
                        piece = ids[4 * start:4 * (start + size)]
                        length = len(piece) // 4
                        rows.append((doc_id, start, length, zlib.crc32(piece), tokens, task, seen[length]))
                        seen[length] += 1
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                                  "task", "rank"])

    return docs.where("doc_id is not null").select("doc_id", F.coalesce(text, F.lit("")).alias("text")).mapInPandas(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, rank long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1,
                   text: str = "text") -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Repeated documents are packed each; rows without an id are left out. An empty table gives no rows. ``tokenizer`` is the path
    of a tokenizer file the calling process can read.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-pieces")
    token_pieces(docs, tokenizer, size, end_id, text).write.parquet(path)
    pieces = spark.read.parquet(path)
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    ranges = plan(counts)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    wide = int(counts.max()) + 1 if len(counts) else 1
    keys = (ranges["length"] * wide + ranges["rank"]).to_numpy(np.int64)
    each, rank, sequence, offset = (ranges[c].to_numpy(np.int64) for c in ("each", "rank", "sequence", "offset"))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = (batch["first"] + batch["rank"]).to_numpy(np.int64)
            length = batch["length"].to_numpy(np.int64)
            at = np.searchsorted(keys, length * wide + own, side="right") - 1
            turn = own - rank[at]
            yield batch.drop(columns=["task", "rank", "first"]).assign(
                sequence_id=sequence[at] + turn // each[at], offset=offset[at] + turn % each[at] * length)

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "rank", "first"]
    return pieces.join(firsts, ["length", "task"]).select(*columns).mapInPandas(
        placed, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
