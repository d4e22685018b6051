"""Nearest neighbours by inner product, with vectors abandoned early within the lists a query probes.

Vectors are dealt to the lists of the centre nearest to them, and a query probes the lists of its nearest
centres. How many is measured on the sample that the centres are fitted on: as few as keep the wanted
share of true neighbours. Within a list, vectors are compared a block of columns at a time in a random
rotation, where any columns are a fair sample of the distance. A hypothesis test on the partial distance
drops candidates that are almost surely farther than the best found so far. The best of a query's nearest
lists are found first, and set the limit for all others it probes.

Equal vectors are searched once and keep only as many ids as a result can show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadline.session import scratch_path

#: Vectors that centres and the number of probes are fitted on.
SAMPLE = 20_000
#: Vectors of a list, and queries, that one task compares at once.
BLOCK = 4000
#: Nearest lists of a query that set the limit for its others.
FIRST_LISTS = 4
#: Columns compared between tests.
COLUMNS = 16
#: Pairs of a query and a vector that are held at once.
PAIRS = 500_000
#: How many standard errors a partial distance must exceed the limit by.
CAUTION = 2.1


@dataclass
class Lists:
    """Centres of the lists and how many of them a query probes."""

    centres: np.ndarray
    probes: int

    def nearest(self, x: np.ndarray, n: int) -> np.ndarray:
        """The lists of the ``n`` centres with the largest inner product with each row."""
        near = x @ self.centres.T
        return np.argpartition(-near, n - 1, axis=1)[:, :n] if n < near.shape[1] else np.argsort(-near, axis=1)


def fit_lists(sample: np.ndarray, lists: int, k: int, recall: float) -> Lists:
    """Spherical k-means, then the fewest probes that find ``recall`` of the ``k`` nearest in the sample."""
    rng = np.random.default_rng(7)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(10):
        own = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    own = (sample @ centres.T).argmax(1)
    queries = rng.choice(len(sample), min(300, len(sample)), replace=False)
    near = sample[queries] @ sample.T
    near[np.arange(len(queries)), queries] = -np.inf
    true = np.argsort(-near, axis=1)[:, :k]
    rank = np.argsort(np.argsort(-(sample[queries] @ centres.T), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(rank, own[true], 1).ravel())
    return Lists(centres, int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1)


def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, always the same for a number of dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(11).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def scan(queries: np.ndarray, limits: np.ndarray, vectors: np.ndarray, k: int,
         turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries, of their ``k`` nearest of a list's ``vectors``, and the inner products.

    ``limits`` are inner products that a query's candidates must reach. A query without one (minus infinity)
    takes it from the first vectors, compared in full. An inner product of at least ``limit`` means a squared
    distance of at most ``|query|² + |vector|² - 2 limit``, which partial distances are tested against.
    Of equally near vectors those that come first are taken.
    """
    size, found = queries.shape[1], []
    turned, lengths = vectors @ turn, (vectors * vectors).sum(1)
    step = max(1, PAIRS // len(vectors))
    for low in range(0, len(queries), step):
        own, limit = queries[low:low + step], limits[low:low + step].copy()
        new = np.flatnonzero(np.isneginf(limit))
        if len(new) and len(vectors) >= k:
            limit[new] = np.partition(own[new] @ vectors[:4 * k].T, -k, axis=1)[:, -k]
        rotated, end = own @ turn, min(COLUMNS, size)
        allowed = np.maximum(0, (own * own).sum(1)[:, None] + lengths - 2 * limit[:, None])
        partial = ((rotated[:, :end] ** 2).sum(1)[:, None] + (turned[:, :end] ** 2).sum(1)
                   - 2 * rotated[:, :end] @ turned[:, :end].T)
        stay = _may_reach(partial, allowed, end, size)
        (row, at), partial, allowed = np.nonzero(stay), partial[stay], allowed[stay]
        for start in range(end, size, COLUMNS):
            end = min(start + COLUMNS, size)
            partial = partial + ((turned[at, start:end] - rotated[row, start:end]) ** 2).sum(1)
            stay = _may_reach(partial, allowed, end, size)
            row, at, partial, allowed = row[stay], at[stay], partial[stay], allowed[stay]
        exact = (vectors[at] * own[row]).sum(1)
        order = np.lexsort((at, -exact, row))
        row, at, exact = row[order], at[order], exact[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[best] + low, at[best], exact[best]))
    return tuple(map(np.concatenate, zip(*found)))


def _may_reach(partial: np.ndarray, allowed: np.ndarray, seen: int, size: int) -> np.ndarray:
    """Whether distances over the ``seen`` columns leave it likely that those over all are within ``allowed``."""
    slack = (1 + CAUTION / np.sqrt(seen)) ** 2 if seen < size else 1 + 1e-9
    return partial * (size / seen) <= allowed * slack + 1e-9


def _stored(frame: DataFrame, label: str) -> DataFrame:
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97,
                       id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest other rows.

    Rows where ``is_query`` holds are the queries. Nearness is the inner product in double precision,
    ties go to the smaller id, and fewer than ``k`` rows come back if there are no more. Null and zero
    vectors, and those with null or non-finite components or another length than most, take no part.
    Rows that are equal in all they give here count once; other columns don't matter, whatever their names.
    """
    spark = vectors.sparkSession
    values = F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), values.alias("vector"), is_query.alias("query"))
    usable = (F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
              & F.exists("vector", lambda x: x != 0))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & usable)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    rows = _stored(rows.where(F.size("vector") == sizes["size"]).distinct(), "vectors")

    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    members = (rows.select("vector", "vec_id").withColumn("place", F.row_number().over(by_vector))
               .where(F.col("place") <= k + 1))
    groups = _stored(members.groupBy("vector").agg(F.min("vec_id").alias("group"),
                                                   F.collect_list("vec_id").alias("members")), "vector-groups")
    asked = _stored(rows.where("query").select("vec_id", "vector").join(groups.select("vector", "group"), "vector")
                    .select(F.col("vec_id").alias("query_id"), F.col("group").alias("asked")), "queries")
    queries = groups.select("group", "vector").join(asked.select(F.col("asked").alias("group")).distinct(), "group")

    total = groups.count()
    sample = np.array(groups.orderBy(F.xxhash64("group")).limit(SAMPLE).select("vector").toArrow()["vector"].to_pylist())
    # Of a query's k nearest vectors, the sample holds its own share; farther ones would ask for more probes.
    lists = fit_lists(sample, max(1, min(4096, total // 500)), max(1, round(k * len(sample) / total)), recall)
    vector_blocks, query_blocks = (1 + total // (BLOCK * len(lists.centres)), 1 + asked.count() // BLOCK)

    def dealt(frame: DataFrame, count: int) -> DataFrame:
        """Rows with the lists of their ``count`` nearest centres; ``near`` is true for the nearest ones."""
        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    x = np.stack(batch["vector"].to_list())
                    first, near = lists.nearest(x, min(count, FIRST_LISTS)), lists.nearest(x, count)
                    yield batch.assign(list=list(near.astype(np.int32)), first=list(first.astype(np.int32)))

        rows = frame.select("group", "vector").mapInPandas(
            deal, "group long, vector array<double>, list array<int>, first array<int>")
        return rows.select("group", "vector", "first", F.explode("list").alias("list")).withColumn(
            "near", F.array_contains("first", F.col("list"))).drop("first")

    hashed = F.xxhash64("group")
    stock = (dealt(groups, 1).drop("near").withColumn("v", F.pmod(hashed, F.lit(vector_blocks)))
             .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<long>"))))
    wanted = (dealt(queries, lists.probes).withColumn("q", F.pmod(hashed, F.lit(query_blocks)))
              .withColumn("v", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1)).cast("array<long>"))))
    turn = rotation(sizes["size"])

    def compare(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return pd.DataFrame({"asked": [], "group": [], "score": []})
        block = block.sort_values("group")
        row, at, scores = scan(np.stack(queries["vector"].to_list()), queries["limit"].to_numpy(np.float64),
                               np.stack(block["vector"].to_list()), k + 1, turn)
        return pd.DataFrame({"asked": queries["group"].to_numpy()[row], "group": block["group"].to_numpy()[at],
                             "score": scores})

    def compared(queries: DataFrame) -> DataFrame:
        keys = ["list", "v", "q"]
        return queries.groupBy(*keys).cogroup(stock.groupBy(*keys)).applyInPandas(
            compare, "asked long, group long, score double")

    no_limit = F.lit(float("-inf"))
    near = _stored(compared(wanted.where("near").withColumn("limit", no_limit)), "near-lists")
    by_score = Window.partitionBy("asked").orderBy(F.desc("score"), "group")
    limits = (near.withColumn("place", F.row_number().over(by_score)).where(F.col("place") == k + 1)
              .select(F.col("asked").alias("group"), F.col("score").alias("limit")))
    hits = near.unionByName(compared(wanted.where("not near").join(limits, "group", "left")
                                     .withColumn("limit", F.coalesce("limit", no_limit))))
    best_groups = Window.partitionBy("asked").orderBy(F.desc("score"), "group")
    best_rows = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    best = (hits.withColumn("place", F.row_number().over(best_groups)).where(F.col("place") <= k + 1)
            .join(groups.select("group", "members"), "group")
            .select("asked", "score", F.explode("members").alias("vec_id"))
            .withColumn("place", F.row_number().over(best_rows)).where(F.col("place") <= k + 1).drop("place"))
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(_stored(best, "neighbours"), "asked").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
