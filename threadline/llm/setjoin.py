"""Groups documents whose sets of word shingles are similar.

Candidates come from PartEnum signatures. Two sets with a Jaccard similarity of at least the
threshold have sizes in the same or in neighbouring size bands, and differ in at most ``k``
shingles. Each band deals all shingles into ``k + 1`` parts by hash, so at least one part is the
same in both sets; the content of each part is a signature. Small sets use several deals, since
their common part may be empty. Of a large set's parts only the first 48 serve: a pair at the
threshold agrees in a third of them, and misses all with a probability below one in 10^8.

Documents with equal sets count as one node. In each group of nodes with a common signature all are
compared with one of them. Groups that this does not join into one component are compared in full,
by a small sketch first, so that no link is lost. Nodes whose sketches agree are put together in clusters.
A cluster's full sets are then compared in one place, which passes on who is linked, not every link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm.components import connected_components
from threadline.llm.kept import release
from threadline.llm.words import KeyFilter, mix, window_hashes, word_hashes
from threadline.session import scratch_path

SHINGLE_WORDS = 5
#: Similarity from which two sets link, in hundredths.
SIMILARITY = 75
#: Signatures of a set in one band.
PARTS = 48
#: Values of a sketch, and the share of equal ones below which a pair can't reach the threshold:
#: at a similarity of 0.75, about one pair in 10^6 falls below.
SKETCH = 256
SKETCH_SHARE = 0.62
#: Sets with at most this many shingles together are judged by a bound that no pair at the threshold fails.
SMALL_SETS = 400
#: Nodes of a group compared with each other at once, by sketch and in full.
BLOCK = 2000
FULL_BLOCK = 1000
#: Shingles of the sets compared with each other at once.
BLOCK_SHINGLES = 2_000_000


def shingles(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; of all words if there are fewer."""
    words = text.encode().lower().split()
    return np.unique(window_hashes(word_hashes(words), min(width, len(words)))) if words else np.zeros(0, np.uint64)


def band_edges(similarity: int = SIMILARITY) -> list[int]:
    """The largest set size of each band; similar sets are at most one band apart."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, edges[-1] * 100 // similarity))
    return edges


_EDGES = np.array(band_edges())


def signatures(own: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """The signatures of a set: its parts in its own band's deal and in the next band's."""
    found = []
    band = int(np.searchsorted(_EDGES, len(own)))
    for deal in (band, band + 1):
        differing = int(2 * _EDGES[deal]) * (100 - similarity) // (100 + similarity)
        parts = differing + 1
        for turn in range(max(1, PARTS // parts) if parts > 1 else 1):
            dealt = mix(own + np.uint64((deal << 8) + turn + 1))
            part = dealt % np.uint64(parts)
            used = part < PARTS
            sums = np.zeros(min(parts, PARTS), np.uint64)
            np.add.at(sums, part[used].astype(np.intp), mix(dealt[used]))
            there = np.flatnonzero(sums)
            found.append(mix(sums[there] + np.uint64(deal << 20 | turn << 10) + there.astype(np.uint64)))
    return np.unique(np.concatenate(found))


def sketch(own: np.ndarray) -> np.ndarray:
    """For each of 256 equal ranges of hashes the smallest hash there, cut to a byte; 0 for an empty range."""
    scrambled = np.sort(mix(own ^ np.uint64(0x5BD1E995)))
    ranges = np.arange(SKETCH, dtype=np.uint64)
    at = np.searchsorted(scrambled, ranges << np.uint64(56))
    smallest = scrambled[np.minimum(at, len(scrambled) - 1)]
    there = (at < len(scrambled)) & (smallest >> np.uint64(56) == ranges)
    return np.where(there, np.maximum(smallest.astype(np.uint8), 1), 0).astype(np.uint8)


def _described(docs: DataFrame) -> DataFrame:
    """Per document: set size, node (a hash of its set; null if empty), signatures and sketch."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release()
        for batch in batches:
            for first in range(0, len(batch), 1000):
                rows = []
                for doc_id, text in batch.iloc[first:first + 1000][["doc_id", "text"]].itertuples(index=False):
                    own = shingles(text)
                    if len(own):
                        node = mix(mix(own).sum(keepdims=True)).view(np.int64)[0]
                        rows.append((doc_id, len(own), node, signatures(own).view(np.int64), sketch(own).tobytes()))
                    else:
                        rows.append((doc_id, 0, None, np.zeros(0, np.int64), b""))
                out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "node", "signatures", "sketch"])
                yield out.astype({"node": "Int64"})

    return docs.mapInPandas(
        describe, "doc_id long, n_shingles long, node long, signatures array<long>, sketch binary")


def _stored(frame: DataFrame, label: str) -> DataFrame:
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _shared_signatures(described: DataFrame) -> DataFrame:
    """``signature`` and ``node`` where at least two nodes have the signature."""
    def exploded(kept: KeyFilter | None) -> DataFrame:
        def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            release()
            for batch in batches:
                if len(batch):
                    keys = np.concatenate(batch["signatures"].tolist())
                    nodes = np.repeat(batch["node"].to_numpy(np.int64), batch["signatures"].str.len())
                    use = slice(None) if kept is None else kept.holds(keys.view(np.uint64))
                    yield pd.DataFrame({"signature": keys[use], "node": nodes[use]})

        return (described.where("node is not null").select("node", "signatures")
                .mapInPandas(explode, "signature long, node long"))

    shared = (exploded(None).groupBy("signature").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select("signature"))
    return exploded(KeyFilter.of(shared, "signature")).distinct()


def _alike(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs whose sketches agree enough to be worth a full comparison."""
    def agreeing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release()
        for batch in batches:
            if len(batch):
                x, y = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(-1, SKETCH) for c in ("x", "y"))
                yield batch.loc[_near(x, y, (batch["m"] + batch["n"]).to_numpy()), ["a", "b"]]

    both = (pairs.join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("x"), F.col("n_shingles").alias("m")), "a")
            .join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("y"), F.col("n_shingles").alias("n")), "b"))
    return both.select("a", "b", "x", "y", "m", "n").mapInPandas(agreeing, "a long, b long")


def _near(x: np.ndarray, y: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets with these sketches, and ``sizes`` shingles together, may reach the threshold.

    Each shingle that only one set has changes one range at most, which bounds the ranges that differ.
    """
    differing = (x != y).sum(-1)
    filled = ((x | y) > 0).sum(-1)
    small = (sizes <= SMALL_SETS) & (differing * (100 + SIMILARITY) <= sizes * (100 - SIMILARITY))
    return small | (filled - differing >= SKETCH_SHARE * filled)


def _full_sets(nodes: DataFrame, docs: DataFrame, described: DataFrame) -> DataFrame:
    """``node`` and ``own``, its shingles, for each of the distinct ``nodes``."""
    holders = _stored(described.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "holders")
    needed = KeyFilter.of(holders.select(F.xxhash64("doc_id").alias("key")), "key")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release()
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.iloc[first:first + 1000]
                yield pd.DataFrame({"doc_id": part["doc_id"],
                                    "own": [shingles(text).view(np.int64) for text in part["text"]]})

    chosen = docs.withColumn("key", F.xxhash64("doc_id")).where(needed.test("key")).select("doc_id", "text")
    return _stored(chosen.mapInPandas(sets, "doc_id long, own array<long>").join(holders, "doc_id")
                   .select("node", "own"), "shingle-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, described: DataFrame, similarity: int) -> DataFrame:
    """The pairs of nodes whose full sets reach the similarity."""
    pairs = _stored(pairs, "candidate-pairs")
    wanted = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    full = _full_sets(wanted, docs, described)
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(full.select(F.col("node").alias("a"), F.col("own").alias("x")), "a")
            .join(full.select(F.col("node").alias("b"), F.col("own").alias("y")), "b")
            .withColumn("common", common)
            .where(100 * F.col("common") >= similarity * (F.size("x") + F.size("y") - F.col("common")))
            .select("a", "b"))


def _each_group(rows: DataFrame, key: str, groups: DataFrame, compared: Callable[[pd.DataFrame], pd.DataFrame],
                schema: str) -> DataFrame:
    """What ``compared`` makes of the rows of each of the ``groups`` (``key`` and its number of ``blocks``).

    A group is cut into blocks of nodes, and each pair of blocks is compared on its own, wherever Spark puts it.
    """
    dealt = (rows.join(groups, key)
             .withColumn("own_block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("group", F.xxhash64(key, F.least("own_block", "other_block"), F.greatest("own_block", "other_block")))
             .drop(key, "blocks", "own_block", "other_block"))

    def by_group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release()
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            keys = batch["group"].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if waiting and waiting[0]["group"].iat[0] != keys[start]:
                    yield compared(pd.concat(waiting))
                    waiting = []
                waiting.append(batch.iloc[start:end])
        if waiting:
            yield compared(pd.concat(waiting))

    return dealt.repartition("group").sortWithinPartitions("group").mapInPandas(by_group, schema)


def first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first one that it is linked with, directly or through others."""
    first = np.full(len(linked), -1)
    for i in range(len(linked)):
        new = np.array([i]) if first[i] < 0 else np.zeros(0, np.intp)
        while len(new):
            first[new] = i
            new = np.flatnonzero(linked[new].any(0) & (first < 0))
    return first


def similar_sets(sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """For each two of the sets, whether they reach the similarity."""
    n, sizes = len(sets), np.array([len(own) for own in sets])
    _, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of several sets can be common ones. Each gets a column.
    several = times > 1
    row, column = np.repeat(np.arange(n), sizes)[several[at]], (np.cumsum(several) - 1)[at[several[at]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.int64)
    for start in range(0, int(several.sum()), 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        holds = np.zeros((n, min(4096, int(several.sum()) - start)), np.float32)
        holds[row[part], column[part] - start] = 1
        common += (holds @ holds.T).astype(np.int64)
    np.fill_diagonal(common, sizes)
    return 100 * common >= similarity * (sizes[:, None] + sizes - common)


def _unsettled_clusters(shared: DataFrame, components: DataFrame, sketches: DataFrame) -> DataFrame:
    """Nodes that may be linked with one of another component: ``cluster, node, component, n_shingles``.

    Two nodes with a signature in common and sketches that agree are in the same cluster, at least in one.
    A node comes once for a cluster, however many others of it are near. Groups of two were compared already.
    """
    placed = (shared.join(components, "node", "left")
              .select("signature", "node", F.coalesce("component", "node").alias("component")))
    groups = (placed.groupBy("signature")
              .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
              .where("n > 2 and low < high")
              .select("signature", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))

    def clustered(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node")
        component, sizes = group["component"].to_numpy(np.int64), group["n_shingles"].to_numpy(np.int64)
        x = np.frombuffer(b"".join(group["sketch"]), np.uint8).reshape(-1, SKETCH)
        near = np.zeros((len(x), len(x)), bool)
        for i in range(len(x) - 1):
            other = sizes[i + 1:]
            fits = 100 * np.minimum(other, sizes[i]) >= SIMILARITY * np.maximum(other, sizes[i])
            rest = np.flatnonzero(fits & (component[i + 1:] != component[i])) + i + 1
            if len(rest):
                near[i, rest] = _near(x[i], x[rest], sizes[i] + sizes[rest])
        used = np.flatnonzero(near.any(0) | near.any(1))
        near = near[np.ix_(used, used)]
        found = group[["node", "component", "n_shingles"]].iloc[used]
        return found.assign(cluster=found["node"].to_numpy()[first_reached(near | near.T)])

    return _each_group(placed.join(sketches, "node"), "signature", groups, clustered,
                       "cluster long, node long, component long, n_shingles long").distinct()


def _linked_in_clusters(clusters: DataFrame, docs: DataFrame, described: DataFrame, similarity: int) -> DataFrame:
    """Pairs of nodes that links between full sets of a cluster and common components connect: at most one
    for each node."""
    clusters = _stored(clusters, "clusters")
    full = _full_sets(clusters.select("node").distinct(), docs, described)
    blocks = F.ceil(F.greatest(F.count("*") / FULL_BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    groups = clusters.groupBy("cluster").agg(blocks.alias("blocks"))

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        nodes, component = group["node"].to_numpy(np.int64), group["component"].to_numpy(np.int64)
        first = first_reached(similar_sets(group["own"].tolist(), similarity) | (component[:, None] == component))
        new = component[first] != component
        return pd.DataFrame({"a": nodes[first[new]], "b": nodes[new]})

    return _each_group(clusters.drop("n_shingles").join(full, "node"), "cluster", groups, linked, "a long, b long")


def similar_groups(docs: DataFrame, similarity: int = SIMILARITY, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id among the documents it is linked with.

    Documents link when their sets of distinct five-word shingles (lower-cased A-Z) have at least
    ``similarity`` hundredths in common; links reach on. A text with fewer words is one shingle.
    Null texts and texts without words are linked with nothing; rows without an id are left out. ``doc_id`` must be unique.
    """
    narrow = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    described = _stored(_described(narrow), "shingled")
    shared = _stored(_shared_signatures(described), "shared-signatures")
    sketches = (described.select("node", "sketch", "n_shingles").join(shared.select("node").distinct(), "node")
                .dropDuplicates(["node"]))
    sketches = _stored(sketches, "sketches")

    centres = shared.groupBy("signature").agg(F.min("node").alias("a"))
    spokes = (shared.join(centres, "signature").where("a < node").select("a", F.col("node").alias("b")).distinct())
    links = _stored(_confirmed(_alike(spokes, sketches), narrow, described, similarity), "links")
    components = _stored(connected_components(links), "components")
    rest = _linked_in_clusters(_unsettled_clusters(shared, components, sketches), narrow, described, similarity)
    more = _stored(rest, "links")
    if not more.isEmpty():
        components = _stored(connected_components(links.unionByName(more)), "components")

    placed = _stored(described.select("doc_id", "n_shingles", "node").join(components, "node", "left")
                     .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component")), "placed")
    firsts = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    return (placed.join(firsts, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
