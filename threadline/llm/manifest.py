"""A Merkle manifest of a dataset: one hash that vouches for every row, and short proofs for single rows.

Rows are leaves of one tree per language, and the roots of these trees are leaves of a last tree. Up to
``WIDTH`` consecutive nodes have one parent, the hash of theirs. A level is built by joining the node in
slot 0 of each run with its siblings, whose places follow from its own; the joined row is the parent.
On the way down, every run receives what its nodes need to recompute the root: the siblings left and
right of the way up. Only runs carry these paths, an eighth of the rows at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm.order import numbered, stored

#: Nodes under one parent.
WIDTH = 8
#: Columns that a leaf covers, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_PATH = "array<struct<left:string,right:string>>"


def row_hash(*values: Column) -> Column:
    """Lowercase hex SHA-256 of the values, each written as ``-`` if null, else as its UTF-8 byte count,
    a colon and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _around(hashes: Column, slot: Column) -> Column:
    """The digests before and after ``slot`` of a run, each joined to one text."""
    return F.struct(F.array_join(F.slice(hashes, 1, slot), "").alias("left"),
                    F.array_join(F.slice(hashes, slot + 2, WIDTH), "").alias("right"))


def _runs(nodes: DataFrame) -> DataFrame:
    """The runs of a level that still has several nodes: ``tree, place, group_rows, hashes``.

    ``nodes`` holds ``tree, position, group_rows, hash``. Slot-zero rows are joined with the rows one to
    seven places further on.
    """
    slot = F.col("position") % WIDTH
    runs = nodes.where((slot == 0) & (F.col("group_rows") > 1)).withColumnRenamed("hash", "hash_0")
    for offset in range(1, WIDTH):
        sibling = nodes.where(slot == offset).select("tree", (F.col("position") - offset).alias("position"),
                                                     F.col("hash").alias(f"hash_{offset}"))
        runs = runs.join(sibling, ["tree", "position"], "left")
    return runs.select("tree", F.floor(F.col("position") / WIDTH).alias("place"),
                       F.ceil(F.col("group_rows") / WIDTH).alias("group_rows"),
                       F.array_compact(F.array(*[f"hash_{i}" for i in range(WIDTH)])).alias("hashes"))


def build_trees(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Every level of the trees over ``leaves`` (``tree, position, group_rows, hash``).

    Returns the roots (``tree, hash``) and the stored runs of each level, leaves first. A tree with one
    leaf has that leaf as its root.
    """
    most = leaves.agg(F.max("group_rows")).first()[0] or 0
    levels, roots = [], leaves.where("group_rows = 1").select("tree", "hash")
    nodes = leaves
    while most > 1:
        runs = stored(_runs(nodes), "manifest-level")
        levels.append(runs)
        nodes = runs.select("tree", F.col("place").alias("position"), "group_rows",
                            F.sha2(F.array_join("hashes", ""), 256).alias("hash"))
        roots = roots.unionByName(nodes.where("group_rows = 1").select("tree", "hash"))
        most = math.ceil(most / WIDTH)
    return roots, levels


def paths_down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """What the nodes below each run of the lowest level need to find the root.

    ``above`` has a row per tree with ``path``, the siblings from its root on, and any other columns, which
    are handed down. The result has ``tree, place, hashes`` and these columns. ``levels`` must not be empty.
    """
    below, others = None, [c for c in above.columns if c not in ("tree", "path")]
    for runs in reversed(levels):
        top = runs.where("group_rows = 1").join(above, "tree")
        if below is not None:
            own = _around(F.col("upper"), F.col("place") % WIDTH)
            inner = (runs.where("group_rows > 1").withColumn("_above", F.floor(F.col("place") / WIDTH))
                     .join(below.withColumnsRenamed({"place": "_above", "hashes": "upper"}), ["tree", "_above"])
                     .withColumn("path", F.concat(F.array(own), F.col("path"))))
            top = top.select("tree", "place", "hashes", "path", *others).unionByName(
                inner.select("tree", "place", "hashes", "path", *others))
        below = stored(top.select("tree", "place", "hashes", "path", *others), "manifest-paths")
    return below


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings on the way up."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def dataset_manifest(docs: DataFrame, tampered: Column | None = None) -> DataFrame:
    """A leaf, its place in the trees and its proof for every document.

    ``docs`` holds the columns of a leaf; others are ignored. ``tampered`` is an altered text to check
    against the manifest of the original rows. Returns ``doc_id, leaf, subroot, root, path, claimed`` where
    ``claimed`` is the leaf of the altered row (``leaf`` if nothing is altered); see :func:`folded`.

    Leaves are ordered by ``doc_id``, rows without one first; rows with the same id are ordered by their
    hashes, so the order of the input doesn't matter. Null is a language of its own, before all others.
    An empty table gives no rows.
    """
    columns = [F.col(c) for c in LEAF_COLUMNS]
    claimed = row_hash(*columns[:-1], F.col("text") if tampered is None else tampered)
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    hashed = stored(docs.select("doc_id", tree.alias("tree"), row_hash(*columns).alias("hash"),
                                claimed.alias("claimed")), "manifest-leaves")
    leaves = stored(numbered(hashed, "tree", [F.col("doc_id"), F.col("hash"), F.col("claimed")], "manifest-order"),
                    "manifest-places")
    roots, levels = build_trees(leaves.select("tree", "position", "group_rows", "hash"))
    subroots = stored(roots, "manifest-subroots")
    last = stored(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash"),
                           "tree", [F.col("name")], "manifest-summit"), "manifest-summit-places")
    summit, upper = build_trees(last.select("tree", "position", "group_rows", "hash"))
    start = summit.select("tree", F.col("hash").alias("root"), F.array().cast(_NO_PATH).alias("path"))
    ways = _with_paths(last, upper, start).select(F.col("name").alias("tree"), F.col("hash").alias("subroot"),
                                                  "root", "path")
    return (_with_paths(leaves, levels, stored(ways, "manifest-ways"))
            .select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", "path", "claimed"))


def _with_paths(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with the columns of ``above`` and each leaf's whole ``path``."""
    alone = leaves.where("group_rows = 1").join(above, "tree")
    if not levels:
        return alone
    slot = F.col("position") % WIDTH
    return (leaves.where("group_rows > 1").withColumn("place", F.floor(F.col("position") / WIDTH))
            .join(paths_down(levels, above), ["tree", "place"])
            .withColumn("path", F.concat(F.array(_around(F.col("hashes"), slot)), F.col("path")))
            .drop("place", "hashes").unionByName(alone))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, and which of them still match it after a third of them was altered.

    Where the CRC-32 of the id is divisible by 3, the capitals A to Z of the text become small letters.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(*LEAF_COLUMNS)
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0,
                     F.translate("text", _UPPER, _LOWER)).otherwise(F.col("text"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return (dataset_manifest(docs, altered)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    folded(F.col("claimed"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
