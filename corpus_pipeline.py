"""Turns a folder of documents into packed training sequences.

Each stage takes the documents that the one before it kept, decides with one operator and
hands on what is left. Between stages the documents are written as Parquet and read again,
so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.llm import classifiers, decontamination, lines, packing, setjoin
from threadline.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the folder's labels doesn't call toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    labelled = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").join(labels, "doc_id")
    score = classifiers.score_column(classifiers.fit_toxicity(labelled), F.col("text"))
    return docs.where(score < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one holds; those with nothing else left are gone."""
    count = max(docs.columns, key=len) + "_removed"  # longer than any name that the documents have
    kept = lines.remove_repeated_lines(docs, count=count).where((F.col(count) == 0) | (F.col("text") != "")).drop(count)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    copies = setjoin.similar_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    items = decontamination.with_answers(spark.read.parquet(f"{folder}/benchmark.parquet"))
    found = decontamination.find_contamination(docs, items).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the documents in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of the folder; the result of the last one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
