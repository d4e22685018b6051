"""One-pass approximate statistics of the archive and the corpus.

Distinct counts use HyperLogLog++ at 1% relative standard deviation, far
inside a 5% tolerance. Frequent items use merged Misra-Gries summaries whose
capacity fixes the count error: capacity ``k`` under-counts by at most
``N / (k + 1)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.operators import index as index_ops
from threadline.operators import posts as post_ops
from threadline.operators import sketches
from threadline.plans.posts import _posts
from threadline.sources.tables import corpus_lines, stop_words

# Counters per summary: under-counts stay below N / 5001, i.e. 0.02% of N.
TERM_CAPACITY = 5000
# Counters per summary for users: errors stay below A / 2001 (0.05% of A).
USER_CAPACITY = 2000
# Share of all answers that makes a heavy answerer.
HEAVY_SHARE = 0.01


def _terms(spark: SparkSession, folder: str) -> DataFrame:
    return index_ops.normalized_terms(corpus_lines(spark, folder), stop_words(spark, folder))


def _owners(spark: SparkSession, folder: str) -> DataFrame:
    return (_posts(spark, folder)
            .where((F.col("post_type_id") == post_ops.ANSWER) & F.col("owner_user_id").isNotNull())
            .select("owner_user_id"))


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct index terms: ``estimated_terms``."""
    return sketches.approx_distinct(_terms(spark, folder), "term", "estimated_terms")


def approx_distinct_answerers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct answering users: ``estimated_users``."""
    return sketches.approx_distinct(_owners(spark, folder), "owner_user_id", "estimated_users")


def approx_top_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent terms by a one-pass summary:
    ``rank, term, est_tf``."""
    summary = sketches.frequent_items(_terms(spark, folder), "term", TERM_CAPACITY)
    return (sketches.top_frequent(summary, k)
            .select("rank", F.col("item").alias("term"), F.col("est").cast("double").alias("est_tf")))


def approx_heavy_answerers(spark: SparkSession, folder: str) -> DataFrame:
    """Users with at least 1% of all answers: ``owner_user_id, est_answers``.

    Reporting estimates from 0.95% up keeps every user at 1% or more (the
    estimate is at most 0.05% low) and no user below 0.9% (it is never high).
    """
    summary = sketches.frequent_items(_owners(spark, folder), "owner_user_id", USER_CAPACITY)
    threshold = HEAVY_SHARE - 1.0 / (USER_CAPACITY + 1)
    heavy = sketches.heavy_hitters(summary, threshold)
    return heavy.select(F.col("item").alias("owner_user_id"),
                        F.col("est").cast("double").alias("est_answers"))
