"""One-pass estimates checked against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import data_dir
from threadline.operators import sketches
from threadline.plans import approx, index, posts


def test_frequent_items_bound_on_skewed_input(spark):
    # Made-up skewed column: item 0 holds a third of all rows, the rest is a
    # long tail of rarer items.
    n = 30_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 997 + 1)
        .cast("bigint").alias("item")).repartition(8)
    capacity = 50
    summary = sketches.frequent_items(df, "item", capacity)
    est = {r.item: r.est for r in summary.where(F.col("item").isNotNull()).collect()}
    rows = summary.where(F.col("item").isNull()).first().rows
    assert rows == n
    exact = {r.item: r["count"] for r in df.groupBy("item").count().collect()}
    bound = n / (capacity + 1)
    for item, true in exact.items():
        got = est.get(item, 0)
        assert got <= true
        assert true - got <= bound
    top = sketches.top_frequent(summary, 1).first()
    assert (top.rank, top.item) == (1, 0)


def test_approx_distinct_within_tolerance(spark):
    folder = data_dir("sf0.001")
    exact_terms = index.build_inverted_index(spark, folder).select("term").distinct().count()
    estimate = approx.approx_distinct_terms(spark, folder).first().estimated_terms
    assert abs(estimate - exact_terms) <= 0.05 * exact_terms
    owners = (posts.answers_per_user(spark, folder).count())
    est_users = approx.approx_distinct_answerers(spark, folder).first().estimated_users
    assert abs(est_users - owners) <= 0.05 * max(owners, 1)


def test_approx_top_terms_within_bound(spark):
    folder = data_dir("odd")
    stats = {r.term: r.total_tf for r in index.term_statistics(spark, folder).collect()}
    total = sum(stats.values())
    bound = total / (approx.TERM_CAPACITY + 1)
    got = approx.approx_top_terms(spark, folder).orderBy("rank").collect()
    assert len(got) == min(20, len(stats))
    for r in got:
        assert stats[r.term] - bound <= r.est_tf <= stats[r.term]
    kth_true = sorted(stats.values(), reverse=True)[len(got) - 1]
    assert min(stats[r.term] for r in got) >= kth_true - 2 * bound


def test_approx_heavy_answerers_has_every_heavy_user(spark):
    folder = data_dir("odd")
    counts = {r.owner_user_id: r.answers for r in posts.answers_per_user(spark, folder).collect()}
    total = sum(counts.values())
    got = {r.owner_user_id: r.est_answers
           for r in approx.approx_heavy_answerers(spark, folder).collect()}
    for user, n in counts.items():
        if n >= 0.01 * total:
            assert user in got
    for user, est in got.items():
        assert counts[user] >= 0.009 * total
        assert est <= counts[user]
