"""Nearest neighbours against a full comparison, and the stages of the corpus pipeline."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from threadline.llm.neighbours import nearest_neighbours


def test_neighbours_of_odd_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 24))
    x = np.repeat(centres, 60, axis=0) + .3 * rng.normal(size=(1800, 24))
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0] * 23 + [None], [float("inf")] * 24]
    rows += [(5000 + i, v) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).toPandas()
    assert set(got["query_id"]) == set(range(0, 1800, 20)) and (got.groupby("query_id").size() == 20).all()
    found = 0
    for query, own in got.sort_values("rank").groupby("query_id"):
        scores = x @ x[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(x)), -scores.round(9)))[:20]
        found += len(set(best) & set(own["vec_id"]))
        assert np.allclose(own["score"], x[own["vec_id"]] @ x[query])
    assert found / len(got) >= 0.9
    few = nearest_neighbours(vectors.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert nearest_neighbours(vectors.where("vec_id >= 5000"), F.lit(True)).count() == 0


def test_equally_near_vectors_and_repeated_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(0, [1.0, 0.0, 0.0, 0.0])] + [(i, [1.0, *map(float, rng.integers(-3, 4, 3))]) for i in range(1, 600)]
    vectors = spark.createDataFrame(rows + rows[:40], "vec_id long, embedding array<double>").selectExpr(
        "*", "1 as rank", "'x' as `group`", "'x' as vector", "'x' as score")
    got = nearest_neighbours(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    assert [r.vec_id for r in got] == list(range(1, 21)) and {r.score for r in got} == {1.0}


def test_pipeline_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(900_001, None, None, None, None), (900_002, "", "en", "s", 0)], docs.schema)
    docs = docs.unionByName(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert {900_001, 900_002} <= ids and len(ids) > 0.7 * docs.count(), name
        assert stage(spark, docs.where("false"), folder).count() == 0, name
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() > 100


def test_line_stage_keeps_a_column_named_like_its_count(spark):
    docs = spark.createDataFrame([(1, "a b", 3, 7), (2, "a b", 3, 8), (3, "a b\nc", 5, 9)],
                                 "doc_id long, text string, n_chars int, n_removed int")
    got = sorted(map(tuple, corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()))
    assert got == [(1, "a b", 3, 7), (3, "c", 1, 9)]
