"""Streaming jobs restarted between arrivals equal their batch versions."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import data_dir, diff
from threadline.operators import cells as cell_ops
from threadline.operators import posts as post_ops
from threadline.sources.tables import post_lines, search_queries
from threadline.streaming import jobs


def _land_and_run(spark, rows, split, order, schema, run, root):
    """Lands ``rows`` in two arrivals split by ``split`` and runs the job after
    each; the second run restarts from the first run's checkpoint."""
    output = f"{root}/out"
    for n, part in ((1, rows.where(split)), (2, rows.where(~split))):
        part.repartition(3).sortWithinPartitions(*order).write.parquet(f"{root}/in/a{n}")
        run(jobs.read_stream(spark, f"{root}/in/*", schema, files_per_batch=1), output)
    return output


def test_stream_ingest_equals_batch(spark, workdir):
    lines = post_lines(spark, data_dir("odd"), spread_scan=False)
    out = _land_and_run(spark, lines, F.col("load_no") == 1, ["load_no", "file", "line_no"],
                        jobs.LINE_SCHEMA, jobs.ingest_posts, workdir)
    got = jobs.current_posts(spark, out).collect()
    want = post_ops.ingest_posts(lines).collect()
    assert not diff(got, want), diff(got, want)
    rejected = spark.read.parquet(f"{out}/rejected").collect()
    want_rejected = post_ops.rejected_post_lines(lines).collect()
    assert not diff(rejected, want_rejected)


def test_stream_answers_per_user_equals_batch(spark, workdir):
    lines = post_lines(spark, data_dir("odd"), spread_scan=False)
    out = _land_and_run(spark, lines, F.col("load_no") == 1, ["load_no", "file", "line_no"],
                        jobs.LINE_SCHEMA, jobs.answers_per_user, workdir)
    got = jobs.current_answers_per_user(spark, out).collect()
    want = post_ops.answers_per_user(post_ops.ingest_posts(lines)).collect()
    assert not diff(got, want), diff(got, want)


def _made_up_answers(spark, root):
    """Two files of made-up lines: the second moves answer 1 to another user and takes the owner of answer 2."""
    files = [["1\" OwnerUserId=\"7", "2\" OwnerUserId=\"7", "3\" OwnerUserId=\"8"], ["1\" OwnerUserId=\"8", "2\" OwnerUserId=\""]]
    for load, posts in enumerate(files, 1):
        rows = [("Posts.xml", n, f'<row Id="{post}" PostTypeId="2" />', load) for n, post in enumerate(posts)]
        spark.createDataFrame(rows, jobs.LINE_SCHEMA).coalesce(1).write.parquet(f"{root}/in/a{load}")
    return jobs.read_stream(spark, f"{root}/in/*", jobs.LINE_SCHEMA, files_per_batch=1)


def test_answer_counts_survive_a_stop_between_merge_and_log(spark, workdir, monkeypatch):
    stream, write = _made_up_answers(spark, workdir), jobs.write_batch

    def stopped(rows, root, batch_id, **options):
        if batch_id == 1:
            raise RuntimeError("stopped for the test")
        write(rows, root, batch_id, **options)

    monkeypatch.setattr(jobs, "write_batch", stopped)
    with pytest.raises(StreamingQueryException):
        jobs.answers_per_user(stream, f"{workdir}/out")
    monkeypatch.setattr(jobs, "write_batch", write)
    jobs.answers_per_user(stream, f"{workdir}/out")
    assert [tuple(r) for r in jobs.current_answers_per_user(spark, f"{workdir}/out").collect()] == [(8, 2)]
    assert not os.path.exists(f"{workdir}/out/_checkpoints/answers/state")


def test_cells_and_postings_are_merged_without_a_state_store(spark, workdir):
    jobs.merge_loads(_made_up_answers(spark, workdir), f"{workdir}/out")
    owners = jobs.current_cells(spark, f"{workdir}/out").where("qualifier = 'OwnerUserId'")
    assert {r.row_key: r.value for r in owners.collect()} == {"1": "8", "2": "", "3": "8"}
    for n, line in enumerate(["owl cat owl", "the owl"]):
        spark.createDataFrame([("d", n, line)], jobs.CORPUS_SCHEMA).coalesce(1).write.parquet(f"{workdir}/corpus/a{n}")
    words = spark.createDataFrame([("the",)], "word STRING")
    corpus = jobs.read_stream(spark, f"{workdir}/corpus/*", jobs.CORPUS_SCHEMA, files_per_batch=1)
    jobs.build_index(corpus, words, f"{workdir}/out")
    assert {(r.shard, r.term, r.tf) for r in jobs.current_index(spark, f"{workdir}/out").collect()} == {("o", "owl", 3), ("c", "cat", 1)}
    assert not any(os.path.exists(f"{workdir}/out/_checkpoints/{name}/state") for name in ("cells", "postings"))


def test_stream_merge_equals_batch(spark, workdir):
    lines = post_lines(spark, data_dir("odd"), spread_scan=False)
    out = _land_and_run(spark, lines, F.col("load_no") <= 2, ["load_no", "file", "line_no"],
                        jobs.LINE_SCHEMA, jobs.merge_loads, workdir)
    got = jobs.current_cells(spark, out).collect()
    want = cell_ops.load_cells(lines).collect()
    assert not diff(got, want), diff(got, want)


def test_running_stream_picks_up_new_files(spark, workdir):
    lines = post_lines(spark, data_dir("sf0.001"), spread_scan=False)
    order = ["load_no", "file", "line_no"]
    lines.where(F.col("load_no") == 1).sortWithinPartitions(*order).write.parquet(
        f"{workdir}/in/a1")
    stream = jobs.read_stream(spark, f"{workdir}/in/*", jobs.LINE_SCHEMA)
    queries = jobs.ingest_posts(stream, f"{workdir}/out", available_now=False,
                                interval="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
        lines.where(F.col("load_no") != 1).sortWithinPartitions(*order).write.parquet(
            f"{workdir}/in/a2")
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    got = jobs.current_posts(spark, f"{workdir}/out").collect()
    want = post_ops.ingest_posts(lines).collect()
    assert not diff(got, want), diff(got, want)
