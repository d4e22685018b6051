"""Tokenizing, term cleaning, posting lists and the index text formats."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from threadline.functions.text import clean_term, split_tokens
from threadline.operators import index as index_ops
from threadline.plans import index
from threadline.sources.tables import corpus_lines, stop_words


def test_split_and_clean_match_python(spark):
    texts = ["Map-Reduce  is\tgreat!\nDon't", "café bar\x0bbaz", "  ", "", None,
             "a\r\nb\fc", "123 4:5 -"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    rows = df.select("i", split_tokens(F.col("t")).alias("toks")).collect()
    got = {r.i: r.toks for r in rows}
    for i, t in enumerate(texts):
        want = None if t is None else [p for p in re.split(r"[ \t\n\r\f]+", t) if p]
        assert got[i] == want, t
    words = ["map-reduce", "don't", "café", "abc123", "--", "ÄB"]
    wdf = spark.createDataFrame([(w,) for w in words], "w STRING")
    cleaned = {r.w: r.c for r in wdf.select("w", clean_term(F.col("w")).alias("c")).collect()}
    assert cleaned == {w: re.sub(r"[^a-z0-9]", "", w) for w in words}


def test_stop_words_drop_before_cleaning(spark):
    # A made-up two-document corpus.
    docs = spark.createDataFrame([("d1", "The the, cat"), ("d2", "a-b AND and")],
                                 "doc STRING, line STRING")
    words = spark.createDataFrame([("the",), ("and",), ("ab",)], "word STRING")
    got = sorted(tuple(r) for r in index_ops.normalized_terms(docs, words).collect())
    assert got == [("d1", "cat"), ("d1", "the"), ("d2", "ab")]


def test_stop_words_are_exact_and_repeats_do_no_harm(spark):
    tokens = spark.createDataFrame([("d", "the"), ("d", "The"), ("d", "cat"), ("d", "of")], "doc STRING, token STRING")
    words = spark.createDataFrame([("the",), ("the",), ("of ",), (None,)], "word STRING")
    kept = index_ops.drop_stop_words(tokens, words)
    assert sorted(map(tuple, kept.collect())) == [("d", "The"), ("d", "cat"), ("d", "of")]


def test_posting_lists_match_brute_force(spark):
    folder = data_dir("odd")
    postings = index.build_inverted_index(spark, folder).collect()
    want = defaultdict(list)
    for r in postings:
        want[r.term].append((r.doc, r.tf))
    for term in want:
        want[term].sort(key=lambda p: (-p[1], p[0].encode("utf-8")))
    got = {r.term: [(p.doc, p.tf) for p in r.postings]
           for r in index.posting_lists(spark, folder).collect()}
    assert got == dict(want)


def test_index_text_round_trip(spark, workdir):
    folder = data_dir("odd")
    built = index_ops.build_index(corpus_lines(spark, folder), stop_words(spark, folder))
    path = f"{workdir}/index-text"
    index_ops.write_index_text(index_ops.index_text_lines(built), path)
    back = index_ops.read_index_text(spark, path)
    want = index_ops.exportable(built).select("shard", "term", "doc", "tf")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))


def test_term_count_round_trip(spark):
    # Made-up postings, one with a colon in the document name.
    built = spark.createDataFrame(
        [("cat", "a:b.txt", 3, "c"), ("dog", "d", 1, "d"), ("9lives", "x y", 2, "9")],
        "term STRING, doc STRING, tf BIGINT, shard STRING")
    back = index_ops.parse_term_counts(index_ops.term_count_lines(built)).collect()
    assert sorted(map(tuple, back)) == [("cat", "a:b.txt", 3), ("dog", "d", 1)]
    assert [r.doc for r in index_ops.left_out_documents(built).collect()] == ["x y"]


def test_exports_report_what_they_leave_out(spark, workdir):
    # Made-up names: a no-break space is white space too.
    lines = spark.createDataFrame([("a b.txt", 1, "cat"), ("c\u00a0d.txt", 1, "cat"), ("e.txt", 1, "cat")],
                                  "doc string, line_no int, line string")
    lines.write.parquet(f"{workdir}/in/corpus_lines.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{workdir}/in/stop_words.parquet")
    for number, export in enumerate((index.index_text_lines, index.export_term_counts)):
        got = export(spark, f"{workdir}/in", f"{workdir}/out{number}").collect()
        assert [r.line.strip() for r in got] == ["cat\te.txt:1"]
        left_out = spark.read.parquet(f"{workdir}/out{number}/_left_out").collect()
        assert sorted(r.doc for r in left_out) == ["a b.txt", "c\u00a0d.txt"]
