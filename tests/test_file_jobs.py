"""Jobs that read dump and corpus text files written by the test."""

from __future__ import annotations

import os


from compare import diff
from threadline.operators import index as index_ops
from threadline.operators import posts as post_ops
from threadline.plans import index, posts, table

# Made-up dump: two loads; load 2 changes a score and delivers a new answer.
DUMP = {
    "load1/Posts 1+2%.xml": [
        '<?xml version="1.0" encoding="utf-8"?>',
        "<posts>",
        '  <row Id="1" PostTypeId="1" AcceptedAnswerId="2" AnswerCount="2" Score="5" />',
        '  <row Id="2" PostTypeId="2" ParentId="1" Score="3" OwnerUserId="10" />',
        '  <row Id="x" PostTypeId="2" />',
        "</posts>",
    ],
    "load2/Posts.xml": [
        '  <row Id="2" PostTypeId="2" ParentId="1" Score="4" OwnerUserId="10" />',
        '  <row Id="3" PostTypeId="2" ParentId="1" Score="-1" OwnerUserId="11" />',
        '  <row Id="4" PostTypeId="1" AnswerCount="0" Score="1"',
    ],
}


def _write(root: str, files: dict[str, list[str]]) -> None:
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")


def _dump_lines(spark, root=""):
    rows = [(f"{root}{rel}", n, line, int(rel[4])) for rel, lines in DUMP.items()
            for n, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file STRING, line_no BIGINT, line STRING, load_no INT")


def test_statistics_of_parts_of_a_dump(spark, workdir):
    _write(f"{workdir}/dump", DUMP)
    parts = ["*", "load1", "load2/Posts.xml", "load9", "load1"]
    got = {r.pattern: tuple(r)[1:] for r in posts.run_statistics_by_path(spark, f"{workdir}/dump", parts).collect()}
    assert got == {"*": (2, 4, 1.0, 4.0, -1.0, 2), "load1": (1, 2, 2.0, 3.0, None, 1),
                   "load2/Posts.xml": (1, 3, 0.0, None, 1.5, 2), "load9": (0, 0, None, None, None, 0)}


def test_file_ingest_and_statistics(spark, workdir):
    _write(f"{workdir}/dump", DUMP)
    dump = f"{workdir}/dump"
    ingested = posts.run_ingest(spark, dump, f"{workdir}/ingest")
    assert not diff(ingested.collect(), post_ops.ingest_posts(_dump_lines(spark)).collect())
    by_id = {r.id: r for r in ingested.collect()}
    assert sorted(by_id) == [1, 2, 3, 4]
    assert by_id[2].score == 4
    rejected = spark.read.parquet(f"{workdir}/ingest/rejected").collect()
    assert [(r.file, r.line_no) for r in rejected] == [(f"{dump}/load1/Posts 1+2%.xml", 5)]

    avg = posts.run_avg_answers(spark, dump, f"{workdir}/avg").collect()
    assert [(r.metric, r.value) for r in avg] == [("Average_no_of_answers", 1.0)]
    per_user = posts.run_answers_per_user(spark, dump, f"{workdir}/users").collect()
    assert [tuple(r) for r in per_user] == [(10, 1), (11, 1)]
    scores = dict(posts.run_avg_score(spark, dump, f"{workdir}/score").collect())
    assert sorted(scores.values()) == [-1.0, 4.0]


def test_file_bulk_load(spark, workdir):
    _write(f"{workdir}/dump", DUMP)
    cells = table.run_bulk_load(spark, f"{workdir}/dump", f"{workdir}/table").collect()
    keys = sorted({r.row_key for r in cells})
    assert keys == ["1", "2"]
    score = [r.value for r in cells if r.row_key == "2" and r.qualifier == "Score"]
    assert score == ["3"]


def test_bulk_load_of_a_folder_without_loads(spark, workdir):
    _write(f"{workdir}/dump", {"Posts.xml": ['  <row Id="7" PostTypeId="1" Score="5" />']})
    cells = table.run_bulk_load(spark, f"{workdir}/dump", f"{workdir}/table").collect()
    assert {(r.row_key, r.qualifier, r.value) for r in cells} >= {("7", "Score", "5"), ("7", "PostTypeId", "1")}


def test_file_index_equals_table_index(spark, workdir):
    # Made-up corpus: two files share a base name and so form one document.
    _write(f"{workdir}/corpus", {"a/doc1.txt": ["The cat sat.", "cat-like"],
                                 "b/doc1.txt": ["CAT"], "doc2.txt": ["a dog, the dog"]})
    words = spark.createDataFrame([("the",), ("a",)], "word STRING")
    built = index.run_build_index(spark, f"{workdir}/corpus", words, f"{workdir}/index")
    got = sorted((r.term, r.doc, r.tf) for r in built.collect())
    assert got == [("cat", "doc1.txt", 2), ("catlike", "doc1.txt", 1), ("dog", "doc2.txt", 2),
                   ("sat", "doc1.txt", 1)]
    assert {r.shard for r in built.collect()} == {"c", "d", "s"}
    lines = spark.createDataFrame([("doc1.txt", "The cat sat."), ("doc1.txt", "cat-like"),
                                   ("doc1.txt", "CAT"), ("doc2.txt", "a dog, the dog")],
                                  "doc STRING, line STRING")
    same = index_ops.build_index(lines, words).select("term", "doc", "tf")
    assert sorted(map(tuple, same.collect())) == got
