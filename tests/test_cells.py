"""The column-family table: routing, merging, storing and filtering cells."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from threadline.operators import cells as ops
from threadline.plans import table
from threadline.sources.tables import post_cells, post_lines

CELLS = "row_key STRING, family STRING, qualifier STRING, value STRING"


def _cells(spark, rows):
    return spark.createDataFrame(rows, CELLS)


def test_family_routing(spark):
    df = spark.createDataFrame([("PostTypeId",), ("OwnerUserId",), ("Foo",), ("posttypeid",)],
                               "q STRING")
    got = {r.q: r.f for r in df.select("q", ops.family_of(F.col("q")).alias("f")).collect()}
    assert got == {"PostTypeId": "PostInfo", "OwnerUserId": "PostEditingInfo", "Foo": "Info",
                   "posttypeid": "Info"}


def test_merge_newest_wins_and_untouched_cells_stay(spark):
    base = _cells(spark, [("1", "PostInfo", "Score", "3"), ("1", "PostInfo", "Title", "a"),
                          ("2", "Info", "X", "old")])
    later = _cells(spark, [("1", "PostInfo", "Score", "4"), ("3", "Info", "X", "new")])
    merged = sorted(map(tuple, ops.merge_cells(base, later).collect()))
    assert merged == [("1", "PostInfo", "Score", "4"), ("1", "PostInfo", "Title", "a"),
                      ("2", "Info", "X", "old"), ("3", "Info", "X", "new")]
    again = sorted(map(tuple, ops.merge_cells(base, later, later).collect()))
    assert again == merged


def test_table_round_trip_keeps_every_cell(spark, workdir):
    cells = _cells(spark, [("10", "PostInfo", "Score", "1"), ("2", "PostEditingInfo",
                                                              "OwnerUserId", "7"),
                           ("2", "Info", "Odd Name", ""), ("x", "Info", "Y", "z")])
    path = f"{workdir}/table"
    ops.write_table(cells, path)
    stored = spark.read.parquet(path)
    assert [r.row_key for r in stored.collect()] == ["10", "2", "x"]
    back = ops.from_family_rows(ops.read_table(spark, path))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cells.collect()))
    row2 = stored.where("row_key = '2'").first()
    assert row2.PostInfo is None and row2.PostEditingInfo.OwnerUserId == "7"


def test_cell_filter_passes_rows_without_the_cell(spark, workdir):
    cells = _cells(spark, [("1", "PostInfo", "PostTypeId", "1"),
                           ("2", "PostInfo", "PostTypeId", "2"),
                           ("3", "Info", "Other", "v"),
                           ("4", "PostInfo", "PostTypeId", " 1")])
    assert sorted(r.row_key for r in ops.rows_matching(cells).collect()) == ["1", "3"]
    path = f"{workdir}/table"
    ops.write_table(cells, path)
    stored = ops.read_table(spark, path).where(ops.table_filter())
    assert sorted(r.row_key for r in stored.collect()) == ["1", "3"]


def test_merging_loads_one_by_one_equals_one_pass(spark, workdir):
    folder = data_dir("odd")
    lines = post_lines(spark, folder)
    loads = sorted(r.load_no for r in lines.select("load_no").distinct().collect())
    path = f"{workdir}/t1"
    table.bulk_load(spark, lines.where(F.col("load_no") == loads[0]), path)
    for n, load in enumerate(loads[1:], start=2):
        new = f"{workdir}/t{n}"
        table.merge_load(spark, path, lines.where(F.col("load_no") == load), new)
        path = new
    stepwise = table._stored_cells(spark, path).collect()
    one_pass = table.merge_post_loads(spark, folder).collect()
    assert sorted(map(tuple, stepwise)) == sorted(map(tuple, one_pass))


def test_open_cells_keep_their_family(spark, workdir):
    cells = _cells(spark, [("1", "PostInfo", "Unlisted", "a"), ("1", "Info", "Unlisted", "b"), ("1", "Info", "with/slash", "c"),
                           ("1", "PostEditingInfo", "x/y", "d"), ("1", "PostInfo", "Score", "5")])
    ops.write_table(cells, f"{workdir}/table")
    stored = ops.read_table(spark, f"{workdir}/table")
    assert sorted(map(tuple, ops.from_family_rows(stored).collect())) == sorted(map(tuple, cells.collect()))
    assert stored.where(ops.table_filter([("PostInfo", "Unlisted", "a")])).count() == 1
    assert stored.where(ops.table_filter([("PostInfo", "Unlisted", "b")])).count() == 0


def test_upsert_applies_loads_once_per_output(spark, workdir):
    folder = data_dir("odd")
    store = f"{workdir}/store"
    table.import_store(spark, post_cells(spark, folder), store)
    lines = post_lines(spark, folder)
    out = f"{workdir}/upsert"
    first = table.upsert_loads(spark, store, lines, out).collect()
    again = table.upsert_loads(spark, store, lines, out).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert table.current_table(spark, out).versions() == [1, 2]


def test_upsert_adds_later_loads_and_survives_a_stop(spark, workdir):
    folder = data_dir("odd")
    store = f"{workdir}/store"
    table.import_store(spark, post_cells(spark, folder), store)
    lines = post_lines(spark, folder)
    whole = table.upsert_loads(spark, store, lines, f"{workdir}/whole").collect()
    out = f"{workdir}/steps"
    os.makedirs(f"{out}/manifests/1/_temporary/0")  # what a stopped run leaves
    first = table.upsert_loads(spark, store, lines.where("load_no = 1"), out).collect()
    assert len(first) < len(whole)
    later = table.upsert_loads(spark, store, lines.where("load_no > 1"), out).collect()
    assert sorted(map(tuple, later)) == sorted(map(tuple, whole))
    late = f"{workdir}/late"
    table.upsert_loads(spark, store, lines.where("load_no = 2"), late)
    with pytest.raises(ValueError):
        table.upsert_loads(spark, store, lines.where("load_no = 1"), late)
    assert sorted(map(tuple, table.upsert_loads(spark, store, lines, late).collect())) == sorted(map(tuple, whole))


def test_a_load_rewrites_only_the_ranges_it_touches(spark, workdir):
    cells = _cells(spark, [(str(n), "PostInfo", "Score", "1") for n in range(1000, 2000)])
    ops.write_table(cells, f"{workdir}/store")
    lines = spark.createDataFrame([("f", 1, '<row Id="1500" Score="2" />', 1)],
                                  "file STRING, line_no BIGINT, line STRING, load_no INT")
    got = table.upsert_loads(spark, f"{workdir}/store", lines, f"{workdir}/out", rows_per_range=100).collect()
    assert [r.row_key for r in got if r.value == "2"] == ["1500"] and len(got) == 1000
    current = table.current_table(spark, f"{workdir}/out")
    before, after = ({r.path for r in current.ranges(version)} for version in (1, 2))
    assert len(before) == len(after) >= 8 and len(before - after) == 1
