"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from threadline.operators import cells as cell_ops
from threadline.operators import index as index_ops
from threadline.operators import posts as post_ops
from threadline.plans import table
from threadline.sources.tables import post_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [post_ops.ingest_posts, post_ops.parse_post_attributes,
                                 post_ops.quarantine_reasons, cell_ops.dump_cells,
                                 post_ops.load_change_counts, post_ops.post_provenance])
def test_each_line_is_scanned_once(spark, job):
    """Names and values are extracted once each; no filter repeats the scan."""
    lines = post_lines(spark, data_dir("sf0.001"))
    plan = _plan(job(lines))
    assert plan.count("regexp_extract_all(") == 2, plan


def test_family_filter_reaches_parquet(spark):
    path = table._import_store(spark, data_dir("sf0.001"))
    scan = (cell_ops.read_table(spark, path, ["PostInfo"]).where(cell_ops.table_filter())
            .select(F.col("PostInfo")["AnswerCount"]))
    plan = _plan(scan)
    assert "PushedFilters: [Or(IsNull(PostInfo.PostTypeId),EqualTo(PostInfo.PostTypeId,1))]" in plan
    assert "ReadSchema: struct<PostInfo:struct<PostTypeId:string,AnswerCount:string>>" in plan


@pytest.mark.parametrize("parse", [index_ops.parse_index_text, index_ops.index_entries])
def test_index_lines_are_not_repeated_for_each_entry(spark, parse):
    """A line as long as a common term's list is not carried along with, nor split again for, every entry."""
    lines = spark.createDataFrame([("t", "the\ta:2 b:1 ")], "shard STRING, line STRING")
    carried = re.search(r"Generate explode\(.*\), \[(.*?)\], false", _plan(parse(lines))).group(1)
    assert "term#" in carried and "line#" not in carried


def test_posting_counts_combine_map_side(spark):
    docs = spark.createDataFrame([("d", "a b a")], "doc STRING, line STRING")
    words = spark.createDataFrame([("the",)], "word STRING")
    plan = _plan(index_ops.build_index(docs, words))
    assert "partial_count" in plan


def test_merged_rows_are_shuffled_once(spark):
    """Cells are merged and put together to rows where they were dealt by row key."""
    table_rows = spark.createDataFrame([], cell_ops.table_schema())
    layer = spark.createDataFrame([("1", "PostInfo", "Score", "2")], cell_ops.CELL_COLUMNS)
    merged = cell_ops.merge_into_rows(table_rows, layer)
    assert _plan(merged).count("Exchange hashpartitioning") == 1
    assert [(r.row_key, r.PostInfo.Score) for r in merged.collect()] == [("1", "2")]
