"""Jobs on an index folder and a stored table that already exist; their content is made up here."""

from __future__ import annotations

import math
import os

import pytest
from threadline.plans import table

LOG = "query_id BIGINT, query STRING, asked_at TIMESTAMP_NTZ"


def test_mean_after_each_load_goes_on_from_the_last(spark, workdir):
    cells = spark.createDataFrame([("1", "PostInfo", "AnswerCount", "4"), ("9", "PostInfo", "AnswerCount", "2.5")],
                                  "row_key STRING, family STRING, qualifier STRING, value STRING")
    table.ops.write_table(cells, f"{workdir}/store")
    lines = spark.createDataFrame(
        [("f", 1, '<row Id="1" PostTypeId="1" AnswerCount="6" />', 1), ("f", 2, '<row Id="2" PostTypeId="2" />', 1),
         ("g", 1, '<row Id="3" PostTypeId="1" AnswerCount="1" />', 2)],
        "file STRING, line_no BIGINT, line STRING, load_no INT")
    first = [(0, None, 1, 4.0), (1, 1, 1, 6.0)]
    for given, expected in ((lines.where("load_no = 1"), first), (lines, first + [(2, 2, 2, 3.5)]),
                            (lines.where("load_no = 2"), first + [(2, 2, 2, 3.5)])):
        got = table.run_mean_after_each_load(spark, f"{workdir}/store", given, f"{workdir}/out").collect()
        assert sorted(map(tuple, got), key=lambda r: r[0]) == expected
