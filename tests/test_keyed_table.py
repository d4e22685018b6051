"""A table kept current by merges: only touched ranges are rewritten, and a stopped merge can be repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadline.sources.keyed_table import KeyedTable

SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.LongType())])


def _table(spark, root):
    return KeyedTable(spark, root, SCHEMA, ["key"], rows_per_range=50)


def _rows(spark, values):
    return spark.createDataFrame([(str(k), v) for k, v in values.items()], SCHEMA)


def test_merges_rewrite_only_touched_ranges(spark, workdir):
    table, want = _table(spark, f"{workdir}/t"), {}
    assert table.read().count() == 0 and table.applied() == set() and table.lookup(["1"]).count() == 0
    for number, changes in enumerate([{i: i for i in range(400)}, {7: -7, 70: -70}, {f"7{i}": 1 for i in range(900, 999)},
                                      {"": 5, "é": 6}, {}], start=1):
        before = table.ranges()
        assert table.merge(_rows(spark, changes), range(number)) == number
        want |= {str(k): v for k, v in changes.items()}
        assert dict(map(tuple, table.read().collect())) == want
        after = table.ranges()
        assert sum(r.rows for r in after) == len(want) and after[0].first is None
        assert max(r.rows for r in after) <= 150
        if number == 2:
            kept = {r.path for r in before} & {r.path for r in after}
            assert len(before) == len(after) >= 4 and len(before) - len(kept) <= 2
    assert table.applied() == {0, 1, 2, 3, 4} and table.versions() == [1, 2, 3, 4, 5]
    assert table.read(1).agg(F.sum("value")).first()[0] == sum(range(400))
    found = table.lookup(["70", "é", "nothing"])
    assert sorted(map(tuple, found.collect())) == [("70", -70), ("é", 6)]
    assert len(found.inputFiles()) < len(table.read().inputFiles())


def test_a_stopped_merge_can_be_repeated(spark, workdir, monkeypatch):
    table = _table(spark, f"{workdir}/t")
    table.merge(_rows(spark, {1: 1, 2: 2}), [1])

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        write = KeyedTable._write
        patched.setattr(KeyedTable, "_write", lambda *args: (write(*args), stop()))
        with pytest.raises(RuntimeError):
            table.merge(_rows(spark, {2: 20, 3: 30}), [1, 2])
    assert table.applied() == {1} and dict(map(tuple, table.read().collect())) == {"1": 1, "2": 2}
    table.merge(_rows(spark, {2: 20, 3: 30}), [1, 2])
    assert table.applied() == {1, 2} and dict(map(tuple, table.read().collect())) == {"1": 1, "2": 20, "3": 30}


def test_numbers_as_keys(spark, workdir):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("part", T.StringType()), T.StructField("n", T.IntegerType())])
    table = KeyedTable(spark, f"{workdir}/t", schema, ["id", "part"], rows_per_range=20)
    table.merge(spark.createDataFrame([(i, p, 0) for i in range(-50, 50) for p in "ab"], schema), [])
    table.merge(spark.createDataFrame([(-50, "a", 1), (49, "b", 1), (50, "a", 1)], schema), [])
    assert table.read().count() == 201 and table.read().where("n = 1").count() == 3
    assert [r.first for r in table.ranges()[1:]] == sorted(r.first for r in table.ranges()[1:])
