"""A log merged in tiers, against a plain dictionary that takes the same changes."""

from __future__ import annotations

import random

from pyspark.sql import types as T

from threadline.streaming.tiers import TieredLog

SCHEMA = T.StructType([T.StructField("term", T.StringType()), T.StructField("tf", T.LongType()), T.StructField("shard", T.StringType())])


def test_reads_open_few_segments_and_see_whole_batches(spark, workdir):
    log = TieredLog(spark, f"{workdir}/log", SCHEMA, ["term"], ["shard"], fan=3)
    assert log.read().count() == 0
    rng, want = random.Random(1), {}
    for batch in range(10):
        changes = {} if batch == 4 else {f"{rng.choice('ab1')}{rng.randrange(6)}": rng.randrange(99) for _ in range(5)}
        rows = spark.createDataFrame([(t, tf, t[0]) for t, tf in changes.items()], SCHEMA)
        if batch == 8:
            # A run that stopped before its mark was written: readers don't see it, and it is repeated.
            log._write(rows, batch, 1)
            assert {r.term: r.tf for r in log.read().collect()} == want
        log.append(rows, batch)
        want |= changes
    log.append(rows, 9)
    got = log.read().collect()
    assert {r.term: r.tf for r in got} == want and len(got) == len(want)
    assert all(r.shard == r.term[0] for r in got)
    assert log.segments(10) == [(0, 9), (9, 1)]
    assert log.segments(8) == [(0, 3), (3, 3), (6, 1), (7, 1)]
    assert max(len(log.segments(n)) for n in range(3 ** 7)) == 2 * 7
