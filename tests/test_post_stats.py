"""Question statistics on small made-up typed posts."""

from __future__ import annotations

import datetime as dt

from threadline.operators import posts as post_ops

SCHEMA = ("id BIGINT, post_type_id INT, parent_id BIGINT, accepted_answer_id BIGINT, "
          "score INT, creation_date TIMESTAMP_NTZ, tags STRING")


def _posts(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [
        (1, 1, None, 11, 4, t, "&lt;spark&gt;&lt;sql&gt;&lt;spark&gt;"),
        (2, 1, None, None, None, None, "<sql><>"),
        (3, 1, None, 99, 2, t, None),
        (11, 2, 1, None, 1, t + dt.timedelta(seconds=90), None),
        (12, 2, 1, None, 0, t + dt.timedelta(seconds=30.5), None),
        (13, 2, 2, None, 0, t, None),
        (14, 2, None, None, 0, t, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_questions_per_tag(spark):
    got = {r.tag: (r.questions, r.with_accepted, r.mean_score)
           for r in post_ops.questions_per_tag(_posts(spark)).collect()}
    assert got == {"spark": (1, 1, 4.0), "sql": (2, 1, 4.0)}


def test_answer_latency(spark):
    got = {r.id: (r.answers, r.first_answer_seconds, r.accepted_answer_seconds)
           for r in post_ops.answer_latency(_posts(spark)).collect()}
    assert got == {1: (2, 30.5, 90.0), 2: (1, None, None), 3: (0, None, None)}


def test_user_activity_by_month(spark):
    t = dt.datetime(2020, 1, 31, 23, 59)
    rows = [(1, 1, 7, t), (2, 2, 7, t), (3, 2, 7, t + dt.timedelta(minutes=2)),
            (4, 2, None, t), (5, 2, 8, None), (6, 3, 7, t)]
    posts = spark.createDataFrame(
        rows, "id BIGINT, post_type_id INT, owner_user_id BIGINT, creation_date TIMESTAMP_NTZ")
    got = sorted(tuple(r) for r in post_ops.user_activity_by_month(posts).collect())
    assert got == [(7, dt.date(2020, 1, 1), 1, 1), (7, dt.date(2020, 2, 1), 0, 1)]
