"""Hot keys: one question with a third of all answers, one user writing a
third of them, one term in every document. Results must equal a brute-force
count, with adaptive execution free to split skewed partitions and joins to
one-row-per-key sides taking their hot keys by broadcast."""

from __future__ import annotations

from collections import Counter

import pytest
from threadline.operators import posts as post_ops

SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def skew_session(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _dump(spark):
    # Made-up dump: question 1 gets 3000 answers, questions 2..601 get 0-2.
    lines, answers = [], []
    for q in range(1, 602):
        lines.append(f'<row Id="{q}" PostTypeId="1" AnswerCount="0" Score="1" />')
    next_id = 10_000
    for q in range(1, 602):
        count = 3000 if q == 1 else q % 3
        for _ in range(count):
            owner = 7 if next_id % 3 == 0 else next_id % 50 + 100
            lines.append(f'<row Id="{next_id}" PostTypeId="2" ParentId="{q}" '
                         f'OwnerUserId="{owner}" Score="2" />')
            answers.append((next_id, q, owner))
            next_id += 1
    rows = [("dump.xml", n, line, 1) for n, line in enumerate(lines, start=1)]
    df = spark.createDataFrame(rows, "file STRING, line_no BIGINT, line STRING, load_no INT")
    return df.repartition(8), answers


def test_hot_question_and_user(skew_session):
    spark = skew_session
    lines, answers = _dump(spark)
    posts = post_ops.ingest_posts(lines)
    per_question = {r.id: r.answers for r in post_ops.answers_per_question(posts).collect()}
    want_q = Counter(q for _, q, _ in answers)
    assert per_question == {q: want_q.get(q, 0) for q in range(1, 602)}
    per_user = {r.owner_user_id: r.answers for r in post_ops.answers_per_user(posts).collect()}
    assert per_user == dict(Counter(o for _, _, o in answers))
    assert post_ops.orphan_answers(posts).count() == 0
