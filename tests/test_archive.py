"""Jobs over users, votes and comments, on a small archive made up for these tests."""

from __future__ import annotations

from threadline.plans import archive
from threadline.operators import archive as ops
from threadline.operators.posts import ingest_posts

LINES = "file STRING, line_no BIGINT, line STRING, load_no INT"


def _dump(spark, *records):
    rows = [("load1/a.xml", n, f"  <row {record} />", 1) for n, record in enumerate(records, start=1)]
    return spark.createDataFrame(rows, LINES)


def _archive(spark):
    return {
        "Posts": _dump(spark, 'Id="1" PostTypeId="1" OwnerUserId="7" AcceptedAnswerId="9"',
                       'Id="2" PostTypeId="2" ParentId="1" OwnerUserId="8"',
                       'Id="3" PostTypeId="2" ParentId="5" OwnerUserId="7"', 'Id="x" PostTypeId="1"'),
        "Users": _dump(spark, 'Id="7" Reputation="10" DisplayName="Ann"', 'Id="6" Reputation="1"'),
        "Votes": _dump(spark, 'Id="1" PostId="1" VoteTypeId="2"', 'Id="2" PostId="1" VoteTypeId="2"',
                       'Id="3" PostId="3" VoteTypeId="3"', 'Id="4" PostId="99" VoteTypeId="2"',
                       'Id="4" PostId="99" VoteTypeId="2"'),
        "Comments": _dump(spark, 'Id="1" PostId="2" UserId="5"', 'Id="2" PostId="98" UserId="7"',
                          'Id="3" PostId="1a" UserDisplayName="guest"'),
    }


def test_links_that_lead_nowhere(spark, workdir):
    report = archive.run_ingest_archive(spark, _archive(spark), f"{workdir}/archive").collect()
    assert {r.link: (r.records, r.links, r.dangling) for r in report} == {
        "Posts.ParentId": (3, 2, 1), "Posts.AcceptedAnswerId": (3, 1, 1), "Posts.OwnerUserId": (3, 3, 1),
        "Votes.PostId": (4, 4, 1), "Votes.UserId": (4, 0, 0),
        "Comments.PostId": (3, 2, 1), "Comments.UserId": (3, 2, 1)}
    rejected = spark.read.parquet(f"{workdir}/archive/rejected/posts").collect()
    assert [(r.file, r.line_no) for r in rejected] == [("load1/a.xml", 4)]


def test_empty_dumps_still_report_every_link(spark, workdir):
    empty = {name: lines.where("false") for name, lines in _archive(spark).items()}
    report = archive.run_ingest_archive(spark, empty, f"{workdir}/archive").collect()
    assert len(report) == 7 and all(tuple(r)[1:] == (0, 0, 0) for r in report)


def test_user_contributions(spark):
    typed = {name: ingest_posts(lines, ops.DUMP_COLUMNS[name]) for name, lines in _archive(spark).items()}
    rows = ops.user_contributions(typed["Users"], typed["Posts"], typed["Votes"], typed["Comments"]).collect()
    assert sorted(map(tuple, rows)) == [
        (5, None, None, 0, 0, 1, 0, 0), (6, None, 1, 0, 0, 0, 0, 0),
        (7, "Ann", 10, 1, 1, 1, 2, 1), (8, None, None, 0, 1, 0, 0, 0)]
