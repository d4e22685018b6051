"""Jobs over all four dumps of the archive: posts, users, votes and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadline.operators import archive as ops
from threadline.operators.posts import STAT_COLUMNS, ingest_posts, rejected_post_lines
from threadline.session import scratch_path
from threadline.sources.tables import dump_lines


def _lines(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"Posts": dump_lines(spark, folder, "post_lines"), "Users": dump_lines(spark, folder, "user_lines"),
            "Votes": dump_lines(spark, folder, "vote_lines"), "Comments": dump_lines(spark, folder, "comment_lines")}


def run_ingest_archive(spark: SparkSession, dumps: dict[str, DataFrame], output_path: str) -> DataFrame:
    """Writes one typed table per dump below the new ``output_path``, one row
    per id, and the lines without a valid id below ``rejected``; returns the
    report of links that lead nowhere. ``dumps`` holds the lines by dump name."""
    tables = {}
    for name, lines in dumps.items():
        path = f"{output_path}/{name.lower()}"
        ingest_posts(lines, ops.DUMP_COLUMNS[name]).write.parquet(path)
        rejected_post_lines(lines).write.parquet(f"{output_path}/rejected/{name.lower()}")
        tables[name] = spark.read.parquet(path)
    return ops.link_report(tables)


def ingest_site_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All four dumps as typed tables, and their links that lead nowhere."""
    return run_ingest_archive(spark, _lines(spark, folder), scratch_path(spark, "archive"))


def user_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Reputation, posts, comments and received votes of every user."""
    lines = _lines(spark, folder)
    return ops.user_contributions(ingest_posts(lines["Users"], ops.USER_COLUMNS),
                                  ingest_posts(lines["Posts"], STAT_COLUMNS),
                                  ingest_posts(lines["Votes"], ops.VOTE_COLUMNS),
                                  ingest_posts(lines["Comments"], ops.COMMENT_COLUMNS))
