"""Post dump jobs: ingest, dump checks and Q&A statistics.

Each ``name(spark, folder)`` function reads the ``post_lines`` table of a
folder of Parquet tables and returns the result as a DataFrame. The
``run_*`` functions are the file-based jobs: they read post dump text files,
write their output to a new path, and return the written result read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.operators import experts
from threadline.operators import posts as ops
from threadline.session import checkpoint_root, scratch_path
from threadline.sources.tables import post_lines
from threadline.sources.text import number_lines, read_dump_in_order, read_kv, write_kv, write_lines


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.ingest_posts(post_lines(spark, folder))


def shared_posts(posts: DataFrame) -> DataFrame:
    """``posts`` materialized once under the session's shared checkpoint
    folder. Statistics that read posts in several branches (self-joins) use
    it: the branches prune different columns, so Spark would otherwise run
    the whole ingest, the parse of every line included, once per branch."""
    checkpoint_root(posts.sparkSession)
    return posts.checkpoint()


def _stat_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric and date columns of the typed posts, ingested once."""
    return shared_posts(ops.ingest_posts(post_lines(spark, folder), ops.STAT_COLUMNS))


def ingest_post_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Typed posts, one row per id, newest attribute values winning."""
    return _posts(spark, folder)


def parse_post_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute maps of the post lines, values kept as written."""
    return ops.parse_post_attributes(post_lines(spark, folder))


def quarantine_bad_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Untrustworthy ``<row`` lines with every reason, written with their text
    to a quarantine location: ``file, line_no, reason``."""
    flagged = ops.quarantine_reasons(post_lines(spark, folder))
    path = scratch_path(spark, "quarantine")
    flagged.write.parquet(path)
    return spark.read.parquet(path).select("file", "line_no", "reason")


def repeated_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines delivered more than once word for word."""
    return ops.repeated_post_lines(post_lines(spark, folder))


def post_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """First delivering load and last changing line of every post."""
    return ops.post_provenance(post_lines(spark, folder))


def load_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts each later load changed, per attribute."""
    return ops.load_change_counts(post_lines(spark, folder))


def posts_of_type(spark: SparkSession, folder: str, type_id: int = ops.QUESTION) -> DataFrame:
    """Posts of one type, questions by default."""
    return ops.posts_of_type(_posts(spark, folder), type_id)


def accepted_answer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that some question names as accepted."""
    return ops.accepted_answer_ids(_posts(spark, folder))


def accepted_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers named as accepted by some question."""
    return ops.accepted_answers(_stat_posts(spark, folder))


def unaccepted_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers no question names as accepted."""
    return ops.unaccepted_answers(_stat_posts(spark, folder))


def avg_answers_per_question(spark: SparkSession, folder: str) -> DataFrame:
    """Mean declared answer count of questions."""
    return ops.avg_answers_per_question(_posts(spark, folder))


def avg_score_by_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score of accepted and of other answers."""
    return ops.avg_score_by_acceptance(_stat_posts(spark, folder))


def answers_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Answers per user, ascending by user id."""
    return ops.answers_per_user(_posts(spark, folder))


def answers_per_question(spark: SparkSession, folder: str) -> DataFrame:
    """Answers present per question."""
    return ops.answers_per_question(_stat_posts(spark, folder))


def answer_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Questions whose declared answer count disagrees with the dump."""
    return ops.answer_count_mismatch(_stat_posts(spark, folder))


def orphan_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers pointing to no question."""
    return ops.orphan_answers(_stat_posts(spark, folder))


def dangling_accepted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted ids that are not answers of their own question."""
    return ops.dangling_accepted_ids(_stat_posts(spark, folder))


def user_acceptance_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Answers, accepted answers and acceptance share per user."""
    return ops.user_acceptance_rates(_stat_posts(spark, folder))


def top_answerers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten users with the most answers."""
    return ops.top_answerers(_posts(spark, folder))


def post_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per post type of the merged dump."""
    return ops.post_type_counts(_posts(spark, folder))


def questions_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Questions, accepted share and mean score per tag."""
    return ops.questions_per_tag(_posts(spark, folder))


def answer_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from each question to its first and to its accepted answer."""
    return ops.answer_latency(_stat_posts(spark, folder))


def user_activity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Questions and answers per user and calendar month."""
    return ops.user_activity_by_month(_posts(spark, folder))


def rank_experts(spark: SparkSession, folder: str) -> DataFrame:
    """Users by who they answered: ``user_id, answers, expertise``."""
    return experts.rank_experts(experts.answer_links(_stat_posts(spark, folder)))


# File-based jobs -----------------------------------------------------------

def run_ingest(spark: SparkSession, dump_path: str, output_path: str) -> DataFrame:
    """Ingests every load of the dump files at ``dump_path``, a folder, a file or a pattern.

    Writes the typed posts table to ``<output_path>/posts`` and the lines that
    hold ``<row`` but no valid Id, with file and line number, to
    ``<output_path>/rejected``; returns the written posts table.
    """
    lines = read_dump_in_order(spark, dump_path)
    ops.ingest_posts(lines).write.parquet(f"{output_path}/posts")
    number_lines(ops.rejected_post_lines(lines), dump_path).write.parquet(f"{output_path}/rejected")
    return spark.read.parquet(f"{output_path}/posts")


def _metric_lines(spark: SparkSession, path: str) -> DataFrame:
    kv = read_kv(spark, path)
    return kv.select(F.col("key").alias("metric"), F.col("value").cast("double").alias("value"))


def run_avg_answers(spark: SparkSession, dump_path: str, output_path: str) -> DataFrame:
    """Writes ``Average_no_of_answers<TAB>mean`` for the dump files below
    ``dump_path`` to ``output_path`` (which must not exist); returns it."""
    result = ops.avg_answers_per_question(ops.ingest_posts(read_dump_in_order(spark, dump_path)))
    write_kv(result.coalesce(1), "metric", "value", output_path)
    return _metric_lines(spark, output_path)


def run_avg_score(spark: SparkSession, dump_path: str, output_path: str) -> DataFrame:
    """Writes the mean score of accepted and of other answers as
    ``metric<TAB>value`` lines to ``output_path``; returns them."""
    posts = shared_posts(ops.ingest_posts(read_dump_in_order(spark, dump_path), ops.STAT_COLUMNS))
    result = ops.avg_score_by_acceptance(posts)
    write_kv(result.coalesce(1), "metric", "value", output_path)
    return _metric_lines(spark, output_path)


def run_answers_per_user(spark: SparkSession, dump_path: str, output_path: str) -> DataFrame:
    """Writes ``user<TAB>count`` lines in ascending user order to
    ``output_path``; returns them, ordered."""
    result = ops.answers_per_user(ops.ingest_posts(read_dump_in_order(spark, dump_path)))
    write_kv(result, "owner_user_id", "answers", output_path)
    kv = read_kv(spark, output_path)
    return (kv.select(F.col("key").cast("bigint").alias("owner_user_id"),
                      F.col("value").cast("bigint").alias("answers"))
            .orderBy("owner_user_id"))


def _path_statistics(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    lines = read_dump_in_order(spark, f"{root}/{pattern}")
    posts = shared_posts(ops.ingest_posts(lines, ops.STAT_COLUMNS))
    counts = {"files": lines.select("file").distinct(), "posts": posts, "answering_users": ops.user_answer_counts(posts)}
    parts = [frame.agg(F.count(F.lit(1)).cast("double").alias("value")).select(F.lit(name).alias("metric"), "value")
             for name, frame in counts.items()]
    parts += [ops.avg_answers_per_question(posts), ops.avg_score_by_acceptance(posts)]
    every = reduce(DataFrame.unionByName, parts)

    def value(metric: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col("value")))

    return every.agg(
        value("files").cast("bigint").alias("files"), value("posts").cast("bigint").alias("posts"),
        value(ops.AVG_ANSWERS_LABEL).alias("avg_answers"), value(ops.ACCEPTED_LABEL).alias("accepted_score"),
        value(ops.UNACCEPTED_LABEL).alias("unaccepted_score"),
        value("answering_users").cast("bigint").alias("answering_users")).select(F.lit(pattern).alias("pattern"), "*")


def run_statistics_by_path(spark: SparkSession, root: str, patterns: list[str]) -> DataFrame:
    """The post statistics of several parts of the dump files below ``root``, one row per distinct pattern:
    ``pattern, files, posts, avg_answers, accepted_score, unaccepted_score, answering_users``.

    A pattern names folders, with all files below them, or files. ``*`` and ``?`` stand for characters other
    than ``/``, ``[2-4]`` for one of a range and ``{1,3}`` for either text. Each part is ingested alone, as if
    the rest of the dump didn't exist. Means without values are null, and a pattern that selects nothing
    has counts of 0.
    """
    return reduce(DataFrame.unionByName, [_path_statistics(spark, root, p) for p in dict.fromkeys(patterns)])


def write_metric_lines(result: DataFrame, path: str) -> None:
    """Writes a ``metric, value`` result as ``metric<TAB>value`` lines."""
    write_lines(result.coalesce(1),
                F.concat_ws("\t", F.col("metric"), F.col("value").cast("string")), path)
