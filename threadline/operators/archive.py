"""Users, votes and comments of the archive, and how they hang together with posts.

The other dumps have the same lines as the post dump, so they are merged by id
and typed by the same functions; only their columns differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.functions.attributes import parse_creation_date, trimmed_bigint, trimmed_int
from threadline.operators.posts import ANSWER, POST_COLUMNS, QUESTION

USER_COLUMNS = [("reputation", "Reputation", trimmed_int),
                ("creation_date", "CreationDate", parse_creation_date),
                ("display_name", "DisplayName", None)]
VOTE_COLUMNS = [("post_id", "PostId", trimmed_bigint), ("vote_type_id", "VoteTypeId", trimmed_int),
                ("user_id", "UserId", trimmed_bigint),
                ("creation_date", "CreationDate", parse_creation_date)]
COMMENT_COLUMNS = [("post_id", "PostId", trimmed_bigint), ("score", "Score", trimmed_int),
                   ("user_id", "UserId", trimmed_bigint),
                   ("creation_date", "CreationDate", parse_creation_date), ("text", "Text", None)]

DUMP_COLUMNS = {"Posts": POST_COLUMNS, "Users": USER_COLUMNS, "Votes": VOTE_COLUMNS,
                "Comments": COMMENT_COLUMNS}

UP_VOTE, DOWN_VOTE = 2, 3

# Each link as (dump, attribute, column, dump linked to).
LINKS = [("Posts", "ParentId", "parent_id", "Posts"),
         ("Posts", "AcceptedAnswerId", "accepted_answer_id", "Posts"),
         ("Votes", "PostId", "post_id", "Posts"),
         ("Comments", "PostId", "post_id", "Posts"),
         ("Posts", "OwnerUserId", "owner_user_id", "Users"),
         ("Votes", "UserId", "user_id", "Users"),
         ("Comments", "UserId", "user_id", "Users")]


def link_report(tables: dict[str, DataFrame]) -> DataFrame:
    """How many links between the typed tables lead nowhere: ``link, records,
    links, dangling``, one row per entry of :data:`LINKS`. Links are counted
    per value before they meet the ids, so a popular target is one row."""
    totals, missing = None, None
    for dump, attribute, column, target in LINKS:
        name = F.lit(f"{dump}.{attribute}").alias("link")
        total = tables[dump].agg(F.count(F.lit(1)).alias("records"), F.count(column).alias("links"))
        total = total.select(name, "records", "links")
        values = (tables[dump].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id"))
                  .agg(F.count(F.lit(1)).alias("n")))
        lost = values.join(tables[target].select("id"), "id", "left_anti").select(name, "n")
        totals = total if totals is None else totals.unionByName(total)
        missing = lost if missing is None else missing.unionByName(lost)
    dangling = missing.groupBy("link").agg(F.sum("n").alias("dangling"))
    return (totals.join(dangling, "link", "left")
            .select("link", "records", "links", F.coalesce("dangling", F.lit(0).cast("bigint")).alias("dangling")))


def user_contributions(users: DataFrame, posts: DataFrame, votes: DataFrame, comments: DataFrame) -> DataFrame:
    """What each user gave and got: ``user_id, display_name, reputation,
    questions, answers, comments, up_votes, down_votes``.

    Everyone with a user record, a post or a comment has a row; counts are
    never NULL. Votes are counted per post first, then credited to its owner.
    """
    def count(test: str) -> Column:
        return F.count(F.when(F.expr(test), 1))

    received = votes.groupBy(F.col("post_id").alias("id")).agg(
        count(f"vote_type_id = {UP_VOTE}").alias("up_votes"),
        count(f"vote_type_id = {DOWN_VOTE}").alias("down_votes"))
    written = posts.select("id", "post_type_id", F.col("owner_user_id").alias("user_id")).where("user_id is not null")
    parts = [
        written.join(received, "id", "left").groupBy("user_id").agg(
            count(f"post_type_id = {QUESTION}").alias("questions"),
            count(f"post_type_id = {ANSWER}").alias("answers"),
            F.sum("up_votes").alias("up_votes"), F.sum("down_votes").alias("down_votes")),
        comments.where("user_id is not null").groupBy("user_id").agg(F.count(F.lit(1)).alias("comments")),
        users.select(F.col("id").alias("user_id"), "display_name", "reputation"),
    ]
    every = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    counts = ["questions", "answers", "comments", "up_votes", "down_votes"]
    return every.groupBy("user_id").agg(
        F.max("display_name").alias("display_name"), F.max("reputation").alias("reputation"),
        *[F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c) for c in counts])
