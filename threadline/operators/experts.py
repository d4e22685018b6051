"""Who the experts are, from who answers whom.

Answering people who are themselves experts counts for more than answering many. The rank is the fixed
point of a random walk from askers to those who answered them: at each step it goes on with the chance
``damping``, else it starts anew anywhere. A walk that reaches someone who asks nothing starts anew too,
so all values differ from those of walks that simply end there by one factor. It is enough to add up the
ends of all walks, step by step, and to scale the sum to 1 at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from threadline.operators.joins import join_to_unique
from threadline.operators.posts import ANSWER, QUESTION
from threadline.session import scratch_path


def answer_links(posts: DataFrame) -> DataFrame:
    """A row ``asker, answerer`` for each answer to a question present whose owners are known and differ."""
    questions = (posts.where(F.col("post_type_id") == QUESTION)
                 .select(F.col("id").alias("parent_id"), F.col("owner_user_id").alias("asker")))
    answers = (posts.where((F.col("post_type_id") == ANSWER) & F.col("owner_user_id").isNotNull())
               .select("parent_id", F.col("owner_user_id").alias("answerer")))
    return (join_to_unique(answers, questions, "parent_id").select("asker", "answerer")
            .where("asker <> answerer"))


def _stored(frame: DataFrame, label: str) -> DataFrame:
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def rank_experts(links: DataFrame, damping: float = 0.85, accuracy: float = 2e-5) -> DataFrame:
    """Every user of ``links`` (``asker, answerer``): ``user_id, answers, expertise``.

    Several links between two users all count. ``expertise`` sums to 1, and each value is within about
    twice ``accuracy`` of the exact one, as a share of it. Steps stop when what later steps can add is
    bounded by that. Two bounds are tried. All walks together add at most ``damping / (1 - damping)`` times
    what the last step added. And if the last two steps added at most ``r`` times as much to every user as
    the two before, then so will all later ones. The second one is reached much sooner on large sites.

    Links are added up per pair of users first. Each step joins them to one row per user, so adaptive
    execution can split the links of someone who asks a lot.
    """
    pairs = _stored(links.groupBy("asker", "answerer").agg(F.count(F.lit(1)).alias("n")), "answer-pairs")
    asked = pairs.groupBy("asker").agg(F.sum("n").alias("asked"))
    shares = _stored(join_to_unique(pairs, asked, "asker")
                     .select("asker", "answerer", (damping * F.col("n") / F.col("asked")).alias("share")), "link-shares")
    ends = (pairs.select(F.col("answerer").alias("user_id"), "n")
            .unionByName(pairs.select(F.col("asker").alias("user_id"), F.lit(0).cast("long").alias("n"))))
    one, none = F.lit(1.0), F.lit(0.0)
    users = _stored(ends.groupBy("user_id").agg(F.sum("n").alias("answers"))
                    .select("user_id", "answers", one.alias("total"), none.alias("before"), one.alias("last")), "experts")
    while True:
        added = (shares.join(users.where("last > 0").select(F.col("user_id").alias("asker"), "last"), "asker")
                 .groupBy(F.col("answerer").alias("user_id")).agg(F.sum(F.col("share") * F.col("last")).alias("added")))
        new = F.coalesce("added", none)
        older, newer = F.col("before") + F.col("last"), F.col("last") + new
        step = users.join(added, "user_id", "left").select(
            "user_id", "answers", (F.col("total") + new).alias("total"), F.col("last").alias("before"), new.alias("last"),
            F.try_divide(newer, older).alias("growth"), (newer / (F.col("total") + new)).alias("part"))
        seen = Observation()
        users = _stored(step.observe(seen, F.max("growth").alias("growth"), F.max("part").alias("part"),
                                     F.sum("last").alias("added")).drop("growth", "part"), "experts")
        growth, part, rest = (seen.get[name] or 0.0 for name in ("growth", "part", "added"))
        if rest * damping / (1 - damping) <= accuracy or growth < 1 and part * growth / (1 - growth) <= accuracy:
            break
    everyone = users.agg(F.sum("total").alias("everyone"))
    return users.join(F.broadcast(everyone)).select("user_id", "answers",
                                                    (F.col("total") / F.col("everyone")).alias("expertise"))
