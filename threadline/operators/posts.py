"""Post dump ingest and Q&A statistics.

Input is a frame of dump lines ``file, line_no, line, load_no`` (from the
Parquet table or from text files). A line is a post when its ``Id`` attribute
is a valid BIGINT. Lines with the same id merge attribute by attribute: each
attribute takes its value from the latest line carrying it, ordered by
``load_no``, then ``file``, then ``line_no``. The merge is one ``groupBy(id)``
whose ``max_by`` aggregates combine map-side, so re-delivered posts, repeated
lines and a hot id all reduce before the shuffle, and the result does not
depend on line order, file boundaries or parallelism.

Every statistic below is expressed on the typed posts frame with joins and
aggregates that Catalyst plans. The only forced broadcast is in
:func:`~threadline.operators.joins.join_to_unique`: the partner rows of at
most ``1 / share`` hot keys, one row each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions.attributes import (
    attribute,
    attribute_map,
    attribute_names,
    attribute_values,
    parse_creation_date,
    strict_bigint,
    trimmed_bigint,
    trimmed_int,
)
from threadline.operators.joins import join_to_unique

QUESTION = 1
ANSWER = 2

AVG_ANSWERS_LABEL = "Average_no_of_answers"
ACCEPTED_LABEL = "AcceptedScore_avg"
UNACCEPTED_LABEL = "UnacceptedScore_avg"

# Typed post columns: (column, dump attribute, parser of the raw text).
POST_COLUMNS: list[tuple[str, str, Callable[[Column], Column] | None]] = [
    ("post_type_id", "PostTypeId", trimmed_int),
    ("parent_id", "ParentId", trimmed_bigint),
    ("accepted_answer_id", "AcceptedAnswerId", trimmed_bigint),
    ("score", "Score", trimmed_int),
    ("answer_count", "AnswerCount", trimmed_int),
    ("owner_user_id", "OwnerUserId", trimmed_bigint),
    ("creation_date", "CreationDate", parse_creation_date),
    ("title", "Title", None),
    ("tags", "Tags", None),
    ("body", "Body", None),
]

# The typed columns statistics use: everything but the long text columns.
STAT_COLUMNS = [c for c in POST_COLUMNS if c[0] not in ("title", "tags", "body")]

# Attributes that must hold integers; quarantine flags malformed values.
INT_ATTRIBUTES = ["PostTypeId", "Score", "AnswerCount", "CommentCount", "FavoriteCount",
                  "ViewCount"]
BIGINT_ATTRIBUTES = ["ParentId", "AcceptedAnswerId", "OwnerUserId", "LastEditorUserId"]


def line_order() -> Column:
    """Position of a line in delivery order: load, then file, then line."""
    return F.struct("load_no", "file", "line_no")


def with_attributes(lines: DataFrame) -> DataFrame:
    """Adds the parallel arrays ``names`` and ``vals`` of the line's complete
    attributes. The line is scanned once here; lookups use the arrays."""
    return (lines.withColumn("names", attribute_names(F.col("line")))
            .withColumn("vals", attribute_values(F.col("line"))))


def attr(name: str) -> Column:
    """The first value of attribute ``name`` on a line with attribute arrays."""
    return attribute(F.col("names"), F.col("vals"), name)


def parse_post_attributes(lines: DataFrame) -> DataFrame:
    """Attribute maps of the lines that are posts (they have ``Id`` or
    ``PostTypeId``): ``file, line_no, load_no, attrs``. Declarations, root
    tags, blanks and comments give no row; exact repeated lines give one row
    each. Each line yields its row through a zero-or-one-row ``inline``
    instead of a filter, which the optimizer would move into the scan, where
    the attribute scan would run again."""
    parsed = with_attributes(lines)
    names = F.col("names")
    is_post = F.array_contains(names, "Id") | F.array_contains(names, "PostTypeId")
    row = F.struct(attribute_map(names, F.col("vals")).alias("attrs"))
    return parsed.select("file", "line_no", "load_no", F.inline(F.when(is_post, F.array(row))))


def lines_with_id(lines: DataFrame) -> DataFrame:
    """Every line with its attributes: ``id, row_key, file, line_no, load_no,
    names, vals``. ``row_key`` is the ``Id`` text as written and ``id`` its
    BIGINT value, NULL when the line is not a post.

    Jobs drop the NULL ids inside their aggregate (:func:`group_posts`) or
    generator (:func:`first_attributes`) rather than by a row filter first:
    the optimizer would move such a filter below this projection, into the
    scan, and the attribute scan of every line would then run twice.
    """
    parsed = with_attributes(lines)
    return (parsed
            .withColumn("row_key", attr("Id"))
            .withColumn("id", strict_bigint(F.col("row_key")))
            .select("id", "row_key", "file", "line_no", "load_no", "names", "vals"))


def post_lines_with_id(lines: DataFrame) -> DataFrame:
    """The lines of :func:`lines_with_id` that are posts (valid ``id``)."""
    return lines_with_id(lines).where(F.col("id").isNotNull())


def group_posts(posts: DataFrame, *aggregates: Column) -> DataFrame:
    """``aggregates`` over the rows of each post id of ``posts`` (rows of
    :func:`lines_with_id`, or a narrower projection of them): ``id`` and one
    column per aggregate. Lines without a valid id form the NULL group,
    which is dropped after the aggregate."""
    is_post = F.max(F.col("id").isNotNull()).alias("_is_post")
    return (posts.groupBy("id").agg(is_post, *aggregates)
            .where(F.col("_is_post")).drop("_is_post"))


def first_attributes(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per first-occurring attribute of each post line of
    :func:`lines_with_id`: ``keep`` columns plus ``qualifier, value``. A line
    with a NULL ``id`` gives no rows.

    Repeats are dropped from the pair array before it is exploded, so no
    filter on ``names`` follows the explode for the optimizer to push back
    into the scan.
    """
    names = F.col("names")
    pairs = F.arrays_zip(names.alias("qualifier"), F.col("vals").alias("value"))
    first = F.filter(pairs, lambda p, i: F.array_position(names, p["qualifier"]) == i + 1)
    return lines.select(*keep, F.inline(F.when(F.col("id").isNotNull(), first)))


def merge_attributes(lines: DataFrame, columns=POST_COLUMNS) -> DataFrame:
    """The newest raw value of each attribute per post id: ``id`` and one
    text column per entry of ``columns``. A value comes from the latest line
    (by :func:`line_order`) carrying the attribute; lines without it are
    ignored.

    Only the wanted values and the line position are projected before the
    aggregate, so its sort and spill carry those columns, not whole lines.
    """
    narrow = lines_with_id(lines).select(
        "id", line_order().alias("_order"),
        *[attr(attribute_name).alias(name) for name, attribute_name, _ in columns])
    latest = [F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_order"))).alias(name)
              for name, _, _ in columns]
    return group_posts(narrow, *latest)


def typed_posts(merged: DataFrame, columns=POST_COLUMNS) -> DataFrame:
    """Merged raw values typed by each column's parser."""
    return merged.select(
        "id", *[(parse(F.col(name)) if parse else F.col(name)).alias(name)
                for name, _, parse in columns])


def ingest_posts(lines: DataFrame, columns=POST_COLUMNS) -> DataFrame:
    """One typed row per post id, newest attribute values winning.

    Values merge as raw text and are typed afterwards: a number is kept when,
    after trimming spaces, it is an optional minus and digits that fit the
    column type, and becomes NULL otherwise.
    """
    return typed_posts(merge_attributes(lines, columns), columns)


def rejected_post_lines(lines: DataFrame) -> DataFrame:
    """Lines that hold ``<row`` but no valid ``Id``: ``file, line_no, load_no,
    line``. Ingest sets these aside instead of guessing an id."""
    parsed = with_attributes(lines.where(F.col("line").contains("<row")))
    return (parsed.where(strict_bigint(attr("Id")).isNull())
            .select("file", "line_no", "load_no", "line"))


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Every reason not to trust a ``<row`` line: ``file, line_no, reason, line``.

    Reasons: ``no_id`` (Id absent or not a BIGINT without spaces),
    ``truncated`` (the line does not end with ``/>``), ``bad_number`` (a present
    numeric attribute that does not parse for its type) and
    ``repeated_attribute`` (a name that occurs twice). Clean lines give none.
    """
    parsed = with_attributes(lines.where(F.col("line").contains("<row")))
    bad_int = [attr(a).isNotNull() & trimmed_int(attr(a)).isNull() for a in INT_ATTRIBUTES]
    bad_bigint = [attr(a).isNotNull() & trimmed_bigint(attr(a)).isNull()
                  for a in BIGINT_ATTRIBUTES]
    bad_number = bad_int[0]
    for condition in bad_int[1:] + bad_bigint:
        bad_number = bad_number | condition
    reasons = F.array_compact(F.array(
        F.when(strict_bigint(attr("Id")).isNull(), F.lit("no_id")),
        F.when(~F.col("line").rlike(r"/>\s*$"), F.lit("truncated")),
        F.when(bad_number, F.lit("bad_number")),
        F.when(F.size("names") > F.size(F.array_distinct("names")), F.lit("repeated_attribute")),
    ))
    return parsed.select("file", "line_no", F.explode(reasons).alias("reason"), "line")


def repeated_post_lines(lines: DataFrame) -> DataFrame:
    """``<row`` lines delivered two or more times byte for byte, across all
    loads: ``line, occurrences, first_file, first_line_no``."""
    first = F.min(F.struct("file", "line_no"))
    return (lines.where(F.col("line").contains("<row"))
            .groupBy("line")
            .agg(F.count(F.lit(1)).alias("occurrences"), first.alias("first"))
            .where(F.col("occurrences") >= 2)
            .select("line", "occurrences",
                    F.col("first.file").alias("first_file"),
                    F.col("first.line_no").alias("first_line_no")))


def post_provenance(lines: DataFrame) -> DataFrame:
    """Per post id: the load that first delivered it, the line that last
    changed it and how many lines carried it (repeats included)."""
    last = F.max(line_order())
    return (group_posts(lines_with_id(lines), F.min("load_no").alias("first_load"),
                        last.alias("last"), F.count(F.lit(1)).alias("deliveries"))
            .select("id", "first_load", F.col("last.file").alias("last_file"),
                    F.col("last.line_no").alias("last_line_no"), "deliveries"))


def load_change_counts(lines: DataFrame) -> DataFrame:
    """Per later load and attribute: how many posts that load changed.

    The value a load gives an attribute is its last line's value inside the
    load; the load changes the post when that value differs from the one the
    previous carrying load gave, or is the first one. Each (id, attribute)
    has at most one row per load after the first aggregate, so the window
    over loads stays small however skewed the ids are.
    """
    cells = (first_attributes(lines_with_id(lines), "id", "load_no", "file", "line_no")
             .withColumnRenamed("qualifier", "attribute")
             .where(F.col("attribute") != "Id"))
    per_load = (cells.groupBy("id", "attribute", "load_no")
                .agg(F.max_by("value", F.struct("file", "line_no")).alias("value")))
    history = Window.partitionBy("id", "attribute").orderBy("load_no")
    changed = (per_load
               .withColumn("prev_load", F.lag("load_no").over(history))
               .withColumn("prev_value", F.lag("value").over(history))
               .where((F.col("load_no") >= 2)
                      & (F.col("prev_load").isNull() | (F.col("prev_value") != F.col("value")))))
    return (changed.groupBy("load_no", "attribute")
            .agg(F.count(F.lit(1)).alias("changed")))


def posts_of_type(posts: DataFrame, type_id: int = QUESTION) -> DataFrame:
    """Posts whose ``post_type_id`` equals ``type_id``; a NULL type never
    matches."""
    return (posts.where(F.col("post_type_id") == type_id)
            .select("id", "post_type_id", "accepted_answer_id", "score", "answer_count",
                    "owner_user_id"))


def _answers(posts: DataFrame) -> DataFrame:
    return (posts.where(F.col("post_type_id") == ANSWER)
            .select("id", "parent_id", "score", "owner_user_id"))


def accepted_answer_ids(posts: DataFrame) -> DataFrame:
    """Distinct ids that some question names as accepted: ``id``. Ids naming
    no post, or a post that is no answer, are kept."""
    return (posts.where((F.col("post_type_id") == QUESTION)
                        & F.col("accepted_answer_id").isNotNull())
            .select(F.col("accepted_answer_id").alias("id"))
            .distinct())


def accepted_answers(posts: DataFrame) -> DataFrame:
    """Answers whose id is an accepted id (membership only; ``parent_id`` is
    not compared): ``id, parent_id, score, owner_user_id``."""
    return _answers(posts).join(accepted_answer_ids(posts), "id", "left_semi")


def unaccepted_answers(posts: DataFrame) -> DataFrame:
    """All other answers, including those of questions that accepted
    nothing. With :func:`accepted_answers` this splits the answers exactly."""
    return _answers(posts).join(accepted_answer_ids(posts), "id", "left_anti")


def _answers_marked(posts: DataFrame) -> DataFrame:
    """Answers with ``accepted`` true/false, from one left join to the
    distinct accepted ids (so an id accepted twice counts once)."""
    accepted = accepted_answer_ids(posts).withColumn("accepted", F.lit(True))
    return (_answers(posts).join(accepted, "id", "left")
            .withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False))))


def avg_answers_per_question(posts: DataFrame) -> DataFrame:
    """Mean declared ``answer_count`` of questions: ``metric, value``.

    A missing or malformed count is left out of sum and count; zero counts.
    Grouping by the label means no question with a count gives no row.
    """
    return (posts.where((F.col("post_type_id") == QUESTION) & F.col("answer_count").isNotNull())
            .groupBy(F.lit(AVG_ANSWERS_LABEL).alias("metric"))
            .agg(F.avg(F.col("answer_count").cast("double")).alias("value")))


def avg_score_by_acceptance(posts: DataFrame) -> DataFrame:
    """Mean score of accepted answers and of all other answers:
    ``metric, value``; a group without answers gives no row."""
    marked = _answers_marked(posts).where(F.col("score").isNotNull())
    label = F.when(F.col("accepted"), F.lit(ACCEPTED_LABEL)).otherwise(F.lit(UNACCEPTED_LABEL))
    return (marked.groupBy(label.alias("metric"))
            .agg(F.avg(F.col("score").cast("double")).alias("value")))


def user_answer_counts(posts: DataFrame) -> DataFrame:
    """Answers per ``owner_user_id``, unordered. Ownerless answers and users
    without answers do not appear; negative ids are ordinary."""
    return (_answers(posts).where(F.col("owner_user_id").isNotNull())
            .groupBy("owner_user_id")
            .agg(F.count(F.lit(1)).alias("answers")))


def answers_per_user(posts: DataFrame) -> DataFrame:
    """:func:`user_answer_counts` ordered by ascending user id (a distributed
    range sort, so the ordering costs no single task)."""
    return user_answer_counts(posts).orderBy("owner_user_id")


def answers_per_question(posts: DataFrame) -> DataFrame:
    """Answers present in the dump per question (0 when none): ``id, answers``."""
    questions = posts.where(F.col("post_type_id") == QUESTION).select("id")
    counts = (_answers(posts).where(F.col("parent_id").isNotNull())
              .groupBy(F.col("parent_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("answers")))
    return (questions.join(counts, "id", "left")
            .select("id", F.coalesce(F.col("answers"), F.lit(0)).cast("bigint").alias("answers")))


def answer_count_mismatch(posts: DataFrame) -> DataFrame:
    """Questions whose declared count differs from the answers present:
    ``id, declared, counted``. Questions without a count are left out."""
    declared = (posts.where((F.col("post_type_id") == QUESTION)
                            & F.col("answer_count").isNotNull())
                .select("id", F.col("answer_count").alias("declared")))
    counted = answers_per_question(posts).withColumnRenamed("answers", "counted")
    return (declared.join(counted, "id")
            .where(F.col("declared") != F.col("counted"))
            .select("id", "declared", "counted"))


def orphan_answers(posts: DataFrame) -> DataFrame:
    """Answers whose ``parent_id`` is NULL or names no question: ``id, parent_id``.
    A question holding many of the answers does not load one task."""
    questions = (posts.where(F.col("post_type_id") == QUESTION)
                 .select(F.col("id").alias("parent_id")))
    answers = _answers(posts).select("id", "parent_id")
    return join_to_unique(answers, questions, "parent_id", "left_anti").select("id", "parent_id")


def dangling_accepted_ids(posts: DataFrame) -> DataFrame:
    """Questions whose accepted id is not one of their own answers, with the
    fault: ``missing`` (no such post), ``not_answer`` (the post is not an
    answer) or ``other_question`` (an answer of another or no question)."""
    questions = (posts.where((F.col("post_type_id") == QUESTION)
                             & F.col("accepted_answer_id").isNotNull())
                 .select(F.col("id").alias("question_id"), "accepted_answer_id"))
    targets = posts.select(F.col("id").alias("accepted_answer_id"),
                           F.col("id").alias("target_id"),
                           F.col("post_type_id").alias("target_type"),
                           F.col("parent_id").alias("target_parent"))
    joined = join_to_unique(questions, targets, "accepted_answer_id", "left")
    reason = (F.when(F.col("target_id").isNull(), F.lit("missing"))
              .when(F.col("target_type").isNull() | (F.col("target_type") != ANSWER),
                    F.lit("not_answer"))
              .when(F.col("target_parent").isNull()
                    | (F.col("target_parent") != F.col("question_id")),
                    F.lit("other_question")))
    return (joined.select("question_id", "accepted_answer_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def user_acceptance_rates(posts: DataFrame) -> DataFrame:
    """Per answering user: answers written, answers accepted and the share
    accepted: ``owner_user_id, answers, accepted, rate``."""
    return (_answers_marked(posts).where(F.col("owner_user_id").isNotNull())
            .groupBy("owner_user_id")
            .agg(F.count(F.lit(1)).alias("answers"),
                 F.sum(F.col("accepted").cast("bigint")).alias("accepted"))
            .withColumn("rate", F.col("accepted") / F.col("answers")))


def top_rows(df: DataFrame, k: int, order: list[Column], rank_type: str = "int") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k; ties never extend
    the list. The limit runs as a distributed top-k, so only ``k`` rows reach
    the final single-partition numbering."""
    best = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast(rank_type)
    return best.select(rank.alias("rank"), *df.columns)


def top_answerers(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most answers, ties broken by ascending id:
    ``rank, owner_user_id, answers``."""
    counts = user_answer_counts(posts)
    return top_rows(counts, k, [F.desc("answers"), F.asc("owner_user_id")])


def post_type_counts(posts: DataFrame) -> DataFrame:
    """Posts per ``post_type_id``; absent or malformed types form the NULL
    group: ``post_type_id, posts``."""
    return posts.groupBy("post_type_id").agg(F.count(F.lit(1)).alias("posts"))


# A tag list is written <tag><tag>..., in dumps usually with the angle
# brackets as the entities &lt; and &gt;; both spellings are read.
TAG_PATTERN = r"(?:&lt;|<)(.*?)(?:&gt;|>)"


def question_tags(posts: DataFrame) -> DataFrame:
    """One row per distinct non-empty tag of each question:
    ``id, tag, accepted_answer_id, score``. Tags are kept as written."""
    tags = F.array_distinct(F.regexp_extract_all(F.col("tags"), F.lit(TAG_PATTERN), 1))
    return (posts.where(F.col("post_type_id") == QUESTION)
            .select("id", F.explode(tags).alias("tag"), "accepted_answer_id", "score")
            .where(F.col("tag") != ""))


def questions_per_tag(posts: DataFrame) -> DataFrame:
    """Per tag: the questions carrying it, how many of them have an accepted
    answer, and their mean score: ``tag, questions, with_accepted,
    mean_score``. The count per tag combines map-side, so a tag on a large
    share of all questions costs no single task more than its partition."""
    return (question_tags(posts).groupBy("tag")
            .agg(F.count(F.lit(1)).alias("questions"),
                 F.count("accepted_answer_id").alias("with_accepted"),
                 F.avg(F.col("score").cast("double")).alias("mean_score")))


def _seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds (millisecond precision), NULL if either is."""
    return F.timestamp_diff("MILLISECOND", start, end) / F.lit(1000.0)


def answer_latency(posts: DataFrame) -> DataFrame:
    """How fast each question was answered: ``id, answers, first_answer_seconds,
    accepted_answer_seconds``.

    ``answers`` counts the answers present whose ``parent_id`` is the
    question; the first answer is the earliest of them by creation date. The
    accepted answer is the answer post whose id the question names (its
    parent is not checked). Times are from the question's creation date and
    may be negative when the dump says so; a missing date gives NULL.
    """
    questions = (posts.where(F.col("post_type_id") == QUESTION)
                 .select("id", "accepted_answer_id", F.col("creation_date").alias("asked")))
    answers = posts.where(F.col("post_type_id") == ANSWER)
    firsts = (answers.where(F.col("parent_id").isNotNull())
              .groupBy(F.col("parent_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("answers"),
                   F.min("creation_date").alias("first_at")))
    accepted = answers.select(F.col("id").alias("accepted_answer_id"),
                              F.col("creation_date").alias("accepted_at"))
    joined = (join_to_unique(questions, accepted, "accepted_answer_id", "left")
              .join(firsts, "id", "left"))
    return joined.select(
        "id", F.coalesce(F.col("answers"), F.lit(0)).alias("answers"),
        _seconds_between(F.col("asked"), F.col("first_at")).alias("first_answer_seconds"),
        _seconds_between(F.col("asked"), F.col("accepted_at")).alias("accepted_answer_seconds"))


def user_activity_by_month(posts: DataFrame) -> DataFrame:
    """Questions and answers each user wrote per calendar month of the post's
    creation date: ``owner_user_id, month, questions, answers`` with
    ``month`` the first day of the month. Posts without an owner or a date
    are left out; months without posts give no row."""
    month = F.trunc(F.to_date("creation_date"), "month")
    kind = F.col("post_type_id")
    return (posts.where(F.col("owner_user_id").isNotNull() & F.col("creation_date").isNotNull()
                        & kind.isin(QUESTION, ANSWER))
            .groupBy("owner_user_id", month.alias("month"))
            .agg(F.count(F.when(kind == QUESTION, 1)).alias("questions"),
                 F.count(F.when(kind == ANSWER, 1)).alias("answers")))
