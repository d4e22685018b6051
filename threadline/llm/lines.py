"""Removes lines that repeat an earlier line of the corpus, exactly or within a few edits.

Only DataFrame functions are used. Lines are compared by a segment-partition join: a line is split
into one segment more than the edits allowed, so a similar line holds at least one segment unchanged,
at nearly the same place. The index has every segment under its line length and number; a line looks
up the substrings that can be a segment of an equally long or slightly shorter line. For one edit, lines
that found a partner are then keyed by all but one of eight pieces, so that many lines with a common half
don't all meet. Pairs found this way are confirmed by a banded edit distance that keeps one column of the
band in the bits of a number, over the part between their common start and end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadline.session import scratch_path

#: Bits of the filter that tells rows which surely have no partner from others.
_FILTER_BITS = 24
#: Pieces of which one may differ in lines that are to be compared.
_PIECES = 8


def _stored(frame: DataFrame, label: str) -> DataFrame:
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _marked(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` with ``maybe``: false where the 64-bit ``key`` is surely not in ``keys``.

    The filter is a bitmap of ``2 ** 24`` bits held as at most ``2 ** 18`` rows of 64 bits, so it can
    be broadcast whatever the number of keys. An exact join must follow for the rows marked true.
    """
    place = F.shiftrightunsigned(F.col(key), 64 - _FILTER_BITS)
    bit = place.bitwiseAND(F.lit(63)).cast("int")
    bitmap = (keys.select(F.shiftright(place, 6).alias("_word"), bit.alias("_bit"))
              .groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_mask")))
    joined = rows.withColumn("_word", F.shiftright(place, 6)).withColumn("_bit", bit)
    return (joined.join(F.broadcast(bitmap), "_word", "left")
            .withColumn("maybe", F.coalesce(F.expr("shiftleft(1L, _bit) & _mask") != 0, F.lit(False)))
            .drop("_word", "_bit", "_mask"))


def segment_bounds(length: Column, segments: int) -> list[tuple[Column, Column]]:
    """First position (from 1) and length of each of the even segments of a line; later ones take the rest."""
    bounds, start = [], F.lit(1)
    for number in range(segments):
        size = F.floor((length + number) / segments).cast("int")
        bounds.append((start, size))
        start = start + size
    return bounds


def segment_keys(line: Column, length: Column, edits: int) -> Column:
    """Hashes of a line's own segments, then of its other substrings that may be segments of a similar line.

    The similar line is as long or up to ``edits`` characters shorter. If it is ``shorter`` by some
    characters, its segment ``number`` can only stand where the edits before and after it allow.
    """
    def hashed(of: Column, number: int, start: Column, size: Column) -> Column:
        return F.xxhash64(of, F.lit(number), F.substring(line, start, size))

    own = [hashed(length, number, start, size)
           for number, (start, size) in enumerate(segment_bounds(length, edits + 1))]
    others = []
    for shorter in range(edits + 1):
        for number, (start, size) in enumerate(segment_bounds(length - shorter, edits + 1)):
            lowest = max(-number, shorter - (edits - number))
            highest = min(number, shorter + (edits - number))
            others += [hashed(length - shorter, number, start + shift, size)
                       for shift in range(lowest, highest + 1) if shorter or shift]
    return F.array(*own, *others)


def remainder_keys(line: Column, length: Column) -> Column:
    """Hashes of a line without each of its pieces: its own, then those a line one character shorter may have.

    Two lines one edit apart differ within one piece, so the rest is the same.
    """
    def rest(of: Column, number: int, start: Column, size: Column) -> Column:
        after = start + size
        return F.xxhash64(of, F.lit(number), F.substring(line, F.lit(1), start - 1),
                          F.substring(line, after, F.greatest(length - after + 1, F.lit(0))))

    own = [rest(length, n, *bounds) for n, bounds in enumerate(segment_bounds(length, _PIECES))]
    shorter = [rest(length - 1, n, start, size + 1)
               for n, (start, size) in enumerate(segment_bounds(length - 1, _PIECES))]
    return F.array(*own, *shorter)


def _common_start(a: Column, b: Column) -> Column:
    """Length of the longest common start, doubling down from large steps; nothing is compared twice."""
    shorter = F.least(F.length(a), F.length(b))

    def step(known: Column, size: Column) -> Column:
        same = F.substring(a, known + 1, size) == F.substring(b, known + 1, size)
        return F.when(known + size > shorter, known).when(same, known + size).otherwise(known)

    return F.aggregate(F.array(*[F.lit(1 << n) for n in range(29, -1, -1)]), F.lit(0), step)


def differing_middles(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` with both texts cut to what lies between their common start and common end."""
    for _ in range(2):
        start = _common_start(F.col(a), F.col(b))
        pairs = pairs.withColumn("_start", start + 1)
        pairs = (pairs.withColumn(a, F.reverse(F.expr(f"substring({a}, _start)")))
                 .withColumn(b, F.reverse(F.expr(f"substring({b}, _start)"))).drop("_start"))
    return pairs


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two lines are at most ``edits`` insertions, deletions or substitutions apart.

    The band holds the ``2 * edits + 1`` diagonals around the main one, a bit for each. ``vp`` and
    ``vn`` mark where the distance grows or falls from row to row; a bit of ``same`` says that the
    distance did not grow along its diagonal. The distance is the number of times it grew along the
    diagonal that ends in the last cell; no more columns are computed once it is too large. Lines must not hold a line break, which pads the band.
    """
    width = 2 * edits + 1
    band = F.lit((1 << width) - 1).cast("long")
    rows = F.split(F.concat(F.lit("\n" * edits), a), "")
    slant = F.length(a) - F.length(b)

    def number(value: int) -> Column:
        return F.lit(value).cast("long")

    def matches(letter: Column, j: Column) -> Column:
        found = number(0)
        for d in range(width):
            found = found + F.when(F.get(rows, j + d) == letter, number(1 << d)).otherwise(number(0))
        return found

    def advance(state: Column, place: Column) -> Column:
        return F.when(state["grown"] > edits, state).otherwise(
            F.transform(F.array(matches(place["letter"], place["j"])), lambda match: moved_on(state, match))[0])

    def moved_on(state: Column, match: Column) -> Column:
        vp, vn = state["vp"], state["vn"]
        same = (match.bitwiseAND(vp) + vp).bitwiseXOR(vp).bitwiseOR(match).bitwiseOR(vn).bitwiseAND(band)

        def moved(same: Column) -> Column:
            right = vn.bitwiseOR(F.bitwise_not(same.bitwiseOR(vp))).bitwiseAND(band)
            below = F.shiftright(same, 1)
            return F.struct(
                same.bitwiseAND(vp).bitwiseOR(F.bitwise_not(below.bitwiseOR(right))).bitwiseAND(band).alias("vp"),
                below.bitwiseAND(right).alias("vn"),
                (state["grown"] + 1 - F.bit_get(same, slant + edits).cast("int")).alias("grown"))

        return F.transform(F.array(same), moved)[0]

    start = F.struct(number(((1 << (edits + 1)) - 1) << edits).alias("vp"), number(0).alias("vn"),
                     F.lit(0).alias("grown"))
    grown = F.aggregate(
        F.transform(F.split(b, ""), lambda letter, j: F.struct(letter.alias("letter"), j.alias("j"))), start, advance, lambda state: state["grown"])
    return F.when(F.abs(slant) > edits, F.lit(False)).when(b == "", F.lit(True)).otherwise(
        F.greatest(slant, F.lit(0)) + grown <= edits)


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that are not blank, with a 64-bit id of their text."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(r"[^\s\p{Z}]")).withColumn("line_id", F.xxhash64("line")))


def _similar_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Both orders of each pair of different lines within the edits: ``line_id`` and ``other``."""
    keys = segment_keys(F.col("line"), F.length("line"), edits)
    segments = _stored(lines.select("line_id", F.posexplode(keys).alias("number", "segment"))
                       .select("line_id", "segment", (F.col("number") <= edits).alias("own")), "line-segments")
    shared = (segments.groupBy("segment").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"))
              .where("low < high").select("segment"))
    rows = _stored(_marked(segments, "segment", _stored(shared, "shared-segments")).where("maybe")
                   .select("segment", "line_id", "own").distinct(), "segments")
    wanted = _stored(rows.select("line_id").distinct(), "wanted-lines")
    texts = (_marked(lines.select("line_id", "line"), "line_id", wanted).where("maybe").join(wanted, "line_id")
             .groupBy("line_id").agg(F.first("line").alias("line")))
    texts = _stored(texts, "line-texts")
    if edits == 1:
        rows = _stored(texts.select("line_id", F.posexplode(remainder_keys(F.col("line"), F.length("line")))
                                    .alias("number", "segment"))
                       .select("segment", "line_id", (F.col("number") < _PIECES).alias("own")), "line-remainders")
    index = rows.where("own").select("segment", F.col("line_id").alias("other"))
    pairs = _stored(rows.join(index, "segment").where("line_id <> other")
                    .select(F.least("line_id", "other").alias("a"), F.greatest("line_id", "other").alias("b"))
                    .distinct(), "line-pairs")
    both = (pairs.join(texts.select(F.col("line_id").alias("a"), F.col("line").alias("x")), "a")
             .join(texts.select(F.col("line_id").alias("b"), F.col("line").alias("y")), "b"))
    close = _stored(differing_middles(both, "x", "y"), "line-differences").where(
        within_edits(F.col("x"), F.col("y"), edits)).select("a", "b")
    return close.select(F.explode(F.array(F.struct(F.col("a").alias("line_id"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("line_id"), F.col("a").alias("other"))))
                        .alias("pair")).select("pair.*")


def repeated_lines(docs: DataFrame, edits: int = 1, shortest: int = 30) -> DataFrame:
    """``doc_id`` and ``removed``, the line numbers (from 0) that repeat an earlier line; only documents with any.

    ``docs`` holds ``doc_id`` and ``text``. Lines are in order of ``doc_id`` and line number.
    Lines shorter than ``shortest`` characters only repeat equal ones.
    """
    lines = _lines(docs.where("doc_id is not null and text is not null"))
    places = _stored(lines.select("line_id", F.struct("doc_id", "line_no").alias("place")), "lines")
    firsts = _stored(places.groupBy("line_id").agg(F.min("place").alias("first"), F.max("place").alias("last")),
                     "first-lines")
    similar = _stored(_similar_lines(lines.where(F.length("line") >= shortest), edits), "similar-lines")
    others = (similar.join(firsts.select(F.col("line_id").alias("other"), "first"), "other")
              .groupBy("line_id").agg(F.min("first").alias("earlier")))
    repeated = _stored(firsts.join(others, "line_id", "left")
                       .withColumn("earliest", F.least("first", "earlier")).where("earliest < last")
                       .select("line_id", "earliest"), "repeated-lines")
    return (places.join(repeated, "line_id").where("place > earliest")
            .groupBy("place.doc_id").agg(F.collect_set("place.line_no").alias("removed")))


def remove_repeated_lines(docs: DataFrame, edits: int = 1, shortest: int = 30, count: str = "n_removed") -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and in column ``count`` how many are gone from each.

    A line repeats another if at most ``edits`` characters differ, or none if it is shorter than
    ``shortest`` characters. Blank lines always stay. The first of all lines that repeat each other stays, in order of ``doc_id``
    and line number. Every row stays, its text possibly empty. A null text stays null, and a row without
    an id is left as it is. Rows with the same ``doc_id`` and text count as one document. All columns
    are kept; one named like ``count`` is replaced.
    """
    columns = [c for c in docs.columns if c != count]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
                       F.xxhash64(F.col("doc_id").cast("long")).alias("id_key"))
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    removed = _stored(repeated_lines(narrow, edits, shortest), "removed-lines")
    marked = _marked(rows, "id_key", removed.select(F.xxhash64("doc_id").alias("id_key")))
    touched = (marked.where("maybe").withColumn("id", F.col("row.doc_id").cast("long"))
               .join(removed.withColumnRenamed("doc_id", "id"), "id", "left").select("row", "removed"))
    untouched = marked.where("not maybe").select("row", F.lit(None).cast("array<int>").alias("removed"))
    parts = F.split("row.text", "\n")
    kept = F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "removed"),
                                    lambda i: F.get(parts, i)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(kept)
    return touched.unionByName(untouched).select(
        *[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in columns],
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias(count))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
