"""The column-family post table on Parquet.

Two shapes are used:

* **cells** ``row_key, family, qualifier, value``: one row per cell, the unit
  of loading, merging and comparison;
* **table** ``row_key, PostInfo STRUCT, PostEditingInfo STRUCT, Info MAP``:
  one sparse wide row per post, as stored. Each closed family is a struct of
  nullable strings, so a scan that needs two ``PostInfo`` cells reads only
  those two nested columns; the open ``Info`` family is a map. A family with
  no cells in a row is NULL, never an empty struct or map.

The table is written range-partitioned and sorted by the row key as text
(``"10"`` before ``"2"``). Loads merge per cell: the newest value wins and
cells a load lacks stay. Merges are ``max_by`` aggregates over a priority, so
they combine map-side, are idempotent and ignore input order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadline.functions.attributes import strict_bigint, trimmed_bigint, trimmed_int
from threadline.operators.posts import first_attributes, lines_with_id

# Closed column families and their qualifiers; every other attribute except
# Id goes to the default family.
FAMILIES: dict[str, list[str]] = {
    "PostInfo": ["PostTypeId", "AcceptedAnswerId", "CreationDate", "Score", "Body", "Title",
                 "Tags", "AnswerCount", "CommentCount", "FavoriteCount", "ViewCount",
                 "ParentId"],
    "PostEditingInfo": ["OwnerUserId", "LastEditorUserId", "LastEditDate", "LastActivityDate"],
}
DEFAULT_FAMILY = "Info"

CELL_COLUMNS = ["row_key", "family", "qualifier", "value"]

# The default cell test: a row is a question, or has no PostTypeId cell.
QUESTION_TEST = [("PostInfo", "PostTypeId", "1")]


def table_schema(families: dict[str, list[str]] = FAMILIES) -> T.StructType:
    """Schema of the stored wide table."""
    fields = [T.StructField("row_key", T.StringType())]
    for family, qualifiers in families.items():
        fields.append(T.StructField(family, T.StructType(
            [T.StructField(q, T.StringType()) for q in qualifiers])))
    fields.append(T.StructField(DEFAULT_FAMILY, T.MapType(T.StringType(), T.StringType())))
    return T.StructType(fields)


def family_of(qualifier: Column, families: dict[str, list[str]] = FAMILIES) -> Column:
    """The family an attribute name is routed to (names are case-sensitive)."""
    routed = None
    for family, qualifiers in families.items():
        test = qualifier.isin(qualifiers)
        routed = (F.when(test, F.lit(family)) if routed is None
                  else routed.when(test, F.lit(family)))
    return routed.otherwise(F.lit(DEFAULT_FAMILY))


def dump_cells(lines: DataFrame) -> DataFrame:
    """Every attribute except ``Id`` of every post line, routed to its family,
    with the line it came from: ``file, line_no, load_no, row_key, family,
    qualifier, value``. ``row_key`` is the Id text as written."""
    cells = (first_attributes(lines_with_id(lines), "file", "line_no", "load_no", "row_key")
             .where(F.col("qualifier") != "Id"))
    return cells.select("file", "line_no", "load_no", "row_key",
                        family_of(F.col("qualifier")).alias("family"), "qualifier", "value")


def load_cells(lines: DataFrame) -> DataFrame:
    """The cells a set of dump lines puts in the table: per row key and
    qualifier, the value of the last line carrying it by ``load_no``, then
    ``file``, then ``line_no``. For one load this is its bulk load; for
    several it is the loads applied in ascending order."""
    return (dump_cells(lines)
            .groupBy("row_key", "family", "qualifier")
            .agg(F.max_by("value", F.struct("load_no", "file", "line_no")).alias("value")))


def latest_cells(versions: DataFrame) -> DataFrame:
    """The current version of every cell of a versioned export:
    ``row_key, family, qualifier, value, written_at, versions``."""
    return (versions.groupBy("row_key", "family", "qualifier")
            .agg(F.max_by("value", "written_at").alias("value"),
                 F.max("written_at").alias("written_at"),
                 F.count(F.lit(1)).alias("versions")))


def store_cells(versions: DataFrame) -> DataFrame:
    """The current cells of a versioned export: ``row_key, family, qualifier,
    value``."""
    return latest_cells(versions).select(*CELL_COLUMNS)


def merge_cells(*layers: DataFrame) -> DataFrame:
    """Applies cell layers in the given order: for every cell the value of
    the last layer holding it wins, and cells no later layer touches stay.

    Each layer is ``row_key, family, qualifier, value`` and may carry an
    ``order`` column ranking its own rows (the highest wins inside the layer).
    Applying the same layer twice changes nothing. Cells are dealt by row key
    alone, so assembling rows from them needs no shuffle of its own.
    """
    tagged = None
    for seq, layer in enumerate(layers):
        order = F.col("order") if "order" in layer.columns else F.lit(None)
        part = layer.select(*CELL_COLUMNS, F.struct(F.lit(seq).alias("layer"),
                                                    order.alias("order")).alias("priority"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return (tagged.repartition("row_key").groupBy("row_key", "family", "qualifier")
            .agg(F.max_by("value", "priority").alias("value")))


def dump_layer(lines: DataFrame) -> DataFrame:
    """Dump lines as one merge layer: cells ranked by load, file and line."""
    return (dump_cells(lines)
            .select(*CELL_COLUMNS, F.struct("load_no", "file", "line_no").alias("order")))


def open_key(family: Column, qualifier: Column) -> Column:
    """Key of a cell in the open map: its qualifier, after its family and a slash
    if that isn't the open family or the qualifier holds a slash itself."""
    plain = (family == DEFAULT_FAMILY) & ~F.contains(qualifier, F.lit("/"))
    return F.when(plain, qualifier).otherwise(F.concat(family, F.lit("/"), qualifier))


def to_family_rows(cells: DataFrame, families: dict[str, list[str]] = FAMILIES) -> DataFrame:
    """Assembles one sparse wide row per row key from its cells.

    Expects at most one cell per (row_key, family, qualifier). Any cell outside
    the closed families' qualifiers is kept in the open map (:func:`open_key`).
    """
    fam, qual, val = F.col("family"), F.col("qualifier"), F.col("value")
    closed = []
    known = None
    for family, qualifiers in families.items():
        for q in qualifiers:
            closed.append(F.max(F.when((fam == family) & (qual == q), val)).alias(f"{family}.{q}"))
        test = (fam == family) & qual.isin(qualifiers)
        known = test if known is None else known | test
    info = F.collect_list(F.when(~known, F.struct(open_key(fam, qual).alias("key"), val.alias("value"))))
    wide = cells.groupBy("row_key").agg(*closed, info.alias("_info"))
    columns = [F.col("row_key")]
    for family, qualifiers in families.items():
        fields = [F.col(f"`{family}.{q}`").alias(q) for q in qualifiers]
        present = None
        for q in qualifiers:
            test = F.col(f"`{family}.{q}`").isNotNull()
            present = test if present is None else present | test
        columns.append(F.when(present, F.struct(*fields)).alias(family))
    columns.append(F.when(F.size("_info") > 0, F.map_from_entries("_info")).alias(DEFAULT_FAMILY))
    return wide.select(*columns)


def from_family_rows(table: DataFrame, families: dict[str, list[str]] | None = None) -> DataFrame:
    """Unpivots stored wide rows back to cells, reading only the families
    present in ``table`` (select fewer families first to prune the scan)."""
    families = families or {f: q for f, q in FAMILIES.items() if f in table.columns}
    entries = []
    for family, qualifiers in families.items():
        for q in qualifiers:
            entries.append(F.struct(F.lit(family).alias("family"), F.lit(q).alias("qualifier"),
                                    F.col(family)[q].alias("value")))
    parts = [F.array(*entries)] if entries else []
    if DEFAULT_FAMILY in table.columns:
        open_cells = F.transform(
            F.coalesce(F.map_entries(DEFAULT_FAMILY),
                       F.array().cast("array<struct<key:string,value:string>>")),
            lambda e: F.struct(
                F.when(F.contains(e["key"], F.lit("/")), F.substring_index(e["key"], "/", 1))
                .otherwise(F.lit(DEFAULT_FAMILY)).alias("family"),
                F.substr(e["key"], F.instr(e["key"], "/") + 1).alias("qualifier"), e["value"].alias("value")))
        parts.append(open_cells)
    every = parts[0] if len(parts) == 1 else F.concat(*parts)
    return (table.select("row_key", F.explode(every).alias("cell"))
            .where(F.col("cell.value").isNotNull())
            .select("row_key", "cell.family", "cell.qualifier", "cell.value"))


def write_table(cells: DataFrame, path: str, families: dict[str, list[str]] = FAMILIES) -> None:
    """Stores cells as the wide table at a new ``path``, rows range-partitioned
    and sorted by row key as text. Fails if ``path`` exists.

    The range shuffle on ``row_key`` also serves the row assembly, which then
    needs no shuffle of its own.
    """
    ranged = cells.repartitionByRange("row_key")
    to_family_rows(ranged, families).sortWithinPartitions("row_key").write.parquet(path)


def merge_into_rows(table: DataFrame, layer: DataFrame) -> DataFrame:
    """Stored wide rows after applying a layer of cells, as :func:`merge_cells` does."""
    return to_family_rows(merge_cells(from_family_rows(table), layer))


def read_table(spark: SparkSession, path: str, families: list[str] | None = None) -> DataFrame:
    """Scans a stored table, reading only ``families`` (all by default)."""
    table = spark.read.schema(table_schema()).parquet(path)
    if families is None:
        return table
    return table.select("row_key", *families)


def rows_matching(cells: DataFrame, tests=QUESTION_TEST) -> DataFrame:
    """Row keys passing every ``(family, qualifier, value)`` test, where a row
    without the tested cell passes and values compare exactly: ``row_key``."""
    fam, qual = F.col("family"), F.col("qualifier")
    checks = []
    for i, (family, qualifier, expected) in enumerate(tests):
        hit = (fam == family) & (qual == qualifier)
        checks.append(F.max(F.when(hit, F.lit(1))).alias(f"has_{i}"))
        checks.append(F.max(F.when(hit & (F.col("value") == expected), F.lit(1))).alias(f"eq_{i}"))
    grouped = cells.groupBy("row_key").agg(F.count(F.lit(1)).alias("_cells"), *checks)
    passes = F.lit(True)
    for i in range(len(tests)):
        passes = passes & (F.col(f"has_{i}").isNull() | F.col(f"eq_{i}").isNotNull())
    return grouped.where(passes).select("row_key")


def table_filter(tests=QUESTION_TEST) -> Column:
    """The same tests as a predicate on the stored wide table; Parquet gets
    the nested ``IS NULL OR =`` test as a pushed filter."""
    passes = F.lit(True)
    for family, qualifier, expected in tests:
        if family in FAMILIES and qualifier in FAMILIES[family]:
            c = F.col(family)[qualifier]
        else:
            c = F.col(DEFAULT_FAMILY)[open_key(F.lit(family), F.lit(qualifier))]
        passes = passes & (c.isNull() | (c == expected))
    return passes


def posts_from_cells(cells: DataFrame) -> DataFrame:
    """Typed posts from current cells: one row per row key that is a BIGINT.

    ``id, post_type_id, parent_id, accepted_answer_id, score, answer_count,
    owner_user_id``; numbers parse after trimming spaces, else NULL.
    """
    wanted = [("post_type_id", "PostInfo", "PostTypeId", trimmed_int),
              ("parent_id", "PostInfo", "ParentId", trimmed_bigint),
              ("accepted_answer_id", "PostInfo", "AcceptedAnswerId", trimmed_bigint),
              ("score", "PostInfo", "Score", trimmed_int),
              ("answer_count", "PostInfo", "AnswerCount", trimmed_int),
              ("owner_user_id", "PostEditingInfo", "OwnerUserId", trimmed_bigint)]
    fam, qual = F.col("family"), F.col("qualifier")
    grouped = (cells.where(strict_bigint(F.col("row_key")).isNotNull())
               .groupBy("row_key")
               .agg(*[F.max(F.when((fam == f) & (qual == q), F.col("value"))).alias(name)
                      for name, f, q, _ in wanted]))
    return grouped.select(strict_bigint(F.col("row_key")).alias("id"),
                          *[parse(F.col(name)).alias(name) for name, _, _, parse in wanted])


def posts_from_table(table: DataFrame) -> DataFrame:
    """Typed posts from the stored wide table, reading only ``PostInfo`` and
    ``PostEditingInfo`` fields that the statistics use."""
    info, editing = F.col("PostInfo"), F.col("PostEditingInfo")
    return (table.where(strict_bigint(F.col("row_key")).isNotNull())
            .select(strict_bigint(F.col("row_key")).alias("id"),
                    trimmed_int(info["PostTypeId"]).alias("post_type_id"),
                    trimmed_bigint(info["ParentId"]).alias("parent_id"),
                    trimmed_bigint(info["AcceptedAnswerId"]).alias("accepted_answer_id"),
                    trimmed_int(info["Score"]).alias("score"),
                    trimmed_int(info["AnswerCount"]).alias("answer_count"),
                    trimmed_bigint(editing["OwnerUserId"]).alias("owner_user_id")))


def cell_differences(store: DataFrame, dump: DataFrame) -> DataFrame:
    """Cell-by-cell reconciliation of two cell sets: ``row_key, family,
    qualifier, status, store_value, dump_value`` for every cell whose values
    differ, with status ``only_store``, ``only_dump`` or ``differs``."""
    key = ["row_key", "family", "qualifier"]
    left = store.select(*key, F.col("value").alias("store_value"))
    right = dump.select(*key, F.col("value").alias("dump_value"))
    joined = left.join(right, key, "full_outer")
    status = (F.when(F.col("dump_value").isNull(), F.lit("only_store"))
              .when(F.col("store_value").isNull(), F.lit("only_dump"))
              .when(F.col("store_value") != F.col("dump_value"), F.lit("differs")))
    return (joined.select(*key, status.alias("status"), "store_value", "dump_value")
            .where(F.col("status").isNotNull()))
