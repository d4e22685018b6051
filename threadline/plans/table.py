"""Column-family table jobs: bulk load, merging loads, the existing store.

The stored table lives under the session's shared checkpoint folder; every
job writes a new location and never over the table it reads. Jobs that read
the existing store first import its export (``post_cells``, one row per cell
version) as a table of current cells, then scan only the families they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadline.functions.attributes import strict_int
from threadline.operators import cells as ops
from threadline.operators import posts as post_ops
from threadline.plans.posts import write_metric_lines
from threadline.session import scratch_path
from threadline.sources.keyed_table import KeyedTable
from threadline.sources.tables import post_cells, post_lines
from threadline.sources.text import read_dump_in_order, read_kv, write_kv

_CELLS = ops.CELL_COLUMNS


def _stored_cells(spark: SparkSession, path: str, families: list[str] | None = None) -> DataFrame:
    return ops.from_family_rows(ops.read_table(spark, path, families))


def bulk_load(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Loads the lines of the initial load into a new table at ``path`` and
    returns its cells as stored."""
    ops.write_table(ops.load_cells(lines), path)
    return _stored_cells(spark, path)


def import_store(spark: SparkSession, versions: DataFrame, path: str) -> None:
    """Imports a versioned cell export as a table of current cells."""
    ops.write_table(ops.store_cells(versions), path)


def _import_store(spark: SparkSession, folder: str) -> str:
    path = scratch_path(spark, "store")
    import_store(spark, post_cells(spark, folder), path)
    return path


def bulk_load_post_table(spark: SparkSession, folder: str) -> DataFrame:
    """Initial load (load 1) into a new table keyed by the Id text."""
    lines = post_lines(spark, folder).where(F.col("load_no") == 1)
    return bulk_load(spark, lines, scratch_path(spark, "table"))


def run_bulk_load(spark: SparkSession, dump_path: str, table_path: str) -> DataFrame:
    """Bulk loads load 1 of the dump files below ``dump_path`` into a new
    table at ``table_path``; returns the stored cells."""
    return bulk_load(spark, read_dump_in_order(spark, dump_path, load=1), table_path)


def merge_load(spark: SparkSession, table_path: str, lines: DataFrame, new_path: str) -> DataFrame:
    """Applies one more load to a stored table, writing the result to
    ``new_path``: cells of the load replace stored cells, untouched cells stay."""
    stored = _stored_cells(spark, table_path)
    ops.write_table(ops.merge_cells(stored, ops.dump_layer(lines)), new_path)
    return _stored_cells(spark, new_path)


def merge_post_loads(spark: SparkSession, folder: str) -> DataFrame:
    """All loads applied in ascending order, newest cell winning, written to a
    new table; returns its cells. Ranking lines by (load, file, line) makes
    one aggregate equal to applying the loads one after another."""
    path = scratch_path(spark, "table")
    ops.write_table(ops.load_cells(post_lines(spark, folder)), path)
    return _stored_cells(spark, path)


def current_table(spark: SparkSession, path: str, **options: int) -> KeyedTable:
    """The post table kept current below ``path`` by :func:`upsert_loads`."""
    return KeyedTable(spark, path, ops.table_schema(), ["row_key"], **options)


def upsert_loads(spark: SparkSession, store_path: str, lines: DataFrame, output_path: str,
                 **options: int) -> DataFrame:
    """Keeps a copy of a stored table up to date with dump loads; returns its cells.

    The first run copies the store to ``output_path``. Each run then applies the loads of ``lines`` that
    the copy lacks, and rewrites only the ranges of row keys that they touch. A run that stops before it has
    written its manifest changes nothing, and running again redoes it.

    A load older than one already applied can't go on top of it. All loads are then applied again, for
    which ``lines`` must hold every load; that leaves the same cells as applying them in order.
    """
    table = current_table(spark, output_path, **options)
    if not table.versions():
        table.merge(ops.read_table(spark, store_path), [])
    given = {row.load_no for row in lines.select("load_no").distinct().collect()}
    applied = table.applied()
    new = given - applied
    if new and applied and min(new) < max(applied):
        if applied - given:
            raise ValueError(f"load {min(new)} is older than an applied one; pass the lines of all loads")
        new = given
    if new:
        changes = ops.dump_layer(lines.where(F.col("load_no").isin(sorted(new))))
        table.merge(changes, applied | given, ops.merge_into_rows)
    return ops.from_family_rows(table.read())


def upsert_loads_into_cell_store(spark: SparkSession, folder: str) -> DataFrame:
    """The existing store brought up to date with every dump load."""
    store = _import_store(spark, folder)
    return upsert_loads(spark, store, post_lines(spark, folder), scratch_path(spark, "upsert"))


def latest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Current value and version count of every stored cell."""
    return ops.latest_cells(post_cells(spark, folder))


def rows_matching_cell_filter(spark: SparkSession, folder: str,
                              tests=ops.QUESTION_TEST) -> DataFrame:
    """Row keys of current stored rows passing the cell tests; a row without
    a tested cell passes."""
    return ops.rows_matching(ops.store_cells(post_cells(spark, folder)), tests)


def answer_mean(table: DataFrame) -> DataFrame:
    """``questions, value``: how many questions of a stored table have an answer
    count, and its mean. Reads only the ``PostInfo`` family; no row if no
    question has a count."""
    counts = (table.where(ops.table_filter())
              .select(strict_int(F.col("PostInfo")["AnswerCount"]).alias("n")).where("n is not null"))
    return (counts.agg(F.count("n").alias("questions"), F.avg(F.col("n").cast("double")).alias("value"))
            .where("questions > 0"))


def run_avg_answers_from_table(spark: SparkSession, table_path: str, output_path: str) -> DataFrame:
    """Writes the mean answer count of the stored table at ``table_path`` as
    one ``metric<TAB>value`` line to the new ``output_path``; returns it."""
    mean = answer_mean(ops.read_table(spark, table_path, ["PostInfo"]))
    write_metric_lines(mean.select(F.lit(post_ops.AVG_ANSWERS_LABEL).alias("metric"), "value"), output_path)
    kv = read_kv(spark, output_path)
    return kv.select(F.col("key").alias("metric"), F.col("value").cast("double").alias("value"))


def avg_answers_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Mean answer count of the questions in the imported store."""
    return run_avg_answers_from_table(spark, _import_store(spark, folder), scratch_path(spark, "avg-answers"))


def run_mean_after_each_load(spark: SparkSession, store_path: str, lines: DataFrame,
                             output_path: str) -> DataFrame:
    """Applies the loads of ``lines`` one by one to the stored table and
    returns the mean answer count after each: ``step, load_no, questions,
    value``, with step 0 for the store as found.

    Each load is one version of the table that :func:`upsert_loads` keeps below
    ``output_path``, so a later run goes on from the last one and a stopped run
    can be repeated.
    """
    for load in sorted(row.load_no for row in lines.select("load_no").distinct().collect()):
        upsert_loads(spark, store_path, lines.where(F.col("load_no") == load), output_path)
    table = current_table(spark, output_path)
    steps = answer_mean(ops.read_table(spark, store_path, ["PostInfo"])).select(
        F.lit(0).alias("step"), F.lit(None).cast("int").alias("load_no"), "questions", "value")
    for version in table.versions()[1:]:
        steps = steps.unionByName(answer_mean(table.read(version).select("PostInfo")).select(
            F.lit(version - 1).alias("step"), F.lit(max(table.applied(version))).alias("load_no"),
            "questions", "value"))
    return steps


def store_mean_after_each_load(spark: SparkSession, folder: str) -> DataFrame:
    """Mean answer count of the existing store, and after each dump load."""
    return run_mean_after_each_load(spark, _import_store(spark, folder), post_lines(spark, folder),
                                    scratch_path(spark, "upsert"))


def posts_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed posts of the current store."""
    return ops.posts_from_cells(ops.store_cells(post_cells(spark, folder)))


def _stored_posts(spark: SparkSession, folder: str) -> DataFrame:
    table = ops.read_table(spark, _import_store(spark, folder), ["PostInfo", "PostEditingInfo"])
    return ops.posts_from_table(table)


def answers_per_user_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Answers per user from the stored table (``PostInfo`` and
    ``PostEditingInfo`` only), written as ``user<TAB>count`` lines."""
    counts = post_ops.answers_per_user(_stored_posts(spark, folder))
    path = scratch_path(spark, "answers-per-user")
    write_kv(counts, "owner_user_id", "answers", path)
    kv = read_kv(spark, path)
    return (kv.select(F.col("key").cast("bigint").alias("owner_user_id"),
                      F.col("value").cast("bigint").alias("answers"))
            .orderBy("owner_user_id"))


def avg_score_by_acceptance_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score of accepted and of other answers from the stored table
    (``PostInfo`` only), written as ``metric<TAB>value`` lines."""
    table = ops.read_table(spark, _import_store(spark, folder), ["PostInfo"])
    posts = ops.posts_from_table(table.withColumn("PostEditingInfo", F.lit(None).cast(
        "struct<OwnerUserId:string>")))
    result = post_ops.avg_score_by_acceptance(posts)
    path = scratch_path(spark, "avg-score")
    write_metric_lines(result, path)
    kv = read_kv(spark, path)
    return kv.select(F.col("key").alias("metric"), F.col("value").cast("double").alias("value"))


def dump_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute of every post line as a routed cell, with its line."""
    return ops.dump_cells(post_lines(spark, folder))


def table_row_order(spark: SparkSession, folder: str) -> DataFrame:
    """Storage order of the loaded table's rows: ``rank, row_key``.

    Ranks are computed without a global window: the row keys are range-
    sorted across partitions, each partition counts its rows, and a running
    sum over the (few) partitions offsets the local positions.
    """
    keys = bulk_load_post_table(spark, folder).select("row_key").distinct()
    return global_rank(keys, "row_key")


def global_rank(df: DataFrame, key: str) -> DataFrame:
    """``rank, key``: 1-based position of each row in ascending ``key``
    order, computed in parallel over range-sorted partitions."""
    ordered = (df.repartitionByRange(key).sortWithinPartitions(key)
               .withColumn("_pos", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_pos"), 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    local = F.col("_pos") - F.shiftleft(F.col("_part"), 33)
    return (ordered.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .select((F.col("_off") + local + 1).alias("rank"), key))


def store_dump_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Cell-by-cell differences between the current store and the merged dump."""
    store = ops.store_cells(post_cells(spark, folder))
    dump = ops.load_cells(post_lines(spark, folder))
    return ops.cell_differences(store, dump)
