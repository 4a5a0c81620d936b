"""Restoring the source database: the cleaned lake tables, cut down to rows that the database accepts as a whole.

The database enforces its references, the lake does not.  A row whose reference names no remaining row is
dropped, and so is everything that refers to it in turn.  Tables are restored parents first, so one pass is
enough; only a reference within a table, like a category's parent, is followed again and again.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.cleaning import reject_records
from shoplake.operators.key_filter import key_filter, may_contain
from shoplake.operators.model import PROCESSED_SPECS
from shoplake.plans.concurrency import run_together
from shoplake.plans.processed import read_processed, write_processed
from shoplake.plans.raw import write_raw_snapshot
from shoplake.schemas import RELATIONS, SOURCE_TABLES
from shoplake.session import run_folder
from shoplake.sources.lake import lake_path, parquet_overwrite, read_table
from shoplake.sources.tables import SourceTables

# The database does not declare the link from a line to its order.
ENFORCED = tuple(relation for relation in RELATIONS if relation[:2] != ("order_details", "order_id"))


def restore_levels() -> list[list[str]]:
    """The source tables in groups: each refers to earlier groups, or to itself, alone."""
    level: dict[str, int] = {}
    for table in SOURCE_TABLES:  # parents come first in it
        level[table] = 1 + max((level[parent] for child, _, parent, _ in ENFORCED if child == table != parent), default=-1)
    return [[t for t in level if level[t] == n] for n in range(max(level.values()) + 1)]


def surviving_keys(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Keys of the rows that stay when rows whose ``column`` names no remaining row are dropped, round by round.

    Each round drops one generation, so there are as many as the longest chain below a lost row.
    """
    left = rows.select(F.col(key).alias("key"), F.col(column).alias("parent"))
    while True:
        lost = left.filter(F.col("parent").isNotNull()).join(left.select(F.col("key").alias("parent")), "parent", "left_anti").select("key")
        lost = lost.checkpoint()
        if lost.isEmpty():
            return left.select("key")
        left = left.join(lost, "key", "left_anti").checkpoint()


def mark_broken(rows: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The rows with ``failed``: their references (column -> table) that name no row of ``parents``.

    A NULL reference never fails.  ``parents`` has the remaining rows of the tables that this one refers to.
    Only the references are shuffled to find those that name no row, and then the few rows that may hold one.
    """
    columns, failed = SOURCE_TABLES[table].columns, []
    rows, nothing = rows.select(*columns), F.array().cast("array<string>")
    marked = rows.withColumn("_suspect", F.lit(False))
    for k, (_, column, parent, key) in enumerate(r for r in ENFORCED if r[0] == table):
        keys = surviving_keys(rows, key, column) if parent == table else parents[parent].select(F.col(key).alias("key"))
        named = rows.select(F.col(column).alias("key")).filter(F.col("key").isNotNull()).distinct()
        lost = named.join(keys, "key", "left_anti")
        marked = may_contain(marked, key_filter(lost, ["key"]), [column], "_lost").withColumn("_suspect", F.col("_suspect") | F.col("_lost")).drop("_lost")
        failed.append((column, parent, lost.select(F.col("key").alias(f"_lost{k}"))))
    sound = marked.filter(~F.col("_suspect")).select(*columns, nothing.alias("failed"))
    if not failed:
        return sound
    suspects = marked.filter("_suspect")
    for k, (column, _, lost) in enumerate(failed):
        suspects = suspects.join(lost, F.col(column) == F.col(f"_lost{k}"), "left")
    names = [F.when(F.col(f"_lost{k}").isNotNull(), F.lit(f"{column} -> {parent}")) for k, (column, parent, _) in enumerate(failed)]
    return sound.unionByName(suspects.select(*columns, F.array_compact(F.array(*names)).alias("failed")))


def read_restored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows of a table that the database accepts, in its own column order."""
    return read_table(spark, lake_path(root, "restored", table), SOURCE_TABLES[table].schema)


def restore_source_database(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Write the acceptable rows of the ten cleaned ``tables``, and the dropped ones with the references that failed.

    Returns one row per table: table_name, cleaned_rows, restored_rows and dropped_rows.
    ``jdbc_append`` loads the restored tables into a database, group by group of
    ``restore_levels``.
    """

    def restore(table: str) -> None:
        parents = {parent: read_restored(spark, root, parent) for child, _, parent, _ in ENFORCED if child == table != parent}
        marked = mark_broken(tables[table], table, parents).persist(StorageLevel.DISK_ONLY)
        try:
            parquet_overwrite(marked.filter(F.size("failed") == 0).drop("failed"), lake_path(root, "restored", table))
            dropped = reject_records(marked.filter(F.size("failed") > 0), SOURCE_TABLES[table], "failed")
            parquet_overwrite(dropped, lake_path(root, "dropped", table))
        finally:
            marked.unpersist()

    for group in restore_levels():
        run_together([lambda t=t: restore(t) for t in group])
    nothing = F.lit(0).cast("bigint")
    counts = [
        part.select(F.lit(t).alias("table_name"), "cleaned_rows", "restored_rows")
        for t in SOURCE_TABLES
        for part in (
            tables[t].agg(F.count("*").alias("cleaned_rows"), nothing.alias("restored_rows")),
            read_restored(spark, root, t).agg(nothing.alias("cleaned_rows"), F.count("*").alias("restored_rows")),
        )
    ]
    sums = reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.sum("cleaned_rows").alias("cleaned_rows"), F.sum("restored_rows").alias("restored_rows")
    )
    return sums.withColumn("dropped_rows", F.col("cleaned_rows") - F.col("restored_rows"))


def restore_source_database_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the ten source tables and restore what the database would accept; row counts per table."""
    root, sources = run_folder(spark, "restore_source_database"), SourceTables(spark, source_dir)
    run_together([lambda t=t: write_raw_snapshot(sources[t], root, t) for t in PROCESSED_SPECS])
    run_together([lambda t=t: write_processed(spark, root, t) for t in PROCESSED_SPECS])
    cleaned = {t: read_processed(spark, root, spec).select(*spec.columns) for t, spec in PROCESSED_SPECS.items()}
    return restore_source_database(spark, root, cleaned)
