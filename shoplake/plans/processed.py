"""The processed layer: raw snapshots cleaned into one row per key, rejects kept.

Each processed table is read from its raw snapshot, cleaned in three steps (see
``shoplake.operators.cleaning.clean_table``), written partitioned like its raw
snapshot, and every row set aside is written to one rejects table, partitioned by
source table, with the reasons it was set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators import cleaning as C
from shoplake.operators.model import PROCESSED_SPECS
from shoplake.plans.concurrency import run_together
from shoplake.plans.raw import read_raw, write_raw_snapshot
from shoplake.schemas import CUSTOMERS, ORDER_DETAILS, SHOP_ORDERS, TableSpec, lake_name
from shoplake.session import run_folder
from shoplake.sources.lake import lake_path, read_table, write_table
from shoplake.sources.tables import SourceTables

REJECTS_SCHEMA = "row_key string, reasons array<string>, record string, copies bigint, table_name string"
DATED = {"shop_orders", "order_details"}


def processed_schema(spec: TableSpec) -> T.StructType:
    """The processed table's schema: the source columns, plus date_folder for orders and lines."""
    schema = spec.schema
    if spec.name in DATED:
        schema = schema.add("date_folder", "string")
    return schema


def read_processed(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """A processed table with its own types.

    A required text partition column cannot be NULL in this layer, so a NULL read
    back from its folder name was an empty string when written.
    """
    df = read_table(spark, lake_path(root, "processed", lake_name(spec.name)), processed_schema(spec))
    part = spec.raw_partition
    if part and part in spec.required and isinstance(df.schema[part].dataType, T.StringType):
        df = df.withColumn(part, F.coalesce(F.col(part), F.lit("")))
    return df.select(*[f.name for f in processed_schema(spec).fields])


def write_rejects(rejects: DataFrame, root: str, table: str) -> None:
    """Replace the rejects of one table: its own ``table_name=<table>`` folder of the rejects table.

    Each table's folder is written on its own, so tables can be cleaned concurrently
    and a rerun of one table replaces only its rejects.
    """
    path = f"{lake_path(root, 'rejects', 'rejects')}/table_name={table}"
    rejects.select("row_key", "reasons", "record", "copies").write.mode("overwrite").parquet(path)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rejects table: every set-aside row of every table, with reasons and copies."""
    return read_table(spark, lake_path(root, "rejects", "rejects"), REJECTS_SCHEMA)


def clean_from_raw(spark: SparkSession, root: str, table: str) -> C.Cleaned:
    """Clean one table read from its raw snapshot."""
    spec = PROCESSED_SPECS[table]
    raw = read_raw(spark, root, table, restore_empty=True).select(*spec.columns)
    return C.clean_table(raw, spec, with_date_folder=table in DATED, in_place=True, gather_by=spec.raw_partition)


def write_processed(spark: SparkSession, root: str, table: str) -> None:
    """Clean one raw table into the processed layer and record its rejects.

    The raw snapshot has the folders of the processed table, so most rows go from
    folder to folder without a shuffle.
    """
    cleaned = clean_from_raw(spark, root, table)
    cleaned.repeated.persist()
    try:
        path = lake_path(root, "processed", lake_name(table))
        write_table(cleaned.kept, path, PROCESSED_SPECS[table].raw_partition, gathered=True)
        write_rejects(cleaned.rejects, root, table)
    finally:
        cleaned.repeated.unpersist()


def processed_table_job(spark: SparkSession, source_dir: str, table: str, root: str | None = None) -> DataFrame:
    """Snapshot one source table to raw, clean it into processed, return the processed rows."""
    root = root or run_folder(spark, f"processed_{table}")
    src = SourceTables(spark, source_dir)
    write_raw_snapshot(src[table], root, table)
    write_processed(spark, root, table)
    return read_processed(spark, root, PROCESSED_SPECS[table])


def processed_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories cleaned into the processed layer; rejects written with reasons."""
    return processed_table_job(spark, source_dir, "categories")


def processed_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers cleaned into the processed layer (by membership flag); rejects written."""
    return processed_table_job(spark, source_dir, "customers")


def processed_loyalty_program_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loyalty accounts cleaned into the processed layer; rejects written."""
    return processed_table_job(spark, source_dir, "loyalty_program")


def processed_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products cleaned into the processed layer (by category); rejects written."""
    return processed_table_job(spark, source_dir, "products")


def processed_vendors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendors cleaned into the processed layer (by type); rejects written."""
    return processed_table_job(spark, source_dir, "shop_vendors")


def processed_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders cleaned from their raw snapshot into the processed layer (by day); rejects written."""
    return processed_table_job(spark, source_dir, "shop_orders")


def processed_order_details_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines cleaned from their raw snapshot into the processed layer (by day); rejects written."""
    return processed_table_job(spark, source_dir, "order_details")


def processed_shipments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments cleaned into the processed layer (by status); rejects written."""
    return processed_table_job(spark, source_dir, "shipments")


def processed_product_review_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews cleaned into the processed layer (by rating text); rejects written."""
    return processed_table_job(spark, source_dir, "product_review")


def processed_customer_support_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support tickets cleaned into the processed layer (by issue type); rejects written."""
    return processed_table_job(spark, source_dir, "customer_support")


def processed_layer(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Clean every raw table (or the ones named) into the processed layer.

    Returns per table its input rows, kept rows and rows set aside.  The counts of
    all tables are computed by one Spark job over the written tables.
    """
    names = tables or list(PROCESSED_SPECS)
    run_together([lambda t=t: write_processed(spark, root, t) for t in names])
    counts = []
    for t in names:
        counts.append(read_raw(spark, root, t).agg(F.count(F.lit(1)).alias("input_rows"), F.lit(0).alias("kept_rows")).withColumn("table_name", F.lit(t)))
        counts.append(
            read_processed(spark, root, PROCESSED_SPECS[t])
            .agg(F.lit(0).alias("input_rows"), F.count(F.lit(1)).alias("kept_rows"))
            .withColumn("table_name", F.lit(t))
        )
    per_table = reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.sum("input_rows").alias("input_rows"), F.sum("kept_rows").alias("kept_rows")
    )
    return per_table.select(
        "table_name",
        F.col("input_rows").cast("bigint").alias("input_rows"),
        F.col("kept_rows").cast("bigint").alias("kept_rows"),
        (F.col("input_rows") - F.col("kept_rows")).cast("bigint").alias("set_aside_rows"),
    )


def processed_layer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot the ten source tables to raw, then clean all of them in one job."""
    root = run_folder(spark, "processed_layer")
    src = SourceTables(spark, source_dir)
    run_together([lambda t=t: write_raw_snapshot(src[t], root, t) for t in PROCESSED_SPECS])
    return processed_layer(spark, root)


# Cleaning steps on their own, over the source tables.


def clean_nulls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer row with the required columns it lacks; rejects are written."""
    marked = C.clean_nulls(SourceTables(spark, source_dir)["customers"], CUSTOMERS)
    root = run_folder(spark, "clean_nulls")
    rejects = C.reject_records(C.count_copies(marked.filter(F.size("missing") > 0).withColumnRenamed("missing", "reasons")), CUSTOMERS)
    write_rejects(rejects, root, CUSTOMERS.name)
    return marked


def clean_invalid_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with the value rules it breaks; rejects are written."""
    marked = C.clean_invalid(SourceTables(spark, source_dir)["order_details"], ORDER_DETAILS)
    root = run_folder(spark, "clean_invalid")
    write_rejects(C.reject_records(C.count_copies(marked.filter(F.size("reasons") > 0)), ORDER_DETAILS), root, ORDER_DETAILS.name)
    return marked


def clean_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of each order; repeats and older versions are written as rejects."""
    orders = SHOP_ORDERS.conform(SourceTables(spark, source_dir)["shop_orders"])
    kept = C.latest_per_key(orders, SHOP_ORDERS.key, SHOP_ORDERS.latest_by)
    root = run_folder(spark, "clean_duplicates")
    set_aside = C.superseded_rows(orders, SHOP_ORDERS.key, SHOP_ORDERS.latest_by).withColumn("reasons", F.array(F.lit("duplicate")))
    write_rejects(C.reject_records(set_aside, SHOP_ORDERS), root, SHOP_ORDERS.name)
    return kept


def rejects_summary(rejects: DataFrame) -> DataFrame:
    """Set-aside rows per table and reason: table_name, reason, rows.

    A row set aside for several reasons counts once under each of them; rows counts
    each set-aside row, copies included.
    """
    return (
        rejects.select("table_name", F.explode("reasons").alias("reason"), "copies")
        .groupBy("table_name", "reason")
        .agg(F.sum("copies").cast("bigint").alias("rows"))
    )


def rejects_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the ten source tables into a fresh processed layer and count its rejects by reason."""
    root = run_folder(spark, "rejects_summary")
    src = SourceTables(spark, source_dir)
    run_together([lambda t=t: write_raw_snapshot(src[t], root, t) for t in PROCESSED_SPECS])
    run_together([lambda t=t: write_processed(spark, root, t) for t in PROCESSED_SPECS])
    return rejects_summary(read_rejects(spark, root))
