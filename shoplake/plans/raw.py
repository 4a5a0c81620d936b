"""The raw layer: daily full snapshots of the source tables.

Each snapshot copies every row and column as given (repeats, versions, orphans and
NULLs included) and replaces the previous snapshot as a whole.  Tables with a
partition column get one folder per value; orders and order lines get
``date_folder``, the day of their own ``created_time``.  Snapshots are read back
with an explicit schema, so a boolean or numeric partition column keeps its type
and ``date_folder`` stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.dates import date_folder
from shoplake.functions.text import parse_true, strict_date, strict_int
from shoplake.schemas import ALL_TABLES, COUPON, COUPON_SEED, lake_name
from shoplake.session import run_folder
from shoplake.sources.lake import lake_path, read_table, write_table
from shoplake.sources.tables import SourceTables

DATED = {"shop_orders", "order_details"}


def raw_schema(table: str) -> T.StructType:
    """The raw snapshot's schema: the source columns, plus date_folder for orders and lines."""
    schema = ALL_TABLES[table].schema
    if table in DATED:
        schema = schema.add("date_folder", "string")
    return schema


def snapshot_rows(df: DataFrame, table: str) -> DataFrame:
    """The rows a snapshot stores: the table's columns, plus date_folder where it applies."""
    spec = ALL_TABLES[table]
    out = spec.conform(df)
    if table in DATED:
        out = out.withColumn("date_folder", date_folder("created_time"))
    return out


def write_raw_snapshot(df: DataFrame, root: str, table: str) -> str:
    """Replace the raw snapshot of ``table`` with the rows of ``df``; returns its path."""
    path = lake_path(root, "raw", lake_name(table))
    write_table(snapshot_rows(df, table), path, ALL_TABLES[table].raw_partition)
    return path


def read_raw(spark: SparkSession, root: str, table: str, restore_empty: bool = False) -> DataFrame:
    """A raw snapshot, read back with its own column order and types.

    A folder name cannot tell an empty text from NULL: both come back NULL.  With
    ``restore_empty`` a NULL in a text partition column that the source database
    declares NOT NULL is read as the empty string it must have been.
    """
    schema = raw_schema(table)
    df = read_table(spark, lake_path(root, "raw", lake_name(table)), schema).select(*[f.name for f in schema.fields])
    spec = ALL_TABLES[table]
    part = spec.raw_partition
    if restore_empty and part in spec.required and isinstance(schema[part].dataType, T.StringType):
        df = df.withColumn(part, F.coalesce(F.col(part), F.lit("")))
    return df


def coupon_from_seed(seed: DataFrame) -> DataFrame:
    """The coupon source table built from the CSV seed, row by row, all rows kept.

    discount_percentage: the integer its text spells after trimming blanks, else NULL;
    expired_time: the ``yyyy-MM-dd`` date it spells, else NULL; is_active: true when
    the field was omitted (NULL), else true only for ``true`` in any letter case.
    """
    s = COUPON_SEED.conform(seed)
    return s.select(
        "coupon_id",
        strict_int("discount_percentage").alias("discount_percentage"),
        "type",
        strict_date("expired_time").alias("expired_time"),
        F.when(F.col("is_active").isNull(), F.lit(True)).otherwise(parse_true("is_active")).alias("is_active"),
    )


def raw_snapshot_job(spark: SparkSession, source_dir: str, table: str, root: str | None = None) -> DataFrame:
    """Snapshot one source table into the raw layer and read it back."""
    root = root or run_folder(spark, f"raw_{table}")
    write_raw_snapshot(SourceTables(spark, source_dir)[table], root, table)
    return read_raw(spark, root, table)


def raw_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily snapshot of categories into the raw layer, unpartitioned."""
    return raw_snapshot_job(spark, source_dir, "categories")


def raw_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily snapshot of customers into the raw layer, by membership flag."""
    return raw_snapshot_job(spark, source_dir, "customers")


def raw_loyalty_program_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily snapshot of loyalty accounts into the raw layer, unpartitioned."""
    return raw_snapshot_job(spark, source_dir, "loyalty_program")


def raw_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily snapshot of products into the raw layer, by category."""
    return raw_snapshot_job(spark, source_dir, "products")


def raw_vendors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily snapshot of vendors into the raw layer, by vendor type."""
    return raw_snapshot_job(spark, source_dir, "shop_vendors")


def raw_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily snapshot of orders into the raw layer, by creation day."""
    return raw_snapshot_job(spark, source_dir, "shop_orders")


def raw_order_details_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily snapshot of order lines into the raw layer, by the line's own creation day."""
    return raw_snapshot_job(spark, source_dir, "order_details")


def raw_shipments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily snapshot of shipments into the raw layer, by status."""
    return raw_snapshot_job(spark, source_dir, "shipments")


def raw_product_review_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily snapshot of reviews into the raw layer, by rating text."""
    return raw_snapshot_job(spark, source_dir, "product_review")


def raw_customer_support_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily snapshot of support tickets into the raw layer, by issue type."""
    return raw_snapshot_job(spark, source_dir, "customer_support")


def raw_coupon_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the coupon table from its seed, snapshot it by type, read it back."""
    root = run_folder(spark, "raw_coupon")
    coupons = coupon_from_seed(SourceTables(spark, source_dir)["coupon_seed"])
    write_raw_snapshot(coupons, root, COUPON.name)
    return read_raw(spark, root, COUPON.name)


def raw_customer_coupons_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily snapshot of customer coupon assignments into the raw layer, by used flag."""
    return raw_snapshot_job(spark, source_dir, "customer_coupons")
