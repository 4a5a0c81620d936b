"""Data quality jobs over a snapshot folder: the source schema's rules, checked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import quality as Q
from shoplake.schemas import ALL_TABLES, COUPON_SEED, RELATIONS, SOURCE_TABLES
from shoplake.sources.inspect import table_inspect
from shoplake.sources.tables import SourceTables
from shoplake.functions.text import location_key
from pyspark.sql import functions as F


def check_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every required column of the ten source tables."""
    src = SourceTables(spark, source_dir)
    return Q.check_not_null({t: src[t] for t in SOURCE_TABLES}, SOURCE_TABLES)


def check_primary_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values found on more than one row, per source table."""
    src = SourceTables(spark, source_dir)
    frames = [Q.check_primary_key(src[t], t, list(spec.key)) for t, spec in SOURCE_TABLES.items()]
    return reduce(DataFrame.unionByName, frames)


def check_foreign_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """References to rows that do not exist, for every relation of the source schema."""
    src = SourceTables(spark, source_dir)
    frames = [Q.check_foreign_key(src[c], c, cc, src[p], pc) for c, cc, p, pc in RELATIONS]
    return reduce(DataFrame.unionByName, frames)


TYPE_CHECKED = (
    "categories",
    "customers",
    "products",
    "shop_vendors",
    "shop_orders",
    "order_details",
    "shipments",
    "product_review",
    "loyalty_program",
    "customer_support",
    "coupon_seed",
)

# Columns of the coupon seed file that are text meant as numbers and dates.
COUPON_SEED_INTEGERS, COUPON_SEED_DATES = ("discount_percentage",), ("expired_time",)


def check_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Over-long text in every table, and seed text that does not parse to its type."""
    src = SourceTables(spark, source_dir)
    parsed = {COUPON_SEED.name: {"integers": COUPON_SEED_INTEGERS, "dates": COUPON_SEED_DATES}}
    frames = [Q.check_types(src[t], ALL_TABLES[t], **parsed.get(t, {})) for t in TYPE_CHECKED]
    return reduce(DataFrame.unionByName, frames).distinct()


INSPECTED = (
    "categories",
    "customers",
    "loyalty_program",
    "products",
    "shop_vendors",
    "shop_orders",
    "order_details",
    "shipments",
    "product_review",
    "customer_support",
    "coupon_seed",
    "change_events",
)


def table_inspect_job(spark: SparkSession, source_dir: str, show_rows: int = 20) -> DataFrame:
    """Columns, types and row counts of the twelve tables; prints a few rows of each."""
    # without a declared schema, so that the stored columns are described
    tables = {t: spark.read.parquet(f"{source_dir}/{t}.parquet") for t in INSPECTED}
    return table_inspect(spark, tables, show_rows=show_rows)


def location_key_collisions(customers: DataFrame) -> DataFrame:
    """Location keys shared by two or more different location texts.

    Texts are made distinct first, then counted per key; only keys with two or more
    texts are collected, and such groups hold a handful of texts at most.
    """
    texts = customers.select("location").filter(F.col("location").isNotNull()).distinct()
    keyed = texts.select(location_key("location").alias("location_key"), "location")
    shared = keyed.groupBy("location_key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return (
        keyed.join(shared.select("location_key"), "location_key", "left_semi")
        .groupBy("location_key")
        .agg(F.array_sort(F.collect_list("location")).alias("locations"))
    )


def location_key_collisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location keys shared by different customer location texts."""
    return location_key_collisions(SourceTables(spark, source_dir)["customers"])
