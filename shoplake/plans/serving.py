"""The serving layer: the star schema written to the lake.

Dimensions are overwritten on every run (they keep no history).  The fact is
written with one folder per day key (``time_id``); ``refresh_fact_incremental``
rewrites only the day folders whose rows changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.dates import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START, calendar, calendar_from_days
from shoplake.operators import model as Mdl
from shoplake.operators.cleaning import latest_per_key
from shoplake.operators.star import star_join
from shoplake.plans.processed import read_processed
from shoplake.schemas import CATEGORIES, CUSTOMERS, LOYALTY_PROGRAM, ORDER_DETAILS, PRODUCTS, SHIPMENTS, SHOP_ORDERS, SHOP_VENDORS
from shoplake.session import run_folder
from shoplake.sources.lake import lake_path, parquet_partitioned_overwrite, read_if_stored, read_table, replace_partitions, write_table
from shoplake.sources.tables import SourceTables
from shoplake.plans.raw import read_raw

SERVING_SCHEMAS: dict[str, str] = {
    "dim_category": "category_key bigint, category_name string, parent_category_id bigint",
    "dim_products": (
        "product_key string, product_name string, brand string, current_price decimal(10,2), "
        "cost decimal(10,2), stock_quantity int"
    ),
    "dim_shipments": "shipment_key bigint, carrier string, status string",
    "dim_vendors": (
        "vendor_key string, name string, email string, representative_phone string, type string, "
        "expense decimal(15,2), revenue decimal(15,2)"
    ),
    "dim_location": "location_key string, country string, city string, district string",
    "dim_customer": (
        "customer_key string, customer_name string, customer_email string, customer_phone string, "
        "is_member boolean, customer_status string, loyalty_points int"
    ),
    "dim_date": (
        "date_key string, full_date date, day tinyint, month tinyint, quarter tinyint, year smallint, "
        "day_of_week string, is_weekend tinyint"
    ),
    "fact_orders": (
        "order_id string, order_detail_id bigint, time_id string, location_id string, customer_id string, "
        "product_id string, category_id bigint, shipment_id bigint, quantity int, price decimal(10,2), "
        "cost_price decimal(10,2), order_status string, payment_status string"
    ),
}

FACT_PARTITION = "time_id"


def shop_from_processed(spark: SparkSession, root: str) -> Mdl.Shop:
    """The cleaned shop read from the processed layer (categories from the raw layer,
    exact copies counted once, since the star keeps categories cleaning would drop)."""
    return Mdl.Shop(
        categories=lambda: latest_per_key(read_raw(spark, root, "categories"), CATEGORIES.key, CATEGORIES.latest_by),
        customers=lambda: read_processed(spark, root, CUSTOMERS),
        loyalty=lambda: read_processed(spark, root, LOYALTY_PROGRAM),
        products=lambda: read_processed(spark, root, PRODUCTS),
        vendors=lambda: latest_per_key(read_raw(spark, root, "shop_vendors"), SHOP_VENDORS.key, SHOP_VENDORS.latest_by),
        orders=lambda: read_processed(spark, root, SHOP_ORDERS),
        lines=lambda: read_processed(spark, root, ORDER_DETAILS),
        shipments=lambda: read_processed(spark, root, SHIPMENTS),
    )


def build_serving_table(
    shop: Mdl.Shop,
    name: str,
    calendar_bounds: tuple[dt.date | str, dt.date | str] | None = None,
    derive_calendar: bool = False,
    spark: SparkSession | None = None,
) -> DataFrame:
    """One star table from the cleaned shop."""
    if name == "dim_category":
        return Mdl.dim_category(shop.categories)
    if name == "dim_products":
        return Mdl.dim_products(shop.products)
    if name == "dim_shipments":
        return Mdl.dim_shipments(shop.shipments)
    if name == "dim_vendors":
        return Mdl.dim_vendors(shop.vendors)
    if name == "dim_location":
        return Mdl.dim_location(shop.customers)
    if name == "dim_customer":
        return Mdl.dim_customer(shop.customers, shop.loyalty)
    if name == "dim_date":
        if derive_calendar:
            days = shop.lines.select(F.to_date("created_time").alias("day"))
            return calendar_from_days(days, "day")
        start, end = calendar_bounds or (DEFAULT_CALENDAR_START, DEFAULT_CALENDAR_END)
        return calendar(spark or SparkSession.builder.getOrCreate(), start, end)
    if name == "fact_orders":
        return Mdl.fact_orders(shop)
    raise KeyError(name)


def write_serving(df: DataFrame, root: str, name: str) -> None:
    """Replace a serving table (the fact by day key)."""
    write_table(df, lake_path(root, "serving", name), FACT_PARTITION if name == "fact_orders" else None)


def read_serving(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A serving table read back with its own types."""
    schema = T.StructType.fromDDL(SERVING_SCHEMAS[name])
    return read_table(spark, lake_path(root, "serving", name), schema).select(*schema.fieldNames())


def read_fact_between(spark: SparkSession, root: str, first_day: dt.date | str, last_day: dt.date | str) -> DataFrame:
    """Fact rows of the days from ``first_day`` to ``last_day``, both included.

    The filter is on the partition column, so Spark lists and reads only those day
    folders (partition pruning) instead of the whole fact.
    """
    first = F.date_format(F.lit(str(first_day)).cast("date"), "yyyyMMdd")
    last = F.date_format(F.lit(str(last_day)).cast("date"), "yyyyMMdd")
    fact = read_serving(spark, root, "fact_orders")
    return fact.filter((F.col(FACT_PARTITION) >= first) & (F.col(FACT_PARTITION) <= last))


def serving_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Clean the sources, build one star table, overwrite it in the serving layer, read it back."""
    root = run_folder(spark, name)
    shop = Mdl.Shop.from_sources(SourceTables(spark, source_dir), in_place=True)
    write_serving(build_serving_table(shop, name), root, name)
    return read_serving(spark, root, name)


def dim_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category dimension, written to the serving layer and read back."""
    return serving_job(spark, source_dir, "dim_category")


def dim_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension, written to the serving layer and read back."""
    return serving_job(spark, source_dir, "dim_products")


def dim_shipments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shipment dimension, written to the serving layer and read back."""
    return serving_job(spark, source_dir, "dim_shipments")


def dim_vendors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vendor dimension, written to the serving layer and read back."""
    return serving_job(spark, source_dir, "dim_vendors")


def dim_location_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension, written to the serving layer and read back."""
    return serving_job(spark, source_dir, "dim_location")


def dim_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension, written to the serving layer and read back."""
    return serving_job(spark, source_dir, "dim_customer")


def dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar over the days the order lines span, bounds derived from the data."""
    root = run_folder(spark, "dim_date")
    shop = Mdl.Shop.from_sources(SourceTables(spark, source_dir))
    write_serving(build_serving_table(shop, "dim_date", derive_calendar=True), root, "dim_date")
    return read_serving(spark, root, "dim_date")


def fact_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact, written to the serving layer by day key and read back."""
    return serving_job(spark, source_dir, "fact_orders")


def star_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact widened with its six dimensions (calendar over its default bounds)."""
    shop = Mdl.Shop.from_sources(SourceTables(spark, source_dir), in_place=True)
    return star_join(
        lambda widen: Mdl.fact_orders(shop, widen=widen),
        Mdl.dim_customer(shop.customers, shop.loyalty),
        Mdl.dim_location(shop.customers),
        Mdl.dim_products(shop.products),
        Mdl.dim_category(shop.categories),
        Mdl.dim_shipments(shop.shipments),
        calendar(spark),
    )


def _day_fingerprints(fact: DataFrame) -> DataFrame:
    """Per day: row count and two order-free sums of row hashes (96 bits in all)."""
    row = [F.col(c) for c in fact.columns if c != FACT_PARTITION]
    return fact.groupBy(FACT_PARTITION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*row).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*row).cast("decimal(38,0)")).alias("h2"),
    )


def refresh_fact_incremental(spark: SparkSession, fact: DataFrame, path: str) -> list[str]:
    """Rewrite only the day folders of the stored fact whose rows changed.

    Each day's rows are summarised by a count and two sums of row hashes, on both
    the new fact and the stored one (one aggregate each, one short row per day).  Days
    whose summaries differ are computed again, from their own lines alone, and replaced;
    every other folder stays in place.  A day that the inputs no longer have gets an empty
    folder.  A rerun with unchanged inputs writes nothing.  Where nothing is stored yet, the
    fact is written at once.  Returns the day keys rewritten.
    """
    schema = T.StructType.fromDDL(SERVING_SCHEMAS["fact_orders"])
    fact = fact.select(*schema.fieldNames())
    stored = read_if_stored(spark, path, schema)
    if stored is None:
        parquet_partitioned_overwrite(fact, path, FACT_PARTITION)
        return sorted(row[0] for row in read_table(spark, path, schema).select(FACT_PARTITION).distinct().collect())
    old = {row[0]: row for row in _day_fingerprints(stored).collect()}
    new = {row[0]: row for row in _day_fingerprints(fact).collect()}
    days = sorted(day for day in old.keys() | new.keys() if old.get(day) != new.get(day))
    if days:
        replace_partitions(fact.filter(F.col(FACT_PARTITION).isin(days)), path, FACT_PARTITION, days)
    return days


def fact_orders_incremental_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the stored fact day by day and return it read back.

    On a fresh folder the first run writes every day; later runs rewrite only the
    days whose rows changed.
    """
    root = root or run_folder(spark, "fact_orders_incremental")
    path = lake_path(root, "serving", "fact_orders")
    shop = Mdl.Shop.from_sources(SourceTables(spark, source_dir), in_place=True)
    refresh_fact_incremental(spark, Mdl.fact_orders(shop), path)
    return read_serving(spark, root, "fact_orders")
