"""The warehouse: the star loaded with the warehouse's own column types.

Loads match columns by name (never by position), cast them to the warehouse types
(keys as text, membership as 0 or 1, counts as 64-bit) and replace the target
table on every run.  The target is a Parquet table under the lake root by default, or
what a ``Warehouse`` says: files of another format, or a database.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.records import json_records
from shoplake.operators import model as Mdl
from shoplake.plans.serving import build_serving_table
from shoplake.schemas import STAR_COMMENTS, WAREHOUSE_TABLES
from shoplake.session import run_folder
from shoplake.sources.jdbc import jdbc_append, jdbc_scan
from shoplake.sources.lake import lake_path, read_table
from shoplake.sources.tables import SourceTables


def conform_warehouse(df: DataFrame, table: str) -> DataFrame:
    """Columns of ``df`` matched by name to a warehouse table, in its order and types.

    Booleans become 0 or 1; every other column is cast to its warehouse type.  Each
    column carries its description as its comment, which Spark stores with the table.
    """
    star = WAREHOUSE_TABLES[table]
    out = []
    for f in star.schema.fields:
        c = F.col(f.name)
        if dict(df.dtypes).get(f.name) == "boolean":
            c = F.when(c, F.lit(1)).when(~c, F.lit(0))
        out.append(c.cast(f.dataType).alias(f.name, metadata={"comment": STAR_COMMENTS[f.name]}))
    return df.select(*out)


def filter_paid(fact: DataFrame) -> DataFrame:
    """Fact rows whose payment status is exactly ``paid``; order status is ignored."""
    return fact.filter(F.col("payment_status") == F.lit("paid"))


def warehouse_rows(serving: DataFrame, table: str) -> DataFrame:
    """The rows a warehouse load writes for one serving table."""
    if table == "fact_orders":
        serving = filter_paid(serving)
    return conform_warehouse(serving, table)


def write_warehouse(rows: DataFrame, root: str, table: str, sort: bool = False, mode: str = "overwrite") -> str:
    """Replace a warehouse table; with ``sort`` it is stored clustered on its sort key.

    ``mode="append"`` adds the rows to what is there instead, as a warehouse fed by
    repeated full snapshots would; the default replaces, so a rerun never doubles rows.

    Clustering range-partitions the rows on the sort key and sorts each partition, so
    each file holds one key range, sorted, and ranges of different files do not
    overlap; Parquet min/max statistics then let a lookup by key skip other files.
    """
    path = lake_path(root, "warehouse", table)
    if sort:
        key = list(WAREHOUSE_TABLES[table].sort_key)
        rows = rows.repartitionByRange(*key).sortWithinPartitions(*key)
    rows.write.mode(mode).parquet(path)
    return path


def read_warehouse(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A warehouse table read back with the warehouse types."""
    return read_table(spark, lake_path(root, "warehouse", table), WAREHOUSE_TABLES[table].schema)


class Warehouse(Protocol):
    """Where a refresh stores the warehouse tables."""

    def write(self, rows: DataFrame, table: str) -> None:
        """Replace the table."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The table's rows with the warehouse types."""


@dataclass(frozen=True)
class FileWarehouse:
    """Tables as files under a lake root, in any format that Spark writes with its types (``parquet``, ``orc``, ...)."""

    root: str
    file_format: str = "parquet"

    def write(self, rows: DataFrame, table: str) -> None:
        rows.write.mode("overwrite").format(self.file_format).save(lake_path(self.root, "warehouse", table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        schema = WAREHOUSE_TABLES[table].schema
        return spark.read.schema(schema).format(self.file_format).load(lake_path(self.root, "warehouse", table))


@dataclass(frozen=True)
class DatabaseWarehouse:
    """Tables of a database that JDBC reaches; ``properties`` hold the driver class and the credentials."""

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    def write(self, rows: DataFrame, table: str) -> None:
        jdbc_append(rows, self.url, table, self.properties, mode="overwrite")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return conform_warehouse(jdbc_scan(spark, self.url, table, self.properties), table)


def column_checksums(rows: DataFrame, table: str) -> DataFrame:
    """What each column holds, whatever the order of the rows: table_name, column_name, row_count, null_count, checksum.

    The checksum is the sum of the CRC-32 of each value's text, repeated values
    included.  Equal sums before and after a transfer show that nothing changed.
    """
    total = T.DecimalType(38, 0)
    sums = [
        F.struct(
            F.lit(name).alias("column_name"), F.count("*").alias("row_count"), F.count_if(F.col(name).isNull()).alias("null_count"),
            F.coalesce(F.sum(F.crc32(F.col(name).cast("string").cast("binary")).cast(total)), F.lit(0)).cast(total).alias("checksum"),
        )
        for name in rows.columns
    ]
    return rows.agg(F.array(*sums).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns"))


def warehouse_checksums(spark: SparkSession, warehouse: Warehouse, tables: list[str]) -> DataFrame:
    """``column_checksums`` of stored warehouse tables."""
    return reduce(DataFrame.unionByName, [column_checksums(warehouse.read(spark, t), t) for t in tables])


def load_job(spark: SparkSession, source_dir: str, table: str, sort: bool = False, derive_calendar: bool = False) -> DataFrame:
    """Build a star table from the sources, load it into the warehouse, read it back."""
    root = run_folder(spark, f"load_{table}")
    shop = Mdl.Shop.from_sources(SourceTables(spark, source_dir), in_place=True)
    rows = build_serving_table(shop, table, derive_calendar=derive_calendar, spark=spark)
    write_warehouse(warehouse_rows(rows, table), root, table, sort=sort)
    return read_warehouse(spark, root, table)


def load_dim_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category dimension loaded into the warehouse (keys as text)."""
    return load_job(spark, source_dir, "dim_category")


def load_dim_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension loaded into the warehouse (membership 0/1, points 64-bit)."""
    return load_job(spark, source_dir, "dim_customer")


def load_dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar over the days the order lines span, loaded into the warehouse."""
    return load_job(spark, source_dir, "dim_date", derive_calendar=True)


def load_dim_location_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension loaded into the warehouse unchanged."""
    return load_job(spark, source_dir, "dim_location")


def load_dim_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension loaded into the warehouse (stock 64-bit)."""
    return load_job(spark, source_dir, "dim_products")


def load_dim_shipments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shipment dimension loaded into the warehouse (key as text)."""
    return load_job(spark, source_dir, "dim_shipments")


def load_dim_vendors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vendor dimension loaded into the warehouse unchanged."""
    return load_job(spark, source_dir, "dim_vendors")


def load_fact_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The paid order fact loaded into the warehouse (ids as text, quantity 64-bit)."""
    return load_job(spark, source_dir, "fact_orders")


def sorted_fact_write_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The paid fact stored clustered on (order_id, order_detail_id), read back."""
    return load_job(spark, source_dir, "fact_orders", sort=True)


def export_json(rows: DataFrame, key: str, path: str) -> None:
    """Write a table as JSON lines, one object per row, NULLs and non-ASCII text kept."""
    rows.select(json_records(rows).alias("value")).write.mode("overwrite").text(path)


def read_json_export(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The exported JSON lines with the key taken from each record."""
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", f"$.{key}").alias(key), F.col("value").alias("json"))


def warehouse_json_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the warehouse product table as JSON lines and read the records back."""
    root = run_folder(spark, "warehouse_json_export")
    shop = Mdl.Shop.from_sources(SourceTables(spark, source_dir))
    rows = warehouse_rows(build_serving_table(shop, "dim_products"), "dim_products")
    path = lake_path(root, "export", "dim_products_json")
    export_json(rows, "product_key", path)
    return read_json_export(spark, path, "product_key")
