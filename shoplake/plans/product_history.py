"""Every version of each product with the time it was valid.

Versions are only ever added to ``product_versions``, so a stopped run loses none.
``dim_products_history`` is derived from them and replaced on every run.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.cleaning import clean_table
from shoplake.schemas import PRODUCTS
from shoplake.session import run_folder
from shoplake.sources.lake import lake_path, parquet_overwrite, read_if_stored, read_table
from shoplake.sources.tables import SourceTables

_VALUES = "product_name string, brand string, price decimal(10,2), cost decimal(10,2), stock_quantity int"
VERSION_SCHEMA = f"product_key string, valid_from timestamp_ntz, {_VALUES}, load bigint"
HISTORY_SCHEMA = f"product_key string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, {_VALUES}"


def product_versions(products: DataFrame) -> DataFrame:
    """The valid rows of a snapshot, one per product and ``updated_time``; ties go to the greatest other columns."""
    versions = clean_table(products, replace(PRODUCTS, key=("product_id", "updated_time"), latest_by=())).kept
    return versions.select(
        F.col("product_id").alias("product_key"),
        F.col("updated_time").alias("valid_from"),
        "product_name",
        "brand",
        "price",
        F.col("cost_price").alias("cost"),
        "stock_quantity",
    )


def newest_load(versions: DataFrame) -> DataFrame:
    """One row per version: the values that the latest load gave it."""
    values = [c for c in versions.columns if c not in ("product_key", "valid_from", "load")]
    newest = versions.groupBy("product_key", "valid_from").agg(F.max_by(F.struct(*values), "load").alias("_v"))
    return newest.select("product_key", "valid_from", "_v.*")


def products_history(versions: DataFrame) -> DataFrame:
    """Versions with the end of their period: the product's next version, or NULL for its current one."""
    following = F.lead("valid_from").over(Window.partitionBy("product_key").orderBy("valid_from"))
    dated = versions.withColumn("valid_to", following)
    values = [c for c in versions.columns if c not in ("product_key", "valid_from")]
    return dated.select("product_key", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *values)


def refresh_products_history(spark: SparkSession, root: str, products: DataFrame) -> DataFrame:
    """Add a snapshot's versions to the stored ones and rebuild ``dim_products_history``.

    Stored versions that the snapshot lacks stay; a version whose values it corrects
    takes the new ones.  Running the same snapshot again adds nothing.
    """
    versions_path = lake_path(root, "serving", "product_versions")
    history_path = lake_path(root, "serving", "dim_products_history")
    new, load = product_versions(products), 0
    stored = read_if_stored(spark, versions_path, VERSION_SCHEMA)
    if stored is not None:
        load = (stored.agg(F.max("load")).first()[0] or 0) + 1
        new = new.subtract(newest_load(stored))
    new.withColumn("load", F.lit(load).cast("bigint")).write.mode("append").parquet(versions_path)
    parquet_overwrite(products_history(newest_load(read_table(spark, versions_path, VERSION_SCHEMA))), history_path)
    return read_table(spark, history_path, HISTORY_SCHEMA)


def products_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product history that starts with this snapshot."""
    return refresh_products_history(spark, run_folder(spark, "dim_products_history"), SourceTables(spark, source_dir)["products"])
