"""Describes the warehouse for whoever writes SQL over it, analyst or assistant."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.model import Shop
from shoplake.plans.concurrency import run_together
from shoplake.plans.serving import build_serving_table
from shoplake.plans.warehouse import warehouse_rows, write_warehouse
from shoplake.schemas import STAR_EDGES, WAREHOUSE_TABLES
from shoplake.session import run_folder
from shoplake.sources.tables import SourceTables

MOST_KNOWN_VALUES = 20


def few_valued(table: DataFrame) -> list[str]:
    """The text columns that may have at most MOST_KNOWN_VALUES values.

    A sketch cannot overrate so few values by more than one or two, so no such column
    is missed, and columns with many values are never gathered.
    """
    texts = [name for name, kind in table.dtypes if kind == "string"]
    counts = table.agg(*[F.approx_count_distinct(c).alias(c) for c in texts]).first()
    return [c for c in texts if counts[c] <= MOST_KNOWN_VALUES + 5]


def describe_table(name: str, table: DataFrame) -> DataFrame:
    """One row per column: type, description, the dimension column it leads to, and its values if they are few."""
    few = few_valued(table)
    values = table.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in few], F.lit(1).alias("_one"))
    rows = []
    for field in table.schema.fields:
        known = F.when(F.size(field.name) <= MOST_KNOWN_VALUES, F.col(field.name)) if field.name in few else F.lit(None)
        edge = STAR_EDGES.get(field.name) if name == "fact_orders" else None
        rows.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(field.metadata["comment"]).alias("description"),
                F.lit(".".join(edge) if edge else None).cast("string").alias("refers_to"),
                known.cast("array<string>").alias("known_values"),
            )
        )
    return values.select(F.inline(F.array(*rows)))


def warehouse_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the eight warehouse tables and describe every column from what is stored."""
    root = run_folder(spark, "warehouse_catalog")
    shop = Shop.from_sources(SourceTables(spark, source_dir))
    paths: dict[str, str] = {}

    def load(name: str) -> None:
        rows = build_serving_table(shop, name, derive_calendar=True, spark=spark)
        paths[name] = write_warehouse(warehouse_rows(rows, name), root, name)

    run_together([lambda name=name: load(name) for name in WAREHOUSE_TABLES])
    # read without a declared schema: types and comments are those stored with the tables
    return reduce(DataFrame.unionByName, [describe_table(name, spark.read.parquet(paths[name])) for name in WAREHOUSE_TABLES])
