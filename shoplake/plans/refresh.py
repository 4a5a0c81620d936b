"""The daily refresh: source tables to raw, processed, serving and warehouse layers.

One Spark application runs every step in layer order.  Each step replaces its
table from its inputs, so running a step again gives the same table.  After a step
completes a marker for it is written to the run's progress log; a run restarted with the
same ``run_id`` skips the steps already logged and carries on, so a refresh stopped
at any point and resumed leaves every table exactly as an uninterrupted run does.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.model import PROCESSED_SPECS
from shoplake.plans.concurrency import DEFAULT_PARALLEL_JOBS, run_together
from shoplake.plans.processed import read_processed, write_processed
from shoplake.plans.raw import coupon_from_seed, read_raw, write_raw_snapshot
from shoplake.plans.serving import (
    build_serving_table,
    read_serving,
    refresh_fact_incremental,
    shop_from_processed,
    write_serving,
)
from shoplake.plans.warehouse import FileWarehouse, Warehouse, warehouse_rows
from shoplake.schemas import WAREHOUSE_TABLES, lake_name
from shoplake.session import run_folder
from shoplake.sources.lake import lake_path
from shoplake.sources.tables import SourceTables

RAW_TABLES = [*PROCESSED_SPECS, "coupon"]
SERVING_TABLES = ["dim_category", "dim_customer", "dim_date", "dim_location", "dim_products", "dim_shipments", "dim_vendors", "fact_orders"]

# What each serving table is built from: (layer, source table name).
SERVING_INPUTS = {
    "dim_category": [("raw", "categories")],
    "dim_vendors": [("raw", "shop_vendors")],
    "dim_products": [("processed", "products")],
    "dim_shipments": [("processed", "shipments")],
    "dim_location": [("processed", "customers")],
    "dim_customer": [("processed", "customers"), ("processed", "loyalty_program")],
    "dim_date": [],
    "fact_orders": [
        ("raw", "categories"),
        ("processed", "order_details"),
        ("processed", "shop_orders"),
        ("processed", "customers"),
        ("processed", "products"),
        ("processed", "shipments"),
    ],
}


def plan_steps(tables: list[str] | None = None, derive_calendar: bool = False, raw_only: tuple[str, ...] = ()) -> list[tuple[str, str]]:
    """The (layer, table) steps a refresh runs, in layer order.

    Names are those of the lake tables (``orders``, ``vendors``, ``dim_date``, ...) or
    of the source tables; naming a table selects it in every layer where it exists,
    plus everything it is built from.  ``raw_only`` adds source tables that only the raw
    layer keeps.
    """
    all_steps = (
        [("raw", t) for t in (*RAW_TABLES, *raw_only)]
        + [("processed", t) for t in PROCESSED_SPECS]
        + [("serving", t) for t in SERVING_TABLES]
        + [("warehouse", t) for t in WAREHOUSE_TABLES]
    )
    if not tables:
        return all_steps
    wanted = {lake_name(t) for t in tables} | set(tables)
    chosen: set[tuple[str, str]] = set()

    def need(layer: str, table: str) -> None:
        if (layer, table) in chosen:
            return
        chosen.add((layer, table))
        if layer == "warehouse":
            need("serving", table)
        elif layer == "serving":
            inputs = list(SERVING_INPUTS[table])
            if table == "dim_date" and derive_calendar:
                inputs.append(("processed", "order_details"))
            for src in inputs:
                need(*src)
        elif layer == "processed":
            need("raw", table)

    for layer, table in all_steps:
        if table in wanted or lake_name(table) in wanted:
            need(layer, table)
    unknown = wanted - {t for _, t in all_steps} - {lake_name(t) for _, t in all_steps}
    if unknown:
        raise KeyError(f"unknown tables: {sorted(unknown)}")
    return [s for s in all_steps if s in chosen]


def _log_path(root: str, run_id: str) -> str:
    return f"{root}/_refresh/{run_id}"


def completed_steps(spark: SparkSession, root: str, run_id: str) -> set[tuple[str, str]]:
    """Steps the progress log of a run records as done (one short row per step)."""
    try:
        log = spark.read.schema("layer string, table_name string").parquet(f"{_log_path(root, run_id)}/*")
        return {(r["layer"], r["table_name"]) for r in log.collect()}
    except Exception:
        return set()


def _mark_done(spark: SparkSession, root: str, run_id: str, layer: str, table: str) -> None:
    # One marker folder per step, so steps finishing at the same time never share a folder.
    spark.createDataFrame([(layer, table)], "layer string, table_name string").write.mode("overwrite").parquet(
        f"{_log_path(root, run_id)}/{layer}.{table}"
    )


def _table_rows(spark: SparkSession, root: str, layer: str, table: str, warehouse: Warehouse) -> DataFrame:
    if layer == "raw":
        return read_raw(spark, root, table)
    if layer == "processed":
        return read_processed(spark, root, PROCESSED_SPECS[table])
    if layer == "serving":
        return read_serving(spark, root, table)
    return warehouse.read(spark, table)


def refresh_warehouse(
    spark: SparkSession,
    source: str | Mapping[str, DataFrame],
    root: str,
    tables: list[str] | None = None,
    derive_calendar: bool = False,
    calendar_bounds: tuple[dt.date | str, dt.date | str] | None = None,
    run_id: str | None = None,
    max_jobs: int = DEFAULT_PARALLEL_JOBS,
    incremental_fact: bool = False,
    warehouse: Warehouse | None = None,
    raw_only: tuple[str, ...] = (),
) -> DataFrame:
    """Run the refresh (or resume run ``run_id``) and return the row count of every table written.

    ``source`` is a snapshot folder, or anything that gives a source table by its name,
    like ``CsvExports``.  The last layer goes to ``warehouse``, by default Parquet tables under
    ``root``.  ``tables`` limits the run to those tables and what they need; ``derive_calendar``
    bounds the calendar by the first and last day of the order lines instead of
    ``calendar_bounds`` (or the default bounds).  Up to ``max_jobs`` tables of a layer
    are written at once.  With ``incremental_fact`` the serving fact is refreshed day by
    day, rewriting only the day folders whose rows changed.  Returns one row per table:
    layer, table_name (the lake name) and row_count, counted by one Spark job.  ``raw_only``
    names further source tables that are only snapshotted.
    """
    run_id = run_id or uuid.uuid4().hex
    steps = plan_steps(tables, derive_calendar, raw_only)
    done = completed_steps(spark, root, run_id)
    src = SourceTables(spark, source) if isinstance(source, str) else source
    warehouse = warehouse or FileWarehouse(root)

    def step(layer: str, table: str) -> None:
        if layer == "raw":
            rows = coupon_from_seed(src["coupon_seed"]) if table == "coupon" else src[table]
            write_raw_snapshot(rows, root, table)
        elif layer == "processed":
            write_processed(spark, root, table)
        elif layer == "serving":
            shop = shop_from_processed(spark, root)
            rows = build_serving_table(shop, table, calendar_bounds, derive_calendar, spark)
            if table == "fact_orders" and incremental_fact:
                refresh_fact_incremental(spark, rows, lake_path(root, "serving", table))
            else:
                write_serving(rows, root, table)
        else:
            warehouse.write(warehouse_rows(read_serving(spark, root, table), table), table)
        _mark_done(spark, root, run_id, layer, table)

    # Layers run in order; the tables of one layer are independent and run together.
    for layer in ("raw", "processed", "serving", "warehouse"):
        todo = [(lay, t) for lay, t in steps if lay == layer and (lay, t) not in done]
        run_together([lambda lay=lay, t=t: step(lay, t) for lay, t in todo], max_jobs)
    counts = [
        _table_rows(spark, root, layer, table, warehouse).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(lake_name(table)).alias("table_name"), "row_count"
        )
        for layer, table in steps
    ]
    return reduce(DataFrame.unionByName, counts)


def refresh_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full refresh of a fresh lake from a snapshot folder."""
    return refresh_warehouse(spark, source_dir, run_folder(spark, "refresh_warehouse"))
