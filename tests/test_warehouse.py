"""Warehouse loads: types, reruns, clustered storage, JSON export and read-only SQL."""

from __future__ import annotations

import glob
import json

import pyarrow.parquet as pq
import pytest

from shoplake.operators import model as M
from shoplake.plans import warehouse as W
from shoplake.plans.serving import build_serving_table
from shoplake.plans.warehouse_sql import NotAQuery, warehouse_sql, warehouse_tables_from_sources
from shoplake.sources.tables import SourceTables


@pytest.fixture(scope="module")
def shop(spark, data_dir):
    return M.Shop.from_sources(SourceTables(spark, f"{data_dir}/sf0.01"))


def test_load_twice_equals_once(spark, shop, lake):
    rows = W.warehouse_rows(build_serving_table(shop, "dim_customer"), "dim_customer")
    W.write_warehouse(rows, lake, "dim_customer")
    once = W.read_warehouse(spark, lake, "dim_customer")
    n = once.count()
    W.write_warehouse(rows, lake, "dim_customer")
    twice = W.read_warehouse(spark, lake, "dim_customer")
    assert twice.count() == n
    assert dict(twice.dtypes)["is_member"] == "tinyint" and dict(twice.dtypes)["loyalty_points"] == "bigint"
    assert {r.is_member for r in twice.collect()} <= {0, 1, None}


def test_sorted_fact_files_hold_disjoint_sorted_ranges(spark, shop, lake):
    rows = W.warehouse_rows(build_serving_table(shop, "fact_orders"), "fact_orders")
    path = W.write_warehouse(rows, lake, "fact_orders", sort=True)
    files = sorted(glob.glob(f"{path.removeprefix('file:')}/*.parquet"))
    ranges = []
    total = 0
    for f in files:
        t = pq.read_table(f, columns=["order_id", "order_detail_id"])
        keys = [(a.encode(), b.encode()) for a, b in zip(t.column(0).to_pylist(), t.column(1).to_pylist())]
        total += len(keys)
        if keys:
            assert keys == sorted(keys), f
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert total == rows.count()


def test_json_export_round_trip(spark, shop, lake):
    rows = W.warehouse_rows(build_serving_table(shop, "dim_products"), "dim_products")
    path = f"{lake}/export"
    W.export_json(rows, "product_key", path)
    back = {r.product_key: json.loads(r.json) for r in W.read_json_export(spark, path, "product_key").collect()}
    for r in rows.collect():
        obj = back[r.product_key]
        assert list(obj) == rows.columns
        assert obj["cost"] == (None if r.cost is None else f"{r.cost:.2f}")
        assert obj["brand"] == r.brand and obj["stock_quantity"] == r.stock_quantity


def test_paid_filter_reaches_the_scan(spark, shop, lake):
    rows = W.warehouse_rows(build_serving_table(shop, "fact_orders"), "fact_orders")
    W.write_warehouse(rows, lake, "fact_orders")
    plan = W.filter_paid(W.read_warehouse(spark, lake, "fact_orders"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(payment_status), EqualTo(payment_status,paid)]" in plan


def test_warehouse_sql_runs_queries_only(spark, data_dir):
    session = spark.newSession()
    tables = warehouse_tables_from_sources(session, f"{data_dir}/sf0.001")
    n = warehouse_sql(session, tables, "SELECT count(*) AS n FROM fact_orders WHERE payment_status = :s", {"s": "paid"}).first().n
    assert n == tables["fact_orders"].count()
    for text in ("DROP TABLE fact_orders", "INSERT INTO dim_date SELECT * FROM dim_date", "SELECT 1; SELECT 2", "SELECT 1;"):
        with pytest.raises(NotAQuery):
            warehouse_sql(session, tables, text)


def test_day_range_reads_only_its_folders(spark, shop, lake):
    from shoplake.plans.serving import build_serving_table, read_fact_between, write_serving

    write_serving(build_serving_table(shop, "fact_orders"), lake, "fact_orders")
    june = read_fact_between(spark, lake, "2024-06-01", "2024-06-30")
    plan = june._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(time_id" in plan and "20240601" in plan
    days = {r.time_id for r in june.select("time_id").distinct().collect()}
    assert days and all("20240601" <= d <= "20240630" for d in days)


def test_sql_over_stored_tables_reads_only_needed_columns(spark, shop, lake):
    from shoplake.plans.warehouse_sql import warehouse_sql, warehouse_tables_from_root

    for table in ("fact_orders", "dim_location", "dim_shipments", "dim_customer", "dim_category", "dim_date",
                  "dim_products", "dim_vendors"):
        W.write_warehouse(W.warehouse_rows(build_serving_table(shop, table), table), lake, table)
    session = spark.newSession()
    result = warehouse_sql(
        session,
        warehouse_tables_from_root(session, lake),
        "SELECT product_id, sum(quantity) AS units FROM fact_orders WHERE time_id >= '20241101' GROUP BY product_id",
    )
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<time_id:string,product_id:string,quantity:bigint>" in plan
    assert "GreaterThanOrEqual(time_id,20241101)" in plan
