"""The daily refresh: layer order, reruns, resuming after a stop, and table selection."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import shoplake.plans.refresh as R
from shoplake.plans import processed, warehouse


def _tables(spark, root):
    return {
        "orders": processed.read_processed(spark, root, processed.PROCESSED_SPECS["shop_orders"]),
        "fact": R.read_serving(spark, root, "fact_orders"),
        "wh_fact": warehouse.read_warehouse(spark, root, "fact_orders"),
        "wh_customer": warehouse.read_warehouse(spark, root, "dim_customer"),
    }


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def full_run(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    counts = {(r.layer, r.table_name): r.row_count for r in R.refresh_warehouse(spark, f"{data_dir}/sf0.001", root).collect()}
    return root, counts


def test_counts_match_the_queries(spark, data_dir, full_run):
    root, counts = full_run
    sf = f"{data_dir}/sf0.001"
    assert len(counts) == 11 + 10 + 8 + 8
    assert counts[("warehouse", "fact_orders")] == warehouse.load_fact_orders_job(spark, sf).count()
    assert counts[("processed", "orders")] == processed.processed_orders_job(spark, sf).count()
    assert counts[("raw", "order_details")] == spark.read.parquet(f"{sf}/order_details.parquet").count()


def test_second_run_changes_nothing(spark, data_dir, full_run):
    root, counts = full_run
    before = {k: v.collect() for k, v in _tables(spark, root).items()}
    again = {(r.layer, r.table_name): r.row_count for r in R.refresh_warehouse(spark, f"{data_dir}/sf0.001", root).collect()}
    assert again == counts
    after = _tables(spark, root)
    for k, rows in before.items():
        assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, after[k].collect()), key=str), k


def test_resume_after_a_stop(spark, data_dir, full_run, tmp_path, monkeypatch):
    root_a, _ = full_run
    root_b = str(tmp_path / "lake")
    real = R.write_serving
    calls = {"n": 0}

    def failing(df, root, name):
        if name == "fact_orders" and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("executor lost")
        real(df, root, name)

    monkeypatch.setattr(R, "write_serving", failing)
    with pytest.raises(RuntimeError):
        R.refresh_warehouse(spark, f"{data_dir}/sf0.001", root_b, run_id="r1")
    done = R.completed_steps(spark, root_b, "r1")
    assert ("raw", "order_details") in done and ("serving", "fact_orders") not in done
    R.refresh_warehouse(spark, f"{data_dir}/sf0.001", root_b, run_id="r1")
    a, b = _tables(spark, root_a), _tables(spark, root_b)
    for k in a:
        assert _same(a[k], b[k]), k


def test_table_selection_pulls_what_it_needs():
    steps = R.plan_steps(["fact_orders"])
    assert ("warehouse", "fact_orders") in steps and ("serving", "fact_orders") in steps
    assert ("processed", "order_details") in steps and ("raw", "categories") in steps
    assert ("raw", "product_review") not in steps and ("serving", "dim_date") not in steps
    assert R.plan_steps(["orders"]) == [("raw", "shop_orders"), ("processed", "shop_orders")]
    assert ("processed", "order_details") in R.plan_steps(["dim_date"], derive_calendar=True)
    with pytest.raises(KeyError):
        R.plan_steps(["no_such_table"])


def test_derived_calendar_covers_every_line_day(spark, data_dir, tmp_path):
    root = str(tmp_path / "lake")
    R.refresh_warehouse(spark, f"{data_dir}/sf0.001", root, tables=["dim_date"], derive_calendar=True)
    days = R.read_serving(spark, root, "dim_date")
    lines = processed.read_processed(spark, root, processed.PROCESSED_SPECS["order_details"])
    missing = lines.selectExpr("date_format(created_time, 'yyyyMMdd') AS date_key").join(days, "date_key", "left_anti")
    assert missing.count() == 0


def test_incremental_fact_refresh_rewrites_nothing_when_unchanged(spark, data_dir, full_run, tmp_path):
    import glob
    import os

    from shoplake.plans.serving import refresh_fact_incremental, shop_from_processed
    from shoplake.sources.lake import lake_path
    from shoplake.operators.model import fact_orders

    root, _ = full_run
    path = lake_path(root, "serving", "fact_orders")
    fact = fact_orders(shop_from_processed(spark, root))
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/*/*.parquet")}
    assert refresh_fact_incremental(spark, fact, path) == []
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{path}/*/*.parquet")} == before
    changed = fact.withColumn("quantity", F.when(F.col("time_id") == F.lit(min(r.time_id for r in fact.select("time_id").collect())), F.col("quantity") + 1).otherwise(F.col("quantity")))
    days = refresh_fact_incremental(spark, changed, path)
    assert len(days) == 1
    assert _same(R.read_serving(spark, root, "fact_orders"), changed.select(*R.read_serving(spark, root, "fact_orders").columns))
    assert refresh_fact_incremental(spark, fact, path) == days


def test_a_day_that_vanishes_is_emptied(spark, tmp_path):
    from shoplake.plans.serving import SERVING_SCHEMAS, refresh_fact_incremental, read_table
    from pyspark.sql import types as T

    # Made-up fact rows over three days; the second run no longer has the middle day.
    schema = T.StructType.fromDDL(SERVING_SCHEMAS["fact_orders"])
    def row(day, line):
        return ("O1", line, day, "1", "C1", "P1", 1, 1, 1, None, None, "open", "paid")
    first = spark.createDataFrame([row("20240501", 1), row("20240502", 2), row("20240503", 3)], schema)
    path = str(tmp_path / "fact")
    assert refresh_fact_incremental(spark, first, path) == ["20240501", "20240502", "20240503"]
    second = spark.createDataFrame([row("20240501", 1), row("20240503", 4)], schema)
    assert refresh_fact_incremental(spark, second, path) == ["20240502", "20240503"]
    stored = sorted((r.time_id, r.order_detail_id) for r in read_table(spark, path, schema).collect())
    assert stored == [("20240501", 1), ("20240503", 4)]
    assert refresh_fact_incremental(spark, second, path) == []


def test_an_empty_first_fact_can_be_read(spark, tmp_path):
    from pyspark.sql import types as T

    from shoplake.plans.serving import SERVING_SCHEMAS, read_serving, refresh_fact_incremental
    from shoplake.sources.lake import lake_path

    nothing = spark.createDataFrame([], T.StructType.fromDDL(SERVING_SCHEMAS["fact_orders"]))
    assert refresh_fact_incremental(spark, nothing, lake_path(str(tmp_path), "serving", "fact_orders")) == []
    assert read_serving(spark, str(tmp_path), "fact_orders").count() == 0
