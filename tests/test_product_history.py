"""The product history over several snapshots."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplake.plans.product_history import refresh_products_history
from shoplake.plans.profiles import bought_together
from shoplake.schemas import PRODUCTS

DAY = [dt.datetime(2024, 5, day) for day in range(1, 6)]


def snapshot(spark, *versions):
    """Products of made-up ids, days and prices."""
    row = dict.fromkeys(PRODUCTS.columns) | {"product_name": "Lamp", "category_id": 1, "stock_quantity": 3, "created_time": DAY[0]}
    rows = [row | {"product_id": i, "updated_time": day, "price": Decimal(price)} for i, day, price in versions]
    return spark.createDataFrame([tuple(r[c] for c in PRODUCTS.columns) for r in rows], PRODUCTS.schema)


def periods(history):
    return {(r.product_key, r.valid_from): (r.valid_to, r.is_current, int(r.price)) for r in history.collect()}


def test_later_snapshots_add_versions_and_keep_stored_ones(spark, lake):
    first = snapshot(spark, ("a", DAY[0], "1"), ("a", DAY[1], "2"), ("b", DAY[0], "5"), ("b", DAY[0], "5"))
    refresh_products_history(spark, lake, first)
    later = snapshot(spark, ("a", DAY[3], "2"), ("a", DAY[1], "3"), ("c", DAY[2], "-1"))
    expected = {
        ("a", DAY[0]): (DAY[1], False, 1),
        ("a", DAY[1]): (DAY[3], False, 3),
        ("a", DAY[3]): (None, True, 2),
        ("b", DAY[0]): (None, True, 5),
    }
    assert periods(refresh_products_history(spark, lake, later)) == expected
    assert periods(refresh_products_history(spark, lake, later)) == expected
    stored = spark.read.parquet(f"{lake}/serving/*/product_versions")
    assert stored.count() == 5  # the rerun added none


def test_companion_ranking_keeps_few_rows_before_the_shuffle(spark):
    baskets = spark.createDataFrame([("o1", "a"), ("o1", "b"), ("o1", "c"), ("o2", "a"), ("o2", "c")], "order_id string, product_id string")
    top = bought_together(baskets, n=1)
    assert {(r.product_id, r.companion_id, r.shared_orders, r.share) for r in top.collect()} == {
        ("a", "c", 2, 1.0), ("b", "a", 1, 1.0), ("c", "a", 2, 1.0),
    }
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()
