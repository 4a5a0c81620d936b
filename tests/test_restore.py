"""Restoring the source database from cleaned tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplake.plans.restore import read_restored, restore_levels, restore_source_database
from shoplake.schemas import CATEGORIES, SOURCE_TABLES
from tests.shop_fixture import T0, tiny_shop


def test_parents_are_restored_first():
    order = [table for group in restore_levels() for table in group]
    assert sorted(order) == sorted(SOURCE_TABLES) and order.index("categories") < order.index("products") < order.index("product_review")


def test_a_lost_category_takes_all_below_it_along(spark, lake):
    shop = tiny_shop(spark)
    # made-up categories: 1 (Home) has lost its parent 9, so 2 and 3 go too; 4 and 5 name each other and stay
    rows = [(1, "Home", 9, T0, T0), (2, "Kitchen", 1, T0, T0), (3, "Pans", 2, T0, T0), (4, "Garden", 5, T0, T0), (5, "Tools", 4, T0, T0)]
    shop["categories"] = spark.createDataFrame(rows, CATEGORIES.schema)
    shop["products"] = shop["products"].withColumn("category_id", F.when(F.col("product_id") == "P1", 3).otherwise(4).cast("bigint"))
    got = {r.table_name: (r.cleaned_rows, r.restored_rows, r.dropped_rows) for r in restore_source_database(spark, lake, shop).collect()}
    assert got["categories"] == (5, 2, 3) and got["products"] == (2, 1, 1) and got["product_review"] == (1, 0, 1)
    # lines of P1 go; the line of the unknown order O9 would stay, as the database doesn't check that link
    assert [r.order_detail_id for r in read_restored(spark, lake, "order_details").orderBy("order_detail_id").collect()] == [2, 5]
    assert got["shop_orders"] == (4, 4, 0) and got["customer_support"] == (1, 1, 0)  # a ticket without an order stays
    dropped = spark.read.parquet(f"{lake}/dropped/oltp_db/categories").collect()
    assert {r.row_key: r.reasons for r in dropped} == dict.fromkeys("123", ["parent_category_id -> categories"])
    assert read_restored(spark, lake, "products").columns == SOURCE_TABLES["products"].columns
    again = restore_source_database(spark, lake + "-again", {t: read_restored(spark, lake, t) for t in SOURCE_TABLES})
    assert again.agg(F.sum("dropped_rows")).first()[0] == 0
