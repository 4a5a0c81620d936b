"""Hot keys at scale: with broadcasts off and AQE's skew thresholds lowered to this data's
size, the joins of the line table become sort-merge joins and the hot product's partition
is split, and the answer is the same as with broadcasts."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.operators import model as M
from shoplake.plans import reports
from shoplake.schemas import SOURCE_TABLES
from tests.shop_fixture import FrameSources

T0 = dt.datetime(2024, 6, 1, 9, 0, 0)


@contextmanager
def settings(spark, **conf):
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def skewed_shop(spark):
    """Made-up shop: product P0 is on a third of all lines, customer C0 places a third of the orders."""
    n_orders, n_products, n_customers = 3000, 200, 300
    orders = spark.range(n_orders).select(
        F.concat(F.lit("O"), F.col("id").cast("string")).alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit("C0")).otherwise(F.concat(F.lit("C"), (F.col("id") % n_customers).cast("string"))).alias("customer_id"),
        F.lit(T0).cast("timestamp_ntz").alias("created_time"),
        F.lit(T0).cast("timestamp_ntz").alias("updated_time"),
        F.lit(Decimal("10.00")).cast("decimal(15,2)").alias("total_price"),
        F.lit(1).alias("quantity"),
        F.when(F.col("id") % 5 == 0, F.lit("pending")).otherwise(F.lit("paid")).alias("payment_status"),
        F.lit("completed").alias("order_status"),
    )
    lines = spark.range(n_orders * 4).select(
        F.col("id").alias("order_detail_id"),
        F.concat(F.lit("O"), (F.col("id") % n_orders).cast("string")).alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit("P0")).otherwise(F.concat(F.lit("P"), (F.col("id") % n_products).cast("string"))).alias("product_id"),
        (F.col("id") % 4 + 1).cast("int").alias("quantity"),
        F.lit(Decimal("1.00")).cast("decimal(10,2)").alias("price"),
        (F.lit(T0).cast("timestamp_ntz") + F.expr("make_dt_interval(CAST(id % 30 AS INT), 0, 0, 0)")).alias("created_time"),
        F.lit(T0).cast("timestamp_ntz").alias("updated_time"),
    ).withColumn("updated_time", F.col("created_time"))
    products = spark.range(n_products).select(
        F.concat(F.lit("P"), F.col("id").cast("string")).alias("product_id"),
        F.lit("Item").alias("product_name"),
        (F.col("id") % 7 + 1).alias("category_id"),
        F.lit(None).cast("string").alias("description"),
        F.lit("Brand").alias("brand"),
        F.lit(Decimal("2.00")).cast("decimal(10,2)").alias("cost_price"),
        (F.col("id") % 9 + 3).cast("decimal(10,2)").alias("price"),
        F.lit(5).alias("stock_quantity"),
        F.lit(T0).cast("timestamp_ntz").alias("created_time"),
        F.lit(T0).cast("timestamp_ntz").alias("updated_time"),
    )
    customers = spark.range(n_customers).select(
        F.concat(F.lit("C"), F.col("id").cast("string")).alias("customer_id"),
        F.lit("Name").alias("customer_name"),
        F.lit("name@example.test").alias("customer_email"),
        F.lit(True).alias("is_member"),
        F.lit("0900").alias("customer_phone"),
        F.lit(T0).cast("timestamp_ntz").alias("created_time"),
        F.lit("1 Street").alias("address"),
        F.lit("active").alias("customer_status"),
        F.when(F.col("id") % 2 == 0, F.lit("Vietnam_Hanoi_Ba Dinh")).otherwise(F.lit("Vietnam_Hue")).alias("location"),
    )
    categories = spark.range(1, 8).select(
        F.col("id").alias("category_id"),
        F.concat(F.lit("Cat"), F.col("id").cast("string")).alias("category_name"),
        F.lit(None).cast("bigint").alias("parent_category_id"),
        F.lit(T0).cast("timestamp_ntz").alias("created_time"),
        F.lit(T0).cast("timestamp_ntz").alias("updated_time"),
    )
    shipments = spark.range(n_orders).select(
        F.col("id").alias("shipment_id"),
        F.concat(F.lit("O"), F.col("id").cast("string")).alias("order_id"),
        F.lit("SwiftPost").alias("carrier"),
        F.lit("delivered").alias("status"),
        F.lit(None).cast("date").alias("estimated_delivery"),
    )
    frames = {
        "shop_orders": orders,
        "order_details": lines,
        "products": products,
        "customers": customers,
        "categories": categories,
        "shipments": shipments,
        "loyalty_program": spark.createDataFrame([], SOURCE_TABLES["loyalty_program"].schema),
        "shop_vendors": spark.createDataFrame([], SOURCE_TABLES["shop_vendors"].schema),
    }
    return M.Shop.from_sources(FrameSources(frames))


def test_hot_product_is_split_and_answers_agree(spark):
    shop = skewed_shop(spark)
    expected = sorted(map(tuple, reports.report_product(M.paid_lines(shop), shop.products, 5).collect()))
    with settings(
        spark,
        **{
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        lines = M.paid_lines(skewed_shop(spark))
        rows = lines.collect()
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan
        assert "BroadcastHashJoin" not in plan
        got = sorted(map(tuple, reports.report_product(M.paid_lines(skewed_shop(spark)), shop.products, 5).collect()))
    assert got == expected
    assert sum(1 for r in rows if r.product_id == "P0") * 3 >= len(rows) * 0.9
