"""Rows that need no comparison are not shuffled, and the filter that finds the others misses none."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from shoplake.functions.dates import calendar
from shoplake.operators.cleaning import clean_table
from shoplake.operators import model as M
from shoplake.operators.key_filter import key_filter, may_contain
from shoplake.operators.star import star_join
from shoplake.plans.restore import mark_broken
from shoplake.plans.serving import refresh_fact_incremental
from shoplake.schemas import LOYALTY_PROGRAM, PRODUCTS
from shoplake.streaming.cdc import ChangeLog
from tests.shop_fixture import FrameSources, tiny_shop
from tests.test_skew import settings


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def accounts(spark, n: int):
    """Made-up loyalty accounts; every hundredth has an older version too."""
    rows = spark.range(n).select(
        F.concat(F.lit("C"), F.col("id")).alias("customer_id"), F.lit(2).alias("points"), F.expr("TIMESTAMP_NTZ'2024-02-01 00:00:00'").alias("last_updated")
    )
    older = rows.filter("cast(substr(customer_id, 2) as int) % 100 = 0").withColumns({"points": F.lit(1), "last_updated": F.expr("TIMESTAMP_NTZ'2024-01-01 00:00:00'")})
    return rows.unionByName(older)


def test_filter_finds_every_key_and_few_others(spark):
    keys = spark.range(0, 100_000, 100).withColumn("name", F.when(F.col("id") > 0, F.col("id").cast("string")))
    rows = spark.range(100_000).withColumn("name", F.when(F.col("id") > 0, F.col("id").cast("string")))
    found = may_contain(rows, key_filter(keys, ["name"]), ["name"], "maybe").filter("maybe")
    assert found.filter("id % 100 = 0").count() == 1000
    assert found.count() < 1100


def test_cleaning_shuffles_whole_rows_of_repeated_keys_alone(spark):
    with settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        cleaned = clean_table(accounts(spark, 5000), LOYALTY_PROGRAM, in_place=True)
        assert cleaned.kept.agg(F.count("*"), F.min("points"), F.countDistinct("customer_id")).first()[:] == (5000, 2, 5000)
        assert cleaned.rejects.agg(F.count("*"), F.sum("copies"), F.min(F.col("reasons")[0])).first()[:] == (50, 50, "superseded")
        for rows in (cleaned.kept, cleaned.rejects):
            assert "SortMergeJoin" not in executed_plan(rows)


def test_sound_rows_are_restored_without_a_shuffle_join(spark):
    products = spark.range(300).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) if f.name not in ("product_id", "category_id")
          else (F.col("id").cast("string") if f.name == "product_id" else F.when(F.col("id") > 0, F.col("id") % 10)).alias(f.name)
          for f in PRODUCTS.schema.fields)
    )
    categories = spark.range(1, 10).select(F.col("id").alias("category_id"))
    marked = mark_broken(products, "products", {"categories": categories})
    assert marked.count() == 300
    failed = marked.filter(F.size("failed") > 0)
    assert {tuple(r.failed) for r in failed.collect()} == {("category_id -> categories",)}
    assert failed.count() == 29  # 10, 20, ... name category 0; product 0 names none


def test_first_fact_refresh_computes_the_fact_once(spark, lake):
    computed = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    schema = (
        "order_id string, order_detail_id bigint, time_id string, location_id string, customer_id string, product_id string, "
        "category_id bigint, shipment_id bigint, quantity int, price decimal(10,2), cost_price decimal(10,2), order_status string, payment_status string"
    )
    fact = spark.createDataFrame([("O1", 1, "20240101") + (None,) * 10, ("O2", 2, "20240102") + (None,) * 10], schema)
    assert refresh_fact_incremental(spark, fact.mapInPandas(seen, schema), lake) == ["20240101", "20240102"]
    assert computed.value == 2
    assert refresh_fact_incremental(spark, fact, lake) == []


def test_fact_shuffles_whole_lines_only_where_their_id_repeats(spark):
    lines = spark.range(0, 2000, 1, 4).select(
        F.col("id").alias("order_detail_id"), F.lit("O1").alias("order_id"), F.lit("P1").alias("product_id"), F.lit(1).alias("quantity"),
        F.lit(9).cast("decimal(10,2)").alias("price"), *(F.expr("TIMESTAMP_NTZ'2024-05-01 10:00:00'").alias(c) for c in ("created_time", "updated_time")),
    )
    again = lines.filter("order_detail_id < 20").withColumns({"quantity": F.lit(2), "updated_time": F.expr("TIMESTAMP_NTZ'2024-05-02 10:00:00'")})
    shop = M.Shop.from_sources(FrameSources(tiny_shop(spark) | {"order_details": lines.unionByName(again)}), in_place=True)
    once = shop.lines.filter("order_detail_id >= 20").select(F.floor(F.col("order_detail_id") / 500).alias("read_in"), F.spark_partition_id().alias("kept_in")).distinct()
    assert sorted(row.read_in for row in once.collect()) == [0, 1, 2, 3] and once.select("kept_in").distinct().count() == 4
    assert shop.lines.agg(F.count("*"), F.countDistinct("order_detail_id"), F.sum("quantity")).first()[:] == (2000, 2000, 2020)
    assert M.fact_orders(shop).agg(F.count("*"), F.sum("quantity")).first()[:] == (2000, 2020)


def test_star_join_does_not_shuffle_lines_for_customers_and_shipments(spark):
    shop = M.Shop.from_sources(FrameSources(tiny_shop(spark)))
    dimensions = (
        M.dim_customer(shop.customers, shop.loyalty), M.dim_location(shop.customers), M.dim_products(shop.products),
        M.dim_category(shop.categories), M.dim_shipments(shop.shipments), calendar(spark),
    )
    with settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        star = star_join(lambda widen: M.fact_orders(shop, widen=widen), *dimensions)
        plan = star._sc._jvm.PythonSQLUtils.explainString(star._jdf.queryExecution(), "formatted")
        shuffled = re.findall(r"Exchange\nInput[^\n]*order_detail_id[^\n]*\nArguments: hashpartitioning\((\w+)#", plan)
        assert sorted(shuffled) == ["category_id", "location_id", "order_detail_id", "order_id", "product_id"]
        assert sorted(star.collect(), key=str) == sorted(star_join(M.fact_orders(shop), *dimensions).collect(), key=str)


def test_orders_of_some_lines_are_found_without_shuffling_the_lines(spark, lake):
    log = ChangeLog(f"{lake}/orders", "orders")
    columns = "customer_id string, created_time timestamp_ntz, updated_time timestamp_ntz, total_price decimal(15,2), quantity int, payment_status string, order_status string"
    log.seed(spark.range(1000).select(F.concat(F.lit("O"), "id").alias("order_id"), F.from_json(F.lit("{}"), columns).alias("rest")).select("order_id", "rest.*"))
    lines = spark.range(0, 1000, 100).select(F.concat(F.lit("O"), "id").alias("order_id"))
    with settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        orders = log.current(spark, keys=lines)
        found = {row.order_id for row in orders.collect()}
        assert found >= {f"O{n}" for n in range(0, 1000, 100)} and len(found) < 20
        assert "SortMergeJoin" not in executed_plan(orders)
