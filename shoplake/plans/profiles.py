"""Customers in the round, products bought together, and where order lines get lost.

All three read the cleaned shop and keep intermediate results that are used more
than once in the lake, so they are computed once and survive a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators import measures as M
from shoplake.operators.cleaning import clean_table
from shoplake.operators.model import Shop, paid_lines
from shoplake.schemas import CUSTOMER_SUPPORT, PRODUCT_REVIEW
from shoplake.session import run_folder
from shoplake.sources.lake import lake_path, parquet_overwrite, parquet_partitioned_overwrite, read_table
from shoplake.sources.tables import SourceTables

# What can become of an order line, in the order in which the steps drop lines.
LINE_OUTCOMES = ("rejected", "no_order", "no_customer", "no_product", "no_category", "no_shipment", "not_paid", "loaded")
LINE_OUTCOME_SCHEMA = "order_detail_id bigint, order_id string, product_id string, amount decimal(21,2), outcome string"


def customer_profile(shop: Shop, reviews: DataFrame, tickets: DataFrame, coupons: DataFrame) -> DataFrame:
    """One row per customer: loyalty points, orders, payments, coupons, reviews and tickets.

    Every source is reduced to one row per customer before it is joined, so none
    multiplies another and a customer with many orders is combined map-side.
    Counts and ``paid_total`` are 0 where there is nothing; ``points`` and
    ``last_order`` are NULL.
    """
    paid = F.col("payment_status") == "paid"
    orders = shop.orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(paid).alias("paid_orders"),
        F.sum(F.when(paid, F.col("total_price"))).alias("paid_total"),
        F.max("created_time").alias("last_order"),
    )
    held = coupons.groupBy("customer_id", "coupon_id").agg(F.max("used").alias("used"))
    held = held.groupBy("customer_id").agg(F.count("coupon_id").alias("coupons"), F.count_if("used").alias("coupons_used"))
    profile = shop.customers.select("customer_id").join(shop.loyalty.select("customer_id", "points"), "customer_id", "left")
    for part in (
        orders,
        held,
        reviews.groupBy("customer_id").agg(F.count(F.lit(1)).alias("reviews")),
        tickets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("tickets")),
    ):
        profile = profile.join(part, "customer_id", "left")

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return profile.select(
        "customer_id",
        "points",
        count("orders"),
        count("paid_orders"),
        F.coalesce("paid_total", F.lit(0)).cast(M.MONEY).alias("paid_total"),
        "last_order",
        *map(count, ("coupons", "coupons_used", "reviews", "tickets")),
    )


def customer_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per cleaned customer for service and marketing."""
    src = SourceTables(spark, source_dir)
    reviews = clean_table(src["product_review"], PRODUCT_REVIEW).kept
    tickets = clean_table(src["customer_support"], CUSTOMER_SUPPORT).kept
    return customer_profile(Shop.from_sources(src), reviews, tickets, src["customer_coupons"])


def line_outcomes(source_lines: DataFrame, shop: Shop) -> DataFrame:
    """Each distinct line id of the source with the first step that drops it, or ``loaded``.

    ``amount`` is quantity times the line's own price; it is NULL for rejected lines.
    """

    def known(df: DataFrame, key: str, flag: str, *columns: str) -> DataFrame:
        return df.select(key, *columns, F.lit(True).alias(flag))

    kept = shop.lines.select("order_detail_id", "order_id", "product_id", M.line_revenue().alias("amount"), F.lit(True).alias("_kept"))
    lines = (
        source_lines.select("order_detail_id").where("order_detail_id IS NOT NULL").distinct()
        .join(kept, "order_detail_id", "left")
        .join(known(shop.orders, "order_id", "_order", "customer_id", "payment_status"), "order_id", "left")
        .join(known(shop.shipments.select("order_id").distinct(), "order_id", "_shipment"), "order_id", "left")
        .join(known(shop.customers, "customer_id", "_customer"), "customer_id", "left")
        .join(known(shop.products, "product_id", "_product", "category_id"), "product_id", "left")
        .join(known(shop.categories, "category_id", "_category"), "category_id", "left")
    )
    passed = [F.col(f"_{step}").isNotNull() for step in ("kept", "order", "customer", "product", "category", "shipment")]
    passed.append(F.col("payment_status").eqNullSafe("paid"))
    outcome = F.coalesce(*[F.when(~ok, F.lit(name)) for ok, name in zip(passed, LINE_OUTCOMES)], F.lit("loaded"))
    return lines.select("order_detail_id", "order_id", "product_id", F.col("amount").cast("decimal(21,2)"), outcome.alias("outcome"))


def fact_loss_audit(outcomes: DataFrame) -> DataFrame:
    """Lines and money per outcome, one row for each outcome even if no line has it."""
    found = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    every = outcomes.sparkSession.createDataFrame([(name,) for name in LINE_OUTCOMES], "outcome string")
    amount = F.when(F.col("outcome") != "rejected", F.coalesce("amount", F.lit(0)))
    return every.join(found, "outcome", "left").select(
        "outcome", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), amount.cast(M.MONEY).alias("amount")
    )


def fact_loss_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every order line with its outcome, one folder per outcome, and sum the outcomes up."""
    path = lake_path(run_folder(spark, "fact_loss_audit"), "audit", "line_outcomes")
    src = SourceTables(spark, source_dir)
    parquet_partitioned_overwrite(line_outcomes(src["order_details"], Shop.from_sources(src)), path, "outcome")
    return fact_loss_audit(read_table(spark, path, LINE_OUTCOME_SCHEMA))


def bought_together(baskets: DataFrame, n: int = 5) -> DataFrame:
    """For each product the ``n`` products that most orders share with it.

    ``baskets`` holds each (order_id, product_id) once.  Each pair of an order is
    formed once and counted map-side; only the counts are mirrored.  The ranking
    keeps ``n`` rows per product before it shuffles, so a product that was bought
    with nearly every other one costs no more than the rest.
    """
    companions = baskets.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = (
        baskets.join(companions, "order_id")
        .where(F.col("product_id") < F.col("companion_id"))
        .groupBy("product_id", "companion_id")
        .agg(F.count(F.lit(1)).alias("shared_orders"))
    )
    sides = F.array(F.struct("product_id", "companion_id"), F.struct(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id")))
    both = pairs.select(F.inline(sides), "shared_orders")
    ranking = Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "companion_id")
    top = both.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= n)
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    share = (F.col("shared_orders") / F.col("orders")).cast("double").alias("share")
    return top.join(orders, "product_id").select("product_id", "rank", "companion_id", "shared_orders", share)


def bought_together_job(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The companions of each product over all paid orders."""
    path = lake_path(run_folder(spark, "bought_together"), "serving", "baskets")
    shop = Shop.from_sources(SourceTables(spark, source_dir))
    parquet_overwrite(paid_lines(shop).select("order_id", "product_id").distinct(), path)
    return bought_together(read_table(spark, path, "order_id string, product_id string"), n)
