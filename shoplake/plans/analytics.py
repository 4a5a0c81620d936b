"""Operational summaries and sales analytics beyond the five reports.

Sales analytics start from the paid lines of the fact (see ``paid_lines``);
operational summaries read the source tables with exact copies counted once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import epoch_seconds_to_timestamp
from shoplake.functions.text import normalized_label
from shoplake.operators import measures as M
from shoplake.operators.hierarchy import ancestor_pairs, category_tree_paths
from shoplake.operators.model import Shop, dim_category, dim_vendors, paid_lines
from shoplake.plans.reports import report_finance
from shoplake.sources.tables import SourceTables

_READABLE_RATING = r"^\s*[1-5]\s*$"


def review_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per product: reviews, readable ratings, mean rating, unreadable ratings, reviews with text.

    A rating is readable when, trimmed, it is one digit from 1 to 5.  Reviews are
    first reduced to one row per (product, review), which also counts copies once.
    """
    readable = F.col("rating").rlike(_READABLE_RATING)
    per_review = reviews.groupBy("product_id", "review_id").agg(
        F.max(F.when(readable, F.trim("rating").cast("int"))).alias("stars"),
        F.max(F.coalesce(F.col("review_text").rlike(r"\S"), F.lit(False)).cast("int")).alias("has_text"),
    )
    return per_review.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count("stars").cast("bigint").alias("rated"),
        F.avg("stars").cast("double").alias("avg_rating"),
        (F.count(F.lit(1)) - F.count("stars")).cast("bigint").alias("unreadable"),
        F.sum("has_text").cast("bigint").alias("with_text"),
    )


def support_ticket_summary(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Tickets, customers, tickets with an order and tickets naming an unknown order,
    per issue type (trimmed, lower case) and month (``yyyy-MM``, UTC)."""
    base = tickets.select(
        normalized_label("issue_type").alias("issue_type"),
        F.date_format(epoch_seconds_to_timestamp("created_time"), "yyyy-MM").alias("month"),
        "ticket_id",
        "customer_id",
        "order_id",
    ).distinct()
    known = orders.select("order_id").distinct().withColumn("known", F.lit(True))
    flagged = base.join(known, "order_id", "left")
    has_order = F.col("order_id").isNotNull()
    return flagged.groupBy("issue_type", "month").agg(
        F.count_distinct("ticket_id").cast("bigint").alias("tickets"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.count_distinct(F.when(has_order, F.col("ticket_id"))).cast("bigint").alias("with_order"),
        F.count_distinct(F.when(has_order & F.col("known").isNull(), F.col("ticket_id"))).cast("bigint").alias("unknown_order"),
    )


def shipment_carrier_summary(shipments: DataFrame) -> DataFrame:
    """Per carrier (trimmed, lower case): shipments, orders, delivered, returned or lost,
    shipments without an estimate, and the delivered share."""
    status = F.col("status")
    grouped = shipments.groupBy(normalized_label("carrier").alias("carrier")).agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count_if(status == "delivered").cast("bigint").alias("delivered"),
        F.count_if(status.isin("returned", "lost")).cast("bigint").alias("returned_or_lost"),
        F.count_if(F.col("estimated_delivery").isNull()).cast("bigint").alias("no_estimate"),
    )
    return grouped.withColumn("delivered_share", (F.col("delivered") / F.col("shipments")).cast("double"))


def vendor_finance_summary(vendors: DataFrame) -> DataFrame:
    """Per vendor type (trimmed, lower case): vendors, known expense and revenue, net over
    vendors with both known, and vendors missing either."""
    both = F.col("expense").isNotNull() & F.col("revenue").isNotNull()
    return vendors.groupBy(normalized_label("type").alias("type")).agg(
        F.count(F.lit(1)).cast("bigint").alias("vendors"),
        F.sum("expense").cast(M.MONEY).alias("expense"),
        F.sum("revenue").cast(M.MONEY).alias("revenue"),
        F.sum(F.when(both, F.col("revenue") - F.col("expense"))).cast(M.MONEY).alias("net"),
        F.count_if(~both).cast("bigint").alias("incomplete"),
    )


def category_rollup_revenue(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: revenue of its own products and of its whole subtree.

    Lines are summed per category first; each category's sum is then added to every
    existing ancestor its chain reaches, itself included, even past a missing parent.
    """
    dim = dim_category(categories)
    own = lines.groupBy("category_id").agg(F.sum(M.line_revenue()).alias("own"))
    subtree = (
        ancestor_pairs(dim)
        .join(own, "category_id")
        .groupBy(F.col("ancestor_id").alias("category_id"))
        .agg(F.sum("own").alias("subtree"))
    )
    return (
        dim.select(F.col("category_key").alias("category_id"))
        .join(own, "category_id", "left")
        .join(subtree, "category_id", "left")
        .select(
            "category_id",
            F.coalesce("own", F.lit(0)).cast(M.MONEY).alias("own_revenue"),
            F.coalesce("subtree", F.lit(0)).cast(M.MONEY).alias("subtree_revenue"),
        )
    )


def daily_buyers_approx(lines: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Per day: lines (each has one row) and a HyperLogLog++ estimate of distinct buyers.

    The sketch keeps a fixed few kilobytes per day whatever the number of buyers,
    merged across tasks, so the day with the most buyers costs no more than the rest.
    """
    return lines.groupBy(F.col("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.approx_count_distinct("customer_id", relative_error).cast("double").alias("buyers_estimate"),
    )


def order_value_quantiles_approx(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month of an order's earliest line: orders and approximate median and 90th
    percentile of order value (sum of quantity times price over its lines).

    ``percentile_approx`` keeps a bounded summary per month (rank error at most
    1/accuracy of the month's orders), never the month's values themselves.
    """
    per_order = lines.groupBy("order_id").agg(
        F.sum(M.line_revenue()).cast(M.MONEY).alias("value"), F.min("time_id").alias("first_time_id")
    )
    month = F.concat(F.substring("first_time_id", 1, 4), F.lit("-"), F.substring("first_time_id", 5, 2))
    q = per_order.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "month", "orders", F.col("q")[0].cast(M.MONEY).alias("p50"), F.col("q")[1].cast(M.MONEY).alias("p90")
    )


def daily_revenue_running(lines: DataFrame) -> DataFrame:
    """Per day: revenue, running total and the trailing seven calendar day average.

    Lines are summed per day first; the running windows then see one row per day,
    a table bounded by the calendar rather than by the data.
    """
    daily = lines.groupBy("day").agg(F.sum(M.line_revenue()).cast(M.MONEY).alias("revenue"))
    day_number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    ordered = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week = Window.orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "day",
        "revenue",
        F.sum("revenue").over(ordered).cast(M.MONEY).alias("running_revenue"),
        F.round(F.sum("revenue").over(week) / F.lit(7), 2).cast(M.MONEY).alias("avg_7d"),
    )


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Buyers of each first-purchase month active again in each later month.

    Lines are reduced to distinct (customer, month) pairs, a set bounded by the
    number of months per customer, before the cohort of each customer is found.
    """
    month_index = F.substring("time_id", 1, 4).cast("int") * 12 + F.substring("time_id", 5, 2).cast("int") - 1
    active = lines.select("customer_id", month_index.alias("m")).distinct()
    with_cohort = active.withColumn("cohort", F.min("m").over(Window.partitionBy("customer_id")))
    counts = with_cohort.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_offset")).agg(
        F.count(F.lit(1)).cast("bigint").alias("active_customers")
    )
    sizes = counts.filter(F.col("month_offset") == 0).select("cohort", F.col("active_customers").alias("cohort_size"))
    cohort_label = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"))
    return counts.join(sizes, "cohort").select(
        cohort_label.alias("cohort_month"),
        F.col("month_offset").cast("int").alias("month_offset"),
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def customer_order_summary(lines: DataFrame) -> DataFrame:
    """Per customer: orders, units, revenue, first and last purchase day."""
    return lines.groupBy("customer_id").agg(
        M.orders().alias("orders"),
        M.units().alias("units"),
        M.revenue().alias("revenue"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def late_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines created on another day than their order: both days and the days between."""
    line = lines.select("order_detail_id", "order_id", F.to_date("created_time").alias("line_day"))
    order = orders.select("order_id", F.to_date("created_time").alias("order_day"))
    return (
        line.join(order, "order_id")
        .filter(F.col("line_day") != F.col("order_day"))
        .select(
            "order_detail_id",
            "order_id",
            "line_day",
            "order_day",
            F.datediff("line_day", "order_day").cast("int").alias("days_late"),
        )
    )


def order_total_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose stored total or item count disagrees with their lines."""
    sums = lines.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("line_amount"),
        F.sum("quantity").alias("line_units"),
        F.count(F.lit(1)).alias("line_count"),
    )
    x = orders.select("order_id", "total_price", "quantity").join(sums, "order_id", "left").select(
        "order_id",
        "total_price",
        F.coalesce("line_amount", F.lit(0)).cast(M.MONEY).alias("line_amount"),
        "quantity",
        F.coalesce("line_units", F.lit(0)).cast("bigint").alias("line_units"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
    )
    return x.filter((F.col("total_price") != F.col("line_amount")) | (F.col("quantity") != F.col("line_units")))


def monthly_revenue_forecast(finance: DataFrame, horizon: int = 3, newest_day: date | None = None) -> DataFrame:
    """Next ``horizon`` months of paid revenue per parent category, by a linear trend.

    Monthly revenue per parent category (months without sales count as 0 between a
    category's first month and the last month of the data) is fitted by least squares
    on the month index with Spark's ``regr_slope`` and ``regr_intercept``; a category
    with a single month is forecast flat.  Forecasts below zero are reported as zero.
    Months that end after ``newest_day``, the day of the newest order, are incomplete:
    they are left out, and the forecast starts with the first of them.
    """
    if newest_day is not None:
        finance = finance.where(F.last_day(F.make_date("year", "month", F.lit(1))) <= F.lit(newest_day))
    month_index = F.col("year") * 12 + F.col("month") - 1
    monthly = finance.select(
        "parent_category_id", "parent_category_name", month_index.alias("t"), F.col("revenue").cast("double").alias("y")
    )
    # The last month of the data is one value: a one-row table joined on a constant
    # key, broadcast because its size is fixed at one row.
    last = monthly.agg(F.max("t").alias("last_t")).withColumn("_all", F.lit(1))
    spans = monthly.groupBy("parent_category_id").agg(
        F.min("t").alias("first_t"), F.max("parent_category_name").alias("parent_category_name")
    )
    grid = spans.withColumn("_all", F.lit(1)).join(F.broadcast(last), "_all").drop("_all")
    filled = (
        grid.select("parent_category_id", "parent_category_name", F.explode(F.sequence("first_t", "last_t")).alias("t"), "last_t")
        .join(monthly.select("parent_category_id", "t", "y"), ["parent_category_id", "t"], "left")
        .withColumn("y", F.coalesce("y", F.lit(0.0)))
    )
    fit = filled.groupBy("parent_category_id", "parent_category_name", "last_t").agg(
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.count(F.lit(1)).alias("history_months"),
        F.avg("y").alias("mean_y"),
    )
    ahead = fit.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    tf = F.col("last_t") + F.col("horizon")
    trend = F.when(F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * tf).otherwise(F.col("mean_y"))
    month_label = F.format_string("%04d-%02d", F.floor(tf / 12).cast("int"), (tf % 12 + 1).cast("int"))
    return ahead.select(
        "parent_category_id",
        "parent_category_name",
        month_label.alias("month"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(trend, F.lit(0.0)).cast(M.MONEY).alias("forecast_revenue"),
        F.col("history_months").cast("bigint").alias("history_months"),
        F.when(F.col("slope").isNotNull(), F.lit("linear_trend")).otherwise(F.lit("flat")).alias("method"),
    )


def coupon_usage_summary(assignments: DataFrame, coupons: DataFrame) -> DataFrame:
    """Per coupon type: holders (distinct customers) and users (those who used one).

    Types are compared without outer spaces and in lower case.  Types that nobody holds
    count 0; coupons that the seed lacks form the type NULL.  One row per customer
    and coupon type is made before customers are counted, so repeats cost nothing.
    """
    types = coupons.select("coupon_id", F.lower(F.trim("type")).alias("type")).distinct()
    used = F.max(F.coalesce("used", F.lit(False)).cast("int")).alias("used")
    pairs = assignments.groupBy("customer_id", "coupon_id").agg(used)
    held = pairs.join(types, "coupon_id", "left").groupBy("type", "customer_id").agg(F.max("used").alias("used"))
    counts = held.groupBy("type").agg(F.count("customer_id").alias("holders"), F.sum("used").alias("users"))
    unheld = types.where("type IS NOT NULL").select("type", F.lit(0).cast("long").alias("holders"), F.lit(0).cast("long").alias("users"))
    return counts.union(unheld.distinct()).groupBy("type").agg(F.sum("holders").alias("holders"), F.sum("users").alias("users"))


# Jobs over a snapshot folder.


def review_rating_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: reviews, readable ratings, mean rating, unreadable ratings, reviews with text."""
    return review_rating_summary(SourceTables(spark, source_dir)["product_review"])


def support_ticket_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support tickets per issue type and month, with customers and order links."""
    src = SourceTables(spark, source_dir)
    return support_ticket_summary(src["customer_support"], src["shop_orders"])


def shipment_carrier_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier: shipments, orders, deliveries, returns or losses and the delivered share."""
    return shipment_carrier_summary(Shop.from_sources(SourceTables(spark, source_dir)).shipments)


def vendor_finance_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor type: vendors, expense, revenue, net result and incomplete vendors."""
    return vendor_finance_summary(dim_vendors(Shop.from_sources(SourceTables(spark, source_dir)).vendors))


def category_tree_paths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's root, depth and path of names, and whether its chain is broken."""
    return category_tree_paths(dim_category(Shop.from_sources(SourceTables(spark, source_dir)).categories))


def category_rollup_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid revenue per category, of its own products and of its whole subtree."""
    shop = Shop.from_sources(SourceTables(spark, source_dir))
    return category_rollup_revenue(paid_lines(shop), shop.categories)


def daily_buyers_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: paid lines and an estimate of distinct buyers."""
    return daily_buyers_approx(paid_lines(Shop.from_sources(SourceTables(spark, source_dir))))


def order_value_quantiles_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: paid orders and approximate median and 90th percentile of order value."""
    return order_value_quantiles_approx(paid_lines(Shop.from_sources(SourceTables(spark, source_dir))))


def daily_revenue_running_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: paid revenue, its running total and the trailing seven-day average."""
    return daily_revenue_running(paid_lines(Shop.from_sources(SourceTables(spark, source_dir))))


def customer_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers of each first-purchase month active in each later month."""
    return customer_cohort_retention(paid_lines(Shop.from_sources(SourceTables(spark, source_dir))))


def customer_order_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: paid orders, units, revenue, first and last purchase days."""
    return customer_order_summary(paid_lines(Shop.from_sources(SourceTables(spark, source_dir))))


def late_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned lines created on another day than their cleaned order."""
    shop = Shop.from_sources(SourceTables(spark, source_dir))
    return late_order_lines(shop.lines, shop.orders)


def order_total_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders whose total or item count disagrees with their cleaned lines."""
    shop = Shop.from_sources(SourceTables(spark, source_dir))
    return order_total_reconciliation(shop.orders, shop.lines)


def monthly_revenue_forecast_job(spark: SparkSession, source_dir: str, horizon: int = 3) -> DataFrame:
    """Next months' paid revenue per parent category by a linear trend."""
    shop = Shop.from_sources(SourceTables(spark, source_dir))
    newest = SourceTables(spark, source_dir)["shop_orders"].agg(F.max("created_time").cast("date")).first()[0]
    return monthly_revenue_forecast(report_finance(paid_lines(shop), shop.categories), horizon, newest)


def coupon_usage_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per coupon type: customers who hold such a coupon, and those who used one."""
    src = SourceTables(spark, source_dir)
    return coupon_usage_summary(src["customer_coupons"], src["coupon_seed"])
