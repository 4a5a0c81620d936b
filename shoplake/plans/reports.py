"""The five reports over paid sales: sales by place, finance, products, customers, time.

Every report starts from ``paid_lines``: lines of orders whose payment status is
exactly ``paid``, each line counted once however many shipments its order has.
Lines are first reduced to small partial aggregates (per order, or per month and
category), and only those meet the dimension tables, so the joins that follow the
line scan handle groups, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import quarter_label, weekday_name
from shoplake.functions.text import split_location
from shoplake.operators import measures as M
from shoplake.operators.model import Shop, dim_category, dim_customer, dim_products, paid_lines
from shoplake.sources.tables import SourceTables


def report_sales(lines: DataFrame) -> DataFrame:
    """Orders, units and revenue by country, city and district, with subtotals.

    grouping_level is 0 for (country, city, district), 1 for (country, city), 2 for
    country and 3 for the grand total.
    """
    per_order = lines.groupBy("location", "order_id").agg(
        F.sum("quantity").alias("quantity"), F.sum(M.line_revenue()).alias("revenue")
    )
    country, city, district = split_location("location")
    placed = per_order.select(
        country.alias("country"), city.alias("city"), district.alias("district"), "order_id", "quantity", "revenue"
    )
    return placed.rollup("country", "city", "district").agg(
        (F.grouping("country") + F.grouping("city") + F.grouping("district")).cast("int").alias("grouping_level"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast(M.MONEY).alias("revenue"),
    ).select("grouping_level", "country", "city", "district", "orders", "units", "revenue")


def report_finance(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue, cost, profit and margin by year, month and parent category.

    The parent of a root category is the category itself.  Cost, profit and margin
    cover lines with a known cost only; margin is profit over the revenue of those
    lines, rounded half up to 6 places, NULL when that revenue is 0 or absent.
    """
    per_category = lines.groupBy(
        F.substring("time_id", 1, 4).cast("int").alias("year"),
        F.substring("time_id", 5, 2).cast("int").alias("month"),
        "category_id",
    ).agg(
        F.sum(M.line_revenue()).alias("revenue"),
        F.sum(F.when(F.col("cost_price").isNotNull(), M.line_revenue())).alias("known_revenue"),
        F.sum(M.line_cost()).alias("cost"),
        F.sum(M.line_profit()).alias("profit"),
    )
    dim = dim_category(categories)
    parents = dim.select(
        F.col("category_key").alias("category_id"),
        F.coalesce("parent_category_id", "category_key").alias("parent_category_id"),
    )
    names = dim.select(F.col("category_key").alias("parent_category_id"), F.col("category_name").alias("parent_category_name"))
    by_parent = (
        per_category.join(parents, "category_id", "left")
        .groupBy("year", "month", "parent_category_id")
        .agg(
            F.sum("revenue").cast(M.MONEY).alias("revenue"),
            F.sum("known_revenue").cast(M.MONEY).alias("known_revenue"),
            F.sum("cost").cast(M.MONEY).alias("cost"),
            F.sum("profit").cast(M.MONEY).alias("profit"),
        )
    )
    has_margin = F.col("known_revenue").isNotNull() & (F.col("known_revenue") != 0)
    return by_parent.join(names, "parent_category_id", "left").select(
        "year",
        "month",
        "parent_category_id",
        "parent_category_name",
        "revenue",
        F.when(has_margin, F.col("cost")).alias("cost"),
        F.when(has_margin, F.col("profit")).alias("profit"),
        F.when(has_margin, F.round(F.col("profit") / F.col("known_revenue"), 6)).cast("decimal(38,6)").alias("margin"),
    )


def report_product(lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by revenue (ties by product_id), with units and profit.

    The top ``n`` is taken with ``orderBy().limit(n)``, which keeps a running top
    ``n`` per partition and merges them, so no task ever sees all products.
    """
    per_product = lines.groupBy("product_id").agg(
        F.max("category_id").alias("category_id"),
        M.units().alias("units"),
        M.revenue().alias("revenue"),
        M.profit().alias("profit"),
    )
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(n)
    dim = dim_products(products).select(F.col("product_key").alias("product_id"), "product_name", "brand")
    ranked = top.join(dim, "product_id", "left").withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())).cast("int"),
    )
    return ranked.select("rank", "product_id", "product_name", "brand", "category_id", "units", "revenue", "profit")


def report_customer(lines: DataFrame, customers: DataFrame, loyalty: DataFrame) -> DataFrame:
    """Buyers, orders, revenue and mean order value by membership and customer status.

    Membership and status come from the customer dimension (customers with a loyalty
    account); lines of other customers form the group where both are NULL.
    """
    per_order = lines.groupBy("customer_id", "order_id").agg(F.sum(M.line_revenue()).alias("revenue"))
    dim = dim_customer(customers, loyalty).select(
        F.col("customer_key").alias("customer_id"), "is_member", "customer_status"
    )
    grouped = (
        per_order.join(dim, "customer_id", "left")
        .groupBy("is_member", "customer_status")
        .agg(
            F.count_distinct("customer_id").cast("bigint").alias("buyers"),
            F.count_distinct("order_id").cast("bigint").alias("orders"),
            F.sum("revenue").cast(M.MONEY).alias("revenue"),
        )
    )
    return grouped.withColumn(
        "mean_order_value", F.round(F.col("revenue").cast("decimal(26,2)") / F.col("orders").cast("decimal(11,0)"), 2).cast(M.MONEY)
    ).select("is_member", "customer_status", "buyers", "orders", "revenue", "mean_order_value")


TIME_GRAINS = ("day", "month", "quarter", "year", "weekday", "weekend")


def report_time(lines: DataFrame) -> DataFrame:
    """Orders, units and revenue per period of six grains: day, month, quarter, year,
    weekday and weekend flag.  A line's day is its ``time_id``."""
    per_order_day = lines.groupBy("day", "order_id").agg(
        F.sum("quantity").alias("quantity"), F.sum(M.line_revenue()).alias("revenue")
    )
    d = F.col("day")
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), F.date_format(d, "yyyy-MM-dd").alias("period")),
        F.struct(F.lit("month").alias("grain"), F.date_format(d, "yyyy-MM").alias("period")),
        F.struct(F.lit("quarter").alias("grain"), quarter_label(d).alias("period")),
        F.struct(F.lit("year").alias("grain"), F.date_format(d, "yyyy").alias("period")),
        F.struct(F.lit("weekday").alias("grain"), weekday_name(d).alias("period")),
        F.struct(
            F.lit("weekend").alias("grain"),
            F.when(F.dayofweek(d).isin(1, 7), F.lit("1")).otherwise(F.lit("0")).alias("period"),
        ),
    )
    exploded = per_order_day.select(F.inline(periods), "order_id", "quantity", "revenue")
    return exploded.groupBy("grain", "period").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("revenue").cast(M.MONEY).alias("revenue"),
    )


# Jobs: read a snapshot folder, clean, model and report.


def report_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid orders, units and revenue by country, city and district, with subtotals."""
    return report_sales(paid_lines(Shop.from_sources(SourceTables(spark, source_dir))))


def report_finance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid revenue, cost, profit and margin by year, month and parent category."""
    shop = Shop.from_sources(SourceTables(spark, source_dir))
    return report_finance(paid_lines(shop), shop.categories)


def report_product_job(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The n best-selling products by paid revenue."""
    shop = Shop.from_sources(SourceTables(spark, source_dir))
    return report_product(paid_lines(shop), shop.products, n)


def report_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid buyers, orders, revenue and mean order value by membership and status."""
    shop = Shop.from_sources(SourceTables(spark, source_dir))
    return report_customer(paid_lines(shop), shop.customers, shop.loyalty)


def report_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid orders, units and revenue per day, month, quarter, year, weekday and weekend flag."""
    return report_time(paid_lines(Shop.from_sources(SourceTables(spark, source_dir))))


PAID_LINES_SCHEMA = (
    "order_id string, order_detail_id bigint, time_id string, location_id string, customer_id string, "
    "product_id string, category_id bigint, shipment_id bigint, quantity int, price decimal(10,2), "
    "cost_price decimal(10,2), order_status string, payment_status string, location string, day date"
)
REPORTS = ("report_sales", "report_finance", "report_product", "report_customer", "report_time")


def publish_reports(spark: SparkSession, shop: Shop, root: str, top_n: int = 10) -> DataFrame:
    """Compute the five reports from one shared table of paid lines and write them.

    The paid lines (cleaned, joined, each line once) are written once to the lake and
    read back.  That cuts the lineage, so the five reports, computed together, start
    from stored rows instead of repeating the cleaning and joins, and a lost executor
    costs only a re-read.  Each report replaces ``<root>/reports/<name>``.  Returns the
    row count of each report.
    """
    from shoplake.plans.concurrency import run_together

    lines_path = f"{root}/reports/_paid_lines"
    paid_lines(shop).write.mode("overwrite").parquet(lines_path)
    lines = spark.read.schema(PAID_LINES_SCHEMA).parquet(lines_path)
    built = {
        "report_sales": report_sales(lines),
        "report_finance": report_finance(lines, shop.categories),
        "report_product": report_product(lines, shop.products, top_n),
        "report_customer": report_customer(lines, shop.customers, shop.loyalty),
        "report_time": report_time(lines),
    }
    run_together([lambda n=n, df=df: df.write.mode("overwrite").parquet(f"{root}/reports/{n}") for n, df in built.items()])
    counts = [
        spark.read.parquet(f"{root}/reports/{n}").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(n).alias("report"), "rows"
        )
        for n in REPORTS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def publish_reports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five reports written to a fresh lake folder; the row count of each."""
    from shoplake.session import run_folder

    return publish_reports(spark, Shop.from_sources(SourceTables(spark, source_dir)), run_folder(spark, "publish_reports"))
