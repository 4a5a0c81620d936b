"""The star schema: seven dimensions and the order fact, as DataFrame transforms.

Inputs are the processed (cleaned) tables, except the category and vendor
dimensions, which read their source tables with exact copies counted once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import date_key, time_key_to_date
from shoplake.functions.text import location_key, split_location
from shoplake.operators.cleaning import clean_table, latest_per_key
from shoplake.schemas import (
    CATEGORIES,
    CUSTOMER_SUPPORT,
    CUSTOMERS,
    LOYALTY_PROGRAM,
    ORDER_DETAILS,
    PRODUCT_REVIEW,
    PRODUCTS,
    SHIPMENTS,
    SHOP_ORDERS,
    SHOP_VENDORS,
)


class Shop:
    """The cleaned shop: one row per key in every table, plus the category list.

    ``categories`` is the category table with exact copies counted once (the star
    keeps categories that cleaning would drop); the other tables are the rows their
    cleaning keeps.  Tables are given as DataFrames or as functions returning one;
    a function is called the first time its table is used, so a job touching a few
    tables never opens the others.
    """

    TABLES = ("categories", "customers", "loyalty", "products", "vendors", "orders", "lines", "shipments")

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        unknown = set(tables) - set(self.TABLES)
        if unknown:
            raise TypeError(f"unknown shop tables: {sorted(unknown)}")
        self._tables = tables
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.TABLES:
            raise AttributeError(name)
        if name not in self._opened:
            table = self._tables[name]
            self._opened[name] = table() if callable(table) else table
        return self._opened[name]

    @classmethod
    def from_sources(cls, src, in_place: bool = False) -> "Shop":
        """Clean the source tables of a ``SourceTables`` accessor (lazily; nothing runs).

        With ``in_place`` the lines, orders and shipments whose key occurs once are not shuffled
        by it.  That suits the fact, which joins these tables by other columns first.
        """
        return cls(
            categories=lambda: latest_per_key(CATEGORIES.conform(src["categories"]), CATEGORIES.key, CATEGORIES.latest_by),
            customers=lambda: clean_table(src["customers"], CUSTOMERS).kept,
            loyalty=lambda: clean_table(src["loyalty_program"], LOYALTY_PROGRAM).kept,
            products=lambda: clean_table(src["products"], PRODUCTS).kept,
            vendors=lambda: latest_per_key(SHOP_VENDORS.conform(src["shop_vendors"]), SHOP_VENDORS.key, SHOP_VENDORS.latest_by),
            orders=lambda: clean_table(src["shop_orders"], SHOP_ORDERS, with_date_folder=True, in_place=in_place).kept,
            lines=lambda: clean_table(src["order_details"], ORDER_DETAILS, with_date_folder=True, in_place=in_place).kept,
            shipments=lambda: clean_table(src["shipments"], SHIPMENTS, in_place=in_place).kept,
        )


# The processed tables that cleaning produces, by source table name.
PROCESSED_SPECS = {
    "categories": CATEGORIES,
    "customers": CUSTOMERS,
    "loyalty_program": LOYALTY_PROGRAM,
    "products": PRODUCTS,
    "shop_vendors": SHOP_VENDORS,
    "shop_orders": SHOP_ORDERS,
    "order_details": ORDER_DETAILS,
    "shipments": SHIPMENTS,
    "product_review": PRODUCT_REVIEW,
    "customer_support": CUSTOMER_SUPPORT,
}


def dim_category(categories: DataFrame) -> DataFrame:
    """category_key, category_name (as written), parent_category_id (orphans kept).

    ``categories`` holds one row per category_id (``Shop.categories``).
    """
    return categories.select(
        F.col("category_id").alias("category_key"),
        "category_name",
        "parent_category_id",
    )


def dim_products(products: DataFrame) -> DataFrame:
    """product_key, product_name, brand, current_price, cost (NULL kept), stock_quantity."""
    return products.select(
        F.col("product_id").alias("product_key"),
        "product_name",
        "brand",
        F.col("price").alias("current_price"),
        F.col("cost_price").alias("cost"),
        "stock_quantity",
    )


def dim_shipments(shipments: DataFrame) -> DataFrame:
    """shipment_key, carrier, status."""
    return shipments.select(F.col("shipment_id").alias("shipment_key"), "carrier", "status")


def dim_vendors(vendors: DataFrame) -> DataFrame:
    """vendor_key, name, email, representative_phone, type, expense, revenue."""
    return vendors.select(
        F.col("vendor_id").alias("vendor_key"),
        "name",
        "email",
        "representative_phone",
        "type",
        "expense",
        "revenue",
    )


def dim_location(customers: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per distinct location text: location_key and its three parts.

    With ``distinct=False`` there is one row per customer instead, so joining the
    dimension repeats a sale once per customer living in the same place.
    """
    texts = customers.select("location").filter(F.col("location").isNotNull())
    if distinct:
        texts = texts.distinct()
    country, city, district = split_location("location")
    return texts.select(
        location_key("location").alias("location_key"),
        country.alias("country"),
        city.alias("city"),
        district.alias("district"),
    )


def dim_customer(customers: DataFrame, loyalty: DataFrame, how: str = "inner") -> DataFrame:
    """Customers joined to their loyalty account: one row per customer in both.

    ``how="left"`` keeps customers without an account, with NULL points.
    """
    return customers.join(loyalty.select("customer_id", "points"), "customer_id", how).select(
        F.col("customer_id").alias("customer_key"),
        "customer_name",
        "customer_email",
        "customer_phone",
        "is_member",
        "customer_status",
        F.col("points").alias("loyalty_points"),
    )


def order_lines(
    shop: Shop,
    one_row_per_line: bool = False,
    payment_status: str | None = None,
    price_from: str = "product",
    widen: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Order lines with their order, customer, product, category and shipments.

    A line lacking its order, the order's customer, its product or the product's
    category is dropped, and so is a line whose order has no shipment.  By default a
    line appears once per shipment of its order (the fact's grain); with
    ``one_row_per_line`` the shipments only have to exist, and each line appears
    once, which is what measures over lines need.  ``payment_status`` keeps only
    orders whose status is exactly that text.  ``price_from="line"`` uses the price
    paid on the line instead of the product's current price.

    Join order: lines meet their products while they are narrow, and orders meet their
    customers, as they are fewer than lines.  The ``order_id`` joins come last and share one
    shuffle; they leave the lines of an order side by side, which later shuffles compress
    well.  Day and location keys are made before the joins, so no shuffle carries what they
    are made from.  Sizes are left to AQE: a side that is small at run time becomes a broadcast,
    and a hot product or customer is split over several tasks by the skew-join rule.

    The payment filter applies to the latest version of each order, so it runs after
    the de-duplication and cannot reach the scan.  Over the cleaned lake
    (``shop_from_processed``) only the columns used here are read.

    ``widen`` adds columns to the lines with their products, to the orders with their
    customers and to the shipments, each before they meet: there they are still partitioned by
    the key that the columns depend on, and orders are fewer than lines.

    Besides the fact's columns the result has ``location`` (the customer's text), ``day``
    (the line's date) and the columns that ``widen`` added.
    """
    lines = shop.lines.select(
        "order_detail_id",
        "order_id",
        "product_id",
        "quantity",
        F.col("price").alias("line_price"),
        date_key("created_time").alias("time_id"),
    )
    orders = shop.orders.select("order_id", "customer_id", "order_status", "payment_status")
    if payment_status is not None:
        orders = orders.filter(F.col("payment_status") == F.lit(payment_status))
    customers = shop.customers.select("customer_id", "location", location_key("location").alias("location_id"))
    products = shop.products.select("product_id", "category_id", "price", "cost_price")
    products = products.join(shop.categories.select("category_id"), "category_id", "left_semi")
    parts, added = [lines.join(products, "product_id"), orders.join(customers, "customer_id")], []
    if not one_row_per_line:
        parts.append(shop.shipments.select("order_id", "shipment_id"))
    if widen is not None:
        narrow, parts = parts, [widen(part) for part in parts]
        added = [c for before, after in zip(narrow, parts, strict=True) for c in after.columns if c not in before.columns]
    x = parts[0].join(parts[1], "order_id")
    if one_row_per_line:
        x = x.join(shop.shipments.select("order_id"), "order_id", "left_semi").withColumn(
            "shipment_id", F.lit(None).cast("bigint")
        )
    else:
        x = x.join(parts[2], "order_id")
    price = F.col("line_price") if price_from == "line" else F.col("price")
    return x.select(
        "order_id",
        "order_detail_id",
        "time_id",
        "location_id",
        "customer_id",
        "product_id",
        "category_id",
        "shipment_id",
        "quantity",
        price.alias("price"),
        "cost_price",
        "order_status",
        "payment_status",
        "location",
        time_key_to_date("time_id").alias("day"),
        *added,
    )


def fact_orders(shop: Shop, price_from: str = "product", widen: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The order fact: one row per order line and shipment of its order, no status filter.

    The columns that ``widen`` adds (see ``order_lines``) follow those of the fact.
    """
    return order_lines(shop, price_from=price_from, widen=widen).drop("location", "day")


def paid_lines(shop: Shop) -> DataFrame:
    """Lines of the fact whose payment status is exactly ``paid``, each line once.

    Every sales measure starts here: a line repeated by several shipments counts once.
    """
    return order_lines(shop, one_row_per_line=True, payment_status="paid")
