"""Widening the fact with its dimensions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.cleaning import latest_per_key


def _one_per_key(dim: DataFrame, key: str) -> DataFrame:
    # A dimension key is unique except where two location texts share a checksum;
    # keeping one row per key guarantees the join never repeats a fact row.
    return latest_per_key(dim, (key,))


def star_join(
    fact: DataFrame | Callable[[Callable[[DataFrame], DataFrame]], DataFrame],
    dim_customer: DataFrame,
    dim_location: DataFrame,
    dim_products: DataFrame,
    dim_category: DataFrame,
    dim_shipments: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Every fact row with the attributes of its six dimensions, row count kept.

    Each dimension is joined left on its key, so a fact row without a match (a
    customer with no loyalty account, a day outside the calendar) keeps NULLs.  The
    calendar is generated from two bounds, so its size is known before it is built
    and it is broadcast; the other dimensions grow with the shop and are left to AQE.
    The largest dimensions come first.  Those that stay small, and bring most of the text,
    come last, so that no later shuffle carries their columns.

    A stored fact is shuffled once for each large dimension.  To avoid that, ``fact`` can be a
    function that builds it: it is given a function to pass the fact's parts through, which
    adds the attributes of the large dimensions whose keys a part has.
    """
    large = {
        "customer_id": _one_per_key(dim_customer.select("customer_key", "loyalty_points", "customer_status"), "customer_key"),
        "product_id": _one_per_key(dim_products.select("product_key", "brand"), "product_key"),
        "shipment_id": _one_per_key(dim_shipments.select("shipment_key", "carrier"), "shipment_key"),
    }
    loc = _one_per_key(dim_location.select("location_key", "country", "city", "district"), "location_key")
    cat = _one_per_key(dim_category.select("category_key", "category_name", "parent_category_id"), "category_key")
    d = F.broadcast(dim_date.select("date_key", "full_date", "is_weekend"))

    def widen(rows: DataFrame) -> DataFrame:
        for column, dim in large.items():
            if column in rows.columns:
                key = dim.columns[0]
                rows = rows.join(dim, F.col(column) == F.col(key), "left").drop(key)
        return rows

    x = widen(fact) if isinstance(fact, DataFrame) else fact(widen)
    x = (
        x.join(loc, F.col("location_id") == F.col("location_key"), "left")
        .join(cat, F.col("category_id") == F.col("category_key"), "left")
        .join(d, F.col("time_id") == F.col("date_key"), "left")
    )
    return x.select(
        "order_detail_id",
        "shipment_id",
        "quantity",
        "price",
        "payment_status",
        "loyalty_points",
        "customer_status",
        "country",
        "city",
        "district",
        "brand",
        "category_name",
        "parent_category_id",
        "carrier",
        "full_date",
        "is_weekend",
    )
