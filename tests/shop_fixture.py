"""A tiny shop whose outputs are worked out by hand.

All names, e-mails, phones and addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shoplake.schemas import SOURCE_TABLES

T0 = dt.datetime(2024, 4, 1, 8, 0, 0)


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def tiny_shop(spark: SparkSession) -> dict[str, DataFrame]:
    customers = [
        ("C1", "An", "an@example.test", True, "0901", T0, "1 Street", "active", "Vietnam_Hanoi_Ba Dinh"),
        ("C2", "Binh", "binh@example.test", True, "0902", T0, "2 Street", "active", "Vietnam_Hanoi_Ba Dinh"),
        ("C3", "Chi", "chi@example.test", False, "0903", T0, "3 Street", "inactive", "Vietnam_Hue"),
        ("C4", "Dung", "dung@example.test", True, "0904", T0, "4 Street", "active", "Việt Nam_Hà Nội_Ba Đình"),
    ]
    loyalty = [("C1", 120, T0), ("C3", 0, T0), ("C4", 5, T0)]
    categories = [(1, "Home", None, T0, T0), (2, "Kitchen", 1, T0, T0)]
    products = [
        ("P1", "Pan", 2, None, "Acme", Decimal("6.00"), Decimal("10.00"), 5, T0, T0),
        ("P2", "Lamp", 1, None, None, None, Decimal("25.50"), 3, T0, T0),
    ]
    orders = [
        ("O1", "C1", T0, T0, Decimal("45.50"), 3, "paid", "completed"),
        ("O2", "C2", T0, T0, Decimal("30.00"), 3, "paid", "completed"),
        ("O3", "C3", T0, T0, Decimal("10.00"), 1, "Paid", "completed"),
        ("O4", "C4", T0, T0, Decimal("25.50"), 1, "paid", "completed"),
    ]
    shipments = [(1, "O1", "SwiftPost", "delivered", None), (2, "O2", "SwiftPost", "delivered", None),
                 (3, "O2", "MekongShip", "in_transit", None), (4, "O3", "SwiftPost", "delivered", None)]
    lines = [
        (1, "O1", "P1", 2, Decimal("9.00"), _ts("2024-05-01 23:59:59"), _ts("2024-05-02 00:00:00")),
        (2, "O1", "P2", 1, Decimal("25.50"), _ts("2024-05-02 00:00:00"), _ts("2024-05-02 00:00:00")),
        (3, "O2", "P1", 3, Decimal("10.00"), _ts("2024-05-04 10:00:00"), _ts("2024-05-04 10:00:00")),
        (4, "O3", "P1", 1, Decimal("10.00"), _ts("2025-03-01 10:00:00"), _ts("2025-03-01 10:00:00")),
        (5, "O4", "P2", 1, Decimal("25.50"), _ts("2024-06-01 10:00:00"), _ts("2024-06-01 10:00:00")),
        (6, "O9", "P1", 1, Decimal("10.00"), _ts("2024-06-01 10:00:00"), _ts("2024-06-01 10:00:00")),
    ]
    rows = {
        "customers": customers,
        "loyalty_program": loyalty,
        "categories": categories,
        "products": products,
        "shop_orders": orders,
        "shipments": shipments,
        "order_details": lines,
        "shop_vendors": [("V1", "Vendor", "v@example.test", "0999", "9 Road", T0, "distributor", None, Decimal("5.00"))],
        "product_review": [("R1", "C1", "P1", "5", None, 1714521795)],
        "customer_support": [("T1", "C1", None, "delivery", "late", 1714521795)],
    }
    return {name: spark.createDataFrame(data, SOURCE_TABLES[name].schema) for name, data in rows.items()}


class FrameSources:
    """A ``SourceTables`` look-alike over in-memory DataFrames."""

    def __init__(self, frames: dict[str, DataFrame]):
        self.frames = frames

    def __getitem__(self, name: str) -> DataFrame:
        return self.frames[name]
