"""Sales measures over order lines.

Money is decimal end to end: sums are ``decimal(38,2)`` and ratios are rounded
half up.  A line of unknown cost adds to revenue only; cost, profit and margin
use the lines whose cost is known.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def line_revenue() -> Column:
    return F.col("quantity") * F.col("price")


def line_cost() -> Column:
    return F.col("quantity") * F.col("cost_price")


def line_profit() -> Column:
    return F.col("quantity") * (F.col("price") - F.col("cost_price"))


def revenue() -> Column:
    return F.sum(line_revenue()).cast(MONEY)


def units() -> Column:
    return F.sum("quantity").cast("bigint")


def orders() -> Column:
    return F.count_distinct("order_id").cast("bigint")


def known_cost_revenue() -> Column:
    return F.sum(F.when(F.col("cost_price").isNotNull(), line_revenue())).cast(MONEY)


def cost() -> Column:
    return F.sum(line_cost()).cast(MONEY)


def profit() -> Column:
    return F.sum(line_profit()).cast(MONEY)
