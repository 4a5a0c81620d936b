"""The star and the reports over a shop small enough to check by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplake.functions.dates import calendar
from shoplake.operators import model as M
from shoplake.operators.star import star_join
from shoplake.plans import analytics, reports
from tests.shop_fixture import FrameSources, tiny_shop


@pytest.fixture(scope="module")
def shop(spark):
    return M.Shop.from_sources(FrameSources(tiny_shop(spark)))


def test_dimensions(shop):
    assert sorted(r.customer_key for r in M.dim_customer(shop.customers, shop.loyalty).collect()) == ["C1", "C3", "C4"]
    assert M.dim_location(shop.customers).count() == 3
    assert M.dim_location(shop.customers, distinct=False).count() == 4


def test_fact(shop):
    fact = M.fact_orders(shop).collect()
    assert len(fact) == 5
    by_line = {}
    for r in fact:
        by_line.setdefault(r.order_detail_id, []).append(r)
    assert sorted(by_line) == [1, 2, 3, 4]
    assert len(by_line[3]) == 2
    assert by_line[1][0].price == Decimal("10.00") and by_line[1][0].time_id == "20240501"
    assert by_line[2][0].cost_price is None and by_line[2][0].time_id == "20240502"
    assert by_line[1][0].location_id == "309230753"
    paid = [r for r in fact if r.payment_status == "paid"]
    assert len(paid) == 4
    assert sum(r.quantity * r.price for r in paid) == Decimal("105.50")


def test_finance_report(shop):
    rows = reports.report_finance(M.paid_lines(shop), shop.categories).collect()
    assert sum(r.revenue for r in rows) == Decimal("75.50")
    assert len(rows) == 1
    r = rows[0]
    assert (r.year, r.month, r.parent_category_id, r.parent_category_name) == (2024, 5, 1, "Home")
    assert (r.cost, r.profit, r.margin) == (Decimal("30.00"), Decimal("20.00"), Decimal("0.400000"))


def test_reports_agree_on_total_revenue(shop):
    lines = M.paid_lines(shop)
    sales = reports.report_sales(lines).filter("grouping_level = 3").first().revenue
    customer = sum(r.revenue for r in reports.report_customer(lines, shop.customers, shop.loyalty).collect())
    per_grain = {}
    for r in reports.report_time(lines).collect():
        per_grain[r.grain] = per_grain.get(r.grain, 0) + r.revenue
    assert sales == customer == Decimal("75.50")
    assert set(per_grain.values()) == {Decimal("75.50")}
    products = reports.report_product(lines, shop.products, 10).collect()
    assert [r.product_id for r in products] == ["P1", "P2"]
    assert [r.rank for r in products] == [1, 2]
    assert products[1].profit is None


def test_report_customer_groups_customers_without_account(shop):
    rows = {(r.is_member, r.customer_status): r for r in reports.report_customer(M.paid_lines(shop), shop.customers, shop.loyalty).collect()}
    assert rows[(None, None)].revenue == Decimal("30.00")
    assert rows[(True, "active")].revenue == Decimal("45.50")
    assert rows[(True, "active")].mean_order_value == Decimal("45.50")


def test_star_join_keeps_row_count(shop, spark):
    fact = M.fact_orders(shop)
    star = star_join(
        fact,
        M.dim_customer(shop.customers, shop.loyalty),
        M.dim_location(shop.customers),
        M.dim_products(shop.products),
        M.dim_category(shop.categories),
        M.dim_shipments(shop.shipments),
        calendar(spark),
    ).collect()
    assert len(star) == fact.count()
    late = [r for r in star if r.order_detail_id == 4][0]
    assert late.full_date is None and late.loyalty_points == 0
    early = [r for r in star if r.order_detail_id == 1][0]
    assert early.full_date == dt.date(2024, 5, 1) and early.country == "Vietnam"


def test_category_rollup(shop):
    rows = {r.category_id: r for r in analytics.category_rollup_revenue(M.paid_lines(shop), shop.categories).collect()}
    assert rows[2].own_revenue == Decimal("50.00") and rows[2].subtree_revenue == Decimal("50.00")
    assert rows[1].own_revenue == Decimal("25.50") and rows[1].subtree_revenue == Decimal("75.50")


def test_price_paid_on_the_line(shop):
    from shoplake.operators.model import fact_orders

    rows = {r.order_detail_id: r.price for r in fact_orders(shop, price_from="line").collect()}
    assert rows[1] == Decimal("9.00") and rows[3] == Decimal("10.00")


def test_customers_without_account_can_be_kept(shop):
    rows = {r.customer_key: r.loyalty_points for r in M.dim_customer(shop.customers, shop.loyalty, how="left").collect()}
    assert rows == {"C1": 120, "C2": None, "C3": 0, "C4": 5}


def test_published_reports_equal_the_reports(spark, shop, tmp_path):
    root = str(tmp_path)
    counts = {r.report: r.rows for r in reports.publish_reports(spark, shop, root).collect()}
    lines = M.paid_lines(shop)
    direct = {
        "report_sales": reports.report_sales(lines),
        "report_finance": reports.report_finance(lines, shop.categories),
        "report_product": reports.report_product(lines, shop.products, 10),
        "report_customer": reports.report_customer(lines, shop.customers, shop.loyalty),
        "report_time": reports.report_time(lines),
    }
    for name, df in direct.items():
        stored = spark.read.parquet(f"{root}/reports/{name}")
        assert counts[name] == df.count()
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, df.collect()), key=str), name
