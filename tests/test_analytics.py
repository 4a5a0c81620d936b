"""Analytics checked against brute force: hierarchy walks, sketches, quantiles, the forecast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shoplake.operators.hierarchy import category_tree_paths
from shoplake.operators.model import Shop, dim_category, paid_lines
from shoplake.plans import analytics, reports
from shoplake.sources.tables import SourceTables


def _walk(cats: dict, cid):
    names, seen, node, steps = [cats[cid][0]], [cid], cid, 0
    while True:
        parent = cats[node][1]
        if parent is None:
            return node, steps, " > ".join(reversed(names)), False
        if parent not in cats or parent in seen:
            return None, None, " > ".join(reversed(names)), True
        seen.append(parent)
        names.append(cats[parent][0])
        node, steps = parent, steps + 1


def test_tree_paths_match_a_walk(spark, sf001):
    dim = dim_category(Shop.from_sources(SourceTables(spark, sf001)).categories)
    cats = {r.category_key: (r.category_name, r.parent_category_id) for r in dim.collect()}
    got = {r.category_id: (r.root_id, r.depth, r.path, r.broken) for r in category_tree_paths(dim).collect()}
    assert got == {cid: _walk(cats, cid) for cid in cats}


def test_tree_paths_with_a_cycle(spark):
    # Made-up categories: 3 -> 4 -> 3 is a cycle, 5's parent does not exist.
    dim = spark.createDataFrame(
        [(1, "Root", None), (2, "Child", 1), (3, "A", 4), (4, "B", 3), (5, "Orphan", 99), (6, "Self", 6)],
        "category_key bigint, category_name string, parent_category_id bigint",
    )
    got = {r.category_id: (r.root_id, r.depth, r.path, r.broken) for r in category_tree_paths(dim).collect()}
    assert got[2] == (1, 1, "Root > Child", False)
    assert got[3] == (None, None, "B > A", True)
    assert got[5] == (None, None, "Orphan", True)
    assert got[6] == (None, None, "Self", True)


def test_daily_buyers_within_bound(spark, sf001):
    lines = paid_lines(Shop.from_sources(SourceTables(spark, sf001)))
    approx = {r.day: r.buyers_estimate for r in analytics.daily_buyers_approx(lines).collect()}
    exact = {r.day: r.n for r in lines.groupBy("day").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.15 * exact[d] for d in exact)


def test_order_value_quantiles_within_rank_bound(spark, sf001):
    lines = paid_lines(Shop.from_sources(SourceTables(spark, sf001)))
    per_order = lines.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("v"), F.min("time_id").alias("t")
    ).collect()
    by_month = {}
    for r in per_order:
        by_month.setdefault(f"{r.t[:4]}-{r.t[4:6]}", []).append(r.v)
    for r in analytics.order_value_quantiles_approx(lines).collect():
        values = sorted(by_month[r.month])
        n = len(values)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(0.01 * n, 1)


def test_forecast_matches_least_squares(spark, sf001):
    shop = Shop.from_sources(SourceTables(spark, sf001))
    finance = reports.report_finance(paid_lines(shop), shop.categories)
    history = {}
    for r in finance.collect():
        history.setdefault(r.parent_category_id, {})[r.year * 12 + r.month - 1] = float(r.revenue)
    last = max(t for h in history.values() for t in h)
    for r in analytics.monthly_revenue_forecast(finance, 2).collect():
        h = history[r.parent_category_id]
        ts = np.arange(min(h), last + 1)
        ys = np.array([h.get(int(t), 0.0) for t in ts])
        if len(ts) > 1:
            slope, intercept = np.polyfit(ts, ys, 1)
            expected = max(0.0, intercept + slope * (last + r.horizon))
        else:
            expected = max(0.0, ys.mean())
        assert abs(float(r.forecast_revenue) - expected) <= 0.01 + 1e-6 * abs(expected)


def test_reports_agree_on_total_revenue(spark, sf001):
    shop = Shop.from_sources(SourceTables(spark, sf001))
    lines = paid_lines(shop)
    total = lines.agg(F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,2)")).first()[0]
    sales = reports.report_sales(lines).filter("grouping_level = 3").first().revenue
    finance = sum(r.revenue for r in reports.report_finance(lines, shop.categories).collect())
    customer = sum(r.revenue for r in reports.report_customer(lines, shop.customers, shop.loyalty).collect())
    per_grain = {}
    for r in reports.report_time(lines).collect():
        per_grain[r.grain] = per_grain.get(r.grain, 0) + r.revenue
    daily = sum(r.revenue for r in analytics.daily_revenue_running(lines).collect())
    by_customer = sum(r.revenue for r in analytics.customer_order_summary(lines).collect())
    assert sales == finance == customer == daily == by_customer == total
    assert set(per_grain.values()) == {total} and len(per_grain) == 6
