"""Physical plans: no Python evaluation, no Cartesian products, partial aggregation before shuffles."""

from __future__ import annotations

import pytest

from shoplake.operators import cleaning
from shoplake.operators.model import Shop, fact_orders, paid_lines
from shoplake.plans import analytics, checks, reports
from shoplake.schemas import SHOP_ORDERS
from shoplake.sources.tables import SourceTables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def shop(spark, data_dir):
    return Shop.from_sources(SourceTables(spark, f"{data_dir}/sf0.001"))


@pytest.mark.parametrize(
    "build",
    [
        lambda s: fact_orders(s),
        lambda s: reports.report_finance(paid_lines(s), s.categories),
        lambda s: reports.report_sales(paid_lines(s)),
        lambda s: reports.report_time(paid_lines(s)),
        lambda s: reports.report_customer(paid_lines(s), s.customers, s.loyalty),
        lambda s: reports.report_product(paid_lines(s), s.products, 10),
        lambda s: analytics.category_rollup_revenue(paid_lines(s), s.categories),
        lambda s: analytics.customer_cohort_retention(paid_lines(s)),
    ],
)
def test_plans_stay_in_the_jvm(shop, build):
    plan = _plan(build(shop))
    for word in FORBIDDEN:
        assert word not in plan


def test_dedupe_combines_map_side(spark, data_dir):
    orders = SourceTables(spark, f"{data_dir}/sf0.001")["shop_orders"]
    kept = cleaning.latest_per_key(orders, SHOP_ORDERS.key, SHOP_ORDERS.latest_by)
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "partial_max" in plan
    assert "Window" not in plan


def test_top_products_use_a_bounded_sort(shop):
    plan = _plan(reports.report_product(paid_lines(shop), shop.products, 10))
    assert "TakeOrderedAndProject" in plan


def test_source_scan_reads_only_needed_columns(spark, data_dir):
    reviews = SourceTables(spark, f"{data_dir}/sf0.001")["product_review"]
    plan = _plan(analytics.review_rating_summary(reviews))
    assert "ReadSchema: struct<review_id:string,product_id:string,rating:string,review_text:string>" in plan


def test_reports_over_the_lake_skip_unused_columns(spark, data_dir, tmp_path):
    """Cleaning compares whole rows, so it reads every column; reports over the cleaned
    lake read only what they use, so long product descriptions are never scanned."""
    from shoplake.plans.processed import processed_layer
    from shoplake.plans.raw import write_raw_snapshot
    from shoplake.plans.serving import shop_from_processed
    from shoplake.operators.model import PROCESSED_SPECS

    root = str(tmp_path / "lake")
    src = SourceTables(spark, f"{data_dir}/sf0.001")
    for t in PROCESSED_SPECS:
        write_raw_snapshot(src[t], root, t)
    processed_layer(spark, root).collect()
    shop = shop_from_processed(spark, root)
    plan = _plan(reports.report_finance(paid_lines(shop), shop.categories))
    product_scans = [line for line in plan.splitlines() if "ReadSchema: struct<product_id:string" in line]
    assert product_scans and all("description" not in line for line in product_scans)


def test_type_checks_read_each_table_once(spark, sf0001):
    plan = checks.check_types_job(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == len(checks.TYPE_CHECKED)
