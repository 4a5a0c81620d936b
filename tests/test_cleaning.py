"""Cleaning: rows are never lost, only set aside with reasons; cleaning twice changes nothing."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.operators import cleaning as C
from shoplake.operators.model import PROCESSED_SPECS
from shoplake.plans import processed
from shoplake.plans.raw import write_raw_snapshot
from shoplake.schemas import ORDER_DETAILS, SHOP_ORDERS
from shoplake.sources.tables import SourceTables

T0 = dt.datetime(2024, 5, 1, 10, 0, 0)


def test_kept_plus_set_aside_equals_input(spark, sf0001, lake):
    src = SourceTables(spark, sf0001)
    for t in PROCESSED_SPECS:
        write_raw_snapshot(src[t], lake, t)
    counts = {r.table_name: r for r in processed.processed_layer(spark, lake).collect()}
    rejects = Counter()
    for r in processed.read_rejects(spark, lake).select("table_name", "copies").collect():
        rejects[r.table_name] += r.copies
    for t in PROCESSED_SPECS:
        assert counts[t].input_rows == src[t].count()
        assert counts[t].set_aside_rows == rejects.get(t, 0), t


def test_cleaning_twice_changes_nothing(spark, sf0001):
    src = SourceTables(spark, sf0001)
    for t, spec in PROCESSED_SPECS.items():
        once = C.clean_table(src[t], spec).kept
        twice = C.clean_table(once, spec).kept
        assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0, t


def test_dirty_rows_get_their_reasons(spark):
    # Made-up order lines, each breaking one rule.
    rows = [
        (1, "O1", "P1", 0, Decimal("1.00"), T0, T0),
        (2, "O1", "P1", 1, Decimal("-1.00"), T0, T0),
        (3, "O1", "P1", 1, Decimal("1.00"), T0, T0 - dt.timedelta(days=1)),
        (4, "O" * 51, "P1", 1, Decimal("1.00"), T0, T0),
        (5, None, "P1", 1, Decimal("1.00"), T0, T0),
        (6, "O1", "P1", 1, Decimal("1.00"), T0, T0),
    ]
    df = spark.createDataFrame(rows, ORDER_DETAILS.schema)
    reasons = {r.order_detail_id: r.reasons for r in C.clean_invalid(df, ORDER_DETAILS).collect()}
    assert reasons == {1: ["quantity_below_1"], 2: ["negative_price"], 3: ["updated_before_created"], 4: ["too_long"], 5: [], 6: []}
    cleaned = C.clean_table(df, ORDER_DETAILS)
    assert [r.order_detail_id for r in cleaned.kept.collect()] == [6]
    rejected = {r.row_key: r.reasons for r in cleaned.rejects.collect()}
    assert rejected["5"] == ["missing_order_id"]
    assert len(rejected) == 5


def test_latest_version_and_copies(spark):
    rows = [
        ("O1", "C1", T0, T0, Decimal("5.00"), 1, "pending", "open"),
        ("O1", "C1", T0, T0 + dt.timedelta(hours=1), Decimal("5.00"), 1, "paid", "open"),
        ("O1", "C1", T0, T0 + dt.timedelta(hours=1), Decimal("5.00"), 1, "paid", "open"),
        ("O2", "C2", T0, T0, Decimal("7.00"), 2, "paid", "open"),
        ("O2", "C2", T0, T0, Decimal("7.00"), 2, "refunded", "open"),
    ]
    df = spark.createDataFrame(rows, SHOP_ORDERS.schema)
    kept = {r.order_id: r.payment_status for r in C.latest_per_key(df, SHOP_ORDERS.key, SHOP_ORDERS.latest_by).collect()}
    assert kept == {"O1": "paid", "O2": "refunded"}
    aside = C.superseded_rows(df, SHOP_ORDERS.key, SHOP_ORDERS.latest_by).collect()
    counts = Counter()
    for r in aside:
        counts[r.reasons[0]] += r.copies
    assert counts == Counter({"superseded": 2, "duplicate": 1})


def test_hot_group_of_copies(spark):
    """A third of all rows are copies of one row; the result is still one row and nothing is lost."""
    hot = ("O-hot", "C1", T0, T0, Decimal("1.00"), 1, "paid", "open")
    rows = [hot] * 3000 + [(f"O{i}", "C2", T0, T0, Decimal("2.00"), 1, "paid", "open") for i in range(6000)]
    df = spark.createDataFrame(rows, SHOP_ORDERS.schema).repartition(8)
    cleaned = C.clean_table(df, SHOP_ORDERS)
    assert cleaned.kept.count() == 6001
    rejects = cleaned.rejects.collect()
    assert len(rejects) == 1 and rejects[0].copies == 2999 and rejects[0].reasons == ["duplicate"]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", "c", None]),
            st.integers(0, 3),
            st.one_of(st.none(), st.sampled_from(["x", "y", "é", "Z"])),
        ),
        max_size=25,
    )
)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int, s string")
    got = {r.k: tuple(r) for r in C.latest_per_key(df, ("k",), ("v",)).collect()}

    def rank(r):
        return (r[1], (r[2] is not None, (r[2] or "").encode("utf-8")))

    best = {}
    for r in rows:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    assert got == best


def test_rejects_summary_counts_every_set_aside_row(spark, sf0001):
    summary = processed.rejects_summary_job(spark, sf0001).collect()
    per_table = {}
    for r in summary:
        per_table.setdefault(r.table_name, {})[r.reason] = r.rows
    assert per_table["shop_orders"].get("superseded", 0) + per_table["shop_orders"].get("duplicate", 0) > 0
    assert all(n > 0 for reasons in per_table.values() for n in reasons.values())


def test_null_keys_collapse_like_any_key(spark):
    # Made-up orders: two copies and one other version under a NULL order id.
    rows = [
        (None, "C1", T0, T0, Decimal("5.00"), 1, "paid", "open"),
        (None, "C1", T0, T0, Decimal("5.00"), 1, "paid", "open"),
        (None, "C1", T0, T0 - dt.timedelta(hours=1), Decimal("5.00"), 1, "pending", "open"),
    ]
    df = spark.createDataFrame(rows, SHOP_ORDERS.schema)
    kept = C.latest_per_key(df, SHOP_ORDERS.key, SHOP_ORDERS.latest_by)
    assert [r.payment_status for r in kept.collect()] == ["paid"]
    aside = {r.reasons[0]: r.copies for r in C.superseded_rows(df, SHOP_ORDERS.key, SHOP_ORDERS.latest_by).collect()}
    assert aside == {"duplicate": 1, "superseded": 1}


def test_kept_rows_take_one_read_and_rejects_two(spark, sf0001):
    orders = spark.read.schema(SHOP_ORDERS.schema).parquet(f"{sf0001}/shop_orders.parquet")
    cleaned = C.clean_table(orders, SHOP_ORDERS)
    for written, reads in ((cleaned.kept, 1), (cleaned.rejects, 2)):
        assert written._jdf.queryExecution().sparkPlan().toString().count("FileScan") == reads


def test_kept_and_set_aside_rows_add_up(spark, sf0001):
    orders = spark.read.schema(SHOP_ORDERS.schema).parquet(f"{sf0001}/shop_orders.parquet")
    cleaned = C.clean_table(orders, SHOP_ORDERS)
    assert cleaned.kept.count() + cleaned.rejects.agg({"copies": "sum"}).first()[0] == orders.count()


def test_rejects_of_a_table_with_few_repeats_shuffle_keys_alone(spark, sf001):
    from shoplake.operators.cleaning import clean_table
    from shoplake.schemas import PRODUCTS

    rejects = clean_table(spark.read.schema(PRODUCTS.schema).parquet(f"{sf001}/products.parquet"), PRODUCTS).rejects
    assert rejects.count() > 0
    rejects.collect()
    plan = rejects._jdf.queryExecution().executedPlan().toString()
    # whole rows meet the repeated keys where they are read
    assert "LeftOuter, BuildRight" in plan.replace("\n", " ") and "SortMergeJoin" not in plan.split("Initial Plan")[0]
