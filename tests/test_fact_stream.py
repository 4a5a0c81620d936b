"""The stored fact follows the orders change stream."""

from __future__ import annotations

import datetime as dt
import json
import random

import pyarrow.parquet as pq
import pytest

from shoplake.plans import reference_sql as ref
from shoplake.plans.processed import write_processed
from shoplake.plans.raw import write_raw_snapshot
from shoplake.plans.warehouse import read_warehouse
from shoplake.schemas import CHANGE_EVENTS
from shoplake.streaming import cdc
from shoplake.streaming.fact import cdc_fact_refresh_job, load_fact_by_day, start_fact_refresh
from shoplake.streaming.jobs import wait
from tests.compare import assert_same_rows, duckdb_rows
from tests.shop_fixture import tiny_shop


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_after_all_changes_matches_reference_sql(spark, data_dir, folder):
    got = cdc_fact_refresh_job(spark, f"{data_dir}/{folder}")
    assert_same_rows(got.collect(), duckdb_rows(ref.PAID_FACT_AFTER_CHANGES, f"{data_dir}/{folder}", got.columns))


def _lake(spark, root, tables):
    for name in ("categories", "customers", "products", "shop_orders", "shipments", "order_details"):
        write_raw_snapshot(tables[name], root, name)
        if name != "categories":
            write_processed(spark, root, name)
    return load_fact_by_day(spark, root)


def _event(offset: int, lsn: int, op: str, order: str, status: str | None = None, customer: str = "C1") -> tuple:
    # A made-up change of an order.
    row = {"order_id": order, "customer_id": customer, "payment_status": status, "order_status": "open"}
    value = {"before": row if op == "d" else None, "after": None if op == "d" else row, "op": op, "ts_ms": 1, "source": {"table": "orders", "lsn": lsn}}
    return "orders", 0, offset, "{}", json.dumps(value), dt.datetime(2024, 5, 1)


def test_payments_refunds_and_deletes_reach_the_stored_fact(spark, lake, tmp_path):
    log = _lake(spark, lake, tiny_shop(spark))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    lines = lambda: sorted((r.order_id, r.order_detail_id, r.customer_id) for r in read_warehouse(spark, lake, "fact_orders").collect())
    assert lines() == [("O1", "1", "C1"), ("O1", "2", "C1"), ("O2", "3", "C2"), ("O2", "3", "C2")]

    def deliver(*events):
        frame = spark.createDataFrame(list(events), CHANGE_EVENTS.schema)
        frame.coalesce(1).write.mode("append").parquet(str(inbox))
        # each delivery starts the query anew from its checkpoint
        wait(start_fact_refresh(cdc.read_change_files(spark, str(inbox)), lake, log, str(tmp_path / "checkpoint")))

    deliver(_event(1, 10, "u", "O3", "paid", "C3"), _event(2, 11, "u", "O2", "refunded"))
    assert lines() == [("O1", "1", "C1"), ("O1", "2", "C1"), ("O3", "4", "C3")]  # 2024-05-04 has no rows left
    deliver(_event(3, 12, "d", "O1"), _event(4, 9, "u", "O3", "failed"), ("orders", 0, 5, "{}", '{"op": "u", "aft', dt.datetime(2024, 5, 1)))
    assert lines() == [("O3", "4", "C3")]  # the late change of O3 is older than its payment
    deliver(_event(6, 13, "c", "O1", "paid", "C2"), _event(7, 14, "u", "O7", "paid"))
    assert lines() == [("O1", "1", "C2"), ("O1", "2", "C2"), ("O3", "4", "C3")]
    aside = spark.read.schema("offset bigint, batch_id int").parquet(f"{lake}/changes/changes/quarantine")
    assert [r.offset for r in aside.collect()] == [5]


def test_order_of_arrival_and_restarts_change_nothing(spark, data_dir, lake, tmp_path):
    folder = f"{data_dir}/sf0.001"
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in (
        "categories", "customers", "products", "shop_orders", "shipments", "order_details")}
    log = _lake(spark, lake, tables)
    messages = pq.read_table(f"{folder}/change_events.parquet")
    rows = list(range(messages.num_rows))
    random.Random(3).shuffle(rows)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for k in (0, 1, 2, 1):  # one part is delivered twice
        pq.write_table(messages.take(rows[k::3]), inbox / f"part-{len(list(inbox.iterdir()))}.parquet")
        wait(start_fact_refresh(cdc.read_change_files(spark, str(inbox)), lake, log, str(tmp_path / "checkpoint")))
    got = read_warehouse(spark, lake, "fact_orders")
    assert_same_rows(got.collect(), duckdb_rows(ref.PAID_FACT_AFTER_CHANGES, folder, got.columns))
