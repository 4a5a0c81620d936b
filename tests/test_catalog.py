"""The warehouse catalogue describes what the loads store."""

from __future__ import annotations

from shoplake.plans.catalog import warehouse_catalog_job
from shoplake.plans.warehouse import load_dim_shipments_job
from shoplake.schemas import WAREHOUSE_TABLES


def test_every_column_is_described(spark, sf0001):
    rows = {(r.table_name, r.column_name): r for r in warehouse_catalog_job(spark, sf0001).collect()}
    expected = {(t.name, f.name): f.dataType.simpleString() for t in WAREHOUSE_TABLES.values() for f in t.schema.fields}
    assert {key: r.data_type for key, r in rows.items()} == expected
    assert all(r.description.strip() for r in rows.values())
    assert sum(r.refers_to is not None for r in rows.values()) == 6
    assert rows["fact_orders", "time_id"].refers_to == "dim_date.date_key"
    assert rows["fact_orders", "payment_status"].known_values == ["paid"]
    assert rows["fact_orders", "order_id"].known_values is None
    statuses = {r.status for r in load_dim_shipments_job(spark, sf0001).collect()} - {None}
    assert rows["dim_shipments", "status"].known_values == sorted(statuses)
