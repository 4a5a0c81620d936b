"""Table inspection against the Parquet files' own metadata."""

from __future__ import annotations

import pyarrow.parquet as pq

from shoplake.plans.checks import INSPECTED, table_inspect_job


def test_columns_types_and_counts(spark, sf001):
    rows = table_inspect_job(spark, sf001, show_rows=0).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    assert set(by_table) == set(INSPECTED)
    for table, cols in by_table.items():
        meta = pq.ParquetFile(f"{sf001}/{table}.parquet")
        assert {c.row_count for c in cols} == {meta.metadata.num_rows}
        assert [c.column_name for c in sorted(cols, key=lambda c: c.ordinal)] == meta.schema_arrow.names
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("products", "price")] == "decimal(10,2)"
    assert types[("shop_orders", "created_time")] == "timestamp_ntz"
    assert types[("shipments", "estimated_delivery")] == "date"
    assert types[("customers", "is_member")] == "boolean"
    assert types[("order_details", "order_detail_id")] == "bigint"
    assert types[("loyalty_program", "points")] == "int"
