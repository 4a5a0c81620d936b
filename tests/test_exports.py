"""A refresh from CSV exports into a warehouse of another format."""

from __future__ import annotations

import binascii

import pytest

from shoplake.plans.refresh import SERVING_TABLES, refresh_warehouse
from shoplake.plans.warehouse import FileWarehouse, column_checksums, load_job, warehouse_checksums
from shoplake.schemas import CUSTOMERS, SHOP_VENDORS
from shoplake.sources.csv import CsvExports, write_csv_export
from shoplake.sources.tables import SourceTables
from tests.shop_fixture import T0


def test_exports_keep_every_text(spark, tmp_path):
    # made-up customers with texts that CSV files can break
    texts = ["", " ", " a ", '"', '""', 'a "b", c', "a\nb", "a\r\nb\r", "\r", "\n", ",", "\\", '\\"', "Hà Nội 😀", "NULL", "#x", "\t", "'", '",\n"']
    rows = [(str(i), t, t, None, t, T0, t, t, None) for i, t in enumerate(texts)]
    schema = CUSTOMERS.schema
    frame = spark.createDataFrame(rows, schema)
    write_csv_export(frame.repartition(3), str(tmp_path / "customers.csv"))
    assert sorted(CsvExports(spark, str(tmp_path))["customers"].collect()) == sorted(frame.collect())


def test_exports_are_compressed(spark, tmp_path):
    write_csv_export(spark.range(10_000).selectExpr("'the same text' AS text"), str(tmp_path / "texts.csv"))
    assert sum(f.stat().st_size for f in (tmp_path / "texts.csv").glob("part-*")) < 10_000


def test_omitted_columns_have_their_defaults(spark, tmp_path):
    (tmp_path / "shop_vendors.csv").write_text("vendor_id,name,revenue\nV1,One,\n")  # made-up vendor
    row = CsvExports(spark, str(tmp_path))["shop_vendors"].first()
    assert (row.vendor_id, row.expense, row.revenue, row.email) == ("V1", 0, None, None) and len(row) == len(SHOP_VENDORS.columns)


def test_checksums_do_not_depend_on_order(spark):
    frame = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, None, None)], "n int, t string, d decimal(10,2)")
    crc = lambda *values: sum(binascii.crc32(v.encode()) for v in values)
    expected = [("x", "n", 3, 0, crc("1", "2", "3")), ("x", "t", 3, 1, crc("a", "a")), ("x", "d", 3, 3, 0)]
    for rows in (frame, frame.orderBy("n", ascending=False).repartition(2)):
        assert [tuple(r) for r in column_checksums(rows, "x").collect()] == expected
    assert [tuple(r)[2:] for r in column_checksums(frame.limit(0), "x").collect()] == [(0, 0, 0)] * 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_from_exports_loads_the_same_warehouse(spark, data_dir, lake, folder):
    sources = SourceTables(spark, f"{data_dir}/{folder}")
    names = [*dict.fromkeys(("categories", "customers", "loyalty_program", "products", "shop_vendors", "shop_orders", "order_details",
                             "shipments", "product_review", "customer_support", "coupon_seed", "customer_coupons"))]
    for name in names:
        write_csv_export(sources[name], f"{lake}/exports/{name}.csv")
    warehouse = FileWarehouse(lake, "orc")
    counts = refresh_warehouse(spark, CsvExports(spark, f"{lake}/exports"), lake, warehouse=warehouse, raw_only=("customer_coupons",)).collect()
    assert ("raw", "customer_coupons") in {(r.layer, r.table_name) for r in counts} and len(counts) == 12 + 10 + 8 + 8
    loaded = [t for t in SERVING_TABLES if t != "dim_date"]
    got = {tuple(r) for r in warehouse_checksums(spark, warehouse, loaded).collect()}
    assert got == {tuple(r) for t in loaded for r in column_checksums(load_job(spark, f"{data_dir}/{folder}", t), t).collect()}
