"""Stored state survives faults and restarts; figures stay right at their edges."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from shoplake.plans.analytics import monthly_revenue_forecast
from shoplake.plans.warehouse_sql import NotAQuery, warehouse_sql
from shoplake.schemas import ALL_TABLES
from shoplake.sources.csv import csv_load_by_name
from shoplake.streaming import cdc
from shoplake.streaming.jobs import change_stream


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    events = spark.read.parquet(f"{sf0001}/change_events.parquet")
    events.repartition(3).write.parquet(f"{tmp_path}/copy/change_events.parquet")
    counts = []
    for k, folder in enumerate((sf0001, f"{tmp_path}/copy")):
        cdc.start_ingest(change_stream(spark, folder), f"{tmp_path}/out{k}", f"{tmp_path}/check{k}").awaitTermination()
        counts.append(spark.read.parquet(f"{tmp_path}/out{k}").count())
    assert counts[0] == counts[1] > 0


def test_an_unreadable_log_is_a_fault_not_an_empty_table(spark, tmp_path):
    log = cdc.ChangeLog(str(tmp_path / "state"), "loyalty_program")
    log.append(spark.createDataFrame([(f"c{i}", i, 0, False, i, None) for i in range(50)], log.schema))
    assert log.current(spark).count() == 50
    day = next((tmp_path / "state/changes").glob("landed=*"))
    (day / "part-broken.parquet").write_bytes(b"not a parquet file, made up for this test")
    with pytest.raises(Exception, match="(?i)parquet"):
        log.current(spark).collect()


def test_late_lines_in_a_new_month_leave_the_forecast_unchanged(spark):
    rows = [(2024, m, 1, "Home", 100.0 * m) for m in range(1, 7)]
    schema = "year int, month int, parent_category_id long, parent_category_name string, revenue double"
    full = monthly_revenue_forecast(spark.createDataFrame(rows, schema), 2, date(2024, 6, 30)).collect()
    late = monthly_revenue_forecast(spark.createDataFrame([*rows, (2024, 7, 1, "Home", 3.0)], schema), 2, date(2024, 6, 30)).collect()
    assert sorted(full) == sorted(late) and {r.month for r in full} == {"2024-07", "2024-08"}


def test_sql_refuses_jvm_calls_and_other_tables_in_any_spelling(spark, tmp_path):
    spark.range(3).write.option("path", str(tmp_path / "other")).mode("overwrite").saveAsTable("other_numbers")
    session = spark.newSession()
    tables = {"dim_category": session.range(2).toDF("category_key")}
    call = "('java.lang.System', 'getenv', 'HOME')"
    many = ", ".join(f"{k} AS c{k}" for k in range(200))
    refused = [f"SELECT {name}{call}" for name in ("reflect/**/", "`reflect`", "REFLECT ", "java_method\n", "try_reflect")]
    refused += [f"SELECT {many}, reflect/**/{call}", f"SELECT * FROM dim_category WHERE (SELECT reflect/**/{call}) = 'x'", f"SELECT * FROM dim_category WHERE 'x' = reflect --\n{call}"]
    refused += [text.format(t) for t in ("other_numbers", "default.other_numbers", "`spark_catalog`.default.other_numbers") for text in (
        "SELECT * FROM {} x", "SELECT * FROM dim_category WHERE category_key IN (SELECT id FROM {})", "WITH t AS (TABLE {}) SELECT count(*) FROM t")]
    try:
        for text in refused:
            with pytest.raises(NotAQuery):
                warehouse_sql(session, tables, text)
    finally:
        spark.sql("DROP TABLE other_numbers")
    text = "WITH big AS (SELECT * FROM dim_category d WHERE d.category_key > 0) SELECT category_key, 1.5 AS `a.b` FROM big WHERE EXISTS (SELECT 1 FROM dim_category)"
    assert [tuple(r) for r in warehouse_sql(session, tables, text).collect()] == [(1, 1.5)]


@pytest.mark.parametrize("text", ["SELECT reflect('java.lang.System', 'getenv', 'HOME')", "SELECT * FROM parquet.`/tmp`"])
def test_sql_reads_warehouse_tables_only(spark, text):
    session = spark.newSession()
    with pytest.raises(Exception) as fault:
        warehouse_sql(session, {"dim_category": session.range(1).toDF("category_key")}, text).collect()
    assert isinstance(fault.value, NotAQuery) or "parquet" in str(fault.value).lower()


def test_csv_files_are_bound_by_their_own_headers(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_text("customer_id,points,last_updated\nc1,5,2024-01-01 00:00:00\nc2,,2024-01-01 00:00:00\n")
    (folder / "b.csv").write_text("last_updated,note,customer_id,points\n2024-01-01 00:00:00,x,c3,7\n")
    (folder / "c.csv").write_text('customer_id,last_updated\n"",2024-01-01 00:00:00\n')
    rows = csv_load_by_name(spark, str(folder), ALL_TABLES["loyalty_program"]).collect()
    # an omitted column has its default, a field left empty is NULL, "" is an empty text
    assert sorted((r.customer_id, r.points) for r in rows) == [("", 0), ("c1", 5), ("c2", None), ("c3", 7)]
    assert {r.last_updated for r in rows} == {datetime(2024, 1, 1)}
