"""The warehouse's paid order fact, kept current from the orders change stream.

A changed order changes the fact on the days of its lines.  Those days are computed anew from the lake's tables
and replaced; all others stay as they are.  What a day holds follows from its inputs alone, never from the
stored fact, so a batch that is applied again after a fault repairs what the first attempt left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators import model as Mdl
from shoplake.operators.key_filter import key_filter, may_contain
from shoplake.plans.concurrency import run_together
from shoplake.plans.processed import write_processed
from shoplake.plans.raw import write_raw_snapshot
from shoplake.plans.serving import FACT_PARTITION, shop_from_processed
from shoplake.plans.warehouse import read_warehouse, warehouse_rows
from shoplake.schemas import WAREHOUSE_TABLES
from shoplake.session import run_folder
from shoplake.sources.lake import lake_path, parquet_partitioned_overwrite, replace_partitions
from shoplake.sources.tables import SourceTables
from shoplake.streaming import cdc
from shoplake.streaming.jobs import change_stream, wait

FACT = "fact_orders"


def load_fact_by_day(spark: SparkSession, root: str) -> cdc.ChangeLog:
    """Store the paid fact of the processed layer, one folder per day, and start the log of order changes that it follows."""
    shop = shop_from_processed(spark, root)
    parquet_partitioned_overwrite(warehouse_rows(Mdl.fact_orders(shop), FACT), lake_path(root, "warehouse", FACT), FACT_PARTITION)
    log = cdc.ChangeLog(lake_path(root, "changes", "orders"), "orders")
    log.seed(shop.orders)
    return log


def refresh_fact_days(root: str, log: cdc.ChangeLog, changed: DataFrame) -> None:
    """Replace the stored fact's days on which the ``changed`` orders (order_id) have lines."""
    spark = changed.sparkSession
    shop = shop_from_processed(spark, root)
    # Most lines belong to unchanged orders; only the others are shuffled to meet the changed ones.
    suspects = may_contain(shop.lines.select("order_id", "date_folder"), key_filter(changed, ["order_id"]), ["order_id"], "_changed").filter("_changed")
    touched = suspects.join(changed.select("order_id"), "order_id", "left_semi").select("date_folder").distinct()
    days = [row[0] for row in touched.collect()]  # one short text per calendar day
    if not days:
        return
    lines = shop.lines.filter(F.col("date_folder").isin(days))  # reads the folders of these days only
    orders = log.current(spark, keys=lines.select("order_id"))
    now = Mdl.Shop(
        lines=lines, orders=orders, shipments=shop.shipments, customers=shop.customers, products=shop.products, categories=shop.categories
    )
    rows = warehouse_rows(Mdl.fact_orders(now), FACT)
    replace_partitions(rows, lake_path(root, "warehouse", FACT), FACT_PARTITION, [day.replace("-", "") for day in days])


def start_fact_refresh(messages: DataFrame, root: str, log: cdc.ChangeLog, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Carry changed orders into the stored fact after every micro-batch; malformed messages are set aside.

    ``load_fact_by_day`` comes first.  An order that became paid appears with all its
    lines; one that is no longer paid, or was deleted, disappears.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = cdc.latest_change(cdc.table_changes(batch, log.table), log.key).persist()
        try:
            log.append(changes)
            refresh_fact_days(root, log, changes)
        finally:
            changes.unpersist()
        cdc.quarantine(batch).write.mode("overwrite").parquet(f"{lake_path(root, 'changes', 'quarantine')}/batch_id={batch_id}")

    writer = messages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def cdc_fact_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The warehouse's paid fact after a daily load and all changes of orders since."""
    root, sources = run_folder(spark, "cdc_fact_refresh"), SourceTables(spark, source_dir)
    cleaned = ["shop_orders", "order_details", "shipments", "customers", "products"]
    run_together([lambda t=t: write_raw_snapshot(sources[t], root, t) for t in ["categories", *cleaned]])
    run_together([lambda t=t: write_processed(spark, root, t) for t in cleaned])
    log = load_fact_by_day(spark, root)
    wait(start_fact_refresh(change_stream(spark, source_dir), root, log, f"{root}/_checkpoint"))
    return read_warehouse(spark, root, FACT).select(*WAREHOUSE_TABLES[FACT].columns)
