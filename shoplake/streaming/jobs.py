"""Change-capture jobs over a snapshot folder's ``change_events`` table.

The table is read as a file stream (the same shape a Kafka topic delivers), run
to completion with an ``availableNow`` trigger, and the lake table each query
maintains is read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators.model import Shop
from shoplake.schemas import CHANGE_EVENTS
from shoplake.session import run_folder
from shoplake.sources.tables import SourceTables
from shoplake.streaming import cdc

DECODED_SCHEMA = "topic string, partition int, offset bigint, table_name string, op string, lsn bigint, ts_ms bigint, key_id string"
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, key string, value string"


def change_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``change_events`` table of a snapshot folder, as a stream."""
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    # as a pattern, the path names a single file as well as a folder of part files
    return cdc.read_change_files(spark, f"{source_dir}/{CHANGE_EVENTS.name}.parque[t]", **options)


def wait(query: StreamingQuery) -> None:
    """Wait until the query has worked through its input; its fault is raised."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def cdc_stream_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change messages landed once each, read back from the lake table."""
    run = run_folder(spark, "cdc_stream_ingest")
    wait(cdc.start_ingest(change_stream(spark, source_dir), f"{run}/landed", f"{run}/_checkpoint"))
    return spark.read.schema(CHANGE_EVENTS.schema).parquet(f"{run}/landed").select(*cdc.MESSAGE_COLUMNS)


def _decode(spark: SparkSession, source_dir: str) -> str:
    run = run_folder(spark, "cdc_decode")
    wait(cdc.start_decode(change_stream(spark, source_dir), f"{run}/decoded", f"{run}/quarantine", f"{run}/_checkpoint"))
    return run


def cdc_decode_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded change records of the well-formed messages."""
    run = _decode(spark, source_dir)
    return spark.read.schema(DECODED_SCHEMA + ", batch_id bigint").parquet(f"{run}/decoded").select(*cdc.DECODED_COLUMNS)


def cdc_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages that could not be decoded, as received."""
    run = _decode(spark, source_dir)
    return spark.read.schema(QUARANTINE_SCHEMA + ", batch_id bigint").parquet(f"{run}/quarantine").select(
        *cdc.QUARANTINE_COLUMNS
    )


def apply_job(spark: SparkSession, source_dir: str, table: str, snapshot: DataFrame | None = None) -> DataFrame:
    """Apply a table's changes to its lake copy (which may start from a snapshot); the rows it then has."""
    run = run_folder(spark, f"cdc_apply_{table}")
    log = cdc.ChangeLog(f"{run}/{table}", table)
    if snapshot is not None:
        log.seed(snapshot)
    wait(cdc.start_apply(change_stream(spark, source_dir), log, f"{run}/_checkpoint"))
    return log.current(spark)


def cdc_loyalty_apply_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loyalty accounts kept current from the change stream, starting empty."""
    return apply_job(spark, source_dir, "loyalty_program")


def cdc_orders_apply_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order status kept current from the change stream, starting empty."""
    return apply_job(spark, source_dir, "orders")


def cdc_loyalty_upsert_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The processed loyalty snapshot with the change stream merged in."""
    shop = Shop.from_sources(SourceTables(spark, source_dir))
    return apply_job(spark, source_dir, "loyalty_program", snapshot=shop.loyalty)


def cdc_orders_upsert_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The processed orders snapshot with the orders change stream merged in."""
    shop = Shop.from_sources(SourceTables(spark, source_dir))
    return apply_job(spark, source_dir, "orders", snapshot=shop.orders)


def cdc_change_counts_window_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes per table, operation and hour of change time."""
    run = run_folder(spark, "cdc_change_counts_window")
    wait(cdc.start_change_counts(change_stream(spark, source_dir), f"{run}/counts", f"{run}/_checkpoint"))
    return cdc.read_change_counts(spark, f"{run}/counts")
