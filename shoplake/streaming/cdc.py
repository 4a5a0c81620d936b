"""Change capture: landing, decoding and applying the shop database's change stream.

Messages arrive as ``topic, partition, offset, key, value, kafka_ts`` (the shape
of a Kafka record with text key and value).  A value is a JSON change envelope,
bare or under ``payload``, with ``before`` and ``after`` rows, ``op`` (``r``
snapshot, ``c`` create, ``u`` update, ``d`` delete), ``ts_ms`` and
``source.table`` / ``source.lsn``.  A NULL value is a tombstone.

Everything here is Structured Streaming: a message delivered twice is dropped by a
keyed de-duplication whose state lives in the query's checkpoint, and every sink is
either Spark's exactly-once file sink or a ``foreachBatch`` writer that may safely
run again for the same batch, so a query stopped at any point resumes from its
checkpoint without losing or repeating a message.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators.key_filter import key_filter, may_contain
from shoplake.sources.lake import read_if_stored
from shoplake.schemas import CHANGE_EVENTS

MESSAGE_KEY = ["topic", "partition", "offset"]
MESSAGE_COLUMNS = ["topic", "partition", "offset", "key", "value", "kafka_ts"]

# Key field of each captured table.
KEY_FIELDS = {"loyalty_program": "customer_id", "orders": "order_id"}

_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


# Sources


def read_change_files(spark: SparkSession, path: str, file_format: str = "parquet", **options: str) -> DataFrame:
    """Change messages as a stream of files with the message schema (no inference).

    ``maxFilesPerTrigger`` and ``pathGlobFilter`` pass through as options.
    """
    reader = spark.readStream.schema(CHANGE_EVENTS.schema).format(file_format)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path).select(*MESSAGE_COLUMNS)


def read_change_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str], **options: str) -> DataFrame:
    """Change messages from Kafka topics (needs the Spark Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp_ntz").alias("kafka_ts"),
    )


def unique_messages(messages: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    """Each (topic, partition, offset) once; on a stream the seen keys are kept as state.

    By default every key ever seen is remembered, so a redelivery is dropped however
    late it comes; the state then grows with the number of messages (it is spread over
    the shuffle partitions and kept in the checkpoint).  With ``dedupe_within`` (for
    example ``"2 hours"``) a key is remembered only that long after its arrival time,
    which bounds the state; redeliveries are expected within that delay.
    """
    if dedupe_within:
        # Watermarks need a zoned timestamp; only the delay matters here, not the zone.
        arrived = messages.withColumn("_arrived", F.col("kafka_ts").cast("timestamp"))
        unique = arrived.withWatermark("_arrived", dedupe_within).dropDuplicatesWithinWatermark(MESSAGE_KEY)
        return unique.drop("_arrived")
    return messages.dropDuplicates(MESSAGE_KEY)


# Decoding


def _envelope() -> Column:
    v = F.try_parse_json("value")
    payload = F.try_variant_get(v, "$.payload", "variant")
    return F.when(payload.isNotNull(), payload).otherwise(v)


def _key_value(op: Column) -> Column:
    """The key field's value for the captured table a change names, from after (before for d).

    NULL for a table that is not captured, or when the field is absent.
    """
    env = F.col("_env")
    key = None
    for table, field in KEY_FIELDS.items():
        pick = F.when(op == "d", F.try_variant_get(env, f"$.before.{field}", "string")).otherwise(
            F.try_variant_get(env, f"$.after.{field}", "string")
        )
        is_table = F.col("table_name") == table
        key = F.when(is_table, pick) if key is None else key.when(is_table, pick)
    return key


def parse_changes(messages: DataFrame) -> DataFrame:
    """Messages with their envelope parsed: adds table_name, op, lsn, ts_ms, key_id, the
    row (``_row``, a variant) and ``status``: ``tombstone``, ``ok`` or ``malformed``.

    A message is well formed when the value parses as JSON and its envelope has op in
    r, c, u, d, an integer source.lsn, a source.table among the captured tables, and
    that table's key field in after (in before for a delete).
    """
    env = F.col("_env")
    lsn_node = F.try_variant_get(env, "$.source.lsn", "variant")
    with_env = messages.withColumn("_env", _envelope())
    parsed = with_env.select(
        *messages.columns,
        "_env",
        F.try_variant_get(env, "$.source.table", "string").alias("table_name"),
        F.try_variant_get(env, "$.op", "string").alias("op"),
        F.when(F.schema_of_variant(lsn_node).rlike(_INTEGER_TYPES), F.try_variant_get(env, "$.source.lsn", "bigint")).alias("lsn"),
        F.try_variant_get(env, "$.ts_ms", "bigint").alias("ts_ms"),
    )
    key = _key_value(F.col("op"))
    row = F.when(F.col("op") == "d", F.try_variant_get(env, "$.before", "variant")).otherwise(
        F.try_variant_get(env, "$.after", "variant")
    )
    parsed = parsed.withColumn("key_id", key).withColumn("_row", row)
    ok = (
        F.col("_env").isNotNull()
        & F.col("op").isin("r", "c", "u", "d")
        & F.col("lsn").isNotNull()
        & F.col("table_name").isNotNull()
        & F.col("key_id").isNotNull()
    )
    status = F.when(F.col("value").isNull(), F.lit("tombstone")).when(ok, F.lit("ok")).otherwise(F.lit("malformed"))
    return parsed.withColumn("status", F.coalesce(status, F.lit("malformed"))).drop("_env")


DECODED_COLUMNS = ["topic", "partition", "offset", "table_name", "op", "lsn", "ts_ms", "key_id"]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "key", "value"]


def decode_changes(messages: DataFrame) -> DataFrame:
    """Typed change records of the well-formed messages; tombstones yield nothing."""
    return parse_changes(messages).filter(F.col("status") == "ok").select(*DECODED_COLUMNS)


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that are neither tombstones nor well formed, as received."""
    return parse_changes(messages).filter(F.col("status") == "malformed").select(*QUARANTINE_COLUMNS)


# Row values of the captured tables, from a change's row (a variant).


def _micros(path: str) -> Column:
    return F.expr(f"timestampadd(MICROSECOND, try_variant_get(_row, '{path}', 'bigint'), {_EPOCH})")


def _text(path: str) -> Column:
    return F.try_variant_get(F.col("_row"), path, "string")


def table_values(table: str) -> list[tuple[str, Column]]:
    """The typed row values of a captured table, read from a change's row (``_row``)."""
    row = F.col("_row")
    if table == "loyalty_program":
        return [
            ("points", F.try_variant_get(row, "$.points", "int")),
            ("last_updated", _micros("$.last_updated")),
        ]
    if table == "orders":
        return [
            ("customer_id", _text("$.customer_id")),
            ("created_time", _micros("$.created_time")),
            ("updated_time", _micros("$.updated_time")),
            ("total_price", _text("$.total_price").try_cast("decimal(15,2)")),
            ("quantity", F.try_variant_get(row, "$.quantity", "int")),
            ("payment_status", _text("$.payment_status")),
            ("order_status", _text("$.order_status")),
        ]
    raise KeyError(table)


def table_changes(messages: DataFrame, table: str) -> DataFrame:
    """Well-formed changes of one table: key, lsn, offset, deleted flag and the typed row values."""
    key = KEY_FIELDS[table]
    parsed = parse_changes(messages).filter((F.col("status") == "ok") & (F.col("table_name") == table))
    return parsed.select(
        F.col("key_id").alias(key),
        "lsn",
        "offset",
        (F.col("op") == "d").alias("deleted"),
        *[c.alias(name) for name, c in table_values(table)],
    )


def latest_change(changes: DataFrame, key: str) -> DataFrame:
    """Per key the change with the highest lsn (equal ones: the highest offset).

    Grouped ``max`` over a struct led by lsn: combined map-side, so a key that changes
    very often is reduced on every map task before the shuffle.
    """
    others = [c for c in changes.columns if c not in (key, "lsn")]
    win = changes.groupBy(key).agg(F.max(F.struct("lsn", *others)).alias("_w"))
    return win.select(key, *[F.col(f"_w.{c}").alias(c) for c in ["lsn", *others]])


# Lake copies of captured tables

STATE_SCHEMAS = {
    "loyalty_program": "customer_id string, lsn bigint, offset bigint, deleted boolean, points int, last_updated timestamp_ntz",
    "orders": (
        "order_id string, lsn bigint, offset bigint, deleted boolean, customer_id string, created_time timestamp_ntz, "
        "updated_time timestamp_ntz, total_price decimal(15,2), quantity int, payment_status string, order_status string"
    ),
}


@dataclass
class ChangeLog:
    """The changes of one captured table, from which its current rows follow.

    Changes are appended to a plain Parquet table, by the day they land.  Per key the
    highest lsn decides, so their order doesn't matter, nor does a batch that is
    appended twice.  ``compact`` stores the deciding changes up to a day; readers then
    start from those and skip the days before.
    """

    path: str
    table: str

    @property
    def key(self) -> str:
        return KEY_FIELDS[self.table]

    @property
    def schema(self) -> str:
        return STATE_SCHEMAS[self.table]

    def append(self, changes: DataFrame) -> None:
        changes.withColumn("landed", F.current_date()).write.mode("append").partitionBy("landed").parquet(f"{self.path}/changes")

    def seed(self, snapshot: DataFrame) -> None:
        """Start from the rows of a snapshot, which lose to any change."""
        unknown = {"lsn": F.lit(None).cast("bigint"), "offset": F.lit(None).cast("bigint"), "deleted": F.lit(False)}
        self.append(snapshot.withColumns(unknown).select(*(c.split()[0] for c in self.schema.split(", "))))

    def deciding(self, spark: SparkSession, before: dt.date | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The deciding change of each key, deletes included; of those that landed ``before`` a day, if given.

        With ``keys`` most other keys are left out before anything is shuffled; a few may remain.
        """
        compactions = read_if_stored(spark, f"{self.path}/compactions", "day date")
        base = None if compactions is None else compactions.agg(F.max("day")).first()[0]
        changes = read_if_stored(spark, f"{self.path}/changes", f"{self.schema}, landed date")
        if changes is None:
            changes = spark.createDataFrame([], f"{self.schema}, landed date")
        if before is not None:
            changes = changes.filter(F.col("landed") < F.lit(before))
        if base is not None:
            older = spark.read.schema(self.schema).parquet(f"{self.path}/compacted/{base}")
            changes = older.unionByName(changes.filter(F.col("landed") >= F.lit(base)).drop("landed"))
        if keys is not None:
            changes = may_contain(changes, key_filter(keys, [self.key]), [self.key], "_wanted").filter("_wanted").drop("_wanted")
        return latest_change(changes.drop("landed"), self.key)

    def compact(self, spark: SparkSession, day: dt.date | None = None) -> None:
        """Store what the changes before ``day`` decide; by default before yesterday, as late tasks may still add to that.

        Readers use the result only once it is complete.  The days before it are no
        longer read and can be archived.
        """
        day = day or dt.date.today() - dt.timedelta(days=1)
        done = read_if_stored(spark, f"{self.path}/compactions", "day date")
        if done is None or done.filter(F.col("day") >= F.lit(day)).isEmpty():
            self.deciding(spark, before=day).write.mode("overwrite").parquet(f"{self.path}/compacted/{day}")
            spark.createDataFrame([(day,)], "day date").write.mode("append").parquet(f"{self.path}/compactions")

    def current(self, spark: SparkSession, keys: DataFrame | None = None) -> DataFrame:
        """The table's rows now, where the deciding change is not a delete; with ``keys`` those of these keys and a few others."""
        return self.deciding(spark, keys=keys).filter(~F.col("deleted")).drop("lsn", "offset", "deleted")


# Streaming queries


def start_ingest(
    messages: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None, dedupe_within: str | None = None
) -> StreamingQuery:
    """Land messages in a Parquet table, each (topic, partition, offset) exactly once.

    The file sink commits each batch in its own log, so a restarted query neither
    loses nor repeats a batch; repeats across batches are dropped by the keyed state.
    """
    writer = (
        unique_messages(messages, dedupe_within)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(table_path)


def start_decode(
    messages: DataFrame,
    decoded_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    dedupe_within: str | None = None,
) -> StreamingQuery:
    """Decode a message stream into change records and a quarantine of malformed messages.

    Each micro-batch is written to its own ``batch_id=N`` folder in both tables, so a
    replayed batch replaces exactly what its first attempt wrote.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs come from one parse of the batch, kept for the two writes.
        parsed = parse_changes(batch).drop("_row").persist()
        try:
            parsed.filter(F.col("status") == "ok").select(*DECODED_COLUMNS).write.mode("overwrite").parquet(
                f"{decoded_path}/batch_id={batch_id}"
            )
            parsed.filter(F.col("status") == "malformed").select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
                f"{quarantine_path}/batch_id={batch_id}"
            )
        finally:
            parsed.unpersist()

    writer = unique_messages(messages, dedupe_within).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_apply(messages: DataFrame, log: ChangeLog, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a lake copy of a captured table current: the highest lsn per key wins.

    Each micro-batch is reduced to one change per key and appended to ``log``.
    Messages delivered twice change nothing, as their lsn is the same; no key of a
    message is remembered.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        log.append(latest_change(table_changes(batch, log.table), log.key))

    writer = messages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def change_counts(messages: DataFrame) -> DataFrame:
    """Changes per table, op and hour of change time (ts_ms as UTC), counting distinct lsn."""
    changes = decode_changes(messages).select(
        "table_name",
        "op",
        "lsn",
        # The hour is found on the epoch number itself, so no session time zone is involved.
        F.expr(f"timestampadd(HOUR, floor(ts_ms / 3600000), {_EPOCH})").alias("window_start"),
    )
    return (
        changes.dropDuplicates(["table_name", "op", "window_start", "lsn"])
        .groupBy("table_name", "op", "window_start")
        .agg(F.count(F.lit(1)).cast("bigint").alias("changes"))
    )


def start_change_counts(
    messages: DataFrame, target_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """A running monitor of change counts per table, op and hour.

    No watermark: every change counts however late it arrives.  The counts are kept
    as streaming state; each micro-batch appends those that it changed.  Counts only
    grow, so ``read_change_counts`` takes the highest of each hour.
    """
    writer = (
        change_counts(messages)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: batch.write.mode("append").parquet(target_path))
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_change_counts(spark: SparkSession, path: str) -> DataFrame:
    """The latest counts that ``start_change_counts`` stored."""
    stored = spark.read.schema("table_name string, op string, window_start timestamp_ntz, changes bigint").parquet(path)
    return stored.groupBy("table_name", "op", "window_start").agg(F.max("changes").alias("changes"))
