"""Change capture against a brute-force reading of the same messages.

The change table is split into files, shuffled, one file delivered twice, and fed
to the stream in several micro-batches, with a restart in the middle.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import shutil
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hsettings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.streaming import cdc

KEYS = {"loyalty_program": "customer_id", "orders": "order_id"}
EPOCH = dt.datetime(1970, 1, 1)


def brute_decode(value):
    """(table, op, lsn, ts_ms, key, row) or 'malformed' or None for a tombstone."""
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    env = obj["payload"] if isinstance(obj.get("payload"), dict) else obj
    op, src = env.get("op"), env.get("source")
    if op not in ("r", "c", "u", "d") or not isinstance(src, dict):
        return "malformed"
    lsn, table = src.get("lsn"), src.get("table")
    if not isinstance(lsn, int) or isinstance(lsn, bool) or not isinstance(table, str) or table not in KEYS:
        return "malformed"
    row = env.get("before") if op == "d" else env.get("after")
    if not isinstance(row, dict) or row.get(KEYS[table]) is None:
        return "malformed"
    return table, op, lsn, env.get("ts_ms"), str(row[KEYS[table]]), row


@pytest.fixture(scope="module")
def messages(data_dir):
    return pq.read_table(f"{data_dir}/sf0.01/change_events.parquet")


def _split(messages, folder, parts=6, seed=7):
    """Write the messages as shuffled files; returns the file names in delivery order."""
    idx = list(range(messages.num_rows))
    random.Random(seed).shuffle(idx)
    chunks = [idx[i::parts] for i in range(parts)]
    names = []
    for i, chunk in enumerate(chunks):
        names.append(f"{folder}/part-{i}.parquet")
        pq.write_table(messages.take(sorted(chunk)), names[-1])
    return names


def _deliver(names, src_folder, dst_folder, which):
    """Copy the chosen files into the watched folder, each under a new name (a redelivery is a new file)."""
    for i in which:
        shutil.copy(names[i], f"{dst_folder}/delivery-{len(os.listdir(dst_folder))}.parquet")


def expected_state(messages, table):
    best = {}
    for v in messages.column("value").to_pylist():
        d = brute_decode(v)
        if d is None or d == "malformed" or d[0] != table:
            continue
        _, op, lsn, _, key, row = d
        if key not in best or lsn > best[key][0]:
            best[key] = (lsn, op, row)
    return {k: row for k, (lsn, op, row) in best.items() if op != "d"}


def test_decode_matches_brute_force(spark, messages, tmp_path):
    spark_rows = cdc.parse_changes(spark.createDataFrame(messages.to_pandas())).collect()
    for r in spark_rows:
        d = brute_decode(r.value)
        if d is None:
            assert r.status == "tombstone"
        elif d == "malformed":
            assert r.status == "malformed", r.value
        else:
            assert r.status == "ok", r.value
            assert (r.table_name, r.op, r.lsn, r.ts_ms, r.key_id) == d[:5]


def test_apply_is_order_free_and_resumes(spark, messages, tmp_path):
    parts = tmp_path / "parts"
    inbox = tmp_path / "inbox"
    parts.mkdir()
    inbox.mkdir()
    names = _split(messages, str(parts))
    log = cdc.ChangeLog(str(tmp_path / "loyalty"), "loyalty_program")
    checkpoint = str(tmp_path / "ckpt")

    def run():
        q = cdc.start_apply(cdc.read_change_files(spark, str(inbox), maxFilesPerTrigger="1"), log, checkpoint)
        q.awaitTermination()
        assert q.exception() is None

    _deliver(names, parts, inbox, [3, 0, 5])
    run()
    _deliver(names, parts, inbox, [0, 1, 2, 4])  # part 0 is delivered a second time
    run()
    got = {
        r.customer_id: (r.points, r.last_updated)
        for r in log.current(spark).collect()
    }
    want = {
        k: (row["points"], EPOCH + dt.timedelta(microseconds=row["last_updated"]))
        for k, row in expected_state(messages, "loyalty_program").items()
    }
    assert got == want


def test_ingest_lands_each_message_once(spark, messages, tmp_path):
    parts, inbox = tmp_path / "parts", tmp_path / "inbox"
    parts.mkdir()
    inbox.mkdir()
    names = _split(messages, str(parts), parts=4)
    table, checkpoint = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    for batch in ([1, 2], [2, 0, 3]):
        _deliver(names, parts, inbox, batch)
        q = cdc.start_ingest(cdc.read_change_files(spark, str(inbox), maxFilesPerTrigger="1"), table, checkpoint)
        q.awaitTermination()
    landed = spark.read.parquet(table).collect()
    keys = [(r.topic, r.partition, r.offset) for r in landed]
    assert len(keys) == len(set(keys))
    assert set(keys) == set(zip(*(messages.column(c).to_pylist() for c in ("topic", "partition", "offset"))))


def test_orders_apply_and_counts(spark, messages, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    _split(messages, str(inbox), parts=3)
    log = cdc.ChangeLog(str(tmp_path / "orders"), "orders")
    q = cdc.start_apply(cdc.read_change_files(spark, str(inbox), maxFilesPerTrigger="1"), log, str(tmp_path / "c1"))
    q.awaitTermination()
    got = {r.order_id: r for r in log.current(spark).collect()}
    want = expected_state(messages, "orders")
    assert got.keys() == want.keys()
    for k, row in want.items():
        assert str(got[k].total_price) == row["total_price"] and got[k].payment_status == row["payment_status"]

    counts = str(tmp_path / "counts")
    q = cdc.start_change_counts(cdc.read_change_files(spark, str(inbox), maxFilesPerTrigger="1"), counts, str(tmp_path / "c2"))
    q.awaitTermination()
    got_counts = {(r.table_name, r.op, r.window_start): r.changes for r in cdc.read_change_counts(spark, counts).collect()}
    want_counts = defaultdict(set)
    for v in messages.column("value").to_pylist():
        d = brute_decode(v)
        if d and d != "malformed":
            hour = (EPOCH + dt.timedelta(milliseconds=d[3])).replace(minute=0, second=0, microsecond=0)
            want_counts[(d[0], d[1], hour)].add(d[2])
    assert got_counts == {k: len(v) for k, v in want_counts.items()}


def test_upsert_onto_snapshot(spark, messages, tmp_path):
    # Made-up snapshot rows: one customer the stream never mentions, one it does.
    changed = next(iter(expected_state(messages, "loyalty_program")))
    snapshot = spark.createDataFrame(
        [("CUS-untouched", 10, dt.datetime(2024, 1, 1)), (changed, 1, dt.datetime(2024, 1, 1))],
        "customer_id string, points int, last_updated timestamp_ntz",
    )
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    _split(messages, str(inbox), parts=2)
    log = cdc.ChangeLog(str(tmp_path / "merged"), "loyalty_program")
    log.seed(snapshot)
    q = cdc.start_apply(cdc.read_change_files(spark, str(inbox)), log, str(tmp_path / "c"))
    q.awaitTermination()
    got = {r.customer_id: r.points for r in log.current(spark).collect()}
    assert got["CUS-untouched"] == 10
    assert got[changed] == expected_state(messages, "loyalty_program")[changed]["points"]


def test_compacted_changes_decide_as_before(spark, tmp_path):
    # Made-up changes: accounts that rise, fall or go, then a late change to a deleted one.
    log = cdc.ChangeLog(str(tmp_path / "log"), "loyalty_program")
    change = lambda *rows: spark.createDataFrame([(k, lsn, 0, gone, lsn, None) for k, lsn, gone in rows], log.schema)
    state = lambda: {r.customer_id: r.points for r in log.current(spark).collect()}
    log.append(change(("a", 5, False), ("b", 6, True), ("c", 7, False)))
    tomorrow = dt.date.today() + dt.timedelta(days=1)
    log.compact(spark, tomorrow)
    log.compact(spark, tomorrow)  # changes nothing
    assert state() == {"a": 5, "c": 7} and spark.read.parquet(f"{log.path}/compactions").count() == 1
    later = change(("b", 4, False), ("c", 8, False), ("d", 1, False)).withColumn("landed", F.lit(tomorrow))
    later.write.mode("append").partitionBy("landed").parquet(f"{log.path}/changes")
    assert state() == {"a": 5, "c": 8, "d": 1}
    # a compaction that was not finished is not read
    spark.createDataFrame([], log.schema).write.parquet(f"{log.path}/compacted/{tomorrow + dt.timedelta(days=1)}")
    assert state() == {"a": 5, "c": 8, "d": 1}


def test_equal_lsn_goes_to_the_higher_offset(spark, tmp_path):
    log = cdc.ChangeLog(str(tmp_path / "log"), "loyalty_program")
    log.append(spark.createDataFrame([("a", 5, 2, False, 1, None), ("a", 5, 1, True, 9, None)], log.schema))
    assert [r.points for r in log.current(spark).collect()] == [1]


def test_jobs_over_a_snapshot_folder(spark, data_dir, messages):
    from shoplake.streaming import jobs

    sf = f"{data_dir}/sf0.01"
    decoded = jobs.cdc_decode_job(spark, sf).collect()
    quarantined = jobs.cdc_quarantine_job(spark, sf).collect()
    seen = {}
    for t, p, o, v in zip(*(messages.column(c).to_pylist() for c in ("topic", "partition", "offset", "value"))):
        seen[(t, p, o)] = brute_decode(v)
    ok = {k for k, d in seen.items() if d not in (None, "malformed")}
    bad = {k for k, d in seen.items() if d == "malformed"}
    assert {(r.topic, r.partition, r.offset) for r in decoded} == ok and len(decoded) == len(ok)
    assert {(r.topic, r.partition, r.offset) for r in quarantined} == bad and len(quarantined) == len(bad)
    landed = jobs.cdc_stream_ingest_job(spark, sf).count()
    assert landed == len(seen)
    live = {r.customer_id: r.points for r in jobs.cdc_loyalty_apply_job(spark, sf).collect()}
    assert live == {k: row["points"] for k, row in expected_state(messages, "loyalty_program").items()}


def test_hour_windows_ignore_session_zone(spark, messages):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        counts = cdc.change_counts(spark.createDataFrame(messages.to_pandas())).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert all(r.window_start.minute == 0 and r.window_start.second == 0 for r in counts)
    first = min(brute_decode(v)[3] for v in messages.column("value").to_pylist() if brute_decode(v) not in (None, "malformed"))
    hour = (EPOCH + dt.timedelta(milliseconds=first)).replace(minute=0, second=0, microsecond=0)
    assert min(r.window_start for r in counts) == hour


def test_bounded_dedupe_state_still_lands_each_message_once(spark, messages, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    names = _split(messages, str(tmp_path), parts=3)
    _deliver(names, tmp_path, inbox, [0, 1, 1, 2])  # part 1 arrives twice
    table = str(tmp_path / "landed")
    q = cdc.start_ingest(cdc.read_change_files(spark, str(inbox), maxFilesPerTrigger="1"), table, str(tmp_path / "c"),
                         dedupe_within="3650 days")
    q.awaitTermination()
    keys = [(r.topic, r.partition, r.offset) for r in spark.read.parquet(table).collect()]
    assert len(keys) == len(set(keys)) == len(set(zip(*(messages.column(c).to_pylist() for c in ("topic", "partition", "offset")))))


def test_decode_matches_brute_force_on_odd_rows(spark, data_dir):
    odd = pq.read_table(f"{data_dir}/odd/change_events.parquet")
    for r in cdc.parse_changes(spark.createDataFrame(odd.to_pandas())).collect():
        d = brute_decode(r.value)
        expected = "tombstone" if d is None else ("malformed" if d == "malformed" else "ok")
        assert r.status == expected, r.value
        if expected == "ok":
            assert (r.table_name, r.op, r.lsn, r.ts_ms, r.key_id) == d[:5]


_KEYS = ["C1", "C2", "C3"]


def _message(lsn: int, key: str, op: str, points: int) -> str:
    # A made-up change envelope for a loyalty account.
    row = {"customer_id": key, "points": points, "last_updated": 1714521600000000 + lsn}
    env = {"before": row if op == "d" else None, "after": None if op == "d" else row, "op": op,
           "ts_ms": 1714521600000 + lsn, "source": {"table": "loyalty_program", "lsn": lsn}}
    return json.dumps(env)



@hsettings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(_KEYS), st.sampled_from(["c", "u", "d", "r"]), st.integers(0, 50)), min_size=1, max_size=12),
    st.randoms(use_true_random=False),
    st.integers(1, 3),
)
def test_apply_is_independent_of_order_and_batching(spark, tmp_path_factory, changes, rnd, n_batches):
    rows = [("shop.public.loyalty_program", 0, i, "k", _message(i + 1, key, op, pts), dt.datetime(2024, 5, 1))
            for i, (key, op, pts) in enumerate(changes)]
    rows.append(rows[0])  # one message delivered twice
    rnd.shuffle(rows)
    log = cdc.ChangeLog(str(tmp_path_factory.mktemp("state")), "loyalty_program")
    for b in range(n_batches):
        part = rows[b::n_batches]
        if part:
            batch = spark.createDataFrame(part, "topic string, partition int, offset bigint, key string, value string, kafka_ts timestamp_ntz")
            log.append(cdc.latest_change(cdc.table_changes(batch, log.table), log.key))
    got = {r.customer_id: r.points for r in log.current(spark).collect()}
    last = {}
    for i, (key, op, pts) in enumerate(changes):
        last[key] = (op, pts)
    assert got == {k: pts for k, (op, pts) in last.items() if op != "d"}


def test_decode_with_bounded_dedupe_state(spark, messages, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    names = _split(messages, str(tmp_path), parts=2)
    _deliver(names, tmp_path, inbox, [0, 1, 0])  # part 0 arrives twice
    decoded, quarantined = str(tmp_path / "decoded"), str(tmp_path / "quarantine")
    q = cdc.start_decode(cdc.read_change_files(spark, str(inbox), maxFilesPerTrigger="1"), decoded, quarantined,
                         str(tmp_path / "c"), dedupe_within="3650 days")
    q.awaitTermination()
    rows = spark.read.parquet(decoded).collect()
    keys = [(r.topic, r.partition, r.offset) for r in rows]
    ok = {
        (t, p, o)
        for t, p, o, v in zip(*(messages.column(c).to_pylist() for c in ("topic", "partition", "offset", "value")))
        if brute_decode(v) not in (None, "malformed")
    }
    assert len(keys) == len(set(keys)) and set(keys) == ok
