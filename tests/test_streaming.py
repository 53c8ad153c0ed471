"""Streaming and incremental jobs on small files written by the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from tablewatch.operators import drift as D
from tablewatch.operators import profiling as P
from tablewatch.store import HistoryStore
from tablewatch.streaming import alerts as SA
from tablewatch.streaming import drift as SD
from tablewatch.streaming import profile_counts as SP
from tablewatch.streaming.incremental import IncrementalProfile

ALERT = "id bigint, alert_type string, description string, created_at timestamp, severity string, run_id string"
SV = ("id bigint, datasource string, table_name string, detected_schema string, "
      "detected_on timestamp, change_detected boolean, previous_schema_id bigint")


def _drop(spark, df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, "staging", name))
    src = [f for f in os.listdir(os.path.join(folder, "staging", name)) if f.endswith(".parquet")][0]
    os.makedirs(os.path.join(folder, "inbox"), exist_ok=True)
    os.replace(os.path.join(folder, "staging", name, src), os.path.join(folder, "inbox", name + ".parquet"))


def test_incremental_profile_equals_full_profile(spark, scratch):
    df = spark.createDataFrame([(i, None if i % 4 == 0 else f"v{i % 6}", float(i % 3)) for i in range(60)],
                               "id bigint, s string, d double")
    inc = IncrementalProfile(spark, os.path.join(scratch, "state"), df.schema)
    assert sorted(r["distinct_count"] for r in inc.profile().collect()) == [0, 0, 0]
    for lo, hi in ((0, 20), (20, 40)):
        inc.update(df.where(f"id >= {lo} AND id < {hi}"))
    assert inc.parts() == 2
    inc.compact()
    assert inc.parts() == 1
    inc.update(df.where("id >= 40"))
    assert inc.parts() == 2
    again = IncrementalProfile(spark, os.path.join(scratch, "state"), df.schema)
    assert sorted(again.profile().collect()) == sorted(P.table_profile(df).collect())


def test_running_counts_survive_a_restart(spark, scratch):
    df = spark.createDataFrame([(i, None if i % 5 == 0 else i * 0.5) for i in range(40)], "id bigint, v double")
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "out")
    _drop(spark, df.where("id < 20"), scratch, "a")
    SP.start_profile_counts(spark, os.path.join(scratch, "inbox"), df.schema, ckpt, out).awaitTermination()
    _drop(spark, df.where("id >= 20"), scratch, "b")
    SP.start_profile_counts(spark, os.path.join(scratch, "inbox"), df.schema, ckpt, out).awaitTermination()
    got = {r["column_name"]: (r["rows"], r["null_count"], r["min_value"], r["max_value"])
           for r in SP.read_profile_counts(spark, out).collect()}
    assert got == {"id": (40, 0, "0", "39"), "v": (40, 8, "0.5", "19.5")}


def test_streaming_drift_handles_late_snapshots(spark, scratch):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, "pg", "t", json.dumps({"a": f"T{i % 2}()"} if i != 3 else {"b": "X"}), t0 + dt.timedelta(days=i), False, None)
            for i in range(1, 7)]
    df = spark.createDataFrame(rows, SV)
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "out")
    inbox = os.path.join(scratch, "inbox")
    _drop(spark, df.where("id IN (1, 2, 5, 6)"), scratch, "a")
    SD.start_streaming_drift(spark, inbox, df.schema, ckpt, out).awaitTermination()
    _drop(spark, df.where("id IN (3, 4)"), scratch, "b")
    SD.start_streaming_drift(spark, inbox, df.schema, ckpt, out).awaitTermination()
    got = sorted(tuple(r) for r in SD.read_streaming_drift(spark, out).collect())
    want = sorted(tuple(r) for r in D.schema_history_replay(df).collect())
    assert got == want


def test_alert_streams_write_each_alert_once(spark, scratch):
    rows = [(1, "t", "one", None, "info", "r"), (2, "t", "two", None, "bad", "r"), (3, "t", "three", None, None, "r")]
    df = spark.createDataFrame(rows, ALERT)
    inbox = os.path.join(scratch, "inbox")
    _drop(spark, df, scratch, "a")
    _drop(spark, df.where("id = 1"), scratch, "b")
    store = HistoryStore(spark, os.path.join(scratch, "store"))
    for _ in range(2):
        SA.start_alert_sink(spark, inbox, df.schema, os.path.join(scratch, "ck1"), store).awaitTermination()
        SA.start_alert_notifications(spark, inbox, df.schema, os.path.join(scratch, "ck2"),
                                     os.path.join(scratch, "notes")).awaitTermination()
    fresh = HistoryStore(spark, store.root)
    assert sorted(r["id"] for r in fresh.read("alerts").collect()) == [1, 3]
    assert [r["id"] for r in fresh.read("alert_quarantine").collect()] == [2]
    notes = spark.read.parquet(os.path.join(scratch, "notes")).collect()
    assert sorted((r["id"], json.loads(r["payload"])["text"]) for r in notes) == [(1, "one"), (3, "three")]


def test_drift_batch_reads_its_own_tables_only(spark, scratch):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(10 * i + n, "pg", t, json.dumps({f"c{i}": "T"}), t0 + dt.timedelta(days=i), False, None)
            for i in range(3) for n, t in enumerate(["orders", "parts"])]
    df = spark.createDataFrame(rows, SV)
    ckpt, out, inbox = (os.path.join(scratch, name) for name in ("ckpt", "out", "inbox"))
    _drop(spark, df.where("id < 20"), scratch, "a")
    SD.start_streaming_drift(spark, inbox, df.schema, ckpt, out).awaitTermination()
    # Unreadable files of the other table show that nothing reads them.
    other = spark.read.parquet(f"{out}/snapshots").where("table_name = 'parts'").select("_metadata.file_path").distinct().collect()
    assert other
    for r in other:
        path = r.file_path.removeprefix("file:")
        os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
        with open("/" + path.lstrip("/"), "wb") as f:
            f.write(b"not a table")
    _drop(spark, df.where("id = 20"), scratch, "b")
    SD.start_streaming_drift(spark, inbox, df.schema, ckpt, out).awaitTermination()
    found = {r["id"]: (r["previous_id"], r["added"]) for r in SD.read_streaming_drift(spark, out).collect()}
    assert found == {0: (None, ["c0"]), 1: (None, ["c0"]), 10: (0, ["c1"]), 11: (1, ["c1"]), 20: (10, ["c2"])}


def test_alert_batch_that_runs_again_adds_nothing(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "t", "one", None, "info", "r"), (2, "t", "two", None, "bad", "r"), (3, "t", "three", day, None, "r"), (4, "t", "four", day, "bad", "r")]
    df = spark.createDataFrame(rows, ALERT)
    inbox, ckpt = os.path.join(scratch, "inbox"), os.path.join(scratch, "ckpt")
    store = HistoryStore(spark, os.path.join(scratch, "store"))
    _drop(spark, df, scratch, "a")
    SA.start_alert_sink(spark, inbox, df.schema, ckpt, store).awaitTermination()
    first = sorted(store.read("alerts").collect())
    # Without its commit, the batch counts as failed after its writes.
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(ckpt, "commits", name))
    _drop(spark, df, scratch, "b")
    SA.start_alert_sink(spark, inbox, df.schema, ckpt, store).awaitTermination()
    assert sorted(store.read("alerts").collect()) == first
    assert [r["id"] for r in first] == [1, 3] and None not in [r["created_at"] for r in first]
    assert sorted(r["id"] for r in store.read("alert_quarantine").collect()) == [2, 4]


def _small_files(spark, df, scratch):
    """Each row in a file of its own."""
    df.repartition(df.count(), "id").write.option("maxRecordsPerFile", 1).parquet(os.path.join(scratch, "inbox"))
    return os.path.join(scratch, "inbox"), os.path.join(scratch, "ckpt"), os.path.join(scratch, "out")


def _batches(checkpoint):
    return sum(name.isdigit() for name in os.listdir(os.path.join(checkpoint, "commits")))


def test_small_files_make_one_batch_of_alerts(spark, scratch):
    df = spark.createDataFrame([(i, "t", "text", None, "info", "r") for i in range(30)], ALERT)
    inbox, ckpt, out = _small_files(spark, df, scratch)
    store = HistoryStore(spark, out)
    SA.start_alert_sink(spark, inbox, df.schema, ckpt, store).awaitTermination()
    assert (_batches(ckpt), store.read("alerts").count()) == (1, 30)


def test_small_files_make_one_batch_of_notifications(spark, scratch):
    df = spark.createDataFrame([(i, "t", "text", None, "info", "r") for i in range(5)], ALERT)
    inbox, ckpt, out = _small_files(spark, df, scratch)
    SA.start_alert_notifications(spark, inbox, df.schema, ckpt, out).awaitTermination()
    assert (_batches(ckpt), spark.read.parquet(out).count()) == (1, 5)


def test_small_files_make_one_batch_of_snapshots(spark, scratch):
    df = spark.createDataFrame([(i, "pg", "t", "{}", dt.datetime(2024, 1, 1 + i), False, None) for i in range(5)], SV)
    inbox, ckpt, out = _small_files(spark, df, scratch)
    SD.start_streaming_drift(spark, inbox, df.schema, ckpt, out).awaitTermination()
    assert (_batches(ckpt), SD.read_streaming_drift(spark, out).count()) == (1, 5)


def test_small_files_make_one_batch_of_counts(spark, scratch):
    df = spark.range(5)
    inbox, ckpt, out = _small_files(spark, df, scratch)
    SP.start_profile_counts(spark, inbox, df.schema, ckpt, out).awaitTermination()
    assert (_batches(ckpt), SP.read_profile_counts(spark, out).first().rows) == (1, 5)
