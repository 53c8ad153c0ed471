"""The history store: idempotent appends, constraint checks, rewrites."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tablewatch.store import HistoryStore, _within_batch_range

ALERT = "id bigint, alert_type string, description string, created_at timestamp, severity string, run_id string"


def test_missing_table_reads_empty_and_typed(spark, scratch):
    store = HistoryStore(spark, scratch)
    df = store.read("data_profile")
    assert df.count() == 0 and "null_percentage" in df.columns


def test_append_is_idempotent(spark, scratch):
    store = HistoryStore(spark, scratch)
    rows = spark.createDataFrame([(1, "t", "d", dt.datetime(2024, 1, 1), "info", "r")], ALERT)
    store.append("alerts", rows)
    store.append("alerts", rows)
    assert HistoryStore(spark, scratch).read("alerts").count() == 1


def test_null_required_field_writes_nothing(spark, scratch):
    store = HistoryStore(spark, scratch)
    rows = spark.createDataFrame([(1, "t", "d", None, None, "r"), (2, None, "d", None, None, "r")], ALERT)
    with pytest.raises((Py4JJavaError, PySparkException, Exception)):
        store.append("alerts", rows)
    assert HistoryStore(spark, scratch).read("alerts").count() == 0


def test_replace_writes_a_new_generation(spark, scratch):
    store = HistoryStore(spark, scratch)
    rows = spark.createDataFrame([(1, "t", "d", None, None, "r"), (2, "t", "d", None, None, "r")], ALERT)
    store.append("alerts", rows)
    store.replace("alerts", store.read("alerts").where("id = 2"))
    fresh = HistoryStore(spark, scratch)
    assert fresh.generation("alerts") == 1
    assert [r["id"] for r in fresh.read("alerts").collect()] == [2]


def test_range_scoped_append_is_idempotent_with_null_times(spark, scratch):
    store = HistoryStore(spark, scratch)
    first = spark.createDataFrame(
        [(1, "t", "d", dt.datetime(2024, 1, 1, 5), None, "r"), (2, "t", "d", None, None, "r")], ALERT)
    later = spark.createDataFrame(
        [(3, "t", "d", dt.datetime(2024, 3, 1), None, "r"), (1, "t", "d", dt.datetime(2024, 1, 1, 5), None, "r"),
         (2, "t", "d", None, None, "r")], ALERT)
    store.append("alerts", first, range_col="created_at")
    store.append("alerts", first, range_col="created_at")
    store.append("alerts", later, range_col="created_at")
    store.append("alerts", later, range_col="created_at")
    assert sorted(r["id"] for r in HistoryStore(spark, scratch).read("alerts").collect()) == [1, 2, 3]


def test_range_scope_reaches_the_parquet_scan(spark, scratch):
    store = HistoryStore(spark, scratch)
    rows = spark.createDataFrame([(1, "t", "d", dt.datetime(2024, 1, 1), None, "r")], ALERT)
    store.append("alerts", rows)
    stored = store.read("alerts")
    narrowed = stored.where(_within_batch_range(rows, stored, "created_at")).select("id", F.col("created_at"))
    plan = narrowed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(created_at" in plan


def test_append_through_an_older_store_survives_a_rewrite(spark, scratch):
    rows = spark.createDataFrame([(i, "t", "d", dt.datetime(2024, 1, 1), "info", "r") for i in (1, 2)], ALERT)
    older = HistoryStore(spark, scratch)
    older.append("alerts", rows.where("id = 1"))
    newer = HistoryStore(spark, scratch)
    newer.replace("alerts", newer.read("alerts"))
    older.append("alerts", rows)
    assert sorted(r["id"] for r in newer.read("alerts").collect()) == [1, 2]
