"""Derived fixtures over the sample tables, with values worked out independently."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewatch.operators import drift as D
from tablewatch.operators.profiling import table_profile


@pytest.fixture(scope="module")
def mid(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    for t in ("customer", "events"):
        spark.read.parquet(os.path.join(path, f"{t}.parquet")).createOrReplaceTempView(t)
    return path


def test_customer_with_injected_nulls(spark, mid):
    df = spark.sql(
        "SELECT c_custkey, c_name, c_nationkey, "
        "CASE WHEN c_custkey % 7 <> 0 THEN c_acctbal END AS c_acctbal, "
        "CASE WHEN c_custkey % 3 <> 0 THEN c_mktsegment END AS c_mktsegment FROM customer"
    )
    got = {r["column_name"]: (r["null_percentage"], r["distinct_count"], r["duplicate_count"],
                              r["min_value"], r["max_value"]) for r in table_profile(df).collect()}
    assert got == {
        "c_custkey": (0.0, 1500, 0, "0", "1499"),
        "c_name": (0.0, 1500, 0, None, None),
        "c_nationkey": (0.0, 25, 1475, "0", "24"),
        "c_acctbal": (14.33, 1284, 216, "-994.28", "9997.41"),
        "c_mktsegment": (33.33, 5, 1495, None, None),
    }


def test_many_tables_and_versions(spark, mid):
    history = spark.sql(
        "SELECT event_id AS id, event_type AS datasource, 't' || CAST(user_id AS STRING) AS table_name, "
        "'{\"id\":\"LongType()\",\"amount\":\"' "
        "  || CASE WHEN event_id % 3 = 0 THEN 'StringType()' ELSE 'DoubleType()' END || '\"' "
        "  || CASE WHEN event_id % 2 = 0 THEN ',\"email\":\"StringType()\"' ELSE '' END "
        "  || CASE WHEN event_id % 5 = 0 THEN ',\"age\":\"IntegerType()\"' ELSE '' END "
        "  || '}' AS detected_schema, "
        "CAST(ts AS TIMESTAMP) AS detected_on, false AS change_detected, CAST(NULL AS BIGINT) AS previous_schema_id "
        "FROM events"
    )
    d = D.drift_history(history)
    totals = d.agg(
        F.count(F.lit(1)), F.sum(F.size("added")), F.sum(F.size("removed")),
        F.sum(F.size("type_changed")), F.count_if("change_detected"),
    ).first()
    assert tuple(totals) == (10000, 5800, 3782, 4149, 8271)
    latest = D.latest_snapshot(history).agg(F.count(F.lit(1)), F.sum("id")).first()
    assert tuple(latest) == (750, 6943138)
