"""Schema snapshots and drift on small hand-made histories."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tablewatch.operators import drift as D

T0 = dt.datetime(2024, 1, 1)


def history(spark, rows):
    """rows: (id, datasource, table_name, schema dict, minutes after T0 or None)."""
    data = [
        (i, ds, tn, json.dumps(s), None if m is None else T0 + dt.timedelta(minutes=m), False, None)
        for i, ds, tn, s, m in rows
    ]
    return spark.createDataFrame(
        data, "id bigint, datasource string, table_name string, detected_schema string, "
              "detected_on timestamp, change_detected boolean, previous_schema_id bigint"
    )


def drift_by_id(df):
    return {r["id"]: r for r in D.schema_history_replay(df).collect()}


def test_each_kind_of_change(spark):
    h = history(spark, [
        (1, "pg", "t", {"id": "LongType()", "email": "StringType()"}, 0),
        (2, "pg", "t", {"id": "LongType()", "email": "IntegerType()"}, 1),
        (3, "pg", "t", {"id": "LongType()", "Email": "IntegerType()"}, 2),
        (4, "pg", "t", {"Email": "IntegerType()", "id": "LongType()"}, 3),
        (5, "csv", "t", {"a": "IntegerType()"}, 4),
    ])
    d = drift_by_id(h)
    assert d[1]["added"] == ["email", "id"] and d[1]["change_detected"]
    assert d[2]["type_changed"] == ["email"] and not d[2]["added"] and d[2]["previous_id"] == 1
    assert d[3]["added"] == ["Email"] and d[3]["removed"] == ["email"]
    assert not d[4]["change_detected"]
    assert d[5]["added"] == ["a"] and d[5]["previous_id"] is None


def test_nested_and_decimal_changes(spark):
    h = history(spark, [
        (1, "pg", "t", {"a": "DecimalType(10,2)", "s": "StructType([StructField('a', IntegerType(), True)])",
                        "l": "ArrayType(IntegerType(), True)"}, 0),
        (2, "pg", "t", {"a": "DecimalType(12,2)", "s": "StructType([StructField('a', IntegerType(), True), "
                        "StructField('b', IntegerType(), True)])", "l": "ArrayType(IntegerType(), False)"}, 1),
    ])
    assert drift_by_id(h)[2]["type_changed"] == ["a", "l", "s"]


def test_a_b_b_a_and_swap_laws(spark):
    a, b = {"x": "LongType()"}, {"x": "StringType()", "y": "LongType()"}
    h = history(spark, [(1, "pg", "t", a, 0), (2, "pg", "t", b, 1), (3, "pg", "t", b, 2), (4, "pg", "t", a, 3)])
    d = drift_by_id(h)
    assert [d[i]["change_detected"] for i in (1, 2, 3, 4)] == [True, True, False, True]
    assert d[2]["added"] == d[4]["removed"] == ["y"]
    assert d[2]["removed"] == d[4]["added"] == []


def test_ties_repeats_and_undated_rows(spark):
    h = history(spark, [
        (1, "pg", "t", {"a": "IntegerType()"}, 0),
        (3, "pg", "t", {"b": "IntegerType()"}, 5),
        (2, "pg", "t", {"c": "IntegerType()"}, 5),
        (2, "pg", "t", {"c": "IntegerType()"}, 5),
        (9, "pg", "t", {"z": "IntegerType()"}, None),
    ])
    d = drift_by_id(h)
    assert set(d) == {1, 2, 3}
    assert d[2]["previous_id"] == 1 and d[3]["previous_id"] == 2
    latest = D.latest_snapshot(h).collect()
    assert [(r["id"], dict(r["detected_schema"])) for r in latest] == [(3, {"b": "IntegerType()"})]


def test_json_spelling_does_not_matter(spark):
    data = [
        (1, "pg", "t", '{"pr\\u00e9nom": "StringType()", "a": "LongType()"}', T0, False, None),
        (2, "pg", "t", '{ "a" : "LongType()" ,"prénom":"StringType()"}', T0 + dt.timedelta(hours=1), False, None),
    ]
    h = spark.createDataFrame(data, "id bigint, datasource string, table_name string, detected_schema string, "
                                    "detected_on timestamp, change_detected boolean, previous_schema_id bigint")
    assert not drift_by_id(h)[2]["change_detected"]


def test_predecessor_across_time_buckets(spark):
    # Snapshots a day apart fall into different buckets of the predecessor lookup.
    rows = [(i, "pg", "t", {"c": f"T{i % 3}()"}, i * 24 * 60 + (i % 2) * 7) for i in range(1, 40)]
    d = drift_by_id(history(spark, rows))
    for i in range(2, 40):
        assert d[i]["previous_id"] == i - 1


def test_snapshot_of_live_tables(spark):
    df = spark.sql("SELECT CAST(1 AS BIGINT) id, 'x' name, map('a', 1) m")
    snap = D.schema_snapshot(spark, [("t", df)]).collect()[0]
    assert dict(snap["detected_schema"]) == {
        "id": "LongType()", "name": "StringType()", "m": "MapType(StringType(), IntegerType(), False)"
    }


def test_column_type_history_merges_runs(spark):
    h = history(spark, [
        (1, "pg", "t", {"a": "A"}, 0), (2, "pg", "t", {"a": "A"}, 1), (3, "pg", "t", {"a": "B"}, 2),
        (4, "pg", "t", {}, 3), (5, "pg", "t", {"a": "B"}, 4), (6, "pg", "t", {"a": "A"}, 5),
    ])
    r = D.column_type_history(h).collect()[0]
    assert r["type_sequence"] == ["A", "B", "A"]
    assert r["first_seen"] == T0 and r["last_seen"] == T0 + dt.timedelta(minutes=5)


def test_drift_since_ignores_reverted_changes(spark):
    h = history(spark, [
        (1, "pg", "t", {"a": "A"}, 0),
        (2, "pg", "t", {"a": "B"}, 60 * 24 * 200),
        (3, "pg", "t", {"a": "A"}, 60 * 24 * 210),
        (4, "pg", "u", {"a": "A"}, 60 * 24 * 250),
    ])
    out = {r["table_name"]: r for r in D.schema_drift_since(h, dt.datetime(2024, 7, 1)).collect()}
    assert not out["t"]["changed"]
    assert out["u"]["added"] == ["a"] and out["u"]["changed"]


def test_drift_column_events(spark):
    h = history(spark, [(1, "pg", "t", {"a": "A", "b": "B"}, 0), (2, "pg", "t", {"a": "X", "c": "C"}, 1)])
    ev = {(r["id"], r["column_name"], r["change"]): (r["old_type"], r["new_type"])
          for r in D.drift_column_events(h).collect()}
    assert ev == {
        (1, "a", "added"): (None, "A"), (1, "b", "added"): (None, "B"),
        (2, "c", "added"): (None, "C"), (2, "b", "removed"): ("B", None), (2, "a", "type_changed"): ("A", "X"),
    }


def test_counts_per_table(spark):
    h = history(spark, [(1, "pg", "t", {"a": "A"}, 0), (2, "pg", "t", {"a": "A"}, 1), (3, "pg", "t", {"a": "B"}, 2)])
    r = D.schema_version_counts(h).where(F.col("table_name") == "t").collect()[0]
    assert (r["snapshots"], r["changes"]) == (3, 2)


def test_a_first_snapshot_without_columns_is_a_change(spark):
    h = history(spark, [(1, "pg", "t", {}, 0), (2, "pg", "t", {}, 1), (3, "pg", "t", {"a": "LongType()"}, 2)])
    assert D.schema_version_counts(h).first()["changes"] == 2
    assert {r["id"]: r["changed"] for r in D.drift_history(h).select("id", D.is_new_schema().alias("changed")).collect()} == {1: True, 2: False, 3: True}
