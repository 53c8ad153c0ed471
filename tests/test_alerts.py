"""Alert validation, payloads and de-duplication."""

from __future__ import annotations

import datetime as dt
import json

from tablewatch.operators import alerts as A

SCHEMA = "id bigint, alert_type string, description string, created_at timestamp, severity string, run_id string"
T = dt.datetime(2024, 5, 1, 12)


def test_validation_rules(spark):
    rows = [
        (1, "schema_change", "d", T, "info", "r"),
        (2, "schema_change", "d", T, "warning", "r"),
        (3, "schema_change", "d", T, "critical", "r"),
        (4, "any_other_type", "d", T, None, "r"),
        (5, "schema_change", "d", T, "WARNING", "r"),
        (6, "schema_change", "d", T, "error", "r"),
        (7, None, "d", T, "info", "r"),
        (8, "schema_change", None, T, "info", "r"),
        (9, "schema_change", "d", T, "info", None),
        (10, "", "d", T, " warning", ""),
        (10, "", "d", T, " warning", ""),
    ]
    out = {r["id"]: (r["valid"], r["violations"]) for r in A.validate_records(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {
        1: (True, []), 2: (True, []), 3: (True, []), 4: (True, []),
        5: (False, ["severity_invalid"]), 6: (False, ["severity_invalid"]),
        7: (False, ["alert_type_null"]), 8: (False, ["description_null"]), 9: (False, ["run_id_null"]),
        10: (False, ["severity_invalid"]),
    }


def test_payload_survives_a_json_round_trip(spark):
    text = 'quote " backslash \\ newline \n tab \t accent é emoji \U0001F600'
    df = spark.createDataFrame([(1, "schema_change", text, T, "info", "r")], SCHEMA)
    payload = A.alert_notifications(df).collect()[0]["payload"]
    assert json.loads(payload) == {"text": text}


def test_resend_dedupe_keeps_the_earliest(spark):
    rows = [
        (1, "t", "same", T + dt.timedelta(minutes=5), None, "r"),
        (2, "t", "same", T, None, "r"),
        (3, "t", "same", None, None, "r"),
        (4, "t", "other", None, None, "r"),
        (5, "t", "other", None, None, "r"),
    ]
    out = {r["description"]: (r["id"], r["copies"]) for r in A.alert_resend_dedupe(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {"same": (2, 3), "other": (4, 2)}


def test_run_notifications(spark):
    rows = [(1, "a", "d", T, "info", "r1"), (2, "b", "d", T, "critical", "r1"), (3, "c", "d", T, None, "r2"),
            (4, "c", "d", T, "bad", "r3")]
    out = {r["run_id"]: r for r in A.run_notifications(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(out) == {"r1", "r2"}
    assert (out["r1"]["alert_count"], out["r1"]["max_severity"]) == (2, "critical")
    assert out["r2"]["max_severity"] is None
    text = json.loads(out["r1"]["payload"])["text"]
    assert "r1" in text and "2" in text


def test_daily_counts_use_utc_dates(spark):
    rows = [(1, "a", "d", dt.datetime(2024, 5, 1, 23, 59), "info", "r"), (2, "a", "d", dt.datetime(2024, 5, 2, 0, 1), "info", "r")]
    out = sorted((r["alert_date"], r["alerts"]) for r in A.alert_daily_counts(spark.createDataFrame(rows, SCHEMA)).collect())
    assert out == [(dt.date(2024, 5, 1), 1), (dt.date(2024, 5, 2), 1)]


def test_alert_sink_refuses_a_batch_with_an_invalid_alert(spark, tmp_path):
    from tablewatch.plans.jobs import alert_sink
    from tablewatch.store import HistoryStore

    store = HistoryStore(spark, str(tmp_path))
    good = spark.createDataFrame([(1, "t", "d", None, "info", "r")], SCHEMA)
    bad = spark.createDataFrame([(2, "t", "d", None, "info", "r"), (3, "t", "d", None, "WARNING", "r")], SCHEMA)
    try:
        alert_sink(spark, bad, store, T)
        raised = False
    except Exception:
        raised = True
    assert raised
    after = alert_sink(spark, good, store, T).collect()
    assert [(r["id"], r["created_at"]) for r in after] == [(1, T)]


def test_profile_change_alerts(spark):
    dp_schema = ("id bigint, datasource string, table_name string, profile_date timestamp, column_name string, "
                 "null_percentage double, distinct_count bigint, duplicate_count bigint, min_value string, "
                 "max_value string, run_id string")
    t0 = dt.datetime(2024, 3, 1)
    rows = [
        # run r1: 100 rows
        (1, "pg", "t", t0, "a", 0.0, 100, 0, None, None, "r1"),
        (2, "pg", "t", t0, "b", 10.0, 5, 95, None, None, "r1"),
        # run r2 (a day later): 40 rows, b's NULL share up 35 points
        (3, "pg", "t", t0 + dt.timedelta(days=1), "a", 0.0, 40, 0, None, None, "r2"),
        (4, "pg", "t", t0 + dt.timedelta(days=1), "b", 45.0, 3, 37, None, None, "r2"),
        (4, "pg", "t", t0 + dt.timedelta(days=1), "b", 45.0, 3, 37, None, None, "r2"),
        # run r3: empty table
        (5, "pg", "t", t0 + dt.timedelta(days=2), "a", None, 0, 0, None, None, "r3"),
        # another table, steady
        (6, "pg", "u", t0, "a", 0.0, 10, 0, None, None, "u1"),
        (7, "pg", "u", t0 + dt.timedelta(days=1), "a", 0.0, 9, 0, None, None, "u2"),
    ]
    out = A.profile_change_alerts(spark.createDataFrame(rows, dp_schema)).collect()
    got = sorted((r["alert_type"], r["run_id"], r["severity"]) for r in out)
    assert got == [("null_spike", "r2", "warning"), ("row_count_drop", "r2", "warning"),
                   ("row_count_drop", "r3", "critical")]
    assert all(r["created_at"] is not None and r["id"] is not None for r in out)
    spike = [r for r in out if r["alert_type"] == "null_spike"][0]
    assert "'b'" in spike["description"] and "35.00" in spike["description"]
