"""Run history, retention, catch-up and status reports on small hand-made histories."""

from __future__ import annotations

import datetime as dt
import json

from tablewatch.operators import alerts as A
from tablewatch.operators import catalog as C
from tablewatch.operators import drift as D
from tablewatch.operators import profiling as P
from tablewatch.operators import runs as R
from tablewatch.operators.catchup import daily_profiles
from tablewatch.operators.retention import last_profile_runs, last_snapshots
from tablewatch.operators.status import table_status_report
from tablewatch.plans import jobs
from tablewatch.store import SCHEMAS, HistoryStore


def day(n, hour=2):
    return dt.datetime(2024, 1, n, hour)


def profiles(spark):
    """Table t: runs a, b (equal to a), c two days later and tied with d, one without a time. Table u: run e."""
    rows = [
        (1, "pg", "t", day(1), "x", 0.0, 8, 2, "1", "9", "a"),
        (1, "pg", "t", day(1), "x", 0.0, 8, 2, "1", "9", "a"),  # a stored copy
        (2, "pg", "t", day(1), "y", 100.0, 0, 10, None, None, "a"),
        (3, "pg", "t", day(1, 3), "x", 0.0, 8, 2, "1", "9", "b"),
        (4, "pg", "t", day(1, 3), "y", 100.0, 0, 10, None, None, "b"),
        (5, "pg", "t", day(4), "x", 12.5, 7, 9, "1", "9", "c"),
        (6, "pg", "t", day(4), "x", 50.0, 1, 15, "1", "9", "c"),  # the run holds this column twice
        (7, "pg", "t", day(4), "z", None, 0, 0, None, None, "d"),
        (8, "pg", "t", None, "x", 0.0, 1, 0, "1", "1", "undated"),
        (9, "csv", "u", day(2), "x", 0.0, 3, 0, "1", "3", "e"),
    ]
    return spark.createDataFrame(rows, SCHEMAS["data_profile"])


def snapshots(spark):
    one, two = json.dumps({"x": "LongType()"}), json.dumps({"x": "StringType()", "é": "LongType()"})
    rows = [
        (1, "pg", "t", one, day(1), False, None),
        (2, "pg", "t", two, day(2), False, 99),
        (3, "pg", "t", two, day(2), False, None),
        (3, "pg", "t", two, day(2), False, None),  # a stored copy
        (4, "pg", "t", one, None, False, 1),
        (5, "csv", "v", one, None, False, None),
    ]
    return spark.createDataFrame(rows, SCHEMAS["schema_versions"])


def alerts(spark):
    rows = [
        (1, "null_spike", "x", day(4), "info", "d"),
        (1, "null_spike", "x", day(4), "info", "d"),
        (2, "null_spike", "x", day(4), "critical", "d"),
        (3, "null_spike", "x", day(4), "CRITICAL", "d"),  # not a valid severity
        (4, "null_spike", "x", day(4), None, "e"),
        (5, "null_spike", "x", day(4), "info", "A"),  # run ids are exact text
    ]
    return spark.createDataFrame(rows, "id long, alert_type string, description string, created_at timestamp, severity string, run_id string")


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_latest_run_breaks_ties_by_id(spark):
    found = R.latest_run_profile(profiles(spark))
    assert rows_of(found, "table_name", "run_id", "column_name", "id") == [("t", "d", "z", 7), ("u", "e", "x", 9)]


def test_metric_deltas_use_the_lowest_id_of_a_repeated_column(spark):
    found = R.profile_metric_deltas(profiles(spark))
    changes = ("null_percentage_change", "distinct_count_change", "row_count_change")
    assert rows_of(found, "run_id", "column_name", "previous_run_id", *changes) == [
        ("b", "x", "a", 0.0, 0, 0), ("b", "y", "a", 0.0, 0, 0), ("c", "x", "b", 12.5, -1, 6),
    ]


def test_repeated_and_missed_runs(spark):
    assert rows_of(R.repeated_runs(profiles(spark)), "run_id", "previous_run_id", "gap_seconds") == [("b", "a", 3600)]
    assert rows_of(R.missed_runs(profiles(spark)), "table_name", "missing_date") == [
        ("t", dt.date(2024, 1, 2)), ("t", dt.date(2024, 1, 3)),
    ]


def test_run_summary_counts_copies_once(spark):
    found = R.run_summary(profiles(spark))
    facts = ("run_id", "run_time", "columns", "row_count", "max_null_percentage", "all_null_columns")
    assert rows_of(found, *facts) == [
        ("a", day(1), 2, 10, 100.0, 1), ("b", day(1, 3), 2, 10, 100.0, 1), ("c", day(4), 1, 16, 50.0, 0),
        ("d", day(4), 1, 0, None, 0), ("e", day(2), 1, 3, 0.0, 0), ("undated", None, 1, 1, 0.0, 0),
    ]


def test_column_first_and_last_seen(spark):
    found = R.column_first_last_seen(profiles(spark))
    assert rows_of(found, "table_name", "column_name", "first_seen", "last_seen", "runs") == [
        ("t", "x", day(1), day(4), 4), ("t", "y", day(1), day(1, 3), 2), ("t", "z", day(4), day(4), 1),
        ("u", "x", day(2), day(2), 1),
    ]


def test_report_and_dedupe_keep_one_row(spark):
    assert [r[0] for r in rows_of(P.profile_report(profiles(spark)), "id")] == list(range(1, 10))
    assert [r[0] for r in rows_of(R.profile_history_dedupe(profiles(spark)), "id")] == [1, 2, 3, 4, 5, 7, 8, 9]


def test_schema_check_reads_the_history_once(spark, scratch):
    store = HistoryStore(spark, scratch)
    store.replace("schema_versions", snapshots(spark))
    captured = spark.createDataFrame([(1, "pg", "t", "x", 1, "StringType()", True, day(9))],
                                     "capture_id long, datasource string, table_name string, column_name string, "
                                     "ordinal_position int, data_type string, is_nullable boolean, captured_at timestamp")
    report = jobs.schema_check_job(spark, captured, store)
    assert "parquet" not in report._jdf.queryExecution().executedPlan().toString().lower()
    assert rows_of(report, "capture_id", "removed", "change_detected") == [(1, ["é"], True)]
    assert store.read("schema_versions").where("previous_schema_id = 3").count() == 1


def test_unmonitored_tables_and_orphan_alerts(spark):
    columns = [(i, source, name, "x", 1, "LongType()", True, day(9)) for i, (source, name) in enumerate([("pg", "t"), ("pg", "T"), ("csv", "v")])]
    catalog = spark.createDataFrame(columns, "capture_id long, datasource string, table_name string, column_name string, "
                                             "ordinal_position int, data_type string, is_nullable boolean, captured_at timestamp")
    assert rows_of(C.unmonitored_tables(catalog, snapshots(spark), profiles(spark)), "table_name") == [("T",)]
    assert rows_of(A.orphan_alert_runs(alerts(spark), profiles(spark)), "id") == [(5,)]


def test_snapshot_columns_and_backfill(spark):
    found = rows_of(D.snapshot_columns(snapshots(spark)).where("id = 3"), "column_name")
    assert found == [("x",), ("é",)]
    links = rows_of(jobs.backfilled_schema_versions(snapshots(spark)), "id", "previous_schema_id")
    assert links == [(1, None), (2, 1), (3, 2), (4, 1), (5, None)]


def test_retention_keeps_the_last_runs_and_whatever_has_no_time(spark, scratch):
    kept = last_profile_runs(profiles(spark), 2)
    assert [r[0] for r in rows_of(kept, "id")] == [5, 6, 7, 8, 9]
    assert [r[0] for r in rows_of(last_snapshots(snapshots(spark), 1), "id")] == [3, 4, 5]
    store = HistoryStore(spark, scratch)
    store.replace("data_profile", profiles(spark))
    store.replace("schema_versions", snapshots(spark))
    first = rows_of(jobs.keep_last_runs(store, 2), "history_table", "id")
    assert first == rows_of(jobs.keep_last_runs(store, 2), "history_table", "id")
    assert len(first) == 5 + 4


def test_status_report(spark):
    found = table_status_report(profiles(spark), snapshots(spark), alerts(spark)).orderBy("table_name").collect()
    assert [tuple(r) for r in found] == [
        ("pg", "t", "d", day(4), 0, None, day(2), 2, "critical"),
        ("csv", "u", "e", day(2), 3, 0.0, None, 1, None),
        ("csv", "v", None, None, None, None, None, 0, None),
    ]


def test_daily_profiles_equal_a_profile_of_each_day(spark):
    rows = [(day(2), 5, 0.0, True), (day(2), 5, -0.0, None), (day(4), 1, float("nan"), False), (day(4), None, 2.5, True), (None, 0, 9.0, True)]
    table = spark.createDataFrame(rows, "at timestamp, n int, f double, b boolean")
    daily = daily_profiles(table, "at", dt.date(2024, 1, 1))
    metrics = [c for c in P.PROFILE_COLUMNS if c != "ordinal"]
    for n in range(1, 5):
        until = table.where(table["at"] < dt.datetime(2024, 1, n + 1))
        assert rows_of(daily.where(daily["run_date"] == dt.date(2024, 1, n)), *metrics) == rows_of(P.table_profile(until), *metrics)
    assert daily.count() == 4 * 4
    assert daily_profiles(table.where("at is null"), "at", dt.date(2024, 1, 1)).count() == 0


def test_catch_up_stores_each_day_once(spark, scratch):
    table = spark.createDataFrame([(day(1), 1), (day(3), 1)], "at timestamp, n int")
    store = HistoryStore(spark, scratch)
    for _ in range(2):
        found = jobs.profile_catchup_job(table, "at", dt.date(2024, 1, 1), store, "pg", "t")
    assert found.count() == store.read("data_profile").count() == 3 * 2
    assert R.runs(store.read("data_profile")).count() == 3


def test_repeated_values_add_up_to_the_duplicate_count(spark):
    rows = [(3, 0.0, {"a": 1, "b": 2}, "x"), (1, -0.0, {"b": 2, "a": 1}, "X"), (2, None, None, "x"), (4, None, None, "y")]
    table = spark.createDataFrame(rows, "id long, f double, m map<string,int>, s string")
    found = P.repeated_values(table, "id")
    assert rows_of(found, "column_name", "first_id", "is_null", "occurrences", "duplicates") == [
        ("f", 1, False, 2, 1), ("f", 2, True, 2, 2), ("m", 1, False, 2, 1), ("m", 2, True, 2, 2), ("s", 2, False, 2, 1),
    ]
    assert rows_of(found.where("column_name = 's'"), "value") == [("x",)]
