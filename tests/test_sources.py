"""CSV and JDBC sources, and the jobs that profile them."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from tablewatch.operators.profiling import table_profile
from tablewatch.plans import jobs as J
from tablewatch.store import HistoryStore

CSV_TEXT = 'id,name,score\n1,ann,9.5\n2,,10\n3,"",\n3,ann,9.50\n'


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_csv_job_profiles_each_file(spark, scratch):
    root = os.path.join(scratch, "exports")
    _write(os.path.join(root, "a", "one.csv"), CSV_TEXT)
    _write(os.path.join(root, "b", "two.csv"), "id,name,score\n7,bob,1\n")
    store = HistoryStore(spark, os.path.join(scratch, "store"))
    out = J.csv_profile_job(spark, root, store, str(uuid.uuid4()), dt.datetime(2024, 1, 1))
    rows = {(r["table_name"], r["column_name"]): r for r in out.collect()}
    assert set(t for t, _ in rows) == {"a/one.csv", "b/two.csv"}
    assert rows[("a/one.csv", "name")]["null_percentage"] == 50.0
    assert rows[("b/two.csv", "id")]["distinct_count"] == 1
    assert store.read("data_profile").count() == 6


def test_the_csv_job_returns_stored_rows_without_reading_the_files_again(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("n,s\n1,x\n2,\n")
    (tmp_path / "in" / "b.csv").write_text("n,s\n1,x\n")
    store = HistoryStore(spark, str(tmp_path / "history"))
    found = J.csv_profile_job(spark, str(tmp_path / "in"), store, "run-1", dt.datetime(2024, 1, 1))
    rows = {(r["table_name"], r["column_name"]): (r["null_percentage"], r["distinct_count"], r["data_type"]) for r in found.collect()}
    assert rows == {
        ("a.csv", "n"): (0.0, 2, "StringType()"), ("a.csv", "s"): (50.0, 1, "StringType()"),
        ("b.csv", "n"): (0.0, 1, "StringType()"), ("b.csv", "s"): (0.0, 1, "StringType()"),
    }
    assert not [f for f in found.inputFiles() if f.endswith(".csv")]
