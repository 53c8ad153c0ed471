"""Every folder report equals its reference SQL, on the sample tables and the odd ones."""

from __future__ import annotations

import os

import pytest

from tablewatch.plans import folder
from tablewatch.plans import folder_sql as Q

from .compare import assert_same, duck

CASES = {
    "row_count": Q.ROW_COUNT_SQL,
    "null_count": Q.NULL_COUNT_SQL,
    "null_percentage": Q.NULL_PERCENTAGE_SQL,
    "distinct_count": Q.DISTINCT_COUNT_SQL,
    "duplicate_count": Q.DUPLICATE_COUNT_SQL,
    "numeric_min_max": Q.NUMERIC_MIN_MAX_SQL,
    "table_profile": Q.TABLE_PROFILE_SQL,
    "profile_report": Q.PROFILE_REPORT_SQL,
    "multi_table_profile": Q.MULTI_TABLE_PROFILE_SQL,
    "schema_snapshot": Q.SCHEMA_SNAPSHOT_SQL,
    "latest_snapshot": Q.LATEST_SNAPSHOT_SQL,
    "added_columns": Q.ADDED_COLUMNS_SQL,
    "removed_columns": Q.REMOVED_COLUMNS_SQL,
    "type_changed_columns": Q.TYPE_CHANGED_COLUMNS_SQL,
    "schema_drift": Q.SCHEMA_DRIFT_SQL,
    "change_detected": Q.CHANGE_DETECTED_SQL,
    "snapshot_columns": Q.SNAPSHOT_COLUMNS_SQL,
    "drift_column_events": Q.DRIFT_COLUMN_EVENTS_SQL,
    "schema_version_chains": Q.SCHEMA_VERSION_CHAINS_SQL,
    "schema_version_counts": Q.SCHEMA_VERSION_COUNTS_SQL,
    "column_type_history": Q.COLUMN_TYPE_HISTORY_SQL,
    "schema_drift_since": Q.SCHEMA_DRIFT_SINCE_SQL,
    "schema_history_replay": Q.SCHEMA_HISTORY_REPLAY_SQL,
    "drift_alerts": Q.DRIFT_ALERTS_SQL,
    "latest_run_profile": Q.LATEST_RUN_PROFILE_SQL,
    "profile_metric_deltas": Q.PROFILE_METRIC_DELTAS_SQL,
    "profile_anomalies": Q.PROFILE_ANOMALIES_SQL,
    "column_first_last_seen": Q.COLUMN_FIRST_LAST_SEEN_SQL,
    "run_summary": Q.RUN_SUMMARY_SQL,
    "repeated_runs": Q.REPEATED_RUNS_SQL,
    "missed_runs": Q.MISSED_RUNS_SQL,
    "unmonitored_tables": Q.UNMONITORED_TABLES_SQL,
    "profile_change_alerts": Q.PROFILE_CHANGE_ALERTS_SQL,
    "validate_records": Q.VALIDATE_RECORDS_SQL,
    "alert_notifications": Q.ALERT_NOTIFICATIONS_SQL,
    "run_notifications": Q.RUN_NOTIFICATIONS_SQL,
    "alert_resend_dedupe": Q.ALERT_RESEND_DEDUPE_SQL,
    "alert_daily_counts": Q.ALERT_DAILY_COUNTS_SQL,
    "orphan_alert_runs": Q.ORPHAN_ALERT_RUNS_SQL,
    "csv_typed_load": Q.CSV_TYPED_LOAD_SQL,
    "alert_sink": Q.ALERT_SINK_SQL,
    "alert_delivery_job": Q.ALERT_DELIVERY_JOB_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, tables, name):
    path, con = tables
    result = getattr(folder, name)(spark, path)
    assert_same(result, con, CASES[name], json_cols={"payload"}, number_cols={"min_value", "max_value"})
