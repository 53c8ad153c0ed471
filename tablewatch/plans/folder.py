"""Reports and checks over a folder of monitor tables.

Each function takes a Spark session and a folder holding the monitor's
tables as ``<name>.parquet`` (the three history tables ``data_profile``,
``schema_versions`` and ``alert_candidates``, the ``catalog_columns``
captures, and monitored tables such as ``crm_contacts``), and returns a lazy
DataFrame. Reruns give identical results: functions that stamp rows take a
fixed run id and time unless given others.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.operators import alerts as A
from tablewatch.operators import anomalies as AN
from tablewatch.operators import catalog as C
from tablewatch.operators import chains as CH
from tablewatch.operators import drift as D
from tablewatch.operators import keys as K
from tablewatch.operators import profiling as P
from tablewatch.operators import runs as R
from tablewatch.operators import status as S
from tablewatch.operators import values as V
from tablewatch.plans import jobs as J
from tablewatch.scratch import scratch_path
from tablewatch.sources.tables import read_table
from tablewatch.store import HistoryStore

# Run stamp used when a report is run without its own, so that reruns agree.
# Times are UTC-aware: naive datetimes would be read in the driver's local zone.
DEFAULT_RUN_ID = "00000000-0000-4000-8000-000000000001"
DEFAULT_RUN_TIME = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)

PROFILED_TABLE = "crm_contacts"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# -- profiling ---------------------------------------------------------------


def row_count(spark: SparkSession, folder: str,
              tables=("crm_contacts", "contact_feed", "data_profile", "lineitem")) -> DataFrame:
    return P.row_counts([(n, _t(spark, folder, n)) for n in tables])


def null_count(spark: SparkSession, folder: str, table: str = PROFILED_TABLE) -> DataFrame:
    return P.null_counts(_t(spark, folder, table)).select("column_name", "null_count")


def null_percentage(spark: SparkSession, folder: str, table: str = PROFILED_TABLE) -> DataFrame:
    return P.null_percentages(_t(spark, folder, table)).select("column_name", "null_percentage")


def distinct_count(spark: SparkSession, folder: str, table: str = PROFILED_TABLE) -> DataFrame:
    return P.table_profile(_t(spark, folder, table)).select("column_name", "distinct_count")


def duplicate_count(spark: SparkSession, folder: str, table: str = PROFILED_TABLE) -> DataFrame:
    return P.table_profile(_t(spark, folder, table)).select("column_name", "duplicate_count")


def numeric_min_max(spark: SparkSession, folder: str, table: str = PROFILED_TABLE) -> DataFrame:
    return P.numeric_min_max(_t(spark, folder, table)).select("column_name", "min_value", "max_value")


def table_profile(spark: SparkSession, folder: str, table: str = PROFILED_TABLE) -> DataFrame:
    return P.table_profile(_t(spark, folder, table)).select(*P.PROFILE_COLUMNS)


def profile_records(spark: SparkSession, folder: str, table: str = PROFILED_TABLE,
                    datasource: str = "postgresql", table_name: str = "public.crm_contacts",
                    run_id: str = DEFAULT_RUN_ID,
                    run_time=_dt.datetime(2024, 2, 1, tzinfo=_dt.timezone.utc)) -> DataFrame:
    profile = P.table_profile(_t(spark, folder, table))
    return P.profile_records(profile, datasource, table_name, run_id, run_time)


def profile_report(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    return P.profile_report(_t(spark, folder, "data_profile"), run_id)


MULTI_PROFILE_TABLES = ("crm_contacts", "contact_feed", "data_profile", "lineitem", "orders",
                        "events", "documents", "pages", "embeddings")


def multi_table_profile(spark: SparkSession, folder: str, tables=MULTI_PROFILE_TABLES) -> DataFrame:
    return P.multi_table_profile([(n, _t(spark, folder, n)) for n in tables])


def approx_distinct_count(spark: SparkSession, folder: str,
                          tables=("crm_contacts", "lineitem")) -> DataFrame:
    parts = [
        P.approx_distinct_counts(_t(spark, folder, n)).select(
            F.lit(n).alias("table_name"), "column_name", "approx_distinct_count"
        )
        for n in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_table_profile(spark: SparkSession, folder: str, table: str = PROFILED_TABLE) -> DataFrame:
    return P.approx_table_profile(_t(spark, folder, table)).drop("ordinal")


def duplicate_value_report(spark: SparkSession, folder: str, table: str = PROFILED_TABLE,
                           key: str = "contact_id") -> DataFrame:
    """Which values repeat in each column, how often, and where each first occurs."""
    return P.repeated_values(_t(spark, folder, table), key)


def profile_catchup_job(spark: SparkSession, folder: str, table: str = "events", time_col: str = "ts",
                        first_day=_dt.date(2024, 1, 1), store_root: str | None = None) -> DataFrame:
    """Store the daily runs of an append-only table from ``first_day`` on in a new profile history."""
    store = HistoryStore(spark, store_root or scratch_path(spark, "profile-catchup"))
    return J.profile_catchup_job(_t(spark, folder, table), time_col, first_day, store, "postgresql", f"public.{table}")


# -- schema snapshots and drift ------------------------------------------------


def schema_snapshot(spark: SparkSession, folder: str,
                    tables=("crm_contacts", "contact_feed", "lineitem", "embeddings")) -> DataFrame:
    return D.schema_snapshot(spark, [(n, _t(spark, folder, n)) for n in tables])


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return D.latest_snapshot(_t(spark, folder, "schema_versions"))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return D.schema_drift(_t(spark, folder, "schema_versions"))


def added_columns(spark: SparkSession, folder: str) -> DataFrame:
    return D.schema_drift(_t(spark, folder, "schema_versions")).select("id", "added")


def removed_columns(spark: SparkSession, folder: str) -> DataFrame:
    return D.schema_drift(_t(spark, folder, "schema_versions")).select("id", "removed")


def type_changed_columns(spark: SparkSession, folder: str) -> DataFrame:
    return D.schema_drift(_t(spark, folder, "schema_versions")).select("id", "type_changed")


def change_detected(spark: SparkSession, folder: str) -> DataFrame:
    return D.drift_history(_t(spark, folder, "schema_versions")).select("id", D.is_new_schema().alias("change_detected"))


def schema_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    return D.schema_history_replay(_t(spark, folder, "schema_versions"))


def snapshot_columns(spark: SparkSession, folder: str) -> DataFrame:
    return D.snapshot_columns(_t(spark, folder, "schema_versions"))


def drift_column_events(spark: SparkSession, folder: str) -> DataFrame:
    return D.drift_column_events(_t(spark, folder, "schema_versions"))


def schema_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    return D.schema_version_counts(_t(spark, folder, "schema_versions"))


def column_type_history(spark: SparkSession, folder: str) -> DataFrame:
    return D.column_type_history(_t(spark, folder, "schema_versions"))


def schema_drift_since(spark: SparkSession, folder: str,
                       since=_dt.datetime(2024, 7, 1, tzinfo=_dt.timezone.utc)) -> DataFrame:
    return D.schema_drift_since(_t(spark, folder, "schema_versions"), since)


def schema_version_chains(spark: SparkSession, folder: str) -> DataFrame:
    return CH.schema_version_chains(_t(spark, folder, "schema_versions"))


def drift_alerts(spark: SparkSession, folder: str, run_id: str = DEFAULT_RUN_ID,
                 run_time=DEFAULT_RUN_TIME) -> DataFrame:
    drift = D.drift_history(_t(spark, folder, "schema_versions"))
    return A.drift_alerts(drift, run_id, run_time, id_col="id")


# -- profile history -----------------------------------------------------------


def latest_run_profile(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return R.latest_run_profile(_t(spark, folder, "data_profile"), as_of)


def profile_metric_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return R.profile_metric_deltas(_t(spark, folder, "data_profile"))


def column_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return R.column_first_last_seen(_t(spark, folder, "data_profile"))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.run_summary(_t(spark, folder, "data_profile"))


def repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    return R.repeated_runs(_t(spark, folder, "data_profile"))


def missed_runs(spark: SparkSession, folder: str) -> DataFrame:
    return R.missed_runs(_t(spark, folder, "data_profile"))


def profile_change_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL-share spikes and row-count drops between consecutive runs, as alerts (ids left out)."""
    alerts = A.profile_change_alerts(_t(spark, folder, "data_profile"))
    return alerts.select("alert_type", "description", "severity", "run_id", "created_at")


def unmonitored_tables(spark: SparkSession, folder: str) -> DataFrame:
    return C.unmonitored_tables(
        _t(spark, folder, "catalog_columns"),
        _t(spark, folder, "schema_versions"),
        _t(spark, folder, "data_profile"),
    )


def table_status_report(spark: SparkSession, folder: str) -> DataFrame:
    return S.table_status_report(
        _t(spark, folder, "data_profile"),
        _t(spark, folder, "schema_versions"),
        _t(spark, folder, "alert_candidates"),
    )


def distribution_shift(spark: SparkSession, folder: str, table: str = "events", time: str = "ts") -> DataFrame:
    """How far each numeric column's distribution moved between the days of an append-only table."""
    return V.distribution_shift(_t(spark, folder, table), time)


REFERENCE_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "events", "nation", "region", "documents", "labels", "schema_versions")


def table_references(spark: SparkSession, folder: str, tables=REFERENCE_TABLES) -> DataFrame:
    """Foreign keys that nobody declared, found by the columns' values."""
    return V.table_references([(name, _t(spark, folder, name)) for name in tables])


KEYED_TABLES = ("crm_contacts", "customer", "supplier", "part", "orders", "lineitem", "events")


def table_keys(spark: SparkSession, folder: str, tables=KEYED_TABLES) -> DataFrame:
    """Keys that nobody declared: every smallest set of columns that identifies a table's rows."""
    return K.table_keys([(name, _t(spark, folder, name)) for name in tables])


def profile_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Profile metrics far outside what the same column showed over the last 30 runs."""
    return AN.profile_anomalies(_t(spark, folder, "data_profile"))


def csv_typed_load(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Load the contact exports with the types that their values really have; returns what each file held.

    The typed rows and the values that don't fit lie under ``path``, by default a new folder under the
    session's checkpoint folder.
    """
    return J.typed_load(_t(spark, folder, "contact_feed"), "feed_file", path or scratch_path(spark, "typed-load"))


# -- alerts --------------------------------------------------------------------


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    return A.validate_records(_t(spark, folder, "alert_candidates"))


def alert_notifications(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_notifications(_t(spark, folder, "alert_candidates"))


def run_notifications(spark: SparkSession, folder: str) -> DataFrame:
    return A.run_notifications(_t(spark, folder, "alert_candidates"))


def alert_resend_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_resend_dedupe(_t(spark, folder, "alert_candidates"))


def alert_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_daily_counts(_t(spark, folder, "alert_candidates"))


def orphan_alert_runs(spark: SparkSession, folder: str) -> DataFrame:
    return A.orphan_alert_runs(_t(spark, folder, "alert_candidates"), _t(spark, folder, "data_profile"))


def alert_sink(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME,
               store_root: str | None = None) -> DataFrame:
    """Append the valid submitted alerts to a new alert history; returns the history.

    The history lives under ``store_root``, by default a new folder under the
    session's checkpoint folder.
    """
    store = HistoryStore(spark, store_root or scratch_path(spark, "alert-history"))
    valid = A.valid_alerts(_t(spark, folder, "alert_candidates"))
    return J.alert_sink(spark, valid, store, run_time)


def alert_delivery_job(spark: SparkSession, folder: str, run_time=DEFAULT_RUN_TIME,
                       store_root: str | None = None) -> DataFrame:
    """Deliver submitted alerts into a new alert history; returns one payload per valid alert."""
    store = HistoryStore(spark, store_root or scratch_path(spark, "alert-delivery"))
    return J.alert_delivery_job(spark, _t(spark, folder, "alert_candidates"), store, run_time)
