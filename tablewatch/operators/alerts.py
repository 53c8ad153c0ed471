"""Alert operators: validation, de-duplication, drift alerts and notification payloads.

Stored alert rows that are exact copies share an ``id`` and count once. An
alert is valid when it meets the alert table's constraints: ``alert_type``,
``description`` and ``run_id`` are set and ``severity`` is NULL or one of the
allowed words, exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.alerts import (
    alert_is_valid,
    alert_violations,
    severity_of_rank,
    severity_rank,
    text_payload,
)
from tablewatch.operators.runs import RUN, profile_metric_deltas, runs_with_previous, utc_date

ALERT_COLUMNS = ["id", "alert_type", "description", "created_at", "severity", "run_id"]


def _validity_args():
    return F.col("alert_type"), F.col("description"), F.col("run_id"), F.col("severity")


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.dropDuplicates(["id"])


def validate_records(alerts: DataFrame) -> DataFrame:
    """``(id, valid, violations)`` for every distinct alert row."""
    v = alert_violations(*_validity_args())
    return distinct_alerts(alerts).select("id", (F.size(v) == 0).alias("valid"), v.alias("violations"))


def with_violations(alerts: DataFrame) -> DataFrame:
    """Alert rows plus their ``violations`` list."""
    return alerts.withColumn("violations", alert_violations(*_validity_args()))


def valid_alerts(alerts: DataFrame) -> DataFrame:
    return distinct_alerts(alerts).where(alert_is_valid(*_validity_args()))


def alert_notifications(alerts: DataFrame) -> DataFrame:
    """One webhook payload per valid alert: ``{"text": description}``."""
    return valid_alerts(alerts).select("id", text_payload(F.col("description")).alias("payload"))


def run_notifications(alerts: DataFrame) -> DataFrame:
    """One message per run summarising its valid alerts."""
    per_run = valid_alerts(alerts).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("alert_count"),
        severity_of_rank(F.max(severity_rank(F.col("severity")))).alias("max_severity"),
    )
    text = F.format_string(
        "Monitor run %s raised %d alert(s); highest severity: %s.",
        F.col("run_id"),
        F.col("alert_count"),
        F.coalesce(F.col("max_severity"), F.lit("none")),
    )
    return per_run.select("run_id", "alert_count", "max_severity", text_payload(text).alias("payload"))


def alert_resend_dedupe(alerts: DataFrame) -> DataFrame:
    """Collapse alerts with equal type, description, severity and run id (NULL equals NULL).

    Keeps the earliest (NULL times last, lowest id on ties) and counts the
    copies. A ``min_by`` aggregate: resends of one alert fold together in
    each task before the shuffle.
    """
    keys = ["alert_type", "description", "severity", "run_id"]
    order = F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("id"))
    g = distinct_alerts(alerts).groupBy(*keys).agg(
        F.min_by(F.struct("id", "created_at"), order).alias("k"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.select(F.col("k.id").alias("id"), *keys, F.col("k.created_at").alias("created_at"), "copies")


def alert_daily_counts(alerts: DataFrame) -> DataFrame:
    """Valid alerts per UTC day, type and severity (NULL severity is its own group)."""
    v = valid_alerts(alerts).where(F.col("created_at").isNotNull())
    return v.groupBy(
        utc_date(F.col("created_at")).alias("alert_date"), "alert_type", "severity"
    ).agg(F.count(F.lit(1)).alias("alerts"))


def orphan_alert_runs(alerts: DataFrame, data_profile: DataFrame) -> DataFrame:
    """Valid alerts whose run id matches no stored profile run, as exact text."""
    known = data_profile.select("run_id").distinct()
    return valid_alerts(alerts).join(known, "run_id", "left_anti").select("id", "run_id", "alert_type")


def drift_alert_id(run_id, datasource, table_name, snapshot_id=None):
    parts = [F.lit("alerts"), run_id, datasource, table_name]
    if snapshot_id is not None:
        parts.append(snapshot_id)
    return F.xxhash64(*parts)


def drift_description():
    """Alert text naming the table and every added, removed and retyped column."""

    def names(c):
        return F.array_join(F.col(c), ", ")

    return F.format_string(
        "Schema drift detected in table '%s' (%s): added [%s]; removed [%s]; type changed [%s]",
        F.col("table_name"),
        F.col("datasource"),
        names("added"),
        names("removed"),
        names("type_changed"),
    )


def drift_alerts(drift: DataFrame, run_id: str, run_time, id_col: str | None = "id") -> DataFrame:
    """One ``schema_change`` warning per drifted row of ``drift``.

    ``drift`` needs datasource, table_name, added, removed, type_changed and
    change_detected. With ``id_col`` the alert carries that id (the snapshot's);
    otherwise a stable id is derived from the run and the table.
    """
    changed = drift.where(F.col("change_detected"))
    rid = F.lit(run_id)
    alert_id = F.col(id_col) if id_col else drift_alert_id(rid, F.col("datasource"), F.col("table_name"))
    return changed.select(
        alert_id.alias("id"),
        F.lit("schema_change").alias("alert_type"),
        drift_description().alias("description"),
        F.lit("warning").alias("severity"),
        rid.alias("run_id"),
        F.lit(run_time).cast("timestamp").alias("created_at"),
    )


# ---------------------------------------------------------------------------
# Alerts from profile changes between consecutive runs
# ---------------------------------------------------------------------------

# Default thresholds: a column's NULL share rising by at least this many
# percentage points, and a table losing at least this share of its rows.
NULL_SPIKE_POINTS = 20.0
ROW_DROP_SHARE = 0.5


def profile_change_alerts(data_profile: DataFrame, null_spike_points: float = NULL_SPIKE_POINTS,
                          row_drop_share: float = ROW_DROP_SHARE) -> DataFrame:
    """``null_spike`` and ``row_count_drop`` alerts from each run against the previous run.

    Runs are ordered as in the run-history queries. A ``null_spike`` is a
    column, present under the same name in both runs, whose NULL share rose by
    at least ``null_spike_points``; a ``row_count_drop`` is a run whose row
    count (the largest distinct + duplicate count of its columns) is at most
    ``1 - row_drop_share`` of the previous run's, from a non-empty previous run
    (``critical`` when the table became empty). Alerts carry the current run's
    id and time and a stable id, so they can go straight to the alert history.
    """
    rows = data_profile.groupBy(*RUN).agg(
        F.max("profile_date").alias("run_time"),
        F.min("id").alias("first_id"),
        F.max(F.col("distinct_count") + F.col("duplicate_count")).alias("row_count"),
    ).where(F.col("run_time").isNotNull())
    paired = runs_with_previous(data_profile, ["row_count"], base=rows).where(F.col("prev__exists"))

    dropped = paired.where(
        (F.col("prev_row_count") > 0)
        & (F.col("row_count") <= F.col("prev_row_count") * F.lit(1.0 - row_drop_share))
    )
    drops = dropped.select(
        F.xxhash64(F.lit("alerts"), F.lit("row_count_drop"), "run_id", "datasource", "table_name").alias("id"),
        F.lit("row_count_drop").alias("alert_type"),
        F.format_string(
            "Row count of table '%s' (%s) fell from %d to %d between runs %s and %s",
            "table_name", "datasource", "prev_row_count", "row_count", "prev_run_id", "run_id",
        ).alias("description"),
        F.when(F.col("row_count") == 0, F.lit("critical")).otherwise(F.lit("warning")).alias("severity"),
        "run_id",
        F.col("run_time").alias("created_at"),
    )

    deltas = profile_metric_deltas(data_profile, paired).where(
        F.col("null_percentage_change") >= F.lit(null_spike_points)
    )
    spikes = deltas.join(paired.select(*RUN, "run_time"), RUN, "inner").select(
        F.xxhash64(F.lit("alerts"), F.lit("null_spike"), "run_id", "datasource", "table_name",
                   "column_name").alias("id"),
        F.lit("null_spike").alias("alert_type"),
        F.format_string(
            "NULL share of column '%s' in table '%s' (%s) rose by %.2f points in run %s",
            "column_name", "table_name", "datasource", "null_percentage_change", "run_id",
        ).alias("description"),
        F.lit("warning").alias("severity"),
        "run_id",
        F.col("run_time").alias("created_at"),
    )
    return drops.unionByName(spikes)
