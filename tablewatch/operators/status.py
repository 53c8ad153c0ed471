"""One line per monitored table: its last run, last schema change and open alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.alerts import severity_of_rank, severity_rank
from tablewatch.operators.alerts import valid_alerts
from tablewatch.operators.drift import drift_history, is_new_schema
from tablewatch.operators.runs import IDENTITY, RUN


def table_status_report(data_profile: DataFrame, schema_versions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Overview of every table that has a stored profile or snapshot.

    A table without a dated run has NULL run columns and no alerts; one without a
    dated snapshot has a NULL ``last_schema_change``. All three histories are reduced to
    one row per run or table before they meet.
    """
    runs = data_profile.groupBy(*RUN).agg(
        F.max("profile_date").alias("last_run_time"),
        F.min("id").alias("first_id"),
        F.max(F.col("distinct_count") + F.col("duplicate_count")).alias("row_count"),
        F.max("null_percentage").alias("max_null_percentage"),
    )
    facts = ["last_run_time", "row_count", "max_null_percentage"]
    # Runs without a time have a NULL order, which max_by passes over.
    order = F.when(F.col("last_run_time").isNotNull(), F.struct("last_run_time", "first_id"))
    last = runs.groupBy(*IDENTITY).agg(F.max_by(F.struct(F.col("run_id").alias("last_run_id"), *facts), order).alias("r"))
    last = last.select(*IDENTITY, "r.*")

    changes = drift_history(schema_versions).where(is_new_schema()).groupBy(*IDENTITY).agg(F.max("detected_on").alias("last_schema_change"))
    raised = valid_alerts(alerts).groupBy(F.col("run_id").alias("last_run_id")).agg(
        F.count(F.lit(1)).alias("alerts"),
        severity_of_rank(F.max(severity_rank(F.col("severity")))).alias("max_severity"),
    )
    known = last.join(schema_versions.select(*IDENTITY).distinct(), IDENTITY, "full")
    return known.join(changes, IDENTITY, "left").join(raised, "last_run_id", "left").select(
        *IDENTITY, "last_run_id", *facts, "last_schema_change",
        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"), "max_severity",
    )
