"""Batch jobs around the history tables.

Each job reads its inputs once, runs the operators and appends (or, for
maintenance jobs, rewrites) history tables through a ``HistoryStore``. All
appended rows have stable ids, so rerunning a job appends nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.functions.alerts import alert_is_valid, text_payload
from tablewatch.functions.schemas import any_change, parse_schema, schema_json
from tablewatch.operators.alerts import distinct_alerts, with_violations
from tablewatch.operators.catalog import capture_schemas
from tablewatch.operators.catchup import daily_profiles
from tablewatch.operators.drift import drift_column_events, drift_columns
from tablewatch.operators.ordering import with_previous
from tablewatch.operators.profiling import grouped_profile, profile_records, table_profile
from tablewatch.operators.retention import last_profile_runs, last_snapshots
from tablewatch.operators.runs import profile_history_dedupe, utc_date
from tablewatch.operators.typed import detected_types, file_report, misfits, typed_rows, value_fits
from tablewatch.plans.monitor import MonitoredTable, RunResult, first_time, monitor_run, stored_run
from tablewatch.scratch import checkpoint_root
from tablewatch.sources.csv import read_csv, with_source_file
from tablewatch.sources.jdbc import JdbcSettings, read_jdbc
from tablewatch.store import Generations, HistoryStore

IDENTITY = ["datasource", "table_name"]


# ---------------------------------------------------------------------------
# Profiling jobs
# ---------------------------------------------------------------------------


def csv_profile_job(spark: SparkSession, root: str, store: HistoryStore, run_id: str, run_time,
                    datasource: str = "csv") -> DataFrame:
    """Profile every CSV file under ``root`` as its own table and append the profiles.

    All files are read in one scan; each row carries its file's path relative
    to ``root``, which becomes the table name, and one grouped profile covers
    every file. Fields are text, so min and max are always NULL. Returns the
    rows stored for the run.
    """
    rows = with_source_file(read_csv(spark, root), root, "__file")
    profile = grouped_profile(rows, ["__file"])
    records = profile_records(profile, datasource, F.col("__file"), run_id, run_time)
    store.append("data_profile", records, scope=F.col("run_id") == F.lit(run_id))
    stored = store.read("data_profile").where(
        (F.col("run_id") == F.lit(run_id)) & (F.col("datasource") == F.lit(datasource))
    )
    # Every field was read as text, so the files need no second look for the types.
    return stored.select(
        "datasource", "table_name", "column_name", "null_percentage", "distinct_count",
        "duplicate_count", "min_value", "max_value", F.lit("StringType()").alias("data_type"),
    )


def typed_load(exports: DataFrame, file: str, path: str) -> DataFrame:
    """Load text exports as one typed table and set aside the values that don't fit their column.

    ``file`` is the column that names each row's file. Every load is a new version under ``path``: its folder
    has ``rows``, the typed table with NULL for misfits, and ``misfits``, one row for each of these with its
    file, column and original text. A load that fails leaves the version before it current. Returns one row per file and column.
    """
    spark = exports.sparkSession
    checkpoint_root(spark)
    fits = value_fits(exports, file).checkpoint()
    types = detected_types(fits, [c for c in exports.columns if c != file])
    versions = Generations(spark, path)
    number, folder = versions.start()
    typed_rows(exports, types).write.parquet(f"{versions.folder_path(folder)}/rows")
    misfits(exports, types, file).write.parquet(f"{versions.folder_path(folder)}/misfits")
    versions.commit(number, folder)
    return file_report(fits, types, file)


def jdbc_profile_job(spark: SparkSession, settings: JdbcSettings, table: str, store: HistoryStore,
                     run_id: str, run_time, datasource: str = "postgresql",
                     partition_column: str | None = None, lower_bound: int | None = None,
                     upper_bound: int | None = None, num_partitions: int | None = None,
                     table_name: str | None = None, column_types: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC (validated, parallel), profile it and append the profile.

    The profile is stored under ``(datasource, table_name)``; ``table_name``
    defaults to ``table``.
    """
    settings.validate(table)
    df = read_jdbc(spark, settings, table, partition_column, lower_bound, upper_bound, num_partitions,
                   column_types=column_types)
    profile = table_profile(df)
    records = profile_records(profile, datasource, table_name or table, run_id, run_time)
    store.append("data_profile", records, scope=F.col("run_id") == F.lit(run_id))
    stored = store.read("data_profile").where(F.col("run_id") == F.lit(run_id))
    return stored.join(profile.select("column_name", "data_type"), "column_name").select(
        "datasource", "table_name", "column_name", "null_percentage", "distinct_count",
        "duplicate_count", "min_value", "max_value", "data_type",
    )


def database_monitor_run(spark: SparkSession, settings: JdbcSettings, table: str, store: HistoryStore, run_id: str, run_time,
                         datasource: str, table_name: str, partition_column: str, num_partitions: int = 8,
                         column_types: dict[str, str] | None = None) -> RunResult:
    """One monitor run over a table that lies in the same database as the histories.

    The table is read in parallel ranges of ``partition_column``, whose bounds the database tells; rows with a
    NULL there are read too. With an :class:`AssignedIdStore` the database numbers the stored rows. A
    connection error stops the run, which can then be repeated under its run id. A run whose snapshot is stored
    is complete: repeated, it adds nothing, even if the table has changed since.
    """
    before = first_time(store, run_id)
    if before is not None:
        stored = stored_run(store, run_id, before, [(datasource, table_name)])
        if not stored.snapshots.isEmpty():
            return stored
    frame = read_jdbc(spark, settings, table, partition_column, num_partitions=num_partitions, column_types=column_types)
    return monitor_run(spark, [MonitoredTable(datasource, table_name, frame)], store, run_id, run_time)


def profiles_with_changes(store: HistoryStore) -> DataFrame:
    """The stored profile rows with ``change``: what happened to the column since the table's previous snapshot.

    It is 'added', 'type_changed' or NULL. A run's rows and its snapshot share the table and the time.
    """
    key = [*IDENTITY, "column_name", "profile_date"]
    events = drift_column_events(store.read("schema_versions")).select(*IDENTITY, "column_name", F.col("detected_on").alias("profile_date"), "change")
    return store.read("data_profile").join(events, key, "left")


def catchup_run_id(datasource: str, table_name: str, day: Column) -> Column:
    """The same UUID each time for one table and day."""
    digest = F.md5(F.to_json(F.array(F.lit(datasource), F.lit(table_name), day.cast("string"))))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def profile_catchup_job(df: DataFrame, time_col: str, first_day, store: HistoryStore,
                        datasource: str, table_name: str) -> DataFrame:
    """Store the daily runs that an append-only table missed, each as of the end of its day.

    A day's run is stored under the midnight that ends it. Days already stored are
    left as they are. Returns the stored rows of these runs with their ``run_date``.
    """
    daily = daily_profiles(df, time_col, first_day)
    day = F.col("run_date")
    midnight = F.timestamp_micros((F.unix_date(day).cast("bigint") + 1) * F.lit(86_400_000_000))
    records = profile_records(daily, datasource, table_name, catchup_run_id(datasource, table_name, day), midnight)
    own = (F.col("datasource") == F.lit(datasource)) & (F.col("table_name") == F.lit(table_name))
    store.append("data_profile", records, scope=own)
    stored = store.read("data_profile").where(own).withColumn("run_date", F.date_sub(utc_date(F.col("profile_date")), 1))
    return stored.where(F.col("run_id") == catchup_run_id(datasource, table_name, day)).select(
        "run_date", "column_name", "null_percentage", "distinct_count", "duplicate_count", "min_value", "max_value"
    )


# ---------------------------------------------------------------------------
# Schema check against catalog captures
# ---------------------------------------------------------------------------


def capture_snapshot_id(capture_id):
    """Stable id of the snapshot stored for a catalog capture."""
    return F.xxhash64(F.lit("schema_versions"), F.lit("capture"), capture_id)


def capture_drift(catalog_columns: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Drift of each catalog capture against its baseline.

    The baseline is the latest earlier state of the identity: a stored
    snapshot no later than the capture, or an earlier capture, whichever is
    later; at equal times a capture follows a stored snapshot. Stored and
    captured states are merged into one timeline per identity and each capture
    is paired with its predecessor there. Stored snapshots that are the
    captures' own (same id) are never a baseline.
    """
    caps = capture_schemas(catalog_columns).withColumn("new_id", capture_snapshot_id(F.col("capture_id")))
    stored = (
        schema_versions.dropDuplicates(["id"])
        .where(F.col("detected_on").isNotNull())
        .join(caps.select(F.col("new_id").alias("id")), "id", "left_anti")
        .join(caps.select(*IDENTITY).distinct(), IDENTITY, "left_semi")
    )
    timeline = stored.select(
        *IDENTITY,
        F.col("detected_on").alias("t"),
        F.struct(F.lit(0).alias("kind"), F.col("id").alias("key")).alias("tie"),
        F.col("id").alias("ref_id"),
        F.lit(None).cast("bigint").alias("capture_id"),
        parse_schema(F.col("detected_schema")).alias("schema"),
    ).unionByName(
        caps.select(
            *IDENTITY,
            F.col("captured_at").alias("t"),
            F.struct(F.lit(1).alias("kind"), F.col("capture_id").alias("key")).alias("tie"),
            F.col("new_id").alias("ref_id"),
            F.col("capture_id"),
            F.col("schema"),
        )
    )
    paired = with_previous(timeline, IDENTITY, "t", "tie", ["ref_id", "schema"])
    out = paired.where(F.col("capture_id").isNotNull()).select(
        "capture_id",
        *IDENTITY,
        F.col("t").alias("captured_at"),
        F.col("ref_id").alias("id"),
        "schema",
        F.col("prev_ref_id").alias("previous_schema_id"),
        *drift_columns(F.col("schema"), F.col("prev_schema")),
    )
    return out.withColumn("change_detected", any_change(F.col("added"), F.col("removed"), F.col("type_changed")))


def schema_check_job(spark: SparkSession, catalog_columns: DataFrame, store: HistoryStore) -> DataFrame:
    """Compare every capture with its baseline, append one snapshot per capture, report the drift."""
    checkpoint_root(spark)
    # One row per capture: the append and the report share it, so the history is read once.
    drift = capture_drift(catalog_columns, store.read("schema_versions")).checkpoint()
    snapshots = drift.select(
        "id",
        *IDENTITY,
        schema_json(F.col("schema")).alias("detected_schema"),
        F.col("captured_at").alias("detected_on"),
        "change_detected",
        "previous_schema_id",
    )
    # A capture's snapshot id is derived from the capture, and its detected_on
    # is the capture time, so stored copies of the batch's ids lie within the
    # batch's capture times: the replay check skips older history files.
    store.append("schema_versions", snapshots, range_col="detected_on")
    return drift.select("capture_id", *IDENTITY, "added", "removed", "type_changed", "change_detected")


# ---------------------------------------------------------------------------
# Alert delivery
# ---------------------------------------------------------------------------


def alert_delivery_job(spark: SparkSession, candidates: DataFrame, store: HistoryStore, run_time) -> DataFrame:
    """Validate submitted alerts, store valid ones, quarantine the rest, build payloads.

    Each alert lands in exactly one of ``alerts`` and ``alert_quarantine``;
    NULL ``created_at`` is stamped with the run time. Returns ``(id, payload)``
    for every valid alert.
    """
    checked = with_violations(distinct_alerts(candidates))
    ok = F.size(F.col("violations")) == 0
    stamp = F.coalesce(F.col("created_at"), F.lit(run_time).cast("timestamp"))
    valid = checked.where(ok).withColumn("created_at", stamp)
    invalid = checked.where(~ok)
    store.append("alerts", valid)
    store.append("alert_quarantine", invalid)
    delivered = store.read("alerts").join(valid.select("id"), "id", "left_semi")
    return delivered.select("id", text_payload(F.col("description")).alias("payload"))


def alert_sink(spark: SparkSession, alerts: DataFrame, store: HistoryStore, run_time) -> DataFrame:
    """Append a batch of alerts to the alert history; the whole batch must be valid.

    A batch holding any invalid alert fails inside the write job, so nothing
    is written. Returns the alert history after the append.
    """
    batch = distinct_alerts(alerts)
    valid = alert_is_valid(F.col("alert_type"), F.col("description"), F.col("run_id"), F.col("severity"))
    checked = batch.withColumn(
        "id", F.when(valid, F.col("id")).otherwise(F.raise_error(F.lit("alert batch holds an invalid alert")))
    ).withColumn("created_at", F.coalesce(F.col("created_at"), F.lit(run_time).cast("timestamp")))
    store.append("alerts", checked)
    return store.read("alerts")


# ---------------------------------------------------------------------------
# History maintenance
# ---------------------------------------------------------------------------


def backfilled_schema_versions(schema_versions: DataFrame) -> DataFrame:
    """The history with ``previous_schema_id`` set to each dated snapshot's true predecessor."""
    rows = schema_versions.dropDuplicates(["id"])
    dated = rows.where(F.col("detected_on").isNotNull())
    undated = rows.where(F.col("detected_on").isNull())
    paired = with_previous(dated, IDENTITY, "detected_on", "id", ["id"])
    fixed = paired.select(*[F.col("prev_id").alias(c) if c == "previous_schema_id" else F.col(c)
                            for c in schema_versions.columns])
    return fixed.unionByName(undated.select(*schema_versions.columns))


def schema_history_backfill(store: HistoryStore) -> DataFrame:
    """Rewrite ``schema_versions`` with true predecessor links; returns the table after the merge."""
    store.replace("schema_versions", backfilled_schema_versions(store.read("schema_versions")))
    return store.read("schema_versions")


def dedupe_profile_history(store: HistoryStore) -> DataFrame:
    """Rewrite ``data_profile`` keeping one row per (run_id, column_name); returns the new table."""
    store.replace("data_profile", profile_history_dedupe(store.read("data_profile")))
    return store.read("data_profile")


def keep_last_runs(store: HistoryStore, keep: int = 7) -> DataFrame:
    """Rewrite ``data_profile`` and ``schema_versions`` with each table's last ``keep`` runs only.

    Returns ``(history_table, id, datasource, table_name)`` of what is left. Until a
    rewrite is complete, readers see the old rows.
    """
    left = []
    for name, last in (("data_profile", last_profile_runs), ("schema_versions", last_snapshots)):
        store.replace(name, last(store.read(name), keep))
        left.append(store.read(name).select(F.lit(name).alias("history_table"), "id", *IDENTITY))
    return left[0].unionByName(left[1])
