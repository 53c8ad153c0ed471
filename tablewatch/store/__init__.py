"""History tables of the monitor and the store that keeps them.

Three history tables are only ever appended to: ``data_profile`` (one row per
run and column), ``schema_versions`` (one snapshot per run and table) and
``alerts``. Invalid alerts go to ``alert_quarantine``.

The store keeps each table as Parquet under one root folder (local, HDFS or
an object store; any Hadoop path). Appends are idempotent: rows carry stable
ids, and ids already stored are skipped, so a retried or replayed run appends
nothing twice. Required fields are checked inside the write job itself, so a
bad batch fails before its commit and leaves no files behind.

A rewrite (de-duplication, backfill) goes to a new *generation* folder, and a
one-line entry in the table's generation log makes it current. Readers always
read one complete generation; no folder is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    ArrayType,
)
from pyspark.errors import AnalysisException

DATA_PROFILE = StructType(
    [
        StructField("id", LongType()),
        StructField("datasource", StringType()),
        StructField("table_name", StringType()),
        StructField("profile_date", TimestampType()),
        StructField("column_name", StringType()),
        StructField("null_percentage", DoubleType()),
        StructField("distinct_count", LongType()),
        StructField("duplicate_count", LongType()),
        StructField("min_value", StringType()),
        StructField("max_value", StringType()),
        StructField("run_id", StringType()),
    ]
)

SCHEMA_VERSIONS = StructType(
    [
        StructField("id", LongType()),
        StructField("datasource", StringType()),
        StructField("table_name", StringType()),
        StructField("detected_schema", StringType()),
        StructField("detected_on", TimestampType()),
        StructField("change_detected", BooleanType()),
        StructField("previous_schema_id", LongType()),
    ]
)

ALERTS = StructType(
    [
        StructField("id", LongType()),
        StructField("alert_type", StringType()),
        StructField("description", StringType()),
        StructField("created_at", TimestampType()),
        StructField("severity", StringType()),
        StructField("run_id", StringType()),
    ]
)

ALERT_QUARANTINE = StructType(
    ALERTS.fields + [StructField("violations", ArrayType(StringType()))]
)

SCHEMAS = {
    "data_profile": DATA_PROFILE,
    "schema_versions": SCHEMA_VERSIONS,
    "alerts": ALERTS,
    "alert_quarantine": ALERT_QUARANTINE,
}

# Fields each table requires, from its NOT NULL constraints.
REQUIRED = {
    "data_profile": ["id", "datasource", "table_name", "column_name", "run_id"],
    "schema_versions": ["id", "datasource", "table_name", "detected_schema"],
    "alerts": ["id", "alert_type", "description", "run_id"],
    "alert_quarantine": ["id"],
}

_GENERATION_LOG = "_generations"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame of the given schema, planned on the JVM side."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform(name: str, df: DataFrame) -> DataFrame:
    """Select a history table's columns in order and types, failing the job on a NULL required field.

    The check is part of the write job itself: a bad row fails its task, the
    job aborts before its commit, and nothing of the batch is written.
    """
    schema = SCHEMAS[name]
    required = REQUIRED[name]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    message = F.lit(f"{name}: row with a NULL in a required field ({', '.join(required)})")
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name == "id":
            c = F.when(~missing, c).otherwise(F.raise_error(message))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _within_batch_range(batch: DataFrame, stored: DataFrame, column: str) -> Column:
    """``column`` of ``stored`` within the batch's min and max of it, or NULL.

    The bounds come back to the driver as two values; timestamps travel as
    microseconds since the epoch, so no local-time conversion can shift them.
    """
    timestamp = isinstance(batch.schema[column].dataType, TimestampType)
    value = F.unix_micros(batch[column]) if timestamp else batch[column]
    lo, hi = batch.agg(F.min(value), F.max(value)).first()
    target = stored[column]
    if lo is None:
        return target.isNull()
    as_value = (lambda v: F.timestamp_micros(F.lit(v))) if timestamp else F.lit
    return target.between(as_value(lo), as_value(hi)) | target.isNull()


@contextmanager
def new_rows(batch: DataFrame, stored: DataFrame, range_col: str | None = None):
    """The rows of ``batch`` whose ids are not in ``stored``.

    A batch is small next to the history it joins. It is kept in memory (and
    on disk if needed) for the duration of the write, and the stored ids are
    first reduced to those that occur in the batch with a semi-join whose
    build side is the batch: Spark can broadcast the batch's ids instead of
    shuffling every stored id. The batch is computed once.

    ``range_col`` names a column that a stored row shares with the batch row
    of the same id. The stored rows are then narrowed to the batch's own range
    of that column, a filter Parquet answers from file and row-group
    statistics, so appends skip history files written for other times.
    """
    kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if range_col is not None:
            stored = stored.where(_within_batch_range(kept, stored, range_col))
        seen = stored.select("id").join(kept.select("id"), "id", "left_semi")
        yield kept.join(seen, "id", "left_anti")
    finally:
        kept.unpersist()


class Generations:
    """Versions of one table, each in its own folder under ``<path>``.

    A one-line JSON entry per finished version, appended to
    ``<path>/_generations``, names its folder; the highest generation is
    current. Every version is written to a folder of its own with a fresh
    name, so nothing is ever overwritten or deleted: readers of the current
    version are never disturbed, and a crash before the log entry leaves the
    previous version current and an unused folder behind.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _load(self) -> tuple[int, str] | None:
        """The version in force now: another process may have written a newer one."""
        try:
            log = self.spark.read.schema("generation long, folder string").json(f"{self.path}/{_GENERATION_LOG}")
            row = log.agg(F.max("generation"), F.max_by("folder", "generation")).first()
        except AnalysisException:
            return None
        return None if row is None or row[0] is None else (row[0], row[1])

    def current(self) -> int | None:
        loaded = self._load()
        return None if loaded is None else loaded[0]

    def current_folder(self) -> str | None:
        loaded = self._load()
        return None if loaded is None else f"{self.path}/{loaded[1]}"

    def start(self) -> tuple[int, str]:
        """Number and a fresh, unused folder for the next version."""
        g = self.current()
        nxt = 0 if g is None else g + 1
        return nxt, f"generation={nxt}-{uuid.uuid4().hex[:12]}"

    def folder_path(self, folder: str) -> str:
        return f"{self.path}/{folder}"

    def commit(self, generation: int, folder: str) -> None:
        entry = self.spark.range(1).select(
            F.lit(generation).cast("long").alias("generation"), F.lit(folder).alias("folder")
        )
        entry.coalesce(1).write.mode("append").json(f"{self.path}/{_GENERATION_LOG}")


class HistoryStore:
    """The monitor's history tables under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, Generations] = {}

    # -- layout ---------------------------------------------------------

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> Generations:
        if name not in self._tables:
            self._tables[name] = Generations(self.spark, self.table_path(name))
        return self._tables[name]

    def generation(self, name: str) -> int | None:
        """Current generation of a table, or None when the table does not exist yet."""
        return self._versions(name).current()

    # -- reads ----------------------------------------------------------

    def exists(self, name: str) -> bool:
        return self.generation(name) is not None

    def read(self, name: str) -> DataFrame:
        """The table's current rows; an empty, typed DataFrame if it was never written."""
        folder = self._versions(name).current_folder()
        if folder is None:
            return empty_frame(self.spark, SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(folder)

    # -- writes ---------------------------------------------------------

    def create_if_missing(self, name: str) -> None:
        if not self.exists(name):
            versions = self._versions(name)
            g, folder = versions.start()
            empty_frame(self.spark, SCHEMAS[name]).write.parquet(versions.folder_path(folder))
            versions.commit(g, folder)

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        return conform(name, df)

    def append(self, name: str, rows: DataFrame, scope: Column | None = None,
               range_col: str | None = None) -> None:
        """Append rows whose ids are not stored yet, in one write job.

        ``scope`` optionally narrows the stored rows that can share ids with
        the batch (e.g. ``run_id == X``); it is pushed into the Parquet scan so
        a replay check reads only that run's rows instead of every stored id.
        ``range_col`` does the same from the batch's own data: a column whose
        value a stored row always shares with the batch row of the same id
        (e.g. the capture time a snapshot id is derived with). A batch whose
        ``range_col`` is NULL is checked against the stored NULLs only.

        The rows go to the version in force when the append starts, so appends must
        pause while another process replaces the table.
        """
        self.create_if_missing(name)
        folder = self._versions(name).current_folder()
        stored = self.spark.read.schema(SCHEMAS[name]).parquet(folder)
        if scope is not None:
            stored = stored.where(scope)
        with new_rows(self.conform(name, rows), stored, range_col) as new:
            new.write.mode("append").parquet(folder)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Make ``rows`` the table's content: written to a new generation, then made current."""
        versions = self._versions(name)
        g, folder = versions.start()
        self.conform(name, rows).write.parquet(versions.folder_path(folder))
        versions.commit(g, folder)
