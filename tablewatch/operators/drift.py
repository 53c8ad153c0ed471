"""Schema snapshots and schema drift over a whole stored history.

A snapshot records a table's top-level column names and type labels. The
history (``schema_versions``) holds one snapshot per monitor run and table
identity ``(datasource, table_name)``. Every operator here handles all
identities and all snapshots in one plan: a snapshot's predecessor is the
previous snapshot of its identity in ``(detected_on, id)`` order, and the first
one is compared with an empty schema, so it shows every column as added.

Stored rows may repeat exactly (same ``id``); they count once. Rows without a
``detected_on`` cannot be placed in time and take no part in drift.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.functions.labels import type_label
from tablewatch.functions.schemas import (
    SCHEMA_TYPE,
    added_columns,
    any_change,
    or_empty,
    parse_schema,
    removed_columns,
    type_changed_columns,
)
from tablewatch.operators.ordering import with_previous

IDENTITY = ["datasource", "table_name"]


# ---------------------------------------------------------------------------
# Snapshots of live tables
# ---------------------------------------------------------------------------


def schema_snapshot(spark: SparkSession, tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """One row per table: ``(table_name, detected_schema)`` from the schema alone.

    No rows are read: the map is built from each DataFrame's schema as
    literals, so the plan is a one-row local relation.
    """
    rows = [
        F.struct(F.lit(name).alias("table_name"), schema_map(df).alias("detected_schema"))
        for name, df in tables
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def schema_map(df: DataFrame) -> Column:
    """A literal map from each top-level column name of ``df`` to its type label."""
    entries = []
    for f in df.schema.fields:
        entries += [F.lit(f.name), F.lit(type_label(f.dataType))]
    return (F.create_map(*entries) if entries else F.create_map()).cast(SCHEMA_TYPE)


# ---------------------------------------------------------------------------
# The stored history
# ---------------------------------------------------------------------------


def stored_snapshots(schema_versions: DataFrame, dated_only: bool = True) -> DataFrame:
    """Distinct stored snapshots with ``schema`` parsed into a map.

    Rows equal in ``id`` are copies, so de-duplicating on ``id`` alone is enough
    and far cheaper than comparing whole rows.
    """
    snaps = schema_versions.dropDuplicates(["id"])
    if dated_only:
        snaps = snaps.where(F.col("detected_on").isNotNull())
    return snaps.withColumn("schema", parse_schema(F.col("detected_schema")))


def latest_snapshot(schema_versions: DataFrame, as_of=None) -> DataFrame:
    """Most recent snapshot of every identity: greatest ``detected_on``, highest ``id`` on ties.

    An aggregate with ``max_by`` rather than a ranking window: each task keeps
    one candidate per identity before the shuffle, so a hot identity costs no
    more than any other. Only the winners' JSON is parsed.
    """
    rows = schema_versions.where(F.col("detected_on").isNotNull())
    if as_of is not None:
        rows = rows.where(F.col("detected_on") <= F.lit(as_of).cast("timestamp"))
    best = rows.groupBy(*IDENTITY).agg(
        F.max_by(
            F.struct("id", "detected_on", "detected_schema"),
            F.struct("detected_on", "id"),
        ).alias("s")
    )
    return best.select(
        *IDENTITY,
        F.col("s.id").alias("id"),
        F.col("s.detected_on").alias("detected_on"),
        parse_schema(F.col("s.detected_schema")).alias("detected_schema"),
    )


def snapshot_columns(schema_versions: DataFrame) -> DataFrame:
    """One row per stored snapshot and column: name and label as stored (unescaped)."""
    snaps = stored_snapshots(schema_versions, dated_only=False)
    return snaps.select(
        "id",
        *IDENTITY,
        "detected_on",
        F.explode(F.col("schema")).alias("column_name", "data_type"),
    )


def drift_columns(current: Column, previous: Column) -> list[Column]:
    prev = or_empty(previous)
    added = added_columns(current, prev)
    removed = removed_columns(current, prev)
    changed = type_changed_columns(current, prev)
    return [
        added.alias("added"),
        removed.alias("removed"),
        changed.alias("type_changed"),
    ]


def _paired_snapshots(rows: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """Dated rows paired with their predecessor in ``(detected_on, id)`` order within ``keys``."""
    return with_previous(rows, keys, "detected_on", "id", ["id", *carry])


def _dated_snapshots(schema_versions: DataFrame) -> DataFrame:
    """Dated snapshots once each, with ``schema`` parsed.

    Copies share an ``id``; ``dropDuplicates`` folds them in each task before
    the shuffle, so even a snapshot stored a million times costs one row per
    task, and the range slices of the pairing step never meet a hot copy group.
    """
    snaps = schema_versions.where(F.col("detected_on").isNotNull()).dropDuplicates(["id"])
    return snaps.select("id", *IDENTITY, "detected_on", parse_schema(F.col("detected_schema")).alias("schema"))


def is_new_schema() -> Column:
    """Whether a row of the drift history changed its table's schema; a first snapshot does, even without columns."""
    return F.col("change_detected") | F.col("previous_id").isNull()


def drift_history(schema_versions: DataFrame) -> DataFrame:
    """Every dated snapshot paired with its predecessor, with the three drift lists.

    Columns: id, datasource, table_name, detected_on, schema, previous_id,
    previous_schema, added, removed, type_changed, change_detected.
    """
    paired = _paired_snapshots(_dated_snapshots(schema_versions), IDENTITY, ["schema"])
    out = paired.select(
        "id",
        *IDENTITY,
        "detected_on",
        "schema",
        F.col("prev_id").alias("previous_id"),
        F.col("prev_schema").alias("previous_schema"),
        *drift_columns(F.col("schema"), F.col("prev_schema")),
    )
    return out.withColumn("change_detected", any_change(F.col("added"), F.col("removed"), F.col("type_changed")))


def schema_drift(schema_versions: DataFrame) -> DataFrame:
    """``(id, datasource, table_name, previous_id, added, removed, type_changed)``."""
    return drift_history(schema_versions).select(
        "id", *IDENTITY, "previous_id", "added", "removed", "type_changed"
    )


def schema_history_replay(schema_versions: DataFrame) -> DataFrame:
    """Drift recomputed for the whole history, with the change flag."""
    return drift_history(schema_versions).select(
        "id", *IDENTITY, "previous_id", "added", "removed", "type_changed", "change_detected"
    )


def drift_column_events(schema_versions: DataFrame) -> DataFrame:
    """One row per column-level change: added, removed or type_changed, with old and new labels."""
    d = drift_history(schema_versions)
    prev = or_empty(F.col("previous_schema"))
    cur = F.col("schema")

    def events(names: str, change: str, old: bool, new: bool) -> Column:
        return F.transform(
            F.col(names),
            lambda k: F.struct(
                k.alias("column_name"),
                F.lit(change).alias("change"),
                (F.element_at(prev, k) if old else F.lit(None).cast("string")).alias("old_type"),
                (F.element_at(cur, k) if new else F.lit(None).cast("string")).alias("new_type"),
            ),
        )

    all_events = F.concat(
        events("added", "added", False, True),
        events("removed", "removed", True, False),
        events("type_changed", "type_changed", True, True),
    )
    return d.select("id", *IDENTITY, "detected_on", F.inline(all_events))


def schema_version_counts(schema_versions: DataFrame) -> DataFrame:
    """Per identity: snapshots stored, how many changed the schema (a first one always does), first and last time."""
    d = drift_history(schema_versions)
    return d.groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(is_new_schema()).alias("changes"),
        F.min("detected_on").alias("first_detected"),
        F.max("detected_on").alias("last_detected"),
    )


def column_type_history(schema_versions: DataFrame) -> DataFrame:
    """Per identity and column: its labels in snapshot order, runs of equal labels merged.

    Only the snapshots that contain the column count. The label sequence is
    built from change points only, so its length is the number of type changes
    plus one, however long the history is.
    """
    snaps = _dated_snapshots(schema_versions)
    cols = snaps.select(
        "id", *IDENTITY, "detected_on", F.explode("schema").alias("column_name", "label")
    )
    keys = [*IDENTITY, "column_name"]
    paired = _paired_snapshots(cols, keys, ["label"])
    is_change = ~F.col("prev__exists") | ~F.col("prev_label").eqNullSafe(F.col("label"))
    changes = F.collect_list(F.when(is_change, F.struct("detected_on", "id", "label")))
    return paired.groupBy(*keys).agg(
        F.transform(F.array_sort(changes), lambda s: s["label"]).alias("type_sequence"),
        F.min("detected_on").alias("first_seen"),
        F.max("detected_on").alias("last_seen"),
    )


def schema_drift_since(schema_versions: DataFrame, since) -> DataFrame:
    """Per identity: drift between the schema in force at ``since`` and the current one.

    The baseline is the last snapshot at or before ``since`` (empty if none);
    the current schema is the last snapshot overall. Changes reverted in
    between do not show. Two ``max_by`` aggregates, no window.
    """
    since_ts = F.lit(since if not isinstance(since, str) else _dt.datetime.fromisoformat(since)).cast("timestamp")
    # max_by over a total order: stored copies cannot change the result.
    snaps = schema_versions.where(F.col("detected_on").isNotNull())
    key = F.struct("detected_on", "id")
    per = snaps.groupBy(*IDENTITY).agg(
        F.max_by("detected_schema", key).alias("current_json"),
        F.max_by("detected_schema", F.when(F.col("detected_on") <= since_ts, key)).alias("baseline_json"),
    )
    cur = parse_schema(F.col("current_json"))
    base = parse_schema(F.col("baseline_json"))
    out = per.select(*IDENTITY, *drift_columns(cur, base))
    return out.withColumn("changed", any_change(F.col("added"), F.col("removed"), F.col("type_changed")))
