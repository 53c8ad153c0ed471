"""Schema drift over snapshots that arrive as a stream, late ones included.

Each micro-batch stores its new snapshots, then recomputes drift only where
it can have changed: for every table identity in the batch, from the
identity's earliest new snapshot onwards (a late snapshot changes its own
drift and its successor's). The stored predecessor of that earliest snapshot
is read as well, so the first recomputed row is paired correctly. Results
are appended with their batch id; a snapshot's current drift is its row from
the latest batch that recomputed it. Nothing is overwritten: a batch that runs
again appends the same rows again.

Stored snapshots lie in folders by a hash of their identity, and a batch reads
only those of its own tables. Its cost thus follows the history of the tables
that it brings, not that of all tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewatch.operators.drift import IDENTITY, drift_history
from tablewatch.streaming.batches import arriving_files, planned_by_size

#: Folders that the tables' snapshots are spread over. Another number would not find earlier ones.
FOLDERS = 64


def read_snapshots(spark: SparkSession, path: str, schema: StructType, new: DataFrame, batch_id: int) -> DataFrame:
    """The snapshots stored up to a batch, from the folders of the tables in ``new`` alone."""
    touched = [r.folder for r in new.select("folder").distinct().collect()]
    stored = spark.read.schema(StructType([*schema.fields]).add("batch", "long").add("folder", "integer")).parquet(path)
    return stored.where(F.col("folder").isin(touched) & (F.col("batch") <= batch_id)).select(*schema.fieldNames())


def recompute_window(stored: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored snapshots whose drift may change because of ``new``, and the per-identity lower bound.

    Returns ``(rows, bounds)``: ``rows`` are the stored snapshots of the
    affected identities from the predecessor of the earliest new snapshot on;
    ``bounds`` holds that earliest ``(detected_on, id)`` key per identity.
    """
    key = F.struct("detected_on", "id")
    bounds = new.groupBy(*IDENTITY).agg(F.min(key).alias("lo"))
    cand = stored.join(bounds, IDENTITY, "inner")
    before = cand.where(F.struct("detected_on", "id") < F.col("lo")).groupBy(*IDENTITY).agg(
        F.max(key).alias("pk")
    )
    rows = cand.join(before, IDENTITY, "left").where(
        F.struct("detected_on", "id") >= F.coalesce(F.col("pk"), F.col("lo"))
    ).select(*stored.columns)
    return rows, bounds


def start_streaming_drift(spark: SparkSession, source: str, schema: StructType, checkpoint: str,
                          output: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Maintain drift for every snapshot arriving in ``source`` (``schema_versions`` rows)."""
    out = output.rstrip("/")
    stream = arriving_files(spark, source, schema, files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("detected_on").isNotNull()).withColumns({
            "batch": F.lit(batch_id).cast("bigint"), "folder": F.pmod(F.xxhash64(*IDENTITY), F.lit(FOLDERS)).cast("int")})
        # Rebalancing gives each folder few files, and a table with many new snapshots several.
        new.hint("rebalance", "folder").write.mode("append").partitionBy("folder").parquet(f"{out}/snapshots")
        # Copies of a snapshot (same id) may arrive in several batches, or be
        # appended twice when a batch runs again; the drift pass folds them.
        stored = read_snapshots(spark, f"{out}/snapshots", schema, new, batch_id)
        rows, bounds = recompute_window(stored, new)
        drift = drift_history(rows).join(bounds, IDENTITY, "inner").where(
            F.struct("detected_on", "id") >= F.col("lo")
        )
        drift.select(
            "id", *IDENTITY, "previous_id", "added", "removed", "type_changed", "change_detected",
            F.lit(batch_id).cast("bigint").alias("batch"),
        ).write.mode("append").parquet(f"{out}/drift")

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(planned_by_size(spark, process))
        .trigger(availableNow=True)
        .start()
    )


def read_streaming_drift(spark: SparkSession, output: str) -> DataFrame:
    """Current drift of every snapshot: its row from the latest batch that computed it."""
    rows = spark.read.parquet(f"{output.rstrip('/')}/drift")
    cols = [c for c in rows.columns if c != "batch"]
    best = rows.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("batch")).alias("r"))
    return best.select(*[F.col("r." + c).alias(c) for c in cols])
