"""Alerts arriving as a stream: notification payloads and the alert history.

``alert_notification_stream`` keeps the seen alert ids in Spark's state store
and writes through the file sink, whose commit log makes every payload appear
once across batches and restarts. The state holds one entry per alert id ever
seen; for long-running streams use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps it on disk. ``start_alert_sink`` keeps the seen ids in the same way, and
appends valid alerts to the alert history and invalid ones to the quarantine. Alerts
without a time get that of their batch, which stays the same when the batch runs again. So
``HistoryStore.append`` finds what a failed attempt, or another job, has stored among the rows of the
batch's own time range, and reads no others. Only an alert without a time that another job has
stored is not recognised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewatch.functions.alerts import alert_is_valid, text_payload
from tablewatch.operators.alerts import with_violations
from tablewatch.store import HistoryStore
from tablewatch.streaming.batches import arriving_files, planned_by_size


def alert_notification_stream(stream: DataFrame) -> DataFrame:
    """Streaming ``(id, payload)``: one payload per valid alert id."""
    valid = stream.where(
        alert_is_valid(F.col("alert_type"), F.col("description"), F.col("run_id"), F.col("severity"))
    )
    return valid.dropDuplicates(["id"]).select("id", text_payload(F.col("description")).alias("payload"))


def start_alert_notifications(spark: SparkSession, source: str, schema: StructType, checkpoint: str,
                              output: str, files_per_batch: int | None = None) -> StreamingQuery:
    stream = arriving_files(spark, source, schema, files_per_batch)
    return (
        alert_notification_stream(stream).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def start_alert_sink(spark: SparkSession, source: str, schema: StructType, checkpoint: str,
                     store: HistoryStore, files_per_batch: int | None = None) -> StreamingQuery:
    """Validate arriving alerts; valid ones go to ``alerts``, the others to ``alert_quarantine``."""
    stream = arriving_files(spark, source, schema, files_per_batch)

    # In a stream, the current time is that of the batch.
    stamped = stream.dropDuplicates(["id"]).withColumn("stamp", F.coalesce("created_at", F.current_timestamp()))

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch has as many partitions as the state. Each would become a file.
        checked = with_violations(batch).repartition(spark.sparkContext.defaultParallelism).persist()
        ok = F.size(F.col("violations")) == 0
        store.append("alerts", checked.where(ok).withColumn("created_at", F.col("stamp")), range_col="created_at")
        store.append("alert_quarantine", checked.where(~ok), range_col="created_at")
        checked.unpersist()

    return (
        stamped.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(planned_by_size(spark, process))
        .trigger(availableNow=True)
        .start()
    )
