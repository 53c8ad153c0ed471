"""Profile each micro-batch of a streamed table as its own monitor run.

Every micro-batch becomes one run of ``monitor_run``: its rows are profiled,
its schema snapshotted and compared with the stored history, and the
profiles, snapshot and any drift alert are appended. The run id is derived
from the query's checkpoint and the batch id, so a re-executed batch is the
same run and appends nothing twice.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewatch.plans.monitor import MonitoredTable, monitor_run
from tablewatch.store import HistoryStore
from tablewatch.streaming.batches import arriving_files, planned_by_size


def batch_run_id(checkpoint: str, batch_id: int) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{checkpoint.rstrip('/')}#batch={batch_id}"))


def start_microbatch_runs(spark: SparkSession, source: str, schema: StructType, checkpoint: str,
                          store: HistoryStore, datasource: str, table_name: str,
                          files_per_batch: int | None = None) -> StreamingQuery:
    stream = arriving_files(spark, source, schema, files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.persist()
        run_time = _dt.datetime.now(_dt.timezone.utc)
        monitor_run(spark, [MonitoredTable(datasource, table_name, rows)], store,
                    batch_run_id(checkpoint, batch_id), run_time)
        rows.unpersist()

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(planned_by_size(spark, process))
        .trigger(availableNow=True)
        .start()
    )
