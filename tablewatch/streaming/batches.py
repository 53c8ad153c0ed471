"""How streams take arriving files, and how the jobs of a batch are planned."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: A batch takes files until they have this size together.
BATCH_BYTES = 1 << 30

ADAPTIVE = "spark.sql.adaptive.enabled"


def arriving_files(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None,
                   file_format: str = "parquet") -> DataFrame:
    """The files in ``source`` as a stream.

    Every batch has fixed costs, so batches are cut by size: many small files don't make many
    batches. ``files_per_batch`` cuts them by number instead.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).format(file_format).option(*limit).load(source)


def planned_by_size(spark: SparkSession, process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``process`` with adaptive execution as in ``spark``.

    Spark turns it off in a stream's own session, as state needs fixed partitions. The jobs on a finished
    batch don't; without it each of them has all shuffle partitions, and writes as many files.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get(ADAPTIVE)
        conf.set(ADAPTIVE, spark.conf.get(ADAPTIVE))
        try:
            process(batch, batch_id)
        finally:
            conf.set(ADAPTIVE, before)

    return run
