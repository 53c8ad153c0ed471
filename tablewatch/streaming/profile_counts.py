"""Running row counts, NULL counts and numeric min/max per column over a stream of files.

A streaming aggregation keyed by column ordinal: every arriving row is
stacked into one row per column, so the state holds one small buffer per
column, whatever the stream's volume. Distinct counts are not kept: Spark
rejects exact distinct aggregates on streams, and an exact set of values is
what ``IncrementalProfile`` is for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewatch.functions.labels import is_numeric
from tablewatch.functions.numbers import render_number
from tablewatch.operators.profiling import canonical_value, quote_name
from tablewatch.streaming.batches import arriving_files, planned_by_size


def profile_counts(stream: DataFrame) -> DataFrame:
    """Streaming ``(column_name, rows, null_count, min_value, max_value)``, one row per column."""
    fields = list(stream.schema.fields)
    slot_of: dict[str, tuple[str, object]] = {}
    for f in fields:
        if is_numeric(f.dataType):
            key, dt, _ = canonical_value(F.lit(None), f.dataType)
            slot_of.setdefault(key, (f"_m{len(slot_of)}", dt))
    structs = []
    for i, f in enumerate(fields, 1):
        c = F.col(quote_name(f.name))
        parts = [F.lit(i).alias("_ord"), c.isNull().alias("_null")]
        mine = canonical_value(c, f.dataType) if is_numeric(f.dataType) else None
        for key, (name, dt) in slot_of.items():
            if mine is not None and mine[0] == key:
                parts.append(mine[2].alias(name))
            else:
                parts.append(F.lit(None).cast(dt).alias(name))
        structs.append(F.struct(*parts))
    stacked = stream.select(F.inline(F.array(*structs)))
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_null")).alias("null_count")]
    for name, _ in slot_of.values():
        aggs += [F.min(name).alias(name + "_min"), F.max(name).alias(name + "_max")]
    agg = stacked.groupBy("_ord").agg(*aggs)

    def rendered(suffix: str) -> Column:
        parts = [render_number(F.col(f"{name}_{suffix}"), dt) for name, dt in slot_of.values()]
        return F.coalesce(*parts, F.lit(None).cast("string")) if parts else F.lit(None).cast("string")

    names = F.create_map(*[x for i, f in enumerate(fields, 1) for x in (F.lit(i), F.lit(f.name))])
    return agg.select(
        F.element_at(names, F.col("_ord")).alias("column_name"),
        "rows",
        "null_count",
        rendered("min").alias("min_value"),
        rendered("max").alias("max_value"),
    )


def start_profile_counts(spark: SparkSession, source: str, schema: StructType, checkpoint: str,
                         output: str, files_per_batch: int | None = None, file_format: str = "parquet") -> StreamingQuery:
    """Run ``profile_counts`` over the files arriving in ``source`` until none are left.

    Each micro-batch appends the complete current result, tagged with its
    batch id, to ``output``. A re-executed batch appends the same rows again,
    which the reader folds together; nothing is overwritten.
    """
    stream = arriving_files(spark, source, schema, files_per_batch, file_format)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output)

    return (
        profile_counts(stream).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(planned_by_size(spark, write))
        .trigger(availableNow=True)
        .start()
    )


def read_profile_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest complete result written by ``start_profile_counts``."""
    all_batches = spark.read.parquet(output)
    latest = all_batches.agg(F.max("batch").alias("batch"))
    return all_batches.join(latest, "batch").drop("batch").dropDuplicates(["column_name"])
