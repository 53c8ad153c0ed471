"""Profiles that an append-only table would have had on each past day.

A day's profile covers all rows up to its end. Profiling the table once per day would read
it as many times as there are days. Instead, values are counted once by day: a value
adds to the distinct count from its first day on, and all other metrics are running
sums, minima and maxima over one row per day and column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tablewatch.operators.profiling import (
    bound_text,
    column_metadata,
    has_value,
    numeric_slots,
    profile_columns,
    quote_name,
    value_counts,
)
from tablewatch.operators.runs import utc_date


def day_of(df: DataFrame, time_col: str) -> Column:
    """UTC date of a timestamp column; a timestamp without a zone is taken as UTC."""
    column = F.col(quote_name(time_col))
    return utc_date(column) if isinstance(df.schema[time_col].dataType, TimestampType) else column.cast("date")


def daily_profiles(df: DataFrame, time_col: str, first_day: dt.date) -> DataFrame:
    """One profile for each day from ``first_day`` to that of the latest row: run_date and the profile columns.

    Rows without a time are left out; those from before the first day belong to it.
    Days before any row have counts of 0. A table without dated rows has no days.
    """
    fields = list(df.schema.fields)
    dated = df.withColumn("__day", F.greatest(day_of(df, time_col), F.lit(first_day)))
    dated = dated.where(F.col(quote_name(time_col)).isNotNull())
    counts, layout = value_counts(dated, ["__day"])
    filled, slots = has_value(layout), [name for name, _ in layout.slots]

    firsts = counts.where(filled).groupBy("_ord", *slots).agg(F.min("_g1").alias("_g1"))
    new = firsts.groupBy("_g1", "_ord").agg(F.count(F.lit(1)).alias("new"))
    bounds = [(f"{name}_{f.__name__}", name, f) for name, _ in numeric_slots(layout) for f in (F.min, F.max)]
    by_day = counts.groupBy("_g1", "_ord").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(~filled, F.col("_n"))).alias("nulls"),
        *[f(name).alias(out) for out, name, f in bounds],
    )
    last = by_day.agg(F.max("_g1").alias("last")).where(F.col("last").isNotNull())
    days = last.select(F.explode(F.sequence(F.lit(first_day), "last")).alias("_g1"))
    days = days.select("_g1", F.explode(F.sequence(F.lit(1), F.lit(len(fields)))).alias("_ord"))

    so_far = Window.partitionBy("_ord").orderBy("_g1").rowsBetween(Window.unboundedPreceding, 0)
    running = days.join(by_day, ["_g1", "_ord"], "left").join(new, ["_g1", "_ord"], "left").select(
        "_g1",
        "_ord",
        F.sum("rows").over(so_far).alias("rows"),
        F.sum("nulls").over(so_far).alias("nulls"),
        F.sum("new").over(so_far).alias("distinct_count"),
        *[f(out).over(so_far).alias(out) for out, _, f in bounds],
    )
    rendered = running.withColumns({"min_value": bound_text(layout, "min"), "max_value": bound_text(layout, "max")})
    meta = column_metadata(df.sparkSession, fields)
    return rendered.join(F.broadcast(meta), "_ord").select(F.col("_g1").alias("run_date"), *profile_columns())
