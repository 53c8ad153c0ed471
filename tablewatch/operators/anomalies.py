"""Profile metrics far outside what the same column showed before.

A value is compared with the last values of its metric, column and table. They are found by
position: rows are counted within months, the months' sizes give every row its position in the whole
history, and blocks of positions, each with the end of the block before it, are compared
apart. So no task sorts the whole history of a table that is profiled very often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.functions.numbers import round_2dp
from tablewatch.operators.runs import IDENTITY, RUN, one_row_per_column, timed_runs

#: Earlier values that a value is compared with, and how many of them a verdict needs.
BASELINE = 30
LEAST = 10

#: Positions in a block.
BLOCK = 10_000

EXACT = "decimal(22,2)"


def profile_anomalies(data_profile: DataFrame, block: int = BLOCK) -> DataFrame:
    """Metrics that left their baseline's range by more than its width: the run, column, metric, value, low and high.

    The baseline is the metric's last 30 values in earlier runs; NULLs are no values. With fewer than
    10 there is no verdict. Any change of a constant metric is an anomaly.
    """
    names = ["null_percentage", "distinct_count", "duplicate_count"]
    share = round_2dp(F.col("null_percentage"))
    rows = one_row_per_column(data_profile, names).withColumn("null_percentage", F.when(share.cast(EXACT).isNotNull(), share))
    month = F.date_trunc("month", "run_time").alias("month")
    values = rows.join(timed_runs(data_profile), RUN).select(*RUN, "column_name", "run_time", "first_id", month, *names)

    # A row keeps its three metrics together, each with its own position: NULLs take none.
    series = [*IDENTITY, "column_name"]
    earlier = Window.partitionBy(*series).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = values.groupBy(*series, "month").agg(*[F.count(c).alias(c) for c in names])
    months = months.select(*series, "month", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in names])
    within = Window.partitionBy(*series, "month").orderBy("run_time", "first_id", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = values.select("*", *[F.count(c).over(within).alias(f"number_{c}") for c in names]).join(months, [*series, "month"])
    placed = numbered.select(*RUN, "column_name", *names, *[(F.col(f"before_{c}") + F.col(f"number_{c}")).alias(f"at_{c}") for c in names])

    needed = F.array(*[F.floor((F.col(f"at_{c}") + n) / block) for c in names for n in (0, BASELINE)])
    blocks = placed.withColumn("block", F.explode(F.array_distinct(needed)))
    compared = blocks
    for c in names:
        last = Window.partitionBy(*series, "block").orderBy(f"at_{c}").rangeBetween(-BASELINE, -1)
        compared = compared.select("*", *[f(c).over(last).alias(f"{name}_{c}") for name, f in (("n", F.count), ("low", F.min), ("high", F.max))])
    each = [F.struct(F.lit(c).alias("metric"), F.floor(F.col(f"at_{c}") / block).alias("own"), F.col(f"n_{c}").alias("n"),
                     *[F.col(x).cast(EXACT).alias(name) for name, x in (("value", c), ("low", f"low_{c}"), ("high", f"high_{c}"))]) for c in names]
    metrics = compared.select(*RUN, "column_name", "block", F.inline(F.array(*each)))
    width = F.col("high") - F.col("low")
    outside = (F.col("value") > F.col("high") + width) | (F.col("value") < F.col("low") - width)
    found = metrics.where((F.col("block") == F.col("own")) & (F.col("n") >= LEAST) & outside)
    return found.select(*IDENTITY, "run_id", "column_name", "metric", *[F.col(c).cast("double").alias(c) for c in ("value", "low", "high")])
