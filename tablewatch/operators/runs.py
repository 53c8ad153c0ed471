"""Queries over the stored profile history (``data_profile``).

A *run* is one ``run_id`` within one table identity ``(datasource,
table_name)``. Its run time is the greatest non-NULL ``profile_date`` of its
rows; runs without any are left out of time-ordered queries. Runs of an
identity are ordered by ``(run time, smallest id)``.

Everything that ranks or pairs runs works on run-level rows (one per run,
built by a partially aggregated ``groupBy``), never on the per-column rows, and
pairs runs with the bucketed predecessor lookup, so a table with far more runs
than any other does not end up in one task.

Stored rows can repeat exactly (same ``id``). Aggregates that copies cannot
change (max, min, ``max_by``/``min_by`` on a total order, sets, distinct
counts) run on the stored rows as they are, which saves a shuffle of the whole
history by ``id``; copies are removed only where they would be counted or
returned twice, and after filtering where possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.numbers import round_2dp
from tablewatch.operators.ordering import with_previous

IDENTITY = ["datasource", "table_name"]
RUN = ["run_id", *IDENTITY]

METRICS = ["null_percentage", "distinct_count", "duplicate_count", "min_value", "max_value"]


def runs(data_profile: DataFrame) -> DataFrame:
    """One row per run: ``run_id, datasource, table_name, run_time, first_id``.

    Runs whose rows all lack a ``profile_date`` have a NULL ``run_time``.
    """
    return data_profile.groupBy(*RUN).agg(
        F.max("profile_date").alias("run_time"),
        F.min("id").alias("first_id"),
    )


def timed_runs(data_profile: DataFrame) -> DataFrame:
    return runs(data_profile).where(F.col("run_time").isNotNull())


def runs_with_previous(data_profile: DataFrame, carry_extra: list[str] | None = None,
                       base: DataFrame | None = None) -> DataFrame:
    """Timed runs, each with ``prev_run_id`` and ``prev_run_time`` of the identity's previous run."""
    r = base if base is not None else timed_runs(data_profile)
    return with_previous(r, IDENTITY, "run_time", "first_id", ["run_id", "run_time", *(carry_extra or [])])


def latest_run_profile(data_profile: DataFrame, as_of=None) -> DataFrame:
    """All rows of each identity's most recent run, with the run's time.

    The latest run is chosen by a ``max_by`` aggregate per identity (one
    candidate per task before the shuffle); its rows are then fetched with an
    equi-join on ``(run_id, identity)``.
    """
    r = timed_runs(data_profile)
    if as_of is not None:
        r = r.where(F.col("run_time") <= F.lit(as_of).cast("timestamp"))
    latest = r.groupBy(*IDENTITY).agg(
        F.max_by(F.struct("run_id", "run_time"), F.struct("run_time", "first_id")).alias("r")
    ).select(*IDENTITY, F.col("r.run_id").alias("run_id"), F.col("r.run_time").alias("run_time"))
    # Only the latest runs' rows are de-duplicated, not the whole history.
    rows = data_profile.join(latest, RUN, "inner").dropDuplicates(["id"])
    return rows.select(*IDENTITY, "column_name", "id", "run_id", "run_time", *METRICS)


def one_row_per_column(data_profile: DataFrame, metrics: list[str] = METRICS) -> DataFrame:
    """One row per (run, column), with these metrics: the lowest id wins when a run repeats a column."""
    best = data_profile.groupBy(*RUN, "column_name").agg(
        F.min_by(F.struct(*metrics), F.col("id")).alias("m")
    )
    return best.select(*RUN, "column_name", *[F.col("m." + m).alias(m) for m in metrics])


def profile_metric_deltas(data_profile: DataFrame, paired: DataFrame | None = None) -> DataFrame:
    """Change of null share, distinct count and row count between consecutive runs.

    ``paired`` takes the result of ``runs_with_previous`` where a caller has it already.

    Only columns present, under the same exact name, in both runs give a row.
    Both join sides are keyed by run and column, so no table is hot.
    """
    paired = runs_with_previous(data_profile) if paired is None else paired
    paired = paired.where(F.col("prev_run_id").isNotNull())
    cols = one_row_per_column(data_profile)
    cur = cols.join(paired.select(*RUN, "prev_run_id"), RUN, "inner")
    prev = cols.select(
        F.col("run_id").alias("prev_run_id"),
        *IDENTITY,
        "column_name",
        F.col("null_percentage").alias("p_null"),
        F.col("distinct_count").alias("p_distinct"),
        (F.col("distinct_count") + F.col("duplicate_count")).alias("p_rows"),
    )
    j = cur.join(prev, ["prev_run_id", *IDENTITY, "column_name"], "inner")
    return j.select(
        "run_id",
        *IDENTITY,
        "column_name",
        F.col("prev_run_id").alias("previous_run_id"),
        round_2dp(F.col("null_percentage") - F.col("p_null")).alias("null_percentage_change"),
        (F.col("distinct_count") - F.col("p_distinct")).alias("distinct_count_change"),
        (F.col("distinct_count") + F.col("duplicate_count") - F.col("p_rows")).alias("row_count_change"),
    )


def column_first_last_seen(data_profile: DataFrame) -> DataFrame:
    """Per identity and exact column name: first and last profile time and number of runs."""
    return data_profile.groupBy(*IDENTITY, "column_name").agg(
        F.min("profile_date").alias("first_seen"),
        F.max("profile_date").alias("last_seen"),
        F.count_distinct("run_id").alias("runs"),
    )


def run_summary(data_profile: DataFrame) -> DataFrame:
    """One line per run and identity: time, columns, rows, worst null share, all-NULL columns."""
    all_null = F.when(F.col("null_percentage") == F.lit(100.0), F.col("id"))
    return data_profile.groupBy(*RUN).agg(
        F.max("profile_date").alias("run_time"),
        F.count_distinct("column_name").alias("columns"),
        F.max(F.col("distinct_count") + F.col("duplicate_count")).alias("row_count"),
        F.max("null_percentage").alias("max_null_percentage"),
        # Rows, counted by id so that stored copies count once.
        F.count_distinct(all_null).alias("all_null_columns"),
    )


def repeated_runs(data_profile: DataFrame) -> DataFrame:
    """Runs whose results equal the identity's previous run, such as scheduler retries.

    A run's result is its set of ``(column_name, metrics)`` tuples; the set is
    kept as a sorted array, whose length is bounded by the table's width.
    """
    results = data_profile.groupBy(*RUN).agg(
        F.max("profile_date").alias("run_time"),
        F.min("id").alias("first_id"),
        F.array_sort(F.collect_set(F.struct("column_name", *METRICS))).alias("result"),
    ).where(F.col("run_time").isNotNull())
    paired = runs_with_previous(data_profile, ["result"], base=results)
    same = F.col("prev__exists") & F.col("result").eqNullSafe(F.col("prev_result"))
    gap = F.expr("div(unix_micros(run_time) - unix_micros(prev_run_time), 1000000)")
    return paired.where(same).select(
        "run_id",
        F.col("prev_run_id").alias("previous_run_id"),
        *IDENTITY,
        gap.cast("bigint").alias("gap_seconds"),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400000000)).cast("int"))


def missed_runs(data_profile: DataFrame) -> DataFrame:
    """Days strictly between an identity's first and last run date that have no run.

    Works on distinct run dates (at most one row per identity and day), so its
    size follows the calendar, not the number of runs.
    """
    days = timed_runs(data_profile).select(*IDENTITY, utc_date(F.col("run_time")).alias("d")).distinct()
    spans = days.groupBy(*IDENTITY).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    candidates = spans.where(F.datediff("hi", "lo") > 1).select(
        *IDENTITY,
        F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("missing_date"),
    )
    return candidates.join(
        days.withColumnRenamed("d", "missing_date"), [*IDENTITY, "missing_date"], "left_anti"
    )


def profile_history_dedupe(data_profile: DataFrame) -> DataFrame:
    """Keep one row per (run_id, column_name): the one with the lowest id."""
    cols = data_profile.columns
    best = data_profile.groupBy("run_id", "column_name").agg(
        F.min_by(F.struct(*cols), F.col("id")).alias("r")
    )
    return best.select(*[F.col("r." + c).alias(c) for c in cols])
