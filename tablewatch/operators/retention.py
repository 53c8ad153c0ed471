"""The part of a history that is worth keeping: the last runs of every table.

The rank filters below let Spark cut each task's rows to the last few of every table
before the shuffle, so a table with very many runs is never sorted as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.operators.runs import IDENTITY, RUN, runs


def _last(rows: DataFrame, keep: int, *order: str) -> DataFrame:
    newest = Window.partitionBy(*IDENTITY).orderBy(*[F.col(c).desc() for c in order])
    return rows.withColumn("__rank", F.row_number().over(newest)).where(F.col("__rank") <= keep).drop("__rank")


def last_profile_runs(data_profile: DataFrame, keep: int) -> DataFrame:
    """All rows of each table's last ``keep`` runs, copies once; runs without a time stay too."""
    every = runs(data_profile)
    placed = _last(every.where(F.col("run_time").isNotNull()), keep, "run_time", "first_id")
    kept = placed.unionByName(every.where(F.col("run_time").isNull())).select(*[F.col(c).alias(f"__{c}") for c in RUN])
    # NULL equals NULL, so rows without a run id are judged like any others.
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in RUN])
    return data_profile.join(kept, same, "left_semi").dropDuplicates(["id"])


def last_snapshots(schema_versions: DataFrame, keep: int) -> DataFrame:
    """Each table's last ``keep`` snapshots, copies once; snapshots without a time stay too."""
    rows = schema_versions.dropDuplicates(["id"])
    dated = _last(rows.where(F.col("detected_on").isNotNull()), keep, "detected_on", "id")
    return dated.unionByName(rows.where(F.col("detected_on").isNull()))
