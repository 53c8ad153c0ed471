"""Keep a table's exact profile current as rows are appended, without rescanning old rows.

The kept state is the first stage of the profile: one row per column and
distinct value with its count (see ``value_counts``). Each new batch is read
once, reduced to that form and written as a new *part*; the state is the sum
of all parts. An update therefore costs the size of the batch, not the size
of the state. Reading the profile merges the parts (a union and a sum of the
counts, partially aggregated) and finishes the statistics; ``compact`` folds
all parts into one so later reads merge fewer of them.

Exact distinct counts need the distinct values themselves, so the state is as
large as the set of distinct values, not the table. Parts are listed in a
JSON log; a part folder is written first and only then logged, and nothing is
overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tablewatch.operators.profiling import profile_from_stats, stats_from_counts, value_counts
from tablewatch.store import empty_frame

_PART_LOG = "_parts"


class IncrementalProfile:
    """Exact profile of a growing table, kept under ``state_path``."""

    def __init__(self, spark: SparkSession, state_path: str, schema: StructType):
        self.spark = spark
        self.path = state_path.rstrip("/")
        self.schema = schema
        _, self.layout = value_counts(empty_frame(spark, schema))
        self._slots = [name for name, _ in self.layout.slots]

    # -- the part log -----------------------------------------------------

    def _log(self) -> list[tuple[int, str, bool]]:
        """``(sequence, folder, is_base)`` of the parts in force, oldest first."""
        try:
            rows = self.spark.read.schema("seq long, folder string, base boolean").json(
                f"{self.path}/{_PART_LOG}"
            ).collect()
        except AnalysisException:
            return []
        entries = sorted((r["seq"], r["folder"], r["base"]) for r in rows)
        bases = [e for e in entries if e[2]]
        if bases:
            last_base = bases[-1][0]
            entries = [e for e in entries if e[0] >= last_base]
        return entries

    def _seen(self, batch_id: str) -> bool:
        try:
            log = self.spark.read.schema("batch string").json(f"{self.path}/{_PART_LOG}")
            return not log.where(F.col("batch") == batch_id).isEmpty()
        except AnalysisException:
            return False

    def _record(self, seq: int, folder: str, base: bool, batch_id: str | None = None) -> None:
        entry = self.spark.range(1).select(
            F.lit(seq).cast("long").alias("seq"), F.lit(folder).alias("folder"), F.lit(base).alias("base"),
            F.lit(batch_id).cast("string").alias("batch"),
        )
        entry.coalesce(1).write.mode("append").json(f"{self.path}/{_PART_LOG}")

    def _next_part(self) -> tuple[int, str]:
        entries = self._log()
        seq = entries[-1][0] + 1 if entries else 0
        return seq, f"part={seq}-{uuid.uuid4().hex[:12]}"

    def parts(self) -> int:
        """Number of parts the current state is the sum of."""
        return len(self._log())

    def _state(self) -> DataFrame | None:
        entries = self._log()
        if not entries:
            return None
        folders = [f"{self.path}/{folder}" for _, folder, _ in entries]
        return self.spark.read.parquet(*folders)

    # -- updates ----------------------------------------------------------

    def update(self, batch: DataFrame, batch_id: str | None = None) -> None:
        """Add one batch of new rows: its value counts become a new part.

        A batch with an id that was added before is skipped, so retries count once.
        """
        if batch_id is not None and self._seen(batch_id):
            return
        if batch.schema != self.schema:
            batch = batch.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in self.schema.fields])
        counts, _ = value_counts(batch)
        seq, folder = self._next_part()
        counts.write.parquet(f"{self.path}/{folder}")
        self._record(seq, folder, base=False, batch_id=batch_id)

    def _merged(self) -> DataFrame:
        state = self._state()
        if state is None:
            state, _ = value_counts(empty_frame(self.spark, self.schema))
            return state
        return state.groupBy("_ord", *self._slots).agg(F.sum("_n").alias("_n"))

    def compact(self) -> None:
        """Fold all parts into one base part; reads afterwards merge a single part."""
        if self.parts() <= 1:
            return
        seq, folder = self._next_part()
        self._merged().write.parquet(f"{self.path}/{folder}")
        self._record(seq, folder, base=True)

    def profile(self) -> DataFrame:
        """The current profile, as ``table_profile`` gives it for all rows seen so far."""
        stats = stats_from_counts(self._merged(), self.layout)
        return profile_from_stats(self.spark, list(self.schema.fields), stats)
