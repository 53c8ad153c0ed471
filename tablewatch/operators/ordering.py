"""Predecessor lookup within ordered groups, safe for hot groups.

Many history queries need "the previous row of the same table in
``(time, tie)`` order". A plain ``lag`` over ``Window.partitionBy(table)``
sorts each table's whole history in one task, so one hot table would make a
straggler holding a third of the data. Here each group's rows are cut into
time slices that are contiguous in the order:

1. every row falls in the slice of its hour;
2. ``lag`` within ``(group, slice)`` gives the predecessor of every row but
   the first of its slice;
3. a partially aggregated ``max_by`` keeps the last row of every
   ``(group, slice)``, and a ``lag`` over those summaries gives, for each
   slice, the group's last row in an earlier slice;
4. the first row of each slice takes that row as its predecessor.

Slices are monotone in the order, so the result equals a global ``lag``.
Every step is a deterministic function of the data (no sampling), so a task
recomputed after a failure sees exactly the same slices. The rows of one group
and hour are sorted in one task; callers remove exact copies first (a partially
aggregated ``dropDuplicates`` folds even a hot group of copies).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_MICROS = 3_600_000_000  # an hour


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_col: str,
    carry: Sequence[str],
    prefix: str = "prev_",
    slice_micros: int = SLICE_MICROS,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value of the previous row.

    Rows are ordered by ``(time_col, tie_col)`` within ``keys``; ``time_col`` is a
    timestamp and must not be NULL, and ``tie_col`` makes the order total. The
    first row of a group gets NULLs. ``prefix + "_exists"`` tells whether a
    predecessor exists, which matters when carried values may be NULL.
    """
    s = "__slice"
    ordered = [F.col(time_col), F.col(tie_col)]
    carried = list(dict.fromkeys([*carry, time_col, tie_col]))
    packed = F.struct(*[F.col(c).alias(c) for c in carried])

    micros = F.unix_micros(F.col(time_col).cast("timestamp"))
    sliced = df.withColumn(s, F.floor(micros / F.lit(slice_micros)))
    inner = Window.partitionBy(*keys, s).orderBy(*ordered)
    base = sliced.withColumn("__in_prev", F.lag(packed).over(inner))

    last_in_slice = sliced.groupBy(*keys, s).agg(F.max_by(packed, F.struct(*ordered)).alias("__last"))
    across = Window.partitionBy(*keys).orderBy(s)
    carry_in = last_in_slice.select(*keys, s, F.lag("__last").over(across).alias("__from_before"))

    joined = base.join(carry_in, [*keys, s], "left")
    prev = F.coalesce(F.col("__in_prev"), F.col("__from_before"))
    out = joined.withColumn("__prev", prev)
    return out.select(
        *df.columns,
        *[F.col("__prev")[c].alias(prefix + c) for c in carry],
        F.col("__prev").isNotNull().alias(prefix + "_exists"),
    )
