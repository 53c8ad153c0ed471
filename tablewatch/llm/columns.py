"""New columns that Python works out batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def computed(rows: DataFrame, source: str, new: dict[str, T.DataType], prepare: Callable[[], Callable[[pa.Array], list]], keep: bool = False) -> DataFrame:
    """Replace the column ``source`` by new ones, or add them if ``keep`` is set.

    ``prepare()`` runs once in each task. It returns a function from the values of the source
    to the values of the new columns. All other columns pass through, whatever their names
    are; those named like a new one are replaced.
    """
    at, taken = rows.columns.index(source), {n.lower() for n in new}
    others = [i for i, c in enumerate(rows.columns) if (keep or i != at) and c.lower() not in taken]
    # Names are set aside, as those with a dot would be read as paths.
    named = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
    kept = named.select(*[f"c{i}" for i in others], F.col(f"c{at}").alias("source"))
    out = T.StructType([*kept.schema.fields[:-1], *(T.StructField(f"n{i}", t) for i, t in enumerate(new.values()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *compute(part.column(part.num_columns - 1))], names=out.names)

    return kept.mapInArrow(run, out).toDF(*[rows.columns[i] for i in others], *new)


def slices(batch: pa.RecordBatch, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of about ``size`` bytes, or single rows where those are larger."""
    rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def keep_freed_memory() -> None:
    """Make the C library keep freed blocks of up to 24 MB for reuse in this process.

    It does so once a block of that size has been freed. Otherwise every larger array gets new pages from the
    system, which can take longer than the work on it.
    """
    np.empty(24 << 20, np.uint8)
