"""Vectors as short codes: each part of a vector is replaced by its nearest codebook entry.

All arithmetic is on integers, so codes do not depend on how rows are dealt to tasks.
The nearest entry is found by Orchard's search. Every entry has a list of all entries,
nearest first. A search follows the list of the best entry so far and jumps to another
list as soon as it meets a better one. By the triangle inequality, nothing beyond twice
the current distance can be better, so it ends there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewatch.llm import columns

PARTS, ENTRIES, ROUNDS = 8, 16, 6

#: Steps of the integer grid between 0 and 1, and the largest component that keeps distances in 64 bits.
SCALE = 4096
LARGEST = 1 << 25


class Codebook:
    """The entries for one part of the vectors, each with its list of neighbours."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = ((entries[:, None] - entries) ** 2).sum(axis=2)
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        # Nothing stands behind the end of a list.
        self.gaps = np.c_[np.take_along_axis(gaps, self.lists, axis=1), np.full(len(entries), np.iinfo(np.int64).max)]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest entry, of equal ones the first, and the squared distance."""
        n = len(points)
        best, least = np.zeros(n, np.int64), ((points - self.entries[0]) ** 2).sum(axis=1)
        place = np.zeros(n, np.int64)
        visited = np.zeros((n, len(self.entries)), bool)
        visited[:, 0] = True
        searching = np.arange(n)
        while True:
            # Distances are squared, so twice the distance is four times the value.
            searching = searching[self.gaps[best[searching], place[searching]] <= 4 * least[searching]]
            if not len(searching):
                return best, least
            met = self.lists[best[searching], place[searching]]
            place[searching] += 1
            new = ~visited[searching, met]
            rows, met = searching[new], met[new]
            visited[rows, met] = True
            distance = ((points[rows] - self.entries[met]) ** 2).sum(axis=1)
            better = (distance < least[rows]) | ((distance == least[rows]) & (met < best[rows]))
            rows = rows[better]
            best[rows], least[rows], place[rows] = met[better], distance[better], 0


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    return vector.isNotNull() & finite


def on_grid(vectors: pa.ListArray, length: int, parts: int) -> np.ndarray:
    """Vectors as an array of integers by row, part and place in the part."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    if len(values) != len(vectors) * length or (np.diff(vectors.offsets.to_numpy()) != length).any():
        raise ValueError(f"all vectors must have {length} components")
    if np.abs(values).max(initial=0) > LARGEST:
        raise ValueError(f"components must lie between {-LARGEST // SCALE} and {LARGEST // SCALE}")
    return values.astype(np.int64).reshape(len(vectors), parts, length // parts)


def fit_codebooks(vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook for each part, from all complete vectors.

    The vectors with the smallest keys are the first entries; fewer vectors give fewer
    entries, none gives no codebooks. Each round moves every entry to the mean of its
    parts, rounded down. Only sums by entry leave the tasks.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(is_complete(F.col("vector")))
    first = [r.vector for r in rows.where("key is not null").orderBy("key", "vector").limit(entries).collect()]
    if not first:
        return []
    length = len(first[0])
    if not length or length % parts:
        raise ValueError(f"{length} components cannot be cut into {parts} equal parts")
    start = on_grid(pa.array(first, pa.list_(pa.float64())), length, parts)
    books = [start[:, p] for p in range(parts)]
    for _ in range(rounds):
        sums = rows.select("vector").mapInArrow(sums_by_entry(books, length), "part int, entry int, n long, total array<long>")
        places = sums.select("part", "entry", "n", F.posexplode("total").alias("place", "value"))
        totals = places.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
        books = [b.copy() for b in books]
        for r in totals.collect():
            books[r.part][r.entry, r.place] = int(r.value) // r.n
    return books


def sums_by_entry(books: list[np.ndarray], length: int):
    """A task's number and sum of the parts nearest to each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(b) for b in books]
        n, total = np.zeros((len(books), len(books[0])), np.int64), np.zeros((len(books), *books[0].shape), np.int64)
        for batch in batches:
            points = on_grid(batch.column(0), length, len(books))
            for p, book in enumerate(search):
                nearest, _ = book.nearest(points[:, p])
                order = np.argsort(nearest, kind="stable")
                used, starts, sizes = np.unique(nearest[order], return_index=True, return_counts=True)
                if len(used):
                    n[p, used] += sizes
                    total[p, used] += np.add.reduceat(points[order, p], starts)
        part, entry = np.nonzero(n)
        yield pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": n[part, entry], "total": pa.array(list(total[part, entry]), pa.list_(pa.int64()))})

    return run


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], vector: str) -> DataFrame:
    """Replace the vectors by ``code``, two hex digits for each part, and ``error``, the squared distance.

    Rows with an incomplete vector are left out. Other columns, repeated rows included, pass
    through, but for those named ``code`` and ``error``.
    """
    complete = vectors.where(is_complete(F.col(vector)))
    new = {"code": T.StringType(), "error": T.LongType()}
    if not books:
        return columns.computed(complete.limit(0), vector, new, lambda: lambda _: [pa.array([], pa.string()), pa.array([], pa.int64())])

    def prepare():
        search = [Codebook(b) for b in books]

        def compute(rows: pa.ListArray) -> list[pa.Array]:
            points = on_grid(rows, sum(b.shape[1] for b in books), len(books))
            found = [book.nearest(points[:, p]) for p, book in enumerate(search)]
            codes = [row.tobytes().hex() for row in np.array([nearest for nearest, _ in found], np.uint8).T]
            return [pa.array(codes, pa.string()), pa.array(sum(distance for _, distance in found), pa.int64())]

        return compute

    return columns.computed(complete, vector, new, prepare)
