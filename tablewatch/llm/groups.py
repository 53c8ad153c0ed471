"""Helpers for work on groups of rows that may be very large, and on graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, keys: list[str], node: str, weight: Column, limit: int) -> DataFrame:
    """Deal the rows of each group of two or more to tasks of bounded size.

    A group heavier than ``limit`` is cut into blocks by a hash of ``node``, and each
    pair of blocks becomes a group of its own, so any two rows still meet. Adds the
    columns block_a and block_b; rows alone in their group are left out.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("__n"), F.sum(weight).alias("__weight")).where(F.col("__n") > 1)
    blocks = F.ceil(F.col("__weight") / limit).cast("int")
    joined = rows.join(sizes.select(*keys, blocks.alias("__blocks")), keys)
    own = F.pmod(F.xxhash64(node), F.col("__blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("__blocks") - 1), lambda other: F.struct(F.least(other, own).alias("a"), F.greatest(other, own).alias("b")))
    dealt = joined.withColumn("__pair", F.explode(pairs)).withColumns({"block_a": F.col("__pair.a"), "block_b": F.col("__pair.b")})
    placed = [*keys, "block_a", "block_b"]
    return dealt.drop("__pair", "__blocks").repartition(*placed).sortWithinPartitions(*placed)


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of sorted rows, whole, even where a group spans several batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        new[0] = last is not None and last != [c[0] for c in columns]
        start = 0
        for end in np.flatnonzero(new):
            held.append(batch.slice(start, end - start))
            yield pa.Table.from_batches(held)
            held, start = [], end
        held.append(batch.slice(start))
        last = [c[-1] for c in columns]
    if held:
        yield pa.Table.from_batches(held)


def connected(edges: DataFrame) -> DataFrame:
    """Components of a graph with edges (a, b): node and component, its smallest node.

    Large and small stars in turn: each node's neighbours are tied to the smallest one,
    until all edges lead to the smallest node of their component. The number of
    rounds grows with the logarithm of the longest path. Needs a checkpoint folder.
    """
    def tied(both: DataFrame) -> DataFrame:
        """Each (node, other) becomes (other, smallest neighbour of node)."""
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        return both.join(smallest, "node")

    def state(now: DataFrame) -> tuple:
        return tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    now = edges.where(F.col("a") != F.col("b")).select(*pair).distinct().checkpoint()
    before = None
    while before != (after := state(now)):
        before = after
        both = now.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(now.select("b", "a"))
        large = tied(both).where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
        small = tied(large.select(F.col("a").alias("node"), F.col("b").alias("other")))
        stars = small.select(F.explode(F.array(F.struct(F.col("other").alias("a"), F.col("least").alias("b")), F.struct(F.col("node").alias("a"), F.col("least").alias("b")))).alias("e"))
        now = stars.select("e.a", "e.b").where(F.col("a") != F.col("b")).distinct().checkpoint()
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionAll(now.select("b", "b").distinct())
