"""Walk stored ``previous_schema_id`` links back to each chain's root.

Pointer doubling: every snapshot keeps a jump target and the number of links
it covers; each round replaces a jump with the target's own jump, so a chain of
length L is resolved in about log2(L) rounds of one equi-join each. The loop
stops when a round resolves nothing new: by then every remaining walk is
caught in a cycle (a chain of depth d always has a node at depth d/2 that
resolves first). Each round checkpoints its newly resolved walks and the
walks still open, which cuts the lineage without rewriting earlier results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.scratch import checkpoint_root


def schema_version_chains(schema_versions: DataFrame) -> DataFrame:
    """``(id, root_id, depth, broken)`` for every stored snapshot id.

    Links are the stored ``previous_schema_id`` values. A walk stops at a
    snapshot whose link is NULL (root, not broken) or points to an absent id
    (root, broken). A walk that revisits an id gives NULL root and depth and
    ``broken = true``.
    """
    spark = schema_versions.sparkSession
    checkpoint_root(spark)
    nodes = schema_versions.dropDuplicates(["id"]).select("id", F.col("previous_schema_id").alias("link"))
    present = nodes.select(F.col("id").alias("link"), F.lit(True).alias("link_present"))
    nodes = nodes.join(present, "link", "left").select(
        "id", "link", F.coalesce("link_present", F.lit(False)).alias("link_present")
    )

    # A node is terminal when its link is NULL or dangling; its walk ends there.
    terminal = nodes.where(~F.col("link_present")).select(
        F.col("id"),
        F.col("id").alias("root_id"),
        F.lit(0).cast("bigint").alias("depth"),
        F.col("link").isNotNull().alias("broken"),
    )
    # Open walks: (id, at, dist) means "after dist links, the walk stands at `at`".
    open_ = nodes.where(F.col("link_present")).select(
        "id", F.col("link").alias("at"), F.lit(1).cast("bigint").alias("dist")
    )
    # Resolved walks are kept as one checkpointed part per round, so no round
    # rewrites the results of the rounds before it.
    parts = [terminal.checkpoint()]
    open_ = open_.checkpoint()
    remaining = open_.count()
    while remaining > 0:
        resolved = reduce(DataFrame.unionByName, parts)
        # Walks standing on a resolved node finish: add that node's own depth.
        done = open_.join(
            resolved.select(F.col("id").alias("at"), "root_id", F.col("depth").alias("d2"), "broken"), "at"
        ).select("id", "root_id", (F.col("dist") + F.col("d2")).alias("depth"), "broken")
        still = open_.join(resolved.select(F.col("id").alias("at")), "at", "left_anti")
        # The others double their jump through the walk of the node they stand on.
        # Every node is either resolved or has an open walk at the start of a
        # round, so the hop table is this round's open walks.
        hop = open_.select(F.col("id").alias("at"), F.col("at").alias("at2"), F.col("dist").alias("dist2"))
        nxt = still.join(hop, "at").select("id", F.col("at2").alias("at"), (F.col("dist") + F.col("dist2")).alias("dist"))
        parts.append(done.checkpoint())
        nxt = nxt.checkpoint()
        left = nxt.count()
        if left == remaining:
            open_ = nxt
            break
        open_, remaining = nxt, left

    cycles = open_.select(
        "id",
        F.lit(None).cast("bigint").alias("root_id"),
        F.lit(None).cast("bigint").alias("depth"),
        F.lit(True).alias("broken"),
    )
    return reduce(DataFrame.unionByName, parts).unionByName(cycles)
