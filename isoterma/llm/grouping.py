"""Groups of linked items: connected components and bounded comparison blocks.

All of it stays distributed. Links are never gathered in one place, a frequent
node is spread over tasks by adaptive skew joins, and intermediate tables go to
the session's checkpoint folder, so lost executors cost a recomputation at most.
"""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keys of 8 bytes that may be sent to every task.
SENT_KEYS = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all its machines share.

    Only where none is set (a local run) is one made on this machine.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written to the session's checkpoint folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def with_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the distinct ``keys``.

    The keys go to every task if they are counted to be at most ``SENT_KEYS``, which spares
    moving ``df``; else both sides are shuffled.
    """
    few = keys.limit(SENT_KEYS + 1).count() <= SENT_KEYS
    return df.join(F.broadcast(keys) if few else keys, key, "left_semi")


def bucket_links(members: DataFrame, bucket: str, node: str) -> DataFrame:
    """Links ``(a, b)`` from the smallest node of each bucket to the bucket's others.

    They join all nodes of a bucket with one link per member instead of one per pair.
    """
    first = members.groupBy(bucket).agg(F.min(node).alias("a"), F.max(node).alias("_last"))
    first = first.where(F.col("a") < F.col("_last")).drop("_last")
    return (
        members.join(first, bucket)
        .where(F.col(node) > F.col("a"))
        .select("a", F.col(node).alias("b"))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each pass hangs all larger neighbours of a node on its smallest neighbour, then
    all smaller ones, until every link points at a component's smallest node. The
    number of passes grows with the logarithm of a component's size.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("a")).distinct())
    while True:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            links.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("b"), F.col("m").alias("a")).distinct()
        smallest = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(smallest, "b").select(
            F.explode(F.array(F.struct("b", F.col("m").alias("a")), F.struct(F.col("a").alias("b"), F.col("m").alias("a")))).alias("l")
        )
        after = saved(small.select("l.b", "l.a").where("a <> b").distinct())
        # At a fixed point every node hangs on one node that hangs on none.
        open_links = after.join(after.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
        several = after.groupBy("b").count().where("count > 1")
        links = after
        if open_links.isEmpty() and several.isEmpty():
            break
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )


def comparison_blocks(members: DataFrame, group: str, node: str, weight: str, limit: int) -> DataFrame:
    """Place members in blocks of bounded weight so that any two of a group meet exactly once.

    A group heavier than ``limit`` is split into parts by a hash of the node. Adds
    ``block``, a struct of the group and two part numbers ``x`` and ``y``, and
    ``side``. Where ``x = y``, a block compares its members with each other; else
    it compares side 0 (part ``x``) with side 1 (part ``y``).
    """
    parts = members.groupBy(group).agg(F.ceil(F.sum(weight) / F.lit(limit)).cast("int").alias("_parts"))
    placed = members.join(parts, group).withColumn("_own", F.pmod(F.xxhash64(F.col(node), F.lit(7)), F.col("_parts")).cast("int"))
    placed = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    x, y = F.least("_own", "_other"), F.greatest("_own", "_other")
    return (
        placed.withColumn("block", F.struct(F.col(group).alias("group"), x.alias("x"), y.alias("y")))
        .withColumn("side", (F.col("_own") > F.col("_other")).cast("int"))
        .drop("_own", "_other", "_parts")
    )


def linked_pairs(linked: np.ndarray, left: np.ndarray, right: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs that join the same nodes as a link matrix does, at most one per node.

    ``linked[i, j]`` tells whether node ``left[i]`` is linked with ``right[j]``, or
    with ``left[j]`` if ``right`` is not given.
    """
    rows = np.arange(len(left))
    if right is None:
        while True:
            after = np.minimum(rows, np.where(linked, rows, len(left)).min(axis=1, initial=len(left)))
            if (after == rows).all():
                return [(int(left[r]), int(left[i])) for i, r in enumerate(rows) if r != i]
            rows = after
    while True:
        columns = np.where(linked, rows[:, None], len(left)).min(axis=0, initial=len(left))
        after = np.minimum(rows, np.where(linked, columns, len(left)).min(axis=1, initial=len(left)))
        if (after == rows).all():
            pairs = [(int(left[r]), int(left[i])) for i, r in enumerate(rows) if r != i]
            return pairs + [(int(left[c]), int(right[j])) for j, c in enumerate(columns) if c < len(left)]
        rows = after
