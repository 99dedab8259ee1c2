"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random (sign flips and fast Hadamard transforms) and hashed to
its largest coordinate, with its sign. Several hashes form the key of a table. Besides
its own bucket, a vector enters those in which one hash gives way to its second-largest
coordinate. Pairs that share a bucket are verified by their cosine in double precision.

Verified pairs form components. All links of a vector lie in its component, so the
links are then counted there, each pair once. Equal vectors are compared as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoterma.llm.grouping import comparison_blocks, connected_components, linked_pairs, saved
from isoterma.llm.words import mix

#: Vectors in each part of a comparison block.
BLOCK_VECTORS = 1024

#: Pairs at the threshold that share no bucket, at most.
MISSED = 0.01


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform along the last axis, whose length is a power of two."""
    size, step = x.shape[-1], 1
    while step < size:
        pairs = x.reshape(*x.shape[:-1], size // (2 * step), 2, step)
        x = np.stack((pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]), axis=-2).reshape(x.shape)
        step *= 2
    return x


def buckets(vectors: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Bucket keys of each vector: ``hashes + 1`` for each of ``tables``."""
    size = 1 << max(1, math.ceil(math.log2(vectors.shape[1])))
    signs = np.random.default_rng(size).choice(np.array([-1.0, 1.0], np.float32), (tables, 3, hashes, size))
    keys = np.empty((len(vectors), tables, hashes + 1), dtype=np.uint64)
    rows = np.arange(len(vectors))[:, None]
    padded = np.zeros((len(vectors), 1, size), dtype=np.float32)
    padded[:, 0, : vectors.shape[1]] = vectors
    for table in range(tables):
        turned = padded
        for flip in signs[table]:
            turned = hadamard(turned * flip)
        height = np.abs(turned)
        best = height.argmax(axis=2)
        height[rows, np.arange(hashes), best] = -1
        second = height.argmax(axis=2)
        choice = [2 * c + (turned[rows, np.arange(hashes), c] < 0) for c in (best, second)]
        for probe in range(hashes + 1):
            key = np.full(len(vectors), (table + 1) * 2654435761, dtype=np.uint64)
            for k in range(hashes):
                key = mix(key * np.uint64(31) + choice[k == probe][:, k].astype(np.uint64))
            keys[:, table, probe] = key
    return keys.reshape(len(vectors), -1)


def plan_tables(rows: int, size: int, cosine: float) -> tuple[int, int]:
    """Numbers of tables and of hashes in a key, for so many vectors of a size.

    Keys are long enough to part unrelated vectors. The tables are as many as pairs at
    the threshold need, measured on simulated pairs.
    """
    size = max(2, size)
    hashes = max(2, math.ceil(math.log(max(rows, 2)) / math.log(2 * size)))
    random = np.random.default_rng(1)
    a, b = random.standard_normal((2, 2000, size))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b = cosine * a + math.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1)[:, None]
    trial = 8
    left, right = (buckets(x, trial, hashes).reshape(2000, trial, hashes + 1) for x in (a, b))
    met = (left[:, :, :, None] == right[:, :, None, :]).any(axis=(2, 3)).mean()
    return max(1, math.ceil(math.log(MISSED) / math.log(1 - min(max(met, 0.01), 0.99)))), hashes


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _hashed(tables: int, hashes: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                values = pa.array(part["vector"].to_pylist(), pa.list_(pa.float64()))
                unit = _unit(_matrix(values))
                keys = pa.array(list(buckets(unit, tables, hashes).view(np.int64)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part["node"], keys], names=["node", "buckets"])

    return run


def _unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest entry first avoids overflow."""
    matrix = matrix / np.abs(matrix).max(axis=1, initial=1e-300)[:, None]
    return matrix / np.linalg.norm(matrix, axis=1)[:, None]


def _compare(cosine: float, count: bool):
    """Per block, links that join the same vectors as all its pairs do, or each vector's number of links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, others = [], []
            for block, members in zip(batch["block"], batch["members"], strict=True):
                fields = members.values
                names, side, copies = (fields.field(k).to_numpy() for k in ("node", "side", "copies"))
                unit = _unit(_matrix(fields.field("vector")))
                within = block["x"].as_py() == block["y"].as_py()
                left, right = np.flatnonzero(side == 0), np.flatnonzero(side == (0 if within else 1))
                linked = unit[left] @ unit[right].T >= cosine
                if count:
                    if within:
                        np.fill_diagonal(linked, False)
                    nodes += names[left].tolist()
                    others += (linked @ copies[right]).tolist()
                    if not within:
                        nodes += names[right].tolist()
                        others += (copies[left] @ linked).tolist()
                elif len(left) and len(right):
                    for a, b in linked_pairs(linked, names[left], None if within else names[right]):
                        nodes.append(a)
                        others.append(b)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(others, pa.int64())], names=["a", "b"])

    return run


def _compared(members: DataFrame, group: str, vectors: DataFrame, cosine: float, count: bool) -> DataFrame:
    placed = comparison_blocks(members.withColumn("weight", F.lit(1)), group, "node", "weight", BLOCK_VECTORS)
    blocks = placed.join(vectors, "node").groupBy("block").agg(F.collect_list(F.struct("node", "side", "copies", "vector")).alias("members"))
    return blocks.selectExpr("struct(block.x, block.y) as block", "members").mapInArrow(_compare(cosine, count), "a long, b long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Vectors of the same label linked by a cosine of ``cosine`` or more.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Returns
    for every row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id reachable) and ``kept`` (whether the row has that id). Vectors that
    are null, empty, zero or hold a null or non-finite number, and those without a label,
    have no links. Vectors of different lengths are never linked. A repeated row counts as
    another vector. A component of rows without ids has no ``component_id``.
    """
    usable = F.expr(
        "label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        " and exists(embedding, x -> x <> 0)"
    )
    rows = saved(
        vectors.select(
            F.col("vec_id").alias("id"),
            F.when(usable, F.xxhash64("label", "embedding")).alias("node"),
            F.col("label"),
            F.when(usable, F.col("embedding").cast("array<double>")).alias("vector"),
        )
    )
    counted = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("id"))
    one = rows.drop("id").where("node is not null").join(counted.drop("id", "copies"), "node").select("node", "label", "vector")
    single = saved(one.dropDuplicates(["node"]).join(counted, "node"))
    sizes = single.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows")).collect()
    links = None
    for size, n in sizes:
        tables, hashes = plan_tables(n, size, cosine)
        same = single.where(F.size("vector") == size)
        keys = same.select("node", "vector").mapInArrow(_hashed(tables, hashes, size), "node long, buckets array<long>")
        members = (
            keys.join(same.select("node", "label"), "node")
            .select("node", "label", F.explode(F.array_distinct("buckets")).alias("bucket"))
            .select("node", F.xxhash64("label", "bucket").alias("bucket"))
        )
        shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
        found = _compared(members.join(shared, "bucket"), "bucket", same.select("node", "copies", "vector"), cosine, False)
        links = found if links is None else links.unionByName(found)
    if links is None:
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    components = saved(connected_components(links))
    pairs = _compared(components, "component", single.select("node", "copies", "vector"), cosine, True)
    direct = pairs.groupBy(F.col("a").alias("node")).agg(F.sum("b").alias("others"))
    named = counted.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "component").join(direct, "node", "left")
    named = named.select("node", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return (
        rows.select("id", "node")
        .join(named, "node", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(
            F.col("id").alias("vec_id"),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table at a cosine of 0.93."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), 0.93)
