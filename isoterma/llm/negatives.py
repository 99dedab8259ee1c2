"""Hard negatives for contrastive training, by Kronecker-packed inner products.

Vector components become whole numbers. The same component of many candidates is packed
into one wide integer, each in a field of its own and shifted to be positive. Multiplying
the wide integers by an anchor's components and adding them up gives the anchor's exact
scores with all these candidates at once, one per field.

Anchors meet the candidates in two passes: one finds each anchor's positives, the next the
negatives that score close below them. A task holds a block of anchors and lets its share of
the candidates stream past, keeping only the best so far.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isoterma.llm.grouping import saved

#: Anchors that a task holds.
ANCHORS = 1 << 15

#: Candidates of a share, at least; there are no more shares than shuffle partitions.
SHARE = 1 << 11

#: Candidates packed into one integer.
FIELDS = 1 << 12

#: Largest component; scores of up to 65,536 components then fit 64 bits, also as percentages.
LARGEST = 1 << 20


class Packed:
    """Candidate vectors of whole numbers, packed by component."""

    def __init__(self, vectors: np.ndarray, largest_anchor: int):
        self.count, size = vectors.shape
        self.shift = int(np.abs(vectors).max(initial=0))
        self.bound = size * self.shift * largest_anchor
        self.field = np.dtype("<u4" if 2 * self.bound < 2**32 and 2 * self.shift < 2**32 else "<u8")
        biased = (vectors + self.shift).astype(self.field)
        self.components = [int.from_bytes(column.tobytes(), "little") for column in biased.T]
        self.ones = int.from_bytes(np.ones(self.count, self.field).tobytes(), "little")

    def scores(self, anchor: list[int]) -> np.ndarray:
        """Inner products of all candidates with an anchor."""
        total = sum(map(mul, anchor, self.components)) + self.ones * (self.bound - self.shift * sum(anchor))
        return np.frombuffer(total.to_bytes(self.count * self.field.itemsize, "little"), self.field).astype(np.int64) - self.bound


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores with their ids; of equal scores, the smallest ids."""
    if len(scores) > k:
        high = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[high], ids[high]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Asked:
    """A block of anchors and, for each question about them, the best candidates so far."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = _matrix(rows["components"].combine_chunks())
        self.largest = int(np.abs(self.vectors).max(initial=0))
        self.positives = rows["positives"].to_pylist()
        self.found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def keep(self, question: tuple[int, int], scores: np.ndarray, ids: np.ndarray, k: int) -> None:
        if len(scores):
            old = self.found.get(question)
            if old is not None:
                scores, ids = np.concatenate((old[0], scores)), np.concatenate((old[1], ids))
            self.found[question] = best(scores, ids, k)

    def meet_same(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int) -> None:
        """Look for the best other candidates of each anchor's label."""
        for label in np.intersect1d(labels, self.labels):
            same = labels == label
            packed, names = Packed(vectors[same], self.largest), ids[same]
            for i in np.flatnonzero(self.labels == label):
                scores, others = packed.scores(self.vectors[i].tolist()), names != self.ids[i]
                self.keep((i, -1), scores[others], names[others], k)

    def meet_others(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int, percent: int) -> None:
        """Look for the best candidates of other labels in reach of each positive."""
        packed = Packed(vectors, self.largest)
        for i, positives in enumerate(self.positives):
            scores = packed.scores(self.vectors[i].tolist())
            wanted = [p["score"] for p in positives]
            near = np.flatnonzero((labels != self.labels[i]) & (scores <= max(wanted)) & (100 * scores >= percent * min(wanted)))
            scores, names = scores[near], ids[near]
            for j, score in enumerate(wanted):
                reached = (scores <= score) & (100 * scores >= percent * score)
                self.keep((i, j), scores[reached], names[reached], k)

    def results(self) -> pa.RecordBatch:
        columns: list[list] = [[], [], [], [], []]
        for (i, j), (scores, ids) in self.found.items():
            positive = self.positives[i][j] if j >= 0 else {"id": None, "score": None}
            for column, value in zip(columns[:3], (int(self.ids[i]), positive["id"], positive["score"]), strict=True):
                column += [value] * len(ids)
            columns[3] += ids.tolist()
            columns[4] += scores.tolist()
        names = ["anchor_id", "positive_id", "positive_score", "found_id", "found_score"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _stream(meet: Callable[[Asked, np.ndarray, np.ndarray, np.ndarray], None]):
    """Lets the candidates of each cell pass its anchors, which come first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, asked = None, [], None
        for batch in batches:
            cells, candidate = batch["cell"].to_numpy(), batch["candidate"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(cells) != 0) | (np.diff(candidate.astype(int)) != 0)) + 1
            for lo, hi in zip([0, *edges], [*edges, len(cells)], strict=True):
                if lo == hi:
                    continue
                if cells[lo] != cell:
                    if asked:
                        yield asked.results()
                    cell, waiting, asked = cells[lo], [], None
                if not candidate[lo]:
                    waiting.append(batch.slice(lo, hi - lo))
                    continue
                if waiting:
                    asked, waiting = Asked(pa.Table.from_batches(waiting)), []
                for at in range(lo, hi if asked else lo, FIELDS):
                    part = batch.slice(at, min(FIELDS, hi - at))
                    meet(asked, part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["components"]))
        if asked:
            yield asked.results()

    return run


def _meetings(anchors: DataFrame, rows: DataFrame, meet: Callable) -> DataFrame:
    """Every anchor against every row of its vector size, in cells of an anchor block and a share of the rows."""
    spark = rows.sparkSession
    blocks = max(1, math.ceil(anchors.count() / ANCHORS))
    shares = max(1, min(math.ceil(rows.count() / SHARE), int(spark.conf.get("spark.sql.shuffle.partitions"))))

    def spread(df: DataFrame, block: Column, share: Column, candidate: bool) -> DataFrame:
        placed = df.withColumn("_block", block).withColumn("_share", share)
        return placed.withColumns({"cell": F.xxhash64(F.size("components"), "_block", "_share"), "candidate": F.lit(candidate)})

    def own(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    columns = ["cell", "candidate", "vec_id", "label", "components", "positives"]
    asked = spread(anchors, own(blocks), each(shares), False).select(*columns)
    passing = spread(rows.withColumn("positives", F.lit(None).cast(anchors.schema["positives"].dataType)), each(blocks), own(shares), True)
    together = asked.unionByName(passing.select(*columns)).repartition("cell").sortWithinPartitions("cell", "candidate")
    return together.mapInArrow(
        _stream(meet), "anchor_id long, positive_id long, positive_score long, found_id long, found_score long"
    )


def _first(found: DataFrame, k: int, *question: str) -> DataFrame:
    order = Window.partitionBy(*question).orderBy(F.desc("found_score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels that score just below the positive.

    Takes ``vec_id``, ``embedding`` and ``label``, and a condition that picks the anchors. A component x counts as
    ``floor(scale * x)``; a score is the inner product of two such vectors. An anchor's positives are the best
    ``positives`` other rows of its label. A negative scores no more than the positive, and at least
    ``least_percent`` % of it. Higher scores come first, then smaller ids.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Rows without an id or
    label, and vectors that are null, empty, hold a null or non-finite number or one beyond 2**20 after scaling,
    take no part. Of several rows with one id, that with the smallest label and vector counts. Vectors of
    different lengths never meet. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = F.expr(
        f"vec_id is not null and label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null"
        f" and not isnan(x) and abs(double(x)) * {scale} < {LARGEST})"
    )
    known = vectors.select("vec_id", "label", "embedding", usable.alias("_usable")).where("_usable")
    known = known.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.cast("array<bigint>").alias("components"))
    single = known.groupBy("vec_id").agg(F.min(F.struct("label", "components")).alias("_row"))
    rows = saved(single.select("vec_id", "_row.label", "_row.components"))
    chosen = rows.where(anchors)
    asked = chosen.withColumn("positives", F.lit(None).cast("array<struct<id bigint, score bigint>>"))
    same = _meetings(asked, rows, lambda block, *part: block.meet_same(*part, positives))
    pairs = _first(same.select("anchor_id", "found_id", "found_score"), positives, "anchor_id")
    of_anchor = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), F.col("found_score").alias("score"))).alias("positives")
    )
    asked = saved(chosen.join(of_anchor, "vec_id"))
    others = _meetings(asked, rows, lambda block, *part: block.meet_others(*part, negatives, least_percent))
    return _first(others, negatives, "anchor_id", "positive_id").select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("found_score").alias("negative_score"),
    )
