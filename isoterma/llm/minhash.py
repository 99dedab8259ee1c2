"""Near-duplicate documents by fast similarity sketching.

A document is the set of its word shingles. Its sketch has a fixed number of bins,
each holding one shingle chosen by hash. Rounds of hashing throw every shingle into
a random bin; a bin keeps the smallest value of the earliest round that reaches it.
From round ``bins`` on, round ``bins + i`` throws all shingles into bin ``i``, so every
bin fills. Two sets agree in a bin with a probability equal to their Jaccard similarity.

Bands of bins bring similar documents into shared buckets. Buckets are joined into
candidate groups, and inside a group every pair is compared on its full sets, in blocks
of bounded size. Documents with equal sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isoterma.llm.grouping import bucket_links, comparison_blocks, connected_components, linked_pairs, saved
from isoterma.llm.words import mix, sequences, text_bytes, words_by_row

#: A pair at similarity 0.8 shares no band with probability (1 - 0.8**6)**40, about 5 in a million.
BANDS, BAND_ROWS = 40, 6

#: Shingles in a comparison block.
BLOCK_SHINGLES = 400_000

_LOW = np.uint64(0xFFFFFFFF)


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty array of distinct 64-bit hashes."""
    filled = np.full(bins, np.iinfo(np.uint64).max, dtype=np.uint64)
    start, at_once = 0, max(1, int(1.2 * bins * np.log(bins) / len(shingles)))
    while start < 2 * bins:
        rounds = np.arange(start, min(start + at_once, 2 * bins), dtype=np.uint64)
        hashes = mix(shingles[None, :] ^ mix(rounds + np.uint64(1))[:, None])
        places = ((hashes >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
        places = np.where(rounds[:, None] < bins, places, rounds[:, None] - np.uint64(bins))
        np.minimum.at(filled, places.ravel().astype(np.int64), (rounds[:, None] << np.uint64(32) | hashes & _LOW).ravel())
        if filled.max() < np.iinfo(np.uint64).max:
            break
        start += at_once
    return filled


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted; a shorter text counts as one shingle."""
    for _, hashes, bounds in words_by_row(texts):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(sequences(hashes[a:b], min(words, b - a))) if b > a else hashes[:0]


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_numbers = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in batches:
            set_ids, sizes, bands = [], [], []
            for shingles in shingle_sets(text_bytes(batch["text"]), words):
                sizes.append(len(shingles))
                if not len(shingles):
                    set_ids.append(None)
                    bands.append(None)
                    continue
                set_ids.append(int(mix(shingles + np.uint64(17)).sum(dtype=np.uint64).view(np.int64)))
                rows = sketch(shingles, BANDS * BAND_ROWS).reshape(BANDS, BAND_ROWS)
                key = band_numbers
                for k in range(BAND_ROWS):
                    key = mix(key ^ rows[:, k])
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_hash"], pa.array(set_ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "text_hash", "set_id", "n_shingles", "bands"],
            )

    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(text_bytes(batch["text"]), words)]
            yield pa.RecordBatch.from_arrays([batch["set_id"], pa.array(sets, pa.binary())], names=["set_id", "shingles"])

    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each left set with each right set."""
    _, codes = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    rows = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    shared = np.flatnonzero(np.bincount(codes) > 1)
    columns = np.full(codes.max() + 1, -1)
    columns[shared] = np.arange(len(shared))
    codes = columns[codes]
    order = np.argsort(codes, kind="stable")
    codes, rows = codes[order], rows[order]
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    for first in range(0, len(shared), 4096):
        a, b = np.searchsorted(codes, [first, first + 4096])
        present = np.zeros((len(left) + len(right), min(4096, len(shared) - first)), dtype=np.float32)
        present[rows[a:b], codes[a:b] - first] = 1
        total += present[: len(left)] @ present[len(left) :].T
    return total


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for block, members in zip(batch["block"], batch["members"], strict=True):
                names = members.values.field("set_id").to_numpy().astype(np.int64)
                sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in members.values.field("shingles")]
                side = members.values.field("side").to_numpy()
                within = block["x"].as_py() == block["y"].as_py()
                left, right = np.flatnonzero(side == 0), np.flatnonzero(side == (0 if within else 1))
                if not len(left) or not len(right):
                    continue
                sizes = np.array([len(s) for s in sets], dtype=np.float64)
                common = overlaps([sets[i] for i in left], [sets[i] for i in right]).astype(np.float64)
                linked = 100 * common >= percent * (sizes[left][:, None] + sizes[right][None, :] - common)
                pairs += linked_pairs(linked, names[left], None if within else names[right])
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return run


def same_row(left: DataFrame, right: DataFrame, key: str) -> Column:
    """Join condition: equal ``key`` and equal ``id``, where a missing id equals a missing id."""
    return (left[key] == right[key]) & left["id"].eqNullSafe(right["id"])


def _components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, text_hash, n_shingles, component, component_id`` for every row of ``docs(id, text)``."""
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    sketches = saved(docs.mapInArrow(_sketches(words), "id long, text_hash long, set_id long, n_shingles long, bands array<long>"))
    sets = sketches.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("id"))
    # The id in the key spreads a set that very many documents share.
    chosen = sketches.join(sets, same_row(sketches, sets, "set_id"), "left_semi").dropDuplicates(["set_id", "id"])
    links = bucket_links(chosen.select("set_id", F.explode("bands").alias("band")), "band", "set_id")
    groups = connected_components(links).withColumnRenamed("node", "set_id").withColumnRenamed("component", "group")
    candidates = saved(chosen.drop("bands").join(groups, "set_id"))
    placed = comparison_blocks(candidates.select("group", "set_id", "n_shingles"), "group", "set_id", "n_shingles", BLOCK_SHINGLES)
    full = (
        docs.join(candidates, same_row(docs, candidates, "text_hash"))
        .select("set_id", "text")
        .mapInArrow(_full_sets(words), "set_id long, shingles binary")
        .dropDuplicates(["set_id"])
    )
    blocks = placed.join(full, "set_id").groupBy("block").agg(F.collect_list(F.struct("set_id", "side", "shingles")).alias("members"))
    found = blocks.selectExpr("struct(block.x, block.y) as block", "members").mapInArrow(_compare(percent), "a long, b long")
    roots = connected_components(found)
    named = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.select("set_id", "component").join(smallest, "component")
    return sketches.drop("bands").join(named, "set_id", "left").withColumn("component_id", F.coalesce("component_id", "id"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id of the group) and ``kept`` (whether
    the document is that one) for every row. Texts that are null or have no words are
    linked with nothing. Rows without an id are compared too; a group of nothing else
    has no ``component_id``, and its rows are kept. Repeated rows stay repeated.
    """
    found = _components(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), words, percent)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, all columns kept.

    Of a group stays the row with the smallest ``doc_id``. Rows without words all
    stay, except rows that repeat both id and text.
    """
    found = _components(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), words, percent)
    with_words = found.where("component is not null").groupBy("component").agg(F.min(F.struct("id", "text_hash")).alias("k")).select("k.*")
    kept = with_words.unionByName(found.where("component is null").select("id", "text_hash").distinct())
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_hash"))
    same = F.col("_id").eqNullSafe(F.col("id")) & (F.col("_hash") == F.col("text_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["_id", "_hash"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), words=4)
