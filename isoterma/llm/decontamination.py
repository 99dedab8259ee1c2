"""Training documents that contain benchmark items, also edited or paraphrased.

Seeds are sequences of three words from the benchmark that chance hardly makes, judged
by how often the corpus uses each of their words. A document that has a seed is aligned
with the seed's item by the Smith-Waterman algorithm, around the place of the match.

The benchmark is a query set. It is split into blocks of bounded size, and each block is
sent to all tasks and compared with every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoterma.llm.words import NON_WORD, sequences, text_bytes, words_by_row

SEED_WORDS = 3
#: A seed is rare if chance makes it at fewer than this share of word positions.
RARE = 1e-8
#: Each item keeps the rarer half of its seeds in any case, and so many at least.
LEAST_SEEDS = 8
#: Characters of benchmark text in a block.
BLOCK_CHARS = 16_000_000
#: Share of an item's words that the alignment must score, each mismatch and gap taken off.
LEAST_SCORE = 0.5
#: Words that the alignment must score in any case; shorter items must occur whole.
LEAST_WORDS = 8
#: Items that chance makes more often than this in the whole corpus must occur whole, and are marked.
BY_CHANCE = 0.01
#: Items of fewer words are reported, but documents are not dropped for them.
DROP_WORDS = 5

_FILTER_BITS = 22


class Benchmark(NamedTuple):
    """A block of items: their ids and words, which of them chance can make, and where each seed occurs."""

    ids: list[int]
    words: list[np.ndarray]
    by_chance: list[bool]
    seeds: np.ndarray
    items: np.ndarray
    places: np.ndarray
    maybe: np.ndarray


class Leak(NamedTuple):
    """An item found in a text: row, item, score, and the range of words it covers."""

    row: int
    item: int
    score: float
    start: int
    end: int


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    return words_by_row(text_bytes(pc.utf8_lower(column)), NON_WORD)


def _word_shares(texts: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """Share of each of some words among all words of ``texts(text)``, and how many these are."""
    shared = texts.sparkSession.sparkContext.broadcast(np.append(words, np.uint64(2**64 - 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, counts, total = shared.value, np.zeros(len(shared.value), dtype=np.int64), 0
        for batch in batches:
            for _, hashes, _ in _words(batch["text"]):
                at = np.searchsorted(wanted, hashes)
                counts += np.bincount(at[wanted[at] == hashes], minlength=len(wanted))
                total += len(hashes)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([*found, -1], pa.int64()), pa.array([*counts[found], total], pa.int64())], names=["word", "n"])

    result = np.zeros(len(words) + 1)
    total = 1
    for word, n in texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        if word < 0:
            total = max(1, n)
        else:
            result[word] = n
    return result[:-1] / total, total


def _load(items: DataFrame, texts: DataFrame) -> Benchmark:
    rows = items.toArrow().combine_chunks()
    ids, words = rows["item_id"].to_pylist(), []
    for chunk in rows["text"].chunks:
        for _, hashes, bounds in _words(chunk):
            words += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    known = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]))
    # A word that only the benchmark has counts as rare, not as impossible.
    found, total = _word_shares(texts, known) if len(known) else (np.zeros(0), 1)
    shares, rare = np.log(np.maximum(found, 1e-9)), np.log(RARE)
    by_chance = [len(w) > 0 and bool(shares[np.searchsorted(known, w)].sum() > np.log(BY_CHANCE / total)) for w in words]
    seeds, item_numbers, places = [], [], []
    for i, item in enumerate(words):
        size = min(SEED_WORDS, len(item))
        grams = sequences(item, size) if size else item
        if not len(grams):
            continue
        chance = np.convolve(shares[np.searchsorted(known, item)], np.ones(size), "valid")
        least = np.sort(chance)[min(max(LEAST_SEEDS, len(chance) // 2), len(chance)) - 1]
        # An item that must occur whole needs one seed.
        whole = by_chance[i] or len(item) <= LEAST_WORDS
        at = np.array([chance.argmin()]) if whole else np.flatnonzero(chance <= max(rare, least))
        seeds.append(grams[at])
        item_numbers.append(np.full(len(at), i))
        places.append(at)
    joined = [np.concatenate([*x, np.zeros(0, kind)]).astype(kind) for x, kind in ((seeds, np.uint64), (item_numbers, np.int64), (places, np.int64))]
    order = np.argsort(joined[0], kind="stable")
    maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
    maybe[joined[0] >> np.uint64(64 - _FILTER_BITS)] = True
    return Benchmark(ids, words, by_chance, *(x[order] for x in joined), maybe)


def benchmark_blocks(benchmark: DataFrame, texts: DataFrame) -> list[Broadcast]:
    """The items of ``benchmark(item_id, text)`` in blocks of about ``BLOCK_CHARS`` characters."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(_load(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b), texts)) for b in range(blocks)]


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman on words: best score, and the range of ``text`` it covers.

    A match scores 1; a mismatch or gap costs 1.
    """
    columns = np.arange(len(text) + 1)
    row, begun = np.zeros(len(text) + 1, dtype=np.int64), columns.copy()
    best = (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(text == word, 1, -1)
        above = row - 1
        after, start = above.copy(), begun.copy()
        better = diagonal > after[1:]
        after[1:][better], start[1:][better] = diagonal[better], begun[:-1][better]
        fresh = after <= 0
        after[fresh], start[fresh] = 0, columns[fresh]
        # A gap in the item moves right at a cost of 1 per word: a running maximum of value plus column.
        lifted = after + columns
        source = np.maximum.accumulate(np.where(lifted == np.maximum.accumulate(lifted), columns, 0))
        row, begun = lifted[source] - columns, start[source]
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), int(begun[end]), end)
    return best


def find_leaks(column: pa.Array, benchmark: Benchmark) -> Iterator[Leak]:
    """Items of a benchmark block in an array of texts, each item once per text."""
    sizes = sorted({min(SEED_WORDS, len(w)) for w in benchmark.words} - {0})
    for lo, hashes, bounds in _words(column):
        hits: dict[tuple[int, int], list[int]] = {}
        for size in sizes:
            grams = sequences(hashes, size)
            at = np.flatnonzero(benchmark.maybe[grams >> np.uint64(64 - _FILTER_BITS)])
            first = np.searchsorted(benchmark.seeds, grams[at])
            last = np.searchsorted(benchmark.seeds, grams[at], side="right")
            rows = np.searchsorted(bounds, at, side="right") - 1
            inside = (last > first) & (at + size <= bounds[rows + 1])
            for place, row, a, b in zip(at[inside], rows[inside], first[inside], last[inside], strict=True):
                for k in range(a, b):
                    hits.setdefault((int(row), int(benchmark.items[k])), []).append(int(place - benchmark.places[k]))
        for (row, item), begins in hits.items():
            words, size = benchmark.words[item], len(benchmark.words[item])
            begins, best = sorted(set(begins)), (0, 0, 0)
            if benchmark.by_chance[item] or size <= LEAST_WORDS:
                inside = (b for b in begins if bounds[row] <= b <= bounds[row + 1] - size)
                begin = next((b for b in inside if np.array_equal(hashes[b : b + size], words)), None)
                if begin is not None:
                    yield Leak(lo + row, item, 1.0, begin - int(bounds[row]), begin + size - int(bounds[row]))
                continue
            slack, start = size // 2 + 1, 0
            for i in range(1, len(begins) + 1):
                if i == len(begins) or begins[i] - begins[i - 1] > size:
                    lowest = max(int(bounds[row]), begins[start] - slack)
                    highest = min(int(bounds[row + 1]), begins[i - 1] + size + slack)
                    score, a, b = align(hashes[lowest:highest], words)
                    if score > best[0]:
                        best = (score, lowest + a, lowest + b)
                    start = i
            if best[0] >= max(LEAST_SCORE * size, LEAST_WORDS):
                yield Leak(lo + row, item, best[0] / size, best[1] - int(bounds[row]), best[2] - int(bounds[row]))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents.

    Takes ``docs(doc_id, text)`` and ``benchmark(item_id, text)``. Returns ``doc_id``,
    ``item_id``, ``score`` (aligned words less mismatches and gaps, as a share of the item),
    ``first_word`` and ``last_word`` (exclusive) of the passage, and ``by_chance``, whether a
    corpus of this size probably has the item's words in this order by chance. Such items, and
    those of up to ``LEAST_WORDS`` words, must occur whole. A document has one row per item.
    Null and empty texts match nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    results = []
    for block in benchmark_blocks(benchmark, docs):

        def run(batches: Iterator[pa.RecordBatch], block: Broadcast = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(find_leaks(batch["text"], block.value))
                columns = [batch["doc_id"].take(pa.array([x.row for x in found], pa.int64())), pa.array([block.value.ids[x.item] for x in found], pa.int64())]
                columns += [pa.array([x[k] for x in found], kind) for k, kind in ((2, pa.float64()), (3, pa.int64()), (4, pa.int64()))]
                columns.append(pa.array([block.value.by_chance[x.item] for x in found], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "score", "first_word", "last_word", "by_chance"])

        results.append(texts.mapInArrow(run, "doc_id long, item_id long, score double, first_word long, last_word long, by_chance boolean"))
    result = results[0]
    for more in results[1:]:
        result = result.unionByName(more)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = DROP_WORDS) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item of ``least_words`` words; all columns stay."""
    clean = docs
    for block in benchmark_blocks(benchmark, docs):

        def run(batches: Iterator[pa.RecordBatch], block: Broadcast = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                found = find_leaks(batch["text"], block.value)
                keep[[x.row for x in found if len(block.value.words[x.item]) >= least_words]] = False
                yield batch.filter(pa.array(keep))

        clean = clean.mapInArrow(run, docs.schema)
    return clean


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return contaminated(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
