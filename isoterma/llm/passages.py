"""Passages that repeat across documents, exactly or with edits.

Every document gives seeds: hashes of ``SEED_WORDS`` words in a row, the smallest of each
window, so that equal stretches of text give equal seeds. All occurrences of a seed are matched
with its first place in one document that has it, not with each other, which keeps their number
in proportion to the text. The matches of two documents are chained: ordered in both texts, with a cost for
gaps, the best predecessor found in a Fenwick tree. Chains are aligned word by word between
and around their seeds and cut where the texts differ, and passages of enough words are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isoterma.llm.decontamination import align
from isoterma.llm.grouping import saved, with_keys
from isoterma.llm.words import NON_WORD, mix, sequences, text_bytes, words_by_row

SEED_WORDS, WINDOW = 6, 12
#: Words between seeds cost this much each; a seed adds ``SEED_WORDS``.
GAP_COST = 0.1
#: Gaps between seeds longer than this end an alignment.
LONGEST_GAP = 100
#: Words around a chain that its passage can grow into. Equal words beyond have seeds of their own.
MARGIN = 50
#: Words of a repeated passage, at least.
LEAST_WORDS = 50
#: Share of a passage's words that its source must have in the same order.
LEAST_IDENTITY = 0.7


def _words(column: pa.Array) -> Iterator[np.ndarray]:
    for _, hashes, bounds in words_by_row(text_bytes(pc.utf8_lower(column)), NON_WORD):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield hashes[a:b]


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest word sequence of every window, with its place.

    Of equal ones within ``WINDOW`` words, as in runs of one word, the first is enough: passages grow around it.
    """
    grams = sequences(words, SEED_WORDS)
    if not len(grams):
        return grams, np.zeros(0, np.int64)
    width = min(WINDOW, len(grams))
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)
    places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    found = grams[places]
    _, first = np.unique(mix(found + (places // WINDOW).astype(np.uint64)), return_index=True)
    return found[first], places[first]


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every seed with its place; ``first`` marks the first place of a seed in its document."""
    for batch in batches:
        keys, counts, hashes, places, firsts = batch["key"].to_numpy(), [], [], [], []
        for words in _words(batch["text"]):
            found, at = seeds(words)
            order = np.argsort(at)
            found, at = found[order], at[order]
            first = np.zeros(len(found), bool)
            first[np.unique(found, return_index=True)[1]] = True
            counts.append(len(found))
            firsts.append(first)
            hashes.append(found.view(np.int64))
            places.append(at)
        columns = [
            np.repeat(keys, counts),
            np.concatenate([*hashes, np.zeros(0, np.int64)]),
            np.concatenate([*places, np.zeros(0, np.int64)]).astype(np.int32),
            np.concatenate([*firsts, np.zeros(0, bool)]),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "seed", "place", "first"])


def chains(places: np.ndarray, sources: np.ndarray) -> list[np.ndarray]:
    """Chains of matches that ascend in both texts, as indexes into the matches; each match is in one.

    The best chain of each start is taken, and the matches left over are chained again.
    """
    found, left = [], np.arange(len(places))
    while len(left):
        best = [left[chain] for chain in _best_chains(places[left], sources[left])]
        found += best
        left = np.setdiff1d(left, np.concatenate(best), assume_unique=True)
    return found


def _best_chains(places: np.ndarray, sources: np.ndarray) -> list[np.ndarray]:
    """The best chain of each start."""
    order = np.lexsort((-sources, places))
    ranks = np.unique(sources, return_inverse=True)[1] + 1
    size = int(ranks.max()) + 1
    # Fenwick tree of prefix maxima over source places: (score with the gap cost taken back, match).
    tree: list[tuple[float, int]] = [(-1e18, -1)] * size
    score, before, root = [0.0] * len(places), [-1] * len(places), list(range(len(places)))
    for i in order.tolist():
        toll, best, k = GAP_COST * (int(places[i]) + int(sources[i])), (-1e18, -1), int(ranks[i]) - 1
        while k > 0:
            best = max(best, tree[k])
            k -= k & -k
        joined = best[0] - toll
        score[i] = SEED_WORDS + max(0.0, joined)
        if joined > 0:
            before[i], root[i] = best[1], root[best[1]]
        entry, k = (score[i] + toll, i), int(ranks[i])
        while k < size:
            if tree[k] < entry:
                tree[k] = entry
            k += k & -k
    ends: dict[int, int] = {}
    for i, start in enumerate(root):
        if start not in ends or score[i] > score[ends[start]]:
            ends[start] = i
    found = []
    for i in ends.values():
        chain = [i]
        while before[chain[-1]] >= 0:
            chain.append(before[chain[-1]])
        found.append(np.array(chain[::-1]))
    return found


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for key, source, matches in zip(batch["key"].to_pylist(), batch["source"].to_pylist(), batch["matches"], strict=True):
            places, sources = (matches.values.field(k).to_numpy() for k in ("place", "source_place"))
            # Matches arrive in any order, on which ties between chains must not depend.
            order = np.lexsort((sources, places))
            places, sources = places[order], sources[order]
            for chain in chains(places, sources):
                rows.append((key, source, places[chain], sources[chain]))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=["key", "source", "places", "source_places"])


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two arrays share at their beginnings."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size


class Part(NamedTuple):
    """A stretch of text that its source has too: its range, its equal words, and those in the gap before it.

    ``between`` is None where the gap is too long to be part of a passage.
    """

    first: int
    last: int
    equal: int
    between: int | None

    def spare(self) -> float:
        """Equal words beyond those that a passage of this length needs."""
        return self.equal - LEAST_IDENTITY * (self.last - self.first)


def _joined(parts: list[Part]) -> list[Part]:
    """Join neighbours over the words between them, the shortest gaps first.

    What is joined keeps ``LEAST_IDENTITY``. Parts that are long enough by themselves are
    joined only if neither has to make up for the gap alone, as in a local alignment.
    """
    for limit in sorted({max(0, b.first - a.last) for a, b in pairwise(parts) if b.between is not None}):
        held: list[Part] = []
        for part in parts:
            held.append(part)
            while len(held) > 1 and held[-1].between is not None and held[-1].first - held[-2].last <= limit:
                a, b = held[-2:]
                both = Part(a.first, b.last, a.equal + b.between + b.equal, a.between)
                short = min(a.last - a.first, b.last - b.first) < LEAST_WORDS
                if both.spare() < (0 if short else max(a.spare(), b.spare())):
                    break
                held[-2:] = [both]
        parts = held
    return parts


def aligned_passages(text: np.ndarray, source: np.ndarray, places: np.ndarray, source_places: np.ndarray) -> list[Part]:
    """Align a chain, and cut it where the texts differ too much.

    Around seeds, parts grow as far as words are equal; the words left between them are aligned.
    """
    parts: list[Part] = []
    end = source_end = 0
    for place, source_place in zip(places.tolist(), source_places.tolist(), strict=True):
        a, b = text[end:place], source[source_end:source_place]
        after = _same(a, b) if parts else 0
        a, b = a[after:], b[after:]
        back = _same(a[::-1], b[::-1])
        a, b = a[: len(a) - back], b[: len(b) - back]
        first, last = max(end, place) - back, max(end, place + SEED_WORDS)
        if parts:
            parts[-1] = parts[-1]._replace(last=end + after, equal=parts[-1].equal + after)
        if parts and not len(a) and not len(b):
            parts[-1] = parts[-1]._replace(last=last, equal=parts[-1].equal + last - first)
        else:
            near = max(len(a), len(b)) <= LONGEST_GAP
            between = (align(a, b)[0] if len(a) and len(b) else 0) if parts and near else None
            parts.append(Part(first, last, last - first, between))
        end, source_end = last, max(source_end, source_place + SEED_WORDS)
    more = _same(text[end:], source[source_end:])
    parts[-1] = parts[-1]._replace(last=end + more, equal=parts[-1].equal + more)
    return _joined(parts)


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for start in range(0, batch.num_rows, 64):
            for row in batch.slice(start, 64).to_pylist():
                text, source = (np.frombuffer(row[k], np.uint32) for k in ("words", "source_words"))
                places, source_places = np.array(row["places"]) - row["start"], np.array(row["source_places"]) - row["source_start"]
                for part in aligned_passages(text, source, places, source_places):
                    rows.append((row["key"], row["doc_id"], row["source_id"], row["start"] + part.first, row["start"] + part.last, part.equal))
        names = ["key", "doc_id", "source_id", "first_word", "last_word", "equal"]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(len(names))], names=names)


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [(w >> np.uint64(32)).astype(np.uint32).tobytes() for w in _words(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["key"], batch["doc_id"], pa.array(codes, pa.binary())], names=["key", "doc_id", "words"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join a document's passages that overlap or touch, whatever their sources."""
    names = ["doc_id", "first_word", "last_word", "identity", "sources"]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()))
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, found in zip(batch["doc_id"].to_pylist(), batch["found"].to_pylist(), strict=True):
            held: list[dict] = []
            for p in [*sorted(found, key=lambda p: (p["first_word"], p["last_word"])), None]:
                if held and (p is None or p["first_word"] > held[-1]["last_word"] + SEED_WORDS):
                    first, last = held[0]["first_word"], held[-1]["last_word"]
                    if last - first >= LEAST_WORDS:
                        size = sum(h["size"] for h in held)
                        rows.append((doc_id, first, last, sum(h["equal"] for h in held) / size, sorted({h["source_id"] for h in held if h["source_id"] is not None})))
                    held = []
                if p is not None:
                    reach = max(p["last_word"], held[-1]["last_word"] if held else 0)
                    held.append(p | {"size": p["last_word"] - p["first_word"], "last_word": reach})
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)


def _chain_end(key: str, places: str, copy: bool) -> Column:
    """One of a chain's two documents, and which of its words the chain can need."""
    start = F.greatest(F.lit(0), F.element_at(places, 1) - MARGIN)
    size = F.element_at(places, -1) + SEED_WORDS + MARGIN - start
    return F.struct(F.col(key).alias("node"), F.lit(copy).alias("copy"), start.alias("from"), size.alias("size"))


def _with_words(chained: DataFrame, words: DataFrame) -> DataFrame:
    """Both texts of each chain, cut to the words around it.

    Documents move once, by key; only cut texts move on to their chains.
    """
    ends = chained.withColumn("end", F.explode(F.array(_chain_end("key", "places", True), _chain_end("source", "source_places", False))))
    cut = ends.join(words.withColumnRenamed("key", "node"), F.col("end.node") == F.col("node"))
    cut = cut.withColumn("words", F.substring("words", 4 * F.col("end.from") + 1, 4 * F.col("end.size")))
    copy = F.col("end.copy")
    return cut.groupBy("key", "source", "places", "source_places").agg(
        F.max(F.when(copy, F.col("doc_id"))).alias("doc_id"),
        F.max(F.when(copy, F.col("words"))).alias("words"),
        F.max(F.when(copy, F.col("end.from"))).alias("start"),
        F.max(F.when(~copy, F.col("doc_id"))).alias("source_id"),
        F.max(F.when(~copy, F.col("words"))).alias("source_words"),
        F.max(F.when(~copy, F.col("end.from"))).alias("source_start"),
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``LEAST_WORDS`` words or more that another document has too.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``first_word`` and ``last_word`` (exclusive), ``identity`` (the share of equal words) and
    ``sources`` (ids of documents that have the passage, or parts of it, too). Of all documents with
    a passage, one serves the others as source and is named by them only. Null and short
    texts have no passages. Rows that repeat both id and text count as one document.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    found = keyed.select("key", "text").mapInArrow(_seeds, "key long, seed long, place int, first boolean")
    shared = found.where("first").groupBy("seed").agg(F.min("key").alias("source"), F.max("key").alias("_last"), F.min_by("place", "key").alias("source_place"))
    # Written first, so that the join can split a seed that very many documents have.
    shared = saved(shared.where("source < _last").drop("_last"))
    matches = found.drop("first").join(shared, "seed").where("key <> source")
    by_pair = matches.groupBy("key", "source").agg(F.collect_list(F.struct("place", "source_place")).alias("matches"))
    chained = saved(by_pair.mapInArrow(_chained, "key long, source long, places array<int>, source_places array<int>"))
    needed = saved(chained.select(F.explode(F.array("key", "source")).alias("key")).distinct())
    words = with_keys(keyed, needed, "key").mapInArrow(_word_codes, "key long, doc_id long, words binary")
    if not keyed.groupBy("key").count().where("count > 1").isEmpty():
        words = saved(words.dropDuplicates(["key"]))
    aligned = _with_words(chained, words).mapInArrow(
        _aligned, "key long, doc_id long, source_id long, first_word long, last_word long, equal long"
    )
    by_document = aligned.groupBy("key", "doc_id").agg(F.collect_list(F.struct("source_id", "first_word", "last_word", "equal")).alias("found"))
    return by_document.select("doc_id", "found").mapInArrow(_merged, "doc_id long, first_word long, last_word long, identity double, sources array<long>")


def document_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated passages of the ``documents`` table."""
    return repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
