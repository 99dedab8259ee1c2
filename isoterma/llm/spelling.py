"""Spelling variants of the words of a corpus, found by blocked Gram matrices.

One inserted, deleted or replaced letter changes a word's letter counts by a squared
distance of two at most. Within a block of words, one matrix product gives all these
distances, and only the pairs at most two apart are compared letter by letter.

A block holds words of one length and the words one letter longer. Letters are also
counted in a few classes: words meet only if their class counts agree once the odd
letter is taken out. Blocks that are too heavy are split, so none outgrows a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoterma.llm.grouping import comparison_blocks, saved
from isoterma.llm.words import text_bytes

#: Letters as they stand in a text whose A-Z are lower-cased.
LETTERS = "a-zÀ-ÿ"

#: Characters of text taken apart at once; longer texts are cut between words.
PIECE = 1 << 20

#: Documents that a task takes at once.
ROWS = 512

#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 100_000

#: Classes in which letters are counted to place words in blocks.
CLASSES = 6

#: Characters in each part of a block; short words count as ``SHORT``.
BLOCK_CHARS, SHORT = 1 << 16, 16

#: Gram matrix entries computed at once.
MATRIX = 1 << 20

_GAP = re.compile(f"[^{LETTERS}]")


def pieces(text: bytes) -> Iterator[str]:
    """The text with A-Z lower-cased, cut between words into pieces of about ``PIECE`` characters."""
    lower = text.lower().decode("utf-8", "replace")
    at = 0
    while at < len(lower):
        gap = _GAP.search(lower, at + PIECE)
        end = gap.start() if gap else len(lower)
        yield lower[at:end]
        at = end


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``ROWS``, so that few texts are copied at a time."""
    for batch in batches:
        yield from (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS))


def _word_counter(least_length: int):
    find = re.compile(f"[{LETTERS}]{{{least_length},}}").findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        for batch in small_batches(batches):
            for text in text_bytes(batch["text"]):
                for piece in pieces(text):
                    counts.update(find(piece))
                    if len(counts) > HELD_WORDS:
                        yield counted()
                        counts.clear()
        yield counted()

    return run


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``(word, n)``: runs of letters in ``text`` with their number of occurrences; A-Z count as a-z."""
    found = docs.select("text").mapInArrow(_word_counter(least_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word in the block of its own class counts, and in those with one letter of a class less.

    ``lacks`` names that class; it is -1 in the word's own block.
    """
    for batch in batches:
        words = batch["word"].to_pylist()
        if not words:
            continue
        lengths = np.array([len(w) for w in words])
        codes = np.array([ord(c) for c in "".join(words)], dtype=np.int64)
        rows = np.repeat(np.arange(len(words)), lengths)
        own = np.bincount(rows * CLASSES + codes % CLASSES, minlength=len(words) * CLASSES).reshape(-1, CLASSES)
        for lacks in range(-1, CLASSES):
            kept = np.arange(len(words)) if lacks < 0 else np.flatnonzero(own[:, lacks])
            counts = own[kept].copy()
            if lacks >= 0:
                counts[:, lacks] -= 1
            blocks = pa.FixedSizeListArray.from_arrays(pa.array(counts.ravel(), pa.int32()), CLASSES).cast(pa.list_(pa.int32()))
            part = batch.take(pa.array(kept))
            yield pa.RecordBatch.from_arrays(
                [blocks, pa.array(np.full(len(kept), lacks), pa.int32()), part["word"], part["n"]], names=["counts", "lacks", "word", "n"]
            )


def one_edit(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether two words of character codes differ by one edit; ``b`` has one letter more where ``longer`` is set.

    Words are rows of one width; the shorter ones end in zeros.
    """
    same = a == b
    replaced = (~same).sum(axis=1) == 1
    width = a.shape[1]
    before = np.where(same.all(axis=1), width, (~same).argmax(axis=1))
    shifted = a[:, : width - 1] == b[:, 1:]
    after = np.where(shifted.all(axis=1), width - 1, (~shifted[:, ::-1]).argmax(axis=1))
    return np.where(longer, before + after >= width - 1, replaced)


def _near_pairs(words: np.ndarray, lacks: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of near words, one from ``left`` and one from ``right``, each pair once."""
    lengths = np.char.str_len(words)
    codes = words.view(np.uint32).reshape(len(words), -1)
    letters, index = np.unique(codes, return_inverse=True)
    kinds = min(len(letters), 128)
    exact = np.float32 if lengths.max() < 4096 else np.float64
    cells = np.arange(len(words))[:, None] * kinds + index.reshape(codes.shape) % kinds
    counts = np.bincount(cells[codes > 0], minlength=len(words) * kinds).reshape(-1, kinds).astype(exact)
    norms = (counts * counts).sum(axis=1)
    step = max(1, MATRIX // max(len(right), 1))
    for at in range(0, len(left), step):
        some = left[at : at + step]
        distance = norms[some][:, None] + norms[right] - 2 * (counts[some] @ counts[right].T)
        i, j = np.nonzero(distance <= 2)
        i, j = some[i], right[j]
        # Words that lack a letter of the same class meet in the block of their own counts.
        met = (lacks[i] < 0) | (lacks[i] != lacks[j])
        if left is right:
            met &= i < j
        i, j = i[met], j[met]
        few = max(1, MATRIX // codes.shape[1])
        for k in range(0, len(i), few):
            a, b = i[k : k + few], j[k : k + few]
            swap = lengths[a] > lengths[b]
            a, b = np.where(swap, b, a), np.where(swap, a, b)
            near = one_edit(codes[a], codes[b], lengths[b] > lengths[a])
            yield a[near], b[near]


def _compare(table: pa.Table) -> pa.Table:
    """For each word of a block: its near words there, and the most frequent of them."""
    n, lacks, side = (table[k].to_numpy() for k in ("n", "lacks", "side"))
    within = table["x"][0].as_py() == table["y"][0].as_py()
    words = np.array(table["word"].to_pylist())
    first = np.flatnonzero(side == 0)
    second = first if within else np.flatnonzero(side == 1)
    pairs = list(_near_pairs(words, lacks, first, second)) if len(first) and len(second) else []
    a, b = (np.concatenate([np.zeros(0, np.int64), *found]) for found in (zip(*pairs, strict=True) if pairs else ([], [])))
    a, b = np.concatenate((a, b)), np.concatenate((b, a))
    alphabetical = np.argsort(np.argsort(words, kind="stable"), kind="stable")
    order = np.lexsort((alphabetical[b], -n[b], a))
    a, b = a[order], b[order]
    word, at, times = np.unique(a, return_index=True, return_counts=True)
    texts = table["word"]
    return pa.table(
        {"word": texts.take(pa.array(word)), "n_near": times.astype(np.int64), "near_n": n[b[at]], "near": texts.take(pa.array(b[at]))}
    )


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)`` for each word one edit away from others: how many, and the most frequent.

    Of equally frequent ones, ``near`` is the first in code-point order. Takes distinct words with their ``n``.
    """
    placed = words.select("word", "n").mapInArrow(_place, "counts array<int>, lacks int, word string, n long")
    placed = placed.withColumn("weight", F.greatest(F.length("word"), F.lit(SHORT)))
    blocks = comparison_blocks(placed, "counts", "word", "weight", BLOCK_CHARS)
    members = blocks.select("block", "block.x", "block.y", "side", "lacks", "word", "n")
    found = members.groupBy("block").applyInArrow(_compare, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best")).select(
        "word", "n_near", F.col("_best.word").alias("near"), (-F.col("_best.n")).alias("near_n")
    )


def with_roots(words: DataFrame) -> DataFrame:
    """Adds ``root``, the last word that ``form`` leads to; a word without a form is its own root.

    Each pass doubles the steps followed. Forms must not lead in a circle.
    """
    ends = saved(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        after = saved(ends.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        ends = after.drop("_moved")
        if after.where("_moved").isEmpty():
            break
    return words.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, least_ratio: float = 2) -> DataFrame:
    """Words of ``text`` with the more frequent spelling that each is probably a variant of.

    Returns for every word of ``least_length`` letters and ``least_count`` occurrences: ``word``; ``form``, its
    most frequent near word if that is ``least_ratio`` times as frequent, else null; ``root``, where following
    forms ends; ``n`` occurrences; ``n_near`` near words; ``form_n``, the form's occurrences. Words are near if one
    letter is inserted, deleted or replaced. Null and empty texts have no words; repeated rows count each time;
    an empty table gives an empty result. Other columns are ignored.
    """
    words = saved(word_counts(docs, least_length, least_count))
    judged = words.join(near_words(words), "word", "left")
    likelier = F.col("near_n") >= least_ratio * F.col("n")
    judged = saved(
        judged.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(likelier, F.col("near")).alias("form"),
            F.when(likelier, F.col("near_n")).alias("form_n"),
        )
    )
    return with_roots(judged).select("word", "form", "root", "n", "n_near", "form_n")
