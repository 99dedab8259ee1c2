"""Languages of documents, as a mixture estimated by expectation-maximisation.

A model holds, for each language, the log-likelihoods of letter sequences (four UTF-8
bytes, hashed into a fixed table). A document's words are draws from a mixture of
languages. Expectation-maximisation estimates the shares, and the number of languages is
the one with the best penalised likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from isoterma.llm.words import NON_WORD, return_memory, row_groups, text_bytes

#: Entries of a language's table of letter sequences, as a power of two.
TABLE_BITS = 16
#: Languages that a document can mix, at most.
MAX_LANGUAGES = 4
#: Steps of expectation-maximisation for each set of languages.
STEPS = 6
#: Log-likelihood that each further language costs, times the logarithm of the number of words.
PENALTY = 2.0
#: Rows of a batch that are worked on at once.
PART_ROWS = 512

UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Names of the languages and their log-likelihoods, of shape (2**TABLE_BITS, languages)."""

    languages: list[str]
    likelihoods: np.ndarray


def letter_sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter sequences, the offsets at which words begin among them, and at which texts begin among words."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    gap = NON_WORD[data] | (data - 48 < 10)
    clean = np.where(gap, np.uint8(32), data).astype(np.uint32)
    packed = clean.copy()
    for k in (1, 2, 3):
        packed[k:] |= clean[:-k] << np.uint32(8 * k)
    inside = ~gap
    starts = inside.copy()
    starts[1:] &= gap[:-1]
    codes = ((packed * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS))[inside]
    places = np.cumsum(inside)
    first = np.flatnonzero(starts)
    bounds = np.searchsorted(first, np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts]))))
    return codes, places[first] - 1, bounds


def _lowered(column: pa.Array) -> list[bytes]:
    return text_bytes(pc.utf8_lower(column))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of ``PART_ROWS``, so that only few texts are held in several forms at once."""
    for batch in batches:
        for first in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(first, PART_ROWS)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in _parts(batches):
        texts, languages = _lowered(batch["text"]), np.array(batch["lang"].to_pylist(), dtype=object)
        for lo, hi in row_groups(texts):
            for language in set(languages[lo:hi]):
                codes, _, _ = letter_sequences([t for t, name in zip(texts[lo:hi], languages[lo:hi], strict=True) if name == language])
                counts[language] = counts.get(language, 0) + np.bincount(codes, minlength=1 << TABLE_BITS)
    for language, found in counts.items():
        codes = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(codes), pa.string()), pa.array(codes, pa.int64()), pa.array(found[codes], pa.int64())], names=["lang", "code", "n"])
    return_memory()


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Count letter sequences over all rows of ``labelled(text, lang)`` whose language and text are known.

    What reaches the driver has one row per language and table entry, whatever the input's size.
    """
    known = labelled.select("text", "lang").where("lang is not null and text is not null")
    totals = known.mapInArrow(_counts, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(totals["lang"].to_pylist()))
    counts = np.zeros((1 << TABLE_BITS, len(languages)))
    place = {name: i for i, name in enumerate(languages)}
    counts[totals["code"].to_numpy(), [place[x] for x in totals["lang"].to_pylist()]] = totals["n"].to_numpy()
    counts += 0.5
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _shares(likelihood: np.ndarray, first: np.ndarray, counts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text and its log-likelihood, where only ``allowed`` languages occur."""
    shares = (allowed / allowed.sum(axis=1, keepdims=True)).astype(np.float32)
    ones = np.ones((likelihood.shape[1], 1), np.float32)
    for _ in range(STEPS):
        weighted = likelihood * np.repeat(shares, counts, axis=0)
        total = weighted @ ones + np.float32(1e-30)
        weighted /= total
        shares = np.add.reduceat(weighted, first, axis=0) / counts[:, None].astype(np.float32)
    return shares, np.add.reduceat(np.log(total[:, 0]), first, dtype=np.float64)


def _mixtures(words: np.ndarray, bounds: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Language shares of each text, with the best of some numbers of languages, which fall.

    ``words`` has the log-likelihoods of all texts' words in each language, ``bounds`` the places at which texts begin.
    """
    result = np.zeros((len(bounds) - 1, words.shape[1]))
    counts = np.diff(bounds)
    filled = np.flatnonzero(counts)
    if not len(filled) or not sizes:
        return result
    likelihood = np.exp(words - words.max(axis=1, keepdims=True))
    first, counts = bounds[:-1][filled], counts[filled]
    best = np.full(len(filled), -np.inf)
    shares, _ = _shares(likelihood, first, counts, np.ones((len(filled), words.shape[1])))
    for size in sizes:
        order = np.argsort(-shares, axis=1, kind="stable")
        allowed = np.zeros_like(shares)
        np.put_along_axis(allowed, order[:, :size], 1, axis=1)
        shares, fit = _shares(likelihood, first, counts, allowed)
        fit -= PENALTY * (size - 1) * np.log(counts + 1)
        better = fit >= best
        best[better] = fit[better]
        result[filled[better]] = shares[better]
    return result


def language_shares(texts: list[bytes], model: LanguageModel) -> np.ndarray:
    """Shares of the model's languages in each lower-case text; all zero where it has no words."""
    codes, starts, bounds = letter_sequences(texts)
    if not len(starts) or not model.languages:
        return np.zeros((len(texts), len(model.languages)))
    words = np.add.reduceat(model.likelihoods[codes], starts, axis=0)
    return _mixtures(words, bounds, list(range(min(MAX_LANGUAGES, len(model.languages)), 0, -1)))


def known_shares(texts: list[bytes], model: LanguageModel) -> np.ndarray:
    """Share of each lower-case text's words that its mixture of languages explains better than chance letters do.

    The mixture is estimated as in ``language_shares``, but may also have more than ``MAX_LANGUAGES`` languages: all
    of the model's, half of them, and so on.
    """
    codes, starts, bounds = letter_sequences(texts)
    n = len(model.languages)
    if not len(starts) or not n:
        return np.zeros(len(texts))
    words = np.add.reduceat(model.likelihoods[codes], starts, axis=0)
    many = [n >> k for k in range(n.bit_length()) if n >> k > MAX_LANGUAGES]
    shares = _mixtures(words, bounds, [*many, *range(min(MAX_LANGUAGES, n), 0, -1)])
    top = words.max(axis=1)
    mixed = np.exp(words - top[:, None]) * np.repeat(shares, np.diff(bounds), axis=0)
    fit = top + np.log(mixed.sum(axis=1) + 1e-30)
    chance = -TABLE_BITS * np.log(2) * np.diff(np.append(starts, len(codes)))
    known = np.concatenate(([0], np.cumsum(fit > chance)))
    return (known[bounds[1:]] - known[bounds[:-1]]) / np.maximum(1, np.diff(bounds))


def _predict(column: pa.Array, model: LanguageModel) -> tuple[list[str], list[float]]:
    """Main language of each text and its share."""
    names, scores = [], []
    texts = _lowered(column)
    for lo, hi in row_groups(texts):
        shares = language_shares(texts[lo:hi], model)
        for text, share in zip(texts[lo:hi], shares, strict=True):
            top = int(share.argmax()) if len(share) else 0
            found = len(share) and share[top] > 0 and any(c.isalpha() for c in text.decode())
            names.append(model.languages[top] if found else UNKNOWN)
            scores.append(min(1.0, float(share[top])) if found else 0.0)
    return names, scores


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, from ``text`` alone.

    ``lang_pred`` is the language with the largest share (the first by name if several
    have it) and ``score`` that share. Texts that are null or have no letter get ``und``
    and 0. Columns of these names are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _predict(batch["text"], shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*kept.schema.fields]).add("lang_pred", StringType()).add("score", DoubleType())
    return kept.mapInArrow(run, schema)


def drop_unidentified(docs: DataFrame, model: LanguageModel, least_share: float = 0.5) -> DataFrame:
    """``docs`` of whose words at least ``least_share`` are in the languages found in them, one or several; all columns stay.

    Each document's languages and their shares are estimated first. A word counts if this mixture
    explains it. Documents without letters go as well.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            texts, keep = _lowered(batch["text"]), []
            for lo, hi in row_groups(texts):
                shares = known_shares(texts[lo:hi], shared.value)
                keep += [bool(s > 0 and s >= least_share) and any(c.isalpha() for c in t.decode()) for t, s in zip(texts[lo:hi], shares, strict=True)]
            yield batch.filter(pa.array(keep, pa.bool_()))
        return_memory()

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from four fifths of them.

    ``held_out`` marks the fifth that the model has not seen, chosen by a checksum of the id.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
