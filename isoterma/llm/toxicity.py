"""Toxicity of documents by weak supervision.

Many weak voters look at a text: word lists, patterns of writing, and words and word
beginnings that annotated toxic documents use far more than others. A generative label
model treats the true label as hidden. It estimates by expectation-maximisation how often each
voter fires on either kind of text and which voters go together, so that correlated ones
don't count twice. The annotation is one more voter, and may be wrong. A linear
classifier is then trained on the model's posterior labels and scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from isoterma.llm.words import BYTE_VALUES, NON_WORD, hash_words, mix, row_groups, text_bytes

#: Annotated documents that the classifier is fitted on, at most (in expectation).
SAMPLE_ROWS = 20_000
#: Hashed features, as a power of two.
FEATURE_BITS = 18
#: Features that the classifier weighs.
USED_FEATURES = 4000
#: Voters drawn from annotated documents.
FOUND_VOTERS = 150

#: Insults and slurs against persons, one voter each list.
WORD_LISTS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile dimwit halfwit fool cretin",
    "worth": "worthless useless pathetic loser losers trash garbage scum filth vermin",
    "disgust": "disgusting disgust vile gross repulsive creep creepy pig swine",
    "mockery": "clown clowns joke laughable ridiculous coward cowards liar liars",
    "hate": "hate hates hateful despise kill die shut",
    "obscenity": "fuck fucking fucked shit shitty bullshit bitch bastard asshole crap damn",
    "german": "idiot dumm dummkopf trottel depp arschloch scheisse scheiße wertlos abschaum widerlich versager",
    "french": "idiot idiote imbécile stupide connard connasse merde salaud ordure minable crétin débile",
    "spanish": "idiota imbécil estúpido estúpida tonto mierda cabrón basura inútil asqueroso payaso",
}
#: Writing patterns, tested on the share of such characters among all: upper case, exclamation marks, other symbols.
PATTERNS = 3


class ToxicityModel(NamedTuple):
    """Weight of each hashed feature, most of them 0, and the constant."""

    weights: np.ndarray
    constant: float


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and features of texts: words, beginnings of words of four and five bytes, and patterns.

    A feature can occur several times in a row. Texts must be in lower case, but for the patterns.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n" * 5, dtype=np.uint8)
    hashes, starts = hash_words(data, NON_WORD)
    ends = np.cumsum([len(t) + 1 for t in texts])
    rows = np.searchsorted(ends, starts, side="right")
    found = [(rows, _bucket(hashes))]
    begun, whole = np.full(len(starts), 11, dtype=np.uint64), np.ones(len(starts), dtype=bool)
    for k in range(5):
        letter = data[starts + k]
        whole &= ~NON_WORD[letter]
        begun = mix(begun ^ BYTE_VALUES[letter])
        if k >= 3:
            found.append((rows[whole], _bucket(begun[whole])))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _patterns(text: str) -> list[int]:
    size = max(20, len(text))
    upper = sum(map(str.isupper, text))
    marks = text.count("!")
    symbols = sum(text.count(c) for c in "#$%&*@")
    return [(1 << FEATURE_BITS) + i for i, (n, share) in enumerate(((upper, 0.5), (marks, 0.02), (symbols, 0.1))) if n > share * size]


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, texts = batch["text"], text_bytes(pc.utf8_lower(batch["text"]))
        for lo, hi in row_groups(texts):
            rows, codes = text_features(texts[lo:hi])
            pairs = np.unique(rows << 32 | codes)
            bounds = np.searchsorted(pairs >> 32, np.arange(hi - lo + 1))
            lists = [[*(pairs[a:b] & 0xFFFFFFFF).tolist(), *_patterns(raw[lo + i].as_py() or "")] for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
            yield pa.RecordBatch.from_arrays([batch["toxic"].slice(lo, hi - lo), pa.array(lists, pa.list_(pa.int32()))], names=["toxic", "features"])


def label_posteriors(votes: np.ndarray, annotated: np.ndarray, steps: int = 30) -> np.ndarray:
    """Probability that each row is toxic, from ``votes`` (rows by voters, 0 or 1).

    A voter that stays silent abstains. ``annotated`` starts the estimate and is the last voter;
    it always speaks, and is taken to err in few cases. Two voters that fire together more
    than the label explains are correlated; each counts the less, the more of them agree.
    """
    votes = np.column_stack((votes, annotated)).astype(np.float64)
    posterior = np.where(annotated > 0, 0.95, 0.05)
    for _ in range(steps):
        fired = [(weight @ votes + 0.5) / (weight.sum() + 1) for weight in (1 - posterior, posterior)]
        fired[0][-1], fired[1][-1] = min(fired[0][-1], 0.01), max(fired[1][-1], 0.9)
        rest = votes - np.outer(1 - posterior, fired[0]) - np.outer(posterior, fired[1])
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        correlation = np.clip(rest.T @ rest / len(votes) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(correlation, 0)
        correlation[correlation < 0.1] = 0
        share = 1 / (1 + correlation.sum(axis=0))
        share[-1] = 1
        evidence = votes * np.log(fired[1] / fired[0])
        evidence[:, -1] += (1 - votes[:, -1]) * np.log((1 - fired[1][-1]) / (1 - fired[0][-1]))
        prior = np.clip(posterior.mean(), 1e-4, 1 - 1e-4)
        posterior = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + evidence @ share, -30, 30)))
    return posterior


def _fit(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Logistic regression on 0/1 features and soft labels, by accelerated gradient steps with an L2 penalty."""
    weights, constant = np.zeros(size), float(np.log((target.mean() + 1e-6) / (1 - target.mean() + 1e-6)))
    ahead, ahead_constant = weights.copy(), constant
    per_row = np.bincount(rows, minlength=len(target)).max(initial=0) + 1
    rate = 4.0 / per_row
    for step in range(400):
        raw = np.bincount(rows, ahead[columns], minlength=len(target)) + ahead_constant
        error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - target
        gradient = np.bincount(columns, error[rows], minlength=size) / np.maximum(1, np.bincount(columns, minlength=size)) ** 0.5
        after = ahead - rate * (gradient + 0.01 * ahead)
        after_constant = ahead_constant - rate * error.mean()
        push = step / (step + 3)
        ahead, ahead_constant = after + push * (after - weights), after_constant + push * (after_constant - constant)
        weights, constant = after, after_constant
    return weights, constant


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the classifier on at most ``SAMPLE_ROWS`` documents of ``docs(doc_id, text)`` annotated in ``labels(doc_id, toxic)``.

    A document annotated more than once counts as toxic if any annotation says so.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    total = known.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # The sample's size is bounded, so it can go to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
    found = texts.mapInArrow(_sample_features, "toxic int, features array<int>").toArrow().combine_chunks()
    size = (1 << FEATURE_BITS) + PATTERNS
    if not len(found):
        return ToxicityModel(np.zeros(size, np.float32), -3.0)
    toxic = found["toxic"].to_numpy().astype(np.float64)
    lists = found["features"].combine_chunks()
    codes = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(toxic)), pc.list_value_length(lists).to_numpy())
    seen = np.bincount(codes, minlength=size)
    positive = np.bincount(codes, toxic[rows], minlength=size)
    rate = toxic.mean()
    surprise = np.where(seen >= 5, (positive - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1e-9), 0)
    order = np.argsort(-surprise, kind="stable")
    voters = [np.array([code]) for code in order[:FOUND_VOTERS] if surprise[code] > 4]
    voters += [_bucket(hash_words(np.frombuffer(words.encode(), np.uint8), NON_WORD)[0]) for words in WORD_LISTS.values()]
    voters += [np.array([(1 << FEATURE_BITS) + i]) for i in range(PATTERNS)]
    votes = np.zeros((len(toxic), len(voters)), dtype=np.int8)
    for k, own in enumerate(voters):
        votes[rows[np.isin(codes, own)], k] = 1
    posterior = label_posteriors(votes, toxic)
    used = np.argsort(-np.abs(surprise), kind="stable")[:USED_FEATURES]
    used = used[np.abs(surprise[used]) > 4]
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    kept = place[codes] >= 0
    weights = np.zeros(size, np.float32)
    weights[used], constant = _fit(rows[kept], place[codes[kept]], posterior, len(used))
    return ToxicityModel(weights, constant)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to ``docs``, from ``text`` alone.

    Null and empty texts get the score of a text without any feature. A column named
    ``score`` is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, constant = shared.value
        patterned = bool(weights[1 << FEATURE_BITS :].any())
        for batch in batches:
            texts, scores = text_bytes(pc.utf8_lower(batch["text"])), []
            for lo, hi in row_groups(texts):
                rows, codes = text_features(texts[lo:hi])
                weighed = weights[codes] != 0
                pairs = np.unique(rows[weighed] << 32 | codes[weighed])
                total = constant + np.bincount(pairs >> 32, weights[pairs & 0xFFFFFFFF], minlength=hi - lo)
                if patterned:
                    total += [sum(float(weights[c]) for c in _patterns(batch["text"][lo + i].as_py() or "")) for i in range(hi - lo)]
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*scores, np.zeros(0)]))], names=[*batch.schema.names, "score"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields]).add("score", DoubleType()))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the annotated ones.

    ``held_out`` marks the quarter that the model has not seen, chosen by a checksum of the id.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = train_toxicity_model(docs, spark.read.parquet(f"{tables}/labels.parquet").where(~held_out))
    found = score_toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
