"""Byte-pair encoding through a table of distinct words, and decoding through a table of pieces.

Texts are split at ASCII white space, which the tokenizer drops, so a text's ids are
its words' ids in order. Documents are taken in blocks. Each block numbers its distinct words
and sends them to the word table, which is spread by a hash of the word and encodes each
word once. The ids return to their blocks, where the words' positions turn them
into documents. A text's words never leave its block, only the list of distinct ones does.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from isoterma.llm.words import return_memory, text_bytes

#: Bytes of text in a block. Smaller blocks repeat more words in the shuffle; larger ones take more memory in each worker.
BLOCK_BYTES = 4 << 20
#: Words that the tokenizer encodes in one call.
CALL_WORDS = 1000


class Block(NamedTuple):
    """Documents that share a list of distinct words. ``numbers`` has each document's words as places in that list."""

    key: int
    ids: pa.Array
    words: list[bytes]
    numbers: np.ndarray
    counts: np.ndarray


def _pack(numbers: np.ndarray) -> bytes:
    """Compress 32-bit numbers, all first bytes before all second ones, as high bytes repeat most."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _block(batches: list[pa.RecordBatch]) -> Block:
    places: dict[bytes, int] = defaultdict(count().__next__)
    numbers, counts, digest = [], [], hashlib.blake2b(digest_size=8)
    for batch in batches:
        for text in text_bytes(batch["text"]):
            words = text.split()
            digest.update(b"%d " % len(text))
            digest.update(text)
            counts.append(len(words))
            numbers.append(np.fromiter(map(places.__getitem__, words), np.uint32, len(words)))
    ids = pa.concat_arrays([b["doc_id"] for b in batches])
    return Block(int.from_bytes(digest.digest(), "little", signed=True), ids, list(places), np.concatenate(numbers), np.array(counts))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    held, size = [], 0
    for batch in batches:
        start = 0
        for i, length in enumerate(pc.binary_length(batch["text"]).fill_null(0).to_pylist()):
            size += length
            if size >= BLOCK_BYTES:
                yield _block([*held, batch.slice(start, i + 1 - start)])
                held, size, start = [], 0, i + 1
        if start < batch.num_rows:
            held.append(batch.slice(start))
    if held:
        yield _block(held)


def _word_lists(buckets: int):
    """For each block and part of the word table: the words, and their numbers in the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            parts: list[list[int]] = [[] for _ in range(buckets)]
            # The table is spread by a checksum, which all Python processes agree on.
            for i, word in enumerate(block.words):
                parts[zlib.crc32(word) % buckets].append(i)
            rows = [(k, _pack(np.array(p, np.uint32)), pa.compress(b"\n".join(block.words[i] for i in p), codec="zstd", asbytes=True), sum(len(block.words[i]) + 1 for i in p) - 1) for k, p in enumerate(parts) if p]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), pa.array([block.key] * len(rows), pa.int64()), *(pa.array([r[k] for r in rows], kind) for k, kind in ((1, pa.binary()), (2, pa.binary()), (3, pa.int64())))],
                names=["bucket", "block", "numbers", "words", "size"],
            )
        return_memory()

    return run


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        values = [pa.array([block.key], pa.int64()), pa.array([_pack(block.numbers)], pa.binary()), pa.array([None], pa.binary()), pa.array([None], pa.binary())]
        lists = [pa.array([block.ids.to_pylist()], pa.list_(pa.int64())), pa.array([block.counts], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([*values, *lists], names=["block", "numbers", "lengths", "ids", "doc_ids", "counts"])
    return_memory()


def _ids_of(ids: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> tuple[bytes, bytes]:
    """Packed lengths and ids of some words, whose ids stand one after another in ``ids``."""
    ends, sizes = np.cumsum(lengths, dtype=np.int64), lengths[words].astype(np.int64)
    shift = np.repeat(ends[words] - sizes - (np.cumsum(sizes) - sizes), sizes)
    return _pack(lengths[words]), _pack(ids[np.arange(len(shift)) + shift])


@cache
def _tokenizer(file: str):
    """The tokenizer of a file, read once in each worker: reading it in every task makes workers grow."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_words(tokenizer_file: str):
    """Encode one part of the word table: each distinct word once, for all blocks that have it."""

    def run(table: pa.Table) -> pa.Table:
        tokenizer = _tokenizer(tokenizer_file)
        places: dict[bytes, int] = defaultdict(count().__next__)
        # One block's list at a time: together they hold each word many times.
        lists = (pa.decompress(w.as_py(), n.as_py(), codec="zstd", asbytes=True).split(b"\n") for w, n in zip(table["words"], table["size"], strict=True))
        wanted = [np.fromiter(map(places.__getitem__, words), np.uint32, len(words)) for words in lists]
        distinct, ids, lengths = list(places), array("I"), array("I")
        del places
        for first in range(0, len(distinct), CALL_WORDS):
            for found in tokenizer.encode_batch_fast([w.decode() for w in distinct[first : first + CALL_WORDS]], add_special_tokens=False):
                ids.extend(found.ids)
                lengths.append(len(found.ids))
        packed = [_ids_of(np.frombuffer(ids, np.uint32), np.frombuffer(lengths, np.uint32), w) for w in wanted]
        del distinct, ids, lengths, wanted
        return_memory()
        empty = pa.nulls(len(table), pa.list_(pa.int64()))
        return pa.table([table["block"], table["numbers"], pa.array([p[0] for p in packed], pa.binary()), pa.array([p[1] for p in packed], pa.binary()), empty, empty], names=["block", "numbers", "lengths", "ids", "doc_ids", "counts"])

    return run


def _join_positions(table: pa.Table) -> pa.Table:
    """Put the ids of a block's words at the words' positions."""
    rows = table.to_pylist()
    by_number: dict[int, bytes] = {}
    for row in rows:
        if row["doc_ids"] is None:
            ids = _unpack(row["ids"]).tobytes()
            ends = np.cumsum(_unpack(row["lengths"]).astype(np.int64)) * 4
            for number, a, b in zip(_unpack(row["numbers"]).tolist(), [0, *ends.tolist()], ends.tolist(), strict=False):
                by_number[number] = ids[a:b]
    doc_ids, encoded = [], []
    for row in rows:
        if row["doc_ids"] is not None:
            numbers, at = _unpack(row["numbers"]), 0
            for doc_id, words in zip(row["doc_ids"], row["counts"], strict=True):
                doc_ids.append(doc_id)
                encoded.append(b"".join(map(by_number.__getitem__, numbers[at : at + words].tolist())))
                at += words
    del rows, by_number
    return_memory()
    return pa.table([pa.array(doc_ids, pa.int64()), pa.array(encoded, pa.binary())], names=["doc_id", "ids"])


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every text, as the tokenizer gives them without special tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id`` and ``ids``,
    packed as little-endian unsigned 32-bit integers, which numpy and training loaders read
    without conversion. Null texts count as empty. Rows without an id or with a repeated
    one keep a row each. ``docs`` is read twice and must give the same rows in the same
    order each time, as files do; otherwise a word has no ids and the job fails.

    ``tokenizer_file`` must name a tokenizer that drops white space.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    buckets = max(1, texts.rdd.getNumPartitions())
    columns = "block long, numbers binary, lengths binary, ids binary, doc_ids array<long>, counts array<long>"
    words = texts.mapInArrow(_word_lists(buckets), "bucket int, block long, numbers binary, words binary, size long")
    encoded = words.groupBy("bucket").applyInArrow(_encode_words(tokenizer_file), columns)
    return encoded.unionByName(texts.mapInArrow(_positions, columns)).groupBy("block").applyInArrow(_join_positions, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``: each id's piece from the tokenizer's vocabulary, parted by spaces.

    The table of pieces is as large as the vocabulary and goes to every task. All other
    columns of ``encoded`` stay.
    """
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True)
    pieces = [""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = piece
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)
    kept = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = shared.value.__getitem__
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = [" ".join(map(piece, np.frombuffer(x, "<u4").tolist())) for x in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])
        return_memory()

    return kept.mapInArrow(run, StructType([*kept.schema.fields]).add("decoded", StringType()))


def token_digests(decoded: DataFrame) -> DataFrame:
    """Number of tokens, and SHA-256 of ids and decoded text, per document."""
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every text of the ``documents`` table, decode it again, and give digests of both."""
    tokenizer = default_tokenizer()
    encoded = encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer)
    return token_digests(decode_documents(encoded, tokenizer))
