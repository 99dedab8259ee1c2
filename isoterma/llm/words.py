"""Words and word sequences as 64-bit hashes, for whole Arrow batches at once.

Words are hashed from the raw UTF-8 bytes with numpy, so a batch costs a few
array passes and no Python object per word. A word's hash is a polynomial over
its bytes, mixed afterwards; two words share a hash with probability 2**-64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; longer texts are cut between words.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_UPPER = np.arange(ord("A"), ord("Z") + 1)


def _byte_values() -> np.ndarray:
    values = _RANDOM.copy()
    values[_UPPER] = values[_UPPER + 32]
    return values


#: Hash contribution of each byte; A-Z count as a-z.
BYTE_VALUES = _byte_values()

#: The bytes 0x20 and 0x09 to 0x0D part words.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: White space, punctuation and control characters part words; letters, digits and non-ASCII bytes form them.
NON_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def hash_words(data: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in a byte array."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(separators[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                gaps = np.flatnonzero(separators[data[end:]])
                end = end + int(gaps[0]) + 1 if len(gaps) else len(data)
        part = data[at:end]
        inside = np.zeros(len(part) + 2, dtype=np.int8)
        inside[1:-1] = ~separators[part]
        edges = np.flatnonzero(np.diff(inside))
        first, last = edges[::2], edges[1::2]
        size = CHUNK_BYTES if len(part) <= CHUNK_BYTES else 1 << int(len(part)).bit_length()
        up, down = _powers(size)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[part] * up[: len(part)], out=total[1:])
        hashes.append(mix((total[last] - total[first]) * down[first]))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts)


def return_memory() -> None:
    """Give freed memory back to the machine: Python workers live on after a task, and would keep it for the next."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def row_groups(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows whose texts have about ``limit`` bytes together, and one row at least."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def words_by_row(texts: list[bytes], separators: np.ndarray = WHITE_SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row group: its first row, its words' hashes, and the offsets at which each row's words begin.

    The offsets have one entry more than the group has rows, as in Arrow lists.
    """
    for lo, hi in row_groups(texts):
        group = texts[lo:hi]
        hashes, starts = hash_words(np.frombuffer(b"\n".join(group), dtype=np.uint8), separators)
        bounds = np.concatenate(([0], np.cumsum([len(t) + 1 for t in group])))
        yield lo, hashes, np.searchsorted(starts, bounds)


def sequences(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)
