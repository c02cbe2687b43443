"""Vectorised views of text columns inside Arrow batches.

A column of texts is one run of UTF-8 bytes plus offsets.  Kernels work on
blocks of whole texts of about a megabyte, which keeps the temporary arrays
small whatever the batch size; a longer text forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
#: Characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=U64)

_powers: dict[str, np.ndarray] = {}


class Texts(NamedTuple):
    """Whole texts: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order: byte range, index of their text, 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def column_texts(column: pa.Array) -> Texts:
    """The UTF-8 bytes of a string column; nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[bounds[0]:bounds[-1]], bounds - bounds[0])


def blocks(texts: Texts, size: int = BLOCK_BYTES) -> Iterator[tuple[int, Texts]]:
    """Consecutive whole texts of about ``size`` bytes, with the index of the first."""
    n, first = len(texts.offsets) - 1, 0
    while first < n:
        last = int(np.searchsorted(texts.offsets, texts.offsets[first] + size, "right")) - 1
        last = min(n, max(first + 1, last))
        lo, hi = texts.offsets[first], texts.offsets[last]
        yield first, Texts(texts.data[lo:hi], texts.offsets[first:last + 1] - lo)
        first = last


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, modulo 2^64."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(29))) * U64(0xBF58476D1CE4E5B9)
    return x ^ (x >> U64(32))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, U64)
    np.cumsum(CODES[data] * powers(len(data))[0], out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, equal for equal bytes wherever they lie."""
    down = powers(len(prefix))[1]
    return mix((prefix[end] - prefix[start]) * down[start] + (end - start).astype(U64))


def split_words(texts: Texts, breaks: np.ndarray = IS_SPACE) -> Words:
    """Maximal runs of bytes that are not ``breaks``; A-Z lower-cased for the hash."""
    data, offsets = texts
    solid = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty_like(solid)
    before[:1], before[1:] = False, solid[:-1]
    after = np.empty_like(solid)
    after[-1:], after[:-1] = False, solid[1:]
    start = np.flatnonzero(solid & (~before | edge[:-1]))
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    hashes = range_hash(prefix_hash(LOWER[data]), start, end)
    return Words(start, end, text, hashes)


def sorted_unique(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (group, value) pairs in order; groups are small integers."""
    order = np.argsort(value)
    order = order[np.argsort(group[order].astype(np.uint32), kind="stable")]
    group, value = group[order], value[order]
    new = np.ones(len(group), bool)
    new[1:] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
    return group[new], value[new]


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text as (text index, hash), in order.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words = split_words(texts)
    n_texts = len(texts.offsets) - 1
    count = np.bincount(words.text, minlength=n_texts)
    first = np.cumsum(count) - count
    if not len(words.text):
        return np.zeros(0, np.int64), np.zeros(0, U64)
    whole = np.flatnonzero(words.text[size - 1:] == words.text[:len(words.text) - size + 1]) \
        if len(words.text) >= size else np.zeros(0, np.int64)
    value = np.zeros(len(whole), U64)
    for k in range(size):
        value = mix(value + words.hash[whole + k] + U64(k + 1))
    short = np.flatnonzero((count > 0) & (count < size))
    rest = np.zeros(len(short), U64)
    for k in range(size - 1):
        has = count[short] > k
        rest[has] = mix(rest[has] + words.hash[first[short[has]] + k] + U64(k + 1))
    group = np.concatenate([words.text[whole], short])
    return sorted_unique(group, np.concatenate([value, rest]))
