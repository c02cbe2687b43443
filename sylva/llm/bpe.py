"""Byte-level BPE encoding and decoding with a given rank table."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

#: Split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces that a task remembers; a full memory starts afresh and changes no result.
REMEMBERED_PIECES = 150_000
TEXTS_AT_ONCE = 256
PIECES_AT_ONCE = 10_000
#: Bytes of a piece from which it is merged by itself.
LONG_PIECE = 64
NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: always merge the leftmost adjacent pair of least rank.

    A segment tree over byte positions holds, at the position where a token
    starts, the rank of its merge with the next token; its root names the next
    merge.  A merge changes three leaves, each in logarithmic time, so a piece
    of n bytes takes n log n steps.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    get = ranks.get
    following = list(range(1, n + 2))
    previous = list(range(-1, n))
    tree = [NEVER] * (2 * size)
    for i in range(n - 1):
        rank = get(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * n + i
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    while tree[1] != NEVER:
        at = tree[1] % n
        gone = following[at]
        after = following[gone]
        following[at] = after
        if after <= n:
            previous[after] = at
        before = previous[at]
        for start in (gone, at, before):
            if start < 0:
                continue
            value = NEVER
            if start != gone and following[start] < n:
                rank = get(piece[start:following[following[start]]])
                if rank is not None:
                    value = rank * n + start
            node = size + start
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                least = value if value < other else other
                node >>= 1
                if tree[node] == least:
                    break
                tree[node] = value = least
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at:following[at]]])
        at = following[at]
    return out


class Merges:
    """Many short pieces at once, by the method of ``encode_piece``.

    Row r of each array is one piece: its current token, next and previous
    start at every byte position, and its segment tree.  One step performs the
    next merge of every piece that still has one.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_rank = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[token[:k]] << 32) + ranks[token[k:]]: rank for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int64)

    def leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank and position of merging two tokens as one number; NEVER if they don't merge."""
        pair = (left << 32) + right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pair, self.merged[found] * width + at, NEVER)

    def encode(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Packed ids of pieces of at most ``width`` bytes, a power of two."""
        m = len(pieces)
        length = np.fromiter(map(len, pieces), np.int64, m)
        place = np.arange(width)
        token = np.zeros((m, width + 1), np.int64)
        token[:, :width][place < length[:, None]] = self.byte_rank[np.frombuffer(b"".join(pieces), np.uint8)]
        following = np.tile(np.arange(1, width + 2), (m, 1))
        previous = np.tile(np.arange(-1, width), (m, 1))
        tree = np.full((m, 2 * width), NEVER)
        row, at = np.nonzero(place < length[:, None] - 1)
        tree[row, width + at] = self.leaf(token[row, at], token[row, at + 1], at, width)
        node = width
        while node > 1:
            node //= 2
            tree[:, node:2 * node] = np.minimum(tree[:, 2 * node:4 * node:2], tree[:, 2 * node + 1:4 * node:2])
        starts = place < length[:, None]
        row = np.arange(m)
        while len(row := row[tree[row, 1] != NEVER]):
            least = tree[row, 1]
            at = least % width
            gone = following[row, at]
            after = following[row, gone]
            before = previous[row, at]
            token[row, at] = joined = least // width  # a merge's rank is the id of the token it makes
            following[row, at] = after
            previous[row, after] = at
            starts[row, gone] = False
            tree[row, width + gone] = NEVER
            tree[row, width + at] = np.where(
                after < length[row], self.leaf(joined, token[row, after], at, width), NEVER)
            has, first = before >= 0, np.maximum(before, 0)
            tree[row[has], width + first[has]] = self.leaf(
                token[row[has], first[has]], joined[has], first[has], width)
            nodes = [width + gone, width + at, width + first]
            for _ in range(width.bit_length() - 1):
                nodes = [node >> 1 for node in nodes]
                for node in nodes:
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        ids = token[:, :width][starts].astype("<u4").tobytes()
        ends = np.cumsum(starts.sum(1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


class Encoder:
    """Texts to packed token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.merges = Merges(ranks)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Packed ids of pieces not seen before."""
        ids, by_width = {}, {}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks or len(raw) > LONG_PIECE:
                ids[piece] = np.array(encode_piece(raw, self.ranks), "<u4").tobytes()
            else:
                width = 1 << (len(raw) - 1).bit_length()
                by_width.setdefault(width, []).append((piece, raw))
        for width, group in by_width.items():
            for k in range(0, len(group), PIECES_AT_ONCE):
                names, raw = zip(*group[k:k + PIECES_AT_ONCE], strict=True)
                ids.update(zip(names, self.merges.encode(list(raw), width), strict=True))
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split(text) for text in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known = {}
            new = set().union(*split)
        known = self.known
        known.update(self.learn(new))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]


def decode(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes of packed token ids, joined."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut into a few hundred rows, so that a task holds little at once."""
    for batch in batches:
        for k in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(k, TEXTS_AT_ONCE)


def tokenize(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text",
             pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the packed token ids of every text: ``token_ids binary, n_tokens long``.

    All columns of ``docs`` are kept; existing columns of those two names are
    replaced.  A null or empty text has no tokens.  The rank table, a fixed
    vocabulary, is broadcast.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = docs.drop("token_ids", "n_tokens")
    names, at = kept.columns, kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(table.value, pattern)
        for part in slices(batches):
            ids = encoder.encode([text or "" for text in part.column(at).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())],
                [*names, "token_ids", "n_tokens"])

    schema = StructType([*kept.schema, StructField("token_ids", BinaryType()), StructField("n_tokens", LongType())])
    return kept.mapInArrow(run, schema)


def detokenize(docs: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded binary``, the bytes that packed token ids stand for; null ids give none."""
    table = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = docs.drop("decoded")
    names, at = kept.columns, kept.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in table.value.items()}
        for part in slices(batches):
            decoded = [decode(ids or b"", tokens) for ids in part.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], [*names, "decoded"])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("decoded", BinaryType())]))
