"""Benchmark passages inside documents, allowing for edits.

The random-walk embedding of Chakraborty, Goldenberg and Koucky copies the
current byte of a text at every step and moves on or not by a random bit that
depends on step and byte.  Texts a few edits apart fall back into step, so edit
distance becomes Hamming distance.  Sampled positions of the embedding find
windows that are close in it: each table compares ``SAMPLED`` positions.

Items are embedded from each of their anchors on, documents from one anchor in
every stretch, short enough that each copy of an item holds one.  A longer
item is therefore looked for several times.  Pairs that agree in enough of the
embedding are verified by their edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.textblocks import IS_SPACE, LOWER, U64, Texts, blocks, column_texts, mix

#: Positions of the embedding that a table compares; eight bytes make one key.
SAMPLED = 8
WALKS = 4
#: Tables per walk.
TABLES = 4
#: Share of embedded positions that must agree before the edit distance is taken.  With a fifth of an item edited, its
#: best window still reaches that; windows that merely share words rarely do.
AGREEMENT = 0.75
#: Least bytes of the items that are searched with the same windows.  A window starts in every quarter of that.
SIZES = (16, 64)
#: Windows that are embedded together.
CHUNK = 1 << 15
#: Bytes of benchmark text that are held against the corpus in one pass.
PASS_BYTES = 1 << 21


class Items(NamedTuple):
    """Benchmark items of similar size: their windows' embeddings and sampled keys."""

    steps: int
    item: np.ndarray
    offset: np.ndarray
    codes: list[np.ndarray]
    keys: list[np.ndarray]
    owners: list[np.ndarray]
    maybe: list[np.ndarray]


def plain_text(texts: Texts) -> Texts:
    """Lower-cased words joined by single spaces, each text closed by a zero byte."""
    data, offsets = texts
    space = IS_SPACE[data] | (data == 0)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    after_space = np.ones(len(data), bool)
    after_space[1:] = space[:-1]
    after_space |= first[:-1]
    kept = ~(space & after_space)
    ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
    out = np.where(space, np.uint8(32), LOWER[data])[kept]
    return Texts(np.insert(out, ends[1:], 0), ends + np.arange(len(ends)))


def anchors(texts: Texts, steps: int) -> np.ndarray:
    """Places where a window may start: words, and one in eight pairs of bytes, for texts without spaces.

    A walk of ``steps`` must rarely reach the end of the text from there, or
    windows would agree in being over.
    """
    data, offsets = texts
    here = np.ones(len(data), bool)
    here[1:] = data[:-1] <= 32
    pair = data[:-1].astype(np.uint32) * np.uint32(40503) + data[1:] * np.uint32(30011)
    here[:-1] |= (pair >> np.uint32(7)) % np.uint32(8) == 0
    for k in range(1, 1 + steps * 5 // 8):
        here[np.maximum(offsets[1:] - k, offsets[:-1])] = False
    return np.flatnonzero(here & (data > 32))


def embed(data: np.ndarray, start: np.ndarray, steps: int, walk: int) -> np.ndarray:
    """Symbols of one random walk from each start on; a walk stays at the zero byte that ends its text."""
    moves = np.random.default_rng(1000 + walk).integers(0, 2, (steps, 256))
    moves[:, 0] = 0
    out, at = np.empty((steps, len(start)), np.uint8), start.astype(np.int64)
    for step in range(steps):
        np.take(data, at, out=out[step])
        at += moves[step].take(out[step])
    return out


def sampled_keys(codes: np.ndarray, walk: int, table: int) -> np.ndarray:
    """``SAMPLED`` positions of each embedding as one number."""
    where = np.random.default_rng([walk, table]).choice(len(codes), SAMPLED, replace=False)
    return np.ascontiguousarray(codes[where].T).view(U64)[:, 0]


def _slot(keys: np.ndarray) -> np.ndarray:
    return (mix(keys) >> U64(44)).astype(np.int64)


def edit_distance_within(item: bytes, text: bytes) -> int:
    """Least edit distance of the item to any part of the text, by bit-parallel columns."""
    if not item:
        return 0
    full, high = (1 << len(item)) - 1, 1 << (len(item) - 1)
    masks: dict[int, int] = {}
    for k, symbol in enumerate(item):
        masks[symbol] = masks.get(symbol, 0) | 1 << k
    plus, minus, score = full, 0, len(item)
    best = score
    for symbol in text:
        equal = masks.get(symbol, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (full & ~(across | plus)), plus & across
        if up & high:
            score += 1
        elif down & high:
            score -= 1
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (full & ~((equal | minus) | up)), up & (equal | minus)
        best = min(best, score)
    return best


def prepare_items(texts: list[bytes], least: int, below: float) -> Items | None:
    """Windows of the items whose size lies in the range."""
    chosen = [i for i, text in enumerate(texts) if least <= len(text) < below]
    if not chosen:
        return None
    bounds = np.concatenate([[0], np.cumsum([len(texts[i]) + 1 for i in chosen])])
    data = np.frombuffer(b"".join(texts[i] + b"\0" for i in chosen), np.uint8)
    start = anchors(Texts(data, bounds), least)
    owner = np.searchsorted(bounds, start, "right") - 1
    codes = [embed(data, start, least, walk) for walk in range(WALKS)]
    keys, owners, maybe = [], [], []
    for walk in range(WALKS):
        for table in range(TABLES):
            key = sampled_keys(codes[walk], walk, table)
            order = np.argsort(key, kind="stable")
            keys.append(key[order])
            owners.append(order)
            maybe.append(np.zeros(1 << 20, bool))
            maybe[-1][_slot(key)] = True
    return Items(least, np.array(chosen)[owner], start - bounds[owner], [np.ascontiguousarray(c.T) for c in codes],
                 keys, owners, maybe)


def close_windows(texts: Texts, items: Items) -> np.ndarray:
    """(text index, item, place where the item would begin) of windows close to one of an item's."""
    data, offsets = texts
    start = anchors(texts, items.steps)
    stretch = start // (items.steps // 4)
    start = start[np.flatnonzero(np.diff(stretch, prepend=-1))]
    found = [np.zeros((0, 3), np.int64)]
    for k in range(0, len(start), CHUNK):
        part = start[k:k + CHUNK]
        for walk in range(WALKS):
            codes = embed(data, part, items.steps, walk)
            pairs = []
            for table in range(TABLES):
                at = walk * TABLES + table
                key = sampled_keys(codes, walk, table)
                hit = np.flatnonzero(items.maybe[at][_slot(key)])
                low, high = (np.searchsorted(items.keys[at], key[hit], side) for side in ("left", "right"))
                many = high - low
                entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
                pairs.append(np.repeat(hit, many) * len(items.item) + items.owners[at][entry])
            window, own = np.divmod(np.unique(np.concatenate(pairs)), len(items.item))
            near = (codes.T[window] == items.codes[walk][own]).mean(1) >= AGREEMENT if len(own) else np.zeros(0, bool)
            window, own = part[window[near]], own[near]
            found.append(np.stack([np.searchsorted(offsets, window, "right") - 1, items.item[own],
                                   window - items.offset[own]], 1))
    return np.unique(np.concatenate(found), axis=0)


def _search(ids: list[int | None], texts: list[bytes], percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = [prepare_items(texts, least, below) for least, below in zip(SIZES, (*SIZES[1:], float("inf")))]
        for batch in batches:
            found: dict[tuple[int, int], int] = {}
            for begin, block in blocks(column_texts(batch.column("text"))):
                block = plain_text(block)
                for items in filter(None, groups):
                    last = (-1, -1, 0)
                    for text, i, place in close_windows(block, items).tolist():
                        pair, limit = (begin + text, i), len(texts[i]) * (100 - percent) // 100
                        # Places closer than the admitted edits belong to the part that was looked at last.
                        if found.get(pair) == 0 or (last[:2] == (text, i) and place - last[2] <= limit // 2):
                            continue
                        last = (text, i, place)
                        a = max(int(block.offsets[text]), place - limit - 1)
                        b = min(int(block.offsets[text + 1]) - 1, place + len(texts[i]) + 2 * limit + 1)
                        distance = edit_distance_within(texts[i], block.data[a:b].tobytes())
                        if distance <= limit:
                            found[pair] = min(distance, found.get(pair, distance))
            rows = np.array([pair[0] for pair in found], np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(rows)), pa.array([ids[i] for _, i in found], pa.int64()),
                pa.array(list(found.values()), pa.int64()),
                pa.array([len(texts[i]) for _, i in found], pa.int64())], ["id", "item_id", "distance", "length"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      percent: int = 80) -> DataFrame:
    """Documents that hold a benchmark item up to edits of ``100 - percent`` % of its length.

    Returns ``id, item_id, distance, length`` per document and item, with edits
    and length in bytes of the lower-cased words joined by single spaces.
    Items of fewer than 16 bytes, null and empty texts match nothing.  Item ids
    may be null or repeat; repeated documents each have their matches.  The benchmark is the query set: it is held
    against all documents in passes of ``PASS_BYTES`` of its text.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    found = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).distinct().collect()
        plain = plain_text(column_texts(pa.array([r.text for r in rows], pa.string())))
        texts = [plain.data[a:b - 1].tobytes().strip() for a, b in zip(plain.offsets, plain.offsets[1:])]
        part = docs.mapInArrow(_search([r.item_id for r in rows], texts, percent), "id long, item_id long, distance long, length long")
        found = part if found is None else found.union(part)
    return found
