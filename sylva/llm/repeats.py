"""Removal of byte strings that the corpus holds more than once.

A repeated string of ``length`` bytes is found wherever it starts, in the same
document or another, and every byte that such a string covers goes.

1. The strings that start at neighbouring positions and share their anchor, the
   window of ``ANCHOR`` bytes with the least hash, form a span.  Equal strings
   have equal anchors, so only spans with equal anchors can repeat each other,
   and only hashes and positions are shuffled.
2. Where all spans of an anchor are equal, all their strings repeat.
3. The other anchors' distinct spans are sorted in suffix arrays, each anchor
   standing as one symbol; a string repeats if a neighbour in suffix order
   shares its full length.
4. Anchors with more distinct spans than fit a task have their strings counted
   by hash over all tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from sylva.llm.suffix_array import suffix_array
from sylva.llm.textblocks import U64, Texts, blocks, column_texts, prefix_hash, range_hash
from sylva.session import work_dir

#: Starts that may share an anchor, which is so much shorter than the string, but never under half of it.
SHARED_STARTS = 100
#: Distinct spans of one anchor that are sorted together; more are counted by hash.
SPANS_PER_ANCHOR = 20_000
SYMBOLS_PER_ARRAY = 100_000


def _spans(texts: Texts, length: int, anchor: int):
    """Text index, first start, count of starts, anchor's offset, anchor hash, span hash of each span."""
    data, offsets = texts
    starts = len(data) - length + 1
    if starts < 1:
        return [np.zeros(0, np.int64)] * 6
    width = length - anchor + 1
    running = prefix_hash(data)
    at = np.arange(len(data) - anchor + 1)
    key = (range_hash(running, at, at + anchor) >> U64(32) << U64(32)) | at.astype(U64)
    rows = np.append(key, np.full(-len(key) % width, ~U64(0))).reshape(-1, width)
    left = np.minimum.accumulate(rows, 1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    place = (np.minimum(right[:starts], left[width - 1:width - 1 + starts]) & U64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(offsets, at[:starts], "right") - 1
    inside = np.flatnonzero(at[:starts] + length <= offsets[text + 1])
    if not len(inside):
        return [np.zeros(0, np.int64)] * 6
    place, text = place[inside], text[inside]
    new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    first, count = inside[new], np.diff(np.append(new, len(inside)))
    place, text = place[new], text[new]
    return [text, first - offsets[text], count, place - first, range_hash(running, place, place + anchor).view(np.int64),
            range_hash(running, first, first + count - 1 + length).view(np.int64)]


def _span_rows(length: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            crcs = batch.column("crc").to_numpy(zero_copy_only=False)
            for begin, texts in blocks(column_texts(batch.column("text"))):
                text, first, count, offset, key, span = _spans(texts, length, anchor)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[begin + text]), pa.array(crcs[begin + text]), pa.array(first.astype(np.int32)),
                    pa.array(count.astype(np.int16)), pa.array(offset.astype(np.int16)), pa.array(key), pa.array(span)],
                    ["id", "crc", "first", "count", "offset", "anchor", "span"])
    return run


def _cut_sides(length: int, anchor: int):
    """The bytes before and after the anchor of each wanted span of a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(len(batch)):
                text = batch.column("text")[row].as_buffer()
                for s in batch.column("spans")[row].as_py():
                    at, end = s["first"] + s["offset"], s["first"] + s["count"] - 1 + length
                    out.append((s["anchor"], s["span"], s["copies"], s["count"],
                                text[s["first"]:at].to_pybytes(), text[at + anchor:end].to_pybytes()))
            columns = list(zip(*out, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["anchor", "span", "copies", "count", "before", "after"])
    return run


SIDES = "anchor long, span long, copies long, count int, before binary, after binary"
RANGES = "anchor long, span long, low int, high int"


def _repeated_starts(rows: list[tuple], rest: int) -> list[tuple]:
    """Ranges of starts of each span whose string occurs again among ``rows``.

    A string is the anchor's symbol and ``rest`` further bytes around it.
    """
    names = {key: k for k, key in enumerate(dict.fromkeys(r[0] for r in rows))}
    m, parts = len(rows), []
    for k, (key, _, _, _, before, after) in enumerate(rows):
        parts += [np.frombuffer(before, np.uint8).astype(np.int64) + m, [m + 256 + names[key]],
                  np.frombuffer(after, np.uint8).astype(np.int64) + m, [m - 1 - k]]
    symbols = np.concatenate(parts)
    sizes = np.array([len(r[4]) + len(r[5]) + 2 for r in rows])
    begin = np.cumsum(sizes) - sizes
    count = np.array([r[3] for r in rows])
    owner = np.repeat(np.arange(m), count)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + begin[owner]
    judged = np.zeros(len(symbols), bool)
    judged[start] = True
    order = suffix_array(symbols)
    order = order[judged[order]]
    # Strings of equal content lie side by side in suffix order.
    same = np.ones(max(0, len(order) - 1), bool)
    open_pairs = np.arange(len(same))
    for k in (0, rest, *range(1, rest)):
        alike = symbols[order[open_pairs] + k] == symbols[order[open_pairs + 1] + k]
        same[open_pairs[~alike]] = False
        open_pairs = open_pairs[alike]
    repeated = np.zeros(len(symbols), bool)
    repeated[order[:-1][same]] = repeated[order[1:][same]] = True
    repeated = repeated[start] | (np.array([r[2] for r in rows]) > 1)[owner]
    edge = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
    turn = np.flatnonzero(np.append(owner[1:] != owner[:-1], True)[:-1] & repeated[:-1] & repeated[1:]) + 1
    lows = np.sort(np.append(np.flatnonzero(edge == 1), turn))
    highs = np.sort(np.append(np.flatnonzero(edge == -1), turn))
    base = np.cumsum(count) - count
    return [(rows[k][0], rows[k][1], int(a - base[k]), int(b - 1 - base[k]))
            for k, a, b in zip(owner[lows].tolist(), lows, highs, strict=True)]


def _sorted_repeats(rest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(rows):
            columns = list(zip(*_repeated_starts(rows, rest), strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              ["anchor", "span", "low", "high"])
        held, symbols = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if symbols > SYMBOLS_PER_ARRAY and row[0] != held[-1][0]:
                    yield answer(held)
                    held, symbols = [], 0
                held.append(row)
                symbols += len(row[4]) + len(row[5]) + 2
        if held:
            yield answer(held)
    return run


def _string_hashes(rest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, span, copies, count, before, after in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                running = prefix_hash(np.frombuffer(before + after, np.uint8))
                start = np.arange(count)
                value = range_hash(running, start, start + rest) ^ (U64(len(before)) - start.astype(U64))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(count, key)), pa.array(np.full(count, span)),
                    pa.array(np.full(count, copies)), pa.array(start.astype(np.int32)), pa.array(value.view(np.int64))],
                    ["anchor", "span", "copies", "low", "string"])
    return run


def repeated_ranges(docs: DataFrame, length: int, spans_per_anchor: int = SPANS_PER_ANCHOR) -> DataFrame:
    """Byte ranges to remove: ``id, crc, ranges array<struct<low, high>>``, one row per affected text.

    ``docs`` has ``id long, crc long, text``; rows equal in all three count as
    separate documents and share their result.
    """
    spark = docs.sparkSession
    anchor = max(length - SHARED_STARTS, length // 2)
    rest, base = length - anchor, work_dir(spark, "repeats")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    spans = docs.mapInArrow(_span_rows(length, anchor), "id long, crc long, first int, count short, offset short, "
                                                        "anchor long, span long")
    shared = spans.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    spans = stored(spans.join(shared, "anchor"), "spans")
    distinct = stored(spans.groupBy("anchor", "span", "count", "offset").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "crc", "first")).alias("at")), "distinct")
    variants = distinct.groupBy("anchor").agg(F.count("*").alias("variants"))
    distinct = distinct.join(variants, "anchor")
    plain = distinct.where("variants = 1").selectExpr("anchor", "span", "0 AS low", "CAST(count AS int) - 1 AS high")

    wanted = distinct.where("variants > 1").groupBy("at.id", "at.crc").agg(F.collect_list(F.struct(
        "anchor", "span", "copies", "count", "offset", "at.first")).alias("spans"))
    sides = docs.join(wanted, ["id", "crc"]).select("text", "spans").mapInArrow(_cut_sides(length, anchor), SIDES)
    sides = stored(sides.dropDuplicates(["anchor", "span"]), "sides")
    large = variants.where(F.col("variants") > spans_per_anchor).select("anchor")
    small = sides.join(large, "anchor", "left_anti")
    found = small.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_repeats(rest), RANGES)
    strings = sides.join(large, "anchor", "left_semi").mapInArrow(
        _string_hashes(rest), "anchor long, span long, copies long, low int, string long")
    often = strings.groupBy("anchor", "string").agg(F.sum("copies").alias("n")).where("n > 1")
    counted = strings.join(often, ["anchor", "string"]).selectExpr("anchor", "span", "low", "low AS high")

    ranges = stored(plain.union(found).union(counted), "ranges")
    return (spans.join(ranges, ["anchor", "span"])
            .groupBy("id", "crc").agg(F.collect_set(F.struct(
                (F.col("first") + F.col("low")).alias("low"),
                (F.col("first") + F.col("high") + length).alias("high"))).alias("ranges")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                   spans_per_anchor: int = SPANS_PER_ANCHOR) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts anywhere else.

    Keeps all columns and adds ``kept binary`` (the remaining bytes, joined),
    ``n_removed`` and ``n_spans`` (maximal removed runs); columns of those names
    are replaced.  Strings are judged on the input, overlaps count, and texts
    shorter than ``length``, empty or null lose nothing (null keeps no bytes).
    Copies of a text, repeated rows included, remove each other entirely.
    """
    raw = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    kept = docs.drop("kept", "n_removed", "n_spans", "_ranges", "_id", "_crc")
    keyed = kept.withColumn("_id", F.coalesce(F.col(id_col).cast("long"), F.lit(-1))).withColumn("_crc", F.crc32(raw))
    ranges = repeated_ranges(keyed.select(F.col("_id").alias("id"), F.col("_crc").alias("crc"),
                                          F.col(text_col).alias("text")), length, spans_per_anchor)
    joined = keyed.join(ranges.select(F.col("id").alias("_id"), F.col("crc").alias("_crc"),
                                      F.col("ranges").alias("_ranges")), ["_id", "_crc"], "left").select(
        *kept.columns, "_ranges")
    names, at = kept.columns, kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rest, removed, runs = column_texts(batch.column(at)), [], [], []
            bounds = texts.offsets.tolist()
            for row, ranges in enumerate(batch.column(len(names)).to_pylist()):
                text = texts.data[bounds[row]:bounds[row + 1]].tobytes()
                pieces, upto, count = [], 0, 0
                for low, high in sorted((r["low"], r["high"]) for r in ranges or ()):
                    if low > upto or not count:
                        pieces.append(text[upto:low])
                        count += 1
                    upto = max(upto, high)
                rest.append(b"".join([*pieces, text[upto:]]))
                removed.append(len(text) - len(rest[-1]))
                runs.append(count)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(rest, pa.binary()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64())], [*names, "kept", "n_removed", "n_spans"])

    return joined.mapInArrow(run, StructType([
        *kept.schema, StructField("kept", BinaryType()), StructField("n_removed", LongType()),
        StructField("n_spans", LongType())]))
