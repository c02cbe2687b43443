"""Sharding over fixed virtual slots.

Records are hashed into thousands of slots once and for all.  A small table
maps slots to shards; balancing or growing edits that table, version by
version, and moves whole slots only.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sylva.session import work_dir

SLOTS = 8192


def edit_slot_map(loads: dict[int, int], shards: int, slot_map: dict[int, int] | None = None) -> dict[int, int]:
    """Next version of a slot-to-shard map with near-equal bytes.

    Slots stay where they are as far as their shard has room; the rest, all of
    them in a first version, go by falling size to the lightest shard.
    """
    share = sum(loads.values()) / shards
    total, free, out = [0] * shards, [], {}
    for slot, load in sorted(loads.items(), key=lambda x: (-x[1], x[0])):
        shard = (slot_map or {}).get(slot, shards)
        if shard < shards and total[shard] + load <= share:
            out[slot] = shard
            total[shard] += load
        else:
            free.append((slot, load))
    heap = [(load, shard) for shard, load in enumerate(total)]
    heapq.heapify(heap)
    for slot, load in free:
        least, shard = heap[0]
        out[slot] = shard
        heapq.heapreplace(heap, (least + load, shard))
    return out


def shard_records(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  slots: int = SLOTS, slot_map: str | None = None) -> tuple[DataFrame, str]:
    """Deal documents to ``shards`` shards of near-equal bytes.

    Returns ``id, size, text_crc32, virtual_slot, shard, position`` per row and
    the folder of the slot map that was used.  The size is the text's UTF-8
    bytes plus 8; null texts have none.  Positions run from 0 without gaps
    inside each shard, in order of virtual slot, id and text.  ``slot_map``
    names an earlier version to edit.  Only the table of slots, at most
    ``slots`` rows, reaches the driver; no window spans more than one slot.
    Repeated rows each get a position of their own.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    rows = rows.withColumn("virtual_slot", F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text_crc32"))),
                                                  F.lit(slots)).cast("int"))
    loads = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    earlier = {r.virtual_slot: r.shard for r in spark.read.parquet(slot_map).collect()} if slot_map else None
    chosen = edit_slot_map({r.virtual_slot: r.bytes for r in loads}, shards, earlier)
    filled, table = [0] * shards, []
    for r in sorted(loads, key=lambda r: r.virtual_slot):
        shard = chosen[r.virtual_slot]
        table.append(Row(virtual_slot=r.virtual_slot, shard=shard, first=filled[shard], bytes=r.bytes))
        filled[shard] += r.n
    stored = work_dir(spark, "slot-map")
    spark.createDataFrame(table, "virtual_slot int, shard int, first long, bytes long").coalesce(1).write.parquet(stored)
    return rows.join(F.broadcast(spark.read.parquet(stored)), "virtual_slot").selectExpr(
        "id", "size", "text_crc32", "virtual_slot", "shard",
        "first + row_number() OVER (PARTITION BY virtual_slot ORDER BY id, text_crc32) - 1 AS position"), stored
