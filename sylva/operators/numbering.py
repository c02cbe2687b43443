"""Dense positions in a global order, and the first n rows in that order.

DataFrames have no order, but deliveries do: "the first 20,000 lines" and
"id = position among valid lines" mean position in (file, line) order.
Numbering is done without funnelling rows through one task: rows are range
partitioned on the order key (the sampled bounds split even one huge file
across partitions), each partition is sorted and numbered locally, and a
table with one row per partition gives each partition its starting offset.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva.session import materialize

#: Lines are counted in blocks of 2^16 positions.
LINE_BLOCK_BITS = 16


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order_cols: list[str], partitions: int | None) -> DataFrame:
    p = _partitions(df, partitions)
    # The range partitioner samples its input in a job of its own; persist
    # the input so the upstream plan runs once.
    src = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (src.repartitionByRange(p, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    # Partition ids and positions must be read twice (counts and rows):
    # store them once so a retried task cannot renumber rows.
    stored = materialize(ranged)
    src.unpersist()
    return stored


def with_row_id(df: DataFrame, order_cols: list[str], id_col: str = "row_id",
                partitions: int | None = None) -> DataFrame:
    """Add the dense 0-based position of each row in ``order_cols`` order.

    The order key should be unique; ids then do not depend on partitioning.
    """
    ranged = _ranged(df, order_cols, partitions)
    per_part = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                           F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: a window over it and its broadcast are
    # bounded by the partition count, not by the data.
    offsets = per_part.select("_part", "_first",
                              F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint"))
            .drop("_part", "_pos", "_first", "_offset"))


def prefix_sum(df: DataFrame, order_cols: list[str], weight_col: str, out_col: str,
               partitions: int | None = None) -> DataFrame:
    """Exclusive running total of ``weight_col`` in ``order_cols`` order."""
    ranged = _ranged(df, order_cols, partitions)
    within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight_col).over(within), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum(weight_col).alias("_w"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_pos", "_local", "_offset"))


def _line_positions(df: DataFrame, id_col: str, file_col: str, pos_col: str, n: int | None) -> DataFrame:
    block = F.shiftright(F.col(pos_col).cast("bigint"), LINE_BLOCK_BITS)
    counts = df.groupBy(F.col(file_col).alias("_file"), block.alias("_start")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    if n is not None:
        blocks = blocks.where(F.col("_before") < n)
    within = Window.partitionBy(file_col, "_block").orderBy(pos_col)
    rows = df.withColumn("_block", block).join(
        blocks, F.col(file_col).eqNullSafe(F.col("_file")) & F.col("_block").eqNullSafe(F.col("_start")))
    return (rows.withColumn(id_col, (F.col("_before") + F.row_number().over(within) - 1).cast("bigint"))
            .drop("_file", "_start", "_block", "_before"))


def with_line_id(df: DataFrame, id_col: str = "row_id", file_col: str = "file_name",
                 pos_col: str = "line_no") -> DataFrame:
    """Add the dense 0-based position of each line in (file, position) order.

    Lines are counted per file and block of positions; a running total over
    that small table starts each block, and lines are ranked within theirs.
    Nothing is stored here, and one huge file is many blocks.
    """
    return _line_positions(df, id_col, file_col, pos_col, None)


def head_in_order(df: DataFrame, n: int, file_col: str = "file_name", pos_col: str = "line_no",
                  id_col: str = "row_id") -> DataFrame:
    """The first ``n`` rows in (file, position) order, numbered 0..n-1.

    Only the blocks of lines that hold the first n rows are ranked.
    """
    return _line_positions(df, id_col, file_col, pos_col, n).where(F.col(id_col) < n)
