"""Parsed lines: stored once, read by the quarantine and by the numbering."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.session import work_dir

#: What names a delivered line, as far as its table has it.
LINE_KEYS = ("line_id", "fmt", "file_name", "line_no")
Sink = Callable[[DataFrame], object]


def valid_lines(checked: DataFrame, columns: list[str], quarantine: Sink | None = None) -> DataFrame:
    """Lines without a ``reason``, with their keys and ``columns``; ``quarantine`` gets the others.

    The parse runs once and writes only what is asked for.  Whatever reads the
    result takes its columns from that stored table.
    """
    spark, keys = checked.sparkSession, [c for c in LINE_KEYS if c in checked.columns]
    path = work_dir(spark, "parsed_lines")
    checked.select(*keys, "reason", *columns).write.parquet(path)
    parsed = spark.read.parquet(path)
    if quarantine is not None:
        quarantine(parsed.where(F.col("reason").isNotNull()).select(*keys, "reason"))
    return parsed.where(F.col("reason").isNull()).select(*keys, *columns)
