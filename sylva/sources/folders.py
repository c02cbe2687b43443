"""Readers for delivered files: a text file or folder in any of the four formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylva.sources import delimited, feed
from sylva.sources.text import read_text_lines


def read_labeled_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV deliveries as numbered samples (id, line_id, label, features)."""
    return delimited.read_labeled_csv(read_text_lines(spark, path))


def read_labeled_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Labeled text ``label,v1 ... v54`` as (id, label, features)."""
    return feed.read_labeled_text(read_text_lines(spark, path))


def read_libsvm_files(spark: SparkSession, path: str) -> DataFrame:
    """LIBSVM text as dense (id, label, features)."""
    return feed.read_libsvm(read_text_lines(spark, path))


def read_indexed_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Indexed text ``id label v1 ... v54`` as (file_name, id, label, features)."""
    return feed.read_indexed_text(read_text_lines(spark, path))
