"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
stored as Parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.bpe import detokenize, read_ranks, tokenize
from sylva.llm.decontaminate import benchmark_matches
from sylva.llm.jaccard import jaccard_components
from sylva.llm.queries import HELD_OUT
from sylva.llm.repeats import remove_repeats
from sylva.llm.toxicity import fit_toxicity, score_toxicity
from sylva.session import read_table, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is under 0.5."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT ({HELD_OUT})")
    return score_toxicity(docs, fit_toxicity(docs, labels)).where("score < 0.5").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id in each class of near copies.

    Near copies share 80 % of their five-word shingles.  Rows that repeat an id
    are one document and stay or go together; rows without an id stay.
    """
    gone = jaccard_components(docs).where("id <> component").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


#: Bytes of the shortest passage that is cut: fifty short words have about as many.
PASSAGE_BYTES = 250


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of ``PASSAGE_BYTES`` or more that occur more than once; every document stays.

    Bytes of a character that a cut has split go with the cut.  Null and empty texts stay as they are.
    """
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text"))
    return remove_repeats(docs, length=PASSAGE_BYTES).withColumn("text", text).withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the rows that hold no benchmark item, each judged by its own text, with or without an id."""
    path = work_dir(spark, "numbered")
    docs.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    leaks = benchmark_matches(rows, read_table(spark, data_dir, "benchmark"), id_col="row")
    return rows.join(leaks.select(F.col("id").alias("row")).distinct(), "row", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = detokenize(tokenize(docs.select("doc_id", "lang", "source", "text"), ranks), ranks)
    return decoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", (
        F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    base, docs = work_dir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
