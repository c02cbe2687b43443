"""Whole-table jobs over the corpus tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.bpe import detokenize, read_ranks, tokenize
from sylva.llm.decontaminate import benchmark_matches
from sylva.llm.jaccard import jaccard_components
from sylva.llm.passage_quality import fit_quality, score_quality
from sylva.llm.personal_data import find_personal_data
from sylva.llm.quality_rules import quality_rules
from sylva.llm.repeats import remove_repeats
from sylva.llm.sharding import shard_records
from sylva.llm.suffix_tree_lm import score_texts
from sylva.llm.toxicity import fit_toxicity, score_toxicity
from sylva.llm.url_rules import SPAM_HOSTS, UrlRule, judge_urls
from sylva.session import read_table


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of each document under links of 90 % shared three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_components(docs, words=3, percent=90).selectExpr(
        "id AS doc_id", "n_shingles", "component AS component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether it is fit for training."""
    failed = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    return quality_rules(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        f"({failed}) AS base_failed", f"NOT ({failed}) AND passed AS kept", "broken_rules")


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 shards of near-equal bytes, with each document's position in its shard."""
    rows, _ = shard_records(read_table(spark, data_dir, "documents"), shards=24)
    return rows.selectExpr("id AS doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "position AS slot",
                           "CAST(NULL AS int) AS grown_shard", "virtual_slot")


#: Sections of the crawl that are wanted or not whatever else speaks for or against a page.
SECTION_RULES = (
    UrlRule("com/", "allow", 1), UrlRule("example.com/en/", "block", 1), UrlRule("www.example.com/en/", "allow", 1),
    UrlRule("net/es/", "block", 1), UrlRule("net/fr/", "block", 1),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its URL: section rules first, then signs of spam in the host name."""
    sections = [rule.text for rule in SECTION_RULES]
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), SECTION_RULES + SPAM_HOSTS).select(
        "page_id", "host", "path", F.when(F.col("rule").isin(sections), F.col("rule")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text they decode to."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = tokenize(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return detokenize(docs.drop("text"), ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


#: Fifth of the documents, by a hash of the id, whose labels no classifier sees.
HELD_OUT = "crc32(CAST(CAST(doc_id AS string) AS binary)) % 5 = 0"


def _scores(docs: DataFrame, threshold: float) -> DataFrame:
    return docs.selectExpr("doc_id", f"coalesce({HELD_OUT}, false) AS held_out", "score",
                           f"CAST(score >= {threshold} AS int) AS predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labels not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(f"NOT ({HELD_OUT})")
    return _scores(score_quality(docs, fit_quality(docs, labels)), 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labels not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(f"NOT ({HELD_OUT})")
    return _scores(score_toxicity(docs, fit_toxicity(docs, labels)), 0.5)


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once all repeated strings of 400 bytes are cut."""
    docs = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with up to a fifth of it edited."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).select(
        F.col("id").alias("doc_id"), "item_id", "distance", "length")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document, learned from four fifths of all documents."""
    held_out = "coalesce(crc32(CAST(CAST({} AS string) AS binary)) % 5 = 1, false)"
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_texts(docs, docs.where("NOT " + held_out.format("doc_id"))).selectExpr(
        "id AS doc_id", held_out.format("id") + " AS held_out", "n_tokens", "n_known", "train_tokens", "base_score",
        "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    certain = "filter(spans, s -> s.certain)"
    return find_personal_data(read_table(spark, data_dir, "documents")).selectExpr("doc_id", *[
        f"CAST(size(filter(spans, s -> s.certain AND s.kind = '{kind}')) AS long) AS n_{kind}"
        for kind in ("email", "ip", "card", "phone")],
        f"sha2({listed(certain)}, 256) AS base_sha256", f"{listed('spans')} AS spans")
