"""Language-model scores from a probabilistic suffix tree over words.

The tree's nodes are contexts: the words before the next one, back to the start
of the text.  One pass counts all sequences of up to ``MAX_WORDS`` words whose
neighbouring pairs each occur ``MIN_COUNT`` times; those as frequent themselves
are the candidates.  A context is kept only if it tells its next words better than
its own suffix does, by more than chance; its shares are smoothed towards the
suffix's.  A longer context may be kept where its suffixes are not.

A word's log probability is that of its own frequency plus one term for every
kept context before it, so a text's score is a sum over the sequences in it.
The tree is a table of these terms and grows with the corpus.  Tasks hold a
bit filter of fixed size and the most frequent words and sequences; all others are
looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.textblocks import U64, Texts, blocks, column_texts, mix, split_words
from sylva.session import work_dir

#: Words, and sequences of any one length, are held in memory down to this share of all words:
#: at most four million words and one million sequences of each length.
KNOWN_WORDS, KNOWN_TERMS = 2.5e-7, 1e-6
#: Words of the longest sequences; contexts have one word less.
MAX_WORDS = 4
#: Least count of a sequence for it to have a share of its own and to be a context.
MIN_COUNT = 16
#: The end of a text counts as a word, and as the word before the first of the next.
END = U64(0xE5D0F7E5D0F7)
#: Nats by which a context's sample must gain on its suffix, per next word listed.
DIVERGENCE = 3.0
PRIOR = 20.0
FILTER_BITS = 27


def _frequent(table: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and values of the rows that occur ``least`` times."""
    rows = table.where(F.col("n") >= least).select("gram", "value").toArrow()
    keys = rows.column("gram").to_numpy().view(U64)
    order = np.argsort(keys)
    return keys[order], rows.column("value").to_numpy()[order]


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is in ``table``, and its value or 0."""
    if not len(table[0]):
        return np.zeros(len(keys), bool), np.zeros(len(keys))
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    found = table[0][at] == keys
    return found, np.where(found, table[1][at], 0)


def _filter(table: DataFrame) -> np.ndarray:
    """Bits set for the leading bits of every ``gram``; of fixed size whatever the table's."""
    slot = F.shiftrightunsigned("gram", 64 - FILTER_BITS) + 1
    bits = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for bucket, part in table.groupBy(F.bitmap_bucket_number(slot)).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect():
        bits[bucket - 1] = np.frombuffer(part, np.uint8)
    return bits.reshape(-1)


def _may_hold(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    slot = (grams >> U64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def text_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every word, each text closed by ``END``."""
    words = split_words(texts)
    n = len(texts.offsets) - 1
    slot = np.searchsorted(words.text, np.arange(n), "right")
    return np.insert(words.text, slot, np.arange(n)), np.insert(words.hash, slot, END)


def _places(text: np.ndarray) -> np.ndarray:
    """Words up to each one in its text, with the end before it."""
    first = np.flatnonzero(np.diff(text, prepend=-1))
    return np.arange(len(text)) - np.repeat(first, np.diff(first, append=len(text))) + 2


def _longer(gram: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence before each word, and the one that the word makes of it."""
    context = np.roll(gram, 1)
    context[:1] = END
    return context, mix(context * U64(5) + word)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [text_words(texts)[1] for _, texts in blocks(column_texts(batch.column("text")))]
        if parts:
            words, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["gram", "n"])


def _count_pairs(frequent):
    """Pairs of words that both are in the filter ``frequent``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(0, U64)]
            for _, texts in blocks(column_texts(batch.column("text"))):
                _, word = text_words(texts)
                context, gram = _longer(word, word)
                parts.append(gram[_may_hold(frequent.value, word) & _may_hold(frequent.value, context)])
            grams, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])
    return run


def _count_sequences(pairs, longer=None):
    """Sequences of up to ``MAX_WORDS`` words whose pairs are in a filter.

    First those of three words or more are counted by their hash alone.  Given the
    filter ``longer`` of the frequent ones, these and the pairs come with their
    context and suffix.
    """
    longest, linked = MAX_WORDS, longer is not None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[] for _ in range(longest + 1)]
            for _, texts in blocks(column_texts(batch.column("text"))):
                text, word = text_words(texts)
                place, gram = _places(text), word
                for size in range(2, longest + 1):
                    suffix = gram
                    context, gram = _longer(gram, word)
                    if size == 2:
                        use = joined = _may_hold(pairs.value, gram)
                    else:
                        use = np.roll(use, 1) & joined & (place >= size)
                        if linked:
                            use &= _may_hold(longer.value, gram)
                    if linked or size > 2:
                        found[size].append([x[use] for x in ((gram, context, suffix) if linked else (gram,))])
            for size, parts in enumerate(found):
                if parts:
                    columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
                    _, first, counts = np.unique(columns[0], return_index=True, return_counts=True)
                    rows = [pa.array(c[first].view(np.int64)) for c in columns] + [pa.array(counts)]
                    names = ["gram", "context", "suffix", "n"] if linked else ["gram", "n"]
                    if linked:
                        rows, names = [pa.array(np.full(len(first), size, np.int32)), *rows], ["size", *names]
                    yield pa.RecordBatch.from_arrays(rows, names)
    return run


def _score(model, size: int):
    """Word weights and tree terms of every text; what is not in memory is listed to be looked up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, terms, bits = model.value

        def lists(text: np.ndarray, keys: np.ndarray, n: int) -> pa.Array:
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64)))

        for batch in batches:
            for first, texts in blocks(column_texts(batch.column("text"))):
                n = len(texts.offsets) - 1
                text, word = text_words(texts)
                seen, weight = _find(known, word)
                place, gram, gain, rest = _places(text), word, np.zeros(n), []
                for length in range(1, size + 1):
                    if length > 1:
                        gram = _longer(gram, word)[1]
                    use = np.flatnonzero(_may_hold(bits, gram) & (place >= length))
                    found, value = _find(terms, gram[use])
                    gain += np.bincount(text[use], value, n)
                    rest.append((text[use][~found], gram[use][~found]))
                owner, keys = (np.concatenate(x) for x in zip(*rest, strict=True))
                order = np.argsort(owner, kind="stable")
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, n), pa.array(np.bincount(text, minlength=n)),
                    pa.array(np.bincount(text[seen], minlength=n)), pa.array(np.bincount(text, weight, n)),
                    pa.array(gain), lists(text[~seen], word[~seen], n), lists(owner[order], keys[order], n)],
                    ["id", "n_tokens", "n_known", "weight", "gain", "rare", "grams"])
    return run


def grow_tree(training: DataFrame, counts: DataFrame, total: int, distinct: int, stored) -> DataFrame:
    """Terms of all kept contexts as ``gram, n, value``.

    A sequence's term is what it adds to the log10 probability of its last word
    over that of its suffix, and, where it is a context itself, the log10 share
    that it leaves to its suffix.
    """
    spark = training.sparkSession
    level = counts.where(F.col("n") >= MIN_COUNT).select(
        "gram", "n", ((F.col("n") + 0.5) / (total + 0.5 * (distinct + 1))).alias("share"))

    def frequent(kernel):
        """Filter of what ``kernel`` counts ``MIN_COUNT`` times."""
        rows = training.mapInArrow(kernel, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        return spark.sparkContext.broadcast(_filter(rows.where(F.col("n") >= MIN_COUNT)))

    # Rare sequences are the most by far: they are dropped by hash before any are linked.
    pairs = frequent(_count_pairs(spark.sparkContext.broadcast(_filter(level))))
    longer = frequent(_count_sequences(pairs))
    sequences = stored(training.mapInArrow(
        _count_sequences(pairs, longer), "size int, gram long, context long, suffix long, n long").groupBy("size", "gram").agg(
        F.sum("n").alias("n"), F.min("context").alias("context"), F.min("suffix").alias("suffix"))
        .where(F.col("n") >= MIN_COUNT), "sequences")
    terms = []
    for size in range(2, MAX_WORDS + 1):
        grams = sequences.where(F.col("size") == size).drop("size")
        left = (F.col("all") - F.col("listed") + PRIOR) / (F.col("all") + PRIOR)
        contexts = grams.groupBy("context").agg(F.sum("n").alias("listed")).join(
            level.select(F.col("gram").alias("context"), F.col("n").alias("all")), "context").withColumn("left", left)
        rows = stored(grams.join(contexts, "context").join(
            level.select(F.col("gram").alias("suffix"), F.col("share").alias("before")), "suffix")
            .withColumn("share", F.col("n") / (F.col("all") + PRIOR) + F.col("left") * F.col("before")), f"shares-{size}")
        gain = F.sum(F.col("n") * F.ln(F.col("share") / F.col("before"))) + F.first(
            (F.col("all") - F.col("listed")) * F.ln("left"))
        kept = rows.groupBy("context").agg(
            gain.alias("gain"), F.count("*").alias("followers"), F.first("all").alias("context_n"),
            F.first("left").alias("kept_left")).where(F.col("gain") > DIVERGENCE * F.col("followers"))
        told = rows.join(kept.select("context", "context_n", "kept_left"), "context", "left")
        is_kept = F.col("kept_left").isNotNull()
        level = stored(told.select(
            "gram", "n", "context", "context_n", "kept_left",
            F.when(is_kept, F.col("share")).otherwise(F.col("before")).alias("share"),
            F.when(is_kept, F.log10(F.col("share") / F.col("before") / F.col("left"))).alias("value")), f"level-{size}")
        terms += [level.where("value IS NOT NULL").select("gram", "n", "value"),
                  level.where("value IS NOT NULL").groupBy(F.col("context").alias("gram")).agg(
                      F.first("context_n").alias("n"), F.log10(F.first("kept_left")).alias("value"))]
    # A sequence has one term as such and one as a context.
    return stored(reduce(DataFrame.union, terms).groupBy("gram").agg(
        F.max("n").alias("n"), F.sum("value").alias("value")), "terms")


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a suffix tree learned from ``training``.

    Words are cut at ASCII white space and lower-cased (A-Z); the end of a text
    is one more word, so a null or empty text has one.  Returns per row ``id,
    n_tokens, n_known`` (words seen in training), ``train_tokens, base_score``
    (each word by its own smoothed frequency) and ``score``.  Without training
    texts all words are unknown.
    """
    spark = docs.sparkSession
    base = work_dir(spark, "suffix-tree")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    training = training.select(F.col(text_col).alias("text"))
    counts = stored(training.mapInArrow(_count_words, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")),
                    "counts").withColumn("value", F.log10(F.col("n") + 0.5))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    terms = grow_tree(training, counts, total, distinct, stored)
    least_word, least_term = max(1.0, KNOWN_WORDS * total), max(1.0, KNOWN_TERMS * total)
    model = spark.sparkContext.broadcast((_frequent(counts, least_word), _frequent(terms, least_term), _filter(terms)))

    scored = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _score(model, MAX_WORDS), "id long, n_tokens long, n_known long, weight double, gain double, rare array<long>, "
                             "grams array<long>").withColumn("row", F.monotonically_increasing_id()), "scored")

    def looked_up(column: str, table: DataFrame, least: float) -> DataFrame:
        return scored.select("row", F.explode(column).alias("gram")).join(table.where(F.col("n") < least), "gram")

    rare = looked_up("rare", counts, least_word).groupBy("row").agg(F.count("*").alias("more_known"), F.sum("value").alias("more"))
    grams = looked_up("grams", terms, least_term).groupBy("row").agg(F.sum("value").alias("more_gain"))
    unseen = F.size("rare") - F.coalesce("more_known", F.lit(0))
    weight = (F.col("weight") + F.coalesce("more", F.lit(0.0)) + unseen * float(np.log10(0.5))
              - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1))))
    return scored.join(rare, "row", "left").join(grams, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), weight.alias("base_score"),
        (weight + F.col("gain") + F.coalesce("more_gain", F.lit(0.0))).alias("score"))
