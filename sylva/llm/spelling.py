"""Spelling variants: words one edit apart, grouped under the most frequent form.

A word and its variant differ in one place, so one half of the word is intact.
Every word is therefore searched twice in an index of the vocabulary: the right
half is matched exactly and the search goes on to the left, allowing one error,
and the same is done on the reversed words for the left half.  The index keeps
the suffixes of the delimited vocabulary in order; a partly matched word is an
interval of ranks, and one more symbol narrows it by two look-ups.  As words are
delimited, a search never turns round, and neither index needs the other's ranks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.session import materialize

#: Letters that words are made of: A to Z and the accented letters of Latin-1, with its two signs in between.
WORD = "[A-Za-zÀ-ÿ]+"
#: Words of one index, and words searched in it by one task.
INDEX_WORDS = 1 << 15
#: Words searched at once.
SEARCH_WORDS = 1 << 12
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 1 << 18
#: Last letters that send words to the same index.
SHARED_END = 2
END_OF_TEXT, DELIMITER = 0, 1


class SuffixRanks:
    """Ranks of the suffixes of ``$word$word$...$``; ``words`` are distinct and sorted."""

    def __init__(self, words: list[str]) -> None:
        joined = "\x01" + "\x01".join(words) + "\x01\x00"
        self.symbols, text = np.unique(np.frombuffer(joined.encode("utf-32-le"), np.uint32), return_inverse=True)
        self.size = len(text)
        self.before = text[_suffix_order(text) - 1]
        places = np.argsort(self.before, kind="stable")
        self.steps = self.before[places] * self.size + places

    def step(self, symbol: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Where a rank bound moves when ``symbol`` is put before the matched text."""
        return np.searchsorted(self.steps, symbol * self.size + rank)

    def extensions(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every letter that precedes the text of an interval: (interval, letter, low, high)."""
        wide = high - low > len(self.symbols)
        few = np.flatnonzero(~wide)
        count = (high - low)[few]
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low[few], count)
        pairs = np.unique(np.repeat(few, count) * len(self.symbols) + self.before[rows])
        every = np.flatnonzero(wide)[:, None] * len(self.symbols) + np.arange(len(self.symbols))
        owner, letter = np.divmod(np.concatenate([pairs, every.ravel()]), len(self.symbols))
        low, high = self.step(letter, low[owner]), self.step(letter, high[owner])
        use = (high > low) & (letter > DELIMITER)
        return owner[use], letter[use], low[use], high[use]

    def one_edit_away(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, place in the index) that share the right half and differ by one edit."""
        length = np.array([len(w) for w in words])
        end = np.cumsum(length)
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        letters = np.searchsorted(self.symbols, text)
        letters[self.symbols[np.minimum(letters, len(self.symbols) - 1)] != text] = END_OF_TEXT

        found = [np.zeros((2, 0), np.int64)]
        word, edited, done = np.arange(len(words)), [np.zeros(0, np.int64)] * 4, 0
        low, high = (np.full(len(words), self.step(DELIMITER, rank)) for rank in (0, self.size))
        while len(word) or len(edited[0]):
            # One edit is behind these words: what is left, and the end, must match.
            owner, at, lo, hi = edited
            whole = at == length[owner]
            letter = np.where(whole, DELIMITER, letters[end[owner] - 1 - np.minimum(at, length[owner] - 1)])
            lo, hi = self.step(letter, lo), self.step(letter, hi)
            found.append(np.stack([owner, lo - 2])[:, whole & (hi > lo)])
            edited = [x[~whole & (hi > lo)] for x in (owner, at + 1, lo, hi)]

            # These are intact so far: from the middle on, each place may hold the edit.
            inside = done < length[word]
            own = np.where(inside, letters[end[word] - 1 - np.minimum(done, length[word] - 1)], END_OF_TEXT)
            half = np.flatnonzero(done >= length[word] // 2)
            owner, letter, lo, hi = self.extensions(low[half], high[half])
            owner = half[owner]
            changed = inside[owner] & (letter != own[owner])
            lacking = half[inside[half]]
            new = [(word[owner], np.full(len(owner), done), lo, hi),
                   (word[owner[changed]], np.full(changed.sum(), done + 1), lo[changed], hi[changed]),
                   (word[lacking], np.full(len(lacking), done + 1), low[lacking], high[lacking])]
            edited = [np.concatenate(parts) for parts in zip(edited, *new)]
            low, high = self.step(own, low), self.step(own, high)
            go = inside & (high > low)
            word, low, high, done = word[go], low[go], high[go], done + 1
        return tuple(np.unique(np.concatenate(found, 1), axis=1))


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, sorted by prefixes of doubling length."""
    bits = int(text.max()).bit_length()
    width = 62 // bits
    key, padded = np.zeros(len(text), np.int64), np.append(text, np.zeros(width, text.dtype))
    for k in range(width):
        key = key << bits | padded[k:k + len(text)]
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if rank[order[-1]] == len(text) - 1:
            return order
        key = rank * (len(text) + 1)
        key[:len(text) - width] += rank[width:] + 1
        width *= 2


def _nearest(searched: pd.DataFrame, indexed: pd.DataFrame) -> pd.DataFrame:
    """Number of near words and the most frequent one, for each searched word that has any."""
    searched = searched.reset_index(drop=True)
    indexed = indexed.sort_values("turned", ignore_index=True)
    found = []
    if len(searched) and len(indexed):
        ranks = SuffixRanks(indexed["turned"].tolist())
        for first in range(0, len(searched), SEARCH_WORDS):
            own, other = ranks.one_edit_away(searched["turned"][first:first + SEARCH_WORDS].tolist())
            found.append(pd.DataFrame({"own": own + first, "other": other}))
    pairs = pd.concat(found) if found else pd.DataFrame({"own": [], "other": []}, dtype=int)
    pairs["word"], flipped = searched["word"].to_numpy()[pairs.own], searched["flipped"].to_numpy()[pairs.own]
    pairs["near"], pairs["near_n"] = (indexed[c].to_numpy()[pairs.other] for c in ("word", "n"))
    # The search for right halves has found the pairs that share one; the other search leaves them out.
    again = [f and near.endswith(word[len(word) - len(word) // 2:])
             for f, word, near in zip(flipped, pairs.word, pairs.near)]
    pairs = pairs[~np.array(again, bool)].sort_values(["word", "near_n", "near"], ascending=[True, False, True])
    groups = pairs.groupby("word", sort=False)
    return groups.first().assign(n_near=groups.size()).reset_index()[["word", "n_near", "near", "near_n"]]


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: maximal runs of letters in all texts, A-Z lower-cased, with their occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, count = re.compile(WORD), Counter()

        def held() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(count), pa.string()),
                                               pa.array(list(count.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                # Lower-casing bytes changes A-Z only.
                count.update(runs.findall((text.as_py() or "").encode().lower().decode()))
                if len(count) > HELD_WORDS:
                    yield held()
                    count.clear()
        yield held()

    return docs.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def nearest_words(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """``word, n_near, near, near_n`` of the words of ``word, n`` that have a word one edit away.

    Words are distinct and of four letters at least, so that either half has two
    letters.  Words that share their last two letters meet in one index, and so do
    those that share their first two; where more than ``index_words`` share them,
    the index is cut in parts and the searched words visit each part.
    """
    turned = words.withColumn("flipped", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "turned", F.when(F.col("flipped"), F.reverse("word")).otherwise(F.col("word"))).withColumn(
        "ends", F.expr(f"right(turned, {SHARED_END})"))
    parts = turned.groupBy("flipped", "ends").agg(
        F.ceil(F.count("*") / index_words).cast("int").alias("parts"))  # one row per two letters
    own = F.pmod(F.xxhash64("word"), "parts").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    turned = turned.join(F.broadcast(parts), ["flipped", "ends"])
    keys = ["flipped", "ends", "part", "block"]
    searched = turned.withColumn("block", own).withColumn("part", every).groupBy(keys)
    indexed = turned.withColumn("part", own).withColumn("block", every).toDF(
        *turned.columns, "part", "block").groupBy(keys)  # columns of their own, apart from those of the searched words
    found = searched.cogroup(indexed).applyInPandas(_nearest, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def follow_forms(words: DataFrame) -> DataFrame:
    """``word, root``: the last word reached from each word of ``word, form`` that has a form.

    Each round doubles the steps taken, so chains of d forms need log2(d) rounds.
    """
    links = materialize(words.where("form IS NOT NULL").selectExpr("word", "form AS root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not links.join(ahead, "root", "left_semi").limit(1).count():
            return links
        links = materialize(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3,
                      ratio: float = 2.0) -> DataFrame:
    """Words of a corpus with the form that each is probably a variant of.

    Returns ``word, n, n_near, form, form_n, root``.  A word's form is the most
    frequent word one edit away (ties: the first in code-point order), if it is
    ``ratio`` times as frequent at least; ``root`` is where following the forms ends.
    Words are runs of letters with ``min_length`` letters and ``min_count``
    occurrences at least.  Null and empty texts hold no words, an empty table has
    none, repeated rows count as often as they occur, and other columns are ignored.
    """
    if min_length < 2 * SHARED_END or ratio <= 1:
        raise ValueError("words need four letters, and forms must be more frequent than their variants")
    words = materialize(count_words(docs, text_col).where((F.col("n") >= min_count) & (F.char_length("word") >= min_length)))
    near = nearest_words(words)
    frequent = F.col("near_n") >= ratio * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("near")).alias("form"),
        F.when(frequent, F.col("near_n")).alias("form_n")))
    return found.join(follow_forms(found), "word", "left").withColumn("root", F.coalesce("root", "word"))
