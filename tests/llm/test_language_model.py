"""Scores of the suffix tree against a tree built from plain dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from sylva.llm.suffix_tree_lm import DIVERGENCE, MAX_WORDS, MIN_COUNT, PRIOR, score_texts

END = None


def sequences(words: list[str], size: int) -> list[tuple]:
    """Every sequence of a text that has an end before it and one behind it."""
    padded = (END, *words, END)
    return [padded[i:i + size] for i in range(1 if size == 1 else 0, len(padded) - size + 1)]


def plain_tree(texts: list[list[str]]):
    """Function that scores the words of a text."""
    count = {s: Counter(q for words in texts for q in sequences(words, s)) for s in range(1, MAX_WORDS + 1)}
    total, distinct = sum(count[1].values()), len(count[1])
    share = {q: (n + 0.5) / (total + 0.5 * (distinct + 1)) for q, n in count[1].items()}
    terms = []
    for size in range(2, MAX_WORDS + 1):
        followers = defaultdict(dict)
        for q, n in count[size].items():
            if n >= MIN_COUNT:
                followers[q[:-1]][q] = n
        kept, longer = {}, {}
        for context, listed in followers.items():
            seen = count[size - 1][context]
            left = (seen - sum(listed.values()) + PRIOR) / (seen + PRIOR)
            new = {q: n / (seen + PRIOR) + left * share[q[1:]] for q, n in listed.items()}
            gain = sum(n * math.log(new[q] / share[q[1:]]) for q, n in listed.items())
            gain += (seen - sum(listed.values())) * math.log(left)
            if gain > DIVERGENCE * len(listed):
                kept[context] = left, {q: new[q] / share[q[1:]] for q in listed}
            longer |= new if context in kept else {q: share[q[1:]] for q in listed}
        terms.append(kept)
        share = longer

    def score(words: list[str]) -> float:
        found = sum(math.log10((count[1][q] + 0.5) / (total + 0.5 * (distinct + 1))) for q in sequences(words, 1))
        for size, kept in enumerate(terms, 2):
            for q in sequences(words, size):
                if q[:-1] in kept:
                    left, ratio = kept[q[:-1]]
                    found += math.log10(ratio.get(q, left))
        return found

    return score, [len(kept) for kept in terms]


def test_scores_equal_a_plain_tree(spark):
    rng = random.Random(4)
    phrases = [[rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))] for _ in range(12)]
    texts = [[w for _ in range(rng.randrange(9)) for w in rng.choice([rng.choice(phrases), [f"w{rng.randrange(300)}"]])]
             for _ in range(900)]
    score, kept = plain_tree(texts)
    assert min(kept) > 0
    asked = [*texts[:200], [], ["never", "seen"], phrases[0] * 40]
    train, docs = (spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(rows)], "doc_id long, text string")
                   for rows in (texts, asked))
    got = {r.id: r.score for r in score_texts(docs, train).collect()}
    assert [got[k] for k in range(len(asked))] == pytest.approx([score(words) for words in asked])


def test_context_that_only_tells_with_the_word_before_it(spark):
    # Either of the two words alone says nothing about the third; both together decide it.
    rng = random.Random(1)
    rows = []
    for k in range(4000):
        a, b = rng.randrange(2), rng.randrange(2)
        rows.append((k, f"{'xy'[a]} {'pq'[b]} {'mn'[a ^ b]}"))
    train = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(0, "x p m"), (1, "x p n")], "doc_id long, text string")
    got = {r.id: r for r in score_texts(asked, train).collect()}
    assert got[0].score > got[1].score + 1
    assert abs(got[0].base_score - got[1].base_score) < 0.1
