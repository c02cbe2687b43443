"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sylva.llm.spelling import nearest_words, spelling_variants

SCHEMA = "doc_id long, text string, word string, n long"


def one_edit_apart(a: str, b: str) -> bool:
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a != b and (a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:])


def brute_force(texts: list[str | None], min_length: int, min_count: int) -> list[tuple]:
    lower = {c: c + 32 for c in range(65, 91)}
    count = Counter(w.translate(lower) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    count = {w: n for w, n in count.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in count if one_edit_apart(w, v)] for w in count}
    form = {w: min(near[w], key=lambda v: (-count[v], v), default=None) for w in count}
    form = {w: v for w, v in form.items() if v and count[v] >= 2 * count[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return sorted((w, count[w], len(near[w]), form.get(w), count.get(form.get(w)), root(w)) for w in count)


def made_up_texts() -> list[str | None]:
    """Invented words over few letters, so that many are near each other, and odd texts."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abÀé÷") for _ in range(rng.randrange(3, 8))) for _ in range(700)]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=120)) for _ in range(80)]
    long = "z" * 3000
    return texts + texts[:2] + [None, "", "1 2 3", f"{long} {long} {long} z{long} z{long} z{long}", "HOUSE house House houses " * 9]


@pytest.mark.parametrize("min_length,min_count", [(5, 3), (4, 1)])
def test_variants_equal_brute_force(spark, min_length, min_count):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "clash", 0) for k, t in enumerate(texts)], SCHEMA)
    got = spelling_variants(docs, min_length=min_length, min_count=min_count).select(
        "word", "n", "n_near", "form", "form_n", "root")
    assert sorted(map(tuple, got.collect())) == brute_force(texts, min_length, min_count)


def test_parts_of_an_index_find_the_same(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abc") for _ in range(6)) + "xy" for _ in range(300)}
    table = spark.createDataFrame([(w, k % 7) for k, w in enumerate(sorted(words))], "word string, n long")
    whole, parts = (sorted(map(tuple, nearest_words(table, size).collect())) for size in (1000, 60))
    assert whole == parts and len(whole) > 200


def test_empty_table_and_short_words(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert spelling_variants(docs).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(docs, min_length=3)
