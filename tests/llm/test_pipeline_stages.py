"""Stages of the corpus pipeline on small invented documents."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import cut_repeated_passages, drop_toxic, encode_tokens, keep_one_of_near_copies

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def table(spark, texts: dict):
    rows = [(k, text, "en", "web", None if text is None else len(text)) for k, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_passages_of_fifty_words_are_cut(spark):
    passage = made_up_words(0, 51)
    texts = {k: f"{made_up_words(k, 60)} {passage} {made_up_words(100 + k, 60)}" for k in range(1, 6)}
    texts |= {7: made_up_words(7, 300), 8: None, 9: "", 10: "é" * 40}
    got = {r.doc_id: r for r in cut_repeated_passages(spark, table(spark, texts), "").collect()}
    assert set(got) == set(texts)
    for k, text in texts.items():
        want = text.replace(f" {passage} ", "") if k < 6 else text
        # A letter beside the passage goes too where two documents happen to share it.
        assert got[k].text == want if k > 5 else (passage[:60] not in got[k].text and len(want) - len(got[k].text) < 5)
        assert got[k].n_chars == (None if text is None else len(got[k].text))


def test_one_near_copy_stays(spark):
    text = made_up_words(1, 200)
    texts = {1: made_up_words(2, 90), 4: text, 5: text + " and more", 6: text, 8: None, 9: "", 10: "", 11: "two words"}
    got = keep_one_of_near_copies(spark, table(spark, texts), "").collect()
    assert sorted(r.doc_id for r in got) == [1, 4, 8, 9, 10, 11]


def test_toxic_documents_go(spark, scratch_dir):
    # The insults are made up for the test.
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    texts = {1: "a calm text", 2: "you are a stupid idiot", 3: None, 4: ""}
    assert sorted(r.doc_id for r in drop_toxic(spark, table(spark, texts), scratch_dir).collect()) == [1, 3, 4]


def test_tokens_decode(spark):
    texts = {1: "Some words, and 1234 digits.\n", 2: None, 3: "", 4: "çedilla 😀 " * 50}
    got = {r.doc_id: r for r in encode_tokens(spark, table(spark, texts), "").collect()}
    assert all(r.decodes for r in got.values()) and got[2].n_tokens == got[3].n_tokens == 0 < got[1].n_tokens


@pytest.mark.parametrize("stage", [keep_one_of_near_copies, cut_repeated_passages, encode_tokens])
def test_empty_table(spark, stage):
    assert stage(spark, table(spark, {1: "x"}).limit(0), "").count() == 0
