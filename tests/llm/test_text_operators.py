"""Each corpus operator against a brute-force version over small, partly odd, rows."""

from __future__ import annotations

import collections
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks
from sylva.llm.bpe import detokenize, encode_piece, read_ranks, tokenize
from sylva.llm.decontaminate import benchmark_matches
from sylva.llm.jaccard import _signatures, jaccard_components
from sylva.llm.quality_rules import quality_rules
from sylva.llm.repeats import remove_repeats
from sylva.llm.sharding import edit_slot_map, shard_records
from sylva.llm.suffix_array import suffix_array
from sylva.llm.suffix_tree_lm import score_texts
from sylva.llm.textblocks import column_texts, shingle_sets
from sylva.llm.url_rules import SPAM_HOSTS, UrlRule, judge_urls

WORD = "[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, id string, score string, shard string"


def made_up_texts(seed: int = 5, n: int = 60) -> list[tuple]:
    """Invented texts: random ones, copies with edits, and nulls, blanks, repeated rows and one long text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 6)))
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.5:
            words = rng.choice(texts).split(" ")
            for _ in range(rng.randrange(0, 4)):
                words[rng.randrange(len(words))] = word()
        else:
            words = [word() for _ in range(rng.randrange(1, 120))]
        texts.append(" ".join(words))
    texts += [None, "", " \n ", "x", "x", "one two", "One TWO", "ab " * 3000, "é" * 700]
    rows = [(k, text, "clash", "clash", "clash") for k, text in enumerate(texts)]
    return rows + rows[:2]


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (2, 60)])
def test_jaccard_components_equal_brute_force(spark, size, percent):
    rows = made_up_texts()
    sets = {}
    for k, text, *_ in rows:
        words = words_of(text)
        sets[k] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    root = {k: k for k in sets}

    def find(k):
        return k if root[k] == k else find(root[k])

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = jaccard_components(spark.createDataFrame(rows, SCHEMA), words=size, percent=percent).collect()
    assert sorted(map(tuple, got)) == sorted((k, len(sets[k]), find(k)) for k, *_ in rows)


def test_short_near_copies_share_the_signatures_they_need():
    texts = []
    for k in range(4000):
        words = [f"w{k}x{i}" for i in range(10)]
        texts += [" ".join(words[:9]), " ".join(words)]
    text, shingle = shingle_sets(column_texts(pa.array(texts)), 5)
    owner, signature, need = _signatures(text, shingle, np.bincount(text, minlength=len(texts)), 80)
    order = np.argsort(owner, kind="stable")
    held = np.split(signature[order], np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])
    for k in range(0, len(texts), 2):
        assert len(np.intersect1d(held[k], held[k + 1])) >= max(need[k], need[k + 1])


@pytest.mark.parametrize("spans_per_anchor", [20_000, 1])
def test_remove_repeats_equals_brute_force(spark, spans_per_anchor):
    rows, length = made_up_texts(), 40
    raw = [(text or "").encode() for _, text, *_ in rows]
    seen = collections.Counter(t[p:p + length] for t in raw for p in range(len(t) - length + 1))
    want = []
    for (k, *_), text in zip(rows, raw, strict=True):
        gone = set()
        for p in range(len(text) - length + 1):
            if seen[text[p:p + length]] > 1:
                gone |= set(range(p, p + length))
        want.append((k, bytes(b for i, b in enumerate(text) if i not in gone), len(gone),
                     sum(i - 1 not in gone for i in gone)))
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), length=length, spans_per_anchor=spans_per_anchor)
    assert sorted((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in got.collect()) == sorted(want)


def test_suffix_array_sorts_suffixes():
    rng = random.Random(2)
    for _ in range(500):
        symbols = [rng.randrange(1, 4) for _ in range(rng.randrange(30))] + [0]
        want = sorted(range(len(symbols)), key=lambda i: symbols[i:])
        assert suffix_array(np.array(symbols)).tolist() == want


def test_quality_counts_equal_brute_force(spark):
    rows = [(1, "a b c a b c #\nx y\nx y\n", "", "", ""), *[(k + 2, *r[1:]) for k, r in enumerate(made_up_texts())]]
    want = []
    for k, text, *_ in rows:
        words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        again = {i + d for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for d in range(3)}
        want.append((k, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                     len(lines) - len(set(lines)), len(again)))
    got = quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(want)
    assert not any(r.passed for r in got if not r.n_words)


def test_tokens_decode_to_the_text(spark, tokenizer_file):
    import tiktoken

    from sylva.llm.bpe import SPLIT_PATTERN
    ranks = read_ranks(tokenizer_file)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [*made_up_texts(), (900, "It's  <|endoftext|>\t१२ Ⅷ 😀　.\x1c ", "", "", "")]
    tokens = tokenize(spark.createDataFrame(rows, SCHEMA), ranks)
    for r in detokenize(tokens, ranks).collect():
        assert bytes(r.decoded).decode() == (r.text or "")
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert r.n_tokens == len(r.token_ids) // 4
    assert encode_piece("é".encode() * 90, ranks) == library.encode_ordinary("é" * 90)


def test_filter_on_the_verdict_does_not_rebuild_the_words(spark, scratch_dir):
    texts = [" ".join(f"the word{k * n % 977}" for k in range(1500)) for n in range(1, 9)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/docs")
    rules = quality_rules(spark.read.parquet(f"{scratch_dir}/docs"))
    every = {r.doc_id for r in rules.collect() if r.passed and r.n_repeat_words < 100}
    begun = time.monotonic()
    assert {r.doc_id for r in rules.where("passed AND n_repeat_words < 100").collect()} == every
    assert time.monotonic() - begun < 20


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9)))
    items = [(k, " ".join(word() for _ in range(rng.randrange(12, 50)))) for k in range(40)]
    docs, held = [(-1, None, "", "", ""), (-2, "", "", "", "")], set()
    for k in range(400):
        words = [word() for _ in range(80)]
        if k % 2:
            item, text = items[k % 40]
            inside = text.split(" ")
            for _ in range(len(inside) // 12):
                inside[rng.randrange(len(inside))] = word()
            words[30:30], held = [w.upper() for w in inside], held | {(k, item)}
        docs.append((k, " ".join(words), "", "", ""))
    benchmark = spark.createDataFrame([*items, (None, None), (77, "two words")], "item_id long, text string")
    found = {(r.id, r.item_id) for r in benchmark_matches(spark.createDataFrame(docs, SCHEMA), benchmark).collect()}
    assert found <= held
    assert len(found) >= 0.9 * len(held)


def test_shards_are_even_and_gapless(spark):
    rows = made_up_texts(n=3000)
    docs = spark.createDataFrame(rows, SCHEMA)
    got, stored = shard_records(docs, 5)
    by_shard = collections.defaultdict(list)
    for r in got.collect():
        by_shard[r.shard].append((r.position, r["size"]))
    loads = [sum(size for _, size in x) for x in by_shard.values()]
    assert len(by_shard) == 5 and max(loads) - min(loads) <= 0.05 * max(loads)
    assert all(sorted(p for p, _ in x) == list(range(len(x))) for x in by_shard.values())
    grown, _ = shard_records(docs, 6, slot_map=stored)
    moved = got.alias("a").join(grown.alias("b"), ["id", "text_crc32"]).where("a.shard <> b.shard")
    assert moved.agg(F.sum("a.size")).first()[0] < 0.25 * sum(loads)  # a sixth at least has to move


def test_slot_map_keeps_slots_that_fit():
    loads = {slot: 10 for slot in range(40)}
    first = edit_slot_map(loads, 4)
    second = edit_slot_map(loads, 5, first)
    assert all(second[s] in (first[s], 4) for s in loads)


def test_longest_url_rule_of_highest_rank_wins(spark):
    rules = (UrlRule("com/", "allow", 1), UrlRule("a.com/x/", "block", 1), UrlRule("bad-*/", "block"))
    urls = ["http://www.A.com/x/1?q", "https://a.com/x", "http://nota.com/x/", "http://bad-site.org/", "ftp://c.net",
            "no url", "", None, "http://b.com?a/x"]
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {
        urls[0]: ("www.a.com", "/x/1", "a.com/x/", "block"), urls[1]: ("a.com", "/x", "com/", "allow"),
        urls[2]: ("nota.com", "/x/", "com/", "allow"), urls[3]: ("bad-site.org", "/", "bad-*/", "block"),
        urls[4]: ("c.net", "", None, None), urls[5]: ("", "", None, None), "": ("", "", None, None),
        None: ("", "", None, None), urls[8]: ("b.com", "", None, None)}


def test_host_rules_need_no_path(spark):
    urls = {"http://casino-x.org": "block", "http://casino-x.org?a=1": "block", "http://casino-x.org/": "block",
            "http://bad.com": "block", "http://bad.community": None, "http://x.org/casino-y": None}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    rules = (*SPAM_HOSTS, UrlRule("bad.com", "block"))
    assert {r.url: r.verdict for r in judge_urls(pages, rules).collect()} == urls


@pytest.mark.parametrize("share", [0.05, 0.1, 0.18, "every third word"])
def test_densely_edited_items_are_found(spark, share):
    """Made-up items of thirty words with edits at random or one letter in every third word; very long texts too."""
    rng = random.Random(8)
    letters = "abcdefghijklmnoprstuvwy"
    common = ["".join(rng.choice(letters) for _ in range(rng.randrange(2, 9))) for _ in range(300)]
    words = lambda n: [rng.choice(common) for _ in range(n)]
    items = [(k, " ".join(words(30))) for k in range(100)]

    def edited(text: str) -> str:
        if share == "every third word":
            return " ".join(w if k % 3 else w[:-1] + rng.choice(letters) for k, w in enumerate(text.split(" ")))
        places = set(rng.sample(range(len(text)), int(share * len(text))))
        return "".join(rng.choice(("", rng.choice(letters), rng.choice(letters) + c)) if k in places else c
                       for k, c in enumerate(text))

    docs = [(k, "\n ".join([*words(40_000 if k == 7 else 60), edited(text).upper() if k % 2 else edited(text), *words(20)]))
            for k, text in items]
    docs += [(k, " ".join(words(150))) for k in range(100, 300)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.id, r.item_id) for r in benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert all(doc == item for doc, item in found) and len(found) >= 90


def test_leaks_without_an_id_are_dropped(spark, scratch_dir):
    item = "which of these four rivers is the longest one in the north"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"so {item} then"), (None, "plain text"), (3, item), (4, "more text")],
                                 "doc_id long, text string")
    got = drop_benchmark_leaks(spark, docs, scratch_dir).collect()
    assert {tuple(r) for r in got} == {(None, "plain text"), (4, "more text")}


def test_language_model_counts_and_gain(spark):
    rows = made_up_texts(n=400)
    docs = spark.createDataFrame(rows, SCHEMA)
    train = docs.where("doc_id % 5 <> 1")
    counts = collections.Counter()
    for k, text, *_ in rows:
        if k % 5 != 1:
            counts.update([*words_of(text), None])
    total, got = sum(counts.values()), score_texts(docs, train).collect()
    assert len(got) == len(rows) and {r.train_tokens for r in got} == {total}
    texts = {k: [*words_of(text), None] for k, text, *_ in rows}
    for r in got:
        words = texts[r.id]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
        want = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert r.base_score == pytest.approx(want)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_language_model_learns_long_contexts_of_rare_words(spark):
    rng = random.Random(8)
    filler = [f"w{k}" for k in range(4000)]
    # Invented texts: only the word three places back tells which word ends the phrase.
    phrases = ["red oak tree falls", "old oak tree grows"]
    texts = [" ".join([*rng.choices(filler, k=200), phrases[k % 2], *rng.choices(filler, k=200)]) for k in range(120)]
    asked = [*phrases, "red oak tree grows", "old oak tree falls"]
    train = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r.score for r in score_texts(
        spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), train).collect()}
    assert min(got[0], got[1]) > max(got[2], got[3]) + 0.5


@pytest.mark.parametrize("operator", ["jaccard", "repeats", "rules", "shards", "lm", "leaks"])
def test_empty_table(spark, operator):
    docs = spark.createDataFrame([], SCHEMA)
    run = {"jaccard": jaccard_components, "repeats": remove_repeats, "rules": quality_rules,
           "shards": lambda d: shard_records(d, 3)[0], "lm": lambda d: score_texts(d, d),
           "leaks": lambda d: benchmark_matches(d, d.select(F.lit(1).alias("item_id"), "text"))}[operator]
    assert run(docs).count() == 0
