"""Personal data against plain regular expressions, and what the classifier adds."""

from __future__ import annotations

import random
import re

import numpy as np

from sylva.llm.personal_data import KINDS, estimate_beliefs, find_personal_data

SCHEMA = "doc_id long, text string, spans string, _text string"


def checksum_holds(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


STRICT = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits_of(v)) <= 19 and checksum_holds(digits_of(v))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits_of(v)) <= 15),
)


def certain_spans(text: str | None) -> list[tuple]:
    return [(kind, m.start(), m.end()) for kind, pattern, holds in STRICT
            for m in re.finditer(pattern, text or "") if holds(m[0])]


def found(spark, rows: list[tuple]) -> list[tuple]:
    rows = [(k, text, "clash", "clash") for k, text in rows]
    return [(r.doc_id, r.spans) for r in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()]


def test_certain_spans_equal_plain_matches(spark):
    # Addresses and numbers are made up for the test, most of them broken.
    rng = random.Random(3)
    bits = ["a@b.cd", "@", ".", "..", "x_y", "1.2.3.4", "256", "0.0.0.300", "+49", "(030)", "5550123", "-", " ", "é",
            "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (212) 555-0100", "9", "10", "\n", "😀", "+"]
    rows = [(k, "".join(rng.choice(bits) for _ in range(rng.randrange(25)))) for k in range(1500)]
    rows += [(9000, None), (9001, ""), (9002, "a" * 60_000), (9003, "1.1.1.1 " * 2000), (9004, "a@" + "b." * 30_000),
             (9005, "1 " * 40_000), rows[0], rows[0], (None, "me@home.org")]
    for (k, text), (got_k, spans) in zip(sorted(rows, key=repr), sorted(found(spark, rows), key=lambda r: repr(
            (r[0], dict(rows).get(r[0]))))):
        assert k == got_k
        assert [(s.kind, s.start, s.end) for s in spans if s.certain] == certain_spans(text), text


def test_added_spans(spark):
    # Credentials and numbers are made up for the test.
    rows = [(k, f"see token = \"{k:03d}fab09c51e77d2b6480a91c35de\" and go on") for k in range(40)]
    rows += [(100, "call 212 555 0100 now"), (101, "order 1234567890123457 of today"), (102, "nothing to see here"),
             (103, "call +1 (212) 555-0100 4111111111111112 today")]
    got = dict(found(spark, rows))
    assert all([(s.kind, s.start, s.end, s.certain) for s in got[k]] == [("secret", 13, 42, False)] for k in range(40))
    assert [(s.kind, s.start, s.end) for s in got[100]] == [("phone", 5, 17)]
    assert got[101] == got[102] == []
    assert [(s.kind, s.start, s.end) for s in got[103]] == [("phone", 5, 22)]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_labeler_reliability_is_recovered():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.3
    votes = np.stack([np.where(rng.random(len(truth)) < p, 1, -1) * np.where(truth, 1, -1) for p in (0.95, 0.9, 0.9, 0.6)], 1)
    belief = estimate_beliefs(np.zeros(len(truth), int), votes, np.ones(len(truth)))
    assert ((belief > 0.5) == truth).mean() > 0.95
    assert len(KINDS) == 5
