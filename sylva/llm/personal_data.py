"""Personal data in texts, found by labelers whose reliability is learned.

Patterns propose spans.  A format rule, a gazetteer, the words before a span and
its neighbours vote on each one.  Expectation-maximisation over the counts of all
vote patterns estimates how far each labeler can be trusted, and a linear span
classifier is trained on the resulting beliefs.  Spans that satisfy the strict
rule of their kind always count; the classifier adds others.  Texts are handled
by built-in expressions only, and what is stored on the way holds no text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.session import work_dir

KINDS = ("email", "ip", "card", "phone", "secret")
#: Characters before a span in which cue words are looked for.
CONTEXT = 24
BYTE = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
LUHN = """aggregate(sequence(1, length(m.digits)), 0, (sum, i) -> sum
    + CAST(substr(m.digits, -i, 1) AS int) * if(i % 2 = 0, 2, 1) - if(i % 2 = 0 AND substr(m.digits, -i, 1) > '4', 9, 0)) % 10 = 0"""
PHONE_CUES = "tel|phone|call|fax|mobil|anruf|llam"
#: Words that announce numbers of another sort.
OTHER_NUMBERS = "order|invoice|isbn|version|ref[.]?|no[.]"


class Finder(NamedTuple):
    """One way to propose spans; rules are SQL over a match ``m``: its ``value`` and ``digits``.

    Texts without a match of ``hint`` are not searched.  The span is the last part
    of a match, as far as ``core`` fits.  Spans that are ``certain`` need no vote.
    """

    kind: str
    hint: str
    pattern: str
    certain: str
    well_formed: str
    listed: str
    cues: str
    core: str = ".+"
    plausible: str = "true"


#: The look-behinds start a match at the head of a run or where the last match ended, so no run is tried twice.
FINDERS = (
    Finder("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
           "true", "m.value rlike '[.][A-Za-z]{2,}$'", "m.value rlike '[.](com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$'",
           "mail|contact|write|escri|schreib|kontakt"),
    Finder("ip", "[0-9][.][0-9]", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
           f"m.value rlike '^{BYTE}([.]{BYTE}){{3}}$'", f"m.value rlike '^{BYTE}([.]{BYTE}){{3}}$'",
           "NOT m.value rlike '^(0|10|127|255|169[.]254|192[.]168)[.]'", "ip|host|server|login|address"),
    Finder("card", "[0-9]", "[0-9](?:[ -]?[0-9])++", f"length(m.digits) BETWEEN 16 AND 19 AND {LUHN}",
           f"length(m.digits) BETWEEN 13 AND 19 AND {LUHN}",
           "m.digits rlike '^(4|5[1-5]|22[2-9]|2[3-6]|27[01]|2720|3[457]|6011|65)'", "card|visa|carte|karte|tarjeta|pay",
           plausible="length(m.digits) BETWEEN 12 AND 19"),
    Finder("phone", "[+][0-9]", r"\+[0-9][ ().0-9-]+[0-9]", "length(m.digits) BETWEEN 8 AND 15",
           "length(m.digits) BETWEEN 8 AND 15", "m.digits rlike '^(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])'",
           PHONE_CUES, plausible="length(m.digits) BETWEEN 8 AND 15"),
    Finder("phone", "[0-9]{3}[ .-][0-9]{4}",
           r"(?:\+1 ?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])", "false",
           "length(m.digits) IN (10, 11)", "m.digits rlike '^1?[2-9][0-9]{2}[2-9]'", PHONE_CUES),
    Finder("secret", "[:=]", r"(?i)(?:key|token|secret|passw(?:or)?d)[\"']? {0,3}[:=] {0,3}[\"']?[a-z0-9+/_-]{12,}+", "false",
           "m.value rlike '[0-9]' AND m.value rlike '[A-Za-z]'", "length(m.value) IN (16, 20, 24, 32, 36, 40, 64)",
           "key|token|secret|passw", core="[A-Za-z0-9+/_-]+$"),
)
#: Votes on a span: 1 for personal data, -1 against it, 0 if the labeler has nothing to say.
LABELERS = ("format", "gazetteer", "context", "neighbours")
#: What the span classifier sees beside the votes.
SHAPES = ("many_digits", "long")
MATCH_TYPE = "array<struct<start:bigint,value:string,digits:string,before:string,after:string>>"


def _proposed(finder: Finder) -> str:
    """SQL: the matches in ``_text``, in order, as spans with votes."""
    pattern = "r'" + finder.pattern.replace("'", "\\x27") + "'"
    gaps = f"split(_text, {pattern}, -1)"
    matches = f"""aggregate(
        transform(arrays_zip({gaps}, regexp_extract_all(_text, {pattern}, 0), slice({gaps}, 2, 2147483647)),
                  m -> struct(m.`0` AS gap, m.`1` AS match, m.`2` AS next)),
        struct(0L AS at, CAST(array() AS {MATCH_TYPE}) AS found),
        (sum, m) -> struct(sum.at + length(m.gap) + length(m.match) AS at, if(m.match IS NULL, sum.found,
            array_append(sum.found, struct(
                sum.at + length(m.gap) + length(m.match) - length(regexp_substr(m.match, '{finder.core}')) AS start,
                regexp_substr(m.match, '{finder.core}') AS value, regexp_replace(m.match, '[^0-9]', '') AS digits,
                right(m.gap, {CONTEXT}) AS before, left(m.next, 1) AS after))) AS found)).found"""
    return f"""if(_text rlike '{finder.hint}', transform(filter({matches}, m -> {finder.plausible}), m -> struct(
        {KINDS.index(finder.kind)} AS kind, m.start AS start, m.start + length(m.value) AS end,
        ({finder.certain}) AS certain,
        if({finder.well_formed}, 1, -1) AS format,
        if({finder.listed}, 1, 0) AS gazetteer,
        CASE WHEN lower(m.before) rlike '{finder.cues}' THEN 1 WHEN lower(m.before) rlike '{OTHER_NUMBERS}' THEN -1 ELSE 0 END
            AS context,
        if(m.before rlike '[A-Za-z0-9]$' OR m.after rlike '[A-Za-z0-9]', -1, 0) AS neighbours,
        if(length(m.digits) >= 8, 1, 0) AS many_digits, if(length(m.value) >= 24, 1, 0) AS long)), array())"""


def estimate_beliefs(kind: np.ndarray, votes: np.ndarray, count: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of personal data for each vote pattern, by expectation-maximisation.

    A labeler that votes is right with a probability of its own, 0.8 to begin
    with; each kind has its own share of true spans.  Both are kept off the
    extremes by a few imagined votes.
    """
    right, share = np.full(votes.shape[1], 0.8), np.full(len(KINDS), 0.5)
    for _ in range(rounds):
        odds = np.log(share / (1 - share))[kind] + votes @ np.log(right / (1 - right))
        belief = 1 / (1 + np.exp(-odds))
        agree = np.where(votes > 0, belief[:, None], 1 - belief[:, None]) * (votes != 0)
        right = np.clip((count @ agree + 8) / (count @ (votes != 0) + 10), 0.55, 0.99)
        share = (np.bincount(kind, count * belief, len(KINDS)) + 1) / (np.bincount(kind, count, len(KINDS)) + 2)
    return belief


def train_span_classifier(patterns: list[tuple], steps: int = 2000) -> dict[str, list[float]]:
    """Weights by feature name, and one bias per kind, learned from counted vote patterns.

    ``patterns`` are rows of kind, votes, shapes and count.
    """
    table = np.array(patterns, float).reshape(-1, 2 + len(LABELERS) + len(SHAPES))
    kind, count = table[:, 0].astype(int), table[:, -1]
    target = estimate_beliefs(kind, table[:, 1:1 + len(LABELERS)], count)
    features = np.column_stack([table[:, 1:-1], np.eye(len(KINDS))[kind]])
    weights, part = np.zeros(features.shape[1]), count / max(1.0, count.sum())
    for _ in range(steps if len(table) else 0):
        error = 1 / (1 + np.exp(-features @ weights)) - target
        weights -= features.T @ (part * error) + 1e-4 * weights
    split = len(LABELERS) + len(SHAPES)
    return dict(zip(LABELERS + SHAPES, weights[:split].tolist())) | {"kind": weights[split:].tolist()}


def find_personal_data(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col, spans``: where each text holds personal data.

    A span has ``kind`` (see ``KINDS``), ``start`` and ``end`` in characters, the
    end being exclusive, ``certain`` (it satisfies the strict rule of its kind)
    and ``score``, the classifier's probability.  Spans come in the order of kinds,
    then by start.  Those of one finder never overlap, and spans that only the
    classifier supports keep clear of certain ones.  Every row gives one row, also a
    repeated one; null and empty texts have no spans; other columns are ignored.
    """
    path = work_dir(docs.sparkSession, "spans")
    docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text")).selectExpr(
        "_id", f"concat({', '.join(map(_proposed, FINDERS))}) AS spans").write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)

    features = [f"span.{name}" for name in ("kind", *LABELERS, *SHAPES)]
    patterns = stored.select(F.explode("spans").alias("span")).groupBy(*features).count().collect()  # few: votes are -1, 0, 1
    weights = train_span_classifier(patterns)
    score = " + ".join(f"({weights[name]}) * s.{name}" for name in LABELERS + SHAPES)
    bias, names = ", ".join(map(str, weights["kind"])), ", ".join(f"'{kind}'" for kind in KINDS)
    return stored.selectExpr("_id", "filter(spans, s -> s.certain) AS sure", f"""transform(spans, s -> struct(
            s.kind AS kind, s.start AS start, s.end AS end, s.certain AS certain,
            1 / (1 + exp(-({score} + get(array({bias}), s.kind)))) AS score)) AS spans""").selectExpr(
        f"_id AS `{id_col}`", f"""transform(array_sort(filter(spans, s -> s.certain OR (
                s.score >= 0.5 AND NOT exists(sure, b -> b.start < s.end AND s.start < b.end)))), s -> struct(
            get(array({names}), s.kind) AS kind, s.start AS start, s.end AS end, s.certain AS certain, s.score AS score)) AS spans""")
