"""Quality rules: a table of thresholds compiled into one projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are as with be at by this from or "
    "le la les de des du et un une est que qui dans en pour pas sur par au "
    "der die das und ist den dem ein eine zu von mit auf für im sich nicht als "
    "el los las y del se no con una su para al lo es por"
).split()


class Rule(NamedTuple):
    """A text passes if ``low <= measure <= high``; ``measure`` is SQL over the counts."""

    name: str
    measure: str
    low: float
    high: float


RULES = (
    Rule("word_length", "word_chars / n_words", 2.0, 12.0),
    Rule("symbol_ratio", "n_symbols / n_words", 0.0, 0.10),
    Rule("stop_word_ratio", "n_stop_words / n_words", 0.04, 1.0),
    Rule("shouted_ratio", "n_shouted / n_words", 0.0, 0.10),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.0, 0.30),
)


def _repeated_windows(words: str) -> str:
    """SQL: positions of the three-word windows that occur more than once.

    The windows are sorted by content, so that equal ones are neighbours.
    """
    return f"""if(size({words}) < 3, array(), transform(sequence(0, size({words}) - 3), i -> struct(
        xxhash64(get({words}, i), get({words}, i + 1), get({words}, i + 2)) AS h,
        get({words}, i) AS a, get({words}, i + 1) AS b, get({words}, i + 2) AS c, i AS i)))"""


def text_counts(text: Column) -> dict[str, Column]:
    """Words and lines of a text, the arrays that all counts start from."""
    return {
        "_text": text,
        "_words": F.filter(F.split(text, SPACE), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    }


def quality_rules(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts, broken rules and verdict of every text.

    Returns ``id_col``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words inside three-word windows that occur more
    than once), ``broken_rules`` and ``passed``.  A null or blank text has
    counts of 0 and breaks every rule, as its ratios are undefined.  Everything
    is a built-in expression of one row: no shuffle and no user function.
    """
    # Each array is named before it is used inside a lambda, so that it is built once per text.
    docs = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    stop = ", ".join(f"'{word}'" for word in STOP_WORDS)
    return (
        docs.select("_id", *[c.alias(name) for name, c in text_counts(F.col("_text")).items()])
        .selectExpr("*", f"sort_array({_repeated_windows('_words')}) AS _windows")
        .selectExpr("*", """sort_array(transform(filter(_windows, (w, k) ->
                (w.h = get(_windows, k - 1).h AND w.a = get(_windows, k - 1).a
                 AND w.b = get(_windows, k - 1).b AND w.c = get(_windows, k - 1).c)
                OR (w.h = get(_windows, k + 1).h AND w.a = get(_windows, k + 1).a
                 AND w.b = get(_windows, k + 1).b AND w.c = get(_windows, k + 1).c)), w -> w.i)) AS _repeats""")
        .selectExpr(
            "_id",
            "CAST(size(_words) AS long) AS n_words",
            "CAST(char_length(array_join(_words, '')) AS long) AS word_chars",
            "CAST(char_length(regexp_replace(_text, '[^#*$%&|<>]+', '')) AS long) AS n_symbols",
            "CAST(size(_lines) AS long) AS n_lines",
            "CAST(size(_lines) - size(array_distinct(_lines)) AS long) AS n_dup_lines",
            """aggregate(transform(_repeats, (p, k) -> least(3, coalesce(get(_repeats, k + 1), p + 3) - p)),
                         0L, (total, n) -> total + n) AS n_repeat_words""",
            f"CAST(size(filter(_words, w -> lower(w) IN ({stop}))) AS long) AS n_stop_words",
            r"CAST(size(filter(_words, w -> w rlike '\\p{Lu}{3}')) AS long) AS n_shouted")
        .selectExpr("*", "filter(array({}), r -> r IS NOT NULL) AS broken_rules".format(", ".join(
            f"if(coalesce(try_divide({r.measure.split(' / ')[0]}, {r.measure.split(' / ')[1]}) "
            f"BETWEEN {r.low} AND {r.high}, false), NULL, '{r.name}')" for r in rules)))
        # A filter on the results stays above the generator; below it, the arrays would be rebuilt for every element.
        .selectExpr(f"_id AS `{id_col}`", """inline(array(named_struct(
            'n_words', n_words, 'word_chars', word_chars, 'n_symbols', n_symbols, 'n_dup_lines', n_dup_lines,
            'n_repeat_words', n_repeat_words, 'broken_rules', broken_rules, 'passed', size(broken_rules) = 0)))"""))
