"""URL filter rules, found through their rarest literal token."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class UrlRule(NamedTuple):
    """``text`` is a host, a slash and the start of a path; ``*`` stands for any characters.

    Without a slash it is a host alone, which fits whether a path follows or not.
    A rule fits its host and all subdomains.  ``rank`` orders rules before
    their length does: a fitting rule of the highest rank decides.
    """

    text: str
    verdict: str
    rank: int = 0


#: Host names that tell of link farms, gambling, drug sale and advertising.
SPAM_HOSTS = tuple(UrlRule(f"{name}*", "block") for name in (
    "casino-", "poker-", "free-bets.", "cheap-pills.", "spam-", "ads-", "adserver.", "track-", "tracker."))


def _pattern(rule: UrlRule) -> str:
    """Regular expression over ``.host/path``."""
    host, slash, path = rule.text.partition("/")
    escape = lambda part, star: star.join(re.sub(r"([^\w/])", r"\\\1", x) for x in part.split("*"))
    return rf"^[^/]*\.{escape(host, '[^/]*')}{slash + escape(path, '.*') if slash else '(?:/|$)'}"


def _tokens(rule: UrlRule) -> list[str]:
    """Letters-and-digits runs that every fitting address holds as whole tokens."""
    closed = rule.text + ("*" if rule.text[-1:].isalnum() else "")
    return [m[0] for m in re.finditer(r"(?<![\w*])[a-z0-9]+(?![\w*])", closed)] or [""]


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, A-Z lower-cased; the path follows, up to ``?`` or ``#``.  A null URL or
    one without ``://`` has both empty.  Rule and verdict are null where no rule
    fits; among fitting rules the highest rank wins, then the longest text.

    Each rule is filed under that of its literal tokens which is rarest in the
    URLs themselves.  The tokens of an address fetch its candidate rules, and
    only those run their regular expression.  Equal addresses are judged once.
    Columns of ``pages`` with the added names are replaced.
    """
    rest = F.when(F.instr(F.col(url_col), "://") > 0, F.regexp_extract(F.col(url_col), r"(?s)^.*?://(.*)$", 1))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    pages = (pages.drop("host", "path", "rule", "verdict")
             .withColumn("host", F.coalesce(F.translate(host, upper, lower), F.lit("")))
             .withColumn("path", F.coalesce(path, F.lit(""))))
    addresses = pages.groupBy("host", "path").agg(F.count("*").alias("n")).withColumn(
        "address", F.concat(F.lit("."), "host", "path"))
    tokens = addresses.select("*", F.explode(F.array_distinct(F.concat(
        F.array(F.lit("")), F.split("address", "[^a-z0-9]+")))).alias("token"))

    given = pages.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"),
                 F.lit(r.rank).alias("rank"), F.lit(_pattern(r)).alias("pattern"),
                 F.array(*map(F.lit, _tokens(r))).alias("tokens")) for k, r in enumerate(rules)])))
    filed = given.select("*", F.explode("tokens").alias("token"))
    counts = (tokens.join(F.broadcast(filed.select("token").distinct()), "token")
              .groupBy("token").agg(F.sum("n").alias("n")))
    index = (filed.join(counts, "token", "left").groupBy("k", "rule", "verdict", "rank", "pattern")
             .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), F.col("token"))).alias("token")))
    verdicts = (tokens.join(F.broadcast(index), "token").where("address rlike pattern")
                .groupBy("host", "path")
                .agg(F.max_by(F.struct("rule", "verdict"), F.struct("rank", F.length("rule"), "rule")).alias("best")))
    return (pages.join(verdicts, ["host", "path"], "left")
            .select(*pages.columns, "best.rule", "best.verdict"))
