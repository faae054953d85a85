"""Allowing and blocking URLs by pattern rules, found through their rarest token."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.sources.folder import read_table

TOKEN = "[A-Za-z0-9]+"


class UrlRule(NamedTuple):
    """``pattern`` is searched in ``host + path``; ``tokens`` are whole tokens of any match.

    Of several rules that match, the highest ``rank`` decides. ``name`` is reported only for
    rules that were listed by host and path.
    """

    name: str | None
    verdict: str
    pattern: str
    tokens: list[str]
    rank: int


def host_rule(verdict: str, rule: str) -> UrlRule:
    """A rule ``host/path`` for the host, its subdomains and all paths that start like it."""
    host, slash, path = rule.partition("/")
    # A path's last token may go on in the URL, so it can't be looked up unless it is closed.
    closed = re.sub(r"[A-Za-z0-9]+$", "", slash + path)
    return UrlRule(rule, verdict, rf"^(?:[^/?#]*\.)?{re.escape(host)}{re.escape(slash + path)}",
                   re.findall(TOKEN, host + closed), 1000 + len(rule))


def word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for hosts that have a word in a label, alone or between hyphens, like ``best-casino``."""
    return UrlRule(None, verdict, rf"^(?:[^/]*[.-])?{re.escape(word)}[.-]", [word], len(word))


LISTED = [host_rule("block", "net/"), host_rule("allow", "example.net/en/"),
          host_rule("block", "example.com/de/"), host_rule("allow", "org/fr/")]
# Words in host names of sites without text worth training on, by subject.
UNWANTED_WORDS = {
    "adult": ["adult", "escort", "escorts", "porn", "porno", "sex", "xxx"],
    "advertising": ["adserver", "ads", "adservice", "banner", "banners", "clicktrack", "popunder"],
    "gambling": ["bet", "bets", "betting", "casino", "casinos", "gambling", "jackpot", "lottery", "poker", "slots"],
    "medicine by mail": ["cialis", "pharma", "pills", "steroids", "viagra"],
    "fraud": ["crack", "keygen", "malware", "phishing", "scam", "spam", "torrent", "warez"],
}
UNWANTED = [word_rule("block", word) for words in UNWANTED_WORDS.values() for word in words]


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[UrlRule]) -> DataFrame:
    """The rules as a table; lists kept in files can be read straight into its columns."""
    rows = [F.struct(F.lit(r.name).cast("string").alias("name"), F.lit(r.verdict).alias("action"),
                     F.lit(r.pattern).alias("pattern"), F.array(*map(F.lit, r.tokens)).alias("tokens"),
                     F.lit(r.rank).alias("rank")) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has the columns of ``rule_table``. Each rule is filed under the token of its literals that the fewest URLs hold. A URL's
    tokens fetch the rules filed under them, and only those run their pattern. URLs are
    judged once however many pages share them. A NULL URL, or one without ``://``, has an
    empty host and path and gets ``default``. Repeated rows repeat; no pages give no rows.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    places = parts.select("host", "path").distinct()
    tokens = places.select("host", "path", F.explode(F.array_distinct(
        F.regexp_extract_all(F.concat("host", "path"), F.lit(TOKEN), F.lit(0)))).alias("token"))

    literals = rules.select("pattern", F.explode("tokens").alias("token"))
    frequency = tokens.join(literals.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    filed = (literals.join(frequency, "token", "left")
             .groupBy("pattern").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"].alias("token"))
             .join(rules.drop("tokens"), "pattern"))

    found = (tokens.join(filed, "token")
             .where(F.expr("concat(host, path) RLIKE pattern"))
             .groupBy("host", "path")
             .agg(F.max(F.struct("rank", F.struct("name", "action").alias("by")))["by"].alias("by")))
    return (parts.join(found, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("by.name").alias("rule"),
                    F.coalesce("by.action", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the listed hosts, then by unwanted words in host names."""
    return judge_urls(read_table(spark, folder, "pages", "page_id", "url"),
                      rule_table(spark, LISTED + UNWANTED))
