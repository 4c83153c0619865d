"""Allow and block rules for web addresses, found through an index of their rarest words.

A rule is a regular expression over ``host/path``. Its literal words are looked
up in the addresses to be judged, and the rule is filed under the rarest of
them. An address only meets the rules filed under its own words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A rule set this long stays far under a megabyte, so every task can hold it.
BROADCAST_RULES = 5_000


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` must contain every word of ``words``; of all fitting rules the highest ``rank`` wins."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host with all its subdomains, and the paths that start alike. Longer sites win.

    ``site`` is written ``host/path``, for example ``example.com/en/``.
    """
    host, slash, path = site.partition("/")
    pattern = rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}"
    words = tuple(w for w in re.split(r"[^a-z0-9]+", host.lower()) if w)
    return UrlRule(site, verdict, pattern, words, 1000 + len(site))


def word_rule(words: str, verdict: str) -> UrlRule:
    """A weaker rule for every host with a label that begins with these hyphenated words."""
    parts = tuple(words.split("-"))
    return UrlRule(words, verdict, rf"^([^/]*\.)?{re.escape(words)}[.-]", parts, len(words))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow", url_col: str = "url") -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict``, replacing any of those names.

    The verdict is that of the fitting rule of highest rank, by name among
    equals, else ``default`` with a null rule. A null address, or one without
    ``://``, has an empty host and path and fits no rule.
    """
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.col(f"`{url_col}`")
    pages = pages.select(*[F.col(f"`{c}`") for c in names], url_host(url).alias("host"), url_path(url).alias("path"))
    if not rules:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    filed = pages.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"),
                 F.array(*map(F.lit, r.words)).alias("words"), F.lit(r.rank).alias("rank")) for r in rules])))
    small = F.broadcast if len(rules) <= BROADCAST_RULES else (lambda df: df)
    by_word = filed.withColumn("word", F.explode("words")).drop("words")

    places = pages.where("host != ''").select("host", "path").distinct()
    text = F.concat("host", "path")
    words = places.withColumn("word", F.explode(F.array_distinct(F.split(F.lower(text), "[^a-z0-9]+"))))
    seen = words.join(small(by_word.select("word").distinct()), "word").groupBy("word").agg(F.count("*").alias("places"))
    rarest = F.min_by("word", F.struct(F.coalesce("places", F.lit(0)), "word")).alias("word")
    index = by_word.join(seen, "word", "left").groupBy("rule", "verdict", "pattern", "rank").agg(rarest)

    fits = words.join(small(index), "word").where(F.expr("concat(host, path) rlike pattern"))
    best = fits.groupBy("host", "path").agg(F.max(F.struct("rank", "rule", "verdict")).alias("best"))
    judged = pages.join(best, ["host", "path"], "left")
    return judged.select(*[F.col(f"`{c}`") for c in names], "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
