"""URL filters: host and path rules first, then pattern rules found through their rarest word.

A pattern rule is matched anywhere in the lower-cased URL: ``*`` stands for any text and ``^`` for one
character other than a letter or digit, or either end of the URL.  A word with such a boundary on both
sides must occur whole in any URL the rule fits, so each rule is filed under the one of its words that
the fewest URLs hold.  A URL's own words fetch the rules to try; only those run as regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import any_names


class Rule(NamedTuple):
    verdict: str
    pattern: str


#: Kinds of sites that web corpora leave out.
PATTERN_RULES = (
    Rule("block", "^cheap-pills^"), Rule("block", "^spam-farm^"), Rule("block", "^casino^"),
    Rule("block", "^online-casino^"), Rule("block", "^free-money^"), Rule("block", "^free-bets^"), Rule("block", "^porn^"), Rule("block", "^xxx^"),
    Rule("block", "^adult^"), Rule("block", "^torrent^"), Rule("block", "^payday-loans^"), Rule("block", "^essay-writing^"),
    Rule("block", "^wp-login^"), Rule("block", "/ads/"), Rule("block", "^cart^checkout^"),
    Rule("allow", "^adult^education^"),
)
WORD = re.compile("[a-z0-9]+")


def rule_words(pattern: str) -> list[str]:
    """Words that every URL fitting the pattern holds whole."""
    return re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", pattern)


def compile_rule(pattern: str) -> re.Pattern:
    ends = {"*": ".*", "^": "(?:[^a-z0-9]|^|$)"}
    return re.compile("".join(ends.get(c) or re.escape(c) for c in pattern), re.S)


class PatternIndex:
    """Pattern rules filed under their rarest word."""

    def __init__(self, rules: Iterable[Rule], counts: dict[str, int]) -> None:
        self._by_word: dict[str | None, list[tuple[int, str, re.Pattern]]] = {}
        for rule in rules:
            pattern = rule.pattern.lower()
            word = min(rule_words(pattern), key=lambda w: (counts.get(w, 0), w), default=None)
            self._by_word.setdefault(word, []).append((len(pattern), rule.verdict, compile_rule(pattern)))

    def verdict(self, url: str) -> str:
        """The verdict of the longest fitting rule (block, if several are as long); ``allow`` if none fits."""
        url = url.lower()
        fits = [(size, verdict) for word in {None, *WORD.findall(url)} for size, verdict, pattern in self._by_word.get(word, ())
                if pattern.search(url)]
        return max(fits, default=(0, "allow"))[1]


def site_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str, str] | None:
    """The longest rule, and its verdict, whose host is the URL's or a parent of it and whose path begins the URL's."""
    labels = host.split(".")
    fits = [(name + start, verdict) for name in (".".join(labels[i:]) for i in range(len(labels)))
            for start, verdict in rules.get(name, ()) if path.startswith(start)]
    return max(fits, key=lambda x: (len(x[0]), x), default=None)


@any_names
def judge(pages: DataFrame, site_rules: Iterable[tuple[str, str]], pattern_rules: Iterable[Rule] = PATTERN_RULES,
          url: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to ``pages``.

    ``site_rules`` holds ``(verdict, "host/path")``; the longest fitting one decides and is named in
    ``rule``.  Elsewhere ``rule`` is null and the pattern rules decide.  A null URL, or one without
    ``://``, has an empty host and path; columns already named like the results are replaced, every
    row stays, and URLs that fit no rule are allowed.
    """
    pattern_rules = list(pattern_rules)
    words = sorted({w for r in pattern_rules for w in rule_words(r.pattern.lower())})
    held = F.array_intersect(F.split(F.lower(url), "[^a-z0-9]+"), F.array(*map(F.lit, words)).cast("array<string>"))
    counts = {r.word: r["count"] for r in pages.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    index = PatternIndex(pattern_rules, counts)
    by_host: dict[str, list[tuple[str, str]]] = {}
    for verdict, rule in site_rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append((slash + path, verdict))

    @F.pandas_udf("rule string, verdict string")
    def decide(urls: pd.Series, hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = []
        for address, host, path in zip(urls, hosts, paths, strict=True):
            found.append(site_rule(host, path, by_host) or (None, index.verdict(address or "")))
        return pd.DataFrame(found, columns=["rule", "verdict"])

    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.select(*kept, host.alias("host"), path.alias("path"), F.col(url).alias("_address"))
            .select(*kept, "host", "path", decide("_address", "host", "path").alias("_found"))
            .select(*kept, "host", "path", "_found.rule", "_found.verdict"))
