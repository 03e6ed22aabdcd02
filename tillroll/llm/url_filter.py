"""Allow and block lists for URLs, matched in a trie of host labels and path segments.

The trie is keyed by host labels from the right (``net``, ``example``, ...) and
then by path segments, so one walk along a URL meets every rule that fits it.
It holds the rule list only, whose size does not depend on the pages, and is
broadcast to the executors.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table

# (verdict, rule): host, then the path from its first slash on.
DEFAULT_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (ASCII letters lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    for end in "?#":
        rest = rest.partition(end)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class RuleTrie:
    """Finds the longest rule that fits a host and path."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.root: dict = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node.setdefault("labels", {}).setdefault(label, {})
            *whole, last = (slash + path).split("/")
            for segment in whole:
                node = node.setdefault("segments", {}).setdefault(segment, {})
            # The last piece may end inside a segment of the URL.
            old = node.setdefault("ends", {}).get(last)
            if old is None or verdict == "block":
                node["ends"][last] = (rule, verdict)

    def longest(self, host: str, path: str) -> tuple[str | None, str | None]:
        best = (None, None)
        if not host:
            return best
        segments, node = path.split("/"), self.root
        for label in reversed(host.split(".")):
            node = node.get("labels", {}).get(label)
            if node is None:
                break
            below = node
            for segment in segments:
                for last, found in below.get("ends", {}).items():
                    if segment.startswith(last) and len(found[0]) > len(best[0] or ""):
                        best = found
                below = below.get("segments", {}).get(segment)
                if below is None:
                    break
        return best


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's path.  The longest fitting rule decides; if one rule is listed both
    ways, block wins.  URLs that no rule fits, null ones included, get
    ``default`` and a null rule.  Repeated rows are judged one by one; other
    columns are not read.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            rows = []
            for url in urls:
                host, path = split_url(url)
                rule, verdict = trie.value.longest(host, path)
                rows.append((host, path, rule, verdict or default))
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return pages.select("page_id", judge("url").alias("found")).select("page_id", "found.*")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the default rules on every page."""
    return judge_urls(read_table(spark, data_dir, "pages"), DEFAULT_RULES)
