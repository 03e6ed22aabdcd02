"""URL verdicts against a search through all rules."""

from __future__ import annotations

import pytest

from tillroll.llm.url_filter import DEFAULT_RULES, judge_urls, split_url
from tillroll.sources.tables import read_table


def _by_hand(url, rules):
    host, path = split_url(url)
    best = ("", None, "allow")
    for verdict, rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        fits = (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rule_path)
        if fits and (len(rule) > len(best[0]) or rule == best[0] and verdict == "block"):
            best = (rule, rule, verdict)
    return host, path, *best[1:]


@pytest.mark.parametrize(
    ("url", "parts"),
    [
        (None, ("", "")),
        ("", ("", "")),
        ("no-scheme.org/fr/", ("", "")),
        ("http://A.Example.NET/En/x?q=http://b.org/#y", ("a.example.net", "/En/x")),
        ("https://example.org?x=/fr/", ("example.org", "")),
        ("https://example.org#/fr/", ("example.org", "")),
        ("a?b://ÄB.org/fr", ("Äb.org", "/fr")),
        ("://", ("", "")),
    ],
)
def test_host_and_path(url, parts):
    assert split_url(url) == parts


def _check(pages, rules):
    found = sorted((tuple(r) for r in judge_urls(pages, rules).collect()), key=str)
    assert found == sorted(((r.page_id, *_by_hand(r.url, rules)) for r in pages.select("page_id", "url").collect()), key=str)


def test_longest_rule_wins(spark):
    rules = [*DEFAULT_RULES, ("allow", "b.example.net/"), ("block", "b.example.net/en/x"), ("allow", "b.example.net/en/x")]
    hosts = ["example.net", "www.example.net", "badexample.net", "b.example.net", "a.b.example.net", "net", "org", "example.com", "x.org", ".net", "net."]
    paths = ["", "/", "/en", "/en/", "/en/x", "/en/xyz/1", "/de/", "/fr/a", "//en/", "/fr"]
    rows = [(i, f"https://{h}{p}", "x") for i, (h, p) in enumerate((h, p) for h in hosts for p in paths)]
    rows += [(1, None, None), (None, "http://example.net/en/", None), (2, "", "x"), (2, "", "x"), (3, "http://" + "a." * 30_000 + "net/" + "p/" * 30_000, "x")]
    _check(spark.createDataFrame(rows, "page_id long, url string, verdict string"), rules)


def test_real_pages(spark, small_dir):
    _check(read_table(spark, small_dir, "pages"), DEFAULT_RULES)


def test_empty_table_and_no_rules(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), DEFAULT_RULES).count() == 0
    one = judge_urls(spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string"), []).first()
    assert (one.rule, one.verdict) == (None, "allow")
