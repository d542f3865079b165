"""Verdicts on web addresses.  All addresses are made up for the test."""

from __future__ import annotations

from pathlib import Path

import pytest

from revlane.llm import jobs
from revlane.llm.texts import ship_package
from revlane.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls, url_judge
from tests.oracle import assert_same_rows

JUDGE = url_judge(jobs.SITE_RULES, ["porn"], ["bet", "sex"], 2)


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("https://Blog.Example.ORG/en/2?x=/es/", "blog.example.org", "/en/2", "org/", ALLOW),
        ("http://example.org/es/1#top", "example.org", "/es/1", "example.org/es/", BLOCK),
        ("http://a.example.org/en/17", "a.example.org", "/en/17", "example.org/en/1", BLOCK),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", ALLOW),
        ("http://x.com/de/", "x.com", "/de/", "com/de/", BLOCK),
        ("http://x.org", "x.org", "", None, ALLOW),
        ("http://x.org:80/a", "x.org:80", "/a", None, ALLOW),
        ("http://x.org?a/b", "x.org", "", None, ALLOW),
        ("x.org/es/", "", "", None, ALLOW),
        ("://", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        ("http://porn.org/a", "porn.org", "/a", "org/", ALLOW),
        ("http://porn.net/a", "porn.net", "/a", None, BLOCK),
        ("http://x.net/PORN-7", "x.net", "/PORN-7", None, BLOCK),
        ("http://x.net/popcorn/essex", "x.net", "/popcorn/essex", None, ALLOW),
        ("http://x.net/sex-sex/", "x.net", "/sex-sex/", None, ALLOW),
        ("http://x.net/%20sex%20bet", "x.net", "/%20sex%20bet", None, BLOCK),
        ("http://x.net/ésex/bet", "x.net", "/ésex/bet", None, ALLOW),
    ],
)
def test_single_addresses(url, host, path, rule, verdict):
    assert JUDGE(url)[:4] == (host, path, rule, verdict)


def test_of_equally_long_rules_the_longer_site_decides():
    judge = url_judge([Rule(BLOCK, "a.org", "/b/"), Rule(ALLOW, "x.a.org", "/")], [], [], 2)
    assert judge("http://x.a.org/b/")[2:4] == ("x.a.org/", ALLOW)


def test_odd_tables(spark):
    ship_package(spark)
    kind = "page_id bigint, url string, host int, verdict int"
    assert judge_urls(spark.createDataFrame([], kind)).count() == 0
    rows = [(1, "http://porn.net", 1, 1), (1, "http://porn.net", 1, 1), (None, None, None, None), (2, "http://x.net/" + "a" * 3_000_000, 1, 1)]
    got = judge_urls(spark.createDataFrame(rows, kind)).collect()
    assert sorted((r.page_id or 0, r.verdict) for r in got) == [(0, ALLOW), (1, BLOCK), (1, BLOCK), (2, ALLOW)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_pages_match_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same_rows(jobs.url_verdicts(spark, folder), folder, Path(jobs.__file__).with_name("url_verdicts.sql").read_text())
