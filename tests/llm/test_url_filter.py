"""Tests for URL filtering. All sites, pages and redirects are synthetic."""

from urllib.parse import urljoin

import pytest

from tests.comparison import LARGE_DATA_CONF, to_multiset, settings
from tillbook.llm.queries import page_verdicts
from tillbook.llm.url_filter import (
    extract_declared_links,
    filter_urls,
    create_rule_table,
)


def create_pages_df(spark, html_by_url):
    rows = [
        (page_id, url, html) for page_id, (url, html) in enumerate(html_by_url.items())
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def make_canonical_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head><body></body>'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://WWW.Example.ORG/en/19?x=/y#z": (
            "www.example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        "http://a.com/de": ("a.com", "/de", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://Ä.com/fr/x://b.com/de/": (
            "Ä.com",
            "/fr/x://b.com/de/",
            "com/fr/",
            "allow",
        ),
        "http://a.com/de/"
        + "x" * 100_000: ("a.com", "/de/" + "x" * 100_000, "com/de/", "block"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = page_verdicts(
        create_pages_df(spark, dict.fromkeys(expected))
    ).orderBy("page_id")
    assert verdicts_df.select("host", "path", "rule", "verdict").collect() == list(
        expected.values()
    )


@pytest.mark.parametrize("size", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"])
def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, size):
    pages = {
        "http://mirror.net/a": make_canonical_html("http://hop.net/0"),
        "https://MIRROR.net/a#top": None,
        "http://mirror.net/a?other": None,
        "http://refresh.net/": '<META CONTENT="0; URL=//mirror.net/a" HTTP-EQUIV=Refresh>',
        "http://good.org/x": make_canonical_html("http://mirror.net/a"),
        "http://behind-good.net/": make_canonical_html("http://good.org/x"),
        "http://named-by-bad.net": None,
        "http://bad.com/launder": make_canonical_html("http://good.org/y"),
        "http://clean.net/a": make_canonical_html("b"),
        "http://clean.net/b": make_canonical_html("a"),
    }
    redirects = [(f"http://hop.net/{i}", f"http://hop.net/{i + 1}") for i in range(9)]
    redirects += [
        ("http://hop.net/9", "http://bad.com/uncrawled"),
        ("http://bad.com/out", "http://named-by-bad.net/"),
    ]
    redirects += [(None, "http://bad.com/"), ("http://clean.net/a", None)]
    with settings(spark, size):
        rules_df = create_rule_table(spark, allow=["good.org/"], block=["bad.com"])
        verdicts_df = filter_urls(
            create_pages_df(spark, pages),
            rules_df,
            spark.createDataFrame(redirects, "url string, target string"),
        )
        allowed_urls = {
            row.url
            for row in verdicts_df.collect()
            if (row.verdict, row.blocked_by) != ("block", "bad.com")
        }
    assert allowed_urls == {
        "http://mirror.net/a?other",
        "http://good.org/x",
        "http://clean.net/a",
        "http://clean.net/b",
    }


def test_link_resolution_matches_urljoin(spark):
    base_url = "https://site.net/a/b/page?q=1"
    hrefs = [
        "x",
        "./x/",
        "../x?k=../v",
        "../../../x",
        "/x/./y/..",
        "//other.net/x",
        "?p=2",
        "http://c.net/",
        "..",
    ]
    pages_df = spark.createDataFrame(
        [(base_url, make_canonical_html(link)) for link in hrefs],
        "url string, html string",
    )
    assert [row.target for row in extract_declared_links(pages_df).collect()] == [
        urljoin(base_url, link) for link in hrefs
    ]


def test_extracts_links_only_from_active_head_markup(spark):
    link = "<link href='/x?a=1&amp;b=2' rel=canonical>"
    ignored_html = [
        f"<!-- {link} -->",
        f"<script>{link}</script>",
        f"<body>{link}",
        "<link rel=icon href=/i>",
        "",
    ]
    pages = {
        f"http://a.net/{i}": html
        for i, html in enumerate([" " * 500_000 + link, *ignored_html])
    }
    assert extract_declared_links(create_pages_df(spark, pages)).collect() == [
        ("http://a.net/0", "http://a.net/x?a=1&b=2")
    ]


def test_handles_tied_rules_duplicates_column_collisions_and_empty_input(spark):
    page_df = create_pages_df(spark, {"http://a.com/x": None}).selectExpr(
        "*", "1 AS verdict", "2 AS action", "3 AS address"
    )
    rules_df = spark.createDataFrame(
        [("a.com/", "block"), ("A.com/", "allow"), (None, "block"), ("a.com/x", None)],
        "rule string, action string",
    )
    verdicts_df = filter_urls(page_df.union(page_df), rules_df).select(
        "rule", "verdict", "action", "address"
    )
    assert to_multiset(verdicts_df) == to_multiset([("a.com/", "allow", 2, 3)] * 2)
    assert filter_urls(page_df.where("false"), create_rule_table(spark)).collect() == []
