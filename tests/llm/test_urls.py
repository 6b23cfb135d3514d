"""URL verdicts: parts of addresses, the longest rule, and blocks that follow links."""

from __future__ import annotations

from shopmart.llm import urls

RULES = [("org", "/", "allow"), ("bad.org", "/x/", "block"), ("net", "/", "block"), ("ok.net", "/", "allow")]
PAGES = [
    (1, "https://Sub.BAD.org/x/1?q#f", "sub.bad.org", "/x/1", "bad.org/x/", "block"),
    (2, "http://bad.org/X/1", "bad.org", "/X/1", "org/", "allow"),
    (3, "http://bad.org", "bad.org", "", None, "allow"),
    (4, "no address", "", "", None, "allow"),
    (5, None, "", "", None, "allow"),
    (6, "http://a.com/start", "a.com", "/start", None, "block"),  # leads to a blocked page over another one
    (7, "http://b.com/next", "b.com", "/next", None, "block"),
    (8, "http://c.com/", "c.com", "/", None, "allow"),  # tied to a blocked and an allowed page
    (9, "https://www.a.com/start/?utm_source=x", "www.a.com", "/start/", None, "block"),
    (10, "http://notnet/", "notnet", "/", None, "allow"),
    (11, "x://y://z?a/b", "y:", "//z", None, "allow"),
    (11, "x://y://z?a/b", "y:", "//z", None, "allow"),
]
LINKS = [
    ("http://a.com/start", "http://b.com/next"), ("http://b.com/next", "http://evil.net/"), ("http://c.com/", "http://evil2.net/"),
    ("http://c.com/", "http://ok.net/"), (None, "http://evil.net/"), ("http://c.com/", None),
]


def test_rules_and_links(spark):
    pages = spark.createDataFrame([p[:2] for p in PAGES], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    links = spark.createDataFrame(LINKS, "url string, target string")
    got = urls.judge_pages(pages, rules, links).drop("followed").collect()
    assert sorted(map(tuple, got)) == sorted((i, host, path, rule, verdict) for i, _, host, path, rule, verdict in PAGES)
    assert urls.judge_pages(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in urls.judge_pages(pages, rules.limit(0)).collect()} == {"allow"}


def test_links_declared_in_pages(spark):
    # Made-up pages.
    html = [
        '<link href="http://a.com/1" rel="canonical">', "<LINK rel=canonical href=http://a.com/2 >", "<link rel='icon' href='http://a.com/no'>",
        '<meta http-equiv="refresh" content="0; url=http://a.com/3">', None, "",
    ]
    pages = spark.createDataFrame([(f"u{k}", h) for k, h in enumerate(html)], "url string, html string")
    assert sorted(map(tuple, urls.declared_links(pages).collect())) == [("u0", "http://a.com/1"), ("u1", "http://a.com/2"), ("u3", "http://a.com/3")]


def test_relative_links_are_resolved(spark):
    rows = [
        ("http://a.org/x/y", '<link rel="canonical" href="/a">'),
        ("http://a.org/x/y", '<meta http-equiv="refresh" content="0; url=b?q=1">'),
        ("http://a.org/x", '<link rel="canonical" href="//b.org/c">'),
        ("http://a.org/x", '<link rel="canonical" href="https://c.org/d">'),
        ("http://a.org/x", '<link rel="canonical" href="mailto:x">'),
        (None, '<link rel="canonical" href="/a">'),
    ]
    links = urls.declared_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r.target for r in links) == ["http://a.org/a", "http://a.org/x/b?q=1", "http://b.org/c", "https://c.org/d"]
