"""Addresses, rules and the list; all addresses are made up for the tests."""

from __future__ import annotations

from cartwheel.llm.url_filter import bloom_filter, filter_urls, passes

RULES = {"org/": "allow", "example.org/es/": "block", "com/fr/": "allow"}
PAGES = [
    (1, None, "", "", None, "allow"), (2, "no scheme.org/x", "", "", None, "allow"),
    (3, "HTTP://WWW.Example.ORG/es/1?x#y", "www.example.org", "/es/1", "example.org/es/", "block"),
    (4, "http://example.org/en/1", "example.org", "/en/1", "org/", "allow"),
    (5, "http://org", "org", "", None, "allow"), (6, "http://notorg/", "notorg", "/", None, "allow"),
    (7, "http://bad.net/a/?utm_source=z#q", "bad.net", "/a/", None, "block"),
    (8, "https://www.bad.net:443/a", "www.bad.net:443", "/a", None, "block"),
    (9, "https://bad.net/a?page=2", "bad.net", "/a", None, "allow"), (10, "x://bad.com/fr/", "bad.com", "/fr/", "com/fr/", "allow"),
    (10, "x://bad.com/fr/", "bad.com", "/fr/", "com/fr/", "allow"), (None, "", "", "", None, "allow"),
]


def test_verdicts(spark):
    pages = spark.createDataFrame([(k, url, "x", 1) for k, url, *_ in PAGES], "page_id long, url string, name string, rule int")
    listed = spark.createDataFrame([("http://m.bad.net/a",), ("http://bad.com/fr",), (None,), ("",)], "url string")
    order = lambda rows: sorted(rows, key=str)
    for blocks in (1 << 16, 1):
        got = filter_urls(pages, listed, RULES, most_blocks=blocks)
        assert order(map(tuple, got.drop("listed").collect())) == order((k, *rest) for k, _, *rest in PAGES)
    assert filter_urls(pages.limit(0), listed, RULES).count() == 0
    assert filter_urls(pages, listed.limit(0), RULES).where("verdict = 'block'").count() == 1


def test_full_filter_stays_exact(spark):
    """Thousands of addresses in one block set all its bits; the join still decides."""
    pages = spark.range(4000).selectExpr("id AS page_id", "concat('http://h.net/', id) AS url")
    got = filter_urls(pages, pages.where("page_id % 2 = 0"), {}, most_blocks=1)
    assert got.where("(verdict = 'block') <> (page_id % 2 = 0)").count() == 0 and got.count() == 4000


def test_filter_grows_with_its_list(spark):
    """Every listed address passes, and few others do, at any length of the list."""
    for n in (3_000, 300_000):
        names = spark.range(2 * n).selectExpr("id", "concat('h.net/', id) AS name")
        bloom = bloom_filter(names.where(f"id < {n}"), n // 4)
        passed = passes(names, bloom, n // 4).where("_maybe")
        assert passed.where(f"id < {n}").count() == n
        assert passed.where(f"id >= {n}").count() < 0.05 * n
