"""The URL filter against rules and models worked out by hand, on URLs made up for the test."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from siteledger.llm import url_filter

RULES = {"net/": "block", "shop.net/en/": "allow", "org/fr/": "allow"}
GOOD = [f"https://news{i}.org/fr/story-{i}" for i in range(60)]
BAD = [f"http://casino-win{i}.net/play/{i}?bonus=1" for i in range(60)]
ODD = {
    "HTTP://WWW.Shop.NET/en/a?b#c": ("www.shop.net", "/en/a", "shop.net/en/", "allow"),
    "https://shop.net/EN/": ("shop.net", "/EN/", "net/", "block"),
    "ftp://notshop.net/en/": ("notshop.net", "/en/", "net/", "block"),
    "a://b.net?x=/": ("b.net", "", None, None),
    "a://b.net#/": ("b.net", "", None, None),
    "x://y.com/u://z.net/": ("y.com", "/u://z.net/", None, None),
    "://org/fr/\nline": ("org", "/fr/\nline", "org/fr/", "allow"),
    "ÉCOLE://É.org/fr": ("É.org", "/fr", None, None),
    "no scheme.net/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, "allow"),
}


def symbols(url):
    code = lambda c: ord(c.lower()) - 96 if c.isascii() and c.isalpha() else 27 if c in "0123456789" else 28 + "/.-".index(c) if c in "/.-" else 31
    return [0, 0, 0, *map(code, url), 0]


def shares(urls):
    """P(symbol | three before), worked out symbol by symbol."""
    n = Counter()
    for s in map(symbols, urls):
        n.update(tuple(s[i - k : i + 1]) for i in range(3, len(s)) for k in range(4))

    def p(gram):
        shorter = p(gram[1:]) if len(gram) > 1 else 1 / 32
        followers = [n[(*gram[:-1], c)] for c in range(32)]
        kinds = sum(f > 0 for f in followers)
        return (n[gram] + kinds * shorter) / (sum(followers) + kinds) if kinds else shorter

    return p


def test_hosts_paths_and_rules(spark):
    rows = [(u, i, "mine", 5) for i, u in enumerate([*ODD, *GOOD, *BAD])]
    got = {r.url: r for r in url_filter.judged(spark.createDataFrame(rows, "url string, page_id long, __other string, host int"), RULES).collect()}
    assert len(got) == len(rows)
    for url, (host, path, rule, verdict) in ODD.items():
        assert (got[url].host, got[url].path, got[url].rule) == (host, path, rule)
        assert got[url].verdict in ((verdict,) if verdict else ("allow", "block"))


def test_differences_match_models_worked_out_symbol_by_symbol(spark):
    urls = spark.createDataFrame([(u, u in GOOD) for u in GOOD + BAD], "url string, allowed boolean")
    asked = ["https://news.org/fr/", "zz", "", "http://Casino.net/ü", GOOD[0] * 30]
    table = url_filter.differences(urls).first()["table"]
    flat = [x for row in table for x in row]
    a, b = shares(GOOD), shares(BAD)
    for url in asked:
        s = symbols(url)
        want = [math.log(a(tuple(s[i - 3 : i + 1])) / b(tuple(s[i - 3 : i + 1]))) for i in range(3, len(s))]
        grams = spark.createDataFrame([(url,)], "url string").select(url_filter.grams(F.col("url"))).first()[0]
        assert [flat[g] for g in grams] == pytest.approx(want, abs=1e-5)


def test_unseen_urls_are_told_apart(spark):
    more = ["https://news77.com/fr/story-9", "http://casino-win99.com/play/3?bonus=1"]
    pages = spark.createDataFrame([(u,) for u in GOOD + BAD + more], "url string")
    got = {r.url: r for r in url_filter.judged(pages, RULES).collect()}
    assert [got[u].verdict for u in more] == ["allow", "block"] and not any(got[u].rule for u in more)


def test_limit_takes_the_best_split(spark):
    rows = [(-1.0, False), (-0.5, False), (0.3, True), (0.7, True), (0.8, False), (-0.9, True)]
    scored = spark.createDataFrame(rows, "difference double, allowed boolean")
    assert url_filter.limit(scored).first()["limit"] == 0
    assert url_filter.limit(scored.where("allowed")).first()["limit"] is None


def test_without_examples_all_is_allowed(spark):
    pages = spark.createDataFrame([("http://a.com/",), (None,)], "url string")
    assert {r.verdict for r in url_filter.judged(pages, RULES).collect()} == {"allow"}
    assert url_filter.judged(pages.limit(0), RULES).count() == 0
