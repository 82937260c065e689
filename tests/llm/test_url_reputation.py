"""Rules, address parts and shrunken host rates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tributary.llm import url_reputation as u

OUTCOMES = "host string, bad long, labelled long"


def test_parts_and_longest_rule(spark):
    cases = {  # url: host, path, rule, verdict of the rule
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://b.com/fr/?a://c": ("b.com", "/fr/", "com/fr/", "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://É.org?q": ("É.org", "", None, None), "//no/scheme": ("", "", None, None), None: ("", "", None, None),
        "": ("", "", None, None), "http://": ("", "", None, None), "a\n://h.net/p\nq#": ("h.net", "/p\nq", None, None)}
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(cases)], "page_id long, url string, host string")
    rows = u.judge_urls(pages, spark.createDataFrame([], OUTCOMES), u.RULES).orderBy("page_id").collect()
    for r, (url, want) in zip(rows, cases.items(), strict=True):
        assert (r.host, r.path, r.rule) == want[:3], url
        assert r.verdict == (want[3] or "allow"), url


def test_few_outcomes_are_shrunk_and_many_decide(spark):
    known = [("bad.spam.com", 95, 100), ("new.spam.com", 1, 1), ("x.spam.com", 190, 200), ("good.news.net", 2, 100),
             ("one.news.net", 1, 1), ("y.news.net", 3, 200), ("z.shop.co.uk", 0, 0)]
    rates = {r.host: r for r in u.host_reputations(spark.createDataFrame(known, OUTCOMES)).collect()}
    assert rates["bad.spam.com"].lower > 0.8 and rates["good.news.net"].rate < 0.1
    assert rates["one.news.net"].rate < 0.6 < rates["new.spam.com"].rate
    assert 0 < rates["z.shop.co.uk"].rate < 1
    assert all(0 <= r.lower <= r.rate <= 1 for r in rates.values())
    pages = spark.createDataFrame([(1, "http://bad.spam.com/a"), (2, "http://one.news.net/b"), (2, "http://one.news.net/b"),
                                   (3, "http://never.seen.io/")], "page_id long, url string")
    verdicts = u.judge_urls(pages, spark.createDataFrame(known, OUTCOMES)).orderBy("page_id").collect()
    assert [r.verdict for r in verdicts] == ["block", "allow", "allow", "allow"]


def test_registered_domains(spark):
    hosts = spark.createDataFrame([("a.b.co.uk",), ("a.b.com",), ("localhost",), ("",)], "host string")
    rows = hosts.select(u.domain_of(F.col("host")), u.suffix_of(F.col("host"))).collect()
    assert [tuple(r) for r in rows] == [("b.co.uk", "co.uk"), ("b.com", "com"), ("localhost", "localhost"), ("", "")]


def test_ports_addresses_and_country_suffixes(spark):
    cases = {  # host: site, domain, suffix
        "spam.com:8080": ("spam.com", "spam.com", "com"), "me:x@a.spam.com:": ("a.spam.com", "spam.com", "com"),
        "spam.com.": ("spam.com", "spam.com", "com"), "10.0.3.4:80": ("10.0.3.4", "10.0.3.4", "[ip]"),
        "99.1.3.4": ("99.1.3.4", "99.1.3.4", "[ip]"), "[::1]:443": ("[::1]", "[::1]", "[ip]"), "[::1]": ("[::1]", "[::1]", "[ip]"),
        "a.tax.gov.in": ("a.tax.gov.in", "tax.gov.in", "gov.in"), "gov.in": ("gov.in", "gov.in", "gov.in"),
        "a.me.pages.dev": ("a.me.pages.dev", "me.pages.dev", "pages.dev"), "": ("", "", "")}
    hosts = spark.createDataFrame([(i, h) for i, h in enumerate(cases)], "i int, host string").withColumn("site", u.site_of(F.col("host")))
    more = ("pages.dev",)
    rows = hosts.orderBy("i").select("site", u.domain_of(F.col("site"), more), u.suffix_of(F.col("site"), more)).collect()
    assert [tuple(r) for r in rows] == list(cases.values())


def test_a_port_shares_the_reputation_of_its_host(spark):
    known = spark.createDataFrame([("spam.com:8080", 190, 200), ("10.0.3.4", 190, 200), ("99.1.3.4", 0, 200), ("b.org", 0, 200)], OUTCOMES)
    urls = ["http://spam.com/a", "http://spam.com:81/a", "http://10.0.3.4/", "http://99.1.3.4:80/"]
    rows = u.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), known).orderBy("page_id").collect()
    assert [(r.host, r.verdict) for r in rows] == [("spam.com", "block"), ("spam.com:81", "block"), ("10.0.3.4", "block"), ("99.1.3.4:80", "allow")]


def test_outcomes_come_from_the_document_a_page_shows(spark):
    pages = spark.createDataFrame([("http://h.com/en/5?p=1",), ("http://h.com/en/6.html",), ("http://h.com/x",), (None,)], "url string")
    labels = spark.createDataFrame([(5, 1, 0), (6, 1, 1), (7, 0, 0), (6, None, None)], "doc_id long, quality int, toxic int")
    assert [tuple(r) for r in u.page_outcomes(pages, labels).collect()] == [("h.com", 1, 3)]
    assert u.prior_strength(spark.createDataFrame([(0, 0, 0.5)], "bad long, labelled long, prior double")) == pytest.approx(u.STRONGEST)
