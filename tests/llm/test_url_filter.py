"""The filter cascade answers membership exactly; path rules decide before it."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeloader.llm.url_filter import build_cascade, judge_urls, unwanted_hosts


def test_the_cascade_is_exact_over_its_universe(spark):
    rng = random.Random(8)
    keys = [(f"host{i}.example", rng.random() < 0.2) for i in range(4000)]
    universe = spark.createDataFrame([*keys, (None, True)], "host string, listed boolean")
    cascade = build_cascade(universe, "host", "listed", bits_per_key=4)
    assert len(cascade.levels) > 2
    found = universe.where("host is not null").select("host", cascade.contains(F.col("host"))).collect()
    assert sorted(map(tuple, found)) == sorted(keys)


def test_an_empty_blocklist_lists_nothing(spark):
    universe = spark.createDataFrame([("a", False), ("b", None)], "host string, listed boolean")
    cascade = build_cascade(universe, "host", "listed")
    assert not any(r[0] for r in universe.select(cascade.contains(F.col("host"))).collect())


def test_rules_and_blocklist(spark):
    urls = {
        "https://WWW.Example.com/en/page?q=/es/": ("www.example.com", "/en/page", "www.example.com/en/", "allow"),
        "http://shop.example.com/en/": ("shop.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?x=1": ("example.com", "", None, "allow"),
        "http://cheap-pills.example.org/x#://": ("cheap-pills.example.org", "/x", None, "block"),
        "http://spam.com/a": ("spam.com", "/a", "com/", "allow"),
        "https://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(urls)], "page_id long, url string, host string, listed string")
    hosts = spark.createDataFrame([(v[0],) for v in urls.values()], "host string").distinct()
    judged = judge_urls(pages, build_cascade(unwanted_hosts(hosts), "host", "listed")).orderBy("page_id")
    assert [tuple(r) for r in judged.select("host", "path", "rule", "verdict").collect()] == list(urls.values())
    assert set(judged.columns) == {"page_id", "url", "listed", "host", "path", "rule", "verdict"}
