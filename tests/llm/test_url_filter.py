"""URL rules and the Bloom filter cascade against plain lookups."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from marketlens.llm.url_filter import filter_urls, hosts_with_words, mark_listed

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
         ("com", "/de/", "block"), ("a.com", "/d", "allow"), ("same.com", "/de/", "allow"), ("same.com", "/de/", "block"), ("bare.net", "", "block")]
#: Made-up addresses: without a scheme or path, with odd parts, capitals and repeated ones.
URLS = [None, "", "example.org/es/1", "http://", "://x.org/", "http://org", "http://ORG/", "https://Example.ORG/es/1?q=/en/", "http://example.org/en/17",
        "http://a.example.org/en/2", "http://notexample.org/es/", "http://x.com/de/1", "http://x.com/DE/1", "http://x.com/fr/#/de/", "http://a.com/de/",
        "http://b.a.com/d", "http://same.com/de/", "http://bare.net", "http://bare.net/x", "http://x.net?u=http://y.org/", "http://www.casino-win.net/",
        "http://casinowin.net/", "http://free-bets.org/", "http://free-bets.com", "http://x.org\n/a\nb", "http://..", "http://x.com/de/1", "é://É.org/é"]


def judge(url):
    parts = re.fullmatch(r"(?s).*?://([^/?#]*)([^?#]*).*", url or "")
    host, path = parts.groups() if parts else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), verdict, h + p) for h, p, verdict in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    if fits:
        return (host, path, max(fits)[3], max(fits)[2])
    return (host, path, None, "block" if {"casino", "bets"} & set(re.split("[.-]", host)) else "allow")


def test_rules_equal_plain_lookups(spark):
    pages = spark.createDataFrame([(i, u, "x", ["k"]) for i, u in enumerate(URLS)], "page_id long, url string, host string, keys array<string>")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = filter_urls(pages, rules, hosts_with_words(pages)).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == [judge(u) for u in URLS]
    assert filter_urls(pages.limit(0), rules, hosts_with_words(pages)).count() == 0
    assert {r["rule"] for r in filter_urls(pages, rules.limit(0), hosts_with_words(pages)).collect()} == {None}


@pytest.mark.parametrize("at_once", [10_000, 300])
def test_cascade_is_exact(spark, at_once):
    rows = spark.range(20_000, numPartitions=4).select("id", F.array(F.col("id").cast("string"), F.concat(F.lit("x"), "id"), F.lit(None)).alias("keys"))
    listed = spark.range(0, 40_000, 23).select(F.col("id").cast("string").alias("key"))
    got = mark_listed(rows, "keys", listed, "listed", at_once)
    assert got.count() == 20_000
    assert got.where(F.col("listed")[0] != (F.col("id") % 23 == 0)).count() == 0
    assert got.where(F.col("listed")[1] | F.col("listed")[2]).count() == 0
