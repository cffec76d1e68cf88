from __future__ import annotations

import re

from tabular_prep.llm import url_rules
from tabular_prep.llm.queries import URL_RULES


def judge(url: str | None, rules) -> tuple:
    """Every rule tried on one URL."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest, re.S).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if host and (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), r[0]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


ODD = [
    None, "", "no scheme", "http://", "http:///de/x", "HTTP://WWW.Example.ORG/en/12?x#y", "https://example.org", "x://com/de/",
    "http://notexample.org/es/1", "http://a.b.example.org/es/", "http://example.org:80/es/", "http://u@shop.com/fr/x#/de/",
    "http://com?/de/", "http://x.com/de/é\n/a?b", "http://.org/", "http://org./", "a://b://c.org/en", "http://example.org/en/1",
]


def test_every_page_against_every_rule(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url")
    pages = pages.union(spark.createDataFrame([(None if i == 3 else -i, u) for i, u in enumerate(ODD)], "page_id long, url string"))
    nested = [("org", "/e", "block"), ("example.org", "/e", "allow"), ("www.example.com", "/", "block"), ("example.org", "/en/12", "allow")]
    for rules in (URL_RULES, URL_RULES + nested):
        got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
        want = [(p.page_id, *judge(p.url, rules)) for p in pages.collect()]
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/", "x"), (1, "http://a.org/", "x")], "page_id long, url string, key string")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert [r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()] == ["allow", "allow"]
    assert [r.rule for r in url_rules.judge_urls(pages, rules).collect()] == ["org/", "org/"]


def test_the_sweep_runs_no_python(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    plan = url_rules.judge_urls(pages, rules)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan


def test_thousands_of_nested_rules_on_one_busy_host(spark):
    """Most pages lie under one host, which has most of the rules."""
    rules = [("busy.org", "/" + "a/" * (i % 40) + str(i // 40), "block" if i % 3 else "allow") for i in range(10_000)]
    rules += [(f"h{i}.com", "/", "block") for i in range(200)] + [("org", "/a", "block")]
    urls = [f"http://www.busy.org/{'a/' * (i % 45)}{i % 300}/x" for i in range(3_000)] + [f"http://h{i}.com/{i}" for i in range(0, 400, 3)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    known = {(h, p): v for h, p, v in rules}

    def judge_by_lookup(url):
        host, path = re.match(r"http://([^/]*)(.*)", url).groups()
        domains = [host.split(".", n)[-1] for n in range(host.count(".") + 1)]
        fits = [(len(d) + n, d + path[:n], known[d, path[:n]]) for d in domains for n in range(len(path) + 1) if (d, path[:n]) in known]
        return max(fits)[1:] if fits else (None, "allow")

    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, table).collect()}
    assert got == {i: judge_by_lookup(u) for i, u in enumerate(urls)}


def test_repeated_boundaries_stay_below_the_pages(spark):
    hosts = spark.createDataFrame([("a.org",)] * 900 + [("b.a.org",)] * 300 + [("c.com",)] * 50, "host string")
    rules = [("a.org", f"/{i}", "block") for i in range(200)] + [("org", "/", "block"), ("c.com", "/", "block")]
    edges = url_rules.boundaries(spark.createDataFrame(rules, "host string, path string, verdict string"))
    split = url_rules.split_sites(hosts, edges, [1, 2], 100)
    assert sorted(map(tuple, split.collect())) == [(1, "org", 12), (2, "a.org", 3)]
