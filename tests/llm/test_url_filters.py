"""URL verdicts against a loop over all rules."""

from __future__ import annotations

import random

from tickwise.llm.url_filters import RULE_SCHEMA, judge_urls

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
    ("b.com", "", "block"),
    ("b.com", "/de/", "allow"),
    ("tie.net", "/", "allow"),
    ("tie.net", "/", "block"),
]
URLS = [
    None,
    "",
    "no scheme.org/es/",
    "http://",
    "HTTP://WWW.Example.ORG/es/1?x=/en/1",
    "http://example.org/en/12",
    "http://example.org/en/2#/es/",
    "http://notexample.org/es/",
    "http://example.org",
    "http://example.org?/es/",
    "http://a.b.com/de/x",
    "http://a.b.com/fr/x://y.org/",
    "http://b.com",
    "http://x.tie.net/",
    "http://" + "a." * 5000 + "com/de/" + "p/" * 5000,
    "http://.../de/",
]


def expected(url: str | None) -> tuple[str, str, str | None, str]:
    rest = (url or "").partition("://")[2]
    cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host, rest = rest[:cut].lower(), rest[cut:]
    path = rest[: min([i for i in map(rest.find, "?#") if i >= 0], default=len(rest))]
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    if not fits:
        return host, path, None, "allow"
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2] == "block"))
    return host, path, best[0] + best[1], best[2]


def test_verdicts_equal_a_loop_over_all_rules(spark):
    draw = random.Random(1)
    hosts, paths = ["org", "example.org", "x.example.org", "b.com", "c.b.com", "com", "net"], ["", "/", "/es/", "/en/1", "/de/9", "/fr/"]
    urls = URLS + [f"https://{draw.choice(hosts)}{draw.choice(paths)}" for _ in range(200)]
    rows = [(i, url, "clash", "clash") for i, url in enumerate(urls)] + [(None, URLS[4], "c", "c"), (4, URLS[4], "c", "c")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, path string")
    got = sorted(map(tuple, judge_urls(pages, spark.createDataFrame(RULES, RULE_SCHEMA)).collect()), key=str)
    assert got == sorted(((i, *expected(url)) for i, url, *_ in rows), key=str)


def test_no_pages_and_no_rules(spark):
    rules = spark.createDataFrame([], RULE_SCHEMA)
    pages = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    assert judge_urls(pages, rules).collect() == [(1, "a.org", "/x", None, "allow")]
    assert judge_urls(pages.limit(0), rules).count() == 0
