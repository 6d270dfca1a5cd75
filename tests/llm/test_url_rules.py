"""Web address rules against a plain search through all of them."""

from __future__ import annotations

import random

from syncframe.llm.url_rules import SITE_RULES, judge_urls

RULES = "host string, path string, verdict string"


def split(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
    path = rest[end:].split("?")[0].split("#")[0]
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), path


def expected(url: str | None, rules: list) -> tuple:
    host, path = split(url)
    fitting = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fitting, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return (host, path, best[0] + best[1], best[2]) if best else (host, path, None, "allow")


def check(spark, urls: list, rules: list) -> None:
    pages = spark.createDataFrame([(i, url, "x", "y", 3) for i, url in enumerate(urls)], "page_id bigint, url string, host string, key string, range int")
    found = {row["page_id"]: tuple(row)[1:] for row in judge_urls(pages, spark.createDataFrame(rules, RULES)).collect()}
    assert found == {i: expected(url, rules) for i, url in enumerate(urls)}


def test_odd_addresses(spark):
    long = "http://www.example.com/en/" + "x" * 200_000
    urls = [None, "", "example.com/en/", "://", "http://", "HTTP://WWW.Example.COM/en/A?b=/#c", "http://com", "http://com/", "http://xcom/en/"]
    urls += ["http://a.example.com?/en/", "http://a.example.com/en", "https://É.net/es/1", "http://a..net/fr/", "http://x/?u=http://b.net/es/", long]
    check(spark, urls, SITE_RULES)


def test_many_nested_rules_and_a_very_frequent_host(spark):
    draw = random.Random(4)
    hosts = [".".join(draw.choices("abc", k=draw.randint(1, 4))) for _ in range(60)]
    paths = ["/" + "".join(draw.choices("xy/", k=draw.randint(0, 4))) for _ in range(40)]
    rules = sorted({(draw.choice(hosts), draw.choice(paths)) for _ in range(300)})
    rules = [(host, path, draw.choice(["allow", "block"])) for host, path in rules]
    urls = [f"http://{draw.choice(hosts)}{draw.choice(paths)}{draw.choice(['', '?q', 'x', 'y/'])}" for _ in range(2_000)]
    check(spark, [*urls, *["http://a.b.c/x/y"] * 2_000, *[None] * 500], rules)


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string")
    assert judge_urls(pages, spark.createDataFrame(SITE_RULES, RULES)).count() == 0
    one = spark.createDataFrame([(1, "http://a.com/")], pages.schema)
    assert [tuple(r) for r in judge_urls(one, spark.createDataFrame([], RULES), otherwise="block").collect()] == [(1, "a.com", "/", None, "block")]
