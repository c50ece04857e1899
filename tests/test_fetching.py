"""The fetch plan and the rules of robots files, on made-up files and pages."""

from __future__ import annotations

import random
import re

import pytest

from crawlrank.operators import fetching
from crawlrank.plans import crawl, scores

SITE = "http://u@Site.example:8080"


def verdicts(spark, content, paths):
    robots = spark.createDataFrame([("site.example", content)], "host string, content string")
    pages = spark.createDataFrame([(SITE + p, 1.0) for p in paths], "node string, rank double")
    plan = fetching.fetch_plan(pages, spark.createDataFrame([], "url string"), robots).collect()
    return {r["url"].removeprefix(SITE): r["allowed"] for r in plan}


@pytest.mark.parametrize(
    "rules, allowed, disallowed",
    [
        ("User-agent: *\nDisallow: /a/", ["/", "/a", "/A/", "/b/a/"], ["/a/", "/a/b?c"]),
        ("User-agent: *\nDisallow:", ["/", "/a"], []),
        ("User-agent: *\nDisallow: /", ["/robots.txt"], ["/", "/a"]),
        ("user-AGENT : * # all\r\n DISALLOW : /a # why\r\nallow:/a/b", ["/a/b", "/a/bc"], ["/a", "/a/c"]),
        ("User-agent: *\nDisallow: /page\nAllow: /page", ["/page"], []),
        ("User-agent: *\nDisallow: /*.gif$\nAllow: /p/*/x.gif", ["/a.gif?x", "/p/q/x.gif"], ["/a.gif", "/a.gif.gif"]),
        ("User-agent: *\nDisallow: /*a*b*c$", ["/ab", "/acb", "/abcd"], ["/abc", "/xaybzc", "/abcc"]),
        ("User-agent: other\nDisallow: /", ["/"], []),
        ("User-agent: other\nUser-agent: *\nSitemap: x\nDisallow: /a\nUser-agent: third\nDisallow: /b", ["/b"], ["/a"]),
        ("User-agent: *\nDisallow: /a\n\nUser-agent: x\nDisallow: /b\n\nUser-agent: *\nDisallow: /c", ["/b"], ["/a", "/c"]),
        ("Disallow: /a\nUser-agent: *\nCrawl-delay: 5\nDisallow: /b", ["/a"], ["/b"]),
        ("User-agent: *\nDisallow: /%7ejoe/\nDisallow: /ツ\nDisallow: /a%2fb", ["/a/b"], ["/~joe/", "/%7Ejoe/", "/%E3%83%84", "/ツ", "/a%2Fb"]),
        ("User-agent: *\nDisallow: /a-%2A.html\nDisallow: /x$y\nDisallow: /q?u=http://h", ["/a-b.html", "/x"], ["/a-*.html", "/x$y", "/q?u=http%3A%2F%2Fh"]),
        ("﻿User-agent: *\nDisallow: /(a|[b\\d.+", ["/a", "/(a"], ["/(a|[b\\d.+"]),
        ("", ["/"], []),
        (None, ["/"], []),
    ],
)
def test_rules_of_robots_files(spark, rules, allowed, disallowed):
    assert verdicts(spark, rules, allowed + disallowed) == {p: p in allowed for p in allowed + disallowed}


def test_the_longest_rule_decides(spark):
    rng = random.Random(3)
    some = lambda letters, n: "/" + "".join(rng.choice(letters) for _ in range(rng.randint(0, n)))
    rules = [(rng.random() < 0.5, some("ab*", 6) + rng.choice(["", "", "$"])) for _ in range(40)]
    paths = {some("ab", 9) for _ in range(200)}

    def allowed(path):
        fit = [(len(r), allows) for allows, r in rules if re.match(re.escape(r).replace(r"\*", ".*").replace(r"\$", r"\Z"), path)]
        return max(fit, default=(0, True))[1]

    content = "User-agent: *\n" + "\n".join(f"{'Allow' if allows else 'Disallow'}: {r}" for allows, r in rules)
    assert verdicts(spark, content, sorted(paths)) == {p: allowed(p) for p in paths}


def test_newest_file_of_a_host_counts(spark):
    rows = [
        (1, "robots/H.example.txt", "v1", 1, False, "old"),
        (2, "robots/h.EXAMPLE.txt", "v2", 2, False, None),
        (1, "robots/gone.example.txt", "v3", 1, False, "x"),
        (1, "robots/gone.example.txt", "v4", 2, True, None),
        (1, "robots/tie.example.txt", "v5", 1, False, "a"),
        (2, "robots/tie.example.txt", "v6", 1, False, "b"),
        (2, "Robots/other.example.txt", "v7", 1, False, "b"),
    ]
    listing = spark.createDataFrame(rows, "shard int, key string, version_id string, last_modified int, deleted boolean, content string")
    assert {tuple(r) for r in fetching.robots_files(listing).collect()} == {("h.example", None), ("tie.example", "b")}


def test_plan_lists_ranked_pages_not_fetched(spark, data_dir):
    base = str(data_dir / "odd")
    plan = scores.crawl_fetch_plan(spark, base).collect()
    links = {(r["src"], r["dst"]) for r in crawl.resolved_page_links(spark, base).collect() if r["src"] != r["dst"]}
    # Every page that resolved links start from is fetched; some targets are as well, though they link nowhere.
    waiting = {dst for _, dst in links} - {src for src, _ in links}
    urls = [r["url"] for r in plan]
    assert urls and len(urls) == len(set(urls)) and set(urls) <= waiting
    assert all(r["rank"] > 0 for r in plan)
