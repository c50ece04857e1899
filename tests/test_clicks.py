"""Click depths against a plain search of each site."""

from __future__ import annotations

from urllib.parse import urlsplit

import pytest

from crawlrank.operators.clicks import click_depths
from crawlrank.plans import crawl


def plain_depths(links):
    site = lambda url: urlsplit(url).netloc.rpartition("@")[2].partition(":")[0]
    pages = {url for link in links for url in link}
    depths = {url: 0 for url in pages if url.split("://", 1)[1].find("/") == len(url.split("://", 1)[1]) - 1 and "?" not in url}
    front, depth = set(depths), 0
    while front:
        depth += 1
        front = {d for s, d in links if s in front and site(s) == site(d)} - depths.keys()
        depths |= dict.fromkeys(front, depth)
    return {(site(url), url, depths.get(url)) for url in pages}


def test_small_sites(spark):
    links = [
        ("http://a/", "http://a/1"), ("http://a/1", "https://u@a:8080/2"), ("https://u@a:8080/2", "http://a/1"), ("http://a/1", "http://a/1"),
        ("http://b/x", "http://a/3"), ("http://a/3", "http://a/4"), ("http://a/?q", "http://a/5"), ("http://a/5", "http://c/"),
        ("http://[::1]:80/", "http://[::1]/p"), ("http://[::2]/", "http://[::1]/q"),
    ]
    found = {r["url"]: (r["host"], r["depth"]) for r in click_depths(spark.createDataFrame(links * 2, "src string, dst string")).collect()}
    assert found == {
        "http://a/": ("a", 0), "http://a/1": ("a", 1), "https://u@a:8080/2": ("a", 2), "http://a/3": ("a", None), "http://a/4": ("a", None),
        "http://a/?q": ("a", None), "http://a/5": ("a", None), "http://b/x": ("b", None), "http://c/": ("c", 0),
        "http://[::1]:80/": ("[::1]", 0), "http://[::1]/p": ("[::1]", 1), "http://[::2]/": ("[::2]", 0), "http://[::1]/q": ("[::1]", None),
    }
    assert click_depths(spark.createDataFrame([], "src string, dst string")).count() == 0


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_sites_of_the_crawl(spark, data_dir, sample):
    base = str(data_dir / sample)
    links = {(r["src"], r["dst"]) for r in crawl.resolved_page_links(spark, base).collect()}
    found = [tuple(r) for r in crawl.site_click_depths(spark, base).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_depths(links)
    assert any(depth and depth > 0 for _, _, depth in found)
