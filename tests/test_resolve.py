"""Link resolution: the examples of RFC 3986, and a plain version of its rules on the sample crawl."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from crawlrank.functions.resolve import resolved_parts, url_parts
from crawlrank.operators.resolve import resolve_links
from crawlrank.plans import crawl, scores

# Section 5.4: each link as seen from http://a/b/c/d;p?q, without its fragment.
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q",
    "g#s": "http://a/b/c/g",
    "g?y#s": "http://a/b/c/g?y",
    ";x": "http://a/b/c/;x",
    "g;x": "http://a/b/c/g;x",
    "g;x?y#s": "http://a/b/c/g;x?y",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "./": "http://a/b/c/",
    "..": "http://a/b/",
    "../": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../": "http://a/",
    "../../g": "http://a/g",
    "../../../g": "http://a/g",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    ".g": "http://a/b/c/.g",
    "g..": "http://a/b/c/g..",
    "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/",
    "g/./h": "http://a/b/c/g/h",
    "g/../h": "http://a/b/c/h",
    "g;x=1/./y": "http://a/b/c/g;x=1/y",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/./x": "http://a/b/c/g?y/./x",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g",
    "http:g": "http:g",
}

APPENDIX_B = re.compile(r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?", re.S)


def remove_dots(path):
    """The steps of section 5.2.4, one by one."""
    out = ""
    while path:
        if path.startswith(("../", "./")):
            path = path[path.index("/") + 1 :]
        elif path.startswith("/./") or path == "/.":
            path = "/" + path[3:]
        elif path.startswith("/../") or path == "/..":
            path, out = "/" + path[4:], out[: out.rindex("/")] if "/" in out else ""
        elif path in (".", ".."):
            path = ""
        else:
            end = path.find("/", 1)
            end = len(path) if end < 0 else end
            out, path = out + path[:end], path[end:]
    return out


def resolve(base, link):
    """Scheme, authority, path and query by the pseudocode of section 5.2.2; None is undefined."""
    _, bs, _, ba, bp, _, bq, _, _ = APPENDIX_B.match(base).groups()
    _, s, _, a, p, _, q, _, _ = APPENDIX_B.match(link).groups()
    if s is not None:
        return s, a, remove_dots(p), q
    if a is not None:
        return bs, a, remove_dots(p), q
    if p == "":
        return bs, ba, bp, bq if q is None else q
    if not p.startswith("/"):
        p = "/" + p if ba is not None and bp == "" else bp[: bp.rfind("/") + 1] + p
    return bs, ba, remove_dots(p), q


def normal(scheme, authority, path, query):
    if scheme is None or scheme.lower() not in ("http", "https") or not authority:
        return None
    user, at, address = authority.rpartition("@")
    address = address.lower()
    default = ":80" if scheme.lower() == "http" else ":443"
    address = address.removesuffix(default) if address.endswith(default) else address.removesuffix(":")
    if not address or address.startswith(":"):
        return None
    return f"{scheme.lower()}://{user}{at}{address}{remove_dots(path) or '/'}" + ("" if query is None else f"?{query}")


def test_examples_of_the_rfc(spark):
    rows = spark.createDataFrame([(link,) for link in RFC_EXAMPLES], "link string")
    parts = rows.select("link", resolved_parts(url_parts(F.lit("http://a/b/c/d;p?q")), url_parts(F.col("link"))).alias("u"))
    plain = {r["link"]: tuple(r["u"]) for r in parts.collect()}
    edges = rows.select(F.lit("http://a/b/c/d;p?q#f").alias("src"), F.col("link").alias("dst"), F.col("link"))
    resolved = {r["link"]: r["dst"] for r in resolve_links(edges).collect()}
    for link, url in RFC_EXAMPLES.items():
        if url.startswith("http://"):
            assert resolved[link] == (url if url.count("/") > 2 else f"{url}/"), link
        else:
            assert link not in resolved and "".join(plain[link]) == url


def test_spelling_variants_meet(spark):
    same = ["HTTP://Www.Example.ORG:80/a/../b?Q#x", "http://www.example.org/b?Q", "//WWW.example.org:/b?Q", "/./b?Q"]
    edges = spark.createDataFrame([("\t http://www.example.org:80#top ", d, 7) for d in same], "src string, dst string, key int")
    found = resolve_links(edges).collect()
    assert {tuple(r) for r in found} == {(7, "http://www.example.org/", "http://www.example.org/b?Q")}
    assert len(found) == len(same)
    other = ["http://u:P@ÉCOLE.example/É", "https://h:443", "https://h:80", "http://:80/", "mailto:a@b", "http://u@/x", "javascript:f()"]
    edges = spark.createDataFrame([("http://h/", d) for d in other], "src string, dst string")
    assert {r["dst"] for r in resolve_links(edges).collect()} == {"http://u:P@école.example/É", "https://h/", "https://h:80/"}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_links_of_the_crawl_match_the_plain_rules(spark, data_dir, sample):
    base = str(data_dir / sample)
    expected = []
    for r in crawl.extract_edges(spark, base).collect():
        src = re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", r["src"])
        ends = normal(*resolve(src, "")), normal(*resolve(src, r["dst"]))
        if None not in ends:
            expected.append((r["shard"], r["key"], r["line"], *ends))
    assert sorted(tuple(r) for r in crawl.resolved_page_links(spark, base).collect()) == sorted(expected)


def test_documents_take_the_rank_of_their_page(spark, data_dir):
    base = str(data_dir / "odd")
    found = scores.document_ranks(spark, base).collect()
    documents = [r for r in crawl.current_objects(spark, base).collect() if r["key"].startswith("docs/")]
    assert sorted((r["shard"], r["key"]) for r in found) == sorted((r["shard"], r["key"]) for r in documents)
    headers = {(r["shard"], r["key"][6:]): r["src"] for r in crawl.link_file_headers(spark, base).collect()}
    edges = [(r["src"], r["dst"]) for r in crawl.resolved_page_links(spark, base).collect() if r["src"] != r["dst"]]
    linked = {url for edge in edges for url in edge}
    for r in found:
        header = headers.get((r["shard"], r["key"][5:]))
        assert r["url"] == (header and normal(*resolve(header.strip(), "")))
        assert (r["rank"] is not None) == (r["url"] in linked)
    assert any(r["rank"] for r in found)
