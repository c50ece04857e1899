"""Small hand-made cases for parsing, hosts, link files and the damped rank."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crawlrank.functions import host_of, rank_line_parts
from crawlrank.operators import crawl as C
from crawlrank.operators import edges as E
from crawlrank.operators import hosts as H
from crawlrank.operators import rank as R

# --------------------------------------------------------------------------
# Edge lines

LENIENT = [
    ("x y", "x", "y"),
    ("x y z", "x", "y"),
    ("x", "x", "a"),
    ("", "", "a"),
    ("a", "a", "a"),
    ("x ", "x", ""),
    ("x  y", "x", ""),
    (" x y", "", "x"),
    (" ", "", ""),
    ("x\ty", "x\ty", "a"),
]


def lines_df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, value string")


def test_lenient_parse(spark):
    got = E.parse_edge_lines(lines_df(spark, [v for v, _, _ in LENIENT])).orderBy("line_no").collect()
    assert [(r.src, r.dst) for r in got] == [(s, d) for _, s, d in LENIENT]


def test_strict_parse_keeps_only_two_clean_tokens(spark):
    df = lines_df(spark, [v for v, _, _ in LENIENT])
    strict = E.parse_edge_lines(df, strict=True).orderBy("line_no").collect()
    assert [(r.src, r.dst) for r in strict] == [("x", "y"), ("x", "y")]
    bad = E.malformed_edge_lines(df).count()
    assert bad + len(strict) == len(LENIENT)


# --------------------------------------------------------------------------
# Hosts

HOSTS = [
    ("http://a.com/1", "http://b.com/2", "a.com", "b.com", True),
    ("http://a.com/1", "https://u:p@a.com:8080/2", "a.com", "a.com", False),
    ("http://a.com", "http://A.com", "a.com", "A.com", True),
    ("http://a.com", "http://www.a.com", "a.com", "www.a.com", True),
    ("http://a.com/1", "/relative", "a.com", "/relative", True),
    ("junk", "http://b.com/2", "junk", "http://b.com/2", True),
    ("http://a.com/1", "a.com", "a.com", "a.com", False),
    ("http://a.com", "mailto:me@b.com", "a.com", "", True),
    ("http://a.com", "foo://b.com/x", "a.com", "foo://b.com/x", True),
    ("http://a_b.com/", "http://b.com/%zz", "a_b.com", "b.com", True),
    ("http://[::1]:80/", "http://b.com:abc/", "[::1]", "http://b.com:abc/", True),
]


def test_host_projection_and_intra_site_filter(spark):
    df = spark.createDataFrame([(i, s, d) for i, (s, d, *_) in enumerate(HOSTS)], "line_no long, src string, dst string")
    projected = H.to_hosts(df).orderBy("line_no").collect()
    assert [(r.src, r.dst) for r in projected] == [(s, d) for _, _, s, d, _ in HOSTS]
    kept = H.host_graph(df).collect()
    assert len(kept) == sum(1 for *_, k in HOSTS if k)


@pytest.mark.parametrize(
    "url,host",
    [
        ("HTTP://WWW.Example.COM/x", "WWW.Example.COM"),
        ("https://user@h.example:443?q", "h.example"),
        ("ftp://h.example", "h.example"),
        ("file:///etc/hosts", ""),
        ("http:/x", ""),
        ("http:", ""),
        ("mailto:", None),
        ("MAILTO:x@y", ""),
        ("gopher://h.example/", None),
        ("http//h/x", None),
        ("http://u@v@h/", None),
        ("http://h:abc/", None),
        ("http://h:/", "h"),
        ("http://[2001:db8::1]:8080/", "[2001:db8::1]"),
        ("http://h\u00e9.example/", "h\u00e9.example"),
        ("#top", None),
        ("javascript:void(0)", None),
        ("http://h.example/\u00a0", "h.example"),
    ],
)
def test_host_of(spark, url, host):
    got = spark.createDataFrame([(url,)], "u string").select(host_of(F.col("u")).alias("h")).first().h
    assert got == host


# --------------------------------------------------------------------------
# Link files: made-up store objects

OBJECTS = [
    ("links/plain", "u\nv\nw\n", [("u", "v"), ("u", "w")]),
    ("links/repeats", "u\nv\nv\nu", [("u", "v"), ("u", "v"), ("u", "u")]),
    ("links/endings", "u\r\n\t v \r\rw", [("u", "v"), ("u", "w")]),
    ("links/padded", "u \nv", [("u ", "v")]),
    ("links/sub/space", "u\nv w", [("u", "v w")]),
    ("links/header-only", "u\n", []),
    ("links/blank-header", " \t\nv\nw", []),
    ("links/empty", "", []),
    ("linksmd5/x", "u\nv", []),
    ("docs/x", "u\nv", []),
]


def listing_df(spark, rows):
    schema = ("version_id string, shard int, key string, last_modified timestamp, size_bytes long, "
              "deleted boolean, ingested_at timestamp, etag string, content string")
    return spark.createDataFrame(rows, schema)


def one_version(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    return listing_df(spark, [(f"v{i}", 0, k, t, len(c.encode()), False, t, None, c)
                              for i, (k, c, _) in enumerate(OBJECTS)])


def test_extract_edges_from_link_files(spark):
    edges = C.extract_edges(C.link_files(one_version(spark))).collect()
    got = sorted((r.key, r.src, r.dst) for r in edges)
    want = sorted((k, s, d) for k, _, es in OBJECTS for s, d in es)
    assert got == want


def test_census_and_link_file_counts(spark):
    objects = one_version(spark)
    shards = spark.createDataFrame([(0,), (1,)], "shard int")
    census = {r.shard: (r.n_docs, r.n_other) for r in C.census(objects, shards).collect()}
    assert census == {0: (1, 9), 1: (0, 0)}
    counts = {r.shard: r.n_link_files for r in C.link_file_counts(objects, shards).collect()}
    assert counts == {0: 8, 1: 0}
    rejected = {r.key: r.reason for r in C.rejected_link_files(C.link_files(objects)).collect()}
    assert rejected == {"links/blank-header": "blank_header", "links/empty": "empty"}


def test_current_version_rules(spark):
    import datetime as dt

    t0, t1, t2 = (dt.datetime(2026, 3, d) for d in (1, 2, 3))
    rows = [
        ("a", 0, "links/k", t0, 3, False, t0, None, "u\nv"),
        ("b", 0, "links/k", t1, 3, False, t1, None, "u\nw"),
        ("b", 0, "links/k", t1, 3, False, t1, None, "u\nw"),  # exact copy
        ("c", 1, "links/k", t0, None, True, t0, None, None),  # same key, other shard: deleted
        ("d", 0, "docs/z", t2, 1, False, t2, None, "x"),
        ("e", 0, "docs/z", t2, 1, False, t2, None, "y"),  # tie on time: greater id wins
        ("f", 0, "links/late", t2, None, True, t2, None, None),
        ("g", 0, "links/late", t1, 3, False, t2 + dt.timedelta(hours=1), None, "p\nq"),  # older, arrives late
    ]
    current = {(r.shard, r.key): r.version_id for r in C.current_objects(listing_df(spark, rows)).collect()}
    assert current == {(0, "links/k"): "b", (0, "docs/z"): "e"}
    late = [r.version_id for r in C.out_of_order_versions(listing_df(spark, rows)).collect()]
    assert late == ["g"]


# --------------------------------------------------------------------------
# Damped rank

RANK_CASES = [
    ("AB BC CA", 15, 0.85, {"A": 1, "B": 1, "C": 1}),
    ("AB", 0, 0.85, {"A": 1}),
    ("AB", 1, 0.85, {"A": 0.15, "B": 1}),
    ("AB", 2, 0.85, {"A": 0.15, "B": 0.2775}),
    ("AB AB AC", 2, 0.85, {"A": 0.15, "B": 0.235, "C": 0.1925}),
    ("AA AB ZZ", 2, 0.85, {"A": 0.15, "B": 0.2775}),
    ("ZZ", 2, 0.85, {}),
    ("AB AB AC BC CA CE DC DD", 1, 0.85,
     {"A": 0.575, "B": 0.716667, "C": 2.133333, "D": 0.15, "E": 0.575}),
    ("AB", 2, 0.5, {"A": 0.5, "B": 0.75}),
    ("AB", 1, 0.0, {"A": 1, "B": 1}),
    ("AB", 2, 1.0, {"A": 0, "B": 0}),
    ("AB AC BA CA", 15, 0.85, {"A": 1.499595, "B": 0.750202, "C": 0.750202}),
]


def edges_of(spark, text):
    return spark.createDataFrame([(p[0], p[1]) for p in text.split()], "src string, dst string")


@pytest.mark.parametrize("text,iterations,alpha,want", RANK_CASES)
def test_rank_cases(spark, text, iterations, alpha, want):
    got = {r.node: round(r.rank, 6) for r in R.damped_rank(edges_of(spark, text), iterations, alpha).collect()}
    assert got == pytest.approx(want, abs=1e-6)


@pytest.mark.parametrize("text,iterations,alpha,want", RANK_CASES[:8])
def test_rank_salted_sources_match(spark, text, iterations, alpha, want):
    """Cutting every source into one bucket per target changes nothing."""
    got = {r.node: round(r.rank, 6) for r in R.damped_rank(edges_of(spark, text), iterations, alpha, split=1).collect()}
    assert got == pytest.approx(want, abs=1e-6)


def test_alpha_outside_unit_interval_is_rejected(spark):
    with pytest.raises(ValueError):
        R.damped_rank(edges_of(spark, "AB"), 1, 1.5)


def test_rank_line_parts(spark):
    values = ["a 1.0", "a b 0.3", " 0.15", "x 1.0E-4", "x NaN", "x Infinity", "x", "x ", "x 1e400",
              "x -2.5e+3", "x 1.", "x .5"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    node, rank, ok = rank_line_parts(F.col("value"))
    got = [(r.n, r.r, r.ok) for r in df.select(node.alias("n"), rank.alias("r"), ok.alias("ok")).collect()]
    good = [(n, r) for n, r, k in got if k]
    assert good == [("a", 1.0), ("a b", 0.3), ("", 0.15), ("x", 1.0e-4), ("x", -2500.0)]
