"""Vector codes against plain integer arithmetic."""

import math
import random

import numpy as np
import pytest

from crawlrank.llm.vector_codes import encode_vectors, exact_products, fit_codebooks, with_group_error

SCHEMA = "id bigint, label int, vector array<float>, code int"


def plain(rows, parts=16, entries=64, rounds=2):
    kept = [(i, v) for i, _, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = len(kept[0][1]) // parts
    cut = {i: [tuple(math.floor(256 * x) for x in v[p * size : (p + 1) * size]) for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((distance(part, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        groups = [[[] for _ in book] for book in books]
        for i, _ in kept:
            for p in range(parts):
                groups[p][nearest(cut[i][p], books[p])[1]].append(cut[i][p])
        books = [[tuple(sum(c) // len(g) for c in zip(*g)) if g else e for g, e in zip(gs, book)] for gs, book in zip(groups, books)]
    found = {i: [nearest(cut[i][p], books[p]) for p in range(parts)] for i, _ in kept}
    return books, {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


def made_vectors(seed, n, spread):
    rng = random.Random(seed)
    rows = [(i, rng.choice([0, 1, 1, 1, None]), [rng.gauss(0, spread) for _ in range(32)], 5) for i in rng.sample(range(1000), n)]
    rows = [(i, label, [float(np.float32(x)) for x in v], c) for i, label, v, c in rows]
    odd = [None, [None] * 32, [math.nan] + [0.0] * 31, [math.inf] + [0.0] * 31]
    return rows + [(-1 - k, 0, v, 5) for k, v in enumerate(odd)] + [(2000 + k, 1, rows[0][2], 5) for k in range(20)]


@pytest.mark.parametrize("n,spread", [(300, 0.2), (40, 1e5), (100, 0.002)])
def test_codes_match_plain_arithmetic(spark, n, spread):
    rows = made_vectors(n, n, spread)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    books, expected = plain(rows)
    codebooks = fit_codebooks(vectors)
    assert codebooks.tolist() == [[list(e) for e in book] for book in books]
    found = with_group_error(encode_vectors(vectors, codebooks), "label").collect()
    assert {r["id"]: (r["code"], r["error"]) for r in found} == expected
    labels = {i: label for i, label, _, _ in rows}
    for r in found:
        assert r["label_error"] == sum(e for i, (_, e) in expected.items() if labels[i] == r["label"])


def test_products_are_exact_beyond_floating_point():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-(1 << 29), 1 << 29, (20, 6)), rng.integers(-(1 << 29), 1 << 29, (9, 6))
    assert exact_products(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]


def test_empty_ragged_and_huge_vectors(spark):
    assert encode_vectors(spark.createDataFrame([], SCHEMA), fit_codebooks(spark.createDataFrame([], SCHEMA))).collect() == []
    rows = [(1, 0, [1.0] * 16, 5), (1, 0, [1.0] * 16, 5), (2, 0, [1.0] * 3, 5), (3, 0, [], 5), (4, 0, [3e38] * 17, 5)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = encode_vectors(vectors, fit_codebooks(vectors, rounds=0)).collect()
    assert sorted((r["id"], r["error"]) for r in found) == [(1, 0), (1, 0), (2, 0), (3, 0), (4, 0)]
