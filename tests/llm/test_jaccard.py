"""The similarity join and connected components against plain searches."""

import random

import pytest

from crawlrank.llm import jaccard
from crawlrank.llm.components import connected_components


def components(nodes, links):
    label = {n: n for n in nodes}
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def shingles(text):
    for c in "\t\n\x0b\x0c\r":
        text = (text or "").replace(c, " ")
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def made_texts(seed):
    """Made-up texts in groups of near copies with more and more words changed."""
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randint(3, 150))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9)}"
            texts.append(" ".join(copy[rng.randint(0, 3) :]))
    common = " ".join(f"c{i}" for i in range(30))
    texts += [f"{common} {rng.random()} {common[:40]}" for _ in range(10)]
    texts += [None, "", " ", "one two", "One  TWO", "one two three", "É a b c d e", "é a b c d e", texts[0].upper()]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_equal_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr("crawlrank.llm.meeting.CHUNK", 8000)
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 3)
    rows = made_texts(seed)
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    df = spark.createDataFrame([(i, t, -i) for i, t in rows], "doc_id bigint, text string, twin int")
    got = jaccard.near_duplicates(df).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_odd_rows(spark):
    text = "a b c d e f g"
    df = spark.createDataFrame([(None, text), (4, text), (4, text), (9, None), (None, None)], "doc_id bigint, text string")
    got = sorted(((r["doc_id"], r["component_id"]) for r in jaccard.near_duplicates(df).collect()), key=str)
    assert got == [(4, 4), (4, 4), (9, 9), (None, 4), (None, jaccard.LAST_ID)]
    assert jaccard.near_duplicates(df.limit(0)).count() == 0


def test_columns_of_any_name_stay(spark):
    names = ["node", "component", "twin", "row", "chunk", "id", "groups", "a.b"]
    df = spark.createDataFrame([(i, "a b c d e f g", *range(8)) for i in (3, 5)], ["doc_id", "text", *names])
    got = jaccard.near_duplicates(df)
    assert got.columns == ["doc_id", *names, "n_shingles", "component_id"]
    assert sorted(tuple(r) for r in got.collect()) == [(i, *range(8), 3, 3) for i in (3, 5)]


def test_connected_components(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 440)] + [(500, i) for i in range(501, 540)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    expected = components({n for link in links for n in link}, links)
    assert {r["node"]: r["component"] for r in got} == {n: expected[n] for n in nodes}
