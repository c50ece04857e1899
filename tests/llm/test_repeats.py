"""Removal of repeated passages and strings against plain searches over small texts."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from crawlrank.llm import substring_dedup, suffix_dedup
from crawlrank.llm.substring_dedup import lengths, passage_digests, remove_repeated_passages
from crawlrank.llm.suffix_dedup import remove_repeated_strings, string_digests

SPACES = " \t\n\x0b\x0c\r"


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def made_texts(seed):
    """Made-up texts that share passages, with copies, nulls and periodic text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 7)))
    shared = [[word() for _ in range(rng.randint(10, 60))] for _ in range(5)]
    texts = []
    for _ in range(60):
        parts = [[word() for _ in range(rng.randint(0, 40))]]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            a = rng.randint(0, 5)
            parts += [passage[a : len(passage) - rng.randint(0, 5)], [word() for _ in range(rng.randint(0, 30))]]
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\t "]) for p in parts for w in p))
    texts += [texts[3], texts[3], texts[4].upper(), None, "", "   ", "ab " * 300, "x" * 700, "ab " * 299, " one\x1ftwo three"]
    return list(enumerate(texts))


def words_of(text):
    for c in SPACES:
        text = (text or "").replace(c, " ")
    return [w for w in text.split(" ") if w]


def passages(rows, window):
    first = {}
    split = {i: words_of(t) for i, t in rows}
    for i, ws in split.items():
        for k in range(len(ws) - window + 1):
            key = tuple(ws[k : k + window])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, ws in split.items():
        gone = {k + j for k in range(len(ws) - window + 1) if first[tuple(ws[k : k + window])] < i for j in range(window)}
        out[i] = (len(ws), len(gone), sha(" ".join(w for k, w in enumerate(ws) if k not in gone)))
    return out


def strings(rows, depth):
    places = defaultdict(int)
    data = {i: (t or "").encode() for i, t in rows}
    for b in data.values():
        for k in range(len(b) - depth + 1):
            places[b[k : k + depth]] += 1
    out = {}
    for i, b in data.items():
        gone = [False] * len(b)
        for k in range(len(b) - depth + 1):
            if places[b[k : k + depth]] > 1:
                gone[k : k + depth] = [True] * depth
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(b), sum(gone), spans, sha(bytes(x for x, g in zip(b, gone) if not g)))
    return out


@pytest.fixture()
def small_chunks(monkeypatch):
    """Chunks so small that equal texts meet from different ones."""
    monkeypatch.setattr("crawlrank.llm.meeting.CHUNK", 3000)


@pytest.mark.parametrize("window", [13, 5, 24])
def test_passages_equal_a_plain_search(spark, small_chunks, window):
    rows = made_texts(window)
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = passage_digests(remove_repeated_passages(df, window)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == passages(rows, window)


@pytest.mark.parametrize("depth", [200, 40])
def test_strings_equal_a_plain_search(spark, small_chunks, depth):
    rows = made_texts(depth)
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = string_digests(remove_repeated_strings(df, depth)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == strings(rows, depth)


def test_strings_repeated_only_within_their_own_text(spark):
    words = ["x", "ab ", "Moon ", "several ", "one two three four five ", "a" * 50 + "é "]
    sizes = [201, 230, 290, 367, 368, 420]
    rows = [(i, (f"{i}{w}" * 400)[: sizes[i]]) for i, w in enumerate(words)]
    got = string_digests(remove_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string"))).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == strings(rows, 200)


def test_lengths_double_up_to_the_window():
    assert lengths(13) == [7, 13]
    assert lengths(50) == [7, 13, 25, 50]
    assert lengths(5) == [5]


def test_odd_rows_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text, 1, "a"), (5, text, 2, "b"), (5, text, 3, "c"), (7, None, 4, "d")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, n_words int, chunk string")
    cut = {r["chunk"]: r for r in remove_repeated_passages(df).collect()}
    assert {k: (r["n_words"], r["n_removed"]) for k, r in cut.items()} == {"a": (40, 40), "b": (40, 0), "c": (40, 0), "d": (0, 0)}
    assert remove_repeated_passages(df.limit(0)).count() == 0
    assert remove_repeated_strings(df.limit(0)).count() == 0


def test_keys_spread_evenly_over_buckets():
    rng = random.Random(9)
    text = " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(40_000)).encode()
    data, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    strings = np.concatenate([s.first for s in suffix_dedup._stretches(data, offsets, 200)])
    passages = np.concatenate([b.keys(13, 7) for b in substring_dedup._blocks(data, offsets, 13)])
    for keys in (np.unique(strings), np.unique(passages)):
        buckets = np.bincount((keys >> np.uint64(60)).astype(int), minlength=16)
        assert buckets.max() < 2 * buckets.mean()
