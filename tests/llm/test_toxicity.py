"""The subsequence kernel against a plain count, and the machine on made-up insults."""

import random
from itertools import combinations

import numpy as np
import pytest

from crawlrank.llm import toxicity


def features(word):
    """Weight of each subsequence of three characters, by all places where it lies."""
    found = {}
    for i, j, k in combinations(range(len(word)), 3):
        if k - i < toxicity.SPAN:
            found[word[i] + word[j] + word[k]] = found.get(word[i] + word[j] + word[k], 0) + toxicity.DECAY ** (k - i + 1)
    return found


def test_kernel_counts_shared_subsequences():
    rng = random.Random(1)
    words = ["".join(rng.choice("abcd") for _ in range(rng.randint(3, toxicity.WIDTH))) for _ in range(30)]
    lengths = [sum(toxicity.DECAY ** (2 * (k - i + 1)) for i, j, k in combinations(range(len(w)), 3) if k - i < toxicity.SPAN) ** 0.5 for w in words]
    plain = [[sum(x * features(b).get(s, 0) for s, x in features(a).items()) / m / n for b, n in zip(words, lengths)] for a, m in zip(words, lengths)]
    assert np.allclose(toxicity.kernel(words, words), plain, rtol=1e-4)
    assert toxicity.kernel(["ab", "xyz"], ["abc"]).tolist() == [[0], [0]]


@pytest.fixture(scope="module")
def machine(spark):
    """Fitted to made-up texts, of which a third hold one of two made-up insults."""
    rng = random.Random(2)
    usual = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(3, 9))) for _ in range(300)]
    texts, labels = [], []
    for i in range(300):
        words = rng.choices(usual, k=20)
        if i % 3 == 0:
            words[rng.randrange(20)] = rng.choice(["grobwick", "zupfkopf", "grobwicks", "zupf-kopf"])
        texts.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    labels += [(None, 1), (7000, 1), (8000, None)]
    return usual, toxicity.fit_labelled(spark.createDataFrame(texts, "doc_id int, text string"), spark.createDataFrame(labels, "doc_id int, toxic int"))


def test_insults_with_gaps_and_inserted_characters(spark, machine):
    usual, model = machine
    around = " ".join(usual[:40])
    toxic = ["grobwick", "GROBWICK!", "gro.bwick", "gr-obw-ick", "g r o b w i c k", "grobwck", "zupfxkopf", "zupfkopfig"]
    rows = [(f"{around} {w} {around}", 1) for w in toxic] + [(" ".join(usual[i : i + 30]), 0) for i in range(0, 300, 30)]
    found = toxicity.score_toxicity(spark.createDataFrame(rows, "text string, expected int"), model).collect()
    assert [(r["text"][len(around) :][:20], r["predicted"]) for r in found] == [(r["text"][len(around) :][:20], r["expected"]) for r in found]
    assert all(0 <= r["score"] <= 1 for r in found)


def test_odd_texts(spark, machine):
    usual, model = machine
    long = " ".join(usual * 500)
    rows = [(None, 1.0), ("", 2.0), (" \n!", 3.0), (long, 4.0), (long + " grobwick", 5.0), (long, 4.0), ("x" * 100_000, 6.0)]
    found = toxicity.score_toxicity(spark.createDataFrame(rows, "text string, score double"), model)
    assert [r["predicted"] for r in found.collect()] == [0, 0, 0, 0, 1, 0, 0]
    assert [r["score"] for r in found.limit(3).collect()] == [0, 0, 0]
    assert toxicity.score_toxicity(spark.createDataFrame([], "text string"), model).collect() == []


def test_without_labels_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, "grobwick")], "doc_id int, text string")
    for labels in ([], [(1, 1)], [(1, 0)]):
        model = toxicity.fit_labelled(documents, spark.createDataFrame(labels, "doc_id int, toxic int"))
        assert toxicity.score_toxicity(documents, model).first()["predicted"] == 0
