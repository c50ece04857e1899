"""Collocations against a plain count over small made-up texts."""

import random
import re
from collections import Counter
from fractions import Fraction
from math import floor

from crawlrank.llm import collocations
from crawlrank.llm.collocations import chunk_dictionary, mine_collocations

SCHEMA = "lang string, text string, chunk int"


def made_texts(seed):
    """Made-up texts of few words, with copies, breaks, capitals, nulls and one language that holds most."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "New", "york", "é", "ÉTÉ", "a|b", "x", "machine", "learning", "\x1f", "1"]
    phrase = ["New york", "machine learning of", "the the the"]
    rows = []
    for i in range(150):
        parts = [rng.choice(phrase) if rng.random() < 0.2 else rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "!?"]) for p in parts)
        rows.append((rng.choice(["en", "en", "en", "de", None]), text))
    return rows + [rows[3]] * 5 + [("en", None), ("en", ""), (None, " .,; "), ("de", "go " * 900), ("fr", "une phrase")]


def plain(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = [w for w in re.split(r"[ \t]", piece) if w]
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    explained = {
        (p[0], *p[i : i + k])
        for p, f in candidates.items()
        for k in range(2, len(p) - 1)
        for i in range(1, len(p) - k + 1)
        if f >= counts[(p[0], *p[i : i + k])]
    }
    found = {}
    for p, a in candidates.items():
        lang, words, n = p[0], p[1:], totals[p[0]]
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((floor(Fraction(1000 * a * n, l * r)), k, l, r) for k, (l, r) in enumerate(cuts))
        if p not in explained:
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r, n))
    return [
        (lang, rank, phrase.decode(), -a, l, r, n, -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(phrases)[:top], 1)
    ]


def test_collocations_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MEAN_CHUNK", 5)
    monkeypatch.setattr(collocations, "LONGEST_CHUNK", 16)
    for seed, top in ((1, 2000), (2, 7)):
        rows = made_texts(seed)
        documents = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(4)
        found = [tuple(r) for r in mine_collocations(documents, least=8, top=top).collect()]
        assert sorted(found) == sorted(plain(rows, 8, top))


def test_no_text_gives_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mine_collocations(spark.createDataFrame([("en", "once only", 1)], SCHEMA)).collect() == []


def test_copies_share_their_chunks(spark):
    text = " ".join(f"w{i * i % 97}" for i in range(2000))
    once = chunk_dictionary(spark.createDataFrame([("en", text, 1)], SCHEMA))
    copies = chunk_dictionary(spark.createDataFrame([("en", text, 1), ("en", f"Another start. {text}", 1)] * 20, SCHEMA))
    assert copies.count() <= once.count() + 2
    assert copies.selectExpr("sum(own * n)").first()[0] == 40 * 2000 + 20 * 2
