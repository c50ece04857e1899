"""Quality verdicts on small made-up texts."""

import math
import random
from collections import Counter

import pytest

from crawlrank.llm import quality_lm
from crawlrank.llm.quality_lm import gram_counts, gram_probabilities, judge_quality, score_perplexity, text_key


def made_texts(rng, n):
    words = ["the", "river", "of", "stone", "and", "light", "was", "never", "far", "from", "a", "house"]
    return [" ".join(rng.choice(words) for _ in range(80)) for _ in range(n)]


def test_every_language_has_a_limit(spark):
    rng = random.Random(5)
    # Made-up junk: signs in no order.
    junk = "".join(rng.choice("QXZ#%&@0123456789~^") for _ in range(400))
    good = made_texts(rng, 40)
    rows = [(i, ["en", None][i % 2], t) for i, t in enumerate(good)]
    rows += [(100, None, junk), (101, "xx", junk), (102, "en", junk), (103, "xx", made_texts(rng, 1)[0]), (104, None, None), (105, "xx", "")]
    documents = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id bigint, quality int")
    got = {r["doc_id"]: r for r in judge_quality(documents, labels).collect()}
    assert len(got) == len(rows)
    assert {i for i, r in got.items() if not r["kept"]} == {100, 101, 102, 104, 105}
    assert all(got[i]["limit"] > 0 for i in (100, 101, 102, 103))
    untrusted = judge_quality(documents, labels.limit(0)).where("kept").count()
    assert untrusted == len(rows) - 2


def test_words_count_beyond_their_letters(spark):
    rng = random.Random(6)
    good = made_texts(rng, 60)
    # Made-up text that is spelled like the others, but of other words.
    glued = "".join(a + b for a, b in zip(good[59].split()[::2], good[59].split()[1::2]))
    strange = " ".join(glued[i : i + 5] for i in range(0, len(glued), 5))
    rows = [(i, t, i < 50) for i, t in enumerate([*good[:59], strange])]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, trusted boolean")
    scores = score_perplexity(documents, gram_probabilities(gram_counts(documents))).join(documents.withColumn("key", text_key()), "key")
    levels = {r["doc_id"]: r["perplexity"] for r in scores.collect()}
    assert max(levels[i] for i in range(50, 59)) < 1.25 * max(levels[i] for i in range(50))
    assert levels[59] > 3 * max(levels[i] for i in range(59))


def plain_perplexity(trusted, text, order):
    """Interpolated modified Kneser-Ney by its textbook formulas."""
    padded = lambda t: b"\n" * (order - 1) + t.encode()
    strings = lambda t: [padded(t)[i : i + order] for i in range(len(t.encode()))]
    counts = [Counter(g for t in trusted for g in strings(t))]
    for _ in range(order - 1):
        counts.append(Counter(g[1:] for g in counts[-1]))
    discounts = []
    for level in counts:
        n = [max(sum(c == i for c in level.values()), 1) for i in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        discounts.append([0.0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.05) for k in (1, 2, 3))])

    def p(gram):
        level, off = counts[order - len(gram)], discounts[order - len(gram)]
        if len(gram) == 1:
            return 0.99 * level[gram] / sum(level.values()) + 0.01 / 256
        following = [c for g, c in level.items() if g[:-1] == gram[:-1]]
        if not following:
            return p(gram[1:])
        left = sum(off[min(c, 3)] for c in following)
        return (level[gram] - off[min(level[gram], 3)] + left * p(gram[1:])) / sum(following)

    return math.exp(-sum(math.log(p(g)) for g in strings(text)) / len(text.encode()))


def test_perplexity_matches_the_textbook(spark, monkeypatch):
    # Small blocks, so that several are taken in turn.
    monkeypatch.setattr(quality_lm, "BLOCK", 40)
    texts = ["the cat sat", "the cats éat that", "a cat", "xyz the cat", "é", "the the the"]
    rows = [(i, t, i < 3) for i, t in enumerate(texts)] + [(1, texts[1], True), (9, None, True), (10, "", True)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, trusted boolean")
    scores = score_perplexity(documents, gram_probabilities(gram_counts(documents))).join(documents.withColumn("key", text_key()), "key")
    found = {r["doc_id"]: r["perplexity"] for r in scores.collect()}
    trusted = [t for _, t, known in rows if known and t]
    assert found == {i: pytest.approx(plain_perplexity(trusted, t, quality_lm.ORDER), rel=1e-4) for i, t in enumerate(texts)}


def test_columns_of_any_name_and_repeated_rows_stay(spark):
    rows = [(1, "en", "some text", 1, 2, 3)] * 2 + [(None, "en", "some text", 1, 2, 3)]
    documents = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, _lang int, key int, limit int")
    judged = judge_quality(documents, spark.createDataFrame([(1, 1)], "doc_id bigint, quality int"))
    assert judged.columns == ["doc_id", "lang", "text", "_lang", "key", "perplexity", "limit", "kept"]
    assert sorted((r["_lang"], r["key"]) for r in judged.collect()) == [(1, 2)] * 3
