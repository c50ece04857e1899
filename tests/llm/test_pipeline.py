"""Each stage from documents to token ids, on small made-up tables with odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, n_chars int, n_words int, row string, kept string, `a.b` int"


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice("the a of river stone house walks under bright morning and then some people talk about bread".split()) + rng.choice(["", "", "s"]) for _ in range(n))


def made(spark, rows):
    return spark.createDataFrame([(i, t, "en", len(t or ""), -1, "r", "k", 7) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(i, 1, 0) for i in range(100)] + [(None, 1, 1)], "doc_id bigint, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([("q1", prose(901, 12)), ("q2", "zebra quilt"), ("q3", None), (None, "the a")], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return str(base)


def kept(spark, stage, rows, folder):
    docs = made(spark, rows)
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    found = out.collect()
    assert all((r["n_words"], r["row"], r["kept"], r["a.b"]) == (-1, "r", "k", 7) for r in found)
    assert all(r["n_chars"] == len(r["text"] or "") for r in found)
    assert stage(spark, docs.limit(0), folder).count() == 0
    return sorted(((r["doc_id"], r["text"]) for r in found), key=str)


def test_good_text_stays(spark, folder):
    good = [(i, prose(i)) for i in range(120)] + [(None, prose(200)), (5, prose(5))]
    bad = [(300, None), (301, ""), (302, "xq#Z9 kk@@ vv}{ 0x7f" * 20), (None, "~~||~~ QZX" * 40)]
    assert kept(spark, corpus_pipeline.keep_good_text, good + bad, folder) == sorted(good, key=str)


def test_one_of_similar_texts_stays(spark, folder):
    text = prose(1)
    rows = [(4, text), (4, text), (9, text + " end"), (None, text), (None, prose(2)), (7, None), (8, ""), (11, prose(3)), (None, prose(3) + " x")]
    expected = [(4, text), (4, text), (None, prose(2)), (7, None), (8, ""), (11, prose(3))]
    assert kept(spark, corpus_pipeline.keep_one_of_similar, rows, folder) == sorted(expected, key=str)


def test_passages_of_earlier_documents_go(spark, folder):
    shared = prose(5, 20)
    rows = [(1, f"one {shared}"), (2, f"two {shared} tail"), (None, f"three {shared} other"), (3, None), (4, prose(6)), (4, prose(6))]
    expected = [(1, f"one {shared}"), (2, "two tail"), (None, "three other"), (3, ""), (4, prose(6)), (4, prose(6))]
    assert kept(spark, corpus_pipeline.cut_repeated_passages, rows, folder) == sorted(expected, key=str)


def test_documents_with_benchmark_text_go(spark, folder):
    clean = [(1, "zebra and quilt"), (2, None), (3, ""), (3, ""), (None, "clean words")]
    bad = [(5, f"so {prose(901, 12).upper()} it"), (6, "a zebra quilt"), (None, "Zebra, quilt"), (7, prose(901, 12))]
    assert kept(spark, corpus_pipeline.drop_benchmark_passages, clean + bad, folder) == sorted(clean, key=str)


def test_text_becomes_token_ids(spark, folder):
    docs = made(spark, [(1, "some words"), (None, None), (2, ""), (1, "some words")]).withColumnRenamed("row", "token_ids")
    found = corpus_pipeline.encode_text(spark, docs, folder)
    assert "text" not in found.columns and found.columns.count("token_ids") == 1
    ids = {r["doc_id"]: r["token_ids"] for r in found.collect()}
    assert ids[1] and not ids[2] and not ids[None] and found.count() == 4
