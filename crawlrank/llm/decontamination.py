"""Passages of benchmark items found in training documents with a positional index.

The index holds, per document, where each benchmark word occurs. It is written
once, and keeps postings only of documents that hold the rarest word of some
benchmark window, as no other document can match. A search starts from the
positions of a window's rarest word and intersects them, shifted by the word's
place in the window, with those of the next rarest, until all words agree
(exact phrase) or lie within a few words of their place (proximity).

The index is partitioned by document, as in common search engines, so no
posting list of a frequent word is ever gathered in one place. Benchmark windows
are sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from crawlrank.llm.storage import stored

#: Lower-cases A-Z and blanks what is no word character: 0-9, A-Z, a-z and all beyond ASCII.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for null."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


class Window(NamedTuple):
    """Benchmark words that occur together, as (term id, place) from the rarest on."""

    terms: tuple[tuple[int, int], ...]
    length: int
    items: tuple[str, ...]


class Block(NamedTuple):
    """A bounded share of the benchmark: its words' ids, and windows by their rarest word."""

    terms: dict[bytes, int]
    by_anchor: dict[int, list[Window]]


def benchmark_windows(items: DataFrame, length: int) -> DataFrame:
    """``item_id, words`` for each run of ``length`` words of an item; a shorter item is one run."""

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                words = words_of(text)
                starts = range(max(len(words) - length, 0) + 1) if words else ()
                runs = {b" ".join(words[i : i + length]) for i in starts}
                yield pd.DataFrame({"item_id": item, "words": list(runs)}, columns=["item_id", "words"])

    texts = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return texts.mapInPandas(cut, "item_id string, words binary")


def _term_counts(documents: DataFrame, terms: frozenset[bytes]) -> dict[bytes, int]:
    """How often each benchmark word occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(filter(shared.value.__contains__, words_of(text)))
        yield pd.DataFrame({"term": list(found.keys()), "n": list(found.values())}, columns=["term", "n"])

    counted = documents.select("text").mapInPandas(count, "term binary, n bigint")
    return {bytes(r["term"]): r["n"] for r in counted.groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator()}


def _blocks(documents: DataFrame, windows: DataFrame, block_windows: int) -> Iterator[Block]:
    n_blocks = -(-windows.count() // block_windows)
    for k in range(n_blocks):
        items: dict[bytes, set[str]] = defaultdict(set)
        for row in windows.where(F.pmod(F.xxhash64("words"), F.lit(n_blocks)) == k).toLocalIterator():
            items[bytes(row["words"])].add(str(row["item_id"]))
        terms = sorted({word for words in items for word in words.split()})
        counts = _term_counts(documents, frozenset(terms))
        ids = {term: i for i, term in enumerate(terms)}
        by_anchor: dict[int, list[Window]] = defaultdict(list)
        for words, holders in items.items():
            placed = [(counts.get(w, 0), ids[w], place) for place, w in enumerate(words.split())]
            if min(placed)[0]:  # else a word occurs nowhere
                ordered = tuple((term, place) for _, term, place in sorted(placed))
                by_anchor[ordered[0][0]].append(Window(ordered, len(placed), tuple(sorted(holders))))
        yield Block(ids, dict(by_anchor))


def build_index(documents: DataFrame, blocks: list) -> DataFrame:
    """Stored postings of every document: ``doc_id, n_words`` and, per block, terms and positions.

    ``terms_k`` and ``places_k`` are parallel arrays in order of term and
    position; they are empty where no window of the block can match.
    """
    index = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.lit(0).cast("bigint").alias("n_words"))
    for k, block in enumerate(blocks):

        def post(batches: Iterable[pd.DataFrame], block=block, k=k) -> Iterator[pd.DataFrame]:
            ids, anchors = block.value.terms, block.value.by_anchor
            rare = {term for term, i in ids.items() if i in anchors}
            for batch in batches:
                lengths, terms, places = [], [], []
                for text in batch["text"]:
                    words = words_of(text)
                    lengths.append(len(words))
                    found = []
                    if not rare.isdisjoint(words):
                        found = sorted((ids[w], i) for i, w in enumerate(words) if w in ids)
                    terms.append([t for t, _ in found])
                    places.append([p for _, p in found])
                yield batch.assign(n_words=lengths, **{f"terms_{k}": terms, f"places_{k}": places})

        schema = StructType([*index.schema, *(StructField(f"{c}_{k}", ArrayType(IntegerType())) for c in ("terms", "places"))])
        index = index.mapInPandas(post, schema)
    return stored(index.drop("text"), "postings")


def _matches(block: Block, terms: np.ndarray, places: np.ndarray, slack: int) -> Iterator[tuple[Window, list[int]]]:
    """Windows that occur with their starts; no starts: only near each other."""
    lists: dict[int, set[int]] = defaultdict(set)
    for term, place in zip(terms.tolist(), places.tolist()):
        lists[term].add(place)
    for anchor in lists.keys() & block.by_anchor.keys():
        for window in block.by_anchor[anchor]:
            first = window.terms[0][1]
            starts = near = [p - first for p in lists[anchor]]
            for term, place in window.terms[1:]:
                held = lists.get(term, ())
                starts = [s for s in starts if s + place in held]
                near = [s for s in near if any(s + place + d in held for d in range(-slack, slack + 1))]
                if not near:
                    break
            if near:
                yield window, starts


def search(index: DataFrame, blocks: list, slack: int) -> DataFrame:
    """Matches in the index: ``doc_id, n_words, n_hit, items, near_items`` per document."""
    names = [f"{kind}_{k}" for k in range(len(blocks)) for kind in ("terms", "places")]

    def look_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, n_words, *postings in batch[["doc_id", "n_words", *names]].itertuples(index=False, name=None):
                hit, items, near = set(), set(), set()
                for k, block in enumerate(blocks):
                    if len(postings[2 * k]):
                        for window, starts in _matches(block.value, *postings[2 * k : 2 * k + 2], slack):
                            (items if starts else near).update(window.items)
                            for s in starts:
                                hit.update(range(s, s + window.length))
                out.append((doc, n_words, len(hit), sorted(items), sorted(near - items)))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_hit", "items", "near_items"])

    schema = f"doc_id {index.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_hit bigint, items array<string>, near_items array<string>"
    return index.mapInPandas(look_up, schema)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, length: int = 10, slack: int = 2, block_windows: int = 200_000
) -> DataFrame:
    """Per row of ``documents`` (``doc_id, text``), what it shares with ``benchmark`` (``item_id, text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of
    ``length`` consecutive item words), ``items`` (ids of items with such an
    occurrence, sorted as strings) and ``near_items`` (further items of which a
    window's words all lie within ``slack`` words of their place).

    Null and empty texts have no words and match nothing, as do items without
    words; a null ``item_id`` is left out. Repeated rows are each judged; other
    columns are ignored. An empty benchmark matches nothing.
    """
    sc = documents.sparkSession.sparkContext
    windows = stored(benchmark_windows(benchmark.where("item_id is not null"), length), "windows")
    blocks = [sc.broadcast(block) for block in _blocks(documents, windows, block_windows)]
    blocks = blocks or [sc.broadcast(Block({}, {}))]
    return search(build_index(documents, blocks), blocks, slack)


def contamination_digests(found: DataFrame) -> DataFrame:
    """Counts and a digest of the items found in each document."""
    items: Column = F.col("items")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )
