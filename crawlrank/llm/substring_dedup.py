"""Removal of passages that an earlier document holds, by windows of doubling length.

Short windows are compared first. Only where one is repeated is the text
compared again at about twice the length, until windows have their full length
or none is left. At each length below the full one, a full window is
represented by the least hash of the shorter windows inside it. Neighbours
mostly share their representative, so few keys leave a document, and two equal
windows always choose the same one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrank.llm import rolling
from crawlrank.llm.meeting import Keys, ask, conclude, gather, in_chunks, join_keys, meet

LAST_ID = (1 << 63) - 1


def lengths(window: int, shortest: int = 6) -> list[int]:
    """Window lengths to compare at: halves of the full one, from the shortest on."""
    out = [window]
    while (half := (out[0] + 1) // 2) >= shortest:
        out.insert(0, half)
    return out


class Block(NamedTuple):
    """Words of some rows of a chunk, and where full windows of them start."""

    rows: tuple[int, int]
    hashes: np.ndarray
    starts: np.ndarray
    row: np.ndarray
    windows: np.ndarray

    def keys(self, window: int, length: int) -> np.ndarray:
        """What represents each full window at a shorter length."""
        runs = rolling.least(rolling.grams(self.hashes, length), window - length + 1)
        # The least of many hashes is a small number; mixed again, keys spread evenly over the buckets.
        return rolling.mixed(runs[self.windows] ^ np.uint64(length))


def _blocks(data: np.ndarray, offsets: np.ndarray, window: int) -> Iterator[Block]:
    for a, b in rolling.blocks(offsets):
        own = offsets[a : b + 1] - offsets[a]
        hashes, starts, row = rolling.words(data[offsets[a] : offsets[b]], own)
        n = max(len(row) - window + 1, 0)
        yield Block((a, b), hashes, starts, row, np.flatnonzero(row[:n] == row[len(row) - n :]))


def _level(window: int, length: int, before: int | None):
    """Asks who else holds the windows of ``length`` in places where those of length ``before`` are repeated."""

    def step(rows: pa.Table, known: Keys) -> tuple[Keys, Keys]:
        data, offsets = rolling.text_bytes(rows["text"])
        ids, parts = rows["id"].to_numpy(), []
        for block in _blocks(data, offsets, window):
            if len(block.windows):
                keys, owner = block.keys(window, length), ids[block.rows[0] + block.row[block.windows]]
                if before:
                    candidates = known.find(block.keys(window, before))[1]
                    keys, owner = keys[candidates], owner[candidates]
                parts.append(gather(keys, owner, owner)[0])
        own, _ = gather(*join_keys(parts))
        settled = own.where(own.low != own.high)
        unused = np.zeros(len(own.keys), np.int64)
        return Keys(own.keys, own.low if length == window else unused, unused), settled

    return step


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """``documents`` without the words of passages that a document with a smaller id holds.

    A word goes when it lies in ``window`` consecutive words that also occur in a
    document with a smaller ``doc_id``; the input decides, not what is left of
    it. Returns all columns with ``text`` cut (a removed word goes with the white
    space after it), ``n_words`` and ``n_removed``; input columns of these two
    names are replaced.

    Null and empty texts have no words and give an empty text. A null id counts
    as greater than all others. Rows with equal ids keep what they share with
    each other. An empty table gives none.
    """
    texts, n = in_chunks(documents, id=F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)), text=F.col("text").cast("binary"))
    answers, before = None, None
    for length in lengths(window):
        answers = meet(ask(texts, _level(window, length, before), n, answers), news_only=length == window)
        before = length

    def finish(rows: pa.Table, known: Keys) -> dict[str, pa.Array]:
        data, offsets = rolling.text_bytes(rows["text"])
        ids, keep = rows["id"].to_numpy(), np.ones(len(data), bool)
        n_words, n_removed = np.zeros((2, len(ids)), np.int64)
        for block in _blocks(data, offsets, window):
            a, b = block.rows
            n_words[a:b] = np.bincount(block.row, minlength=b - a)
            if not len(block.windows):
                continue
            at, found = known.find(block.keys(window, window))
            found[found] = known.low[at[found]] < ids[a + block.row[block.windows[found]]]
            removed = rolling.covered(block.windows[found], window, len(block.row))
            n_removed[a:b] = np.bincount(block.row[removed], minlength=b - a)
            first = offsets[a] + block.starts
            last = np.minimum(np.r_[first[1:], offsets[b]], offsets[a + 1 + block.row])
            for i, j in zip(first[removed].tolist(), last[removed].tolist()):
                keep[i:j] = False
        text = rolling.cut_texts(data, offsets, keep).cast(pa.string())
        return {"text": text, "n_words": pa.array(n_words), "n_removed": pa.array(n_removed)}

    return conclude(texts, answers, finish, "text string, n_words bigint, n_removed bigint")


def passage_digests(cut: DataFrame) -> DataFrame:
    """Counts and a digest of the words left in each document, joined by single spaces."""
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
