"""Removal of byte strings that occur more than once, by a radix sort of suffixes to limited depth.

Two places begin the same ``depth`` bytes when their suffixes agree that far, so
suffixes are ordered only to that depth, digit by digit from the most
significant on, and a suffix that is alone in its group is done.

The first digit of a suffix is the least hash among the short runs of bytes in
its first ``depth`` bytes. Neighbours mostly share it, so a stretch of some
hundred suffixes moves as one. The second digit is the whole stretch: if all
with the same first digit agree on it, every suffix in it is repeated. Only where
stretches differ, as at the ends of a repeated passage, are suffixes ordered one
by one, by all of their ``depth`` bytes.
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


class Stretches(NamedTuple):
    """Runs of suffixes with the same first digit, in some rows of a chunk."""

    start: int
    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray
    second: np.ndarray
    whole: np.ndarray

    def suffixes(self, chosen: np.ndarray) -> np.ndarray:
        """Places of all suffixes in the chosen stretches."""
        sizes = (self.stops - self.starts)[chosen]
        return np.arange(sizes.sum()) + np.repeat(self.starts[chosen] - np.r_[0, np.cumsum(sizes)[:-1]], sizes)


def _stretches(data: np.ndarray, offsets: np.ndarray, depth: int) -> Iterator[Stretches]:
    short = max(depth // 6, 1)
    width = depth - short + 1
    for a, b in rolling.blocks(offsets):
        values = rolling.BYTE_VALUES[data[offsets[a] : offsets[b]]]
        if len(values) < depth:
            continue
        runs = rolling.grams(values, short)
        digits = rolling.least(runs, width)
        whole = rolling.grams(values, depth)
        ends = np.repeat(offsets[a + 1 : b + 1] - offsets[a], np.diff(offsets[a : b + 1]))
        valid = np.arange(depth, len(values) + 1) <= ends[: len(whole)]
        changes = np.r_[True, digits[1:] != digits[:-1]]
        changes[1:] |= valid[1:] != valid[:-1]
        # Periodic text meets its least run again and again. A stretch ends with each, so equal
        # suffixes never share one, and its first and last suffix cover it.
        changes[1:] |= runs[: len(digits) - 1] == digits[:-1]
        starts = np.flatnonzero(changes)
        stops = np.r_[starts[1:], len(whole)]
        starts, stops = starts[valid[starts]], stops[valid[starts]]
        second = rolling.mixed(whole[starts] * rolling.BASE + (whole[stops - 1] ^ (stops - starts).astype(np.uint64)))
        # The least of many hashes is a small number; mixed again, keys spread evenly over the buckets.
        yield Stretches(int(offsets[a]), starts, stops, rolling.mixed(digits[starts]), second, whole)


def _zeros(keys: np.ndarray) -> Keys:
    return Keys(keys, np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64))


def _first_digit(depth: int):
    """Asks who holds each first digit, and whether all agree on the second."""

    def step(rows: pa.Table, _: Keys) -> tuple[Keys, Keys]:
        parts = [Keys(s.first, s.second.view(np.int64), s.second.view(np.int64)) for s in _stretches(*rolling.text_bytes(rows["text"]), depth)]
        own, counts = gather(*join_keys(parts))
        return own, own.where(counts > 1)

    return step


def _undecided(s: Stretches, known: Keys) -> np.ndarray:
    """Stretches whose first digit is repeated while the second differs."""
    at, found = known.find(s.first)
    found[found] = known.low[at[found]] != known.high[at[found]]
    return found


def _second_digit(depth: int):
    """Asks who holds each undecided stretch; the least chunk that does will speak for it."""

    def step(rows: pa.Table, known: Keys) -> tuple[Keys, Keys]:
        chunk = rows["chunk"][0].as_py()
        keys = [s.second[_undecided(s, known)] for s in _stretches(*rolling.text_bytes(rows["text"]), depth)]
        keys = np.concatenate([*keys, np.empty(0, np.uint64)])
        own, counts = gather(keys, np.full(len(keys), chunk), np.full(len(keys), chunk))
        return own, join_keys([known, own.where(counts > 1)])

    return step


def _all_digits(depth: int):
    """Asks who holds each suffix of the stretches that are alone or spoken for here."""

    def step(rows: pa.Table, known: Keys) -> tuple[Keys, Keys]:
        chunk, parts = rows["chunk"][0].as_py(), []
        for s in _stretches(*rolling.text_bytes(rows["text"]), depth):
            at, repeated = known.find(s.second)
            elsewhere = repeated.copy()
            elsewhere[repeated] = known.low[at[repeated]] != chunk
            parts.append(_zeros(s.whole[s.suffixes(_undecided(s, known) & ~elsewhere)]))
        own, counts = gather(*join_keys(parts))
        return own, join_keys([known, own.where(counts > 1)])

    return step


def remove_repeated_strings(documents: DataFrame, depth: int = 200) -> DataFrame:
    """``documents`` without the bytes of strings that also occur elsewhere.

    A byte goes when it lies in ``depth`` bytes of UTF-8 that also start at any
    other place, in the same text or another; the input decides. Returns all
    columns but ``text``, with ``kept`` (the bytes left, which may split a
    character), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed); input
    columns of these names are replaced.

    Null and empty texts have no bytes. Repeated rows are repeated texts, so
    nothing of them stays from ``depth`` bytes on. An empty table gives none.
    """
    texts, n = in_chunks(documents, text=F.col("text").cast("binary"))
    answers = None
    for digits in (_first_digit, _second_digit, _all_digits):
        answers = meet(ask(texts, digits(depth), n, answers))

    def finish(rows: pa.Table, known: Keys) -> dict[str, pa.Array]:
        data, offsets = rolling.text_bytes(rows["text"])
        removed = np.zeros(len(data), bool)
        for s in _stretches(data, offsets, depth):
            undecided = _undecided(s, known)
            repeated = (known.find(s.first)[1] & ~undecided) | (undecided & known.find(s.second)[1])
            single = s.suffixes(undecided & ~repeated)
            places = np.r_[s.suffixes(repeated), single[known.find(s.whole[single])[1]]]
            size = len(s.whole) + depth - 1
            removed[s.start : s.start + size] |= rolling.covered(places, depth, size)
        begins = removed & ~np.r_[False, removed[:-1]]
        heads = offsets[:-1][offsets[:-1] < len(data)]
        begins[heads] = removed[heads]
        count = lambda marks: pa.array(np.diff(np.r_[0, np.cumsum(marks)][offsets]).astype(np.int64))
        return {
            "kept": rolling.cut_texts(data, offsets, ~removed),
            "n_bytes": pa.array(np.diff(offsets)),
            "n_removed": count(removed),
            "n_spans": count(begins),
        }

    return conclude(texts, answers, finish, "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def string_digests(cut: DataFrame) -> DataFrame:
    """Counts and a digest of the bytes left in each document."""
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
