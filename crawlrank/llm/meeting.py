"""Finds which keys of a chunk of documents other chunks hold too.

Documents are dealt into chunks of bounded size. Each chunk sends its distinct
keys (hashes), packed by key range, to the buckets that all chunks share; a
bucket answers each chunk with the keys that another one holds. A key reaches
its bucket once per chunk however often it occurs, so a passage found in a third
of all documents burdens no task more than a rare one. Chunks and buckets grow
in number, not in size, with the data.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text in a chunk, and bytes of text per bucket.
CHUNK = 1 << 23

REQUEST = "chunk bigint, bucket bigint, keys binary, low binary, high binary"


class Keys(NamedTuple):
    """Sorted distinct keys, with the least and greatest value given to each."""

    keys: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each of ``keys`` stands here, and whether it does."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys

    def where(self, chosen: np.ndarray) -> Keys:
        return Keys(self.keys[chosen], self.low[chosen], self.high[chosen])


NOTHING = Keys(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))


def join_keys(parts: list[Keys]) -> Keys:
    """Parts one after the other, not in order."""
    return Keys(*(np.concatenate(v) for v in zip(NOTHING, *parts)))


def coarse(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Keys cut to their bucket and 32 bits within it: half the size, and still rarely the same by chance.

    As buckets grow in number with the data, the chance does not.
    """
    width = np.uint64((1 << 64) // n_buckets + 1)
    bucket = keys // width
    return (bucket << np.uint64(32)) | ((keys - bucket * width) // np.uint64((int(width) >> 32) + 1))


def gather(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[Keys, np.ndarray]:
    """The distinct keys with their extreme values, and how often each occurs."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    if not len(first):
        return Keys(keys, low, high), first
    counts = np.diff(np.r_[first, len(keys)])
    return Keys(keys[first], np.minimum.reduceat(low[order], first), np.maximum.reduceat(high[order], first)), counts


def in_chunks(documents: DataFrame, **columns) -> tuple[DataFrame, int]:
    """``documents`` as rows of ``chunk``, ``columns`` and ``rest`` (all columns), and the number of chunks."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // CHUNK + 2
    chunk = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("bigint"), F.octet_length("text"))), F.lit(n))
    rest = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text")).alias("rest")
    return documents.select(chunk.alias("chunk"), *(c.alias(k) for k, c in columns.items()), rest).repartition("chunk"), n


def _packed(values: np.ndarray) -> bytes:
    """Values as bytes; none if all are zero."""
    return values.tobytes() if values.any() else b""


def send(chunk: int, n_buckets: int, short: bool, keys: Keys, settled: Keys) -> pa.Table:
    """A chunk's keys packed by bucket, and what it knows already, which comes back as it is.

    ``short`` keys are coarse and travel as their 32 bits.
    """
    width = 1 << 32 if short else (1 << 64) // n_buckets + 1
    edges = np.searchsorted(keys.keys, np.array([width * i for i in range(1, n_buckets)], np.uint64))
    at = np.r_[0, edges, len(keys.keys)].astype(np.int64)
    held = np.flatnonzero(np.diff(at))
    parts = [Keys(*(v[at[b] : at[b + 1]] for v in keys)) for b in held]
    sent = [p.keys.astype(np.uint32) if short else p.keys for p in parts] + [settled.keys]
    parts.append(settled)
    return pa.table(
        {
            "chunk": pa.array([chunk] * len(parts), pa.int64()),
            "bucket": pa.array([*held.tolist(), -1 - chunk], pa.int64()),
            "keys": pa.array([k.tobytes() for k in sent], pa.binary()),
            "low": pa.array([_packed(p.low) for p in parts], pa.binary()),
            "high": pa.array([_packed(p.high) for p in parts], pa.binary()),
        }
    )


def received(answers: pa.Table) -> Keys:
    """All that a chunk has been told or knew, by key."""
    return gather(*_unpack(answers)[:3])[0]


def _unpack(table: pa.Table, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys and values of all rows one after the other, and the number of keys of each."""
    keys = [np.frombuffer(k, np.uint32 if short else np.uint64) for k in table["keys"].to_pylist()]
    sizes = np.array([len(k) for k in keys], np.int64)
    if short:
        keys = [k | (np.uint64(b) << np.uint64(32)) for k, b in zip(keys, table["bucket"].to_pylist())]
    values = []
    for name in ("low", "high"):
        packed = zip(table[name].to_pylist(), sizes)
        values.append(np.concatenate([*(np.frombuffer(v, np.int64) if v else np.zeros(n, np.int64) for v, n in packed), NOTHING.low]))
    return np.concatenate([*keys, NOTHING.keys]), *values, sizes


def meet(requests: DataFrame, news_only: bool = False, add_high: bool = False, short: bool = False) -> DataFrame:
    """Answers to the chunks' requests: keys that several chunks hold, with the extreme values of all.

    With ``news_only`` a chunk hears only of keys whose least value is another's;
    with ``add_high`` the greatest values are added up instead.
    """

    def answer(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return table
        keys, low, high, sizes = _unpack(table, short)
        whole, counts = gather(keys, low, high)
        at, _ = whole.find(keys)
        if add_high:
            whole = whole._replace(high=np.bincount(at, high, len(whole.keys)).astype(np.int64))
        told = (whole.low[at] < low) if news_only else (counts[at] > 1)
        ends = np.r_[0, np.cumsum(sizes)]
        columns = {"keys": (keys, np.ndarray.tobytes), "low": (whole.low[at], _packed), "high": (whole.high[at], _packed)}
        packed = {
            name: pa.array([pack(v[a:b][told[a:b]]) for a, b in zip(ends, ends[1:])], pa.binary())
            for name, (v, pack) in columns.items()
        }
        answers = pa.table({"chunk": table["chunk"], "bucket": table["bucket"], **packed})
        return answers.filter(pa.array(np.add.reduceat(told, ends[:-1]) > 0))

    return requests.groupBy("bucket").applyInArrow(answer, REQUEST)


def ask(
    texts: DataFrame,
    step: Callable[[pa.Table, Keys], tuple[Keys, Keys]],
    n_buckets: int,
    answers: DataFrame | None,
    short: bool = False,
) -> DataFrame:
    """Requests of each chunk: ``step`` gets its rows and what it knows, and returns what to ask and to keep."""

    def first(key: tuple, rows: pa.Table) -> pa.Table:
        return send(key[0].as_py(), n_buckets, short, *step(rows, NOTHING))

    def later(key: tuple, rows: pa.Table, told: pa.Table) -> pa.Table:
        return send(key[0].as_py(), n_buckets, short, *step(rows, received(told)))

    if answers is None:
        return texts.groupBy("chunk").applyInArrow(first, REQUEST)
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(later, REQUEST)


def conclude(
    texts: DataFrame, answers: DataFrame, finish: Callable[[pa.Table, Keys], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """The documents' columns with those that ``finish`` makes of a chunk's rows and what it knows."""
    made = StructType.fromDDL(schema)
    rest = texts.schema["rest"]

    def end(key: tuple, rows: pa.Table, told: pa.Table) -> pa.Table:
        return pa.table({"rest": rows["rest"], **finish(rows, received(told))})

    grouped = texts.groupBy("chunk").cogroup(answers.groupBy("chunk"))
    done = grouped.applyInArrow(end, StructType([rest, *made.fields]))
    kept = [c for c in rest.dataType.names if c not in made.names]
    return done.select(*(F.col(f"rest.`{c}`") for c in kept), *made.names)
