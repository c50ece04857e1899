"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on whole numbers and exact. Distances come from matrix products
in floating point, which are fast but exact only below 2**53. So numbers are cut
into limbs small enough for that, and the products of limbs are put together as
64-bit integers.

Each round reads the vectors where they lie. A task adds up the parts nearest to
each entry and hands on only these sums, whose number does not grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlrank.llm.storage import stored

#: Components are multiplied by this and rounded down.
SCALE = 256

#: Parts of a vector, and entries of each part's codebook; an entry's number is one byte.
PARTS, ENTRIES = 16, 64

SUMS = "part int, entry int, place int, total decimal(38,0), n bigint"


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Whole numbers as limbs of ``bits`` bits, the least first; only the last has a sign."""
    limbs = []
    while np.abs(values).max(initial=0) >= 1 << bits:
        limbs.append(values & ((1 << bits) - 1))
        values = values >> bits
    return [limb.astype(np.float64) for limb in (*limbs, values)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit whole numbers, exact wherever the result fits in 64 bits."""
    bits = (53 - math.ceil(math.log2(max(a.shape[1], 1)))) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    right = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            if bits * (i + j) < 64:
                out += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return out


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest of ``entries`` to each row of ``parts``, and its squared distance."""
    distances = (parts**2).sum(1)[:, None] - 2 * exact_products(parts, entries) + (entries**2).sum(1)
    at = distances.argmin(1)
    return at, distances[np.arange(len(parts)), at]


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` whole numbers per vector, cut into parts; shorter ones end in zeros."""
    lengths = np.asarray(vectors.value_lengths(), np.int64)
    numbers = np.zeros((len(lengths), width))
    numbers[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    # Within this bound the squared distance of two vectors fits in 64 bits.
    bound = math.isqrt((1 << 63) // width) // 2 - 1
    whole = np.clip(np.floor(numbers * SCALE), -bound, bound).astype(np.int64)
    return whole.reshape(len(lengths), PARTS, width // PARTS)


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _width(vectors: DataFrame) -> int:
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    return -(-longest // PARTS) * PARTS


def _first_codebooks(vectors: DataFrame, width: int) -> np.ndarray:
    """The parts of the vectors with the least ids, one per id."""
    ids = [r[0] for r in vectors.where("id is not null").select("id").distinct().orderBy("id").limit(ENTRIES).collect()]
    rows = vectors.where(F.col("id").isin(ids)).groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").collect()
    return whole_numbers(pa.array([r["vector"] for r in rows], pa.list_(pa.float64())), width).transpose(1, 0, 2)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the mean, rounded down, of the parts nearest to it."""
    n_parts, n_entries, size = codebooks.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(codebooks.shape, object), np.zeros((n_parts, n_entries), np.int64)
        for batch in batches:
            parts = whole_numbers(batch["vector"], n_parts * size)
            for p in range(n_parts):
                at, _ = nearest(parts[:, p], codebooks[p])
                sums = np.zeros((n_entries, size), np.int64)
                np.add.at(sums, at, parts[:, p])
                totals[p] += sums
                counts[p] += np.bincount(at, minlength=n_entries)
        part, entry, place = (i.ravel() for i in np.indices(codebooks.shape, np.int32))
        columns = [part, entry, place, pa.array([int(t) for t in totals.ravel()], pa.decimal128(38, 0)), np.repeat(counts.ravel(), size)]
        yield pa.record_batch([pa.array(c) for c in columns], ["part", "entry", "place", "total", "n"])

    sums = vectors.select("vector").mapInArrow(add_up, SUMS).groupBy("part", "entry", "place")
    moved = codebooks.copy()
    for r in sums.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        moved[r["part"], r["entry"], r["place"]] = int(r["total"]) // r["n"]
    return moved


def fit_codebooks(vectors: DataFrame, rounds: int = 2) -> np.ndarray:
    """Entries by part, entry and place of all usable rows of ``vectors`` (``id, vector``).

    They start at the parts of the vectors with the least ids and are moved to the
    mean of the parts nearest to them, ``rounds`` times; an entry nearest to none stays.
    """
    kept = vectors.where(usable(F.col("vector"))).select("id", F.col("vector").cast("array<double>"))
    codebooks = _first_codebooks(kept, _width(kept))
    for _ in range(rounds if codebooks.size else 0):
        codebooks = _moved(kept, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` and ``error`` instead of ``vector``.

    ``code`` has two hex digits for each part, the number of its nearest entry;
    ``error`` is the squared distance between a vector and its entries. Vectors
    that are null or hold null or non-finite components are left out. Shorter
    vectors count as if they ended in zeros, and very large components as the
    bound up to which distances fit in 64 bits. Repeated rows and other columns
    stay; input columns of these names are replaced.
    """
    rest = [f for f in vectors.schema.fields if f.name not in ("vector", "code", "error")]
    n_parts, _, size = codebooks.shape
    digits = np.array([f"{i:02x}" for i in range(256)])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = whole_numbers(batch["_vector"], n_parts * size)
            found = [nearest(parts[:, p], codebooks[p]) for p in range(n_parts)]
            codes = np.column_stack([digits[at] for at, _ in found])
            made = [pa.array(["".join(c) for c in codes], pa.string()), pa.array(sum(d for _, d in found), pa.int64())]
            yield pa.record_batch([*(batch[f.name] for f in rest), *made], [*(f.name for f in rest), "code", "error"])

    schema = StructType([*rest, *StructType.fromDDL("code string, error bigint").fields])
    if not codebooks.size:
        return vectors.sparkSession.createDataFrame([], schema)
    numbers = F.col("vector").cast("array<double>").alias("_vector")
    kept = vectors.where(usable(F.col("vector"))).select(*(F.col(f"`{f.name}`") for f in rest), numbers)
    return kept.mapInArrow(encode, schema)


def with_group_error(coded: DataFrame, group: str) -> DataFrame:
    """``coded`` with ``<group>_error``, the errors of all rows with an equal ``group`` added up; null is a group.

    The sums are stored, so that Spark knows their size when it plans the join: it
    sends few of them to all tasks, and splits the rows of a large group otherwise.
    """
    total = f"{group}_error"
    sums = stored(coded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias(total)), "group-errors")
    return coded.join(sums, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
