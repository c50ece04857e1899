"""Near-duplicate documents by an exact Jaccard join of their word n-grams.

The global order of n-grams is the order of their hashes, cut vertically into
fragments. First, fragment after fragment, documents count how many of their
n-grams any other holds, and leave once too many are their own; most never come
to the later fragments. Of documents with equal sets one stands for all.

What is left is grouped by rare n-grams: two sets that are similar enough share
one among their rarest. Every set of a group is compared with the group's first:
each fragment counts its partial overlap on its own, and the counts are added up
per pair. Only sets unlike the first are also compared with the others of their
group, in blocks, which yields at most one link per set and block. So a group of
thousands of near copies costs a comparison each and not one for every pair, and
no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlrank.llm import rolling
from crawlrank.llm.components import connected_components
from crawlrank.llm.meeting import Keys, ask, coarse, conclude, gather, in_chunks, join_keys, meet
from crawlrank.llm.storage import stored

LAST_ID = (1 << 63) - 1
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

#: Ends of the fragments in which unshared n-grams are counted, as parts of all hashes.
FRAGMENTS = (0.3, 0.55, 1.0)

#: Fragments in which overlaps are counted, and sets per block of the last comparison.
OVERLAP_FRAGMENTS, BLOCK_SETS = 4, 2000


class Sets(NamedTuple):
    """Distinct n-grams of the rows of a chunk, sorted within each row."""

    keys: np.ndarray
    row: np.ndarray
    sizes: np.ndarray
    digests: np.ndarray

    def per_row(self, marks: np.ndarray) -> np.ndarray:
        return np.bincount(self.row[marks], minlength=len(self.sizes))


def shingle_sets(rows: pa.Table, n: int) -> Sets:
    """Sets of ``n``-grams of the words; fewer words are one n-gram."""
    data, offsets = rolling.text_bytes(rows["text"])
    keys, sizes = [np.empty(0, np.uint64)], []
    for a, b in rolling.blocks(offsets):
        hashes, _, row = rolling.words(LOWER[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a])
        runs = rolling.grams(hashes, n)
        ends = np.searchsorted(row, np.arange(b - a + 1))
        for i, j in zip(ends.tolist(), ends[1:].tolist()):
            own = np.unique(runs[i : j - n + 1]) if j - i >= n else rolling.grams(hashes[i:j], j - i) ^ np.uint64(j - i) if j > i else runs[:0]
            keys.append(own)
            sizes.append(len(own))
    keys, sizes = np.concatenate(keys), np.array(sizes, np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    sums = np.r_[np.uint64(0), np.cumsum(rolling.mixed(keys ^ rolling.BASE))]
    ends = np.r_[0, np.cumsum(sizes)]
    return Sets(keys, row, sizes, rolling.mixed(sums[ends[1:]] - sums[ends[:-1]] + sizes.astype(np.uint64)))


def _upto(part: float) -> np.uint64:
    return np.uint64(min(int(part * (1 << 64)), (1 << 64) - 1))


def _inside(keys: np.ndarray, fragment: int) -> np.ndarray:
    """Which n-grams lie in a fragment of the order."""
    inside = keys <= _upto(FRAGMENTS[fragment])
    return inside & (keys > _upto(FRAGMENTS[fragment - 1])) if fragment else inside


def _short(fragment: int) -> bool:
    """All fragments but the last only sort out hopeless sets, for which coarse keys do."""
    return fragment < len(FRAGMENTS) - 1


class Join(NamedTuple):
    """The join's n-gram length and least similarity in percent."""

    n: int
    percent: int

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """How many n-grams of a set another one may lack."""
        return sizes - -(-self.percent * sizes // 100)

    def _alone(self, sets: Sets, known: Keys, n_buckets: int, fragment: int) -> np.ndarray:
        """How many n-grams of each row nobody else holds, up to a fragment.

        ``known`` has the shared ones of that fragment, and the counts before it
        under the complement of each set's digest.
        """
        if fragment < 0:
            return np.zeros(len(sets.sizes), np.int64)
        at, found = known.find(~sets.digests)
        before = np.where(found, known.low[at], 0) if len(known.keys) else np.zeros(len(sets.sizes), np.int64)
        inside = np.flatnonzero(_inside(sets.keys, fragment))
        keys = sets.keys[inside]
        unshared = ~known.find(coarse(keys, n_buckets) if _short(fragment) else keys)[1]
        return before + sets.per_row(inside[unshared])

    def _counts(self, sets: Sets, alone: np.ndarray) -> Keys:
        return gather(~sets.digests, alone, alone)[0]

    def count_shared(self, fragment: int, n_buckets: int):
        """Asks who shares the n-grams of a fragment; with the last one also who has the same set."""

        def step(rows: pa.Table, known: Keys) -> tuple[Keys, Keys]:
            sets, ids = shingle_sets(rows, self.n), rows["id"].to_numpy()
            alone = self._alone(sets, known, n_buckets, fragment - 1)
            hopeful = (sets.sizes > 0) & (alone <= self.spare(sets.sizes))
            asked = sets.keys[hopeful[sets.row] & _inside(sets.keys, fragment)]
            asked = coarse(asked, n_buckets) if _short(fragment) else asked
            parts = [Keys(asked, np.zeros(len(asked), np.int64), np.zeros(len(asked), np.int64))]
            if not _short(fragment):
                parts.append(Keys(sets.digests[hopeful], ids[hopeful], ids[hopeful]))
            own, counts = gather(*join_keys(parts))
            return own, join_keys([self._counts(sets, alone), own.where(counts > 1)])

        return step

    def _standing(self, sets: Sets, ids: np.ndarray, known: Keys, hopeful: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The id that stands for each row's set, and the rows that do so."""
        at, found = known.find(sets.digests)
        twin = np.where(found & hopeful, known.low[at] if len(known.low) else 0, ids)
        stands = hopeful & (twin == ids)
        chosen = np.flatnonzero(stands)
        stands[:] = False
        stands[chosen[np.unique(ids[chosen], return_index=True)[1]]] = True
        return twin, stands

    def count_holders(self, rows: pa.Table, known: Keys) -> tuple[Keys, Keys]:
        """Asks how many different sets hold each n-gram, and the least id among them."""
        sets, ids = shingle_sets(rows, self.n), rows["id"].to_numpy()
        alone = self._alone(sets, known, 1, len(FRAGMENTS) - 1)
        hopeful = (sets.sizes > 0) & (alone <= self.spare(sets.sizes))
        chosen = self._standing(sets, ids, known, hopeful)[1][sets.row]
        owners = ids[sets.row[chosen]]
        own, counts = gather(sets.keys[chosen], owners, owners)
        own = own._replace(high=counts.astype(np.int64))
        same = known.where(np.isin(known.keys, sets.digests))
        return own, join_keys([same, self._counts(sets, alone), own.where(own.high > 1)])

    def finish(self, rows: pa.Table, known: Keys) -> dict[str, pa.Array]:
        """Each row's set size and twin; for sets that may have partners also groups and fragments."""
        sets, ids = shingle_sets(rows, self.n), rows["id"].to_numpy()
        hopeful = (sets.sizes > 0) & (known.low[known.find(~sets.digests)[0]] <= self.spare(sets.sizes))
        twin, stands = self._standing(sets, ids, known, hopeful)
        at, shared = known.find(sets.keys)
        stands &= sets.per_row(~shared) <= self.spare(sets.sizes)
        ends = np.r_[0, np.cumsum(sets.sizes)]
        groups, parts = [None] * len(ids), [None] * len(ids)
        edges = np.array([_upto(i / OVERLAP_FRAGMENTS) for i in range(1, OVERLAP_FRAGMENTS)], np.uint64)
        for i in np.flatnonzero(stands):
            a, b = ends[i], ends[i + 1]
            holders = np.where(shared[a:b], known.high[at[a:b]], 1)
            rarest = np.lexsort((sets.keys[a:b], holders))[: self.spare(sets.sizes[i]) + 1]
            groups[i] = np.unique(known.low[at[a:b][rarest[holders[rarest] > 1]]])
            parts[i] = [p.view(np.int64) for p in np.split(sets.keys[a:b], np.searchsorted(sets.keys[a:b], edges, "right"))]
        return {
            "n_shingles": pa.array(sets.sizes),
            "twin": pa.array(twin),
            "groups": pa.array(groups, pa.list_(pa.int64())),
            "parts": pa.array(parts, pa.list_(pa.list_(pa.int64()))),
        }

    def similar(self, overlap: Column, a: Column, b: Column) -> Column:
        return 100 * overlap >= self.percent * (a + b - overlap)


def _links_in_block(join: Join):
    """Links between the open sets and the others of a block: enough to connect what is linked."""

    def link(block: pd.DataFrame) -> pd.DataFrame:
        ids, sizes = block["id"].to_numpy(), block["n"].to_numpy()
        sets = [np.concatenate(p) for p in block["parts"]]
        keys, owner = np.concatenate(sets), np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(keys, kind="stable")
        keys, owner = keys[order], owner[order]
        group, links = np.arange(len(ids)), []
        for i in np.flatnonzero(block["open"].to_numpy()):
            a, b = np.searchsorted(keys, sets[i]), np.searchsorted(keys, sets[i], "right")
            held = np.arange((b - a).sum()) + np.repeat(a - np.r_[0, np.cumsum(b - a)[:-1]], b - a)
            overlap = np.bincount(owner[held], minlength=len(ids))
            near = 100 * overlap >= join.percent * (sizes + sizes[i] - overlap)
            for g in np.unique(group[near]):
                if g != group[i]:
                    links.append((ids[i], ids[np.flatnonzero(near & (group == g))[0]]))
                    group[group == g] = group[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return link


def similar_links(sets: DataFrame, join: Join) -> DataFrame:
    """Links ``a, b`` that connect all similar ``sets`` (``id, n, groups, parts``)."""
    members = sets.select("id", F.explode("groups").alias("g"))
    counted = members.groupBy("g").agg(F.min("id").alias("first"), F.count("*").alias("m")).where("m > 1")
    members = stored(members.join(counted, "g").where("id <> first"), "members")
    whole = sets.select("id", "n", "parts")
    firsts = whole.select(F.col("id").alias("first"), F.col("n").alias("first_n"), F.col("parts").alias("first_parts"))
    pairs = members.select("first", "id").distinct().join(whole, "id").join(firsts, "first")
    partial = [F.size(F.array_intersect(F.col("parts")[f], F.col("first_parts")[f])) for f in range(OVERLAP_FRAGMENTS)]
    near = join.similar(sum(partial[1:], partial[0]), F.col("n"), F.col("first_n"))
    compared = stored(pairs.select("first", "id", near.alias("near")), "compared")

    placed = members.join(compared, ["first", "id"])
    sized = placed.groupBy("g").agg(F.count("*").alias("m"), F.count_if(~F.col("near")).alias("m_open")).where("m > 1 and m_open > 0")
    blocks = [F.ceil(F.col(m) / BLOCK_SETS).alias(name) for m, name in (("m", "blocks"), ("m_open", "open_blocks"))]
    placed = placed.select("g", "id", (~F.col("near")).alias("open")).join(sized.select("g", *blocks), "g")
    spread = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1))
    in_block = lambda count: F.pmod(F.xxhash64("id"), count)
    others = placed.select("g", "id", F.lit(False).alias("open"), in_block("blocks").alias("s"), spread(F.col("open_blocks")).alias("t"))
    opened = placed.where("open").select("g", "id", "open", spread(F.col("blocks")).alias("s"), in_block("open_blocks").alias("t"))
    blocks = others.unionByName(opened).join(sets.select("id", "n", "parts"), "id")
    rest = blocks.groupBy("g", "s", "t").applyInPandas(_links_in_block(join), "a bigint, b bigint")
    return compared.where("near").select(F.col("id").alias("a"), F.col("first").alias("b")).union(rest)


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """``documents`` with ``n_shingles`` and ``component_id``, without ``text``.

    A document's set holds its distinct runs of ``n`` words (A-Z lower-cased); a
    shorter text is one run. Two documents link when their sets share at least
    ``percent`` of their union; ``component_id`` is the smallest ``doc_id`` that
    links reach.

    Null and wordless texts have no set and link with nothing. A null id counts
    as the greatest. Rows with equal ids share a component; if their texts differ,
    the first is compared. Input columns named like those returned are replaced.
    An empty table gives none.
    """
    join = Join(n, percent)
    number = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID))
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n_shingles", "component_id")]
    # Packed into one column, input columns of any name stay apart from those made here.
    texts, buckets = in_chunks(documents.select("doc_id", "text", F.struct(*kept).alias("row")), id=number, text=F.col("text").cast("binary"))
    answers = None
    for fragment in range(len(FRAGMENTS)):
        short = _short(fragment)
        answers = meet(ask(texts, join.count_shared(fragment, buckets), buckets, answers, short), short=short)
    answers = meet(ask(texts, join.count_holders, buckets, answers), add_high=True)
    made = "n_shingles bigint, twin bigint, groups array<bigint>, parts array<array<bigint>>"
    found = stored(conclude(texts, answers, join.finish, made), "sets")
    sets = found.where("groups is not null").select(F.col("twin").alias("id"), F.col("n_shingles").alias("n"), "groups", "parts")
    components = connected_components(similar_links(sets, join))
    joined = found.join(components, F.col("twin") == F.col("node"), "left")
    return joined.select("row.*", "n_shingles", F.coalesce("component", "twin").alias("component_id"))
