"""Phrases whose words occur together far more often than by chance.

Texts are parsed into chunks that end where the words themselves say so. Passages
that texts share are therefore cut alike, and one dictionary of distinct chunks
with their frequencies stands for the whole corpus. Phrases are counted inside
distinct chunks and weighted by these frequencies. A chunk also shows the words
that follow it, as far as a phrase can reach; each phrase counts in the chunk
that holds its first word, and so once.

Word pairs are counted first. A phrase cannot be more frequent than its rarest
pair, so longer phrases are only looked at where all their pairs may be frequent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlrank.llm import rolling
from crawlrank.llm.storage import stored

#: Phrases have up to this many words.
LONGEST = 5

#: One word in so many ends a chunk, and a chunk without such a word ends after so many.
MEAN_CHUNK, LONGEST_CHUNK = 24, 256

#: Bits of the filter of frequent pairs that each task holds, whatever the size of the corpus.
FILTER_BITS = 26

#: Phrases never cross these characters; words are separated by spaces and tabs.
BREAKS = b".,;:!?\n\x0b\x0c\r"

#: Bytes as they are compared: A-Z in lower case, breaks as a line feed, tabs as a space.
ALIKE = np.arange(256, dtype=np.uint8)
ALIKE[ord("A") : ord("Z") + 1] += 32
ALIKE[list(BREAKS)] = ord("\n")
ALIKE[ord("\t")] = ord(" ")


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings ``data[start:end]``."""
    lengths = ends - starts
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int64)
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[places]))]
    return pa.LargeStringArray.from_buffers(len(lengths), buffers[1], buffers[2]).cast(pa.string())


def _word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each word ends, in the order of ``rolling.words``."""
    space = rolling.SPACES[data]
    last = ~space
    last[:-1] &= space[1:]
    tails = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    last[tails] = ~space[tails]
    return np.flatnonzero(last) + 1


def _chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Row, words and number of own words of each chunk of the texts."""
    data = ALIKE[data]
    hashes, starts, rows = rolling.words(data, offsets)
    n = len(hashes)
    if not n:
        return rows, pa.array([], pa.string()), rows
    ends = _word_ends(data, offsets)
    # The words alone, one space after each.
    lengths = ends - starts + 1
    at = np.r_[0, np.cumsum(lengths)]
    source = np.arange(at[-1]) + np.repeat(starts - at[:-1], lengths)
    plain = data[np.minimum(source, len(data) - 1)]
    plain[at[1:] - 1] = ord(" ")
    breaks = np.r_[0, np.cumsum(data == ord("\n"))][starts]
    begins = np.r_[True, (rows[1:] != rows[:-1]) | (breaks[1:] != breaks[:-1])]
    piece_ends = np.r_[np.flatnonzero(begins)[1:], n]
    piece = np.cumsum(begins) - 1
    cut = begins | np.r_[False, hashes[:-1] % np.uint64(MEAN_CHUNK) == 0]
    since = np.arange(n) - np.maximum.accumulate(np.where(cut, np.arange(n), 0))
    first = np.flatnonzero(cut | (since % LONGEST_CHUNK == 0))
    after = np.r_[first[1:], n]
    shown = np.minimum(after + LONGEST - 1, piece_ends[piece[first]])
    return rows[first], _slices(plain, at[first], at[shown] - 1), after - first


def chunk_dictionary(texts: DataFrame) -> DataFrame:
    """``lang, chunk, own, n``: distinct chunks of all ``texts`` (``lang, text``), and how often each occurs.

    ``own`` is how many of its words belong to a chunk; the others also begin the next.
    """

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = rolling.text_bytes(pa.chunked_array([batch["text"]]))
            for a, b in rolling.blocks(offsets):
                rows, chunks, own = _chunks(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                langs = batch["lang"].take(pa.array(rows + a))
                yield pa.record_batch([langs, chunks, pa.array(own.astype(np.int32))], ["lang", "chunk", "own"])

    parsed = texts.select("lang", "text").mapInArrow(parse, "lang string, chunk string, own int")
    return parsed.groupBy("lang", "chunk", "own").agg(F.count("*").alias("n"))


class _Words:
    """The words of a batch of chunks, and for each how many of its chunk follow."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, offsets = rolling.text_bytes(pa.chunked_array([batch["chunk"]]))
        self.hashes, self.starts, self.rows = rolling.words(self.data, offsets)
        self.ends = _word_ends(self.data, offsets)
        bounds = np.searchsorted(self.rows, np.arange(batch.num_rows + 1))
        places = np.arange(len(self.rows))
        self.own = places - bounds[self.rows] < batch["own"].to_numpy()[self.rows]
        self.following = bounds[self.rows + 1] - 1 - places
        self.n = batch["n"].to_numpy()[self.rows]
        seed = batch["seed"].to_numpy().view(np.uint64)[self.rows]
        self.pairs = rolling.mixed((self.hashes * rolling.BASE + np.r_[self.hashes[1:], self.hashes[-1:]]) ^ seed)


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, a place of each, and its sum of ``n``."""
    distinct, first, group = np.unique(keys, return_index=True, return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, group, n)
    return distinct, first, sums


def _seeded(dictionary: DataFrame) -> DataFrame:
    return dictionary.select("lang", "chunk", "own", "n", F.xxhash64("lang").alias("seed"))


def frequent_pairs(dictionary: DataFrame, least: int) -> np.ndarray:
    """A bit for each group of word pairs, by the first bits of their hashes: whether one occurs ``least`` times.

    Its size is fixed. The more pairs are frequent, the fewer phrases it rules out;
    it never rules out a frequent one.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _Words(batch)
            chosen = words.own & (words.following > 0)
            pairs, _, n = _summed(words.pairs[chosen], words.n[chosen])
            yield pa.record_batch([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])

    pairs = _seeded(dictionary).mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    bit = F.shiftrightunsigned("pair", 64 - FILTER_BITS)
    words = pairs.where(F.col("n") >= least).groupBy(F.shiftright(bit, 5).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(pair, {64 - FILTER_BITS}) & 31 as int))")).alias("bits")
    )
    found = words.toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    bits[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).astype(np.uint32)
    return bits


def frequent_phrases(dictionary: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, words, f``: phrases of up to ``LONGEST`` words that occur ``least`` times or more."""
    shared = dictionary.sparkSession.sparkContext.broadcast(frequent_pairs(dictionary, least))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _Words(batch)
            langs = batch["lang"]
            bit = words.pairs >> np.uint64(64 - FILTER_BITS)
            joined = (words.following > 0) & (shared.value[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32) & 1 > 0)
            at = np.flatnonzero(words.own)
            keys = np.zeros(len(at), np.uint64)
            seed = batch["seed"].to_numpy().view(np.uint64)[words.rows]
            for length in range(1, LONGEST + 1):
                if length > 1:
                    going = (words.following[at] >= length - 1) & joined[np.minimum(at + length - 2, len(joined) - 1)]
                    at, keys = at[going], keys[going]
                keys = rolling.mixed(keys * rolling.BASE + (words.hashes[at + length - 1] ^ seed[at]))
                _, first, n = _summed(keys, words.n[at])
                found = at[first]
                phrases = _slices(words.data, words.starts[found], words.ends[found + length - 1])
                columns = [langs.take(pa.array(words.rows[found])), phrases, pa.array(np.full(len(found), length, np.int32)), pa.array(n)]
                yield pa.record_batch(columns, ["lang", "phrase", "words", "f"])

    counted = _seeded(dictionary).mapInArrow(count, "lang string, phrase string, words int, f bigint")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _best_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of each phrase of two words or more, by its lowest-scoring cut."""
    part = lambda start, length: F.array_join(F.slice(F.split("phrase", " "), start, length), " ")
    cuts = phrases.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    counts = lambda side, f: phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(f))
    scored = cuts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"]).join(totals, "lang")
    # Products may pass 64 bits; decimals of 38 digits hold them.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("best"))
    return best.select("lang", "phrase", *(f"best.{c}" for c in ("a", "l", "r", "n", "score")))


def _explained(phrases: DataFrame, percent: int) -> DataFrame:
    """``lang, phrase`` of those inside a longer phrase that makes up ``percent`` of their occurrences or more."""
    long = phrases.where("words > 2").withColumn("parts", F.split("phrase", " "))
    inner = long.select("lang", "parts", "words", "f", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length")).select(
        "lang", "parts", "length", "f", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("start")
    )
    inside = inner.select("lang", F.array_join(F.slice("parts", F.col("start"), F.col("length")), " ").alias("phrase"), F.lit(None).cast("bigint").alias("f"), F.col("f").alias("longer"))
    both = phrases.select("lang", "phrase", "f", F.lit(None).cast("bigint").alias("longer")).union(inside)
    most = both.groupBy("lang", "phrase").agg(F.max("f").alias("f"), F.max("longer").alias("longer"))
    return most.where(100 * F.col("longer") >= percent * F.col("f")).select("lang", "phrase")


def mine_collocations(documents: DataFrame, least: int = 100, top: int = 2000, percent: int = 100) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of two to five words of each language.

    A phrase occurs ``a`` times, at least ``least``; cut into two parts, these occur
    ``l`` and ``r`` times among ``n`` words. ``score`` is a thousand times the ratio
    of its count to the one expected by chance, rounded down, for the cut where it
    is lowest. Phrases that occur mostly (``percent``) inside a longer one are left
    out. ``documents`` has ``lang, text``: null languages are ``und``, null and
    empty texts have no words, repeated rows all count, and other columns are ignored.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    dictionary = stored(chunk_dictionary(texts), "chunks")
    phrases = stored(frequent_phrases(dictionary, least), "phrases")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n"))
    scored = _best_cuts(phrases, totals).join(_explained(phrases, percent), ["lang", "phrase"], "left_anti")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # A language may hold most phrases, so its best are first found in many parts.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    parts = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
