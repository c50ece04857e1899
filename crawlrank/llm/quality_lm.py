"""Text quality by perplexity under a Kneser-Ney language model of trusted text.

The model is an interpolated modified Kneser-Ney model of strings of five bytes. Its
counts grow with the text. They are joined, sharded by context and by ending,
into the probability of each distinct string that any document holds; texts
themselves never meet these joins. A text is then scored where it lies, by looking
up its strings, one block of bounded size at a time.

A text is rejected when its perplexity exceeds a limit of its language, set from
quantiles of trusted texts in that language. A quarter of the trusted texts sets
these limits and is left out of the model, which knows its own texts too well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlrank.llm import rolling
from crawlrank.llm.storage import stored

#: Bytes in a counted string. The first bytes of a text follow as many line feeds.
ORDER = 5

#: Strings that a task and the driver hold at once, with their probabilities: about 24 MB.
BLOCK = 1 << 21

#: One trusted text in so many sets the limits instead of training the model.
HELD_OUT = 4

#: Bytes of text whose strings are counted at once.
COUNTED = 1 << 22


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte of the texts, the number of the string of ``ORDER`` bytes that it ends."""
    lead = ORDER - 1
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.arange(len(data)) + lead * (row + 1)
    padded = np.full(len(data) + lead * (len(offsets) - 1), ord("\n"), np.uint8)
    padded[at] = data
    grams = np.zeros(len(data), np.int64)
    for back in range(lead, -1, -1):
        grams = (grams << 8) | padded[at - back]
    return grams


def gram_counts(texts: DataFrame) -> DataFrame:
    """``gram, n``: every string of all ``texts`` (``text, trusted``), and how often it occurs in trusted ones."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = rolling.text_bytes(pa.chunked_array([batch["text"]]))
            trusted = batch["trusted"].to_numpy(zero_copy_only=False).astype(np.int64)
            for a, b in rolling.blocks(offsets, COUNTED):
                found = offsets[a : b + 1] - offsets[a]
                weight = np.repeat(trusted[a:b], np.diff(found))
                grams, group = np.unique(_grams(data[offsets[a] : offsets[b]], found), return_inverse=True)
                n = np.bincount(group, weight, len(grams)).astype(np.int64)
                yield pa.record_batch([pa.array(grams), pa.array(n)], ["gram", "n"])

    return texts.select("text", "trusted").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def _discount(counts: DataFrame) -> Column:
    """What is taken off a count of one, two, and three or more."""
    r = counts.agg(*(F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4))).first()
    n1, n2, n3, n4 = (max(x, 1) for x in r)
    y = n1 / (n1 + 2 * n2)
    d = [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.05) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])


def gram_probabilities(counts: DataFrame) -> DataFrame:
    """``gram, p`` of every row of ``counts`` (``gram, n``), seen in trusted text or not: how likely its last byte follows the others."""
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        ending = F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))
        # A shorter string counts once for each byte that it follows.
        levels.append(stored(levels[-1].groupBy(ending.alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")), "grams"))
    single = levels.pop()
    total = max(single.agg(F.sum("n")).first()[0] or 0, 1)
    lower = single.select("gram", (0.99 * F.col("n") / total + 0.01 / 256).alias("p"))
    for order, level in zip(range(2, ORDER + 1), reversed(levels)):
        level = level.select("gram", "n", _discount(level).alias("off"), F.shiftright("gram", 8).alias("context"), F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1)).alias("ending"))
        context = level.groupBy("context").agg(F.sum("n").alias("total"), F.sum("off").alias("left"))
        joined = level.join(context, "context").join(lower.select(F.col("gram").alias("ending"), F.col("p").alias("shorter")), "ending")
        rest = F.when(F.col("total") > 0, F.col("left") / F.col("total")).otherwise(1.0) * F.col("shorter")
        own = F.when(F.col("total") > 0, (F.col("n") - F.col("off")) / F.col("total")).otherwise(0.0)
        lower = joined.select("gram", (own + rest).alias("p"))
    return lower


def text_key() -> Column:
    """Tells documents apart; equal rows have equal texts and share their score."""
    return F.xxhash64("doc_id", "text")


def _block_scores(texts: DataFrame, grams: np.ndarray, levels: np.ndarray) -> DataFrame:
    """``key, n_bytes, level``: log probabilities of each text, added up over the given ``grams``."""
    shared = texts.sparkSession.sparkContext.broadcast((grams, levels))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, levels = shared.value
        for batch in batches:
            data, offsets = rolling.text_bytes(pa.chunked_array([batch["text"]]))
            sums = np.zeros(batch.num_rows)
            for a, b in rolling.blocks(offsets):
                found = offsets[a : b + 1] - offsets[a]
                wanted, group = np.unique(_grams(data[offsets[a] : offsets[b]], found), return_inverse=True)
                at = np.minimum(np.searchsorted(grams, wanted), len(grams) - 1)
                known = np.where(grams[at] == wanted, levels[at], 0.0)[group]
                sums[a:b] = np.bincount(np.repeat(np.arange(b - a), np.diff(found)), known, b - a)
            yield pa.record_batch([batch["key"], pa.array(np.diff(offsets)), pa.array(sums)], ["key", "n_bytes", "level"])

    scored = texts.mapInArrow(score, "key bigint, n_bytes bigint, level double")
    found = stored(scored, "scores")
    shared.unpersist()
    return found


def score_perplexity(documents: DataFrame, probabilities: DataFrame) -> DataFrame:
    """``key, n_bytes, perplexity`` (per byte) of all ``documents`` (``doc_id, text``) with text.

    ``probabilities`` has every string of the texts. Blocks of it are taken in turn,
    so that memory is bounded; equal rows give one row.
    """
    texts = documents.where("text <> ''").select(text_key().alias("key"), F.col("text").cast("string"))
    table = stored(probabilities.select("gram", F.log("p").cast("float").alias("p")), "probabilities")
    n = table.count() // BLOCK + 1
    parts = []
    for i in range(n):
        block = table.where(F.pmod(F.xxhash64("gram"), F.lit(n)) == i).toArrow().sort_by("gram")
        if block.num_rows:
            parts.append(_block_scores(texts, block["gram"].to_numpy(), block["p"].to_numpy()).withColumn("block", F.lit(i)))
    if not parts:
        return texts.sparkSession.createDataFrame([], "key bigint, n_bytes bigint, perplexity double")
    once = reduce(DataFrame.union, parts).groupBy("key", "block").agg(*(F.first(c).alias(c) for c in ("n_bytes", "level")))
    return once.groupBy("key").agg(F.first("n_bytes").alias("n_bytes"), F.exp(-F.sum("level") / F.first("n_bytes")).alias("perplexity"))


def language_limits(scores: DataFrame, steady_bytes: int) -> DataFrame:
    """Per ``lang`` of ``scores`` (``lang, n_bytes, perplexity``), null included, the ``usual`` log perplexity and the ``limit`` above it.

    The limit lies twice as far from the median as the 99th percentile does, so
    that trusted text itself hardly ever crosses it.
    """
    usual = scores.groupBy("lang").agg(F.percentile_approx(F.log("perplexity"), 0.5, 10_000).alias("usual"))
    # One row per language; a language may hold most texts, so these are not dealt by it.
    usual = F.broadcast(usual.withColumnRenamed("lang", "_lang"))
    steady = scores.join(usual, F.col("lang").eqNullSafe(F.col("_lang"))).withColumn("level", _steady_level(steady_bytes))
    tail = steady.groupBy("lang").agg(F.first("usual").alias("usual"), F.percentile_approx("level", 0.99, 10_000).alias("tail"))
    return tail.select("lang", "usual", (2 * F.col("tail") - F.col("usual")).alias("limit"))


def _steady_level(steady_bytes: int) -> Column:
    """Log perplexity as if ``steady_bytes`` of usual text followed: short texts vary more."""
    n = F.col("n_bytes")
    return (n * F.log("perplexity") + steady_bytes * F.col("usual")) / (n + steady_bytes)


def judge_quality(documents: DataFrame, labels: DataFrame, steady_bytes: int = 200) -> DataFrame:
    """``documents`` with ``perplexity`` and its ``limit`` (both per byte), and ``kept``.

    Text is trusted when ``labels`` (``doc_id, quality``) gives it quality 1. The
    limit is what a text of this length and language may have; a null language is
    one of its own, and one without trusted text has the limit of all trusted text.
    Null and empty texts have no perplexity and are not kept. When no text is
    trusted there is no limit, and all others are kept. Rows and other columns
    stay, whatever their names; input columns of these names are replaced.
    """
    made = ("perplexity", "limit", "kept")
    rest = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c not in made))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id", held_out.alias("held_out")).distinct()
    # Text always moves to meet the trusted ids, which may be too many to send to every task.
    marked = documents.select("doc_id", F.col("text").cast("string")).join(trusted.hint("merge"), "doc_id", "left")
    counts = stored(gram_counts(marked.select("text", F.coalesce(~F.col("held_out"), F.lit(False)).alias("trusted"))), "gram-counts")
    scores = stored(score_perplexity(documents.select("doc_id", "text"), gram_probabilities(counts)), "perplexity")
    known = documents.select("doc_id", F.col("lang").cast("string"), text_key().alias("key")).join(trusted.where("held_out").hint("merge"), "doc_id")
    known = stored(known.join(scores.hint("merge"), "key").select("lang", "n_bytes", "perplexity"), "trusted-perplexity")
    # One row per language that has trusted text, and one for all: far below any broadcast limit.
    own, overall = (
        F.broadcast(stored(language_limits(k, steady_bytes), "limits").select(F.col("lang").alias("_lang"), F.struct("usual", "limit").alias(of)))
        for of, k in (("own", known), ("overall", known.withColumn("lang", F.lit(None).cast("string"))))
    )
    judged = documents.select(rest.alias("rest"), F.col("lang").cast("string").alias("lang"), text_key().alias("key")).join(scores.hint("merge"), "key", "left")
    judged = judged.join(own, F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang").join(overall.drop("_lang"), F.lit(True), "left")
    n, bound = F.col("n_bytes"), F.coalesce("own", "overall")
    limit = (bound["limit"] * (n + steady_bytes) - steady_bytes * bound["usual"]) / n
    within = F.coalesce(F.log("perplexity") <= limit, F.lit(True))
    return judged.select("rest.*", "perplexity", F.exp(limit).alias("limit"), (F.col("perplexity").isNotNull() & within).alias("kept"))
