"""Rule-based text quality: counts of a text and a table of limits on their ratios.

The table is compiled into one projection of Spark's own functions. Words are
maximal runs of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]"

#: Languages with stop words below, and these frequent function words.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "a an and are as at be by for from has have in is it of on or that the this to was were which with "
    "auch auf aus bei das dem den der des die ein eine er es ist mit nicht sich sie und von zu "
    "au aux avec ce dans de du elle en est et il la le les ne par pas plus pour que qui se sur un une "
    "al como con del el las lo los más no para pero por su sus una y"
).split()

#: A ratio of two counts and the least and greatest value that a kept text may have.
LIMITS = (
    # counted, per, least, greatest
    ("n_words", None, 50, None),
    ("n_repeat_words", "n_words", None, 0.5),
    ("word_chars", "n_words", 2.0, 20.0),
    ("n_symbols", "n_words", None, 0.1),
    ("n_stop_words", "n_words", 0.02, None),
    ("n_dup_lines", "n_lines", None, 0.5),
)

#: The first rows of LIMITS, which are reported on their own.
N_BASE = 2


def split_words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACES}+"), "")


def repeated_words(words: Column, n: int = 3) -> Column:
    """How many words lie in a run of ``n`` words that occurs twice or more in the text.

    Runs are compared by 64-bit hashes. Only texts with a repeated run sort
    their runs with positions; the others are done after one sort of hashes.
    """

    def count(ws: Column) -> Column:
        runs = F.transform(
            F.slice(ws, 1, F.greatest(F.size(ws) - (n - 1), F.lit(0))),
            lambda w, i: F.xxhash64(w, *(F.get(ws, i + k) for k in range(1, n))),
        )
        return _bind(runs, lambda hs: _bind(F.sort_array(hs), lambda s: F.when(_has_equal(s), _covered(hs, n)).otherwise(0)))

    return _bind(words, count)


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _has_equal(ordered: Column) -> Column:
    return F.size(F.array_distinct(ordered)) < F.size(ordered)


def _covered(hashes: Column, n: int) -> Column:
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = _bind(
        placed,
        lambda p: F.filter(
            p, lambda x, k: (x["h"] == F.get(p, k + 1)["h"]) | ((k > 0) & (x["h"] == F.get(p, F.greatest(k - 1, F.lit(0)))["h"]))
        ),
    )
    return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.sequence(x["i"], x["i"] + (n - 1))))))


def _within(counted: str, per: str | None, least: float | None, greatest: float | None) -> Column:
    value, scale = F.col(counted), F.col(per) if per else F.lit(1)
    checks = [value >= least * scale] if least is not None else []
    checks += [value <= greatest * scale] if greatest is not None else []
    return reduce(and_, checks, F.lit(True))


def judge_texts(documents: DataFrame, limits=LIMITS) -> DataFrame:
    """``doc_id`` with the counts of each text, ``base_failed`` and ``kept``.

    ``n_symbols`` counts the characters ``#*$%&|<>``; ``n_dup_lines`` the lines
    with a word that equal an earlier line; ``n_repeat_words`` the words in
    repeated runs of three. Null and empty texts have no words and are not
    kept. Limits on stop words hold for texts in ``STOP_WORD_LANGUAGES`` by their
    ``lang``, if there is such a column. Repeated rows stay; other columns are ignored.
    """
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None)
    has_stop_words = F.coalesce(lang.cast("string").isin(*STOP_WORD_LANGUAGES), F.lit(False))
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = documents.select("doc_id", has_stop_words.alias("has_stop_words"), text.alias("text"), split_words(text).alias("words"), lines.alias("lines"))
    counts = parts.select(
        "doc_id",
        "has_stop_words",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("bigint").alias("n_stop_words"),
    )
    passed = [_within(*limit) | ~F.col("has_stop_words") if limit[0] == "n_stop_words" else _within(*limit) for limit in limits]
    base, rest = passed[:N_BASE], passed[N_BASE:]
    judged = counts.withColumn("base_failed", ~reduce(and_, base, F.lit(True)))
    return judged.withColumn("kept", reduce(and_, rest, ~F.col("base_failed"))).drop("has_stop_words")
