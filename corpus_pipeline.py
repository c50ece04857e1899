"""From raw documents to token ids for training, in stages that write what they keep.

Each stage is a function of the session, the documents that the one before kept,
and the dataset folder with the tables ``labels`` and ``benchmark``. All but the
last return the columns they were given, whatever other columns there are; an
empty table stays empty.

Rows with the same ``doc_id`` are one document and stay or go together. Rows
without one are told apart by their text and come after all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.llm import bpe, decontamination, jaccard, quality_lm, substring_dedup
from crawlrank.llm.queries import table, tokenizer_path
from crawlrank.llm.storage import stored


def _number() -> Column:
    """The id of a document, or one from the upper half of all numbers, made from its text."""
    of_text = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 61))
    return F.coalesce(F.col("doc_id").cast("bigint"), of_text)


def _without(docs: DataFrame, numbers: DataFrame) -> DataFrame:
    """``docs`` without those of the given ``doc_id`` numbers.

    The numbers are stored first, so Spark knows their size when it plans the join.
    """
    dropped = stored(numbers.select(F.col("doc_id").alias("number")).distinct(), "dropped")
    packed = docs.select(_number().alias("number"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return packed.join(dropped, "number", "left_anti").select("row.*")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops null and empty documents and those whose perplexity under trusted text is too high."""
    packed = docs.select("doc_id", "text", "lang", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return quality_lm.judge_quality(packed, table(spark, sf_dir, "labels")).where("kept").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Null and empty texts resemble nothing and stay.
    """
    found = jaccard.near_duplicates(docs.select(_number().alias("doc_id"), "text"))
    return _without(docs, found.where("component_id <> doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 13 words or more that an earlier document holds; ``n_chars`` follows the text.

    Null texts become empty. Repeated rows keep what they share with each other.
    """
    packed = docs.select(_number().alias("doc_id"), "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    cut = substring_dedup.remove_repeated_passages(packed)
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or a whole shorter item.

    Null and empty texts hold none and stay.
    """
    found = decontamination.find_contamination(docs.select(_number().alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``token_ids`` of each row instead of its text, none for null and empty texts; an input column of this name is replaced."""
    return bpe.encode_documents(docs, bpe.read_codec(tokenizer_path())).drop("text")


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
