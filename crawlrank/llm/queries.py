"""The corpus operators applied to the tables of a dataset folder.

Each function takes ``(spark, base)`` and covers whole tables: ``documents``
(``doc_id, text, lang, source``), ``labels`` (``doc_id, quality, toxic``),
``benchmark`` (``item_id, text``), ``pages`` (``page_id, url``) and ``embeddings``
(``vec_id, embedding, label``).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrank.llm import (
    bpe,
    collocations,
    decontamination,
    jaccard,
    quality_lm,
    quality_rules,
    secrets,
    substring_dedup,
    suffix_dedup,
    toxicity,
    urls,
    vector_codes,
)
from crawlrank.llm.storage import stored


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of the dataset folder."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_path() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Per document, its words inside passages of ten words that benchmark items hold."""
    documents = table(spark, base, "documents").select("doc_id", "text")
    return decontamination.contamination_digests(
        decontamination.find_contamination(documents, table(spark, base, "benchmark"))
    )


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = table(spark, base, "documents").select("doc_id", "text")
    model = toxicity.fit_labelled(documents, table(spark, base, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one holds."""
    documents = table(spark, base, "documents").select("doc_id", "text")
    return substring_dedup.passage_digests(substring_dedup.remove_repeated_passages(documents))


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur anywhere else."""
    documents = table(spark, base, "documents").select("doc_id", "text")
    return suffix_dedup.string_digests(suffix_dedup.remove_repeated_strings(documents))


def token_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    codec = bpe.read_codec(tokenizer_path())
    encoded = bpe.encode_documents(table(spark, base, "documents").select("doc_id", "text"), codec)
    return bpe.token_digests(bpe.decode_documents(encoded.select("doc_id", "token_ids"), codec))


def perplexity_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, its limit, and whether it is kept."""
    documents = table(spark, base, "documents").select("doc_id", "lang", "text")
    return quality_lm.judge_quality(documents, table(spark, base, "labels")).drop("text")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return jaccard.near_duplicates(table(spark, base, "documents").select("doc_id", "text"))


def quality_rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Length, symbol, stop-word and line counts of each document, and whether they pass the limits."""
    judged = quality_rules.judge_texts(table(spark, base, "documents"))
    return judged.drop("n_lines")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each crawled page's url is allowed, by rule or by its host's reputation.

    A page counts as bad when the document of the same id is labelled toxic or
    of low quality.
    """
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    outcomes = table(spark, base, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return urls.filter_urls(table(spark, base, "pages").select("page_id", "url"), outcomes)


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document, with how many of them are live or copied from somewhere.

    A document's source owns it, and each document is a repository of its own.
    """
    return secrets.secret_digests(secrets.scan_secrets(table(spark, base, "documents").select("doc_id", "source", "text")))


def compressed_vectors(spark: SparkSession, base: str) -> DataFrame:
    """A short code for each embedding, its error, that of all vectors with its label, and a digest of the codebooks."""
    vectors = table(spark, base, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    codebooks = vector_codes.fit_codebooks(vectors.withColumnRenamed("vec_id", "id"))
    coded = vector_codes.with_group_error(stored(vector_codes.encode_vectors(vectors, codebooks), "vector-codes"), "label")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def top_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.mine_collocations(table(spark, base, "documents").select("lang", "text"))
