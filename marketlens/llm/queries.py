"""The corpus operators applied to stored tables: ``query(spark, base_dir)``.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (alignment, exact_dedup, fingerprints, hard_negatives, licenses, packing, pieces, quality, secrets, simhash,
               toxicity, url_filter, warc)
from .text import read


#: Which sites and languages are taken: host, path and verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack_documents(read(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of three-word shingles differ in at most 2 bits."""
    return simhash.near_duplicates(read(spark, base_dir, "documents"))


def web_archive_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages, written as web archives and read back, as a capture index in global order."""
    return warc.archive_pages(read(spark, base_dir, "pages"))


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.find_licenses(read(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's quality, learnt from the labelled ones."""
    return quality.score_quality(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_groups(read(spark, base_dir, "documents"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as piece ids, and whether decoding gives its text back."""
    return pieces.encode_documents(read(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, with their likeness."""
    return fingerprints.edit_fingerprints(read(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from the labelled ones."""
    return toxicity.score_toxicity(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """The credentials in each document."""
    return secrets.find_secrets(read(spark, base_dir, "documents"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages are allowed, by the URL rules or else by the words in their host's name."""
    pages = read(spark, base_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(pages, rules, url_filter.hosts_with_words(pages))


def hard_negative_triplets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positives and hard negatives for every hundredth vector. Every seventh vector first gets the next label of ten."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, base_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine_hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return alignment.align_tokenizers(read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                      tokenizer_file("piece_bpe_32k.model"))
