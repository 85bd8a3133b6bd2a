"""The operators applied to whole tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.config import new_workspace
from silverline.llm import (
    decontaminate, divergence, fill_middle, licenses, mixing, quality, substrings, token_counts, url_filter)
from silverline.llm import near_duplicates as near_duplicates_
from silverline.llm import token_files as token_files_

#: Relative weights of the sources in name order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: The token id that ends each document.
END_ID = 2
#: Hosts and paths of the crawl that people decided on: whole domains, and language sections.
URL_RULES = (
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that people labelled as good."""
    return _read(spark, folder, "labels").where("quality = 1").select("doc_id")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality filter for every document."""
    docs = _read(spark, folder, "documents")
    model = quality.fit(docs, trusted_ids(spark, folder))
    return quality.assess(docs.select("doc_id", "text"), model).select("doc_id", "quality.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the words that repeat passages of benchmark items."""
    found = decontaminate.find_contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    mix = mixing.mix_sources(_read(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def tokenizer_path() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = new_workspace(spark, "token-files")
    token_files_.write_token_files(_read(spark, folder, "documents"), path, tokenizer_path(), end_id=END_ID)
    return token_files_.checksums(token_files_.read_token_files(spark, path))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    found = near_duplicates_.find_near_duplicates(_read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without its repeated 400-byte strings."""
    return substrings.remove_repeated(_read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, with matched coverage and span."""
    return licenses.find_licenses(_read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document before and after personal data is masked."""
    docs = token_counts.propose_masks(_read(spark, folder, "documents").select("doc_id", "text"))
    trees = token_counts.count_trees(docs, tokenizer_path())
    return token_counts.count_after_edits(trees, tokenizer_path()).withColumnRenamed("id", "doc_id")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each source."""
    return divergence.audit_sources(_read(spark, folder, "documents"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of every document rearranged for infilling, with a check that it can be undone."""
    docs = fill_middle.fill_in_middle(_read(spark, folder, "documents"))
    return docs.select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every page is allowed, by rule or by its words."""
    return url_filter.judge_urls(_read(spark, folder, "pages"), URL_RULES).withColumnRenamed("id", "page_id")
