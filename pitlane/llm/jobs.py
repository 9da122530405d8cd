"""Corpus jobs: each reads the tables it needs from ``data_dir`` and returns one row per document, page or finding."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm import (alignment, decontamination, html_blocks, language, minhash, mixing, passages, quality, secrets,
                         simhash, suffixes, toxicity)
from pitlane.llm.text import table


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, with the failure rate of its source."""
    return quality.apply_quality_rules(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix weighted by source takes from every document."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc.doc_id", "doc.source", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them; the rest is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify_language(docs, language.learn_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels; the rest is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.learn_toxicity(docs, table(spark, data_dir, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, copied or reworded: one row per document and item."""
    return decontamination.find_benchmark_passages(table(spark, data_dir, "documents"),
                                                   table(spark, data_dir, "benchmark"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate secret of every document, with the probability that it is one and the verdict."""
    return secrets.scan_secrets(table(spark, data_dir, "documents"))


def earlier_copies_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that documents with smaller ids have too."""
    return suffixes.remove_earlier_copies(table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that stand anywhere else too."""
    return passages.remove_repeated_passages(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_blocks.extract_main_text(table(spark, data_dir, "pages"))


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token groups and links between a byte-level and a piece tokenizer for every document.

    ``tokenizer_dir`` holds both tokenizers' files and defaults to the environment variable TOKENIZER_DIR.
    """
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    found = alignment.align_tokenizers(
        table(spark, data_dir, "documents"), (folder / "byte_bpe_50k.json").read_bytes(),
        (folder / "piece_bpe_32k.model").read_bytes(), lambda groups: groups and hashlib.sha256(groups.encode()).hexdigest())
    return found.withColumnRenamed("groups", "groups_sha256")


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by the share of word shingles that two documents have in common."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"))
