"""The corpus operators over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm import (captures, context_tree, decontamination, exact_dedup, line_dedup, mixing, repeated_passages,
                           secret_scan, simhash, source_audit, token_alignment, toxicity)
from tripspark.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a byte model learned from the others."""
    return context_tree.score_documents(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one stays."""
    return exact_dedup.duplicate_report(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages to WARC archives, then read every capture back through the index."""
    pages = read_table(spark, data_dir, "pages")
    return captures.look_up(captures.write_archive(pages), pages)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, disguised words included."""
    scored = toxicity.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    docs = read_table(spark, data_dir, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train(docs))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.words_taken(read_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document lie in passages that occur elsewhere, and what is left."""
    return repeated_passages.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and which terms set each of them off."""
    return source_audit.source_divergence(read_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer agree on each document.

    Their files lie in ``tokenizer_dir``, or else in the folder that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokenizers(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                            os.path.join(folder, "piece_bpe_32k.model"))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document many others share, and what is left without them."""
    cut = line_dedup.drop_common_lines(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
