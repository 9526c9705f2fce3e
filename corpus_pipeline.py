"""From raw documents to a training mix: five stages, each written before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripspark.llm import decontamination, exact_dedup, mixing, simhash, toxicity
from tripspark.llm.tables import settle
from tripspark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that score as toxic; the ``labels`` table teaches the score."""
    scored = toxicity.score_documents(docs, read_table(spark, sf_dir, "labels"))
    return scored.filter("predicted = 0").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold a passage of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix what is left by source weights: a row per block of the mix, with the ids of its documents."""
    return mixing.mixed_blocks(docs)


STAGES = [("toxicity", drop_toxic), ("exact duplicates", drop_exact_copies), ("near duplicates", drop_near_copies),
          ("benchmark decontamination", drop_benchmark_leaks), ("source mix", mix_sources)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the result is the mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
