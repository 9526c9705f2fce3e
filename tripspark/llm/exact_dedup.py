"""Exact duplicate documents, found by comparing recipes of content-defined chunks.

A text is cut where its own content says so: at the first sentence end or line break after
``MIN_CHUNK`` characters. Each chunk gets a short identifier, which is verified against the
chunk's SHA-256 over the whole corpus. A document is then its ordered list of identifiers, its
recipe, and two documents are equal when their recipes are. Texts are read once and never
shuffled; only recipes move. Everything is a built-in DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripspark.llm.tables import settle

MIN_CHUNK, MAX_CHUNK = 512, 4096
CHUNK = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?[.!?\n]|.{{1,{MAX_CHUNK}}}"
"""Consecutive matches cover a text without gaps."""


def chunk_recipes(docs: DataFrame, identifier: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """doc_id, text_sha256, recipe (chunk identifiers) and proofs (their SHA-256), in text order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    chunks = F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))
    return (docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), chunks.alias("chunks"))
            .select("doc_id", "text_sha256",
                    F.transform("chunks", lambda c: identifier(c).cast("long")).alias("recipe"),
                    F.transform("chunks", lambda c: F.unhex(F.sha2(c, 256))).alias("proofs")))


def _disputed_chunks(recipes: DataFrame) -> DataFrame:
    """Per recipe and text, the chunks whose identifier also stands for another chunk."""
    uses = recipes.select("recipe", "text_sha256", F.posexplode(F.arrays_zip("recipe", "proofs")).alias("pos", "chunk"))
    uses = uses.select("recipe", "text_sha256", "pos", F.col("chunk.recipe").alias("id"),
                       F.col("chunk.proofs").alias("proof"))
    shared = (uses.groupBy("id").agg(F.min("proof").alias("low"), F.max("proof").alias("high"))
              .filter("low <> high").select("id"))
    return (uses.join(shared, "id").groupBy("recipe", "text_sha256")
            .agg(F.sort_array(F.collect_set(F.struct("pos", "proof"))).alias("disputed")))


def duplicate_report(docs: DataFrame, identifier: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest ``doc_id`` stays. A null text equals an empty one; a
    null id is smaller than any other; of rows that repeat both id and text, one stays.
    """
    recipes = settle(chunk_recipes(docs, identifier), "chunk-recipes")
    # identifiers that stand for two chunks are rare, so this join hardly ever adds anything
    recipes = (recipes.drop("proofs").join(_disputed_chunks(recipes), ["recipe", "text_sha256"], "left")
               .withColumn("disputed", F.coalesce("disputed", F.array().cast("array<struct<pos:int,proof:binary>>"))))
    same = ["recipe", "disputed"]
    groups = recipes.groupBy(*same).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    repeat = F.row_number().over(Window.partitionBy("doc_id", "text_sha256").orderBy(F.lit(1)))
    return (recipes.join(groups, same)
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (repeat == 1)).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept."""
    stays = (duplicate_report(docs).filter("kept")
             .select(F.struct("doc_id").alias("_stays_id"), F.col("text_sha256").alias("_stays_text")))
    marked = docs.withColumns({"_row_id": F.struct("doc_id"),
                               "_row_text": F.sha2(F.coalesce("text", F.lit("")), 256)})
    return (marked.join(stays, (F.col("_row_id") == F.col("_stays_id")) & (F.col("_row_text") == F.col("_stays_text")),
                        "left_semi")
            .dropDuplicates(["_row_id", "_row_text"]).select(*docs.columns))
