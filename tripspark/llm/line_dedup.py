"""Drop lines that many documents share, with levelled runs of line hashes.

Documents are taken in batch by batch. What is known about earlier batches lies in runs: stored
tables of line hashes, sorted, no hash in two of them. Each new batch is merge-joined with the runs.
Hashes that no run has become a run of their own; the others are only noted as repeats, which
are few next to all lines. When a level holds ``RUNS_PER_LEVEL`` runs, they are merged into one run
of the next level, so the number of runs grows with the logarithm of the number of batches. A later
delivery of documents can be added to the same runs without reading the earlier texts again.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from tripspark.llm.tables import settle

MIN_CHARS, MIN_DOCS = 40, 5
"""A line counts from so many characters on, and is common from so many documents on."""
BATCHES, RUNS_PER_LEVEL = 6, 3
BROADCAST_LINES = 10_000
SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def line_hashes(text: str | None) -> list[bytes | None]:
    """For each line of a text, the 128-bit hash of its trimmed lower-case form; None for short lines."""
    out: list[bytes | None] = []
    for line in (text or "").encode("utf-8", "replace").split(b"\n"):
        key = line.strip(SPACE).lower()  # on bytes, this changes A-Z only
        long = len(key) >= MIN_CHARS and (key.isascii() or len(key.decode("utf-8")) >= MIN_CHARS)
        out.append(xxhash.xxh3_128_digest(key) if long else None)
    return out


@F.pandas_udf(ArrayType(BinaryType()))
def _distinct_lines(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: list({h for h in line_hashes(text) if h}))


@F.pandas_udf(StructType().add("n_lines", LongType()).add("n_dropped", LongType()).add("text", StringType()))
def _without(texts: pd.Series, unwanted: pd.Series) -> pd.DataFrame:
    rows = []
    for text, drop in zip(texts, unwanted):
        lines, drop = (text or "").split("\n"), set() if drop is None else set(drop)
        kept = [line for line, h in zip(lines, line_hashes(text)) if h not in drop] if drop else lines
        rows.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "text"])


class LineRuns:
    """Line hashes seen so far, in levels of stored runs, and the later batches that repeat them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[list[DataFrame]] = [[]]
        self.repeats: list[DataFrame] = []

    def _known(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        out = runs[0] if runs else None
        for run in runs[1:]:
            out = out.union(run)
        return out

    def add(self, lines: DataFrame) -> None:
        """Take in a batch: a row (doc_id, line) for each distinct long line of each document."""
        own = lines.groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keep_id"))
        known = self._known()
        if known is None:
            own = own.withColumn("seen", F.lit(False))
        else:
            marks = known.select("line", F.lit(True).alias("seen")).hint("merge")
            own = own.join(marks, "line", "left").withColumn("seen", F.coalesce("seen", F.lit(False)))
        taken = settle(own.sortWithinPartitions("seen", "line"), "line-batch")
        self.levels[0].append(taken.filter("not seen").drop("seen"))
        self.repeats.append(taken.filter("seen").drop("seen"))
        self._compact()

    def _compact(self) -> None:
        for i, level in enumerate(self.levels):
            if len(level) < RUNS_PER_LEVEL:
                return
            merged = level[0]
            for run in level[1:]:
                merged = merged.union(run)
            if i + 1 == len(self.levels):
                self.levels.append([])
            self.levels[i + 1].append(settle(merged.repartition("line").sortWithinPartitions("line"), "line-run"))
            self.levels[i] = []

    def common(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """line, docs and keep_id (the largest doc_id that holds it) of lines in ``min_docs`` documents or more."""
        more = self.repeats[0]
        for batch in self.repeats[1:]:
            more = more.union(batch)
        more = more.groupBy("line").agg(F.sum("docs").alias("more"), F.max("keep_id").alias("later"))
        return (self._known().join(more, "line", "left")
                .select("line", (F.col("docs") + F.coalesce("more", F.lit(0))).alias("docs"),
                        F.greatest("keep_id", "later").alias("keep_id"))  # skips nulls
                .filter(F.col("docs") >= min_docs))


def _unwanted(lines: DataFrame, common: DataFrame) -> DataFrame:
    """The rows of ``lines`` that go: common lines outside the document that keeps them.

    At most ``BROADCAST_LINES`` lines can each make up more than one in ``BROADCAST_LINES`` of all
    rows. These are broadcast; no task of the join for the others then gets much of one line.
    """
    often = F.col("docs") > lines.count() / BROADCAST_LINES
    frequent = F.broadcast(common.filter(often))
    rare = lines.join(frequent.select("line"), "line", "left_anti").join(common.filter(~often), "line")
    return lines.join(frequent, "line").unionByName(rare).filter(~F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_common_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that ``MIN_DOCS`` documents share, plus n_lines (before) and n_dropped.

    Lines are compared without white space at their ends and in lower case (A-Z). The document with
    the largest ``doc_id`` keeps its copies. A null text reads as one empty line. Each row counts as
    a document; rows that share the largest id all keep the line. A null id is smaller than any
    other, and where no holder of a line has an id, all keep it. Columns named n_lines or n_dropped are replaced.
    """
    text_key = F.xxhash64("text")
    seen = docs.select("doc_id", text_key.alias("text_key"), (F.expr("spark_partition_id()") % BATCHES).alias("batch"),
                       F.explode(_distinct_lines("text")).alias("line"))
    lines = settle(seen, "document-lines")
    runs = LineRuns(docs.sparkSession)
    for batch in range(BATCHES):
        runs.add(lines.filter(F.col("batch") == batch))
    common = settle(runs.common(), "common-lines")
    drops = (_unwanted(lines.drop("batch"), common).groupBy("doc_id", "text_key")
             .agg(F.collect_set("line").alias("unwanted")))
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), text_key.alias("key"))
    cut = (row.join(drops, row["id"].eqNullSafe(drops["doc_id"]) & (row["key"] == drops["text_key"]), "left")
           .select("row", _without("row.text", "unwanted").alias("cut")))
    kept = [F.col("cut.text") if c == "text" else F.col("row")[c].alias(c)
            for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return cut.select(*kept, "cut.n_lines", "cut.n_dropped")
