"""Mixing sources to target weights with blocks of fixed length.

The words of each source form one stream, cut into blocks of equal length. Output shards draw how
many blocks they take of each source from a multinomial distribution; a source's draws are
numbered across all shards, and a pseudorandom permutation of its block numbers turns them into
blocks. A pass over a source ends before the next begins, so blocks repeat as evenly as possible.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripspark.llm.tables import WORD, settle

BLOCK_WORDS, SHARD_BLOCKS, SEED = 128, 4096, 7
WEIGHTS, MAX_REPEATS = (5.0, 2.0, 1.0), 3
RUNS = 1024
"""Each source's documents are numbered in this many runs, so none is ordered in one task."""


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> dict[str | None, float]:
    """Words to take of each source; together as many as there are.

    Sources in code point order, null last, take the ``weights`` in turn. None gives more than
    ``max_repeats`` times its size; what that leaves over is shared by weight among the rest.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, free = {}, float(sum(sizes.values())), set(order)
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > max_repeats * sizes[s]}
        targets |= {s: float(max_repeats * sizes[s]) for s in full} or {s: weight[s] * share for s in free}
        left -= sum(targets[s] for s in full)
        free = free - full if full else set()
    return targets


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 applied to ``index``: a Feistel network that walks
    on until it lands below ``n``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        out[todo] = left << half | right
        todo = out >= n
    return out.astype(np.int64)


@dataclass(frozen=True)
class Mix:
    """A plan: where each document lies in its source's stream, and which blocks are used."""

    docs: DataFrame  # row, doc_id, source, size, source_no, start
    slots: DataFrame  # shard, slot, source_no, block
    sources: DataFrame  # source_no, source_size, target
    texts: DataFrame  # row, and text if it was kept


def plan_mix(docs: DataFrame, seed: int = SEED, block_words: int = BLOCK_WORDS, keep_text: bool = False) -> Mix:
    """Plan the mix of ``docs`` (doc_id, source, text). The same rows and seed give the same plan.

    Only one row per source reaches the driver. Documents without words take no place.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    rows = settle(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size"),
                              F.xxhash64("doc_id", "text", F.lit(seed)).alias("order"), *["text"] * keep_text),
                  "document-sizes")
    texts = rows.select("row", *["text"] * keep_text)
    sizes = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = source_targets(sizes)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    blocks = np.array([-(-sizes[s] // block_words) for s in order], np.int64)
    quota = np.array([round(b * targets[s] / sizes[s]) if sizes[s] else 0 for s, b in zip(order, blocks)], np.int64)
    sources = spark.createDataFrame([(i, s, sizes[s], targets[s]) for i, s in enumerate(order)],
                                    "source_no int, source string, source_size long, target double")

    # running totals in two steps: within each run, then over the runs of a source
    rows = (rows.join(F.broadcast(sources.select("source_no", F.col("source").alias("_name"))),  # a row per source
                      F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
            .withColumn("run", F.pmod("order", F.lit(RUNS))))
    runs = rows.groupBy("source_no", "run").agg(F.sum("size").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source_no").orderBy("run")) - F.col("n")
    inside = F.sum("size").over(Window.partitionBy("source_no", "run").orderBy("order", "row")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (rows.withColumn("inside", inside)
              .join(runs.select("source_no", "run", before.alias("before")), ["source_no", "run"])
              .select("row", "doc_id", "source", "size", "source_no", (F.col("before") + F.col("inside")).alias("start")))
    return Mix(placed, _slots(spark, blocks, quota, seed), sources.drop("source"), texts)


def _slots(spark, blocks: np.ndarray, quota: np.ndarray, seed: int) -> DataFrame:
    """shard, slot, source_no, block: every output slot with the block that fills it."""
    total = int(quota.sum())
    shards = -(-total // SHARD_BLOCKS)
    share = quota / max(total, 1)

    def drawn(shard: int) -> np.ndarray:
        return np.random.default_rng([seed, shard]).multinomial(min(SHARD_BLOCKS, total - shard * SHARD_BLOCKS), share)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = np.array([drawn(int(i)) for i in batch["id"]]).reshape(-1, len(quota))
            yield pd.DataFrame({"shard": np.repeat(batch["id"].to_numpy(), len(quota)),
                                "source_no": np.tile(np.arange(len(quota)), len(n)), "n": n.ravel()})

    draws = settle(spark.range(shards).mapInPandas(draw, "shard long, source_no int, n long")
                   .withColumn("run", F.expr(f"shard div {RUNS}")), "source-draws")
    runs = draws.groupBy("source_no", "run").agg(F.sum("n").alias("m"))
    before = F.sum("m").over(Window.partitionBy("source_no").orderBy("run")) - F.col("m")
    inside = F.sum("n").over(Window.partitionBy("source_no", "run").orderBy("shard")) - F.col("n")
    numbered = (draws.withColumn("inside", inside)
                .join(runs.select("source_no", "run", before.alias("before")), ["source_no", "run"])
                .select("shard", "source_no", "n", (F.col("before") + F.col("inside")).alias("first")))

    # chance gives some sources more draws than their quota: those draws pass to sources with fewer
    got = np.zeros(len(quota), np.int64)
    for r in draws.groupBy("source_no").agg(F.sum("n").alias("n")).collect():
        got[r["source_no"]] = r["n"]
    over, short = np.maximum(got - quota, 0), np.maximum(quota - got, 0)
    over_before, short_until = np.cumsum(over) - over, np.cumsum(short)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, source, n, first in batch.itertuples(index=False):
                number, origin = np.arange(first, first + n), np.full(n, source)
                extra = number >= quota[source]
                passed = over_before[source] + number[extra] - quota[source]
                to = np.searchsorted(short_until, passed, "right")
                origin[extra], number[extra] = to, got[to] + passed - (short_until - short)[to]
                block = np.empty(n, np.int64)
                for s in np.unique(origin):
                    own = origin == s
                    turn, place = np.divmod(number[own], blocks[s])
                    for t in np.unique(turn):
                        block[np.flatnonzero(own)[turn == t]] = permute(place[turn == t], int(blocks[s]), int(seed + 31 * s + 7919 * t))
                yield pd.DataFrame({"shard": shard, "slot": source * SHARD_BLOCKS + np.arange(n), "source_no": origin,
                                    "block": block})

    spread = numbered.filter("n > 0").repartition(shards // 16 + 1, "shard")  # few rows here stand for many blocks
    return spread.mapInPandas(fill, "shard long, slot long, source_no int, block long")


def words_taken(docs: DataFrame, seed: int = SEED, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken (words used, repeats counted)."""
    mix = plan_mix(docs, seed, block_words)
    uses = mix.slots.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("uses")).hint("merge")  # too large to broadcast
    last = F.expr(f"(start + size - 1) div {block_words}")
    spans = mix.docs.filter("size > 0").select(
        "row", "source_no", "start", "size",
        F.explode(F.sequence(F.expr(f"start div {block_words}"), last)).alias("block"))
    inside = (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
              - F.greatest("start", F.col("block") * block_words))
    taken = spans.join(uses, ["source_no", "block"]).groupBy("row").agg(F.sum(inside * F.col("uses")).alias("taken"))
    return (mix.docs.join(taken, "row", "left").join(F.broadcast(mix.sources), "source_no")  # a row per source
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_blocks(docs: DataFrame, seed: int = SEED, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself, a row per block: shard, slot, source, doc_ids, text (words joined by spaces)."""
    mix = plan_mix(docs, seed, block_words, keep_text=True)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[i:i + 500] for b in batches for i in range(0, len(b), 500)):
            pieces = []
            for source_no, source, start, doc_id, text in batch.itertuples(index=False):
                words, at = text.encode("utf-8", "replace").split(), 0
                while at < len(words):
                    block, used = divmod(start + at, block_words)
                    piece = words[at:at + block_words - used]
                    pieces.append((source_no, source, block, used, doc_id, b" ".join(piece).decode()))
                    at += len(piece)
            yield pd.DataFrame(pieces, columns=["source_no", "source", "block", "place", "doc_id", "text"]).astype(
                {"doc_id": "Int64"})

    pieces = (mix.docs.filter("size > 0").join(mix.texts, "row").select("source_no", "source", "start", "doc_id", "text")
              .mapInPandas(cut, "source_no int, source string, block long, place int, doc_id long, text string"))
    whole = (pieces.groupBy("source_no", "block")
             .agg(F.first("source").alias("source"), F.sort_array(F.collect_list(F.struct("place", "doc_id", "text"))).alias("p"))
             .select("source_no", "block", "source", F.col("p.doc_id").alias("doc_ids"), F.array_join("p.text", " ").alias("text")))
    return mix.slots.hint("merge").join(whole, ["source_no", "block"]).select("shard", "slot", "source", "doc_ids", "text")
