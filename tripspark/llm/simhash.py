"""SimHash near-duplicates, linked through Burkhard-Keller trees.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word shingles. Cut into
six blocks, two fingerprints that differ in at most four bits agree on two whole blocks, so
distinct fingerprints are dealt to shards by each pair of blocks. Every shard builds a tree whose
children are keyed by their Hamming distance to the parent, and a search follows only the edges
within the radius. Shards report a star of links, never all pairs, and the stars are joined into
components across the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.components import connected_components
from tripspark.llm.tables import settle

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42
MAX_TREE = 50_000
"""Shards with more fingerprints than this are cut once more, by the bits they do not share."""


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text; zero without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(e + 1 for e in ends[:-1])]
    hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, ends[shingle_words - 1:])]
                      or [xxhash.xxh64_intdigest(joined, SEED)], dtype="<u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


class BKTree:
    """Integers under Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        node = 0
        while self.values:
            distance = (self.values[node] ^ value).bit_count()
            child = self.children[node].get(distance)
            if child is None:
                self.children[node][distance] = len(self.values)
                break
            node = child
        self.values.append(value)
        self.children.append({})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Positions, in order of insertion, of the values at most ``radius`` bits from ``value``."""
        todo = [0] if self.values else []
        while todo:
            node = todo.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                yield node
            todo += [child for d, child in self.children[node].items() if abs(d - distance) <= radius]


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """(value, smallest value of its group) for the groups that links within ``values`` form."""
    tree, parent = BKTree(), list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, value in enumerate(values):
        for j in tree.within(value, radius):
            a, b = root(i), root(j)
            parent[max(a, b)] = min(a, b)
        tree.add(value)
    return [(value, values[root(i)]) for i, value in enumerate(values) if root(i) != i]


def _shards(rows: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """``rows`` (shard, fingerprint) dealt anew by each pair of blocks of the bits in ``masks``."""
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(masks, radius + 2)]
    keys = [F.xxhash64("shard", F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(a | b))))
            for i, (a, b) in enumerate(combinations(blocks, 2))]
    return rows.select(F.explode(F.array(*keys)).alias("shard"), "fingerprint")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(fingerprints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links a, b (long) that join all distinct ``fingerprint`` values within ``radius`` bits."""
    whole = fingerprints.select(F.lit(0).alias("shard"), "fingerprint").distinct()
    dealt = settle(_shards(whole, list(range(64)), radius), "fingerprint-shards")
    sizes = dealt.groupBy("shard").count().filter("count > 1")
    crowded = sizes.filter(F.col("count") > MAX_TREE).select("shard")
    # interleaved bits: members of a crowded shard share two blocks, which these blocks cut across
    again = _shards(dealt.join(crowded, "shard"), [b for i in range(6) for b in range(i, 64, 6)], radius)
    ready = dealt.join(sizes.filter(F.col("count") <= MAX_TREE).select("shard"), "shard").union(again)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, members = None, []
        for batch in batches:
            found: list[tuple[int, int]] = []
            for key, value in zip(batch["shard"].tolist(), batch["fingerprint"].tolist()):
                if key != shard:
                    found += shard_links(members, radius) if len(members) > 1 else []
                    shard, members = key, []
                members.append(value & (1 << 64) - 1)
            yield pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])
        last = shard_links(members, radius) if len(members) > 1 else []
        yield pd.DataFrame(np.array(last, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return ready.repartition("shard").sortWithinPartitions("shard", "fingerprint").mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``radius`` bits,
    the document's own included. Texts without words share the zero fingerprint. A null id is
    never the smallest unless a component has no other.
    """
    return (_grouped(docs, shingle_words, radius)
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def _grouped(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """doc_id, text_key (a hash of the text), fingerprint, root (one per component) and component_id."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, shingle_words)) for t in texts], dtype="int64")

    marked = settle(docs.select("doc_id", F.xxhash64("text").alias("text_key"), prints("text").alias("fingerprint")), "fingerprints")
    roots = connected_components(fingerprint_links(marked, radius)).withColumnRenamed("node", "fingerprint")
    least = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    rooted = settle(least.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")),
                    "fingerprint-roots")
    groups = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return marked.join(groups.select("fingerprint", "root", "component_id"), "fingerprint")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.

    Where several rows have that id, or no row has one, the text with the smallest hash stays, once.
    """
    stays = (_grouped(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("root", "doc_id").agg(F.min("text_key").alias("text_key"))
             .select(F.struct("doc_id", "text_key").alias("_stays")))
    marked = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text")))
    return marked.join(stays, F.col("_row") == F.col("_stays"), "left_semi").dropDuplicates(["_row"]).select(*docs.columns)
