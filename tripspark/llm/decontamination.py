"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is cut into windows of ten words (one shorter window if it has fewer). A window
can only occur in a document that has all of its shingles, so it is enough to look for one: the
shingles are ordered by how rare they are in the corpus, and the rarest is the window's prefix.
Documents are joined on prefixes alone. A match must leave room for the whole window before and
after the shingle, and then agree with it word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.tables import settle

WINDOW_WORDS, SHINGLE_WORDS = 10, 3
FILTER_BITS = 23
"""The filter that skips other shingles has 2^23 bits (1 MB), however large the benchmark."""
CHUNK_BYTES = 1 << 22

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)  # 0-9, a-z and every byte of a non-ASCII character
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Words:
    """The words of several texts, found and hashed together."""

    def __init__(self, texts: list[str | None]):
        parts = [(t or "").encode("utf-8", "replace") + b" " for t in texts]
        data = LOWER[np.frombuffer(b" " + b"".join(parts), np.uint8)]
        edges = np.flatnonzero(np.diff(IN_WORD[data].view(np.int8)))
        self.data, self.start, self.end = data, edges[::2] + 1, edges[1::2] + 1
        total = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * _powers(BASE, len(data)))])
        self.hash = (total[self.end] - total[self.start]) * _powers(INVERSE, len(data) + 1)[self.start]
        self.first = np.searchsorted(self.start, np.cumsum([1, *map(len, parts)]))  # of each text, then the end

    def shingles(self, n: int) -> np.ndarray:
        """A key for each run of ``n`` words, by its first word; runs may reach into the next text."""
        keys = np.zeros(max(0, len(self.hash) - n + 1), np.uint64)
        for i in range(n):
            keys = (keys ^ self.hash[i:i + len(keys)]) * np.uint64(BASE)
            keys ^= keys >> np.uint64(29)
        return keys

    def text(self, start: int, end: int) -> list[str]:
        return [self.data[s:e].tobytes().decode("utf-8", "replace") for s, e in zip(self.start[start:end], self.end[start:end])]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches cut so that each holds few texts beyond ``CHUNK_BYTES``."""
    for batch in batches:
        part = batch["text"].str.len().fillna(0).cumsum() // CHUNK_BYTES
        yield from (rows for _, rows in batch.groupby(part))


def _shingle_sizes(windows: DataFrame) -> list[int]:
    return [r[0] for r in windows.select(F.least("n_words", F.lit(SHINGLE_WORDS))).distinct().collect()]


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """item_id (text), window, n_words and keys (of its shingles) for every window of every item."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                words = Words([text])
                n = len(words.hash)
                size, step = min(n, WINDOW_WORDS), min(n, SHINGLE_WORDS)
                spelled, keys = words.text(0, n), words.shingles(step).view(np.int64) if n else []
                rows += [(item, " ".join(spelled[i:i + size]), size, keys[i:i + size - step + 1])
                         for i in range(n - size + 1) if n]
            yield pd.DataFrame(rows, columns=["item_id", "window", "n_words", "keys"],
                               dtype=object)

    return (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
            .mapInPandas(cut, "item_id string, window string, n_words int, keys array<long>"))


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that marks every ``key``; other keys rarely meet a mark."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    words = keys.groupBy(F.shiftright(place, 6).alias("w")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for w, bits in words.collect():
        bitmap[w] = bits
    return bitmap.view(np.uint64)


def _marked(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - FILTER_BITS)
    return np.flatnonzero(bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1))


def window_prefixes(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """window, n_words, key and offset of the rarest shingle, for windows that can occur at all."""
    shingles = windows.select("window", "n_words", F.posexplode("keys").alias("offset", "key")).distinct()
    bitmap, sizes = key_filter(shingles.select("key").distinct()), _shingle_sizes(windows)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _chunks(batches):
            words = Words(batch["text"].tolist())
            for size in sizes:
                keys = words.shingles(size)
                seen, n = np.unique(keys[_marked(keys, bitmap)], return_counts=True)
                yield pd.DataFrame({"key": seen.view(np.int64), "n": n})

    frequency = docs.select("text").mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return (shingles.join(frequency, "key", "left").groupBy("window", "n_words")
            .agg(F.min(F.struct("n", "key", "offset")).alias("rarest"), F.count("n").alias("present"), F.count("key").alias("all"))
            .filter("present = all").select("window", "n_words", "rarest.key", "rarest.offset"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    ``benchmark`` has item_id and text. Texts are compared in lower case (A-Z), word by word. A
    null text has no words, and a null item id reads as empty text. Each of several rows with the
    same ``doc_id`` is judged by its own text.
    """
    windows = settle(benchmark_windows(benchmark), "benchmark-windows")
    prefixes = settle(window_prefixes(docs, windows), "window-prefixes")
    bitmap, sizes = key_filter(prefixes.select("key").distinct()), _shingle_sizes(windows)
    reach = WINDOW_WORDS - 1

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _chunks(batches):
            words = Words(batch["text"].tolist())
            hits: list[list] = [[] for _ in range(len(batch))]
            for size in sizes:
                keys = words.shingles(size)
                for at in _marked(keys, bitmap).tolist():
                    doc = int(np.searchsorted(words.first, at, "right")) - 1
                    low, high = max(words.first[doc], at - reach), min(words.first[doc + 1], at + reach + 1)
                    hits[doc].append({"key": int(keys[at].view(np.int64)), "at": at - int(words.first[doc]),
                                      "low": int(low - words.first[doc]), "around": words.text(low, high)})
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": np.diff(words.first), "hits": hits})

    found = settle(docs.select("doc_id", "text")
                   .mapInPandas(find, "doc_id long, n_words long, hits array<struct<key:long,at:long,low:long,around:array<string>>>")
                   .withColumn("row", F.monotonically_increasing_id()), "shingle-hits")
    start = F.col("at") - F.col("offset")
    matches = (found.select("row", F.explode("hits").alias("h")).select("row", "h.*").join(prefixes, "key")
               .withColumn("start", start)
               .filter("start >= low and start + n_words <= low + size(around)")
               .filter(F.array_join(F.slice("around", (F.col("start") - F.col("low") + 1).cast("int"), F.col("n_words")), " ")
                       == F.col("window"))
               .select("row", "start", (F.col("start") + F.col("n_words")).alias("end"), "window"))
    matches = settle(matches.distinct(), "window-matches")
    nothing = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("reach"))
    covered = matches.groupBy("row").agg(F.aggregate(
        F.sort_array(F.collect_set(F.struct("start", "end"))), nothing,
        lambda a, w: F.struct((a["hit"] + F.greatest(F.lit(0), w["end"] - F.greatest(w["start"], a["reach"]))).alias("hit"),
                              F.greatest(a["reach"], w["end"]).alias("reach")), lambda a: a["hit"]).alias("n_hit"))
    items = (matches.select("row", "window").distinct().join(windows.select("item_id", "window").distinct(), "window")
             .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    report = found.drop("hits").join(covered, "row", "left").join(items, "row", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    names = F.coalesce("items", F.array().cast("array<string>"))
    return report.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"),
                         F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the texts that hold a benchmark window, whatever ids their rows have."""
    text_key = F.xxhash64("text")
    leaked = (contamination(docs.select(text_key.alias("doc_id"), "text"), benchmark).filter("contaminated")
              .select(F.col("doc_id").alias("_leaked")).distinct())
    return docs.join(leaked, text_key == F.col("_leaked"), "left_anti")
