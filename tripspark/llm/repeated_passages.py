"""Long passages that occur more than once in a corpus, found with suffix arrays.

Two equal strings of ``MIN_BYTES`` bytes share the smallest hash of their 32-byte pieces. Every
start of such a string is therefore filed under that hash, and only starts whose hash occurs
twice in the corpus go on, be it within one periodic passage. Their surroundings meet in pools, and each pool gets a suffix array
by two-stage sorting: suffixes smaller than their successor are sorted directly, the others fall
into place while the buckets are scanned in order. Neighbours in the array with a common prefix
of ``MIN_BYTES`` are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.tables import settle

MIN_BYTES, PIECE = 400, 32
POOL_BYTES = 1 << 21
SPLIT_BYTES = 1 << 24
"""A hash whose surroundings take more than this is dealt to several pools."""


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one big-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)[:len(data)]).view(">u8").ravel().astype(np.uint64)


def filed_starts(data: np.ndarray, length: int = MIN_BYTES) -> Iterator[tuple[int, int, int, bool]]:
    """(first, last, hash, again): the starts of all ``length``-byte strings of ``data``, filed by hash.

    ``again`` tells that several pieces of the run have the hash, so that its own strings may be equal.
    """
    width = length - PIECE + 1
    starts = len(data) - length + 1
    if starts < 1:
        return
    words, hashes = _words(data), np.zeros(len(data) - PIECE + 1, np.uint64)
    for at in range(0, PIECE, 8):
        hashes = (hashes ^ words[at:at + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    rows = np.concatenate([hashes, np.full(-len(hashes) % width, np.uint64(0xFFFFFFFFFFFFFFFF))]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()  # least of each window: end of one row, start of the next
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], starts) - 1
    for a, b, h in zip(first.tolist(), last.tolist(), least[first].view(np.int64).tolist()):
        for part in range(a, b + 1, width):  # periodic text keeps one hash for long
            end = min(part + width - 1, b)
            yield part, end, h, np.count_nonzero(hashes[part:end + width] == least[part]) > 1


def suffix_array(data: np.ndarray, depth: int = MIN_BYTES) -> np.ndarray:
    """All positions of ``data``, ordered by the first ``depth`` bytes of their suffixes."""
    n = len(data)
    step = np.sign(np.diff(data.astype(np.int16), append=-1))
    steps = np.flatnonzero(step)
    smaller = step[steps[np.searchsorted(steps, np.arange(n))]] > 0  # than its successor; equal bytes look ahead

    words, text = _words(data), data.tobytes()
    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(words[direct], kind="stable")]
    lead = words[direct]
    edges = np.flatnonzero(np.concatenate([[True], lead[1:] != lead[:-1], [True]])) if len(direct) else np.zeros(1, int)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a > 1:
            direct[a:b] = sorted(direct[a:b].tolist(), key=lambda p: text[p + 8:p + depth])

    heads = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))  # its successor, the empty suffix, comes before all
    out = []
    for byte in range(256):
        todo = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(todo):  # runs of one byte induce within their own bucket
            bucket.append(todo)
            before = todo[todo > 0] - 1
            todo = before[(data[before] == byte) & ~smaller[before]]
        whole = np.concatenate([*bucket, direct[heads[byte]:heads[byte + 1]]])
        out.append(whole)
        before = whole[whole > 0] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        kinds, at = np.unique(data[before], return_index=True)
        for kind, part in zip(kinds, np.split(before, at[1:]) if len(at) else []):
            induced[kind].append(part)
    return np.concatenate(out).astype(np.int64)


def repeated_starts(snippets: list[bytes], length: int = MIN_BYTES) -> np.ndarray:
    """For the snippets one after the other: whether the string that starts at each byte is there twice."""
    data = np.frombuffer(b"".join(snippets), np.uint8)
    ends = np.cumsum([len(s) for s in snippets])
    fits = np.arange(len(data)) + length <= np.repeat(ends, [len(s) for s in snippets])
    order = suffix_array(data, length)
    order = order[fits[order]]
    words, same = _words(data), np.arange(len(order) - 1)
    for at in [*range(0, length - 7, 8), length - 8]:  # those of which the common prefix goes on
        same = same[words[order[same] + at] == words[order[same + 1] + at]]
    twice = np.zeros(len(data), bool)
    twice[order[same]] = twice[order[same + 1]] = True
    return twice


def _pool_spans(pool: list[tuple], length: int) -> list[tuple]:
    """Rows (source, start, stop, window) for a pool of (source, first, snippet, split)."""
    owners: dict[bytes, set] = {}
    for source, first, snippet, split in pool:
        owners.setdefault(snippet, set()).add((source, first, split))
    snippets, rows = list(owners), []
    twice, at = repeated_starts(snippets, length), 0
    for snippet in snippets:
        own, starts = sorted(owners[snippet]), len(snippet) - length + 1
        here = twice[at:at + starts] | (len(own) > 1)
        edges = np.flatnonzero(np.diff(here.view(np.int8), prepend=0, append=0)).tolist()
        for source, first, _ in own:
            rows += [(source, first + a, first + b - 1 + length, None) for a, b in zip(edges[::2], edges[1::2])]
        source, first, split = own[0]
        if split:  # one of each string meets those of the other pools
            rows += [(source, first + i, first + i + length, hashlib.blake2b(snippet[i:i + length], digest_size=16).digest())
                     for i in range(starts)]
        at += len(snippet)
    return rows


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def repeated_spans(docs: DataFrame, length: int = MIN_BYTES, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """source (SHA-256 of a text) and spans (start, stop in bytes, sorted) covered by repeats.

    ``docs`` has doc_id and text. Texts that occur more than once are covered whole.
    """
    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*run, source, doc_id, len(data))
                    for source, doc_id, data in zip(batch["source"], batch["doc_id"], map(_bytes, batch["text"]))
                    for run in filed_starts(np.frombuffer(data, np.uint8), length)]
            yield pd.DataFrame(rows, columns=["first", "last", "hash", "again", "source", "doc_id", "size"]).astype({"doc_id": "Int64"})

    texts = docs.select(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("source"), "doc_id", "text")
    filed = settle(texts.mapInPandas(file, "first long, last long, hash long, again boolean, source binary, doc_id long, size long"),
                   "filed-starts")
    # equal texts: their starts agree, so the hashes below count texts once
    copies = (filed.filter("first = 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")))
    place = F.struct("source", "first")
    shared = (filed.groupBy("hash").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.count(F.lit(1)).alias("n"),
                                        F.max("again").alias("again"))
              .filter("low <> high or again")
              .select("hash", F.ceil(F.col("n") * 2 * length / F.lit(split_bytes)).cast("int").alias("pools")))
    runs = (filed.join(shared, "hash").groupBy("source").agg(F.min(F.struct("doc_id")).alias("one"),
                                                            F.collect_set(F.struct("first", "last", "hash", "pools")).alias("runs")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), 200):
                rows = [(r["hash"], int.from_bytes(source[:4]) % r["pools"], r["pools"] > 1, source, r["first"],
                         data[r["first"]:r["last"] + length])
                        for source, data, found in zip(batch["source"][part:part + 200], map(_bytes, batch["text"][part:part + 200]),
                                                       batch["runs"][part:part + 200]) for r in found]
                yield pd.DataFrame(rows, columns=["hash", "pool", "split", "source", "first", "snippet"])

    chosen = texts.withColumnRenamed("source", "_source").withColumn("_one", F.struct("doc_id")).join(
        runs, (F.col("_source") == F.col("source")) & (F.col("_one") == F.col("one")))
    snippets = chosen.select("source", "text", "runs").mapInPandas(
        cut, "hash long, pool int, split boolean, source binary, first long, snippet binary")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pool, size, key = [], 0, None
        names = ["source", "start", "stop", "window"]
        for batch in batches:
            for now, part, split, source, first, snippet in batch.itertuples(index=False):
                if (now, part) != key and size > POOL_BYTES:  # a hash is never cut in two
                    yield pd.DataFrame(_pool_spans(pool, length), columns=names)
                    pool, size = [], 0
                key = now, part
                pool.append((source, first, snippet, split))
                size += len(snippet)
        if pool:
            yield pd.DataFrame(_pool_spans(pool, length), columns=names)

    found = settle(snippets.repartition("hash", "pool").sortWithinPartitions("hash", "pool")
                   .mapInPandas(compare, "source binary, start long, stop long, window binary"), "repeated-spans")
    windows = found.filter("window is not null")
    met = (windows.groupBy("window").agg(F.min(F.struct("source", "start")).alias("low"), F.max(F.struct("source", "start")).alias("high"))
           .filter("low <> high").select("window"))
    spans = (found.filter("window is null").select("source", "start", "stop")
             .union(windows.join(met, "window").select("source", "start", "stop"))
             .union(copies.filter("n > 1").select("source", F.lit(0).cast("long"), "size")))
    return spans.groupBy("source").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))


def _merged(spans) -> list[tuple[int, int]]:
    """Sorted spans, those that touch joined."""
    out: list[tuple[int, int]] = []
    for start, stop in ((s["start"], s["stop"]) for s in (spans if spans is not None else [])):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], stop)
        else:
            out.append((start, stop))
    return out


def remove_repeats(docs: DataFrame, length: int = MIN_BYTES, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the rest, binary).

    Each byte goes that lies in a string of ``length`` bytes which also starts elsewhere in the
    corpus, the same text included. A null text is empty. Removal can split a character, so what
    is kept is binary.
    """
    spans = repeated_spans(docs, length, split_bytes)

    def rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data, at, kept = _bytes(text), 0, []
                found = _merged(found)
                for start, stop in found:
                    kept.append(data[at:start])
                    at = stop
                left = b"".join([*kept, data[at:]])
                rows.append((doc_id, len(data), len(data) - len(left), len(found), hashlib.sha256(left).hexdigest(), left))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).astype(
                {"doc_id": "Int64"})

    texts = docs.select(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("source"), "doc_id", "text")
    return texts.join(spans, "source", "left").select("doc_id", "text", "spans").mapInPandas(
        rest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
