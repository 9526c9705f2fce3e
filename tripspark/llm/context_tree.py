"""Context-tree weighting: a language model over bytes.

A byte is eight binary decisions. Each decision has a Krichevsky-Trofimov estimate for every
context, from none to the ``DEPTH`` bytes before it, and the contexts form a tree. Weighting gives
a node half of its own estimate and half of its children's, which mixes all depths by how well
each predicted the training texts.

Texts are packed into blocks. A block asks for each of its byte strings (context and byte) only
once, so the model stays distributed: what crosses the network is counts and answers, as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.tables import id_remainder, settle

DEPTH = 5
END = 255
"""A byte that UTF-8 never uses ends each text and fills the context before it."""
BLOCK_BYTES, PART_BYTES = 12 << 20, 1 << 20
PART_TEXTS = 1 << 16
"""A text's number within its range takes two bytes."""
MAX_PARTS = 4096
"""The model lies in at most so many parts."""
PENDING = 1 << 20
"""Counts of so many byte strings wait in memory before they are added up."""
END_WORD = -1
"""The key of a text's end among the words."""
FOLD = bytes(END if chr(i) in " \t\n\v\f\r" else i for i in range(256)).lower()
"""Lower-cases A-Z and turns white space into ``END``."""
LONG_WORD = 64
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
HALF = np.log(0.5)


def _parts(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``PART_BYTES`` each."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > PART_BYTES or i + 1 - first == PART_TEXTS:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


class Found(NamedTuple):
    """Distinct keys in order, and the number of the text of each occurrence, key by key."""

    keys: np.ndarray
    first: np.ndarray
    """Where the occurrences of each key begin."""
    owner: np.ndarray

    def per_text(self, values: np.ndarray, texts: int) -> np.ndarray:
        """For each text the sum of its keys' values, repeats included."""
        return np.bincount(self.owner, np.repeat(values, np.diff(self.first, append=len(self.owner))), texts)


def _first(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(ordered), 1), bool), ordered[1:] != ordered[:-1]]))


def byte_strings(texts: list[bytes]) -> Found:
    """Each byte of the texts and their ends with the ``DEPTH`` bytes before it, as one number whose
    low byte is the byte itself and the next its nearest context."""
    data = bytes([END]) * 7 + b"".join(t + bytes([END]) * (DEPTH + 1) for t in texts)
    lengths = np.array([len(t) + DEPTH + 1 for t in texts])
    codes = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64)  # each byte and the seven before it
    codes <<= np.uint64(16)
    codes |= np.repeat(np.arange(len(texts), dtype=np.uint64), lengths)
    keep = np.ones(len(codes), bool)
    for back in range(1, DEPTH + 1):  # these only fill the context of the next text
        keep[np.cumsum(lengths) - back] = False
    codes = codes[keep]
    codes.sort()
    owner = codes.astype(np.uint16)
    codes >>= np.uint64(16)
    first = _first(codes)
    return Found(codes[first].astype(np.int64), first, owner)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over all 64; different numbers stay different."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def words(texts: list[bytes]) -> Found:
    """The words of the texts, A-Z lower-cased, and one end for each text.

    Their keys are hashes, and negative, as byte strings are positive.
    """
    data = bytes([END]).join(texts).translate(FOLD)
    edges = np.flatnonzero(np.diff((np.frombuffer(data, np.uint8) != END).view(np.int8), prepend=0, append=0))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    eight = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))  # the eight bytes from each position on
    hashes = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for at in range(0, LONG_WORD, 8):
        goes_on = np.flatnonzero(lengths > at)
        piece = eight[starts[goes_on] + at] & LOW_BYTES[np.minimum(lengths[goes_on] - at, 8)]
        hashes[goes_on] = _mix(hashes[goes_on] ^ piece)
    for i in np.flatnonzero(lengths > LONG_WORD).tolist():
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i]:starts[i] + lengths[i]])
    keys = np.concatenate([-(hashes >> np.uint64(1)).astype(np.int64) - 1, np.full(len(texts), END_WORD)])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.concatenate([np.searchsorted(text_ends, starts, "right"), np.arange(len(texts))]).astype(np.uint16)
    order = np.argsort(keys)
    keys = keys[order]
    first = _first(keys)
    return Found(keys[first], first, owner[order])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 8
    product = x.copy()
    for i in range(1, 8):
        product *= x + i
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Decisions:
    """The nodes of one binary decision, at the depths from ``top`` to ``DEPTH``, for given strings."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, bit: int, top: int):
        byte = codes & 255
        self.node = (1 << bit) | byte >> (8 - bit)
        self.one = byte >> (7 - bit) & 1
        self.at, self.zeros, self.ones, self.weighted, self.stop = {}, {}, {}, {}, {}
        for depth in range(DEPTH, top - 1, -1):
            context = (codes >> 8) & ((1 << 8 * depth) - 1)
            at, _ = pd.factorize(context << 8 | self.node)
            size = int(at.max()) + 1 if len(at) else 0
            ones = np.bincount(at, counts * self.one, size)
            zeros = np.bincount(at, counts * (1 - self.one), size)
            own = log_kt(zeros, ones)
            if depth == DEPTH:
                weighted, stop = own, np.ones(size)
            else:
                below = self.at[depth + 1]
                first = np.unique(below, return_index=True)[1]
                children = np.bincount(at[first], self.weighted[depth + 1], size)
                weighted = HALF + np.logaddexp(own, children)
                stop = np.exp(HALF + own - weighted)
            self.at[depth], self.zeros[depth], self.ones[depth], self.weighted[depth], self.stop[depth] = at, zeros, ones, weighted, stop

    def mix(self, depths: range, known: np.ndarray, left: np.ndarray, last: np.ndarray) -> tuple:
        """Carry on a mixture: the probability of a one so far, the weight left, and the last estimate seen."""
        for depth in depths:
            at = self.at[depth]
            n = (self.zeros[depth] + self.ones[depth])[at]
            estimate = ((self.ones[depth] + 0.5) / (self.zeros[depth] + self.ones[depth] + 1))[at]
            stop = np.where(n > 0, self.stop[depth][at], 1.0)
            last = np.where(n > 0, estimate, last)  # a context never seen has no estimate: the last one stands
            known, left = known + left * stop * last, left * (1 - stop)
        return known, left, last


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of the model that holds each key; trees below two bytes of context stay whole."""
    spread = np.where(keys < 0, keys, (keys >> 8 & 65535) * 40503 + 1)
    return (spread ^ spread >> 13) % parts


def _canonical(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of sorted keys by part and key, and where each part starts in it."""
    part = part_of(keys, parts).astype(np.int16)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _pack(keys: np.ndarray) -> bytes:
    return np.diff(keys, prepend=0).tobytes()  # sorted keys have small differences, which compress


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.int64))


def _add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sum of their counts, from several sorted arrays of keys."""
    together = np.concatenate(keys)
    order = np.argsort(together, kind="stable")  # merges what is sorted already
    together = together[order]
    first = _first(together)
    return together[first], np.add.reduceat(np.concatenate(counts)[order], first)


def add_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each part, from rows (part, keys, n) of many blocks in the order of parts.

    Counts are added up as they arrive, so memory holds a part's distinct keys and not what every block sent.
    """
    keys, counts, waiting, limit, part = [], [], 0, PENDING, None

    def total() -> pd.DataFrame:
        own, n = _add_up(keys, counts)
        seen = n[own < 0]
        return pd.DataFrame({"part": [part], "keys": [_pack(own)], "n": [n.tobytes()], "tokens": [seen.sum()], "distinct": [(seen > 0).sum()]})

    for batch in batches:
        for now, packed, n in zip(batch["part"], batch["keys"], batch["n"]):
            if now != part and keys:
                yield total()
                keys, counts, waiting, limit = [], [], 0, PENDING
            part = now
            keys.append(_unpack(packed))
            counts.append(np.frombuffer(n, np.int64))
            waiting += len(keys[-1])
            if waiting > limit:
                keys, counts = ([x] for x in _add_up(keys, counts))
                waiting = len(keys[0])
                limit = 2 * waiting + PENDING
    if keys:
        yield total()


def answer_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The values that each block asked a part for; the part's own row, without a block, comes before them."""
    keys = values = None
    for batch in batches:
        rows = []
        for block, part, packed, own in zip(batch["block"].astype("Int64"), batch["part"], batch["keys"], batch["values"]):
            if block is pd.NA:
                keys, values = _unpack(packed), np.frombuffer(own, np.float32)
            else:
                rows.append((block, part, values[np.searchsorted(keys, _unpack(packed))].tobytes()))
        yield pd.DataFrame(rows, columns=["block", "part", "values"])


def block_keys(texts: list[bytes], learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct byte strings and words of a block, in order, with their counts in the texts to learn from."""
    keys, counts = [], []
    for low, high in _parts(texts):
        for found in (byte_strings(texts[low:high]), words(texts[low:high])):
            keys.append(found.keys)
            counts.append(np.add.reduceat(learn[low:high].astype(np.int64)[found.owner], found.first))
    return _add_up(keys, counts)


def score_block(texts: list[bytes], answers: bytes, parts: int, floor: float) -> pd.DataFrame:
    """n_tokens, n_known, base_score and score of each text, from the values of the block's keys by part."""
    ranges = [(high - low, byte_strings(texts[low:high]), words(texts[low:high])) for low, high in _parts(texts)]
    keys = np.sort(np.concatenate([found.keys for _, *both in ranges for found in both]))
    keys = keys[_first(keys)]
    values = np.empty(len(keys))
    values[_canonical(keys, parts)[0]] = np.frombuffer(answers, np.float32)
    rows = []
    for size, strings, own in ranges:
        n = values[np.searchsorted(keys, own.keys)]
        rows.append(pd.DataFrame({
            "n_tokens": np.bincount(own.owner, minlength=size),
            "n_known": own.per_text(n > 0, size).astype(np.int64),
            "base_score": own.per_text(np.log10((n + 0.1) / floor), size),
            "score": strings.per_text(values[np.searchsorted(keys, strings.keys)], size)}))
    return pd.concat(rows, ignore_index=True)


def _strings(totals: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for part, keys, n in zip(totals["part"], totals["keys"], totals["n"]):
        yield part, _unpack(keys), np.frombuffer(n, np.int64).astype(float)


def _tree_top(totals: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The mixture over no context and one byte of it; at most 256 x 256 cells reach the driver."""
    def tops(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, keys, n in _strings(batch):
                codes, n = keys[keys >= 0], n[keys >= 0]
                yield pd.DataFrame({"near": codes >> 8 & 255, "node": codes & 255, "value": n, "tree": False})
                for bit in range(8):
                    tree = Decisions(codes, n, bit, 2)
                    first = np.unique(tree.at[2], return_index=True)[1]
                    yield pd.DataFrame({"near": codes[first] >> 8 & 255, "node": tree.node[first], "value": tree.weighted[2], "tree": True})

    table, below = np.zeros((256, 256)), np.zeros((256, 256))
    for near, node, tree, value in (totals.select("part", "keys", "n").mapInPandas(tops, "near int, node int, value double, tree boolean")
                                    .groupBy("near", "node", "tree").agg(F.sum("value")).collect()):
        (below if tree else table)[near, node] = value
    return _top_mixture(table, below)


def string_scores(keys: np.ndarray, n: np.ndarray, top: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 probability of the byte after its context for each byte string; a word keeps its count."""
    strings = keys >= 0
    codes, n_strings = keys[strings], n[strings]
    total, context = np.zeros(len(codes)), codes >> 8 & 255
    for bit in range(8):
        tree = Decisions(codes, n_strings, bit, 2)
        known, left, last = (x[context, tree.node] for x in top)
        chance = tree.mix(range(2, DEPTH + 1), known, left, last)[0]
        total += np.log10(np.where(tree.one == 1, chance, 1 - chance))
    values = n.copy()
    values[strings] = total
    return values.astype(np.float32)


def _top_mixture(table: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The mixture over no context and one byte of it, by [nearest byte, decision]."""
    known, left, last = np.zeros((256, 256)), np.ones((256, 256)), np.full((256, 256), 0.5)
    for bit in range(8):
        nodes = slice(1 << bit, 2 << bit)
        split = table.reshape(256, 1 << bit, 2, -1).sum(3)
        zeros, ones = split[:, :, 0], split[:, :, 1]
        own = log_kt(zeros, ones)
        weighted = HALF + np.logaddexp(own, below[:, nodes])
        all_zeros, all_ones = zeros.sum(0), ones.sum(0)
        root = log_kt(all_zeros, all_ones)
        root_stop = np.exp(HALF + root - (HALF + np.logaddexp(root, weighted.sum(0))))
        estimate = (all_ones + 0.5) / (all_zeros + all_ones + 1)
        seen = zeros + ones > 0
        nearer = np.where(seen, (ones + 0.5) / (zeros + ones + 1), estimate)
        stop = np.where(seen, np.exp(HALF + own - weighted), 1.0)
        known[:, nodes] = root_stop * estimate + (1 - root_stop) * stop * nearer
        left[:, nodes], last[:, nodes] = (1 - root_stop) * (1 - stop), nearer
    return known, left, last


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    A tenth of the ids, those whose hash leaves 0 modulo 10, is held out of training. ``score`` is the
    model's log10 probability of the text and its end; ``base_score`` that of a smoothed model of
    single words. A null text counts as empty.
    """
    texts = docs.select("doc_id", "text", (id_remainder(F.col("doc_id"), 10) == 0).alias("held_out"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(size // BLOCK_BYTES + 1, MAX_PARTS)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, held, data, length = [], [], [], 0

        def block() -> pd.DataFrame:
            keys, counts = block_keys(data, ~np.array(held, bool))
            order, edges = _canonical(keys, parts)
            keys, counts = keys[order], counts[order]
            asked = [{"part": i, "keys": _pack(keys[a:b]), "n": counts[a:b].tobytes()}
                     for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
            packed = zstandard.compress(bytes([END]).join(data))
            return pd.DataFrame({"ids": [ids], "held": [held], "texts": [packed], "asked": [asked]})

        for batch in batches:
            for doc_id, text, held_out in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["held_out"]):
                ids.append(None if doc_id is pd.NA else int(doc_id))
                held.append(bool(held_out))
                data.append(_bytes(text))
                length += len(data[-1])
                if length >= BLOCK_BYTES:
                    yield block()
                    ids, held, data, length = [], [], [], 0
        if data:
            yield block()

    blocks = settle(texts.mapInPandas(pack, "ids array<long>, held array<boolean>, texts binary, "
                                            "asked array<struct<part:int,keys:binary,n:binary>>")
                    .withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    asked = blocks.select("block", F.explode("asked").alias("a")).select("block", "a.*")
    totals = settle(asked.select("part", "keys", "n").repartition("part").sortWithinPartitions("part").mapInPandas(
        add_counts, "part int, keys binary, n binary, tokens long, distinct long"), "model-counts")
    tokens, distinct = totals.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    floor = 0.1 * (distinct + 1) + tokens
    top = _tree_top(totals)

    def value(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, keys, n in _strings(batch):
                yield pd.DataFrame({"part": [part], "keys": [_pack(keys)], "values": [string_scores(keys, n, top).tobytes()]})

    model = totals.select("part", "keys", "n").mapInPandas(value, "part int, keys binary, values binary")
    answers = (asked.drop("n").unionByName(model, allowMissingColumns=True).repartition("part")
               .sortWithinPartitions("part", F.asc_nulls_first("block"))
               .mapInPandas(answer_blocks, "block long, part int, values binary"))

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        data = zstandard.decompress(block["texts"].iloc[0]).split(bytes([END]))
        scored = score_block(data, b"".join(answers.sort_values("part")["values"]), parts, floor)
        return scored.assign(
            doc_id=pd.array([None if pd.isna(i) else int(i) for i in block["ids"].iloc[0]], "Int64"), held_out=list(block["held"].iloc[0]),
            train_tokens=tokens, bits_per_byte=-scored["score"] / np.log10(2) / np.array([len(t) + 1 for t in data]))

    return (blocks.select("block", "ids", "held", "texts").groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double, bits_per_byte double"))
