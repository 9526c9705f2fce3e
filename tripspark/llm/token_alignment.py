"""Align the tokens that two tokenizers make of the same text, and count which ids meet.

Both tokenizers cut a text's bytes into pieces. Two tokens are linked where their pieces overlap, and where
both end at the same byte, a group of tokens closes. All documents of a batch are merged in lockstep: one
vector of pointers per tokenizer, a step of which moves every document on by one link. Finished
documents leave the vectors, and long ones enter as several stretches, so a step always has much to do.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripspark.llm.tables import number, settle

CHUNK_CHARS = 1 << 21
STRETCH = 128
"""Tokens of the first tokenizer in one stretch of a long document."""
BROADCAST_PAIRS = 1 << 20
WORDS_AT_ONCE, MAX_WORDS = 500, 400_000

WORD = re.compile(r" (?:[^ ]+|(?<![!-~\w]) )*")
"""A space and what follows up to the next space after a visible character. Neither tokenizer has a token across its ends."""
VISIBLE = re.compile(r"[!-~\w]")


def _byte_level() -> dict[str, int]:
    """The character that byte-level tokenizers write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A tokenizer that cuts words, and the bytes of each of its tokens."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.n_bytes = np.array([len(t) for t in tokens])

    @classmethod
    def byte_level(cls, model: bytes) -> Vocabulary:
        """Byte-level BPE from its JSON file; strings of special tokens are ordinary text."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        tokenizer = Tokenizer.from_buffer(model)
        tokenizer.encode_special_tokens = True
        byte = _byte_level()
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        tokens = [bytes(byte[c] for c in n) if all(c in byte for c in n) else n.encode() for n in names]
        return cls(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], tokens)

    @classmethod
    def pieces(cls, model: bytes) -> Vocabulary:
        """SentencePiece BPE from its model file. It adds the first space itself."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        tokens = [bytes([int(n[3:5], 16)]) if processor.is_byte(i) else n.replace("▁", " ").encode()
                  for i, n in enumerate(names)]
        space = names.index("▁")
        return cls(lambda texts: [processor.encode(t[1:]) if t != " " else [space] for t in texts], tokens)

    def cut(self, run: list[str], n_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of a run of words, how many each word has, and whether they spell it out."""
        ids = self.encode(["".join(run)])[0]
        if b"".join([self.tokens[i] for i in ids]) == "".join(run).encode():
            last = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum(n_bytes))
            return np.array(ids), np.diff(last + 1, prepend=0), np.ones(len(run), bool)
        each = self.encode(run)
        good = [b"".join([self.tokens[i] for i in ids]) == word.encode() for word, ids in zip(run, each)]
        each = [ids if ok else [] for ids, ok in zip(each, good)]
        return np.array([i for ids in each for i in ids], np.int64), np.array([len(ids) for ids in each]), np.array(good)


class Words:
    """Words of the texts so far and the ids that both tokenizers give them, so that a repeated word is cut once."""

    def __init__(self, *vocabularies: Vocabulary):
        self.vocabularies = vocabularies
        self.marks = [f"{i}{mark}" for i in range(max(len(v.tokens) for v in vocabularies)) for mark in ",;|"]
        self._clear()

    def _clear(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids = [np.zeros(0, np.int64) for _ in self.vocabularies]
        self.start = [np.zeros(1, np.int64) for _ in self.vocabularies]
        self.whole = np.zeros(0, bool)

    def look_up(self, words: Iterator[str]) -> np.ndarray:
        """A code for each word; ``ids[start[code]:start[code + 1]]`` are its ids, and ``whole`` says if they spell it out."""
        if len(self.codes) > MAX_WORDS:
            self._clear()
        known = len(self.codes)
        codes, distinct = number(words, self.codes)
        runs: list[list[str]] = []
        open_end = True  # white space at an end could join two words
        for word in distinct[known:]:
            if open_end or len(runs[-1]) == WORDS_AT_ONCE:
                runs.append([])
            runs[-1].append(word)
            open_end = not ("!" <= word[-1] <= "~" or VISIBLE.match(word[-1]))
        sizes = [np.array([len(w.encode()) for w in run]) for run in runs]
        whole = np.ones(len(distinct) - known, bool)
        for k, vocabulary in enumerate(self.vocabularies):
            cuts = [vocabulary.cut(run, size) for run, size in zip(runs, sizes)]
            if cuts:
                ids, counts, good = (np.concatenate(x) for x in zip(*cuts))
                self.start[k] = np.concatenate([self.start[k], len(self.ids[k]) + np.cumsum(counts)])
                self.ids[k] = np.concatenate([self.ids[k], ids])
                whole &= good
        self.whole = np.concatenate([self.whole, whole])
        return codes


def _take(values: np.ndarray, start: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each coded word one after another, and how many there are before each word (and in all)."""
    size = start[codes + 1] - start[codes]
    upto = np.concatenate([[0], np.cumsum(size)])
    return values[np.repeat(start[codes] - upto[:-1], size) + np.arange(upto[-1])], upto


def merge(end_a: np.ndarray, end_b: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (as places of A and of B tokens) and cuts (the A token that each ends with), both unordered.

    ``end_a`` and ``end_b`` are the byte ends of all tokens, ``first`` the first A token of each document.
    """
    size = np.diff(np.append(first, len(end_a)))
    parts = -(-size // STRETCH)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    a = np.repeat(first, parts) + nth * STRETCH
    stop = np.minimum(a + STRETCH, np.repeat(first + size, parts))
    b = np.searchsorted(end_b, np.concatenate([[0], end_a])[a], "right")
    links_a, links_b, cuts = [], [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        at_a, at_b = end_a[a], end_b[b]
        cuts.append(a[at_a == at_b])
        a, b = a + (at_a <= at_b), b + (at_b <= at_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    none = [np.zeros(0, np.int64)]
    return tuple(np.concatenate(x or none) for x in (links_a, links_b, cuts))


def _spell_groups(a: np.ndarray, b: np.ndarray, close_a: np.ndarray, close_b: np.ndarray, marks: list[str]) -> list[str]:
    """Every id with the mark after it, group by group: ``a1,a2|b1;a3|b2,b3;``."""
    ends_a, ends_b = np.flatnonzero(close_a) + 1, np.flatnonzero(close_b) + 1
    code = np.empty(len(a) + len(b), np.int64)
    code[np.arange(len(a)) + np.concatenate([[0], ends_b])[np.cumsum(close_a) - close_a]] = 3 * a + 2 * close_a
    code[np.arange(len(b)) + ends_a[np.cumsum(close_b) - close_b]] = 3 * b + close_b
    return list(map(marks.__getitem__, code.tolist()))


def align(texts: list[str], known: Words) -> pd.DataFrame:
    """n_a, n_b, n_groups, n_links, groups_sha256, pairs (distinct linked ids) and times (links of each), per text."""
    words = [WORD.findall(" " + t) if t else [] for t in texts]
    one, two = known.vocabularies
    codes = known.look_up(w for text in words for w in text)
    upto = np.concatenate([[0], np.cumsum([len(text) for text in words], dtype=np.int64)])
    bad = np.concatenate([[0], np.cumsum(~known.whole[codes])])
    whole = bad[upto[1:]] == bad[upto[:-1]]
    sizes = np.diff(upto)
    codes = codes[np.repeat(whole, sizes)]
    upto = np.concatenate([[0], np.cumsum(sizes * whole)])
    (a, before_a), (b, before_b) = (_take(ids, start, codes) for ids, start in zip(known.ids, known.start))
    first_a, first_b = before_a[upto], before_b[upto]
    end_a, end_b = np.cumsum(one.n_bytes[a]), np.cumsum(two.n_bytes[b])
    link_a, link_b, cuts = merge(end_a, end_b, first_a[:-1][np.diff(first_a) > 0])

    close_a, close_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    close_a[cuts] = 1
    close_b[np.searchsorted(end_b, end_a[cuts])] = 1
    marks = _spell_groups(a, b, close_a, close_b, known.marks)
    bounds = (first_a + first_b).tolist()
    spelled = ["".join(marks[low:high])[:-1] for low, high in zip(bounds, bounds[1:])]

    text_of = np.repeat(np.arange(len(texts)), np.diff(first_a))
    span = len(one.tokens) * len(two.tokens)
    pair, times = np.unique(text_of[link_a] * span + a[link_a] * len(two.tokens) + b[link_b], return_counts=True)
    bounds = np.searchsorted(pair, np.arange(len(texts) + 1) * span)
    groups = np.diff(np.concatenate([[0], np.cumsum(close_a)])[first_a])
    n_a, n_b = np.diff(first_a), np.diff(first_b)
    return pd.DataFrame({
        "n_a": n_a, "n_b": n_b, "n_groups": groups, "n_links": np.bincount(text_of[link_a], minlength=len(texts)),
        "groups_sha256": [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in spelled],
        "pairs": [pair[low:high] % span for low, high in zip(bounds, bounds[1:])],
        "times": [times[low:high] for low, high in zip(bounds, bounds[1:])]})


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    part = np.cumsum([len(t or "") for t in batch["text"].to_pylist()]) // CHUNK_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    return (batch.slice(low, high - low) for low, high in zip(cuts, cuts[1:]))


def aligned_documents(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """What :func:`align` tells about each document, with its doc_id and a number of its own (row)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words(Vocabulary.byte_level(byte_level), Vocabulary.pieces(pieces))
        for batch in batches:
            for rows in _chunks(batch):
                told = align([t or "" for t in rows["text"].to_pylist()], known)
                columns = [rows["doc_id"], *(pa.array(told[c]) for c in told.columns)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *told.columns])

    schema = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "pairs array<long>, times array<long>")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())


def pair_counts(aligned: DataFrame, n_two: int) -> DataFrame:
    """pair, docs (documents that link it) and best (1 if no pair of the same first id has more)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    most = F.max("docs").over(Window.partitionBy(F.floor(F.col("pair") / n_two)))
    return counts.withColumn("best", (F.col("docs") == most).cast("long"))


def _split_by_frequency(counts: DataFrame) -> int:
    """The least power of two that at most ``BROADCAST_PAIRS`` pairs reach with their number of documents."""
    bits = F.length(F.bin("docs"))
    sizes, room = dict(counts.groupBy(bits.alias("bits")).count().collect()), BROADCAST_PAIRS
    for n in sorted(sizes, reverse=True):
        room -= sizes[n]
        if room < 0:
            return 1 << n
    return 1


def align_tokenizers(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """How two tokenizers agree on each document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``byte_level_path`` names the JSON file of a byte-level BPE tokenizer (A), ``pieces_path`` the model
    of a SentencePiece one (B). They are read here, a few MB, and sent to the tasks. An id pair counts once for each document that links
    it: count_sum adds that up over a document's links, and n_best counts the links to the partner
    their A id has most often, ties included. A null or empty text has no tokens, nor has one that the tokens of either
    tokenizer do not spell out exactly. Each row is a document, whatever its id.
    """
    with open(byte_level_path, "rb") as one, open(pieces_path, "rb") as two:
        models = one.read(), two.read()
    aligned = settle(aligned_documents(docs, *models), "token-alignment")
    counts = settle(pair_counts(aligned, len(Vocabulary.pieces(models[1]).tokens)), "token-pairs")

    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    least = _split_by_frequency(counts)
    frequent = F.broadcast(counts.filter(F.col("docs") >= least))
    known = links.join(frequent, "pair")
    if least > 1:  # no pair left has many rows, so this join has no hot key
        rare = links.join(frequent.select("pair"), "pair", "left_anti").join(counts.filter(F.col("docs") < least), "pair")
        known = known.unionByName(rare)
    sums = known.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"),
                                    F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return (aligned.drop("pairs", "times").join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"])
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
