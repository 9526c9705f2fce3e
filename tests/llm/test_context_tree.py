"""Context-tree weighting against a direct recursion."""

import math
import sys
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
import pytest

from tripspark.llm import context_tree
from tripspark.llm.context_tree import DEPTH, END, score_documents


def held_out(i):
    return zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0


def direct(docs):
    """Log10 probability of every text, by walking the tree of each decision."""
    fill = bytes([END]) * DEPTH
    count, children = defaultdict(lambda: [0, 0]), defaultdict(set)
    for doc_id, text in docs:
        data = fill + (text or "").encode() + bytes([END])
        for i in range(DEPTH, len(data)):
            for bit in range(8):
                node = 1 << bit | data[i] >> (8 - bit)
                for depth in range(DEPTH + 1):
                    context = data[i - depth:i]
                    if not held_out(doc_id):
                        count[context, node][data[i] >> (7 - bit) & 1] += 1
                        if depth:
                            children[context[1:], node].add(context)

    def kt(a, b):
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @lru_cache(None)
    def weighted(context, node):
        own = kt(*count.get((context, node), (0, 0)))
        if len(context) == DEPTH:
            return own
        below = sum(weighted(c, node) for c in children.get((context, node), ()))
        return math.log(.5) + max(own, below) + math.log1p(math.exp(-abs(own - below)))

    def chance(before, node, depth, last):
        context = before[len(before) - depth:]
        zeros, ones = count.get((context, node), (0, 0))
        if zeros + ones == 0:
            return last
        own = (ones + .5) / (zeros + ones + 1)
        if depth == DEPTH:
            return own
        stop = math.exp(math.log(.5) + kt(zeros, ones) - weighted(context, node))
        return stop * own + (1 - stop) * chance(before, node, depth + 1, own)

    out = []
    for _, text in docs:
        data, total = fill + (text or "").encode() + bytes([END]), 0.0
        for i in range(DEPTH, len(data)):
            for bit in range(8):
                p = chance(data[:i], 1 << bit | data[i] >> (8 - bit), 0, .5)
                total += math.log10(p if data[i] >> (7 - bit) & 1 else 1 - p)
        out.append(total)
    return out


def base(docs):
    tokens = lambda t: (t or "").encode().lower().split() + [None]
    seen = Counter(w for i, t in docs if not held_out(i) for w in tokens(t))
    n, v = sum(seen.values()), len(seen)
    return [(len(tokens(t)), sum(seen[w] > 0 for w in tokens(t)), n, sum(math.log10((seen[w] + .1) / (n + .1 * (v + 1))) for w in tokens(t)))
            for _, t in docs]


@pytest.mark.parametrize("block_bytes, part_bytes", [(1 << 24, 1 << 21), (300, 100)])
def test_against_direct_recursion(spark, monkeypatch, block_bytes, part_bytes):
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(context_tree, "PART_BYTES", part_bytes)
    docs = [(i, f"The théme {i % 7} of text {'abcab' * (i % 5)}\n") for i in range(40)]
    docs += [(50, None), (51, ""), (3, docs[3][1]), (None, "no id"), (52, "other words that were never seen")]
    got = score_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")).collect()
    want = [(i, held_out(i), *b, s) for (i, _), b, s in zip(docs, base(docs), direct(docs))]
    order = lambda r: (r[0] or 0, r[6])
    for r, w in zip(sorted((tuple(r) for r in got), key=order), sorted(want, key=order), strict=True):
        assert r[:5] == w[:5] and r[5:7] == pytest.approx(w[5:7], rel=1e-6)


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_words_of_any_length_and_script():
    texts = ["", " \t", "Word word\x0bWORD\x1cword", "a b\0 b a\0", "é É\u00a0é \u2028", "x" * 64 + " " + "x" * 65 + " " + "X" * 65,
             "12345678 123456789 12345678\0 1234567812345678"]
    texts = [t.encode() for t in texts]
    found = context_tree.words(texts)
    want = [Counter(t.lower().split() + [None]) for t in texts]
    got = [Counter() for _ in texts]
    for key, owners in zip(found.keys.tolist(), np.split(found.owner, found.first[1:])):
        for i in owners.tolist():
            got[i][key] += 1
    name = {}  # one key for each word, the same in all texts
    for text, mine, keys in zip(texts, want, got):
        assert sorted(mine.values()) == sorted(keys.values())
        for word in mine:
            alone = set(context_tree.words([word or b""]).keys.tolist()) - ({context_tree.END_WORD} if word else set())
            assert alone <= set(keys) and name.setdefault(word, alone) == alone
    assert len(set().union(*name.values())) == len(name)


def test_a_block_is_counted_and_scored_without_a_step_per_word():
    rng = np.random.default_rng(1)
    texts = [" ".join(map(str, rng.integers(0, 50_000, 500).tolist())).encode() for _ in range(300)]
    steps = 0

    def count(frame, event, arg):
        nonlocal steps
        steps += event in ("call", "c_call")

    sys.setprofile(count)
    try:
        keys, counts = context_tree.block_keys(texts, np.ones(len(texts), bool))
    finally:
        sys.setprofile(None)
    assert counts[keys < 0].sum() == 300 * 501
    assert steps < 10_000  # the texts have 150,000 words


def test_many_blocks_need_no_more_memory_than_one():
    keys = np.arange(20_000)
    packed, n = context_tree._pack(keys), np.ones(len(keys), np.int64).tobytes()
    parts = [0] * 500 + [3]

    def sent():
        for part in parts:
            yield pd.DataFrame({"part": [part], "keys": [packed], "n": [n]})

    def asking():
        yield pd.DataFrame({"block": [None], "part": [0], "keys": [packed], "values": [keys.astype(np.float32).tobytes()]})
        for block in range(500):
            yield pd.DataFrame({"block": [block], "part": [0], "keys": [context_tree._pack(keys[block::7])], "values": [None]})

    tracemalloc.start()
    totals = [(r.part, r.keys, np.frombuffer(r.n, np.int64)) for rows in context_tree.add_counts(sent()) for r in rows.itertuples()]
    answered = 0
    for rows in context_tree.answer_blocks(asking()):
        for r in rows.itertuples():
            assert np.array_equal(np.frombuffer(r.values, np.float32), keys[r.block::7])
            answered += 1
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(part, own == packed, set(n.tolist())) for part, own, n in totals] == [(0, True, {500}), (3, True, {1})]
    assert answered == 500 and peak < 100e6  # all blocks' keys and counts together take 160 MB
