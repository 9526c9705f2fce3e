"""Repeated passages against a count of every string."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tripspark.llm.repeated_passages import remove_repeats, suffix_array


@pytest.mark.parametrize("letters", [1, 2, 5, 256])
def test_suffix_array(letters):
    rng = random.Random(letters)
    data = bytes(rng.randrange(letters) for _ in range(700)) * 2 + b"\0\0ab"
    order = suffix_array(np.frombuffer(data, np.uint8), 60).tolist()
    assert sorted(order) == list(range(len(data)))
    keys = [data[i:i + 60] for i in order]
    assert keys == sorted(keys)


def plain(docs, length):
    texts = [(t or "").encode() for _, t in docs]
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), t in zip(docs, texts):
        gone = [False] * (len(t) + 1)
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(a and not b for a, b in zip(gone, gone[1:]))
        out.append((doc_id or 0, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("length, split_bytes", [(400, 1 << 24), (48, 1 << 24), (400, 2000)])
def test_against_plain_count(spark, length, split_bytes):
    rng = random.Random(length)
    text = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passages = [text(n) for n in (30, 60, 395, 420, 900)]
    docs = [(i, text(rng.randint(0, 300)) + rng.choice(passages) + text(rng.randint(0, 300)) + rng.choice(passages)) for i in range(50)]
    docs += [(60, docs[3][1]), (61, None), (62, ""), (63, "ab" * 700), (64, docs[4][1] + "x"), (None, passages[4]), (5, docs[5][1]), (5, text(500))]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, source int").repartition(3)
    got = [(r.doc_id or 0, *r[1:5]) for r in remove_repeats(df, length, split_bytes).collect()]
    assert sorted(got) == plain(docs, length)


@pytest.mark.parametrize("split_bytes", [1 << 24, 500])
def test_periodic_passages_of_one_document(spark, split_bytes):
    rng = random.Random(7)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    docs = [(1, text(90) + "-" * 450 + text(90)), (2, text(30) + (text(120) * 5)[:599] + text(24)), (3, "one line\n" * 50),
            (4, text(700)), (5, "=" * 400)]
    got = [tuple(r[:5]) for r in remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), 400, split_bytes).collect()]
    assert sorted(got) == plain(docs, 400)
    assert [n_removed > 0 for _, _, n_removed, *_ in sorted(got)] == [True, True, True, False, False]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
