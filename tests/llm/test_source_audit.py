"""Source differences against plain counting, and the packed sort against Python's."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripspark.llm import source_audit
from tripspark.llm.source_audit import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(docs):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    out = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= 30]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        shares, whole = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s, p in shares.items():
            pair = [(sum(abs(p[t] - q[t]) for t in kept), o) for o, q in shares.items() if o != s]
            term = [(p[t] - whole[t], t) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, rows in (("pair", pair), ("term", term)):
                rows = sorted(rows, key=lambda r: (-r[0], r[1].encode()))[:None if part == "pair" else 50]
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(rows, 1)]
    return sorted(out)


def made_up_documents(seed):
    rng = random.Random(seed)
    size = [1, 2, 7, 8, 9, 15, 16, 17, 31, 32, 33, 70]
    words = ["".join(rng.choice("abZé語ß") for _ in range(rng.choice(size))) for _ in range(150)]
    text = lambda: "".join(rng.choice(words[rng.randint(0, 99):]) + rng.choice([" ", "1", "\x00", "\n_", "@"]) for _ in range(60))
    docs = [(text(), rng.choice(["en", "en", "en", None, "de"]), rng.choice("aabcÖ")) for _ in range(400)]
    return docs + [(None, "en", "silent"), ("", None, None), ("rare words", "xx", "a"), (None, "xx", "b"), ("x" * 70_000, "en", "a")]


@pytest.mark.parametrize("seed,cells,chunk", [(1, 1 << 18, 1 << 22), (2, 100, 2000)])
def test_against_plain_counting(spark, monkeypatch, seed, cells, chunk):
    monkeypatch.setattr(source_audit, "BLOCK_CELLS", cells)
    monkeypatch.setattr(source_audit, "CHUNK_BYTES", chunk)
    docs = made_up_documents(seed)
    df = spark.createDataFrame(docs, "text string, lang string, source string").repartition(3)
    assert sorted(tuple(r) for r in source_divergence(df).collect()) == plain(docs)
    assert source_divergence(df.limit(0)).count() == 0


def test_packed_terms_sort_like_bytes():
    rng = random.Random(3)
    terms = [bytes(rng.choice(b"ab\xc3\xff") for _ in range(rng.randint(9, 16))) for _ in range(500)]
    data = np.frombuffer(b"".join(terms) + b" " * 17, np.uint8)
    length = np.array([len(t) for t in terms])
    start = np.cumsum(length) - length
    order = source_audit.radix_order([source_audit.pack(data, start + at, length - at) for at in (0, 8)])
    assert [terms[i] for i in order] == sorted(terms)


def test_counts_are_merged_and_travel_once(spark, monkeypatch):
    docs = [(f"the same words {'ab'[i % 2]}", "en", "ab"[i % 2]) for i in range(400)]
    df = spark.createDataFrame(docs, "text string, lang string, source string").coalesce(1)
    monkeypatch.setattr(source_audit, "CHUNK_BYTES", 100)
    batches = df.select("lang", "source", "text").toArrow().to_batches()
    assert sum(b.num_rows for b in source_audit.merge_counts(source_audit._count(iter(batches)))) == 10
    counts = source_audit.term_counts(df)
    by_lang = counts.withColumn("all", F.sum("docs").over(Window.partitionBy("lang", "term")))
    assert {(r.source, r.term, r.n, r.all) for r in by_lang.collect()} >= {("a", "same", 200, 400), ("b", "b", 200, 200), ("a", "", 0, 0)}
    assert by_lang._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    assert by_lang._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange hashpartitioning") == 1
