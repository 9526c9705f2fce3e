"""Contaminated words against a plain search for every window."""

import hashlib
import random
import re

import pytest

from tripspark.llm.decontamination import contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add("" if item is None else str(item))
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id or 0, len(w), len(hit), len(found), digest, bool(hit)))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_against_plain_search(spark, seed):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "été", "a1", "Über", "x", "and"]  # few words, so that windows repeat
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 3, 9, 10, 14]))) for i in range(25)] + [(3, text(12)), (None, text(11)), (77, None), (78, "!?")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(40)]
    docs += [(100 + i, f"{text(8)} {items[i][1].upper()} {text(8)}") for i in range(25)]
    docs += [(200, None), (201, ""), (200, items[5][1]), (None, items[4][1]), (202, text(3000) + items[5][1])]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = contamination(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, *r[1:]) for r in got) == plain(docs, items)


def test_empty_tables_and_kept_columns(spark):
    docs = spark.createDataFrame([(1, "one two three four", "x"), (2, "five six", "y")], "doc_id long, text string, window string")
    items = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    assert [tuple(r) for r in drop_contaminated(docs, items).collect()] == [(2, "five six", "y")]
    assert drop_contaminated(docs, items.limit(0)).count() == 2
    assert contamination(docs.limit(0), items).count() == 0
