"""Lines dropped, against a plain count of every line."""

import random
import re
from collections import defaultdict

import pytest

from tripspark.llm import line_dedup
from tripspark.llm.line_dedup import LineRuns, drop_common_lines

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def plain(docs):
    holders = defaultdict(list)
    for doc_id, text in docs:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or doc_id == max(holders[key(x)])]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


@pytest.mark.parametrize("seed,broadcast", [(1, 10_000), (2, 3)])
def test_against_plain_count(spark, monkeypatch, seed, broadcast):
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", broadcast)
    rng = random.Random(seed)
    lines = [c * n for c in "aBé" for n in (1, 38, 39, 40, 41, 300)] + ["", "\xa0" + "x" * 39, " " * 50, "İ" * 40]
    spell = [str.upper, str.lower, lambda s: f"\t{s} \r", lambda s: s, lambda s: s + "\x0b"]
    text = lambda n: "\n".join(rng.choice(spell)(rng.choice(lines)) if rng.random() < 0.6 else f"{rng.random()} " * 3
                               for _ in range(n))
    docs = [(i, text(rng.randint(0, 9))) for i in range(-20, 60)] + [(100, None), (101, ""), (102, text(5000))]
    got = drop_common_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(11))
    assert sorted(tuple(r) for r in got.collect()) == plain(docs)


def test_rows_without_or_with_the_same_id(spark):
    line = "a line that is long enough to be counted at all"
    docs = [(None, line, 1), (None, line, 2), (None, f"{line}\nx", 3), (7, line, 4), (7, f"y\n{line}", 5)]
    df = spark.createDataFrame(docs, "doc_id long, text string, n_lines int").withColumnRenamed("n_lines", "line")
    got = {r["line"]: (r["text"], r["n_dropped"]) for r in drop_common_lines(df).collect()}
    assert got == {1: ("", 1), 2: ("", 1), 3: ("x", 1), 4: (line, 0), 5: (f"y\n{line}", 0)}
    nameless = spark.createDataFrame([(None, line)] * 6, "doc_id long, text string")
    assert [r["text"] for r in drop_common_lines(nameless).collect()] == [line] * 6
    assert drop_common_lines(df.limit(0)).columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    assert drop_common_lines(df.limit(0)).count() == 0


def test_runs_are_disjoint_and_levelled(spark):
    runs, total = LineRuns(spark), 7
    for i in range(total):  # lines i to i + 4 in batch i
        runs.add(spark.createDataFrame([(i, bytes([i + k])) for k in range(5)], "doc_id long, line binary"))
    assert [len(level) for level in runs.levels] == [1, 2]
    hashes = [r["line"] for level in runs.levels for run in level for r in run.collect()]
    assert len(hashes) == len(set(hashes)) == total + 4
    assert {(r["line"][0], r["docs"], r["keep_id"]) for r in runs.common(5).collect()} == {(4, 5, 4), (5, 5, 5), (6, 5, 6)}
