"""Secret scanning; every credential here is made up."""

import re

import numpy as np

from tripspark.llm import secret_scan
from tripspark.llm.secret_scan import AFTER, INSIDE, STEP, CharCNN, candidates, find_secrets, train

PATTERNS = [("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 12),
            ("access", "AKIA[A-Z0-9]+", 0, 0, 18), ("hex", "[0-9a-f]+", 0, 0, 16)]


def plain(text):
    found = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, pattern, flags, group, least) in enumerate(PATTERNS)
             for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
    return [x for *_, x in sorted(found)]


def rows():
    rng = np.random.default_rng(1)
    value = lambda alphabet, n: "".join(rng.choice(list(alphabet), n))
    words = ["a", "responsibility", "the", "straightforwardness", "of", "été", "internationally-known", "plain"]
    out = []
    for i in range(600):
        text = " ".join(rng.choice(words, 30))
        secret = ["", f"password={value('0123456789abcdef', 18)}", f"AKIA{value('ABCDEFGH234567', 16)}",
                  f'é Api_Key": "{value("ABCxyz0189+/", 24)}"', f"token=short token=secret={value('abc', 12)}"][i % 5]
        out.append((i, f"{text} {secret} {text}"))
    return out + [(900, None), (901, ""), (902, "x" * 100_000), (None, "secret: 0123456789abcdef0"), (3, out[3][1]),
                  (903, f"the plain key {value('0123456789abcdefxyz', 30)} of the plain")]


def test_patterns_stay_and_the_network_adds(spark):
    docs = spark.createDataFrame([(*r, 1) for r in rows()], "doc_id long, text string, spans int")
    model = train(docs)
    got = find_secrets(docs, model).collect()
    assert len(got) == len(rows())
    by_text = {r.doc_id: r.spans for r in got}
    added = 0
    for doc_id, text in rows():
        spans = [f"{s.kind}:{s.start}:{s.stop}" for s in by_text[doc_id]]
        assert [s for s in spans if not s.startswith("model")] == plain(text)
        added += len(spans) > len(plain(text))
    assert added <= 12 and any(s.kind == "model" for s in by_text[903])


def test_a_key_deep_in_a_long_run_is_found(spark):
    key = "".join(np.random.default_rng(5).choice(list("0123456789abcdefxyz"), 30))
    docs = spark.createDataFrame([(i, t) for i, t in rows() if i is not None], "doc_id long, text string")
    path = "plain/straightforwardness/of/responsibility/the/internationally-known/"
    asked = spark.createDataFrame([(1, f"the {path}{key} of the plain"), (2, f"é {path}")], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in find_secrets(asked, train(docs)).collect()}
    assert got == {1: [("model", 4, 4 + len(path) + 30)], 2: []}


def test_windows_cover_runs_and_what_follows():
    for n in (12, 20, 21, 40, 41, 60, 61, 500):
        _, windows, _, at = candidates("-: " + "x" * n + " " * 30)
        assert at[0] == 3 and at[-1] + INSIDE >= 3 + n + AFTER and (np.diff(at) <= STEP).all() and len(windows) == len(at)


def test_threshold_keeps_the_recall_when_classes_overlap():
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 2000).astype(float)
    seen = np.where(rng.random(2000) < 0.15, 1 - y, y)  # some findings look like plain runs
    x = np.where(seen[:, None] == 1, rng.integers(2, 29, (2000, 60)), rng.integers(2, 10, (2000, 60))).astype(np.uint8)
    model = CharCNN().fit(x, y, 0.99)
    held = np.random.default_rng(0).permutation(2000)[:400]
    scores = model.score(x[held])
    assert np.mean(scores[y[held] == 1] >= model.threshold) >= 0.99
    assert model.precision == y[held][scores >= model.threshold].mean()


def test_without_findings_only_patterns_report(spark):
    docs = spark.createDataFrame([(1, "straightforwardness only")], "doc_id long, text string")
    assert find_secrets(docs, train(docs)).first().spans == []
    assert find_secrets(docs.limit(0), train(docs.limit(0))).count() == 0


def test_candidates_are_code_point_runs():
    assert candidates("é abcdefghijkl, short ABC_DEF-123=x.")[0] == [(2, 14), (22, 36)]


def test_every_window_is_learned_from_or_held_out(spark, monkeypatch):
    # words and passwords are random letters made up for the test
    rng = np.random.default_rng(2)
    value = lambda n: "".join(rng.choice(list("abcdefghijklmnopqrstuvw"), n))
    docs = [(i, f"the {value(20)} of {value(16)} {'password=' + value(14) if i % 4 == 0 else ''}") for i in range(6000)]
    seen, learned = [], []
    monkeypatch.setattr(secret_scan, "SHARD_ROWS", 4000)
    monkeypatch.setattr(secret_scan, "ROUND_ROWS", 1000)
    restore, calibrate = CharCNN.restore, CharCNN.calibrate
    monkeypatch.setattr(CharCNN, "restore", lambda self, state, steps: (learned.append(steps), restore(self, state, steps))[1])
    monkeypatch.setattr(CharCNN, "calibrate", lambda self, z, truth, n, recall: (seen.append(n.sum()), calibrate(self, z, truth, n, recall))[1])
    df = spark.createDataFrame(docs, "doc_id long, text string")
    windows = secret_scan.labelled_windows(df).count()
    model = train(df)
    assert windows > 13_000 and 0.18 * windows < seen[0] < 0.22 * windows
    assert learned == [7 * i for i in range(1, 9)]  # batches of 128 or more: 8000 windows for each of 3 networks
    assert model.threshold <= 1


def test_rounds_do_not_shuffle_the_windows_again(spark, monkeypatch):
    next_shuffles, restore = [], CharCNN.restore
    monkeypatch.setattr(CharCNN, "restore", lambda self, *state: (next_shuffles.append(spark.sparkContext._jsc.sc().newShuffleId()), restore(self, *state))[1])
    train(spark.createDataFrame(rows(), "doc_id long, text string"))
    assert len(next_shuffles) == secret_scan.ROUNDS
    assert (np.diff(next_shuffles) == 1).all()  # asking for an id takes one
