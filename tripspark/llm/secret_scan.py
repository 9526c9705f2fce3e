"""Secrets in text: fixed patterns, and a character convolutional network for the rest.

Every run of at least ``MIN_RUN`` characters that values are made of is a candidate. Those that
a fixed pattern covers are labelled findings; a small network learns from all of them, and from all
plain runs, what a secret and its surroundings look like. Each task trains on its own share of the
windows, and the networks are averaged after every round. The network then scores every candidate, a long one
in overlapping windows of which the highest score counts. The
threshold finds the wanted share of findings it has not seen, and lies halfway from the least of
these to the next plain run below.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.tables import settle

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{14,}"), re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED, MIN_RUN = 12, 12
KINDS = ("assign", "access", "hex", "model")

# classes of code points: 0 padding, 1 other, 2-27 letters, 28 digit, then signs and space
SIGNS = "+/_.=-:\"' "
CLASSES = np.ones(129, np.uint8)  # 128 stands for everything beyond ASCII
for _i in range(26):
    CLASSES[97 + _i] = CLASSES[65 + _i] = 2 + _i
CLASSES[48:58] = 28
for _i, _c in enumerate(SIGNS):
    CLASSES[ord(_c)] = 29 + _i
N_CONTEXT = 29 + len(SIGNS)
N_CLASSES = 2 * N_CONTEXT  # the run's own characters have classes apart from those around it
VALUE = np.zeros(129, bool)
VALUE[[*range(48, 58), *range(65, 91), *range(97, 123), *map(ord, "+/_.=-")]] = True
BEFORE, INSIDE, AFTER, STEP = 20, 40, 20, 20
"""A window has ``BEFORE`` characters and then ``INSIDE``; the last one of a run reaches ``AFTER`` characters past it."""

ROUNDS, ROUND_ROWS, SHARD_ROWS = 8, 10_000, 40_000
"""Networks learn from up to ``ROUND_ROWS`` windows between averages, each from about ``SHARD_ROWS`` in all: every window has its turn."""
FINE = 256
"""Held-out outputs are counted in steps of 1 / ``FINE``."""


def base_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(start, position in KINDS, end) of the fixed patterns; ``runs`` are the text's candidates."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED] if "=" in text or ":" in text else []
    for start, end in runs:  # the other two patterns match inside runs only
        spans += [(m.start(), k, m.end()) for k, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text, start, end)]
    return sorted(spans)


def candidates(text: str) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray, np.ndarray]:
    """The runs of value characters of a text, and the windows over them: classes, run and first inner position of each."""
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 128)
    edges = np.flatnonzero(np.diff(VALUE[codes].view(np.int8), prepend=0, append=0))
    start, end = edges[::2], edges[1::2]
    long = end - start >= MIN_RUN
    start, end = start[long], end[long]
    beyond = np.maximum(0, end - start + AFTER - INSIDE)  # what the first window leaves out
    n = -(-beyond // STEP) + 1
    run = np.repeat(np.arange(len(start)), n)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    at = start[run] + np.minimum(nth * STEP, beyond[run])
    padded = np.concatenate([np.zeros(BEFORE, np.uint8), CLASSES[codes], np.zeros(INSIDE, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, BEFORE + INSIDE)[at]
    place = np.arange(-BEFORE, INSIDE, dtype=np.int8)
    first, last = (np.clip(edge[run] - at, -BEFORE, INSIDE).astype(np.int8)[:, None] for edge in (start, end))
    windows += ((place >= first) & (place < last)).view(np.uint8) * np.uint8(N_CONTEXT)
    return list(zip(start.tolist(), end.tolist())), windows, run, at


def window_labels(length: int, runs: list[tuple[int, int]], run: np.ndarray, at: np.ndarray, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """1 for windows that hold a finding or much of one, 0 for those without, -1 where too little of it shows."""
    covered = np.zeros(length + 1, np.int64)
    for start, _, end in spans:
        covered[start + 1:end + 1] = 1
    covered = np.cumsum(covered)
    ends = np.array([end for _, end in runs], np.int64)
    shown = covered[np.minimum(at + INSIDE, ends[run])] - covered[at]
    return np.where(shown >= MIN_RUN, 1, np.where(shown == 0, 0, -1))


class CharCNN:
    """Embedding, one convolution, maxima before and inside the run, logistic output."""

    WIDTH, EMBED, FILTERS = 5, 8, 16

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"embed": (N_CLASSES, self.EMBED), "conv": (self.WIDTH * self.EMBED, self.FILTERS), "shift": (self.FILTERS,),
                  "out": (2 * self.FILTERS,), "bias": (1,)}
        self.p = {k: (rng.normal(0, 0.3, s)).astype(np.float32) for k, s in shapes.items()}
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        self.steps = 0
        self.scale, self.offset, self.threshold = 1.0, 0.0, 0.5
        self.precision = float("nan")  # at the threshold, among the held-out windows

    def _forward(self, x: np.ndarray) -> tuple:
        wide = np.lib.stride_tricks.sliding_window_view(x, self.WIDTH, 1)
        columns = self.p["embed"][wide].reshape(len(x), wide.shape[1], -1)
        maps = columns @ self.p["conv"] + self.p["shift"]
        cut = BEFORE - self.WIDTH + 1
        best = np.stack([maps[:, :cut].argmax(1), maps[:, cut:].argmax(1) + cut], 1)
        pooled = np.maximum(np.take_along_axis(maps, best, 1), 0).reshape(len(x), -1)
        return wide, columns, best, pooled, pooled @ self.p["out"] + self.p["bias"]

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([self._forward(x[i:i + 2048])[4] for i in range(0, len(x), 2048)] or [np.zeros(0, np.float32)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability that each run is a secret."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.raw(x).astype(float) + self.offset, -30, 30)))

    def learn(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator, rate: float = 0.01) -> None:
        """One pass over the rows; findings, which are rarer, weigh as much in all as plain runs."""
        share = np.clip(y.mean(), 0.01, 0.99) if len(y) else 0.5
        weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
        for part in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            wide, columns, best, pooled, z = self._forward(x[part])
            dz = ((1 / (1 + np.exp(-np.clip(z, -30, 30)))) - y[part]) * weight[part] / len(part)
            dz = dz.astype(np.float32)
            dpool = (dz[:, None] * self.p["out"] * (pooled > 0)).reshape(len(part), 2, self.FILTERS)
            rows = np.arange(len(part))[:, None, None]
            chosen = columns[rows, best]  # the columns at each maximum
            grad = {"out": pooled.T @ dz, "bias": dz.sum(keepdims=True), "shift": dpool.sum((0, 1)),
                    "conv": np.einsum("nsfc,nsf->cf", chosen, dpool, optimize=True), "embed": np.zeros_like(self.p["embed"])}
            back = (dpool[..., None] * self.p["conv"].T).reshape(-1, self.EMBED)
            np.add.at(grad["embed"], wide[rows, best].ravel(), back)
            self.steps += 1
            for k, g in grad.items():  # Adam
                self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
                self.square[k] = 0.99 * self.square[k] + 0.01 * g * g
                self.p[k] -= rate * (self.mean[k] / (1 - 0.9**self.steps)) / (np.sqrt(self.square[k] / (1 - 0.99**self.steps)) + 1e-6)

    def state(self) -> np.ndarray:
        """Weights and their running gradients, as one array."""
        return np.concatenate([v.ravel() for part in (self.p, self.mean, self.square) for v in part.values()])

    def restore(self, state: np.ndarray, steps: int) -> None:
        at, self.steps = 0, steps
        for part in (self.p, self.mean, self.square):
            for k, v in part.items():
                part[k] = state[at:at + v.size].reshape(v.shape).astype(np.float32)
                at += v.size

    def calibrate(self, z: np.ndarray, truth: np.ndarray, n: np.ndarray, recall: float) -> None:
        """Fit probabilities, and set the threshold, on ``n`` unseen rows for each output and label."""
        for _ in range(300):  # Platt scaling
            error = (1 / (1 + np.exp(-np.clip(self.scale * z + self.offset, -30, 30))) - truth) * n / max(n.sum(), 1)
            self.scale, self.offset = max(0.05, self.scale - 0.1 * float((error * z).sum())), self.offset - 0.1 * float(error.sum())
        scores = 1 / (1 + np.exp(-np.clip(self.scale * z + self.offset, -30, 30)))
        order = np.argsort(z)
        order = order[truth[order] == 1]
        below = np.cumsum(n[order])
        if len(order):
            least = z[order[np.searchsorted(below, int(below[-1] * (1 - recall)), "right")]]
            plain = z[(truth == 0) & (z < least)].max(initial=-np.inf)
            middle = (least + plain) / 2 if np.isfinite(plain) else least  # no plain run lies between: leave room for other secrets
            self.threshold = float(1 / (1 + np.exp(-np.clip(self.scale * middle + self.offset, -30, 30))))
            found = scores >= self.threshold
            self.precision = float((n * truth)[found].sum() / n[found].sum())
        else:
            self.threshold = 1.1

    def fit(self, x: np.ndarray, y: np.ndarray, recall: float, epochs: int = ROUNDS, seed: int = 0) -> CharCNN:
        """Learn from four fifths of rows in memory; calibrate, and set the threshold, on the rest."""
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(x))
        held, own = order[:len(x) // 5], order[len(x) // 5:]
        for _ in range(epochs):
            self.learn(x[own], y[own], rng)
        self.calibrate(self.raw(x[held]).astype(float), y[held], np.ones(len(held)), recall)
        return self


def labelled_windows(docs: DataFrame) -> DataFrame:
    """window and label of every distinct window that holds a finding, or none."""
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for text in batch["text"]:
                runs, around, run, at = candidates(text or "")
                own = window_labels(len(text or ""), runs, run, at, base_spans(text or "", runs))
                found.update((w.tobytes(), k) for w, k in zip(around[own >= 0], own[own >= 0].tolist()))
            yield pd.DataFrame(list(found), columns=["window", "label"])

    return docs.select("text").mapInPandas(label, "window binary, label int").distinct()


def _rows(windows: bytes, labels: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(windows, np.uint8).reshape(-1, BEFORE + INSIDE), np.frombuffer(labels, np.uint8).astype(float)


def train(docs: DataFrame, recall: float = 0.99) -> CharCNN:
    """A network that learned from all findings and plain runs but a fifth, which sets its threshold."""
    windows = settle(labelled_windows(docs), "secret-windows")
    model, counts = CharCNN(), dict(windows.groupBy("label").count().collect())
    if len(counts) < 2:  # nothing to learn from: only the patterns report
        model.threshold = 1.1
        return model
    shards = -(-sum(counts.values()) * 4 // (5 * SHARD_ROWS))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["window", "label"]).sample(frac=1, random_state=0)  # mixed, but reruns agree
        return pd.DataFrame({"part": rows["part"].iloc[:1], "windows": [b"".join(rows["window"])], "labels": [rows["label"].to_numpy(np.uint8).tobytes()]})

    place = F.pmod(F.xxhash64("window"), F.lit(5 * shards))  # a fifth is held out, in parts below zero
    packed = settle(windows.withColumn("part", F.when(place < shards, -1 - place).otherwise(place % shards)).groupBy("part")
                    .applyInPandas(pack, "part long, windows binary, labels binary"), "secret-shards")
    own_rows = packed.filter("part >= 0").repartition(shards).persist(StorageLevel.DISK_ONLY)  # dealt out once for all rounds
    for turn in range(ROUNDS):
        def learn(batches: Iterator[pd.DataFrame], start: CharCNN = model, turn: int = turn) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for part, *rows in batch.itertuples(index=False):
                    x, y = _rows(*rows)
                    own = copy.deepcopy(start)
                    now = (np.arange(min(len(x), ROUND_ROWS)) + turn * ROUND_ROWS) % len(x)
                    own.learn(x[now], y[now], np.random.default_rng([turn, part]))
                    yield pd.DataFrame({"part": [part], "n": [len(now)], "steps": [own.steps], "state": [own.state().tobytes()]})

        learned = sorted(own_rows.mapInPandas(learn, "part long, n long, steps long, state binary").collect())
        if learned:
            states = np.stack([np.frombuffer(r.state, np.float32) for r in learned])
            model.restore(np.average(states, 0, [r.n for r in learned]), max(r.steps for r in learned))
    own_rows.unpersist()

    def held_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, *rows in batch.itertuples(index=False):
                x, y = _rows(*rows)
                yield pd.DataFrame({"z": np.floor(np.clip(model.raw(x), -99, 99) * FINE).astype(int), "label": y.astype(int)})

    seen = (packed.filter("part < 0").repartition(shards).mapInPandas(held_out, "z int, label int")
            .groupBy("z", "label").count().orderBy("z", "label").collect())
    z, truth, n = np.array(seen, float).reshape(-1, 3).T
    model.calibrate(z / FINE, truth, n, recall)
    return model


def find_secrets(docs: DataFrame, model: CharCNN) -> DataFrame:
    """One row per document: doc_id and spans, an array of (start, kind, stop) in code points.

    All spans of the patterns are there, and those runs that the network finds and no pattern
    touches. A null text has none.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, around, runs_of, owners, n = [], [], [], [], 0
            for text in batch["text"]:
                runs, windows, run, _ = candidates(text or "")
                found.append(base_spans(text or "", runs))
                around.append(windows)
                runs_of.append(runs)
                owners.append(run + n)
                n += len(runs)
            scores = np.zeros(n)
            if n:
                np.maximum.at(scores, np.concatenate(owners), model.score(np.concatenate(around)))
            at = 0
            for spans, runs in zip(found, runs_of):
                own = np.flatnonzero(scores[at:at + len(runs)] >= model.threshold).tolist()
                at += len(runs)
                patterns = list(spans)
                spans += [(runs[i][0], 3, runs[i][1]) for i in own
                          if not any(s < runs[i][1] and runs[i][0] < e for s, _, e in patterns)]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "spans": [[{"start": s, "kind": KINDS[k], "stop": e} for s, k, e in sorted(x)] for x in found]})

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, spans array<struct<start:int,kind:string,stop:int>>")
