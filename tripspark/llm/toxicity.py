"""Toxicity scores that see through disguised spelling.

Disguises (look-alike characters, letters spelled apart, stretched letters) are treated as a
noisy channel. A suspicious span becomes a lattice of the letters each character may stand for,
and a Viterbi search picks the spelling that a character trigram model of the corpus finds most
likely. Letters spelled apart do not show where words end, so they are cut into the likeliest
words of the corpus. Restored texts are then scored by a logistic model over words and word beginnings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.tables import id_remainder, settle
from tripspark.session import broadcast_if_small

# letters that each look-alike character may stand for
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
LETTER = r"[^\W\d_]"
LEET = re.escape("".join(LOOKALIKES))
SPELLED_APART = re.compile(rf"(?<!\w)(?:[\w{LEET}][ .*_\-]){{2,}}[\w{LEET}](?!\w)")
BETWEEN = re.compile(r"[ .*_\-]")
RUN = re.compile(rf"[\w{LEET}]+")
LOOKALIKE = re.compile(rf"{LETTER}[{LEET}]+{LETTER}|[{LEET}]{LETTER}{{2}}")
STRETCHED = re.compile(rf"({LETTER})\1\1")
SUSPECT = re.compile(rf"[{LEET}]|(.)\1\1")
TOKEN, PLAIN_RUN = re.compile(r"\S+"), re.compile(r"\w+")
MAX_CACHED = 40
"""Longer spans rarely occur again, so they are decoded each time instead of filling the cache."""
WORDS = re.compile(rf"{LETTER}+")
MAX_KNOWN = 400_000
MAX_WORDS, MAX_LETTERS, RARE = 50_000, 20, 1_000_000
WORD_COST = 4.0
"""What each further word costs: most runs of single letters spell one word."""
BOUNDARY, OTHER, SYMBOLS = 26, 27, 28
SWAP_COST, DROP_COST = 0.5, 0.2
STEMS = (4, 5, 6)
PREDICT_AT = 0.3
MAX_BROADCAST_LABELS = 1_000_000


def _symbol(letter: str) -> int:
    code = ord(letter) - 97
    return code if 0 <= code < 26 else OTHER


def letter_trigrams(docs: DataFrame) -> np.ndarray:
    """Log probabilities [a, b, c] of letter c after a, b, counted over all texts.

    The table has 28 x 28 x 28 cells however large the corpus: a-z, word boundary, other letters.
    """
    symbols = np.full(256, OTHER, np.int32)  # bytes of other letters
    symbols[:128] = BOUNDARY
    for i in range(26):
        symbols[97 + i] = symbols[65 + i] = i

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                s = symbols[np.frombuffer(f" {text or ''} ".encode("utf-8", "replace"), np.uint8)]
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"cell": seen, "n": total[seen]})

    table = np.full(SYMBOLS**3, 0.1)
    for cell, n in docs.select("text").mapInPandas(count, "cell long, n long").groupBy("cell").sum("n").collect():
        table[cell] += n
    table = table.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(table / table.sum(2, keepdims=True))


def common_words(docs: DataFrame) -> dict[str, int]:
    """How often each of the ``MAX_WORDS`` commonest words occurs; one in ``RARE`` words must be it."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    counts = words.filter(F.length("word").between(1, MAX_LETTERS)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = settle(counts, "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    counts = counts.filter(F.col("n") * RARE >= total)  # few, however many words the corpus has
    return {r["word"]: r["n"] for r in counts.orderBy(F.desc("n"), "word").limit(MAX_WORDS).collect()}


class Restorer:
    """Rewrites the disguised spans of a text in plain letters."""

    def __init__(self, trigrams: np.ndarray, words: dict[str, int] | None = None):
        total = math.log(sum((words or {}).values()) + 1)
        self.__setstate__(((-trigrams).tolist(), {w: total - math.log(n) for w, n in (words or {}).items()}, total))

    def __getstate__(self) -> tuple:
        return self.cost, self.words, self.unknown

    def __setstate__(self, state: tuple) -> None:  # each Python worker keeps a cache of its own
        self.cost, self.words, self.unknown = state
        self.known: dict = {}  # features by token, for one choice of features
        self.cached = lru_cache(maxsize=100_000)(self._decode)

    def decode(self, span: str) -> str:
        return self.cached(span) if len(span) <= MAX_CACHED else self._decode(span)

    def _decode(self, span: str) -> str:
        """The cheapest path through the lattice of ``span``: Viterbi over the last two letters."""
        # (letter before last, last, its character) -> (cost, path); a path is its last character and the path before
        best: dict = {(BOUNDARY, BOUNDARY, ""): (0.0, None)}
        for char in span:
            letters = LOOKALIKES.get(char, "")
            steps: dict = {}
            for (a, b, last), (cost, path) in best.items():
                options = [(letter, SWAP_COST) for letter in letters]
                if char.isalpha():
                    options.append((char, 0.0))
                for letter, extra in options:
                    c = _symbol(letter)
                    total = cost + extra + self.cost[a][b][c]
                    key = (b, c, letter)
                    if key not in steps or total < steps[key][0]:
                        steps[key] = (total, (letter, path))
                if not options or char == last or (last and last in letters):  # a separator, or a letter stretched
                    key, total = (a, b, last), cost + DROP_COST
                    if key not in steps or total < steps[key][0]:
                        steps[key] = (total, path)
            best = steps
        path = min(((cost + self.cost[a][b][BOUNDARY], path) for (a, b, _), (cost, path) in best.items()), key=itemgetter(0))[1]
        letters = []
        while path:
            letter, path = path
            letters.append(letter)
        return "".join(reversed(letters))

    def _part(self, letters: str) -> str:
        """``letters`` cut into the likeliest words; what is no known word costs more with each letter."""
        best = [(0.0, 0)]  # cost, and start of the last word, by end
        for end in range(1, len(letters) + 1):
            best.append(min((best[start][0] + WORD_COST + self.words.get(letters[start:end], self.unknown + 2.3 * (end - start)), start)
                            for start in range(max(0, end - MAX_LETTERS), end)))
        words, end = [], len(letters)
        while end:
            start = best[end][1]
            words.append(letters[start:end])
            end = start
        return " ".join(reversed(words))

    def _spelled(self, span: str) -> str:
        if not WORDS.search(span):  # numbers
            return span
        letters = BETWEEN.sub("", span)
        return self._part(self.decode(letters) if SUSPECT.search(letters) else letters)

    def _join(self, text: str | None) -> str:
        return SPELLED_APART.sub(lambda m: self._spelled(m[0]), (text or "").lower())

    def _run(self, run: str) -> str:
        """A run of letters and look-alikes restored; each search reads it once, however long it is."""
        if LOOKALIKE.search(run):
            head = run[:WORDS.search(run).start()].rstrip("".join(LOOKALIKES))
            return head + self.decode(run[len(head):])
        return PLAIN_RUN.sub(lambda m: self.decode(m[0]) if STRETCHED.search(m[0]) else m[0], run)

    def _token(self, token: str) -> str:
        return RUN.sub(lambda m: self._run(m[0]), token) if SUSPECT.search(token) else token

    def __call__(self, text: str | None) -> str:
        return TOKEN.sub(lambda m: self._token(m[0]), self._join(text))

    def features(self, text: str | None, chosen: Callable[[str], bool] = lambda feature: True) -> set[str]:
        """Distinct words of the restored text, and their first letters marked by a hyphen, that are ``chosen``."""
        found: set[str] = set()
        for token in set(self._join(text).split()):
            if token not in self.known:
                if len(self.known) >= MAX_KNOWN:
                    self.known.clear()
                words = WORDS.findall(self._token(token))
                own = [*words, *(w[:n] + "-" for w in words for n in STEMS if len(w) >= n)]
                self.known[token] = tuple(filter(chosen, own))
            if self.known[token]:
                found.update(self.known[token])
        return found


def learn_weights(labelled: DataFrame, restore: Restorer, max_features: int = 5000, min_toxic: int = 8,
                  max_rows: int = 100_000) -> dict[str, float]:
    """Logistic weights by feature, with the intercept under ``""``.

    Features are the ``max_features`` most tied to toxic rows among all labelled rows, each in at least
    ``min_toxic`` toxic rows, or in a quarter of them where there are few. The weights are fitted on at most ``max_rows`` labelled rows, taken in order of a hash of the text.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())

        def flush() -> pd.DataFrame:
            rows = pd.DataFrame({"feature": pd.Series([*seen[0], *seen[1]], dtype=object),
                                 "toxic": [0] * len(seen[0]) + [1] * len(seen[1]),
                                 "n": [*seen[0].values(), *seen[1].values()]})
            seen[0].clear(), seen[1].clear()
            return rows

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update(restore.features(text))
                if len(seen[0]) + len(seen[1]) > 500_000:
                    yield flush()
        yield flush()

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    clean, toxic = max(totals.get(0, 0), 1), max(totals.get(1, 0), 1)
    prior = math.log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 99))  # about 1 % where no label says otherwise
    counts = (labelled.mapInPandas(count, "feature string, toxic int, n long").groupBy("feature")
              .agg(F.sum(F.expr("n * toxic")).alias("hits"), F.sum(F.expr("n * (1 - toxic)")).alias("misses"))
              .filter(F.col("hits") >= min(min_toxic, math.ceil(toxic / 4))))
    # how much commoner a feature is in toxic rows, weighed by how many have it
    lift = F.log((F.col("hits") + 0.5) / (toxic + 1)) - F.log((F.col("misses") + 0.5) / (clean + 1))
    chosen = (counts.withColumn("lift", lift).filter("lift > 1.5")
              .orderBy(F.desc(F.col("lift") * F.col("hits")), "feature").limit(max_features).collect())
    index = {r["feature"]: i for i, r in enumerate(chosen)}
    if not index:
        return {"": prior}

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[index[f] for f in restore.features(t, index.__contains__)] for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "found": found, "order": batch["order"]})

    rows = (labelled.withColumn("order", F.xxhash64("text")).mapInPandas(present, "toxic int, found array<int>, order long")
            .orderBy("order").limit(max_rows).select("toxic", "found").toPandas())
    y = rows["toxic"].to_numpy(float)
    col = np.concatenate([np.asarray(x, np.int64) for x in rows["found"]])
    row = np.repeat(np.arange(len(y)), rows["found"].map(len))
    weights, bias, step = np.zeros(len(index)), prior, np.zeros(len(index))
    scale = np.bincount(col, minlength=len(index)) / 4 * np.maximum(1, np.bincount(row, minlength=len(y)).mean() * 2) + 1.0
    for _ in range(500):  # gradient steps, each feature scaled by its own curvature, with momentum
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, weights[col], len(y)), -30, 30)))
        grad = np.bincount(col, (p - y)[row], len(index)) + weights
        step = 0.8 * step - grad / scale
        weights, bias = weights + step, bias - (p - y).mean()
    return {"": float(bias)} | {f: float(weights[i]) for f, i in index.items()}


def score_documents(docs: DataFrame, labels: DataFrame, predict_at: float = PREDICT_AT) -> DataFrame:
    """``docs`` with held_out, score and predicted added (columns of those names are replaced).

    ``labels`` has doc_id and toxic (0 or 1). A quarter of the ids, those whose hash leaves 2
    modulo 4, is never learned from. An id with several labels is toxic if one of them says so. Null texts score as empty ones; without labels every text
    gets the same score.
    """
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    marks = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    labelled = (docs.filter(~held_out).select("doc_id", "text")
                .join(broadcast_if_small(marks, MAX_BROADCAST_LABELS), "doc_id").select("text", "toxic"))
    restore = Restorer(letter_trigrams(docs), common_words(docs))
    weights = learn_weights(labelled, restore)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            total = [weights[""] + sum(weights[f] for f in restore.features(t, weights.__contains__)) for t in batch]
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))), dtype=float)

    scored = docs.withColumn("score", score("text"))
    return scored.withColumns({"held_out": held_out, "predicted": (F.col("score") >= predict_at).cast("int")})
