"""Toxicity: restored spelling, and accuracy on held-out documents."""

import os
import time
import zlib

import numpy as np
import pytest

from tests.conftest import data_root
from tripspark.llm import queries
from tripspark.llm.toxicity import BOUNDARY, DROP_COST, LOOKALIKES, SWAP_COST, Restorer, _symbol, common_words, letter_trigrams, score_documents

PLAIN = "you are an idiot and a stupid loser , this is trash from the clown "


@pytest.fixture(scope="module")
def restore(spark):
    docs = spark.createDataFrame([(PLAIN * 20,)], "text string")
    return Restorer(letter_trigrams(docs), common_words(docs))


@pytest.mark.parametrize("disguised, plain", [  # invented spellings
    ("1d10t", "idiot"), ("l0s3r", "loser"), ("s t u p i d", "stupid"), ("tr@sh", "trash"), ("idiooooot", "idiot"),
    ("c.l.o.w.n", "clown"), ("$tupid", "stupid"), ("i d 1 o t", "idiot"), ("l 0 s e r", "loser"), ("$.t.u.p.1.d", "stupid"),
    ("a s t u p i d", "a stupid"), ("s t u p 1 d l 0 s e r", "stupid loser")])
def test_restores_disguised_words(restore, disguised, plain):
    assert restore(f"you {disguised} there") == f"you {plain} there"


def test_restores_long_disguises(restore):  # invented spellings
    assert restore("you " + " ".join("stupididiotandloserfromthetrash") + " there") == "you stupid idiot and loser from the trash there"
    assert restore("you idi" + "o" * 20_000 + "t there") == "you idiot there"


@pytest.mark.parametrize("token", ["7" * 1_000_000, "_" * 1_000_000, "ab" * 500_000 + "3x", "1234567890" * 100_000 + "x"])
def test_long_tokens_take_seconds(restore, token):
    start = time.process_time()
    restore.features(f"you {token} there")
    assert time.process_time() - start < 60  # a search that starts again at every character takes hours


def all_spellings(restore, span):
    """Every way to read ``span``, with its cost, cheapest first."""
    def read(at, letters):
        if at == len(span):
            marks = [BOUNDARY, BOUNDARY, *map(_symbol, letters), BOUNDARY]
            yield sum(restore.cost[a][b][c] for a, b, c in zip(marks, marks[1:], marks[2:])), letters
            return
        char, likely = span[at], LOOKALIKES.get(span[at], "")
        options = [(x, SWAP_COST) for x in likely] + [(char, 0.0)] * char.isalpha()
        if not options or letters and (letters[-1] == char or letters[-1] in likely):
            options.append(("", DROP_COST))
        for letter, extra in options:
            yield from ((cost + extra, text) for cost, text in read(at + 1, letters + letter))
    return sorted(read(0, ""))


@pytest.mark.parametrize("span", ["1d10t", "1l1l1", "l0o0o3rr", "$$tup1d", "tr@@5h", "c1.0w-n", "aaa111b"])
def test_search_finds_the_cheapest_spelling(restore, span):
    assert restore.decode(span) == all_spellings(restore, span)[0][1]


def test_few_toxic_labels_are_enough(spark):
    docs = spark.createDataFrame([(i, f"{'an idiot wrote' if i % 25 == 0 else 'someone wrote'} line {i}") for i in range(100)], "doc_id long, text string")
    got = score_documents(docs, docs.selectExpr("doc_id", "int(doc_id % 25 = 0) as toxic")).toPandas()
    assert got.score[got.doc_id % 25 == 0].min() > got.score[got.doc_id % 25 != 0].max()


def test_leaves_plain_text_and_numbers(restore):
    for text in ("a clean text, with 42 numbers and 2024", "", "the été of 1999", "rows 1 2 3 4 and 1.2.3"):
        assert restore(text) == text
    assert restore(None) == ""


def test_scores(spark):
    insults = ["idiot", "loser", "trash", "stupid"]
    docs = [(i, f"the {insults[i % 4] if i % 5 == 0 else 'clean'} words of a plain text, number {i}", 9) for i in range(400)]
    docs += [(1001, None, 1), (1002, "", 1), (1003, "a 1d10t and a l0s3r " + "plain text " * 3000, 1), (None, "idiot", 1), (5, docs[5][1], 1)]
    df = spark.createDataFrame(docs, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    got = score_documents(df, labels).toPandas()
    assert len(got) == len(docs) and got.score.between(0, 1).all()
    known = got[got.doc_id < 1000]
    assert (known.predicted == (known.doc_id % 5 == 0)).all()
    assert (known.held_out == [zlib.crc32(str(int(i)).encode()) % 4 == 2 for i in known.doc_id]).all()
    by_id = got.set_index("doc_id").predicted
    assert by_id[1001] == by_id[1002] == 0 and by_id[1003] == 1
    assert score_documents(df, labels.limit(0)).filter("predicted = 1").count() == 0
    assert score_documents(df.limit(0), labels).count() == 0


def test_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    marks = spark.read.parquet(f"{folder}/labels.parquet")
    got = queries.toxicity_scores(spark, folder).join(marks, "doc_id").filter("held_out").toPandas()
    found, right = got.predicted == 1, got.toxic == 1
    assert np.mean(right[found]) > 0.95 and np.mean(found[right]) > 0.85
