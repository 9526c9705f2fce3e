"""The mix: targets by hand, even repeats, exact totals."""

import numpy as np
import pytest

from tripspark.llm.mixing import mixed_blocks, permute, source_targets, words_taken


def test_targets_share_by_weight_up_to_the_cap():
    got = source_targets({"a": 100, "b": 1000, "c": 1000, None: 10})
    assert got["a"] == 300 and got[None] == 30 and sum(got.values()) == pytest.approx(2110)
    assert got["b"] == pytest.approx(2 * got["c"])
    assert source_targets({}) == {} and source_targets({"a": 0}) == {"a": 0}


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_permutation(n):
    assert sorted(permute(np.arange(n), n, 3)) == list(range(n))


def rows():
    out = [(i, f"s{i % 3}" if i % 7 else None, " ".join(f"w{i}x{k}" for k in range(i * 3 % 90)), i) for i in range(120)]
    return out + [(500, "s0", None, 1), (None, "s1", "a b c", 1), (501, "s0", " ".join(f"v{k}" for k in range(5000)), 1),
                  (7, "s1", "same words", 1), (7, "s1", "same words", 1)]


def test_words_taken(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, source string, text string, size int")
    got = words_taken(docs, block_words=16).toPandas()
    assert len(got) == len(rows()) and (got.taken <= 3 * got["size"]).all()
    assert sorted(got["size"]) == sorted(len((t or "").split()) for _, _, t, _ in rows())
    for (_, target), g in got.groupby(["source_size", "target"]):
        assert abs(g.taken.sum() - target) <= 32
    again = words_taken(docs.repartition(3), block_words=16).toPandas()
    key = ["size", "taken"]
    assert got.dropna().groupby("doc_id")[key].sum().equals(again.dropna().groupby("doc_id")[key].sum())
    assert words_taken(docs.limit(0)).count() == 0


def test_blocks_hold_the_words_that_are_counted(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, source string, text string, size int")
    blocks = mixed_blocks(docs, block_words=16).toPandas()
    assert not blocks.duplicated(["shard", "slot"]).any() and (blocks.text.str.split().map(len) <= 16).all()
    assert blocks.text.str.split().map(len).sum() == words_taken(docs, block_words=16).toPandas().taken.sum()
