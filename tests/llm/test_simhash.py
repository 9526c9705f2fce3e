"""SimHash groups against all pairs."""

import random

import pytest
import xxhash

from tripspark.llm.components import connected_components
from tripspark.llm.simhash import BKTree, _signed, fingerprint, fingerprint_links, keep_one_per_group, near_duplicates


def plain_groups(values, radius=4):
    group = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_fingerprint_is_the_majority_vote():
    words = "One two three four five six four five six".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    assert fingerprint("One  two\tthree four five six\nfour five six") == sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("Only two") == xxhash.xxh64_intdigest("only two", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_tree_finds_all_within_radius():
    rng, tree = random.Random(1), BKTree()
    values = [rng.getrandbits(12) for _ in range(300)]
    for v in values:
        tree.add(v)
    for q in values[:50]:
        assert sorted(tree.within(q, 2)) == [i for i, v in enumerate(values) if (v ^ q).bit_count() <= 2]


@pytest.mark.parametrize("max_tree", [50_000, 3])
def test_links_join_all_neighbours(spark, monkeypatch, max_tree):
    monkeypatch.setattr("tripspark.llm.simhash.MAX_TREE", max_tree)
    rng, values = random.Random(2), []
    for _ in range(12):
        values.append(rng.getrandbits(64))
        for _ in range(rng.randint(0, 6)):  # chains of near ones
            v = values[-1]
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                v ^= 1 << bit
            values.append(v)
    df = spark.createDataFrame([(_signed(v),) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(fingerprint_links(df)).collect()}
    want = plain_groups(sorted(set(values)))
    for a in values:
        for b in values:
            x, y = _signed(a), _signed(b)
            assert (roots.get(x, x) == roots.get(y, y)) == (want[a] == want[b])


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(5, 5)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(1, 40), 1)}


def test_documents_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(3, long, 1), (2, long + " end", 2), (9, "something else entirely here", 3), (4, None, 4), (5, "", 5),
            (9, "something else entirely here", 3), (None, long, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(0, 2), (2, 2), (3, 2), (4, 4), (5, 4), (9, 9), (9, 9)]
    assert {r.doc_id for r in keep_one_per_group(docs).collect()} == {2, 4, 9}
    assert near_duplicates(docs.limit(0)).count() == 0
