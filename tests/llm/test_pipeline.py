"""The corpus pipeline over a small folder of documents."""

import os

import corpus_pipeline
from tests.conftest import data_root


def test_every_stage_takes_effect(spark, scratch):
    folder = os.path.join(data_root(), "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, folder)
        assert out.schema == docs.schema
        out.write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        assert before * 0.7 < docs.count() < before
        before = docs.count()
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    mix = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {i for r in mix for i in r.doc_ids} <= kept


def test_rows_are_judged_by_their_own_text(spark, scratch):
    """Nulls, shared and missing ids, and no rows at all, through every stage."""
    folder = os.path.join(data_root(), "sf0.001")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").filter("length(text) > 80").first()["text"]
    clean = [f"{word} and {word} stand in a line of their own with {word}{i}" for i, word in enumerate(["river", "stone", "cloud", "meadow"])]
    rows = [(None, item), (None, clean[0]), (None, clean[1]), (None, clean[1]), (7, clean[2]), (7, clean[3]), (7, item), (8, None), (9, "")]
    docs = spark.createDataFrame([(i, text, None, "a", None) for i, text in rows], spark.read.parquet(f"{folder}/documents.parquet").schema)
    for given, want in ((docs, sorted([*clean, ""])), (docs.limit(0), [])):
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
            given = stage(spark, given, folder)
            given.write.parquet(f"{scratch}/{len(want)}-{i}")
            given = spark.read.parquet(f"{scratch}/{len(want)}-{i}")
        assert sorted(r["text"] or "" for r in given.collect()) == want
        assert bool(corpus_pipeline.STAGES[-1][1](spark, given, folder).collect()) == bool(want)
