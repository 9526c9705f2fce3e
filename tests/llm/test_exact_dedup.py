"""Exact duplicates against a plain grouping of texts."""

import os

from pyspark.sql import functions as F

from tests.conftest import assert_frames_match, data_root
from tripspark.llm import queries
from tripspark.llm.exact_dedup import CHUNK, drop_duplicates, duplicate_report

SCHEMA = "doc_id long, text string, kept string"
LONG = "One sentence here. " * 500
ROWS = [(1, "a", "x"), (5, "a", "y"), (3, "A", "x"), (2, None, None), (4, "", "x"), (7, LONG, "x"), (6, LONG, "x"),
        (8, LONG + " ", "x"), (9, "twice", "x"), (9, "twice", "x"), (None, "no id", "x"), (10, "x" * 9000, "x"),
        (11, "x" * 8999 + "y", "x")]


def check(report):
    rows = report.collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        same = [i for i, t, _ in ROWS if r.doc_id in [j for j, u, _ in ROWS if (u or "") == (t or "")]]
        known = [i for i in same if i is not None]
        assert r.keep_id == max(known, default=None) and r.group_size == len(same)
    assert sorted(r.doc_id or 0 for r in rows if r.kept) == [0, 3, 4, 5, 7, 8, 9, 10, 11]


def test_largest_id_of_equal_texts_stays(spark):
    check(duplicate_report(spark.createDataFrame(ROWS, SCHEMA)))


def test_clashing_chunk_identifiers_do_not_merge_texts(spark):
    check(duplicate_report(spark.createDataFrame(ROWS, SCHEMA), identifier=F.length))


def test_chunks_cover_the_text(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("c", F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)))
    assert df.filter("concat_ws('', c) <> text").count() == 0


def test_drop_duplicates_keeps_columns_and_one_row_per_text(spark):
    out = drop_duplicates(spark.createDataFrame(ROWS, SCHEMA))
    assert out.columns == ["doc_id", "text", "kept"]
    assert sorted((r.text or "") for r in out.collect()) == sorted({t or "" for _, t, _ in ROWS})
    assert drop_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


SQL = """SELECT doc_id, max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
                count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
                doc_id = max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS kept,
                sha256(coalesce(text, '')) AS text_sha256 FROM documents"""


def test_documents_against_sql(spark):
    import duckdb

    folder = os.path.join(data_root(), "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert_frames_match(queries.exact_duplicates(spark, folder).toPandas(), con.execute(SQL).df())
