"""WARC captures: a round trip through archive and index."""

import hashlib

import pytest

from tripspark.llm import captures
from tripspark.llm.captures import look_up, url_key, write_archive


def test_url_key():
    assert url_key("https://www.Example.org:80/a/b?c=1#d") == "org,example,www)/a/b?c=1"
    assert url_key(None) == ")" and url_key("http://[bad") == "http://[bad"


@pytest.mark.parametrize("block_lines", [512, 3])
def test_round_trip(spark, monkeypatch, block_lines):
    monkeypatch.setattr(captures, "BLOCK_LINES", block_lines)
    big = "<p>é\r\n\r\n</p>" * 20_000
    rows = [(i, f"http://h{i % 3}.example.org/{i}", f"page {i % 20} " * 30) for i in range(100)]
    rows += [(200, "http://a.org/", big), (201, None, big), (202, "http://a.org/x y\nz", None), (203, "x", ""), (204, "y", "short"),
             (205, "z", "short"), (None, "http://a.org/n", rows[7][2]), (50, rows[50][1], "another html of the same page")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, key string")
    shards = write_archive(pages, 4)
    got = sorted((tuple(r) for r in look_up(shards, pages).collect()), key=str)
    want = []
    for page_id, _, html in rows:
        same = [i for i, _, h in rows if h == html and i is not None] if len((html or "").encode()) >= 100 else []
        first = min(same, default=None)
        revisit = first is not None and page_id != first
        data = (html or "").encode()
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    assert got == sorted(want, key=str)
    some = spark.createDataFrame([(3, rows[3][1]), (3, "http://never.org/"), (999, rows[3][1])], "page_id long, url string")
    assert [r.page_id for r in look_up(shards, some).collect()] == [3]


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert look_up(write_archive(pages), pages).count() == 0
