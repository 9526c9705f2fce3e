"""Web captures in WARC files with a two-level index.

Captures are sorted by URL with the host name reversed, so that a site's pages lie together. Each
task writes one shard: an archive of compressed records, an index of compressed blocks of
sorted keys, and a sparse directory with the first key of every block. A lookup searches the
shards' first keys, then the directory, then one block, and reads just the bytes it needs. All
files go through a file system that the whole cluster shares.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.tables import settle
from tripspark.session import broadcast_if_small, work_folder

BLOCK_LINES = 512
MIN_REVISIT_BYTES = 100
READ_AHEAD = 1 << 20
MAX_BROADCAST_DIGESTS = 500_000
CAPTURED_AT = "1970-01-01T00:00:00Z"


def url_key(url: str | None) -> str:
    """``https://www.example.org/a?b`` as ``org,example,www)/a?b``; what is no URL stays as it is."""
    try:
        parts = urlsplit(url or "")
        host = parts.hostname or ""
    except ValueError:
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + parts.path + (f"?{parts.query}" if parts.query else "")


def _open(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(root.replace("file:/", "file:///", 1) if root.startswith("file:/") and "//" not in root[:7] else root)


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One record; a revisit keeps the HTTP header, which names the payload's length, without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": CAPTURED_AT, "WARC-Target-URI": " ".join((url or "").split()),
            "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha256:{digest}",
            "WARC-Page-ID": json.dumps(page_id)}
    if revisit:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To-Page-ID": json.dumps(refers_to)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of an uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record of {fields['WARC-Target-URI']}")
    return {"page_id": json.loads(fields["WARC-Page-ID"]), "payload_bytes": length, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": json.loads(fields.get("WARC-Refers-To-Page-ID", "null"))}


def _sort_id(page_id) -> int:
    return -(1 << 63) if page_id is None or page_id != page_id else int(page_id)


def _keyed(pages: DataFrame) -> DataFrame:
    key = F.pandas_udf(lambda urls: urls.map(url_key), "string")
    return pages.withColumns({"key": key("url"), "sort_id": F.coalesce("page_id", F.lit(-(1 << 63)))})


def write_archive(pages: DataFrame, shards: int | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) and return the shards: path, first_key, first_id, records.

    Of equal payloads of at least ``MIN_REVISIT_BYTES``, the one with the smallest page id is
    written as a response and the others as revisits to it; rows that repeat that id too are
    responses. A null html is an empty payload. A task that is tried again writes new files, and
    only the files of the try that succeeded are returned.
    """
    spark = pages.sparkSession
    root = work_folder(spark, "archive")
    payload = F.coalesce("html", F.lit(""))
    full = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    repeated = (full.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    rows = _keyed(full.join(broadcast_if_small(repeated, MAX_BROADCAST_DIGESTS), "digest", "left")).select("key", "sort_id", "page_id", "url", "html", "digest", "original")
    parts = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, folder = _open(root)
        fs.create_dir(folder)
        path = f"{folder}/{uuid.uuid4().hex}"
        lines, directory, first, records, at, index_at = [], [], None, 0, 0, 0
        with fs.open_output_stream(f"{path}.warc.gz", compression=None) as archive, \
                fs.open_output_stream(f"{path}.idx", compression=None) as index:
            def close_block() -> None:
                nonlocal index_at
                block = zlib.compress(json.dumps(lines).encode())
                directory.append((*lines[0][:2], index_at, len(block)))
                index.write(block)
                index_at += len(block)
                lines.clear()

            for batch in batches:
                for key, sort_id, page_id, url, html, digest, original in batch.itertuples(index=False):
                    page_id, original = (None if pd.isna(x) else int(x) for x in (page_id, original))
                    revisit = original is not None and page_id != original
                    record = gzip.compress(warc_record(page_id, url, (html or "").encode("utf-8", "replace"), digest, original, revisit),
                                           6, mtime=0)
                    archive.write(record)
                    lines.append((key, sort_id, at, len(record)))
                    first, records, at = first or (key, sort_id), records + 1, at + len(record)
                    if len(lines) == BLOCK_LINES:
                        close_block()
            if lines:
                close_block()
        if records:
            with fs.open_output_stream(f"{path}.dir", compression=None) as out:
                out.write(zlib.compress(json.dumps(directory).encode()))
            yield pd.DataFrame([(path, *first, records)], columns=["path", "first_key", "first_id", "records"])

    placed = rows.repartitionByRange(parts, "key", "sort_id").sortWithinPartitions("key", "sort_id")
    return settle(placed.mapInPandas(write, "path string, first_key string, first_id long, records long"), "archive-shards")


class Shard:
    """Reads one shard by range."""

    def __init__(self, fs: FileSystem, path: str):
        self.fs, self.path = fs, path
        with fs.open_input_file(f"{path}.dir") as f:
            self.directory = json.loads(zlib.decompress(f.read()))
        self.firsts = [(key, i) for key, i, _, _ in self.directory]
        self.archive, self.index = fs.open_input_file(f"{path}.warc.gz"), fs.open_input_file(f"{path}.idx")
        self.block_no, self.block, self.ahead, self.ahead_at = -1, [], b"", 0

    def lines(self, block_no: int) -> list:
        if block_no != self.block_no:
            _, _, at, length = self.directory[block_no]
            self.index.seek(at)
            self.block_no, self.block = block_no, json.loads(zlib.decompress(self.index.read(length)))
        return self.block

    def record(self, at: int, length: int) -> bytes:
        """Reads ahead, as lookups come in the order of the archive."""
        if not self.ahead_at <= at <= at + length <= self.ahead_at + len(self.ahead):
            self.archive.seek(at)
            self.ahead, self.ahead_at = self.archive.read(max(length, READ_AHEAD)), at
        return gzip.decompress(self.ahead[at - self.ahead_at:at - self.ahead_at + length])

    def find(self, key: tuple[str, int]) -> Iterator[bytes]:
        """All captures of ``key``, a URL key and page id."""
        for block_no in range(max(0, bisect_left(self.firsts, key) - 1), bisect_right(self.firsts, key)):
            lines = self.lines(block_no)
            low = bisect_left(lines, key, key=lambda x: (x[0], x[1]))
            for found, page, at, length in lines[low:]:
                if (found, page) != key:
                    break
                yield self.record(at, length)

    def close(self) -> None:
        self.archive.close(), self.index.close()


def look_up(shards: DataFrame, wanted: DataFrame) -> DataFrame:
    """The captures of ``wanted`` (page_id, url): page_id, payload_bytes, payload_digest, record_type, refers_to.

    A pair that was captured several times returns every capture; one that never was, none. The
    driver holds one row per shard, whose number is set when the archive is written.
    """
    root = work_folder(wanted.sparkSession, "archive")
    known = sorted((r.first_key, r.first_id, r.path) for r in shards.collect())
    firsts = [k[:2] for k in known]

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(firsts, k) - 1 for k in zip(keys, ids)], dtype="int32")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, number, shard = _open(root)[0], None, None
        for batch in batches:
            rows = []
            for now, key, sort_id in batch.itertuples(index=False):
                if now != number:
                    if shard:
                        shard.close()
                    number, shard = now, Shard(fs, known[now][2])
                rows += [read_record(r) for r in shard.find((key, sort_id))]
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]).astype(
                {"page_id": "Int64", "refers_to": "Int64"})
        if shard:
            shard.close()

    keys = _keyed(wanted.select("page_id", "url")).select("key", "sort_id").distinct()
    return (keys.withColumn("shard", shard_of("key", "sort_id")).filter("shard >= 0")
            .repartition(max(1, len(known)), "shard").sortWithinPartitions("shard", "key", "sort_id").select("shard", "key", "sort_id")
            .mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))
