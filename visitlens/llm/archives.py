"""Web archives with a two-level capture index.

Pages are written as WARC records. Their captures are sorted by URL with the
host reversed, packed into compressed blocks, and the first key of each block
goes to a small directory. A capture is found by a binary search in the
directory, another in one block, and a read of the record's range.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import saved, table
from visitlens.session import fresh_work_path

BLOCK_CAPTURES = 3000
# Blocks grow with the archive so that the directory keeps about this many entries at most.
DIRECTORY_ENTRIES = 50_000
CAPTURE_DATE = "2026-01-01T00:00:00Z"

_ID = "urn:page:"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes."""
    digest = F.sha1(payload.cast("binary"))
    # Five hexadecimal digits are four base-32 digits.
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, min_payload_bytes: int = 0) -> None:
    """Write a WARC record for each row of ``pages`` (page_id, url, html) to files under ``path``.

    Of records with equal payloads of ``min_payload_bytes`` or more, the one
    with the largest page_id carries the payload and the others refer to it.
    A null html is an empty payload; a null url becomes the page's own name.
    The files are plain WARC whatever their ending, written by Spark, so a
    lost task leaves no partial file behind.
    """
    html = F.coalesce("html", F.lit(""))
    held = pages.select("page_id", "url", html.alias("html"), payload_digest(html).alias("digest"), F.octet_length(html).alias("size"))
    groups = held.where(F.col("size") >= min_payload_bytes).groupBy("digest")
    repeated = groups.agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = held.select("page_id", "digest", "size").where(F.col("size") >= min_payload_bytes)
    revisits = revisits.join(repeated, "digest").where("page_id <> first").select("page_id", "first")
    # Written first, so that a short list is joined without moving any page.
    records = held.join(saved(revisits, "revisits"), "page_id", "left")
    url = F.regexp_replace(F.coalesce("url", F.concat(F.lit(_ID), "page_id")), r"[\x00-\x20]", "%20")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.col("size").cast("string")),
        F.lit("\r\n"),
    )
    is_revisit = F.col("first").isNotNull()
    body = F.when(is_revisit, F.lit("")).otherwise(F.col("html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), "page_id", F.lit(">"))),
        line("WARC-Date", F.lit(CAPTURE_DATE)),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            is_revisit,
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                line("WARC-Refers-To", F.concat(F.lit(f"<{_ID}"), "first", F.lit(">"))),
            ),
        ).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")),
        F.lit("\r\n"),
        http,
        body,
        F.lit("\r\n"),
    )
    records.select(record.alias("value")).write.option("lineSep", "\r\n").text(path)


def capture_key(url: str) -> str:
    """Sort key of a URL: ``org,example,www)/path?query``, without scheme and fragment; other names as they are."""
    try:
        parts = urlsplit(url)
        host = parts.hostname
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url
    if not host:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def _open(uri: str):
    """A file for random reads, in any storage that Arrow reaches."""
    system, path = FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return system.open_input_file(path)


@dataclass(frozen=True)
class Record:
    """One WARC record: its headers (lower-case names) and its block."""

    headers: dict[str, str]
    block: bytes


def read_record(file) -> Record | None:
    """The next record of a binary file, or None at its end."""
    version = file.readline()
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"no WARC record where one should begin: {version[:40]!r}")
    headers = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        headers[name.lower()] = value.strip(" \t")
    block = file.read(int(headers["content-length"]))
    file.read(4)
    return Record(headers, block)


def _page_id(name: str) -> int:
    return int(name.removeprefix(f"<{_ID}").removesuffix(">"))


@dataclass(frozen=True)
class CaptureIndex:
    """Compressed blocks of captures, and the first key of each in order."""

    blocks: DataFrame
    first_keys: list[tuple[str, int]]
    block_ids: list[int]


def index_archives(spark: SparkSession, path: str) -> CaptureIndex:
    """Read all archives under ``path`` once and index their captures."""
    files = spark.read.format("binaryFile").load(path).select("path").where(~F.col("path").contains("_SUCCESS"))
    files = files.repartition(F.col("path"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("path").to_pylist():
                rows, at = [], 0
                with _open(name) as raw:
                    file = io.BufferedReader(raw, 1 << 20)
                    while (record := read_record(file)) is not None:
                        end = file.tell()
                        rows.append((capture_key(record.headers["warc-target-uri"]), _page_id(record.headers["warc-record-id"]), name, at, end - at))
                        at = end
                        if len(rows) == 10_000:
                            yield _captures(rows)
                            rows = []
                if rows:
                    yield _captures(rows)

    captures = saved(files.mapInArrow(scan, "key string, page_id bigint, file string, at bigint, size bigint"), "captures")
    per_block = max(BLOCK_CAPTURES, -(-captures.count() // DIRECTORY_ENTRIES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            held += zip(*[column.to_pylist() for column in batch.columns])
            while len(held) >= per_block:
                yield _block(number, held[:per_block])
                number, held = number + 1, held[per_block:]
        if held:
            yield _block(number, held)

    # By key and page, so that a URL captured very often spreads over many blocks.
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    blocks = saved(ordered.mapInArrow(pack, "block bigint, first_key string, first_page bigint, body binary"), "capture-blocks")
    directory = sorted((r.first_key, r.first_page, r.block) for r in blocks.drop("body").collect())
    return CaptureIndex(blocks, [(k, p) for k, p, _ in directory], [b for _, _, b in directory])


def _captures(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["key", "page_id", "file", "at", "size"])


def _block(number: int, rows: list[tuple]) -> pa.RecordBatch:
    body = "\n".join("\t".join(map(str, row)) for row in rows).encode()
    columns = [pa.array([number]), pa.array([rows[0][0]]), pa.array([rows[0][1]]), pa.array([zlib.compress(body)], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["block", "first_key", "first_page", "body"])


def read_captures(index: CaptureIndex, wanted: DataFrame) -> DataFrame:
    """Read the records of ``wanted`` (page_id, url) through the index.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``;
    captures that the index does not hold give no row. Digests of records that
    carry a payload are computed from what was read.
    """
    shared = wanted.sparkSession.sparkContext.broadcast((index.first_keys, index.block_ids))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_keys, block_ids = shared.value
        for batch in batches:
            pages = batch.column("page_id").to_pylist()
            keys = [capture_key(url) for url in batch.column("url").to_pylist()]
            found = [bisect_right(first_keys, capture) - 1 for capture in zip(keys, pages)]
            rows = [(block_ids[b], k, p) for b, k, p in zip(found, keys, pages) if b >= 0]
            columns = zip(*rows) if rows else ([], [], [])
            kinds = [pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "key", "page_id"])

    url = F.regexp_replace(F.coalesce("url", F.concat(F.lit(_ID), "page_id")), r"[\x00-\x20]", "%20")
    located = wanted.select("page_id", url.alias("url")).mapInArrow(locate, "block bigint, key string, page_id bigint")
    # No block has more captures than its size, so neither has a group more requests.
    requests = located.distinct().groupBy("block").agg(F.collect_list(F.struct("key", "page_id")).alias("requests"))
    return requests.join(index.blocks.select("block", "body"), "block").select("requests", "body").mapInArrow(
        _read_ranges, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for requests, body in zip(batch.column("requests"), batch.column("body")):
            lines = [line.split("\t") for line in zlib.decompress(body.as_py()).decode().split("\n")]
            keys = [(line[0], int(line[1])) for line in lines]
            ranges = []
            for request in requests.as_py():
                at = bisect_left(keys, (request["key"], request["page_id"]))
                if at < len(keys) and keys[at] == (request["key"], request["page_id"]):
                    ranges.append((lines[at][2], int(lines[at][3]), int(lines[at][4])))
            rows, name, file = [], None, None
            for file_name, start, size in sorted(ranges):
                if file_name != name:
                    if file:
                        file.close()
                    name, file = file_name, _open(file_name)
                rows.append(_described(read_record(io.BytesIO(file.read_at(size, start)))))
            if file:
                file.close()
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
            )


def _described(record: Record) -> tuple:
    http, _, payload = record.block.partition(b"\r\n\r\n")
    page, kind = _page_id(record.headers["warc-record-id"]), record.headers["warc-type"]
    if kind == "revisit":
        size = int(re.search(rb"(?i)content-length: *([0-9]+)", http)[1])
        return page, size, record.headers["warc-payload-digest"].removeprefix("sha1:"), kind, _page_id(record.headers["warc-refers-to"])
    return page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), kind, None


def run_page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, index them, and read every capture back."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    path = fresh_work_path(spark, "archives")
    write_archives(pages, path)
    return read_captures(index_archives(spark, path), pages.select("page_id", "url"))
