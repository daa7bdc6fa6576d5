"""Web pages as WARC files with an index, and reads of selected records by byte range.

Each task writes its pages as gzip members of one file, whose offset, length, URL and digest go to the
index. Pages with the payload of an earlier one become revisit records without it. Reading sorts the
wanted index rows by place, joins neighbouring ranges and fetches each range once. Files of attempts
that failed are in no index and do no harm.

A NULL page is an empty payload; a page without a URL is named by its id.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portwise.llm.components import stored

LEAST_SHARED_BYTES = 100
GAP = 1 << 16
MOST_AT_ONCE = 8 << 20
BLOCK = 8 << 20
INDEX = "page_id long, file string, offset long, length long, url string, digest string"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
_ID = re.compile(rb"<urn:x-page:(-?\d+)>")


def _record(page_id: int, url: str, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    revisit = first is not None and first != page_id
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:x-page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [
            f"WARC-Refers-To: <urn:x-page:{first}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    http, _, payload = block[: int(fields[b"Content-Length"])].partition(b"\r\n\r\n")
    kind = fields[b"WARC-Type"].decode()
    refers = fields.get(b"WARC-Refers-To")
    if kind == "revisit":
        size, digest = int(http.rpartition(b"Content-Length: ")[2]), fields[b"WARC-Payload-Digest"].decode()[7:]
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return (int(_ID.match(fields[b"WARC-Record-ID"])[1]), size, digest, kind,
            int(_ID.match(refers)[1]) if refers else None, None if kind == "revisit" else payload)


def write_archive(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` below ``folder`` and return the index."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")
    ).where("copies > 1").drop("copies")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = fs.FileSystem.from_uri(folder)
        name, out, offset = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if out is None:
                    target.create_dir(base, recursive=True)
                    out = target.open_output_stream(f"{base}/{name}", compression=None)
                url = re.sub(r"\s", "%20", row["url"] or f"urn:x-page:{row['page_id']}")
                data = gzip.compress(
                    _record(row["page_id"], url, row["html"], row["digest"], row["first"], date), 4, mtime=0
                )
                out.write(data)
                rows.append((row["page_id"], name, offset, len(data), url, row["digest"]))
                offset += len(data)
            if rows:
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                names = ["page_id", "file", "offset", "length", "url", "digest"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        if out is not None:
            out.close()

    return stored(pages.join(shared, "digest", "left").mapInArrow(write, INDEX), "archive-index")


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records (``RECORD``) that rows of the index name, with or without their payloads."""

    def fetch(source, base: str, rows: list[dict]) -> pa.RecordBatch:
        start = rows[0]["offset"]
        with source.open_input_file(f"{base}/{rows[0]['file']}") as file:
            data = file.read_at(rows[-1]["offset"] + rows[-1]["length"] - start, start)
        found = [_parse(gzip.decompress(data[r["offset"] - start :][: r["length"]])) for r in rows]
        found = [(*f[:5], f[5] if payloads else None) for f in found]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, base = fs.FileSystem.from_uri(folder)
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and (
                    row["file"] != held[-1]["file"]
                    or row["offset"] - held[-1]["offset"] - held[-1]["length"] > GAP
                    or row["offset"] + row["length"] - held[0]["offset"] > MOST_AT_ONCE
                ):
                    yield fetch(source, base, held)
                    held = []
                held.append(row)
        if held:
            yield fetch(source, base, held)

    wanted = index.select("file", "offset", "length", F.floor(F.col("offset") / BLOCK).alias("block"))
    # A stated number of partitions, as few index rows can stand for much to read.
    partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = wanted.repartition(partitions, "file", "block").sortWithinPartitions("file", "offset")
    return placed.select("file", "offset", "length").mapInArrow(read, RECORD)
