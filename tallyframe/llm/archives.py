"""Web archives packed in ZIP files, written and read in place.

An archive file is a ZIP whose members are stored, not compressed: WARC records, each its own
gzip member, and an index with the place of every record. The reader parses the central
directory (ZIP64 included), finds the members and range-reads records without extraction.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import read
from tallyframe.llm.staging import new_path, stored

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.json"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: ``read(length, offset)`` of some file.
RangeRead = Callable[[int, int], bytes]


class Member(NamedTuple):
    """A stored ZIP member: where its bytes begin in the file, and how many there are."""

    start: int
    size: int


def zip_members(read_at: RangeRead, length: int) -> dict[str, Member]:
    """The stored members of a ZIP of ``length`` bytes, by name, from its central directory."""
    tail_at = max(0, length - 65_557)  # the end record and its longest comment
    tail = read_at(length - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, size, at = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (size, at):
        locator = read_at(20, tail_at + end - 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("the ZIP64 locator is missing")
        record = read_at(56, struct.unpack_from("<Q", locator, 8)[0])
        count, size, at = struct.unpack_from("<QQQ", record, 32)
    directory, p, found = read_at(size, at), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, p + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, p + 20)
        local, = struct.unpack_from("<I", directory, p + 42)
        name = directory[p + 46:p + 46 + n_name].decode("utf-8")
        extra = directory[p + 46 + n_name:p + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values stand here for the fields that are all ones, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + n:]
        if method == zipfile.ZIP_STORED:
            own_name, own_extra = struct.unpack("<HH", read_at(4, local + 26))
            found[name] = Member(local + 30 + own_name + own_extra, packed)
        p += 46 + n_name + n_extra + n_comment
    return found


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path in it; ``s3a`` and ``s3n`` are Spark's names for ``s3``."""
    scheme, colon, rest = path.partition("://")
    return fs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + colon + rest)


def _record(page_id, url, payload: bytes | None, n: int, sha1: str, refers_to, date: str) -> bytes:
    """One gzip member holding a response, or a revisit that has headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = {
        "WARC-Type": "response" if payload is not None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = "".join(url.splitlines())
    if payload is None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 5, mtime=0)


def parse_record(packed: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record; field names in lower case."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def write_archives(pages: DataFrame, folder: str, least_shared: int = 1000, records: int = 20_000) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``; returns the file paths.

    Of equal payloads of at least ``least_shared`` bytes only that with the largest page_id is
    stored, as a response; the others revisit it. A row that repeats this page_id with the same
    payload is a response too. NULL payloads are empty. Files hold up to ``records`` records.
    All records carry the time of this call as their date, as pages hold none.
    Only files of tasks that ended well are listed, so repeated attempts do no harm.
    """
    body = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", body.alias("html"), F.octet_length(body).alias("n"), F.sha1(body.cast("binary")).alias("sha1"))
    shared = pages.where(F.col("n") >= least_shared).groupBy("sha1").agg(F.max("page_id").alias("first"), F.count("*").alias("_n"))
    pages = pages.join(shared.where("_n > 1").select("sha1", "first"), "sha1", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    pages = pages.select(F.col("page_id").cast("string"), "url", F.when(~revisit, F.col("html")).alias("html"), "n", "sha1",
                         F.col("first").cast("string"))

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        store, base = _located(folder)
        row = next(rows, None)
        while row is not None:
            store.create_dir(base, recursive=True)
            name, index, at = f"pages-{uuid.uuid4().hex}.zip", [], 0
            with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as pack:
                with pack.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and len(index) < records:
                        page_id, url, html, n, sha1, first = row
                        packed = _record(page_id, url, None if html is None else html.encode(), n, sha1, first, date)
                        member.write(packed)
                        index.append((page_id, at, len(packed)))
                        at += len(packed)
                        row = next(rows, None)
                pack.writestr(INDEX, json.dumps(index))
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return stored(pages.mapInPandas(write, "path string, records long"), "archive-list")


def read_archives(files: DataFrame) -> DataFrame:
    """What the records of the archive files (path) say, one row each.

    For responses, size and digest are taken from the payload itself.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, name = _located(path)
            with store.open_input_file(name) as file:
                members = zip_members(file.read_at, file.size())
                index, rows = json.loads(file.read_at(members[INDEX].size, members[INDEX].start)), []
                for page_id, at, n in index:
                    warc, http, payload = parse_record(file.read_at(n, members[RECORDS].start + at))
                    first = warc.get("warc-refers-to", "<urn:page:>")[10:-1] or None
                    digest = base64.b32decode(warc["warc-payload-digest"][5:]).hex()
                    size = int(http["content-length"])
                    if first is None:
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    rows.append((page_id, size, digest, warc["warc-type"], first))
            for k in range(0, len(rows), 10_000):
                yield pd.DataFrame(rows[k:k + 10_000], columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    shape = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    return files.select("path").repartition(max(1, files.count())).mapInPandas(scan, shape)


def page_records(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, then read the records back."""
    found = read_archives(write_archives(read(spark, tables, "pages"), new_path(spark, "archives")))
    return found.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})
