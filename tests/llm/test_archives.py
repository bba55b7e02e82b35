import hashlib
import io
import json
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import archives


def members_of(data):
    return archives.zip_members(lambda n, at: data[at:at + n], len(data))


def test_members_are_found_without_extraction():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.comment = b"a comment"
        for i in range(300):
            z.writestr(f"é{i}", f"content {i}")
        with z.open("wide", "w", force_zip64=True) as f:
            f.write(b"x" * 1000)
        z.writestr("packed", "y" * 1000, zipfile.ZIP_DEFLATED)
    data, members = out.getvalue(), members_of(out.getvalue())
    assert "packed" not in members and len(members) == 301
    at = members["é7"]
    assert data[at.start:at.start + at.size] == b"content 7" and members["wide"].size == 1000
    with pytest.raises(ValueError):
        members_of(b"no archive")


def test_a_directory_of_zip64():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for i in range(65_600):  # more than the classic end record can count
            z.writestr(str(i), b"")
        z.writestr("last", b"here")
    data, members = out.getvalue(), members_of(out.getvalue())
    assert len(members) == 65_601 and data[members["last"].start:][:4] == b"here"


def test_pages_survive_the_round_trip(spark, scratch):
    big = "<p>é</p>" * 300
    rows = [(1, "http://a", big), (2, "http://b\r\nX: y", big), (3, None, big), (4, "u", "small"), (5, "u", "small"), (6, "u", None),
            (7, "u", ""), (8, "u", "\r\n\r\n" + "z" * 50_000), (None, "u", "w" * 1000), (None, "u", "v"), (4, "u", "small")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("sha1", F.lit("x"))
    files = archives.write_archives(pages, scratch + "/out", records=3)
    got = sorted(tuple(r) for r in archives.read_archives(files).na.fill("-").collect())
    want = []
    for page_id, _, html in rows:
        body = (html or "").encode()
        revisit = html == big and page_id != 3
        want.append((str(page_id) if page_id is not None else "-", len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", "3" if revisit else "-"))
    assert got == sorted(want)
    empty = archives.write_archives(pages.limit(0), scratch + "/none")
    assert archives.read_archives(empty).count() == 0


def test_records_have_the_fields_that_the_format_requires(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "x" * 1000), (2, "u", "x" * 1000)], "page_id long, url string, html string").coalesce(1)
    for file in archives.write_archives(pages, scratch + "/dated").collect():
        store, name = archives._located(file.path)
        with store.open_input_file(name) as f:
            data = f.read()
        members = members_of(data)
        index, start = members[archives.INDEX], members[archives.RECORDS].start
        for _, at, n in json.loads(data[index.start:index.start + index.size]):
            fields, _, _ = archives.parse_record(data[start + at:start + at + n])
            assert {"warc-type", "warc-record-id", "content-length"} <= fields.keys()
            assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["warc-date"])


def test_object_store_folders_go_by_the_names_that_spark_uses(monkeypatch):
    class Recorder:
        from_uri = staticmethod(lambda uri: uri)

    monkeypatch.setattr(archives.fs, "FileSystem", Recorder)
    assert [archives._located(p) for p in ("s3a://b/x", "s3://b/x", "hdfs://h/x", "/x")] == ["s3://b/x", "s3://b/x", "hdfs://h/x", "/x"]
