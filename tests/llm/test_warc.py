from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import warc


def test_round_trip(spark, scratch):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x" * 3_000_000, "a\r\n\r\nb", "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://x.org/{i}" if i else None, h) for i, h in enumerate(html)],
                                  "page_id bigint, url string, html string").repartition(3)
    name = F.format_string("<urn:page:%d>", "page_id")
    written = warc.write_archives(pages, scratch, name, F.col("url"), F.col("html"), F.col("page_id"))
    assert sum(r["records"] for r in written.collect()) == len(html)
    found = {int(r.record_id[10:-1]): r for r in warc.read_archives(spark, written).collect()}
    assert sorted(found) == list(range(len(html)))
    for i, r in found.items():
        data = (html[i] or "").encode()
        last = max(j for j, h in enumerate(html) if (h or "") == (html[i] or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if i == last else ("revisit", f"<urn:page:{last}>"))
        assert r.payload == (data if i == last else None) and r.url == (f"http://x.org/{i}" if i else None)
    nothing = warc.write_archives(pages.limit(0), scratch, name, F.col("url"), F.col("html"), F.col("page_id"))
    assert warc.read_archives(spark, nothing).count() == 0


def test_small_payloads_are_always_responses(spark, scratch):
    pages = spark.createDataFrame([(1, "a"), (2, "a"), (3, "abc"), (4, "abc")], "page_id bigint, html string")
    written = warc.write_archives(pages, scratch, F.format_string("<urn:page:%d>", "page_id"), F.lit(None).cast("string"),
                                  F.col("html"), F.col("page_id"), revisit_from=2)
    types = {r.record_id: r.record_type for r in warc.read_archives(spark, written, with_payload=False).collect()}
    assert types == {"<urn:page:1>": "response", "<urn:page:2>": "response", "<urn:page:3>": "revisit", "<urn:page:4>": "response"}
    for r in written.collect():
        assert set(zipfile.ZipFile(r["path"]).namelist()) == {warc.DATA, warc.INDEX}


def _archive(path, index_name, pack, names=("a.warc.gz", "b.warc.gz")):
    """An archive with two data members and an index in reverse order, as other tools may write it."""
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as archive:
        lines = []
        for name in ("a.warc.gz", "b.warc.gz"):
            data = b""
            for i in range(3):
                row = {"payload": f"{name} {i}".encode(), "record_id": f"<urn:{name}:{i}>", "refers_to": None, "url": None}
                record = warc._record(row, "2024-01-01T00:00:00Z")
                place = {"offset": str(len(data)), "length": str(len(record)), "filename": names[name.startswith("b")]}
                lines.insert(0, f"org,x)/{i} 20240101000000 {json.dumps(place)}\n")
                data += record
            archive.writestr("archive/" + name, data)
        archive.writestr(index_name, pack("".join(["!meta\n", *lines]).encode()), zipfile.ZIP_DEFLATED)
        archive.writestr("indexes/index.idx", "blocks of the index")
    return path


def test_archives_with_several_data_members(spark, tmp_path):
    paths = [_archive(str(tmp_path / "plain.wacz"), "indexes/index.cdxj", bytes),
             _archive(str(tmp_path / "packed.wacz"), "indexes/index.cdx.gz", gzip.compress)]
    for path in paths:
        records = warc.read_archives(spark, spark.createDataFrame([(path,)], "path string")).collect()
        assert {r.record_id: bytes(r.payload).decode() for r in records} == {
            f"<urn:{name}:{i}>": f"{name} {i}" for name in ("a.warc.gz", "b.warc.gz") for i in range(3)}
        assert len(records) == 6


def test_index_that_names_a_missing_member(spark, tmp_path):
    path = _archive(str(tmp_path / "wrong.wacz"), "indexes/index.cdx", bytes, names=("a.warc.gz", "c.warc.gz"))
    with pytest.raises(Exception, match="names the data member 'c.warc.gz'"):
        warc.read_archives(spark, spark.createDataFrame([(path,)], "path string")).collect()
