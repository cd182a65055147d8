"""Web archives: WARC records packaged in ZIP files.

An archive holds its records in members under ``archive/``, each record compressed by
itself, and says in those under ``indexes/`` in which member and where each begins.  Data
members are stored, not compressed again, so a record can be read from its place in
the ZIP file without unpacking anything.  Reading takes three steps: the ZIP
directories and indexes of all archives, runs of neighbouring records dealt over the
tasks, and the records of each run.  Archives written here have one member of each kind.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import itertools
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import stored
from shelfcast.session import ship_package

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: Names of index members; a compressed one may come with a list of its blocks, which isn't needed here.
INDEXES = re.compile(r"indexes/.+\.cdxj?(\.gz)?")
#: Bytes of neighbouring records that one read takes.
RUN = 1 << 20
RUNS = pa.schema([("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))])
RECORD = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
          "payload_bytes bigint, payload binary")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Spark writes local ones with a single slash."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict, date: str) -> bytes:
    """A compressed record; a revisit keeps the headers of the response, not its payload."""
    payload = row["payload"] or b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    kind = "revisit" if row["refers_to"] else "response"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {row['record_id'] or uuid.uuid4().urn}",
             f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{_digest(payload)}"]
    if row["url"]:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", "", row["url"]))
    if row["refers_to"]:
        lines += [f"WARC-Refers-To: {row['refers_to']}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http if row["refers_to"] else http + payload
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "replace")
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One archive for the records of a task; it gets its name when it is complete."""
        rows = (row for batch in batches for row in batch.to_pylist())
        if (row := next(rows, None)) is None:
            return
        store, base = _open(folder)
        store.create_dir(base, recursive=True)
        name, index, at = f"{base}/{uuid.uuid4().hex}", [], 0
        with store.open_output_stream(name + ".part") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                while row is not None:
                    record = _record(row, date)
                    data.write(record)
                    index.append(f"{row['record_id']} {date} " + json.dumps(
                        {"offset": at, "length": len(record), "filename": DATA.rpartition("/")[2]}))
                    at += len(record)
                    row = next(rows, None)
            archive.writestr(INDEX, "\n".join(index))
        store.move(name + ".part", name + ".wacz")
        yield pa.record_batch([[folder.rstrip("/") + "/" + name.rpartition("/")[2] + ".wacz"], [len(index)]],
                              names=["path", "records"])

    return write


def write_archives(pages: DataFrame, folder: str, record_id: Column, url: Column, payload: Column, order: Column,
                   revisit_from: int = 0) -> DataFrame:
    """Package pages as archives in ``folder``; returns ``path`` and number of ``records`` of each.

    Of pages with equal payloads the one of greatest ``order`` is a response and
    the others are revisits that refer to it; payloads under ``revisit_from``
    bytes are always responses.  A null payload is empty, and a page without
    ``record_id`` gets one.  Only the archives
    listed in the result are complete; a repeated task writes a new one.
    """
    ship_package(pages.sparkSession)
    content = F.coalesce(payload, F.lit("")).cast("binary")
    rows = pages.select(record_id.alias("record_id"), url.alias("url"), content.alias("payload"),
                        order.alias("_order"), F.sha1(content).alias("_digest"))
    kept = rows.groupBy("_digest").agg(F.max(F.struct("_order", "record_id")).alias("_kept"))
    other = (F.col("_kept.record_id") != F.col("record_id")) & (F.octet_length("payload") >= revisit_from)
    rows = rows.join(kept, "_digest").select("record_id", "url", "payload",
                                             F.when(other, F.col("_kept.record_id")).alias("refers_to"))
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(rows.mapInArrow(_write(folder, date), "path string, records bigint"), "archives")


def _member_start(file, member: zipfile.ZipInfo) -> int:
    """Where a member's data begin: behind its own header, name and extra fields."""
    file.seek(member.header_offset + 26)
    return member.header_offset + 30 + sum(struct.unpack("<HH", file.read(4)))


def _places(path: str, file, archive: zipfile.ZipFile) -> Iterator[tuple[int, int]]:
    """Start in the ZIP file and length of every record that the indexes name."""
    starts = {}
    for member in archive.infolist():
        if member.filename.startswith("archive/") and not member.is_dir():
            if member.compress_type != zipfile.ZIP_STORED:
                raise ValueError(f"{path}: {member.filename} is compressed, so its records can't be read in place")
            starts[member.filename.removeprefix("archive/")] = _member_start(file, member)
    for name in filter(INDEXES.fullmatch, archive.namelist()):
        with archive.open(name) as member:
            for line in gzip.open(member) if name.endswith(".gz") else member:
                if b"{" not in line:
                    continue
                place = json.loads(line[line.index(b"{"):])
                data = place.get("filename", next(iter(starts)) if len(starts) == 1 else "").removeprefix("archive/")
                if data not in starts:
                    raise ValueError(f"{path}: {name} names the data member {data!r}, which the archive doesn't have")
                yield starts[data] + int(place["offset"]), int(place["length"])


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring records of each archive, from its ZIP directory and indexes."""
    for batch in batches:
        for path in batch.column(0).to_pylist():
            store, name = _open(path)
            with store.open_input_file(name) as file, zipfile.ZipFile(file) as archive:
                runs, end, size = [], -1, 0
                # Indexes are often in order of address, and two may name the same record.
                for start, length in sorted(set(_places(path, file, archive))):
                    if start != end or size + length > RUN:
                        runs.append({"path": path, "start": start, "lengths": []})
                        size = 0
                    runs[-1]["lengths"].append(length)
                    end, size = start + length, size + length
            yield pa.RecordBatch.from_pylist(runs, schema=RUNS)


def _headers(part: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = part.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}, rest


def _parse(record: bytes, with_payload: bool) -> dict:
    head, block = _headers(record)
    http, payload = _headers(block[:int(head["content-length"])])
    whole = head["warc-type"] != "revisit"
    return {"record_id": head["warc-record-id"], "record_type": head["warc-type"], "url": head.get("warc-target-uri"),
            "refers_to": head.get("warc-refers-to"),
            "payload_digest": _digest(payload) if whole else head["warc-payload-digest"].removeprefix("sha1:"),
            "payload_bytes": len(payload) if whole else int(http["content-length"]),
            "payload": payload if whole and with_payload else None}


def _read(with_payload: bool):
    schema = pa.schema([(n, pa.int64() if t == "bigint" else pa.binary() if t == "binary" else pa.string())
                        for n, t in (c.split() for c in RECORD.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The records of each run, by one read of its bytes."""
        for batch in batches:
            for run in batch.to_pylist():
                store, name = _open(run["path"])
                with store.open_input_file(name) as file:
                    packed = memoryview(file.read_at(sum(run["lengths"]), run["start"]))
                ends = itertools.accumulate(run["lengths"])
                yield pa.RecordBatch.from_pylist(
                    [_parse(zlib.decompress(packed[end - n:end], wbits=31), with_payload)
                     for end, n in zip(ends, run["lengths"], strict=True)], schema=schema)

    return read


def read_archives(spark: SparkSession, archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of all archives in column ``path`` of ``archives``.

    Per record ``record_id``, ``record_type``, ``url``, ``refers_to``,
    ``payload_digest`` (SHA-1 in base 32), ``payload_bytes`` and ``payload``.  For
    a revisit the last is null and the two before are those of the payload it
    stands for.  Archives may exceed 4 GB.
    """
    ship_package(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = archives.select("path").repartition(tasks).mapInArrow(
        _locate, "path string, start bigint, lengths array<bigint>")
    return runs.repartition(tasks).mapInArrow(_read(with_payload), RECORD)
