"""Web archives: WARC records in ZIP packages, written and read in parallel.

A package is a ZIP file with stored (uncompressed) members: ``archive/data.warc.gz``
with one gzip member per record, and ``indexes/index.cdxj`` with the place of
every record.  The reader parses the package's central directory, including the
ZIP64 records that replace its counts and offsets in large packages, finds the
members inside the file, and reads records by byte range; nothing is extracted.

Files are reached through pyarrow's file systems, by URI or local path.  Tasks
name packages at random and report the finished ones, so a package left behind
by a lost executor is never read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir, stored
from .filters import without_ids

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 1 << 28
RANGE_BYTES = 1 << 22
OUT_ROWS = 500
RECORD_SCHEMA = ("package string, page_id long, record_type string, target_uri string, "
                 "payload_digest string, payload_bytes long, refers_to long, payload binary")


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_file(path: str):
    """A seekable input file."""
    system, inner = _resolve(path)
    return system.open_input_file(inner)


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def warc_record(page_id, uri: str | None, payload: bytes | None, digest: str, size: int, refers_to) -> bytes:
    """One record; a revisit (no payload) keeps the size of the payload it repeats."""
    kind = "response" if payload is not None else "revisit"
    block = f"HTTP/1.1 200 OK\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    headers = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
               f"WARC-Target-URI: {' '.join((uri or '').split())}", f"WARC-Payload-Digest: sha1:{digest}",
               "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if payload is None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The columns of one record; the digest of a response is taken from its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))

    def number(name: str):
        value = fields.get(name, "<urn:page:None>")[10:-1]
        return None if value == "None" else int(value)

    response = fields["WARC-Type"] == "response"
    return {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "target_uri": fields["WARC-Target-URI"] or None,
            "payload_digest": payload_digest(payload) if response else fields["WARC-Payload-Digest"][5:],
            "payload_bytes": len(payload) if response else size, "refers_to": number("WARC-Refers-To"),
            "payload": payload if response else None}


class PackageWriter:
    """Writes records to one package."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.zip"
        system, inner = _resolve(self.path)
        system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        self.stream = system.open_output_stream(inner)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.data = self.zip.open(DATA, "w", force_zip64=True)
        self.size, self.index = 0, []

    def add(self, record: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = packer.compress(record) + packer.flush()
        self.index.append(json.dumps({"offset": self.size, "length": len(packed)}))
        self.data.write(packed)
        self.size += len(packed)

    def close(self) -> str:
        self.data.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()
        self.stream.close()
        return self.path


def zip_members(file) -> dict[str, tuple[int, int]]:
    """Name to (offset of the data, length) of the stored members of a ZIP file."""
    size = file.size()
    tail_at = max(size - 65_557, 0)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):
        file.seek(tail_at + end - 20)
        _, _, place, _ = struct.unpack("<4sIQI", file.read(20))
        file.seek(place)
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, whole, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            tag, n = struct.unpack_from("<HH", extra)
            if tag == 1:  # 64-bit values, in this order, of the fields that are all ones
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                whole = next(wide) if whole == 0xFFFFFFFF else whole
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + n:]
        at += 46 + n_name + n_extra + n_comment
        if method == zipfile.ZIP_STORED:
            file.seek(offset + 26)
            local_name, local_extra = struct.unpack("<HH", file.read(4))
            members[name] = offset + 30 + local_name + local_extra, packed
    return members


def record_ranges(file) -> Iterator[tuple[int, int]]:
    """Byte ranges of a package that hold whole records, a few megabytes each."""
    members = zip_members(file)
    base, _ = members[DATA]
    at, length = members[INDEX]
    file.seek(at)
    start = end = 0
    for line in file.read(length).decode().splitlines():
        entry = json.loads(line)
        if end - start >= RANGE_BYTES:
            yield base + start, end - start
            start = end
        end = entry["offset"] + entry["length"]
    if end > start:
        yield base + start, end - start


def unpack_records(data: bytes) -> Iterator[bytes]:
    """The records of consecutive gzip members."""
    while data:
        unpacker = zlib.decompressobj(31)
        yield unpacker.decompress(data)
        data = unpacker.unused_data


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as packages below a shared folder; one row (package) each.

    Of pages with equal html the one with the largest id becomes a response and
    the others revisits of it, without a payload; null html counts as empty, and
    a null id as the smallest.  Rows that share an id and its html are written alike.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    digests = stored(pages.select("page_id", "url", F.sha1("html").alias("sha1"),
                                  F.octet_length("html").cast("long").alias("size")), "payload-digests")
    kept = stored(digests.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                  .where("n > 1"), "repeated-payloads")
    revisits = (digests.join(kept, "sha1").where("refers_to is not null and not page_id <=> refers_to")
                .select("page_id", "url", "sha1", "size", "refers_to", F.lit(None).cast("string").alias("html")))
    key = F.struct("page_id", "sha1")
    responses = without_ids(pages.withColumn("sha1", F.sha1("html")).withColumn("key", key),
                            revisits.select(key.alias("key")), "key").select(
        "page_id", "url", "sha1", F.octet_length("html").cast("long").alias("size"),
        F.lit(None).cast("long").alias("refers_to"), "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            for page_id, url, sha1, size, refers_to, text in zip(*batch.columns):
                if writer is None:
                    writer = PackageWriter(folder)
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                payload = text.as_py()
                writer.add(warc_record(page_id.as_py(), url.as_py(), None if payload is None else payload.encode(),
                                       digest, size.as_py(), refers_to.as_py()))
                if writer.size >= PACKAGE_BYTES:
                    done.append(writer.close())
                    writer = None
        if writer is not None:
            done.append(writer.close())
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], names=["package"])

    return stored(responses.unionByName(revisits).mapInArrow(write, "package string"), "packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages named in column ``package``, with their payloads.

    Directories and indexes are read first; the byte ranges they give are then
    dealt out evenly, so one large package is read by many tasks.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_file(path) as file:
                    starts, lengths = zip(*record_ranges(file)) if file.size() else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(starts)), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                    names=["package", "start", "length"])

    names = [column.split()[0] for column in RECORD_SCHEMA.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([row[n] for row in rows], k) for n, k in zip(names, kinds)], names=names)

        for batch in batches:
            for path, start, length in zip(*(column.to_pylist() for column in batch.columns)):
                with open_file(path) as file:
                    file.seek(start)
                    data = file.read(length)
                rows = []
                for record in unpack_records(data):
                    rows.append({"package": path} | parse_record(record))
                    if len(rows) >= OUT_ROWS:
                        yield batch_of(rows)
                        rows = []
                yield batch_of(rows)

    ranges = stored(packages.select("package").mapInArrow(locate, "package string, start long, length long"),
                    "record-ranges")
    total = ranges.agg(F.sum("length")).first()[0] or 0
    return ranges.repartition(total // RANGE_BYTES + 1, "package", "start").mapInArrow(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to packages in a fresh folder and read every record back."""
    return read_packages(write_packages(pages, fresh_dir(pages.sparkSession, "web-archives")))
