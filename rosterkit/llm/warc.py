"""WARC records in ZIP packages, written and read by record.

A package is a ZIP file that holds an archive of gzipped WARC records, stored without further
compression, and an index with each record's offset. The reader takes the file's central
directory (or its ZIP64 form), finds the stored members and reads just the ranges that the
index names; nothing is extracted.

Pages with equal content are written once: the page with the smallest id is the response and
the others are revisits that refer to it. A null page counts as empty. Pages without an id are
responses, as are rows that repeat the smallest id.

Each task writes files under new names, and only those of tasks that ended well are listed in
the result, so files that a lost executor leaves behind are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from zipfile import ZIP_STORED, ZipFile, ZipInfo

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, functions as F

from rosterkit.sources import cut_lineage

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 64 << 20
READ_BYTES = 4 << 20
DATE = "2000-01-01T00:00:00Z"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record. A revisit holds only the HTTP header, which tells the payload's length."""
    kind = "response" if refers_to is None else "revisit"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body += payload if refers_to is None else b""
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORDS`` from one record; a revisit has no payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    page = fields["WARC-Record-ID"][10:-1]
    url = fields.get("WARC-Target-URI")
    if url is not None:
        url = url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    refers_to = fields.get("WARC-Refers-To")
    if refers_to is None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of page {page} doesn't fit its digest")
    return (int(page) if page else None, url, fields["WARC-Type"], int(refers_to[10:-1]) if refers_to else None,
            size, digest, payload if refers_to is None else None)


def write_packages(pages: DataFrame, folder: str, least_shared: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) and list the packages: (package, records).

    Payloads under ``least_shared`` bytes are always written in full. ``folder`` is a path or
    address that pyarrow's file systems know, and all executors share it.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    revisit = (F.octet_length("html") >= least_shared) & (F.col("first") != F.col("page_id"))
    rows = rows.join(first, "digest").select("page_id", "url", "html", F.when(revisit, F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        records = (record(page_id, url, html.encode(), refers_to) for batch in batches
                   for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)))
        while (data := next(records, None)) is not None:
            path, index, at = f"{root}/{uuid.uuid4().hex}.wacz", [], 0
            with files.open_output_stream(path) as out, ZipFile(out, "w", ZIP_STORED) as package:
                with package.open(ZipInfo(ARCHIVE), "w", force_zip64=True) as archive:
                    while data is not None:
                        packed = gzip.compress(data, 6, mtime=0)
                        archive.write(packed)
                        index.append(json.dumps({"offset": at, "length": len(packed)}))
                        at += len(packed)
                        data = next(records, None) if at < PACKAGE_BYTES else None
                package.writestr(ZipInfo(INDEX), "\n".join(index))
            yield pa.RecordBatch.from_pydict({"package": [path], "records": pa.array([len(index)], pa.int64())})

    return cut_lineage(rows.mapInArrow(write, "package string, records long"))


def members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Name, offset and length of each stored member, from the central directory of a ZIP file."""
    tail_at = max(0, size - 65_557 - 20)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rindex(b"PK\5\6")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if 0xFFFFFFFF in (length, start) or tail[max(0, end - 20):end].startswith(b"PK\6\7"):
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    while at < length:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values stand in for those that are all ones, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra = extra[4 + n:]
        if method == ZIP_STORED:
            file.seek(header + 26)
            found[name] = header + 30 + sum(struct.unpack("<HH", file.read(4))), packed
        at += 46 + n_name + n_extra + n_comment
    return found


def read_ranges(file: BinaryIO, start: int, ranges: list[tuple[int, int]]) -> Iterator[bytes]:
    """The bytes of each (offset, length); ranges that follow each other are read together."""
    at = 0
    while at < len(ranges):
        first, last = ranges[at][0], at
        while last + 1 < len(ranges) and ranges[last + 1][0] == sum(ranges[last]) \
                and sum(ranges[last + 1]) - first <= READ_BYTES:
            last += 1
        file.seek(start + first)
        data = file.read(sum(ranges[last]) - first)
        yield from (data[offset - first:offset - first + n] for offset, n in ranges[at:last + 1])
        at = last + 1


def read_packages(packages: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of ``packages`` (package), with the columns of ``RECORDS``.

    Without ``payloads`` that column is left empty; lengths and digests are checked all the same.
    """
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            with files.open_input_file(path) as file:
                found = members(file, file.size())
                start, length = found[INDEX]
                file.seek(start)
                index = [json.loads(line) for line in file.read(length).splitlines()]
                ranges = [(entry["offset"], entry["length"]) for entry in index]
                rows, held = [], 0
                for data in read_ranges(file, found[ARCHIVE][0], ranges):
                    row = parse_record(gzip.decompress(data))
                    rows.append(row if payloads else (*row[:-1], None))
                    held += len(data)
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packages.select("package").repartition(tasks).mapInArrow(read, RECORDS)
