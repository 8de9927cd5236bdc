"""Writing, normalising and reading WARC archives.

A crawler may hand over an archive as a single gzip stream, in which no record
can be reached without inflating all before it.  The normaliser inflates such
a file once, from front to back, writes every record as a gzip member of its
own, and puts an index of their offsets beside it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.shared import open_folder, stored

BREAK = b"\r\n"
DATE = "1970-01-01T00:00:00Z"
PAGE_URN = "urn:page:"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def warc_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """A page as a record: a response with its payload, or a revisit that refers to ``original``.

    A revisit keeps the HTTP headers, with the payload's length, but not the payload.
    """
    http = BREAK.join((b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8",
                       b"Content-Length: %d" % len(payload), b"", b""))
    block = http + payload if original is None else http
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or f"{PAGE_URN}{page_id}")
    headers = {"WARC-Type": "response" if original is None else "revisit",
               "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
               "WARC-Date": DATE, "WARC-Target-URI": target,
               "WARC-Payload-Digest": f"sha1:{warc_digest(payload)}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if original is not None:
        headers |= {"WARC-Refers-To": f"<{PAGE_URN}{original}>",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + BREAK + block + BREAK + BREAK


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Each record of an inflated archive: headers by lower-case name, block, and all its bytes."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        raw, headers = [line], {}
        while (line := stream.readline()).strip():
            raw.append(line)
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("the archive ends inside a record")
        yield headers, block, b"".join((*raw, BREAK, block, BREAK, BREAK))


def normalise_archive(source: str, target: str) -> int:
    """Rewrite the archive ``source`` as ``target`` with a member per record; the number of records.

    ``target`` + ".index" gets a JSON line per record with its offset and length.
    """
    files, path = open_folder(source)
    out_files, out_path = open_folder(target)
    offset = count = 0
    with (files.open_input_stream(path, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream,
          out_files.open_output_stream(out_path, compression=None) as archive,
          out_files.open_output_stream(out_path + ".index", compression=None) as index):
        for headers, _, raw in read_records(stream):
            member = zlib.compress(raw, 6, wbits=31)
            archive.write(member)
            entry = {"offset": offset, "length": len(member), "type": headers["warc-type"],
                     "id": headers["warc-record-id"], "uri": headers.get("warc-target-uri")}
            index.write(json.dumps(entry).encode() + b"\n")
            offset, count = offset + len(member), count + 1
    return count


def read_archive(address: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record of a normalised archive, fetched by the offsets in its index."""
    files, path = open_folder(address)
    with (files.open_input_stream(path + ".index", compression=None) as index,
          files.open_input_file(path) as archive):
        for line in index.read().splitlines():
            entry = json.loads(line)
            archive.seek(entry["offset"])
            record = gzip.decompress(archive.read(entry["length"]))
            headers, block, _ = next(read_records(io.BytesIO(record)))
            yield headers, block


def with_originals(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, original): ``original`` is the page that has the payload, if another.

    Of equal payloads the one with the largest page_id is the original; rows
    that repeat that id are originals too.
    """
    full = pages.select(F.col("page_id").cast("long"), F.col("url"),
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    keyed = full.withColumn("digest", F.sha2("payload", 256))
    shared = stored(keyed.where(F.octet_length("payload") >= min_revisit_bytes)
                    .groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
                    .where("n > 1 AND last IS NOT NULL").select("digest", "last"), "shared-payloads")
    return (keyed.join(shared, "digest", "left")
            .select("page_id", "url", "payload",
                    F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last")).alias("original")))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as normalised archives in ``folder``: (path, records).

    Each task writes its pages as one gzip stream, as crawlers do, normalises
    the file and removes the stream.  File names are new for every attempt, and
    only the files of finished tasks are in the result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/{uuid.uuid4().hex}"
        files, path = open_folder(name + "-stream.warc.gz")
        files.create_dir(path.rpartition("/")[0], recursive=True)
        with (files.open_output_stream(path, compression=None) as out,
              gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as stream):
            for batch in batches:
                for page in zip(*batch.columns):
                    stream.write(page_record(*(value.as_py() for value in page)))
        count = normalise_archive(name + "-stream.warc.gz", name + ".warc.gz")
        files.delete_file(path)
        yield pa.RecordBatch.from_arrays([pa.array([name + ".warc.gz"]), pa.array([count], pa.int64())],
                                         names=["path", "records"])

    return stored(with_originals(pages, min_revisit_bytes).mapInArrow(run, "path string, records long"),
                  "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The page records in ``archives`` (column path), each checked against its digest.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, for
    revisits too; ``payload`` is null there.
    """
    def number(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").removeprefix(PAGE_URN)
        return int(digits) if digits else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for headers, block in read_archive(path):
                    http, _, payload = block.partition(BREAK + BREAK)
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    kind = headers["warc-type"]
                    if kind == "response" and warc_digest(payload) != digest:
                        raise ValueError(f"damaged record {headers['warc-record-id']} in {path}")
                    rows.append((number(headers["warc-record-id"]), length, digest, kind,
                                 number(headers.get("warc-refers-to")), payload if kind == "response" else None))
                    size += len(payload)
                    if size > 8 << 20:
                        yield record_batch(rows)
                        rows, size = [], 0
                yield record_batch(rows)

    def record_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    files = max(archives.count(), 1)
    return archives.select("path").repartitionByRange(files, "path").mapInArrow(run, RECORDS)
