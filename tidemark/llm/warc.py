"""Web archives packaged as ZIP files: writing them, and reading records by range.

A package holds one WARC file of separately compressed records and an index of their
places, both stored without further compression.  A reader parses the ZIP directory
(ZIP64 included) at the end of the file, finds the stored members, and reads the index
and single records by their byte ranges; nothing is extracted.

Paths can have any scheme that ``pyarrow.fs`` opens.  Tasks write packages under names
of their own, and only those that a finished task has reported are read, so a task
that runs twice does no harm.
"""

from __future__ import annotations

import base64
import gzip
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import materialize, spread, table
from tidemark.session import fresh_path

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: A package is closed when its records pass this size.
PACKAGE_BYTES = 32 << 20
#: Neighbouring records are read together in ranges of about this size.
READ_BYTES = 4 << 20
DATE = "2024-01-01T00:00:00Z"
#: The record of a page without a ``page_id``.
UNNUMBERED = "<urn:page:>"


def digest32(hexadecimal: str) -> str:
    """A SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None) -> bytes:
    """A compressed response record, or a revisit record, which has the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    block = http + (payload or b"") if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Date: {DATE}",
             f"WARC-Record-ID: {UNNUMBERED if page_id is None else f'<urn:page:{page_id}>'}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(url.split("\r")).replace("\n", ""))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(block)}")
    head = "\r\n".join(lines).encode("utf-8", "replace")
    return gzip.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, the HTTP headers and the payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Where each stored member of a ZIP file lies: the offset of its first byte and its size.

    ``file`` is opened for random access.  Members that are compressed are left out.
    """
    size = file.seek(0, 2)
    start = max(0, size - 65_557)
    file.seek(start)
    tail = file.read(size - start)
    end = tail.rindex(b"PK\x05\x06")
    count, length, offset = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or length == 0xFFFFFFFF or offset == 0xFFFFFFFF:
        at, = struct.unpack_from("<8xQ", tail, tail.rindex(b"PK\x06\x07", 0, end))
        file.seek(at)
        length, offset = struct.unpack_from("<40xQQ", file.read(56))
    file.seek(offset)
    directory, at, found = file.read(length), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        method, packed, full, n_name, n_extra, n_note, local = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra, k = directory[at + 46 + n_name:at + 46 + n_name + n_extra], 0
        while k + 4 <= len(extra):
            tag, n = struct.unpack_from("<HH", extra, k)
            if tag == 1:  # ZIP64: only the fields that don't fit above, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                full, packed, local = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, local))
            k += 4 + n
        if method == 0:
            file.seek(local)
            n_name_here, n_extra_here = struct.unpack_from("<26xHH", file.read(30))
            found[name] = (local + 30 + n_name_here + n_extra_here, packed)
        at += 46 + n_name + n_extra + n_note
    return found


def write_package(folder: str, entries: list[dict], records: list[bytes]) -> str:
    """Writes one package under a new name and returns its path."""
    path = f"{folder}/{uuid.uuid4().hex}.wacz"
    system, place = fs.FileSystem.from_uri(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    with system.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.writestr(ARCHIVE, b"".join(records))
        package.writestr(INDEX, "\n".join(map(json.dumps, entries)))
    return path


def write_archives(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Writes a record for every row of ``pages`` and returns the ``path`` of each package.

    Of records with equal payloads of at least ``least`` bytes, the one with the
    largest ``page_id`` carries the payload; the others refer to it.  Rows that repeat
    this ``page_id``, and pages none of which has one, carry it as well.  Null html is
    an empty payload.  Records are compressed before they meet their copies, so the
    shuffle moves no plain text.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    hashed = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"),
                          F.octet_length(payload).cast("bigint").alias("size"))
    original = hashed.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("original"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                data = [record(r["page_id"], r["url"], (r["html"] or "").encode("utf-8", "surrogatepass"), r["size"],
                               digest32(r["digest"]), None) for r in part.to_pylist()]
                yield part.drop_columns(["html"]).append_column("response", pa.array(data, pa.binary()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, records, total = [], [], 0
        for batch in batches:
            for row in batch.to_pylist():
                data = row["response"] or record(row["page_id"], row["url"], None, row["size"],
                                                 digest32(row["digest"]), row["original"])
                entries.append({"url": row["url"], "offset": total, "length": len(data)})
                records.append(data)
                total += len(data)
                if total >= PACKAGE_BYTES:
                    yield pa.RecordBatch.from_pydict({"path": [write_package(folder, entries, records)]})
                    entries, records, total = [], [], 0
        if records:
            yield pa.RecordBatch.from_pydict({"path": [write_package(folder, entries, records)]})

    ready = hashed.mapInArrow(compress, f"page_id {pages.schema['page_id'].dataType.simpleString()}, "
                                        "url string, digest string, size bigint, response binary")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    placed = ready.join(original, "digest", "left").withColumn(
        "response", F.when(revisit, F.lit(None)).otherwise(F.col("response")))
    return materialize(placed.mapInArrow(write, "path string"), "packages")


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages: WARC headers, the full payload's size, and the payload.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (bare base 32) and ``payload`` (null for revisits).
    """
    def number(name: str | None) -> int | None:
        number = (name or UNNUMBERED).strip("<>").rpartition(":")[2]
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            system, place = fs.FileSystem.from_uri(path)
            with system.open_input_file(place) as file:
                members = stored_members(file)
                file.seek(members[INDEX][0])
                entries = [json.loads(x) for x in file.read(members[INDEX][1]).splitlines()]
                while entries:
                    first, n = entries[0]["offset"], 1
                    while n < len(entries) and entries[n]["offset"] - first < READ_BYTES:
                        n += 1
                    some, entries = entries[:n], entries[n:]
                    file.seek(members[ARCHIVE][0] + first)
                    data = file.read(some[-1]["offset"] + some[-1]["length"] - first)
                    rows = []
                    for e in some:
                        warc, http, payload = parse_record(data[e["offset"] - first:e["offset"] - first + e["length"]])
                        rows.append({"page_id": number(warc["WARC-Record-ID"]), "url": warc.get("WARC-Target-URI"),
                                     "record_type": warc["WARC-Type"], "refers_to": number(warc.get("WARC-Refers-To")),
                                     "payload_bytes": int(http["Content-Length"]),
                                     "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                                     "payload": payload if warc["WARC-Type"] == "response" else None})
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])
    return spread(packages).mapInArrow(
        read, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
              "payload_digest string, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every row of ``pages`` and reads the archives back, one row per record."""
    packages = write_archives(table(spark, folder, "pages"), fresh_path(spark, "archives"))
    return read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
