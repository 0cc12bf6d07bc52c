"""Web pages in WARC archives: written with repeats as references, read record by record.

Every record is a gzip member of its own. The reader decompresses as it goes, takes
the length of each block from its header and checks the digest of every payload.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha256
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes after which a writer starts its next file, and which a reader takes at once.
FILE_BYTES = 1 << 30
READ_BYTES = 1 << 18

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"
_NO_PAGE = "urn:uuid:"


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str, length: int, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the headers of the page and no payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % length
    if refers_to is None:
        block += payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_NO_PAGE}{uuid.uuid4()}>" if page_id is None else f"<{_PAGE}{page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        headers["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%~")
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{_PAGE}{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(head.encode() + block + b"\r\n\r\n") + member.flush()


class _Members:
    """The decompressed bytes of a file of gzip members, one member after the other."""

    def __init__(self, file: BinaryIO):
        self.file, self.raw, self.held = file, b"", b""
        self.member = None

    def next_member(self) -> bool:
        self.raw = self.raw or self.file.read(READ_BYTES)
        self.member, self.held = zlib.decompressobj(31), b""
        return bool(self.raw)

    def _more(self) -> bool:
        if self.member.eof:
            return False
        self.raw = self.raw or self.file.read(READ_BYTES)
        if not self.raw:
            raise ValueError("the archive ends inside a record")
        self.held += self.member.decompress(self.raw, READ_BYTES)
        self.raw = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        while mark not in self.held:
            if not self._more():
                raise ValueError("a record has no end of headers")
        found, _, self.held = self.held.partition(mark)
        return found

    def exactly(self, length: int) -> bytes:
        parts, missing = [], length
        while missing > len(self.held):
            parts.append(self.held)
            missing -= len(self.held)
            self.held = b""
            if not self._more():
                raise ValueError("a record is shorter than its header says")
        parts.append(self.held[:missing])
        self.held = self.held[missing:]
        return b"".join(parts)

    def finish(self) -> bytes:
        while self._more():
            pass
        return self.held


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode().split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def read_records(file: BinaryIO) -> Iterator[dict]:
    """The page records of an archive, in order; an archive that is cut off or badly framed raises ValueError.

    ``intact`` tells whether the payload has the digest that its header names; a
    revisit has no payload to check and counts as intact.
    """
    members = _Members(file)
    while members.next_member():
        head = _headers(members.until(b"\r\n\r\n"))
        block = members.exactly(int(head["content-length"]))
        if members.finish() != b"\r\n\r\n":
            raise ValueError(f"record {head.get('warc-record-id')} is longer than its header says")
        if head["warc-type"] not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = head["warc-payload-digest"].removeprefix("sha256:")
        refers_to = head.get("warc-refers-to")
        yield {
            "page_id": _page_id(head["warc-record-id"]),
            "url": head.get("warc-target-uri"),
            "record_type": head["warc-type"],
            "payload_bytes": int(_headers(http)["content-length"]),
            "payload_digest": digest,
            "refers_to": refers_to and _page_id(refers_to),
            "payload": payload if head["warc-type"] == "response" else None,
            "intact": head["warc-type"] == "revisit" or sha256(payload).hexdigest() == digest,
        }


def _page_id(uri: str) -> int | None:
    name = uri.strip("<>")
    return None if name.startswith(_NO_PAGE) else int(name.removeprefix(_PAGE))


_FILES = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
_RECORDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("intact", pa.bool_()),
])


def find_repeats(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``pages`` (page_id, url, html) as rows (page_id, url, payload, digest, length, refers_to).

    ``refers_to`` is set where a page with a smaller id has the same payload of at
    least ``least_bytes`` bytes. Null html is an empty payload. Rows that repeat
    the id of the first page are kept in full, like it. A page without an id may refer to another, but none refers to it.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumns({"digest": F.sha2("payload", 256), "length": F.octet_length("payload").cast("long")})
    first = (
        rows.where(F.col("length") >= least_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    repeats = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    return rows.join(first, "digest", "left").select(
        "page_id", "url", F.when(~repeats, F.col("payload")).alias("payload"), "digest", "length", F.when(repeats, F.col("first")).alias("refers_to"),
    )


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the rows of :func:`find_repeats` to ``folder``; the result lists the files (file, records, bytes).

    ``folder`` is a path or address that every executor can write to. Each attempt
    of a task writes files of its own names, and only those listed count, so
    compute the list once and keep it.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        row = next(rows, None)
        while row:
            name = f"pages-{uuid.uuid4().hex}.warc.gz"
            records = size = 0
            with system.open_output_stream(f"{path}/{name}", compression=None) as file:
                while row and size < file_bytes:
                    size += file.write(encode_record(**row, date=date))
                    records += 1
                    row = next(rows, None)
            yield pa.RecordBatch.from_pylist([{"file": f"{folder}/{name}", "records": records, "bytes": size}], _FILES)

    return pages.mapInArrow(write, "file string, records long, bytes long")


def read_archives(files: DataFrame, tasks: int) -> DataFrame:
    """The page records of the archives named in column ``file``, read by so many tasks."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch["file"].to_pylist():
                system, path = fs.FileSystem.from_uri(address)
                with system.open_input_stream(path, compression=None) as file:
                    yield from _in_batches(read_records(file))

    return files.select("file").repartition(tasks, "file").mapInArrow(
        read,
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary, intact boolean",
    )


def _in_batches(records: Iterator[dict], most_bytes: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for record in records:
        held.append(record)
        size += 500 + len(record["payload"] or b"")
        if size >= most_bytes:
            yield pa.RecordBatch.from_pylist(held, _RECORDS)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, _RECORDS)
