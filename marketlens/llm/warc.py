"""Web archives (WARC 1.1) of any size, written and read in chunks.

A page's payload travels as rows of (record, chunk number, data) of at most ``CHUNK`` bytes, on the way into an archive and out
of it. Writers and readers pass chunks on as they come and carry length and SHA-1 along, so neither ever holds a whole record.
Payloads seen before are stored once: later pages with the same payload become ``revisit`` records that name the first one.

Every record is a gzip member of its own, as is usual for ``.warc.gz``; the reader takes plain archives too. Archives are
streamed through ``pyarrow.fs``, so their folder must be one that it opens: a path mounted on every machine, HDFS, S3 or GCS. A
task that fails may leave an archive behind that no list names; only archives in the returned list count.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

CHUNK = 1 << 20
#: A writer starts a new archive after so many bytes, as archives of about one GB are customary.
ARCHIVE_BYTES = 1 << 30
_END = b"\r\n\r\n"
_CHUNKS = pa.schema(
    [
        ("record_id", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("chunk", pa.int32()),
        ("last", pa.bool_()),
        ("data", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


class _Archive:
    """An archive being written: one gzip member per record."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        self.records = self.size = 0
        store, path = _opened(self.uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(path, compression=None)

    def begin(self, row: dict, date: str) -> None:
        self.member = zlib.compressobj(6, zlib.DEFLATED, 31)
        self.records += 1
        digest = f"sha1:{_base32(bytes.fromhex(row['sha1']))}"
        fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<urn:uuid:{row['record_id']}>", "WARC-Date": date}
        # a line end in a URL would end the field
        fields["WARC-Target-URI"] = "".join((row["url"] or "").splitlines()) or None
        fields |= {"WARC-Payload-Digest": digest, "WARC-Page-ID": row["page_id"]}
        http = b""
        if row["record_type"] == "revisit":
            fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            fields["WARC-Refers-To"] = f"<urn:uuid:{row['refers_to']}>"
        else:
            http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}".encode() + _END
            fields["Content-Type"] = "application/http;msgtype=response"
        fields["Content-Length"] = len(http) + (row["size"] if http else 0)
        lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
        self.add("\r\n".join(["WARC/1.1", *lines]).encode() + _END + http)

    def add(self, data: bytes | pa.Buffer) -> None:
        self._write(self.member.compress(data))

    def end(self) -> None:
        self.add(_END)
        self._write(self.member.flush())

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)


def _written(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write rows sorted by record and chunk to archives, and name these."""
    archive = now = None
    for batch in batches:
        data = batch["data"]
        for i, row in enumerate(batch.drop_columns(["data"]).to_pylist()):
            at = row["record_id"], row["chunk"]
            if now and at <= now:  # a repeated row
                continue
            if not now or at[0] != now[0]:
                if now:
                    archive.end()
                if archive and archive.size >= ARCHIVE_BYTES:
                    archive.out.close()
                    yield _named(archive)
                    archive = None
                archive = archive or _Archive(folder)
                archive.begin(row, date)
            if data[i].is_valid:
                archive.add(data[i].as_buffer())
            now = at
    if archive:
        archive.end()
        archive.out.close()
        yield _named(archive)


def _named(archive: _Archive) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"archive": [archive.uri], "records": [archive.records], "bytes": [archive.size]})


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write a WARC record for every page into new archives under ``folder``.

    ``pages`` needs page_id (an integer), url and html, the payload; a NULL payload is empty, and other columns are ignored. Of
    pages with equal payloads of at least ``revisit_from`` bytes, the one with the smallest page_id is the response and the
    others revisit it; a NULL id counts as the largest. Rows that repeat a page_id and its payload are one record, which may
    be stored in two archives. Records are dated with the time of writing, as pages carry none.

    Returns the list of archives: archive, records, bytes. Without pages there are none.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"))
    sha1 = F.sha1("html")
    name = F.md5(F.concat(F.coalesce(F.col("page_id").cast("string"), F.lit("-")), F.lit(" "), sha1))
    rows = rows.select("*", F.octet_length("html").cast("long").alias("size"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-").alias("record_id"))
    facts = materialize(rows.select("record_id", "page_id", "url", "size", sha1.alias("sha1")), "archive_records")
    order = F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    first = facts.where(F.col("size") >= revisit_from).groupBy("sha1").agg(F.min_by("record_id", order).alias("first"))
    again = F.coalesce(F.col("first") != F.col("record_id"), F.lit(False))
    roles = facts.join(first, "sha1", "left").select(
        "record_id", "sha1", F.when(again, "revisit").otherwise("response").alias("record_type"), F.when(again, F.col("first")).alias("refers_to")
    )
    last = F.floor(F.greatest(F.col("size") - 1, F.lit(0)) / CHUNK).cast("int")
    chunks = rows.select("*", F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
    chunks = chunks.withColumn("data", F.substring("html", F.col("chunk") * CHUNK + 1, F.lit(CHUNK))).drop("html")
    # every chunk of a page comes from one task and so stays in one partition, however the roles are joined
    parts = chunks.join(roles.distinct(), "record_id").where("chunk = 0 OR refers_to IS NULL")
    parts = parts.withColumn("data", F.when(F.col("refers_to").isNull(), F.col("data"))).sortWithinPartitions("record_id", "chunk")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = parts.mapInArrow(lambda batches: _written(batches, folder, date), "archive string, records long, bytes long")
    return materialize(written, "archives")


class _Stream:
    """Bytes of an archive as they are unpacked."""

    def __init__(self, uri: str):
        store, path = _opened(uri)
        self.file = store.open_input_stream(path, compression=None)
        self.have = self.file.read(2)
        self.member = zlib.decompressobj(31) if self.have == b"\x1f\x8b" else None
        self.packed, self.have = (self.have, b"") if self.member else (b"", self.have)

    def more(self) -> bool:
        """Unpack a little more; False at the end of the file."""
        if self.member is None:
            data = self.file.read(CHUNK)
            self.have += data
            return bool(data)
        if self.member.eof:
            self.packed, self.member = self.member.unused_data + self.packed, zlib.decompressobj(31)
        self.packed = self.packed or self.file.read(CHUNK // 4)
        if not self.packed:
            return False
        self.have += self.member.decompress(self.packed, CHUNK)
        self.packed = self.member.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes | None:
        """What comes before ``mark``, which is dropped; None if there is no more."""
        while (at := self.have.find(mark)) < 0:
            if not self.more():
                return None
        found, self.have = self.have[:at], self.have[at + len(mark) :]
        return found

    def take(self, n: int) -> Iterator[bytes]:
        """The next ``n`` bytes in pieces of ``CHUNK`` bytes."""
        while n:
            while len(self.have) < min(n, CHUNK):
                if not self.more():
                    raise EOFError("the archive ends inside a record")
            piece, self.have = self.have[: min(n, CHUNK)], self.have[min(n, CHUNK) :]
            n -= len(piece)
            yield piece


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _uuid(name: str | None) -> str | None:
    return name and name.strip("<>").removeprefix("urn:uuid:")


def _record_chunks(uri: str) -> Iterator[dict]:
    """The chunks of every record of an archive, in order."""
    stream = _Stream(uri)
    while (head := stream.until(_END)) is not None:
        fields = _fields(head.lstrip())
        left = int(fields["content-length"])
        if left and fields.get("content-type", "").startswith("application/http"):
            http = stream.until(_END)
            left -= len(http) + len(_END)
        row = {"record_id": _uuid(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"]}
        row |= {"page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None, "refers_to": _uuid(fields.get("warc-refers-to"))}
        digest, size = hashlib.sha1(), 0
        for chunk, data in enumerate(stream.take(left) if left else [b""]):
            digest.update(data)
            size += len(data)
            yield row | {"chunk": chunk, "last": size == left, "data": data, "payload_bytes": size, "payload_digest": _base32(digest.digest())}
        stream.until(_END)


def _read(batches: Iterator[pa.RecordBatch], with_data: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["archive"].to_pylist():
            rows, size = [], 0
            for row in _record_chunks(uri):
                size += len(row["data"]) + 500
                rows.append(row if with_data else row | {"data": None})
                if size >= 8 * CHUNK:
                    yield pa.RecordBatch.from_pylist(rows, _CHUNKS)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _CHUNKS)


def read_chunks(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """The records of the listed archives as rows of at most ``CHUNK`` bytes.

    Returns record_id, page_id, url, record_type, refers_to (a record_id), chunk from 0, last (whether it is the record's
    last), data (NULL unless ``with_data``), and payload_bytes and payload_digest (base32 SHA-1) of the payload up to and
    including this chunk. An empty payload has one empty chunk.
    """
    schema = "record_id string, page_id long, url string, record_type string, refers_to string, chunk int, last boolean, data binary, payload_bytes long, payload_digest string"
    # a task for each archive: by their size, the names alone would all go to one
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(lambda batches: _read(batches, with_data), schema)


def read_records(archives: DataFrame) -> DataFrame:
    """One row per record of the listed archives, with the size and digest of its full payload as read.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to, the page_id of the response that a revisit
    names; a revisit has that response's payload.
    """
    ends = materialize(read_chunks(archives, with_data=False).where("last").drop("data", "chunk", "last").dropDuplicates(["record_id"]), "archive_payloads")
    known = ends.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("first"), F.col("payload_bytes").alias("size"), F.col("payload_digest").alias("digest")
    )

    def either(there: str, own: str) -> Column:
        return F.when(F.col("record_type") == "revisit", F.col(there)).otherwise(F.col(own))

    return ends.join(known, "refers_to", "left").select(
        "page_id",
        either("size", "payload_bytes").alias("payload_bytes"),
        either("digest", "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("first").alias("refers_to"),
    )
