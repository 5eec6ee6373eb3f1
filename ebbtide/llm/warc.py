"""WARC archives of web pages: written with one gzip member per record, read back in sequence.

Files are written through ``pyarrow.fs`` into a folder that all executors
share. A task writes under a name of its own and reports it; only reported
files are read, so what a lost or repeated task leaves behind does no harm.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.streaming.workdir import work_dir

#: Payloads of at least so many bytes are stored once.
REVISIT_BYTES = 1000
CHUNK = 1 << 16
RECORDS = "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record as a gzip member. A revisit holds the HTTP header alone, which still tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {date}",
        *([] if url is None else ["WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url)]),
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: {_name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n") + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


class _Member:
    """The bytes of one gzip member, decompressed as they are asked for."""

    def __init__(self, stream, packed: bytes):
        self.stream, self.packed, self.ready = stream, packed, b""
        self.unpacker = zlib.decompressobj(31)

    def _more(self) -> bool:
        while not self.unpacker.eof:
            packed = self.packed or self.stream.read(CHUNK)
            if not packed:
                raise ValueError("the archive ends within a record")
            got = self.unpacker.decompress(packed, CHUNK)
            self.packed = self.unpacker.unconsumed_tail or self.unpacker.unused_data
            if got:
                self.ready += got
                return True
        return False

    def until(self, mark: bytes) -> bytes:
        while (at := self.ready.find(mark)) < 0:
            if not self._more():
                raise ValueError("a record's header has no end")
        head, self.ready = self.ready[:at], self.ready[at + len(mark) :]
        return head

    def chunks(self, n: int) -> Iterator[bytes]:
        while n:
            if not self.ready and not self._more():
                raise ValueError("a record is shorter than its Content-Length")
            part, self.ready = self.ready[:n], self.ready[n:]
            n -= len(part)
            yield part

    def rest(self) -> bytes:
        while self._more():
            pass
        return self.ready


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def records(stream) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Each record's WARC fields, HTTP fields and payload, in order.

    Lengths frame every part; a payload whose digest differs from the recorded
    one, or a record of another length than stated, raises ``ValueError``.
    """
    packed = stream.read(CHUNK)
    while packed:
        member = _Member(stream, packed)
        fields = _fields(member.until(b"\r\n\r\n"))
        http, sha1, payload = b"", hashlib.sha1(), []
        begun = False
        for part in member.chunks(int(fields["content-length"])):
            if not begun:
                http += part
                if (at := http.find(b"\r\n\r\n")) < 0:
                    continue
                begun, http, part = True, http[:at], http[at + 4 :]
            sha1.update(part)
            payload.append(part)
        if fields["warc-type"] == "response" and fields["warc-payload-digest"] != f"sha1:{sha1.hexdigest()}":
            raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
        if member.rest() != b"\r\n\r\n":
            raise ValueError(f"{fields['warc-record-id']} is longer than its Content-Length")
        yield fields, _fields(http), b"".join(payload)
        packed = member.packed or stream.read(CHUNK)


def write(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per page into ``folder``; returns the files as rows of ``path`` and ``n_records``.

    Of pages with one payload of 1,000 bytes or more, the one with the largest
    id is a response and the others are revisits of it; if its row is repeated,
    every copy is a response. Smaller payloads, also those of null html (empty),
    are always responses. Pages with a null id are responses of their own.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    large = F.octet_length("html") >= REVISIT_BYTES
    shared = rows.where(large).groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    placed = rows.join(shared.select("digest", "first_id"), "digest", "left")
    placed = placed.select("page_id", "url", "html", "digest", F.when(F.col("page_id") < F.col("first_id"), F.col("first_id")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, n, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            columns = [batch.column(i) for i in range(5)]
            for i in range(batch.num_rows):
                page_id, url, html, digest, refers_to = (c[i].as_py() for c in columns)
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record(page_id, url, html.encode(), digest, refers_to, refers_to is not None, date))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n], pa.int64())], names=["path", "n_records"])

    return placed.mapInArrow(written, "path string, n_records bigint")


def read(files: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """One row per record of the files that ``write`` returned; ``payloads`` adds the html of responses as ``payload``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload of revisits too.
    """
    names = [column.split()[0] for column in RECORDS.split(", ")]

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema(list(zip([*names, "payload"][: 6 + payloads], [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()])))
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{path}", compression=None) as stream:
                    rows = []
                    for warc, http, payload in records(stream):
                        rows.append((_page(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"], warc["warc-payload-digest"].removeprefix("sha1:"), int(http["content-length"]), _page(warc.get("warc-refers-to"))))
                        if payloads:
                            rows[-1] += (payload.decode() if warc["warc-type"] == "response" else None,)
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types, strict=True)], schema=schema)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types, strict=True)], schema=schema)

    return files.select("path").mapInArrow(opened, RECORDS + ", payload string" * payloads)


def round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive the pages and return what the archives say; ``folder`` defaults to a new one under the shared checkpoint folder."""
    spark = pages.sparkSession
    folder = folder or work_dir(spark, "warc")
    # pyarrow takes local paths and URIs, but no "file:/x" with a single slash.
    folder = re.sub(r"^file:/(?!/)", "file:///", folder)
    write(pages, f"{folder}/archives").write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    return read(files.repartition(max(1, files.count())), f"{folder}/archives")
