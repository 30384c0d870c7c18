"""Web pages in WARC archives: a writer, and a reader that saves what damaged archives still hold.

Archives are gzip files with a member for each record.  When a record fails its
checks, the reader looks for the next place where a valid one begins, goes on
from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import stage

#: A writer begins a new archive after so many bytes.
ARCHIVE_BYTES = 256 << 20

_CHUNK = 1 << 16
_GZIP_START = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_PAGE_ID = "urn:page:"

RECORD = (
    "archive string, offset long, length long, type string, page_id long, url string, refers_to long, "
    "payload_digest string, payload_bytes long, payload binary, problem string"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _contradicts(digest: str, payload: bytes) -> bool:
    """Whether ``digest``, as ``algorithm:value`` in hex or base32, is of another payload; not if its kind is unknown.

    A value without a label is SHA-1 if it looks like one.
    """
    label, _, value = digest.rpartition(":")
    name = label.strip().lower().replace("-", "") or "sha1"
    if name not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        return False
    own, value = hashlib.new(name, payload).digest(), value.strip().rstrip("=").upper()
    in_base32 = base64.b32encode(own).decode().rstrip("=")
    if len(value) == 2 * len(own) and re.fullmatch("[0-9A-F]+", value):
        return value != own.hex().upper()
    return len(value) == len(in_base32) and re.fullmatch("[A-Z2-7]+", value) is not None and value != in_base32


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: the page as an HTTP response or, with ``refers_to``, as a revisit without its payload.

    A revisit keeps the HTTP header, which tells the length of the payload.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_PAGE_ID}{'' if page_id is None else page_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", re.sub(r"[\r\n]+", "", url or "")),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
    ]
    if refers_to is not None:
        fields += [
            ("WARC-Refers-To", f"<{_PAGE_ID}{refers_to}>"),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page_id(value: str | None) -> int | None:
    found = re.search(rf"{_PAGE_ID}(-?\d+)>", value or "")
    return int(found[1]) if found else None


class Damaged(ValueError):
    """What stands at this place is not a whole, valid record."""


def parse_record(data: bytes, start: int = 0) -> tuple[dict, int]:
    """The record at ``start`` of ``data`` and where it ends; raises Damaged."""
    if not data.startswith(_VERSION, start):
        raise Damaged("no version line")
    head_end = data.find(b"\r\n\r\n", start)
    if head_end < 0:
        raise Damaged("header cut off")
    fields = _fields(data[start:head_end])
    if not fields.get("content-length", "").isdigit():
        raise Damaged("no content length")
    begin = head_end + 4
    end = begin + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("block cut off or of another length")
    block, kind, payload, size = data[begin:end], fields.get("warc-type"), None, None
    if "application/http" in fields.get("content-type", ""):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = _fields(http).get("content-length", "")
        size = int(size) if size.isdigit() else len(payload)
    elif kind != "revisit":
        payload, size = block, len(block)
    labelled = fields.get("warc-payload-digest", "")
    digest = labelled.removeprefix("sha1:") or None
    if kind == "revisit":
        payload = None
    elif digest and payload is not None and _contradicts(labelled, payload):
        raise Damaged("payload does not match its digest")
    record = {
        "type": kind, "page_id": _page_id(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"),
        "refers_to": _page_id(fields.get("warc-refers-to")), "payload_digest": digest, "payload_bytes": size, "payload": payload,
    }
    return record, end + 4


@dataclass
class _Window:
    """Random access to a file, with what was read last kept at hand."""

    file: pa.NativeFile
    start: int = 0
    data: bytes = b""

    def read(self, at: int, n: int = _CHUNK) -> bytes:
        """Some bytes from ``at`` on: ``n`` at most, none at the end of the file."""
        if not self.start <= at < self.start + len(self.data):
            self.file.seek(at)
            self.start, self.data = at, self.file.read(1 << 20)
        return self.data[at - self.start : at - self.start + n]

    def read_all(self, at: int, n: int) -> bytes:
        """The ``n`` bytes from ``at`` on, or what the file has of them."""
        if self.start <= at and at + n <= self.start + len(self.data):
            return self.data[at - self.start : at - self.start + n]
        if at >= self.file.size():
            return b""
        self.file.seek(at)
        return self.file.read(n)


def _member(window: _Window, at: int) -> tuple[bytes, int, str | None]:
    """What the gzip member at ``at`` gives, where it ends, and what is wrong with it, if anything."""
    inflate, parts = zlib.decompressobj(31), []
    while not inflate.eof:
        chunk = window.read(at, _CHUNK if parts else 4096)
        if not chunk:
            return b"".join(parts), at, "archive ends within a member"
        try:
            parts.append(inflate.decompress(chunk))
        except zlib.error:
            return b"".join(parts), at, "member does not unpack"
        at += len(chunk) - len(inflate.unused_data)
    return b"".join(parts), at, None


def _records_in(data: bytes) -> tuple[list[dict], str | None]:
    """All valid records in the content of a member, and the first problem between them."""
    found, start, problem = [], 0, None
    while 0 <= start < len(data):
        try:
            record, start = parse_record(data, start)
            found.append(record)
        except Damaged as damage:
            problem = problem or str(damage)
            start = data.find(_VERSION, start + 1)
    return found, problem


def _plain(window: _Window, at: int) -> tuple[dict, int]:
    """The record at ``at`` of an archive that is not compressed; raises Damaged.

    Its end is looked at before the record is read, so that a wrong length costs nothing.
    """
    head = bytearray()
    while (head_end := head.find(b"\r\n\r\n")) < 0:
        more = window.read_all(at + len(head), max(4096, len(head)))
        head += more
        if not more or not head.startswith(_VERSION) or len(head) > 16 * _CHUNK:
            raise Damaged("no version line" if not head.startswith(_VERSION) else "header cut off")
    size = _fields(bytes(head[:head_end])).get("content-length", "")
    if not size.isdigit():
        raise Damaged("no content length")
    whole = head_end + 8 + int(size)
    if window.read_all(at + whole - 4, 4) != b"\r\n\r\n":
        raise Damaged("block cut off or of another length")
    record, end = parse_record(window.read_all(at, whole))
    return record, at + end


def _next_start(window: _Window, at: int) -> int | None:
    """The next place from ``at`` on where a gzip member or a version line could begin."""
    beyond = len(_VERSION) - 1
    while True:
        chunk = window.read_all(at, _CHUNK + beyond)
        places = [p for p in (chunk.find(_GZIP_START), chunk.find(_VERSION)) if p >= 0]
        if places:
            return at + min(places)
        if len(chunk) < _CHUNK + beyond:
            return None
        at += _CHUNK


def read_records(file: pa.NativeFile) -> Iterator[dict]:
    """All valid records of an archive, and a row with ``problem`` for each gap between them.

    A damaged member that still gives some records is reported as a gap too.
    """
    window, at = _Window(file), 0
    gap, problem = None, None
    while window.read(at, 1):
        wrong = cut = None
        try:
            if window.read(at, 2) == _GZIP_START[:2]:
                data, end, cut = _member(window, at)
                found, wrong = _records_in(data)
                if (wrong or cut) and not found:
                    raise Damaged(cut or wrong)
                wrong = cut or wrong
            else:
                record, end = _plain(window, at)
                found = [record]
        except Damaged as damage:
            if gap is None:
                gap, problem = at, str(damage)
            after = _next_start(window, at + 1)
            if after is None:
                break
            at = after
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for record in found:
            yield {"offset": at, "length": end - at, **record}
        after = _next_start(window, at + 1) if cut else end
        if wrong:
            yield {"offset": at, "length": (file.size() if after is None else after) - at, "problem": wrong}
        if after is None:
            return
        at = after
    if gap is not None:
        yield {"offset": gap, "length": file.size() - gap, "problem": problem}


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URL; works for every store that Arrow can open."""
    if re.match(r"file:/(?!/)", path):
        path = path.removeprefix("file:")
    return pafs.FileSystem.from_uri(path)


def _write_partition(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to archives that get their names only when they are complete."""
    store, root = _file_system(folder)
    out = name = None
    number = written = records = 0

    def close() -> pa.RecordBatch:
        out.close()
        store.move(f"{root}/{name}.{attempt}", f"{root}/{name}.warc.gz")
        return pa.record_batch({"archive": [f"{name}.warc.gz"], "records": [records], "bytes": [written]})

    attempt = f"{uuid.uuid4().hex}.part"
    for batch in batches:
        for part, page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
            if out is None:
                name = f"pages-{part:06d}-{number:04d}"
                out = store.open_output_stream(f"{root}/{name}.{attempt}")
            pack = zlib.compressobj(6, zlib.DEFLATED, 31)
            data = pack.compress(format_record(page_id, url, (html or "").encode(), refers_to)) + pack.flush()
            out.write(data)
            written += len(data)
            records += 1
            if written >= ARCHIVE_BYTES:
                yield close()
                out, number, written, records = None, number + 1, 0, 0
    if out is not None:
        yield close()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder``; returns archive, records and bytes.

    Of the pages with the same payload, the one with the smallest page_id is
    stored as a response; the others become revisits that refer to it.  NULL
    html is an empty payload.  Rows that share the smallest page_id are all
    responses, and so is a page without an id unless an equal one has an id.
    ``folder`` must be new and within reach of all executors.  A repeated task
    replaces its archives by the same ones.
    """
    store, root = _file_system(folder)
    store.create_dir(root, recursive=True)
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("payload"))
    first = rows.groupBy("payload").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages")).filter("pages > 1")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    ready = rows.join(first, "payload", "left").select(F.spark_partition_id().alias("part"), "page_id", "url", "html", refers_to.alias("refers_to"))
    return stage(ready.mapInArrow(partial(_write_partition, folder=folder), "archive string, records long, bytes long"), "archives")


def _read_partition(batches: Iterator[pa.RecordBatch], payloads: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            store, place = _file_system(path)
            rows, size = [], 0
            with store.open_input_file(place) as file:
                for record in read_records(file):
                    if not payloads:
                        record.pop("payload", None)
                    rows.append({"archive": path, **record})
                    size += len(record.get("payload") or b"") + 200
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``, and every gap.

    A gap has its ``offset``, ``length`` and ``problem``; filter on ``problem``
    to part the two.  Offsets are those of the gzip member.  A revisit has the
    length and digest of the payload that it refers to.  Without ``payloads``,
    contents are checked but not returned.  Archives are read as streams, so
    memory depends on the largest record only.
    """
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in RECORD.split(", "))])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(folder).filter("not path like '%.part'").select("path")
    return files.mapInArrow(partial(_read_partition, payloads=payloads, schema=schema), RECORD)
