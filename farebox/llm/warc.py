"""Writing and reading WARC archives, with a reader that survives damage.

Every record is a gzip member of its own. A page whose payload occurred before
becomes a revisit that names the page holding it. The reader checks each
record's header, length and digest; after a failed check it searches for the
next member or version line that reads well, goes on there, and reports the
bytes between as a gap. It takes records of any writer and kind; ``page_id`` and
``refers_to`` are null where a record's id names no page.

Null and empty payloads are records of no bytes. Pages with a null id are always
responses. The smallest ``page_id`` of a payload is its response; rows that repeat
that id and payload are responses as well.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farebox.llm.components import stored
from farebox.llm.rows import field, send_library
from farebox.session import scratch_path

VERSION = b"WARC/1.1\r\n"
MEMBER = b"\x1f\x8b\x08"
START = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]|WARC/1\.[01]\r\n")
READ_BYTES = 1 << 20
MAX_HEADER = 1 << 20
#: Tasks that read archives; beyond it each reads several.
READERS = 5_000
RECORD = [("record_id", pa.string()), ("refers_to_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
          ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]


def located(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that a folder's URI or plain path names, and the path there."""
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str, payload: bytes, refers_to: int | None, sha1: str,
           date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One record, made at ``date``; a revisit has the payload's length and digest but not the payload."""
    revisit = refers_to is not None
    body = b"" if revisit else payload
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", name(page_id)), ("WARC-Date", date),
            ("WARC-Target-URI", re.sub(r"[\r\n]+", " ", url)), ("WARC-Payload-Digest", f"sha1:{sha1}"),
            ("X-Payload-Length", str(len(payload))), ("Content-Length", str(len(body)))]
    if revisit:
        head += [("WARC-Refers-To", name(refers_to)),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head).encode()
    return VERSION + lines + b"\r\n" + body + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    gz = zlib.compressobj(3, zlib.DEFLATED, 31)
    return gz.compress(data) + gz.flush()


class Damaged(ValueError):
    """A record fails a check."""


class Incomplete(Damaged):
    """A record goes on past the bytes at hand."""


def page_of(record_id: str | None) -> int | None:
    """The page that a record's id names, if it does."""
    found = re.fullmatch(r"<urn:page:(-?\d{1,19})>", record_id or "")
    return int(found[1]) if found else None


def payload_of(head: dict[str, str], body: bytes) -> bytes | None:
    """What a payload digest covers: the body after any HTTP header; None where writers differ."""
    if not head.get("content-type", "").lower().startswith("application/http"):
        return None if "warc-segment-number" in head else body
    http, _, payload = body.partition(b"\r\n\r\n")
    return None if b"transfer-encoding" in http.lower() or "warc-segment-number" in head else payload


def agrees(labelled: str | None, data: bytes | None) -> bool:
    """Whether ``data`` has this digest (``algorithm:value``, in base 32 or 16); true if that can't be told."""
    name, _, value = (labelled or "").partition(":")
    if data is None or name.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return True
    made = hashlib.new(name.lower(), data).digest()
    return value.upper().rstrip("=") in (b32encode(made).decode().rstrip("="), made.hex().upper())


def parse(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record that starts at ``at`` and the offset after it; raises Damaged."""
    if not data.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n"), at):
        raise Damaged("no version line")
    end = data.find(b"\r\n\r\n", at, at + MAX_HEADER)
    if end < 0:
        raise (Damaged if len(data) - at >= MAX_HEADER else Incomplete)("the header has no end")
    try:
        lines = re.sub(r"\r\n[ \t]+", " ", data[at:end].decode()).split("\r\n")[1:]
        head = {k.strip().lower(): v.strip() for k, v in (line.split(":", 1) for line in lines)}
        size, record_id, kind = int(head["content-length"]), head["warc-record-id"], head["warc-type"]
        full = int(head.get("x-payload-length", size))
    except (ValueError, KeyError) as error:
        raise Damaged("the header can't be read") from error
    body = data[end + 4:end + 4 + size]
    after = end + 4 + size + 4
    if after > len(data):
        raise Incomplete("the body has no end")
    if size < 0 or data[after - 4:after] != b"\r\n\r\n":
        raise Damaged("the length is wrong")
    sha1 = head.get("warc-payload-digest")
    if not agrees(head.get("warc-block-digest"), body) or kind != "revisit" and not agrees(sha1, payload_of(head, body)):
        raise Damaged("the digest is wrong")
    refers = head.get("warc-refers-to")
    return {"record_id": record_id, "refers_to_id": refers, "page_id": page_of(record_id), "url": head.get("warc-target-uri"),
            "record_type": kind, "refers_to": page_of(refers), "payload_bytes": full,
            "payload_digest": sha1 and sha1.removeprefix("sha1:"), "payload": body}, after


def read_records(stream) -> Iterator[tuple[dict | None, int, int]]:
    """(record, start, end) for each good record, and (None, start, end) for each gap of quarantined bytes.

    Holds about one record at a time; one whose length is damaged can make it hold as
    much as that claims. Records may be gzip members or plain."""
    held, at, base, ended = b"", 0, 0, False  # the bytes from offset ``base`` on; all before ``at`` are done with
    gap = None

    def more() -> None:
        nonlocal held, at, base, ended
        new = stream.read(max(READ_BYTES, len(held) - at))
        held, at, base, ended = held[at:] + new, 0, base + at, not new

    def unpacked() -> tuple[bytes, int]:
        """The content of the member at ``at``, and its length in the archive."""
        gz, parts, used = zlib.decompressobj(31), [], 0
        while not gz.eof:
            if at + used == len(held):
                if ended:
                    raise Damaged("the archive ends inside a member")
                more()
            piece = held[at + used:at + used + (READ_BYTES >> 4)]
            try:
                parts.append(gz.decompress(piece))
            except zlib.error as error:
                raise Damaged("the member can't be unpacked") from error
            used += len(piece)
        return b"".join(parts), used - len(gz.unused_data)

    def whole() -> tuple[dict, int]:
        """The record at ``at``, and its length in the archive."""
        if held.startswith(MEMBER, at):
            data, size = unpacked()
            found, after = parse(data)
            if after != len(data):
                raise Damaged("the member holds more than its record")
            return found, size
        while True:
            try:
                found, after = parse(held, at)
                return found, after - at
            except Incomplete:
                if ended:
                    raise
                more()

    while True:
        if len(held) - at < len(VERSION) and not ended:
            more()
            continue
        if at == len(held):
            break
        try:
            found, size = whole()
        except Damaged:
            gap = base + at if gap is None else gap
            while not (m := START.search(held, at + 1)) and not ended:
                at = max(at, len(held) - 16)  # a start may lie across the end
                more()
            at = m.start() if m else len(held)
        else:
            if gap is not None:
                yield None, gap, base + at
                gap = None
            yield found, base + at, base + at + size
            at += size
    if gap is not None:
        yield None, gap, base + at


def write_archives(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) below ``folder``; returns (path, records) of the archives.

    Each attempt of a task writes a file of its own, and only files in the
    returned, stored list count, so a lost or repeated task leaves no doubles."""
    send_library(spark)
    payload = F.coalesce(field("html").cast("string"), F.lit(""))
    rows = pages.select(field("page_id").cast("long").alias("page_id"),
                        F.coalesce(field("url").cast("string"), F.lit("")).alias("url"), payload.alias("html"),
                        F.sha1(payload.cast("binary")).alias("sha1"))
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first"))
    rows = rows.join(first, "sha1")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = located(folder)
        path, written, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(path, compression=None)
            for page, url, html, sha1, first in zip(batch["page_id"].array, batch["url"], batch["html"],
                                                    batch["sha1"], batch["first"].array):
                page = None if pd.isna(page) else int(page)
                refers = None if page is None or page == first else int(first)
                out.write(member(record(page, url, html.encode(), refers, b32encode(bytes.fromhex(sha1)).decode(), date)))
                written += 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [written]})

    return stored(spark, rows.mapInPandas(run, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> tuple[DataFrame, DataFrame]:
    """The records in ``archives`` and the gaps (path, gap_start, gap_end) that could not be read."""
    schema = pa.schema([*RECORD, ("path", pa.string()), ("gap_start", pa.int64()), ("gap_end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = located(folder)
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(path, compression=None) as stream:
                for found, start, end in read_records(stream):
                    row = found or {"path": path, "gap_start": start, "gap_end": end}
                    if not payloads:
                        row["payload"] = None
                    size += len(row.get("payload") or b"")
                    rows.append(row)
                    if size > 16 * READ_BYTES or len(rows) > 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    # A given number of tasks: paths are so short that Spark would else put them all in one.
    tasks = min(READERS, max(1, archives.count()))
    read = archives.select("path").repartition(tasks).mapInArrow(run, from_arrow_schema(schema))
    return read.where("gap_start IS NULL").select(*[n for n, _ in RECORD]), read.where(
        "gap_start IS NOT NULL").select("path", "gap_start", "gap_end")


def archive_and_read(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Writes all pages to new archives on shared storage and returns their records as read back.

    Raises an error if not every record written can be read."""
    folder = scratch_path(spark, "warc")
    archives = write_archives(spark, pages, folder)
    records, _ = read_archives(archives, folder, payloads=False)
    records = stored(spark, records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"), "records")
    written, read = archives.agg(F.sum("records")).first()[0] or 0, records.count()
    if written != read:
        raise RuntimeError(f"{written} records were written to {folder}, {read} can be read")
    return records
