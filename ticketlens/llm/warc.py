"""Web archives (WARC): a writer that stores equal payloads once, and a reader that salvages.

The reader checks every record: its gzip member, header, length and payload digest. After a failed
check it searches for the next gzip member or version line that holds a valid record, goes on from
there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.tables import parked

#: Payloads of fewer bytes are stored in full each time.
REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: What ends a record, as a gzip member of its own, so that Spark's text writer can put it between rows.
RECORD_END = gzip.compress(b"\r\n\r\n", mtime=0)
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
_START = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
_STEP = 1 << 16
#: Digest algorithms that are checked; payloads under another one are taken as they are.
ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Found(NamedTuple):
    """A record, or with type `gap` the quarantined bytes and why they were left out."""

    start: int
    end: int
    type: str
    headers: dict[str, str]
    payload: bytes = b""
    reason: str | None = None


def _member(data: memoryview, start: int) -> tuple[bytes, int] | None:
    """What a gzip member holds and where it ends; None if it is broken or cut short."""
    unpack, out, at = zlib.decompressobj(31), [], start
    try:
        while not unpack.eof:
            if at >= len(data):
                return None
            out.append(unpack.decompress(data[at : at + _STEP]))
            at += _STEP
    except zlib.error:
        return None
    return b"".join(out), min(at, len(data)) - len(unpack.unused_data)


def digest_bytes(label: str) -> tuple[str, bytes] | None:
    """Algorithm and value of a digest such as `sha1:...`, spelt in base 32 or hexadecimal, in either
    case; None if it can't be read."""
    name, _, value = label.partition(":")
    name = name.strip().lower().replace("-", "")
    if name not in ALGORITHMS:
        return None
    size, value = hashlib.new(name).digest_size, value.strip().upper()
    try:
        found = bytes.fromhex(value) if len(value) == 2 * size else base64.b32decode(value + "=" * (-len(value) % 8))
    except ValueError:
        return None
    return (name, found) if len(found) == size else None


def _record(data: bytes, start: int) -> tuple[Found | None, str]:
    """The record at a version line, or why there is none."""
    head = data.find(b"\r\n\r\n", start)
    if head < 0:
        return None, "header without end"
    lines = data[start:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None, "no length"
    end = head + 4 + int(length)
    if end > len(data) or data[end : end + 4] not in (b"", b"\r\n\r\n"):
        return None, "wrong length"
    payload = data[head + 4 : end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    kind, digest = headers.get("warc-type", "unknown"), digest_bytes(headers.get("warc-payload-digest", ""))
    if kind != "revisit" and digest and digest[1] != hashlib.new(digest[0], payload).digest():
        return None, "wrong digest"
    return Found(start, min(end + 4, len(data)), kind, headers, payload), ""


def _valid(data: bytes, view: memoryview, at: int) -> tuple[list[Found], int, str]:
    """What begins at a position and where it ends: a record, or the contents of a gzip member. Nothing,
    and the reason, if a check fails."""
    if data.startswith(VERSION, at):
        found, reason = _record(data, at)
        return ([found], found.end, "") if found else ([], at, reason)
    member = _member(view, at) if data.startswith(MEMBER, at) else None
    if member:
        return [found._replace(start=at, end=member[1]) for found in salvage(member[0], nested=True)], member[1], ""
    return [], at, "broken member" if data.startswith(MEMBER, at) else "no version line"


def salvage(data: bytes, nested: bool = False) -> Iterator[Found]:
    """Every valid record of an archive file in order, compressed or not, and the gaps between them.

    Records are read one by one by their length, so what a payload holds doesn't matter. Only after a
    failed check is the next member or version line searched that begins a valid one. An empty file has
    neither records nor gaps. Records of a compressed file have the positions of their member; in one
    (`nested`), no further members are looked for.
    """
    view, at = memoryview(data), 0
    while at < len(data):
        if data[at : at + 2] == b"\r\n":
            at += 2
            continue
        if nested and data.startswith(MEMBER, at):
            records, end, reason = [], at, "no version line"
        else:
            records, end, reason = _valid(data, view, at)
        if end > at:
            yield from records
            at = end
            continue
        following = at
        while m := _START.search(data, following + 1):
            following = m.start()
            # A payload's own member holds no record.
            if not (nested and data.startswith(MEMBER, following)) and any(r.type != "gap" for r in _valid(data, view, following)[0]):
                break
        end = following if m else len(data)
        yield Found(at, end, "gap", {}, reason=reason)
        at = end


def pack_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member, without the blank lines that end it."""
    revisit = refers_to is not None
    block = b"" if revisit else HTTP_HEAD + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        *([] if url is None else [f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '', url)}"]),
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Payload-Length: {len(payload)}",
        *([f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block, compresslevel=4, mtime=0)


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes a record for each row of page_id, url and html to gzip-compressed archive files.

    Of equal payloads from REVISIT_BYTES bytes on, that with the largest page_id is stored and the
    others refer to it. Rows that share this largest id are all stored. A null html counts as empty; a
    row without page_id is stored in full unless a row with an id holds the same. The files are as
    large as the partitions of `pages`, and a lost task's file is written anew.
    """
    source = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    same = source.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("digest", "kept")
    linked = source.join(parked(same, "repeated-payloads"), "digest", "left")
    refers = F.when(F.coalesce(F.col("page_id") < F.col("kept"), F.lit(True)), F.col("kept"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = lambda column: [None if pd.isna(v) else int(v) for v in batch[column]]
            rows = zip(whole("page_id"), batch["url"], batch["payload"], batch["digest"], whole("refers_to"))
            yield pd.DataFrame({"value": [pack_record(*row, date) for row in rows]})

    records = linked.select("page_id", "url", "payload", "digest", refers.alias("refers_to")).mapInPandas(run, "value binary")
    records.select(F.col("value").cast("string")).write.option("encoding", "ISO-8859-1").option("lineSep", RECORD_END.decode("latin-1")).text(path)


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Every record and gap of the archive files below a folder: file, start, end, record_type (`gap`
    for quarantined bytes), record_id, url, payload_bytes, payload_digest, refers_to and reason.

    The length and digest of a revisit are those of the payload it refers to. A file is read whole, so
    it must fit into a task; `write_archives` makes files of a partition's size.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"]):
                rows = []
                for r in salvage(data):
                    h = r.headers
                    size = int(h["payload-length"]) if r.type == "revisit" and h.get("payload-length", "").isdigit() else len(r.payload)
                    label = h.get("warc-payload-digest", "")
                    known = digest_bytes(label)
                    digest = hashlib.sha1(r.payload).hexdigest() if r.type != "revisit" else known[1].hex() if known else label
                    gap = r.type == "gap"
                    rows.append((name, r.start, r.end, r.type, h.get("warc-record-id"), h.get("warc-target-uri"), None if gap else size, None if gap else digest, h.get("warc-refers-to"), r.reason, *([r.payload] if with_payload else [])))
                yield pd.DataFrame(rows, columns=names)

    schema = "file string, start long, end long, record_type string, record_id string, url string, payload_bytes long, payload_digest string, refers_to string, reason string" + ", payload binary" * with_payload
    names = [part.split()[0] for part in schema.split(", ")]
    return files.mapInPandas(run, schema)
