"""Writing and reading web archives (WARC), one gzip member per record.

Writing: each task writes its own files and reports their names; only reported
files are read later, so files left by a lost task do no harm.  Equal payloads are
stored once; other pages with that payload become revisit records.

Reading: archives are cut into byte ranges, a task for each.  A task looks for the
gzip signature, takes it for the start of a member only if the bytes after it
decode to a record header, and owns the records that start inside its range; the
last one may end beyond it.

Files are opened with pyarrow's file systems, so folders may lie on HDFS, object
stores or shared disks.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.llm.tables import read_table, scratch_path, stored

_SIGNATURE = b"\x1f\x8b\x08"
_HEAD = b"WARC/"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK, _LOOK = 1 << 20, 1 << 14
RECORDS = (
    "id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_name(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page_of(name: str) -> int | None:
    number = name.rpartition(":")[2].rstrip(">")
    return int(number) if number else None


def archive_record(page: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One record; a revisit of page ``first`` if that is another page."""
    revisit = first is not None and first != page
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_name(page),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": _record_name(first)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def parsed_record(record: bytes) -> tuple:
    """The values of ``RECORDS`` from one whole record; a response's digest is taken from its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    page, url = _page_of(fields["warc-record-id"]), fields.get("warc-target-uri")
    if fields["warc-type"] == "revisit":
        told = fields["warc-payload-digest"].partition(":")[2]
        return page, url, "revisit", _page_of(fields["warc-refers-to"]), told, int(_fields(http)["content-length"]), None
    return page, url, fields["warc-type"], None, payload_digest(payload), len(payload), payload


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = 1 << 30,
    id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
) -> DataFrame:
    """Writes a record for each page and returns the files: (path, length).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest id is stored whole and the others as revisits.  A null html is an empty
    payload.  Rows that repeat the stored page's id are stored whole as well; rows
    with a null id are revisits where another page has their payload.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"),
        F.coalesce(F.col(html_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("same", F.sha1("payload"))
    twice = (
        rows.where(F.octet_length("payload") >= least_bytes).groupBy("same")
        .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, file = "", None
        for frame in frames:
            for page, url, payload, first in zip(*(frame[c] for c in ("id", "url", "payload", "first")), strict=True):
                if file is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    file = store.open_output_stream(f"{root}/{name}", compression=None)
                page, first = (None if pd.isna(x) else int(x) for x in (page, first))
                packer = zlib.compressobj(4, wbits=31)
                file.write(packer.compress(archive_record(page, url, payload, first, date)) + packer.flush())
                if file.tell() >= file_bytes:
                    yield pd.DataFrame({"path": [f"{folder}/{name}"], "length": [file.tell()]})
                    file.close()
                    file = None
        if file is not None:
            length = file.tell()
            file.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "length": [length]})

    written = rows.join(twice, "same", "left").select("id", "url", "payload", "first")
    return stored(written.mapInPandas(write, "path string, length long"), "archive-files")


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length) of all archives in a folder."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return found.select("path", "length")


def members(file, start: int, end: int) -> Iterator[bytes]:
    """The unpacked gzip members that hold a record and start at ``start`` or later and before ``end``."""
    file.seek(start)
    held, place, base = b"", 0, start  # bytes read, the place reached in them, where in the file they begin

    def more() -> bool:
        nonlocal held, place, base
        new = file.read(_CHUNK)
        held, base, place = held[place:] + new, base + place, 0
        return bool(new)

    found = False  # whether a member is known to begin at ``place``
    while base + place < end:
        if not found:
            next_place = held.find(_SIGNATURE, place)
            if next_place < 0:
                place = max(place, len(held) - len(_SIGNATURE) + 1)
                if not more():
                    return
                continue
            place = next_place
            if base + place >= end:
                return
            if len(held) - place < _LOOK:
                more()
            try:
                found = zlib.decompressobj(31).decompress(held[place : place + _LOOK], len(_HEAD)) == _HEAD
            except zlib.error:
                found = False
            if not found:
                place += 1
                continue
        unpacker, parts, began = zlib.decompressobj(31), [], base + place
        while not unpacker.eof:
            if place == len(held) and not more():
                raise EOFError(f"archive ends inside the record at byte {began}")
            piece = held[place : place + _LOOK]
            parts.append(unpacker.decompress(piece))
            place += len(piece)
        place -= len(unpacker.unused_data)
        yield b"".join(parts)
        if len(held) - place < len(_SIGNATURE):
            more()
        found = held.startswith(_SIGNATURE, place)


def read_archives(files: DataFrame, range_bytes: int = 64 << 20, with_payload: bool = True) -> DataFrame:
    """The records of ``files`` (path, length), with the columns of ``RECORDS``.

    Revisits have no payload but the digest and length of the one they refer to.
    """
    spark = files.sparkSession
    ranges = files.select("path", F.explode(F.expr(f"sequence(0L, greatest(length - 1, 0L), {range_bytes}L)")).alias("start"))
    tasks = max(1, ranges.count())

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in RECORDS.split(", ")]
        for frame in frames:
            for path, start in zip(frame["path"], frame["start"], strict=True):
                store, inner = fs.FileSystem.from_uri(path)
                with store.open_input_file(inner) as file:
                    rows, held = [], 0
                    for record in members(file, start, start + range_bytes):
                        row = parsed_record(record)
                        rows.append(row if with_payload else (*row[:-1], None))
                        held += len(record) if with_payload else 1000
                        if held > 32 * _CHUNK:
                            yield pd.DataFrame(rows, columns=names).astype({"id": "Int64", "refers_to": "Int64"})
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=names).astype({"id": "Int64", "refers_to": "Int64"})

    at_once = min(tasks, 100 * spark.sparkContext.defaultParallelism)
    return ranges.repartition(at_once).mapInPandas(read, RECORDS)


def run_web_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as its archive record tells it, after all pages were written to archives."""
    files = write_archives(read_table(spark, source_dir, "pages"), scratch_path(spark, "archives"))
    return read_archives(files, with_payload=False).select(
        F.col("id").alias("page_id"), "url", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
