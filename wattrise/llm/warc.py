"""WARC archives: written, brought to one gzip member per record, indexed and read back.

Crawlers often gzip an archive as a single stream, which can only be read from its
start. The normaliser inflates such a file once, rewrites every record as a gzip
member of its own and notes each member's offset in a sidecar index, so that any
record can then be read alone.

Tasks write under names of their own and report what they wrote; files of attempts
that were lost are never listed. The folder must be reachable by every worker.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattrise.llm.common import map_rows, stage_table, stream_rows

#: An archive is closed once it holds this many bytes of records before compression.
ARCHIVE_BYTES = 128 << 20
READ_BYTES = 1 << 20
LEVEL = 3
GZIP = 31  # zlib's window setting for a gzip wrapper
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(folder: str, name: str, mode: str) -> BinaryIO:
    """A file in a shared folder, on whatever file system its URI names."""
    uri = re.sub(r"^file:/+", "file:///", folder if ":" in folder else f"file://{folder}")
    system, path = fs.FileSystem.from_uri(uri)
    if mode == "wb":
        system.create_dir(path, recursive=True)
        return system.open_output_stream(f"{path}/{name}", compression=None)
    return system.open_input_file(f"{path}/{name}")


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return "<urn:page:none>" if page_id is None else f"<urn:page:{page_id}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, whose length is the full payload's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = refers_to is not None
    block = http.encode() + (b"" if revisit else payload)
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Target-URI: {target}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def with_revisits(pages: DataFrame, payload: str = "html") -> DataFrame:
    """Add ``refers_to``: for each page that repeats another's payload, the page that keeps it.

    Of pages with equal payloads (null: empty) the largest ``page_id`` keeps it and has
    no ``refers_to``, nor have rows that repeat that page. Pages without an id keep theirs.
    """
    digest = F.sha2(F.coalesce(payload, F.lit("")), 256)
    known = pages.select(F.col("page_id").cast("bigint"), "url", payload, digest.alias("_digest"))
    keepers = (
        known.groupBy("_digest").agg(F.max("page_id").alias("_keeper"), F.count("*").alias("_n")).where("_n > 1")
    )
    joined = known.join(keepers, "_digest", "left")
    return joined.select("page_id", "url", payload, F.expr("if(page_id < _keeper, _keeper, null)").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write each page as a record into single-stream gzip archives; return the archives' names.

    Takes ``page_id, url``, the payload text and ``refers_to``, in this order.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first in rows:
            name, size, count, gzip = f"{uuid.uuid4().hex}.warc.gz", 0, 0, zlib.compressobj(LEVEL, wbits=GZIP)
            with _open(folder, name, "wb") as out:
                for page_id, url, text, refers_to in chain([first], rows):
                    record = record_bytes(page_id, url, (text or "").encode(), refers_to)
                    out.write(gzip.compress(record))
                    size, count = size + len(record), count + 1
                    if size >= ARCHIVE_BYTES:
                        break
                out.write(gzip.flush())
            yield name, count

    return stage_table(stream_rows(pages, run, "archive string, records bigint"), "warc-archives")


def inflate(file: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, piece by piece."""
    stream = zlib.decompressobj(wbits=GZIP)
    while data := file.read(READ_BYTES):
        while data:
            yield stream.decompress(data, READ_BYTES)
            while stream.unconsumed_tail:
                yield stream.decompress(stream.unconsumed_tail, READ_BYTES)
            data = stream.unused_data
            if stream.eof:
                stream = zlib.decompressobj(wbits=GZIP)
    yield stream.flush()


def split_records(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """Whole records of an archive's content, by the lengths that their headers state."""
    held = bytearray()
    need = 0  # of the record at the front, once its header is known
    for piece in pieces:
        held += piece
        while True:
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                length = re.search(rb"\r\ncontent-length:\s*(\d+)", held[:end], re.I)
                if not length:
                    raise ValueError("a WARC record states no length")
                need = end + 4 + int(length[1]) + 4
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held.strip():
        raise ValueError("an archive ends within a record")


def normalise_archives(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite archives from ``source`` into ``target`` with one gzip member per record.

    Beside each new archive stands its index, ``<archive>.idx``: a JSON line with the
    offset and length of each member. Returns the new archives' names.
    """
    names = archives.select("archive")

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (old,) in rows:
            name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
            with (
                _open(source, old, "rb") as file,
                _open(target, name, "wb") as out,
                _open(target, f"{name}.idx", "wb") as index,
            ):
                for record in split_records(inflate(file)):
                    gzip = zlib.compressobj(LEVEL, wbits=GZIP)
                    member = gzip.compress(record) + gzip.flush()
                    out.write(member)
                    line = {"archive": name, "offset": offset, "length": len(member)}
                    index.write(json.dumps(line).encode() + b"\n")
                    offset += len(member)
            yield (name,)

    dealt = names.repartition(max(1, names.count()))  # a task for each archive
    return stage_table(stream_rows(dealt, run, "archive string"), "warc-normalised")


INDEX = "archive string, offset bigint, length bigint"


def read_index(archives: DataFrame, folder: str) -> DataFrame:
    """The sidecar indexes of the listed archives, a row for each record."""
    index = archives.sparkSession.read.schema(INDEX).option("pathGlobFilter", "*.idx").json(folder)
    return index.join(archives.select("archive"), "archive", "left_semi")  # not those of lost attempts


RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def _header(record: bytes, name: str) -> str | None:
    m = re.search(rf"\r\n{name}: *([^\r]*)".encode(), record[: record.index(b"\r\n\r\n")], re.I)
    return m[1].decode() if m else None


def _page(name: str | None) -> int | None:
    return int(m[1]) if name and (m := re.search(r"page:(-?\d+)>", name)) else None


def parse_record(record: bytes) -> tuple:
    """Page, payload length, digest, type and reference of one record; checks a kept payload's digest."""
    http = record[record.index(b"\r\n\r\n") + 4 : -4]
    payload = http[http.index(b"\r\n\r\n") + 4 :]
    kind, digest = _header(record, "WARC-Type"), (_header(record, "WARC-Payload-Digest") or "").removeprefix("sha1:")
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {_header(record, 'WARC-Record-ID')} does not match its digest")
    size = len(payload) if kind == "response" else int(_header(b"\r\n" + http, "Content-Length") or 0)
    return _page(_header(record, "WARC-Record-ID")), size, digest, kind, _page(_header(record, "WARC-Refers-To"))


def read_records(index: DataFrame, folder: str, partitions: int | None = None) -> DataFrame:
    """Read the indexed records one by one from their offsets."""
    n = partitions or index.sparkSession.sparkContext.defaultParallelism
    ordered = index.select("archive", "offset", "length").repartitionByRange(n, "archive", "offset")

    def start():
        opened: dict[str, BinaryIO] = {}

        def read(archives: list[str], offsets: list[int], lengths: list[int]) -> Iterator[tuple]:
            for name, offset, length in zip(archives, offsets, lengths):
                if name not in opened:
                    for file in opened.values():
                        file.close()
                    opened.clear()
                    opened[name] = _open(folder, name, "rb")
                opened[name].seek(offset)
                yield parse_record(zlib.decompress(opened[name].read(length), wbits=GZIP))

        return read

    return map_rows(ordered.sortWithinPartitions("archive", "offset"), start, RECORD)
