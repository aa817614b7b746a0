"""Web archives (WARC): written as whole gzip streams, then normalised to one gzip member per record.

A monolithic archive can only be read from its start. The normaliser inflates such a file once,
rewrites every record as a member of its own, and writes an index of offsets beside it, so that later
jobs can fetch single records. Each task handles one file and holds one record at a time. Files get
a new name in every attempt, and only the names that a finished task returns are used, so a task can
be run again anywhere.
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
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedwatch.operators.dimension import bounded_broadcast

# Payloads below this size are always stored; a reference would hardly be shorter.
MIN_SHARED_BYTES = 1000
NAME = "<urn:page:{}>"


def _open(path: str, mode: str) -> BinaryIO:
    system, place = fs.FileSystem.from_uri(path)
    if mode == "r":
        return system.open_input_file(place)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    return system.open_output_stream(place, compression=None)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which keeps the HTTP header and drops the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": NAME.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = NAME.format(refers_to)
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes] | None:
    """The next record's header, its block, and all its bytes; None at the end."""
    lines = [stream.readline()]
    if not lines[0]:
        return None
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    head = dict(x.decode().rstrip("\r\n").split(": ", 1) for x in lines[1:-1])
    size = int(head["Content-Length"])
    rest = stream.read(size + 4)
    if len(rest) != size + 4:
        raise ValueError(f"archive ends inside record {head.get('WARC-Record-ID')}")
    return head, rest[:size], b"".join(lines) + rest


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: the largest page with the same payload.

    That page itself, its repeated rows, unique payloads and small ones refer to nothing.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html).alias("digest"))
    shared = (
        keyed.where(F.octet_length("html") >= MIN_SHARED_BYTES)
        .groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "stored")
    )
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("stored")), F.col("stored"))
    return keyed.join(bounded_broadcast(shared), "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one monolithic archive per task of ``pages`` and return their paths in ``file``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/whole-{uuid.uuid4().hex}.warc.gz"
        with _open(path, "w") as raw, gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=3, mtime=0) as out:
            for batch in batches:
                for page_id, url, html, refers in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to")), strict=True):
                    out.write(record(page_id.as_py(), url.as_py(), html.as_py(), refers.as_py(), date))
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["file"])

    return mark_revisits(pages).mapInArrow(run, "file string").checkpoint()


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive in ``file`` with one gzip member per record; returns ``file`` and ``index``.

    The index has one JSON line per record: its name, type, offset and compressed length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["file"].to_pylist():
                path, offset = f"{folder}/records-{uuid.uuid4().hex}.warc.gz", 0
                with _open(source, "r") as raw, gzip.GzipFile(fileobj=raw) as whole, _open(path, "w") as out, _open(f"{path}.index", "w") as index:
                    while found := read_record(whole):
                        member = gzip.compress(found[2], compresslevel=3, mtime=0)
                        out.write(member)
                        line = {"id": found[0]["WARC-Record-ID"], "type": found[0]["WARC-Type"], "offset": offset, "length": len(member)}
                        index.write(json.dumps(line).encode() + b"\n")
                        offset += len(member)
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([f"{path}.index"])], ["file", "index"])

    return archives.mapInArrow(run, "file string, index string").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, fetched by its index entry.

    Stored payloads are checked against their digest and length.
    """
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}

    def read(raw: BinaryIO, entry: dict) -> dict:
        raw.seek(entry["offset"])
        data = zlib.decompress(raw.read(entry["length"]), 31)
        head, block, _ = read_record(io.BytesIO(data))
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        if head["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"payload of {head['WARC-Record-ID']} does not match its digest")
        return {"page_id": _page(head["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest, "record_type": head["WARC-Type"], "refers_to": _page(head.get("WARC-Refers-To"))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index in zip(batch["file"].to_pylist(), batch["index"].to_pylist(), strict=True):
                with _open(path, "r") as raw, _open(index, "r") as lines:
                    rows = []
                    for line in io.BufferedReader(lines):
                        rows.append(read(raw, json.loads(line)))
                        if len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    return archives.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
