"""WARC archives of web pages with a two-level capture index.

Records are gzip members, so each can be read by itself.  The index lists the
captures by reversed-host URL in compressed blocks; a sparse directory at the
end of each index file has every block's first key.  A lookup searches the
directory by halves, reads one block, and then one range of an archive.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import text_batches, written

BLOCK_LINES = 1000
# Where a payload has fewer bytes than this, every record keeps its own.
LEAST_BYTES = 0
CAPTURE = "key string, page_id long, file string, at long, size long"


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its store; without one it is on the cluster's default store, as for Spark's own readers."""
    jvm = spark._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()
    return found if "://" in found else found.replace(":", "://", 1)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a full path: local, HDFS or an object store."""
    return fs.FileSystem.from_uri(path)


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that a site's pages sort together: ``com,example,www)/path?query``."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:  # not a URL: filed as it stands
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/") + query


def _record(page_id: int | None, url: str | None, date: str, digest: str, payload: bytes, refers_to: int | None) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    # Line breaks in a URL would end its header line.
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date), ("WARC-Target-URI", " ".join((url or "").split())),
            ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", len(payload))]
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        payload = b""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in [*head, ("Content-Type", "text/html"), ("Content-Length", len(payload))]), "", ""]
    return gzip.compress("\r\n".join(lines).encode() + payload + b"\r\n\r\n", 5, mtime=0)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES, date: str | None = None) -> DataFrame:
    """Writes every row of ``pages`` (``page_id, url, html``) as a record under ``folder``; the captures (:data:`CAPTURE`).

    Of equal payloads, the one with the smallest ``page_id`` is stored and the
    others refer to it.  A null page counts as empty.  ``date`` is when the pages
    were captured, as ``2024-05-01T12:00:00Z``; else it is now.  Each task writes a
    file with a new name, so what a failed attempt leaves behind is never listed.
    """
    folder = full_path(pages.sparkSession, folder)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    first = rows.filter(F.length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    known = rows.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        store.create_dir(base, recursive=True)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for rows in text_batches(batches, "page_id", "url", "payload", "digest", "refers_to"):
            found = []
            for page_id, url, body, digest, refers_to in zip(*rows, strict=True):
                record = _record(page_id, url, date, base64.b32encode(bytes.fromhex(digest)).decode(), body, refers_to)
                out = out or store.open_output_stream(f"{base}/{name}", compression=None)
                out.write(record)
                found.append((url_key(url), page_id, name, at, len(record)))
                at += len(record)
            yield pa.RecordBatch.from_pylist([dict(zip(("key", "page_id", "file", "at", "size"), x, strict=True)) for x in found], _SCHEMA)
        if out:
            out.close()

    return written(known.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, CAPTURE), "captures")


_SCHEMA = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("at", pa.int64()), ("size", pa.int64())])


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Sorts the captures by key into index files under ``folder``; each file's first key and name, in order.

    Captures of one URL sort by ``page_id``, so a URL captured very often still
    spreads over files.
    """
    folder = full_path(captures.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        store.create_dir(base, recursive=True)
        name, at, directory, held, out = f"{uuid.uuid4().hex}.index", 0, [], [], None

        def block() -> None:
            nonlocal at, held
            data = gzip.compress(json.dumps(held).encode(), 5, mtime=0)
            directory.append((held[0][:2], at, len(data)))
            out.write(data)
            at, held = at + len(data), []

        for rows in text_batches(batches, *_SCHEMA.names):
            out = out or store.open_output_stream(f"{base}/{name}", compression=None)
            for key, page_id, *place in zip(*rows, strict=True):
                held.append((key, -1 if page_id is None else page_id, *place))
                if len(held) >= BLOCK_LINES:
                    block()
        if out:
            if held:
                block()
            data = json.dumps(directory).encode()
            out.write(data + len(data).to_bytes(8, "big"))
            out.close()
            yield pa.record_batch([pa.array([directory[0][0][0]]), pa.array([directory[0][0][1]]), pa.array([name])], ["key", "page_id", "name"])

    order = [F.col("key"), F.col("page_id")]
    files = written(captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "key string, page_id long, name string"), "index_files")
    return sorted(((r[0], r[1]), r[2]) for r in files.collect())  # one row for each index file


def find_captures(wanted: DataFrame, folder: str, files: list) -> DataFrame:
    """The captures of the pages in ``wanted`` (``page_id, url``), by way of the index; pages without one give no row."""
    folder = full_path(wanted.sparkSession, folder)
    firsts = [first for first, _ in files]

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, urls in text_batches(batches, "page_id", "url"):
            keys = [url_key(u) for u in urls]
            ids = [-1 if i is None else i for i in ids]
            part = [max(0, bisect.bisect_right(firsts, k) - 1) for k in zip(keys, ids, strict=True)]
            yield pa.record_batch([pa.array(keys, pa.string()), pa.array(ids, pa.int64()), pa.array(part, pa.int64())], ["key", "page_id", "part"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        now, source, directory, read, lines = None, None, [], None, []
        for rows in text_batches(batches, "key", "page_id", "part"):
            found = []
            for key, page_id, part in zip(*rows, strict=True):
                if part != now:
                    source, now, read = store.open_input_file(f"{base}/{files[part][1]}"), part, None
                    end = source.size() - 8
                    size = int.from_bytes(source.read_at(8, end), "big")
                    directory = [((k, i), at, n) for (k, i), at, n in json.loads(source.read_at(size, end - size))]
                # A key that fills several blocks starts in the one before the first that begins with it.
                at = max(0, bisect.bisect_left(directory, ((key, page_id),)) - 1)
                while at < len(directory) and directory[at][0] <= (key, page_id):
                    if at != read:
                        lines, read = json.loads(gzip.decompress(source.read_at(directory[at][2], directory[at][1]))), at
                    i = bisect.bisect_left(lines, [key, page_id])
                    while i < len(lines) and lines[i][:2] == [key, page_id]:
                        found.append(lines[i])
                        i += 1
                    at += 1
            yield pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, x, strict=True)) for x in found], _SCHEMA)

    if not files:
        return wanted.sparkSession.createDataFrame([], CAPTURE)
    asked = wanted.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(filed, "key string, page_id long, part long").distinct()
    return asked.repartitionByRange("part", "key", "page_id").sortWithinPartitions("part", "key", "page_id").mapInArrow(run, CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """``page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to`` of each capture, read by its range.

    A revisit has no ``payload`` of its own; its digest and length are those of the full one.
    """
    folder = full_path(captures.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        now, source = None, None
        for rows in text_batches(batches, "file", "at", "size"):
            found = []
            for file, at, size in zip(*rows, strict=True):
                if file != now:
                    source, now = store.open_input_file(f"{base}/{file}"), file
                head, _, body = gzip.decompress(source.read_at(size, at)).partition(b"\r\n\r\n")
                field = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                number = [None if v in (None, "None") else int(v) for v in ((field.get(k) or "<urn:page:None>")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))]
                body = body[: int(field["Content-Length"])] if field["WARC-Type"] == "response" else None
                digest = field["WARC-Payload-Digest"][5:] if body is None else base64.b32encode(hashlib.sha1(body).digest()).decode()
                found.append({"page_id": number[0], "url": field["WARC-Target-URI"], "payload": body, "payload_bytes": int(field["X-Payload-Length"]) if body is None else len(body),
                              "payload_digest": digest, "record_type": field["WARC-Type"], "refers_to": number[1]})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                                                               ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]))

    return captures.repartitionByRange("file", "at").sortWithinPartitions("file", "at").mapInArrow(
        run, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_and_read(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Archives ``pages`` under ``folder``, indexes the records, and reads back every page through the index.

    Rows whose ``page_id`` and URL are repeated are archived, and read, each.
    """
    files = write_index(write_archives(pages, f"{folder}/archives"), f"{folder}/index")
    return read_records(find_captures(pages.select("page_id", "url"), f"{folder}/index", files), f"{folder}/archives")
