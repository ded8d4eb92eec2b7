"""WARC archives with a two-level capture index.

Pages are written as one compressed member per record, so each can be read by
its byte range.  Captures are sorted by URL key, with the host reversed so that
a domain's pages lie together, and packed into compressed blocks.  A sparse
directory names the first key of every block.  To find a capture, the directory
and then one block are searched by halves, and only the record's bytes are read.

A folder of archives holds ``records/*.warc.gz``, ``index/*.gz`` and the table
``directory``.  Tasks write under names of their own and report them; files of
tasks that were lost or repeated are never referred to.
"""

from __future__ import annotations

import base64
import bisect
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_LINES = 3000
FILE_BYTES = 1 << 30
READ_GAP = 1 << 16
READ_BYTES = 8 << 20
PAGE_URN = "urn:page:"
WARC_DATE = "2024-01-01T00:00:00Z"
GZIP = 31  # window bits that give a gzip member
CAPTURE = "key string, id bigint, file string, offset bigint, length bigint"
DIRECTORY = "first_key string, last_key string, file string, offset bigint, length bigint, captures bigint"
RECORD = ("id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, "
          "payload_digest string")
_TYPES = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}


def url_key(url: str | None) -> str:
    """The sort key of a URL: reversed host, then port, path and query; other texts stay as they are."""
    text = " ".join((url or "").split())
    try:
        parts = urlsplit(text)
        host, port = (parts.hostname or "").rstrip("."), parts.port
    except ValueError:
        return text
    if not host:
        return text
    rest = parts.path + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (rest or "/").replace(" ", "%20")


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    if "://" not in uri:
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def _pack(data: bytes, level: int = 6) -> bytes:
    squeezer = zlib.compressobj(level, zlib.DEFLATED, GZIP)
    return squeezer.compress(data) + squeezer.flush()


class _Roller:
    """Appends to files of at most about ``limit`` bytes in a folder, under fresh names."""

    def __init__(self, folder: str, suffix: str, limit: int = FILE_BYTES):
        self.store, self.folder = _store(folder)
        self.suffix, self.limit, self.stream, self.name, self.size = suffix, limit, None, "", 0

    def append(self, data: bytes) -> tuple[str, int]:
        """Write ``data``; the name of its file and where it starts."""
        if self.stream is None or self.size > self.limit:
            self.close()
            self.store.create_dir(self.folder, recursive=True)
            self.name, self.size = uuid.uuid4().hex + self.suffix, 0
            self.stream = self.store.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        self.stream.write(data)
        self.size += len(data)
        return self.name, self.size - len(data)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.stream = None


def record(page_id: int | None, url: str | None, payload: bytes, sha1: bytes, response_id: int | None,
           revisit: bool) -> bytes:
    """One WARC record: the page as HTTP response, or a revisit that names the page with the same payload."""
    digest = base64.b32encode(sha1).decode()
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": WARC_DATE,
        "WARC-Target-URI": None if url is None else json.dumps(url)[1:-1],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<{PAGE_URN}{response_id}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = head if revisit else head + payload
    lines = [f"{k}: {v}" for k, v in (fields | {"Content-Length": len(block)}).items() if v is not None]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """The fields of ``RECORD`` from the bytes of one record; a revisit has no payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    if len(rest) != len(block) + 4:
        raise ValueError("a record is cut off")
    page = [fields.get(k, "<>")[1:-1].removeprefix(PAGE_URN) for k in ("WARC-Record-ID", "WARC-Refers-To")]
    url = fields.get("WARC-Target-URI")
    revisit = fields["WARC-Type"] == "revisit"
    return (int(page[0]) if page[0] else None, None if url is None else json.loads(f'"{url}"'), fields["WARC-Type"],
            int(page[1]) if page[1] else None, None if revisit else block.partition(b"\r\n\r\n")[2],
            int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"))


def write_archives(df: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_revisit_bytes: int = 0) -> None:
    """Write every page of ``df`` as a WARC record under ``path``, with its capture index.

    ``path`` must be a folder that all executors share.  Of pages with equal
    payloads of at least ``least_revisit_bytes`` bytes, the one with the largest
    id is stored and the others refer to it; smaller payloads are all stored.
    A NULL payload is empty.  Rows that repeat the largest id are all stored, and
    pages with a NULL id refer to the others unless all are NULL.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    pages = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"),
                      F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("sha1", F.unhex(F.sha1("payload")))
    stored = (pages.groupBy("sha1").agg(F.max("id").alias("response_id")))
    pages = (pages.join(stored, "sha1")
             .withColumn("revisit", (F.length("payload") >= least_revisit_bytes)
                         & F.col("response_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("response_id"))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Roller(f"{path}/records", ".warc.gz")
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                page_id, url, payload, sha1, response_id, revisit = (c[row].as_py() for c in batch.columns)
                data = _pack(record(page_id, url, payload, sha1, response_id, revisit))
                found.append((url_key(url), page_id, *files.append(data), len(data)))
            yield _batch(found, CAPTURE)
        files.close()

    (pages.select("id", "url", "payload", "sha1", "response_id", "revisit").mapInArrow(write, CAPTURE)
     .write.parquet(f"{path}/captures"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, lines = _Roller(f"{path}/index", ".gz"), []

        def flush() -> pa.RecordBatch:
            data = _pack("\n".join(map(json.dumps, lines)).encode())
            row = (lines[0][0], lines[-1][0], *files.append(data), len(data), len(lines))
            lines.clear()
            return _batch([row], DIRECTORY)

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    yield flush()
        if lines:
            yield flush()
        files.close()

    (spark.read.schema(CAPTURE).parquet(f"{path}/captures").repartitionByRange("key", "id", "file", "offset")
     .sortWithinPartitions("key", "id", "file", "offset").mapInArrow(pack, DIRECTORY)
     .write.parquet(f"{path}/directory"))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(column.split(" ") for column in schema.split(", ")))
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[k]) for c, k in zip(columns, kinds)], list(names))


def _captures(store: fs.FileSystem, folder: str, file: str, offset: int, length: int) -> list[list]:
    with store.open_input_file(f"{folder}/{file}") as stream:
        return [json.loads(line) for line in zlib.decompress(stream.read_at(length, offset), GZIP).split(b"\n")]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path`` (see ``RECORD``), found through the capture index.

    The blocks of the index give the byte ranges; these are dealt out in file
    order, so neighbouring records are fetched with one read.
    """
    path = path.rstrip("/")

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(f"{path}/index")
        for batch in batches:
            for block in zip(*(c.to_pylist() for c in batch.columns)):
                yield _batch(_captures(store, folder, *block), CAPTURE)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(f"{path}/records")
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            start = 0
            while start < len(rows):
                file, first, length = rows[start]
                stop, end = start + 1, first + length
                while (stop < len(rows) and rows[stop][0] == file and rows[stop][1] - end <= READ_GAP
                       and rows[stop][1] + rows[stop][2] - first <= READ_BYTES):
                    end = rows[stop][1] + rows[stop][2]
                    stop += 1
                with store.open_input_file(f"{folder}/{file}") as stream:
                    data = stream.read_at(end - first, first)
                yield _batch([parse(zlib.decompress(data[a - first:a - first + n], GZIP))
                              for _, a, n in rows[start:stop]], RECORD)
                start = stop

    blocks = spark.read.schema(DIRECTORY).parquet(f"{path}/directory").select("file", "offset", "length")
    ranges = blocks.repartition("file", "offset").mapInArrow(captures, CAPTURE).select("file", "offset", "length")
    return (ranges.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(records, RECORD))


class CaptureIndex:
    """Looks up single URLs; holds the sparse directory, one row for every ``BLOCK_LINES`` captures."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        rows = spark.read.schema(DIRECTORY).parquet(f"{self.path}/directory").collect()
        self.blocks = sorted(rows, key=lambda r: (r["first_key"].encode(), r["last_key"].encode()))
        self.last_keys = [r["last_key"].encode() for r in self.blocks]

    def find(self, url: str) -> list[tuple]:
        """The records of all captures of ``url``, ordered by page id."""
        key, found = url_key(url).encode(), []
        store, folder = _store(f"{self.path}/index")
        at = bisect.bisect_left(self.last_keys, key)
        while at < len(self.blocks) and self.blocks[at]["first_key"].encode() <= key:
            block = self.blocks[at]
            lines = _captures(store, folder, block["file"], block["offset"], block["length"])
            first = bisect.bisect_left(lines, key, key=lambda line: line[0].encode())
            last = bisect.bisect_right(lines, key, key=lambda line: line[0].encode())
            found += lines[first:last]
            at += 1
        store, folder = _store(f"{self.path}/records")
        out = []
        for _, _, file, offset, length in found:
            with store.open_input_file(f"{folder}/{file}") as stream:
                out.append(parse(zlib.decompress(stream.read_at(length, offset), GZIP)))
        return out
