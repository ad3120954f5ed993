"""WARC archives of web pages with a two-level capture index.

Every page becomes one record, compressed on its own so that it can be read by itself. The
capture index lists each record under its URL key, the host's labels reversed, so that a
site's pages stand together. Sorted captures are packed into compressed blocks; a sparse
directory holds each block's first and last key. A lookup searches the directory, then the
block, and reads only the bytes of the record.

Archives and index live under one folder that all executors reach. Files are opened through
``pyarrow.fs``, which takes local, HDFS, S3 and Google Cloud Storage addresses. A task that
runs again writes a new archive; only the archive whose task succeeded is in the index.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeyard.session import checkpoint_root

# Equal payloads from this size on are stored once; other records of them refer to that one.
LEAST_SHARED_BYTES = 1000
# Payload bytes after which a task begins a new archive.
ARCHIVE_BYTES = 256_000_000
BLOCK_CAPTURES = 3000
# Repeated payloads sent to every executor at once; more are joined by a shuffle.
BROADCAST_ROWS = 100_000

_CAPTURE = "url_key string, page_id long, archive string, start long, length long"
_RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def url_key(url: str | None) -> str:
    """Reversed host, then path and query: ``com,example,www)/a?b``. An address that can't be parsed is its own key."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url or ""
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) under ``folder`` and index them.

    The payload is the html in UTF-8, a null one empty. Of equal payloads of at least
    ``LEAST_SHARED_BYTES`` that with the largest page_id is a response and the others revisit
    it; rows that share that page_id are all responses. Returns the capture index, read back
    from its blocks.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    shared = hashed.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    shared = shared.where("n > 1").select(F.col("digest").alias("_digest"), "first").checkpoint()
    if shared.count() <= BROADCAST_ROWS:
        shared = F.broadcast(shared)
    refers = F.when(F.col("first") != F.coalesce("page_id", F.lit(-1)), F.col("first"))
    records = hashed.join(shared, F.col("digest") == F.col("_digest"), "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))
    # Checkpointed at once: the archives must be those that the captures name.
    captures = records.mapInPandas(_archive(folder, datetime.now(UTC)), _CAPTURE).checkpoint()
    blocks = captures.orderBy("url_key", "page_id").mapInPandas(_pack, "first_key string, last_key string, block string, captures binary")
    blocks.write.parquet(f"{folder}/index")
    spark.read.parquet(f"{folder}/index").select("first_key", "last_key", "block").write.parquet(f"{folder}/directory")
    return captures_of(spark, folder)


def captures_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture of the index."""
    return spark.read.parquet(f"{folder}/index").select("captures").mapInPandas(_unpack(None), _CAPTURE)


def lookup(spark: SparkSession, folder: str, urls: list[str]) -> DataFrame:
    """The records of a few addresses, found through directory and blocks, each read by its byte range."""
    keys = sorted({url_key(url) for url in urls})
    if not keys:
        return read_records(captures_of(spark, folder).limit(0))
    covers = reduce(lambda a, b: a | b, (F.lit(key).between(F.col("first_key"), F.col("last_key")) for key in keys))
    named = spark.read.parquet(f"{folder}/directory").where(covers).select("block")
    blocks = spark.read.parquet(f"{folder}/index").join(named, "block", "left_semi")
    return read_records(blocks.select("captures").mapInPandas(_unpack(keys), _CAPTURE))


def read_records(captures: DataFrame) -> DataFrame:
    """The records that captures name: each one's payload, its size and SHA-1, type and the page a revisit refers to.

    Size and digest of a revisit, which has no payload of its own, are those of the page it repeats.
    """
    return captures.repartition("archive", F.floor(F.col("start") / 4_000_000)).mapInPandas(_read, _RECORD)


def _archive(folder: str, written: datetime):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(f"{base}/archive", recursive=True)
        out, held = None, 0
        try:
            for rows in batches:
                found = []
                for page in rows.itertuples(index=False):
                    if out is None or held > ARCHIVE_BYTES:
                        if out:
                            out.close()
                        name, held = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(f"{base}/archive/{name}", compression=None)
                    payload = page.html.encode()
                    record = gzip.compress(_record(page, payload, written), 6, mtime=0)
                    found.append((url_key(page.url), page.page_id, f"{folder}/archive/{name}", out.tell(), len(record)))
                    out.write(record)
                    held += len(payload)
                yield pd.DataFrame(found, columns=["url_key", "page_id", "archive", "start", "length"]).astype({"page_id": "Int64"})
        finally:
            if out:
                out.close()

    return write


def _record(page, payload: bytes, written: datetime) -> bytes:
    """A record whose block is an HTTP response; that of a revisit ends after the head."""
    revisit = not pd.isna(page.refers_to)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if pd.isna(page.page_id) else int(page.page_id)}>",
        "WARC-Date": written.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": quote(page.url or "", safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": f"sha1:{page.digest}",
        "WARC-Payload-Length": str(len(payload)),
    }
    if revisit:
        headers["WARC-Refers-To"] = f"<urn:page:{int(page.refers_to)}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        payload = b""
    block = _HTTP_HEAD + payload
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for at in range(0, len(rows), BLOCK_CAPTURES):
            part = rows.iloc[at : at + BLOCK_CAPTURES]
            lines = part.to_json(orient="records", lines=True)
            ends = part["url_key"].iloc[[0, -1]]
            yield pd.DataFrame([(*ends, uuid.uuid4().hex, zlib.compress(lines.encode()))], columns=["first_key", "last_key", "block", "captures"])


def _unpack(keys: list[str] | None):
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in batches:
            for data in blocks["captures"]:
                rows = pd.read_json(io.BytesIO(zlib.decompress(data)), orient="records", lines=True, dtype=False, convert_dates=False)
                if keys is not None:
                    known = rows["url_key"].tolist()
                    spans = [range(bisect.bisect_left(known, key), bisect.bisect_right(known, key)) for key in keys]
                    rows = rows.iloc[[i for span in spans for i in span]]
                yield rows.astype({"page_id": "Int64"})

    return unpack


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for captures in batches:
        found = []
        for archive, rows in captures.groupby("archive"):
            files, path = fs.FileSystem.from_uri(archive)
            with files.open_input_file(path) as source:
                for start, length in sorted(zip(rows["start"], rows["length"])):
                    found.append(parsed(gzip.decompress(source.read_at(length, start))))
                    if len(found) == 500:
                        yield _records(found)
                        found = []
        yield _records(found)


def _records(found: list[tuple]) -> pd.DataFrame:
    names = [field.split()[0] for field in _RECORD.split(", ")]
    return pd.DataFrame(found, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def parsed(record: bytes) -> tuple:
    """The columns of one record; the size and digest of a response are taken from its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
    page, refers = (headers.get(name, "").removeprefix("<urn:page:").rstrip(">") for name in ("WARC-Record-ID", "WARC-Refers-To"))
    if refers:
        size, digest = int(headers["WARC-Payload-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    number = lambda text: int(text) if text else None
    return number(page), headers["WARC-Target-URI"], payload, size, digest, headers["WARC-Type"], number(refers)
