"""WARC archives: writing pages with revisit records, and a splittable reader.

Every record is a gzip member of its own.  The reader cuts files into byte
ranges; a task looks for the gzip magic in its range, accepts a candidate whose
first bytes decode to a WARC header, and reads all records that start inside the
range, the last one beyond its end.  Files are reached through Arrow's file
systems, so archives may lie in any store that the workers can open.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.config import run_dir
from fraudscope.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16 << 20
CHUNK = 1 << 20
MIN_REVISIT_BYTES = 100
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_FIELDS = "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _record(row, date: str) -> bytes:
    payload = b"" if row.record_type == "revisit" else row.payload
    block = HTTP + payload
    fields = {
        "WARC-Type": row.record_type,
        "WARC-Record-ID": f"<urn:page:{row.page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row.url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{row.digest}",
        "X-Payload-Length": str(row.n_bytes),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if row.record_type == "revisit":
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{row.refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> list[tuple[str, int]]:
    """Write one record per page below ``folder``; returns the files with their sizes, one per task.

    Among pages with equal payloads of at least 100 bytes the smallest
    ``page_id`` is stored, the others refer to it. A null page is empty. Pages
    repeated under the smallest id are stored each.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("n_bytes"),
    )
    copies = rows.where(F.col("n_bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    linked = rows.join(copies.where("n > 1").select("digest", "first"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    records = linked.select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "digest", "n_bytes",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first").cast("string")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        # Each attempt writes a file of its own; only those of finished tasks are returned.
        path = f"{base}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        size = 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    size += out.write(_record(row, date))
        yield pd.DataFrame({"path": [path], "size": [size]})

    return [(r["path"], r["size"]) for r in records.mapInPandas(write, "path string, size long").collect()]


def _parsed(raw: bytes) -> dict:
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    payload = block.partition(b"\r\n\r\n")[2]
    stored = fields["WARC-Type"] != "revisit"
    return {
        "page_id": fields["WARC-Record-ID"][len("<urn:page:") : -1],
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": fields["WARC-Refers-To"][len("<urn:page:") : -1] if "WARC-Refers-To" in fields else None,
        "payload_digest": sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"].partition(":")[2],
        "payload_bytes": len(payload) if stored else int(fields["X-Payload-Length"]),
        "payload": payload if stored else None,
    }


def _member(file, at: int) -> tuple[bytes, int] | None:
    """The gzip member at ``at`` and its end, or None if no WARC record starts there."""
    file.seek(at)
    unpacker, parts, checked, read = zlib.decompressobj(31), [], False, 0
    while not unpacker.eof:
        chunk = file.read(4096 if not read else CHUNK)
        if not chunk:
            return None
        read += len(chunk)
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error:
            return None
        if not checked and sum(map(len, parts)) >= 5:
            checked = True
            if not b"".join(parts).startswith(b"WARC/"):
                return None
    return (b"".join(parts), at + read - len(unpacker.unused_data)) if checked else None


def records_starting_in(file, start: int, end: int) -> Iterator[bytes]:
    """Raw records whose gzip member starts in ``[start, end)``."""
    at = start
    while at < end:
        found = _member(file, at)
        if found:
            yield found[0]
            at = found[1]
            continue
        at += 1
        while at < end:
            file.seek(at)
            chunk = file.read(min(CHUNK, end - at) + len(MAGIC) - 1)
            hit = chunk.find(MAGIC)
            if hit >= 0:
                at += hit
                break
            at += max(1, len(chunk) - len(MAGIC) + 1)


def read_archives(spark: SparkSession, files: list[tuple[str, int]], folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives, one task per byte range; no files give an empty result."""
    ranges = [(p, at, min(at + range_bytes, size)) for p, size in files for at in range(0, size, range_bytes)]
    rows = spark.createDataFrame(ranges, "path string, start long, end long").repartition(max(1, len(ranges)), "path", "start")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for r in batch.itertuples(index=False):
                with store.open_input_file(r.path) as file:
                    waiting, size = [], 0
                    for raw in records_starting_in(file, r.start, r.end):
                        waiting.append(_parsed(raw))
                        size += len(raw)
                        if size > 8 * CHUNK:
                            yield pd.DataFrame(waiting)
                            waiting, size = [], 0
                    if waiting:
                        yield pd.DataFrame(waiting)

    return rows.mapInPandas(read, RECORD_FIELDS)


def archive_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read the archives back."""
    pages = read_table(spark, data_dir, "pages")
    folder = run_dir(spark, "warc")
    kind = pages.schema["page_id"].dataType
    records = read_archives(spark, write_archives(pages, folder), folder)
    ids = [F.expr(f"nullif({c}, '')").cast(kind).alias(c) for c in ("page_id", "refers_to")]
    return records.select(ids[0], "payload_bytes", "payload_digest", "record_type", ids[1])
