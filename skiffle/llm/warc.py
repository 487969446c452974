"""Web pages as WARC archives, written and read in chunks.

Payloads travel as rows of a record's id, a chunk number and at most
``CHUNK_BYTES`` bytes.  The writer appends chunks to the open record of a
compressed archive, the reader turns each record into chunks again, with the
length and SHA-256 of the payload up to each chunk, so neither holds a whole
payload.

An archive is a folder: ``archives`` holds the ``.warc.gz`` files, and the
table ``listing`` names those that count.  Every task attempt writes a file of
its own, so one left by a lost or repeated task is not listed and never read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiffle.llm.frames import stored
from skiffle.session import fresh_path
from skiffle.sources.tables import read_table

CHUNK_BYTES = 1 << 20
#: Shortest payload in bytes that is stored once for all pages that have it.
REVISIT_BYTES = 100
#: Payloads that more than one page in so many has are matched apart from the others.
COMMON_SHARE = 1_000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "urn:page:"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CHUNK_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, chunk int, last boolean, payload binary, "
    "payload_bytes long, payload_digest string"
)
_CHUNK_ARROW = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int32()),
    ("last", pa.bool_()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
])


# ---------------------------------------------------------------- writing


def revisits(payloads: DataFrame) -> DataFrame:
    """``page_id, refers_to`` of the pages whose payload a page with a smaller id has too.

    ``payloads`` has ``page_id, payload_digest``.  The few payloads that very
    many pages share are sent to all tasks, so their pages are matched where
    they are; there are fewer of them than ``COMMON_SHARE``.
    """
    copies = payloads.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    copies = stored(copies.where("n > 1"), "equal-payloads")
    common = F.col("n") * COMMON_SHARE > payloads.agg(F.count(F.lit(1))).scalar()
    few = F.broadcast(copies.where(common).drop("n"))
    others = payloads.join(few.select("payload_digest"), "payload_digest", "left_anti")
    found = payloads.join(few, "payload_digest").unionByName(others.join(copies.where(~common).drop("n"), "payload_digest"))
    return found.where("page_id > refers_to").select("page_id", "refers_to").distinct()


def _chunks(payload: F.Column, size: F.Column) -> F.Column:
    """The bytes of ``payload`` in pieces of ``CHUNK_BYTES``, one empty piece if there are none."""
    starts = F.sequence(F.lit(1), F.greatest(size, F.lit(1)), F.lit(CHUNK_BYTES))
    # Through the outer array the payload is made once, not for every piece.
    return F.transform(F.array(payload), lambda p: F.transform(starts, lambda at: F.substring(p, at, F.lit(CHUNK_BYTES))))[0]


def _header(row: dict, date: str) -> bytes:
    """The WARC header of a record, and the HTTP header that its block starts with."""
    http = _HTTP % row["payload_bytes"]
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_RECORD_ID}{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Refers-To": f"<{_RECORD_ID}{row['refers_to']}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["payload_bytes"]),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        system, path = pyarrow.fs.FileSystem.from_uri(folder)
        file = member = None
        records = 0
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at].as_py() for c in batch.schema.names}
                if row["chunk"] == 0:
                    if file is None:
                        system.create_dir(path, recursive=True)
                        file = system.open_output_stream(f"{path}/{name}", compression=None)
                    # Each record is a member of its own, so archives can be read from any record on.
                    member = gzip.GzipFile(filename="", mode="wb", compresslevel=4, fileobj=file, mtime=0)
                    member.write(_header(row, date))
                    records += 1
                member.write(row["payload"])
                if row["last"]:
                    member.write(b"\r\n\r\n")
                    member.close()
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records], pa.int64())], ["file", "records"])

    return run


def _uri(path: str) -> str:
    """A path with the scheme under which tasks open it; Hadoop's name for S3 is ``s3a``."""
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/(?!/)", "file:///", path))


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) to a new archive at ``path``.

    The payload is the html in UTF-8, nothing for null.  Of pages with equal
    payloads of ``REVISIT_BYTES`` or more, the one with the smallest id holds
    the payload; the others' records refer to it.  Rows that share this id all
    hold it, and a row without an id always does.  Other columns are ignored.
    The file system of ``path`` must be one that pyarrow opens.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    size = F.octet_length(html).cast("long")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    rows = rows.withColumn("payload_bytes", size).withColumn("payload_digest", F.sha2(F.col("html").cast("binary"), 256))
    known = revisits(rows.where(F.col("payload_bytes") >= REVISIT_BYTES).select("page_id", "payload_digest"))
    listed = rows.join(known, "page_id", "left")
    stored_bytes = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    payload = F.when(F.col("refers_to").isNull(), F.col("html").cast("binary")).otherwise(F.lit(b""))
    columns = ["page_id", "url", "refers_to", "payload_bytes", "payload_digest"]
    chunks = listed.select(*columns, stored_bytes.alias("stored"), F.posexplode(_chunks(payload, stored_bytes)).alias("chunk", "payload"))
    last = (F.col("chunk") + 1) * F.lit(CHUNK_BYTES).cast("long") >= F.col("stored")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    files = chunks.select(*columns, "chunk", "payload", last.alias("last")).mapInArrow(
        _write(_uri(f"{path}/archives"), date), "file string, records long"
    )
    files.write.parquet(f"{path}/listing")


# ---------------------------------------------------------------- reading


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    fields = {}
    for line in iter(lambda: next(lines, b"").strip(b"\r\n"), b""):
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _page_id(record_id: str | None) -> int | None:
    text = (record_id or "").strip("<>").removeprefix(_RECORD_ID)
    return int(text) if text else None


def _record_chunks(file: gzip.GzipFile, chunk_bytes: int) -> Iterator[dict]:
    """The chunks of all records of an open archive."""
    while version := file.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = _fields(iter(file.readline, b""))
        start = file.tell()
        http = _fields(iter(file.readline, b""))
        left = int(fields["content-length"]) - (file.tell() - start)
        stated = fields["warc-payload-digest"].removeprefix("sha256:")
        row = {"page_id": _page_id(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"]}
        row |= {"refers_to": _page_id(fields.get("warc-refers-to")), "chunk": 0}
        if row["record_type"] == "revisit":
            yield row | {"last": True, "payload": None, "payload_bytes": int(http["content-length"]), "payload_digest": stated}
        else:
            digest, size = hashlib.sha256(), 0
            while True:
                payload = file.read(min(left, chunk_bytes))
                if left and not payload:
                    raise ValueError(f"the archive ends inside page {row['page_id']}")
                left, size = left - len(payload), size + len(payload)
                digest.update(payload)
                yield row | {"last": left == 0, "payload": payload, "payload_bytes": size, "payload_digest": digest.hexdigest()}
                row["chunk"] += 1
                if not left:
                    break
            if digest.hexdigest() != stated:
                raise ValueError(f"the payload of page {row['page_id']} does not have its digest")
        if file.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record of page {row['page_id']} does not end where it should")


def _read(folder: str, chunk_bytes: int, payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = pyarrow.fs.FileSystem.from_uri(folder)
        held, size = [], 0
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with system.open_input_stream(f"{path}/{name}", compression=None) as file:
                    for row in _record_chunks(gzip.GzipFile(fileobj=file), chunk_bytes):
                        if not payloads:
                            if not row["last"]:
                                continue
                            row["payload"] = None
                        held.append(row)
                        size += len(row["payload"] or b"") + 100
                        if size >= chunk_bytes:
                            yield pa.RecordBatch.from_pylist(held, _CHUNK_ARROW)
                            held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, _CHUNK_ARROW)

    return run


def read_archive(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES, payloads: bool = True) -> DataFrame:
    """The records of the archive at ``path`` as chunks, checked against their digests.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the end of
    the chunk, so a record's ``last`` row has those of the whole; a revisit has
    one row with those of the payload it refers to.  With ``payloads`` unset
    only the last rows are returned, without their bytes.
    """
    listing = spark.read.schema("file string, records long").parquet(f"{path}/listing")
    files = listing.select("file").repartition(max(1, listing.count()))
    return files.mapInArrow(_read(_uri(f"{path}/archives"), chunk_bytes, payloads), _CHUNK_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the stored pages, and list the records that reading the archive gives."""
    path = fresh_path(spark, "llm", "pages-warc")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    records = read_archive(spark, path, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
