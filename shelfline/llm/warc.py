"""WARC archives in which repeated payloads are revisit records.

Headers are grouped by payload digest.  The record with the smallest id of equal
payloads is a response, the others become revisits that refer to it; payloads
under ``SMALLEST`` bytes are always responses.  Archives are written with fresh
headers, one gzip member for each record, and read back record by record.  A
revisit read back is joined to the response that it refers to.

A null payload counts as empty.  A record without an id is written without one and
can't be referred to.  Rows that repeat the first record's id are responses too.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.staging import new_folder, stage

SMALLEST = 100
# An archive is closed once it holds so many compressed bytes.
ARCHIVE_BYTES = 256 << 20
_ID = "urn:record:"
_RECORD_FIELDS = ("id long, url string, record_type string, refers_to long, "
                  "payload_digest string, payload binary")


def mark_revisits(records: DataFrame) -> DataFrame:
    """Add ``record_type``, ``refers_to`` and ``payload_digest`` to ``id``, ``url`` and ``payload``."""
    digest = F.sha2(F.coalesce("payload", F.lit(b"")), 256)
    headers = records.select("id", digest.alias("payload_digest"), F.octet_length("payload").alias("size"))
    heads = stage(headers.where(F.col("size") >= SMALLEST).groupBy("payload_digest").agg(
        F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n"), "heads")
    again = F.col("head") != F.coalesce("id", F.col("head") - 1)
    return records.withColumn("payload_digest", digest).join(heads, "payload_digest", "left").select(
        "id", "url", F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("head")).alias("refers_to"), "payload_digest",
        F.when(~F.coalesce(again, F.lit(False)), F.coalesce("payload", F.lit(b""))).alias("payload"))


def _member(row: dict, date: str) -> bytes:
    """One record as a gzip member."""
    payload = row["payload"] or b""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha256:{row['payload_digest']}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    lines.append(f"WARC-Record-ID: <{_ID}{row['id']}>" if row["id"] is not None else f"WARC-Record-ID: <{uuid.uuid4().urn}>")
    if row["url"] is not None:
        lines.append("WARC-Target-URI: " + "".join(row["url"].split()))
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{_ID}{row['refers_to']}>")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = "\r\n".join(lines).encode() + b"\r\n\r\n"
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write marked records to archives in ``folder``; return ``archive`` and ``records``, one row for each.

    Tasks write files with names of their own.  Only archives listed in the
    result are complete; a lost task's file is never listed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, count = None, "", 0
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    path, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                out.write(_member(batch.slice(i, 1).to_pylist()[0], date))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [path.rpartition("/")[2]], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [path.rpartition("/")[2]], "records": [count]})

    return stage(records.mapInArrow(run, "archive string, records long"), "archives")


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The content of each gzip member of a stream."""
    rest = b""
    while True:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            rest = rest or stream.read(1 << 20)
            if not rest:
                if parts:
                    raise EOFError("the archive ends inside a record")
                return
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data
        yield b"".join(parts)


def _parsed(member: bytes) -> dict:
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    number = {name: int(value[len(_ID) + 1:-1]) for name, value in fields.items() if value.startswith(f"<{_ID}")}
    revisit = fields["WARC-Type"] == "revisit"
    payload = None if revisit else block.partition(b"\r\n\r\n")[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return {"id": number.get("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number.get("WARC-Refers-To"), "payload_digest": digest, "payload": payload}


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the listed archives; a revisit's payload is null."""
    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for member in _members(stream):
                        rows.append(_parsed(member))
                        size += len(member)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    # With a number given, Spark doesn't join the short list of names into one task.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = archives.select("archive").repartition(tasks, "archive")
    return spread.mapInArrow(run, _RECORD_FIELDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Records' headers with ``payload_bytes``; a revisit has its response's size and digest."""
    headers = stage(records.select("id", "url", "record_type", "refers_to", "payload_digest",
                                   F.octet_length("payload").cast("long").alias("size")), "headers")
    origins = headers.where("record_type = 'response' AND id IS NOT NULL").groupBy("id", "payload_digest").agg(
        F.max("size").alias("original_size"))
    wanted = headers.where("record_type = 'revisit'").select(F.col("refers_to").alias("id"), "payload_digest").distinct()
    origins = stage(origins.join(wanted, ["id", "payload_digest"]).withColumnRenamed("id", "refers_to"), "origins")
    revisits = headers.where("record_type = 'revisit'").join(origins, ["refers_to", "payload_digest"], "left")
    columns = ["id", "url", "record_type", "refers_to", "payload_digest"]
    return (headers.where("record_type <> 'revisit'").select(*columns, F.col("size").alias("payload_bytes"))
            .union(revisits.select(*columns, F.col("original_size").alias("payload_bytes"))))


def archive_and_read(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Write deduplicated archives to the shared folder and return their resolved headers."""
    folder = new_folder(spark, "warc")
    archives = write_archives(mark_revisits(records), folder)
    return resolve_revisits(read_archives(archives, folder))
