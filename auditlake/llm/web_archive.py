"""WARC archives of pages, with an index that is written first and then guides every read.

Each writing task fills archives of its own on shared storage and returns an index row per
record. Readers sort the index rows they want by place and fetch neighbours with one read.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.session import run_folder

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
BATCH_BYTES = 16 << 20

INDEX = "page_id long, url string, archive string, offset long, length long, payload_digest string"
RECORD = (
    "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long"
)
_RECORD_ARROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
    ]
)
_HEADER = re.compile(rb"([^:\r\n]+): ?([^\r\n]*)\r\n")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_record_types(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, digest, refers_to), where ``refers_to`` marks repeated payloads.

    Of equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the largest page_id is the
    response; the others refer to it. A null html is an empty payload. Rows that repeat the
    largest page_id are all responses.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digested = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    long_enough = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    repeated = (
        long_enough.where(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("last_id"), F.min("page_id").alias("first_id"))
        .where("first_id < last_id")
    )
    refers_to = F.when(F.col("page_id") < F.col("last_id"), F.col("last_id"))
    return digested.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest", refers_to.alias("refers_to")
    )


def warc_record(row: dict, date: str) -> bytes:
    """One record: WARC headers, then the HTTP response, without its payload for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n"
    block = http.encode() + (row["payload"] if row["refers_to"] is None else b"")
    headers = {
        "WARC-Type": "response" if row["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
    }
    if row["url"] is not None:
        headers["WARC-Target-URI"] = quote(row["url"], safe="/:?#[]@!$&'()*+,;=%~")
    if row["refers_to"] is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>", "WARC-Profile": _PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """What ``warc_record`` wrote; a revisit has a null payload but its full size and digest."""
    top, _, block = record.partition(b"\r\n\r\n")
    headers = {name.decode(): value.decode() for name, value in _HEADER.findall(top + b"\r\n")}
    http, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    refers_to = headers.get("WARC-Refers-To")
    size = dict(_HEADER.findall(http + b"\r\n"))[b"Content-Length"]
    return {
        "page_id": int(headers["WARC-Record-ID"][10:-1]),
        "url": headers.get("WARC-Target-URI"),
        "payload": payload if refers_to is None else None,
        "payload_bytes": int(size),
        "payload_digest": (
            hashlib.sha1(payload).hexdigest()
            if refers_to is None
            else headers["WARC-Payload-Digest"].removeprefix("sha1:")
        ),
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to[10:-1]),
    }


def write_archives(typed: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes every row of ``with_record_types`` to gzipped WARC files and returns their index.

    Records are gzip members, so any of them can be read alone. Names are new for each attempt
    of a task, and the index holds only records of attempts that succeeded.
    """
    spark = typed.sparkSession
    folder = folder or run_folder(spark, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        out, name = None, ""
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    store.create_dir(f"{base}/records", recursive=True)
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{base}/records/{name}", compression=None)
                packer = zlib.compressobj(5, wbits=31)
                member = packer.compress(warc_record(row, date)) + packer.flush()
                index.append((row["page_id"], row["url"], name, out.tell(), len(member), row["digest"]))
                out.write(member)
            yield _batch(index)
        if out is not None:
            out.close()

    typed.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index").withColumn("folder", F.lit(folder))


def _batch(index: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string())
    names = ("page_id", "url", "archive", "offset", "length", "payload_digest")
    columns = zip(*index) if index else [[]] * len(names)
    return pa.record_batch([pa.array(list(c), kind) for c, kind in zip(columns, kinds)], names=list(names))


def byte_ranges(places: list[dict]) -> Iterator[list[dict]]:
    """Sorted index rows in runs to fetch with one read: near each other and not too long."""
    run: list[dict] = []
    for place in places:
        if run and (
            (place["folder"], place["archive"]) != (run[0]["folder"], run[0]["archive"])
            or place["offset"] > run[-1]["offset"] + run[-1]["length"] + GAP_BYTES
            or place["offset"] + place["length"] > run[0]["offset"] + READ_BYTES
        ):
            yield run
            run = []
        run.append(place)
    if run:
        yield run


def read_records(index: DataFrame) -> DataFrame:
    """The records that the given index rows point to, parsed; see ``RECORD``.

    A record whose payload does not match the digest in its index row is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for run in byte_ranges(batch.to_pylist()):
                store, base = fs.FileSystem.from_uri(run[0]["folder"])
                with store.open_input_file(f"{base}/records/{run[0]['archive']}") as source:
                    source.seek(run[0]["offset"])
                    data = source.read(run[-1]["offset"] + run[-1]["length"] - run[0]["offset"])
                for place in run:
                    at = place["offset"] - run[0]["offset"]
                    record = parse_record(zlib.decompress(data[at : at + place["length"]], wbits=31))
                    if record["payload_digest"] != place["payload_digest"]:
                        raise ValueError(f"{place['archive']} at {place['offset']}: not the record in the index")
                    rows.append(record)
                    held += len(record["payload"] or b"")
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW)

    places = index.select("folder", "archive", "offset", "length", "payload_digest")
    by_place = places.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return by_place.mapInArrow(read, RECORD)
