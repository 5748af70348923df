"""Web archives of pages in WARC 1.1, with an index of every record.

Each task writes its own archives of gzip members, one per record, and returns
the index: archive, offset, length, URL and payload digest.  Reading starts
from the index: the wanted rows are sorted by position and neighbouring
records come in one byte-range read.  Only archives that the index names count;
a task that was lost and run again may leave an unnamed file behind.

Of pages with equal payloads, the one with the smallest id keeps the payload
and the others become ``revisit`` records that refer to it.  A null payload is
an empty one.  A page without an id is always a ``response``; rows that repeat an
id with the same payload are stored as often as they occur.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffwake.llm.storage import saved

ARCHIVE_BYTES = 1 << 30
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
INDEX = "page_id bigint, url string, archive string, offset bigint, length bigint, digest string"
RECORDS = f"{INDEX}, payload_bytes bigint, record_type string, refers_to bigint, payload binary"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named as Spark names it."""
    if re.match(r"file:/[^/]", folder):
        folder = folder[len("file:") :]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member. The HTTP length is that of the full payload in revisits too."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'none' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    squeeze = zlib.compressobj(1, zlib.DEFLATED, 31)
    return squeeze.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + squeeze.flush()


def parse_record(member: bytes) -> tuple[str, str, int, int | None, bytes | None]:
    """Record type, payload digest, payload length, page referred to, and the payload, None for revisits."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    length = int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "revisit":
        return "revisit", digest, length, int(fields["WARC-Refers-To"][len("<urn:page:") : -1]), None
    if payload_digest(payload) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return "response", digest, length, None, payload


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """For each page that repeats another's payload of at least ``least_bytes``: that page."""
    keys = pages.select("page_id", F.sha1("payload").alias("sha1"), F.length("payload").alias("size"))
    first = keys.filter(F.col("size") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    copies = keys.join(first.filter("n > 1"), "sha1").filter("page_id > refers_to")
    return copies.select("page_id", "sha1", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder`` and return their index.

    ``date`` is the crawl's date, written into every record.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = pages.withColumn("sha1", F.sha1("payload")).join(originals(pages, least_bytes), ["page_id", "sha1"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        out, name, at = None, "", 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None or at >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                digest = payload_digest(row["payload"])
                member = record_bytes(row["page_id"], row["url"], row["payload"], digest, row["refers_to"], date)
                out.write(member)
                index.append((row["page_id"], row["url"], name, at, len(member), digest))
                at += len(member)
            names = ("page_id", "url", "archive", "offset", "length", "digest")
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string())
            columns = list(zip(*index, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], list(names))
        if out:
            out.close()

    return saved(rows.select("page_id", "url", "payload", "refers_to").mapInArrow(write, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, with their payloads; revisits have none of their own."""

    def ranges(rows: list[dict]) -> Iterator[list[dict]]:
        """Neighbours in one archive, close enough to be read at once."""
        run: list[dict] = []
        for row in rows:
            if run and (
                row["archive"] != run[-1]["archive"]
                or row["offset"] - run[-1]["offset"] - run[-1]["length"] > GAP_BYTES
                or row["offset"] + row["length"] - run[0]["offset"] > READ_BYTES
            ):
                yield run
                run = []
            run.append(row)
        if run:
            yield run

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for run in ranges(batch.to_pylist()):
                start = run[0]["offset"]
                with store.open_input_file(f"{root}/{run[0]['archive']}") as archive:
                    data = archive.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
                parsed = [parse_record(data[r["offset"] - start :][: r["length"]]) for r in run]
                columns = [pa.array([r[c] for r in run], k) for c, k in zip(batch.schema.names, batch.schema.types, strict=True)]
                kinds = {"payload_bytes": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
                values = {"payload_bytes": 2, "record_type": 0, "refers_to": 3, "payload": 4}
                columns += [pa.array([p[values[c]] for p in parsed], k) for c, k in kinds.items()]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *kinds])

    wanted = index.select("page_id", "url", "archive", "offset", "length", "digest")
    return wanted.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS)
