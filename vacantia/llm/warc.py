"""WARC archives with an index that is written first and read first.

Writing: each task writes one archive of separately compressed records and returns an index row for each (archive,
offset, length, URL, digest), which Spark commits as a table. Pages with the same payload are stored once: the one
with the smallest id is a response, the others are revisits that refer to it. Only digests are compared across tasks.
Reading: choose records in the index; each archive's byte ranges are sorted, near ones are joined into one read, and
every response is checked against its digest.

An archive's name holds a random part, and only archives of successful tasks are in the index; an archive left by a
lost or repeated task is never read.

Results in the corner cases: a null page is an empty payload; a row repeated with the same id and payload is a revisit
to its own id; a null URL is written as `about:blank`; pages with a null id have records without one, and the first of
their equal payloads to be a response is that of the smallest known id; an empty table gives an empty index.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX = "page_id long, url string, archive string, offset long, length long, payload_digest string, record_type string"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "payload binary")
GAP, READ = 1 << 16, 1 << 23  # bytes worth reading over, and most bytes in one read
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """One compressed record and its payload digest; with `refers_to` it is a revisit without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        **({} if page_id is None else {"WARC-Page-ID": page_id}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body)}
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To-Page-ID": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(head.encode() + body + b"\r\n\r\n") + packer.flush(), digest


def parse(data: bytes) -> dict:
    """The fields and payload of one compressed record; a response that fails its digest raises an error."""
    head, body = zlib.decompress(data, wbits=31).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = body[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of page {fields.get('WARC-Page-ID')} does not fit its digest")
    own, refers = (int(fields[x]) if x in fields else None for x in ("WARC-Page-ID", "WARC-Refers-To-Page-ID"))
    return {"page_id": own, "url": fields["WARC-Target-URI"], "record_type": kind,
            "refers_to": refers,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "payload": payload if kind == "response" else None}


def write_archives(pages: DataFrame, folder: str, date: str, min_bytes: int = 0, page_id: str = "page_id",
                   url: str = "url", body: str = "html") -> DataFrame:
    """Write the pages as archives in `folder`, which all machines share; returns the stored index.

    Payloads below `min_bytes` are all stored as responses. `date` is the time of capture (ISO 8601, UTC).
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(body, F.lit("")).alias("html"))
    rows = rows.withColumn("key", F.struct("page_id", F.sha1(F.col("html").cast("binary")).alias("sha1")))
    keys = rows.select("key", F.octet_length("html").alias("size")).where(F.col("size") >= min_bytes)
    copies = (keys.groupBy(F.col("key.sha1").alias("sha1")).agg(F.min("key.page_id").alias("first"),
                                                               F.count("*").alias("n")).where("n > 1"))
    shared = keys.join(copies, F.col("key.sha1") == F.col("sha1")).select("key", "first").distinct()
    ready = (rows.repartition("key").join(shared, "key", "left").sortWithinPartitions("key")
             .select("page_id", "url", "html", "first", F.col("key.sha1").alias("sha1")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, place = FileSystem.from_uri(folder)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        out, offset, before = None, 0, None
        for batch in batches:
            index = []
            for i in range(len(batch)):
                page, link, text, first, sha1 = (column[i].as_py() for column in batch.columns)
                again = first is not None and (page != first or before == (page, sha1))
                before = page, sha1
                data, digest = record(page, link, text.encode(), first if again else None, date)
                if out is None:
                    files.create_dir(place, recursive=True)
                    out = files.open_output_stream(f"{place}/{name}", compression=None)
                out.write(data)
                index.append((page, link, name, offset, len(data), digest, "revisit" if again else "response"))
                offset += len(data)
            columns = list(zip(*index)) or [()] * 7
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             [x.split()[0] for x in INDEX.split(", ")])
        if out is not None:
            out.close()

    ready.mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def joined_ranges(ranges: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Sorted (offset, length) ranges in groups that are worth one read each."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (offset - sum(group[-1]) > GAP or offset + length - group[0][0] > READ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_records(index: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The records that the given rows of the index name. Revisits, and all with `payload=False`, have no payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, place = FileSystem.from_uri(folder)
        for batch in batches:
            by_archive: dict[str, list[tuple[int, int]]] = {}
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                by_archive.setdefault(name, []).append((offset, length))
            for name, ranges in by_archive.items():
                with files.open_input_file(f"{place}/{name}") as archive:
                    for group in joined_ranges(ranges):
                        start = group[0][0]
                        data = archive.read_at(sum(group[-1]) - start, start)
                        rows = [parse(data[a - start:a - start + n]) for a, n in group]
                        if not payload:
                            rows = [row | {"payload": None} for row in rows]
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(RECORD))
    archives = max(1, index.select("archive").distinct().count())  # tasks by archives, not by the size of the index
    chosen = index.select("archive", "offset", "length").repartition(archives, "archive")
    return chosen.sortWithinPartitions("archive", "offset").mapInArrow(run, RECORD)
