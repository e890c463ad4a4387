"""Web archives: write pages as WARC records with an index, and read selected records back.

Writing gives the index first: archive, offset, length, URL and payload digest
of every record. Readers select rows of the index; tasks then sort them by
place and fetch neighbouring records with one byte-range read.

A payload seen on several pages is stored once, on the page with the smallest
id; the others are ``revisit`` records that refer to it and keep the HTTP
header with the payload's length.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edstar.llm.columns import free_memory
from edstar.llm.storage import attempt_name, file_system, new_folder, stored

INDEX = ("archive string, offset bigint, length bigint, page_id bigint, url string, payload_digest string, "
         "record_type string")
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, "
           "payload_digest string")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records closer than this are fetched together, in reads of at most READ_BYTES.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
# Pages turned into Python values at a time, and payload bytes handed back to Spark at a time.
ROWS = 256
BATCH_BYTES = 4 << 20


def payload_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def one_line(value: str) -> str:
    """A header value; line breaks would end the header early."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> tuple[bytes, str]:
    """One compressed WARC record and its payload digest."""
    digest = payload_sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {one_line(url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    head = "\r\n".join(lines).encode() + b"\r\n\r\n"
    return pack.compress(head + block + b"\r\n\r\n") + pack.flush(), digest


def parse(data: bytes) -> dict:
    """The fields of one compressed record."""
    raw = zlib.decompress(data, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or payload_sha1(payload) != digest):
        raise ValueError(f"damaged record of page {page('WARC-Record-ID')}")
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind,
            "refers_to": page("WARC-Refers-To"), "payload": payload if kind == "response" else None,
            "payload_bytes": size, "payload_digest": digest}


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC archives and return their index.

    A null html is an empty payload; pages with empty payloads are copies of
    each other like any others. A null page_id is always a response and no
    other record refers to it; a repeated row is written as often as it occurs.
    An empty table gives no archive and an empty index. Other columns are
    ignored.
    """
    folder = folder or new_folder(pages.sparkSession, "archives")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    # Only ids and digests are grouped; pages with equal payloads never meet in one task.
    keys = rows.select("page_id", F.sha1("html").alias("digest"))
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = (keys.join(first, "digest").where("page_id > refers_to")
              .select("page_id", "digest", "refers_to").distinct())
    marked = (rows.withColumn("digest", F.sha1("html")).join(copies, ["page_id", "digest"], "left")
              .select("page_id", "url", "html", "refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, path, offset = None, "", 0
        for batch in batches:
            index: list[dict] = []
            for row in (r for at in range(0, len(batch), ROWS) for r in batch.slice(at, ROWS).to_pylist()):
                if sink is None:
                    system, root = file_system(folder)
                    system.create_dir(root, recursive=True)
                    path = attempt_name(".warc.gz")
                    sink = system.open_output_stream(f"{root}/{path}", compression=None)
                data, digest = record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"])
                sink.write(data)
                index.append({"archive": f"{folder}/{path}", "offset": offset, "length": len(data),
                              "page_id": row["page_id"], "url": row["url"], "payload_digest": digest,
                              "record_type": "response" if row["refers_to"] is None else "revisit"})
                offset += len(data)
            yield pa.RecordBatch.from_pylist(index, schema=INDEX_ARROW)
        if sink:
            sink.close()
        free_memory()

    return stored(marked.mapInArrow(write, INDEX))


INDEX_ARROW = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                         ("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()),
                         ("record_type", pa.string())])
RECORDS_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string())])


def ranges(places: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Group (offset, length) pairs in ascending order into reads of neighbouring records."""
    group: list[tuple[int, int]] = []
    for offset, length in places:
        if group and (offset > group[-1][0] + group[-1][1] + GAP_BYTES or offset + length > group[0][0] + READ_BYTES):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def in_batches(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Records as Arrow batches of about ``BATCH_BYTES``, as compressed pages may grow many times over."""
    rows, size = [], 0
    for row in records:
        rows.append(row)
        size += len(row["payload"] or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema=RECORDS_ARROW)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=RECORDS_ARROW)


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records that ``index`` lists, any selection of rows that ``write_archives`` returned.

    Responses carry their payload, checked against the digest; revisits carry
    the digest and length of the payload they refer to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_archive: dict[str, list[tuple[int, int]]] = {}
            for archive, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                by_archive.setdefault(archive, []).append((offset, length))
            for archive, places in by_archive.items():
                system, path = file_system(archive)
                with system.open_input_file(path) as source:
                    for group in ranges(places):
                        start = group[0][0]
                        source.seek(start)
                        data = source.read(group[-1][0] + group[-1][1] - start)
                        yield from in_batches(parse(data[offset - start:offset - start + length]) for offset, length in group)
        free_memory()

    # Stretches of one archive go to different tasks, so a few large archives still spread.
    places = index.select("archive", "offset", "length", (F.col("offset") / (16 * READ_BYTES)).cast("bigint").alias("part"))
    tasks = max(1, places.select("archive", "part").distinct().count())
    return (places.repartition(tasks, "archive", "part").drop("part")
            .sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS))
