"""Web archives with an index that is written first, and reads by byte range.

Tasks write compressed WARC files and return an index row for each record:
file, offset, length, URL and digest. Readers select rows of the index, sort
them by place, and fetch neighbouring records with one read. Only files that
the index names count, so what a failed task left behind is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwell.llm.tables import saved
from trackwell.sources.storage import arrow_uri, open_folder, qualified_path

MIN_SHARED_BYTES = 1000
"""Smaller payloads are stored each time: a revisit record would hardly be shorter."""

FILE_BYTES = 256 << 20
READ_GAP = 64 << 10
"""Unselected bytes between two records that one read may fetch along."""
READ_BYTES = 8 << 20
TASK_BYTES = 128 << 20
"""Compressed bytes that one task reads at most, unless a single record is larger."""

INDEX = "page_id long, url string, digest string, file string, offset long, length long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "payload binary")


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``refers_to``: the page that keeps the payload, where another page does.

    Of equal payloads the page with the largest ``page_id`` keeps it. Pages
    without an id refer to it like others; if none has an id, all keep theirs.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    keyed = pages.withColumn("digest", F.sha1("payload"))
    keepers = (keyed.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
               .agg(F.max("page_id").alias("keeper"), F.count("*").alias("pages")).where("pages > 1")
               .select("digest", "keeper"))
    return (keyed.join(keepers, "digest", "left")
            .withColumn("refers_to", F.when(~F.col("keeper").eqNullSafe(F.col("page_id")), F.col("keeper"))))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A gzip member that holds one WARC record."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
              "Content-Length": str(len(body))}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", compresslevel=4, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id, url, html``) under ``folder``; return the index.

    A null ``html`` is an empty payload. Rows that repeat get a record each.
    """
    root = arrow_uri(qualified_path(pages.sparkSession, folder))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_folder(root)
        filesystem.create_dir(base, recursive=True)
        name, out, offset = "", None, 0
        for batch in batches:
            index = []
            refers = [None if pd.isna(x) else int(x) for x in batch["refers_to"]]
            ids = [None if pd.isna(x) else int(x) for x in batch["page_id"]]
            for page_id, url, payload, digest, refers_to in zip(ids, batch["url"], batch["payload"], batch["digest"], refers):
                if out is None or offset >= FILE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = filesystem.open_output_stream(f"{base}/{name}", compression=None)
                record = _record(page_id, url, payload, digest, refers_to, date)
                out.write(record)
                index.append((page_id, url, digest, name, offset, len(record)))
                offset += len(record)
            yield pd.DataFrame(index, columns=["page_id", "url", "digest", "file", "offset", "length"]).astype({"page_id": "Int64"})
        if out:
            out.close()

    # Large ids lose digits as floating-point numbers, which nulls would make of them; text keeps them whole.
    rows = with_revisits(pages).select(F.col("page_id").cast("string"), "url", "payload", "digest",
                                       F.col("refers_to").cast("string"))
    return saved(rows.mapInPandas(write, INDEX), "archive-index")


def _ranges(places: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Runs of records, sorted by place, that one read fetches."""
    start, run = 0, []
    for place in places.itertuples(index=False):
        end = run[-1].offset + run[-1].length if run else 0
        if run and (place.file != run[-1].file or place.offset - end > READ_GAP or place.offset + place.length - start > READ_BYTES):
            yield run
            run = []
        if not run:
            start = place.offset
        run.append(place)
    if run:
        yield run


def _parsed(record: bytes) -> tuple:
    """The columns of ``RECORD`` from one uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    number = lambda name: (fields.get(name, "").removeprefix("<urn:page:").removesuffix(">") or None)
    response = fields["WARC-Type"] == "response"
    digest = hashlib.sha1(payload).hexdigest() if response else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"), size,
            digest, payload if response else None)


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` name; a revisit's payload is null, its digest and size are not."""
    root = arrow_uri(qualified_path(index.sparkSession, folder))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_folder(root)
        for places in batches:
            for run in _ranges(places):
                with filesystem.open_input_file(f"{base}/{run[0].file}") as file:
                    span = file.read_at(run[-1].offset + run[-1].length - run[0].offset, run[0].offset)
                at = [place.offset - run[0].offset for place in run]
                rows = [_parsed(gzip.decompress(span[a:a + place.length])) for a, place in zip(at, run)]
                table = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])
                for name in ("page_id", "refers_to"):
                    table[name] = pd.array([None if x is None else int(x) for x in table[name]], "Int64")
                yield table

    # The index is small whatever it points to, so the records' lengths say how many tasks there should be.
    stored = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-stored // TASK_BYTES))
    ordered = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(read, RECORD)
