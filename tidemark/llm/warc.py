"""Write pages to WARC archives with an index, and read records back by byte range.

Each task writes one archive of separately compressed records to shared
storage, and returns an index row per record: file, offset, length, URL and
digest. Reading starts from the index: the chosen rows are sorted by file and
offset, neighbouring ranges are joined to one read, and records are taken from
it. A payload that several pages share is stored once; the others are revisit
records that name the response.
"""

from __future__ import annotations

import gzip
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import load, shared_folder, stored
from tidemark.session import ship_package

RECORD_ID = "urn:x-page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, url string, digest string"
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
SPAN_BYTES = 64 << 20


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; Hadoop also writes local ones as ``file:/path``."""
    return fs.FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and uri[5:7] != "//" else uri)


def record_bytes(page: int | None, url: str | None, payload: bytes, response: int | None, revisit: bool,
                 date: str) -> tuple[bytes, str]:
    """One compressed WARC record, and the payload's digest."""
    digest = b32encode(sha1(payload).digest()).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            ).encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{RECORD_ID}{page}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or 'about:blank', safe='%/:=&?~#+!$,;@()*[]')}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(http)}"]
    if revisit:
        head += [f"WARC-Refers-To: <{RECORD_ID}{response}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + http + b"\r\n\r\n", 6, mtime=0), digest


def _writer(folder: str, date: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A repeated task writes a new file; only the files of the stored index are ever read.
        name, store, out, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, None, 0
        for batch in batches:
            if out is None:
                store, path = _opened(name)
                store.create_dir(path.rpartition("/")[0])
                out = store.open_output_stream(path, compression=None)
            index = []
            for row in batch.itertuples(index=False):
                page, response = (None if pd.isna(x) else int(x) for x in (row.page, row.response))
                data, digest = record_bytes(page, row.url, row.payload, response, bool(row.revisit), date)
                out.write(data)
                index.append((name, offset, len(data), row.url, digest))
                offset += len(data)
            if index and batch is not None:
                yield pd.DataFrame(index, columns=["file", "offset", "length", "url", "digest"])
        if out is not None:
            out.close()
    return run


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive every row; returns the stored index ``file, offset, length, url, digest``.

    A null payload is empty, a null URL is ``about:blank`` in the record. Of
    equal payloads the row with the largest id is the response; rows that
    repeat it, id included, are responses too.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("sha"))
    responses = rows.groupBy("sha").agg(F.max("page").alias("response"))
    # Payloads are dealt by page, so one that very many pages share spreads over all tasks.
    named = rows.select("page", "sha").distinct().join(responses, "sha").select(
        F.col("page").alias("of_page"), F.col("sha").alias("of_sha"), "response")
    marked = (rows.join(named, F.col("page").eqNullSafe(F.col("of_page")) & (F.col("sha") == F.col("of_sha")))
              .withColumn("revisit", ~F.col("page").eqNullSafe(F.col("response"))))
    folder = shared_folder(spark, "warc")
    return stored(marked.select("page", "url", "payload", "response", "revisit")
                  .mapInPandas(_writer(folder, date), INDEX), "warc-index")


def parse_record(data: bytes) -> dict:
    """Headers and payload of one compressed record. A revisit has its payload's length, not its bytes."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    page, refers = (None if i in ("", "None") else int(i) for i in (
        fields.get(name, "").strip("<>").removeprefix(RECORD_ID) for name in ("WARC-Record-ID", "WARC-Refers-To")))
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != length or b32encode(sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record of page {page}")
    return {"page_id": page, "url": fields["WARC-Target-URI"], "record_type": kind, "refers_to": refers,
            "payload_bytes": length, "payload_digest": digest, "payload": payload if kind == "response" else None}


def _reader(with_payload: bool):
    def records(ranges: list[tuple[str, int, int]]) -> list[dict]:
        store, path = _opened(ranges[0][0])
        first = ranges[0][1]
        with store.open_input_file(path) as file:
            data = file.read_at(ranges[-1][1] + ranges[-1][2] - first, first)
        found = [parse_record(data[at - first:at - first + length]) for _, at, length in ranges]
        return found if with_payload else [{k: v for k, v in r.items() if k != "payload"} for r in found]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[str, int, int]] = []
        for batch in batches:
            for row in zip(batch["file"], batch["offset"], batch["length"], strict=True):
                if held and (row[0] != held[0][0] or row[1] > held[-1][1] + held[-1][2] + GAP_BYTES
                             or row[1] + row[2] - held[0][1] > READ_BYTES):
                    yield _frame(records(held))
                    held = []
                held.append(row)
        if held:
            yield _frame(records(held))

    def _frame(rows: list[dict]) -> pd.DataFrame:
        return pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})
    return run


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the index rows given, each checked against its digest."""
    ship_package(index.sparkSession)
    ranges = (index.select("file", "offset", "length")
              .repartition("file", F.floor(F.col("offset") / SPAN_BYTES)).sortWithinPartitions("file", "offset"))
    return ranges.mapInPandas(_reader(with_payload), "page_id long, url string, record_type string, refers_to long, "
                              "payload_bytes long, payload_digest string" + ", payload binary" * with_payload)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read every record back from the archives."""
    index = write_archives(load(spark, tables_dir, "pages"))
    return read_records(index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
