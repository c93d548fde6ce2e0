"""Writes pages to WARC archives with an index of records, and reads selected records by byte range."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.staging import new_file_name, open_folder, staged
from fraudlens.session import scratch_path
from fraudlens.sources.tables import read_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, url string, digest string"
RECORD = ("page_id string, url string, record_type string, refers_to string, payload_bytes long, "
          "payload_digest string, payload binary")
MAX_READ, MAX_GAP = 16 << 20, 64 << 10


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: str, url: str | None, payload: bytes, digest: str, original: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    fields = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{quote(page_id, safe='')}>", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
              f"Content-Length: {len(block)}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + quote(url, safe="!#$&'()*+,/:;=?@[]~%-._"))
    if original is not None:
        fields += [f"WARC-Refers-To: <urn:page:{quote(original, safe='')}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of one uncompressed record; a revisit has no payload of its own."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"^([^:\r\n]+): (.*?)\r?$", head.decode(), re.M))
    block = rest[:int(fields["Content-Length"])]
    http, _, body = block.partition(b"\r\n\r\n")
    name = lambda key: unquote(fields[key][len("<urn:page:"):-1]) if key in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": name("WARC-Record-ID"), "url": unquote(u) if (u := fields.get("WARC-Target-URI")) else u,
            "record_type": fields["WARC-Type"], "refers_to": name("WARC-Refers-To"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload": None if revisit else body}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write a gzip-compressed record per page to ``folder`` and return the index of all records.

    Of the pages with equal payloads of at least ``min_revisit_bytes`` bytes,
    the one with the smallest id is a response and the others revisit it. A
    null payload counts as empty, a null url leaves the field out, and rows
    that repeat the smallest id are all responses; a page with a null id never
    is the one revisited unless all its copies lack one. The index has file,
    offset, length, url and digest. One archive is written per partition, under
    a name of its own, so a retried task leaves no mixed files.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("payload"))
    key = F.when(F.length("payload") >= min_revisit_bytes, F.sha1("payload"))
    originals = (rows.select("id", key.alias("key")).where("key is not null").groupBy("key")
                 .agg(F.min("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    marked = (rows.withColumn("key", key).join(originals, "key", "left")
              .select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "payload",
                      F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")).cast("string")
                      .alias("original")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        name, stream, offset = new_file_name("pages", ".warc.gz"), None, 0
        for batch in batches:
            if stream is None:
                stream = files.open_output_stream(f"{path}/{name}", compression=None)
            out = []
            for page_id, url, payload, original in zip(*(column.to_pylist() for column in batch.columns)):
                digest = payload_digest(payload)
                member = gzip.compress(_record(page_id, url, payload, digest, original, date), 6, mtime=0)
                stream.write(member)
                out.append({"file": name, "offset": offset, "length": len(member), "url": url, "digest": digest})
                offset += len(member)
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
                ("digest", pa.string())]))
        if stream is not None:
            stream.close()

    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    return staged(marked.mapInArrow(write, INDEX), "warc-index")


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that rows of the index point to.

    Rows are sorted by file and offset, and ranges that lie close together are
    fetched by one read, so a sparse selection reads little more than its records.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        opened, source = None, None
        schema = pa.schema([(f.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]])
                            for f in RECORD.split(", ")])
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            at = 0
            while at < len(rows):
                name, begin, length = rows[at]
                stop, end = at + 1, begin + length
                while (stop < len(rows) and rows[stop][0] == name and rows[stop][1] - end <= MAX_GAP
                       and rows[stop][1] + rows[stop][2] - begin <= MAX_READ):
                    end = max(end, rows[stop][1] + rows[stop][2])
                    stop += 1
                if name != opened:
                    opened, source = name, files.open_input_file(f"{path}/{name}")
                data = source.read_at(end - begin, begin)
                yield pa.RecordBatch.from_pylist(
                    [parse_record(zlib.decompress(data[o - begin:o - begin + n], 31)) for _, o, n in rows[at:stop]], schema)
                at = stop

    in_order = selected.select("file", "offset", "length").repartitionByRange("file", "offset")
    return in_order.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then read every record back and report its payload and kind."""
    pages = read_table(spark, root, "pages")
    folder = scratch_path(spark, "warc")
    kind = pages.schema["page_id"].dataType
    return read_records(write_archives(pages, folder), folder).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))
