"""WARC archives as a Spark data source, and archives of pages without repeated payloads.

Writing: every task writes files of its own, and a list of those that count is written
when all tasks have ended, so tasks that ran twice or died leave nothing that is read.
Reading: one partition per file. A record's headers are parsed first. If its type or another
header is not wanted, or no payload is asked for, the reader moves on to the next
record without reading the block.
"""

from __future__ import annotations

import base64
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, WriterCommitMessage,
)

from harrow.session import scratch
from harrow.sources.files import read_table

SCHEMA = (
    "record_id string, record_type string, url string, date string, refers_to string, payload_digest string, "
    "payload_bytes bigint, payload binary"
)
#: Columns that come straight from a header, so that a predicate on them can be tested before the block is read.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "url": "WARC-Target-URI", "date": "WARC-Date",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The file that lists the archives of a finished write.
LISTING = "archives.json"


def head(first: str, fields: dict[str, object]) -> bytes:
    """A first line, the fields that are set, and a blank line; line ends within a value are percent-encoded."""
    clean = lambda v: str(v).replace("\r", "%0D").replace("\n", "%0A")
    return "\r\n".join([first, *(f"{k}: {clean(v)}" for k, v in fields.items() if v is not None), "", ""]).encode()


def record(row: dict) -> bytes:
    """One WARC record. A revisit keeps the answer's headers, with the payload's length, but not the payload."""
    revisit, payload = row["record_type"] == "revisit", row["payload"] or b""
    size = len(payload) if row["payload_bytes"] is None else row["payload_bytes"]
    block = head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": size})
    block += b"" if revisit else payload
    fields = {HEADERS[c]: row[c] for c in HEADERS}
    fields |= {"WARC-Profile": REVISIT if revisit else None, "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return head("WARC/1.1", fields) + block + b"\r\n\r\n"


def fields(file) -> dict[str, str] | None:
    """The header fields at the file's place, up to the blank line; None at its end."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    found = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


@dataclass
class Archives(WriterCommitMessage):
    files: list[str]


@dataclass
class Archive(InputPartition):
    file: str


class Writer(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Archives:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        name, written = f"{uuid.uuid4().hex}.warc", False
        with store.open_output_stream(f"{folder}/{name}") as out:
            for batch in iterator:
                for at in range(0, batch.num_rows, 256):
                    for row in batch.slice(at, 256).to_pylist():
                        out.write(record(row))
                        written = True
        return Archives([name] if written else [])

    def commit(self, messages: list[Archives | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        with store.open_output_stream(f"{folder}/{LISTING}") as out:
            out.write(json.dumps(sorted(f for m in messages if m for f in m.files)).encode())


class Reader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.wanted = path, payload, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and membership tests of header columns; leave all others to Spark."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 else None
            if name not in HEADERS:
                yield f
            elif not isinstance(f, IsNotNull):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[Archive]:
        store, folder = fs.FileSystem.from_uri(self.path)
        listing = f"{folder}/{LISTING}"
        if store.get_file_info(listing).type == fs.FileType.File:
            with store.open_input_stream(listing) as f:
                names = [f"{folder}/{n}" for n in json.loads(f.read())]
        else:
            names = [i.path for i in store.get_file_info(fs.FileSelector(folder)) if i.path.endswith(".warc")]
        return [Archive(n) for n in names] or [Archive("")]

    def read(self, partition: Archive) -> Iterator[tuple]:
        if not partition.file:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.file) as raw:
            yield from self.records(io.BufferedReader(raw, 1 << 20))

    def records(self, file) -> Iterator[tuple]:
        """The wanted records of an open archive."""
        while (found := fields(file)) is not None:
            end = file.tell() + int(found.get("content-length", 0))
            row = {c: found.get(h.lower()) for c, h in HEADERS.items()}
            if all(row[c] in values for c, values in self.wanted.items()):
                size = payload = None
                if found.get("content-type", "").startswith("application/http"):
                    size = int((fields(file) or {}).get("content-length", 0))
                if self.payload and row["record_type"] != "revisit":
                    payload = file.read(end - file.tell())
                    size = len(payload)
                yield *row.values(), size, payload
            file.seek(end)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; with the option ``payload`` set to false, payloads are not read."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> Reader:
        return Reader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> Writer:
        return Writer(self.options["path"])


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives in the folder ``path``, which is a full URI such as ``file:///archives``."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload)).load(path)


def write_warc(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> None:
    """Write one record per page to the new folder ``path`` (a full URI), each payload of ``least_bytes`` or more only once.

    Of pages with the same payload, the one with the smallest key is the response and the
    others are revisits that refer to it. A NULL text is an empty payload. NULL keys come
    last; of rows with the same key and payload, one is the response. No pages give a
    folder without archives.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"), F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    place = F.struct(F.col("key").isNull().alias("last"), "key", "row")
    first = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1").agg(F.min(place).alias("first"))
    found = rows.join(first, "sha1", "left").withColumn("again", F.coalesce(F.col("first.row") != F.col("row"), F.lit(False)))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    found.select(
        name("key").alias("record_id"),
        F.when(F.col("again"), "revisit").otherwise("response").alias("record_type"),
        "url",
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.when(F.col("again"), name("first.key")).alias("refers_to"),
        F.concat(F.lit("sha1:"), base32(F.col("sha1"))).alias("payload_digest"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.when(~F.col("again"), F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


@F.pandas_udf(T.StringType())
def base32(digests: pd.Series) -> pd.Series:
    """Base 32 of digests given in hexadecimal."""
    return digests.map(lambda d: base64.b32encode(bytes.fromhex(d)).decode())


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to new WARC archives, read them back, and say which pages repeat an earlier payload."""
    spark.dataSource.register(WarcSource)
    path = scratch(spark, "archives")
    path = path if "://" in path or path.startswith("file:") else f"file://{path}"
    write_warc(read_table(spark, tables_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return read_warc(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", digest, "record_type", number("refers_to").alias("refers_to")
    )
