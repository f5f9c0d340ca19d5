"""WARC archives as a Spark data source named ``warc``.

Reading plans one partition per archive file.  Within a file each record's
headers are parsed first; a record that the pushed-down predicates rule out, or
whose payload is not asked for, is passed over without decoding its payload.
Writing puts one record per row into files that become visible together at the
end, so that tasks that are lost and run again leave nothing twice.

Records whose payload was stored before are written as revisits: headers that
refer to the response with the same payload.  Rows that occur twice are written
twice.  Payloads of any length are one record, held in memory while it is written
or asked for.
"""

from __future__ import annotations

import base64
import gzip
import io
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, IsNotNull,
                                    StringStartsWith, WriterCommitMessage)

from feeledger.llm.common import stored
from feeledger.session import new_work_dir

#: Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
#: A task starts another file after so many bytes, to keep later reads parallel.
FILE_BYTES = 256 * 2**20
GZIP_LEVEL = 1

SCHEMA = ("record_type string, record_id string, target_uri string, date string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
#: Named header of each column that a predicate can be pushed down on.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _clean(value: str) -> str:
    """A header value on one line."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def record_bytes(row: dict) -> bytes:
    """One record; ``payload`` is left out of revisits."""
    revisit = row["record_type"] == "revisit"
    payload = b"" if revisit else row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{_clean(row['record_id'])}>", f"WARC-Date: {row['date']}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['payload_digest'])).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    if row["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {_clean(row['target_uri'])}")
    if revisit:
        lines += [f"WARC-Refers-To: <{_clean(row['refers_to'])}>", f"WARC-Profile: {IDENTICAL}"]
    return b"".join(["\r\n".join(lines).encode(), b"\r\n\r\n", http, payload, b"\r\n\r\n"])


def read_headers(stream) -> dict[str, str]:
    headers = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def plain(column: str, value: str | None) -> str | None:
    """A header value as the column shows it."""
    if value is None:
        return None
    if column in ("record_id", "refers_to"):
        return value.strip("<>")
    if column == "payload_digest" and value.lower().startswith("sha1:") and len(value) == 37:
        return base64.b32decode(value[5:]).hex()
    return value


def skip(stream, size: int) -> None:
    """Pass over bytes: by seeking in plain files, else without keeping them."""
    if isinstance(stream, gzip.GzipFile):
        while size > 0 and (piece := stream.read(min(size, 2**20))):
            size -= len(piece)
    else:
        stream.seek(size, io.SEEK_CUR)


def read_records(stream, wanted: list[tuple[str, Callable]], payloads: bool) -> Iterator[tuple]:
    """Rows of :data:`SCHEMA` from an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a WARC record, found {line[:40]!r}")
        headers = read_headers(stream)
        left = int(headers.get("content-length", 0))
        row = {column: plain(column, headers.get(name)) for column, name in HEADERS.items()}
        if not all(test(row[column]) for column, test in wanted):
            skip(stream, left)
            continue
        size, payload = left, None
        if headers.get("content-type", "").startswith("application/http"):
            block = [stream.readline()]
            while block[-1].strip():
                block.append(stream.readline())
            left -= sum(map(len, block))
            fields = dict(line.lower().split(b":", 1) for line in block[1:-1] if b":" in line)
            size, declared = left, fields.get(b"content-length", b"").strip()
            if row["record_type"] == "revisit":  # its payload is elsewhere; servers' own figures are often wrong
                size = int(declared) if declared.isdigit() else None
        if payloads and row["record_type"] != "revisit":
            payload = stream.read(left)
        else:
            skip(stream, left)
        yield (*row.values(), size, payload)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class ArchiveReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads, self.wanted = path, payloads, []

    def pushFilters(self, filters):
        for one in filters:
            column = one.attribute[0] if len(getattr(one, "attribute", ())) == 1 else None
            if column not in HEADERS:
                yield one
            elif isinstance(one, EqualTo):
                self.wanted.append((column, lambda value, want=one.value: value == want))
            elif isinstance(one, In):
                self.wanted.append((column, lambda value, want=frozenset(one.value): value is not None and value in want))
            elif isinstance(one, StringStartsWith):
                self.wanted.append((column, lambda value, want=one.value: value is not None and value.startswith(want)))
            elif isinstance(one, IsNotNull):
                self.wanted.append((column, lambda value: value is not None))
            else:
                yield one

    def partitions(self):
        system, root = fs.FileSystem.from_uri(self.path)
        info = system.get_file_info(root)
        found = [info] if info.type == fs.FileType.File else system.get_file_info(fs.FileSelector(root, recursive=True))
        names = sorted(f.path for f in found if f.type == fs.FileType.File and f.base_name[0] not in "._" and f.base_name.endswith((".warc", ".warc.gz")))
        return [ArchiveFile(name) for name in names] or [ArchiveFile("")]

    def read(self, partition):
        if partition.path:
            system, _ = fs.FileSystem.from_uri(self.path)
            with system.open_input_file(partition.path) as file:
                stream = gzip.GzipFile(fileobj=file) if partition.path.endswith(".gz") else file
                yield from read_records(io.BufferedReader(stream) if stream is file else stream, self.wanted, self.payloads)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class ArchiveWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = fs.FileSystem.from_uri(self.path)
        files, out, size = [], None, 0
        for batch in iterator:
            for start in range(0, len(batch), 256):
                for row in batch.slice(start, 256).to_pylist():
                    if out is None or size > FILE_BYTES:
                        if out:
                            out.close()
                        files.append(f"{uuid.uuid4().hex}.warc.gz")
                        out, size = system.open_output_stream(f"{root}/.{files[-1]}", compression=None), 0
                    data = record_bytes(row)
                    size += len(data)
                    out.write(gzip.compress(data, GZIP_LEVEL, mtime=0))
        if out:
            out.close()
        return Written(files)

    def commit(self, messages):
        system, root = fs.FileSystem.from_uri(self.path)
        for message in messages:
            for name in message.files if message else []:
                system.move(f"{root}/.{name}", f"{root}/{name}")

    def abort(self, messages):
        """Files of a failed write stay hidden: readers skip names with a dot."""


class WarcSource(DataSource):
    """``spark.read.format("warc").option("payloads", "false").load(path)``"""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("payloads", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        system, root = fs.FileSystem.from_uri(self.options["path"])
        system.create_dir(root, recursive=True)
        return ArchiveWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known and let its predicates be pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def write_archives(records: DataFrame, path: str) -> None:
    """Write records with the columns of :data:`SCHEMA` as new files in ``path``."""
    register(records.sparkSession)
    records.select(*(part.split()[0] for part in SCHEMA.split(", "))).write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    register(spark)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)


def page_records(pages: DataFrame, date: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """One record per page.  Of pages with the same payload of at least
    ``min_bytes``, the one with the greatest id is the response and the others
    revisit it.  Null html is an empty payload; a null id never is a response
    that others refer to."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    size, digest = F.octet_length(html).cast("long"), F.sha1(html)
    shared = stored(pages.where(F.octet_length("html") >= min_bytes).groupBy(digest.alias("shared_digest")).agg(
        F.max("page_id").alias("response"), F.count("*").alias("copies")).where("copies > 1 and response is not null"), "shared-payloads")
    urn = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))
    rows = pages.select("page_id", "url", html.alias("payload"), size.alias("payload_bytes"), digest.alias("payload_digest")).join(
        shared, F.col("payload_digest") == F.col("shared_digest"), "left")
    revisit = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
    return rows.select(F.when(revisit, "revisit").otherwise("response").alias("record_type"), urn(F.col("page_id")).alias("record_id"),
                       F.col("url").alias("target_uri"), F.lit(date).alias("date"), F.when(revisit, urn(F.col("response"))).alias("refers_to"),
                       "payload_digest", "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, tables_dir: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Store every page in WARC archives and list what they hold.  Sizes and
    digests of responses are taken from the payloads read back."""
    path = new_work_dir(spark, "archives")
    write_archives(page_records(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"), date), path)
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    full = F.col("payload").isNotNull()
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), F.when(full, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(full, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"),
        "target_uri")
