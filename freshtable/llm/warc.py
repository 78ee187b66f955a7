"""Web archives: writing pages as WARC records, and a reader that salvages.

Each record is a gzip member of its own.  The reader checks every member's
checksum, every record's length and every payload's digest.  After a failed
check it searches for the next member or version line that reads well, goes on
from there, and reports the bytes between as a gap.  A member that holds many
records is searched in the same way, so one bad record does not cost the others.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.llm.storage import stored
from freshtable.session import new_run_dir, ship_package, table_path

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 2_000
MEMBER_START = b"\x1f\x8b\x08"
VERSION_START = b"WARC/1."
STEP = 1 << 16
# A gzip member ends with its length in four bytes, the highest last.  That is
# zero under 16 MB, and an empty member brings it to zero beyond.
LAST_BYTE = "\0"
ENTRY = ("file string, offset long, length long, problem string, record_type string, record_id string, "
         "refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary")


def _header(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")


def warc_records(pages: DataFrame) -> DataFrame:
    """The bytes of one record per page: a response, or a revisit of an equal payload.

    Of pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, the smallest
    ``page_id`` keeps the payload.  A null page counts as empty.
    """
    body = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", body.alias("body"), F.sha2(body, 256).alias("digest"))
    first = stored(pages.where(F.octet_length("body") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").select("digest", "first"), "first-payloads")
    pages = pages.join(first, "digest", "left")
    again = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("body"), F.lit("\r\n\r\n"))
    block = F.concat(http.cast("binary"), F.when(again, F.lit(b"")).otherwise(F.col("body")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"), F.lit("\r\n"),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("\r\n"),
        _header("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(again, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
            _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))))
        .otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "))
    record = pages.select(head.alias("head"), block.alias("block"))
    return record.select(F.concat(
        F.col("head").cast("binary"), F.octet_length("block").cast("string").cast("binary"),
        F.lit(b"\r\n\r\n"), F.col("block"), F.lit(b"\r\n\r\n")).alias("record"))


def gzip_member(record: bytes) -> bytes:
    """The record as a gzip member whose last byte is zero."""
    member = gzip.compress(record, 3, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def write_archives(records: DataFrame, path: str) -> None:
    """Write ``record`` values as archives of compressed members under ``path``."""
    ship_package(records.sparkSession)

    @F.arrow_udf("binary")
    def member(values: pa.Array) -> pa.Array:
        return pa.array([gzip_member(value.as_py())[:-1] for value in values], pa.binary())

    # The text writer puts raw bytes, and the separator is the member's last byte.
    (records.select(member("record").cast("string").alias("value"))
     .write.option("lineSep", LAST_BYTE).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


@dataclass
class Record:
    """A record's headers in lower case, its block, and its length in the data."""

    length: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""

    @property
    def payload(self) -> bytes:
        """The block after its HTTP header."""
        return self.block.partition(b"\r\n\r\n")[2] if self.block.startswith(b"HTTP/") else self.block

    def payload_size(self) -> int:
        """Bytes of the full payload; a revisit has them in its HTTP header."""
        if self.headers.get("warc-type") != "revisit":
            return len(self.payload)
        found = re.search(rb"(?i)\r\nContent-Length: *(\d+)", self.block)
        return int(found[1]) if found else len(self.payload)


def parse_record(data: bytes, at: int) -> Record:
    """The record at ``at``; ValueError when a check fails."""
    end = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION_START, at) or end < 0:
        raise ValueError("no record header")
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    low, high = end + 4, end + 4 + int(headers["content-length"])
    if data[high:high + 4] != b"\r\n\r\n":
        raise ValueError("wrong record length")
    record = Record(high + 4 - at, headers, data[low:high])
    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if (kind == "sha256" and headers.get("warc-type") == "response"
            and hashlib.sha256(record.payload).hexdigest() != digest):
        raise ValueError("wrong payload digest")
    return record


def read_member(data: bytes, at: int) -> tuple[bytes, int]:
    """Content and compressed length of the gzip member at ``at``."""
    reader, out, end = zlib.decompressobj(31), [], at
    view = memoryview(data)
    try:
        while not reader.eof:
            if end >= len(data):
                raise ValueError("cut-off member")
            out.append(reader.decompress(view[end:end + STEP]))
            end = min(end + STEP, len(data))
    except zlib.error as error:
        raise ValueError(f"broken member: {error}") from None
    return b"".join(out), end - len(reader.unused_data) - at


def member_records(content: bytes) -> tuple[list[Record], list[str]]:
    """The records of a member's content, and a note on each stretch that fails its checks."""
    records, gaps, at, broken = [], [], 0, None
    while at < len(content) or broken:
        try:
            record = parse_record(content, at) if at < len(content) else None
        except ValueError as error:
            broken = broken or (at, str(error))
            after = content.find(VERSION_START, at + 1)
            at = after if after >= 0 else len(content)
            continue
        if broken:
            gaps.append(f"{broken[1]} in bytes {broken[0]} to {at} of the member's content")
            broken = None
        if record:
            records.append(record)
            at += record.length
    return records, gaps


def read_entry(data: bytes, at: int) -> tuple[list[Record], int, list[str]]:
    """The records that begin at ``at``, the bytes they take, and gaps between them.

    ValueError when nothing there reads well.
    """
    if not data.startswith(MEMBER_START, at):
        record = parse_record(data, at)
        return [record], record.length, []
    content, length = read_member(data, at)
    records, gaps = member_records(content)
    if gaps and not records:
        raise ValueError(gaps[0])
    return records, length, gaps


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, list[Record]]]:
    """Offset, length, problem and records of each entry; a gap has a problem and no records.

    A gap inside a member has the member's place, and its problem says where it lies.
    """
    at = 0
    while at < len(data):
        try:
            records, length, gaps = read_entry(data, at)
            yield at, length, None, records
            yield from ((at, length, gap, []) for gap in gaps)
            at += length
            continue
        except ValueError as error:
            problem = str(error)
        start = at
        while True:
            nexts = [k for k in (data.find(MEMBER_START, at + 1), data.find(VERSION_START, at + 1)) if k >= 0]
            at = min(nexts, default=len(data))
            if at == len(data):
                break
            try:
                read_entry(data, at)
                break
            except ValueError:
                continue
        yield start, at - start, problem, []


def read_archives(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """All records of the archives under ``path``, and a row for each gap.

    A gap's ``problem`` says which check failed there; it is null for records.
    Files are read whole, each by one task.
    """
    ship_package(spark)
    names = [part.split()[0] for part in ENTRY.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"offset": pa.int64(), "length": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(name, kinds.get(name, pa.string())) for name in names])
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content"), strict=True):
                file, rows, size = file.as_py(), [], 0
                for offset, length, problem, records in salvage(content.as_py()):
                    place = {"file": file, "offset": offset, "length": length, "problem": problem}
                    if problem:
                        rows.append(place)
                    for record in records:
                        get = record.headers.get
                        rows.append(place | {
                            "record_type": get("warc-type"), "record_id": get("warc-record-id"),
                            "refers_to": get("warc-refers-to"), "target_uri": get("warc-target-uri"),
                            "payload_digest": get("warc-payload-digest", "").partition(":")[2] or None,
                            "payload_bytes": record.payload_size(),
                            "payload": record.payload if payloads else None})
                        size += len(record.block) if payloads else 1000
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInArrow(read, ENTRY))


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, read the archives back, and describe each page's record."""
    path = new_run_dir(spark, "archives")
    write_archives(warc_records(spark.read.parquet(table_path(tables, "pages"))), path)

    def page(uri: str) -> Column:
        return F.nullif(F.regexp_extract(uri, r"^<urn:page:(-?\d*)>$", 1), F.lit("")).cast("long")

    return (read_archives(spark, path, payloads=False).where("problem IS NULL")
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page("refers_to").alias("refers_to")))
