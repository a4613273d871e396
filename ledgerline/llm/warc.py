"""Writes pages to WARC archives and reads archives back, split over many tasks.

Writing: one record per page. Pages with equal payloads are stored once, as a response; the
others become revisit records that refer to it. Spark's text writer makes the files, so a lost
task leaves nothing half written.

Reading: a WARC file has no index, and a task that starts in its middle cannot tell a record's
first line from the same characters inside a payload. So the file is cut into ranges, and each
task notes every place that looks like a record, with the place where its successor would
start. Only what can be reached from the start of the file is real: pointer jumping along these
links, in steps that double, finds the first real record of every range. A second pass reads
the records of each range from there.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import work_dir

RANGE = 16 << 20
RANGES_A_TASK = 4
HEADER = 1 << 16  # bytes to read ahead for a header; more are read if it is longer
MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE)
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _base32(sha1: Column) -> Column:
    """A hexadecimal SHA-1 in base 32, ten hexadecimal digits to eight of base 32."""
    parts = [F.lpad(F.conv(F.substring(sha1, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, captured: str = "2025-01-01T00:00:00Z") -> str:
    """Writes a record for each row of ``pages`` (page_id, url, html) to WARC files in ``folder``.

    The payload is the html in UTF-8; null counts as empty. Among pages with equal payloads of
    at least ``least_bytes``, the smallest page_id is the response and the others revisit it.
    Line ends in a url become blanks; a null url is left out. Returns the folder of the files.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.translate("url", "\r\n", "  ").alias("url"), html.alias("html"),
                         F.sha1(html.cast("binary")).alias("sha1"), F.octet_length(html).alias("size"))
    sums = pages.where(F.col("size") >= least_bytes).select("page_id", "sha1")
    first = sums.groupBy("sha1").agg(F.min("page_id").alias("first"))
    again = sums.join(first, "sha1").where("page_id > first").select(F.col("page_id").alias("of"), "first").distinct()
    # As a file, its size is known when the join below is planned: with few repeats the pages stay put.
    again.write.parquet(f"{folder}/repeats")
    again = spark.read.parquet(f"{folder}/repeats")
    pages = pages.join(again, F.col("page_id") == F.col("of"), "left")

    revisit = F.col("first").isNotNull()
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("html")))
    name = lambda c: F.concat(F.lit("<urn:x-page:"), c.cast("string"), F.lit(">"))
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), _base32(F.col("sha1"))),
        F.concat(F.lit("WARC-Refers-To: "), name(F.col("first"))),
        F.concat(F.lit("X-Payload-Length: "), F.col("size").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    record = F.concat(lines, F.lit("\r\n\r\n"), block)
    pages.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(f"{folder}/archives")
    return f"{folder}/archives"


def _opened(path: str):
    system, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return system.open_input_file(name)


def _header(file, data: bytes, at: int, base: int) -> tuple[bytes, int] | None:
    """The header that starts at ``at`` in ``data``, and where its block begins; None if there is none."""
    end = data.find(b"\r\n\r\n", at)
    size = HEADER
    while end < 0:
        more = file.read_at(size, base + at)
        found = more.find(b"\r\n\r\n")
        if found < 0 and len(more) < size:
            return None
        end, size = (at + found if found >= 0 else -1), size * 4
        if end >= 0:
            return more[:found + 2], base + end + 4
    return data[at:end + 2], base + end + 4


def _next(head: bytes, block: int) -> int | None:
    length = LENGTH.search(head)
    return block + int(length[1]) + 4 if length else None


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each place in a range that looks like a record: where the chain from it leaves the range."""
    for batch in batches:
        for path, start in zip(*(c.to_pylist() for c in batch.columns)):
            with _opened(path) as file:
                data = file.read_at(RANGE + 16, start)
                after = {}
                for match in MAGIC.finditer(data):
                    if match.start() < RANGE and (head := _header(file, data, match.start(), start)):
                        after[start + match.start()] = _next(*head)
            for at in sorted(after, reverse=True):  # the successor is settled before
                after[at] = after.get(after[at], after[at])
            after = {at: to for at, to in after.items() if to is not None}
            yield pa.record_batch({"path": pa.array([path] * len(after), pa.string()),
                                   "at": pa.array(after.keys(), pa.int64()), "to": pa.array(after.values(), pa.int64())})


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All records from a range's first real one to its end."""
    for batch in batches:
        for path, at in zip(*(c.to_pylist() for c in batch.columns)):
            end = (at // RANGE + 1) * RANGE
            with _opened(path) as file:
                size = file.size()
                while at < min(end, size):
                    found = _header(file, file.read_at(4096, at), 0, at)
                    to = found and _next(*found)
                    if not to or to > size:  # damaged, or cut off
                        break
                    head, block = found
                    fields = [x.partition(b":") for x in head.split(b"\r\n")[1:] if x]
                    yield pa.record_batch({
                        "path": pa.array([path], pa.string()),
                        "offset": pa.array([at], pa.int64()),
                        "header": pa.array([[(k.decode().lower(), v.strip().decode("utf-8", "replace")) for k, _, v in fields]],
                                           pa.map_(pa.string(), pa.string())),
                        "block": pa.array([file.read_at(to - 4 - block, block)], pa.binary()),
                    })
                    at = to


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the WARC files in ``folder``: path, offset, header (lower-case names) and block.

    Text inside a payload that looks like a record is never taken for one. An empty file has
    no records. A damaged or cut-off file gives its whole records up to that place. The files must
    be uncompressed.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(RANGE).cast("long"))).alias("start"))
    tasks = -(-ranges.count() // RANGES_A_TASK)  # stated, since a list of ranges looks like little work
    links = ranges.repartition(max(1, tasks), "path", "start").mapInArrow(_candidates, "path string, at long, to long").checkpoint()
    reached = files.select("path", F.lit(0).cast("long").alias("at")).checkpoint()
    jumps, known = links, reached.count()
    while True:
        step = reached.join(jumps, ["path", "at"]).select("path", F.col("to").alias("at"))
        reached = reached.union(step).distinct().checkpoint()
        if known == (known := reached.count()):
            break
        longer = jumps.select("path", F.col("at").alias("from"), F.col("to").alias("at")).join(jumps, ["path", "at"])
        jumps = longer.select("path", F.col("from").alias("at"), "to").checkpoint()
    return reached.repartition(max(1, tasks), "path", "at").mapInArrow(
        _records, "path string, offset long, header map<string,string>, block binary")


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, sizes = [], []
        for block in batch.column(1):
            body = block.as_py().partition(b"\r\n\r\n")[2]
            digests.append(base64.b32encode(hashlib.sha1(body).digest()).decode())
            sizes.append(len(body))
        yield pa.record_batch({"header": batch.column(0), "digest": pa.array(digests, pa.string()), "size": pa.array(sizes, pa.int64())})


def archived_pages(records: DataFrame) -> DataFrame:
    """One row for each record of ``read_archives``: page_id, payload_bytes, payload_digest, record_type, refers_to.

    For a response, size and digest are taken from the payload as it was read; a revisit has
    none of its own and names those of the page that it refers to.
    """
    read = records.select("header", "block").mapInArrow(_payloads, "header map<string,string>, digest string, size long")
    revisit = F.col("header")["warc-type"] == "revisit"
    number = lambda field: F.regexp_extract(F.col("header")[field], r"^<urn:x-page:(-?\d+)>$", 1).try_cast("long")
    return read.select(
        number("warc-record-id").alias("page_id"),
        F.when(revisit, F.col("header")["x-payload-length"].cast("long")).otherwise(F.col("size")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(F.col("header")["warc-payload-digest"], ":", -1)).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("header")["warc-type"].alias("record_type"),
        number("warc-refers-to").alias("refers_to"),
    )


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archives all pages, reads the archives back and lists what they hold."""
    folder = work_dir(spark, "warc", uuid.uuid4().hex)
    archives = write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return archived_pages(read_archives(spark, archives))
