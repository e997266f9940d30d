"""WARC archives of web pages and a globally ordered index of their captures.

Pages are written as WARC records through Spark's text writer, whose line separator is the blank
line pair that ends a record; so archives can lie in any store that Spark reaches. A page whose
payload was captured before becomes a ``revisit`` record, which refers to the first capture and
has no payload of its own. Reading an archive back gives a run of index entries sorted by URL
key and time. The runs stay in files; they are cut into key ranges of a bounded number of entries,
and each task merges the runs of one range with a loser tree: one comparison for each level of the
tree finds the next entry.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.session import scratch_dir

# Records of one archive file.
ARCHIVE_RECORDS = 5000
# Index entries that a task merges at a time, about.
RANGE_ENTRIES = 100_000

_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Seconds from 1970 to the end of the year 9999.
_TIME_SECONDS = 253_402_300_800
_RECORD = "urn:x-page:"
_ENTRY = ("url_key string, captured_at string, page_id long, record_type string, payload_bytes long, "
          "payload_digest string, refers_to long, archive string, place long")


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _digests(html: str) -> Column:
    @F.arrow_udf("string")
    def column(pages: pa.Array) -> pa.Array:
        return pa.array([digest((p.as_py() or "").encode("utf-8", "surrogatepass")) for p in pages], pa.string())

    return column(html)


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top-level domain down, then port, path and query."""
    try:
        parts = urlsplit(url)
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return url.lower()
    tail = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + tail.lower()


def _records(pages: DataFrame) -> Column:
    """WARC record of each row, without the blank lines that end it."""
    html = F.coalesce("html", F.lit(""))
    fresh = F.col("refers_to").isNull()

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.octet_length(html).cast("string")), F.lit("\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(fresh, "response").otherwise("revisit")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{_RECORD}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.date_format(F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(fresh, "").otherwise(F.concat(line("WARC-Profile", F.lit(_PROFILE)), line(
            "WARC-Refers-To", F.concat(F.lit(f"<{_RECORD}"), F.col("refers_to").cast("string"), F.lit(">"))))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(fresh, F.octet_length(html)).otherwise(0)).cast("string")),
        F.lit("\r\n"), http, F.when(fresh, html).otherwise(""))


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``, ``captured_at``).

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the one with the smallest
    page_id is a response, the others revisit it. Rows that repeat that page_id, and rows without
    one, are responses as well. A null page has an empty payload, a null URL an empty target.
    """
    pages = pages.select("page_id", "url", "html", "captured_at", _digests("html").alias("payload_digest"))
    large = F.octet_length(F.coalesce("html", F.lit(""))) >= min_revisit_bytes
    seen = tables.stage(pages.where(large & F.col("page_id").isNotNull()).select("page_id", "payload_digest"), "payloads")
    first = seen.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    again = tables.lookup(seen, first.where("refers_to < last").drop("last"), "payload_digest").where("page_id > refers_to").distinct()
    records = pages.join(again, ["page_id", "payload_digest"], "left")
    records.select(_records(records).alias("value")).write.option("lineSep", _END).option("compression", "gzip").option(
        "maxRecordsPerFile", ARCHIVE_RECORDS).text(folder)


def read_records(archive: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place, headers and block of each record of an uncompressed archive stream."""
    place = 0
    while version := archive.readline():
        size, headers = len(version), {}
        while (line := archive.readline()) not in (b"\r\n", b""):
            size += len(line)
            name, _, value = line.decode("utf-8").rstrip("\r\n").partition(": ")
            headers[name] = value
        length = int(headers["Content-Length"])
        block = archive.read(length)
        archive.read(len(_END))
        yield place, headers, block
        place += size + 2 + length + len(_END)


def _number(record_id: str) -> int | None:
    digits = record_id.strip("<>").removeprefix(_RECORD)
    return int(digits) if digits else None


def _entry(archive: str, place: int, headers: dict[str, str], block: bytes) -> tuple:
    head, _, payload = block.partition(_END.encode())
    revisit = headers["WARC-Type"] == "revisit"
    length = int(head.rpartition(b"Content-Length: ")[2])
    found = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload), digest(payload)) != (length, found):
        raise ValueError(f"{archive} is damaged at byte {place}")
    return (url_key(headers["WARC-Target-URI"]), headers["WARC-Date"], _number(headers["WARC-Record-ID"]), headers["WARC-Type"],
            length, found, _number(headers["WARC-Refers-To"]) if revisit else None, archive, place)


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = [part.split()[0] for part in _ENTRY.split(", ")]
    columns = zip(*entries) if entries else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is None, entry[2] or 0, entry[7], entry[8]


def capture_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries of all archives in a folder; those of one archive are a sorted run."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for path, content in zip(*batch.columns):
                stream = gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))
                yield _batch(sorted((_entry(path.as_py(), *r) for r in read_records(stream)), key=_order))

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(batches, _ENTRY)


def merge_runs(runs: Iterable[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Inner nodes keep the run that lost there; the winner of all is at the top. After its entry
    is taken, only the matches on the way from its leaf to the top are played again.
    """
    runs = [r for r in runs if r]
    n = len(runs)
    if not n:
        return
    done = (1,)
    places = [0] * n
    keys = [(0, *_order(r[0])) for r in runs]
    losers = [-1] * n

    def play(run: int) -> int:
        node = (run + n) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if keys[losers[node]] < keys[run]:
                run, losers[node] = losers[node], run
            node //= 2
        return run

    winner = -1
    for run in range(n):
        winner = max(winner, play(run))
    while keys[winner] != done:
        run, place = runs[winner], places[winner]
        yield run[place]
        places[winner] = place = place + 1
        keys[winner] = (0, *_order(run[place])) if place < len(run) else done
        winner = play(winner)


def capture_index(runs: DataFrame) -> DataFrame:
    """All entries ordered by URL key, time and page over all partitions, each merged from its runs.

    ``runs`` is read three times and should be staged. Ranges are cut at full sort keys, so a URL
    with any share of the captures spreads over tasks, and there are as many as keep each one near
    ``RANGE_ENTRIES``, so a task's memory does not grow with the archives.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[tuple]] = {}
        for batch in rows:
            for entry in zip(*(c.to_pylist() for c in batch.columns)):
                parts.setdefault(entry[7], []).append(entry)
        for run in parts.values():
            run.sort(key=_order)  # a shuffle may deliver the pieces of a run in another order
        merged, out = merge_runs(parts.values()), []
        for entry in merged:
            out.append(entry)
            if len(out) == 10_000:
                yield _batch(out)
                out = []
        yield _batch(out)

    order = ["url_key", "captured_at", F.col("page_id").asc_nulls_last(), "archive", "place"]
    ranges = max(runs.count() // RANGE_ENTRIES + 1, runs.sparkSession.sparkContext.defaultParallelism)
    return runs.repartitionByRange(ranges, *order).mapInArrow(batches, _ENTRY)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list the captures in order.

    Page ids grow with the crawl and stand in for the seconds of the capture times, which the
    pages lack. They start again after the year 9999, the last that a capture time can have.
    """
    pages = tables.read(spark, folder, "pages", "page_id", "url", "html")
    pages = pages.withColumn("captured_at", F.timestamp_seconds(F.pmod("page_id", F.lit(_TIME_SECONDS))))
    archives = scratch_dir(spark, "archives")
    write_archives(pages, archives)
    index = capture_index(tables.stage(capture_runs(spark, archives), "capture-runs"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
