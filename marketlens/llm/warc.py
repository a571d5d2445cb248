"""Web archives (WARC 1.1) and their merged capture index.

Pages are written as archive files in which equal payloads are stored once. Each file read
back gives a run of captures sorted by URL key and time. The runs are dealt out by ranges of
that order, and in every range a loser tree merges them, so the partitions of the result
follow each other in global order.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import filled

BREAK = "\r\n"
CAPTURE = pa.schema([
    ("page_id", pa.int64()), ("url_key", pa.string()), ("captured_at", pa.timestamp("us", "UTC")), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("file", pa.string()),
    ("offset", pa.int64()), ("record_bytes", pa.int64())])
SCHEMA = ("page_id long, url_key string, captured_at timestamp, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, file string, offset long, record_bytes long")
ORDER = ("url_key", "captured_at", "page_id")


def mark_revisits(pages: DataFrame, least: int, runs: int) -> DataFrame:
    """(page_id, refers_to) of pages whose payload, of at least ``least`` bytes, a page of larger id has too.

    Copies of one payload are first reduced within ``runs`` parts, so many copies meet in no task.
    """
    rows = (pages.where(F.octet_length("payload") >= least)
            .select("page_id", F.sha2("payload", 256).alias("key"), F.pmod(F.hash("page_id"), F.lit(runs)).alias("run")))
    part = rows.groupBy("key", "run").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    whole = part.groupBy("key").agg(F.max("last").alias("refers_to"), F.sum("n").alias("n")).where("n > 1").drop("n")
    known = part.select("key", "run").join(whole, "key")
    return rows.join(known, ["key", "run"]).where("page_id < refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, folder: str, url: str = "url", payload: str = "html", captured_at: Column | None = None,
                   least_revisit: int = 1000, records_per_file: int = 5000, file_bytes: int = 1 << 28, runs: int = 256) -> None:
    """Write one record per page below ``folder``, which must not exist yet.

    Of equal payloads of at least ``least_revisit`` bytes, the page of largest page_id is a response
    and the others are revisits of it. Null payloads are empty, null URLs are left out, and line breaks
    in URLs are written in percent form. ``captured_at`` defaults to page_id seconds after 1970, which
    keeps the order of capture where no time is stored.

    A file holds at most ``records_per_file`` records and about ``file_bytes`` bytes, more only if a
    single record does: large pages are written apart, with fewer to a file.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col(url).alias("url"), filled(payload).alias("payload"),
                        (F.timestamp_seconds("page_id") if captured_at is None else captured_at).alias("at"))
    # Bytes of the record but for its fixed fields; line breaks in URLs take three bytes.
    rows = rows.withColumn("size", F.octet_length("payload").cast("long") + 3 * F.coalesce(F.octet_length("url"), F.lit(0)))
    largest = rows.agg(F.max("size")).first()[0] or 0
    # Written first, so that its size is known when Spark chooses how to join the pages to it.
    mark_revisits(rows, least_revisit, runs).write.parquet(f"{folder}/revisits")
    rows = rows.join(pages.sparkSession.read.parquet(f"{folder}/revisits").distinct(), "page_id", "left")
    again = F.col("refers_to").isNotNull()
    page = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))  # noqa
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(BREAK * 2))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    fields = [
        ("WARC-Type", F.when(again, "revisit").otherwise("response")), ("WARC-Record-ID", page(F.col("page_id"))),
        ("WARC-Date", F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")),
        ("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))),
        ("WARC-Refers-To", page(F.col("refers_to"))),
        ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http;msgtype=response")), ("Content-Length", F.octet_length("block").cast("string"))]
    # Null fields are left out by concat_ws.
    head = F.concat_ws(BREAK, F.lit("WARC/1.1"), *(F.concat(F.lit(f"{k}: "), v) for k, v in fields), F.lit(BREAK))
    records = rows.withColumn("block", block).select("size", F.concat(head, "block").alias("value"))
    low, per_file = 0, records_per_file
    while low <= largest:
        high = file_bytes // per_file if per_file > 1 else largest + 1
        (records.where(F.col("size").between(low, high - 1)).select("value").write.mode("append")
         .option("lineSep", BREAK * 2).option("maxRecordsPerFile", per_file).text(f"{folder}/records"))
        low, per_file = max(low, high), max(1, per_file // 32)


def url_key(url: str | None) -> str:
    """A URL's key for sorting: the host from its end, then path and query, without scheme, ``www.`` and fragment."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return (url or "").lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def parse_archive(content: bytes, name: str) -> Iterator[dict]:
    """The captures of an archive file, in its own order. Payload digests are checked."""
    at, number = 0, re.compile(rb"\d+")
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        lines = content[at:body - 4].decode().split(BREAK)
        if lines[0] != "WARC/1.1":
            raise ValueError(f"{name}: no record at byte {at}")
        field = dict(line.split(": ", 1) for line in lines[1:])
        end = body + int(field["Content-Length"])
        payload = content.index(b"\r\n\r\n", body) + 4
        size = int(number.search(content, content.index(b"Content-Length: ", body, payload))[0])
        digest = field["WARC-Payload-Digest"].removeprefix("sha1:")
        if field["WARC-Type"] == "response" and hashlib.sha1(memoryview(content)[payload:end]).hexdigest() != digest:
            raise ValueError(f"{name}: the record at byte {at} is damaged")
        page = lambda k: int(field[k][10:-1]) if k in field else None  # noqa
        yield {"page_id": page("WARC-Record-ID"), "url_key": url_key(field.get("WARC-Target-URI")),
               "captured_at": datetime.fromisoformat(field["WARC-Date"]) if "WARC-Date" in field else None,
               "record_type": field["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload_bytes": size,
               "payload_digest": digest, "file": name, "offset": at, "record_bytes": end - at}
        at = end + 4


def _order(capture: dict) -> tuple:
    first = datetime.min.replace(tzinfo=timezone.utc)
    return capture["url_key"], capture["captured_at"] or first, -1 if capture["page_id"] is None else capture["page_id"]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of all archive files below ``folder``; those of a file come sorted by URL key, time and page."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                name = path.as_py().rpartition("/")[2]
                yield pa.RecordBatch.from_pylist(sorted(parse_archive(content.as_py(), name), key=_order), CAPTURE)

    files = spark.read.format("binaryFile").load(f"{folder}/records").where("length > 0")
    return files.select("path", "content").mapInArrow(read, SCHEMA)


def merge_runs(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: each inner node keeps the run that lost there, so a step costs one path."""
    k = len(runs)
    heads = [iter(run) for run in runs]
    current = [next(head, None) for head in heads]
    keys = [(c is None, _order(c) if c else ()) for c in current]
    losers = [-1] * k

    def play(run: int) -> int:
        node = (run + k) // 2
        while node:
            rival = losers[node]
            if rival < 0:
                losers[node] = run
                return -1
            if keys[rival] < keys[run]:
                losers[node], run = run, rival
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, play(run))
    while k and current[winner] is not None:
        yield current[winner]
        current[winner] = capture = next(heads[winner], None)
        keys[winner] = (capture is None, _order(capture) if capture else ())
        winner = play(winner)


def merge_index(captures: DataFrame, ranges: int | None = None) -> DataFrame:
    """All captures in global order of URL key, time and page, with their place in it: part, then row.

    Ranges are cut along the whole order, so the history of one busy URL may span several.
    """
    ranges = ranges or int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = CAPTURE.append(pa.field("row", pa.int64()))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[dict]] = {}
        for batch in batches:
            for capture in batch.to_pylist():
                runs.setdefault(capture["file"], []).append(capture)
        block = []
        for row, capture in enumerate(merge_runs([sorted(run, key=_order) for run in runs.values()])):
            block.append(capture | {"row": row})
            if len(block) == 10_000:
                yield pa.RecordBatch.from_pylist(block, schema)
                block = []
        yield pa.RecordBatch.from_pylist(block, schema)

    return (captures.repartitionByRange(ranges, *ORDER).mapInArrow(merge, f"{SCHEMA}, row long")
            .withColumn("part", F.spark_partition_id()))


def archive_pages(pages: DataFrame, least_revisit: int = 1000) -> DataFrame:
    """Write ``pages`` as archives in the shared checkpoint folder and return their merged index, one row per page.

    The archives stay there, as the result reads them. No pages give an empty index.
    """
    spark = pages.sparkSession
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(pages, folder, least_revisit=least_revisit)
    return merge_index(read_archives(spark, folder))
