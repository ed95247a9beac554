"""Write web pages to WARC archives and index them by address and time.

Archives are plain text files to Spark, one record per row, so they are written
and committed like any other dataset, to any store Spark can write. Reading them
back gives one index run per archive, sorted by address and capture time. The runs
are then merged into one index in global order: each task takes one range of
addresses and merges what all runs hold of it with a tree of losers.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import Workspace, batches_of, read_documents

BREAK = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_DDL = (
    "url_key string, captured_at string, page_id long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, offset long, length long"
)
ORDER = ["url_key", "captured_at", "page_id"]
#: Pages from these sizes on are written apart from shorter ones, so that the records of an archive are of similar size.
LONG_PAGES = (1 << 18, 1 << 24)
#: No archive of several records exceeds the size asked for by more than this factor.
MOST_TIMES_SIZE = 32


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text as upper-case base32, from five bytes (eight digits) at a time."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured_at: str, revisit_from: int = 0, archive_bytes: int = 32 << 20) -> None:
    """Write a record for each of ``pages`` (page_id, url, html) to new archives of about ``archive_bytes`` in ``path``.

    Of pages with the same payload of at least ``revisit_from`` bytes, the one with
    the smallest id is a response and the others are revisits that refer to it. A
    null payload is empty, and a very long one is written whole. Without any id among them, all are responses. Line breaks
    in an address are removed; a null address is empty.
    """
    work = Workspace(pages.sparkSession, "warc")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]+", "").alias("url"), html.alias("html"))
    pages = pages.select("*", base32_sha1(F.col("html")).alias("digest"), F.octet_length("html").cast("long").alias("bytes"))
    marks = work.keep(pages.select("page_id", "digest", "bytes"), "digests")
    firsts = marks.where(F.col("bytes") >= revisit_from).groupBy(F.col("digest").alias("_digest")).agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
    # Written first, so that the join can split a payload that very many pages share.
    firsts = work.keep(firsts.where("pages > 1 and refers_to is not null"), "firsts")
    later = F.col("page_id").isNull() | (F.col("page_id") > F.col("refers_to"))
    revisits = marks.join(firsts, F.col("digest") == F.col("_digest")).where(later)
    revisits = work.keep(revisits.select(F.col("page_id").alias("_page_id"), "_digest", "refers_to").distinct(), "revisits")

    records = pages.join(revisits, F.col("page_id").eqNullSafe(F.col("_page_id")) & (F.col("digest") == F.col("_digest")), "left")
    again = F.col("refers_to").isNotNull()
    http = F.format_string(BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: %d", "", ""]), "bytes")
    name = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    head = F.concat_ws(
        BREAK, F.lit("WARC/1.1"), F.when(again, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), name, F.lit(">")), F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(again, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}{BREAK}WARC-Refers-To: <urn:page:"), "refers_to", F.lit(">"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(again, 0).otherwise(F.col("bytes"))), F.lit(""), F.lit(""),
    )
    # Two line breaks end a record, so they serve as the separator of the rows.
    record = F.concat(head, http, F.when(again, "").otherwise(F.col("html")))
    long = sum((F.when(F.col("bytes") >= size, 1).otherwise(0) for size in LONG_PAGES), F.lit(0))
    sizes = marks.groupBy(long.alias("long")).agg(F.avg("bytes") + 600, F.max("bytes") + 600).collect() or [(0, 600, 600)]
    for n, (kind, mean, most) in enumerate(sizes):
        per_archive = max(1, int(min(archive_bytes / mean, MOST_TIMES_SIZE * archive_bytes / most)))
        archives = records.where(long == kind).select(record.alias("value")).write.mode("append" if n else "error")
        archives.option("lineSep", BREAK * 2).option("maxRecordsPerFile", per_archive).text(path)


def url_key(url: str) -> str:
    """The address in sort order: host parts from the last to the first, then path and query, without scheme and www."""
    try:
        parts = urlsplit(url if "://" in url else f"//{url}")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def read_records(archive: bytes) -> Iterator[tuple]:
    """What the index says of each record of an archive; the payload of a response is checked against its digest."""
    at = 0
    while at < len(archive):
        block = archive.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in archive[at:block - 4].decode("utf-8", "replace").split(BREAK)[1:])
        end = block + int(head["Content-Length"])
        payload = archive.index(b"\r\n\r\n", block) + 4
        digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
        size = int(re.search(rb"Content-Length: (\d+)", archive[block:payload])[1])
        if kind == "response" and (base64.b32encode(hashlib.sha1(archive[payload:end]).digest()).decode() != digest or end - payload != size):
            raise ValueError(f"the payload of {head['WARC-Record-ID']} doesn't match its digest")
        page, first = (int(x) if (x := head.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None for name in ("WARC-Record-ID", "WARC-Refers-To"))
        yield url_key(head["WARC-Target-URI"]), head["WARC-Date"], page, kind, first, size, digest, at, end - at
        at = end + 4


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers: after each step only the path of the last winner is played again."""
    ends, after = (1,), [iter(run) for run in runs]
    heads = [(0, *next(run)) for run in after] + [()]
    losers = [len(runs)] * max(1, len(runs))

    def play(player: int) -> None:
        match = (player + len(runs)) // 2
        while match:
            if heads[losers[match]] < heads[player]:
                player, losers[match] = losers[match], player
            match //= 2
        losers[0] = player

    for player in reversed(range(len(runs))):
        play(player)
    while runs and heads[losers[0]] != ends:
        winner = losers[0]
        yield heads[winner][1:]
        following = next(after[winner], None)
        heads[winner] = ends if following is None else (0, *following)
        play(winner)


def sort_key(row: dict) -> tuple:
    return row["url_key"], row["captured_at"], float("-inf") if row["page_id"] is None else row["page_id"]


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``, in order of address, capture time and page."""
    columns = [c.split()[0] for c in INDEX_DDL.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, archives in batches_of(["path", "content"], batches):
            for name, archive in zip(names, archives):
                rows = [dict(zip(columns, (*r[:7], name.as_py(), *r[7:]))) for r in read_records(archive.as_py())]
                yield pa.RecordBatch.from_pylist(sorted(rows, key=sort_key), schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema)
        runs: list[list[tuple]] = []
        last = None
        for at, row in enumerate(rows.select([*ORDER, "archive"]).to_pylist()):
            key = sort_key(row)
            if last is None or row["archive"] != last[1] or key < last[0]:
                runs.append([])
            runs[-1].append((*key, at))
            last = key, row["archive"]
        yield from rows.take(pa.array([key[-1] for key in merge_runs(runs)], pa.int64())).to_batches()

    kinds = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in INDEX_DDL.split(", "))])
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = Workspace(spark, "warc").keep(archives.mapInArrow(run, INDEX_DDL), "runs")
    return runs.repartitionByRange(*ORDER).mapInArrow(merge, INDEX_DDL)


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, read the archives back, and return the index."""
    path = f"{Workspace(spark, 'archives').root}/archives"
    write_archives(read_documents(spark, base, "pages"), path, captured_at="2024-01-01T00:00:00Z")
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index_archives(spark, path).select(*first, *[c for c in ("url_key", "captured_at", "archive", "offset", "length")])
