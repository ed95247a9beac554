"""Archives read back whole, and their index is in global order."""

import base64
import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from strata.llm import warc

DDL = "page_id long, url string, html string, digest string"
URL = "https://www.Example.org/a?b=1"
# Made-up pages, some of which hold what looks like the end or the head of a record.
PAGES = [
    (5, URL, "<p>one</p>", "x"), (3, URL, "<p>one</p>", "x"), (9, "http://b.example.org", "<p>one</p>", "x"), (4, None, None, "x"), (2, "", "", "x"),
    (6, "http://a b\r\nWARC-Type: x", "line\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", "x"), (7, "http://[bad", "é🙂" * 40_000, "x"), (None, URL, "<p>one</p>", "x"),
    (None, URL, "never seen elsewhere", "x"),
] + [(100 + i, f"http://s{i % 7}.example.com/{i}", f"page {i % 50}", "x") for i in range(200)]


@pytest.mark.parametrize("archive_bytes", [2_000, 32 << 20])
def test_pages_come_back(spark, tmp_path, archive_bytes):
    path = f"{tmp_path}/archives"
    warc.write_archives(spark.createDataFrame(PAGES, DDL).repartition(3), path, "2024-05-06T07:08:09Z", archive_bytes=archive_bytes)
    got = warc.index_archives(spark, path).collect()
    first = {}
    for page, _, html, _ in PAGES:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    expected = []
    for page, _, html, _ in PAGES:
        payload, response = (html or "").encode(), first.get(html or "")
        again = response is not None and response != page
        expected.append((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if again else "response", response if again else None))
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got]
    assert sorted(found, key=str) == sorted(expected, key=str)
    keys = [(r.url_key, r.captured_at, -1 if r.page_id is None else r.page_id) for r in got]
    assert keys == sorted(keys)
    row = next(r for r in got if r.page_id == 3)
    with open(row.archive.removeprefix("file:"), "rb") as archive:
        archive.seek(row.offset)
        assert archive.read(row.length).endswith(b"\r\n\r\n<p>one</p>")


def test_small_payloads_can_be_kept_from_revisits(spark, tmp_path):
    warc.write_archives(spark.createDataFrame(PAGES[:5], DDL), f"{tmp_path}/a", "2024-05-06T07:08:09Z", revisit_from=5)
    got = warc.index_archives(spark, f"{tmp_path}/a")
    assert {r.page_id for r in got.where(F.col("record_type") == "revisit").collect()} == {5, 9}


def test_long_pages_do_not_swell_archives(spark, tmp_path):
    pages = spark.range(1500).selectExpr("id as page_id", "'' as url", "if(id % 100 = 0, repeat(id, 300000), cast(id as string)) as html")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/a", "2024-05-06T07:08:09Z", archive_bytes=20_000)
    archives = warc.index_archives(spark, f"{tmp_path}/a").groupBy("archive").agg(F.count("*").alias("records"), F.sum("length").alias("size")).collect()
    assert sum(a.records for a in archives) == 1500 and len(archives) < 100
    assert all(a.records == 1 or a.size <= warc.MOST_TIMES_SIZE * 20_000 for a in archives)


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], DDL), f"{tmp_path}/a", "2024-05-06T07:08:09Z")
    assert warc.index_archives(spark, f"{tmp_path}/a").collect() == []


def test_merge_of_runs():
    rng = random.Random(8)
    for count in (0, 1, 2, 3, 7, 16):
        runs = [sorted((rng.randint(0, 9), rng.random()) for _ in range(rng.randint(1, 30))) for _ in range(count)]
        assert list(warc.merge_runs(runs)) == list(heapq.merge(*runs))


def test_addresses_sort_by_host():
    assert warc.url_key(URL) == "org,example)/a?b=1"
    assert warc.url_key("") == ")/"
