"""Streaming jobs: a stop and restart from the checkpoints gives the one-run result; bad files stop the job."""

import datetime as dt
import os
import tempfile

import pytest

from strata.operators import clean
from strata.operators.compare import same_bag
from strata.sources.tables import RAW_SALES_DDL, SHOPS_DDL
from strata.streaming import ingest

T = dt.datetime(2024, 5, 1, 10, 0, 0)
H = dt.timedelta(hours=1)
# Made-up landed sales arriving in three files; e-mails are invented.
FILES = [
    [(1, 1, 10, 2, 5.0, 0.1, T, "A@x.org", T + 0.1 * H), (2, 1, 11, 1, 3.0, None, T, "b@x.org", T + 0.2 * H),
     (None, 2, 12, 1, 1.0, 0.0, T, "n@x.org", T + 0.3 * H)],
    [(1, 1, 10, 5, 5.0, 0.1, T, "A@x.org", T + 5 * H), (3, 2, 13, 0, 2.0, 0.0, T + H, "c@x.org", T + 6 * H),
     (4, 2, 14, 1, 2.5, 0.0, T + 2 * H, "d@x.org", T + 80 * H), (None, 1, 15, 1, 1.0, 0.0, T, "m@x.org", T + 7 * H)],
    [(5, 1, 16, 3, 1.25, 0.2, T + 3 * H, "e@x.org", T + 90 * H), (2, 1, 11, 9, 3.0, None, T, "b@x.org", T + 91 * H),
     (6, 9, 17, 1, 1.0, 0.0, T + 3 * H, "f@x.org", T + 92 * H)],
]
SHOPS = [(1, "One", "Town", "North"), (2, "Two", "Town", "South")]


def _land(spark, landing, files):
    for rows in files:
        spark.createDataFrame(rows, RAW_SALES_DDL).coalesce(1).write.mode("append").parquet(landing)


def _run(spark, root):
    ck = f"{root}/_ck"
    stores = spark.createDataFrame(SHOPS, SHOPS_DDL)
    ingest.run_available(ingest.bronze_stream(spark, f"{root}/landing", f"{root}/bronze", f"{ck}/b", 1))
    ingest.run_available(ingest.silver_stream(spark, f"{root}/bronze", stores, f"{root}/silver", f"{ck}/s", 1))
    ingest.run_available(ingest.hourly_stream(spark, f"{root}/silver", f"{root}/hourly", f"{root}/late", f"{ck}/h", 1))
    ingest.run_available(ingest.daily_stream(spark, f"{root}/silver", f"{root}/daily", f"{ck}/d", 1))


def _results(spark, root):
    return (spark.read.parquet(f"{root}/bronze").drop("batch_id"), ingest.silver_rows(spark, f"{root}/silver"),
            ingest.hourly_mart(spark, f"{root}/hourly"), ingest.daily_mart(spark, f"{root}/daily"),
            spark.read.parquet(f"{root}/late").drop("batch_id"))


def test_restart_gives_one_run_result(spark):
    one = tempfile.mkdtemp(prefix="strata-stream-one-")
    _land(spark, f"{one}/landing", FILES)
    _run(spark, one)
    two = tempfile.mkdtemp(prefix="strata-stream-two-")
    _land(spark, f"{two}/landing", FILES[:1])
    _run(spark, two)
    _land(spark, f"{two}/landing", FILES[1:])
    _run(spark, two)
    _run(spark, two)
    for a, b in zip(_results(spark, one), _results(spark, two)):
        assert same_bag(a.select(*sorted(a.columns)), b.select(*sorted(b.columns)))
    bronze, silver, hourly, daily, late = _results(spark, two)
    assert bronze.count() == 10
    kept = {r.sale_id: r for r in silver.collect()}
    assert set(kept) == {1, 2, None, 4, 5}
    assert kept[1].quantity == 2 and kept[2].quantity == 1 and kept[None].item_id == 12
    assert kept[1].customer_email == "a@x.org"
    assert sorted(r.sale_id for r in late.collect()) == [4, 5]
    assert sum(r.orders for r in hourly.collect()) == 3
    d = daily.first()
    assert d.orders == 5 and d.revenue == 9.0 + 1.0 + 2.5 + 3.0 and d.avg_discount == 0.075


def test_file_breaking_the_schema_stops_the_job(spark):
    root = tempfile.mkdtemp(prefix="strata-stream-bad-")
    _land(spark, f"{root}/landing", FILES[:1])
    bad = [(9, 1, None, 1, 1.0, 0.0, T, "z@x.org", T)]
    spark.createDataFrame(bad, RAW_SALES_DDL).write.mode("append").parquet(f"{root}/landing")
    with pytest.raises(Exception):
        ingest.run_available(ingest.bronze_stream(spark, f"{root}/landing", f"{root}/bronze", f"{root}/_ck", 10))
    try:
        landed = spark.read.parquet(f"{root}/bronze").count()
    except Exception:
        landed = 0
    assert landed == 0


def test_a_replayed_silver_batch_counts_once(spark):
    root = tempfile.mkdtemp(prefix="strata-stream-crash-")
    _land(spark, f"{root}/landing", FILES)
    _run(spark, root)
    before = [sorted(map(str, df.collect())) for df in _results(spark, root)]
    commits = f"{root}/_ck/s/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    # The job died after it wrote the batch and before it noted that it had.
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    _run(spark, root)
    assert [sorted(map(str, df.collect())) for df in _results(spark, root)] == before


def test_a_row_that_landed_earlier_wins_when_it_arrives_late(spark):
    # Made-up sales: the first file holds later versions of what the second one brings.
    files = [[(1, 1, 10, 7, 5.0, 0.1, T, "a@x.org", T + 5 * H), (2, 1, 11, 1, 3.0, None, T, "b@x.org", T + 6 * H),
              (None, 1, 11, 1, 9.0, 0.2, T, "n@x.org", T + 6 * H)],
             [(1, 1, 10, 2, 5.0, 0.0, T + 30 * H, "a@x.org", T + H), (2, 1, 11, 0, 3.0, None, T, "b@x.org", T + H),
              (None, 2, 11, 1, 4.0, 0.2, T, "n@x.org", T + H)]]
    late, whole = (tempfile.mkdtemp(prefix="strata-stream-order-") for _ in range(2))
    for part in files:
        _land(spark, f"{late}/landing", [part])
        _run(spark, late)
    _land(spark, f"{whole}/landing", [files[0] + files[1]])
    _run(spark, whole)
    for a, b in list(zip(_results(spark, late), _results(spark, whole)))[:4]:
        assert same_bag(a.select(*sorted(a.columns)), b.select(*sorted(b.columns)))
    assert {r.sale_id: r.quantity for r in ingest.silver_rows(spark, f"{late}/silver").collect()} == {1: 2, None: 1}


def test_file_with_other_columns_stops_the_job(spark):
    root = tempfile.mkdtemp(prefix="strata-stream-columns-")
    other = spark.createDataFrame(FILES[0], RAW_SALES_DDL).withColumnRenamed("unit_price", "price")
    other.write.parquet(f"{root}/landing")
    with pytest.raises(Exception, match="breaks the declared schema"):
        ingest.run_available(ingest.bronze_stream(spark, f"{root}/landing", f"{root}/bronze", f"{root}/_ck"))
    assert not os.path.exists(f"{root}/bronze")


def test_stream_silver_columns(spark):
    assert ingest.STREAM_SILVER_COLUMNS[:-1] == clean.SILVER_COLUMNS
