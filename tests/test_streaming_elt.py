"""The whole streaming ELT: the same lakehouse however files arrive, and wherever it is stopped."""

import os
import threading
import time

import pytest

from strata.sources.tables import RAW_SALES_DDL, SHOPS_DDL
from strata.streaming import elt, ingest
from tests.test_streaming import FILES, SHOPS, H, T, _land

# Made-up sales of known and new customers, and a correction that landed before the version already seen.
MORE = [[(7, 1, 10, 1, 2.0, 0.0, T, " a@X.org", T + 3 * H), (5, 1, 16, 1, 1.25, None, T + 3 * H, "g@x.org", T + 4 * H)]]


def _state(spark, root) -> list[list[str]]:
    layers = [spark.read.parquet(f"{root}/bronze/sales").drop("batch_id"), ingest.silver_rows(spark, f"{root}/silver/sales"),
              spark.read.parquet(f"{root}/gold/sales_by_store"), spark.read.parquet(f"{root}/gold/daily_revenue")]
    return [sorted(map(str, layer.collect())) for layer in layers]


def test_files_in_any_order_and_stops_before_a_commit(spark, tmp_path):
    stores = spark.createDataFrame(SHOPS, SHOPS_DDL)
    _land(spark, f"{tmp_path}/one/landing", FILES + MORE)
    elt.run_elt(spark, f"{tmp_path}/one/landing", stores, f"{tmp_path}/one")
    expected = _state(spark, f"{tmp_path}/one")

    root = f"{tmp_path}/two"
    _land(spark, f"{root}/landing", MORE + FILES[1:2])
    elt.run_elt(spark, f"{root}/landing", stores, root)
    _land(spark, f"{root}/landing", FILES[:1] + FILES[2:])
    elt.run_elt(spark, f"{root}/landing", stores, root)
    assert _state(spark, root) == expected
    for stream in ("bronze", "silver", "store", "daily"):
        # The job died after this stream wrote its last batch and before it noted that it had.
        commits = f"{root}/_checkpoints/{stream}/commits"
        last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
        for name in (last, f".{last}.crc"):
            if os.path.exists(f"{commits}/{name}"):
                os.remove(f"{commits}/{name}")
        elt.run_elt(spark, f"{root}/landing", stores, root)
        assert _state(spark, root) == expected, stream

    mart = {r.store_name: r for r in spark.read.parquet(f"{root}/gold/sales_by_store").collect()}
    # Sale 5 went to another customer, and one customer bought in two batches.
    assert (mart["One"].sales_count, mart["One"].unique_customers) == (4, 3)
    assert sum(r.orders for r in spark.read.parquet(f"{root}/gold/daily_revenue").collect()) == sum(r.sales_count for r in mart.values())


def _customers(spark, root) -> int | None:
    """Customers over all stores, or None while the job is still setting up its folders."""
    if os.path.exists(f"{root}/gold/store_customers/batch_id=-1/_SUCCESS"):
        return sum(r.unique_customers for r in elt.store_mart(spark, f"{root}/gold/store_customers").collect())
    return None


def test_keeps_running_until_it_is_stopped(spark, tmp_path):
    stores, root = spark.createDataFrame(SHOPS, SHOPS_DDL), str(tmp_path)
    _land(spark, f"{root}/landing", FILES[:1])
    job = threading.Thread(target=elt.run_elt, args=(spark, f"{root}/landing", stores, root), kwargs={"trigger": {"processingTime": "1 second"}})
    job.start()
    try:
        for files, customers in (([], 3), (FILES[1:] + MORE, 5)):
            _land(spark, f"{root}/landing", files)
            until = time.time() + 120
            while _customers(spark, root) != customers:
                assert time.time() < until and job.is_alive()
                time.sleep(0.5)
    finally:
        for query in spark.streams.active:
            query.stop()
        job.join(60)
    assert not job.is_alive() and not spark.streams.active


def test_a_file_breaking_the_schema_stops_the_job(spark, tmp_path):
    spark.createDataFrame([(9, 1, None, 1, 1.0, 0.0, T, "z@x.org", T)], RAW_SALES_DDL).write.parquet(f"{tmp_path}/landing")
    for trigger in (None, {"processingTime": "1 second"}):
        with pytest.raises(Exception, match="breaks the declared schema"):
            elt.run_elt(spark, f"{tmp_path}/landing", spark.createDataFrame(SHOPS, SHOPS_DDL), str(tmp_path), trigger=trigger)
    assert spark.read.parquet(f"{tmp_path}/bronze/sales").count() == 0
