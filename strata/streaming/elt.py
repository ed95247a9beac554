"""The whole lakehouse kept current from arriving sale files: Bronze, Silver and both marts in one job.

Below its root the job keeps::

    bronze/sales, silver/sales        as the streams of strata.streaming.ingest write them
    gold/store_customers, gold/daily  what each Silver batch adds to the store and the daily mart
    gold/sales_by_store, gold/daily_revenue   both marts as last published
    _checkpoints                      how far each stream has come

The streams pass data on through these folders. Each can be stopped at any point and
does its last batch again when it is started anew, in place of what the first
attempt left. The store mart counts customers exactly: a Silver batch leaves one row
per store and customer with the sales it adds, or withdraws when a better version of a
sale arrives. A customer counts once while their sales in all batches sum to more than none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.money import unit_mean, unit_sum, units
from strata.operators.marts import SALES_BY_STORE_COLUMNS
from strata.sources.storage import write_dataset
from strata.sources.tables import schema_of
from strata.streaming import ingest

STORE = ["region", "city", "store_name"]
#: What a Silver batch leaves for each mart.
PARTIALS = {
    "store_customers": "region string, city string, store_name string, customer_email string, sales bigint, quantity bigint, cents bigint, priced bigint",
    "daily": "sale_date date, orders bigint, net_cents bigint, discount_mills bigint, net_n bigint, discount_n bigint",
}


def store_stream(spark: SparkSession, silver: str, partials: str, checkpoint: str,
                 files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """What each Silver batch adds to every store and customer (see ``store_mart``)."""

    def write(rows: DataFrame, batch_id: int) -> None:
        def signed(value: F.Column) -> F.Column:
            return F.sum(value * F.col("change"))

        part = rows.groupBy(*STORE, "customer_email").agg(
            F.sum("change").alias("sales"), signed(F.col("quantity").cast("bigint")).alias("quantity"),
            signed(units("net_amount", 2)).alias("cents"), signed(F.col("net_amount").isNotNull().cast("int")).alias("priced"))
        part.write.mode("overwrite").parquet(f"{partials}/batch_id={batch_id}")

    return ingest._each_silver_batch(spark, silver, checkpoint, files_per_batch, trigger, write)


def store_mart(spark: SparkSession, partials: str) -> DataFrame:
    """The current store mart: per store its sales, units, exact revenue, mean order value and distinct customers."""
    sums = [F.sum(c).alias(c) for c in ("sales", "quantity", "cents", "priced")]
    customers = spark.read.parquet(partials).groupBy(*STORE, "customer_email").agg(*sums)
    stores = customers.groupBy(*STORE).agg(
        F.sum("sales").alias("sales_count"), F.sum("quantity").alias("total_quantity"), unit_sum(F.col("cents"), 2).alias("total_revenue"),
        F.sum("cents").alias("cents"), F.sum("priced").alias("priced"), F.count_if(F.col("sales") > 0).alias("unique_customers"))
    priced = F.col("priced") > 0
    return stores.filter("sales_count > 0").select(
        *STORE, "sales_count", "total_quantity", F.when(priced, F.col("total_revenue")).alias("total_revenue"),
        unit_mean("cents", "priced", 2).alias("avg_order_value"), "unique_customers").select(*SALES_BY_STORE_COLUMNS)


def publish_marts(spark: SparkSession, root: str) -> None:
    """Write both marts as they are now to their folders below ``root``, in place of the last ones."""
    write_dataset(store_mart(spark, f"{root}/gold/store_customers"), f"{root}/gold/sales_by_store", "parquet", "zstd", files=1)
    write_dataset(ingest.daily_mart(spark, f"{root}/gold/daily"), f"{root}/gold/daily_revenue", "parquet", "zstd", files=1)


def run_elt(spark: SparkSession, landing: str, stores: DataFrame, root: str,
            files_per_batch: int | None = None, trigger: dict | None = None) -> None:
    """Bring everything below ``root`` up to date with the sale files in ``landing``.

    By default this ends once all files present are processed, and publishes both
    marts. With a ``trigger`` such as ``{"processingTime": "1 minute"}`` it keeps
    running until one of its streams is stopped or fails, then stops the others.
    A file that doesn't fit the declared schema stops the job with an error.
    """
    bronze, silver, checkpoints = f"{root}/bronze/sales", f"{root}/silver/sales", f"{root}/_checkpoints"
    # A stream can only be started on a folder with a schema, so each layer begins with a batch without rows.
    nothing = spark.createDataFrame([], schema_of("raw_sales"))
    nothing.write.mode("append").parquet(f"{bronze}/batch_id=-1")
    ingest.as_changes(ingest.clean_stream(nothing, stores)).write.mode("append").orc(f"{silver}/batch_id=-1")
    for mart in ("store_customers", "daily"):
        spark.createDataFrame([], PARTIALS[mart]).write.mode("append").parquet(f"{root}/gold/{mart}/batch_id=-1")

    more = {"files_per_batch": files_per_batch, "trigger": trigger}
    streams = [
        lambda: ingest.bronze_stream(spark, landing, bronze, f"{checkpoints}/bronze", **more),
        lambda: ingest.silver_stream(spark, bronze, stores, silver, f"{checkpoints}/silver", **more),
        lambda: store_stream(spark, silver, f"{root}/gold/store_customers", f"{checkpoints}/store", **more),
        lambda: ingest.daily_stream(spark, silver, f"{root}/gold/daily", f"{checkpoints}/daily", **more),
    ]
    if trigger is None:
        for start in streams:
            ingest.run_available(start())
        publish_marts(spark, root)
        return
    running: list[StreamingQuery] = []
    try:
        running += [start() for start in streams]
        while all(query.isActive for query in running):
            running[0].awaitTermination(1)
    finally:
        for query in running:
            query.stop()
    for query in running:
        if query.exception() is not None:
            raise query.exception()
