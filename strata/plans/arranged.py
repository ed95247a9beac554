"""Landed sales stored so that frequent questions skip most of the data.

``cluster_sales`` serves reports on one store and reports on one day alike;
``store_for_lookup`` serves requests for all sales of one customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import normalize_email
from strata.functions.time import utc_date
from strata.session import scratch_root
from strata.sources.tables import read_table

#: Steps into which each side of the curve is cut, as a power of two.
CURVE_BITS = 6
#: Different e-mails that a row group of a lookup dataset may hold; more make its filter less sharp, never wrong.
EMAILS_PER_GROUP = 1_000_000


def curve_place(steps: list[Column]) -> Column:
    """The place on a Z-order curve of a point given by its step on each side: their bits taken in turn."""
    place = F.lit(0).cast("long")
    for bit in range(CURVE_BITS):
        for side, step in enumerate(steps):
            place += F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)).cast("long"), bit * len(steps) + side)
    return place


def along_curve(sales: DataFrame, files: int | None = None) -> DataFrame:
    """``sales`` dealt into ``files`` ranges of a Z-order curve over store and UTC day of sale, each in order; see ``cluster_sales``."""
    sides = [F.col("store_id"), F.unix_date(utc_date("sale_ts"))]
    cuts = [i / (1 << CURVE_BITS) for i in range(1, 1 << CURVE_BITS)]
    found = sales.agg(*[F.percentile_approx(side, cuts) for side in sides]).first()

    # The place is a column of its own: a sort works out its keys again at every comparison of two rows.
    placed = sales.withColumns({"_store": sides[0], "_day": sides[1], "_store_step": F.lit(0), "_day_step": F.lit(0)})
    ends = {side: F.array(*map(F.lit, sorted(set(of or [0])))) for side, of in zip(("_store", "_day"), found)}
    # A row's step is the number of different cuts below its value, found by halving.
    for half in (1 << bit for bit in reversed(range(CURVE_BITS))):
        placed = placed.withColumns({f"{side}_step": F.col(f"{side}_step") + F.when(F.get(of, F.col(f"{side}_step") + (half - 1)) < F.col(side), half).otherwise(0)
                                     for side, of in ends.items()})
    placed = placed.withColumn("_place", curve_place([F.col("_store_step"), F.col("_day_step")])).select(*sales.columns, "_place")
    order = ["_place", "sale_ts", "sale_id"]
    return placed.repartitionByRange(*([files] if files else []), *order).sortWithinPartitions(*order).drop("_place")


def cluster_sales(sales: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``sales`` to ``path`` so that rows close in both store and UTC day of sale lie together.

    Store and day are each cut into steps of about equally many rows, and rows go along a
    Z-order curve over both. Rows at one place of the curve are further ordered by time, so
    a store with a large part of all sales is spread over many files. Rows
    without a store lie with the lowest one. ``files`` defaults to the session's
    shuffle partitions; choose it for files of about 128 MB.
    """
    along_curve(sales, files).write.option("compression", "zstd").parquet(path)


def share_read(dataset: DataFrame, column: Column, value: object) -> float:
    """The share of rows in files whose least and greatest ``column`` don't rule out ``value``: what a filter on it has to read."""
    files = dataset.groupBy(F.col("_metadata.file_path")).agg(F.min(column).alias("low"), F.max(column).alias("high"), F.count("*").alias("rows"))
    read = F.sum(F.when(F.lit(value).between(F.col("low"), F.col("high")), F.col("rows")).otherwise(0))
    return files.agg(read / F.sum("rows")).first()[0]


def store_for_lookup(sales: DataFrame, path: str) -> None:
    """Write ``sales`` to ``path`` as they lie, with the normalized e-mail and a Bloom filter over it in every row group."""
    keyed = sales.withColumn("customer_key", normalize_email("customer_email"))
    options = {"compression": "zstd", "parquet.bloom.filter.enabled#customer_key": "true", "parquet.bloom.filter.expected.ndv#customer_key": str(EMAILS_PER_GROUP)}
    keyed.write.options(**options).parquet(path)


def sales_of(dataset: DataFrame, email: str | None) -> DataFrame:
    """All sales of one customer from a dataset of ``store_for_lookup``; case and outer spaces of ``email`` don't matter."""
    key = dataset.sparkSession.range(1).select(normalize_email(F.lit(email).cast("string"))).first()[0]
    return dataset.filter(F.col("customer_key") == F.lit(key).cast("string")).drop("customer_key")


def clustered_sales_job(spark: SparkSession, base: str) -> DataFrame:
    """All landed sales, written along the curve over store and day and read back."""
    path = f"{scratch_root(spark, 'clustered_sales')}/sales"
    cluster_sales(read_table(spark, base, "raw_sales"), path)
    return spark.read.parquet(path)


def customer_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    """The sales of the rarest customer among those whose e-mail was landed in several spellings."""
    path = f"{scratch_root(spark, 'customer_lookup')}/sales"
    store_for_lookup(read_table(spark, base, "raw_sales"), path)
    stored = spark.read.parquet(path)
    spellings = stored.filter("customer_key is not null").groupBy("customer_key", "customer_email").agg(F.count("*").alias("rows"))
    several = spellings.groupBy("customer_key").agg(F.count("*").alias("spellings"), F.sum("rows").alias("rows")).filter("spellings > 1")
    rarest = several.orderBy("rows", "customer_key").first()
    return sales_of(stored, rarest["customer_key"] if rarest else None)


# DuckDB SQL stating each result over the raw tables; used to test the jobs.
CLUSTERED_SALES_SQL = "SELECT * FROM raw_sales"

CUSTOMER_LOOKUP_SQL = """
WITH k AS (SELECT lower(trim(customer_email)) AS k, count(*) AS n FROM raw_sales WHERE customer_email IS NOT NULL
           GROUP BY 1 HAVING count(DISTINCT customer_email) > 1)
SELECT * FROM raw_sales WHERE lower(trim(customer_email)) = (SELECT k FROM k ORDER BY n, k LIMIT 1)
"""
