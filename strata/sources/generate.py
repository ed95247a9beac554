"""Reproducible table generators for load tests, and seeded sampling.

Every generated value is a pure function of the row id (see
``strata.functions.random``), so a table is identical for any number of
partitions and can be restated in SQL. Generators start from
``spark.range``, which Spark splits over tasks without a shuffle; the sizes
are parameters, and the jobs below take them from the row counts of the raw
tables so that the work grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.random import cents, lognormal, mills, pick, uniform
from strata.functions.time import tick_text
from strata.sources.storage import input_roots, plain_file_path
from strata.sources.tables import read_table, table_path

# Region (city) and product category labels of the order tables, indexed from 0.
REGIONS = ["Светлоозёрск", "Ковыльск", "Кремнегорск", "Кедровск", "Заречинск", "Полынград", "Port Aldren"]
CATEGORIES = ["Бытовая техника", "Обувь", "Канцтовары", "Сад и огород", "Косметика", "Настольные игры", "Бакалея"]

EPOCH_2024 = 1704067200  # 2024-01-01 00:00:00 UTC in epoch seconds
ROWS_PER_TASK = 4_000_000


def id_range(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Ids 0 to n-1 in column ``id``, split so that no task generates more than ROWS_PER_TASK rows."""
    if partitions is None:
        partitions = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_TASK))
    return spark.range(0, n, 1, partitions)


def dirty_sales(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Dirty sales with defects planted by formula: non-positive quantities, NULL e-mails, 1% exact copies."""
    i = F.col("id")
    base = id_range(spark, n, partitions).select(
        i.alias("sale_id"),
        (i % 12 + 1).cast("int").alias("store_id"),
        (i % 18000 + 1).cast("int").alias("item_id"),
        (i % 20 - 2).cast("int").alias("quantity"),
        cents(150 * uniform(1, i)).alias("unit_price"),
        mills(0.3 * uniform(2, i)).alias("discount_pct"),
        F.timestamp_seconds(F.lit(EPOCH_2024) + i * 15).alias("sale_ts"),
        F.when(uniform(3, i) < 0.05, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("user"), i.cast("string"), F.lit("@example.com"))).alias("customer_email"),
    )
    copies = base.filter(uniform(7, F.col("sale_id")) < 0.01)
    return base.unionByName(copies)


def narrow_store_sales(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """The ten-column store-sales table of the codec benchmark: cyclic keys, uniform amounts."""
    i = F.col("id")
    return id_range(spark, n, partitions).select(
        (i % 18000).cast("bigint").alias("ss_item_sk"),
        (i % 100000).cast("bigint").alias("ss_customer_sk"),
        (i % 12).cast("bigint").alias("ss_store_sk"),
        (i % 100).cast("int").alias("ss_quantity"),
        cents(100 * uniform(1, i)).alias("ss_wholesale_cost"),
        cents(200 * uniform(2, i)).alias("ss_list_price"),
        cents(150 * uniform(3, i)).alias("ss_sales_price"),
        cents(15000 * uniform(4, i)).alias("ss_ext_sales_price"),
        cents(10000 * uniform(5, i)).alias("ss_net_paid"),
        cents(5000 * uniform(6, i)).alias("ss_net_profit"),
    )


def random_orders(spark: SparkSession, n: int, step_seconds: int = 45, partitions: int | None = None) -> DataFrame:
    """Orders with random labels, log-normal(4, 1) prices and a text time every ``step_seconds``."""
    i = F.col("id")
    return id_range(spark, n, partitions).select(
        i.alias("order_id"),
        (1 + F.floor(199 * uniform(1, i))).cast("bigint").alias("store_id"),
        pick(REGIONS, F.floor(7 * uniform(2, i))).alias("region"),
        pick(CATEGORIES, F.floor(7 * uniform(3, i))).alias("category"),
        cents(lognormal(uniform(4, i), uniform(5, i), 4.0, 1.0)).alias("price"),
        (1 + F.floor(9 * uniform(6, i))).cast("int").alias("qty"),
        tick_text(i * step_seconds).alias("order_date"),
        (uniform(7, i) < 0.5).alias("is_promo"),
    )


def _patterned(k: F.Column, regions: list[str], categories: list[str], price_mod: int) -> list[F.Column]:
    return [
        k.cast("bigint").alias("order_id"),
        (k % 200).cast("bigint").alias("store_id"),
        pick(regions, k % len(regions)).alias("region"),
        pick(categories, k % len(categories)).alias("category"),
        (10 * (k % price_mod)).cast("double").alias("price"),
        (k % 10).cast("int").alias("qty"),
        F.lit("2024-01-01").alias("order_date"),
        (k % 2 == 0).alias("is_promo"),
    ]


def sequence_orders(spark: SparkSession, n: int) -> DataFrame:
    """Orders 1 to n whose columns cycle on the order number: 5 regions, 3 categories."""
    s = F.col("id") + 1
    return id_range(spark, n).select(*_patterned(s, REGIONS[:5], CATEGORIES[:3], 1000))


def grid_orders(spark: SparkSession, outer: int, inner: int = 1000) -> DataFrame:
    """Orders from the crossed series a = 1..outer and b = 1..inner, with k = 1000a + b.

    The product is enumerated by one range of outer x inner ids (a and b come
    from the id by division), which is the same set of pairs as a cross join
    of the two series without the join.
    """
    i = F.col("id")
    a = (i / inner).cast("long") + 1
    b = i % inner + 1
    k = a * 1000 + b
    return id_range(spark, outer * inner).select(*_patterned(k, REGIONS, CATEGORIES, 10000))


def bernoulli(df: DataFrame, fraction: float, seed: int, row_key: F.Column) -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by a hash of ``seed`` and ``row_key``."""
    return df.filter(uniform(seed, row_key) < fraction)


def sample_file_rows(spark: SparkSession, path: str, fraction: float, seed: int) -> DataFrame:
    """A seeded Bernoulli sample of a Parquet dataset, the same rows for any partitioning.

    Each row is identified by its file's path below the dataset's root and its
    position in that file, so exact copies are decided separately, as are rows of
    files that share a name in different partition folders. No shuffle is needed.
    """
    df = spark.read.parquet(path)
    cols = df.columns
    below = F.substring(plain_file_path(), F.lit(len(input_roots(df)[0]) + 2), F.lit(2**31 - 1))
    file = F.when(below == "", F.col("_metadata.file_name")).otherwise(below)
    key = F.concat(file, F.lit(":"), F.col("_metadata.row_index").cast("string"))
    return bernoulli(df, fraction, seed, key).select(*cols)


def inject_duplicates(spark: SparkSession, path: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Every row of the Parquet dataset at ``path`` plus a seeded sample of it appended as exact copies."""
    df = spark.read.parquet(path)
    return df.unionByName(sample_file_rows(spark, path, fraction, seed))


def _rows(spark: SparkSession, base: str, name: str) -> int:
    return read_table(spark, base, name).count()


def gen_dirty_sales(spark: SparkSession, base: str) -> DataFrame:
    """Dirty sales as many as raw_sales has rows."""
    return dirty_sales(spark, _rows(spark, base, "raw_sales"))


def gen_store_sales(spark: SparkSession, base: str) -> DataFrame:
    """The narrow benchmark table as many as store_sales has rows."""
    return narrow_store_sales(spark, _rows(spark, base, "store_sales"))


def gen_random_orders(spark: SparkSession, base: str) -> DataFrame:
    """Random orders as many as shop_orders has rows, one every 45 seconds."""
    return random_orders(spark, _rows(spark, base, "shop_orders"), 45)


def gen_sequence_orders(spark: SparkSession, base: str) -> DataFrame:
    """Patterned orders as many as shop_orders has rows."""
    return sequence_orders(spark, _rows(spark, base, "shop_orders"))


def gen_grid_orders(spark: SparkSession, base: str) -> DataFrame:
    """Grid orders: 1000 per outer step, outer = ceil(rows of shop_orders / 1000), at least 1."""
    n = _rows(spark, base, "shop_orders")
    return grid_orders(spark, max(1, -(-n // 1000)), 1000)


def sample_sales(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded 1% Bernoulli sample of landed sales."""
    return sample_file_rows(spark, table_path(base, "raw_sales"), fraction, seed)


def inject_sales_duplicates(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Landed sales with a seeded 1% sample appended as exact copies."""
    return inject_duplicates(spark, table_path(base, "raw_sales"), fraction, seed)


def _u(k: int, expr: str) -> str:
    return f"(CAST(('0x' || substr(md5('{k}:' || CAST({expr} AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0)"


def _r(x: str) -> str:
    return f"(floor(100 * ({x}) + 0.5) / 100)"


# DuckDB SQL restating the generators from the row counts of the raw tables; used to test them.
GEN_DIRTY_SALES_SQL = f"""
WITH ids AS (SELECT range AS id FROM range((SELECT count(*) FROM raw_sales))),
b AS (
  SELECT id AS sale_id, CAST(id % 12 + 1 AS INTEGER) AS store_id, CAST(id % 18000 + 1 AS INTEGER) AS item_id,
         CAST(id % 20 - 2 AS INTEGER) AS quantity, {_r('150 * ' + _u(1, 'id'))} AS unit_price,
         floor(1000 * 0.3 * {_u(2, 'id')} + 0.5) / 1000 AS discount_pct,
         to_timestamp(1704067200 + 15 * id) AS sale_ts,
         CASE WHEN {_u(3, 'id')} < 0.05 THEN NULL ELSE 'user' || CAST(id AS VARCHAR) || '@example.com' END AS customer_email
  FROM ids
)
SELECT * FROM b UNION ALL SELECT * FROM b WHERE {_u(7, 'sale_id')} < 0.01
"""

GEN_STORE_SALES_SQL = f"""
SELECT CAST(id % 18000 AS BIGINT) AS ss_item_sk, CAST(id % 100000 AS BIGINT) AS ss_customer_sk,
       CAST(id % 12 AS BIGINT) AS ss_store_sk, CAST(id % 100 AS INTEGER) AS ss_quantity,
       {_r('100 * ' + _u(1, 'id'))} AS ss_wholesale_cost, {_r('200 * ' + _u(2, 'id'))} AS ss_list_price,
       {_r('150 * ' + _u(3, 'id'))} AS ss_sales_price, {_r('15000 * ' + _u(4, 'id'))} AS ss_ext_sales_price,
       {_r('10000 * ' + _u(5, 'id'))} AS ss_net_paid, {_r('5000 * ' + _u(6, 'id'))} AS ss_net_profit
FROM (SELECT range AS id FROM range((SELECT count(*) FROM store_sales)))
"""

_REGIONS_SQL = "[" + ", ".join(f"'{x}'" for x in REGIONS) + "]"
_CATEGORIES_SQL = "[" + ", ".join(f"'{x}'" for x in CATEGORIES) + "]"

GEN_RANDOM_ORDERS_SQL = f"""
SELECT id AS order_id, CAST(1 + floor(199 * {_u(1, 'id')}) AS BIGINT) AS store_id,
       {_REGIONS_SQL}[CAST(floor(7 * {_u(2, 'id')}) AS INTEGER) + 1] AS region,
       {_CATEGORIES_SQL}[CAST(floor(7 * {_u(3, 'id')}) AS INTEGER) + 1] AS category,
       floor(100 * exp(4 + sqrt(-2 * ln(1 - {_u(4, 'id')})) * cos(2 * pi() * {_u(5, 'id')})) + 0.5) / 100 AS price,
       CAST(1 + floor(9 * {_u(6, 'id')}) AS INTEGER) AS qty,
       strftime(TIMESTAMP '2024-01-01 00:00:00' + to_seconds(45 * id), '%Y-%m-%d %H:%M:%S') AS order_date,
       {_u(7, 'id')} < 0.5 AS is_promo
FROM (SELECT range AS id FROM range((SELECT count(*) FROM shop_orders)))
"""

GEN_SEQUENCE_ORDERS_SQL = f"""
SELECT s AS order_id, CAST(s % 200 AS BIGINT) AS store_id, {_REGIONS_SQL}[CAST(s % 5 AS INTEGER) + 1] AS region,
       {_CATEGORIES_SQL}[CAST(s % 3 AS INTEGER) + 1] AS category, CAST(10 * (s % 1000) AS DOUBLE) AS price,
       CAST(s % 10 AS INTEGER) AS qty, '2024-01-01' AS order_date, s % 2 = 0 AS is_promo
FROM (SELECT range AS s FROM range(1, (SELECT count(*) FROM shop_orders) + 1))
"""

GEN_GRID_ORDERS_SQL = f"""
WITH a AS (SELECT range AS a FROM range(1, greatest(1, CAST(ceil((SELECT count(*) FROM shop_orders) / 1000.0) AS BIGINT)) + 1)),
b AS (SELECT range AS b FROM range(1, 1001)),
k AS (SELECT 1000 * a + b AS k FROM a, b)
SELECT k AS order_id, CAST(k % 200 AS BIGINT) AS store_id, {_REGIONS_SQL}[CAST(k % 7 AS INTEGER) + 1] AS region,
       {_CATEGORIES_SQL}[CAST(k % 7 AS INTEGER) + 1] AS category, CAST(10 * (k % 10000) AS DOUBLE) AS price,
       CAST(k % 10 AS INTEGER) AS qty, '2024-01-01' AS order_date, k % 2 = 0 AS is_promo
FROM k
"""
