"""Catalog tables with a chosen format and a default codec.

Tables live in Spark's session catalog as managed ``USING parquet`` or
``USING orc`` tables, so dropping one removes its files. A table's default
codec is kept in the table property ``strata.codec``; every insert made here
names its codec explicitly with ``INSERT INTO ... WITH ('compression' = ...)``
(a writer option on ``insertInto`` would be ignored), so one table can hold
files of several codecs and reads back in full. Schemas are created with an
explicit location below the shared checkpoint folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import scratch_root
from strata.sources.files import few_tasks, footer_codecs, list_files
from strata.sources.generate import sequence_orders
from strata.sources.storage import UnsupportedCodec, codec_available, normalize_codec, normalize_format, writer_codec
from strata.sources.tables import SHOP_ORDERS_DDL, read_table

CODEC_PROPERTY = "strata.codec"
DEMO_SCHEMA = "lakehouse"


def quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create schema ``name`` unless it exists; a second call changes nothing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(name)}{where}")


def schemas(spark: SparkSession) -> DataFrame:
    """The schemas visible in the catalog, one row each."""
    return spark.sql("SHOW SCHEMAS").select(F.col("namespace").alias("schema_name"))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def drop_table(spark: SparkSession, name: str) -> bool:
    """Drop the table and its data if it exists; returns whether it existed."""
    existed = table_exists(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    return existed


def create_table(spark: SparkSession, name: str, ddl: str, fmt: str, codec: str, scratch: str) -> None:
    """Create an empty table with columns ``ddl``, format ``fmt`` and default codec ``codec``.

    The codec is validated for the format (and for this cluster) before
    anything is created.
    """
    f = normalize_format(fmt)
    c = normalize_codec(f, codec)
    if not codec_available(spark, f, c, scratch):
        raise UnsupportedCodec(f"{f} codec {c} cannot be written on this cluster")
    spark.sql(
        f"CREATE TABLE {quote(name)} ({ddl}) USING {f} TBLPROPERTIES ('{CODEC_PROPERTY}' = '{c}')"
    )


def table_format(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").filter(F.col("col_name") == "Provider").collect()
    return rows[0]["data_type"].lower()


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").filter(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def default_codec(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").filter(F.col("key") == CODEC_PROPERTY).collect()
    return rows[0]["value"] if rows else None


def insert(spark: SparkSession, name: str, df: DataFrame, codec: str | None = None) -> None:
    """Append ``df`` to table ``name``, columns matched by position with type coercion.

    ``codec`` applies to this insert only; without it the table's default codec is used.
    """
    fmt = table_format(spark, name)
    c = normalize_codec(fmt, codec or default_codec(spark, name) or "snappy")
    view = f"_strata_insert_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT INTO {quote(name)} WITH ('compression' = '{writer_codec(fmt, c)}') SELECT * FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def table_files(spark: SparkSession, name: str) -> DataFrame:
    """One row per data file under the table's location: file_path, file_size_in_bytes.

    Files with no rows are included; commit markers, checksums and other
    hidden files are not.
    """
    return few_tasks(list_files(spark, table_location(spark, name), suffixes=None))


def describe(spark: SparkSession, name: str) -> list[tuple]:
    """(position, col_name, data_type, format, codec) per column in declared order."""
    fmt = table_format(spark, name)
    codec = default_codec(spark, name)
    cols = spark.table(name).schema.fields
    return [(i + 1, f.name, f.dataType.simpleString(), fmt, codec) for i, f in enumerate(cols)]


def demo_schema(spark: SparkSession, job: str) -> str:
    ensure_schema(spark, DEMO_SCHEMA, f"{scratch_root(spark, job)}/{DEMO_SCHEMA}.db")
    return DEMO_SCHEMA


def _unique(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def catalog_table_demo(spark: SparkSession, base: str) -> DataFrame:
    """Ensure schema lakehouse, create lakehouse.orders (Parquet, zstd), fill, inspect, then drop it.

    The table receives as many patterned orders as the order table has rows.
    The file listing, footer codecs and row count are kept as a report before
    the table and its files are dropped.
    """
    root = scratch_root(spark, "catalog_table_demo")
    schema = demo_schema(spark, "catalog_table_demo")
    name = f"{schema}.orders"
    drop_table(spark, name)
    create_table(spark, name, SHOP_ORDERS_DDL, "parquet", "zstd", root)
    insert(spark, name, sequence_orders(spark, read_table(spark, base, "shop_orders").count()))
    rows = spark.table(name).count()
    files = table_files(spark, name)
    codecs = footer_codecs(files).groupBy("file_path").agg(F.min("codec").alias("codec"))
    report = files.join(codecs, "file_path", "left").withColumn("table_rows", F.lit(rows).cast("bigint"))
    report.write.mode("overwrite").parquet(f"{root}/_report")
    drop_table(spark, name)
    return spark.read.parquet(f"{root}/_report")


def create_list_schemas(spark: SparkSession, base: str) -> DataFrame:
    """Ensure schema lakehouse, hold the order table as lakehouse.orders once, list the schemas."""
    schema = demo_schema(spark, "create_list_schemas")
    name = f"{schema}.orders"
    if not table_exists(spark, name):
        create_table(spark, name, SHOP_ORDERS_DDL, "parquet", "snappy", scratch_root(spark, "create_list_schemas"))
        insert(spark, name, read_table(spark, base, "shop_orders"))
    return schemas(spark)


def create_table_with_codec(spark: SparkSession, base: str, fmt: str = "orc", codec: str = "zstd") -> DataFrame:
    """Create an empty table typed like the order table with ``fmt`` and default ``codec``; describe it."""
    root = scratch_root(spark, "create_table_with_codec")
    schema = demo_schema(spark, "create_table_with_codec")
    name = f"{schema}.{_unique('orders_typed')}"
    ddl = read_table(spark, base, "shop_orders").schema.toDDL()
    create_table(spark, name, ddl, fmt, codec, root)
    columns = describe(spark, name)
    drop_table(spark, name)
    return spark.createDataFrame(columns, "position int, col_name string, data_type string, format string, codec string")


def insert_select_positional(spark: SparkSession, base: str) -> DataFrame:
    """Create an empty order table and append every order by position; return the table's rows."""
    root = scratch_root(spark, "insert_select_positional")
    schema = demo_schema(spark, "insert_select_positional")
    name = f"{schema}.{_unique('orders_insert')}"
    orders = read_table(spark, base, "shop_orders")
    create_table(spark, name, SHOP_ORDERS_DDL, "parquet", "zstd", root)
    renamed = orders.toDF(*[f"c{i}" for i in range(len(orders.columns))])
    insert(spark, name, renamed)
    return spark.table(name)


def insert_with_codec(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Default codec snappy; even ids inserted with zstd, odd ids with gzip (zlib for ORC); rows per footer codec."""
    root = scratch_root(spark, "insert_with_codec")
    schema = demo_schema(spark, "insert_with_codec")
    name = f"{schema}.{_unique('orders_codecs')}"
    orders = read_table(spark, base, "shop_orders")
    create_table(spark, name, SHOP_ORDERS_DDL, fmt, "snappy", root)
    try:
        insert(spark, name, orders.filter(F.col("order_id") % 2 == 0), "zstd")
        insert(spark, name, orders.filter(F.col("order_id") % 2 != 0), "gzip")
        if default_codec(spark, name) != "snappy":
            raise RuntimeError("the table's default codec changed")
        from strata.plans.datasets import file_codec_rows

        result = file_codec_rows(spark, spark.table(name), table_location(spark, name))
        result.write.mode("overwrite").parquet(f"{root}/_report")
    finally:
        drop_table(spark, name)
    return spark.read.parquet(f"{root}/_report")


def drop_recreate(spark: SparkSession, name: str, ddl: str, fmt: str, codec: str, scratch: str) -> tuple:
    """Drop ``name`` if present (with its files) and recreate it empty: (name, existed, rows_after, files_after)."""
    existed = drop_table(spark, name)
    create_table(spark, name, ddl, fmt, codec, scratch)
    rows_after = spark.table(name).count()
    files_after = table_files(spark, name).count()
    return (name, existed, rows_after, files_after)


def drop_recreate_table(spark: SparkSession, base: str) -> DataFrame:
    """Load the order table into a catalog table, then drop and recreate it empty; report the outcome."""
    root = scratch_root(spark, "drop_recreate_table")
    schema = demo_schema(spark, "drop_recreate_table")
    name = f"{schema}.{_unique('orders_recreated')}"
    orders = read_table(spark, base, "shop_orders")
    create_table(spark, name, SHOP_ORDERS_DDL, "parquet", "snappy", root)
    insert(spark, name, orders)
    row = drop_recreate(spark, name, SHOP_ORDERS_DDL, "parquet", "snappy", root)
    drop_table(spark, name)
    return spark.createDataFrame([row], "table_name string, existed boolean, rows_after bigint, files_after bigint")


def table_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Load the order table into a catalog table and list its data files with their sizes."""
    root = scratch_root(spark, "table_files")
    schema = demo_schema(spark, "table_files")
    name = f"{schema}.{_unique('orders_files')}"
    create_table(spark, name, SHOP_ORDERS_DDL, "parquet", "zstd", root)
    insert(spark, name, read_table(spark, base, "shop_orders"))
    return table_files(spark, name)


def timed_insert(spark: SparkSession, name: str, df: DataFrame, codec: str) -> float:
    started = time.perf_counter()
    insert(spark, name, df, codec)
    return time.perf_counter() - started
