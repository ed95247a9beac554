"""Queries over a listing of the warehouse bucket: data files, footprints, formats and growth.

A listing may repeat rows when its pages overlap; rows equal in ``object_key``
are copies, so every query keeps each key once. Because copies are whole-row
copies, filters on the key run before that dedupe, where Spark pushes them
into the Parquet scan, and only the columns a query needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import extension, file_name, folder, format_label, is_data_file
from strata.functions.time import utc_date
from strata.sources.tables import read_table

SMALL_FILE_BYTES = 1_000_000


def objects(listing: DataFrame, *cols: str) -> DataFrame:
    """Each stored object once, with ``object_key`` and the given columns."""
    return listing.select("object_key", *cols).distinct()


def list_data_files(listing: DataFrame, prefix: str = "spark_bench/", suffixes: tuple[str, ...] = (".parquet", ".orc")) -> DataFrame:
    """Objects whose key starts with ``prefix`` and ends with one of ``suffixes`` (both case-sensitive)."""
    key = F.col("object_key")
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | key.endswith(s)
    return objects(listing.filter(key.startswith(prefix) & cond), "size_bytes")


def data_files(listing: DataFrame) -> DataFrame:
    """Visible data files (.parquet, .orc, case-sensitive) with the folder holding each."""
    return objects(listing.filter(is_data_file("object_key")), "size_bytes").withColumn("folder", folder("object_key"))


def dataset_footprint(listing: DataFrame) -> DataFrame:
    """Per folder holding data files: file count and total bytes."""
    return data_files(listing).groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("total_bytes")
    )


def file_format_labels(listing: DataFrame) -> DataFrame:
    """Each key's file name, lower-cased extension and format label."""
    named = listing.select("object_key").distinct().withColumn("file_name", file_name("object_key"))
    with_ext = named.withColumn("extension", extension("file_name"))
    return with_ext.withColumn("format", format_label("extension"))


def small_files_report(listing: DataFrame, threshold: int = SMALL_FILE_BYTES) -> DataFrame:
    """Per folder: data files, how many are below ``threshold`` bytes, total and mean size."""
    return (
        data_files(listing)
        .groupBy("folder")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count(F.when(F.col("size_bytes") < threshold, 1)).alias("small_files"),
            F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        )
        .withColumn("mean_bytes", F.col("total_bytes") / F.col("files"))
    )


def storage_growth_daily(listing: DataFrame) -> DataFrame:
    """Objects and bytes added per UTC day, with the running total.

    The running total is a window over the per-day aggregate, so its single
    partition holds one row per calendar day, not one per object.
    """
    daily = objects(listing, "size_bytes", "last_modified").groupBy(utc_date("last_modified").alias("day")).agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").cast("bigint").alias("bytes")
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_bytes", F.sum("bytes").over(w).cast("bigint"))


def list_data_files_job(spark: SparkSession, base: str) -> DataFrame:
    return list_data_files(read_table(spark, base, "object_listing"))


def dataset_footprint_job(spark: SparkSession, base: str) -> DataFrame:
    return dataset_footprint(read_table(spark, base, "object_listing"))


def file_format_labels_job(spark: SparkSession, base: str) -> DataFrame:
    return file_format_labels(read_table(spark, base, "object_listing"))


def small_files_report_job(spark: SparkSession, base: str) -> DataFrame:
    return small_files_report(read_table(spark, base, "object_listing"))


def storage_growth_daily_job(spark: SparkSession, base: str) -> DataFrame:
    return storage_growth_daily(read_table(spark, base, "object_listing"))


_DATA_FILES_SQL = """
WITH o AS (SELECT DISTINCT object_key, size_bytes, last_modified FROM object_listing),
f AS (
  SELECT *, regexp_extract(object_key, '[^/]*$') AS fname, regexp_extract(object_key, '^(.*/)', 1) AS folder FROM o
),
d AS (
  SELECT * FROM f
  WHERE NOT starts_with(fname, '_') AND NOT starts_with(fname, '.')
    AND (ends_with(fname, '.parquet') OR ends_with(fname, '.orc'))
)
"""

# DuckDB SQL stating each result above; used to test the jobs.
LIST_DATA_FILES_SQL = """
SELECT DISTINCT object_key, size_bytes FROM object_listing
WHERE starts_with(object_key, 'spark_bench/') AND (ends_with(object_key, '.parquet') OR ends_with(object_key, '.orc'))
"""

DATASET_FOOTPRINT_SQL = _DATA_FILES_SQL + """
SELECT folder, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes FROM d GROUP BY folder
"""

FILE_FORMAT_LABELS_SQL = """
WITH k AS (SELECT DISTINCT object_key FROM object_listing),
n AS (SELECT object_key, regexp_extract(object_key, '[^/]*$') AS file_name FROM k),
e AS (
  SELECT *, CASE WHEN strpos(file_name, '.') > 0 THEN lower(regexp_extract(file_name, '[^.]*$')) ELSE '' END AS extension
  FROM n
)
SELECT object_key, file_name, extension,
       CASE WHEN extension = 'parquet' THEN 'parquet' WHEN extension = 'orc' THEN 'orc' ELSE 'other' END AS format
FROM e
"""

SMALL_FILES_REPORT_SQL = _DATA_FILES_SQL + """
SELECT folder, count(*) AS files, count(*) FILTER (WHERE size_bytes < 1000000) AS small_files,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes, sum(size_bytes) / count(*) AS mean_bytes
FROM d GROUP BY folder
"""

STORAGE_GROWTH_DAILY_SQL = """
WITH o AS (SELECT DISTINCT object_key, size_bytes, last_modified FROM object_listing),
d AS (
  SELECT CAST(timezone('UTC', last_modified) AS DATE) AS day, count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS bytes
  FROM o GROUP BY 1
)
SELECT day, objects, bytes, CAST(sum(bytes) OVER (ORDER BY day) AS BIGINT) AS cumulative_bytes FROM d
"""
