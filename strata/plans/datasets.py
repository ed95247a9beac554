"""Dataset jobs: codec round trips and footer audits, overwrite, publish and CSV export.

Each job writes below a fresh folder under the shared checkpoint folder and
returns what it wrote as read back. Small result tables (one row per codec)
are kept as report datasets beside the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.compare import same_bags
from strata.session import scratch_root
from strata.sources.export import export_csv, read_csv_text
from strata.sources.files import codec_audit, dataset_summary, list_files, single_codec
from strata.sources.storage import (
    UnsupportedCodec,
    codec_available,
    guard_target,
    normalize_codec,
    plain_file_path,
    read_dataset,
    require_codec,
    write_dataset,
)
from strata.sources.tables import read_table, table_path

ROUNDTRIP_SCHEMA = "codec string, status string, rows bigint, same_rows boolean, {codec_col} string"


def keep_report(spark: SparkSession, rows: list[tuple], schema: str, path: str) -> DataFrame:
    """Write a small report table to ``path`` and return it as read back."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def codec_roundtrip(spark: SparkSession, df: DataFrame, fmt: str, codecs: list[str], root: str) -> list[tuple]:
    """Write ``df`` once per codec, read all back and compare: (codec, status, rows, same_rows, footer codec)."""
    out, written = [], []
    for requested in codecs:
        if not codec_available(spark, fmt, requested, root):
            out.append((requested, "unsupported", None, None, None))
            continue
        codec = normalize_codec(fmt, requested)
        path = f"{root}/{fmt}_{requested}"
        write_dataset(df, path, fmt, codec)
        _, _, rows, footer = dataset_summary(spark, path)
        out.append((requested, "ok", rows, footer))
        written.append(read_dataset(spark, path, fmt))
    same = iter(same_bags(df, written))
    return [(*row[:3], next(same), row[3]) if row[1] == "ok" else row for row in out]


def parquet_codec_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Every raw sale through Parquet under none, snappy, lz4, zstd, gzip and brotli."""
    root = scratch_root(spark, "parquet_codec_roundtrip")
    df = read_table(spark, base, "raw_sales")
    rows = codec_roundtrip(spark, df, "parquet", ["none", "snappy", "lz4", "zstd", "gzip", "brotli"], root)
    return keep_report(spark, rows, ROUNDTRIP_SCHEMA.format(codec_col="footer_codec"), f"{root}/_report")


def orc_codec_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Every raw sale through ORC under none, snappy, lz4, zstd, zlib and gzip (read as zlib)."""
    root = scratch_root(spark, "orc_codec_roundtrip")
    df = read_table(spark, base, "raw_sales")
    rows = codec_roundtrip(spark, df, "orc", ["none", "snappy", "lz4", "zstd", "zlib", "gzip"], root)
    return keep_report(spark, rows, ROUNDTRIP_SCHEMA.format(codec_col="file_codec"), f"{root}/_report")


def codec_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the order table as Parquet zstd and ORC zlib, then read the codec from every footer."""
    root = scratch_root(spark, "codec_audit")
    orders = read_table(spark, base, "shop_orders")
    write_dataset(orders, f"{root}/parquet_zstd", "parquet", "zstd")
    write_dataset(orders, f"{root}/orc_zlib", "orc", "zlib")
    audit = codec_audit(spark, [f"{root}/parquet_zstd", f"{root}/orc_zlib"])
    audit.write.mode("overwrite").parquet(f"{root}/_report")
    return spark.read.parquet(f"{root}/_report")


def overwrite_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Write the promoted orders, then overwrite the folder twice with all orders; return what is left."""
    root = scratch_root(spark, "overwrite_dataset")
    source = table_path(base, "shop_orders")
    orders = read_table(spark, base, "shop_orders")
    target = f"{root}/orders"
    write_dataset(orders.filter("is_promo"), target, "parquet", "snappy", sources=[source])
    write_dataset(orders, target, "parquet", "snappy", sources=[source])
    write_dataset(orders, target, "parquet", "snappy", sources=[source])
    return read_dataset(spark, target, "parquet")


def publish(spark: SparkSession, src: DataFrame, dest: str, fmt: str, codec: str,
            sources: list[str] = (), scratch: str | None = None) -> DataFrame:
    """Put ``src`` at ``dest`` as ``fmt`` with ``codec``, replacing what was there; return it as read back.

    The layout is validated before anything is written (by a one-row trial
    write below ``scratch``, or below the shared checkpoint folder), and every
    footer must name the chosen codec afterwards.
    """
    layout = require_codec(spark, fmt, codec, scratch or scratch_root(spark, "codec_probe"))
    guard_target(dest, list(sources))
    write_dataset(src, dest, layout.format, layout.codec, sources=sources)
    found = single_codec(spark, dest)
    if found not in (None, layout.codec):
        raise UnsupportedCodec(f"files at {dest} carry codec {found}, not {layout.codec}")
    return read_dataset(spark, dest, layout.format)


def publish_dataset(spark: SparkSession, base: str, fmt: str = "parquet", codec: str = "zstd") -> DataFrame:
    """Publish the order table to a warehouse folder in ``fmt`` with ``codec``."""
    root = scratch_root(spark, "publish_dataset")
    src = read_table(spark, base, "shop_orders")
    return publish(spark, src, f"{root}/warehouse/shop_orders", fmt, codec, [table_path(base, "shop_orders")], root)


def export_csv_job(spark: SparkSession, base: str) -> DataFrame:
    """Export the store dimension as one UTF-8 CSV file with a header and read it back as text."""
    root = scratch_root(spark, "export_csv")
    shops = read_table(spark, base, "shops")
    path = f"{root}/shops_csv"
    export_csv(shops, path, [table_path(base, "shops")])
    n_files = list_files(spark, path, (".csv",)).count()
    if n_files != 1:
        raise RuntimeError(f"expected one CSV file, found {n_files}")
    return read_csv_text(spark, path, shops.columns)


def file_codec_rows(spark: SparkSession, df_with_files: DataFrame, root: str) -> DataFrame:
    """Rows per codec of the files a scan read: joins per-file row counts to footer codecs.

    A file that was read but has no footer codec fails the job instead of dropping its rows.
    """
    per_file = df_with_files.select(plain_file_path().alias("file_path")).groupBy("file_path").count()
    codecs = codec_audit(spark, [root]).select("file_path", "codec").distinct()
    unknown = F.raise_error(F.concat(F.lit("no codec found for "), "file_path"))
    matched = per_file.join(codecs, "file_path", "left").withColumn("codec", F.coalesce("codec", unknown))
    return matched.groupBy("codec").agg(F.sum("count").cast("bigint").alias("rows"))
