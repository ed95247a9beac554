"""Storage evaluation: which format and codec suit a table.

Every write and scan runs on Spark; only the clock is read on the driver.
A layout whose codec cannot be written on the cluster is reported as
'unsupported' and never replaced by another codec. After each write the codec
recorded in every footer is checked against the requested one.

Timings follow the usual protocol: one timed write per layout; a full read
decodes every column (a ``noop`` sink, since ``count()`` would skip
decoding); a query is timed three times on a freshly built DataFrame, and
'first' is run 1 while 'next' is the mean of runs 2 and 3.
"""

from __future__ import annotations

import time
from decimal import ROUND_HALF_UP, Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import units
from strata.plans import catalog
from strata.plans.datasets import keep_report
from strata.session import scratch_root
from strata.sources.files import dataset_summary, footprint_values
from strata.sources.storage import (
    Layout,
    UnsupportedCodec,
    UnsupportedLevel,
    codec_available,
    read_dataset,
    require_codec,
    sql_over,
    write_dataset,
)
from strata.sources.tables import SHOP_ORDERS_DDL, STORE_SALES_DDL, read_table

NARROW_STORE_SALES = [
    "ss_item_sk", "ss_customer_sk", "ss_store_sk", "ss_quantity", "ss_wholesale_cost", "ss_list_price",
    "ss_sales_price", "ss_ext_sales_price", "ss_net_paid", "ss_net_profit",
]
BENCHMARK_LAYOUTS = [("parquet", "snappy"), ("parquet", "zstd"), ("parquet", "gzip"),
                     ("orc", "snappy"), ("orc", "zstd"), ("orc", "zlib")]


def places(x: float | None, n: int) -> float | None:
    """``x`` rounded half away from zero to ``n`` places."""
    if x is None:
        return None
    q = Decimal(1).scaleb(-n)
    return float(Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_UP))


def timed(action) -> float:
    started = time.perf_counter()
    action()
    return max(time.perf_counter() - started, 1e-6)


def check_files(spark: SparkSession, path: str, codec: str) -> tuple[int, int, int]:
    """(data files, bytes, rows) below ``path``; fails when any footer names another codec than ``codec``."""
    files, size, rows, found = dataset_summary(spark, path)
    if found not in (None, codec):
        raise UnsupportedCodec(f"{path}: footers carry {found}, requested {codec}")
    return files, size, rows


def write_layout(df: DataFrame, path: str, layout: Layout) -> tuple[float, int, int, int]:
    """Write one layout (overwriting) and check every footer's codec: (seconds, data files, bytes, rows)."""
    seconds = timed(lambda: write_dataset(df, path, layout.format, layout.codec, layout.level))
    files, size, rows = check_files(df.sparkSession, path, layout.codec)
    return seconds, files, size, rows


def full_read_seconds(spark: SparkSession, path: str, fmt: str) -> float:
    """Seconds to scan and decode every column of a dataset."""
    return timed(lambda: read_dataset(spark, path, fmt).write.format("noop").mode("overwrite").save())


def query_seconds(build, runs: int = 3) -> list[float]:
    """Seconds of ``runs`` executions of a freshly built query (planning included)."""
    return [timed(lambda: build().collect()) for _ in range(runs)]


def first_next(times: list[float]) -> tuple[float, float]:
    return times[0], sum(times[1:]) / max(len(times) - 1, 1)


def net_paid_query(df: DataFrame) -> DataFrame:
    """The benchmark's grouped query; the sum is exact, in cents."""
    return df.groupBy("ss_store_sk").agg(
        F.count(F.lit(1)).alias("n"), F.sum(units("ss_net_paid", 2)).alias("s")
    )


NET_PAID_SQL = (
    "SELECT ss_store_sk, count(*) AS n, sum(floor(ss_net_paid * 100 + 0.5)) AS s FROM {view} GROUP BY ss_store_sk"
)


def net_paid_sql(spark: SparkSession, path: str, fmt: str, view: str) -> DataFrame:
    """The benchmark query as SQL text over a temporary view of a path dataset (sum exact in cents)."""
    return sql_over(spark, NET_PAID_SQL.format(view=view), **{view: read_dataset(spark, path, fmt)})


def category_query(df: DataFrame) -> DataFrame:
    """The table trial's grouped query: rows and the exact summed price (in cents) per category."""
    return df.groupBy("category").agg(F.count(F.lit(1)).alias("n"), F.sum(units("price", 2)).alias("s"))


def _answer(df: DataFrame) -> set:
    return {tuple(r) for r in df.collect()}


def spark_codec_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Write the narrow store-sales columns in six layouts and time the grouped query three times on each."""
    root = scratch_root(spark, "spark_codec_benchmark")
    data = read_table(spark, base, "store_sales").select(*NARROW_STORE_SALES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        expected_rows = data.count()
        expected = _answer(net_paid_query(data))
        out = []
        for fmt, codec in BENCHMARK_LAYOUTS:
            layout = Layout.of(fmt, codec)
            path = f"{root}/{fmt}_{codec}"
            write_s, files, size, rows = write_layout(data, path, layout)
            back = read_dataset(spark, path, fmt)
            times = query_seconds(lambda: net_paid_sql(spark, path, fmt, f"t_{fmt}_{codec}"))
            first, nxt = first_next(times)
            same = _answer(net_paid_query(back)) == expected and rows == expected_rows
            out.append((fmt, codec, rows, places(size / 1e6, 2), files, write_s, places(first, 3), places(nxt, 3), same))
    finally:
        data.unpersist()
    schema = ("format string, codec string, rows bigint, size_mb double, files int, write_s double, "
              "agg_first_s double, agg_next_s double, same_answer boolean")
    return keep_report(spark, out, schema, f"{root}/_report")


def _layout_trials(spark: SparkSession, df: DataFrame, root: str, layouts: list[tuple[str, str, int | None]]) -> list[dict]:
    """Write and fully read each layout; one dict of measures per layout (None measures when unsupported)."""
    results = []
    for fmt, codec, level in layouts:
        layout = Layout.of(fmt, codec, level)
        rec = {"format": layout.format, "codec": layout.codec, "requested": codec, "level": level,
               "status": "unsupported", "rows": None, "bytes": None, "write_s": None, "read_s": None}
        if codec_available(spark, layout.format, layout.codec, root):
            path = f"{root}/{layout.label}"
            try:
                rec["write_s"], _, rec["bytes"], rec["rows"] = write_layout(df, path, layout)
            except UnsupportedLevel:
                results.append(rec)
                continue
            rec["status"] = "ok"
            rec["read_s"] = full_read_seconds(spark, path, layout.format)
            rec["path"] = path
        results.append(rec)
    return results


def parquet_codec_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Parquet codecs on the order table: size, write time, ratio against no codec, full-scan time."""
    root = scratch_root(spark, "parquet_codec_comparison")
    df = read_table(spark, base, "shop_orders").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        df.count()
        trials = _layout_trials(spark, df, root, [("parquet", "none", None), ("parquet", "snappy", None),
                                                  ("parquet", "lz4", None), ("parquet", "zstd", 3),
                                                  ("parquet", "gzip", 9), ("parquet", "brotli", None)])
    finally:
        df.unpersist()
    none_bytes = next((t["bytes"] for t in trials if t["codec"] == "none" and t["bytes"]), None)
    rows = []
    for t in trials:
        ratio = places(none_bytes / t["bytes"], 2) if none_bytes and t["bytes"] else None
        size = places(t["bytes"] / 1e6, 2) if t["bytes"] is not None else None
        rows.append((t["codec"], t["status"], t["rows"], size, places(t["write_s"], 2), ratio, places(t["read_s"], 2)))
    schema = "codec string, status string, rows bigint, size_mb double, write_s double, ratio double, read_s double"
    return keep_report(spark, rows, schema, f"{root}/_report")


def format_codec_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Parquet and ORC under each codec on the order table: size in GB and MB, write and full-read time."""
    root = scratch_root(spark, "format_codec_comparison")
    layouts = [("parquet", c, lv) for c, lv in [("none", None), ("snappy", None), ("lz4", None), ("zstd", 3), ("gzip", 9)]]
    layouts += [("orc", c, None) for c in ["none", "snappy", "lz4", "zstd", "zlib"]]
    df = read_table(spark, base, "shop_orders").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        df.count()
        trials = _layout_trials(spark, df, root, layouts)
    finally:
        df.unpersist()
    rows = []
    for t in trials:
        b = t["bytes"]
        rows.append((t["format"], t["codec"], t["status"], t["rows"],
                     places(b / 1e9, 4) if b is not None else None, places(b / 1e6, 2) if b is not None else None,
                     places(t["write_s"], 2), places(t["read_s"], 2)))
    schema = ("format string, codec string, status string, rows bigint, size_gb double, size_mb double, "
              "write_s double, read_s double")
    return keep_report(spark, rows, schema, f"{root}/_report")


def codec_level_writes(spark: SparkSession, base: str) -> DataFrame:
    """The order table at default and strong codec levels; a level the writer does not take gives NULL measures."""
    root = scratch_root(spark, "codec_level_writes")
    layouts = [("parquet", "zstd", None), ("parquet", "zstd", 3), ("parquet", "gzip", None), ("parquet", "gzip", 9),
               ("orc", "zstd", None), ("orc", "zstd", 3), ("orc", "zlib", None), ("orc", "zlib", 9)]
    df = read_table(spark, base, "shop_orders").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        df.count()
        trials = _layout_trials(spark, df, root, layouts)
    finally:
        df.unpersist()
    rows = [(t["format"], t["codec"], t["level"], t["rows"], t["bytes"], t["write_s"]) for t in trials]
    schema = "format string, codec string, level int, rows bigint, size_bytes bigint, write_s double"
    return keep_report(spark, rows, schema, f"{root}/_report")


def store_sales_codec_footprint(spark: SparkSession, base: str) -> DataFrame:
    """Bytes per row of the wide store sales in every format and codec; a codec that can't be written fails the job."""
    root = scratch_root(spark, "store_sales_codec_footprint")
    sales, out = read_table(spark, base, "store_sales"), []
    for fmt, codecs in (("parquet", ("none", "snappy", "lz4", "zstd", "gzip")), ("orc", ("none", "snappy", "lz4", "zstd", "zlib"))):
        for codec in codecs:
            path = f"{root}/{fmt}_{codec}"
            _, files, size, _ = write_layout(sales, path, require_codec(spark, fmt, codec, root))
            rows = read_dataset(spark, path, fmt).count()
            out.append((fmt, codec, rows, files, size, size / rows if rows else None))
    schema = "format string, codec string, rows bigint, files int, size_bytes bigint, bytes_per_row double"
    return keep_report(spark, out, schema, f"{root}/_report")


def data_layout_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The sales table as landed, sorted by store and in a folder per store: size, files, write time and a one-store query."""
    root = scratch_root(spark, "data_layout_benchmark")
    sales, out = read_table(spark, base, "raw_sales").persist(StorageLevel.MEMORY_AND_DISK), []
    try:
        sales.count()
        # Rebalancing brings a store's rows together but splits a store too large for one task.
        by_store = spark.sql("SELECT /*+ REBALANCE(store_id) */ * FROM {sales}", sales=sales)
        for layout, rows, folders in (("plain", sales, ()), ("sorted", sales.orderBy("store_id", "sale_ts"), ()), ("partitioned", by_store, ("store_id",))):
            path = f"{root}/{layout}"
            write_s = timed(lambda: write_dataset(rows, path, "parquet", "zstd", partition_by=folders))

            def stored() -> DataFrame:
                return spark.read.schema(sales.schema).parquet(path)

            def one_store() -> DataFrame:
                return stored().filter("store_id = 1").agg(F.count("*"), F.sum("quantity"))

            first, nxt = first_next(query_seconds(one_store))
            files, size = footprint_values(spark, path)
            out.append((layout, stored().count(), places(size / 1e6, 2), files, write_s, *one_store().first(), places(first, 3), places(nxt, 3)))
    finally:
        sales.unpersist()
    schema = ("layout string, rows bigint, size_mb double, files int, write_s double, store_rows bigint, store_units bigint, "
              "query_first_s double, query_next_s double")
    return keep_report(spark, out, schema, f"{root}/_report")


def table_codec_matrix(spark: SparkSession, base: str) -> DataFrame:
    """A fresh catalog table per format and codec: rows, files, bytes, load time, first and repeated aggregate."""
    root = scratch_root(spark, "table_codec_matrix")
    schema_name = catalog.demo_schema(spark, "table_codec_matrix")
    orders = read_table(spark, base, "shop_orders").persist(StorageLevel.MEMORY_AND_DISK)
    out, made = [], []
    try:
        orders.count()
        for fmt in ("parquet", "orc"):
            for codec in ("snappy", "zstd", "gzip", "lz4", "none"):
                layout = Layout.of(fmt, codec)
                if not codec_available(spark, layout.format, layout.codec, root):
                    out.append((layout.format, layout.codec, "unsupported", None, None, None, None, None, None))
                    continue
                name = f"{schema_name}.trial_{layout.format}_{layout.codec}"
                catalog.drop_table(spark, name)
                made.append(name)
                catalog.create_table(spark, name, SHOP_ORDERS_DDL, layout.format, layout.codec, root)
                write_s = catalog.timed_insert(spark, name, orders, layout.codec)
                rows = spark.table(name).count()
                files, size, _ = check_files(spark, catalog.table_location(spark, name), layout.codec)
                first, nxt = first_next(query_seconds(lambda: category_query(spark.table(name))))
                out.append((layout.format, layout.codec, "ok", rows, size, files, places(write_s, 2),
                            places(first, 3), places(nxt, 3)))
    finally:
        orders.unpersist()
        for name in made:
            catalog.drop_table(spark, name)
    schema = ("format string, codec string, status string, rows bigint, size_bytes bigint, files int, "
              "write_s double, agg_first_s double, agg_next_s double")
    return keep_report(spark, out, schema, f"{root}/_report")


def store_sales_table_load(spark: SparkSession, base: str) -> DataFrame:
    """All wide store sales into a fresh ORC table inserted with zstd: size, files, load time, aggregate times."""
    root = scratch_root(spark, "store_sales_table_load")
    schema_name = catalog.demo_schema(spark, "store_sales_table_load")
    name = f"{schema_name}.store_sales_orc"
    sales = read_table(spark, base, "store_sales")
    catalog.drop_table(spark, name)
    catalog.create_table(spark, name, STORE_SALES_DDL, "orc", "zstd", root)
    write_s = catalog.timed_insert(spark, name, sales, "zstd")
    rows = spark.table(name).count()
    listing = catalog.table_files(spark, name).agg(F.count(F.lit(1)).alias("files"), F.sum("file_size_in_bytes").alias("b")).first()
    first, nxt = first_next(query_seconds(lambda: net_paid_query(spark.table(name))))
    catalog.drop_table(spark, name)
    out = [("orc", "zstd", rows, int(listing["b"] or 0), int(listing["files"]), places(write_s, 2), places(first, 3), places(nxt, 3))]
    schema = ("format string, codec string, rows bigint, size_bytes bigint, files int, write_s double, "
              "agg_first_s double, agg_next_s double")
    return keep_report(spark, out, schema, f"{root}/_report")
