"""Storage trials: every layout reads back the same rows, footers carry the asked codec, reports are whole."""

import pytest

from strata.operators.compare import same_bag
from strata.plans import evaluate
from strata.sources.storage import Layout, UnsupportedCodec, read_dataset, write_dataset
from strata.sources.tables import read_table


def test_benchmark_layouts_agree(spark, sf001):
    rows = {(r.format, r.codec): r for r in evaluate.spark_codec_benchmark(spark, sf001).collect()}
    assert list(rows) == evaluate.BENCHMARK_LAYOUTS
    n = read_table(spark, sf001, "store_sales").count()
    for r in rows.values():
        assert r.rows == n and r.same_answer and r.size_mb > 0 and r.files >= 1
        assert r.write_s > 0 and r.agg_first_s > 0 and r.agg_next_s > 0


def test_format_comparison_reads_back_the_same_bag(spark, sf001, tmp_path):
    report = evaluate.format_codec_comparison(spark, sf001).collect()
    assert len(report) == 10
    assert all(r.status == "ok" and r.rows == read_table(spark, sf001, "shop_orders").count() for r in report)
    orders = read_table(spark, sf001, "shop_orders")
    for fmt, codec in [("parquet", "lz4"), ("orc", "zlib")]:
        path = str(tmp_path / f"{fmt}_{codec}")
        evaluate.write_layout(orders, path, Layout.of(fmt, codec))
        assert same_bag(read_dataset(spark, path, fmt), orders)


def test_parquet_comparison_ratio_and_unsupported(spark, sf001):
    rows = {r.codec: r for r in evaluate.parquet_codec_comparison(spark, sf001).collect()}
    assert rows["none"].ratio == 1.0
    assert rows["zstd"].ratio > 1.0 and rows["gzip"].size_mb <= rows["none"].size_mb
    if rows["brotli"].status == "unsupported":
        assert rows["brotli"].size_mb is None and rows["brotli"].rows is None


def test_level_rows_and_refused_level(spark, sf001):
    rows = {(r.format, r.codec, r.level): r for r in evaluate.codec_level_writes(spark, sf001).collect()}
    assert len(rows) == 8
    assert rows[("orc", "zlib", 9)].rows is None
    n = read_table(spark, sf001, "shop_orders").count()
    assert all(r.rows == n for k, r in rows.items() if k != ("orc", "zlib", 9))


def test_table_matrix_drops_its_tables(spark, sf001):
    rows = evaluate.table_codec_matrix(spark, sf001).collect()
    assert len(rows) == 10 and all(r.status == "ok" and r.files >= 1 and r.size_bytes > 0 for r in rows)
    assert not [t for t in spark.catalog.listTables("lakehouse") if t.name.startswith("trial_")]


def test_codec_mismatch_fails(spark, sf001, tmp_path):
    orders = read_table(spark, sf001, "shop_orders")
    path = str(tmp_path / "snappy")
    write_dataset(orders, path, "parquet", "snappy")
    with pytest.raises(UnsupportedCodec):
        evaluate.check_files(spark, path, "zstd")


def test_store_sales_footprint_covers_every_layout(spark, sf001):
    report = evaluate.store_sales_codec_footprint(spark, sf001).collect()
    assert len({(r.format, r.codec) for r in report}) == 10
    n = read_table(spark, sf001, "store_sales").count()
    for r in report:
        assert r.rows == n and r.files >= 1 and r.bytes_per_row == r.size_bytes / n
    plain = {r.format: r.size_bytes for r in report if r.codec == "none"}
    assert all(r.size_bytes < plain[r.format] for r in report if r.codec == "zstd")
