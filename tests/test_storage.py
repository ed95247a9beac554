"""Formats, codecs, levels, overwrite, listings and CSV export."""

import datetime as dt
import os
import tempfile

import pytest

from strata.operators.compare import same_bag
from strata.plans.datasets import codec_roundtrip, file_codec_rows
from strata.sources import storage
from strata.sources.export import export_csv, read_csv_text
from strata.sources.files import footprint_values, list_files, single_codec

DDL = "id bigint, name string, price double, ts timestamp, flag boolean"
# Made-up rows for the test, with NULLs, Cyrillic and repeats.
ROWS = [(1, "Магазин «Берёзка» ", 10.05, dt.datetime(2024, 1, 1, 3, 0), True),
        (2, None, None, None, None),
        (2, None, None, None, None),
        (3, "a,b \"quoted\"\nnext line", -1.5, dt.datetime(2025, 12, 31, 23, 59, 59), False)]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="strata-storage-")


def test_codec_names():
    assert storage.normalize_codec("orc", "GZIP") == "zlib"
    assert storage.normalize_codec("parquet", " Uncompressed ") == "none"
    assert storage.normalize_codec("parquet", "lz4_raw") == "lz4"
    assert storage.writer_codec("parquet", "lz4") == "lz4_raw"
    with pytest.raises(storage.UnsupportedCodec):
        storage.normalize_codec("orc", "gzip9")
    with pytest.raises(storage.UnsupportedCodec):
        storage.normalize_format("csv")


def test_levels_are_set_or_refused():
    assert storage.level_options("parquet", "zstd", 3) == {"parquet.compression.codec.zstd.level": "3"}
    assert storage.level_options("parquet", "gzip", 9) == {"zlib.compress.level": "BEST_COMPRESSION"}
    assert storage.level_options("orc", "zstd", 3) == {"orc.compression.zstd.level": "3"}
    assert storage.level_options("orc", "zlib", None) == {}
    with pytest.raises(storage.UnsupportedLevel):
        storage.level_options("orc", "zlib", 9)
    with pytest.raises(storage.UnsupportedLevel):
        storage.level_options("parquet", "snappy", 1)


def test_strong_level_changes_the_output(spark, scratch):
    df = spark.range(20000).selectExpr("id", "cast(id * 7 % 1000 as string) s")
    storage.write_dataset(df, f"{scratch}/g1", "parquet", "gzip", 1)
    storage.write_dataset(df, f"{scratch}/g9", "parquet", "gzip", 9)
    assert footprint_values(spark, f"{scratch}/g9")[1] < footprint_values(spark, f"{scratch}/g1")[1]


@pytest.mark.parametrize("fmt,codecs", [("parquet", ["none", "snappy", "lz4", "zstd", "gzip"]),
                                        ("orc", ["none", "snappy", "lz4", "zstd", "zlib", "gzip"])])
def test_round_trip_keeps_rows_and_footer_codec(spark, scratch, fmt, codecs):
    df = spark.createDataFrame(ROWS, DDL)
    for codec, status, rows, same, footer in codec_roundtrip(spark, df, fmt, codecs, scratch):
        assert status == "ok" and rows == len(ROWS) and same, codec
        assert footer == storage.normalize_codec(fmt, codec)


def test_unavailable_codec_is_reported_not_replaced(spark, scratch):
    df = spark.createDataFrame(ROWS, DDL)
    (codec, status, rows, same, footer), = codec_roundtrip(spark, df, "parquet", ["brotli"], scratch)
    if status == "unsupported":
        assert rows is None and footer is None
    else:
        assert footer == "brotli"


def test_overwrite_replaces_and_guards_inputs(spark, scratch):
    df = spark.createDataFrame(ROWS, DDL)
    path = f"{scratch}/ds"
    storage.write_dataset(df, path, "parquet", "snappy")
    storage.write_dataset(df.limit(1), path, "parquet", "snappy")
    storage.write_dataset(df, path, "parquet", "snappy")
    assert same_bag(spark.read.parquet(path), df)
    with pytest.raises(ValueError):
        storage.write_dataset(df, path, "parquet", "snappy", sources=[path])
    with pytest.raises(ValueError):
        storage.guard_target(f"{scratch}", [f"file:{path}/part-0.parquet"])


def test_listing_skips_markers_and_counts_empty_files(spark, scratch):
    df = spark.createDataFrame(ROWS, DDL)
    path = f"{scratch}/listed"
    df.repartition(3).write.mode("overwrite").parquet(path)
    spark.createDataFrame([], DDL).write.mode("append").parquet(path)
    names = [os.path.basename(r.file_path) for r in list_files(spark, path).collect()]
    assert names and all(n.endswith(".parquet") and not n.startswith(("_", ".")) for n in names)
    on_disk = [n for n in os.listdir(path) if n.endswith(".parquet")]
    assert sorted(names) == sorted(on_disk)
    assert single_codec(spark, path) == "snappy"


def test_csv_export_is_byte_identical(spark, scratch):
    df = spark.createDataFrame(ROWS, DDL).select("id", "name")
    export_csv(df, f"{scratch}/csv")
    files = [f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(f"{scratch}/csv", files[0]), encoding="utf-8") as fh:
        assert fh.readline() == "id,name\n"
    back = {r.id: r.name for r in read_csv_text(spark, f"{scratch}/csv", ["id", "name"]).collect()}
    assert back["1"] == "Магазин «Берёзка» "
    assert back["3"] == "a,b \"quoted\"\nnext line"
    assert back["2"] is None


def test_a_dataset_cannot_overwrite_what_it_reads(spark, scratch):
    path = f"{scratch}/in place"
    storage.write_dataset(spark.range(50).toDF("id"), path, "parquet", "snappy")
    before = sorted(os.listdir(path))
    with pytest.raises(ValueError, match="overlaps input"):
        storage.write_dataset(spark.read.parquet(path).filter("id > 3"), path, "parquet", "snappy")
    assert sorted(os.listdir(path)) == before


def test_a_failed_trial_write_says_nothing_about_the_codec(spark, scratch):
    storage._SUPPORT_CACHE.clear()
    with open(f"{scratch}/file", "w", encoding="utf-8") as fh:
        fh.write("not a folder")
    with pytest.raises(Exception):
        storage.codec_available(spark, "parquet", "snappy", f"{scratch}/file")
    assert storage.codec_available(spark, "parquet", "snappy", scratch)


def test_rows_per_codec_under_a_path_that_needs_escapes(spark, scratch):
    root = f"{scratch}/a b+c%20d"
    spark.range(30).write.option("compression", "zstd").parquet(root)
    spark.range(12).write.mode("append").option("compression", "gzip").parquet(root)
    assert {r.codec: r.rows for r in file_codec_rows(spark, spark.read.parquet(root), root).collect()} == {"zstd": 30, "gzip": 12}


def test_near_values_pass_all_wanted_and_skip_far_ones(spark, tmp_path):
    wanted = spark.createDataFrame([(5,), (17,), (None,), (90_001,), (-3,), (90_001,)], "id bigint")
    rows = spark.range(-20, 100_000).selectExpr("id", "id as copy").unionByName(spark.sql("select cast(null as bigint) as id, 0L as copy"))

    def passed(stretches, of=wanted):
        return {r.id for r in rows.filter(storage.near_values(of, "id", 10, stretches)).collect()}

    assert passed(100) == {None, *range(-10, 20), *range(90_000, 90_010)}
    assert passed(1) == {None, *range(-10, 90_010)}
    assert passed(100, wanted.filter("id = 5")) == set(range(10)) and passed(100, wanted.limit(0)) == set()
    rows.repartitionByRange(4, "id").write.orc(str(tmp_path / "ids"))
    plan = spark.read.orc(str(tmp_path / "ids")).filter(storage.near_values(wanted, "id", 10))._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(id,19)" in plan.split("PushedFilters")[1]
