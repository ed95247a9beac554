"""Codec jobs against the files themselves: what footers say, tables compared in one pass, and nothing left behind."""

import pyarrow.orc as orc
import pyarrow.parquet as pq
import pytest

from strata.operators.compare import bag_sums, same_bags
from strata.plans import catalog, datasets, evaluate


def test_audit_lists_every_file_as_it_was_written(spark, sf01):
    rows = datasets.codec_audit_job(spark, sf01).collect()
    assert {r.format for r in rows} == {"parquet", "orc"}
    for row in rows:
        path = row.file_path.removeprefix("file:")
        if row.format == "parquet":
            meta = pq.ParquetFile(path).metadata
            found = [meta.row_group(g).column(c).compression.lower() for g in range(meta.num_row_groups) for c in range(meta.num_columns)]
            assert (row.codec, row.chunks) == ("zstd", len(found)) and set(found) == {"zstd"}
        else:
            file = orc.ORCFile(path)
            assert (row.codec, row.chunks) == ("zlib", file.nstripes * len(file.schema)) and file.compression.lower() == "zlib"


def test_several_copies_compared_at_once(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y"), (2, None)], "n int, t string")
    fewer, other, renamed = a.dropDuplicates(), a.replace("y", "z"), a.withColumnRenamed("t", "u")
    assert same_bags(a, [a.repartition(3), fewer, renamed, other, a]) == [True, False, False, False, True]
    assert same_bags(a, []) == [] and same_bags(a, [renamed]) == [False]
    pairs = spark.createDataFrame([(None, 1), (2, None)], "a int, b int")
    assert same_bags(pairs, [pairs.selectExpr("b as a", "a as b"), pairs.limit(0), pairs]) == [False, False, True]
    assert same_bags(a.limit(0), [a.limit(0), a]) == [True, False]


def test_comparing_copies_shuffles_only_sums(spark):
    plan = bag_sums(spark.range(9).selectExpr("id", "string(id) as t", "id % 2 as n"), "n")._jdf.queryExecution().executedPlan().toString()
    assert [line.split("hashpartitioning(")[1].split("#")[0] for line in plan.splitlines() if "Exchange" in line] == ["n"]


def test_an_error_midway_leaves_no_trial_table(spark, data_root, monkeypatch):
    calls = iter(range(9))

    def fails_third(*_):
        if next(calls) == 2:
            raise RuntimeError("made up for the test")
        return 1, 1, "x"

    monkeypatch.setattr(evaluate, "check_files", fails_third)
    with pytest.raises(RuntimeError, match="made up"):
        evaluate.table_codec_matrix(spark, f"{data_root}/sf0.001")
    assert not [t.name for t in spark.catalog.listTables(catalog.DEMO_SCHEMA) if t.name.startswith("trial_")]


def test_many_files_are_listed_in_a_few_tasks(spark, tmp_path):
    spark.range(300).repartition(60).write.parquet(f"{tmp_path}/rows")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        catalog.ensure_schema(spark, "listing_test", f"{tmp_path}/listing.db")
        spark.sql(f"CREATE TABLE listing_test.rows USING parquet LOCATION '{tmp_path}/rows'")
        listed = catalog.table_files(spark, "listing_test.rows")
        assert listed.count() == 60 and listed.rdd.getNumPartitions() <= 8
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        catalog.drop_table(spark, "listing_test.rows")
