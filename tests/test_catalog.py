"""Catalog tables: idempotent schemas, typed creation, positional inserts, per-insert codecs, drops."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from strata.plans import catalog
from strata.sources.files import footer_codecs
from strata.sources.storage import UnsupportedCodec
from strata.sources.tables import SHOP_ORDERS_DDL

# Made-up orders for the test, with a NULL price, a malformed time text and an exact copy.
ORDERS = [(1, 5, "Ковыльск", "Обувь", 10.5, 2, "2024-01-01 00:00:00", True),
          (2, 6, "Кедровск", "Бакалея", None, 1, " 2024-01-01", False),
          (2, 6, "Кедровск", "Бакалея", None, 1, " 2024-01-01", False)]


@pytest.fixture()
def schema(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    root = f"{spark.sparkContext.getCheckpointDir() or spark.conf.get('spark.checkpoint.dir')}/{name}"
    catalog.ensure_schema(spark, name, f"{root}/{name}.db")
    catalog.ensure_schema(spark, name, f"{root}/{name}.db")
    return name, root


def test_schema_is_idempotent_and_listed(spark, schema):
    name, _ = schema
    assert name in [r.schema_name for r in catalog.schemas(spark).collect()]


def test_bad_codec_is_refused_before_creating(spark, schema):
    name, root = schema
    with pytest.raises(UnsupportedCodec):
        catalog.create_table(spark, f"{name}.bad", SHOP_ORDERS_DDL, "orc", "gzip9", root)
    assert not catalog.table_exists(spark, f"{name}.bad")


def test_positional_insert_with_coercion(spark, schema):
    name, root = schema
    t = f"{name}.orders"
    catalog.create_table(spark, t, SHOP_ORDERS_DDL, "parquet", "zstd", root)
    src = spark.createDataFrame(ORDERS, "a int, b int, c string, d string, e double, f int, g string, h boolean")
    catalog.insert(spark, t, src)
    catalog.insert(spark, t, src)
    got = spark.table(t)
    assert [f.dataType.simpleString() for f in got.schema.fields][:2] == ["bigint", "bigint"]
    assert got.count() == 6
    assert got.filter(F.col("order_date") == " 2024-01-01").count() == 4
    codecs = catalog.footer_codecs(catalog.table_files(spark, t)).select("codec").distinct().collect()
    assert [r.codec for r in codecs] == ["zstd"]


@pytest.mark.parametrize("fmt,second", [("parquet", "gzip"), ("orc", "zlib")])
def test_codec_per_insert(spark, schema, fmt, second):
    name, root = schema
    t = f"{name}.mixed_{fmt}"
    catalog.create_table(spark, t, SHOP_ORDERS_DDL, fmt, "snappy", root)
    df = spark.createDataFrame(ORDERS, SHOP_ORDERS_DDL)
    catalog.insert(spark, t, df.filter("order_id = 1"), "zstd")
    catalog.insert(spark, t, df.filter("order_id = 2"), "gzip")
    assert catalog.default_codec(spark, t) == "snappy"
    from strata.plans.datasets import file_codec_rows

    rows = {r.codec: r.rows for r in file_codec_rows(spark, spark.table(t), catalog.table_location(spark, t)).collect()}
    assert rows == {"zstd": 1, second: 2}
    assert spark.table(t).count() == 3


def test_drop_removes_files_and_tolerates_absence(spark, schema):
    name, root = schema
    t = f"{name}.dropped"
    assert catalog.drop_table(spark, t) is False
    catalog.create_table(spark, t, SHOP_ORDERS_DDL, "parquet", "snappy", root)
    catalog.insert(spark, t, spark.createDataFrame(ORDERS, SHOP_ORDERS_DDL))
    location = catalog.table_location(spark, t).replace("file:", "")
    assert any(f.endswith(".parquet") for f in os.listdir(location))
    assert catalog.drop_recreate(spark, t, SHOP_ORDERS_DDL, "parquet", "snappy", root)[1:] == (True, 0, 0)
    assert catalog.describe(spark, t)[0] == (1, "order_id", "bigint", "parquet", "snappy")


def test_the_order_table_has_the_codec_it_states_and_holds_rows_once(spark, sf001):
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    try:
        names = [{r[0] for r in catalog.create_list_schemas(spark, sf001).collect()} for _ in range(2)]
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
    assert names[0] == names[1] and "lakehouse" in names[0]
    assert spark.table("lakehouse.orders").count() == spark.read.parquet(f"{sf001}/shop_orders.parquet").count()
    assert {r.codec for r in footer_codecs(catalog.table_files(spark, "lakehouse.orders")).collect()} == {"snappy"}
