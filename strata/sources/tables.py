"""The raw tables of the retail lakehouse and how to read them.

Each raw table is one Parquet dataset named ``<name>.parquet`` below a base
folder. The declared schemas are used wherever a reader must not infer one
(streams, CSV) and to check that landed data kept its shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_SALES_DDL = (
    "sale_id bigint, store_id int, item_id int, quantity int, unit_price double, "
    "discount_pct double, sale_ts timestamp, customer_email string, loaded_at timestamp"
)
SHOPS_DDL = "store_id int, store_name string, city string, region string"
SHOP_ORDERS_DDL = (
    "order_id bigint, store_id bigint, region string, category string, price double, "
    "qty int, order_date string, is_promo boolean"
)
ORDER_CUSTOMERS_DDL = "order_id bigint, customer_id bigint"
STORE_SALES_DDL = (
    "ss_sold_date_sk bigint, ss_sold_time_sk bigint, ss_item_sk bigint, ss_customer_sk bigint, "
    "ss_cdemo_sk bigint, ss_hdemo_sk bigint, ss_addr_sk bigint, ss_store_sk bigint, "
    "ss_promo_sk bigint, ss_ticket_number bigint, ss_quantity int, ss_wholesale_cost double, "
    "ss_list_price double, ss_sales_price double, ss_ext_discount_amt double, "
    "ss_ext_sales_price double, ss_ext_wholesale_cost double, ss_ext_list_price double, "
    "ss_ext_tax double, ss_coupon_amt double, ss_net_paid double, ss_net_paid_inc_tax double, "
    "ss_net_profit double"
)
OBJECT_LISTING_DDL = (
    "object_key string, size_bytes bigint, last_modified timestamp, etag string, bucket string"
)
LAYOUT_RUNS_DDL = (
    "run_id bigint, dataset string, engine string, format string, codec string, level int, "
    "trial int, phase string, seconds double, size_bytes bigint, files int, row_count bigint, "
    "status string, started_at timestamp"
)

SCHEMAS = {
    "raw_sales": RAW_SALES_DDL,
    "shops": SHOPS_DDL,
    "shop_orders": SHOP_ORDERS_DDL,
    "store_sales": STORE_SALES_DDL,
    "object_listing": OBJECT_LISTING_DDL,
    "layout_runs": LAYOUT_RUNS_DDL,
}

RAW_TABLES = tuple(SCHEMAS)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` below ``base``, with the declared column order."""
    df = spark.read.parquet(table_path(base, name))
    if name in SCHEMAS:
        df = df.select(*[f.name for f in schema_of(name).fields])
    return df
