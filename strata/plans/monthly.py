"""A lakehouse stored by month of sale, where one month can be delivered anew without rebuilding the rest.

Layout below ``root``::

    bronze/stores
    bronze/sales/load=N/month=2025-06       Parquet, snappy
    silver/sales/load=N/month=2025-06       ORC, zstd
    gold/daily_revenue/load=N/month=2025-06, gold/sales_by_store/load=N/month=all    Parquet, zstd
    current/load=N                          which folder holds each month as of load N

A load writes only the months it changes, under its own number, and lists the
current folders last. Until then readers see the lakehouse as it was, and a load
that stopped midway is simply run again. Earlier folders stay for reports as of an
earlier load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.time import utc_date
from strata.operators import clean, marts
from strata.operators.compare import bag_difference
from strata.sources.storage import near_values, read_dataset, write_dataset
from strata.sources.tables import schema_of

LAYOUTS = {
    "bronze/sales": ("parquet", "snappy"), "silver/sales": ("orc", "zstd"),
    "gold/daily_revenue": ("parquet", "zstd"), "gold/sales_by_store": ("parquet", "zstd"),
}
UNDATED = "undated"


def month_of(day: Column) -> Column:
    """A day's month as 'yyyy-MM'; rows without a day have a folder of their own."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(UNDATED))


class MonthlyLakehouse:
    """The lakehouse below ``root`` as of load number ``load`` (from 0)."""

    def __init__(self, spark: SparkSession, root: str, load: int):
        self.spark, self.root, self.load = spark, root.rstrip("/"), load
        rows = spark.read.parquet(f"{self.root}/current/load={load}").collect() if load >= 0 else []
        #: Per dataset, the load that wrote each month. One entry a month, so it stays small.
        self.months = {name: {r.month: r.written for r in rows if r.dataset == name} for name in LAYOUTS}

    def stores(self) -> DataFrame:
        return read_dataset(self.spark, f"{self.root}/bronze/stores", "parquet")

    def _schema(self, dataset: str) -> StructType:
        sales = self.spark.createDataFrame([], schema_of("raw_sales"))
        if dataset == "bronze/sales":
            return sales.schema
        silver = clean.silver(sales, self.stores())
        return {"silver/sales": silver, "gold/daily_revenue": marts.daily_revenue(silver), "gold/sales_by_store": marts.sales_by_store(silver)}[dataset].schema

    def read(self, dataset: str, months: list[str] | None = None) -> DataFrame:
        """The rows of a dataset, or only those of some months."""
        held = self.months[dataset]
        paths = [f"{self.root}/{dataset}/load={held[m]}/month={m}" for m in sorted(held) if months is None or m in months]
        schema = self._schema(dataset)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).format(LAYOUTS[dataset][0]).load(paths)

    def _replace(self, dataset: str, rows: DataFrame, month: Column, months: list[str] | None = None) -> None:
        """Write ``rows`` in place of ``months`` (by default of all); a month left without rows is held no more."""
        path = f"{self.root}/{dataset}/load={self.load}"
        fmt, codec = LAYOUTS[dataset]
        # Rebalancing gathers each month in few files and splits large months over several tasks.
        write_dataset(rows.withColumn("month", month).hint("rebalance", F.col("month")), path, fmt, codec, partition_by=("month",))
        written = {r.month for r in self.spark.read.schema("month string").format(fmt).load(path).distinct().collect()}
        kept = {m: n for m, n in self.months[dataset].items() if months is not None and m not in months}
        self.months[dataset] = kept | dict.fromkeys(written, self.load)

    def _replace_silver(self, rows: DataFrame, months: list[str] | None = None) -> None:
        """Replace months of Silver, and what the marts say of them."""
        self._replace("silver/sales", rows, month_of(F.col("sale_date")), months)
        self._replace("gold/daily_revenue", marts.daily_revenue(self.read("silver/sales", months)), month_of(F.col("sale_date")), months)
        self._replace("gold/sales_by_store", marts.sales_by_store(self.read("silver/sales")), F.lit("all"))

    def _commit(self) -> "MonthlyLakehouse":
        rows = [(name, month, written) for name, held in self.months.items() for month, written in held.items()]
        current = self.spark.createDataFrame(rows, "dataset string, month string, written int").coalesce(1)
        write_dataset(current, f"{self.root}/current/load={self.load}", "parquet", "snappy")
        return self


def build_lakehouse(sales: DataFrame, stores: DataFrame, root: str) -> MonthlyLakehouse:
    """Land ``sales`` and ``stores`` as load 0 and build Silver and both marts from them."""
    lake = MonthlyLakehouse(sales.sparkSession, root, -1)
    lake.load = 0
    write_dataset(stores, f"{lake.root}/bronze/stores", "parquet", "snappy")
    lake._replace("bronze/sales", sales, month_of(utc_date("sale_ts")))
    lake._replace_silver(clean.silver(lake.read("bronze/sales"), lake.stores()))
    return lake._commit()


def _of_sales(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``rows`` whose sale id is (``left_semi``) or is not (``left_anti``) among ``ids``; rows without an id belong together."""
    return rows.join(ids, rows["sale_id"].eqNullSafe(ids["_id"]), how)


def reload_month(delivered: DataFrame, root: str, month: str, load: int) -> MonthlyLakehouse:
    """Put ``delivered``, all sales of ``month`` ('yyyy-MM'), in place of what Bronze holds of it, as load number ``load``.

    Silver and the marts end as a full rebuild would leave them. Copies of a sale may lie in
    other months, so the sales that the delivery changes are settled anew over all of
    Bronze. Only months of Silver where that changes a row are written again. A
    delivery that brings nothing new writes no Silver and no mart.
    """
    before = MonthlyLakehouse(delivered.sparkSession, root, load - 1)
    lake = MonthlyLakehouse(delivered.sparkSession, root, load - 1)
    lake.load = load
    if not delivered.filter(month_of(utc_date("sale_ts")) != month).isEmpty():
        raise ValueError(f"the delivery for {month} holds sales of other months")
    changes = bag_difference(before.read("bronze/sales", [month]), delivered.select(schema_of("raw_sales").names))
    ids = changes.select(F.col("sale_id").alias("_id")).distinct().checkpoint()
    if ids.isEmpty():
        return lake._commit()
    lake._replace("bronze/sales", delivered, F.lit(month), [month])
    # Ids are given in order of time, so the scan can skip most of the other months.
    near = near_values(ids, "sale_id")
    settled = clean.silver(_of_sales(lake.read("bronze/sales").filter(near), ids, "left_semi"), lake.stores()).checkpoint()
    changed = bag_difference(_of_sales(before.read("silver/sales").filter(near), ids, "left_semi"), settled)
    months = [r.month for r in changed.select(month_of(F.col("sale_date")).alias("month")).distinct().collect()]
    if months:
        untouched = _of_sales(before.read("silver/sales", months), ids, "left_anti")
        lake._replace_silver(untouched.unionByName(settled.filter(month_of(F.col("sale_date")).isin(months))), months)
    return lake._commit()


def daily_changes(before: MonthlyLakehouse, after: MonthlyLakehouse) -> DataFrame:
    """Orders and revenue of each day in two states of the lakehouse; NULL where a state has no sale that day."""
    old = before.read("gold/daily_revenue").select("sale_date", F.col("orders").alias("orders_before"), F.col("revenue").alias("revenue_before"))
    new = after.read("gold/daily_revenue").select("sale_date", "orders", "revenue")
    return old.join(new, "sale_date", "full").select("sale_date", "orders_before", "orders", "revenue_before", "revenue")
