"""Every version of a landed sale, and what late versions did to months already closed.

A sale may land several times: re-sent unchanged, or corrected. The history keeps
one row per change with the span in which it was valid, so that a report can be
rerun as of any past moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.money import amounts, unit_sum, units
from strata.functions.time import utc_date
from strata.operators import clean
from strata.session import scratch_root
from strata.sources.storage import write_dataset
from strata.sources.tables import read_table

STATE = ["store_id", "item_id", "quantity", "unit_price", "discount_pct", "sale_ts", "customer_email"]


def sale_versions(landed: DataFrame) -> DataFrame:
    """One row per version of each sale; rows without a sale id belong to no sale and are left out.

    Of rows landed at the same moment the least counts. That is an aggregate, so
    copies of a hot sale are collapsed before the shuffle, and the windows see
    one row per landing moment.
    """
    moments = landed.filter("sale_id is not null").groupBy("sale_id", "loaded_at").agg(F.min(F.struct(*STATE)).alias("state"))
    in_time = Window.partitionBy("sale_id").orderBy("loaded_at")
    marked = moments.select("*", F.row_number().over(in_time).alias("n"), F.lag("state").over(in_time).alias("before"))
    changes = marked.filter((F.col("n") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
    return changes.select(
        "sale_id", F.row_number().over(in_time).alias("version"), F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_time).alias("valid_to"), "state.*",
    )


def _stored(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Rows of all loads below ``path``, with the load and the part of the sale ids they were stored under."""
    return spark.read.schema(StructType([*columns.fields, *StructType.fromDDL("part bigint, load int").fields])).parquet(path)


def extend_history(landed: DataFrame, root: str, load: int, ids_per_part: int = 1_000_000) -> DataFrame:
    """Add the rows of load number ``load`` (from 0) to the history below ``root``; returns all versions.

    Landed rows and versions are kept in parts of ``ids_per_part`` neighbouring sale
    ids. Only parts with a sale in the load are read and worked out again, and they are
    written under the number of the load; for the others the last such folder still
    holds. As ids are given in order, a day's load touches the newest parts and those of a few
    late corrections. Running the last load again replaces it, so nothing is counted twice.
    """
    spark = landed.sparkSession
    part = F.floor(F.col("sale_id") / F.lit(ids_per_part)).cast("bigint")
    write_dataset(landed.filter("sale_id is not null").withColumn("part", part), f"{root}/landed/load={load}", "parquet", "zstd", partition_by=("part",))
    landings = _stored(spark, f"{root}/landed", landed.schema).filter(F.col("load") <= load)
    touched = [row.part for row in landings.filter(F.col("load") == load).select("part").distinct().collect()]
    versions = sale_versions(landings.filter(F.col("part").isin(touched)))
    write_dataset(versions.withColumn("part", part), f"{root}/versions/load={load}", "parquet", "zstd", partition_by=("part",))
    return stored_history(spark, root, versions.schema, load)


def stored_history(spark: SparkSession, root: str, columns: StructType, load: int) -> DataFrame:
    """All versions below ``root`` as of load number ``load``: each part as the last load that touched it left it."""
    stored = _stored(spark, f"{root}/versions", columns).filter(F.col("load") <= load)
    last = stored.groupBy(F.col("part").alias("of_part")).agg(F.max("load").alias("last"))
    return stored.join(last, (F.col("part") == F.col("of_part")) & (F.col("load") == F.col("last"))).select(columns.names)


def month_close_restatement(versions: DataFrame, stores: DataFrame) -> DataFrame:
    """Per month of sale: valid sales and revenue as known when the month closed and as known now, and the change."""
    valid = versions.filter(clean.valid_sale()).join(stores.select("store_id"), "store_id")
    month = F.trunc(utc_date("sale_ts"), "month")
    close = F.add_months("month", 1)
    dated = valid.select(
        month.alias("month"), units(amounts("quantity", "unit_price", "discount_pct")[2], 2).alias("cents"),
        utc_date("valid_from").alias("from_day"), utc_date("valid_to").alias("to_day"),
    )
    judged = dated.select(
        "month", "cents", F.col("to_day").isNull().alias("final"),
        ((F.col("from_day") < close) & (F.col("to_day").isNull() | (F.col("to_day") >= close))).alias("closed"),
    ).filter("closed or final")

    def cents(which: str) -> F.Column:
        return F.coalesce(F.when(F.col(which), F.col("cents")), F.lit(0))

    return judged.groupBy("month").agg(
        F.count_if("closed").alias("closed_sales"), F.count_if("final").alias("final_sales"),
        unit_sum(cents("closed"), 2).alias("closed_revenue"), unit_sum(cents("final"), 2).alias("final_revenue"),
        unit_sum(cents("final") - cents("closed"), 2).alias("change"),
    )


def sale_history_job(spark: SparkSession, base: str) -> DataFrame:
    """The history of all landed sales, written as its own dataset."""
    return extend_history(read_table(spark, base, "raw_sales"), scratch_root(spark, "sale_history"), load=0)


def month_close_restatement_job(spark: SparkSession, base: str) -> DataFrame:
    return month_close_restatement(sale_versions(read_table(spark, base, "raw_sales")), read_table(spark, base, "shops"))


# DuckDB SQL stating each result above, over the raw tables; used to test the jobs.
SALE_HISTORY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY sale_id, loaded_at
    ORDER BY store_id NULLS FIRST, item_id NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
             discount_pct NULLS FIRST, sale_ts NULLS FIRST, customer_email NULLS FIRST) AS rn
  FROM raw_sales WHERE sale_id IS NOT NULL
), marked AS (
  SELECT *, lag(loaded_at) OVER w IS NULL
    OR lag(store_id) OVER w IS DISTINCT FROM store_id OR lag(item_id) OVER w IS DISTINCT FROM item_id
    OR lag(quantity) OVER w IS DISTINCT FROM quantity OR lag(unit_price) OVER w IS DISTINCT FROM unit_price
    OR lag(discount_pct) OVER w IS DISTINCT FROM discount_pct OR lag(sale_ts) OVER w IS DISTINCT FROM sale_ts
    OR lag(customer_email) OVER w IS DISTINCT FROM customer_email AS opens
  FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY sale_id ORDER BY loaded_at)
)
SELECT sale_id, CAST(row_number() OVER v AS INTEGER) AS version, loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to,
       store_id, item_id, quantity, unit_price, discount_pct, sale_ts, customer_email
FROM marked WHERE opens WINDOW v AS (PARTITION BY sale_id ORDER BY loaded_at)
"""

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH gross AS (
  SELECT *, round(CAST(quantity AS DECIMAL(10, 0)) * CAST(unit_price AS DECIMAL(18, 2)), 2) AS g,
         date_trunc('month', timezone('UTC', sale_ts)) AS month
  FROM ({SALE_HISTORY_SQL})
  WHERE quantity > 0 AND unit_price > 0 AND customer_email IS NOT NULL AND store_id IN (SELECT store_id FROM shops)
), judged AS (
  SELECT CAST(month AS DATE) AS month, CAST(g - round(g * CAST(discount_pct AS DECIMAL(10, 3)), 2) AS DECIMAL(18, 2)) AS net,
         valid_to IS NULL AS final, timezone('UTC', valid_from) < month + INTERVAL 1 MONTH
           AND (valid_to IS NULL OR timezone('UTC', valid_to) >= month + INTERVAL 1 MONTH) AS closed
  FROM gross
), months AS (
  SELECT month, count(*) FILTER (WHERE closed) AS closed_sales, count(*) FILTER (WHERE final) AS final_sales,
         coalesce(sum(net) FILTER (WHERE closed), 0) AS c, coalesce(sum(net) FILTER (WHERE final), 0) AS f
  FROM judged WHERE closed OR final GROUP BY month
)
SELECT month, closed_sales, final_sales, CAST(c AS DOUBLE) AS closed_revenue, CAST(f AS DOUBLE) AS final_revenue,
       CAST(f - c AS DOUBLE) AS change
FROM months
"""
