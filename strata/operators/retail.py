"""Retail analytics over landed and cleaned sales.

Every grouped figure is an aggregate with a map-side partial step, so a hot
key (store 1, or the shared guest e-mail) is collapsed before the shuffle.
Windows are only used where each window partition is bounded by the calendar
or the item catalog, never by the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.money import amounts, exact_sum, unit_sum, units
from strata.functions.text import normalize_email
from strata.functions.time import utc_date
from strata.operators import clean, marts
from strata.sources.tables import RAW_TABLES, read_table


def cleaned(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows computed from the raw tables, without writing them."""
    return clean.silver(read_table(spark, base, "raw_sales"), read_table(spark, base, "shops"))


def sale_amounts(raw: DataFrame) -> DataFrame:
    """Gross, discount and net for every landed row, no filter."""
    gross, discount, net = amounts("quantity", "unit_price", "discount_pct")
    return raw.select(
        "sale_id", "quantity", "unit_price", "discount_pct",
        gross.cast("double").alias("gross_amount"),
        discount.cast("double").alias("discount_amount"),
        net.cast("double").alias("net_amount"),
    )


def distinct_customers(silver: DataFrame) -> DataFrame:
    """Per store id: distinct normalized e-mails and sales."""
    return silver.groupBy("store_id").agg(
        F.countDistinct("customer_email").alias("customers"), F.count(F.lit(1)).alias("sales")
    )


def store_daily_revenue(silver: DataFrame) -> DataFrame:
    """Per (store id, sale date): orders, units and exact revenue."""
    return silver.groupBy("store_id", "sale_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        exact_sum("net_amount", 2).alias("revenue"),
    )


def monthly_revenue_rollup(silver: DataFrame) -> DataFrame:
    """Monthly revenue at four levels: store, city, region and the whole month."""
    levels = {0: 0, 1: 1, 3: 2, 7: 3}
    level = F.lit(None).cast("int")
    for gid, lv in sorted(levels.items(), reverse=True):
        level = F.when(F.col("_gid") == gid, F.lit(lv)).otherwise(level)
    finest = silver.groupBy(F.trunc("sale_date", "month").alias("month"), "region", "city", "store_name").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(units("net_amount", 2)).alias("cents"))
    rolled = (
        finest.rollup("month", "region", "city", "store_name")
        .agg(F.grouping_id().alias("_gid"), F.sum("orders").alias("orders"), unit_sum(F.col("cents"), 2).alias("revenue"))
        .filter(F.col("_gid") < 15)
    )
    return rolled.select("month", level.cast("int").alias("level"), "region", "city", "store_name", "orders", "revenue")


def customer_activity(silver: DataFrame) -> DataFrame:
    """Per normalized customer: first and last sale date, sales and exact money spent."""
    return silver.groupBy("customer_email").agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        exact_sum("net_amount", 2).alias("monetary"),
    )


def customer_rfm(activity: DataFrame) -> DataFrame:
    """Recency, frequency and money per customer, as of the last sale date of all customers.

    ``activity`` is ``customer_activity(silver)``; it is read twice (for the
    as-of date and for the rows), so checkpoint it when it is expensive.
    """
    per = activity
    as_of = per.select(F.max("last_date")).scalar()
    return per.select(
        "customer_email", "first_date", "last_date",
        F.datediff(as_of, F.col("last_date")).cast("int").alias("recency_days"),
        "frequency", "monetary",
    )


def customer_months(silver: DataFrame) -> DataFrame:
    """Per normalized customer and calendar month with sales: sales and exact revenue in cents."""
    return silver.groupBy("customer_email", F.trunc("sale_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(units("net_amount", 2)).alias("cents"))


def customer_cohorts(months: DataFrame) -> DataFrame:
    """Retention by first-purchase month: per cohort month and months since it, active customers, sales, revenue.

    ``months`` is ``customer_months(silver)``, one row per customer and active
    month, so a shared e-mail that holds a large share of the sales is a
    handful of rows here and the join to each customer's cohort is not skewed.
    It is read twice, so checkpoint it when it is expensive.
    """
    cohort = months.groupBy("customer_email").agg(F.min("month").alias("cohort_month"))
    joined = months.join(cohort, "customer_email")
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return joined.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("sales").cast("bigint").alias("sales"),
        unit_sum(F.col("cents"), 2).alias("revenue"),
    )


def customer_retention_curve(activity: DataFrame, months: tuple[int, ...] = (1, 3, 6, 12)) -> DataFrame:
    """Share of each monthly cohort that still buys after so many months, or any time later.

    ``activity`` is ``customer_activity(silver)``. A customer's first and last
    month decide everything, so customers are counted by these two and the few
    counts are compared with each horizon; the window holds pairs of months only.
    Horizons after the last month with sales are left out.
    """
    spans = activity.groupBy(F.trunc("first_date", "month").alias("cohort_month"), F.trunc("last_date", "month").alias("last_month")).agg(
        F.count(F.lit(1)).alias("n"))
    horizons = spans.withColumn("data_end", F.max("last_month").over(Window.partitionBy())).withColumn(
        "months_after", F.explode(F.array(*[F.lit(m) for m in months])))
    then = F.add_months("cohort_month", F.col("months_after"))
    curve = horizons.filter(then <= F.col("data_end")).groupBy("cohort_month", "months_after").agg(
        F.sum("n").alias("customers"), F.sum(F.when(F.col("last_month") >= then, F.col("n")).otherwise(0)).alias("retained"))
    return curve.withColumn("share", F.col("retained") / F.col("customers"))


def top_items_by_region(silver: DataFrame, k: int = 10) -> DataFrame:
    """Items ranked by revenue within each region; rank ties kept, so a region may give more than k rows."""
    per = silver.groupBy("region", "item_id").agg(
        F.coalesce(exact_sum("net_amount", 2), F.lit(0.0)).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    ranked = per.withColumn("rank", F.rank().over(Window.partitionBy("region").orderBy(F.col("revenue").desc())).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("region", "item_id", "revenue", "units", "rank")


def revenue_running_total(store_daily: DataFrame) -> DataFrame:
    """Cumulative exact revenue per store over its sale days (one window partition per store, bounded by days)."""
    w = Window.partitionBy("store_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cents = F.coalesce(units("revenue", 2), F.lit(0).cast("long"))
    running = (F.sum(cents).over(w).cast("decimal(38,0)") / F.lit(100)).cast("double")
    return store_daily.select("store_id", "sale_date", "revenue", running.alias("cumulative_revenue"))


def week_over_week_revenue(daily: DataFrame) -> DataFrame:
    """Each day's revenue against the same weekday a week earlier, and the relative change."""
    prior = daily.select(F.date_add("sale_date", 7).alias("sale_date"), F.col("revenue").alias("prior_revenue"))
    joined = daily.select("sale_date", "revenue").join(prior, "sale_date", "left")
    change = F.when(F.col("prior_revenue") != 0, (F.col("revenue") - F.col("prior_revenue")) / F.col("prior_revenue"))
    return joined.select("sale_date", "revenue", "prior_revenue", change.alias("change"))


def customer_directory(raw: DataFrame) -> DataFrame:
    """Per normalized e-mail: distinct raw spellings and landed rows."""
    return (
        raw.filter(F.col("customer_email").isNotNull())
        .withColumn("_norm", normalize_email("customer_email"))
        .groupBy("_norm")
        .agg(F.countDistinct("customer_email").alias("raw_variants"), F.count(F.lit(1)).alias("rows"))
        .withColumnRenamed("_norm", "customer_email")
    )


def orphan_store_sales(raw: DataFrame, stores: DataFrame) -> DataFrame:
    """Landed rows whose store is NULL or missing from the dimension, per store id they carry."""
    orphans = raw.join(stores.select("store_id"), "store_id", "left_anti")
    return orphans.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("sale_ts").alias("first_sale_ts"), F.max("sale_ts").alias("last_sale_ts")
    )


def duplicate_sales_report(raw: DataFrame) -> DataFrame:
    """Per repeated non-NULL sale id: copies, distinct versions (NULL equal to NULL), first and last landing.

    Repeated ids are found from the id column alone; only their rows are read whole.
    """
    repeated = raw.filter(F.col("sale_id").isNotNull()).groupBy("sale_id").count().filter("count > 1").select("sale_id")
    return raw.join(repeated, "sale_id", "left_semi").groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(F.struct(*raw.columns)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def late_arrivals_report(raw: DataFrame) -> DataFrame:
    """Per UTC landing day: rows, rows over a day late, over 30 days late, and the worst delay in hours."""
    delay = F.unix_micros("loaded_at") - F.unix_micros("sale_ts")
    hour = 3_600_000_000
    return (
        raw.withColumn("_delay", delay)
        .groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("landed"),
            F.count(F.when(F.col("_delay") > 24 * hour, 1)).alias("late"),
            F.count(F.when(F.col("_delay") > 30 * 24 * hour, 1)).alias("very_late"),
            (F.max("_delay") / F.lit(float(hour))).alias("max_delay_hours"),
        )
    )


def row_counts(spark: SparkSession, base: str, tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Row count of each raw table, by name."""
    parts = [read_table(spark, base, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Jobs over the raw tables below ``base``.

def sale_amounts_job(spark: SparkSession, base: str) -> DataFrame:
    return sale_amounts(read_table(spark, base, "raw_sales"))


def distinct_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return distinct_customers(cleaned(spark, base))


def store_daily_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return store_daily_revenue(cleaned(spark, base))


def monthly_revenue_rollup_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_revenue_rollup(cleaned(spark, base))


def customer_rfm_job(spark: SparkSession, base: str) -> DataFrame:
    """RFM from the per-customer aggregate, checkpointed so that Silver is computed once."""
    return customer_rfm(customer_activity(cleaned(spark, base)).checkpoint())


def customer_cohorts_job(spark: SparkSession, base: str) -> DataFrame:
    """Cohorts from the per-customer month aggregate, checkpointed so that Silver is computed once."""
    return customer_cohorts(customer_months(cleaned(spark, base)).checkpoint())


def customer_retention_curve_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_retention_curve(customer_activity(cleaned(spark, base)))


def top_items_by_region_job(spark: SparkSession, base: str) -> DataFrame:
    return top_items_by_region(cleaned(spark, base))


def revenue_running_total_job(spark: SparkSession, base: str) -> DataFrame:
    return revenue_running_total(store_daily_revenue(cleaned(spark, base)))


def week_over_week_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    """The daily mart is joined to itself, so it is checkpointed first and Silver is computed once."""
    return week_over_week_revenue(marts.daily_revenue(cleaned(spark, base)).checkpoint())


def customer_directory_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_directory(read_table(spark, base, "raw_sales"))


def orphan_store_sales_job(spark: SparkSession, base: str) -> DataFrame:
    return orphan_store_sales(read_table(spark, base, "raw_sales"), read_table(spark, base, "shops"))


def duplicate_sales_report_job(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_sales_report(read_table(spark, base, "raw_sales"))


def late_arrivals_report_job(spark: SparkSession, base: str) -> DataFrame:
    return late_arrivals_report(read_table(spark, base, "raw_sales"))


def silver_quality_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Per landing day: rows landed, kept by Silver and rejected per reason."""
    return clean.quality_by_landing_day(read_table(spark, base, "raw_sales"), read_table(spark, base, "shops"))


def row_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return row_counts(spark, base)


def _over_silver(body: str) -> str:
    return f"WITH silver AS ({clean.SILVER_SALES_SQL})\n{body}"


# DuckDB SQL stating each result above, over the raw tables; used to test the jobs.
SALE_AMOUNTS_SQL = """
WITH g AS (
  SELECT sale_id, quantity, unit_price, discount_pct,
         round(CAST(quantity AS DECIMAL(10, 0)) * CAST(unit_price AS DECIMAL(18, 2)), 2) AS g
  FROM raw_sales
), d AS (SELECT *, round(g * CAST(discount_pct AS DECIMAL(10, 3)), 2) AS d FROM g)
SELECT sale_id, quantity, unit_price, discount_pct, CAST(g AS DOUBLE) AS gross_amount,
       CAST(d AS DOUBLE) AS discount_amount, CAST(round(g - d, 2) AS DOUBLE) AS net_amount
FROM d
"""

DISTINCT_CUSTOMERS_SQL = _over_silver("""
SELECT store_id, count(DISTINCT customer_email) AS customers, count(*) AS sales FROM silver GROUP BY store_id
""")

STORE_DAILY_REVENUE_SQL = _over_silver("""
SELECT store_id, sale_date, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(net_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM silver GROUP BY store_id, sale_date
""")

MONTHLY_REVENUE_ROLLUP_SQL = _over_silver("""
, m AS (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM silver)
SELECT month, 0 AS level, region, city, store_name, count(*) AS orders,
       CAST(sum(CAST(net_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM m GROUP BY month, region, city, store_name
UNION ALL
SELECT month, 1, region, city, NULL, count(*), CAST(sum(CAST(net_amount AS DECIMAL(18, 2))) AS DOUBLE)
FROM m GROUP BY month, region, city
UNION ALL
SELECT month, 2, region, NULL, NULL, count(*), CAST(sum(CAST(net_amount AS DECIMAL(18, 2))) AS DOUBLE)
FROM m GROUP BY month, region
UNION ALL
SELECT month, 3, NULL, NULL, NULL, count(*), CAST(sum(CAST(net_amount AS DECIMAL(18, 2))) AS DOUBLE)
FROM m GROUP BY month
""")

CUSTOMER_RFM_SQL = _over_silver("""
SELECT customer_email, min(sale_date) AS first_date, max(sale_date) AS last_date,
       CAST(date_diff('day', max(sale_date), (SELECT max(sale_date) FROM silver)) AS INTEGER) AS recency_days,
       count(*) AS frequency, CAST(sum(CAST(net_amount AS DECIMAL(18, 2))) AS DOUBLE) AS monetary
FROM silver GROUP BY customer_email
""")

CUSTOMER_COHORTS_SQL = _over_silver("""
, m AS (SELECT customer_email, CAST(date_trunc('month', sale_date) AS DATE) AS month, net_amount FROM silver),
c AS (SELECT customer_email, min(month) AS cohort_month FROM m GROUP BY customer_email)
SELECT c.cohort_month,
       CAST((year(m.month) - year(c.cohort_month)) * 12 + month(m.month) - month(c.cohort_month) AS INTEGER) AS months_since,
       count(DISTINCT m.customer_email) AS customers, count(*) AS sales,
       CAST(sum(CAST(m.net_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM m JOIN c USING (customer_email)
GROUP BY 1, 2
""")

CUSTOMER_RETENTION_CURVE_SQL = _over_silver("""
, m AS (SELECT DISTINCT customer_email, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM silver),
c AS (SELECT customer_email, min(month) AS cohort_month FROM m GROUP BY customer_email),
h AS (SELECT *, CAST(cohort_month + to_months(months_after) AS DATE) AS then_month
      FROM c, (VALUES (1), (3), (6), (12)) AS v(months_after))
SELECT cohort_month, months_after, count(*) AS customers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM m WHERE m.customer_email = h.customer_email AND m.month >= h.then_month)) AS retained,
       retained / customers AS share
FROM h WHERE then_month <= (SELECT max(month) FROM m)
GROUP BY cohort_month, months_after
""")

TOP_ITEMS_BY_REGION_SQL = _over_silver("""
, per AS (
  SELECT region, item_id, coalesce(CAST(sum(CAST(net_amount AS DECIMAL(18, 2))) AS DOUBLE), 0.0) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS units
  FROM silver GROUP BY region, item_id
), r AS (SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY revenue DESC) AS INTEGER) AS rank FROM per)
SELECT region, item_id, revenue, units, rank FROM r WHERE rank <= 10
""")

REVENUE_RUNNING_TOTAL_SQL = f"""
WITH d AS ({STORE_DAILY_REVENUE_SQL})
SELECT store_id, sale_date, revenue,
       CAST(sum(coalesce(CAST(revenue AS DECIMAL(18, 2)), 0)) OVER (
         PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS cumulative_revenue
FROM d
"""

WEEK_OVER_WEEK_REVENUE_SQL = f"""
WITH d AS ({marts.DAILY_REVENUE_SQL})
SELECT a.sale_date, a.revenue, b.revenue AS prior_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue END AS change
FROM d a LEFT JOIN d b ON b.sale_date = a.sale_date - INTERVAL 7 DAY
"""

CUSTOMER_DIRECTORY_SQL = """
SELECT lower(trim(customer_email)) AS customer_email, count(DISTINCT customer_email) AS raw_variants, count(*) AS rows
FROM raw_sales WHERE customer_email IS NOT NULL GROUP BY 1
"""

ORPHAN_STORE_SALES_SQL = """
SELECT store_id, count(*) AS rows, min(sale_ts) AS first_sale_ts, max(sale_ts) AS last_sale_ts
FROM raw_sales r
WHERE store_id IS NULL OR NOT EXISTS (SELECT 1 FROM shops s WHERE s.store_id = r.store_id)
GROUP BY store_id
"""

DUPLICATE_SALES_REPORT_SQL = """
WITH v AS (
  SELECT sale_id, count(*) AS versions_rows FROM (
    SELECT DISTINCT sale_id, store_id, item_id, quantity, unit_price, discount_pct, sale_ts, customer_email, loaded_at
    FROM raw_sales WHERE sale_id IS NOT NULL) GROUP BY sale_id
)
SELECT r.sale_id, count(*) AS copies, any_value(v.versions_rows) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_sales r JOIN v USING (sale_id)
GROUP BY r.sale_id HAVING count(*) > 1
"""

LATE_ARRIVALS_REPORT_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date,
         epoch_us(loaded_at) - epoch_us(sale_ts) AS delay
  FROM raw_sales
)
SELECT load_date, count(*) AS landed, count(*) FILTER (WHERE delay > 86400000000) AS late,
       count(*) FILTER (WHERE delay > 30 * 86400000000) AS very_late,
       max(delay) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY load_date
"""

SILVER_QUALITY_REPORT_SQL = f"""
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, count(*) AS landed,
       count(*) FILTER (WHERE reason = 'kept') AS kept,
       count(*) FILTER (WHERE reason = 'duplicate') AS duplicate,
       count(*) FILTER (WHERE reason = 'bad_quantity') AS bad_quantity,
       count(*) FILTER (WHERE reason = 'bad_price') AS bad_price,
       count(*) FILTER (WHERE reason = 'missing_email') AS missing_email,
       count(*) FILTER (WHERE reason = 'unknown_store') AS unknown_store
FROM ({clean.OUTCOMES_QUERY}) GROUP BY 1
"""

ROW_COUNTS_SQL = """
SELECT 'raw_sales' AS table_name, count(*) AS rows FROM raw_sales
UNION ALL SELECT 'shops', count(*) FROM shops
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'store_sales', count(*) FROM store_sales
UNION ALL SELECT 'object_listing', count(*) FROM object_listing
UNION ALL SELECT 'layout_runs', count(*) FROM layout_runs
"""
