"""Cleaning landed sales into Silver, and the quarantine of what Silver drops.

The steps run in this order, as a data team states them:

1. Dedupe by ``sale_id``: one row per key, all NULL ids forming one key. The
   survivor is the least row comparing the other columns in table order,
   NULLs first, so the result never depends on partitioning. It is computed
   as ``min(struct(...))`` per key, an aggregate with a map-side partial step,
   so a hot key is collapsed before the shuffle.
2. Keep quantity > 0, unit_price > 0 and a non-NULL e-mail.
3. Normalize the e-mail (trim spaces, lower-case) and add the UTC sale date.
4. Price in exact decimals (see ``strata.functions.money``).
5. Inner join to the store dimension on ``store_id``. No hint is given, so
   Catalyst broadcasts the dimension only while its estimated size is under
   ``spark.sql.autoBroadcastJoinThreshold`` and sort-merges beyond it.

Filters stay above the dedupe on purpose: pushing them below would let an
invalid copy lose to a valid one and change which sales survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import amounts
from strata.functions.text import normalize_email
from strata.functions.time import utc_date
from strata.operators.bags import count_rows, expand

SILVER_COLUMNS = [
    "sale_id", "store_id", "store_name", "city", "region", "item_id", "quantity", "unit_price",
    "discount_pct", "gross_amount", "discount_amount", "net_amount", "sale_ts", "sale_date", "customer_email",
]


def dedupe_least(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` value (NULL is one key): the least row over the other columns, NULLs first."""
    others = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.min(F.struct(*others)).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col("_best")[c].alias(c) for c in df.columns])


def positive(col: str) -> Column:
    """Strictly above zero; NULL fails."""
    return F.coalesce(F.col(col) > 0, F.lit(False))


def present(col: str) -> Column:
    """Not NULL; an empty string passes."""
    return F.col(col).isNotNull()


def valid_sale() -> Column:
    return positive("quantity") & positive("unit_price") & present("customer_email")


def normalize_and_price(df: DataFrame) -> DataFrame:
    """Steps 3 and 4: e-mail, sale date and the exact amounts."""
    gross, discount, net = amounts("quantity", "unit_price", "discount_pct")
    return (
        df.withColumn("customer_email", normalize_email("customer_email"))
        .withColumn("sale_date", utc_date("sale_ts"))
        .withColumn("gross_amount", gross.cast("double"))
        .withColumn("discount_amount", discount.cast("double"))
        .withColumn("net_amount", net.cast("double"))
    )


def enrich(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Step 5: inner join to the store dimension; unknown or NULL stores drop out."""
    dim = stores.select("store_id", "store_name", "city", "region")
    return sales.join(dim, on="store_id", how="inner").select(*SILVER_COLUMNS)


def silver(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Bronze sales and stores to the 15 Silver columns, steps 1 to 5 in order."""
    deduped = dedupe_least(sales, "sale_id")
    kept = deduped.filter(valid_sale())
    return enrich(normalize_and_price(kept), stores)


REASONS = ["duplicate", "bad_quantity", "bad_price", "missing_email", "unknown_store"]


def outcomes(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Each distinct landed row with ``_rows`` copies and its ``outcome``: 'kept' or the first rule it fails.

    Rules, in order: 'duplicate' (a copy that lost the dedupe, exact copies
    included), 'bad_quantity', 'bad_price', 'missing_email', 'unknown_store'.
    Identical rows are counted, not repeated, so a hot group of copies is one
    row here; the survivor of each sale id takes one of its row's copies.
    """
    cols = sales.columns
    others = [c for c in cols if c != "sale_id"]
    bag = count_rows(sales)
    best = dedupe_least(sales, "sale_id").select(
        F.col("sale_id").alias("_sid"), F.struct(*others).alias("_row")
    )
    marked = bag.join(
        best,
        bag["sale_id"].eqNullSafe(best["_sid"]) & F.struct(*[bag[c] for c in others]).eqNullSafe(best["_row"]),
        "left",
    ).select(*[bag[c] for c in cols], "_copies", F.col("_row").isNotNull().alias("_survivor"))

    known = stores.select("store_id").distinct().withColumn("_known", F.lit(True))
    outcome = (
        F.when(~positive("quantity"), "bad_quantity")
        .when(~positive("unit_price"), "bad_price")
        .when(~present("customer_email"), "missing_email")
        .when(F.col("_known").isNull(), "unknown_store")
        .otherwise("kept")
    )
    survivors = F.col("_survivor").cast("long")
    parts = F.array(
        F.struct((F.col("_copies") - survivors).alias("_rows"), F.lit("duplicate").alias("outcome")),
        F.struct(survivors.alias("_rows"), outcome.alias("outcome")),
    )
    return marked.join(known, "store_id", "left").select(*cols, F.inline(parts)).filter(F.col("_rows") > 0)


def rejected(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Every landed row that Silver does not keep, with the first rule it fails as ``reason``.

    Silver rows plus rejected rows equal the landed rows.
    """
    cols = sales.columns
    dropped = outcomes(sales, stores).filter(F.col("outcome") != "kept")
    return expand(dropped.select(*cols, "outcome", "_rows"), "_rows").withColumnRenamed("outcome", "reason")


def quality_by_landing_day(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Per UTC landing day: rows landed, rows Silver keeps, and rows rejected for each reason."""
    o = outcomes(sales, stores).withColumn("load_date", utc_date("loaded_at"))
    counts = [F.sum(F.when(F.col("outcome") == r, F.col("_rows")).otherwise(0)).cast("bigint").alias(r)
              for r in ["kept"] + REASONS]
    return o.groupBy("load_date").agg(F.sum("_rows").cast("bigint").alias("landed"), *counts)


# DuckDB SQL over the raw tables, stating what Silver holds; used to test the job.
SILVER_SALES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY sale_id
    ORDER BY store_id NULLS FIRST, item_id NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
             discount_pct NULLS FIRST, sale_ts NULLS FIRST, customer_email NULLS FIRST, loaded_at NULLS FIRST
  ) AS rn
  FROM raw_sales
), kept AS (
  SELECT * FROM ranked
  WHERE rn = 1 AND quantity > 0 AND unit_price > 0 AND customer_email IS NOT NULL
), gross AS (
  SELECT *, round(CAST(quantity AS DECIMAL(10, 0)) * CAST(unit_price AS DECIMAL(18, 2)), 2) AS g
  FROM kept
), priced AS (
  SELECT *, round(g * CAST(discount_pct AS DECIMAL(10, 3)), 2) AS d FROM gross
)
SELECT p.sale_id, p.store_id, s.store_name, s.city, s.region, p.item_id, p.quantity, p.unit_price,
       p.discount_pct, CAST(p.g AS DOUBLE) AS gross_amount, CAST(p.d AS DOUBLE) AS discount_amount,
       CAST(round(p.g - p.d, 2) AS DOUBLE) AS net_amount, p.sale_ts,
       CAST(timezone('UTC', p.sale_ts) AS DATE) AS sale_date, lower(trim(p.customer_email)) AS customer_email
FROM priced p JOIN shops s ON p.store_id = s.store_id
"""

# DuckDB SQL labelling every landed row with its outcome: 'kept' or the first rule it fails.
OUTCOMES_QUERY = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY sale_id
    ORDER BY store_id NULLS FIRST, item_id NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
             discount_pct NULLS FIRST, sale_ts NULLS FIRST, customer_email NULLS FIRST, loaded_at NULLS FIRST
  ) AS rn
  FROM raw_sales
)
SELECT sale_id, store_id, item_id, quantity, unit_price, discount_pct, sale_ts, customer_email, loaded_at,
  CASE
    WHEN rn > 1 THEN 'duplicate'
    WHEN coalesce(quantity > 0, false) = false THEN 'bad_quantity'
    WHEN coalesce(unit_price > 0, false) = false THEN 'bad_price'
    WHEN customer_email IS NULL THEN 'missing_email'
    WHEN store_id IS NULL OR store_id NOT IN (SELECT store_id FROM shops) THEN 'unknown_store'
    ELSE 'kept'
  END AS reason
FROM ranked
"""

# DuckDB SQL for the quarantine: landed rows Silver drops, with the first rule each fails.
REJECTED_SALES_SQL = f"SELECT * FROM ({OUTCOMES_QUERY}) WHERE reason <> 'kept'"
