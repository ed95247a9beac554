"""Profile the columns of raw tables before cleaning: missing, blank, distinct and dominating values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, TimestampType

from strata.sources.tables import ORDER_CUSTOMERS_DDL, SCHEMAS, read_table

PROFILED_DDL = {**SCHEMAS, "order_customers": ORDER_CUSTOMERS_DDL}


def _value_text(name: str, kind: DataType) -> Column:
    """Text that is equal for equal values only; adding zero makes one value of 0.0 and -0.0."""
    column = F.col(f"`{name}`")
    if isinstance(kind, TimestampType):
        column = F.unix_micros(column)
    elif isinstance(kind, (DoubleType, FloatType)):
        column = column + F.lit(0.0)
    return column.cast("string")


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: rows, nulls, blanks (text only), distinct values and rows of the most frequent one.

    All columns are counted in one pass by (column, value), so a value that
    dominates is collapsed before the shuffle. An empty table gives zeros.
    """
    fields = df.schema.fields
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _value_text(f.name, f.dataType).alias("value")) for f in fields])))
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    columns = df.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
        for f in fields])))
    is_text = F.col("column_name").isin([f.name for f in fields if isinstance(f.dataType, StringType)])
    count_if = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return counted.union(columns).groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        count_if(F.col("value").isNull()).alias("nulls"),
        count_if(F.col("value").rlike(r"\A[ \t\r\n]*\z")).alias("_blanks"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.max(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("top_rows"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls",
             F.when(is_text, F.col("_blanks")).alias("blanks"), "distinct_values", "top_rows")


def table_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return reduce(DataFrame.union, [profile(read_table(spark, base, name), name) for name in PROFILED_DDL])


def _column_sql(table: str, column: str, kind: str) -> str:
    blanks = f"count(*) FILTER (WHERE regexp_full_match({column}, '[ \\t\\r\\n]*'))" if kind == "string" else "CAST(NULL AS BIGINT)"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, count(*) - count({column}) AS nulls,
       {blanks} AS blanks, count(DISTINCT {column}) AS distinct_values,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})), 0) AS top_rows
FROM {table}"""


# DuckDB SQL stating the result above; used to test the job.
TABLE_PROFILE_SQL = " UNION ALL ".join(
    _column_sql(table, *column.split()) for table, ddl in PROFILED_DDL.items() for column in ddl.split(", "))
