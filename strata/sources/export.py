"""CSV export of small tables: UTF-8, one header line, RFC 4180 quoting.

Fields holding the delimiter, a quote or a line break are quoted, embedded
quotes are doubled, and leading or trailing spaces are kept (Spark's CSV
writer trims them unless told otherwise). The export is one file, which is
meant for small tables such as reports and dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from strata.sources.storage import guard_target

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def export_csv(df: DataFrame, path: str, sources: list[str] = ()) -> None:
    """Write ``df`` as a single UTF-8 CSV file with a header below folder ``path``, replacing it."""
    guard_target(path, list(sources))
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV back with every column as a string."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
