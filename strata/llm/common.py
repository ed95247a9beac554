"""What several operators share: intermediate tables, running totals over a whole table, and texts in batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import scratch_root

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


class Workspace:
    """Intermediate tables of one run, below the shared folder the cluster names in ``spark.checkpoint.dir``.

    A written table cuts the lineage: when an executor is lost, what follows
    starts again from the table and not from the raw input.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.root, self._made = spark, scratch_root(spark, job), 0

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` and return them as read back."""
        self._made += 1
        path = f"{self.root}/{self._made:03d}-{name}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def read_documents(spark: SparkSession, base: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column, empty for null."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: every fifth by the CRC-32 of its id, and those without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of ``rows`` (all, if fewer), chosen by a hash of ``key`` so that reruns agree."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < int(share * 1_000_000))


def running_totals(work: Workspace, rows: DataFrame, order: Sequence[str], values: dict[str, str], group: str | None = None) -> DataFrame:
    """Add, for every row, the sum of ``values`` over all rows before it in ``order``.

    ``values`` maps a new column to the non-null long column it sums. With
    ``group``, sums start again in each of its values (null is one of them).

    The rows are dealt to ranges of ``order``, each range is summed on its own,
    and the few sums per range are added up into where each range starts. So no
    task sees more than one range, however many rows a group has.
    """
    keys = [group] if group else []
    ranged = work.keep(
        rows.repartitionByRange(*[F.col(c).asc_nulls_last() for c in [*keys, *order]]).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    totals = ranged.groupBy("_range", *keys).agg(*[F.sum(v).alias(f"_{new}") for new, v in values.items()])
    ranges_before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("_range").alias("_start_range"), *[F.col(k).alias("_start_group") for k in keys],
        *[F.coalesce(F.sum(f"_{new}").over(ranges_before), F.lit(0)).alias(f"_{new}") for new in values],
    )
    rows_before = Window.partitionBy("_range", *keys).orderBy(*[F.col(c).asc_nulls_last() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.select("*", *[F.coalesce(F.sum(v).over(rows_before), F.lit(0)).alias(new) for new, v in values.items()])
    same = F.col("_range") == F.col("_start_range")
    if group:
        same &= F.col(group).eqNullSafe(F.col("_start_group"))
    return inside.join(starts, same).select(
        *rows.columns, *[(F.col(new) + F.col(f"_{new}")).alias(new) for new in values]
    )


def batches_of(columns: Sequence[str], batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """The named columns of each non-empty Arrow batch."""
    for batch in batches:
        if batch.num_rows:
            yield [batch.column(batch.schema.get_field_index(c)) for c in columns]
