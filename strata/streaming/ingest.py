"""Streaming medallion: landed sale files to Bronze, Silver and two Gold marts.

Each stage is its own streaming query with its own checkpoint, reading the
previous stage's output folder as a file stream::

    landing/ --bronze_stream--> bronze/sales/batch_id=N (Parquet, snappy)
    bronze/  --silver_stream--> silver/sales/batch_id=N (ORC, zstd; a log of changes)
    silver/  --hourly_stream--> gold/hourly/batch_id=N (+ late rows to gold/too_late)
    silver/  --daily_stream---> gold/daily/batch_id=N

Exactly once across restarts comes from two rules. A stage writes each of its
batches to a folder named by the batch, with overwrite, so that a batch replayed
after a crash replaces what the first attempt left. The marts keep one partial
sum for each *Silver* batch, always computed from that batch's whole folder.
Files of a replayed Silver batch look new to the marts, but only make them write
the same partial again.

Silver keeps, per ``sale_id``, the least row by ``loaded_at`` (ties by the least
row over the other columns, NULLs first), whichever batch it arrives in. A
streaming aggregate in the JVM state store remembers it. When a batch brings a
better row for a sale that Silver has already, the batch's folder holds the new
row (``change`` 1) and withdraws the old one (``change`` -1, with the batch it
stands in), so sums over changes are right at any time. The state holds every id
ever seen, as exact deduplication needs; on a cluster use the RocksDB state store
provider for it.

By default a query stops when the available input is processed. Pass another
``trigger``, such as ``{"processingTime": "1 minute"}``, to keep it running.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.functions.money import unit_sum, units
from strata.operators import clean
from strata.sources.storage import near_values
from strata.sources.tables import RAW_SALES_DDL, schema_of

RAW_REQUIRED = ("item_id", "sale_ts", "loaded_at")
STREAM_SILVER_COLUMNS = clean.SILVER_COLUMNS + ["loaded_at"]
LATENESS_MICROS = 48 * 3_600_000_000
UNTIL_DONE = {"availableNow": True}
#: Files of a batch when nothing else is asked for, and how many of their schemas are read at a time.
FILES_PER_BATCH = 1000
SCHEMAS_AT_ONCE = 16


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None,
           mode: str = "append") -> StreamingQuery:
    return (stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or UNTIL_DONE)).start())


def _files(spark: SparkSession, schema: StructType, files_per_batch: int | None):
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader


def _enforce(df: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Fail the batch when a column declared never-NULL is NULL, instead of landing part of a file."""
    out = df
    for c in required:
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), F.col(c)).otherwise(
            F.raise_error(F.lit(f"landed file breaks the declared schema: NULL {c}"))))
    return out


def check_file_schemas(spark: SparkSession, files: list[str]) -> None:
    """Refuse files whose own columns are not exactly the declared ones; a reader would fill in NULL for missing ones."""
    declared = {(f.name, f.dataType) for f in schema_of("raw_sales").fields}

    def columns(file: str) -> set:
        return {(f.name, f.dataType) for f in spark.read.parquet(file).schema.fields}

    with ThreadPoolExecutor(SCHEMAS_AT_ONCE) as pool:
        schemas = list(pool.map(columns, files))
    for file, found in zip(files, schemas):
        if found != declared:
            raise ValueError(f"{file} breaks the declared schema: {sorted(name for name, _ in found ^ declared)}")


def bronze_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                  files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Land arriving sale files into Bronze as Parquet with snappy, the declared schema enforced.

    Every new file's schema is read before its batch lands. ``files_per_batch``
    bounds that work too, and is never unlimited.
    """
    stream = _enforce(_files(spark, schema_of("raw_sales"), files_per_batch or FILES_PER_BATCH).parquet(landing), RAW_REQUIRED)

    def write(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("_file").distinct().collect()
        check_file_schemas(batch.sparkSession, [r["_file"] for r in files])
        batch.drop("_file").write.mode("overwrite").option("compression", "snappy").parquet(f"{target}/batch_id={batch_id}")

    return _start(stream.withColumn("_file", F.col("_metadata.file_path")), write, checkpoint, trigger)


ORDER_AFTER_LOADED = ["store_id", "item_id", "quantity", "unit_price", "discount_pct", "sale_ts", "customer_email"]


def best_rows(raw: DataFrame) -> DataFrame:
    """Streaming aggregate per sale id: the least row by loaded_at then the other columns, and the time of its batch.

    ``current_timestamp()`` is the micro-batch's timestamp, which Spark keeps in
    its offset log and reuses when a batch is replayed. So the timestamps tell
    whether this batch brought the id, or a better row for it.
    """
    return (raw.withColumn("_batch_ts", F.current_timestamp())
            .groupBy("sale_id")
            .agg(F.min(F.struct("loaded_at", *ORDER_AFTER_LOADED, "_batch_ts")).alias("_best"),
                 F.min("_batch_ts").alias("_first_ts"), F.max("_batch_ts").alias("_last_ts")))


def clean_stream(deduped: DataFrame, stores: DataFrame) -> DataFrame:
    """Filters, normalization, exact money and the store join on deduped sales; loaded_at is kept."""
    kept = clean.normalize_and_price(deduped.filter(clean.valid_sale()))
    dim = stores.select("store_id", "store_name", "city", "region")
    return kept.join(dim, "store_id", "inner").select(*STREAM_SILVER_COLUMNS)


def as_changes(added: DataFrame) -> DataFrame:
    """New Silver rows as they stand in the log of changes."""
    return added.select("*", F.lit(1).alias("change"), F.lit(None).cast("int").alias("of_batch"))


def _current(changes: DataFrame) -> DataFrame:
    """Rows of a log of changes that no later change has withdrawn."""
    withdrawn = changes.filter("change = -1").select(F.col("sale_id").alias("_sale_id"), "of_batch")
    same = F.col("sale_id").eqNullSafe(F.col("_sale_id")) & (F.col("batch_id") == F.col("of_batch"))
    return changes.filter("change = 1").drop("of_batch").join(withdrawn, same, "left_anti")


def silver_stream(spark: SparkSession, bronze: str, stores: DataFrame, target: str, checkpoint: str,
                  files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Incremental Silver from the Bronze folder: per batch the sales it adds or withdraws, as ORC with zstd."""
    fields = StructType.fromDDL(RAW_SALES_DDL).fieldNames()

    def write(batch: DataFrame, batch_id: int) -> None:
        better = batch.filter(F.col("_best._batch_ts") == F.col("_last_ts")).persist()
        try:
            rows = better.select(*[F.col(c if c == "sale_id" else f"_best.{c}").alias(c) for c in fields])
            out = as_changes(clean_stream(rows, stores))
            replaced = better.filter("_first_ts < _last_ts").select(F.col("sale_id").alias("_id"))
            if not replaced.isEmpty():
                log = batch.sparkSession.read.schema(StructType([*out.schema.fields, *StructType.fromDDL("batch_id int").fields]))
                # Sales are landed about in order of their ids, so this skips the batches far from those corrected.
                earlier = _current(log.orc(target).filter((F.col("batch_id") < batch_id) & near_values(replaced, "sale_id")))
                old = earlier.join(replaced, F.col("sale_id").eqNullSafe(F.col("_id")), "left_semi")
                out = out.unionByName(old.select(*STREAM_SILVER_COLUMNS, F.lit(-1).alias("change"), F.col("batch_id").alias("of_batch")))
            out.write.mode("overwrite").option("compression", "zstd").orc(f"{target}/batch_id={batch_id}")
        finally:
            better.unpersist()

    # A Bronze batch done again after a stop replaces its files; the new ones hold the same rows, and the state knows them.
    landed = _files(spark, schema_of("raw_sales"), files_per_batch).option("ignoreMissingFiles", "true").parquet(bronze)
    return _start(best_rows(landed), write, checkpoint, trigger, "update")


def silver_rows(spark: SparkSession, silver: str) -> DataFrame:
    """The sales that streaming Silver holds now, one row per sale id."""
    return _current(spark.read.orc(silver)).select(*STREAM_SILVER_COLUMNS)


def _each_silver_batch(spark: SparkSession, silver: str, checkpoint: str, files_per_batch: int | None, trigger: dict | None,
                       write: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Call ``write`` with the whole content of every Silver batch that has new files, and its id."""
    schema = spark.read.orc(silver).schema
    # A Silver batch replayed after a crash replaces its files, so files listed earlier may be gone.
    files = _files(spark, schema, files_per_batch).option("ignoreMissingFiles", "true").orc(silver)

    def visit(batch: DataFrame, _: int) -> None:
        changes = batch.sparkSession.read.schema(schema).orc(silver)
        for row in batch.select("batch_id").distinct().collect():
            write(changes.filter(F.col("batch_id") == row["batch_id"]).drop("batch_id"), row["batch_id"])

    return _start(files, visit, checkpoint, trigger)


def too_late() -> F.Column:
    return (F.unix_micros("loaded_at") - F.unix_micros("sale_ts")) > LATENESS_MICROS


def hourly_stream(spark: SparkSession, silver: str, partials: str, late: str, checkpoint: str,
                  files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Hourly revenue per store, each hour closed to rows landing more than 48 hours after their sale.

    Rows that are too late go to the side dataset ``late``, with their ``change``.
    The rule is a property of each row, so the result does not depend on the order
    in which files arrive, which an event-time watermark would. Each Silver batch
    has one partial, and the mart adds the partials up (see ``hourly_mart``).
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.filter(too_late()).drop("of_batch").write.mode("overwrite").parquet(f"{late}/batch_id={batch_id}")
        part = (rows.filter(~too_late())
                .groupBy("store_id", F.window("sale_ts", "1 hour").alias("w"))
                .agg(F.sum("change").alias("orders"), F.sum(units("net_amount", 2) * F.col("change")).alias("revenue_cents"),
                     F.sum(F.when(F.col("net_amount").isNotNull(), F.col("change")).otherwise(0)).alias("priced")))
        (part.select("store_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders", "revenue_cents", "priced")
         .write.mode("overwrite").parquet(f"{partials}/batch_id={batch_id}"))

    return _each_silver_batch(spark, silver, checkpoint, files_per_batch, trigger, write)


def hourly_mart(spark: SparkSession, partials: str) -> DataFrame:
    """Hourly revenue per store: the partial sums added up, revenue rounded to cents."""
    p = spark.read.parquet(partials).groupBy("store_id", "window_start", "window_end").agg(
        F.sum("orders").cast("bigint").alias("orders"), unit_sum(F.col("revenue_cents"), 2).alias("revenue"), F.sum("priced").alias("priced"))
    return p.filter("orders > 0").select("store_id", "window_start", "window_end", "orders", F.when(F.col("priced") > 0, F.col("revenue")).alias("revenue"))


def daily_stream(spark: SparkSession, silver: str, partials: str, checkpoint: str,
                 files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Daily revenue, late rows included: one partial per Silver batch with the days it changed (see ``daily_mart``)."""

    def write(rows: DataFrame, batch_id: int) -> None:
        def signed(value: F.Column) -> F.Column:
            return F.sum(value * F.col("change"))

        part = rows.groupBy("sale_date").agg(
            F.sum("change").alias("orders"), signed(units("net_amount", 2)).alias("net_cents"),
            signed(units("discount_pct", 3)).alias("discount_mills"), signed(F.col("net_amount").isNotNull().cast("int")).alias("net_n"),
            signed(F.col("discount_pct").isNotNull().cast("int")).alias("discount_n"))
        part.write.mode("overwrite").parquet(f"{partials}/batch_id={batch_id}")

    return _each_silver_batch(spark, silver, checkpoint, files_per_batch, trigger, write)


def daily_mart(spark: SparkSession, partials: str) -> DataFrame:
    """The current daily revenue mart: the partial sums added up, with exact revenue and mean discount."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "net_cents", "net_n", "discount_mills", "discount_n")]
    days = spark.read.parquet(partials).groupBy("sale_date").agg(*sums).filter("orders > 0")
    mills = "cast(discount_mills as decimal(38, 0))"
    q = f"((2 * abs({mills}) + discount_n) div (2 * discount_n))"
    avg = F.expr(f"case when discount_n = 0 then null else "
                 f"cast(case when {mills} < 0 then -{q} else {q} end as double) / 1000 end")
    revenue = F.when(F.col("net_n") > 0, (F.col("net_cents").cast("decimal(38,0)") / F.lit(100)).cast("double"))
    return days.select("sale_date", F.col("orders").cast("bigint").alias("orders"), revenue.alias("revenue"), avg.alias("avg_discount"))
