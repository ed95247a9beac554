"""Contiguous shards of nearly equal byte size.

Documents are put in order of their id, the bytes before each document are
summed over the whole table, and the sum is cut at equal targets. A shard thus
holds one unbroken range of ids, and its size differs from the target by less
than one document. Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import Workspace, read_documents, running_totals, text_bytes

#: What a stored document takes besides its text: an eight-byte length.
RECORD_OVERHEAD = 8


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in one of ``shards`` shards.

    Returns the id, ``size`` (UTF-8 bytes of the text plus eight), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (the place inside the shard, from 0 without gaps).

    A null text counts as empty. A very long text stays in one shard, which it may fill
    beyond the target alone. Documents without an id come last. Repeated
    rows each get a slot of their own; between rows that agree in id, size and
    checksum any order is the same. An empty table gives an empty result, and
    with fewer documents than shards some shards stay empty.
    """
    work = Workspace(docs.sparkSession, "shards")
    text = text_bytes(text_col)
    sized = work.keep(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.lit(1).cast("long").alias("_one"),
        ),
        "sizes",
    )
    placed = running_totals(work, sized, [id_col, "size", "text_crc32"], {"_bytes_before": "size", "_rows_before": "_one"})
    total = sized.agg(F.sum("size")).first()[0] or 1
    # In decimals, since bytes times shards may leave the range of a long.
    cut = placed.withColumn("shard", F.floor(F.col("_bytes_before").cast("decimal(28,0)") * shards / F.lit(total).cast("decimal(19,0)")).cast("int"))
    firsts = cut.groupBy(F.col("shard").alias("_shard")).agg(F.min("_rows_before").alias("_first"))
    return cut.join(firsts, F.col("shard") == F.col("_shard")).select(
        id_col, "size", "text_crc32", "shard", (F.col("_rows_before") - F.col("_first")).alias("slot")
    )


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size, with the law the placement keeps."""
    placed = balanced_shards(read_documents(spark, base), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
