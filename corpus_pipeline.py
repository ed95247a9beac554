"""Prepare a training corpus: from raw documents to balanced shards.

The stages run in order. Each takes the documents that the one before it kept,
and its result is written below the shared folder of ``spark.checkpoint.dir`` and
read again, so a lost executor costs one stage at most. Stages decide by row and
not by id: every row has a key of its own in ``ROW``, so documents without an id,
or with one that others share, are judged like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import Workspace, read_documents
from strata.llm.decontaminate import find_items
from strata.llm.language import UNDETERMINED, identify_languages, train_languages
from strata.llm.mixing import take_mix
from strata.llm.sharding import balanced_shards
from strata.llm.simhash import near_duplicates

#: A language found with less certainty than this is rejected.
LEAST_CERTAINTY = 0.3
#: The column with the key of each row, which every stage but the last hands on.
ROW = "corpus_pipeline_row"


def _with_keys(spark: SparkSession, docs: DataFrame, stage: str) -> DataFrame:
    """``docs`` with a key for every row, which is written before use unless an earlier stage gave it."""
    if ROW in docs.columns:
        return docs
    return Workspace(spark, stage).keep(docs.withColumn(ROW, F.monotonically_increasing_id()), "keys")


def _without(spark: SparkSession, rows: DataFrame, rejected: DataFrame, stage: str) -> DataFrame:
    """``rows`` but for those whose key is in ``rejected``, which is written first so that its true size decides the join."""
    return rows.join(Workspace(spark, stage).keep(rejected.select(ROW).distinct(), "rejected"), ROW, "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove documents without a letter or whose language can't be told; adds the key of each row.

    Where no document is labelled, languages can't be learned, and only documents without a letter go.
    """
    # Learned from a sample of rows, as a sample of ids would take all documents without an id or none.
    model = train_languages(docs.withColumn(ROW, F.monotonically_increasing_id()), id_col=ROW)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}")).withColumn(ROW, F.monotonically_increasing_id())
    found = identify_languages(docs.withColumn("corpus_pipeline_doc", F.struct(*docs.columns)), model, keep="corpus_pipeline_doc")
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY))
    return known.select("corpus_pipeline_doc.*").withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near-duplicates, keep one row: that with the smallest id, or any if none has an id."""
    rows = _with_keys(spark, docs, "copies")
    groups = near_duplicates(rows, words=3, radius=2, id_col=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    # Rows that agree in their id are told apart by their content first, so that reruns keep the same.
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text", "source").alias("content"), ROW)
    ranked = Workspace(spark, "copies").keep(groups.join(rows.select(ROW, rank.alias("rank")), ROW), "groups")
    first = ranked.groupBy("component_id").agg(F.min("rank").alias("first")).select(f"first.{ROW}")
    return _without(spark, rows, ranked.join(first, ROW, "left_anti"), "copies").select(docs.columns)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove documents that hold an item of the benchmark."""
    rows = _with_keys(spark, docs, "benchmark")
    found = find_items(rows, read_documents(spark, base, "benchmark"), id_col=ROW)
    return _without(spark, rows, found.select(F.col("doc_id").alias(ROW)), "benchmark").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: never, once or up to three times.

    Rows taken more than once get keys of their own.
    """
    rows = _with_keys(spark, docs, "mix")
    taken = take_mix(rows, weights=(5, 2, 1), row_col=ROW, draw_by=("doc_id", "text"))
    return taken.withColumn(ROW, F.monotonically_increasing_id())


def place_in_shards(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents of the mix with their place, a shard and a slot in it, among 24 shards of nearly equal size.

    Rows written together have keys in a row, and so have shards and slots. So a few
    stretches of rows tell the place of every document, and texts are not shuffled.
    """
    rows = _with_keys(spark, docs, "shards")
    places = balanced_shards(rows, shards=24, id_col=ROW)
    # The upper bits of a key name the task that wrote the row.
    task = F.shiftright(ROW, 33)
    stretches = places.groupBy(task.alias("task"), "shard").agg(F.min(ROW).alias("first"), F.max(ROW).alias("last"), F.min("slot").alias("first_slot"))
    stretches = Workspace(spark, "shards").keep(stretches, "stretches")
    held = rows.select(F.struct(*[c for c in rows.columns if c != ROW]).alias("doc"), F.col(ROW).alias("key"), task.alias("of"))
    placed = held.join(stretches, (F.col("of") == F.col("task")) & F.col("key").between(F.col("first"), F.col("last")))
    taken = {c.lower() for c in docs.columns}
    shard, slot = (name if name not in taken else f"corpus_{name}" for name in ("shard", "slot"))
    return placed.select("doc.*", F.col("shard").alias(shard), (F.col("key") - F.col("first") + F.col("first_slot")).alias(slot))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark items", remove_benchmark_items),
    ("source mix", mix_to_weights),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents below ``base``; returns every document taken, with its shard and slot."""
    work, docs = Workspace(spark, "corpus"), read_documents(spark, base)
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
