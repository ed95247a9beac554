"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a share of all words by its weight. Where the share is larger
than the source, whole epochs of it come first; the rest is a selection of its
documents. For the selection every document draws an exponential key divided by
its quality weight (the sampling of Efraimidis and Spirakis); documents are
taken in order of the key until the budget is met, so better text is likelier
to be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import WORD, Workspace, read_documents, running_totals


def letter_share(text: Column) -> Column:
    """A plain quality weight from 0.05 to 1: the share of letters and white space among a text's characters."""
    kept = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(F.try_divide(kept, F.length(text)), F.lit(0.05)))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Split the words of all sources over them by weight, none above ``max_epochs`` times its own size.

    ``sizes`` has one row per source with its ``source_size``. The sources take
    the ``weights`` in turn, in code point order with null last. What a full
    source can't take goes to the others by weight. That ends where every
    source that isn't full gets the same number of words per unit of weight:
    with the sources sorted by the level at which they are full, it is the
    first level that the words left over don't reach.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = sizes.withColumn("_weight", weight).withColumn("_most", F.col("source_size") * F.lit(float(max_epochs)))
    level = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, after = level.rowsBetween(Window.unboundedPreceding, -1), level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    shared = full.withColumn(
        "_level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_weight").over(after),
    )
    return shared.select("source", "source_size", F.least("_most", F.col("_weight") * F.max("_level").over(everything)).alias("target"))


def drawing_key(draw_by: Sequence[str], seed: int, quality: Column) -> Column:
    """An exponential draw for each document, divided by its quality weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *draw_by), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / quality


def _mix(work: Workspace, sized: DataFrame, id_col: str, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Add to ``sized`` (id, source, size, _key) its source's size, target and ``_epochs``, and whether a further copy is ``_selected``."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    targets = targets.withColumn("_epochs", F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)))
    targets = work.keep(targets.withColumnRenamed("source", "_source"), "targets")
    keyed = running_totals(work, sized, ["_key", id_col, "size"], {"_before": "size"}, group="source")
    mixed = keyed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    # A document goes in when at least half of it fits, which ends nearest to the budget.
    rest = F.col("target") - F.col("_epochs") * F.col("source_size")
    return mixed.withColumn("_selected", (F.col("_before") + F.col("size") / 2 <= rest) & (rest > 0))


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, key: Column) -> DataFrame:
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col(id_col), F.col(source_col).alias("source"), size.alias("size"), key.alias("_key"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float], max_epochs: float = 3.0, seed: int = 42,
    quality: Column | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    draw_by: Sequence[str] = (),
) -> DataFrame:
    """How often the mix takes each document.

    Returns the id, ``source``, ``size`` (words), ``source_size``, ``target``
    (words the source should give), ``copies`` (times the document is taken) and
    ``taken`` (words taken, repeats counted). ``quality`` is a positive weight
    per document, by default the share of letters.

    Texts that are null or hold no word have size 0 and follow their source's
    epochs. A very long text is taken or left as a whole. A null source is a source
    of its own. Reruns agree, since keys hash the id and the seed; rows that repeat
    an id share its key and are taken next to each other. Where ids differ between
    reruns, ``draw_by`` names the columns to hash instead. An empty table gives an
    empty result.
    """
    work = Workspace(docs.sparkSession, "mix")
    key = drawing_key(draw_by or [id_col], seed, letter_share(F.col(text_col)) if quality is None else quality)
    mixed = _mix(work, work.keep(_sized(docs, id_col, text_col, source_col, key), "sizes"), id_col, weights, max_epochs)
    copies = (F.col("_epochs") + F.when(F.col("_selected"), 1).otherwise(0)).cast("long")
    return mixed.withColumn("copies", copies).select(
        id_col, "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def take_mix(
    docs: DataFrame, weights: Sequence[float], row_col: str, draw_by: Sequence[str], max_epochs: float = 3.0, seed: int = 42,
    quality: Column | None = None, text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The documents of the mix themselves, with all their columns, each as often as ``mix_sources`` takes it.

    ``row_col`` holds a different value in every row, the same each time ``docs`` is read.
    The documents selected from a source are the first ones in the order of their keys, so one
    last key per source tells for every row whether it is among them. The rows
    are compared with it where they lie, and texts are not shuffled.
    """
    work = Workspace(docs.sparkSession, "mix")
    key = drawing_key(draw_by, seed, letter_share(F.col(text_col)) if quality is None else quality)
    mixed = _mix(work, work.keep(_sized(docs, row_col, text_col, source_col, key), "sizes"), row_col, weights, max_epochs)
    place = F.struct(F.col("_key").alias("key"), F.col(row_col).alias("row"))
    last = work.keep(mixed.groupBy("source").agg(F.max("_epochs").alias("epochs"), F.max(F.when(F.col("_selected"), place)).alias("last")), "last-keys")
    # Held in one column, the documents' own names can't clash with the ones used here.
    held = docs.select(F.struct(*docs.columns).alias("doc"), F.struct(key.alias("key"), F.col(row_col).alias("row")).alias("place"), F.col(source_col).alias("of"))
    copies = F.col("epochs") + F.coalesce((F.col("place") <= F.col("last")).cast("int"), F.lit(0))
    taken = held.join(last, F.col("of").eqNullSafe(F.col("source"))).select("doc", F.explode(F.array_repeat(F.lit(True), copies.cast("int"))))
    return taken.select("doc.*")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """What a mix of all documents takes when the sources weigh 5, 2 and 1 in turn."""
    return mix_sources(read_documents(spark, base), weights=(5, 2, 1)).drop("source", "copies")
