"""Find benchmark items inside training documents.

Every item is compared with windows of a document that are as long as the item.
The comparison has three steps, all DataFrame expressions:

1. Where a window is similar enough, it holds at least one of a few shingles of
   the item: with similarity s, a share of 1 - s of the item's shingles may be
   missing, so one shingle more than that is looked up. Each one found places a
   window, and others displaced by up to as many words as shingles may be
   missing, since words may have been put in or left out before it. Windows with the same words are compared once, however many
   documents hold them.
2. Window and item are reduced to 64-bit SimHash fingerprints over their words.
   Fingerprints are cut into four blocks; of two that differ in up to 15 bits,
   one block differs in up to three. So each item is listed under every value
   within three bits of each of its blocks, and looking up the four blocks of a
   window finds all items within the radius.
3. For the pairs found, the similarity over five-word shingles is computed
   exactly, each shingle weighing as often as it occurs.

An item too short for a shingle of five words is similar only to its own words, so
it is looked up among all runs of as many words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import Workspace, read_documents

BLOCKS = 4
BLOCK_BITS = 16


def words_of(text: str) -> Column:
    """The lower-cased words of a text column, split at ASCII white space; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def shingles_of(words: Column, width: int) -> Column:
    """A hash of each run of ``width`` words, repeats included; fewer words are one shingle, no words none."""
    # The words are bound to a lambda's variable so that they are computed once and not for each shingle.
    bound = F.transform(F.array(words), lambda w: F.when(
        F.size(w) > 0,
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, width))),
    ).otherwise(F.array().cast("array<bigint>")))
    return F.element_at(bound, 1)


def simhash_of(hashes: str) -> Column:
    """The 64-bit fingerprint of an array of hashes: a bit is set where it is set in over half of them."""
    return F.expr(
        f"aggregate(sequence(0, 63), 0L, (print, bit) -> print | "
        f"shiftleft(cast(2 * aggregate({hashes}, 0, (n, hash) -> n + getbit(hash, bit)) > size({hashes}) as bigint), bit))"
    )


def _block(fingerprint: str, block: Column | str) -> str:
    return f"cast(shiftrightunsigned({fingerprint}, {block} * {BLOCK_BITS}) & {2**BLOCK_BITS - 1} as int)"


def place_windows(docs: DataFrame, items: DataFrame, width: int, similarity: float) -> DataFrame:
    """Windows (doc_id, start, words) of the documents where a similar item may lie."""
    missing = F.floor(F.size("shingles") * F.lit(1 - similarity) + F.lit(1e-9)).cast("int")
    placed = F.transform("shingles", lambda hash, at: F.struct(hash.alias("hash"), at.alias("offset")))
    seeds = items.select(F.size("words").alias("length"), missing.alias("missing"), F.explode(F.slice(F.array_sort(placed), F.lit(1), missing + 1)).alias("seed"))
    seeds = seeds.select("length", "missing", "seed.*").distinct()
    found = docs.select("doc_id", F.posexplode(shingles_of(words_of("text"), width)).alias("at", "hash")).join(seeds, "hash")
    placed = found.select("doc_id", (F.col("at") - F.col("offset")).alias("start"), F.col("length").alias("words"), "missing").distinct()
    displaced = F.explode(F.sequence(F.col("start") - F.col("missing"), F.col("start") + F.col("missing"))).alias("start")
    return placed.select("doc_id", displaced, "words").where(F.col("start") + F.col("words") > 0).distinct()


def find_runs(docs: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Items of the given few ``lengths`` in words that stand in a document word for word, once per pair."""
    runs = F.array_distinct(F.flatten(F.array(*[shingles_of(words_of("text"), length) for length in lengths])))
    found = docs.select("doc_id", F.explode(runs).alias("run")).join(items.select("item_id", F.xxhash64("words").alias("run")), "run")
    return found.select("doc_id", "item_id", F.lit(1.0).alias("similarity")).distinct()


def find_items(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, similarity: float = 0.8, radius: int = 15,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id`` and the highest ``similarity``, once per pair.

    Null and empty texts hold nothing and are found nowhere. An item of fewer
    than ``width`` words is found where its words stand together unchanged.
    Repeated documents are reported once. Documents without an id can't be named
    and are left out. An item that several rows repeat is reported under each id.
    Very long documents are searched to their end. An empty table on either side gives
    an empty result.
    """
    work = Workspace(docs.sparkSession, "decontaminate")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    items = benchmark.select(F.col(item_col).alias("item_id"), words_of(item_text_col).alias("words")).where("size(words) > 0")
    items = work.keep(items.withColumn("shingles", shingles_of(F.col("words"), width)).withColumn("hashes", shingles_of(F.col("words"), 1)), "items")
    short = items.where(F.size("words") < width)
    lengths = sorted(row.length for row in short.select(F.size("words").alias("length")).distinct().collect())
    runs = find_runs(docs, short, lengths) if lengths else None
    items = items.where(F.size("words") >= width)

    places = work.keep(
        place_windows(docs, items, width, similarity).groupBy("doc_id").agg(F.collect_set(F.struct("start", "words")).alias("windows")), "windows"
    )
    cut = F.expr("transform(windows, w -> slice(words, greatest(w.start, 0) + 1, w.words + least(w.start, 0)))")
    windows = docs.join(places, "doc_id").withColumn("words", words_of("text")).select("doc_id", F.explode(cut).alias("words"))
    windows = work.keep(windows.select("doc_id", "words", F.xxhash64("words").alias("window")).distinct(), "window-words")
    texts = windows.groupBy("window").agg(F.first("words").alias("words"))
    texts = work.keep(texts.withColumn("shingles", shingles_of(F.col("words"), width)).withColumn("hashes", shingles_of(F.col("words"), 1)), "window-texts")

    blocks = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    listed = items.select("item_id", simhash_of("hashes").alias("item_print")).select("item_id", "item_print", blocks)
    flips = F.lit([value for value in range(2**BLOCK_BITS) if value.bit_count() <= radius // BLOCKS])
    listed = listed.select("*", F.explode(flips).alias("flip")).withColumn("value", F.expr(_block("item_print", "block") + " ^ flip"))
    sought = texts.select("window", simhash_of("hashes").alias("print")).select("window", "print", blocks).withColumn("value", F.expr(_block("print", "block")))
    near = sought.join(listed, ["block", "value"]).where(F.bit_count(F.expr("print ^ item_print")) <= radius).select("window", "item_id").distinct()

    def counted(rows: DataFrame, key: str) -> DataFrame:
        exploded = rows.select(key, F.size("shingles").alias(f"{key}_size"), F.explode("shingles").alias("shingle"))
        return exploded.groupBy(key, f"{key}_size", "shingle").agg(F.count("*").alias(f"{key}_count"))

    shared = near.join(counted(texts, "window"), "window").join(counted(items, "item_id"), ["item_id", "shingle"])
    both = F.sum(F.least("window_count", "item_id_count"))
    similar = shared.groupBy("window", "item_id", "window_size", "item_id_size").agg(both.alias("both"))
    similar = similar.withColumn("similarity", F.col("both") / (F.col("window_size") + F.col("item_id_size") - F.col("both")))
    found = windows.select("doc_id", "window").join(work.keep(similar.where(F.col("similarity") >= similarity), "similar"), "window")
    found = found.select("doc_id", "item_id", "similarity")
    return (found.union(runs) if runs else found).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and their similarity."""
    return find_items(read_documents(spark, base), read_documents(spark, base, "benchmark"))
