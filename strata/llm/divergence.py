"""How much the sources of each language differ in their words, and by which words.

Every task folds whole documents into stripes: one hash entry per term, holding the
number of documents with the term and its occurrences per source. When the stripes
of a task outgrow its memory they are spilled as rows, and a new set is begun. The
rows are then merged by term. A merged stripe holds all that is known of its term,
so the divergences between sources are sums over stripes, without a row per
occurrence at any point.

Probabilities are smoothed and kept as whole billionths, so all results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import Workspace, batches_of, read_documents

#: About how many bytes of stripes a task holds before it spills them.
STRIPE_BYTES = 128 << 20
#: Probabilities that a task compares at a time.
CELLS_AT_ONCE = 4_000_000
#: Added to every count, so that no term has the probability zero.
SMOOTHING = 5


def fold_stripes(docs: DataFrame) -> DataFrame:
    """Stripes of ``docs`` (lang, source and text, none null): a language's term with its documents and occurrences per source.

    A term is a run of ASCII letters and characters beyond ASCII; only A-Z are
    lower-cased. A term has one row per spill, so rows of a term are still to be merged.
    """
    # In UTF-8, bytes beyond ASCII only occur in characters beyond ASCII.
    letters = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()

    def rows(stripes: dict[tuple[str, bytes], list]) -> pa.RecordBatch:
        counts = [stripe[1] for stripe in stripes.values()]
        ends = np.cumsum([0, *map(len, counts)])
        return pa.record_batch({
            "lang": pa.array([lang for lang, _ in stripes], pa.string()),
            "term": pa.array([term for _, term in stripes], pa.binary()).cast(pa.string()),
            "documents": pa.array([stripe[0] for stripe in stripes.values()], pa.int64()),
            "sources": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array([s for c in counts for s in c], pa.string())),
            "counts": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array([n for c in counts for n in c.values()], pa.int64())),
        })

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes, held = {}, 0
        for columns in batches_of(["lang", "source", "text"], batches):
            for lang, source, text in zip(*columns):
                lang, source = lang.as_py(), source.as_py()
                for term, n in Counter(text.as_py().translate(letters).split()).items():
                    stripe = stripes.get((lang, term))
                    if stripe is None:
                        stripe = stripes[lang, term] = [0, {}]
                        held += 400 + len(term)
                    held += 0 if source in stripe[1] else 80
                    stripe[0] += 1
                    stripe[1][source] = stripe[1].get(source, 0) + n
                if held > STRIPE_BYTES:
                    yield rows(stripes)
                    stripes, held = {}, 0
        yield rows(stripes)

    ddl = "lang string, term string, documents long, sources array<string>, counts array<long>"
    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(fold, ddl)


def merge_stripes(stripes: DataFrame, least_documents: int) -> DataFrame:
    """One stripe per language and term that occurs in at least ``least_documents`` documents, with its ``counts`` by source."""
    # Dealt by term while still in stripes; both aggregates then find their rows in place.
    dealt = stripes.repartition("lang", "term")
    # The documents of a stripe travel as the count of a source without a name.
    cells = dealt.select("lang", "term", F.inline(F.arrays_zip(
        F.concat("sources", F.array(F.lit(None).cast("string"))).alias("source"), F.concat("counts", F.array("documents")).alias("n"))))
    sums = cells.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    named = F.when(F.col("source").isNotNull(), F.struct("source", "n"))
    merged = sums.groupBy("lang", "term").agg(
        F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("documents"), F.map_from_entries(F.collect_list(named)).alias("counts"))
    return merged.where(F.col("documents") >= least_documents)


def billionths(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed probability of a term with ``count`` of ``total`` occurrences, in billionths from 1 up."""
    above = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)")
    return 1 + F.floor(above / (total + SMOOTHING * terms).cast("decimal(20,0)")).cast("long")


def pair_sums(probabilities: DataFrame) -> DataFrame:
    """The sum of |p - q| over all rows of a language, for each pair (a, b) of places with a < b in its arrays ``p``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for langs, found in batches_of(["lang", "p"], batches):
            for lang in pc.unique(langs).to_pylist():
                part = found.filter(pc.equal(langs, lang))
                table = part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
                width = table.shape[1]
                total = sums.setdefault(lang, np.zeros((width, width), np.int64))
                for begin in range(0, len(table), max(1, CELLS_AT_ONCE // width)):
                    rows = table[begin:begin + max(1, CELLS_AT_ONCE // width)]
                    for a in range(width - 1):
                        total[a, a + 1:] += np.abs(rows[:, a + 1:] - rows[:, a, None]).sum(axis=0)
        for lang, total in sums.items():
            a, b = np.triu_indices(len(total), 1)
            yield pa.record_batch({"lang": pa.array([lang] * len(a), pa.string()), "a": a, "b": b, "value": total[a, b]})

    parts = probabilities.select("lang", "p").mapInArrow(compare, "lang string, a long, b long, value long")
    return parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergences(
    docs: DataFrame, least_documents: int = 30, top_terms: int = 50,
    text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
) -> DataFrame:
    """Compare the sources within each language by the smoothed probabilities of their terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part
    'pair' the item is another source of the language, and the value the sum of the
    differences in probability over all terms that ``least_documents`` documents of
    the language hold. In part 'term' the items are the ``top_terms`` terms of the
    source that are most over-represented against the language. Values are in
    billionths; ties go to the item first in byte order.

    A null text, language or source counts as the empty string. A source whose
    documents hold no term is still compared. A text is folded at once, so a very
    long one needs memory for its own words only. Repeated rows count each time. An
    empty table gives an empty result, and so does a language with one source but
    for its terms.
    """
    work = Workspace(docs.sparkSession, "divergence")
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    stripes = work.keep(merge_stripes(fold_stripes(rows), least_documents), "stripes")

    totals = stripes.select("lang", F.explode("counts").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").select("lang", F.struct("source", F.coalesce("n", F.lit(0)).alias("n")).alias("source"))
    terms = stripes.groupBy("lang").agg(F.count("*").alias("terms"))
    langs = sources.groupBy("lang").agg(F.sort_array(F.collect_list("source")).alias("sources")).join(terms, "lang", "left")
    langs = work.keep(langs.select("*", F.aggregate("sources", F.lit(0).cast("long"), lambda n, s: n + s["n"]).alias("total")), "languages")

    def count(source: Column) -> Column:
        return F.coalesce(F.try_element_at("counts", source), F.lit(0))

    everywhere = F.aggregate(F.map_values("counts"), F.lit(0).cast("long"), lambda n, m: n + m)
    probabilities = work.keep(stripes.join(langs, "lang").select(
        "lang", "term", F.transform("sources", lambda s: billionths(count(s["source"]), s["n"], F.col("terms"))).alias("p"),
        F.transform("sources", lambda s: count(s["source"]) > 0).alias("occurs"), billionths(everywhere, F.col("total"), F.col("terms")).alias("q"),
    ), "probabilities")

    names = langs.select("lang", F.posexplode("sources.source").alias("a", "source"))
    others = langs.select("lang", F.posexplode("sources.source").alias("b", "item"))
    sums = pair_sums(probabilities).withColumnsRenamed({"a": "low", "b": "high"})
    pairs = names.join(others, "lang").where("a <> b").select("*", F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    pairs = pairs.join(sums, ["lang", "low", "high"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    cells = probabilities.select("lang", "term", "q", F.posexplode(F.arrays_zip("p", "occurs")).alias("a", "cell")).where("cell.occurs and cell.p > q")
    over = cells.join(names, ["lang", "a"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("cell.p") - F.col("q")).alias("value"))

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))

    return ranked(pairs).unionByName(ranked(over).where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, base: str) -> DataFrame:
    """How the sources of all documents differ, over terms of at least 30 documents of their language."""
    return source_divergences(read_documents(spark, base))


# DuckDB SQL stating the divergences of all documents; used to test them.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS n, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), words AS (
  SELECT n, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT n) >= 30),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
cells AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, v,
         sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, g.source) AS source_n,
         sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, k.term) AS term_n, sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang) AS lang_n
  FROM groups g JOIN kept k USING (lang) JOIN sizes USING (lang) LEFT JOIN counts c USING (lang, source, term)
), chances AS (
  SELECT lang, source, term, n, 1 + (1000000000 * (n + 5)::HUGEINT) // (source_n + 5 * v) AS p,
         1 + (1000000000 * (term_n + 5)::HUGEINT) // (lang_n + 5 * v) AS q
  FROM cells
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN chances x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN chances y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM chances WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
