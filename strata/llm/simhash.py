"""Near-duplicate documents by SimHash fingerprints at a small Hamming distance.

Documents with equal fingerprints are linked at once. Distinct fingerprints are
compared exactly, in tiles: a tile holds the fingerprints that agree in the
number of set bits of each of their eight bytes. Two fingerprints differ in at
least as many bits as these counts do, so a tile only has to meet the tiles
whose counts are within the radius; all other pairs of tiles are skipped. What
is left is compared by exclusive-or and bit count in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.common import Workspace, batches_of, read_documents, text_bytes
from strata.llm.components import linked_components, roots

#: Rows that one task compares, and pairs it holds at a time.
ROWS_PER_BLOCK = 400_000
PAIRS_AT_ONCE = 4_000_000


def fingerprint(text: bytes, words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text over its shingles of ``words`` words.

    A-Z are lower-cased, words are separated by ASCII white space, and repeated
    shingles count as often as they occur. A text of fewer words is one shingle;
    a text without words has the fingerprint 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    starts = list(accumulate((len(t) + 1 for t in tokens), initial=0))
    ends = starts[min(words, len(tokens)):]
    hashes = np.array([xxh64_intdigest(joined[a:b - 1], 42) for a, b in zip(starts, ends)], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the fingerprint, as a signed long, of every document."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in batches_of(["doc_id", "text"], batches):
            marks = np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64)
            yield pa.record_batch({"doc_id": ids, "fingerprint": marks.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))
    return rows.mapInArrow(mark, "doc_id long, fingerprint long")


def _steps(places: int, radius: int) -> list[tuple[int, ...]]:
    """Each way in which ``places`` counts can change by up to ``radius`` in all."""
    if not places:
        return [()]
    return [(step, *rest) for step in range(-radius, radius + 1) for rest in _steps(places - 1, radius - abs(step))]


def near_links(work: Workspace, marks: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at a distance of up to ``radius``.

    ``marks`` has distinct fingerprints, each with a ``node``. Links within one
    block are returned as stars, so their number is at most that of the rows compared.
    """
    # Of two opposite steps one is enough: the pair meets in the tile of one of its members.
    near = np.array([step for step in _steps(8, radius) if step > (0,) * 8], np.int64).reshape(-1, 8)
    places = 9 ** np.arange(8)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each fingerprint at home in its own tile, and as a guest in half of the tiles near it."""
        for nodes, prints in batches_of(["node", "fingerprint"], batches):
            nodes, prints = nodes.to_numpy(zero_copy_only=False), prints.to_numpy(zero_copy_only=False)
            counts = np.bitwise_count(np.ascontiguousarray(prints).view(np.uint8).reshape(-1, 8)).astype(np.int64)
            yield pa.record_batch({"tile": counts @ places, "guest": np.zeros(len(nodes), bool), "node": nodes, "fingerprint": prints})
            for step in near:
                there = counts + step
                some = ((there >= 0) & (there <= 8)).all(axis=1)
                yield pa.record_batch({"tile": there[some] @ places, "guest": np.ones(some.sum(), bool), "node": nodes[some], "fingerprint": prints[some]})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Compare the members at home in each tile with each other and with its guests."""
        rows = rows.sort_values(["tile", "guest"], kind="stable")
        tile, guest, prints = rows.tile.to_numpy(), rows.guest.to_numpy(), rows.fingerprint.to_numpy()
        first = np.searchsorted(tile, tile)
        homes = np.add.reduceat(~guest, np.unique(first)).repeat(np.diff([*np.unique(first), len(tile)])) if len(tile) else first
        # A guest meets every member at home, and a member those before it.
        meets = np.where(guest, homes, np.arange(len(tile)) - first)
        found, upto = [], np.cumsum(meets)
        begin = 0
        while begin < len(tile):
            end = max(begin + 1, int(np.searchsorted(upto, (upto[begin - 1] if begin else 0) + PAIRS_AT_ONCE, "right")))
            n = meets[begin:end]
            one = np.repeat(np.arange(begin, end), n)
            other = first[one] + np.arange(len(one)) - np.repeat(np.cumsum(n) - n, n)
            close = np.bitwise_count(prints[one] ^ prints[other]) <= radius
            found.append((one[close], other[close]))
            begin = end
        # The same fingerprint stands in several tiles of a block, so links are drawn between nodes.
        nodes, place = np.unique(rows.node.to_numpy(), return_inverse=True)
        one, other = (place[np.concatenate([f[k] for f in found])] if found else np.zeros(0, int) for k in (0, 1))
        root = roots(len(nodes), one, other)
        linked = root != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})

    blocks = max(1, marks.count() * (len(near) + 1) // ROWS_PER_BLOCK)
    visits = marks.select("node", "fingerprint").mapInArrow(visit, "tile long, guest boolean, node long, fingerprint long")
    return visits.groupBy(F.pmod(F.xxhash64("tile"), F.lit(blocks)).alias("block")).applyInPandas(
        compare, "a long, b long"
    )


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in up to ``radius`` bits, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id in the group.

    Null and empty texts have the fingerprint 0 and are linked like any other. That of a
    very long text covers all its words.
    Rows that repeat an id are each returned. A row without an id gets the group
    of its fingerprint but never names one; the group is null where no row has
    an id. An empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "simhash")
    marks = work.keep(fingerprints(docs, words, id_col, text_col), "fingerprints")
    # The smallest id with a fingerprint stands for it, so that the smallest node of a component is its id.
    distinct = work.keep(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct")
    groups = linked_components(work, near_links(work, distinct.where("node is not null"), radius))
    named = distinct.join(groups, "node", "left").select(F.col("fingerprint"), F.coalesce("component", "node").alias("component_id"))
    return marks.join(work.keep(named, "groups"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document, over three-word shingles at two or fewer differing bits."""
    return near_duplicates(read_documents(spark, base), words=3, radius=2)
