"""Remove passages that repeat earlier text, found with sorted suffixes.

A string of ``least`` bytes counts as repeated if it also starts earlier: in a
document with a smaller id, or before it in the same document. All bytes that
such strings cover are removed.

Sorting every suffix of a corpus costs far more than finding its repeats, so the
suffix array is sparse. Each string of ``least`` bytes has an anchor: the place
where a hash of the next 20 bytes is smallest. Equal strings have their anchors
at the same place, so only anchors whose hash occurs more than once need a look,
and strings can only be equal if their anchors are. For these anchors the
suffixes to the right and the reversed prefixes to the left are sorted, first
level by level, eight bytes at a time, to a shallow depth, then with blind tries
where the order is still open. Both orders come with the lengths of common prefixes. Two strings
are equal where the text agrees far enough on either side of the anchor.

Some anchors are very common: a licence line, or a phrase of 20 bytes in a third
of all texts. Before such anchors are sorted, copies that also agree in all text
around them are taken out, and the rest is told apart by more and more of the text
that all its strings share, until a task can hold each part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import Workspace, batches_of, read_documents, text_bytes

GRAM = 20
#: Eight-byte words that are sorted level by level before blind tries take over.
SHALLOW_WORDS = 4
#: Anchors that one task sorts.
ANCHORS_PER_BLOCK = 60_000
#: Anchors with the same text that are sorted together; more are told apart by the text around them.
CROWDED = 20_000


def anchors(text: bytes, least: int) -> tuple[np.ndarray, ...]:
    """The anchors of a text: hash, place, and the first and last start of the strings they stand for."""
    if len(text) < least:
        return (np.zeros(0, np.int64),) * 4
    b = np.frombuffer(text, np.uint8)
    eight = np.lib.stride_tricks.sliding_window_view(b, 8).copy().view(np.uint64)[:, 0]
    n = len(b) - GRAM + 1
    h = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    for word, factor in ((eight[8:8 + n], 0xC2B2AE3D27D4EB4F), (eight[12:12 + n], 0x165667B19E3779F9)):
        h ^= h >> np.uint64(32)
        h = (h + word) * np.uint64(factor)
    h ^= h >> np.uint64(29)
    # The leftmost least hash among the grams of each string.
    window, lowest, at = least - GRAM + 1, h, np.arange(n)
    reach = 1
    while reach < window:
        step = min(reach, window - reach)
        left, right = lowest[:-step], lowest[step:]
        at = np.where(right < left, at[step:], at[:-step])
        lowest = np.minimum(left, right)
        reach += step
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    return h[at[first]].view(np.int64), at[first], first, last


def blind_trie(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """The order of ``strings``, all of one length, and the length each shares with the one before it.

    Inner nodes hold only the depth at which strings part. A new string goes down
    by the bytes at these depths alone, is compared with the leaf it arrives at,
    and branches off where they first differ.
    """
    length = len(strings[0])
    root: list = [length, [0]]
    for new, string in enumerate(strings[1:], 1):
        node = root
        while node[0] < length:
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        leaf = strings[node[1][0]]
        if leaf == string:
            node[1].append(new)
            continue
        low, high = 0, length
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if leaf[:middle] == string[:middle] else (low, middle)
        parent, node = None, root
        while node[0] < low:
            parent, node = node, node[1][string[node[0]]]
        fresh = [length, [new]]
        if node[0] == low:
            node[1][string[low]] = fresh
        else:
            inner = [low, {leaf[low]: node, string[low]: fresh}]
            if parent is None:
                root = inner
            else:
                parent[1][string[parent[0]]] = inner
    order, shared, stack = [], [], [(root, 0)]
    while stack:
        (depth, below), common = stack.pop()
        if depth == length:
            order += below
            shared += [common] + [length] * (len(below) - 1)
        else:
            kids = sorted(below)
            stack += [(below[k], depth if k != kids[0] else common) for k in reversed(kids)]
    return order, shared


def deep_shallow_sort(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the byte strings in ``rows``, and the length each shares with the one before it.

    The shallow part takes eight bytes as one character and sorts all groups of a
    level together, each by its next character.
    """
    n, width = rows.shape
    words = np.zeros((n, -(-width // 8) * 8), np.uint8)
    words[:, :width] = rows
    words = words.view(">u8").astype(np.uint64)
    order, group, shared = np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for depth in range(min(SHALLOW_WORDS, words.shape[1])):
        order = order[np.lexsort((words[order, depth], group))]
        key = words[order, depth]
        tied = np.append(False, (group[1:] == group[:-1]))
        differ = np.append(np.uint64(0), key[1:] ^ key[:-1])
        parts = tied & (differ != 0)
        # The leading zero bytes of the difference are what both still share.
        zeros = 7 - np.floor(np.log2(np.maximum(differ[parts], np.uint64(1)).astype(np.longdouble))).astype(np.int64) // 8
        shared[parts] = depth * 8 + zeros
        group = np.cumsum(~tied | parts)
    start = np.flatnonzero(np.diff(group, prepend=-1))
    for begin, end in zip(start, np.append(start[1:], n)):
        if end - begin > 1:
            inside, lengths = blind_trie([rows[i].tobytes() for i in order[begin:end]])
            order[begin:end] = order[begin:end][inside]
            shared[begin + 1:end] = lengths[1:]
    return order, np.minimum(shared, width)


def repeated_strings(found: pd.DataFrame, least: int) -> pd.DataFrame:
    """The spans (doc_id, begin, end) covered by strings that start earlier too, among anchors with equal hashes."""
    found = found.drop_duplicates(["doc_id", "place", "first"]).sort_values(["doc_id", "place"], ignore_index=True)
    n, before = len(found), least - GRAM
    right, left = np.zeros((n, least), np.uint8), np.zeros((n, before), np.uint8)
    place, first, last = (found[c].to_numpy() for c in ("place", "first", "last"))
    for k, (text, reach) in enumerate(zip(found.text, place - first)):
        b = np.frombuffer(text, np.uint8)
        right[k, :len(b) - reach] = b[reach:]
        left[k, :reach] = b[:reach][::-1]
    (right_order, right_shared), (left_order, left_shared) = deep_shallow_sort(right), deep_shallow_sort(left)
    right_class, left_class = np.empty(n, np.int64), np.empty(n, np.int64)
    repeated = np.zeros((n, before + 2), np.int8)
    for reach in range(before + 1):
        some = np.flatnonzero((place - last <= reach) & (reach <= place - first))
        if len(some) > 1:
            # Texts that agree for so many bytes on a side are in one class.
            right_class[right_order] = np.cumsum(right_shared < least - reach)
            left_class[left_order] = np.cumsum(left_shared < reach)
            _, earliest, same = np.unique(left_class[some] * (n + 1) + right_class[some], return_index=True, return_inverse=True)
            repeated[some[earliest[same] != np.arange(len(some))], reach + 1] = 1
    # Runs of neighbouring starts make one span.
    steps = np.diff(repeated, axis=1, append=0)
    (row, low), (_, high) = np.nonzero(steps == 1), np.nonzero(steps == -1)
    return pd.DataFrame({"doc_id": found.doc_id.to_numpy()[row], "begin": place[row] - high + 1, "end": place[row] - low + least})


def narrowed(strings: DataFrame, starts: int, least: int) -> DataFrame:
    """Divide the strings of each anchor into bands of ``starts`` neighbouring starts, keyed by the text that all of a band share."""
    bands = strings.withColumn("low", F.explode(F.sequence(F.lit(0), F.lit(least - GRAM), F.lit(starts))))
    bands = bands.withColumn("from", F.greatest("first", F.expr(f"place - low - {starts - 1}"))).withColumn("to", F.least("last", F.expr("place - low")))
    return bands.where(F.col("from") <= F.col("to")).select(
        F.xxhash64("low", F.expr(f"substring(text, cast(place - low - first as int) + 1, {least - starts + 1})")).alias("key"),
        "doc_id", "place", F.col("from").alias("first"), F.col("to").alias("last"),
        F.expr(f"substring(text, cast(from - first as int) + 1, cast(to - from as int) + {least})").alias("text"),
    )


def without_crowds(work: Workspace, strings: DataFrame, least: int) -> tuple[DataFrame, DataFrame | None]:
    """Divide ``strings`` until no key is crowded; also returns the spans found to be repeats on the way.

    In the last step a band is a single string, of which only the earliest stays,
    so every crowd ends however common a passage is.
    """
    settled, repeats = None, None
    for starts in (least - GRAM + 1, 9, 1):
        crowded = work.keep(strings.groupBy("key").count().where(F.col("count") > CROWDED).select("key"), "crowded")
        if crowded.isEmpty():
            break
        calm = strings.join(crowded, "key", "left_anti")
        settled = settled.union(calm) if settled else calm
        bands = narrowed(strings.join(crowded, "key", "left_semi"), starts, least)
        bands = work.keep(bands.withColumn("same", F.md5(F.concat("text", (F.col("place") - F.col("first")).cast("string").cast("binary")))), "bands")
        earliest = work.keep(bands.groupBy("same").agg(F.min(F.struct("doc_id", "place")).alias("earliest")), "earliest")
        bands = work.keep(bands.join(earliest, "same").withColumn("repeat", F.struct("doc_id", "place") > F.col("earliest")).drop("same", "earliest"), "judged")
        found = bands.where("repeat").select("doc_id", F.col("first").alias("begin"), (F.col("last") + least).alias("end"))
        repeats = repeats.union(found) if repeats else found
        strings = bands.where("not repeat").drop("repeat")
    return (settled.union(strings) if settled else strings), repeats


def repeated_spans(work: Workspace, docs: DataFrame, least: int) -> DataFrame:
    """Spans (doc_id, begin, end), which may overlap, that cover all repeated bytes of ``docs`` (doc_id, text as bytes)."""
    # What is grouped below is written before it is joined, since Spark splits a common key only in joins of plain tables.
    # A copy of a whole document repeats it from end to end, so only its first copy is searched.
    digests = docs.select("doc_id", F.octet_length("text").cast("long").alias("size"), F.sha2("text", 256).alias("digest")).where(F.col("size") >= least)
    digests = work.keep(digests, "digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    firsts = work.keep(firsts, "firsts")
    copies = work.keep(digests.join(firsts, "digest").where("doc_id > first").select("doc_id", "size").distinct(), "copies")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in batches_of(["doc_id", "text"], batches):
            for doc, text in zip(ids.to_pylist(), texts):
                h, place, first, last = anchors(text.as_py(), least)
                if len(h):
                    columns = {"place": place, "most": place - first, "fewest": place - last}
                    yield pa.record_batch({"doc_id": np.full(len(h), doc), "hash": h} | {c: v.astype(np.int32) for c, v in columns.items()})

    # ``most`` and ``fewest`` are the bytes before the anchor in the first and the last of its strings.
    places = docs.mapInArrow(find, "doc_id long, hash long, place int, most int, fewest int").join(copies.select("doc_id"), "doc_id", "left_anti")
    places = work.keep(places, "places")
    places = places.join(work.keep(places.groupBy("hash").count().where("count > 1").select("hash"), "repeated"), "hash")
    places = work.keep(places.groupBy("doc_id").agg(F.collect_set(F.struct("hash", "place", "most", "fewest")).alias("anchors")), "anchors")

    around = F.expr(f"substring(text, anchor.place - anchor.most + 1, anchor.most - anchor.fewest + {least})")
    strings = docs.join(places, "doc_id").select("doc_id", "text", F.explode("anchors").alias("anchor")).select(
        F.col("anchor.hash").alias("key"), "doc_id", F.col("anchor.place").cast("long").alias("place"),
        F.expr("cast(anchor.place - anchor.most as long)").alias("first"), F.expr("cast(anchor.place - anchor.fewest as long)").alias("last"),
        around.alias("text"),
    )
    strings, repeats = without_crowds(work, work.keep(strings, "strings"), least)
    blocks = max(1, strings.count() // ANCHORS_PER_BLOCK)
    strings = strings.withColumn("block", F.pmod("key", F.lit(blocks)))
    spans = strings.groupBy("block").applyInPandas(lambda found: repeated_strings(found, least), "doc_id long, begin long, end long")
    spans = spans.union(copies.select("doc_id", F.lit(0).cast("long"), "size"))
    return spans.union(repeats) if repeats else spans


def remove_repeats(docs: DataFrame, least: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from each document the bytes of strings of ``least`` bytes that start earlier too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept``, the bytes that are left. What is a repeat is judged on the input.

    Null texts are empty. Very long texts are treated whole. Texts shorter than ``least`` are kept. Rows that repeat an
    id count as one document and are each returned. Rows without an id have no
    place in the order: they are returned whole and don't count as earlier text.
    An empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "repeats")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))
    spans = repeated_spans(work, docs.where("doc_id is not null"), least)
    spans = work.keep(spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.array("begin", "end"))).alias("spans")), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, found in batches_of(["doc_id", "text", "spans"], batches):
            rows = []
            for text, repeats in zip(texts, found):
                text, kept, runs, upto = text.as_py(), [], 0, 0
                for begin, end in repeats.as_py() or ():
                    if begin > upto or not runs:
                        kept.append(text[upto:begin])
                        runs += 1
                    upto = max(upto, end)
                kept = b"".join([*kept, text[upto:]])
                rows.append((len(text), len(text) - len(kept), runs, kept))
            yield pa.record_batch([ids, *map(pa.array, zip(*rows))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats earlier text, and a check sum of what is left."""
    kept = remove_repeats(read_documents(spark, base), least=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
