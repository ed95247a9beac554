"""Hard negatives: for each anchor and its positives, the rows of other labels that score almost as high.

Scores are inner products of whole numbers, and several candidates are scored by one
multiplication (Kronecker substitution). Components are biased to be at least zero,
and those of several candidates are put side by side into one wide integer, in fields
so wide that no sum runs over into the next. After one multiplication per component
of the anchor, each field holds one candidate's sum, and taking off what the bias added
gives its exact score. Up to 53 bits the wide integers are held as doubles, which are
exact to there and multiply fastest; wider ones are Python integers.

The anchors go out in blocks of limited size to where the candidates lie, so the
vectors are never shuffled or copied for the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import Workspace, batches_of

#: Bytes of anchor vectors that are sent to every task at a time.
ANCHOR_BYTES = 16 << 20
#: Scores that a task holds at a time.
SCORES_AT_ONCE = 2_000_000
#: Bits of a whole number that a double holds exactly.
EXACT_BITS = 53


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The inner product of each anchor with each candidate (rows of longs), held within the range of a long."""
    (n, width), (low_a, high_a), (low_c, high_c) = candidates.shape, *((int(x.min(initial=0)), int(x.max(initial=0))) for x in (anchors, candidates))
    bits = max(1, (width * (high_a - low_a) * (high_c - low_c)).bit_length())
    kind, fields = (np.float64, EXACT_BITS // bits) if bits <= EXACT_BITS else (object, 4)
    each = -(-n // fields)
    biased_a, biased_c = anchors.astype(kind) - low_a, np.zeros((fields * each, width), kind)
    biased_c[:n] = candidates.astype(kind) - low_c
    packed = sum(biased_c[f * each:(f + 1) * each] * (1 << f * bits) for f in range(fields))
    sums = biased_a @ packed.T
    sums = sums.astype(np.int64) if kind is np.float64 else sums
    unpacked = np.concatenate([sums >> f * bits & (1 << bits) - 1 for f in range(fields)], axis=1)[:, :n]
    whole = np.int64 if kind is np.float64 else object
    # (a - low_a)(c - low_c) = ac - low_c (a - low_a) - low_a c
    scores = unpacked + low_c * biased_a.astype(whole).sum(axis=1)[:, None] + low_a * candidates.astype(whole).sum(axis=1)
    return np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of longs; shorter ones are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def best_matches(rows: DataFrame, asked: DataFrame, width: int, same_label: bool, k: int) -> DataFrame:
    """For each row of ``asked`` the ``k`` best of ``rows`` that have its label, or any other, and a score from ``low`` to ``high``.

    ``asked`` is small enough to be sent to every task; it has ``anchor_id``,
    ``label``, ``vector``, ``positive_id``, ``low`` and ``high``. Returns
    ``anchor_id``, ``positive_id``, ``vec_id``, ``score`` and ``rank``.
    """
    table = asked.toArrow()
    ids, label, positive, low, high = (table[c].to_numpy() for c in ("anchor_id", "label", "positive_id", "low", "high"))
    # An anchor with several positives is scored once.
    _, first, anchor = np.unique(ids, return_index=True, return_inverse=True)
    vectors = as_matrix(table["vector"].combine_chunks().take(pa.array(first)), width) if len(ids) else np.zeros((0, width), np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, step = low.copy(), max(1, SCORES_AT_ONCE // max(1, len(ids)))
        parts, waiting = [pd.DataFrame({c: np.zeros(0, np.int64) for c in ("asked", "vec_id", "score")})], 0

        def settle() -> pd.DataFrame:
            """Keep the best of what was found; from now on only rows that reach a full list's last score are looked at."""
            best = pd.concat(parts).sort_values(["asked", "score", "vec_id"], ascending=[True, False, True]).groupby("asked").head(k)
            full = best[best.groupby("asked").cumcount() == k - 1]
            least[full.asked] = full.score
            return best

        for columns in batches_of(["vec_id", "label", "vector"], batches) if len(ids) else ():
            for begin in range(0, len(columns[0]), step):
                found, labels, candidates = (c.slice(begin, step) for c in columns)
                found, labels = found.to_numpy(zero_copy_only=False), labels.to_numpy(zero_copy_only=False)
                score = packed_products(vectors, as_matrix(candidates, width))[anchor]
                fits = (score >= least[:, None]) & (score <= high[:, None]) & ((labels == label[:, None]) == same_label) & (found != ids[:, None])
                i, j = np.nonzero(fits)
                parts.append(pd.DataFrame({"asked": i, "vec_id": found[j], "score": score[i, j]}))
                waiting += len(i)
                if waiting > k * len(ids):
                    parts, waiting = [settle()], 0
        best = settle()
        at = best.asked.to_numpy()
        yield pa.record_batch({"anchor_id": ids[at], "positive_id": positive[at], "vec_id": best.vec_id.to_numpy(), "score": best.score.to_numpy()})

    found = rows.mapInArrow(search, "anchor_id long, positive_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256.0,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its best ``positives``.

    An anchor's positives are the other rows of its label with the highest scores.
    Negatives are rows of another label that score no more than the positive and at
    least ``least_percent`` of it. ``is_anchor`` selects the anchors by ``vec_id``.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Components become whole numbers, floor(``scale`` * x), held within the range of a
    long. Ties go to the smaller id; where fewer rows fit, all are returned. Rows
    without an id or a label, null vectors, and those with a null, infinite or
    not-a-number component take no part. A shorter vector counts as filled up with
    zeros, and very long ones are compared in full. Of rows that repeat an id, the least by label and vector counts. An empty
    table gives an empty result.
    """
    work = Workspace(vectors.sparkSession, "negatives")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where("vec_id is not null and label is not null and vector is not null").where(finite)
    whole = F.struct("label", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale)))).alias("vector"))
    rows = work.keep(rows.select("vec_id", whole.alias("row")).groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "rows")

    anchors = rows.where(is_anchor)
    number, width = anchors.count(), rows.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = max(1, -(-number * 8 * width // ANCHOR_BYTES))
    results = []
    for block in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).withColumnRenamed("vec_id", "anchor_id")
        anyone = some.select("*", F.lit(0).cast("long").alias("positive_id"), F.lit(-(2**63)).alias("low"), F.lit(2**63 - 1).alias("high"))
        near = best_matches(rows, anyone, width, same_label=True, k=positives)
        near = work.keep(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("high")), "positives")
        # Whole percents of a score are compared, so the least one is rounded up.
        low = F.ceil(F.col("high").cast("decimal(19,0)") * least_percent / 100).cast("long")
        asked = some.join(near.where("high >= 0"), "anchor_id").withColumn("low", low)
        found = best_matches(rows, asked, width, same_label=False, k=negatives)
        found = found.join(near, ["anchor_id", "positive_id"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
        results.append(work.keep(found, "negatives"))
    return reduce(DataFrame.unionByName, results)
