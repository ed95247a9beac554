"""Exact search for the vectors with the largest inner products.

Queries and candidates are dealt to a grid, so that a task compares one block of
queries with one block of candidates. It goes through the candidates from the
longest to the shortest. Vectors are rotated by the singular vectors of a sample,
which moves most of their length into the first components: the inner product of
these, plus the product of the lengths of what is left, bounds the whole product
(Cauchy-Schwarz). Only where the bound reaches a query's k-th best score is the
product computed. The rotation affects speed and never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import Workspace, batches_of, bounded_sample, read_documents

#: Queries, and candidates, that meet in one task.
BLOCK_ROWS = 16_384


def whole_vectors(vectors: DataFrame, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """The id and floor(``scale`` * x) of each component, as the bytes of 64-bit floats, of all vectors that can be scored."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in batches_of(["vec_id", "vector"], batches):
            yield pa.record_batch({"vec_id": ids, "vector": [np.floor(np.array(v, float) * scale).tobytes() for v in found.to_pylist()]})

    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite).mapInArrow(scaled, "vec_id long, vector binary")


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector) // 8] = np.frombuffer(vector)
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer-valued rows, held within the range of a long."""
    if (np.abs(a).sum(axis=1).max(initial=0)) * np.abs(b).max(initial=0) < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in a], object) @ np.array([[int(x) for x in row] for row in b], object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query within one block; ties go to the smaller id."""
    order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
    ids, vectors = ids[order], vectors[order]
    head = max(1, rotation.shape[1] // 4)
    q, v = queries @ rotation, vectors @ rotation
    q_rest, v_rest = np.linalg.norm(q[:, head:], axis=1), np.linalg.norm(v[:, head:], axis=1)
    q_length, v_length = np.linalg.norm(q, axis=1), np.linalg.norm(v, axis=1)
    best = pd.DataFrame({"query": np.zeros(0, int), "score": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64)})
    least, least_id = np.full(len(q), -np.inf), np.full(len(q), np.iinfo(np.int64).max)
    begin, step = 0, 64
    while begin < len(v):
        end = min(len(v), begin + step)
        slack = 1e-9 * q_length * v_length[begin] + 1e-6
        open_rows = np.flatnonzero(q_length * v_length[begin] + slack >= least)
        if not len(open_rows):
            break
        bound = q[open_rows, :head] @ v[begin:end, :head].T + np.outer(q_rest[open_rows], v_rest[begin:end])
        may = bound + slack[open_rows, None] >= least[open_rows, None]
        rows, columns = open_rows[may.any(axis=1)], begin + np.flatnonzero(may.any(axis=0))
        if len(rows) and len(columns):
            score = products(queries[rows], vectors[columns])
            better = (score > least[rows, None]) | ((score == least[rows, None]) & (ids[columns] < least_id[rows, None]))
            i, j = np.nonzero(better & (ids[columns] != query_ids[rows, None]))
            found = pd.DataFrame({"query": rows[i], "score": score[i, j], "vec_id": ids[columns[j]]})
            best = pd.concat([best, found]).sort_values(["query", "score", "vec_id"], ascending=[True, False, True]).groupby("query").head(k)
            full = best[best.groupby("query").cumcount() == k - 1]
            least[full["query"]], least_id[full["query"]] = full.score, full.vec_id
        begin, step = end, min(1024, step * 2)
    return pd.DataFrame({"query_id": query_ids[best["query"]], "vec_id": best.vec_id, "score": best.score})


def top_products(vectors: DataFrame, is_query: Column, k: int, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query the ``k`` other vectors with the largest inner products, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Components are turned into whole numbers, floor(``scale`` * x), so scores are
    exact. ``is_query`` selects the queries by ``vec_id``. Ties go to the smaller
    id; with fewer than ``k`` others all are returned.

    Vectors without an id, null vectors, and those with a null, infinite or
    not-a-number component take no part. A shorter vector counts as filled up
    with zeros. Rows with the query's own id are not its candidates; rows that
    repeat an id count once. Very long vectors are compared in full. An empty table gives
    an empty result.
    """
    work = Workspace(vectors.sparkSession, "search")
    rows = work.keep(whole_vectors(vectors, scale, id_col, vector_col).dropDuplicates(["vec_id"]), "vectors")
    queries = rows.where(is_query)
    n, m, width = rows.count(), queries.count(), (rows.agg(F.max(F.octet_length("vector"))).first()[0] or 0) // 8
    sample = matrix(bounded_sample(rows, "vec_id", 4096).select("vector").toPandas().vector, width)
    rotation = np.linalg.eigh(sample.T @ sample)[1][:, ::-1] if sample.size else np.eye(width)
    blocks, query_blocks = -(-n // BLOCK_ROWS) or 1, -(-m // BLOCK_ROWS) or 1

    def compare(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(found) or not width:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_of_block(asked.vec_id.to_numpy(), matrix(asked.vector, width), found.vec_id.to_numpy(), matrix(found.vector, width), rotation, k)

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        spread = side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int"))
        return spread.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    asked = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy("query_block", "block")
    found = dealt(rows, "block", blocks, "query_block", query_blocks).groupBy("query_block", "block")
    best = asked.cogroup(found).applyInPandas(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_products(read_documents(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
