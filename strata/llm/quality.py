"""Score documents for quality with a kernel classifier over plain text statistics.

Each text becomes a few statistics: its length, kinds of characters, word and
line lengths, and repetition. Random Fourier features stand in for a Gaussian
kernel on them. Ridge regression on the features is solved from sums that each
partition adds up, and isotonic regression turns its output into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import Workspace, batches_of, bounded_sample, held_out, read_documents, text_bytes

FEATURES = 384
#: Byte classes: upper case, lower case or part of a letter beyond ASCII, digit, white space, sentence mark, other symbol.
CLASS_OF = np.full(256, 5)
for _k, _members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", [*b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)], b"0123456789", b" \t\n\v\f\r", b".,;:?!'\"()-")):
    CLASS_OF[list(_members)] = _k


def text_statistics(text: bytes) -> list[float]:
    """The statistics of one whole text; all are finite, for empty texts too."""
    classes = np.bincount(CLASS_OF[np.frombuffer(text, np.uint8)], minlength=6) / max(1, len(text))
    words, lines = text.split(), [line for line in text.split(b"\n") if line]
    counts, n = Counter(words), max(1, len(words))
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    top = counts.most_common(1)[0][1] if words else 0
    return [
        *np.sqrt(classes), np.log1p(len(text)), np.log1p(len(words)), np.log1p(len(lines)), np.log1p(len(words) / max(1, len(lines))),
        lengths.mean() ** 0.5, lengths.std() ** 0.5, (lengths == 1).mean() ** 0.5,
        len(counts) / n, len(counts) / n ** 0.75, (top / n) ** 0.5, 1 - len(set(lines)) / max(1, len(lines)),
        (sum(map(bytes.__eq__, words, words[1:])) / n) ** 0.5,
    ]


@dataclass
class QualityModel:
    """A map from statistics to the probability of good quality."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def fourier(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.centre) / self.scale, -8, 8)
        return np.hstack([np.cos(x @ self.directions + self.phases) * (2 / FEATURES) ** 0.5, np.ones((len(x), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.fourier(stats) @ self.weights, self.raw, self.calibrated)


def isotonic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours until the means of ``y`` rise with ``x``; returns the pools' means of x and y."""
    pools: list[list[float]] = []
    for point in zip(x, y, n):
        pools.append(list(point))
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            (x1, y1, n1), (x2, y2, n2) = pools.pop(-2), pools.pop()
            pools.append([(x1 * n1 + x2 * n2) / (n1 + n2), (y1 * n1 + y2 * n2) / (n1 + n2), n1 + n2])
    return np.array([p[0] for p in pools]), np.array([p[1] for p in pools])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the array of statistics of every document, taken over the whole text however long it is."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in batches_of(["doc_id", "text"], batches):
            yield pa.record_batch({"doc_id": ids, "stats": pa.array([text_statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))
    return rows.mapInArrow(measure, "doc_id long, stats array<double>")


def train_quality(stats: DataFrame, labels: DataFrame, most: int = 200_000, width: float = 6.0, ridge: float = 1e-3) -> QualityModel | None:
    """Fit the classifier to ``labels`` (doc_id and ``quality`` 0 or 1) on about ``most`` labelled documents.

    Three quarters of them fit the ridge regression and the rest the
    calibration. ``width`` is the width of the Gaussian kernel over standardized
    statistics. Returns None unless both labels occur in both parts.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    rows = bounded_sample(stats.join(known, "doc_id"), "doc_id", most)
    rows = rows.withColumn("calibrates", F.pmod(F.xxhash64(F.lit("calibrates"), F.col("doc_id")), F.lit(4)) == 0)
    rows = Workspace(stats.sparkSession, "quality").keep(rows.repartition(16), "labelled")
    parts = {(r.calibrates, r.label): r["count"] for r in rows.groupBy("calibrates", "label").count().collect()}
    if len(parts) < 4:
        return None
    moments = rows.where("not calibrates").select(F.posexplode("stats")).groupBy("pos").agg(F.mean("col"), F.stddev_pop("col")).orderBy("pos").collect()
    rng = np.random.default_rng(7)
    model = QualityModel(
        np.array([m[1] for m in moments]), np.array([m[2] or 1.0 for m in moments]),
        rng.normal(size=(len(moments), FEATURES)) / width ** 0.5, rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1),
    )
    weight = {label: 0.5 / parts[False, label] for label in (0.0, 1.0)}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The normal equations summed over one partition, classes weighing the same."""
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for found, label in batches_of(["stats", "label"], batches):
            x, y = model.fourier(np.array(found.to_pylist())), label.to_numpy()
            total += (x * np.where(y == 1, weight[1.0], weight[0.0])[:, None]).T @ np.hstack([x, y[:, None]])
        yield pa.record_batch({"sums": [total.tobytes()]})

    sums = sum(np.frombuffer(r.sums).reshape(FEATURES + 1, -1) for r in rows.where("not calibrates").mapInArrow(add_up, "sums binary").collect())
    model.weights = np.linalg.solve(sums[:, :-1] + ridge / FEATURES * np.eye(FEATURES + 1), sums[:, -1])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, label in batches_of(["stats", "label"], batches):
            yield pa.record_batch({"raw": model.fourier(np.array(found.to_pylist())) @ model.weights, "label": label})

    rated = rows.where("calibrates").mapInArrow(rate, "raw double, label double")
    steps = rated.groupBy(F.round("raw", 2).alias("step")).agg(F.mean("raw"), F.mean("label"), F.count("*")).orderBy("step").collect()
    model.raw, model.calibrated = isotonic(*np.array([s[1:] for s in steps], float).T)
    return model


def score_quality(stats: DataFrame, model: QualityModel | None) -> DataFrame:
    """The quality score, 0 to 1, of every row of ``stats``; 0.5 where there is no model."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in batches_of(["doc_id", "stats"], batches):
            scores = model.score(np.array(found.to_pylist())) if model else np.full(len(ids), 0.5)
            yield pa.record_batch({"doc_id": ids, "score": scores})

    return stats.mapInArrow(rate, "doc_id long, score double")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four fifths of them.

    Null and empty texts are scored like any other, by statistics that are all
    zero. Repeated rows and rows without an id are each scored.
    """
    stats = Workspace(spark, "quality").keep(document_statistics(read_documents(spark, base)), "statistics")
    model = train_quality(stats.where(~held_out(F.col("doc_id"))), read_documents(spark, base, "labels"))
    return score_quality(stats, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )
