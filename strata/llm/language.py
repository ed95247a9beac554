"""Language identification in two steps: the family first, then the language within it.

Texts are counted byte trigrams. Linear support vector machines, one for each
pair of classes, first choose the language family; a second set, trained only on
languages of that family, tells close relatives apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.common import Workspace, batches_of, held_out, read_documents, text_bytes

#: Families of common languages by ISO 639-1 code; any other label is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}

UNDETERMINED = "und"
DIMENSIONS = 2048
ROWS_AT_ONCE = 1024


def trigrams(texts: list[bytes]) -> np.ndarray:
    """Hashed byte trigrams of each whole text, damped by a square root and scaled to length 1."""
    rows = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(rows, texts):
        b = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
        if len(b) > 2:
            row[:] = np.bincount((b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * 2654435761 >> np.uint32(21), minlength=DIMENSIONS)
    np.sqrt(rows, out=rows)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def linear_svm(x: np.ndarray, positive: np.ndarray, decay: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights, the last one for the constant, of a linear SVM with squared hinge loss and balanced classes."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    sign = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        # Nesterov's steps; rows of length up to sqrt(2) bound the curvature by 4.
        short = np.maximum(0, 1 - sign * (x @ ahead)) * sign * share
        after = ahead - (decay * ahead - 2 * (x.T @ short)) / (4 + decay)
        ahead = after + (after - weights) * step / (step + 3)
        weights = after
    return weights


@dataclass
class PairwiseVote:
    """One linear SVM for each pair of classes; the class with the largest sum of votes wins."""

    classes: list[str]
    weights: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @staticmethod
    def fit(x: np.ndarray, labels: np.ndarray) -> PairwiseVote:
        vote = PairwiseVote(sorted(set(labels)))
        for a, b in combinations(range(len(vote.classes)), 2):
            either = np.isin(labels, [vote.classes[a], vote.classes[b]])
            vote.weights[a, b] = linear_svm(x[either], labels[either] == vote.classes[a])
        return vote

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winner of each row, and its weakest vote against another class (1 without one)."""
        votes, weakest = np.zeros((len(x), len(self.classes))), np.ones((len(x), len(self.classes)))
        for (a, b), w in self.weights.items():
            for_a = 1 / (1 + np.exp(-5 * (x @ w[:-1] + w[-1]).astype(float)))
            for k, vote in ((a, for_a), (b, 1 - for_a)):
                votes[:, k] += vote
                weakest[:, k] = np.minimum(weakest[:, k], vote)
        best = votes.argmax(axis=1)
        return np.array(self.classes, object)[best], weakest[np.arange(len(x)), best]


@dataclass
class LanguageModel:
    families: PairwiseVote
    within: dict[str, PairwiseVote]

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        x = trigrams(texts)
        family, score = self.families.predict(x)
        language = np.empty(len(texts), object)
        for name in set(family):
            own = family == name
            language[own], sure = self.within[name].predict(x[own])
            score[own] *= sure
        return language, score


def train_languages(docs: DataFrame, most: int = 1500, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn from about ``most`` labelled documents of each language, chosen by a hash of the id.

    Returns None where no document has a label and a letter.
    """
    labelled = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    sizes = labelled.groupBy("lang").count().select(F.col("lang").alias("_lang"), (F.lit(float(most)) / F.col("count")).alias("_share"))
    # Written first, so that its true size decides the join and texts need not be shuffled.
    sizes = Workspace(docs.sparkSession, "language").keep(sizes, "shares")
    drawn = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(1_000_000)) < F.col("_share") * 1_000_000
    rows = labelled.join(sizes, (F.col("lang") == F.col("_lang")) & drawn).where(F.col("text").rlike(r"\p{L}")).select("lang", text_bytes().alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in batches_of(["lang", "text"], batches):
            yield pa.record_batch({"lang": langs.cast("string"), "trigrams": [r.astype(np.float16).tobytes() for r in trigrams(texts.to_pylist())]})

    found = sorted((r.lang, bytes(r.trigrams)) for r in rows.mapInArrow(count, "lang string, trigrams binary").collect())
    if not found:
        return None
    x = np.stack([np.frombuffer(t, np.float16) for _, t in found]).astype(np.float32)
    languages = np.array([lang for lang, _ in found], object)
    families = np.array([FAMILY_OF.get(lang, lang) for lang in languages], object)
    within = {name: PairwiseVote.fit(x[families == name], languages[families == name]) for name in set(families)}
    return LanguageModel(PairwiseVote.fit(x, families), within)


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text", keep: str | None = None,
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the id of every document, and to the column ``keep`` if one is named.

    A text that is null or has no letter, and any text without a model, is
    ``und`` with score 0. Very long texts are judged whole. Repeated rows and rows without an id are each returned.
    An empty table gives an empty result.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, letters, *more in batches_of(["doc_id", "text", "letters", *kept], batches):
            language, score = np.full(len(ids), UNDETERMINED, object), np.zeros(len(ids))
            if model:
                known = np.flatnonzero(letters.to_numpy(zero_copy_only=False))
                for some in np.array_split(known, range(ROWS_AT_ONCE, len(known), ROWS_AT_ONCE)):
                    if len(some):
                        language[some], score[some] = model.predict(texts.take(pa.array(some)).to_pylist())
            yield pa.record_batch({"doc_id": ids, "lang_pred": pa.array(language, pa.string()), "score": score} | dict(zip(kept, more)))

    kept = [keep] if keep else []
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"),
        F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"), *kept,
    )
    schema = StructType.fromDDL("doc_id long, lang_pred string, score double")
    return rows.mapInArrow(predict, StructType(schema.fields + docs.select(*kept).schema.fields))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = read_documents(spark, base)
    model = train_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
