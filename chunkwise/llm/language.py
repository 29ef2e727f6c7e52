"""Language identification by nearest centroid.

A text is a vector of hashed byte trigrams, weighed by TF-IDF and normalised.
Each language has several centroids, found by clustering its texts on the
sphere; a text gets the language of the centroid with the largest cosine.  It is
accepted when it is no further from the centroid than nearly all the texts that
the centroid was made from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm.features import ROWS, bounded_sample, by_batch, held_out
from chunkwise.llm.tables import read

DIMENSIONS = 4096
#: Bytes of wide characters and ASCII letters stay, all others separate words.
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def has_letter(text: str) -> bool:
    """Whether any character is a letter; digits, fractions and exponents are none."""
    return any(map(str.isalpha, text))


def trigrams(text: str | None) -> np.ndarray:
    """How often each hashed trigram of bytes occurs, in lower case and with one space between words."""
    raw = _LETTERS[np.frombuffer(f" {(text or '').lower()} ".encode(), np.uint8)]
    raw = raw[np.concatenate([[True], (raw[1:] != 32) | (raw[:-1] != 32)])].astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(DIMENSIONS, np.int64)
    codes = (raw[:-2] * 65536 + raw[1:-1] * 256 + raw[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return np.bincount(codes, minlength=DIMENSIONS)


@dataclass
class Centroids:
    """A fitted model: trigram weights, centroids with their languages, and accepted cosines."""

    idf: np.ndarray
    centers: np.ndarray
    languages: list[str]
    accept: np.ndarray

    def vectors(self, texts: list[str | None]) -> np.ndarray:
        x = np.stack([trigrams(t) for t in texts]).astype(np.float32)
        x = np.log1p(x) * self.idf
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def predict(self, texts: list[str | None]) -> list[pa.Array]:
        """Language, cosine and acceptance; ``und`` for null and for texts without a letter."""
        near = self.vectors(texts) @ self.centers.T
        best = near.argmax(axis=1) if near.shape[1] else np.zeros(len(texts), int)
        cosine = near.max(axis=1, initial=0).clip(0, 1)
        known = [bool(self.languages and t and has_letter(t)) for t in texts]
        return [pa.array([self.languages[b] if k else "und" for b, k in zip(best, known, strict=True)], pa.string()),
                pa.array(np.where(known, cosine, 0.0), pa.float64()),
                pa.array([k and bool(c >= self.accept[b]) for b, c, k in zip(best, cosine, known, strict=True)])]


def cluster(x: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means with seeds that lie far apart."""
    centers = x[:1]
    while len(centers) < min(k, len(x)):
        centers = np.concatenate([centers, x[[(x @ centers.T).max(axis=1).argmin()]]])
    for _ in range(rounds):
        own = (x @ centers.T).argmax(axis=1)
        sums = np.stack([x[own == j].sum(axis=0) if (own == j).any() else centers[j] for j in range(len(centers))])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centers


def fit(labelled: DataFrame, per_language: int = 500, centroids: int = 4, outside: float = 0.01) -> Centroids:
    """Learns from ``doc_id``, ``text`` and ``lang``.

    Trigram frequencies come from all rows.  Centroids are clustered from about
    ``per_language`` texts of each language, which is what the Spark driver holds.
    ``outside`` is the share of these texts that acceptance would leave out.
    """
    labelled = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")

    def presence(batches):
        seen, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen += trigrams(text.as_py()) > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, DIMENSIONS), pa.int32()), pa.array([n, *seen], pa.int64())],
                                         names=["gram", "n"])

    counts = {r["gram"]: r["total"] for r in labelled.select("text").mapInArrow(presence, "gram int, n long")
              .groupBy("gram").agg(F.sum("n").alias("total")).collect()}  # one row per dimension
    total = counts.get(-1, 0)
    idf = np.array([np.log((1 + total) / (1 + counts.get(k, 0))) + 0.05 for k in range(DIMENSIONS)], np.float32)
    model = Centroids(idf, np.empty((0, DIMENSIONS), np.float32), [], np.empty(0))
    examples: dict[str, list[str]] = {}
    for r in bounded_sample(labelled, per_language, by="lang").orderBy("lang", "doc_id", "text").collect():
        if has_letter(r["text"]):
            examples.setdefault(r["lang"], []).append(r["text"])
    for lang, texts in examples.items():
        x = np.concatenate([model.vectors(texts[i:i + ROWS]) for i in range(0, len(texts), ROWS)])
        centers = cluster(x, centroids)
        near = x @ centers.T
        own = near.argmax(axis=1)
        cosine = [np.quantile(near[own == j, j], outside) if (own == j).any() else 1.0 for j in range(len(centers))]
        model.centers = np.concatenate([model.centers, centers])
        model.accept = np.concatenate([model.accept, cosine])
        model.languages += [lang] * len(centers)
    return model


def identify(documents: DataFrame, model: Centroids) -> DataFrame:
    """doc_id with ``lang_pred``, ``score`` (cosine) and ``accepted`` for every document.

    Every row is judged by its text alone, rows with equal or null ids included.  A
    null text and one without letters get ``und`` with score 0, not accepted.
    """
    return by_batch(documents.select("doc_id", "text"), model.predict, "lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model learned from three quarters of them."""
    documents = read(spark, folder, "documents")
    out = held_out(2, 4)
    return identify(documents, fit(documents.filter(~out))).withColumn("held_out", out).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted")
