"""Quality classifier: a generalised additive model with pairwise interactions.

Every feature of a text is cut into bins.  Boosting goes round the features in
turn and fits a tree of at most four leaves to the bins of one feature, then to
the grids of the pairs that explain most of what is left.  The trees of a
feature add up to one lookup table, so a text is scored by adding table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm.features import bounded_sample, by_batch, held_out
from chunkwise.llm.tables import read

#: Byte classes whose share in a text is a feature.
CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "symbol": b"#*$%&<>|~^=+{}[]\\/_@",
           "shout": b"!?", "stop": b".", "comma": b",;:", "quote": b"\"'()-", "line": b"\n",
           "other": bytes(range(128, 256)), "vowel": b"aeiou"}
FEATURES = [*CLASSES, "words", "word_length", "distinct_words", "repeated_lines", "short_words", "entropy"]
_MASK = np.array([[b in chars for chars in CLASSES.values()] for b in range(256)], np.float64)


def describe(text: str | None) -> np.ndarray:
    """The features of one whole text; null counts as empty."""
    raw = (text or "").encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n = max(1, len(raw))
    words, lines = raw.split(), raw.split(b"\n")
    share = counts[counts > 0] / n
    w = max(1, len(words))
    return np.concatenate([counts @ _MASK / n, [
        len(words), sum(map(len, words)) / w, len(set(words)) / w, 1 - len(set(lines)) / len(lines),
        sum(len(x) < 4 for x in words) / w, -(share * np.log2(share)).sum()]])


def _tree(gradient: np.ndarray, weight: np.ndarray, ridge: float = 1.0, depth: int = 2) -> np.ndarray:
    """Leaf values per bin of the best tree over ordered bins."""
    value = np.full(len(gradient), gradient.sum() / (weight.sum() + ridge))
    if depth and len(gradient) > 1:
        g, h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = g**2 / (h + ridge) + (gradient.sum() - g)**2 / (weight.sum() - h + ridge)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > gradient.sum()**2 / (weight.sum() + ridge) + 1e-9:
            value = np.concatenate([_tree(gradient[:cut], weight[:cut], ridge, depth - 1),
                                    _tree(gradient[cut:], weight[cut:], ridge, depth - 1)])
    return value


def _quarters(gradient: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Leaf values of the best split of a grid into four, and its gain."""
    g, h = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    def four(x):
        a, total = x[:-1, :-1], x[-1, -1]
        return np.stack([a, x[:-1, -1:] - a, x[-1:, :-1] - a, total - x[:-1, -1:] - x[-1:, :-1] + a])
    gs, hs = four(g), four(h)
    gain = (gs**2 / (hs + ridge)).sum(axis=0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    leaf, out = gs[:, i, j] / (hs[:, i, j] + ridge), np.empty_like(gradient)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = leaf
    return out, float(gain[i, j])


@dataclass
class AdditiveModel:
    """Bin edges, one table per feature, and one table per chosen pair of features."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)])

    def margin(self, b: np.ndarray) -> np.ndarray:
        total = self.intercept + sum(t[row] for t, row in zip(self.tables, b, strict=True))
        return total + sum(t[b[i], b[j]] for (i, j), t in self.pairs.items())

    def score(self, texts: list[str | None]) -> list[pa.Array]:
        margin = self.margin(self.bins(np.stack([describe(t) for t in texts])))
        return [pa.array(1 / (1 + np.exp(-margin)), pa.float64())]


def boost(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 5,
          rate: float = 0.1) -> AdditiveModel:
    """Fits the model to features and 0/1 labels; with one class only it returns the base rate."""
    edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, bins + 1)[1:-1])) for k in range(x.shape[1])] \
        if len(x) else [np.empty(0)] * len(FEATURES)
    base = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(base / (1 - base))), edges, [np.zeros(len(e) + 1) for e in edges])
    if not 0 < y.sum() < len(y):
        return model
    b = model.bins(x)
    margin = model.margin(b)

    def slopes():
        p = 1 / (1 + np.exp(-margin))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            g, h = slopes()
            step = rate * _tree(np.bincount(b[k], g, len(table)), np.bincount(b[k], h, len(table)))
            table += step
            margin += step[b[k]]

    def grid(i, j):
        shape = len(edges[i]) + 1, len(edges[j]) + 1
        at, (g, h) = b[i] * shape[1] + b[j], slopes()
        return [np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (g, h)]

    able = [k for k, e in enumerate(edges) if len(e)]
    gains = {(i, j): _quarters(*grid(i, j))[1] for i, j in combinations(able, 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:pairs]:
        model.pairs[pair] = np.zeros([len(edges[k]) + 1 for k in pair])
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * _quarters(*grid(i, j))[0]
            table += step
            margin += step[b[i], b[j]]
    return model


def fit(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> AdditiveModel:
    """Learns ``quality`` from about ``sample`` labelled documents at most.

    The sampled labels are few enough to be broadcast, so the texts are not shuffled.
    """
    chosen = bounded_sample(labels.filter(F.col("quality").isNotNull()).select("doc_id", "quality"), sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    described = by_batch(rows, lambda texts: [pa.array([describe(t) for t in texts], pa.list_(pa.float64()))],
                         "features array<double>").collect()
    described.sort(key=lambda r: (r["doc_id"], r["quality"], r["features"]))
    return boost(np.array([r["features"] for r in described]).reshape(-1, len(FEATURES)),
                 np.array([r["quality"] for r in described], float))


def score(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and ``score``, the probability that a document is good, for every document."""
    return by_batch(documents.select("doc_id", "text"), model.score, "score double")


def good_documents(documents: DataFrame, model: AdditiveModel, good_from: float = 0.3) -> DataFrame:
    """The documents that score ``good_from`` or more, with their own columns."""
    own = documents.columns
    scored = by_batch(documents, model.score, "_quality_score double", keep_text=True)
    return scored.filter(F.col("_quality_score") >= good_from).select(*own)


def scored_documents(spark: SparkSession, folder: str, good_from: float = 0.3) -> DataFrame:
    """The quality of every document, by a model learned from four fifths of the labels."""
    documents, out = read(spark, folder, "documents"), held_out(0, 5)
    model = fit(documents, read(spark, folder, "labels").filter(~out))
    return (score(documents, model).withColumn("held_out", out)
            .withColumn("predicted", (F.col("score") >= good_from).cast("int"))
            .select("doc_id", "held_out", "score", "predicted"))
