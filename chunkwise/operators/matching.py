"""Carrying cluster ids over from one version of a model to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.operators.scoring import pairwise_distances
from chunkwise.operators.small import collect_small
from chunkwise.operators.summary import model_arrays


def match_clusters(new: DataFrame, old: DataFrame, radius: DataFrame) -> dict[int, dict[int, int]]:
    """One-to-one matches of new labels with old clusters: key -> {label: old cluster_id}.

    Both models have ``key, cluster_id, n, sum, sumsq``; ``radius`` has ``key,
    radius``.  A label can match an old cluster whose Mahalanobis distance to the
    label's mean is below the radius.  The closest pair matches first, ties to the
    lowest old id, then the lowest label.  The pairs number at most k x k per model.
    """
    means = new.select("key", F.col("cluster_id").alias("label"), F.transform(
        "sum", lambda s: s / F.col("n")).alias("features"))
    pairs = pairwise_distances(means, model_arrays(old, ["key"]), ["key"], "mahalanobis", ["key", "label"])
    near = collect_small(pairs.join(F.broadcast(radius), "key").where(F.col("distance") < F.col("radius")))
    matched: dict[int, dict[int, int]] = {}
    taken = set()
    for r in sorted(near, key=lambda r: (r["distance"], r["cluster_id"], r["label"])):
        labels = matched.setdefault(int(r["key"]), {})
        if r["label"] not in labels and (r["key"], r["cluster_id"]) not in taken:
            labels[r["label"]] = r["cluster_id"]
            taken.add((r["key"], r["cluster_id"]))
    return matched


def next_ids(labels: list[int], matched: dict[int, int], largest: int | None) -> dict[int, int]:
    """The id of every label: that of its match, or the next ones above ``largest`` in label order."""
    free = iter(range(0 if largest is None else largest + 1, (largest or 0) + len(labels) + 2))
    return {label: matched[label] if label in matched else next(free) for label in sorted(labels)}
