"""Seeds from all points of a model, by core-sets.

Farthest-first traversal over all points takes a pass for each seed.  Here each
shard of a model's points picks as many seeds as the model wants, and the
traversal runs over these few points only.  Every point lies within twice the
smallest possible radius of its shard's picks, and these within as much of the
seeds, so the seeds reach at most four times the smallest radius that any centers can.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.operators.kmedians import farthest_first_seeds
from chunkwise.operators.small import collect_small, local_frame
from chunkwise.plans.store import RunStore

SHARD = 100_000  # points of one shard, on average

CORE_SCHEMA = "key BIGINT, point_id STRING, hash BIGINT, features ARRAY<DOUBLE>"


def _core(table: pa.Table) -> pa.Table:
    """Farthest-first picks from one shard; fewer where it has fewer distinct positions."""
    x = np.stack(table["features"].to_numpy())
    at = min(range(len(x)), key=lambda i: (table["hash"][i].as_py(), table["point_id"][i].as_py()))
    chosen, nearest = [at], ((x - x[at]) ** 2).sum(1)
    while len(chosen) < table["wanted"][0].as_py() and nearest.max() > 0:
        at = int(nearest.argmax())
        chosen.append(at)
        nearest = np.minimum(nearest, ((x - x[at]) ** 2).sum(1))
    return table.select(["key", "point_id", "hash", "features"]).take(chosen)


def core_set_seeds(points: DataFrame, counts: dict[int, int], store: RunStore,
                   shard: int = SHARD) -> dict[int, list[tuple]]:
    """``counts[key]`` seeds per model from ``key, point_id, hash, features``: key -> [(point_id, center), ...].

    Seeds repeat only where a model has fewer distinct positions than seeds.
    """
    sizes = collect_small(points.groupBy("key").agg(F.count(F.lit(1)).alias("n")))
    shares = local_frame(points.sparkSession, [(int(r["key"]), -(-int(r["n"]) // shard), counts[int(r["key"])]) for r in sizes
                                               if counts.get(int(r["key"]))], "key BIGINT, shards BIGINT, wanted BIGINT")
    core = (points.join(shares, "key").withColumn("shard", F.pmod(F.xxhash64("point_id"), F.col("shards")))
            .select("key", "shard", "wanted", "point_id", "hash", "features")
            .groupBy("key", "shard").applyInArrow(_core, CORE_SCHEMA))
    return farthest_first_seeds(store.write(core, "core_set"), counts)
