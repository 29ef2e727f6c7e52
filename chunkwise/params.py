"""Clustering parameters and their defaults."""

from __future__ import annotations

import math
from dataclasses import dataclass

# Defaults of the chunked clustering algorithm.
Z_MAX = 10.0  # outlier screen: a coordinate with z strictly above this flags the point
Z_FLOOR = 0.00001  # floor on the standard deviation used by the screen
FRACTION = 0.2  # share of the first chunk's inliers that is clustered
SEED = 42
SEED_FACTOR = 1.0  # surplus seeds: ceil(k * seed_factor) seeds for k clusters
SIGMA_FLOOR = 0.000001  # floor on a cluster's per-coordinate deviation
ALPHA = 4.0  # accept when the distance is strictly below alpha * sqrt(d)
FINAL_ALPHA = 6.0  # threshold factor of the last sweep over retained points

# Iteration budget of k-medians by workload w = d * n * k: (upper bound, iterations).
ITERATION_BUDGET = ((1_200_000, 50), (1_800_000, 40), (2_000_000, 35))
ITERATION_FLOOR = 30


def iteration_budget(dims: int, n: int, k: int) -> int:
    """Number of k-medians iterations for a sample of n points of dimension dims."""
    w = dims * n * k
    for bound, iterations in ITERATION_BUDGET:
        if w < bound:
            return iterations
    return ITERATION_FLOOR


def seed_count(k: int, seed_factor: float, n: int) -> int:
    """Number of farthest-first seeds: min(ceil(k * seed_factor), ceil(n / 2))."""
    return min(math.ceil(k * seed_factor), math.ceil(n / 2))


@dataclass(frozen=True)
class ClusterParams:
    """Parameters of one clustering model (one dataset or one requested run)."""

    key: int
    dims: int
    k: int
    seed: int = SEED
    fraction: float = FRACTION
    z_max: float = Z_MAX
    alpha: float = ALPHA
    final_alpha: float = FINAL_ALPHA
    seed_factor: float = SEED_FACTOR
    max_iter: int | None = None
