"""The chunked clustering job against a plain-Python model of the same algorithm.

The model follows the algorithm's definition step by step on small data
the test builds: integer coordinates (so sums are exact in any order),
planted groups, far outliers, an id re-sent in a later round, and the ids
"7" and "07", which must stay different points.
"""

import hashlib
import math
import statistics

import numpy as np
import pytest

from chunkwise.params import ClusterParams, iteration_budget, seed_count
from chunkwise.plans.chunked import cluster_chunks
from chunkwise.plans.store import RunStore


def h32(s: str) -> int:
    return int(hashlib.md5(s.encode()).hexdigest()[:8], 16)


def maha(x, summ):
    n, s, q = summ
    total = 0.0
    for j in range(len(x)):
        mu = s[j] / n
        sig = math.sqrt(max(0.0, q[j] / n - mu * mu))
        total += ((x[j] - mu) / max(1e-6, sig)) ** 2
    return math.sqrt(total)


def add(summ, x):
    n, s, q = summ
    return (n + 1, [a + b for a, b in zip(s, x)], [a + b * b for a, b in zip(q, x)])


def summarize(xs):
    out = (0, [0.0] * len(xs[0]), [0.0] * len(xs[0]))
    for x in xs:
        out = add(out, x)
    return out


def nearest(x, state):
    return min((maha(x, v), c) for c, v in state.items())


def absorb(points, state, radius):
    """Frozen batch: score everything first, then add the accepted points."""
    acc, rej = {}, {}
    for pid, x in points.items():
        d, c = nearest(x, state)
        (acc if d < radius else rej)[pid] = (c, x)
    new = dict(state)
    for pid, (c, x) in sorted(acc.items()):
        new[c] = add(new[c], x)
    return acc, rej, new


def reference(rounds, p: ClusterParams):
    """rounds: {round: {point_id: features}}; returns ({id: label}, report rows)."""
    d = p.dims
    first = min(rounds)
    pts = rounds[first]
    cols = list(zip(*pts.values()))
    med = [statistics.median(c) for c in cols]
    sd = [statistics.stdev(c) if len(c) > 1 else 0.0 for c in cols]
    outl = {pid for pid, x in pts.items()
            if max(abs(x[j] - med[j]) / max(1e-5, sd[j]) for j in range(d)) > p.z_max}
    inl = {pid: x for pid, x in pts.items() if pid not in outl}
    hsh = {pid: h32(f"{p.seed}:{pid}") for pid in inl}
    sample = {pid: x for pid, x in inl.items() if hsh[pid] < p.fraction * 4294967296}
    if not sample:
        sample = dict(inl)
    n = len(sample)
    m = seed_count(p.k, p.seed_factor, n)
    seeds = [min(sample, key=lambda i: (hsh[i], i))]
    while len(seeds) < m:
        def mind(i):
            return min(math.dist(sample[i], sample[s]) for s in seeds)
        seeds.append(min(sample, key=lambda i: (-mind(i), i)))
    centers = {i: list(sample[s]) for i, s in enumerate(seeds)}
    budget = p.max_iter or iteration_budget(d, n, p.k)
    for _ in range(budget):
        member = {pid: min((sum(abs(a - b) for a, b in zip(x, c)), i)
                           for i, c in centers.items())[1] for pid, x in sample.items()}
        for i in centers:
            xs = [sample[pid] for pid, c in member.items() if c == i]
            if xs:
                centers[i] = [statistics.median(col) for col in zip(*xs)]
    sizes = {}
    for c in member.values():
        sizes[c] = sizes.get(c, 0) + 1
    ranked = sorted(sizes, key=lambda c: (-sizes[c], c))
    label = {c: r for r, c in enumerate(ranked) if r < p.k}
    groups = {}
    for pid, c in member.items():
        if c in label:
            groups.setdefault(label[c], []).append(pid)
    own = {lab: summarize([sample[i] for i in ids]) for lab, ids in groups.items()}
    radius = p.alpha * math.sqrt(d)
    labels = {}
    retained = {pid: (first, pts[pid]) for pid in outl}
    kept = {}
    for lab, ids in groups.items():
        for pid in ids:
            if maha(sample[pid], own[lab]) < radius:
                kept.setdefault(lab, []).append(sample[pid])
                labels.setdefault(pid, []).append(lab)
            else:
                retained[pid] = (first, sample[pid])
    state = {lab: summarize(xs) for lab, xs in kept.items()}
    minor = {pid: sample[pid] for pid, c in member.items() if c not in label}
    rest = {pid: x for pid, x in inl.items() if pid not in sample}
    for batch in (minor, rest):
        acc, rej, state = absorb(batch, state, radius)
        for pid, (c, x) in acc.items():
            labels.setdefault(pid, []).append(c)
        for pid, (c, x) in rej.items():
            retained[pid] = (first, x)
    report = []

    def row(r):
        report.append((r, len(state), sum(v[0] for v in state.values()), len(retained)))

    row(first)
    for r in sorted(rounds):
        if r <= first:
            continue
        acc, rej, state = absorb(rounds[r], state, radius)
        for pid, (c, x) in acc.items():
            labels.setdefault(pid, []).append(c)
        for pid, (c, x) in rej.items():
            retained[pid] = (r, x)
        row(r)
    acc, rej, state = absorb({pid: x for pid, (_, x) in retained.items()}, state,
                             p.final_alpha * math.sqrt(d))
    for pid, (c, x) in acc.items():
        labels.setdefault(pid, []).append(c)
        del retained[pid]
    report[-1] = (report[-1][0], len(state), sum(v[0] for v in state.values()), len(retained))
    final = {pid: (-1 if pid in retained else max(labs)) for pid, labs in labels.items()}
    final.update({pid: -1 for pid in retained})
    return final, report


def make_points(seed: int, dims: int, groups: int, n_rounds: int, per_round: int):
    rng = np.random.default_rng(seed)
    centers = rng.integers(-500, 500, size=(groups, dims)) * 10
    rounds = {}
    for r in range(1, n_rounds + 1):
        pts = {}
        for i in range(per_round):
            g = rng.integers(groups)
            x = centers[g] + rng.integers(-20, 21, size=dims)
            pts[f"{r}-{i}"] = [float(v) for v in x]
        rounds[r] = pts
    rounds[1]["far-1"] = [1e6] + [0.0] * (dims - 1)  # extreme outlier of the first chunk
    rounds[2]["7"] = [float(v) for v in centers[0]]
    rounds[2]["07"] = [float(v) + 4000.0 for v in centers[0]]  # fits nowhere
    rounds[3]["1-5"] = rounds[1]["1-5"]  # an id sent again in a later round
    return rounds


@pytest.mark.parametrize("seed_factor", [1.0, 2.0])
def test_pipeline_matches_reference(spark, seed_factor):
    cases = {11: (2, 4, 3), 12: (3, 3, 4)}  # key: (dims, groups, rounds)
    params, rows, expected = {}, [], {}
    for key, (dims, groups, n_rounds) in cases.items():
        p = ClusterParams(key=key, dims=dims, k=groups, seed_factor=seed_factor, max_iter=8)
        params[key] = p
        rounds = make_points(key, dims, groups, n_rounds, 120)
        expected[key] = reference(rounds, p)
        rows += [(key, r, pid, x) for r, pts in rounds.items() for pid, x in pts.items()]
    pts = spark.createDataFrame(rows, "key BIGINT, round_id INT, point_id STRING, "
                                      "features ARRAY<DOUBLE>")
    run = cluster_chunks(pts, params, RunStore(spark, "test-pipeline"))
    got = {}
    for r in run.labels.collect():
        got.setdefault(int(r["key"]), {})[r["point_id"]] = r["cluster_id"]
    rep = {}
    for r in run.report.orderBy("round_id").collect():
        rep.setdefault(int(r["key"]), []).append(
            (r["round_id"], r["nof_cluster_discard"], r["nof_point_discard"],
             r["nof_point_retained"]))
    for key in cases:
        labels, report = expected[key]
        assert got[key] == labels
        assert rep[key] == report
        assert labels["far-1"] == -1 and labels["07"] == -1
        assert labels["7"] != -1
