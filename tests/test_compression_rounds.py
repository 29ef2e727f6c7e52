"""The compression set kept while rounds go on, against a plain-Python model, on made-up points."""

import math
import statistics

from test_pipeline_bruteforce import absorb, h32, maha, summarize

from chunkwise.params import ClusterParams, iteration_budget, seed_count
from chunkwise.plans.chunked import cluster_chunks
from chunkwise.plans.compression_rounds import CompressionRounds
from chunkwise.plans.store import RunStore


def group(points, p):
    """k-medians over all of ``points``: {center: [ids]}."""
    order = {i: (h32(f"{p.seed}:{i}"), i) for i in points}
    seeds = [min(points, key=order.get)]
    while len(seeds) < seed_count(p.k, 1.0, len(points)):
        seeds.append(min(points, key=lambda i: (-min(math.dist(points[i], points[s]) for s in seeds), i)))
    centers = {n: list(points[s]) for n, s in enumerate(seeds)}
    for _ in range(iteration_budget(p.dims, len(points), p.k)):
        members = {}
        for i, x in points.items():
            members.setdefault(min((sum(abs(a - b) for a, b in zip(x, c, strict=True)), n) for n, c in centers.items())[1], []).append(i)
        for n, ids in members.items():
            centers[n] = [statistics.median(column) for column in zip(*(points[i] for i in ids), strict=True)]
    return members


def expected(rounds, state, p):
    """Clusters start as ``state`` after round 1, whose points they all hold."""
    near, far = p.alpha * math.sqrt(p.dims), p.final_alpha * math.sqrt(p.dims)
    retained, compression, held, labels, report = {}, {}, {}, {}, []
    for r in sorted(rounds):
        if r > 1:
            accepted, rejected, state = absorb(rounds[r], state, near)
            labels.update({i: c for i, (c, _) in accepted.items()})
            retained.update({i: x for i, (_, x) in rejected.items()})
        out = {i: x for i, x in retained.items() if min(maha(x, s) for s in state.values()) >= far}
        if compression:
            accepted, rejected, compression = absorb(out, compression, near)
            held.update({i: c for i, (c, _) in accepted.items()})
            out = {i: x for i, (_, x) in rejected.items()}
        for _, ids in sorted(group(out, p).items() if len(out) > 1 else ()):
            if len(ids) > 1:
                held.update(dict.fromkeys(ids, len(compression)))
                compression[len(compression)] = summarize([out[i] for i in ids])
        retained = {i: x for i, x in retained.items() if i not in held}
        report.append([r, len(state), sum(s[0] for s in state.values()), len(compression),
                       sum(s[0] for s in compression.values()), len(retained)])
    for i, x in sorted(retained.items()):
        d, c = min((maha(x, s), c) for c, s in state.items())
        if d < far:
            labels[i] = c
            report[-1][2] += 1
            report[-1][5] -= 1
        else:
            labels[i] = -1
    return labels | dict.fromkeys(held, -1), held, report


def test_groups_are_found_in_the_round_they_appear(spark):
    """Round 2 brings a new group and a lone point; round 3 more of the group, a second group and a match for the loner."""
    square = [(x, y) for x in (-2.0, -1.0, 0.0, 1.0, 2.0) for y in (-2.0, -1.0, 0.0, 1.0, 2.0)]
    rounds = {1: {f"a{i}": [x, y] for i, (x, y) in enumerate(square)},
              2: {f"b{i}": [500.0 + x, y] for i, (x, y) in enumerate(square)} | {"lone": [0.0, 90000.0], "in": [0.0, 1.0], "edge": [0.0, 10.0]},
              3: {f"c{i}": [500.0 + y, x] for i, (x, y) in enumerate(square)} | {f"d{i}": [-7000.0 + x, y] for i, (x, y) in enumerate(square)}
              | {"near lone": [1.0, 90000.0]},
              4: {"late": [-7000.0, 1.0], "inside": [1.0, 1.0]}}
    p = ClusterParams(key=1, dims=2, k=1, fraction=1.0)
    wide = ClusterParams(key=2, dims=2, k=4, fraction=1.0)
    rows = [(key, r, i, x) for key in (1, 2) for r, points in rounds.items() for i, x in points.items()]
    points = spark.createDataFrame(rows, "key BIGINT, round_id INT, point_id STRING, features ARRAY<DOUBLE>")
    store, params = RunStore(spark, "test-rounds"), {1: p, 2: wide}
    compression = CompressionRounds(spark, params, store)
    run = cluster_chunks(points, params, store, last_round={1: 4, 2: 5}, compression=compression)

    labels, held, report = expected(rounds, {0: summarize(list(rounds[1].values()))}, p)
    labels |= dict.fromkeys(rounds[1], 0)
    assert {r["point_id"]: r["cluster_id"] for r in run.labels.where("key = 1").collect()} == labels
    assert {r["point_id"]: r["compression_id"] for r in compression.members().where("key = 1").collect()} == held
    got = run.report.where("key = 1").orderBy("round_id").collect()
    assert [list(r)[1:] for r in got] == report
    assert held["b0"] == held["c0"] and "a0" not in held

    # With more centers the groups come apart from each other and from the lone point.
    found = {r["point_id"]: r["compression_id"] for r in compression.members().where("key = 2").collect()}
    assert {i[0] for i in found} >= {"b", "c", "d"} and not {found[i] for i in found if i[0] in "bc"} & {found[i] for i in found if i[0] == "d"}
    last = run.report.where("key = 2").orderBy("round_id").collect()[-1]
    assert last["round_id"] == 5 and last["nof_point_compression"] == len(found)
    assert last["nof_point_discard"] + last["nof_point_compression"] + last["nof_point_retained"] == len(rows) / 2
