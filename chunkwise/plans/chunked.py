"""The chunked clustering job: bootstrap, absorb every later chunk, sweep, label.

Input is a bounded table of points ``key, round_id, point_id, features``
(one row per point and round) and the parameters of every model key.  All
models advance together: the bootstrap is one set of jobs for every model,
and each later round is one pass over that round's points of every model.

State between rounds is the models' summaries (at most k clusters per
model, collected to the driver and broadcast back).  Everything that grows
with the data stays distributed and is written to the run's store:

* ``points``: the input, partitioned by round so each round reads only its slice;
* ``rounds``: per round, every point copy with its label, or null and its
  features when no cluster accepted it;
* ``retained``: the retained set before the sweep, one row per id;
* ``sweep``: the outcome of the last, looser pass over the retained set.

Within a round the summaries are frozen and merged after it, so the result
does not depend on row order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.operators.absorb import accepted_delta, radius_of, summaries_table
from chunkwise.operators.batch_scoring import score_in_batches
from chunkwise.operators.small import (SUMMARY_SCHEMA, Summaries, add_summaries, collect_small, local_frame,
                                       summaries_from_rows)
from chunkwise.params import ClusterParams
from chunkwise.plans.bootstrap import Bootstrap, max_width
from chunkwise.plans.compression_rounds import CompressionRounds, upsert_retained
from chunkwise.plans.store import RunStore

REPORT_COLUMNS = ["round_id", "nof_cluster_discard", "nof_point_discard",
                  "nof_cluster_compression", "nof_point_compression", "nof_point_retained"]
REPORT_SCHEMA = ("key BIGINT, round_id INT, nof_cluster_discard BIGINT, "
                 "nof_point_discard BIGINT, nof_cluster_compression BIGINT, "
                 "nof_point_compression BIGINT, nof_point_retained BIGINT")
ROUND_ROW_COLUMNS = ["key", "round_id", "point_id", "status", "label", "distance", "features"]


@dataclass
class ChunkedRun:
    """Outputs of one chunked clustering run (all keyed by ``key``)."""

    labels: DataFrame  # key, point_id, cluster_id
    report: DataFrame  # key, round_id and the five counters
    summaries: DataFrame  # key, round_id, cluster_id, n, sum, sumsq after every round
    rounds: DataFrame  # every point copy: key, round_id, point_id, status, label, distance, features
    retained: DataFrame  # retained set before the sweep: key, point_id, round_id, features
    sweep: DataFrame  # key, point_id, round_id, label (-1 if still retained), distance
    bootstrap: Bootstrap
    final_state: Summaries


def _round_rows(scored: DataFrame) -> DataFrame:
    acc = F.col("accepted")
    return scored.select(
        "key", "round_id", "point_id",
        F.when(acc, "absorbed").otherwise("rejected").alias("status"),
        F.when(acc, F.col("cluster_id")).alias("label"), "distance",
        F.when(~acc, F.col("features")).alias("features"))


def absorb_round(batch: DataFrame, state: Summaries, radius: dict[int, float], width: int,
                 store: RunStore, name: str) -> tuple[DataFrame, Summaries]:
    """Score one round of points against frozen summaries, then merge the accepted points.

    Returns the round's rows (label, or null and features when rejected) and
    the updated state.  The scored round is written to ``store`` so the
    summaries and the rows come from one pass over the points.
    """
    scored = store.write(score_in_batches(batch, state, radius), name)
    return _round_rows(scored), add_summaries(state, accepted_delta(scored, width))


def sweep_retained_set(retained: DataFrame, state: Summaries, params: dict, width: int,
                       store: RunStore, name: str = "swept") -> tuple[DataFrame, Summaries]:
    """The last pass over the retained set with the looser ``final_alpha`` radius.

    Returns ``key, point_id, round_id, label (-1 when still retained), distance``
    and the state with the swept-in points added.
    """
    swept = store.write(score_in_batches(retained, state, radius_of(params, "final_alpha")), name)
    rows = swept.select("key", "point_id", "round_id",
                        F.when(F.col("accepted"), F.col("cluster_id")).otherwise(
                            F.lit(-1)).alias("label"), "distance")
    # What stays retained replaces the set, next to the summaries the sweep leaves.
    store.write(swept.where(~F.col("accepted")).select("key", "point_id", "round_id", "features"),
                f"{name}_retained")
    final = add_summaries(state, accepted_delta(swept, width))
    store.write(summaries_table(retained.sparkSession, final), f"{name}_summaries")
    return rows, final


def final_labels(rounds: DataFrame, sweep_rows: DataFrame) -> DataFrame:
    """One label per id: -1 if still retained after the sweep, else the highest label."""
    votes = rounds.where(F.col("label").isNotNull()).select("key", "point_id", "label") \
        .unionByName(sweep_rows.select("key", "point_id", "label"))
    return votes.groupBy("key", "point_id").agg(
        F.when(F.min("label") == -1, F.lit(-1)).otherwise(F.max("label")).cast("int")
        .alias("cluster_id"))


def cluster_chunks(points: DataFrame, params: dict[int, ClusterParams], store: RunStore,
                   last_round: dict[int, int] | None = None, sweep: bool = True,
                   initial: Summaries | None = None, start_round: int = 1,
                   compression: CompressionRounds | None = None) -> ChunkedRun:
    """Run the chunked clustering for every model key of ``points``.

    ``last_round[key]`` is the number of rounds the report covers (the
    catalog's round count); rounds without points repeat the state.  Without
    ``initial`` summaries, the first round with points bootstraps each model.
    With them, rounds from ``start_round`` on are absorbed into the given
    summaries, and keys without summaries are left out.  With ``compression``
    (for runs that bootstrap), retained points are grouped after every round, and
    grouped points miss the sweep.

    The summaries after each round are written and committed last: a rerun on the
    same store goes on after the last round that has them.
    """
    spark = points.sparkSession
    width = max_width(params)
    keys = [k for k in params if initial is None or initial.get(k)]
    pts = points.select("key", "round_id", "point_id", "features").where(
        F.col("key").isin(keys))
    if initial is not None:
        pts = pts.where(F.col("round_id") >= start_round)
    pts = store.write(pts, "points", partition_by=["round_id"])
    span = {int(r["key"]): (int(r["first"]), int(r["last"])) for r in collect_small(
        pts.groupBy("key").agg(F.min("round_id").alias("first"),
                               F.max("round_id").alias("last")))}
    active = {k: params[k] for k in span}

    boot = None
    if initial is None:
        # Bootstrap every model on its first round with points.
        boot_round = {k: s[0] for k, s in span.items()}
        firsts = local_frame(spark, sorted(boot_round.items()), "key BIGINT, round_id INT")
        first_pts = pts.where(F.col("round_id").isin(sorted(set(boot_round.values())))).join(
            firsts, ["key", "round_id"])
        boot = Bootstrap(first_pts, active, store)
        state: Summaries = boot.state()
        round_tables = [store.write(boot.outcome().select(*ROUND_ROW_COLUMNS), "rounds_boot")]
    else:
        boot_round = {k: start_round - 1 for k in span}
        state = {k: dict(initial[k]) for k in span}
        round_tables = []

    first_rows = round_tables[:1]
    ends = {k: max(s[1], (last_round or {}).get(k, 0)) for k, s in span.items()}
    radius = radius_of(active)
    top = max([s[1] for s in span.values()] + list((last_round or {}).values()) + [0])
    sizes_after: dict[int, dict] = {}  # round -> key -> (clusters, points)
    history = []
    for r in range(1, top + 1):
        due = [k for k, b in boot_round.items() if b < r and span[k][1] >= r]
        if due:
            batch = pts.where((F.col("round_id") == r) & F.col("key").isin(due))
            done = store.find(f"summaries_{r}", SUMMARY_SCHEMA + ", round_id INT")
            if done is not None:
                rows = _round_rows(store.read(f"scored_round_{r}"))
                state = summaries_from_rows(collect_small(done))
            else:
                rows, state = absorb_round(batch, state, radius, width, store, f"scored_round_{r}")
            round_tables.append(rows)
        started = {k: v for k, v in state.items() if r >= boot_round.get(k, 0)}
        if started:
            history.append(store.write(summaries_table(spark, state, {"round_id": r}), f"summaries_{r}")
                           .where(F.col("key").isin(list(started))))
            store.commit(f"summaries_{r}")
        sizes_after[r] = {k: (len(v), sum(c[0] for c in v.values())) for k, v in state.items()}
        if compression is not None:
            arrived = _union(first_rows + [rows] if due else first_rows)
            compression.after_round(r, arrived.where((F.col("round_id") == r) & F.col("label").isNull()), state,
                                    [k for k in ends if boot_round[k] <= r <= ends[k]], [k for k in ends if ends[k] == r])

    rounds = _union(round_tables) if round_tables else spark.createDataFrame(
        [], "key BIGINT, round_id INT, point_id STRING, status STRING, label INT, "
            "distance DOUBLE, features ARRAY<DOUBLE>")

    # Retained set: every rejected copy, upserted by id (the latest round wins).
    retained = store.write(upsert_retained(rounds.where(F.col("label").isNull()))
                           if compression is None else compression.retained(), "retained")

    if sweep:
        sweep_rows, final_state = sweep_retained_set(retained, state, active, width, store)
    else:
        final_state = state
        sweep_rows = retained.select("key", "point_id", "round_id",
                                     F.lit(-1).alias("label"), F.lit(None).cast("double")
                                     .alias("distance"))

    left_out = sweep_rows.select("key", "point_id", "label")
    if compression is not None:
        left_out = left_out.unionByName(compression.members().select("key", "point_id", F.lit(-1).alias("label")))
    labels = final_labels(rounds, left_out)

    covered = {k: r for k, r in (last_round or {}).items() if k in span or k in params and initial is None}
    report = store.write(_report(spark, rounds, sweep_rows, sizes_after, final_state, boot_round, span,
                                 covered, sweep, compression.sizes if compression else {}), "report")
    columns = ["key", "round_id", "cluster_id", "n", "sum", "sumsq"]
    summaries = (_union(history) if history else summaries_table(spark, {}, {"round_id": 0})).select(*columns)
    return ChunkedRun(labels=labels, report=report, summaries=summaries, rounds=rounds,
                      retained=retained, sweep=sweep_rows, bootstrap=boot,
                      final_state=final_state)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _report(spark, rounds: DataFrame, sweep_rows: DataFrame, sizes_after: dict,
            final_state: Summaries, boot_round: dict, span: dict, last_round: dict,
            sweep: bool, grouped: dict) -> DataFrame:
    """Cumulative counters per model and round, the last round taken after the sweep.

    An id stays retained from its first rejection until the sweep, so the
    retained count after round r is the number of ids first rejected by r.  Where
    retained points are grouped, ``grouped`` has the counts of each round instead.
    A model without points has a row of zeros for each round of ``last_round``.
    """
    first_rejected = rounds.where(F.col("label").isNull()).groupBy("key", "point_id").agg(
        F.min("round_id").alias("first"))
    per_round = collect_small(first_rejected.groupBy("key", "first").agg(
        F.count(F.lit(1)).alias("n")))
    entered: dict[int, dict[int, int]] = {}
    for r in per_round:
        entered.setdefault(int(r["key"]), {})[int(r["first"])] = int(r["n"])
    swept_in = {int(r["key"]): int(r["n"]) for r in collect_small(
        sweep_rows.where(F.col("label") >= 0).groupBy("key").agg(F.count(F.lit(1)).alias("n")))}
    rows = []
    for key in sorted(span.keys() | last_round.keys()):
        last = max(last_round.get(key, 0), span.get(key, (0, 0))[1])
        retained = 0
        for r in range(1, last + 1):
            retained += entered.get(key, {}).get(r, 0)
            clusters, points = sizes_after.get(r, {}).get(key, (0, 0)) if r >= boot_round.get(key, 0) else (0, 0)
            groups, members, ret = grouped.get(r, {}).get(key, (0, 0, retained))
            if r == last and sweep:
                st = final_state.get(key, {})
                clusters, points = len(st), sum(v[0] for v in st.values())
                ret -= swept_in.get(key, 0)
            rows.append((key, r, clusters, points, groups, members, ret))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
