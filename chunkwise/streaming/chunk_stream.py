"""The chunked clustering as a Structured Streaming job.

Rows arrive in landing order.  A row belongs to the round open when it
lands (its *effective round*): the largest round its dataset has reached so
far.  A round closes when the first row of a higher round of the same
dataset arrives; only then is it clustered, as one batch with frozen
summaries, exactly as the batch job does.  The last open round of every
dataset is processed by :meth:`ChunkStream.finalize`, which also runs the
last sweep and labels every point.

Each model needs every summary of its dataset, so keyed state operators
would funnel a dataset through one task.  Instead, ``foreachBatch`` keeps
the state as tables in ``state_dir``:

* ``staged``: valid rows of every micro-batch, in folders by effective round, so
  that a batch reads only the rounds it closes;
* ``quarantine``: rows that fail validation, with the reason;
* ``rounds``: per-point outcome of every closed round.  Its rejected points are
  the change log of the retained set, so a batch writes only what it changes;
* ``retained``: that log compacted from time to time, one row per point id;
* ``summaries``, ``progress``: model summaries, open rounds and bootstrapped models;
* ``report``: one report row per closed round;
* ``commits``: one marker per finished micro-batch, written last.

Batch ``b`` reads the state of the last commit before ``b`` and overwrites
only its own ``batch=b`` slices, so a micro-batch replayed after a failure
(before or after its commit) produces the same tables and never adds its
points twice.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkwise.operators.absorb import radius_of, summaries_table
from chunkwise.operators.small import SUMMARY_SCHEMA, Summaries, collect_small, local_frame, small_table, summaries_from_rows
from chunkwise.params import ClusterParams
from chunkwise.plans.bootstrap import Bootstrap, max_width
from chunkwise.plans.chunked import (REPORT_SCHEMA, ROUND_ROW_COLUMNS, absorb_round,
                                     final_labels, sweep_retained_set, upsert_retained)
from chunkwise.plans.store import RunStore
from chunkwise.sources.sinks import write_round_report

STAGED_COLUMNS = ["key", "round_id", "point_id", "order", "features"]
ROUND_ROWS_SCHEMA = ("key BIGINT, round_id INT, point_id STRING, status STRING, label INT, "
                     "distance DOUBLE, features ARRAY<DOUBLE>")
RETAINED_SCHEMA = "key BIGINT, point_id STRING, round_id INT, features ARRAY<DOUBLE>"
PROGRESS_SCHEMA = "key BIGINT, open_round INT, booted BOOLEAN"
COMMIT_SCHEMA = "committed BIGINT, compacted BIGINT"  # the batch, and the last compacted one
COMPACT_AFTER = 16  # batches whose changes are merged on read, at most
BACKLOG_BATCHES = 12  # micro-batches that a backlog of files takes, about


def files_per_trigger(waiting: int, least: int = 1) -> int:
    """How many files a micro-batch takes when ``waiting`` files have landed.

    Each micro-batch costs several Spark jobs, however few rows it has, so a larger
    backlog is taken in larger batches.  Rounds follow the order in which rows
    landed, not the split into batches.
    """
    return max(least, -(-waiting // BACKLOG_BATCHES))


class ChunkStream:
    """State machine of the chunked clustering over a stream of rows.

    ``prepare(batch_df, open_rounds)`` turns a raw micro-batch into
    ``(staged, quarantine, reached)``: staged rows ``key, round_id, point_id,
    order, features`` with their effective round (``order`` breaks ties between
    copies of an id within a round, the greatest wins), quarantined rows, and
    the greatest round of each key among all rows, since a bad row opens a
    round as well.  ``open_rounds`` has the round each key had reached before.
    """

    def __init__(self, spark: SparkSession, params: dict[int, ClusterParams], state_dir: str,
                 prepare, order_type: str = "BIGINT"):
        self.spark = spark
        self.staged_schema = (f"key BIGINT, round_id INT, point_id STRING, `order` {order_type}, "
                              "features ARRAY<DOUBLE>")
        self.params = params
        self.state_dir = state_dir
        self.prepare = prepare
        self.store = RunStore(spark, "stream", root=state_dir)
        self.width = max_width(params)
        # Called with the batch id after a batch's tables are written and
        # before its commit marker: a place to observe or interrupt a batch.
        self.before_commit = None

    # Stored state ---------------------------------------------------------------
    def _path(self, name: str, batch: int | None = None) -> str:
        p = os.path.join(self.state_dir, name)
        return p if batch is None else os.path.join(p, f"batch={batch}")

    def _read(self, name: str, ids: list[int], schema: str) -> DataFrame:
        """The union of the ``batch=i`` slices of a per-batch table."""
        if not ids:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self._path(name)).parquet(
            *[self._path(name, i) for i in ids]).drop("batch")

    def _write(self, df: DataFrame, name: str, batch: int, partition_by: tuple[str, ...] = ()) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self._path(name, batch))

    def _commits(self) -> dict[int, int | None]:
        """Every finished micro-batch with the last compacted one then."""
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._path("commits")).collect()
        except AnalysisException:
            return {}
        return {int(r["committed"]): r["compacted"] for r in rows}

    def committed(self) -> list[int]:
        """Ids of the micro-batches whose commit marker was written."""
        return sorted(self._commits())

    def _context(self, commit: int | None):
        """(summaries, open rounds, bootstrapped keys) as of ``commit``."""
        if commit is None:
            return {}, {}, set()
        s = self.spark.read.schema(SUMMARY_SCHEMA).parquet(self._path("summaries", commit))
        state = summaries_from_rows(collect_small(s))
        prog = collect_small(self.spark.read.schema(PROGRESS_SCHEMA).parquet(
            self._path("progress", commit)))
        open_rounds = {int(r["key"]): int(r["open_round"]) for r in prog}
        booted = {int(r["key"]) for r in prog if r["booted"]}
        return state, open_rounds, booted

    def retained(self, commit: int | None = None, commits: dict[int, int | None] | None = None) -> DataFrame:
        """The retained set as of a commit, the last one by default: the compacted set with later changes merged in."""
        commits = self._commits() if commits is None else commits
        commit = max(commits, default=None) if commit is None else commit
        base = commits.get(commit)
        later = sorted(b for b in commits if b <= commit and (base is None or b > base))
        changed = self._read("rounds", later, ROUND_ROWS_SCHEMA).where(F.col("label").isNull())
        changed = changed.select("key", "point_id", "round_id", "features")
        compacted = self._read("retained", [] if base is None else [base], RETAINED_SCHEMA)
        return upsert_retained(compacted.select(*changed.columns).unionByName(changed))

    # One micro-batch -------------------------------------------------------------
    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """foreachBatch body: stage the rows and cluster every round they close."""
        b = int(batch_id)
        commits = self._commits()
        done = sorted(i for i in commits if i < b)
        commit = done[-1] if done else None
        state, open_rounds, booted = self._context(commit)
        staged, quarantine, reached = self.prepare(batch_df, open_rounds)
        self._write(staged.select(*STAGED_COLUMNS), "staged", b, ("round_id",))
        self._write(quarantine, "quarantine", b)
        reached = {k: r for k, r in reached.items() if k in self.params and r is not None}
        new_open = dict(open_rounds)
        for k, r in reached.items():
            new_open[k] = max(r, new_open.get(k, 0))
        closing = {k: (open_rounds.get(k, 0), new_open[k]) for k in new_open
                   if new_open[k] > open_rounds.get(k, 0)}
        rows, state, retained, report, booted = self._advance(
            [*done, b], closing, state, booted, self.retained(commit, commits), RunStore(self.spark, f"stream-batch-{b}"))
        self._write(rows, "rounds", b)
        compacted = commits.get(commit)
        if sum(compacted is None or i > compacted for i in done) + 1 >= COMPACT_AFTER:
            self._write(retained, "retained", b)
            compacted = b
        self._write(summaries_table(self.spark, state), "summaries", b)
        prog = [(k, r, k in booted) for k, r in sorted(new_open.items())]
        self._write(small_table(self.spark, prog, PROGRESS_SCHEMA), "progress", b)
        self._write(report, "report", b)
        if self.before_commit is not None:
            self.before_commit(b)
        self._write(small_table(self.spark, [(b, compacted)], COMMIT_SCHEMA), "commits", b)

    def _advance(self, ids: list[int], closing: dict, state: Summaries, booted: set,
                 retained: DataFrame, store: RunStore, final: bool = False):
        """Cluster the rounds of ``closing[key] = (lo, hi)`` that batches ``ids`` staged:
        rounds lo <= r < hi (lo <= r when ``final``), in increasing order."""
        if not closing:
            return (self.spark.createDataFrame([], ROUND_ROWS_SCHEMA), state, retained,
                    self.spark.createDataFrame([], REPORT_SCHEMA), booted)
        # Only the folders of the closing rounds are read.
        staged = self._read("staged", ids, self.staged_schema).where(F.col("round_id").between(
            min(lo for lo, _ in closing.values()), max(hi for _, hi in closing.values())))
        spans = local_frame(self.spark, [(k, lo, hi) for k, (lo, hi) in sorted(closing.items())],
                            "key BIGINT, lo INT, hi INT")
        upper = (F.col("round_id") <= F.col("hi")) if final else (F.col("round_id") < F.col("hi"))
        due = staged.join(spans, "key").where((F.col("round_id") >= F.col("lo")) & upper)
        latest = F.max(F.struct("order", "features")).alias("_w")
        pts = store.write(due.groupBy("key", "round_id", "point_id").agg(latest).select(
            "key", "round_id", "point_id", F.col("_w.features").alias("features")), "due",
            partition_by=["round_id"])
        due_rounds: dict[int, list[int]] = {}
        for r in sorted(collect_small(pts.select("key", "round_id").distinct())):
            due_rounds.setdefault(int(r["key"]), []).append(int(r["round_id"]))
        radius = radius_of(self.params)
        booted = set(booted)
        out_rows, sizes = [], {}
        # Models don't depend on each other, so each step takes the next due round of every model, whatever its number.
        for step in range(max(map(len, due_rounds.values()), default=0)):
            now = {k: rounds[step] for k, rounds in due_rounds.items() if step < len(rounds)}
            boot_keys = [k for k in now if k not in booted]
            absorb_keys = [k for k in now if k in booted]
            this = pts.where(F.col("round_id").isin(sorted(set(now.values())))).join(
                local_frame(self.spark, sorted(now.items()), "key BIGINT, round_id INT"), ["key", "round_id"])
            if boot_keys:
                bs = Bootstrap(this.where(F.col("key").isin(boot_keys)),
                               {k: self.params[k] for k in boot_keys}, store)
                state = {**state, **bs.state()}
                out_rows.append(store.write(bs.outcome().select(*ROUND_ROW_COLUMNS), f"boot_{step}"))
                booted |= set(boot_keys)
            if absorb_keys:
                rows, state = absorb_round(this.where(F.col("key").isin(absorb_keys)), state,
                                           radius, self.width, store, f"scored_{step}")
                out_rows.append(rows)
            for k, r in now.items():
                st = state.get(k, {})
                sizes[k, r] = len(st), sum(v[0] for v in st.values())
        rows = self.spark.createDataFrame([], ROUND_ROWS_SCHEMA)
        for x in out_rows:
            rows = rows.unionByName(x)
        rejected = rows.where(F.col("label").isNull()).select("key", "point_id", "round_id", "features")
        new_retained = upsert_retained(retained.unionByName(rejected))
        # An id stays retained from its first rejection on; those held before count for every round.
        first = retained.select("key", "point_id", F.lit(-1).alias("round_id")).unionByName(
            rejected.select("key", "point_id", "round_id")).groupBy("key", "point_id").agg(F.min("round_id").alias("first"))
        entered: dict[int, list[tuple[int, int]]] = {}
        for x in collect_small(first.groupBy("key", "first").agg(F.count(F.lit(1)).alias("n"))):
            entered.setdefault(int(x["key"]), []).append((int(x["first"]), int(x["n"])))
        report = [(k, r, *size, 0, 0, sum(n for since, n in entered.get(k, []) if since <= r))
                  for (k, r), size in sorted(sizes.items())]
        return (rows, state, new_retained,
                small_table(self.spark, report, REPORT_SCHEMA), booted)

    def quarantined(self) -> DataFrame:
        """The rows set aside by all committed micro-batches."""
        slices = [self._path("quarantine", b) for b in self.committed()]
        return self.spark.read.parquet(*slices)

    # After the stream ----------------------------------------------------------------
    def finalize(self, out_dir: str | None = None) -> dict:
        """Process the rounds still open, sweep the retained set and label every point.

        The stored state is not changed; results go to ``out_dir`` (by default
        a fresh folder under the checkpoint folder).
        """
        store = RunStore(self.spark, "stream-final", root=out_dir)
        commits = self._commits()
        done = sorted(commits)
        commit = done[-1] if done else None
        state, open_rounds, booted = self._context(commit)
        closing = {k: (r, r) for k, r in open_rounds.items()}
        rows, state, retained, report, booted = self._advance(
            done, closing, state, booted, self.retained(commit, commits), store, final=True)
        report = store.write(report, "final_rounds_report")
        retained = store.write(retained, "retained_before_sweep")
        sweep_rows, final_state = sweep_retained_set(retained, state, self.params, self.width,
                                                     store)
        all_rows = rows.unionByName(self._read("rounds", done, ROUND_ROWS_SCHEMA))
        labels = store.write(final_labels(all_rows, sweep_rows), "labels")
        swept_in = {int(r["key"]): int(r["n"]) for r in collect_small(
            sweep_rows.where(F.col("label") >= 0).groupBy("key").agg(
                F.count(F.lit(1)).alias("n")))}
        # The last round with points is restated after the sweep; the open round may have none.
        last = {}
        rows = {(int(r["key"]), int(r["round_id"])): tuple(r) for r in collect_small(
            self._read("report", done, REPORT_SCHEMA).unionByName(report))}
        for k, r in rows:
            last[k] = max(r, last.get(k, r))
        for k, r in last.items():
            st = final_state.get(k, {})
            rows[k, r] = (k, r, len(st), sum(v[0] for v in st.values()), 0, 0,
                          int(rows[k, r][-1]) - swept_in.get(k, 0))
        report = store.write(small_table(self.spark, sorted(rows.values()), REPORT_SCHEMA), "report")
        write_round_report(report.withColumnRenamed("key", "dataset_id"), store.path("report_csv"))
        return {"labels": labels, "report": report, "retained": retained, "sweep": sweep_rows,
                "final_state": final_state, "store": store, "changes": retained_changes(all_rows, sweep_rows, last)}


def retained_changes(rows: DataFrame, sweep_rows: DataFrame, last_round: dict[int, int]) -> DataFrame:
    """What each round changes in the retained set: ``key, round_id, point_id, change, features``.

    A rejected copy is ``added``, or ``replaced`` where the set held its id before.
    Ids that the last sweep takes out are ``removed`` in their model's last round.
    """
    before = Window.partitionBy("key", "point_id").orderBy("round_id")
    entered = rows.where(F.col("label").isNull()).select(
        "key", "round_id", "point_id", F.when(F.row_number().over(before) == 1, "added").otherwise("replaced").alias("change"),
        "features")
    last = local_frame(rows.sparkSession, sorted(last_round.items()), "key BIGINT, last INT")
    removed = sweep_rows.where(F.col("label") >= 0).join(last, "key").select(
        "key", F.col("last").alias("round_id"), "point_id", F.lit("removed").alias("change"),
        F.lit(None).cast("array<double>").alias("features"))
    return entered.unionByName(removed)
