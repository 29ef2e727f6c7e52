"""Mix sources to target weights along a time-varying curriculum.

Every source has a weight schedule over training time 0..1, given by knots
``(time, weight)`` with straight lines between them.  The area under a
schedule is the source's weight in the whole mix; its shape says when the
source is seen.  The words a source gives are laid end to end in a
pseudo-random but repeatable document order, and the training position of a
document is the time at which the source's cumulative demand reaches it.

All steps are DataFrame operations.  Running totals are taken per bucket of a
source and then over buckets, so a source that holds a third of all documents
never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkwise.llm.tables import WORD, read, row_hash, unused
from chunkwise.plans.store import RunStore

Schedule = Sequence[tuple[float, float]]

#: Dealt to the sources in turn; the areas are 5, 2 and 1.
SCHEDULES: tuple[Schedule, ...] = (
    ((0.0, 7.0), (0.5, 5.0), (1.0, 3.0)),
    ((0.0, 1.0), (1.0, 3.0)),
    ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5)),
)


def _segments(schedule: Schedule) -> list[tuple[float, float, float, float]]:
    """Per line of the schedule: its start, start weight, slope and the area before it."""
    out, area = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False):
        out.append((t0, w0, (w1 - w0) / (t1 - t0), area))
        area += (t1 - t0) * (w0 + w1) / 2
    return out


def _area(schedule: Schedule) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2
               for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False))


def _by_turn(turn: Column, values: Sequence[Column]) -> Column:
    return F.element_at(F.array(*values), (turn % len(values) + 1).cast("int"))


def _position(share: Column, turn: Column, schedules: Sequence[Schedule]) -> Column:
    """The time at which ``share`` (0..1) of a source's demand has been met."""
    segments = _by_turn(turn, [
        F.array(*[F.struct(*[F.lit(float(x)).alias(n) for n, x in zip("twsa", seg, strict=True)])
                  for seg in _segments(s)]) for s in schedules])
    wanted = share * _by_turn(turn, [F.lit(_area(s)) for s in schedules])
    seg = F.element_at(F.filter(segments, lambda s: s["a"] <= wanted), -1)
    rest = wanted - seg["a"]
    # The root of slope/2 * x^2 + weight * x = rest, in the form that also holds for slope 0.
    root = F.sqrt(F.greatest(seg["w"] * seg["w"] + 2 * seg["s"] * rest, F.lit(0.0)))
    return F.least(F.lit(1.0), seg["t"] + F.when(rest > 0, 2 * rest / (seg["w"] + root)).otherwise(0.0))


def source_targets(sized: DataFrame, schedules: Sequence[Schedule] = SCHEDULES,
                   share: float = 1.5, limit: float = 2.0) -> DataFrame:
    """Per source its size, turn and target.

    The mix holds ``share`` times all words, dealt by weight.  A source stops at
    ``limit`` times its own size and the others share the excess by weight.
    Sources are numbered by code point, null last.  The windows below hold one
    row per source.
    """
    everything = Window.orderBy("fill", "turn")
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    onward = everything.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("turn", F.row_number().over(
            Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1)
        .withColumn("weight", _by_turn(F.col("turn"), [F.lit(_area(s)) for s in schedules]))
        .withColumn("cap", F.col("source_size") * F.lit(float(limit)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(whole) * F.lit(float(share))
                              - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onward))
        .withColumn("open", F.max(F.when(F.col("fill") > F.col("level"), F.col("level"))).over(whole))
        .withColumn("target", F.least("cap", F.col("weight") * F.col("open")))
        .select("source", "turn", "source_size", "target"))


def plan_mix(documents: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, share: float = 1.5,
             limit: float = 2.0, seed: int = 17, buckets: int = 4096) -> DataFrame:
    """One row per document: its size in words, what the mix takes of it, and where.

    ``positions`` lists the training positions of the copies taken, the first
    copy first; the copy that reaches the target is cut there, so a source gives
    its target to the word.  A null text has size 0; such documents and those
    past the target have no position.  Rows with equal ids count one by one.
    Reruns give equal results.
    """
    spark = documents.sparkSession
    store = RunStore(spark, "mix")
    key = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = store.write(documents.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        key.alias("key"), F.pmod(key, F.lit(buckets)).alias("bucket")), "sized")

    along = Window.partitionBy("source").orderBy("bucket")
    bases = (sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
             .withColumn("base", F.sum("words").over(along) - F.col("words"))
             .select("source", "bucket", "base"))
    starts = (bases.alias("b").join(source_targets(sized, schedules, share, limit).alias("t"),
                                    F.col("b.source").eqNullSafe(F.col("t.source")))
              .select("b.source", "bucket", "base", "turn", "source_size", "target"))

    inside = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size")
    placed = (sized.withColumn("within", F.sum("size").over(inside) - F.col("size")).alias("d")
              .join(starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                    & (F.col("d.bucket") == F.col("s.bucket")))
              .select("doc_id", "d.source", "size", "source_size", "turn", "target",
                      (F.col("base") + F.col("within")).alias("offset")))

    starts_at = F.transform(F.sequence(F.lit(0), F.lit(max(0, -int(-limit // 1) - 1))),
                            lambda k: F.col("offset") + k * F.col("source_size"))
    whole_target = F.floor("target")
    copies = F.filter(starts_at, lambda at: (at < whole_target) & (F.col("size") > 0))
    taken = F.aggregate(copies, F.lit(0).cast("long"),
                        lambda sum_, at: sum_ + F.least(F.col("size"), whole_target - at))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"),
        F.transform(copies, lambda at: _position(at / F.col("target"), F.col("turn"), schedules))
        .alias("positions"))


def training_order(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, one row per copy taken, range-sorted by training position.

    Returns the columns of ``documents``, whatever their names.  Rows without an
    id take part like any other, and so does each of several equal rows.
    """
    key, place, row = (unused(c, documents.columns) for c in ("key", "positions", "row"))
    keyed = documents.withColumn(key, row_hash(documents))
    plan = (plan_mix(keyed.select(F.col(key).alias("doc_id"), "source", "text"), **options)
            .groupBy(F.col("doc_id").alias(key)).agg(F.flatten(F.collect_list("positions")).alias(place)))
    # Equal rows have one key: one of them stands for all, with the positions of each.
    return (keyed.join(plan.filter(F.size(place) > 0), key).dropDuplicates([key])
            .select(F.explode(place).alias(place), key, F.struct(*documents.columns).alias(row))
            .orderBy(place, key).select(f"{row}.*"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words the default mix takes of it, in training order."""
    return (plan_mix(read(spark, folder, "documents"))
            .withColumn("first_position", F.get("positions", F.lit(0)))
            .orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
            .select("doc_id", "size", "source_size", "target", "taken", "first_position", "source"))
