"""Near duplicates: a grouped prefix join on word shingles by Jaccard similarity.

1. Every text becomes a set of hashed shingles.  Sets are dealt out by hash, so
   each shingle's count over all documents is known; shingles of one document
   only can't be shared, and a document with too many of them has no partner.
2. With its rarest shingles first, a set shares one of its first few (its
   prefix) with any partner.  Documents with equal prefixes and sizes are one
   group; groups that share a prefix shingle and fit in size are candidates.
3. Candidate families are expanded to their members and verified against each
   other.  A member that is linked already is not compared again, so families of
   near copies cost little more than reading them, and no pairs are written.

Documents with equal sets are one from the start.  A family of more than
``BLOCK`` different sets is cut into blocks and verified by pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm.components import components
from chunkwise.llm.shingles import BATCH, mix, shingle_sets
from chunkwise.llm.tables import read
from chunkwise.plans.store import RunStore

#: Different sets that one task verifies against each other.
BLOCK = 10_000
#: Documents whose shingles make up one bucket of hashes, on average.
BUCKET_DOCUMENTS = 2000

_DEALT = ("bucket long, batch long, ids binary, sizes binary, signs binary, owners binary, hashes binary, counts binary")


def _deal(buckets: int, width: int):
    """Per batch of texts: a row about its documents, and a row of hashes for each bucket.

    A batch is named by its partition and place there, so batches with equal rows stay apart.
    """
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = (TaskContext.get().partitionId() << 32) - 1
        for whole in batches:
            for start in range(0, len(whole), BATCH):
                part = whole.slice(start, BATCH)
                ids = part["doc_id"].to_numpy(zero_copy_only=False).astype("<i8")
                hashes, first = shingle_sets(part["text"], width)
                sizes = np.diff(first)
                sums = np.concatenate([[0], np.cumsum(mix(hashes))]).astype(np.uint64)
                signs = sums[first[1:]] - sums[first[:-1]]
                batch += 1
                # The upper half of a hash picks the bucket, the lower half tells hashes apart there.
                bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                low = (mix(hashes) >> np.uint64(32)).astype("<u4")
                owner = np.repeat(np.arange(len(ids)), sizes).astype("<u2")
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                rows = [(-1 - batch, batch, ids.tobytes(), sizes.astype("<i8").tobytes(), signs.tobytes(), None, None, None)]
                for piece in np.split(order, cuts[1:]) if len(cuts) else []:
                    rows.append((int(bucket[piece[0]]), batch, None, None, None, owner[piece].tobytes(),
                                 low[piece].tobytes(), None))
                yield _rows(rows)
    return dealt


_FIELDS = pa.schema([("bucket", pa.int64()), ("batch", pa.int64())] + [
    (c, pa.binary()) for c in ("ids", "sizes", "signs", "owners", "hashes", "counts")])


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _FIELDS, strict=True)],
                                      schema=_FIELDS)


def _count(table: pa.Table) -> pa.Table:
    """Of one bucket, the hashes that several documents share, with how many do."""
    if table["bucket"][0].as_py() < 0:
        return table
    parts = [np.frombuffer(h.as_py(), "<u4") for h in table["hashes"]]
    _, where, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    counts, rows, start = counts[where], [], 0
    for batch, owners, low in zip(table["batch"].to_pylist(), table["owners"].to_pylist(), parts, strict=True):
        n = counts[start:start + len(low)]
        start, shared = start + len(low), n > 1
        if shared.any():
            rows.append((table["bucket"][0].as_py(), batch, None, None, None, np.frombuffer(owners, "<u2")[shared].tobytes(),
                         low[shared].tobytes(), np.minimum(n[shared], 2**32 - 1).astype("<u4").tobytes()))
    return pa.Table.from_batches([_rows(rows)] if rows else [], schema=_FIELDS)


def _gather(least: float):
    """Per batch, its documents with their shared shingles and prefixes."""
    def gathered(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        about = next(r for r in rows if r["ids"] is not None)
        ids, sizes, signs = (np.frombuffer(about[c], "<i8") for c in ("ids", "sizes", "signs"))
        rows = [r for r in rows if r["ids"] is None]
        join = lambda c, kind: np.concatenate([np.frombuffer(r[c], kind) for r in rows] or [np.empty(0, kind)])
        owner, count = join("owners", "<u2"), join("counts", "<u4")
        bucket = np.repeat([r["bucket"] for r in rows], [len(r["hashes"]) // 4 for r in rows]).astype(np.int64)
        token = bucket << 32 | join("hashes", "<u4").astype(np.int64)
        order = np.lexsort((token, count, owner))
        owner, token = owner[order], token[order]
        first = np.searchsorted(owner, np.arange(len(ids) + 1))
        tokens, prefixes = [], []
        for k, size in enumerate(sizes.tolist()):
            own = token[first[k]:first[k + 1]]
            needed = math.ceil(least * size)
            if size and len(own) >= needed:
                # A partner shares `needed` shingles at least, so one of these.
                prefixes.append(own[:len(own) - needed + 1].tolist())
                tokens.append(np.sort(own).tobytes())
            else:
                prefixes.append(None)
                tokens.append(None)
        return pa.table([pa.array(ids), pa.array(sizes), pa.array(signs), pa.array(prefixes, pa.list_(pa.int64())),
                         pa.array(tokens, pa.binary())], names=["doc_id", "n_shingles", "sign", "prefix", "tokens"])
    return gathered


def shared_shingles(documents: DataFrame, width: int, least: float) -> DataFrame:
    """Per document the size of its shingle set, a digest of it, and its prefix and shared shingles.

    The last two are null for documents that can have no partner.
    """
    buckets = max(8, documents.count() // BUCKET_DOCUMENTS)
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(F.col("doc_id").isNotNull())
            .mapInArrow(_deal(buckets, width), _DEALT)
            .groupBy("bucket").applyInArrow(_count, _DEALT)
            .groupBy("batch").applyInArrow(
                _gather(least), "doc_id long, n_shingles long, sign long, prefix array<long>, tokens binary"))


def linked(tokens: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Component numbers of sets that are linked by ``100 * shared >= percent * union``.

    One set after the other is compared with all that have no component yet, at once.
    """
    codes = np.unique(np.concatenate(tokens), return_inverse=True)[1]
    lengths = np.array([len(t) for t in tokens])
    starts = np.cumsum(lengths) - lengths
    label, marks = np.full(len(tokens), -1), np.zeros(int(codes.max(initial=0)) + 1, np.int64)
    open_, open_codes = np.arange(len(tokens)), codes
    for seed in range(len(tokens)):
        if label[seed] >= 0:
            continue
        label[seed], queue = seed, [seed]
        while queue:
            left = label[open_] < 0
            if not left.any():
                return label
            if left.mean() < 0.7:  # drop what has a component by now
                open_codes = open_codes[np.repeat(left, lengths[open_])]
                open_ = open_[left]
            k = queue.pop()
            own = codes[starts[k]:starts[k] + lengths[k]]
            marks[own] = 1
            shared = np.add.reduceat(marks[open_codes], np.cumsum(lengths[open_]) - lengths[open_])
            marks[own] = 0
            near = open_[(100 * shared >= percent * (sizes[k] + sizes[open_] - shared)) & (label[open_] < 0)]
            label[near] = seed
            queue += near.tolist()
    return label


def _verify(percent: int):
    def verified(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids)
        tokens = [np.frombuffer(t.as_py(), "<i8") for t in table["tokens"]]
        label = linked([tokens[k] for k in order], table["n_shingles"].to_numpy()[order], percent)
        ids = ids[order]
        own = label != np.arange(len(ids))
        return pa.table([ids[own], ids[label[own]]], names=["a", "b"])
    return verified


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 75, block: int = BLOCK) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more.  Null texts and texts
    without words have no shingles and are linked with nothing.  Rows without an
    id are left out; rows that share an id are one document.
    """
    store = RunStore(documents.sparkSession, "similar")
    sets = store.write(shared_shingles(documents, width, percent / 100), "sets")
    able = sets.filter("prefix is not null")
    classes = able.groupBy("sign", "n_shingles").agg(F.min("doc_id").alias("rep"))
    members = store.write(able.select("doc_id", "sign", "n_shingles").join(classes, ["sign", "n_shingles"])
                          .select("doc_id", "rep").distinct(), "members")
    reps = able.join(members.filter("doc_id = rep").select("doc_id"), "doc_id").dropDuplicates(["doc_id"])

    # Groups of equal prefix and size, and which of them share a prefix shingle.
    key = F.xxhash64("prefix", "n_shingles")
    groups = store.write(reps.select("doc_id", "n_shingles", "prefix", key.alias("group")), "groups")
    one = groups.groupBy("group").agg(F.min("doc_id").alias("lead"))
    leads = groups.join(one.select(F.col("lead").alias("doc_id")), "doc_id")
    # Partners are at most one step of 100 / percent apart in size, so in the same or the next level.
    level = F.floor(F.log("n_shingles") / math.log(100 / percent) + 1e-9)
    tokens = store.write(leads.select("doc_id", level.alias("level"), F.explode("prefix").alias("token")), "tokens")
    nearest = tokens.groupBy("token", "level").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n"))
    next_level = nearest.select("token", (F.col("level") - 1).alias("level"), F.col("lead").alias("b"))
    pairs = (tokens.join(nearest.filter("n > 1"), ["token", "level"]).select(F.col("doc_id").alias("a"), F.col("lead").alias("b"))
             .union(nearest.join(next_level, ["token", "level"]).select(F.col("lead").alias("a"), "b"))
             .union(groups.join(one, "group").select(F.col("doc_id").alias("a"), F.col("lead").alias("b"))))
    families = components(pairs, store, "families")

    # Each family is verified in one task, or by pairs of blocks.
    family = families.select(F.col("a").alias("doc_id"), F.col("b").alias("family"))
    family = family.union(family.select(F.col("family").alias("doc_id"), "family").distinct())
    parts = family.groupBy("family").agg(F.ceil(F.count("*") / F.lit(block)).alias("blocks"))
    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    pair = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j")))
    links = store.write(
        reps.select("doc_id", "n_shingles", "tokens").join(family.join(parts, "family"), "doc_id")
        .select("doc_id", "n_shingles", "tokens", "family", F.explode(pair).alias("pair"))
        .groupBy("family", "pair").applyInArrow(_verify(percent), "a long, b long"), "links")
    roots = components(links, store, "roots").select(F.col("a").alias("rep"), F.col("b").alias("root"))
    found = members.join(roots, "rep", "left").select("doc_id", F.coalesce("root", "rep").alias("component_id"))
    return (sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")).join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read(spark, folder, "documents"))
