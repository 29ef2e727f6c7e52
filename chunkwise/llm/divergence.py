"""How the sources of a language differ in their words, over the terms that enough documents hold.

Frequent terms are found by refining prefixes.  A prefix occurs in at least as
many documents as any term that begins with it.  So documents are counted for
short prefixes first; only what goes on from frequent ones is counted at twice
the length, and so on until all frequent terms are complete.  Rare words, most of
any large vocabulary, are dropped while they still share a few prefixes.

The texts are read once.  Each slice of them becomes a row per language with its
different terms, the documents that hold each and the counts by source, so every
later pass reads little and shuffles one row per slice and prefix.

All counts and shares are whole numbers, so results are exact and equal in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkwise.llm.shingles import _LOWER, utf8
from chunkwise.llm.tables import read
from chunkwise.plans.store import RunStore

#: Bytes of the shortest prefixes.
PREFIX = 2
#: Bytes and texts in a slice, at most; a longer text is a slice of its own.
SLICE, TEXTS = 1 << 24, 65_535

#: What a share is counted in, and what every count is raised by.
PARTS, SMOOTHING = 1_000_000_000, 5

#: Bytes that belong to terms: letters and all bytes of characters beyond ASCII.
_TERM = np.zeros(256, bool)
_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_SLICES = pa.schema([("lang", pa.int64()), ("terms", pa.list_(pa.binary())), *[(c, pa.binary()) for c in (
    "holders", "documents", "spread", "groups", "counts")]])
_SLICES_SQL = ("lang long, terms array<binary>, holders binary, documents binary, spread binary, groups binary, counts binary")


def occurrences(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All terms of some texts, A-Z in lower case, and how many each text has.

    A term is a run of letters A-Z and characters beyond ASCII.
    """
    inside = _TERM[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    letters = _LOWER[data[inside]]
    at = np.append(np.cumsum(inside)[starts] - 1, len(letters)) if len(starts) else np.zeros(1, np.int64)
    terms = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(letters)])
    return terms, np.diff(np.searchsorted(starts, offsets))


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice and language: its terms, the documents that hold each, and the counts by group."""
    for batch in batches:
        data, offsets = utf8(batch["text"])
        langs, groups = (batch[c].to_numpy() for c in ("lang", "group"))
        start = 0
        while start < len(batch):
            stop = min(start + TEXTS, max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE, side="right")) - 1))
            local = offsets[start:stop + 1]
            yield _slice(data[local[0]:local[-1]], local - local[0], langs[start:stop], groups[start:stop])
            start = stop


def _slice(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    terms, sizes = occurrences(data, offsets)
    terms = terms.dictionary_encode()
    names, lang = np.unique(langs, return_inverse=True)
    ids, group = np.unique(groups, return_inverse=True)
    texts, words = len(langs), max(1, len(terms.dictionary))
    owner = np.repeat(np.arange(texts), sizes)
    keys = np.sort((lang[owner] * words + terms.indices.to_numpy()) * texts + owner)
    new = np.flatnonzero(np.diff(keys, prepend=-1))  # a term in a document
    count, term, document = np.diff(new, append=len(keys)), keys[new] // texts, keys[new] % texts
    first = np.flatnonzero(np.diff(term, prepend=-1))  # a term in a language
    number = np.repeat(np.arange(len(first)), np.diff(first, append=len(term)))
    by_group = number * len(ids) + group[document]
    order = np.argsort(by_group, kind="stable")
    by_group = by_group[order]
    own = np.flatnonzero(np.diff(by_group, prepend=-1))
    summed = np.add.reduceat(count[order], own) if len(own) else own
    spread = np.bincount(by_group[own] // len(ids), minlength=len(first))
    edges = np.searchsorted(term[first], np.arange(len(names) + 1) * words)
    rows = []
    for k, name in enumerate(names):
        a, b = edges[k], edges[k + 1]
        held = slice(*np.append(first, len(term))[[a, b]])
        parts = slice(*np.append(0, np.cumsum(spread))[[a, b]])
        rows.append((name, terms.dictionary.take(pa.array(term[first[a:b]] % words)),
                     np.diff(np.append(first, len(term))[a:b + 1]).astype("<u4").tobytes(), document[held].astype("<u2").tobytes(),
                     spread[a:b].astype("<u4").tobytes(), ids[by_group[own[parts]] % len(ids)].astype("<i8").tobytes(),
                     summed[parts].astype("<u4").tobytes()))
    columns = list(zip(*rows, strict=True))
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, columns[1])]), pa.int32()), pa.concat_arrays(columns[1]))
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), lists, *[pa.array(c, pa.binary()) for c in columns[2:]]],
                                      schema=_SLICES)


def _prefixes(length: int, least: int):
    """Per slice and prefix of ``length`` bytes, how many documents hold a term of ``least`` bytes or more with it."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                terms = batch["terms"][k].values
                holders = np.frombuffer(batch["holders"][k].as_py(), "<u4")
                long = pc.binary_length(terms).to_numpy() >= least
                found = pc.binary_slice(terms.filter(pa.array(long)), 0, length).dictionary_encode()
                code, documents = found.indices.to_numpy(), np.frombuffer(batch["documents"][k].as_py(), "<u2")
                count = np.bincount(code, holders[long], len(found.dictionary)).astype(np.int64)
                shared = np.zeros(len(holders), bool)  # terms that have their prefix in common with others
                shared[long] = np.bincount(code, minlength=len(count))[code] > 1
                pairs = np.repeat(code[shared[long]].astype(np.int64), holders[shared]) << 16 | documents[np.repeat(shared, holders)]
                pairs = np.sort(pairs)
                pairs = pairs[np.diff(pairs, prepend=-1) > 0] >> 16
                once = np.bincount(pairs, minlength=len(count))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch["lang"][k], len(count)), found.dictionary, pa.array(np.where(once > 0, once, count))],
                    names=["lang", "prefix", "n"])
    return counted


def frequent_terms(slices: DataFrame, least: int, store: RunStore, prefix: int = PREFIX) -> DataFrame:
    """``lang`` and ``term`` (as bytes) of the terms that at least ``least`` documents of the language hold.

    A prefix shorter than asked for is a complete term, and its count is the term's.
    """
    length, open_, complete = prefix, None, []
    while True:
        found = slices.select("lang", "terms", "holders", "documents").mapInArrow(
            _prefixes(length, 0 if open_ is None else length // 2), "lang long, prefix binary, n long")
        if open_ is not None:
            known = open_.select("lang", F.col("prefix").alias("short"))
            found = (found.withColumn("short", F.substring("prefix", 1, length // 2))
                     .join(known, ["lang", "short"], "left_semi"))
        kept = store.write(found.groupBy("lang", "prefix").agg(F.sum("n").alias("documents"))
                           .filter(F.col("documents") >= least), f"prefixes-{length}")
        complete.append(kept.filter(F.length("prefix") < length))
        open_ = kept.filter(F.length("prefix") == length)
        if open_.isEmpty():
            break
        length *= 2
    found = complete[0]
    for part in complete[1:]:
        found = found.union(part)
    return store.write(found.select("lang", F.col("prefix").alias("term")), "kept")


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice and term, its counts by group."""
    for batch in batches:
        for k in range(len(batch)):
            spread, groups, counts = (np.frombuffer(batch[c][k].as_py(), t) for c, t in (
                ("spread", "<u4"), ("groups", "<i8"), ("counts", "<u4")))
            pairs = pa.StructArray.from_arrays([pa.array(groups), pa.array(counts.astype(np.int64))], names=["group", "n"])
            ends = pa.array(np.append(0, np.cumsum(spread)), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.repeat(batch["lang"][k], len(spread)), batch["terms"][k].values,
                                              pa.ListArray.from_arrays(ends, pairs)], names=["lang", "term", "by_group"])


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per pair of a language's sources, how far their shares of some terms are apart in all.

    All terms of a language list the same sources in the same order.
    """
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for k, lang in enumerate(langs.dictionary):
            own = batch.filter(pa.array(langs.indices.to_numpy() == k))
            sources = own["sources"][0].values
            shares = own["shares"].flatten().to_numpy().reshape(len(own), len(sources))
            for i, source in enumerate(sources):
                apart = np.abs(shares - shares[:, i:i + 1]).sum(0)
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(sources)), pa.repeat(source, len(sources)), sources,
                                                  pa.array(apart)], names=["lang", "source", "item", "value"])


def _share(count: Column, total: Column, vocabulary: Column) -> Column:
    """1 + floor(PARTS * (count + SMOOTHING) / (total + SMOOTHING * vocabulary)), exactly.

    Without a vocabulary there is nothing to share, and the result has no meaning.
    """
    above = F.lit(PARTS).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    below = F.greatest(total + SMOOTHING * vocabulary, F.lit(1)).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", above, below)


def source_divergence(documents: DataFrame, least: int = 30, top: int = 50) -> DataFrame:
    """Per language and source, how far it is from the language's other sources, and by which terms.

    Terms count that occur in at least ``least`` documents of their language.  A
    source's share of a term is its smoothed part of all occurrences there, in
    billionths.  Rows of part ``pair`` name another source of the language as
    ``item``, with the sum of the differences of their shares over all terms as
    ``value``.  Rows of part ``term`` name the ``top`` terms whose share in the
    source exceeds that in the whole language most.  Ranks go by value, highest
    first, then by the item's bytes.

    ``documents`` has ``text``, ``lang`` and ``source``; other columns are
    ignored.  Nulls count as empty strings, and every row as a document.  A
    source without terms still has its pairs; without frequent terms their value is 0.
    """
    store = RunStore(documents.sparkSession, "divergence")
    empty = F.lit("")
    docs = documents.select("text", F.coalesce("lang", empty).alias("lang"), F.coalesce("source", empty).alias("source"))
    keys = {"lang_key": F.xxhash64("lang"), "group": F.xxhash64("lang", "source")}
    slices = store.write(docs.select("text", keys["lang_key"].alias("lang"), keys["group"].alias("group"))
                         .mapInArrow(_sliced, _SLICES_SQL), "slices")
    kept = frequent_terms(slices, least, store)

    names = docs.select("lang", "source").distinct().withColumns(keys)
    counts = (slices.select("lang", "terms", "spread", "groups", "counts")
              .mapInArrow(_by_group, "lang long, term binary, by_group array<struct<group: long, n: long>>")
              .join(kept, ["lang", "term"], "left_semi").select("term", F.inline("by_group"))
              .groupBy("group", "term").agg(F.sum("n").alias("n")))
    counts = store.write(counts.join(names, "group").select("lang", "source", F.col("term").cast("string").alias("term"), "n"),
                         "counts")
    vocabulary = kept.groupBy(F.col("lang").alias("lang_key")).agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = store.write(
        names.join(totals, ["lang", "source"], "left").join(vocabulary, "lang_key", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")),
        "groups")

    # A row per frequent term, with its share in each source that has it; the others have the share of a count of 0.
    groups = groups.withColumn("none", _share(F.lit(0), F.col("total"), F.col("terms")))
    in_lang = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.first("terms").alias("terms"), F.array_sort(
        F.collect_list(F.struct("source", "none"))).alias("sources"))
    own = F.struct("source", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"))
    by_term = store.write(counts.join(groups, ["lang", "source"]).groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.collect_list(own).alias("own")), "shares").join(in_lang, "lang")
    found = F.map_from_entries("own")
    shares = by_term.select("lang", F.transform("sources", lambda s: s["source"]).alias("sources"), F.transform(
        "sources", lambda s: F.coalesce(found[s["source"]], s["none"])).alias("shares"))
    pairs = (shares.mapInArrow(_differences, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").filter("source != item")
             .join(pairs, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    typical = (by_term.withColumn("q", _share(F.col("n"), F.col("lang_total"), F.col("terms")))
               .select("lang", "term", "q", F.inline("own")).filter("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.col("item").cast("binary"))
    rank = F.row_number().over(order)
    return pairs.withColumn("rank", rank).union(typical.withColumn("rank", rank).filter(F.col("rank") <= top))


def audited_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language in ``documents`` differ."""
    return source_divergence(read(spark, folder, "documents"))
