"""Removes long byte strings that occur more than once in a collection of texts.

A string of ``width`` bytes is judged repeated when it also starts anywhere else.

1. Every such string holds an anchor: the short string in it with the smallest
   hash.  Equal strings have equal anchors at equal places.  Neighbouring strings
   with one anchor make up a fragment of less than twice ``width``.
2. Fragments that occur twice are repeated as a whole.  Only anchors with several
   different fragments need a closer look, at one copy of each.
3. These are sorted by building the suffix order column by column: aligned at
   their anchors, all fragments get one more symbol each round, from right to
   left.  A stable sort by that symbol updates the order of the suffixes (the
   Burrows-Wheeler transform is the symbol before each), and the common prefixes
   of neighbours follow from those of the round before.  A string is repeated
   when a neighbour shares ``width`` bytes with it.

No task holds more than ``BLOCK`` fragments, or two blocks of them where more
share one anchor; such blocks are compared pair by pair.

Passages of many words are found in the same way, in texts where a code of
``CODE`` letters stands for each word: there they are strings of one length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm.shingles import _BYTE, _SPACE, mix, utf8
from chunkwise.llm.tables import read, unused
from chunkwise.plans.store import RunStore

WIDTH = 400
#: Length of an anchor in bytes.
ANCHOR = 64
BLOCK = 20_000
#: Bytes of text that are hashed at once, longer texts apart.
CHUNK = 1 << 19
#: Letters that stand for a word.  The first is from a range of its own, so codes only match as a whole.
CODE = 6

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_PAD = 255  # no byte of UTF-8
#: By its first two bytes, whether a character is from a script without spaces between words.
_UNSPACED = np.zeros(1 << 16, bool)
for _low, _high in ((0xE0B8, 0xE0BB),  # Thai, Lao
                    (0xE180, 0xE182), (0xE19E, 0xE19F),  # Burmese, Khmer
                    (0xE2BA, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0BF)):  # Chinese, Japanese
    _UNSPACED[_low:_high + 1] = True


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def fragments(data: np.ndarray, offsets: np.ndarray, width: int, anchor: int,
              powers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """First and last string start, anchor place, anchor hash and own hash of every fragment."""
    n = len(data)
    if n < width:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    up, back = powers
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * up[:n])])
    grams = mix((sums[anchor:] - sums[:-anchor]) * back[:n - anchor + 1])
    # The smallest hash in each string, and its first place, by doubling the reach.
    least = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    reach, wanted = 1, width - anchor + 1
    while reach * 2 <= wanted:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    if reach < wanted:
        least = np.minimum(least[:len(least) - (wanted - reach)], least[wanted - reach:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.ones(len(at) + width, np.int64)  # strings that cross into the next text don't count
    for end in offsets[1:].tolist():
        whole[max(0, end - width + 1):end] = 0
    whole = whole[:len(at)] > 0
    new = np.concatenate([[True], (at[1:] != at[:-1]) | ~whole[:-1]]) & whole
    first = np.flatnonzero(new)
    ends = np.concatenate([(at[1:] != at[:-1]) | ~whole[1:], [True]]) & whole
    last = np.flatnonzero(ends)
    place = at[first]
    own = mix(mix((sums[last + width] - sums[first]) * back[first]) + (place - first).astype(np.uint64) * np.uint64(4096)
              + (last - first).astype(np.uint64))
    return first, last, place, grams[place], own


def _chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts of ``CHUNK`` bytes at most, or one longer text."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK, side="right")) - 1)
        yield start, stop
        start = stop


def word_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where words begin in the bytes of texts that begin at ``texts``.

    Words are parted by white space.  In scripts without it, each character is one.
    """
    follows = np.zeros(len(data) + 4, bool)  # the byte before ends a word
    follows[1:len(data) + 1] = _SPACE[data]
    follows[texts] = True
    own = np.flatnonzero(_UNSPACED[data[:-1].astype(np.uint16) << 8 | data[1:]])
    follows[own] = True
    follows[own + np.where(data[own] >= 0xF0, 4, 3)] = True
    return np.flatnonzero(follows[:len(data)] & ~_SPACE[data])


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with a code in place of each word, and nothing between them."""
    for batch in batches:
        data, offsets = utf8(batch["text"])
        for start, stop in _chunks(offsets):
            part, local = data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
            at = word_starts(part, local[:-1])
            codes = np.empty((len(at), CODE), np.uint8)
            if len(at):
                part = part[at[0]:]
                sizes = np.diff(at, append=at[0] + len(part))
                place = np.arange(len(part)) - np.repeat(at - at[0], sizes)
                values = np.where(_SPACE[part], np.uint64(0), _BYTE[part] * _powers(_BASE, int(sizes.max()))[place])
                hashes = mix(np.add.reduceat(values, at - at[0]))
                for k in range(CODE):
                    codes[:, k] = hashes >> np.uint64(6 * k) & np.uint64(63)
                codes[:, 0] += 64
            ends = np.searchsorted(at, local) * CODE
            texts = pa.Array.from_buffers(pa.large_string(), stop - start,
                                          [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(codes)])
            yield pa.RecordBatch.from_arrays([batch["key"][start:stop], texts.cast(pa.string())], names=["key", "text"])


def _find(width: int, anchor: int, coded: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _powers(_BASE, CHUNK), _powers(_BACK, CHUNK)
        for batch in _word_codes(batches) if coded else batches:
            data, offsets = utf8(batch["text"])
            keys = batch["key"].to_numpy(zero_copy_only=False)
            for start, stop in _chunks(offsets):
                size = int(offsets[stop] - offsets[start])
                if size >= len(powers[0]):
                    powers = _powers(_BASE, size), _powers(_BACK, size)
                local = offsets[start:stop + 1] - offsets[start]
                first, last, place, gram, own = fragments(data[offsets[start]:offsets[stop]], local, width, anchor, powers)
                text = np.searchsorted(local, first, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[start:stop][text], pa.int64()), *(pa.array(x - local[text], pa.int32()) for x in (first, last, place)),
                     pa.array(gram.view(np.int64)), pa.array(own.view(np.int64))],
                    names=["key", "first", "last", "place", "anchor", "own"])
    return found


def repeated_columns(rows: list[bytes], before: np.ndarray, width: int) -> np.ndarray:
    """For fragments aligned at their anchors, which strings another fragment also holds.

    ``before`` is how many bytes lie before each anchor.  The result has a row
    per fragment and a column per string start, counted from the longest
    ``before``.
    """
    left = int(before.max())
    lengths = np.array([len(r) for r in rows])
    columns = int((lengths - before).max()) + left
    text = np.full((len(rows), columns), _PAD, np.uint8)
    flat = np.frombuffer(b"".join(rows), np.uint8)
    owner = np.repeat(np.arange(len(rows)), lengths)
    inside = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    text[owner, inside + (left - before)[owner]] = flat
    text = np.ascontiguousarray(text.T)

    hits = np.zeros((left + 1, len(rows)), bool)
    order, common = np.arange(len(rows)), np.zeros(len(rows) + 1, np.int32)  # common[j]: with the one before
    for column in range(columns - 1, -1, -1):
        symbols = text[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        same = np.flatnonzero(symbols[1:] == symbols[:-1])
        low, high = moved[same] + 1, moved[same + 1]
        shared = common[high]
        far = np.flatnonzero(high > low)
        if len(far):  # the smallest common prefix between two that were apart
            far = far[np.argsort(low[far], kind="stable")]
            spans = np.stack([low[far], high[far] + 1], 1).ravel()
            shared[far] = np.minimum.reduceat(common, spans)[::2]
        common = np.zeros(len(rows) + 1, np.int32)
        common[same + 1] = shared + 1
        order = order[moved]
        if column <= left:
            long = common >= width
            hits[column][order[long[:-1] | long[1:]]] = True
    # Strings that run into the padding are none.
    start = np.arange(left + 1) - (left - before)[:, None]
    return hits.T & (start >= 0) & (start <= (lengths - width)[:, None])


def _sort(width: int) -> Callable[[pa.Table], pa.Table]:
    def sorted_(table: pa.Table) -> pa.Table:
        before = (table["place"].to_numpy() - table["first"].to_numpy()).astype(np.int64)
        rows = [b.as_py() for b in table["bytes"]]
        hits = repeated_columns(rows, before, width)
        edges = np.diff(np.pad(hits.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        which, start = np.nonzero(edges == 1)
        stop = np.nonzero(edges == -1)[1]
        shift = table["first"].to_numpy()[which] - (int(before.max()) - before[which])
        return pa.table([table["key"].to_numpy()[which], pa.array(start + shift, pa.int32()),
                         pa.array(stop - 1 + shift + width, pa.int32())], names=["key", "start", "stop"])
    return sorted_


def repeated_spans(keyed: DataFrame, store: RunStore, width: int = WIDTH, anchor: int = ANCHOR,
                   block: int = BLOCK, coded: bool = False) -> DataFrame:
    """Byte ranges (``key``, ``start``, ``stop``; they may overlap) that repeated strings cover.

    ``keyed`` has ``key`` and ``text``.  With ``coded``, ``width`` and the ranges
    are those of the texts' word codes.
    """
    found = store.write(keyed.mapInArrow(
        _find(width, anchor, coded), "key long, first int, last int, place int, anchor long, own long"), "fragments")
    kinds = store.write(found.groupBy("anchor", "own").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "last", "place")).alias("one")), "kinds")
    whole = (found.join(kinds.filter("n > 1").select("anchor", "own"), ["anchor", "own"], "left_semi")
             .select("key", F.col("first").alias("start"), (F.col("last") + width).alias("stop")))

    varied = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    unclear = store.write(kinds.join(varied, "anchor").select("anchor", "kinds", "own", "one.*"), "unclear")
    shares = max(1, unclear.count() // block) * 2
    blocks = F.ceil(F.col("kinds") / F.lit(block))
    mine = F.pmod("own", blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(
        F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j")))
    wanted = (unclear.withColumn("pair", F.explode(pairs))
              .withColumn("share", F.when(blocks > 1, F.col("anchor")).otherwise(F.pmod("anchor", F.lit(shares))))
              .groupBy("key").agg(F.collect_list(F.struct("share", "pair", "first", "last", "place")).alias("cuts")))
    raw = F.col("text").cast("binary")
    if coded:  # not before the first step, which would keep a second Python worker for each task
        keyed = keyed.mapInArrow(_word_codes, "key long, text string")
    partly = (keyed.join(wanted, "key")
              .select("key", F.explode(F.transform("cuts", lambda c: F.struct(
                  c["share"].alias("share"), c["pair"].alias("pair"), c["first"].alias("first"), c["place"].alias("place"),
                  F.substring(raw, c["first"] + 1, c["last"] - c["first"] + width).alias("bytes")))).alias("c"))
              .select("key", "c.*").groupBy("share", "pair").applyInArrow(_sort(width), "key long, start int, stop int"))
    return store.write(whole.union(partly), "spans")


def _merge(starts: list[int], stops: list[int]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(zip(starts, stops, strict=True)):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _in_bytes(raw: bytes, spans: list[dict]) -> list[dict]:
    """Spans of word codes as spans of the text itself, up to the next word."""
    at = [*word_starts(np.frombuffer(raw, np.uint8), np.zeros(1, np.int64)).tolist(), len(raw)]
    return [{"start": at[-(-s["start"] // CODE)], "stop": at[s["stop"] // CODE]} for s in spans]


def without_repeats(documents: DataFrame, width: int = WIDTH, digest: bool = False, words: int | None = None,
                    **options) -> DataFrame:
    """The documents with repeated strings cut out of ``text``, and what was cut.

    Adds ``n_bytes``, ``n_removed`` and ``n_spans`` to the columns of ``documents``.
    Every copy goes, the first included.  Where a cut would leave part of a
    character, that part goes too, but isn't counted.  With ``digest`` the
    result also has ``kept_sha256``, over the exact bytes left.
    With ``words``, what goes is every repeated passage of more than so many words,
    however many bytes it has, with the white space after it.
    A null text stays null and counts as empty; rows without an id, with equal
    ids or wholly equal are texts like any other.
    """
    store = RunStore(documents.sparkSession, "repeats")
    key = F.xxhash64("doc_id", "text", F.lit(1))
    spans = repeated_spans(documents.select(key.alias("key"), "text"), store,
                           width if words is None else (words + 1) * CODE, coded=words is not None, **options)
    key_name, cuts_name = unused("key", documents.columns), unused("cuts", documents.columns)
    cuts = spans.groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias(cuts_name)).withColumnRenamed("key", key_name)
    added = ["n_bytes", "n_removed", "n_spans"] + ["kept_sha256"] * digest
    kept = [c for c in documents.columns if c not in added]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name in kept]
    types = ["long", "long", "long"] + ["string"] * digest

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[] for _ in range(5)]
            for text, found in zip(batch["text"], batch[cuts_name], strict=True):
                raw = (text.as_py() or "").encode()
                found = found.as_py() or []
                if found and words is not None:
                    found = _in_bytes(raw, found)
                gone = _merge([c["start"] for c in found], [c["stop"] for c in found])
                edges = [0, *(x for pair in gone for x in pair), len(raw)]
                rest = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                own = [len(raw), len(raw) - len(rest), len(gone), hashlib.sha256(rest).hexdigest() if digest else None,
                       None if not text.is_valid else rest.decode(errors="ignore")]
                for column, value in zip(out, own, strict=True):
                    column.append(value)
            columns = [pa.array(out[4], pa.string()) if c == "text" else batch[c] for c in kept]
            numbers = [pa.array(x, pa.int64()) for x in out[:3]] + [pa.array(out[3], pa.string())] * digest
            yield pa.RecordBatch.from_arrays(columns + numbers, names=kept + added)

    return (documents.select(*kept, key.alias(key_name)).join(cuts, key_name, "left").drop(key_name)
            .mapInArrow(cut, ", ".join(fields + [f"{n} {t}" for n, t in zip(added, types, strict=True)])))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated strings of 400 bytes."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(documents, digest=True).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text")
