"""Token-id files compressed by a grammar, with random access to documents.

Documents are encoded, ended with an end id and written in id order as blocks,
one table row per block.  In a block, frequent pairs of neighbouring ids are
replaced by a new symbol, round by round (Re-Pair).  The block keeps the rules,
how many ids each symbol expands to, the remaining symbols and where every
document ends, so one document can be decoded without the others.  No pair
crosses the end of a document.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chunkwise.llm.byte_bpe import pieces
from chunkwise.llm.tables import read
from chunkwise.plans.store import RunStore

VOCABULARY, END = "byte_bpe_50k.json", 2
#: Ids after which a block is closed; a longer document is a block of its own.
BLOCK = 1_000_000
#: A pair becomes a rule when a block holds it so often.
FREQUENT = 24
REMEMBERED = 400_000
_SLOTS, _ODD = 20, np.uint64(0x9E3779B97F4A7C15)

BLOCK_SCHEMA = ("shard int, block int, doc_ids array<bigint>, ends array<int>, n_tokens array<bigint>, "
                "base int, rules binary, lengths binary, symbols binary, wide boolean")


class Encoder(dict):
    """Encodes texts with a byte-level tokenizer, remembering space-separated pieces."""

    def __init__(self, path: str):
        self.tokenizer, self.older = Tokenizer.from_file(path), {}
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.size = self.tokenizer.get_vocab_size()

    def _packed(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of every text, each with the end id; new pieces are encoded together."""
        parts = [pieces(t or "") for t in texts]
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        for word in (words := set().union(*(p[1:] for p in parts))) & self.older.keys():
            self[word] = self.older[word]
        new = list(words - self.keys())
        self.update(zip(new, self._packed([" " + w for w in new]), strict=True))
        end = np.array([END], dtype="<u4").tobytes()
        return [np.frombuffer(first + b"".join(map(self.__getitem__, p[1:])) + end, dtype="<u4")
                for first, p in zip(self._packed([p[0] for p in parts]), parts, strict=True)]


@functools.lru_cache(2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, made once in each Python worker."""
    return Encoder(path)


def compress(ids: np.ndarray, base: int, frequent: int = FREQUENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: rules (pairs of symbols), the length of each rule's expansion, and the rest.

    Symbol ``base + k`` stands for rule k.  Every round makes rules of many
    frequent pairs at once, until none is left or the symbols run out.  Pairs are
    counted in a table of hash slots; of two pairs in one slot, one waits until
    no other pair is frequent.
    """
    seq, rules = ids.astype(np.uint32), np.empty((0, 2), np.uint32)
    room = max(0, 65536 - base)
    while len(seq) > 1 and len(rules) < room:
        key = seq[:-1].astype(np.uint64) << np.uint64(32) | seq[1:]
        slot = (key * _ODD >> np.uint64(64 - _SLOTS)).astype(np.int32)
        owner = np.zeros(1 << _SLOTS, np.uint64)
        owner[slot] = key
        inside = (seq[:-1] != END) & (seq[1:] != END)
        own = (owner[slot] == key) & inside
        count = np.bincount(slot[own], minlength=1 << _SLOTS)
        if count.max() < frequent:
            waiting = np.flatnonzero(inside & ~own)
            together = np.bincount(slot[waiting], minlength=1 << _SLOTS)
            waiting = waiting[together[slot[waiting]] >= frequent]
            _, first, n = np.unique(key[waiting], return_index=True, return_counts=True)
            first = waiting[first[n >= frequent]]
            owner[slot[first]] = key[first]
            own = (owner[slot] == key) & inside
            count = np.bincount(slot[own], minlength=1 << _SLOTS)
        chosen = np.flatnonzero(count >= frequent)
        chosen = chosen[np.argsort(-count[chosen], kind="stable")][:room - len(rules)]
        if not len(chosen):
            break
        symbol = np.zeros(1 << _SLOTS, np.uint32)
        symbol[chosen] = base + len(rules) + np.arange(len(chosen))
        at = np.flatnonzero(own & (symbol[slot] > 0))
        # Of pairs that overlap in a run, every second is taken.
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        run = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
        at = at[run % 2 == 0]
        rules = np.concatenate([rules, np.stack([owner[chosen] >> np.uint64(32), owner[chosen] & np.uint64(0xFFFFFFFF)], 1)
                                .astype(np.uint32)])
        seq[at] = symbol[slot[at]]
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq = seq[keep]
    lengths = np.ones(len(rules), np.uint32)
    for k, pair in enumerate(rules.tolist()):
        lengths[k] = sum(lengths[s - base] if s >= base else 1 for s in pair)
    return rules, lengths, seq


def expand(seq: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """Undoes ``compress`` for any run of symbols."""
    seq = seq.astype(np.uint32)
    while (big := seq >= base).any():
        at = np.cumsum(1 + big) - 1 - big
        out = np.empty(len(seq) + int(big.sum()), np.uint32)
        out[at] = seq
        pairs = rules[seq[big] - base]
        out[at[big]], out[at[big] + 1] = pairs[:, 0], pairs[:, 1]
        seq = out
    return seq


def write_tokens(documents: DataFrame, path: str, store: RunStore, block: int = BLOCK) -> DataFrame:
    """Writes the ids of all documents, in order of doc_id, and returns the table of blocks."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, shard, number = encoder(path), TaskContext.get().partitionId(), 0
        held: list[tuple[int, np.ndarray]] = []
        size = 0

        def closed() -> pa.RecordBatch:
            ids = np.concatenate([x for _, x in held])
            rules, lengths, seq = compress(ids, own.size)
            wide = bool(len(seq)) and int(seq.max()) > 65535
            row = {"shard": shard, "block": number, "doc_ids": [d for d, _ in held],
                   "ends": (np.flatnonzero(seq == END) + 1)[_document_ends(held)].tolist(),
                   "n_tokens": [len(x) for _, x in held], "base": own.size, "rules": rules.astype("<u4").tobytes(),
                   "lengths": lengths.astype("<u4").tobytes(), "symbols": seq.astype("<u4" if wide else "<u2").tobytes(),
                   "wide": wide}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                for doc, ids in zip(part["doc_id"].to_pylist(), own.encode(part["text"].to_pylist()), strict=True):
                    if held and size + len(ids) > block:
                        yield closed()
                        held, size, number = [], 0, number + 1
                    held.append((doc, ids))
                    size += len(ids)
        if held:
            yield closed()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return store.write(ordered.mapInArrow(encoded, BLOCK_SCHEMA), "blocks")


_ARROW = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                    ("ends", pa.list_(pa.int32())), ("n_tokens", pa.list_(pa.int64())), ("base", pa.int32()),
                    ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary()), ("wide", pa.bool_())])


def _document_ends(held: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Which of the end ids in a block close a document; a text may hold that id itself."""
    return np.cumsum([int((ids == END).sum()) for _, ids in held]) - 1


def read_document(row, k: int) -> np.ndarray:
    """The ids of the k-th document of a block, decoded alone."""
    symbols = np.frombuffer(row["symbols"], dtype="<u4" if row["wide"] else "<u2")
    rules = np.frombuffer(row["rules"], dtype="<u4").reshape(-1, 2)
    return expand(symbols[row["ends"][k - 1] if k else 0:row["ends"][k]], rules, row["base"])


def read_tokens(blocks: DataFrame) -> DataFrame:
    """Decodes blocks: per document its start among all ids, its length and a checksum."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                documents = [read_document(row, k) for k in range(len(row["ends"]))]
                sizes = np.array([len(x) for x in documents])
                n = len(documents)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(np.cumsum(sizes) - sizes, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array([zlib.crc32(x.astype("<u4")) for x in documents], pa.int64())],
                    names=["shard", "block", "doc_id", "before", "n_tokens", "ids_crc32"])

    documents = blocks.mapInArrow(
        decoded, "shard int, block int, doc_id long, before long, n_tokens long, ids_crc32 long")
    sizes = blocks.select("shard", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("size"))
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("words"))
    shards = shards.select("shard", (F.sum("words").over(Window.orderBy("shard")) - F.col("words")).alias("first"))
    within = F.sum("size").over(Window.partitionBy("shard").orderBy("block")) - F.col("size")
    starts = sizes.join(shards, "shard").select("shard", "block", (F.col("first") + within).alias("first"))
    return (documents.join(starts, ["shard", "block"])
            .select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def tokenized_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the ids of every document and returns what the written files hold."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return read_tokens(write_tokens(read(spark, folder, "documents"), path, RunStore(spark, "tokens")))
